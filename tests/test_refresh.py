"""End-to-end pipeline tests, from CSV inputs to all published outputs."""

import json
import math
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from keepline.models.churn_model import ChurnModel
from keepline.plain_sql import build_query
from keepline.plans.dashboard.pages import kpi_measures
from keepline.plans.intake.loading import publish_inputs_if_absent
from keepline.plans.training import refresh
from keepline.sources.files import Location
from keepline.sources.runs import PublishedRuns
from keepline.sources.schemas import CHURN_PREDICTIONS, InputError
from tests.awkward_shop import CUSTOMER_IDS
from tests.helpers import (
    SMALL_MODEL_SETTINGS,
    get_file_mtimes,
    read_csv_folder,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def inputs(spark, medium_shop, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("csv_inputs"))
    publish_inputs_if_absent(spark, medium_shop, input_dir)
    return input_dir


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("published")


@pytest.fixture(scope="module")
def mart(spark, inputs, output):
    return refresh.full_refresh(spark, inputs, str(output))


def test_models_meet_roc_auc_thresholds(mart, output):
    metrics = json.loads((output / "model_comparison.json").read_text())
    assert (
        metrics["decision_tree"]["roc_auc"] >= 0.79
        and metrics["boosted_trees"]["roc_auc"] >= 0.83
    )


def test_published_outputs_are_consistent(spark, mart, medium_shop, output):
    customers = mart.toPandas()
    predictions = read_csv_folder(output / "churn_predictions")
    published_probabilities = {
        row["customer_id"]: float(row["churn_probability"]) for row in predictions
    }
    assert len(predictions) == len(customers)
    assert published_probabilities == dict(
        zip(customers.customer_id, customers.churn_probability)
    )
    assert len(read_csv_folder(output / "rfm_segments")) == len(
        run_sql(medium_shop, build_query("rfm_segments"))
    )

    for row in read_csv_folder(output / "segment_summary"):
        members = customers[customers.segment == row["segment"]]
        assert (int(row["customers"]), int(row["high_risk_count"])) == (
            len(members),
            sum(members.risk_tier == "High"),
        )
        assert float(row["avg_churn_probability"]) == round(
            members.churn_probability.mean(), 2
        )

    holdout_count = sum(
        int(row["customers"]) for row in read_csv_folder(output / "confusion_matrix")
    )
    assert holdout_count == math.ceil(len(customers) / 4)
    assert {row["model"] for row in read_csv_folder(output / "roc_curve")} == {
        "decision_tree",
        "boosted_trees",
    }
    assert len(read_csv_folder(output / "feature_importance")) == 14
    assert ChurnModel.is_saved(Location(spark, str(output / "churn_model")))


def test_report_from_predictions_rebuilds_mart_without_retraining(
    spark, mart, inputs, output
):
    model_mtimes = get_file_mtimes(output / "churn_model")
    assert collect_sorted_rows(
        refresh.report_from_predictions(spark, inputs, str(output))
    ) == collect_sorted_rows(mart)
    assert get_file_mtimes(output / "churn_model") == model_mtimes
    assert len(read_csv_folder(output / "customer_mart")) == mart.count()


def test_rescoring_with_saved_model_reproduces_mart(spark, mart, inputs, output):
    assert collect_sorted_rows(
        refresh.rescore_customers(spark, inputs, str(output))
    ) == collect_sorted_rows(mart)


def test_failed_run_leaves_previous_outputs_unchanged(
    spark, mart, awkward_shop, output, stop_at
):
    mtimes_before = get_file_mtimes(output)
    with stop_at(refresh, "publish_mart", call=1):
        refresh.full_refresh(spark, awkward_shop, str(output), SMALL_MODEL_SETTINGS)
    assert get_file_mtimes(output) == mtimes_before


def test_reporting_requires_published_predictions(spark, inputs, tmp_path):
    with pytest.raises(InputError, match="no finished churn_predictions"):
        refresh.report_from_predictions(spark, inputs, str(tmp_path))


def test_missing_inputs_fail_before_any_write(spark, tmp_path):
    with pytest.raises(
        InputError,
        match="customers is missing.*purchases is missing.*engagement is missing",
    ):
        refresh.full_refresh(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rerun_after_failure_writes_no_duplicates(
    spark, awkward_shop, tmp_path, stop_at
):
    with stop_at(ChurnModel, "save", call=1):
        refresh.churn_predictions(
            spark, awkward_shop, str(tmp_path), SMALL_MODEL_SETTINGS
        )
    predictions = refresh.churn_predictions(
        spark, awkward_shop, str(tmp_path), SMALL_MODEL_SETTINGS
    )
    assert predictions.columns == CHURN_PREDICTIONS.columns
    assert predictions.dropna(
        subset=["churn_probability", "recommended_action"]
    ).count() == len(CUSTOMER_IDS)
    for name in ("churn_predictions", "rfm_segments"):
        ids = [row["customer_id"] for row in read_csv_folder(tmp_path / name)]
        assert ids and len(ids) == len(set(ids))


def test_retrain_backfills_and_promotes_only_complete_versions(
    spark, small_shop, folder, tmp_path, stop_at
):
    def retrain_as_of(snapshot_date, **options):
        settings = replace(SMALL_MODEL_SETTINGS, snapshot_date=snapshot_date)
        return refresh.scheduled_retrain(
            spark, small_shop, folder.path, settings, months=1, **options
        )

    august, *missed = (
        date(2025, 8, 31),
        date(2025, 9, 30),
        date(2025, 10, 31),
        date(2025, 11, 30),
        date(2025, 12, 31),
    )
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    scratch_tables = {name for name in checkpoint_dir.names() if "work" in name}
    retrain_as_of(august, past_signals=True)
    assert {name for name in checkpoint_dir.names() if "work" in name} == scratch_tables
    first_version_mtimes = get_file_mtimes(tmp_path / "versions" / str(august))
    with stop_at(refresh, "publish_mart", call=1):
        retrain_as_of(date(2025, 10, 1))
    assert PublishedRuns(folder).run_date() == august

    runs = retrain_as_of(missed[-1])
    assert collect_sorted_rows(runs, "run_date", "is_current") == [
        (day, day == missed[-1]) for day in (august, *missed)
    ]
    assert get_file_mtimes(tmp_path / "versions" / str(august)) == first_version_mtimes
    for run in runs.collect():
        ingested = run_sql(
            small_shop,
            f"FROM purchases WHERE CAST(ingested_at AS DATE) <= DATE '{run.run_date}'",
        )
        assert run.purchases == len(ingested)
        assert run.customers == len(
            read_csv_folder(tmp_path / "versions" / str(run.run_date) / "customer_mart")
        )
        assert (
            ChurnModel.load(
                folder / "versions" / str(run.run_date) / "churn_model"
            ).name
            == run.model
        )

    current = runs.where("is_current").first()
    report = kpi_measures(spark, small_shop, mart_dir=folder.path).first()
    assert (report.total_customers, report.high_risk_customers) == (
        current.customers,
        current.high_risk_customers,
    )
    rescored = refresh.rescore_customers(spark, small_shop, folder.path)
    assert len(read_csv_folder(tmp_path / "customer_mart")) == rescored.count()
