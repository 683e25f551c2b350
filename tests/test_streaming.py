"""Tests for streaming jobs with late, duplicate and out-of-order rows, and for recovery after failures."""

import json
from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F

from keepline import DEFAULTS
from keepline.catalog import JOBS
from keepline.models.churn_model import ChurnModel
from keepline.operators.customers import label_customers
from keepline.operators.mart import with_risk_tier
from keepline.plans.shop import Shop
from keepline.session import TASK_ROWS_SETTING
from keepline.sources.appended_table import AppendOnlyTable
from keepline.sources.schemas import (
    CORE_INPUTS,
    CUSTOMER_UPDATES,
    ENGAGEMENT,
    MODEL_SCORES,
    PURCHASES,
)
from keepline.sources.stored_table import VersionedTable
from keepline.streaming import buyers, revenue, risk
from keepline.streaming.feeds import ParquetFileSource
from tests.helpers import (
    assert_matches_sql,
    days_ago,
    get_file_mtimes,
    pairwise_auc,
    make_purchase,
    collect_sorted_rows,
    write_table,
)


@pytest.fixture
def feed(folder, tmp_path):
    """Provide a factory that builds a job on an empty inbox and returns a function to ingest rows and collect results."""

    def start(spec, build_job):
        job = build_job(ParquetFileSource(folder / "inbox", spec).stream(), folder)
        file_ids = count()

        def ingest(*rows):
            write_table(tmp_path / "inbox" / f"{next(file_ids)}.parquet", spec, rows)
            job.catch_up()
            return collect_sorted_rows(job.result())

        return ingest

    return start


@pytest.mark.parametrize(
    "name, table, method, call",
    [
        ("stream_rfm_metrics", VersionedTable, "commit", 2),
        ("stream_trailing_activity", VersionedTable, "commit", 2),
        ("stream_lapse_alerts", VersionedTable, "commit", 3),
        ("stream_current_risk", VersionedTable, "commit", 1),
        ("stream_daily_revenue", VersionedTable, "commit", 2),
        ("stream_daily_revenue", AppendOnlyTable, "write", 4),
        ("stream_winback_purchases", AppendOnlyTable, "write", 2),
    ],
)
def test_failure_between_write_and_checkpoint_creates_no_duplicates(
    spark, awkward_shop, tmp_path, stop_at, name, table, method, call
):
    with stop_at(table, method, call, after=True):
        JOBS[name](spark, awkward_shop, str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, awkward_shop, str(tmp_path)), awkward_shop, name
    )


def test_replay_compacts_table_to_one_row_per_buyer(spark, small_shop, tmp_path):
    result = buyers.stream_rfm_metrics(spark, small_shop, str(tmp_path))
    table_dir = tmp_path / "rfm_metrics" / "table"
    manifest = json.loads(max(table_dir.glob("manifests/*.json")).read_text())
    compacted_df = spark.read.parquet(
        *(str(table_dir / key_range["folder"]) for key_range in manifest["ranges"])
    )
    columns = ["customer_id", "last_purchase_date", "frequency"]
    assert collect_sorted_rows(compacted_df, *columns) == collect_sorted_rows(
        result, *columns
    )


def test_lapse_alerts_are_raised_closed_and_retracted(feed):
    ingest = feed(PURCHASES, buyers.lapse_alerts_job)
    first_date = date(2025, 1, 1)
    lapse_date = first_date + timedelta(days=91)
    reactivation_date = days_ago(90)
    assert ingest(make_purchase("1", "a", first_date)) == [
        ("a", first_date, lapse_date, None)
    ]
    assert ingest(make_purchase("2", "a", reactivation_date)) == [
        ("a", first_date, lapse_date, reactivation_date)
    ]
    assert (
        ingest(
            *(
                make_purchase("late", "a", first_date + timedelta(days=91 * step))
                for step in (1, 2, 3)
            )
        )
        == []
    )


def test_lapse_alert_fires_without_new_rows_or_restart(folder, tmp_path):
    write_table(
        tmp_path / "inbox" / "0.parquet",
        PURCHASES,
        [make_purchase("1", "a", days_ago(90))],
    )
    job = buyers.lapse_alerts_job(
        ParquetFileSource(folder / "inbox", PURCHASES).stream(), folder
    )
    job.catch_up()
    assert collect_sorted_rows(job.result()) == []
    assert collect_sorted_rows(job.result(today=days_ago(-1))) == [
        ("a", days_ago(90), days_ago(-1), None)
    ]


def test_running_query_picks_up_new_model_scores(folder, tmp_path):
    def ingest(relative_path, spec, row):
        write_table(tmp_path / "draft.parquet", spec, [row])
        (tmp_path / "draft.parquet").rename(tmp_path / relative_path)
        query.processAllAvailable()

    write_table(
        tmp_path / "model_scores" / "0.parquet",
        MODEL_SCORES,
        [("a", "boosted_trees", days_ago(9), 0.1)],
    )
    job = risk.winback_purchases_job(
        ParquetFileSource(folder / "inbox", PURCHASES).stream(), folder, folder / "out"
    )
    query = job.start(processingTime="0 seconds")
    try:
        ingest("inbox/0.parquet", PURCHASES, make_purchase("1", "a", days_ago(6)))
        ingest(
            "model_scores/1.parquet",
            MODEL_SCORES,
            ("a", "boosted_trees", days_ago(5), 0.9),
        )
        ingest("inbox/1.parquet", PURCHASES, make_purchase("2", "a", days_ago(4)))
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "transaction_id", "scored_on") == [
        ("2", days_ago(5))
    ]


def test_daily_revenue_evaluates_lateness_per_row_not_per_batch(spark, feed, folder):
    ingest = feed(PURCHASES, revenue.daily_revenue_job)
    day = date(2025, 3, 1)
    future_day = date(2035, 1, 1)
    ingest(
        make_purchase("1", "a", day),
        make_purchase(None, "a", day),
        make_purchase("2", "a", future_day, arrived=day),
    )
    ingest(
        make_purchase("3", "a", None),
        make_purchase("4", "a", day, arrived=date(2025, 3, 9)),
    )
    totals = ingest(
        make_purchase("1", "a", day, arrived=date(2025, 3, 8)),
        make_purchase("1", "a", day, "11"),
        make_purchase(None, "a", day),
        make_purchase("2", "a", future_day, arrived=date(2026, 1, 1)),
    )
    assert totals == [(day, "Books", 4, 41.0, 0), (future_day, "Books", 1, 10.0, 0)]
    assert collect_sorted_rows(
        spark.read.parquet((folder / "set_aside").path), "transaction_id"
    ) == [("3",), ("4",)]


def test_out_of_order_score_updates_only_previous_tier(feed):
    ingest = feed(MODEL_SCORES, risk.current_risk_job)
    latest = ("a", "boosted_trees", days_ago(1), 0.65996)
    assert ingest(latest, ("a", "decision_tree", days_ago(0), 0.1)) == [
        ("a", days_ago(1), 0.66, "High", None, True)
    ]
    assert ingest(latest, ("a", "boosted_trees", days_ago(9), 0.1)) == [
        ("a", days_ago(1), 0.66, "High", "Low", True)
    ]
    assert ingest(("a", "boosted_trees", days_ago(5), 0.9)) == [
        ("a", days_ago(1), 0.66, "High", "High", False)
    ]


def test_streaming_scores_match_batch_scores_after_restart(
    spark, awkward_shop, folder, tmp_path, stop_at
):
    with stop_at(AppendOnlyTable, "write", call=2, after=True):
        risk.stream_customer_scoring(spark, awkward_shop, folder.path)
    model_mtimes = get_file_mtimes(tmp_path / "customer_scoring" / "churn_model")
    shop = Shop.open(spark, awkward_shop, [*CORE_INPUTS, CUSTOMER_UPDATES])
    shop[CUSTOMER_UPDATES].write.parquet(
        (folder / "customer_scoring" / "inbox" / "sent-again").path
    )
    streamed_df = risk.stream_customer_scoring(spark, awkward_shop, folder.path)

    profiles = shop[CUSTOMER_UPDATES].where(~F.col("is_deleted")).distinct()
    model = ChurnModel.load(folder / "customer_scoring" / "churn_model")
    batch_df = with_risk_tier(
        model.score(label_customers(profiles, shop.buyers, DEFAULTS, shop[ENGAGEMENT])),
        DEFAULTS,
    )
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        batch_df, *streamed_df.columns
    )
    assert (
        get_file_mtimes(tmp_path / "customer_scoring" / "churn_model") == model_mtimes
    )


def test_streaming_scores_for_updated_customers_meet_auc_threshold(spark, medium_shop):
    scored = risk.stream_customer_scoring(spark, medium_shop).toPandas()
    assert scored.update_id.is_unique and scored.churn_probability.between(0, 1).all()
    assert scored.churn_probability.nunique() <= 64
    assert pairwise_auc(scored.churned, scored.churn_probability) >= 0.75


def test_window_aggregation_and_compaction_tasks_scale_with_row_count(
    folder, tmp_path, set_conf
):
    set_conf(TASK_ROWS_SETTING, "50")
    rows = [
        make_purchase(f"T{i}" if i % 2 else None, f"C{i % 100}", days_ago(0))
        for i in range(200)
    ]
    job = buyers.trailing_activity_job(
        ParquetFileSource(folder / "inbox", PURCHASES).stream(), folder
    )
    write_table(tmp_path / "inbox" / "0.parquet", PURCHASES, rows)
    job.catch_up()
    assert len(job.table.read().inputFiles()) == 4
    job.table.fold()
    assert len(job.table.read().inputFiles()) == 6
    expected = [
        (f"C{buyer}", days_ago(-days), 2 * (buyer % 2), 20.0)
        for buyer in range(100)
        for days in (0, 30, 60)
    ]
    assert collect_sorted_rows(job.result()) == sorted(expected)
