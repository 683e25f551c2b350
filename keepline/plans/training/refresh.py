"""End-to-end jobs that turn the three input tables into published predictions and reports.

Each job writes its run to a separate directory and commits it atomically; see ``PublishedRuns``.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.functions.dates import month_ends, month_ends_between
from keepline.functions.numeric import money_as_double
from keepline.models.churn_model import ChurnModel
from keepline.models.selection import select_model
from keepline.operators.mart import (
    select_mart_columns,
    build_mart_from_predictions,
    with_action,
    with_value_tier,
)
from keepline.operators.measures import aggregate_facts, measure_exprs
from keepline.plans.publishing import (
    MODEL_FOLDER,
    SELECTION_OUTPUTS,
    publish_mart,
    publish_predictions,
    publish_segments,
    publish_selection,
)
from keepline.plans.shop import Shop
from keepline.session import run_concurrently
from keepline.settings import DEFAULTS, Settings
from keepline.sources.files import Location
from keepline.sources.runs import PublishedRuns
from keepline.sources.schemas import (
    CHURN_PREDICTIONS,
    CORE_INPUTS,
    CUSTOMERS,
    ENGAGEMENT,
    ENGAGEMENT_HISTORY,
    PURCHASES,
    RFM_SEGMENTS,
)
from keepline.sources.scratch import materialize, resolve_output_folder, scratch_scope

log = logging.getLogger(__name__)

VERSIONS = "versions"
RUN_SUMMARY = "run_summary"


def _train_and_publish(
    shop: Shop, run_dir: Location, with_mart: bool
) -> tuple[DataFrame, DataFrame]:
    """Publish segments, the best model, its predictions and, optionally, the reporting mart.

    Returns the model comparison and the scored customers. The scored customers are materialized once
    with all columns, so the outputs are consistent and need no further joins. Segments and value
    tiers do not depend on the model, so they are computed concurrently with training.
    """
    training_set = shop.training_set()
    selection, customers_df, _ = run_concurrently(
        run_dir.spark,
        [
            partial(select_model, training_set, shop.settings),
            lambda: (
                with_value_tier(training_set.rows) if with_mart else training_set.rows
            ),
            partial(publish_segments, shop.buyers, shop.buyer_metrics, run_dir),
        ],
    )
    scored_df = with_action(
        materialize(selection.winner.trees.score(customers_df)), shop.settings
    )
    write_tasks: list[Callable] = [
        partial(publish_selection, selection, run_dir),
        partial(publish_predictions, scored_df, run_dir),
    ]
    if with_mart:
        write_tasks.append(
            partial(publish_mart, select_mart_columns(scored_df), run_dir)
        )
    run_concurrently(run_dir.spark, write_tasks)
    return selection.comparison, scored_df


def churn_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train both models, select the best and assign each customer a churn probability, tier and action."""
    shop = Shop.open(spark, input_dir, CORE_INPUTS, settings)
    with PublishedRuns(resolve_output_folder(spark, output_dir)).new_run(
        settings.snapshot_date
    ) as run_dir:
        _, scored_df = _train_and_publish(shop, run_dir, with_mart=False)
    return money_as_double(scored_df.select(*CHURN_PREDICTIONS.columns))


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Produce every output in one run: segments, model, predictions, reporting mart and summary."""
    shop = Shop.open(spark, input_dir, CORE_INPUTS, settings)
    with PublishedRuns(resolve_output_folder(spark, output_dir)).new_run(
        settings.snapshot_date
    ) as run_dir:
        _, scored_df = _train_and_publish(shop, run_dir, with_mart=True)
    return money_as_double(select_mart_columns(scored_df))


def rescore_customers(
    spark: SparkSession, input_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh segments, predictions and reports using the current model in the output directory."""
    shop = Shop.open(spark, input_dir, CORE_INPUTS, settings)
    runs = PublishedRuns(resolve_output_folder(spark, output_dir))
    scored_df = with_action(
        materialize(ChurnModel.load(runs.find(MODEL_FOLDER)).score(shop.features)),
        settings,
    )
    mart_df = select_mart_columns(with_value_tier(scored_df))
    with runs.new_run(keeping=SELECTION_OUTPUTS) as run_dir:
        publish_segments(shop.buyers, shop.buyer_metrics, run_dir)
        publish_predictions(scored_df, run_dir)
        publish_mart(mart_df, run_dir)
    return money_as_double(mart_df)


def report_from_predictions(
    spark: SparkSession, input_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the reporting mart and summary from published predictions, without training."""
    shop = Shop.open(spark, input_dir, [CUSTOMERS, ENGAGEMENT], settings)
    runs = PublishedRuns(resolve_output_folder(spark, output_dir))
    predictions_df = materialize(runs.read(CHURN_PREDICTIONS, settings))
    mart_df = materialize(
        build_mart_from_predictions(predictions_df, shop[CUSTOMERS], shop[ENGAGEMENT])
    )
    with runs.new_run(
        keeping=[*SELECTION_OUTPUTS, RFM_SEGMENTS.name, CHURN_PREDICTIONS.name]
    ) as run_dir:
        publish_mart(mart_df, run_dir)
    return money_as_double(mart_df)


def _retrain(shop: Shop, version_dir: Location) -> None:
    """Run one scheduled retraining. The summary is written last and marks the version as complete."""
    comparison_df, scored_df = _train_and_publish(shop, version_dir, with_mart=True)
    winner = comparison_df.filter("is_winner").first()
    summary_df = aggregate_facts(select_mart_columns(scored_df)).agg(
        F.lit(shop.settings.snapshot_date).alias("run_date"),
        F.lit(shop[PURCHASES].count()).cast("bigint").alias("purchases"),
        *measure_exprs(
            "customers",
            "churned_customers",
            "high_risk_customers",
            "avg_churn_probability",
        ),
        F.lit(winner.model).alias("model"),
        F.lit(winner.roc_auc).cast("double").alias("holdout_roc_auc"),
    )
    summary_df.write.parquet((version_dir / RUN_SUMMARY).path, "overwrite")
    (version_dir / RUN_SUMMARY).mark_finished()


def scheduled_retrain(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    months: int = 2,
    past_signals: bool = False,
) -> DataFrame:
    """Retrain on point-in-time data for each month end, retain all versions and return the run summaries.

    Safe to call repeatedly with today as the snapshot date. The first call starts ``months``
    month ends back; later calls backfill every month end without a completed version, however long
    the schedule was paused. Each version has its own directory under ``versions`` and becomes current
    only once it is complete. Backfills use current engagement data, unless ``past_signals`` is set,
    in which case they read it from ``engagement_history``.
    """
    input_specs = [
        CUSTOMERS,
        PURCHASES.needing("ingested_at"),
        ENGAGEMENT_HISTORY if past_signals else ENGAGEMENT,
    ]
    shop = Shop.open(spark, input_dir, input_specs, settings)
    output_root = resolve_output_folder(spark, output_dir)
    runs = PublishedRuns(output_root)
    versions_dir = output_root / VERSIONS
    commit_lock = Lock()
    if not versions_dir.names():
        (
            versions_dir / str(month_ends(settings.snapshot_date, months)[0])
        ).create_folder()

    def retrain_and_commit(run_date: date) -> None:
        if not (versions_dir / str(run_date) / RUN_SUMMARY).is_finished():
            log.info("retraining as of %s", run_date)
            with scratch_scope():
                _retrain(shop.as_known_on(run_date), versions_dir / str(run_date))
        with commit_lock:
            if run_date > (runs.run_date() or date.min):
                runs.commit(f"{VERSIONS}/{run_date}", run_date)

    run_dates = month_ends_between(
        date.fromisoformat(versions_dir.names()[0]), settings.snapshot_date
    )
    run_concurrently(
        spark, [partial(retrain_and_commit, run_date) for run_date in run_dates]
    )
    summary_dirs = (versions_dir / name / RUN_SUMMARY for name in versions_dir.names())
    completed_runs_df = spark.read.parquet(
        *(folder.path for folder in summary_dirs if folder.is_finished())
    )
    return completed_runs_df.withColumn(
        "is_current", F.col("run_date") == runs.run_date()
    )
