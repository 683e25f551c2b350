"""Churn risk streaming jobs: current tiers, purchases by high-risk customers and live scoring."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepline.functions.rules import HIGH, published_probability, risk_tier
from keepline.models.churn_model import MANIFESTS, ChurnModel
from keepline.models.learners import fit_decision_tree
from keepline.operators.customers import with_churn_label
from keepline.operators.lookup import Lookup
from keepline.operators.mart import with_risk_tier
from keepline.plans.publishing import MODEL_FOLDER
from keepline.plans.shop import Shop
from keepline.settings import DEFAULTS, Settings
from keepline.sources.appended_table import AppendOnlyTable
from keepline.sources.arrivals import IncrementalSource
from keepline.sources.files import Location
from keepline.sources.schemas import (
    CORE_INPUTS,
    CUSTOMER_UPDATES,
    ENGAGEMENT,
    MODEL_SCORES,
    PURCHASES,
    TableSpec,
)
from keepline.sources.scratch import materialize, resolve_output_folder
from keepline.sources.tables import require_table
from keepline.streaming.feeds import (
    FileBackedCache,
    StreamJob,
    run_stream_job,
    run_purchases_stream_job,
    incremental_aggregation_job,
)

WINBACK_SCHEMA = (
    "transaction_id string, customer_id string, transaction_date date, amount decimal(18,2), "
    "scored_on date, churn_probability double"
)
SCORED_UPDATE_SCHEMA = (
    "update_id bigint, customer_id string, tenure_days int, frequency bigint, churned int, "
    "churn_probability double, risk_tier string"
)


def _compute_current_risk(runs: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate (``customer_id``, ``run``) rows into each customer's latest two runs and risk tiers.

    A customer has one score per day, so the size of the collected set is bounded by the number of days.
    """
    last_two_runs = F.slice(F.sort_array(F.collect_set("run"), asc=False), 1, 2).alias(
        "last_runs"
    )
    latest = F.get("last_runs", 0)
    previous = F.get("last_runs", 1)
    tier, previous_tier = (
        risk_tier(run["churn_probability"], settings) for run in (latest, previous)
    )
    return (
        runs.groupBy("customer_id")
        .agg(last_two_runs)
        .select(
            "customer_id",
            latest["scored_on"].alias("scored_on"),
            latest["churn_probability"].alias("churn_probability"),
            tier.alias("risk_tier"),
            previous_tier.alias("previous_tier"),
            ((tier == HIGH) & ~previous_tier.eqNullSafe(HIGH)).alias("newly_high"),
            "last_runs",
        )
    )


def current_risk_job(
    model_scores: DataFrame, folder: Location, settings: Settings = DEFAULTS
) -> StreamJob:
    """Build a job that maintains each customer's current and previous risk tier for the serving model.

    The state holds only the latest two scoring runs per customer and does not depend on the order
    in which the runs arrive.
    """
    run = F.struct(
        "scored_on", published_probability("probability").alias("churn_probability")
    ).alias("run")
    runs = model_scores.filter(F.col("model") == settings.serving_model).select(
        "customer_id", run
    )

    def merge(partials_df: DataFrame) -> DataFrame:
        return _compute_current_risk(
            partials_df.select("customer_id", F.explode("last_runs").alias("run")),
            settings,
        )

    aggregate = partial(_compute_current_risk, settings=settings)
    return incremental_aggregation_job(
        runs,
        folder,
        ["customer_id"],
        aggregate,
        merge,
        lambda state_df: state_df.drop("last_runs"),
    )


def stream_current_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each customer's risk tier as scoring runs arrive, flagging transitions to High."""
    folder = resolve_output_folder(spark, output_dir) / "current_risk"
    source = IncrementalSource(
        Location(spark, input_dir), MODEL_SCORES, "scored_on", folder, settings.csv
    )
    return run_stream_job(source, current_risk_job(source.stream(), folder, settings))


def _build_customer_lookup(
    inputs: Location,
    specs: Sequence[TableSpec],
    settings: Settings,
    transform: Callable[[Shop], DataFrame],
) -> FileBackedCache[Lookup]:
    """Return a cached lookup keyed by ``customer_id`` that is rebuilt when any of its input tables changes."""

    def build() -> Lookup:
        return Lookup(
            materialize(
                transform(Shop.open(inputs.spark, inputs.path, specs, settings))
            ),
            ["customer_id"],
        )

    return FileBackedCache([require_table(inputs, spec) for spec in specs], build)


def get_high_risk_periods(model_scores: DataFrame, settings: Settings) -> DataFrame:
    """Return the serving model's High scores, each with the date of the customer's next score."""
    scores = model_scores.filter(F.col("model") == settings.serving_model).distinct()
    superseded_on = F.lead("scored_on").over(
        Window.partitionBy("customer_id").orderBy("scored_on")
    )
    return (
        with_risk_tier(scores.withColumn("superseded_on", superseded_on), settings)
        .filter(F.col("risk_tier") == HIGH)
        .select("customer_id", "scored_on", "superseded_on", "churn_probability")
    )


def winback_purchases_job(
    purchases: DataFrame,
    inputs: Location,
    folder: Location,
    settings: Settings = DEFAULTS,
) -> StreamJob:
    """Build a job that appends purchases whose customer's latest score before the purchase date was High.

    The ``model_scores`` in ``inputs`` are converted to validity periods, so each micro-batch needs only
    an equi-join. A scoring run added while the job is running takes effect from the next micro-batch.
    """
    period_lookup = _build_customer_lookup(
        inputs,
        [MODEL_SCORES],
        settings,
        lambda shop: get_high_risk_periods(shop[MODEL_SCORES], settings),
    )
    purchase_date = F.col("transaction_date")
    in_period = (purchase_date > F.col("scored_on")) & (
        purchase_date <= F.coalesce("superseded_on", purchase_date)
    )
    output_table = AppendOnlyTable(folder / "table", StructType.fromDDL(WINBACK_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.write(
            batch_id, period_lookup.current().join_batch(batch_df).filter(in_period)
        )

    return StreamJob(purchases, process_batch, folder / "checkpoint", output_table)


def stream_winback_purchases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag purchases by customers who were high-risk at the time, so win-back outreach can exclude them."""
    folder = resolve_output_folder(spark, output_dir) / "winback_purchases"
    job_factory = partial(
        winback_purchases_job,
        inputs=Location(spark, input_dir),
        folder=folder,
        settings=settings,
    )
    return run_purchases_stream_job(input_dir, folder, job_factory, settings)


def customer_scoring_job(
    updates: DataFrame,
    inputs: Location,
    model_folder: Location,
    folder: Location,
    settings: Settings = DEFAULTS,
) -> StreamJob:
    """Build a job that scores new or changed profiles with the saved model, appending one row per update.

    Updates are deduplicated against the output table, which avoids unbounded streaming state. Update
    ids are increasing, so Parquet statistics skip data outside the micro-batch's id range. The model
    and the purchases and engagement tables in ``inputs`` are reloaded whenever their files change.
    """

    def build_features(shop: Shop) -> DataFrame:
        return shop.buyers.join(shop[ENGAGEMENT], "customer_id", "full")

    model_cache = FileBackedCache(
        [model_folder / MANIFESTS], partial(ChurnModel.load, model_folder)
    )
    feature_lookup = _build_customer_lookup(
        inputs, [PURCHASES, ENGAGEMENT], settings, build_features
    )
    output_table = AppendOnlyTable(
        folder / "table", StructType.fromDDL(SCORED_UPDATE_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_id_range = F.col("update_id").between(
            *batch_df.agg(F.min("update_id"), F.max("update_id")).first()
        )
        new_updates_df = batch_df.distinct().join(
            output_table.read(last=batch_id - 1).filter(in_id_range),
            "update_id",
            "left_anti",
        )
        features_df = with_churn_label(
            feature_lookup.current().join_batch(new_updates_df, "left"), settings
        )
        output_table.write(
            batch_id, with_risk_tier(model_cache.current().score(features_df), settings)
        )

    return StreamJob(
        updates.filter(~F.col("is_deleted")),
        process_batch,
        folder / "checkpoint",
        output_table,
    )


def stream_customer_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score new and changed customers with a saved model as their updates arrive.

    The first run fits and saves the decision tree; later runs on the same folder only load it.
    """
    shop = Shop.open(spark, input_dir, [*CORE_INPUTS, CUSTOMER_UPDATES], settings)
    folder = resolve_output_folder(spark, output_dir) / "customer_scoring"
    if not ChurnModel.is_saved(folder / MODEL_FOLDER):
        training_set = shop.training_set()
        ChurnModel(
            fit_decision_tree(training_set.train, settings.tree, settings.seed),
            training_set.codes,
        ).save(folder / MODEL_FOLDER)
    inputs = Location(spark, input_dir)
    source = IncrementalSource(
        inputs, CUSTOMER_UPDATES, "update_id", folder, settings.csv
    )
    return run_stream_job(
        source,
        customer_scoring_job(
            source.stream(), inputs, folder / MODEL_FOLDER, folder, settings
        ),
    )
