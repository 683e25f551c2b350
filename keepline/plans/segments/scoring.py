"""Jobs that assign RFM scores and a segment to each buyer."""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.functions.dates import month_ends
from keepline.functions.numeric import money_as_double
from keepline.functions.rules import SCORE_COLUMNS
from keepline.operators import exports, rfm
from keepline.operators.clustering import cluster_buyers
from keepline.operators.rule_sets import apply_rule_sets
from keepline.plans.intake.loading import quarantine
from keepline.plans.publishing import publish_segments
from keepline.plans.shop import Shop
from keepline.session import run_concurrently
from keepline.settings import DEFAULTS, Settings
from keepline.sources.arrivals import (
    BATCH,
    IncrementalSource,
    IncrementalLoad,
    by_quarter,
)
from keepline.sources.files import Location
from keepline.sources.schemas import EXPORT_LINES, PURCHASES, SEGMENT_RULES
from keepline.sources.scratch import materialize, resolve_output_folder, scratch_scope
from keepline.sources.stored_table import VersionedTable

log = logging.getLogger(__name__)

HISTORY_COLUMNS = ("customer_id", *rfm.MEASURES, "rfm_score", "segment")


def rfm_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each buyer on recency, frequency and spend, assign a segment and publish the result as CSV."""
    shop = Shop.open(spark, input_dir, [PURCHASES], settings)
    publish_segments(
        shop.buyers, shop.buyer_metrics, resolve_output_folder(spark, output_dir)
    )
    return money_as_double(shop.buyers)


def rfm_segments_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Segment buyers directly from raw purchase exports, quarantining malformed lines."""
    output = resolve_output_folder(spark, output_dir)
    parsed = exports.parse_feed(
        Shop.open(spark, input_dir, [EXPORT_LINES])[EXPORT_LINES],
        exports.PURCHASE_FILES,
    )
    quarantine(parsed, exports.PURCHASE_FILES, output)
    shop = Shop({PURCHASES.name: exports.get_accepted_rows(parsed)}, settings)
    publish_segments(shop.buyers, shop.buyer_metrics, output)
    return money_as_double(shop.buyers)


def approx_rfm_scores(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment buyers using approximate quintiles, which need one scan of the buyers instead of three."""
    metrics = Shop.open(spark, input_dir, [PURCHASES], settings).buyer_metrics
    buyers = rfm.segment_buyers_approximately(metrics, settings.segment_rules)
    return money_as_double(
        buyers.select("customer_id", *rfm.MEASURES, *SCORE_COLUMNS, "segment")
    )


def _merge_delivery(load: IncrementalLoad, totals: VersionedTable) -> None:
    """Aggregate all batches of a load in one scan, then merge each batch into the stored totals."""
    with scratch_scope():
        batch_totals = materialize(rfm.purchase_totals(load.rows, BATCH), [BATCH])
        for batch_id in load.batches:
            totals.commit(batch_id, batch_totals.filter(F.col(BATCH) == batch_id))


def incremental_rfm_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge new purchases into stored per-buyer totals, then segment buyers from the totals.

    Purchases are batched by ingestion quarter. Rerunning with the same output folder
    processes only rows added since the last run, regardless of their timestamps.
    """
    folder = resolve_output_folder(spark, output_dir) / "buyer_totals"
    timestamp_spec = PURCHASES.retyped(transaction_date="timestamp_ntz")
    source = IncrementalSource(
        Location(spark, input_dir), timestamp_spec, "ingested_at", folder, settings.csv
    )
    schema = rfm.purchase_totals(source.no_rows()).schema
    totals = VersionedTable(folder / "table", schema, ["customer_id"], rfm.merge_totals)
    for load in source.pending(by_quarter, done=totals.position()):
        _merge_delivery(load, totals)
    metrics = materialize(
        rfm.with_derived_metrics(totals.read(), settings.snapshot_date)
    )
    return money_as_double(rfm.segment_buyers(metrics, settings.segment_rules))


def _snapshot_folder(history_root: Location, day: date) -> Location:
    return history_root / f"snapshot_date={day}"


def _write_snapshots(
    purchases: DataFrame,
    days: Sequence[date],
    history_root: Location,
    settings: Settings,
) -> None:
    """Compute the snapshots together, but commit each partition separately to limit rework after a failure."""
    metrics = materialize(rfm.buyer_metrics_as_of(purchases, days), ["snapshot_date"])
    buyers = rfm.segment_buyers(metrics, settings.segment_rules, per="snapshot_date")

    def write_partition(day: date) -> None:
        folder = _snapshot_folder(history_root, day)
        buyers.filter(F.col("snapshot_date") == day).select(
            *HISTORY_COLUMNS
        ).write.parquet(folder.path, "overwrite")
        folder.mark_finished()
        log.info("wrote the segments of %s", day)

    run_concurrently(
        history_root.spark, [partial(write_partition, day) for day in days]
    )


def monthly_rfm_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    months: int = 12,
    redo: Collection[date] = (),
) -> DataFrame:
    """Backfill each buyer's RFM scores and segment as of each recent month end.

    Output is partitioned by snapshot date. Completed partitions are skipped unless listed in ``redo``.
    """
    purchases = Shop.open(spark, input_dir, [PURCHASES], settings)[PURCHASES]
    history_root = resolve_output_folder(spark, output_dir) / "rfm_history"
    folders = {
        day: _snapshot_folder(history_root, day)
        for day in month_ends(settings.snapshot_date, months)
    }
    pending_dates = [
        day
        for day, folder in folders.items()
        if day in redo or not folder.is_finished()
    ]
    if pending_dates:
        _write_snapshots(purchases, pending_dates, history_root, settings)
    history = spark.read.option("basePath", history_root.path).parquet(
        *(folder.path for folder in folders.values())
    )
    return money_as_double(
        history.select(F.col("snapshot_date").cast("date"), *HISTORY_COLUMNS)
    )


def custom_rule_segments(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign every buyer a segment under each team's custom rule set."""
    shop = Shop.open(spark, input_dir, [PURCHASES, SEGMENT_RULES], settings)
    return apply_rule_sets(shop.buyers, shop[SEGMENT_RULES])


def rfm_kmeans(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    clusters: int = 9,
) -> DataFrame:
    """Cluster buyers on their RFM scores, as a data-driven alternative to the segment rules."""
    return cluster_buyers(
        Shop.open(spark, input_dir, [PURCHASES], settings).buyers,
        clusters,
        settings.seed,
    )
