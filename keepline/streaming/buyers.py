"""Streaming jobs that update per-buyer metrics as purchases arrive.

Late data is always included, so none of these jobs sets a watermark.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.functions.numeric import money_as_double, money_sum
from keepline.operators import rfm
from keepline.session import compute_num_partitions
from keepline.settings import DEFAULTS, Settings
from keepline.sources.files import Location
from keepline.sources.scratch import resolve_output_folder
from keepline.streaming.feeds import (
    StreamJob,
    run_purchases_stream_job,
    incremental_aggregation_job,
)

TRAILING_WINDOW_DAYS = 90
SLIDE_DAYS = 30


def buyer_metrics_job(
    purchases: DataFrame, folder: Location, settings: Settings = DEFAULTS
) -> StreamJob:
    """Build a job that maintains per-buyer totals, upserting the rows that each batch changes.

    Recency is computed at read time by ``result(today=...)``, so a date change requires no rewrite.
    """

    def compute_metrics(
        totals_df: DataFrame, today: date = settings.snapshot_date
    ) -> DataFrame:
        metrics_df = rfm.with_derived_metrics(totals_df, today)
        return money_as_double(
            metrics_df.select(
                "customer_id", "last_purchase_date", *rfm.MEASURES, "avg_order_value"
            )
        )

    return incremental_aggregation_job(
        purchases,
        folder,
        ["customer_id"],
        rfm.purchase_totals,
        rfm.merge_totals,
        compute_metrics,
    )


def stream_rfm_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each buyer's recency, frequency and spend as purchases arrive."""
    folder = resolve_output_folder(spark, output_dir) / "rfm_metrics"
    return run_purchases_stream_job(
        input_dir, folder, lambda df: buyer_metrics_job(df, folder, settings), settings
    )


def trailing_activity_job(
    purchases: DataFrame, folder: Location, settings: Settings = DEFAULTS
) -> StreamJob:
    """Build a job that totals purchases and spend per buyer and sliding window. One window ends on the snapshot date."""
    key = ["customer_id", "window_end"]
    offset_days = ((settings.snapshot_date - date(1970, 1, 1)).days + 1) % SLIDE_DAYS
    event_time = F.col("transaction_date").cast("timestamp_ntz")
    window = F.window(
        event_time,
        f"{TRAILING_WINDOW_DAYS} days",
        f"{SLIDE_DAYS} days",
        f"{offset_days} days",
    )

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        window_end = F.date_sub(F.col("window.end").cast("date"), 1).alias("window_end")
        has_id = F.when(F.col("transaction_id").isNotNull(), True).alias(
            "transaction_id"
        )
        windowed_df = df.withColumn("window", window).select(
            "customer_id", window_end, has_id, "transaction_date", "amount"
        )
        if not df.isStreaming:
            # Most windows have few purchases, so map-side aggregation would hold a whole input split in memory.
            windowed_df = windowed_df.repartition(
                compute_num_partitions(df.sparkSession, df.count()), *key
            )
        return rfm.purchase_totals(windowed_df, "window_end").select(
            *key, "frequency", "monetary"
        )

    def merge_window_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            F.sum("frequency").alias("frequency"),
            money_sum("monetary").alias("monetary"),
        )

    return incremental_aggregation_job(
        purchases,
        folder,
        key,
        aggregate_by_window,
        merge_window_totals,
        money_as_double,
    )


def stream_trailing_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each buyer's purchases and spend over sliding 90-day windows to reveal declining activity."""
    folder = resolve_output_folder(spark, output_dir) / "trailing_activity"
    return run_purchases_stream_job(
        input_dir,
        folder,
        lambda df: trailing_activity_job(df, folder, settings),
        settings,
    )


def _inactivity_periods(days: Column, window_days: int) -> Column:
    """Return the gaps in a buyer's sorted purchase dates that exceed the churn window or are still open."""

    def build_gap(purchase_date: Column, index: Column) -> Column:
        lapsed_on = F.date_add(purchase_date, window_days + 1).alias("lapsed_on")
        return F.struct(
            purchase_date.alias("last_purchase_date"),
            lapsed_on,
            F.get(days, index + 1).alias("returned_on"),
        )

    def is_open_or_lapsed(gap: Column) -> Column:
        return gap["returned_on"].isNull() | (gap["returned_on"] > gap["lapsed_on"])

    return F.filter(F.transform(days, build_gap), is_open_or_lapsed)


def get_due_alerts(buyers_df: DataFrame, today: date) -> DataFrame:
    """Return the stored alerts due by ``today``, with ``returned_on`` set only if the buyer returned by then."""
    alerts_df = buyers_df.select("customer_id", F.inline("alerts")).filter(
        F.col("lapsed_on") <= today
    )
    return alerts_df.withColumn(
        "returned_on", F.when(F.col("returned_on") <= today, F.col("returned_on"))
    )


def lapse_alerts_job(
    purchases: DataFrame, folder: Location, settings: Settings = DEFAULTS
) -> StreamJob:
    """Build a job that maintains lapse alerts, recomputing them for each buyer that appears in a batch.

    The table also stores each buyer's purchase dates (at most one entry per day), so a late row can
    retract or shorten an alert. The alert following the latest purchase is precomputed, so
    ``result(today=...)`` returns it on its due date even if no further rows arrive.
    """

    def compute_alerts(df: DataFrame) -> DataFrame:
        purchase_dates = F.sort_array(F.collect_set("transaction_date")).alias("days")
        buyers_df = (
            df.dropna(subset=["customer_id", "transaction_date"])
            .groupBy("customer_id")
            .agg(purchase_dates)
        )
        return buyers_df.withColumn(
            "alerts", _inactivity_periods(F.col("days"), settings.churn_window_days)
        )

    def merge_alerts(buyers_df: DataFrame) -> DataFrame:
        return compute_alerts(
            buyers_df.select("customer_id", F.explode("days").alias("transaction_date"))
        )

    def select_due_alerts(
        buyers_df: DataFrame, today: date = settings.snapshot_date
    ) -> DataFrame:
        return get_due_alerts(buyers_df, today)

    return incremental_aggregation_job(
        purchases,
        folder,
        ["customer_id"],
        compute_alerts,
        merge_alerts,
        select_due_alerts,
    )


def stream_lapse_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Raise an alert when a buyer is inactive beyond the churn window, and close it on their next purchase."""
    folder = resolve_output_folder(spark, output_dir) / "lapse_alerts"
    return run_purchases_stream_job(
        input_dir, folder, lambda df: lapse_alerts_job(df, folder, settings), settings
    )
