"""Daily revenue from the purchase stream, with redelivered rows deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.functions.numeric import money_as_double, money_sum
from keepline.settings import DEFAULTS, Settings
from keepline.sources.appended_table import AppendOnlyTable
from keepline.sources.files import Location
from keepline.sources.scratch import resolve_output_folder
from keepline.sources.stored_table import VersionedTable
from keepline.streaming.feeds import (
    COMPACTION_INTERVAL,
    StreamJob,
    run_purchases_stream_job,
)

DAY_KEY = ("transaction_date", "category")
MAX_DELAY_DAYS = 7


def _aggregate_daily_totals(purchases: DataFrame, batch_id: int) -> DataFrame:
    return purchases.groupBy(*DAY_KEY).agg(
        F.count("*").alias("purchases"),
        money_sum("amount").alias("revenue"),
        F.count_if(F.col("discount_used") == 1).alias("discounted"),
        F.lit(batch_id).cast("bigint").alias("first_batch"),
    )


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*DAY_KEY).agg(
        F.sum("purchases").alias("purchases"),
        money_sum("revenue").alias("revenue"),
        F.sum("discounted").alias("discounted"),
        F.min("first_batch").alias("first_batch"),
    )


def _format_revenue_report(totals: DataFrame) -> DataFrame:
    return money_as_double(totals.drop("first_batch"))


def daily_revenue_job(
    purchases: DataFrame, folder: Location, max_delay_days: int = MAX_DELAY_DAYS
) -> StreamJob:
    """Build a job that maintains totals per day and category, quarantining rows that are undated or too late.

    A watermark would drop rows depending on batch boundaries, and one misdated row could advance it
    too far. Instead, lateness is evaluated per row, and rows are deduplicated against a ledger of those
    already counted. The ledger is scanned only from the first batch with a date in this batch's date range.
    """
    event_date = F.col("transaction_date")
    is_on_time = F.coalesce(
        F.datediff(F.col("ingested_at").cast("date"), event_date) <= max_delay_days,
        F.lit(False),
    )
    has_id = F.col("transaction_id").isNotNull()

    totals = VersionedTable(
        folder / "table",
        _aggregate_daily_totals(purchases, 0).schema,
        DAY_KEY,
        _merge_daily_totals,
        COMPACTION_INTERVAL,
    )
    ledger = AppendOnlyTable(folder / "counted", purchases.drop("ingested_at").schema)
    quarantine = AppendOnlyTable(folder / "set_aside", purchases.schema)

    def deduplicate(df: DataFrame, batch_id: int) -> DataFrame:
        in_date_range = event_date.between(
            *df.agg(F.min(event_date), F.max(event_date)).first()
        )
        (first_batch_id,) = (
            totals.read().filter(in_date_range).agg(F.min("first_batch")).first()
        )
        if first_batch_id is None:
            return df.distinct()
        return df.distinct().subtract(
            ledger.read(first_batch_id, batch_id - 1).filter(in_date_range)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if totals.has(batch_id):
            return
        on_time_df = batch_df.filter(is_on_time).drop("ingested_at")
        quarantine.write(batch_id, batch_df.filter(~is_on_time))
        ledger.write(
            batch_id,
            deduplicate(on_time_df.filter(has_id), batch_id).unionByName(
                on_time_df.filter(~has_id)
            ),
        )
        totals.commit(
            batch_id, _aggregate_daily_totals(ledger.read(batch_id, batch_id), batch_id)
        )

    return StreamJob(
        purchases, process_batch, folder / "checkpoint", totals, _format_revenue_report
    )


def stream_daily_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report daily revenue per category, deduplicating purchases and quarantining rows that arrive too late."""
    folder = resolve_output_folder(spark, output_dir) / "daily_revenue"
    return run_purchases_stream_job(
        input_dir, folder, lambda df: daily_revenue_job(df, folder), settings
    )
