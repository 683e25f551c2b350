"""Point-in-time customer snapshots, built without leaking future data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.functions.dates import days_before
from keepline.functions.numeric import money_sum, coalesce_zero
from keepline.session import get_rows_per_task, compute_num_partitions
from keepline.sources.schemas import SIGNAL_COLUMNS

TREND_DAYS = 90
TRENDS = ("frequency_trend", "spend_trend")
SAMPLES_PER_TASK = 1000
# A customer ID is a hot key if its row count exceeds this fraction of the target rows per task.
HOT_KEY_TASK_SHARE = 0.05
MAX_HOT_KEYS = 1000


def _latest_reading(day: date) -> Column:
    """Build an aggregate for the latest reading as of ``day``, using the last version of a restated reading."""
    return F.max(
        F.when(F.col("as_of") <= day, F.struct("as_of", "reading_id", *SIGNAL_COLUMNS))
    )


def get_signals_as_of(readings: DataFrame, day: date) -> DataFrame:
    """Return each customer's engagement signals as of ``day`` from the reading history."""
    latest = (
        readings.filter(F.col("as_of") <= day)
        .groupBy("customer_id")
        .agg(_latest_reading(day).alias("reading"))
    )
    return latest.select("customer_id", *(f"reading.{name}" for name in SIGNAL_COLUMNS))


def _purchase_metrics_at_cutoff(cutoff: date, window_days: int) -> Column:
    """Build an aggregate of a buyer's metrics at the cutoff and purchase count in the next ``window_days``."""
    purchase_date = F.col("transaction_date")
    is_known = (purchase_date <= cutoff) & (F.col("ingested_on") <= cutoff)
    age_days = F.datediff(F.lit(cutoff), purchase_date)
    trend_sign = F.when(is_known & (age_days < TREND_DAYS), 1).when(
        is_known & (age_days < 2 * TREND_DAYS), -1
    )
    return F.struct(
        F.max(F.when(is_known, purchase_date)).alias("last_purchase_date"),
        F.count_if(is_known & F.col("has_id")).alias("frequency"),
        money_sum(F.when(is_known, F.col("amount"))).alias("monetary"),
        F.sum(F.when(F.col("has_id"), trend_sign)).alias("frequency_trend"),
        money_sum(F.col("amount") * trend_sign).alias("spend_trend"),
        F.count_if(age_days.between(-window_days, -1)).alias("coming_purchases"),
    )


class _CustomerAggregate:
    """A per-customer aggregation whose ``agg_expr`` produces rows many times wider than its input rows.

    The input row count and hot keys, such as guest checkout accounts, are estimated from a sample
    of customer IDs. The estimates affect only the query plan, not the result.
    """

    def __init__(self, df: DataFrame, agg_expr: Column):
        self._rows = df.filter(F.col("customer_id").isNotNull())
        self._figures = agg_expr
        rows_per_task = get_rows_per_task(df.sparkSession)
        fraction = min(SAMPLES_PER_TASK / rows_per_task, 1.0)
        sample_counts = (
            self._rows.select("customer_id")
            .sample(fraction, seed=0)
            .rollup("customer_id")
            .count()
        )
        top_counts = sample_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1)
        row_estimates = {key: round(count / fraction) for key, count in top_counts}
        self.input_rows = row_estimates.pop(None, 0)
        self._heavy_accounts = [
            key
            for key, size in row_estimates.items()
            if size > HOT_KEY_TASK_SHARE * rows_per_task
        ]

    def _of(self, df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(self._figures)

    def combined_first(self) -> DataFrame:
        """Aggregate with a map-side combine, which holds a whole input split in memory."""
        return self._of(self._rows)

    def dealt_out(self, num_partitions: int) -> DataFrame:
        """Repartition the narrow input rows before aggregating. Only hot keys are combined map-side."""
        is_hot_key = F.col("customer_id").isin(self._heavy_accounts)
        non_skewed = self._of(
            self._rows.filter(~is_hot_key).repartition(num_partitions, "customer_id")
        )
        if not self._heavy_accounts:
            return non_skewed
        # Co-partition both sides of the union so that a join on customer_id does not reshuffle either.
        return non_skewed.unionByName(
            self._of(self._rows.filter(is_hot_key)).repartition(
                num_partitions, "customer_id"
            )
        )


def _join_aggregates(
    customers: DataFrame, aggregates: Sequence[_CustomerAggregate], num_cutoffs: int
) -> DataFrame:
    """Left join customers to the aggregates, using enough partitions to keep each task small."""
    spark = customers.sparkSession
    row_counts = [aggregate.input_rows for aggregate in aggregates]
    if max(row_counts) <= get_rows_per_task(spark):
        joined = customers
        tables = [aggregate.combined_first() for aggregate in aggregates]
    else:
        # A customer's metrics for one cutoff are roughly the size of one input row.
        num_partitions = compute_num_partitions(
            spark, sum(row_counts) + customers.count() * num_cutoffs
        )
        joined = customers.repartition(num_partitions, "customer_id")
        tables = [aggregate.dealt_out(num_partitions) for aggregate in aggregates]
    for table in tables:
        joined = joined.join(table, "customer_id", "left")
    return joined


def build_customer_snapshots(
    customers: DataFrame,
    purchases: DataFrame,
    cutoffs: Sequence[date],
    window_days: int,
    readings: DataFrame | None = None,
) -> DataFrame:
    """Return point-in-time features and the ``lapsed`` label per ``cutoff_date`` and customer signed up by then.

    Features include only purchases both made and ingested by the cutoff, so late-arriving data
    cannot leak into them. Trends are the last 90 days minus the previous 90. If ``readings`` is
    given, engagement signals as of each cutoff are added. Purchases and readings are aggregated to
    one row per customer before any join.
    """
    cutoff = F.col("cutoff_date")
    index = F.col("index")
    has_id = F.col("transaction_id").isNotNull().alias("has_id")
    ingested_on = F.col("ingested_at").cast("date").alias("ingested_on")
    purchases = purchases.select(
        "customer_id", "transaction_date", "amount", has_id, ingested_on
    )
    purchase_agg = F.array(
        *(_purchase_metrics_at_cutoff(day, window_days) for day in cutoffs)
    ).alias("bought")
    if readings is None:
        joined = customers.join(
            purchases.groupBy("customer_id").agg(purchase_agg), "customer_id", "left"
        )
        signals = []
    else:
        eligible_readings = readings.filter(F.col("as_of") <= max(cutoffs))
        reading_agg = F.array(*map(_latest_reading, cutoffs)).alias("read")
        reading = F.col("read")[index]
        joined = _join_aggregates(
            customers,
            [
                _CustomerAggregate(purchases, purchase_agg),
                _CustomerAggregate(eligible_readings, reading_agg),
            ],
            len(cutoffs),
        )
        signals = [
            reading["as_of"].alias("signals_as_of"),
            *(reading[name].alias(name) for name in SIGNAL_COLUMNS),
        ]

    metrics = F.col("bought")[index]
    return (
        joined.select(
            "*", F.posexplode(F.lit(list(cutoffs))).alias("index", "cutoff_date")
        )
        .filter(F.col("signup_date") <= cutoff)
        .select(
            "cutoff_date",
            "customer_id",
            days_before(cutoff, "signup_date").alias("tenure_days"),
            days_before(
                cutoff, F.coalesce(metrics["last_purchase_date"], "signup_date")
            ).alias("recency_days"),
            *(
                coalesce_zero(metrics[name]).alias(name)
                for name in ("frequency", "monetary", *TRENDS)
            ),
            *signals,
            (coalesce_zero(metrics["coming_purchases"]) == 0)
            .cast("int")
            .alias("lapsed"),
        )
    )
