"""Purchase cadence analysis. A gap is the interval between a customer's consecutive purchase days."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepline.functions.dates import days_before
from keepline.functions.numeric import ratio
from keepline.settings import Settings

REGULAR_PURCHASE_DAYS = 5


def compute_purchase_gaps(purchases: DataFrame, as_of: date) -> DataFrame:
    """Return one row per buyer and purchase day, with the following gap in ``days`` and whether it has ended.

    A buyer's last gap is still open and is measured to ``as_of``. Purchases are first deduplicated
    by day, so the date range bounds the window partition size even for the busiest account.
    """
    purchase_days = (
        purchases.filter(
            F.col("customer_id").isNotNull() & (F.col("transaction_date") <= as_of)
        )
        .select("customer_id", "transaction_date")
        .distinct()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("transaction_date")
    next_purchase_date = F.lead("transaction_date").over(customer_window)
    return purchase_days.select(
        "customer_id",
        days_before(
            F.coalesce(next_purchase_date, F.lit(as_of)), "transaction_date"
        ).alias("days"),
        next_purchase_date.isNotNull().alias("has_ended"),
        (F.row_number().over(customer_window) == 1).alias("after_first_purchase"),
    )


def compute_repurchase_curve(purchases: DataFrame, as_of: date) -> DataFrame:
    """Estimate the cumulative repurchase rate by elapsed days, separately for first and later purchases.

    Uses the Kaplan-Meier estimator, treating open gaps as right-censored. Dropping them would
    substantially underestimate the time to repurchase.
    """
    gap_counts = (
        compute_purchase_gaps(purchases, as_of)
        .groupBy("after_first_purchase", "days")
        .agg(F.count("*").alias("silences"), F.count_if("has_ended").alias("returned"))
    )
    curve_window = Window.partitionBy("after_first_purchase")
    conditional_survival = 1 - ratio("returned", "still_away")
    return (
        gap_counts.withColumn(
            "still_away", F.sum("silences").over(curve_window.orderBy(F.desc("days")))
        )
        .filter(F.col("returned") > 0)
        .select(
            "after_first_purchase",
            "days",
            "still_away",
            "returned",
            (
                1 - F.product(conditional_survival).over(curve_window.orderBy("days"))
            ).alias("returned_share"),
        )
    )


def overdue_buyers(
    purchases: DataFrame, settings: Settings, min_purchase_days: int
) -> DataFrame:
    """Return buyers whose current gap exceeds their longest previous gap but who have not churned yet.

    Only buyers with at least ``min_purchase_days`` purchase days are included.
    """
    closed_gap_days = F.when(F.col("has_ended"), F.col("days"))
    recency = F.col("recency_days")
    return (
        compute_purchase_gaps(purchases, settings.snapshot_date)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.avg(closed_gap_days).alias("usual_gap_days"),
            F.max(closed_gap_days).alias("longest_gap_days"),
            F.max(F.when(~F.col("has_ended"), F.col("days"))).alias("recency_days"),
        )
        .filter(F.col("purchase_days") >= min_purchase_days)
        .filter(
            (recency > F.col("longest_gap_days"))
            & (recency <= settings.churn_window_days)
        )
        .withColumn(
            "lapses_on",
            F.date_add(
                F.lit(settings.snapshot_date), settings.churn_window_days + 1 - recency
            ),
        )
    )
