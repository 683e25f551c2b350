"""Churn analysis: trends, cohort retention, churn drivers and sensitivity to the churn window."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepline.functions.dates import month_ends, months_after
from keepline.functions.literals import create_literal_df
from keepline.functions.numeric import clamp, money_sum, coalesce_zero, ratio
from keepline.functions.rules import has_churned
from keepline.settings import Settings

MONTHS_PER_MASK = 62


def churn_trend(
    customers: DataFrame, purchases: DataFrame, num_months: int, settings: Settings
) -> DataFrame:
    """Count total, churned, newly churned and won-back customers at each of the last ``num_months`` month ends.

    Each customer's history is encoded as bitmasks with one bit per month end. A purchase or sign-up
    keeps the customer active for the month ends in its churn window, and ``bit_or`` combines purchase
    masks before the shuffle. Customers with identical histories are aggregated before exploding by month.
    """
    if num_months < 1:
        raise ValueError("a trend covers at least one month")
    snapshot_dates = month_ends(settings.snapshot_date, num_months + 1)
    mask_indices = range(num_months // MONTHS_PER_MASK + 1)
    window_days = settings.churn_window_days

    def mask_since(start_date: Column, mask_index: int) -> Column:
        first_bit = clamp(
            months_after(snapshot_dates[mask_index * MONTHS_PER_MASK], start_date),
            0,
            MONTHS_PER_MASK,
        )
        return F.lit(2**MONTHS_PER_MASK) - F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), first_bit
        )

    def active_mask(date_column: str, mask_index: int) -> Column:
        return mask_since(F.col(date_column), mask_index) - mask_since(
            F.date_add(date_column, window_days + 1), mask_index
        )

    def churned_mask(mask_index: int) -> Column:
        eligible_mask = mask_since(
            F.date_add("signup_date", window_days + 1), mask_index
        )
        return eligible_mask.bitwiseAND(
            F.bitwise_not(coalesce_zero(F.col("buying")[mask_index]))
        )

    purchase_masks = (
        purchases.filter(
            F.col("transaction_date").between(
                snapshot_dates[0] - timedelta(days=window_days), snapshot_dates[-1]
            )
        )
        .groupBy("customer_id")
        .agg(
            F.array(
                *(F.bit_or(active_mask("transaction_date", i)) for i in mask_indices)
            ).alias("buying")
        )
    )
    history_counts = (
        customers.filter(F.col("signup_date") <= snapshot_dates[-1])
        .join(purchase_masks, "customer_id", "left")
        .groupBy(
            F.array(*(mask_since(F.col("signup_date"), i) for i in mask_indices)).alias(
                "member"
            ),
            F.array(*map(churned_mask, mask_indices)).alias("lapsed"),
        )
        .count()
    )

    def get_month_bit(mask_column: str, month_index: Column) -> Column:
        return F.bit_get(
            F.col(mask_column)[(month_index / MONTHS_PER_MASK).cast("int")],
            month_index % MONTHS_PER_MASK,
        )

    month = F.col("month")
    customer_count = F.col("count")
    is_churned = get_month_bit("lapsed", month)
    was_churned = get_month_bit("lapsed", month - 1)
    flags = {
        "customers": get_month_bit("member", month),
        "churned": is_churned,
        "newly_churned": is_churned * (1 - was_churned),
        "won_back": was_churned * (1 - is_churned),
    }
    totals = (
        history_counts.withColumn(
            "month", F.explode(F.sequence(F.lit(1), F.lit(num_months)))
        )
        .groupBy("month")
        .agg(
            *(F.sum(customer_count * flag).alias(name) for name, flag in flags.items())
        )
    )
    calendar = create_literal_df(
        customers.sparkSession,
        list(enumerate(snapshot_dates))[1:],
        "month int, snapshot_date date",
    )
    return calendar.join(totals, "month", "left").select(
        "snapshot_date",
        *(coalesce_zero(name).alias(name) for name in flags),
        ratio("churned", "customers").alias("churn_rate"),
    )


def cohort_retention(
    customers: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly retention, revenue and cumulative value per customer for each sign-up cohort."""
    cohort_members = customers.filter(F.col("signup_date") <= as_of).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    monthly_revenue = (
        purchases.filter(F.col("transaction_date") <= as_of)
        .groupBy("customer_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(money_sum("amount").alias("revenue"))
    )
    activity = (
        cohort_members.join(monthly_revenue, "customer_id")
        .groupBy(
            "cohort_month",
            months_after(F.col("cohort_month"), "month").alias("month_no"),
        )
        .agg(F.count("*").alias("active_buyers"), money_sum("revenue").alias("revenue"))
    )
    month_offsets = F.explode(
        F.sequence(F.lit(0), months_after(F.col("cohort_month"), F.lit(as_of)))
    )
    cohort_spine = (
        cohort_members.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("month_no", month_offsets)
    )

    active_buyers = coalesce_zero("active_buyers")
    revenue = coalesce_zero("revenue")
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_no")
    return cohort_spine.join(activity, ["cohort_month", "month_no"], "left").select(
        "cohort_month",
        "month_no",
        "cohort_size",
        active_buyers.alias("active_buyers"),
        ratio(active_buyers, "cohort_size").alias("retention"),
        revenue.alias("revenue"),
        ratio(F.sum(revenue).over(cumulative_window), "cohort_size").alias(
            "value_per_customer"
        ),
    )


def window_sensitivity(customers: DataFrame, churn_windows: Sequence[int]) -> DataFrame:
    """Compute each segment's churn rate and churned revenue for each candidate churn window."""
    is_churned = has_churned(F.col("window_days"))
    return (
        customers.withColumn(
            "window_days", F.explode(F.lit(sorted(set(churn_windows))))
        )
        .groupBy("window_days", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(is_churned).alias("churned"),
            ratio(F.count_if(is_churned), F.count("*")).alias("churn_rate"),
            money_sum(F.when(is_churned, F.col("monetary"))).alias("churned_revenue"),
        )
    )


def driver_profile(
    customers: DataFrame, model_inputs: Sequence[str], other_columns: Sequence[str]
) -> DataFrame:
    """Compute each numeric column's mean for churned and retained customers and its correlation with churn."""
    columns = [*model_inputs, *other_columns]
    feature_values = customers.select(
        "churned", *(F.col(name).cast("double") for name in columns)
    )
    value, churned = F.col("value"), F.col("churned")
    label = F.when(value.isNotNull(), churned)
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    # Computed manually because Spark's corr raises on a constant column in ANSI mode.
    pearson = ratio(
        F.covar_pop(value, churned), F.stddev_pop(value) * F.stddev_pop(label)
    )
    profile = (
        feature_values.unpivot("churned", columns, "feature", "value")
        .groupBy("feature")
        .agg(
            F.count(value).alias("filled"),
            F.count_if(value.isNull()).alias("missing"),
            F.avg(F.when(churned == 1, value)).alias("mean_churned"),
            F.avg(F.when(churned == 0, value)).alias("mean_retained"),
            F.when(has_variance, pearson).alias("correlation"),
        )
    )
    feature_rows = [(name, name in model_inputs) for name in columns]
    features = create_literal_df(
        customers.sparkSession, feature_rows, "feature string, is_model_input boolean"
    )
    return features.join(profile, "feature", "left").fillna(0, ["filled", "missing"])
