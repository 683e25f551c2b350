"""The customer mart: a wide reporting table with value tier, churn risk and recommended action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.functions.numeric import round_half_even
from keepline.functions.rules import (
    published_probability,
    recommended_action,
    risk_tier,
)
from keepline.operators.quantiles import quantile_buckets
from keepline.settings import Settings
from keepline.sources.schemas import CUSTOMER_MART

# Spend quartile labels, in ascending order.
VALUE_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
DAYS_PER_MONTH = 30


def get_latest_scores(model_scores: DataFrame) -> DataFrame:
    """Return the latest ``probability`` for each customer and model."""
    return model_scores.groupBy("customer_id", "model").agg(
        F.max_by("probability", "scored_on").alias("probability")
    )


def get_latest_scores_for_model(model_scores: DataFrame, model: str) -> DataFrame:
    """Return one model's latest ``probability`` per customer, partitioned for joins on ``customer_id``."""
    filtered_scores = model_scores.filter(F.col("model") == model)
    return filtered_scores.groupBy("customer_id").agg(
        F.max_by("probability", "scored_on").alias("probability")
    )


def with_risk_tier(scored: DataFrame, settings: Settings) -> DataFrame:
    """Replace ``probability`` with the rounded ``churn_probability`` and its ``risk_tier``."""
    rounded = scored.withColumn(
        "churn_probability", published_probability("probability")
    ).drop("probability")
    return rounded.withColumn("risk_tier", risk_tier("churn_probability", settings))


def with_action(scored: DataFrame, settings: Settings) -> DataFrame:
    """Apply ``with_risk_tier`` and add the ``recommended_action`` for each row's tier and ``segment``."""
    action = recommended_action("risk_tier", "segment")
    return with_risk_tier(scored, settings).withColumn("recommended_action", action)


def with_value_tier(customers: DataFrame) -> DataFrame:
    """Add the spend quartile, computed over all rows of a materialized table, including non-buyers."""
    (quartile,) = quantile_buckets(
        customers, ["monetary"], len(VALUE_TIERS), "customer_id"
    )
    return customers.withColumn(
        "customer_value_tier", F.element_at(F.lit(list(VALUE_TIERS)), quartile)
    )


def select_mart_columns(customers: DataFrame) -> DataFrame:
    """Select the mart columns in schema order. The input must already have a value tier and an action."""
    tenure_months = round_half_even(F.col("tenure_days") / DAYS_PER_MONTH, 1)
    return customers.withColumn("tenure_months", tenure_months).select(
        *CUSTOMER_MART.columns
    )


def build_mart_from_predictions(
    predictions: DataFrame, customers: DataFrame, engagement: DataFrame
) -> DataFrame:
    """Build the mart by enriching materialized predictions with customer profiles and engagement signals."""
    tiered = with_value_tier(predictions)
    return select_mart_columns(
        tiered.join(customers, "customer_id", "left").join(
            engagement, "customer_id", "left"
        )
    )


def mart_changes(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return one row per changed customer, with the ``old`` and ``new`` mart rows as structs.

    ``change_type`` is insert, update or delete. For an update, ``changed_columns`` lists the columns
    that differ. Values are compared exactly, using null-safe equality.
    """
    before, after = F.col("old"), F.col("new")
    changed_columns = (
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in CUSTOMER_MART.columns
    )
    row_struct = F.struct(*CUSTOMER_MART.columns)
    return (
        old_mart.select("customer_id", row_struct.alias("old"))
        .join(
            new_mart.select("customer_id", row_struct.alias("new")),
            "customer_id",
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .select(
            "customer_id",
            F.when(before.isNull(), "insert")
            .when(after.isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
            F.when(
                before.isNotNull() & after.isNotNull(),
                F.concat_ws(",", *changed_columns),
            ).alias("changed_columns"),
            "old",
            "new",
        )
    )
