"""Dashboard measures over the customer mart.

Every measure is derived from a few additive facts. The same definition therefore applies at
customer grain and to any rollup, so cubes and slicers can run on a small pre-aggregated table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.functions.numeric import (
    POINTS_PER_UNIT,
    coalesce_zero,
    probability_points,
    ratio,
)
from keepline.functions.rules import HIGH

HIGH_VALUE_TIERS = ("Gold", "Platinum")
FACT_SOURCE_COLUMNS = ("churned", "monetary", "churn_probability", "risk_tier")

# Ratio measures, mapped to their (numerator, denominator) facts.
RATIOS = {
    "churn_rate": ("churned_customers", "customers"),
    "avg_monetary": ("revenue", "customers"),
    "avg_churn_probability": ("probability_points", "scored_customers"),
    "high_value_at_risk": ("high_value_high_risk_customers", "high_risk_customers"),
}


def _fact_exprs(has_value_tier: bool) -> dict[str, Column]:
    is_high_risk = F.col("risk_tier") == HIGH
    facts = {
        "customers": F.lit(1),
        "churned_customers": F.col("churned"),
        "revenue": F.col("monetary"),
        "scored_customers": F.col("churn_probability").isNotNull().cast("int"),
        "probability_points": probability_points("churn_probability"),
        "high_risk_customers": is_high_risk.cast("int"),
        "revenue_at_risk": F.when(is_high_risk, F.col("monetary")),
    }
    if has_value_tier:
        is_high_value = F.col("customer_value_tier").isin(*HIGH_VALUE_TIERS)
        facts["high_value_high_risk_customers"] = (is_high_risk & is_high_value).cast(
            "int"
        )
    return facts


def aggregate_facts(mart: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Sum the facts per group. Only ``high_value_at_risk`` requires the value tier column."""
    facts = _fact_exprs("customer_value_tier" in mart.columns)
    return mart.groupBy(*group_by).agg(
        *(F.sum(fact).alias(name) for name, fact in facts.items())
    )


def _sum_fact(fact: str) -> Column:
    total = coalesce_zero(F.sum(fact))
    return total / POINTS_PER_UNIT if fact == "probability_points" else total


def measure_expr(name: str) -> Column:
    """Build a measure over ``aggregate_facts`` output: a sum (0 if empty) or one of ``RATIOS`` (null if empty)."""
    return ratio(*map(_sum_fact, RATIOS[name])) if name in RATIOS else _sum_fact(name)


def measure_exprs(*names: str) -> list[Column]:
    """Return an expression for each measure, aliased to its name."""
    return [measure_expr(name).alias(name) for name in names]
