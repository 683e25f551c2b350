"""Reporting tables for the dashboard's KPI cards and charts."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepline.functions.conditions import first_match
from keepline.functions.numeric import coalesce_zero, ratio, round_half_even
from keepline.functions.rules import HIGH, LOW, MEDIUM, reachable_segments
from keepline.operators.mart import VALUE_TIERS
from keepline.operators.measures import aggregate_facts, measure_expr, measure_exprs
from keepline.operators.ranking import RangePartitionedOrder, top_per_group
from keepline.operators.slicers import SLICER_COLUMNS
from keepline.settings import NON_BUYER_SEGMENT, SegmentRule
from keepline.sources.scratch import materialize

TIER_COLORS = {HIGH: "Red", MEDIUM: "Amber", LOW: "Green"}


def compute_headline_kpis(mart: DataFrame) -> DataFrame:
    """Return one row with the seven headline KPIs, computed in a single scan."""
    return aggregate_facts(mart).agg(
        measure_expr("customers").alias("total_customers"),
        *measure_exprs(
            "high_risk_customers",
            "churn_rate",
            "avg_churn_probability",
            "revenue_at_risk",
            "high_value_at_risk",
        ),
        measure_expr("avg_monetary").alias("avg_lifetime_value"),
    )


def segment_summary(mart: DataFrame) -> DataFrame:
    """Return each segment's size, high-risk count, and mean spend and churn probability to two decimals."""
    return (
        aggregate_facts(mart, ["segment"])
        .groupBy("segment")
        .agg(
            *measure_exprs("customers"),
            *(
                round_half_even(measure_expr(name), 2).alias(name)
                for name in ("avg_monetary", "avg_churn_probability")
            ),
            measure_expr("high_risk_customers").alias("high_risk_count"),
        )
    )


def kpi_cube(mart: DataFrame) -> DataFrame:
    """Compute measures for every subset of slicer columns; ``rolled_up`` is a bitmask of the omitted ones.

    Facts are pre-aggregated, so the cube's 16x expansion applies to summary rows, not customer rows.
    """
    dimensions = list(SLICER_COLUMNS)
    measure_names = ["customers", "churned_customers", "high_risk_customers"]
    measure_names += ["revenue", "revenue_at_risk", "avg_churn_probability"]
    return (
        aggregate_facts(mart, dimensions)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *measure_exprs(*measure_names),
        )
        .select("rolled_up", *dimensions, *measure_names)
    )


def count_customers_by(customers: DataFrame, column: str) -> DataFrame:
    """Count the rows for each value of ``column``, including null."""
    return customers.groupBy(column).agg(F.count("*").alias("customers"))


def segment_share(customers: DataFrame) -> DataFrame:
    """Return each segment's customer count and share. The global window sees only one row per segment."""
    total_customers = F.sum("customers").over(Window.partitionBy())
    return count_customers_by(customers, "segment").withColumn(
        "share", ratio("customers", total_customers)
    )


def risk_distribution(customers: DataFrame) -> DataFrame:
    """Count customers per risk tier and add its display color. Unscored customers have a null tier and color."""
    color = first_match(
        (F.col("risk_tier") == tier, color) for tier, color in TIER_COLORS.items()
    )
    return count_customers_by(customers, "risk_tier").withColumn("color", color)


def acquisition_trend(customers: DataFrame) -> DataFrame:
    """Count sign-ups per calendar month."""
    signups = customers.filter(F.col("signup_date").isNotNull())
    return count_customers_by(
        signups.select(F.trunc("signup_date", "month").alias("signup_month")),
        "signup_month",
    )


def tier_by_segment(
    customers: DataFrame,
    rules: Sequence[SegmentRule],
    per: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count customers per value tier, pivoted on every segment that is observed or reachable by the rules.

    ``per`` lists additional grouping keys, and ``weight`` names a column with each row's customer count.
    """
    keys = [*per, "customer_value_tier"]
    counts = materialize(
        customers.groupBy(*keys, "segment").agg(
            F.sum(weight or F.lit(1)).alias("customers")
        )
    )
    observed_segments = sorted(
        segment for (segment,) in counts.select("segment").distinct().collect()
    )
    segments = dict.fromkeys(
        [*reachable_segments(rules), NON_BUYER_SEGMENT, *observed_segments]
    )
    pivoted = counts.groupBy(*keys).pivot("segment", list(segments)).sum("customers")
    segment_columns = [re.sub(r"\W+", "_", segment.lower()) for segment in segments]
    return pivoted.toDF(*keys, *segment_columns).select(
        *keys,
        F.array_position(F.lit(list(VALUE_TIERS)), F.col("customer_value_tier"))
        .cast("int")
        .alias("tier_no"),
        *(coalesce_zero(name).alias(name) for name in segment_columns),
    )


def high_risk_worklist(mart: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return all high-risk customers and their actions; ``position`` ranks by descending risk within ``per``."""
    columns = [
        *per,
        "customer_id",
        "segment",
        "churn_probability",
        "risk_tier",
        "recommended_action",
    ]
    high_risk = materialize(mart.filter(F.col("risk_tier") == HIGH).select(*columns))
    return RangePartitionedOrder(
        high_risk, [-F.col("churn_probability"), "customer_id"], per
    ).with_rank(high_risk, "position")


def top_winback_targets(mart: DataFrame, limit_per_region: int) -> DataFrame:
    """Return the highest-spending high-risk customers in each region."""
    detail_columns = ["segment", "monetary", "churn_probability", "recommended_action"]
    high_risk = mart.filter(F.col("risk_tier") == HIGH).select(
        "customer_id", "region", *detail_columns
    )
    targets = top_per_group(
        high_risk, ["region"], [F.desc("monetary"), "customer_id"], limit_per_region
    )
    return targets.select("customer_id", "region", "position", *detail_columns)


def sample_per_segment(customers: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a sample of a materialized table, stratified by segment, with sampling weights.

    Each segment is sampled uniformly by lowest customer ID hash, so the result is independent of row order.
    """
    sample_hash = F.xxhash64(F.lit(f"sample {seed}"), "customer_id")
    sampled = top_per_group(customers, ["segment"], [sample_hash, "customer_id"], size)
    weight = ratio("customers", F.least("customers", F.lit(size)))
    weights = count_customers_by(customers, "segment").select(
        "segment", weight.alias("weight")
    )
    return sampled.join(weights, "segment").select(*customers.columns, "weight")
