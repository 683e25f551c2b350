"""Distribution of spend and purchase activity across customers and regions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepline.functions.numeric import ratio
from keepline.operators.lookup import find_frequent_values
from keepline.operators.ranking import RangePartitionedOrder
from keepline.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8% in about 16 KB per sketch.
SKETCH_PRECISION = 14


def rank_by_spend(customers: DataFrame) -> DataFrame:
    """Rank customers by ascending spend and add the cumulative shares for a Lorenz curve."""
    spend = materialize(customers.select("customer_id", "monetary"))
    ranked = RangePartitionedOrder(spend, ["monetary", "customer_id"]).with_sums(
        spend,
        running={"spend_rank": F.lit(1), "running_spend": F.col("monetary")},
        overall={"customers": F.lit(1), "total_spend": F.col("monetary")},
    )
    return ranked.select(
        "customer_id",
        "monetary",
        "spend_rank",
        ratio("spend_rank", "customers").alias("customer_share"),
        "running_spend",
        ratio("running_spend", "total_spend").alias("spend_share"),
    )


def find_heavy_buyers(purchases: DataFrame, min_share: float) -> DataFrame:
    """Find customers with more than ``min_share`` of all purchases that have a customer id.

    A frequent-items sketch yields at most ``1 / min_share`` candidates and a second scan counts
    only those, which avoids computing and shuffling a count for every customer.
    """
    customer_id = F.col("customer_id")
    identified_purchases = purchases.filter(customer_id.isNotNull())
    candidate_id = F.when(
        customer_id.isin(
            find_frequent_values(identified_purchases, customer_id, min_share)
        ),
        customer_id,
    )
    return (
        identified_purchases.groupBy(candidate_id.alias("customer_id"))
        .agg(F.count("*").alias("estimated_purchases"))
        .withColumn(
            "total_purchases", F.sum("estimated_purchases").over(Window.partitionBy())
        )
        .filter(
            customer_id.isNotNull()
            & (ratio("estimated_purchases", "total_purchases") > min_share)
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, as an unmerged sketch's estimate depends on insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def active_buyers(
    customers: DataFrame, purchases: DataFrame, trailing_months: int = 3
) -> DataFrame:
    """Estimate distinct buyers per region for each month and its trailing window.

    One HyperLogLog sketch is built per region and month. Trailing counts merge these sketches
    instead of rescanning each purchase for every window that contains it.
    """
    monthly_purchases = (
        purchases.filter(F.col("transaction_date").isNotNull())
        .groupBy("customer_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.count("*").alias("purchases"))
    )
    # Hash the ids because the sketch ignores empty strings.
    sketches = (
        monthly_purchases.join(customers.select("customer_id", "region"), "customer_id")
        .groupBy("region", "month")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION).alias(
                "buyers"
            ),
        )
    )
    is_reporting_month = F.col("months_on") == 0
    return (
        sketches.withColumn("months_on", F.explode(F.lit(list(range(trailing_months)))))
        .groupBy(
            "region", F.add_months("month", F.col("months_on")).alias("purchase_month")
        )
        .agg(
            F.max(F.when(is_reporting_month, F.col("purchases"))).alias("purchases"),
            F.max(
                F.when(is_reporting_month, _estimate_distinct_count(F.col("buyers")))
            ).alias("active_buyers"),
            _estimate_distinct_count(F.hll_union_agg("buyers")).alias(
                f"active_buyers_{trailing_months}m"
            ),
        )
        .filter(F.col("purchases").isNotNull())
    )
