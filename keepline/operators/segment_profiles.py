"""Segment profiles: sizes, score ranges, purchase statistics and migration between segments."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepline.functions.numeric import money_sum, coalesce_zero, ratio
from keepline.operators.lookup import Lookup
from keepline.sources.scratch import materialize

NOT_YET_BUYING = "Not Yet Buying"
QUANTILE_ACCURACY = 2000

# Maps each dimension to its score column and the measure that the score is derived from.
DIMENSIONS = {
    "recency": ("r_score", "recency_days"),
    "frequency": ("f_score", "frequency"),
    "monetary": ("m_score", "monetary"),
}


def segment_counts(buyers: DataFrame) -> DataFrame:
    """Rank segments by buyer count, largest first. The unpartitioned window has one row per segment."""
    counts = buyers.groupBy("segment").agg(F.count("*").alias("buyers"))
    return counts.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("buyers"), "segment"))
    )


def score_boundaries(buyers: DataFrame) -> DataFrame:
    """Compute the min, max and mean of the underlying measure per dimension and score."""
    dimension_structs = (
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(score).alias("score"),
            F.col(measure).cast(buyers.schema["monetary"].dataType).alias("value"),
        )
        for name, (score, measure) in DIMENSIONS.items()
    )
    return (
        buyers.select(F.inline(F.array(*dimension_structs)))
        .groupBy("dimension", "score")
        .agg(
            F.count("*").alias("buyers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            ratio(F.sum("value"), F.count("*")).alias("mean_value"),
        )
    )


def segment_migration(history: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """Compute the buyer count and spend change per segment transition between two snapshots."""

    def select_snapshot(snapshot_date: date, prefix: str) -> DataFrame:
        return history.filter(F.col("snapshot_date") == snapshot_date).select(
            "customer_id",
            F.col("segment").alias(f"{prefix}_segment"),
            F.col("monetary").alias(f"{prefix}_spend"),
        )

    from_segment_total = F.sum("buyers").over(Window.partitionBy("from_segment"))
    return (
        select_snapshot(to_date, "to")
        .join(select_snapshot(from_date, "from"), "customer_id", "left")
        .fillna({"from_segment": NOT_YET_BUYING})
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("buyers"),
            money_sum(F.col("to_spend") - coalesce_zero("from_spend")).alias(
                "spend_change"
            ),
        )
        .select(
            "from_segment",
            "to_segment",
            "buyers",
            ratio("buyers", from_segment_total).alias("share_of_from"),
            "spend_change",
        )
    )


def segment_differences(delivered: DataFrame, current: DataFrame) -> DataFrame:
    """Count buyers by delivered and current segment, with purchase and spend deltas.

    Deltas are ``delivered`` minus ``current``. A buyer missing from one side has a null segment there.
    """

    def prefix_columns(buyers: DataFrame, prefix: str) -> DataFrame:
        prefixed = (
            F.col(name).alias(f"{prefix}_{name}")
            for name in ("segment", "frequency", "monetary")
        )
        return buyers.select("customer_id", *prefixed)

    def delta_expr(measure: str) -> Column:
        return coalesce_zero(f"delivered_{measure}") - coalesce_zero(
            f"current_{measure}"
        )

    return (
        prefix_columns(delivered, "delivered")
        .join(prefix_columns(current, "current"), "customer_id", "full")
        .groupBy("delivered_segment", "current_segment")
        .agg(
            F.count("*").alias("buyers"),
            F.sum(delta_expr("frequency")).alias("surplus_purchases"),
            money_sum(delta_expr("monetary")).alias("surplus_spend"),
        )
    )


def category_mix(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers, revenue and discount rate per segment and category.

    Purchases are pre-aggregated per buyer and category, which reduces skew before the join
    and replaces the distinct count with a plain count.
    """
    buyer_category_totals = purchases.groupBy("customer_id", "category").agg(
        F.count("*").alias("purchases"),
        money_sum("amount").alias("revenue"),
        F.count_if(F.col("discount_used") == 1).alias("discounted"),
        F.count("discount_used").alias("discount_known"),
    )
    mix = materialize(
        buyer_category_totals.join(
            buyers.select("customer_id", "segment"), "customer_id"
        )
        .groupBy("segment", "category")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count("*").alias("buyers"),
            money_sum("revenue").alias("revenue"),
            ratio(F.sum("discounted"), F.sum("discount_known")).alias("discount_rate"),
        )
    )
    # Safe to broadcast: one row per segment, so the number of rules bounds its size.
    segment_totals = F.broadcast(
        mix.groupBy("segment").agg(F.sum("revenue").alias("segment_revenue"))
    )
    revenue_share = ratio("revenue", "segment_revenue").alias("revenue_share")
    return mix.join(segment_totals, "segment").select(
        "segment",
        "category",
        "purchases",
        "buyers",
        "revenue",
        revenue_share,
        "discount_rate",
    )


def order_quantiles(
    purchases: DataFrame, buyers: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate order amount percentiles per segment. Values are observed, not interpolated."""
    amounts = purchases.select("customer_id", F.col("amount").cast("double")).dropna()
    segment_lookup = Lookup(buyers.select("customer_id", "segment"), ["customer_id"])
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        segment_lookup.join(amounts)
        .groupBy("segment")
        .agg(
            F.count("*").alias("purchases"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
