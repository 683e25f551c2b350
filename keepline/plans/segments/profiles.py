"""Jobs that profile segments and audit segmentation rules."""

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.dates import previous_quarter_end
from keepline.functions.numeric import money_as_double
from keepline.operators import rfm, segment_profiles
from keepline.operators.changes import deduplicate_purchases
from keepline.operators.rule_sets import rule_coverage
from keepline.plans.shop import Shop
from keepline.settings import DEFAULTS, Settings
from keepline.sources.schemas import PURCHASE_FEED, PURCHASES, SEGMENT_RULES
from keepline.sources.scratch import materialize


def segment_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count buyers per segment, largest first."""
    return segment_profiles.segment_counts(
        Shop.open(spark, input_dir, [PURCHASES], settings).buyers
    )


def rfm_score_boundaries(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the recency, frequency and spend ranges for each score from 1 to 5."""
    buyers = Shop.open(spark, input_dir, [PURCHASES], settings).buyers
    return money_as_double(segment_profiles.score_boundaries(buyers))


def segment_migration(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate buyer counts and spend by segment transition since the previous quarter end."""
    purchases = Shop.open(spark, input_dir, [PURCHASES], settings)[PURCHASES]
    snapshot_dates = [
        previous_quarter_end(settings.snapshot_date),
        settings.snapshot_date,
    ]
    metrics = materialize(
        rfm.buyer_metrics_as_of(purchases, snapshot_dates), ["snapshot_date"]
    )
    history = rfm.segment_buyers(metrics, settings.segment_rules, per="snapshot_date")
    return money_as_double(segment_profiles.segment_migration(history, *snapshot_dates))


def repeat_delivery_impact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare segments before and after deduplicating transactions to their latest version."""
    shop = Shop.open(spark, input_dir, [PURCHASE_FEED], settings)
    segments_after_dedup = rfm.segment_purchases(
        deduplicate_purchases(shop[PURCHASE_FEED]), settings
    )
    return money_as_double(
        segment_profiles.segment_differences(shop.buyers, segments_after_dedup)
    )


def category_mix_by_segment(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each segment's category mix and discount usage, for targeting offers."""
    shop = Shop.open(
        spark, input_dir, [PURCHASES.needing("category", "discount_used")], settings
    )
    return money_as_double(segment_profiles.category_mix(shop[PURCHASES], shop.buyers))


def approx_order_quantiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper quantiles of order amount per segment, since the mean hides skew."""
    shop = Shop.open(spark, input_dir, [PURCHASES], settings)
    return segment_profiles.order_quantiles(shop[PURCHASES], shop.buyers)


def segment_rule_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit each team's rule set for rules that are fully or partially shadowed by earlier rules."""
    shop = Shop.open(spark, input_dir, [PURCHASES, SEGMENT_RULES], settings)
    return rule_coverage(shop.buyers, shop[SEGMENT_RULES])
