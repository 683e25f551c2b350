"""Recency, frequency and monetary value (RFM) scoring and segmentation from purchases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepline.functions.conditions import first_match
from keepline.functions.dates import days_before
from keepline.functions.numeric import (
    AMOUNT,
    AMOUNT_TOTAL,
    money_sum,
    ratio,
    round_half_even,
)
from keepline.functions.rules import SCORE_COLUMNS, segment_name
from keepline.operators.quantiles import approximate_buckets, quantile_buckets
from keepline.settings import SCORE_LEVELS, SegmentRule, Settings
from keepline.sources.schemas import RFM_SEGMENTS
from keepline.sources.scratch import materialize

MEASURES = ("recency_days", "frequency", "monetary")
SKETCH_RANK_ERROR = 0.001


def purchase_totals(purchases: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate last purchase date, count of non-null transaction IDs, and spend by buyer and ``keys``.

    Duplicates and refunds are included. All three metrics are partially aggregated before the
    shuffle, so even a hot key produces only one row per task.
    """
    return (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", *keys)
        .agg(
            F.max("transaction_date").alias("last_purchase_date"),
            F.count("transaction_id").alias("frequency"),
            money_sum(F.col("amount").cast(AMOUNT)).alias("monetary"),
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge ``purchase_totals`` from separate batches into overall totals per buyer."""
    return totals.groupBy("customer_id").agg(
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("frequency").alias("frequency"),
        money_sum("monetary").alias("monetary"),
    )


def with_derived_metrics(totals: DataFrame, as_of: date | Column) -> DataFrame:
    """Add ``recency_days`` (null without a dated purchase) and ``avg_order_value``."""
    return totals.withColumns(
        {
            "recency_days": days_before(as_of, "last_purchase_date"),
            "avg_order_value": round_half_even(ratio("monetary", "frequency"), 2),
        }
    )


def buyer_metrics(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM metrics per buyer over all purchases, including those dated after ``as_of``."""
    return with_derived_metrics(purchase_totals(purchases), as_of)


def buyer_metrics_as_of(
    purchases: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute point-in-time ``buyer_metrics`` from the purchases on or before each ``snapshot_date``.

    Purchases are scanned once and aggregated into the periods between snapshots. Each snapshot is
    then derived from running totals over those few rows per buyer.
    """
    cutoffs = sorted(set(snapshot_dates))
    transaction_date = F.col("transaction_date")
    period_index = first_match(
        (transaction_date <= cutoff, index) for index, cutoff in enumerate(cutoffs)
    )
    period_totals = purchase_totals(
        purchases.filter(transaction_date <= cutoffs[-1]), period_index.alias("period")
    )

    customer_window = Window.partitionBy("customer_id").orderBy("period")
    totals = period_totals.select(
        "customer_id",
        "last_purchase_date",
        F.sum("frequency").over(customer_window).alias("frequency"),
        F.sum("monetary").over(customer_window).cast(AMOUNT_TOTAL).alias("monetary"),
        "period",
        F.lead("period", default=len(cutoffs))
        .over(customer_window)
        .alias("next_period"),
    )
    effective_dates = F.slice(
        F.lit(cutoffs), F.col("period") + 1, F.col("next_period") - F.col("period")
    )
    snapshots = totals.withColumn("snapshot_date", F.explode(effective_dates)).drop(
        "period", "next_period"
    )
    return with_derived_metrics(snapshots, F.col("snapshot_date"))


def filter_scorable_buyers(metrics: DataFrame) -> DataFrame:
    """Keep buyers with at least one dated purchase, which scoring requires."""
    return metrics.filter(F.col("last_purchase_date").isNotNull()).drop(
        "last_purchase_date"
    )


def _with_segment(
    buyers: DataFrame, buckets: Sequence[Column], rules: Sequence[SegmentRule]
) -> DataFrame:
    recency, frequency, monetary = buckets
    scored = buyers.withColumns(
        dict(zip(SCORE_COLUMNS, (SCORE_LEVELS + 1 - recency, frequency, monetary)))
    )
    return scored.withColumns(
        {
            "rfm_score": F.concat_ws("", *SCORE_COLUMNS),
            "rfm_total": F.col("r_score") + F.col("f_score") + F.col("m_score"),
            "segment": segment_name(rules),
        }
    )


def segment_buyers(
    metrics: DataFrame, rules: Sequence[SegmentRule], per: str | None = None
) -> DataFrame:
    """Score materialized buyer metrics by exact quintiles and assign each buyer a segment.

    5 is best: most recent, most frequent, highest spend. Buyers with equal recency share a score;
    ties in frequency and spend are broken by customer ID to keep those quintiles equal in size.
    """
    buyers = filter_scorable_buyers(metrics)
    buckets = quantile_buckets(
        buyers, MEASURES, SCORE_LEVELS, "customer_id", ["recency_days"], per
    )
    return _with_segment(buyers, buckets, rules).select(
        *([per] if per else []), *RFM_SEGMENTS.columns
    )


def segment_buyers_approximately(
    metrics: DataFrame, rules: Sequence[SegmentRule]
) -> DataFrame:
    """Like ``segment_buyers``, but with approximate quantiles. Equal values always share a score."""
    buyers = filter_scorable_buyers(metrics)
    buckets = approximate_buckets(buyers, MEASURES, SCORE_LEVELS, SKETCH_RANK_ERROR)
    return _with_segment(buyers, buckets, rules).select(*RFM_SEGMENTS.columns)


def segment_purchases(purchases: DataFrame, settings: Settings) -> DataFrame:
    """Compute RFM metrics from purchases, then score and segment the buyers."""
    return segment_buyers(
        materialize(buyer_metrics(purchases, settings.snapshot_date)),
        settings.segment_rules,
    )
