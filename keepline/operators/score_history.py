"""Backtesting, tier transitions and drift of logged scores. A run is one model's scores for one day."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepline.functions.numeric import money_sum, probability_band, ratio
from keepline.functions.rules import published_probability, risk_tier
from keepline.operators.lookup import Lookup
from keepline.operators.ranking import RangePartitionedOrder
from keepline.settings import Settings
from keepline.sources.scratch import materialize

RUN_KEY = ("model", "scored_on")
UNSCORED = "Unscored"
DRIFT_BANDS = 10
MIN_BAND_SHARE = 0.0001


def backtest_tiers(
    model_scores: DataFrame, purchases: DataFrame, settings: Settings
) -> DataFrame:
    """Count customers with no purchase in the churn window after scoring, per run and risk tier.

    Only runs whose window has closed by the snapshot date are evaluated. Purchases before the first
    run are filtered out, and the rest are pre-aggregated per customer and day, so a skewed key
    contributes at most one row per day to the join.
    """
    window_days = settings.churn_window_days
    eligible_scores = model_scores.filter(
        F.col("scored_on") <= settings.snapshot_date - timedelta(days=window_days)
    )
    first_run_date = (
        eligible_scores.agg(F.min("scored_on")).first()[0] or settings.snapshot_date
    )
    scores = eligible_scores.distinct()
    daily_spend = (
        purchases.filter(
            F.col("transaction_date").between(first_run_date, settings.snapshot_date)
        )
        .groupBy(F.col("customer_id").alias("buyer_id"), "transaction_date")
        .agg(money_sum("amount").alias("spend"))
    )
    in_window = F.datediff("transaction_date", "scored_on").between(1, window_days)
    tier = risk_tier(published_probability("probability"), settings).alias("risk_tier")
    return (
        scores.join(
            daily_spend, (F.col("customer_id") == F.col("buyer_id")) & in_window, "left"
        )
        .groupBy("customer_id", *RUN_KEY, "probability")
        .agg(
            (F.count("buyer_id") == 0).alias("has_lapsed"),
            money_sum("spend").alias("spend"),
        )
        .groupBy(*RUN_KEY, tier)
        .agg(
            F.count("*").alias("customers"),
            F.count_if("has_lapsed").alias("lapsed"),
            ratio(F.count_if("has_lapsed"), F.count("*")).alias("lapse_rate"),
            money_sum("spend").alias("later_spend"),
        )
    )


def tier_transitions(model_scores: DataFrame, settings: Settings) -> DataFrame:
    """Count customers per risk tier transition between consecutive runs of each model.

    Each score is exploded into two rows: the end of one run pair and the start of the next.
    Grouping these by customer joins the runs, keeps customers scored in only one of them and
    deduplicates, all in a single shuffle.
    """
    run_window = Window.partitionBy("model").orderBy("scored_on")
    runs = (
        model_scores.select(*RUN_KEY)
        .distinct()
        .withColumns(
            {
                "previous": F.lag("scored_on").over(run_window),
                "next": F.lead("scored_on").over(run_window),
            }
        )
    )
    probability = F.col("probability")
    null_score = F.lit(None).cast("double")

    def build_side(
        from_column: str, to_column: str, before: Column, after: Column
    ) -> Column:
        run_dates = F.col(from_column).alias("from_day"), F.col(to_column).alias(
            "to_day"
        )
        return F.struct(*run_dates, before.alias("before"), after.alias("after"))

    def tier_expr(side: str) -> Column:
        return F.coalesce(
            risk_tier(published_probability(F.max(side)), settings), F.lit(UNSCORED)
        )

    sides = F.array(
        build_side("previous", "scored_on", null_score, probability),
        build_side("scored_on", "next", probability, null_score),
    )
    run_pair_key = ["model", "from_day", "to_day"]
    return (
        Lookup(materialize(runs), RUN_KEY)
        .join(model_scores)
        .select("customer_id", "model", F.inline(sides))
        .dropna(subset=["from_day", "to_day"])
        .groupBy("customer_id", *run_pair_key)
        .agg(
            tier_expr("before").alias("from_tier"), tier_expr("after").alias("to_tier")
        )
        .groupBy(*run_pair_key, "from_tier", "to_tier")
        .agg(F.count("*").alias("customers"))
    )


def _compare_to_baseline_run(model_scores: DataFrame) -> DataFrame:
    """Count customers per probability in each run (``now``) and in its model's first run (``first``)."""
    counts = materialize(
        model_scores.distinct()
        .groupBy(*RUN_KEY, "probability")
        .agg(F.count("*").alias("accounts"))
    )
    baseline_date = F.min("scored_on").over(Window.partitionBy("model"))
    runs = counts.select(*RUN_KEY).distinct().withColumn("first_day", baseline_date)
    baselines = Lookup(runs, ["model", "first_day"]).join(
        counts.withColumnRenamed("scored_on", "first_day")
    )
    combined = counts.withColumnRenamed("accounts", "now").unionByName(
        baselines.drop("first_day").withColumnRenamed("accounts", "first"),
        allowMissingColumns=True,
    )
    return (
        combined.fillna(0, ["now", "first"])
        .groupBy(*RUN_KEY, "probability")
        .agg(F.sum("now").alias("now"), F.sum("first").alias("first"))
    )


def score_drift(model_scores: DataFrame) -> DataFrame:
    """Measure each run's score drift against its model's first run.

    ``psi`` is the population stability index over ten bands, and ``ks`` the exact
    Kolmogorov-Smirnov statistic.
    """
    counts = materialize(_compare_to_baseline_run(model_scores))
    current_count = F.col("now")
    baseline_count = F.col("first")
    cumulative = RangePartitionedOrder(counts, ["probability"], RUN_KEY).with_sums(
        counts,
        running={"now_below": current_count, "first_below": baseline_count},
        overall={"customers": current_count, "first_size": baseline_count},
    )
    cdf_gap = F.abs(
        ratio("now_below", "customers") - ratio("first_below", "first_size")
    )

    def band_share_expr(count: Column, total_column: str) -> Column:
        return F.greatest(
            ratio(F.sum(count), F.max(total_column)), F.lit(MIN_BAND_SHARE)
        )

    current_share = band_share_expr(current_count, "customers")
    baseline_share = band_share_expr(baseline_count, "first_size")
    bands = cumulative.groupBy(
        *RUN_KEY, probability_band("probability", DRIFT_BANDS)
    ).agg(
        F.sum(current_count).alias("accounts"),
        F.sum(current_count * F.col("probability")).alias("probability_sum"),
        ((current_share - baseline_share) * F.ln(current_share / baseline_share)).alias(
            "instability"
        ),
        F.max(cdf_gap).alias("gap"),
    )
    return bands.groupBy(*RUN_KEY).agg(
        F.sum("accounts").alias("customers"),
        ratio(F.sum("probability_sum"), F.sum("accounts")).alias("mean_probability"),
        F.sum("instability").alias("psi"),
        F.max("gap").alias("ks"),
    )
