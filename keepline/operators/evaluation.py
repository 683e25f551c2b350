"""Binary classification metrics for churn predictions.

A predictions DataFrame has one row per scored customer, with ``probability`` and the label ``churned``.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepline.functions.numeric import (
    POINTS_PER_UNIT,
    coalesce_zero,
    probability_band,
    probability_points,
    ratio,
    round_half_even,
)
from keepline.functions.ranges import with_range_index
from keepline.functions.rules import predicts_churn
from keepline.operators.lookup import Lookup
from keepline.operators.quantiles import rank_to_bucket
from keepline.operators.ranking import RangePartitionedOrder
from keepline.settings import BOOSTED_TREES
from keepline.sources.scratch import materialize

METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")
METRIC_DECIMALS = 4

# The (actual, predicted) labels of each confusion matrix cell.
CONFUSION_LABELS = {
    "tn": ("Retained", "Retained"),
    "fp": ("Retained", "Churned"),
    "fn": ("Churned", "Retained"),
    "tp": ("Churned", "Churned"),
}


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("churned") == 1).alias("positives"),
        F.count_if(F.col("churned") == 0).alias("negatives"),
    ]


def _pair_fraction(half_pairs_per_negative: Column) -> Column:
    """Aggregate half-pair counts into a fraction of all positive-negative pairs, or null if there are none.

    Pairs are counted as decimals because a few billion predictions would overflow a bigint.
    """
    negatives = F.col("negatives").cast("decimal(18,0)")
    return ratio(
        F.sum(negatives * half_pairs_per_negative),
        F.sum(negatives) * F.sum("positives") * 2,
    )


def _area_under_curve() -> Column:
    """Build the ROC-AUC aggregate: the fraction of concordant positive-negative pairs, with ties counting half."""
    return _pair_fraction(F.col("tp") * 2 - F.col("positives"))


class ScoreDistribution:
    """Predictions aggregated into class counts per group and distinct probability.

    All threshold metrics are derived from cumulative sums of these counts. This avoids a pairwise
    join of customers and collapses tied probabilities into a single row.
    """

    def __init__(self, predictions: DataFrame, by: Sequence[str]):
        self._by = list(by)
        self._counts = materialize(
            predictions.groupBy(*by, "probability").agg(*_class_counts())
        )
        self._descending = RangePartitionedOrder(
            self._counts, [-F.col("probability")], by
        )

    def _at_thresholds(self, **lead_columns: Column) -> DataFrame:
        """Add the positives (``tp``) and negatives (``fp``) at or above each probability, plus class totals."""
        positives = F.col("positives")
        negatives = F.col("negatives")
        return self._descending.with_sums(
            self._counts,
            running={"tp": positives, "fp": negatives},
            overall={"all_positives": positives, "all_negatives": negatives},
            following=lead_columns,
        )

    def quality(self) -> DataFrame:
        """Return ``cases``, ``churners``, confusion matrix counts and unrounded ``METRICS`` for each group."""
        predicted_label = predicts_churn("probability").cast("int")
        counts = (
            self._at_thresholds()
            .groupBy(*self._by)
            .agg(
                F.sum(F.col("positives") + F.col("negatives")).alias("cases"),
                F.sum("positives").alias("churners"),
                F.sum(F.col("positives") * predicted_label).alias("tp"),
                F.sum(F.col("negatives") * predicted_label).alias("fp"),
                _area_under_curve().alias("roc_auc"),
            )
        )
        cases, churners, tp, fp = map(F.col, ("cases", "churners", "tp", "fp"))
        tn = cases - churners - fp
        return counts.withColumns(
            {
                "fn": churners - tp,
                "tn": tn,
                "accuracy": ratio(tp + tn, cases),
                "precision": coalesce_zero(ratio(tp, tp + fp)),
                "recall": coalesce_zero(ratio(tp, churners)),
                "f1_score": coalesce_zero(ratio(tp * 2, tp + fp + churners)),
            }
        )

    def roc_points(self, keep_all: bool = False) -> DataFrame:
        """Return each group's ROC curve, from the origin (``point_no`` 0) to the lowest threshold.

        Unless ``keep_all`` is set, points halfway between their neighbours are dropped, as they
        do not affect the plotted curve.
        """
        step = F.struct("positives", "negatives")
        is_first = (F.col("tp") == F.col("positives")) & (
            F.col("fp") == F.col("negatives")
        )
        should_keep = F.lit(keep_all) | is_first | ~step.eqNullSafe(F.col("next_step"))
        points = materialize(
            self._at_thresholds(next_step=step).filter(should_keep).drop("next_step")
        )

        is_origin, zero = F.col("is_origin"), F.lit(0)
        origin_values = {
            "probability": F.lit(None),
            "tp": zero,
            "fp": zero,
            "point_no": zero,
        }
        ranked = self._descending.with_rank(points, "point_no")
        ranked = ranked.withColumn(
            "is_origin", F.explode(F.array_distinct(F.array(is_first, F.lit(False))))
        )
        values = {
            name: F.when(is_origin, value).otherwise(F.col(name))
            for name, value in origin_values.items()
        }
        return ranked.withColumns(values).select(
            *self._by,
            "point_no",
            F.col("probability").alias("threshold"),
            "tp",
            "fp",
            ratio("tp", "all_positives").alias("tpr"),
            ratio("fp", "all_negatives").alias("fpr"),
        )


def compare_models(metrics: DataFrame) -> DataFrame:
    """Round each model's metrics and flag the highest ROC-AUC, with ties going to boosted trees."""
    rounded = metrics.withColumns(
        {name: round_half_even(name, METRIC_DECIMALS) for name in METRICS}
    )
    rank_window = Window.orderBy(
        F.desc_nulls_last("roc_auc"), F.col("model") != BOOSTED_TREES, "model"
    )
    return rounded.withColumn("is_winner", F.row_number().over(rank_window) == 1)


def build_confusion_matrix(comparison: DataFrame) -> DataFrame:
    """Return the best model's confusion matrix as four rows, including zero counts."""
    cells = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("customers"),
        )
        for name, (actual, predicted) in CONFUSION_LABELS.items()
    )
    return comparison.filter("is_winner").select("model", F.inline(F.array(*cells)))


def approximate_auc(
    predictions: DataFrame, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Return ``cases``, ``churners`` and a ``roc_auc`` accurate to within ``tolerance`` for each group.

    Each group is binned at the approximate quantiles of its negative-class scores, so only a small
    histogram is shuffled. A value on a bin edge gets its own bin. Every other bin holds less than
    ``2 * tolerance`` of the negatives, and pairs within a bin count half, which bounds the error.
    """
    if not 0 < tolerance <= 0.5:
        raise ValueError(
            f"the tolerance must be above 0 and at most 0.5, not {tolerance}"
        )
    num_bins = ceil(1 / tolerance)
    probability = F.col("probability")
    predictions = materialize(predictions.select(*by, "probability", "churned"))
    quantile_levels = F.expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins))})"
    )
    quantiles = F.percentile_approx(
        F.when(F.col("churned") == 0, probability), quantile_levels, 8 * num_bins
    )
    bin_edges = materialize(predictions.groupBy(*by).agg(quantiles.alias("cuts")))
    binned = with_range_index(
        Lookup(bin_edges, by).join(predictions),
        "band",
        probability,
        F.col("cuts"),
        num_bins,
    )
    descending_window = Window.partitionBy(*by).orderBy(
        F.desc("band"), F.desc("is_on_cut")
    )
    return (
        binned.groupBy(
            *by,
            "band",
            probability.eqNullSafe(F.get("cuts", "band")).alias("is_on_cut"),
        )
        .agg(*_class_counts())
        .withColumn("tp", F.sum("positives").over(descending_window))
        .groupBy(*by)
        .agg(
            F.sum(F.col("positives") + F.col("negatives")).alias("cases"),
            F.sum("positives").alias("churners"),
            _area_under_curve().alias("roc_auc"),
        )
    )


def quality_by_slice(predictions: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each model's metrics for every value of each column in ``dimensions``."""
    sliced = predictions.unpivot(
        ["model", "probability", "churned"],
        list(dimensions),
        "dimension",
        "slice_value",
    )
    return ScoreDistribution(sliced, ["model", "dimension", "slice_value"]).quality()


def gains_by_decile(predictions: DataFrame) -> DataFrame:
    """Return the churner count, lift and cumulative gain per model and score decile."""
    predictions = materialize(
        predictions.select("model", "customer_id", "probability", "churned")
    )
    order = RangePartitionedOrder(
        predictions, [-F.col("probability"), "customer_id"], ["model"]
    )
    ranked = order.with_sums(
        predictions, running={"rank": F.lit(1)}, overall={"size": F.lit(1)}
    )
    deciles = ranked.groupBy(
        "model", rank_to_bucket(F.col("rank"), F.col("size"), 10).alias("decile")
    ).agg(F.count("*").alias("customers"), F.sum("churned").alias("churners"))
    model_window = Window.partitionBy("model")
    total_churners = F.sum("churners").over(model_window)
    return deciles.withColumns(
        {
            "lift": ratio(
                ratio("churners", "customers"),
                ratio(total_churners, F.sum("customers").over(model_window)),
            ),
            "captured": ratio(
                F.sum("churners").over(model_window.orderBy("decile")), total_churners
            ),
        }
    )


def calibration_table(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the mean prediction, observed churn rate and Brier score per model and probability bin."""
    error = F.col("probability") - F.col("churned")
    return predictions.groupBy(
        "model", probability_band("probability", num_bins).alias("band")
    ).agg(
        F.count("*").alias("customers"),
        F.avg("probability").alias("mean_probability"),
        F.avg("churned").alias("churn_rate"),
        F.avg(error * error).alias("brier"),
    )


def threshold_sweep(customers: DataFrame) -> DataFrame:
    """Compute flagged totals, precision and recall at each ``churn_probability`` threshold from 1% to 99%.

    Customers are aggregated by whole percent first, so the cumulative sums cover only 101 rows.
    """
    percent = F.floor(
        probability_points("churn_probability") / (POINTS_PER_UNIT // 100)
    ).cast("int")
    totals_by_percent = (
        customers.filter(F.col("churn_probability").isNotNull())
        .groupBy(percent.alias("cutoff_pct"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("churned").alias("churners"),
            F.sum("monetary").alias("revenue"),
        )
    )
    thresholds = customers.sparkSession.range(0, 101, numPartitions=1)
    descending_window = Window.orderBy(F.desc("cutoff_pct"))
    return (
        thresholds.select(F.col("id").cast("int").alias("cutoff_pct"))
        .join(totals_by_percent, "cutoff_pct", "left")
        .select(
            "cutoff_pct",
            coalesce_zero(F.sum("customers").over(descending_window)).alias("flagged"),
            coalesce_zero(F.sum("churners").over(descending_window)).alias(
                "flagged_churners"
            ),
            coalesce_zero(F.sum("revenue").over(descending_window)).alias(
                "flagged_revenue"
            ),
            F.sum("churners").over(Window.partitionBy()).alias("all_churners"),
        )
        .filter(F.col("cutoff_pct").between(1, 99))
        .withColumns(
            {
                "precision": coalesce_zero(ratio("flagged_churners", "flagged")),
                "recall": coalesce_zero(ratio("flagged_churners", "all_churners")),
            }
        )
        .drop("all_churners")
    )


def isotonic_calibration(customers: DataFrame) -> DataFrame:
    """Calibrate ``churn_probability`` against the observed churn rate using isotonic regression.

    Published probabilities have four decimal places, so the fit uses at most 10,001 weighted points.
    """
    points = materialize(
        customers.filter(F.col("churn_probability").isNotNull())
        .groupBy("churn_probability")
        .agg(F.count("*").alias("customers"), F.sum("churned").alias("churners"))
    )
    model = IsotonicRegression(
        featuresCol="churn_probability",
        labelCol="churn_rate",
        weightCol="customers",
        predictionCol="calibrated",
    ).fit(points.withColumn("churn_rate", ratio("churners", "customers")))
    return model.transform(points)
