"""Cross-validation of decision tree hyperparameters."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepline.models.inputs import LABEL, MODEL_INPUTS
from keepline.models.learners import FittedTrees, fit_decision_trees
from keepline.models.sampling import with_folds
from keepline.operators.evaluation import ScoreDistribution
from keepline.session import run_concurrently
from keepline.settings import TreeSettings
from keepline.sources.scratch import materialize


def _score_validation_rows(
    df: DataFrame, trees: dict[TreeSettings, FittedTrees]
) -> DataFrame:
    """Return one prediction per row and candidate model, computed in a single pass."""
    entries = []
    for index, (params, tree) in enumerate(trees.items()):
        df = tree.score(df, f"candidate_{index}")
        entries.append(
            F.struct(
                F.lit(params.max_depth).alias("max_depth"),
                F.lit(params.min_leaf).alias("min_leaf"),
                F.col(f"candidate_{index}").alias("probability"),
            )
        )
    return df.select("fold", LABEL, F.inline(F.array(*entries)))


def cross_validate_tree(
    train: DataFrame, candidates: Sequence[TreeSettings], num_folds: int, seed: int
) -> DataFrame:
    """Return each candidate's mean, minimum and maximum ROC-AUC over stratified folds.

    ``is_best`` marks the highest mean, with ties going to the simpler tree. MLlib's
    ``CrossValidator`` would neither stratify the folds nor report per-fold metrics.
    """
    df = materialize(
        with_folds(train, num_folds, seed).select(
            "customer_id", "fold", LABEL, *MODEL_INPUTS
        )
    )

    def fit_and_score_fold(fold: int) -> DataFrame:
        trees = fit_decision_trees(df.filter(F.col("fold") != fold), candidates, seed)
        return _score_validation_rows(df.filter(F.col("fold") == fold), trees)

    per_fold = run_concurrently(
        df.sparkSession,
        [partial(fit_and_score_fold, fold) for fold in range(num_folds)],
    )
    predictions = reduce(DataFrame.unionByName, per_fold)

    # Sum in sorted order so that candidates with the same fold results get identical floating-point means.
    auc_sum = F.aggregate(
        F.sort_array(F.collect_list("roc_auc")), F.lit(0.0), lambda acc, auc: acc + auc
    )
    rank_window = Window.orderBy(F.desc("mean_auc"), "max_depth", F.desc("min_leaf"))
    return (
        ScoreDistribution(predictions, ["max_depth", "min_leaf", "fold"])
        .quality()
        .groupBy("max_depth", "min_leaf")
        .agg(
            F.sum("cases").alias("train_rows"),
            (auc_sum / num_folds).alias("mean_auc"),
            F.min("roc_auc").alias("min_auc"),
            F.max("roc_auc").alias("max_auc"),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
