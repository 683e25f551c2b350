"""MLlib-based churn learners: a class-balanced decision tree and gradient-boosted trees."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from threading import Lock

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.functions.numeric import clamp
from keepline.models.boosting import boost
from keepline.models.inputs import LABEL, MODEL_INPUTS
from keepline.models.margins import Margin, build_batch_margin
from keepline.models.sampling import (
    ClassSizes,
    balanced_weights,
    boosting_weights,
    class_sizes,
    require_both_classes,
)
from keepline.session import run_concurrently
from keepline.settings import (
    BOOSTED_TREES,
    DECISION_TREE,
    BoostingSettings,
    Settings,
    TreeSettings,
)
from keepline.sources.scratch import checkpoint

# MLlib trees do not accept nulls. A sentinel below every real value lets a split isolate missing values.
MISSING = -1e30
SPLIT_CANDIDATES = 256
# Gains below this are floating-point noise and would produce uninformative splits.
MIN_INFO_GAIN = 1e-12
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000
DEFAULT_NUM_TASKS = 64
# Below this row count, training time is dominated by many short jobs, which start faster without Python workers.
BLOCK_BOOSTING_ROWS = 200_000

MODEL_CLASSES = {
    DECISION_TREE: DecisionTreeRegressionModel,
    BOOSTED_TREES: GBTClassificationModel,
}

_VECTOR = "_inputs"
_PREDICTION = "_prediction"
_PROBABILITIES = "_probabilities"
_COMMON_PARAMETERS = {
    "featuresCol": _VECTOR,
    "labelCol": "label",
    "weightCol": "weight",
    "predictionCol": _PREDICTION,
    "maxBins": SPLIT_CANDIDATES,
    "minInfoGain": MIN_INFO_GAIN,
}


def build_feature_array(inputs: Sequence[str]) -> Column:
    """Assemble the input columns into an array of doubles, replacing null and NaN with ``MISSING``."""
    filled = (f"coalesce(nanvl(double(`{name}`), NULL), {MISSING})" for name in inputs)
    return F.expr(f"array({', '.join(filled)})")


@dataclass(frozen=True)
class FittedTrees:
    """A fitted model with its name and ordered input columns.

    Boosted trees fitted on a large table also have a ``margin`` UDF for vectorized scoring.
    """

    name: str
    inputs: tuple[str, ...]
    model: DecisionTreeRegressionModel | GBTClassificationModel
    margin: Margin | None = None

    def _transform(self, rows: DataFrame, params: dict | None = None) -> DataFrame:
        return self.model.transform(
            rows.withColumn(_VECTOR, array_to_vector(build_feature_array(self.inputs))),
            params,
        )

    def score(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add the unrounded probability of the positive class."""
        if self.margin is not None:
            probability = 1 / (
                1 + F.exp(-2 * self.margin(build_feature_array(self.inputs)))
            )
            return rows.select(*rows.columns, probability.alias(output))
        if self.name == BOOSTED_TREES:
            probability = vector_to_array(F.col(_PROBABILITIES))[1]
        else:
            probability = clamp(F.col(_PREDICTION), 0.0, 1.0)
        return self._transform(rows).select(*rows.columns, probability.alias(output))

    def with_leaf(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``leaf`` index in the decision tree, numbered from left to right."""
        predictions = self._transform(rows, {self.model.leafCol: "leaf"})
        return predictions.select(*rows.columns, F.col("leaf").cast("int"))

    def importances(self) -> list[tuple[str, float]]:
        """Return feature importances (fraction of total split gain) in descending order."""
        importances = zip(self.inputs, self.model.featureImportances.toArray().tolist())
        return sorted(importances, key=lambda item: (-item[1], item[0]))


class _TrainingData:
    """Training data shared across fits, counted once and checkpointed once per class weight ratio."""

    def __init__(self, rows: DataFrame, inputs: Sequence[str], label: str):
        self._rows = rows
        self._label = label
        self.inputs = tuple(inputs)
        self._sizes = class_sizes(rows, label)
        require_both_classes(self._sizes, 1, "training")
        self.size = sum(self._sizes.values())
        self._vectors: dict[tuple[int, int], DataFrame] = {}
        self._laying_out = Lock()

    def weighted(
        self, weight_fn: Callable[[ClassSizes], dict[int, Fraction]]
    ) -> tuple[DataFrame, tuple[int, int]]:
        """Return the weighted feature vectors and the class weights for labels 0 and 1.

        Only the ratio of the class weights affects a tree. Integer weights sum exactly, so leaves
        with the same churn rate get identical probabilities.
        """
        weights_by_label = weight_fn(self._sizes)
        weights = (weights_by_label[0] / weights_by_label[1]).as_integer_ratio()
        with self._laying_out:
            if weights not in self._vectors:
                self._vectors[weights] = self._lay_out(*weights)
        return self._vectors[weights], weights

    def _lay_out(self, negative_weight: int, positive_weight: int) -> DataFrame:
        """Checkpoint weighted feature vectors, partitioned and sorted by customer ID independently of the cluster.

        MLlib samples per partition, so a seed only reproduces a model if the layout is deterministic.
        """
        size, label = self.size, F.col(self._label)
        num_tasks = max(
            min(DEFAULT_NUM_TASKS, math.ceil(size / MIN_ROWS_PER_TASK)),
            math.ceil(size / MAX_ROWS_PER_TASK),
            2,
        )
        return checkpoint(
            self._rows.select("customer_id", label, *self.inputs)
            .repartition(num_tasks, "customer_id")
            .sortWithinPartitions("customer_id")
            .select(
                array_to_vector(build_feature_array(self.inputs)).alias(_VECTOR),
                label.cast("double").alias("label"),
                F.when(label == 1, float(positive_weight))
                .otherwise(float(negative_weight))
                .alias("weight"),
            )
        )


def _train_decision_tree(
    rows: _TrainingData, limits: TreeSettings, seed: int
) -> FittedTrees:
    learner = DecisionTreeRegressor(
        maxDepth=limits.max_depth,
        minInstancesPerNode=limits.min_leaf,
        seed=seed,
        **_COMMON_PARAMETERS,
    )
    train_df, _ = rows.weighted(balanced_weights)
    return FittedTrees(DECISION_TREE, rows.inputs, learner.fit(train_df))


def _train_boosted_trees(
    rows: _TrainingData, boosting: BoostingSettings, seed: int
) -> FittedTrees:
    learner = GBTClassifier(
        maxIter=boosting.trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.learning_rate,
        subsamplingRate=boosting.row_share,
        featureSubsetStrategy=str(float(boosting.input_share)),
        seed=seed,
        **_COMMON_PARAMETERS,
    ).setProbabilityCol(_PROBABILITIES)
    train_df, weights = rows.weighted(boosting_weights)
    if rows.size < BLOCK_BOOSTING_ROWS:
        return FittedTrees(BOOSTED_TREES, rows.inputs, learner.fit(train_df))
    model = boost(learner, train_df, weights)
    return FittedTrees(
        BOOSTED_TREES,
        rows.inputs,
        model,
        build_batch_margin(train_df.sparkSession, model),
    )


def fit_decision_trees(
    rows: DataFrame,
    candidates: Sequence[TreeSettings],
    seed: int,
    inputs: Sequence[str] = MODEL_INPUTS,
    label: str = LABEL,
) -> dict[TreeSettings, FittedTrees]:
    """Fit a class-balanced Gini tree per candidate; each leaf predicts its weighted positive rate.

    The trees are trained as regressors. The variance of a 0/1 label is half its Gini impurity, so
    the splits are the same, but MLlib's classifier would prune sibling leaves that predict the
    same class and lose the difference between a 55% and a 95% risk.
    """
    training_data = _TrainingData(rows, inputs, label)
    return {
        limits: _train_decision_tree(training_data, limits, seed)
        for limits in candidates
    }


def fit_decision_tree(
    rows: DataFrame,
    limits: TreeSettings,
    seed: int,
    inputs: Sequence[str] = MODEL_INPUTS,
    label: str = LABEL,
) -> FittedTrees:
    """Fit a decision tree for one set of hyperparameters. See ``fit_decision_trees``."""
    return fit_decision_trees(rows, [limits], seed, inputs, label)[limits]


def fit_boosted_trees(
    rows: DataFrame,
    boosting: BoostingSettings,
    seed: int,
    inputs: Sequence[str] = MODEL_INPUTS,
    label: str = LABEL,
) -> FittedTrees:
    """Fit gradient-boosted trees with log loss, weighting positives to balance the classes.

    With ``BLOCK_BOOSTING_ROWS`` or more rows, ``boost`` reproduces MLlib's algorithm and sampling at
    a fraction of the cost per row. Both paths recover from executor loss without restarting the fit.
    """
    return _train_boosted_trees(_TrainingData(rows, inputs, label), boosting, seed)


def fit_both_learners(rows: DataFrame, settings: Settings) -> list[FittedTrees]:
    """Fit the decision tree and the boosted trees concurrently, preparing the training data only once."""
    training_data = _TrainingData(rows, MODEL_INPUTS, LABEL)
    fit_fns = [
        partial(_train_decision_tree, training_data, settings.tree, settings.seed),
        partial(_train_boosted_trees, training_data, settings.boosting, settings.seed),
    ]
    return run_concurrently(rows.sparkSession, fit_fns)
