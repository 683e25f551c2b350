"""Gradient boosting for large tables, using cached blocks of binned rows.

``GBTClassifier`` caches new objects for every row and tree, and scans every row at every level.
Here each level is one Spark aggregation over the smaller child of each split; the sibling is
derived by histogram subtraction. Only histograms are collected to the driver, and their size is
bounded by the bin count. Loss, sampling, splits and leaf values match ``GBTClassifier``, and the
result is a standard MLlib model.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.models import draws, histograms
from keepline.models.histograms import TREES_PER_CACHE
from keepline.sources.scratch import create_temporary_folder

MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 2_000_000
# Above this many tasks, histograms are partially aggregated on the executors first.
MAX_DIRECT_RESULTS = 64

_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class _Node:
    """A node's sampled row count, weight, weighted residual and split. The right child is at ``left + 1``."""

    rows: int
    weight: float
    residual: float
    gain: float = -1.0
    input: int = -1
    last_bin: int = -1
    left: int = -1


def _to_routes(tree: Sequence[_Node], tree_weight: float = 1.0) -> histograms.Routes:
    splits = [
        (node_id, node.input, node.last_bin, node.left)
        for node_id, node in enumerate(tree)
        if node.left > 0
    ]
    return splits, tree_weight * np.array([_value(node) for node in tree])


def _value(node: _Node) -> float:
    return node.residual / node.weight if node.rows else 0.0


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, total: float, max_bins: int
) -> np.ndarray:
    """Return the midpoints between adjacent values that give bins of roughly equal weight.

    All midpoints are returned if there are at most ``max_bins`` distinct values. ``total`` is the
    expected sample weight; whatever the nonzero values do not account for is assigned to zero.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := total - weights.sum()) > 0:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    value_weights = np.bincount(inverse, weights)
    steps = np.arange(1, 2 * max_bins)
    nearest = np.searchsorted(
        (value_weights.cumsum() - value_weights / 2)[1:],
        steps * total / max_bins,
        side="right",
    )
    cuts = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[cuts[cuts < len(midpoints)]]


def _split_candidates(
    df: DataFrame, size: int, weight: float, learner: GBTClassifier
) -> list[np.ndarray]:
    """Compute each feature's split thresholds from a sample of about ``maxBins`` squared rows, as MLlib does."""
    fraction = min(learner.getMaxBins() ** 2 / size, 1.0)
    sample = draws.threshold_sample(df, learner, fraction)
    values, weights = (
        sample.select(vector_to_array(learner.getFeaturesCol()), learner.getWeightCol())
        .toArrow()
        .columns
    )
    features = np.stack(values.to_numpy(), axis=1)
    return [
        _compute_thresholds(
            col, weights.to_numpy(), fraction * weight, learner.getMaxBins()
        )
        for col in features
    ]


def _apply_class_weights(
    hist: np.ndarray, class_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count, weight and weighted residual of each histogram cell, summed over both classes."""
    counts = hist[..., 0]
    residuals = hist[..., 1] * histograms.RESIDUAL_UNIT
    return (
        counts.sum(axis=-1),
        counts @ class_weights,
        (residuals * class_weights).sum(axis=-1),
    )


def _grow_tree(
    hist_fn: Callable[..., np.ndarray],
    is_first: bool,
    bin_counts: Sequence[int],
    class_weights: np.ndarray,
    learner: GBTClassifier,
    feature_subsets: Iterator[list[int]],
) -> list[_Node]:
    """Grow one regression tree level by level, choosing the splits that most reduce weighted residual variance."""
    bin_features = np.repeat(np.arange(len(bin_counts)), bin_counts)
    offsets = np.cumsum([0, *bin_counts])

    def build_node(hist: np.ndarray) -> _Node:
        return _Node(
            *(total.item() for total in _apply_class_weights(hist, class_weights))
        )

    level = [(0, hist_fn(growing=([], np.zeros(1)), nodes=[0])[:, 0])]
    tree = [build_node(level[0][1][: bin_counts[0]].sum(axis=0))]
    for depth in range(1, learner.getMaxDepth() + 1):
        siblings = []
        for node_id, hist in reversed(level):
            node = tree[node_id]
            totals = hist[: bin_counts[0]].sum(axis=0)
            if node.rows < 2 or (is_first and not totals[:, 0].all()):
                continue
            left = hist.cumsum(axis=0) - bin_features[:, None, None] * totals
            counts, weights, residuals = _apply_class_weights(
                np.array([left, totals - left]), class_weights
            )
            means = residuals / np.where(counts > 0, weights, 1)
            gains = weights.prod(axis=0) * ((means[0] - means[1]) / node.weight) ** 2
            gains[~np.isin(bin_features, next(feature_subsets))] = 0
            best = int(gains.argmax())
            if gains[best] > learner.getMinInfoGain():
                node.gain, node.input, node.left = (
                    float(gains[best]),
                    int(bin_features[best]),
                    len(tree),
                )
                node.last_bin = best - int(offsets[node.input])
                tree += [build_node(left[best]), build_node(totals - left[best])]
                siblings.append(
                    (
                        *sorted(
                            [node.left, node.left + 1],
                            key=lambda child: tree[child].rows,
                        ),
                        hist,
                    )
                )
        if not siblings or depth == learner.getMaxDepth():
            break
        child_hists = hist_fn(
            growing=_to_routes(tree), nodes=[smaller for smaller, _, _ in siblings]
        )
        level = []
        for i, (smaller, larger, parent_hist) in enumerate(siblings):
            level += sorted(
                [
                    (smaller, child_hists[:, i]),
                    (larger, parent_hist - child_hists[:, i]),
                ]
            )
    return tree


def _aggregate_histograms(blocks: RDD, **level: object) -> np.ndarray:
    depth = 1 if blocks.getNumPartitions() <= MAX_DIRECT_RESULTS else 2
    return blocks.map(partial(histograms.histogram, **level)).treeAggregate(
        0, np.add, np.add, depth
    )


def _to_mllib_model(
    spark: SparkSession,
    learner: GBTClassifier,
    trees: Sequence[tuple[list[_Node], float]],
    thresholds: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Write the trees in MLlib's saved model format and load them, the only way MLlib accepts prebuilt trees.

    Node impurities are unused and left as NaN.
    """

    def to_metadata(class_name: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"uid": learner.uid, "paramMap": params, "defaultParamMap": {}}
            | extra
        )

    def to_row(node_id: int, node: _Node) -> tuple:
        right, bound = (
            (node.left + 1, [float(thresholds[node.input][node.last_bin])])
            if node.left > 0
            else (-1, [])
        )
        impurity_stats = [node.weight, node.residual, math.nan]
        split = (node.input, bound, -1)
        return (
            node_id,
            _value(node),
            math.nan,
            impurity_stats,
            node.rows,
            node.gain,
            node.left,
            right,
            split,
        )

    folder = create_temporary_folder(spark)
    params = {param.name: value for param, value in learner.extractParamMap().items()}
    (folder / "metadata" / "part-00000").write_text(
        to_metadata(
            "classification.GBTClassificationModel",
            params,
            numFeatures=len(thresholds),
            numTrees=len(trees),
        )
    )
    tree_metadata = to_metadata("regression.DecisionTreeRegressionModel", {})
    weights = [
        (tree_id, tree_metadata, tree_weight)
        for tree_id, (_, tree_weight) in enumerate(trees)
    ]
    nodes = [
        (tree_id, to_row(*node))
        for tree_id, (tree, _) in enumerate(trees)
        for node in enumerate(tree)
    ]
    tables = {
        "treesMetadata": (weights, "treeID int, metadata string, weights double"),
        "data": (nodes, _NODES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write.parquet((folder / name).path)
    return GBTClassificationModel.load(folder.path)


def boost(
    learner: GBTClassifier, df: DataFrame, class_weights: Sequence[int]
) -> GBTClassificationModel:
    """Fit the equivalent of ``learner.fit(df)`` on cached blocks.

    ``df`` must be checkpointed and weighted by ``class_weights`` for labels 0 and 1. After executor
    loss, missing blocks are recomputed from ``df`` and the trees fitted so far.
    """
    spark = df.sparkSession
    weights = np.array(class_weights, float)
    num_rows, total_weight = df.agg(F.count("*"), F.sum(learner.getWeightCol())).first()
    thresholds = _split_candidates(df, num_rows, total_weight, learner)
    bin_counts = [len(bounds) + 1 for bounds in thresholds]
    cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        cores * math.ceil(num_rows / (cores * MAX_ROWS_PER_TASK)),
        math.ceil(num_rows / MIN_ROWS_PER_TASK),
    )
    # The lambda stops codegen from fusing all sampling expressions into one method too large for the JVM to compile.
    features = F.transform(
        vector_to_array(learner.getFeaturesCol()), lambda value: value
    ).alias("inputs")
    blocks = (
        df.select(features, learner.getLabelCol(), *draws.row_samples(learner))
        .mapInArrow(
            lambda batches: histograms.pack_batches(batches, thresholds),
            histograms.PACKED_SCHEMA,
        )
        .repartition(num_tasks)
        .rdd.mapPartitions(histograms.as_blocks)
    )

    # Margins accumulate from a periodically updated base RDD, which limits both recomputation and lineage length.
    trees_per_base = TREES_PER_CACHE * math.ceil(
        math.sqrt(learner.getMaxIter() / TREES_PER_CACHE)
    )
    bundles = histograms.bundle_inputs(bin_counts)
    trees = []
    routes = []
    base_rdds = [blocks.persist(_STORAGE)]
    cached = []
    try:
        for tree_id in range(learner.getMaxIter()):
            if tree_id % TREES_PER_CACHE == 0:
                if cached:
                    cached.pop().unpersist()
                if len(base_rdds) > 1:
                    base_rdds.pop(0).unpersist()
                if tree_id and tree_id % trees_per_base == 0:
                    update_base = partial(
                        histograms.after_trees, trees=routes[-trees_per_base:]
                    )
                    base_rdds.append(base_rdds[-1].map(update_base).persist(_STORAGE))
                update_margins = partial(
                    histograms.for_next_trees,
                    trees=routes[tree_id - tree_id % trees_per_base :],
                )
                cached.append(base_rdds[-1].map(update_margins).persist(_STORAGE))
            is_first, recent = (
                tree_id == 0,
                routes[tree_id - tree_id % TREES_PER_CACHE :],
            )
            hist_fn = partial(
                _aggregate_histograms,
                cached[-1],
                is_first=is_first,
                recent=recent,
                bundles=bundles,
            )
            feature_subsets = draws.input_samples(
                spark, learner, tree_id, len(bin_counts)
            )
            tree = _grow_tree(
                hist_fn, is_first, bin_counts, weights, learner, feature_subsets
            )
            trees.append((tree, 1.0 if is_first else learner.getStepSize()))
            routes.append(_to_routes(*trees[-1]))
    finally:
        for rdd in base_rdds + cached:
            rdd.unpersist()
    return _to_mllib_model(spark, learner, trees, thresholds)
