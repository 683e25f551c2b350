"""Vectorized scoring of large tables with boosted trees.

MLlib traverses every tree one row at a time. Here each split is a single comparison over a column of the batch.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F

from keepline.models import histograms
from keepline.sources.scratch import create_temporary_folder

# Maps a feature array to the weighted sum of tree predictions, which is half the log-odds.
Margin = Callable[[Column], Column]


def read_model_nodes(
    spark: SparkSession, model: DecisionTreeRegressionModel | GBTClassificationModel
) -> list[Row]:
    """Save the model and collect its nodes, which MLlib exposes no other way. Max depth bounds the result size."""
    model_folder = create_temporary_folder(spark) / "trees"
    model.save(model_folder.path)
    return spark.read.parquet((model_folder / "data").path).collect()


def _build_routes(
    nodes: Mapping[int, Row], thresholds: Sequence[np.ndarray], tree_weight: float
) -> histograms.Routes:
    level_order, splits = [nodes[0]], []
    for i, node in enumerate(level_order):
        if node.leftChild >= 0:
            feature, (threshold,) = (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold,
            )
            splits.append(
                (
                    i,
                    feature,
                    int(thresholds[feature].searchsorted(threshold)),
                    len(level_order),
                )
            )
            level_order += [nodes[node.leftChild], nodes[node.rightChild]]
    return splits, tree_weight * np.array([node.prediction for node in level_order])


def build_batch_margin(spark: SparkSession, model: GBTClassificationModel) -> Margin:
    """Build an Arrow UDF that computes the model's margin. It matches MLlib except for summation order."""
    nodes = defaultdict(dict)
    bounds = defaultdict(list)
    for row in read_model_nodes(spark, model):
        nodes[row.treeID][row.nodeData.id] = row.nodeData
        bounds[
            row.nodeData.split.featureIndex
        ] += row.nodeData.split.leftCategoriesOrThreshold
    thresholds = [np.unique(bounds[feature]) for feature in range(model.numFeatures)]
    trees = [
        _build_routes(nodes[tree_id], thresholds, weight)
        for tree_id, weight in enumerate(model.treeWeights)
    ]
    return F.arrow_udf(
        lambda inputs: histograms.margins(inputs, thresholds, trees), "double"
    )
