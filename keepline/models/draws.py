"""Row and feature sampling for boosting, seeded like ``GBTClassifier`` so the same seed gives the same model."""

import math
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TREES_PER_WORD = 32


def row_samples(learner: GBTClassifier) -> list[Column]:
    """Build bitmask columns marking which trees sample each row. Results depend on partitioning and row order."""
    seed = learner.getSeed()
    rate = learner.getSubsamplingRate()
    tree_ids = range(learner.getMaxIter())
    bits = [
        f"shiftleft(int(rand({seed + tree_id + 1}) < {rate}D), {tree_id % TREES_PER_WORD})"
        for tree_id in tree_ids
    ]
    offsets = tree_ids[::TREES_PER_WORD]
    return [
        F.expr(" | ".join(bits[offset : offset + TREES_PER_WORD])).alias(
            f"trees_{offset}"
        )
        for offset in offsets
    ]


def input_samples(
    spark: SparkSession, learner: GBTClassifier, tree_id: int, inputs: int
) -> Iterator[list[int]]:
    """Yield the candidate feature indices for each successive node of a tree, using reservoir sampling."""
    seed_rng = spark._jvm.java.util.Random(learner.getSeed() + tree_id)
    rng_class = _get_rng_class(spark)
    subset_size = math.ceil(float(learner.getFeatureSubsetStrategy()) * inputs)
    while True:
        reservoir = list(range(subset_size))
        rng = rng_class(seed_rng.nextLong())
        for feature in range(subset_size, inputs):
            if (slot := int(rng.nextDouble() * (feature + 1))) < subset_size:
                reservoir[slot] = feature
        yield reservoir


def threshold_sample(
    df: DataFrame, learner: GBTClassifier, fraction: float
) -> DataFrame:
    """Sample the rows used to compute bin thresholds."""
    if fraction >= 1:
        return df
    spark = df.sparkSession
    sampled_rdd = df._jdf.javaRDD().sample(
        False, fraction, _get_rng_class(spark)(learner.getSeed()).nextInt()
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _get_rng_class(spark: SparkSession):
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom
