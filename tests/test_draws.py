"""Tests for per-tree row subsampling in gradient boosting."""

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from keepline.models import draws, histograms


def test_per_tree_sample_masks_are_bit_packed(spark):
    df = spark.range(500, numPartitions=3)
    num_trees = 70
    mask_columns = draws.row_samples(
        GBTClassifier(maxIter=num_trees, seed=-5, subsamplingRate=0.9)
    )
    assert len(mask_columns) == 3

    batches = (
        df.select(F.array(F.lit(0.0)), F.lit(1.0), *mask_columns).toArrow().to_batches()
    )
    packed = (
        tuple(batch.to_pylist()[0].values())
        for batch in histograms.pack_batches(iter(batches), [np.zeros(1)])
    )
    ((_, _, sample_masks, _),) = histograms.as_blocks(packed)
    expected_masks = df.select(
        *(F.rand(tree_index - 4) < 0.9 for tree_index in range(num_trees))
    ).collect()
    assert np.array_equal(
        np.unpackbits(sample_masks, axis=0, bitorder="little")[:num_trees].T,
        expected_masks,
    )
