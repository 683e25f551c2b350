"""Tests that the histograms for one tree level match brute-force sums on synthetic binned rows."""

import numpy as np
import pytest

from keepline.models import histograms

BIN_COUNTS = [257, 5, 1, 256, 40, 4, 6]
ROOT_ONLY_TREE = [], np.zeros(1)
TREE = [(0, 0, 100, 1), (2, 4, 9, 3)], np.array([0, 0.3, 0, -0.2, 0.7])


def compute_histogram(bins, labels, sample_masks, bin_counts, **kwargs) -> np.ndarray:
    packed = (
        bins.astype(np.uint16).tobytes(),
        labels.astype(np.uint8).tobytes(),
        sample_masks.astype(np.uint8).tobytes(),
    )
    blocks = (
        histograms.for_next_trees(block, [])
        for block in histograms.as_blocks(iter([packed]))
    )
    bundles = histograms.bundle_inputs(bin_counts)
    return sum(
        histograms.histogram(block, is_first=False, bundles=bundles, **kwargs)
        for block in blocks
    )


@pytest.mark.parametrize(
    "growing, nodes", [(ROOT_ONLY_TREE, [0]), (TREE, [4, 1]), (TREE, [2])]
)
def test_bundled_features_produce_exact_per_feature_sums(growing, nodes):
    rng, num_rows = np.random.default_rng(1), 3_000
    bins = np.array([rng.integers(num_bins, size=num_rows) for num_bins in BIN_COUNTS])
    labels = rng.integers(2, size=num_rows)
    sample_masks = rng.integers(256, size=num_rows)
    leaf_ids = np.where(bins[0] <= 100, 1, np.where(bins[4] <= 9, 3, 4))
    signs = 2 * labels - 1
    quantized_residuals = np.rint(
        4
        * signs
        / (1 + np.exp(2 * signs * TREE[1][leaf_ids]))
        / histograms.RESIDUAL_UNIT
    ).astype(int)

    expected = np.zeros((sum(BIN_COUNTS), len(nodes), 2, 2), int)
    for node_index, node in enumerate(nodes):
        for row in np.flatnonzero(
            (sample_masks & 2 > 0) & ((leaf_ids == node) | (node == 0))
        ):
            expected[
                np.cumsum([0, *BIN_COUNTS[:-1]]) + bins[:, row], node_index, labels[row]
            ] += (1, quantized_residuals[row])
    assert len(histograms.bundle_inputs(BIN_COUNTS)) == 4
    assert np.array_equal(
        compute_histogram(
            bins,
            labels,
            sample_masks,
            BIN_COUNTS,
            recent=[TREE],
            growing=growing,
            nodes=nodes,
        ),
        expected,
    )


def test_max_residuals_in_single_bin_do_not_overflow():
    num_rows = 3 * histograms.MAX_BLOCK_ROWS
    worst_case_tree = ([], np.array([-50.0]))
    input_arrays = np.zeros((1, num_rows)), np.ones(num_rows), np.full(num_rows, 255)
    histogram = compute_histogram(
        *input_arrays, [1], recent=[worst_case_tree], growing=ROOT_ONLY_TREE, nodes=[0]
    )
    assert histogram.tolist() == [[[[0, 0], [num_rows, num_rows * 2**30]]]]
