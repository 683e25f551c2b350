"""Executor-side histograms for one level of a boosted tree: residuals aggregated by node, feature and bin."""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_SCHEMA = "bins binary, labels binary, samples binary"
_PACKED_TYPES = np.uint16, np.uint8, np.uint8
BATCHES_PER_BLOCK = 8
# Tasks apply the latest trees on the fly. Margins are re-cached once per byte of the sampling mask.
TREES_PER_CACHE = 8
# Residuals are summed as integer multiples of this unit (fixed point), so totals do not depend on partitioning.
RESIDUAL_UNIT = 2.0**-28
# Each 64-bit accumulator packs a row count into the high bits and a sum of absolute residuals
# (at most 2**30 units each) into the low bits.
_SUM_BITS = 47
MAX_BLOCK_ROWS = 2 ** (64 - _SUM_BITS) - 1
# Features are bundled as long as their joint histogram fits in the CPU cache.
MAX_JOINT_BINS = 2048

# (bins per feature, labels, sampling masks with one bit per tree, margins), with rows on the last axis.
Block = tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray | float]
# Splits as (node, feature, last left bin, left child), parents first, and each node's contribution to the margin.
Routes = tuple[list[tuple[int, int, int, int]], np.ndarray]


def pack_batches(
    batches: Iterator[pa.RecordBatch], thresholds: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into a single row of binned features, labels and sampling mask bytes."""
    for batch in batches:
        features = batch.column(0).flatten().to_numpy().reshape(-1, len(thresholds)).T
        labels, *masks = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]
        )
        bins = np.array(
            [
                np.searchsorted(bounds, values)
                for bounds, values in zip(thresholds, features)
            ],
            np.uint16,
        )
        arrays = (
            bins,
            labels.astype(np.uint8),
            np.stack(masks, axis=1, dtype="<i4").view(np.uint8).T,
        )
        yield pa.record_batch(
            [[arr.tobytes()] for arr in arrays], ["bins", "labels", "samples"]
        )


def as_blocks(packed: Iterator[tuple[bytes, bytes, bytes]]) -> Iterator[Block]:
    """Merge packed batches into blocks sized to amortize NumPy call overhead without overflowing an accumulator."""
    while rows := list(islice(packed, BATCHES_PER_BLOCK)):
        arrays = (
            [
                np.frombuffer(*pair).reshape(-1, len(row[1]))
                for pair in zip(row, _PACKED_TYPES)
            ]
            for row in rows
        )
        merged = [np.hstack(chunks) for chunks in zip(*arrays)]
        num_blocks = math.ceil(merged[0].shape[1] / MAX_BLOCK_ROWS)
        for bins, (labels,), masks in zip(
            *(np.array_split(arr, num_blocks, axis=1) for arr in merged)
        ):
            yield [
                col.astype(np.min_scalar_type(col.max())) for col in bins
            ], labels, masks, 0.0


def _nodes_reached(bins: Sequence[np.ndarray], tree: Routes) -> np.ndarray:
    splits, values = tree
    leaf_ids = dict(
        enumerate(
            np.arange(len(values), dtype=np.min_scalar_type(len(values)))[:, None]
        )
    )
    for node, feature, last_bin, left in reversed(splits):
        left_ids = leaf_ids.pop(left)
        right_ids = leaf_ids.pop(left + 1)
        leaf_ids[node] = (bins[feature] > last_bin).view(np.uint8) * (
            right_ids - left_ids
        )
        leaf_ids[node] += left_ids
    return leaf_ids[0] if splits else leaf_ids[0].repeat(len(bins[0]))


def _sum_tree_predictions(
    trees: Sequence[Routes], bins: Sequence[np.ndarray], start: np.ndarray | float
) -> np.ndarray:
    margin = np.full(len(bins[0]), start)
    for tree in trees:
        margin += tree[1].take(_nodes_reached(bins, tree), mode="wrap")
    return margin


def margins(
    inputs: pa.ListArray, thresholds: Sequence[np.ndarray], trees: Sequence[Routes]
) -> pa.Array:
    """Return the sum of tree predictions for each feature array."""
    columns = zip(
        thresholds, inputs.flatten().to_numpy().reshape(-1, len(thresholds)).T
    )
    bins = [
        np.searchsorted(bounds, values).astype(np.min_scalar_type(len(bounds)))
        for bounds, values in columns
    ]
    return pa.array(_sum_tree_predictions(trees, bins, 0.0))


def after_trees(block: Block, trees: Sequence[Routes]) -> Block:
    """Return a new block with the trees' predictions added to its margins and their sampling bits dropped."""
    bins, labels, masks, margin = block
    return (
        bins,
        labels,
        masks[len(trees) // TREES_PER_CACHE :],
        _sum_tree_predictions(trees, bins, margin),
    )


def for_next_trees(block: Block, trees: Sequence[Routes]) -> Block:
    """Apply ``after_trees`` and keep only the sampling mask byte needed by the next trees."""
    bins, labels, masks, margin = after_trees(block, trees)
    return bins, labels, masks[0], margin


def bundle_inputs(bin_counts: Sequence[int]) -> list[dict[int, int]]:
    """Bundle features for single-pass aggregation. Each bundle maps feature index to bin count, largest last."""
    bundles: list[dict[int, int]] = []
    for feature, num_bins in sorted(enumerate(bin_counts), key=lambda item: -item[1]):
        candidates = [
            bundle
            for bundle in bundles
            if math.prod(bundle.values()) * num_bins <= MAX_JOINT_BINS
        ]
        if candidates and num_bins > 1:
            candidates[0][feature] = num_bins
        else:
            bundles.append({feature: num_bins})
    return [dict(reversed(bundle.items())) for bundle in bundles]


def _bundle_histograms(
    bins: Sequence[np.ndarray],
    groups: np.ndarray,
    num_groups: int,
    stats: np.ndarray,
    bundle: dict[int, int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each feature's index and ``[group, bin]`` totals by marginalizing the bundle's joint histogram."""
    joint_hist = np.zeros((num_groups, *bundle.values()), np.uint64)
    flat_indices = groups.astype(np.min_scalar_type(joint_hist.size))
    for feature, num_bins in bundle.items():
        flat_indices *= num_bins
        flat_indices += bins[feature]
    np.add.at(joint_hist.reshape(-1), flat_indices.astype(np.intp), stats)
    for feature, num_bins in bundle.items():
        yield feature, joint_hist.reshape(num_groups, num_bins, -1).sum(axis=2)
        joint_hist = joint_hist.sum(axis=1)


def histogram(
    block: Block,
    is_first: bool,
    recent: Sequence[Routes],
    growing: Routes,
    nodes: Sequence[int],
    bundles: Sequence[dict[int, int]],
) -> np.ndarray:
    """Compute the histogram of sampled rows in the given nodes of the ``growing`` tree.

    The result is indexed ``[bin, node, class, (row count, residual units)]``, with the bins of all
    features concatenated. ``block`` comes from ``for_next_trees``, and ``recent`` holds the trees
    completed since then. The first tree is fitted to labels encoded as -1 and 1.
    """
    bins, labels, masks, margin = block
    is_sampled, groups, num_groups = (
        masks & (1 << len(recent)) > 0,
        labels,
        2 * len(nodes),
    )
    # Nearly all rows contribute at the root, so zeroing unsampled rows is cheaper than filtering.
    is_root = not growing[0]
    if not is_root:
        leaf_ids = _nodes_reached(bins, growing)
        rows = np.flatnonzero(
            np.logical_or.reduce([leaf_ids == node for node in nodes]) & is_sampled
        )
        *bins, labels, margin, leaf_ids = (
            arr.take(rows, mode="wrap") for arr in (*bins, labels, margin, leaf_ids)
        )
        group_offsets = np.zeros(len(growing[1]), np.min_scalar_type(num_groups))
        group_offsets[list(nodes)] = range(0, num_groups, 2)
        groups = group_offsets.take(leaf_ids) + labels

    # The label determines the residual's sign, so only the magnitude is accumulated.
    if is_first:
        units = np.full(len(labels), 1 / RESIDUAL_UNIT)
    else:
        units = _sum_tree_predictions(recent, bins, margin)
        units *= 4 * labels.view(np.int8) - 2
        np.exp(units, out=units)
        units += 1
        np.rint(np.divide(4 / RESIDUAL_UNIT, units, out=units), out=units)
    units += 2.0**_SUM_BITS
    if is_root:
        units *= is_sampled
    stats = units.astype(np.int64).view(np.uint64)

    by_feature = dict(
        pair
        for bundle in bundles
        for pair in _bundle_histograms(bins, groups, num_groups, stats, bundle)
    )
    totals = np.hstack([by_feature[feature] for feature in range(len(bins))]).T.reshape(
        -1, len(nodes), 2
    )
    hist = np.stack(
        [totals >> _SUM_BITS, totals & (2**_SUM_BITS - 1)], axis=-1
    ).astype(np.int64)
    hist[:, :, 0, 1] *= -1
    return hist
