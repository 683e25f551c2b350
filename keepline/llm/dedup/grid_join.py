"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

For unit vectors, a cosine similarity threshold is equivalent to a maximum distance epsilon, and
projecting onto the leading principal axes never increases distances. Each label's vectors are sorted
by cell in a grid of width epsilon on those axes, so a contiguous interval has a small bounding box.
Intervals are split and paired recursively, pruning pairs whose boxes are more than epsilon apart:
first with DataFrame joins down to block level, then within the task that joins two blocks.

The join is exact. Pruning effectiveness depends on how much variance the leading axes explain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.llm.support.arrow import (
    to_list_array,
    map_batches,
    map_groups,
    map_values,
    slices_by_size,
)
from keepline.llm.support.components import (
    connected_components,
    local_connected_components,
)
from keepline.llm.support.frames import (
    digest,
    salted_join,
    materialize_with_conf,
    materialize_and_clean_up,
    with_group_aggregates,
)
from keepline.operators.ranking import RangePartitionedOrder

# PCA uses at most this many dimensions, which bounds the size of the axes. The choice of axes never affects the links.
MAX_AXIS_WIDTH = 1_024
_SPLIT_BITS = 2

_MOMENTS_SCHEMA = pa.schema({"cell": pa.int64(), "value": pa.float64()})
_NEIGHBOURS_SCHEMA = pa.schema(
    {"node": pa.binary(), "parent": pa.binary(), "links": pa.int64()}
)


@dataclass(frozen=True)
class GridSettings:
    """Grid join parameters. Only ``threshold`` affects the result.

    Each task joins two blocks, with one matrix multiplication per pair of leaves.
    """

    threshold: float = 0.98
    axes: int = 16
    block_size: int = 2_048
    leaf_size: int = 128

    @property
    def epsilon(self) -> float:
        """Euclidean distance between unit vectors at the threshold, plus a floating-point tolerance."""
        return sqrt(2 - 2 * self.threshold) + 1e-7


def _unit_vectors(embeddings: pa.Array, min_width: int = 0) -> np.ndarray:
    """Return a float64 matrix with one L2-normalized row per vector, zero-padding shorter vectors."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(points: DataFrame, num_axes: int) -> np.ndarray:
    """Compute the leading principal axes of all points and return them as matrix columns."""
    width = min(points.agg(F.max("space.width")).first()[0] or 1, MAX_AXIS_WIDTH)

    def compute_moments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((width + 1, width + 1))
        for chunk in slices_by_size(batch["embedding"]):
            augmented = np.insert(
                _unit_vectors(batch["embedding"][chunk], width)[:, :width],
                0,
                1.0,
                axis=1,
            )
            gram_matrix += augmented.T @ augmented
        yield pa.record_batch(
            [np.arange(gram_matrix.size), gram_matrix.ravel()], _MOMENTS_SCHEMA
        )

    moments = (
        map_batches(points.select("embedding"), compute_moments, _MOMENTS_SCHEMA)
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    sums = np.bincount(
        *(column.to_numpy() for column in moments.columns), (width + 1) ** 2
    ).reshape(width + 1, -1)
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes]


def _bounding_box(low_col: str, high_col: str, num_axes: int) -> list[Column]:
    return [
        F.array(*(F.min(F.col(low_col)[axis]) for axis in range(num_axes))).alias(
            "low"
        ),
        F.array(*(F.max(F.col(high_col)[axis]) for axis in range(num_axes))).alias(
            "high"
        ),
    ]


def _candidate_block_pairs(
    boxes_df: DataFrame, num_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) that remain after top-down bounding-box pruning."""
    max_block = boxes_df.agg(F.max("block")).first()[0] or 0
    left = F.col("left_box")
    right = F.col("right_box")
    gaps = (
        F.greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            F.lit(0.0),
        )
        for axis in range(num_axes)
    )
    within_epsilon = sum(gap**2 for gap in gaps) <= epsilon**2

    pairs_df = boxes_df.filter(F.col("block") == 0).selectExpr(
        "space", "block AS left", "block AS right"
    )
    for shift in reversed(range(0, max_block.bit_length(), _SPLIT_BITS)):
        intervals_df = boxes_df.groupBy(
            "space", F.shiftright("block", shift).alias("number")
        ).agg(*_bounding_box("low", "high", num_axes))
        for side in ("left", "right"):
            first_child = F.shiftleft(side, _SPLIT_BITS)
            children_df = intervals_df.select(
                "space",
                F.col("number").alias(side),
                F.struct("low", "high").alias(f"{side}_box"),
            )
            pairs_df = pairs_df.withColumn(
                side,
                F.explode(F.sequence(first_child, first_child + (2**_SPLIT_BITS - 1))),
            )
            pairs_df = pairs_df.join(children_df, ["space", side])
        pairs_df = pairs_df.filter(
            (F.col("left") <= F.col("right")) & within_epsilon
        ).select("space", "left", "right")
    return pairs_df


def candidate_leaf_pairs(
    positions: np.ndarray, left: range, right: range, settings: GridSettings
) -> Iterator[tuple]:
    """Recursively bisect two identical or disjoint intervals into leaf pairs with bounding boxes within epsilon."""

    @cache
    def get_bounds(interval: range) -> tuple[np.ndarray, np.ndarray]:
        coords = positions[interval.start : interval.stop]
        return coords.min(axis=0), coords.max(axis=0)

    def join_intervals(a: range, b: range) -> Iterator[tuple[range, range]]:
        (a_low, a_high), (b_low, b_high) = get_bounds(a), get_bounds(b)
        if (
            np.linalg.norm(np.maximum(a_low - b_high, b_low - a_high).clip(0))
            > settings.epsilon
        ):
            return
        longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
        lower = longer[: len(longer) // 2]
        upper = longer[len(longer) // 2 :]
        if len(longer) <= settings.leaf_size:
            yield a, b
        elif a == b:
            yield from chain(
                join_intervals(lower, lower),
                join_intervals(lower, upper),
                join_intervals(upper, upper),
            )
        else:
            yield from chain(
                join_intervals(lower, shorter), join_intervals(upper, shorter)
            )

    return join_intervals(left, right)


def _join_blocks(tile: pa.RecordBatch, settings: GridSettings) -> pa.RecordBatch:
    """Return each linked point's link count and connected component representative within the tile."""
    tile = tile.sort_by("rank")
    vectors = _unit_vectors(tile["embedding"])
    row_counts = tile["copies"].to_numpy()
    blocks = tile["block"].to_numpy()
    positions = tile["position"].flatten().to_numpy().reshape(len(tile), -1)
    left = range(blocks.searchsorted(blocks[0], "right"))
    right = range(blocks.searchsorted(blocks[-1]), len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for pair in candidate_leaf_pairs(positions, left, right, settings):
        leaf_a, leaf_b = (slice(leaf.start, leaf.stop) for leaf in pair)
        adjacency = vectors[leaf_a] @ vectors[leaf_b].T >= settings.threshold
        if leaf_a == leaf_b:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            link_counts[leaf_a] += adjacency @ row_counts[leaf_b]
            link_counts[leaf_b] += row_counts[leaf_a] @ adjacency
            rows, columns = np.nonzero(
                adjacency & (roots[leaf_a, None] != roots[leaf_b])
            )
            roots = local_connected_components(
                len(tile), roots[leaf_a][rows], roots[leaf_b][columns]
            )[roots]
    linked_idx = np.flatnonzero(link_counts)
    return pa.record_batch(
        [
            tile["node"].take(linked_idx),
            tile["node"].take(roots[linked_idx]),
            link_counts[linked_idx],
        ],
        _NEIGHBOURS_SCHEMA,
    )


def _find_neighbours(points: DataFrame, settings: GridSettings) -> DataFrame:
    axes = _principal_axes(points, settings.axes)
    width, num_axes = axes.shape

    def project(embeddings: pa.Array) -> pa.Array:
        return to_list_array(
            (_unit_vectors(embeddings, width)[:, :width] @ axes).ravel(),
            np.full(len(embeddings), num_axes),
        )

    position = map_values(
        points.sparkSession, F.col("embedding"), project, pa.list_(pa.float64())
    )
    cells = F.transform("position", lambda value: F.floor(value / settings.epsilon))
    projected_df = materialize_with_conf(
        points.withColumn("position", position).withColumn("cells", cells)
    )
    ranked_df = (
        RangePartitionedOrder(projected_df, ["cells", "node"], ["space"])
        .with_rank(projected_df, "rank")
        .drop("cells", "first_id")
    )
    blocked_df = materialize_with_conf(
        ranked_df.withColumn(
            "block", F.floor((F.col("rank") - 1) / settings.block_size)
        )
    )

    boxes_df = materialize_with_conf(
        blocked_df.groupBy("space", "block").agg(
            *_bounding_box("position", "position", num_axes)
        )
    )
    block_id = F.explode(F.array_distinct(F.array("left", "right")))
    tiles_df = (
        _candidate_block_pairs(boxes_df, num_axes, settings.epsilon)
        .withColumn("block", block_id)
        .join(blocked_df, ["space", "block"])
    )
    return map_groups(
        tiles_df,
        ["space", "left", "right"],
        partial(_join_blocks, settings=settings),
        _NEIGHBOURS_SCHEMA,
    )


def link_embeddings(
    embeddings_df: DataFrame, settings: GridSettings = GridSettings()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Returns each row's ``vec_id``, ``n_links`` (number of other rows directly linked), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that id is its own). Similarity
    is computed in double precision. Identical vectors are deduplicated before the join, and links
    are counted within each task without materializing the edge list.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or has a null
    or non-finite element. Vectors of different lengths are never linked. Duplicate rows link to each
    other, null ids are ignored when choosing the component id, and other columns are ignored.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    node = F.when(is_valid, digest(F.to_json(F.struct("label", "embedding"))))
    space = F.struct("label", F.size(vector).alias("width"))
    keyed_df = embeddings_df.select(
        "vec_id", "embedding", space.alias("space"), node.alias("node")
    )
    points_df = materialize_with_conf(
        keyed_df.filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            *(F.first(name).alias(name) for name in ("space", "embedding")),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )

    neighbours_df = materialize_and_clean_up(_find_neighbours, points_df, settings)
    linked_df = (
        points_df.select("node", "copies", "first_id")
        .join(
            neighbours_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(neighbours_df), "node", "left")
        .select(
            "node",
            "first_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    components_df = with_group_aggregates(
        materialize_with_conf(linked_df),
        ["component"],
        "node",
        F.min("first_id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        materialize_with_conf(keyed_df.select("vec_id", "node")),
        components_df,
        ["node"],
        "vec_id",
        "left",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
