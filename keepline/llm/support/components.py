"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.llm.support.arrow import ship_package
from keepline.llm.support.frames import materialize_with_conf

LINKS_PER_TASK = 250_000
LINKS_SCHEMA = pa.schema({"node": pa.binary(), "parent": pa.binary()})


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _to_star_links(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite each connected component as a star whose edges point directly to its smallest node."""
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    roots = local_connected_components(
        len(nodes),
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(roots[children])], LINKS_SCHEMA
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield _to_star_links(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_links(pa.concat_batches(buffer))


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` and ``parent`` in ``edges`` with its smallest reachable node, as ``component``.

    Each iteration contracts the edges within each partition into stars, then hooks every node and
    all of its parents to its smallest parent. Path lengths shrink geometrically until every node
    has a single parent, which is a root. Minima are aggregated map-side and both sides of the joins
    are materialized, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    ship_package(edges.sparkSession)
    edges = materialize_with_conf(edges.select("node", "parent"))
    while True:
        coalesced_edges = edges.coalesce(edges.count() // links_per_task + 1)
        stars = materialize_with_conf(
            coalesced_edges.mapInArrow(_contract, edges.schema)
        )
        parents_by_node = stars.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        ).groupBy("node")
        has_multiple_parents = F.min("parent") != F.max("parent")
        labels = materialize_with_conf(
            parents_by_node.agg(
                F.min("parent").alias("component"),
                has_multiple_parents.alias("unsettled"),
            )
        )
        if labels.filter("unsettled").isEmpty():
            return labels.drop("unsettled")

        parent_labels = labels.select(
            F.col("node").alias("parent"), F.col("component").alias("above")
        )
        new_edges = (
            stars.join(labels.select("node", "component"), "node")
            .join(parent_labels, "parent")
            .select(
                "node",
                F.explode(F.array_distinct(F.array("component", "above"))).alias(
                    "parent"
                ),
            )
        )
        edges = materialize_with_conf(
            new_edges.repartition("node").distinct().sortWithinPartitions("node")
        )
