"""Find near-duplicate documents with weighted MinHash LSH over TF-IDF shingles.

Texts that share a band of consistent weighted samples are candidates, and are linked if their exact
weighted Jaccard similarity meets the threshold. Clusters are the connected components. Two passes
avoid materializing all pairs in a band without missing any pair that could merge two clusters:

1. Compare each band member with the band's *pivot*, the text with the most common shingles. The pivot
   is the original, if there is one, so even a very large cluster is resolved in linear time.
2. Compare the members still outside the band's largest cluster with all members of the band.

Related texts are grouped into blocks of bounded size, and each task compares a pair of blocks (a
*tile*). A vector is shuffled to a tile once, regardless of how many bands it shares there.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.llm.dedup.shingle_weights import VECTORS_SCHEMA, build_shingle_vectors
from keepline.llm.dedup.weighted_sampling import band_keys, extract_vectors
from keepline.llm.support.arrow import map_batches, map_groups
from keepline.llm.support.components import LINKS_SCHEMA, connected_components
from keepline.llm.support.frames import (
    digest,
    pack_rows,
    materialize_with_conf,
    materialize_and_clean_up,
    text_or_empty,
    unpack_rows,
)
from keepline.operators.lookup import Lookup

SHINGLES_PER_SLOT = 2_000
_TILE_KEYS = ["host_block", "guest_block"]
_BANDED_SCHEMA = VECTORS_SCHEMA.append(pa.field("bands", pa.list_(pa.int64())))


@dataclass(frozen=True)
class NearDuplicateSettings:
    """MinHash LSH parameters. With the defaults, a pair at the threshold shares a band with probability 0.9999.

    ``idf_floor`` is the weight of the most common shingle; a unique shingle has weight 1. At 0 (plain
    TF-IDF), a text's weights shrink as its duplicate count grows, so the largest clusters are missed.
    ``block_size`` is the number of typical-length texts per block and never affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    idf_floor: float = 0.5
    block_size: int = 512


def _with_bands(
    rows: pa.RecordBatch, settings: NearDuplicateSettings
) -> Iterator[pa.RecordBatch]:
    num_samples = settings.bands * settings.samples_per_band
    bands = [
        band_keys(vector.samples(num_samples), settings.bands)
        for vector in extract_vectors(rows)
    ]
    yield pa.record_batch([*rows.columns, bands], _BANDED_SCHEMA)


def _link_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Link similar texts across the tile's left (``is_host``) and right sides, skipping already connected pairs."""
    vectors = extract_vectors(tile)
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    clusters = tile["component"].dictionary_encode().indices.to_numpy().copy()
    is_left = tile["is_host"].to_numpy(zero_copy_only=False)
    right_indices = np.flatnonzero(~is_left)
    nodes, parents = [], []
    for left in np.flatnonzero(is_left):
        for right in right_indices[
            (bands[right_indices] == bands[left]).any(axis=1)
            & (clusters[right_indices] != clusters[left])
        ]:
            if (
                clusters[right] != clusters[left]
                and vectors[left].similarity(vectors[right]) >= threshold - 1e-12
            ):
                clusters[clusters == clusters[right]] = clusters[left]
                nodes.append(vectors[left].node)
                parents.append(vectors[right].node)
    return pa.record_batch([nodes, parents], LINKS_SCHEMA)


def _assign_blocks(nodes_df: DataFrame, block_size: int) -> DataFrame:
    """Assign each node a ``block``, salting each ``family`` to keep a block's total weight (``seats``) near ``block_size``."""
    split_counts_df = nodes_df.groupBy("family").agg(
        F.ceil(F.sum("seats") / block_size).alias("parts")
    )
    oversized_lookup = Lookup(
        materialize_with_conf(split_counts_df.filter(F.col("parts") > 1)), ["family"]
    )
    block = F.xxhash64("family", F.pmod(F.hash("node"), F.coalesce("parts", F.lit(1))))
    return (
        oversized_lookup.join(nodes_df, "left")
        .withColumn("block", block)
        .drop("family", "parts")
    )


def _verify_candidates(
    candidates_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates by exact similarity within each (``host_block``, ``guest_block``) tile and return the links."""
    return map_groups(
        candidates_df.join(vectors_df, "node"),
        _TILE_KEYS,
        partial(_link_tile, threshold=threshold),
        LINKS_SCHEMA,
    )


def _non_pivot_members(vectors_df: DataFrame, block_size: int) -> DataFrame:
    """Return the non-pivot members of each ``band``, with the band's ``pivot`` and ``size``."""
    # Near-duplicates usually share their smallest shingle, so it is a good blocking key for texts that share bands.
    blocking_key = F.col("shingles")[0]
    num_slots = F.ceil(F.size("shingles") / SHINGLES_PER_SLOT)
    nodes_df = materialize_with_conf(
        vectors_df.select(
            "node",
            "rarity",
            "bands",
            blocking_key.alias("family"),
            num_slots.alias("seats"),
        )
    )
    members_df = (
        _assign_blocks(nodes_df, block_size)
        .withColumn("band", F.explode("bands"))
        .drop("bands")
    )
    pivot = F.min(F.struct("rarity", "node", "block")).alias("pivot")
    pivots_df = materialize_with_conf(
        members_df.groupBy("band")
        .agg(pivot, F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return (
        Lookup(pivots_df, ["band"])
        .join(members_df.drop("rarity"), "inner")
        .filter(F.col("node") != F.col("pivot.node"))
    )


def _build_pivot_candidates(non_pivots_df: DataFrame) -> DataFrame:
    """Build tile rows with each non-pivot member on the left side and its bands' pivots on the right."""

    def build_candidate(node_col: str, is_left: bool) -> Column:
        return F.struct(
            F.col(node_col).alias("node"),
            F.col(node_col).alias("component"),
            F.lit(is_left).alias("is_host"),
        )

    tile_keys = F.col("block").alias("host_block"), F.col("pivot.block").alias(
        "guest_block"
    )
    return non_pivots_df.select(
        *tile_keys,
        F.inline(
            F.array(build_candidate("node", True), build_candidate("pivot.node", False))
        ),
    ).distinct()


def _with_component(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, defaulting to the node itself if it has no links."""
    return (
        Lookup(components_df, ["node"])
        .join(rows, "left")
        .withColumn("component", F.coalesce("component", "node"))
    )


def _find_unresolved_members(
    non_pivots_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the non-pivot members of bands where they span several clusters, with the band's ``largest`` cluster."""
    members_df = materialize_with_conf(
        _with_component(
            non_pivots_df.filter(F.col("size") > 2).drop("pivot", "size"), components_df
        )
    )
    clusters_by_band = members_df.groupBy("band", "component").count().groupBy("band")
    band_stats_df = clusters_by_band.agg(
        F.max(F.struct("count", "component")).alias("largest"),
        F.count("*").alias("classes"),
    )
    return Lookup(
        materialize_with_conf(
            band_stats_df.filter(F.col("classes") > 1).drop("classes")
        ),
        ["band"],
    ).join(members_df, "inner")


def _build_cross_cluster_candidates(
    unresolved_df: DataFrame, block_size: int
) -> DataFrame:
    """Build tile rows pairing members outside a band's largest cluster (left) with all its non-pivot members (right).

    Blocks are paired first, so a member is compared with each opposite block once rather than once per band.
    """
    is_outside_largest = F.col("component") != F.col("largest.component")
    right_df = materialize_with_conf(
        unresolved_df.groupBy("node", "component", "seats", "block").agg(
            F.collect_list("band").alias("bands"),
            F.collect_list(F.when(is_outside_largest, F.col("band"))).alias("outside"),
            # Co-locate nodes outside the same cluster, so its members are replicated to as few tiles as possible.
            F.max(F.when(is_outside_largest, F.col("largest")))["component"].alias(
                "family"
            ),
        )
    )
    left_df = _assign_blocks(
        right_df.filter(F.size("outside") > 0).withColumn("bands", F.col("outside")),
        block_size,
    )

    def get_band_blocks(members_df: DataFrame, block_col: str) -> DataFrame:
        return members_df.select(
            F.explode("bands").alias("band"), F.col("block").alias(block_col)
        ).distinct()

    block_pairs_df = get_band_blocks(left_df, "host_block").join(
        get_band_blocks(right_df, "guest_block"), "band"
    )
    tiles_df = materialize_with_conf(
        block_pairs_df.groupBy(*_TILE_KEYS).agg(F.collect_list("band").alias("shared"))
    )

    def assign_to_tiles(members_df: DataFrame, block_col: str) -> DataFrame:
        join_condition = (F.col("block") == F.col(block_col)) & F.arrays_overlap(
            "bands", "shared"
        )
        is_left = F.lit(block_col == "host_block").alias("is_host")
        return members_df.join(tiles_df, join_condition).select(
            *_TILE_KEYS, "node", "component", is_left
        )

    return assign_to_tiles(left_df, "host_block").union(
        assign_to_tiles(right_df, "guest_block")
    )


def _text_components(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return the ``component`` of each distinct text that has a near-duplicate, keyed by its digest (``node``)."""
    vectors_df = materialize_with_conf(
        build_shingle_vectors(
            texts, settings.shingle_words, settings.idf_floor, settings.threshold
        )
    )
    vectors_df = materialize_with_conf(
        map_batches(
            vectors_df.dropDuplicates(["node"]),
            partial(_with_bands, settings=settings),
            _BANDED_SCHEMA,
        )
    )
    non_pivots_df = materialize_with_conf(
        _non_pivot_members(vectors_df, settings.block_size)
    )
    components_df = connected_components(
        _verify_candidates(
            _build_pivot_candidates(non_pivots_df), vectors_df, settings.threshold
        )
    )

    unresolved_df = materialize_with_conf(
        _find_unresolved_members(non_pivots_df, components_df)
    )
    if unresolved_df.isEmpty():
        return components_df
    links_df = _verify_candidates(
        _build_cross_cluster_candidates(unresolved_df, settings.block_size),
        vectors_df,
        settings.threshold,
    )
    return connected_components(links_df.union(components_df))


def cluster_near_duplicates(
    documents_df: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id``, text digest (``node``), ``class_id`` and ``class_size``.

    ``class_id`` is the smallest ``doc_id`` in the cluster. Words are runs of letters and digits,
    compared case-insensitively. A text shorter than a shingle forms a single shingle, and a text with
    no words matches only exact duplicates. Null text is treated as empty. Every row counts as a
    document, even if its id is null or duplicated; a cluster with only null ids has a null
    ``class_id``. Other columns are ignored.
    """
    texts_df = documents_df.select(
        "doc_id", text_or_empty().alias("text"), digest(text_or_empty()).alias("node")
    )
    components_df = materialize_and_clean_up(_text_components, texts_df, settings)
    members_df = materialize_with_conf(
        _with_component(materialize_with_conf(texts_df.drop("text")), components_df)
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("members")
    )
    cluster_lookup = Lookup(
        materialize_with_conf(clusters_df.filter(F.col("members") > 1)), ["component"]
    )
    return cluster_lookup.join(members_df, "left").select(
        "doc_id",
        "node",
        F.coalesce("first_id", "doc_id").alias("class_id"),
        F.coalesce("members", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents_df: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``, with all its columns.

    Rows with the same id and text are deduplicated. Distinct texts that share the smallest id are all retained.
    """
    representatives_df = cluster_near_duplicates(documents_df, settings).filter(
        F.col("doc_id").eqNullSafe(F.col("class_id"))
    )
    retained_keys_df = materialize_with_conf(
        representatives_df.select(F.struct("doc_id", "node").alias("key"))
    )
    packed_df = pack_rows(
        documents_df, key=F.struct("doc_id", digest(text_or_empty()).alias("node"))
    )
    return unpack_rows(
        packed_df.groupBy("key")
        .agg(F.first("row").alias("row"))
        .join(retained_keys_df.distinct(), "key")
    )
