"""Exact substring deduplication: remove every byte of a long string that repeats in the corpus.

A *window* is a substring of the minimum length. Sorting all suffixes would shuffle hundreds of bytes
per byte of text, so this builds a sparse suffix array that provably finds every repeated window:

1. Each window selects a content-defined *anchor* (a minimizer) in its first half, so equal windows
   select the same one. About 1% of positions are anchors. The half window that follows an anchor is
   its *core*, and anchors whose core is unique in the corpus are dropped.
2. The suffixes at the remaining anchors are sorted into runs, front-coded and shuffled. They are
   partitioned by core hash, which distributes them evenly without sampling range boundaries.
3. Each task merges its runs with a loser tree, making suffixes with the same core adjacent. Their
   longest common prefix (LCP) lengths and left contexts determine which windows are repeated.

Hashes are only used to partition and filter; every removal is verified by comparing bytes. Hot cores,
which are too frequent for one task, go through a second pass in which each window is its own anchor.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keepline.llm.dedup.suffix_runs import common_prefix, front_encode, merge_runs
from keepline.llm.support.arrow import (
    to_list_array,
    map_batches,
    map_buckets,
    sizes_to_offsets,
    slices_by_size,
)
from keepline.llm.support.expressions import let, running_max_end
from keepline.llm.support.frames import (
    digest,
    pack_rows,
    salted_join,
    materialize_with_conf,
    materialize_and_clean_up,
    task_count,
    text_or_empty,
    unpack_rows,
)
from keepline.llm.support.words import HASH_BASE

MIN_BYTES = 400
HOT_KEY_THRESHOLD = 8_192
SUFFIXES_PER_TASK = 50_000
_SCAN_BYTES = 2**18
_POSITION_MASK = np.uint64(2**32 - 1)

_DOC_TYPE = pa.struct({"id": pa.int64(), "text": pa.int64()})
_ANCHORS_SCHEMA = pa.schema(
    {
        "doc": _DOC_TYPE,
        "offset": pa.int32(),
        "core": pa.int64(),
        "first": pa.int32(),
        "at": pa.int32(),
        "last": pa.int32(),
    }
)
_ENTRY_TYPE = pa.struct(
    {
        "shared": pa.int32(),
        "tail": pa.binary(),
        "lead": pa.binary(),
        "doc": _DOC_TYPE,
        "at": pa.int32(),
    }
)
_RUNS_SCHEMA = pa.schema({"bucket": pa.int32(), "entries": pa.list_(_ENTRY_TYPE)})
_SPANS_SCHEMA = pa.schema({"doc": _DOC_TYPE, "start": pa.int32(), "end": pa.int32()})


def _window_anchors(data: bytes, length: int, core: int) -> np.ndarray:
    """Return each window's anchor: the leftmost minimum-hash position that leaves room for a core."""
    ngrams = np.ndarray(
        len(data) - core + 1, "<u8", data + bytes(8), strides=(1,)
    ) << np.uint64(8 * max(0, 8 - core))
    keys = (ngrams * np.uint64(HASH_BASE) & ~_POSITION_MASK) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    width, num_candidates = 1, length - core + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return (keys & _POSITION_MASK).view(np.int64)


def _required_anchor_mask(
    data: bytes,
    first: np.ndarray,
    last: np.ndarray,
    core_hashes: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a mask of the anchors to keep, dropping redundant ones in periodic text.

    Periodic text has one anchor per period, each selected by identical windows. Keeping both ends of such
    a sequence and one anchor per window length covers the same bytes and still detects the repeat.
    """
    is_repeat = np.append(
        (core_hashes == np.roll(core_hashes, 1)) & (first == np.roll(last, 1) + 1),
        False,
    )
    for i in np.flatnonzero(is_repeat).tolist():
        is_repeat[i] = (
            data[first[i] : last[i] + length]
            == data[first[i - 1] : last[i - 1] + length]
        )
    return ~(is_repeat[:-1] & is_repeat[1:]) | (
        np.diff(first // length, prepend=-1) > 0
    )


def _find_anchors(
    texts: pa.RecordBatch, length: int, core: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's position, its core hash, and the starts of the first and last windows that selected it."""
    for chunk in slices_by_size(texts["bytes"], _SCAN_BYTES):
        contents = texts["bytes"][chunk].to_pylist()
        data, offsets = b"".join(contents), sizes_to_offsets(
            np.array([len(content) for content in contents])
        )
        anchors = _window_anchors(data, length, core)
        is_first = np.diff(anchors, prepend=-1) != 0
        is_first[offsets[:-1]] = True
        first = np.flatnonzero(is_first)
        doc_indices = np.searchsorted(offsets, first, "right") - 1
        last = np.minimum(
            np.append(first[1:], len(anchors)) - 1, offsets[doc_indices + 1] - length
        )
        first, last, doc_indices = (
            values[last >= first] for values in (first, last, doc_indices)
        )
        core_hashes = np.array(
            [
                xxh3_64_intdigest(data[pos : pos + core])
                for pos in anchors[first].tolist()
            ],
            np.uint64,
        )
        is_required = _required_anchor_mask(data, first, last, core_hashes, length)
        first, last, doc_indices, core_hashes = (
            values[is_required] for values in (first, last, doc_indices, core_hashes)
        )
        positions = (
            pa.array(pos - offsets[doc_indices], pa.int32())
            for pos in (first, anchors[first], last)
        )
        keys = (texts[name][chunk].take(doc_indices) for name in ("doc", "offset"))
        yield pa.record_batch(
            [*keys, pa.array(core_hashes.view(np.int64)), *positions],
            _ANCHORS_SCHEMA.names,
        ).cast(_ANCHORS_SCHEMA)


def _build_sorted_runs(
    segments: pa.RecordBatch, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Build one sorted, front-coded run per bucket. Left contexts are reversed so they also compare by prefix."""
    splits = zip(segments["bytes"].to_pylist(), segments["lead"].to_pylist())
    sort_keys = [(content[pos:], content[:pos][::-1]) for content, pos in splits]
    hash_buckets = (segments["core"].to_numpy() % buckets).tolist()
    # Two copies of a segment confirm the repeat in its hash bucket; extra copies can match each other in any bucket.
    overflow_bucket = segments["doc"][0]["id"].as_py() % buckets
    runs = defaultdict(list)
    for _, group in groupby(
        sorted(range(len(sort_keys)), key=sort_keys.__getitem__), sort_keys.__getitem__
    ):
        rows = list(group)
        overflow_start = 2 if len(rows) > 3 else len(rows)
        for i, row in enumerate(rows):
            runs[hash_buckets[row] if i < overflow_start else overflow_bucket].append(
                row
            )

    order = [row for run in runs.values() for row in run]
    shared, tails = zip(
        *(
            entry
            for run in runs.values()
            for entry in front_encode([sort_keys[row][0] for row in run])
        )
    )
    anchors = (segments["offset"].to_numpy() + segments["lead"].to_numpy())[order]
    fields = [
        shared,
        tails,
        [sort_keys[row][1] for row in order],
        segments["doc"].take(order),
        anchors,
    ]
    entries = pa.StructArray.from_arrays(fields, _ENTRY_TYPE.names).cast(_ENTRY_TYPE)
    yield pa.record_batch(
        [
            list(runs),
            to_list_array(entries, np.array([len(run) for run in runs.values()])),
        ],
        _RUNS_SCHEMA,
    )


def find_repeated_windows(
    left_contexts: Sequence[bytes], lcps: Sequence[int], length: int
) -> dict[int, tuple[int, int]]:
    """Map each sorted suffix in a repeated window to the min and max distance from window start to anchor.

    ``lcps`` holds each suffix's LCP length with the previous one. Windows starting ``distance`` bytes
    before two anchors are equal if the left contexts share that many bytes and the suffixes the rest.
    Only distances at which two left contexts or two suffixes diverge can be the minimum or maximum.
    """
    distances = {common_prefix(*pair) for pair in pairwise(sorted(left_contexts))} | {
        length - lcp for lcp in lcps[1:]
    }
    min_distances, max_distances = {}, {}
    for distance in sorted(distances):
        seen = {}
        for idx, (context, lcp) in enumerate(zip(left_contexts, lcps)):
            if lcp < length - distance:
                seen = {}
            if (
                len(context) >= distance
                and (match_idx := seen.setdefault(context[:distance], idx)) != idx
            ):
                min_distances.setdefault(match_idx, distance)
                min_distances.setdefault(idx, distance)
                max_distances[match_idx] = max_distances[idx] = distance
    return {
        idx: (distance, max_distances[idx]) for idx, distance in min_distances.items()
    }


def _merge_bucket(runs: pa.RecordBatch, length: int, core: int) -> pa.RecordBatch:
    entries = runs["entries"].flatten()
    shared, tails, left_contexts, anchors = (
        entries.field(name).to_pylist() for name in ("shared", "tail", "lead", "at")
    )
    order, lcps = zip(
        *merge_runs(
            shared,
            tails,
            sizes_to_offsets(runs["entries"].value_lengths().to_numpy()).tolist(),
        )
    )
    rows, starts, ends = [], [], []
    for begin, end in pairwise(
        [*(rank for rank, lcp in enumerate(lcps) if lcp < core), len(order)]
    ):
        group = order[begin:end]
        repeats = find_repeated_windows(
            [left_contexts[row] for row in group], lcps[begin:end], length
        )
        for idx, (min_distance, max_distance) in repeats.items():
            rows.append(row := group[idx])
            starts.append(anchors[row] - max_distance)
            ends.append(anchors[row] - min_distance + length)
    return pa.record_batch(
        [
            entries.field("doc").take(pa.array(rows, pa.int64())).cast(_DOC_TYPE),
            starts,
            ends,
        ],
        _SPANS_SCHEMA,
    )


def _extract_segments(texts: DataFrame, anchors_col: str, length: int) -> DataFrame:
    """Return one row per anchor with the ``bytes`` its windows cover; ``lead`` of them precede the anchor."""
    first = F.col("first")
    return texts.select(
        "doc", "offset", "bytes", F.inline(F.sort_array(anchors_col))
    ).select(
        "doc",
        "core",
        (F.col("offset") + first).alias("offset"),
        (F.col("at") - first).alias("lead"),
        F.substring("bytes", first + 1, F.col("last") - first + length).alias("bytes"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, core: int, crowd: int
) -> DataFrame:
    """Return overlapping spans covering exactly the repeated windows of ``bytes``, which starts at ``offset`` in ``doc``."""
    anchors = materialize_with_conf(
        map_batches(
            texts, partial(_find_anchors, length=length, core=core), _ANCHORS_SCHEMA
        )
    )
    core_counts = materialize_with_conf(
        anchors.groupBy("core").count().filter(F.col("count") > 1)
    )
    is_hot_key = (F.col("count") > crowd) & F.lit(core < length)
    num_suffixes, num_hot_keys = core_counts.agg(
        F.sum(F.when(~is_hot_key, F.col("count"))), F.count_if(is_hot_key)
    ).first()

    anchor = F.struct(*_ANCHORS_SCHEMA.names[2:])
    candidate_anchors = (
        anchors.join(core_counts, "core")
        .groupBy("doc", "offset")
        .agg(
            F.collect_set(F.when(~is_hot_key, anchor)).alias("ordinary"),
            F.collect_set(F.when(is_hot_key, anchor)).alias("crowded"),
        )
    )
    candidates = materialize_with_conf(
        texts.join(materialize_with_conf(candidate_anchors), ["doc", "offset"])
    )

    buckets = task_count(texts.sparkSession, num_suffixes or 0, SUFFIXES_PER_TASK)
    runs = map_batches(
        _extract_segments(candidates, "ordinary", length),
        partial(_build_sorted_runs, buckets=buckets),
        _RUNS_SCHEMA,
    )
    spans = map_buckets(
        runs, buckets, partial(_merge_bucket, length=length, core=core), _SPANS_SCHEMA
    )
    if not num_hot_keys:
        return spans

    # Most hot-key segments are exact duplicates, so they repeat in full. Only one copy of each needs the second pass.
    hot_segments = _extract_segments(candidates, "crowded", length)
    hot_segments = materialize_with_conf(
        hot_segments.select(
            "doc", "offset", "bytes", digest(F.col("bytes")).alias("digest")
        )
    )
    duplicates = hot_segments.groupBy("digest").count().filter(F.col("count") > 1)
    full_spans = salted_join(
        hot_segments.withColumn("end", F.col("offset") + F.length("bytes")),
        duplicates,
        ["digest"],
        "doc",
    )
    deduplicated = materialize_with_conf(
        hot_segments.dropDuplicates(["digest"]).drop("digest")
    )
    return spans.union(full_spans.select("doc", "offset", "end")).union(
        _find_repeated_spans(deduplicated, length, length, crowd)
    )


def _spans_by_document(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    spans = _find_repeated_spans(
        texts.filter(F.length("bytes") >= length), length, (length + 1) // 2, crowd
    )
    return spans.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Merge sorted spans that overlap or touch into maximal runs, and return them with the remaining bytes."""

    def merge_spans(max_ends: Column) -> Column:
        start_indices = F.transform(
            spans, lambda span, i: F.when((i == 0) | (span["start"] > max_ends[i]), i)
        )

        def build_run(indices: Column, start_idx: Column, run_idx: Column) -> Column:
            next_start_idx = F.coalesce(F.get(indices, run_idx + 1), F.size(spans))
            return F.struct(
                spans[start_idx]["start"].alias("start"),
                max_ends[next_start_idx].alias("end"),
            )

        return let(
            F.array_compact(start_indices),
            lambda indices: F.transform(
                indices, lambda idx, i: build_run(indices, idx, i)
            ),
        )

    def build_result(runs: Column) -> Column:
        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.length(content))
        pieces = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start),
        )
        # Casting between binary and string neither validates nor changes the bytes.
        kept_bytes = F.array_join(pieces.cast("array<string>"), "").cast("binary")
        return F.struct(runs.alias("removed"), kept_bytes.alias("kept_bytes"))

    return let(let(running_max_end(spans), merge_spans), build_result)


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove from each ``text`` every substring of ``min_bytes`` UTF-8 bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    never cross document boundaries. Every row is returned with ``removed``, the maximal runs of
    removed bytes as ``start`` and ``end``, and ``kept_bytes``, the remainder. These overwrite input
    columns of the same names. A removal may split a multi-byte character.

    Null text is treated as empty. Each row is a document even if its ``doc_id`` is null or repeated,
    so a repeated row counts as a duplicate. ``crowd`` is the hot-key threshold: cores that occur more
    often go through the second pass. It affects performance only, never the result.
    """
    if min_bytes < 1:
        raise ValueError(f"a repeat must be at least one byte long, not {min_bytes}")
    doc_key = F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64(text_or_empty()).alias("text")
    )
    texts = documents.select(
        doc_key.alias("doc"),
        F.lit(0).alias("offset"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    doc_spans = materialize_and_clean_up(_spans_by_document, texts, min_bytes, crowd)

    content = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    spans = F.coalesce("spans", F.array())
    joined = pack_rows(documents, doc=doc_key).join(doc_spans, "doc", "left")
    return unpack_rows(
        joined.withColumn(
            "result", let(content, lambda data: _remove_spans(data, spans))
        ),
        "result.*",
    )
