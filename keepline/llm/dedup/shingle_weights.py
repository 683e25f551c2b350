"""TF-IDF vectors over word shingles, using exact document frequencies.

A corpus has about as many shingles as words, and nearly all occur once. Shingles are therefore
shuffled as packed arrays, and frequencies are returned only for the shared ones:

1. Each batch of documents pre-aggregates its shingle counts and hash-partitions them into buckets.
   Each distinct shingle is sent once per batch, however common it is.
2. Each bucket sums the counts and responds for the shingles found in more than one document.
3. Each batch collects its responses and computes its documents' weights.

Shingles unique to one document can never match, so only their total weight is kept.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.llm.support.arrow import (
    concatenated_ranges,
    to_list_array,
    map_batches,
    map_buckets,
    map_groups,
    sizes_to_offsets,
    slices_by_size,
)
from keepline.llm.support.frames import task_count
from keepline.llm.support.words import HASH_BASE, Words, mix64

BATCH_BYTES = 2 * 2**20
BUCKET_BYTES = 6 * 2**20
_MULTIPLE_OWNERS = -1

_DOCUMENT_TYPE = pa.struct({"node": pa.binary(), "length": pa.int64()})
# A message with ``documents`` is pass-through batch metadata. The others are frequency requests or responses.
_MESSAGES_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "batch": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "owners": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
VECTORS_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
        "total": pa.float64(),
        "rarity": pa.float64(),
    }
)


def hash_shingles(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``size``-word shingle and the count per text. A shorter text is one shingle."""
    words = Words(texts)
    padded = np.zeros(len(words) + size * len(texts), np.uint64)
    padded[np.arange(len(words)) + size * words.owners] = mix64(words.hashes())
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for offset in range(size):
        hashes = hashes * np.uint64(HASH_BASE) + padded[offset : offset + len(hashes)]
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    return (
        mix64(
            hashes[
                concatenated_ranges(sizes_to_offsets(words.counts + size)[:-1], counts)
            ]
        ).view(np.int64),
        counts,
    )


def _flatten_postings(messages: pa.RecordBatch) -> list[np.ndarray]:
    return [
        messages[name].flatten().to_numpy() for name in ("shingles", "owners", "counts")
    ]


def _build_messages(
    buckets: Sequence[int],
    batch_ids: Sequence[int],
    postings: Sequence[np.ndarray],
    sizes: np.ndarray,
    documents: pa.Array | None = None,
) -> pa.RecordBatch:
    list_arrays = [to_list_array(values, sizes) for values in postings]
    documents = pa.nulls(len(sizes)) if documents is None else documents
    return pa.record_batch(
        [buckets, batch_ids, *list_arrays, documents], _MESSAGES_SCHEMA.names
    ).cast(_MESSAGES_SCHEMA)


def _emit_frequency_requests(
    texts: pa.RecordBatch, size: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in (texts[chunk] for chunk in slices_by_size(texts["text"], BATCH_BYTES)):
        batch_id = batch["row"][0].as_py()
        shingles, lengths = hash_shingles(batch["text"].to_pylist(), size)
        doc_indices = np.repeat(np.arange(len(batch), dtype=np.int32), lengths)
        is_repeated = pd.Series(shingles).duplicated(keep=False).to_numpy()
        term_freqs = pd.DataFrame(
            {"shingle": shingles[is_repeated], "owner": doc_indices[is_repeated]}
        ).value_counts(sort=False)
        term_freqs = term_freqs.reset_index()
        documents = to_list_array(
            pa.StructArray.from_arrays([batch["node"], lengths], _DOCUMENT_TYPE.names),
            [len(batch)],
        )
        metadata_bucket = mix64(np.array([batch_id], np.uint64)) % np.uint64(buckets)
        yield _build_messages(
            metadata_bucket,
            [batch_id],
            [term_freqs[name].to_numpy() for name in term_freqs],
            np.array([len(term_freqs)]),
            documents,
        )

        repeated, doc_freqs = np.unique(
            term_freqs["shingle"].to_numpy(), return_counts=True
        )
        request_shingles = np.concatenate([shingles[~is_repeated], repeated])
        request_docs = np.concatenate(
            [
                doc_indices[~is_repeated],
                np.full(len(repeated), _MULTIPLE_OWNERS, np.int32),
            ]
        )
        counts = np.concatenate(
            [np.ones(len(request_shingles) - len(repeated), np.int64), doc_freqs]
        )
        target_buckets = (request_shingles.view(np.uint64) % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(target_buckets, kind="stable")
        bucket_ids, sizes = np.unique(target_buckets[order], return_counts=True)
        yield _build_messages(
            bucket_ids,
            np.full(len(bucket_ids), batch_id),
            [request_shingles[order], request_docs[order], counts[order]],
            sizes,
        )


def _resolve_frequency_requests(messages: pa.RecordBatch) -> pa.RecordBatch:
    is_metadata = messages["documents"].is_valid()
    requests = messages.filter(pc.invert(is_metadata))
    shingles, doc_indices, counts = _flatten_postings(requests)
    shared = np.flatnonzero(
        (counts > 1) | pd.Series(shingles).duplicated(keep=False).to_numpy()
    )
    codes, _ = pd.factorize(shingles[shared])
    postings = [
        shingles[shared],
        doc_indices[shared],
        np.bincount(codes, counts[shared]).astype(np.int64)[codes],
    ]
    sizes = np.diff(
        shared.searchsorted(
            sizes_to_offsets(requests["owners"].value_lengths().to_numpy())
        )
    )
    responses = _build_messages(
        requests["bucket"], requests["batch"], postings, sizes
    ).filter(pa.array(sizes > 0))
    return pa.concat_batches(
        [messages.filter(is_metadata).cast(_MESSAGES_SCHEMA), responses]
    )


def inverse_document_frequency(
    frequencies: np.ndarray, corpus_size: int, floor: float
) -> np.ndarray:
    """Return ``log((N + 1) / frequency)``, scaled to range from ``floor`` for the most common shingle to 1."""
    return 1 - (1 - floor) * np.log(frequencies) / np.log(corpus_size + 1)


def _build_weighted_vectors(
    messages: pa.RecordBatch, corpus_size: int, idf_floor: float, min_shared: float
) -> pa.RecordBatch:
    is_metadata = messages["documents"].is_valid()
    metadata = messages.filter(is_metadata)
    documents = metadata["documents"].flatten()
    lengths = documents.field("length").to_numpy()
    responses = pd.DataFrame(
        dict(
            zip(
                ("shingle", "owner", "frequency"),
                _flatten_postings(messages.filter(pc.invert(is_metadata))),
            )
        )
    )
    term_freqs = pd.DataFrame(
        dict(zip(("shingle", "owner", "count"), _flatten_postings(metadata)))
    )
    is_repeated = responses["owner"] == _MULTIPLE_OWNERS
    shared = pd.concat(
        [
            responses[~is_repeated].assign(count=1),
            term_freqs.merge(responses[is_repeated].drop(columns="owner")),
        ]
    )
    shared["weight"] = shared["count"] * inverse_document_frequency(
        shared["frequency"], corpus_size, idf_floor
    )

    counts, weights = (
        np.bincount(shared["owner"], shared[name], len(lengths))
        for name in ("count", "weight")
    )
    totals = weights + (lengths - counts)
    can_match = (weights > 0) & (weights >= min_shared * totals * (1 - 1e-12))
    can_match &= ~documents.field("node").to_pandas().duplicated().to_numpy()
    shared = shared[can_match[shared["owner"]]].sort_values(["owner", "shingle"])
    sizes = np.bincount(shared["owner"], minlength=len(lengths))[can_match]
    list_arrays = [
        to_list_array(shared[name].to_numpy(), sizes) for name in ("shingle", "weight")
    ]
    nodes = documents.field("node").filter(pa.array(can_match))
    return pa.record_batch(
        [
            nodes,
            *list_arrays,
            totals[can_match],
            totals[can_match] / lengths[can_match],
        ],
        VECTORS_SCHEMA,
    )


def build_shingle_vectors(
    texts: DataFrame, size: int, idf_floor: float, min_shared: float
) -> DataFrame:
    """Build a TF-IDF vector for each distinct ``text``, keyed by its digest ``node``.

    Texts whose shared fraction of weight is below ``min_shared`` are dropped, as they cannot reach that
    similarity with any other text. A vector holds its sorted shared ``shingles``, their ``weights``,
    the ``total`` of all weights and their mean, ``rarity``.
    """
    corpus_size, text_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    buckets = task_count(texts.sparkSession, text_bytes or 0, BUCKET_BYTES)
    # Sort so that a retried task produces the same batches and batch IDs, and duplicates are batched together.
    indexed = texts.sortWithinPartitions("node").select(
        "node", "text", F.monotonically_increasing_id().alias("row")
    )
    requests = map_batches(
        indexed,
        partial(_emit_frequency_requests, size=size, buckets=buckets),
        _MESSAGES_SCHEMA,
    )
    responses = map_buckets(
        requests, buckets, _resolve_frequency_requests, _MESSAGES_SCHEMA
    )
    build_vectors = partial(
        _build_weighted_vectors,
        corpus_size=corpus_size,
        idf_floor=idf_floor,
        min_shared=min_shared,
    )
    return map_groups(responses, ["batch"], build_vectors, VECTORS_SCHEMA)
