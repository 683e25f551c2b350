"""Packing documents into training sequences by power-of-two decomposition.

A document of 1,300 tokens becomes sequences of 1,024, 256, 16 and 4. Sequences of equal length
form a bucket, from which a trainer samples whole batches. No padding is needed, and no sequence
crosses a document boundary (Pouransari et al., "Dataset Decomposition", 2024).
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keepline.llm.support.arrow import (
    to_binary_array,
    sizes_to_offsets,
    ship_package,
    slices_by_size,
)
from keepline.llm.support.frames import materialize_with_conf, text_or_empty
from keepline.llm.tokens.vocabulary import broadcast_file
from keepline.llm.tokens.word_cache import TEXT_BYTES_PER_CALL
from keepline.llm.tokens.word_encoder import WordEncoder
from keepline.operators.lookup import Lookup
from keepline.operators.ranking import RangePartitionedOrder

MAX_LENGTH = 1024

_SEQUENCES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "shard": pa.int64(),
        "shard_position": pa.int64(),
    }
)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: bytes) -> WordEncoder:
    """Return one encoder per Python worker, so that its word cache is reused across tasks."""
    return WordEncoder(tokenizer_file)


def split_into_powers_of_two(
    counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each count into powers of two, largest first. Return each part's index into ``counts`` and exponent."""
    exponents = np.arange(max_length.bit_length())[::-1]
    repeats = counts[:, None] >> exponents
    repeats[:, 1:] &= 1
    parent_indices = np.repeat(np.arange(len(counts)), repeats.sum(axis=1))
    return parent_indices, np.repeat(np.tile(exponents, len(counts)), repeats.ravel())


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = MAX_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per sequence. Each document token, and the appended ``end_id``, is in exactly one sequence.

    - ``doc_id``, ``doc_tokens`` (including ``end_id``), ``start`` within the document and ``length``;
    - ``ids``: the token ids as little-endian unsigned 32-bit integers;
    - ``sequence_id``: consecutive from 0, ordered by bucket from longest to shortest, so that a batch
      is a range of ids. Within a bucket, sequences follow the order in which the table was read;
    - ``offset``: where the document chunk starts in its sequence, always 0.

    Each task numbers its own sequences and only the counts are shuffled, never tokens. A null or
    empty text yields only ``end_id``. Duplicate rows and rows with a null id are packed like any
    other, and extra columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"the longest sequence must be a power of two, not {max_length}"
        )
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer = broadcast_file(spark, tokenizer_path)

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_sizes = np.zeros(max_length.bit_length(), np.int64)
        for rows in (
            batch[part]
            for batch in batches
            for part in slices_by_size(batch["text"], TEXT_BYTES_PER_CALL)
        ):
            ids, counts = _get_encoder(tokenizer.value).encode(rows["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            doc_indices, exponents = split_into_powers_of_two(counts, max_length)
            offsets = sizes_to_offsets(1 << exponents)
            positions = np.zeros(len(doc_indices), np.int64)
            for exponent in np.unique(exponents):
                bucket_rows = np.flatnonzero(exponents == exponent)
                positions[bucket_rows] = bucket_sizes[exponent] + np.arange(
                    len(bucket_rows)
                )
                bucket_sizes[exponent] += len(bucket_rows)
            columns = {
                "doc_id": rows["doc_id"].take(doc_indices),
                "start": offsets[:-1] - sizes_to_offsets(counts)[doc_indices],
                "length": 1 << exponents,
                "doc_tokens": counts[doc_indices],
                "ids": to_binary_array(ids, offsets * ids.itemsize),
                "shard": np.full(len(doc_indices), TaskContext.get().partitionId()),
                "shard_position": positions,
            }
            yield pa.record_batch(columns, _SEQUENCES_SCHEMA)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sequences = materialize_with_conf(
        texts.mapInArrow(decompose, from_arrow_schema(_SEQUENCES_SCHEMA))
    )
    sizes = materialize_with_conf(sequences.groupBy("length", "shard").count())
    running_totals = RangePartitionedOrder(
        sizes, [-F.col("length"), "shard"]
    ).with_sums(sizes, {"through": F.col("count")})
    first_ids = materialize_with_conf(
        running_totals.select(
            "length", "shard", (F.col("through") - F.col("count")).alias("first_id")
        )
    )
    return (
        Lookup(first_ids, ["length", "shard"])
        .join(sequences)
        .withColumns(
            {
                "sequence_id": F.col("first_id") + F.col("shard_position"),
                "offset": F.lit(0).cast("bigint"),
            }
        )
        .select(
            "doc_id", "doc_tokens", "start", "length", "ids", "sequence_id", "offset"
        )
    )
