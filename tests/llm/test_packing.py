"""Test that power-of-two packing puts each token in exactly one sequence and matches the tokenizer's ids."""

import json
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keepline.llm import jobs
from keepline.llm.tokens import word_cache
from keepline.llm.tokens.packing import pack_documents
from keepline.llm.tokens.word_encoder import WordEncoder
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    enumerate_texts,
    generate_text,
    read_column_by_doc_id,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\u3000",
    "\x1f",
    "'s",
    "'",
    "it",
    "é",
    "я",
    "7",
    "!",
]
TEXTS = st.text() | st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def ids_of(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder(byte_tokenizer):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_cache, "CACHED_BYTES", 200)
        yield WordEncoder(Path(byte_tokenizer).read_bytes())


def split_token_chunks(token_ids: list[int], max_length: int):
    start = 0
    while start < len(token_ids):
        length = min(max_length, 2 ** ((len(token_ids) - start).bit_length() - 1))
        yield start, length, np.array(
            token_ids[start : start + length], "<u4"
        ).tobytes(), len(token_ids)
        start += length


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_cached_word_encoding_matches_tokenizer(forgetful_encoder, ids_of, texts):
    token_ids, token_counts = forgetful_encoder.encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(token_ids, token_counts.cumsum()[:-1])
    ] == [ids_of(text) for text in texts]


def test_encodes_full_text_when_tokenizer_has_normalizer(byte_tokenizer, ids_of):
    lowercase_config = json.loads(Path(byte_tokenizer).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    assert WordEncoder(json.dumps(lowercase_config).encode()).encode(pa.array(["A B"]))[
        0
    ].tolist() == ids_of("a b")


def test_splits_edge_case_documents_into_length_buckets(
    spark, byte_tokenizer, ids_of, without_broadcasts
):
    rows = (
        enumerate_texts(
            [
                *EDGE_CASE_TEXTS,
                generate_text(20_000, 1),
                *(" a" * size for size in (62, 63, 64)),
            ]
        )
        + [(None, "x y")] * 2
    )
    packed = pack_documents(
        create_documents_df(spark, rows), byte_tokenizer, max_length=64, end_id=7
    ).collect()
    expected = Counter(
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in split_token_chunks([*ids_of(text), 7], 64)
    )
    assert (
        Counter(
            (row.doc_id, row.start, row.length, bytes(row.ids), row.doc_tokens)
            for row in packed
        )
        == expected
    )

    sequence_ids, lengths = zip(
        *sorted((row.sequence_id, row.length) for row in packed)
    )
    assert list(sequence_ids) == list(range(len(packed))) and list(lengths) == sorted(
        lengths, reverse=True
    )


def test_handles_empty_input_and_rejects_non_power_of_two_length(spark, byte_tokenizer):
    assert (
        pack_documents(create_documents_df(spark, []), byte_tokenizer).collect() == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(create_documents_df(spark, []), byte_tokenizer, max_length=1000)


def test_job_reports_every_sequence(spark, small_shop, ids_of):
    expected = (
        (doc_id, start, length, crc32(token_bytes), doc_tokens, 0)
        for doc_id, text in read_column_by_doc_id(
            small_shop, "documents", "text"
        ).items()
        for start, length, token_bytes, doc_tokens in split_token_chunks(
            [*ids_of(text), 0], 1024
        )
    )
    assert collect_sorted_rows(
        jobs.packed_sequences(spark, small_shop).drop("sequence_id")
    ) == sort_rows(expected)
