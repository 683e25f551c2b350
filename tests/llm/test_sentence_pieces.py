"""Tests that the backtracking encoder and the decoder match the sentencepiece package."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from keepline.functions.literals import create_literal_df
from keepline.llm import jobs
from keepline.llm.tokens.backtracking import Segmenter
from keepline.llm.tokens.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    enumerate_texts,
    generate_text,
    read_column_by_doc_id,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "ing",
    "a",
    "e",
    "=",
    "-",
    ".",
    "1",
]
FRAGMENTS += ["<s>", "é", "\U0001f9ff"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def codec(piece_model):
    return PieceCodec(Path(piece_model).read_bytes())


@HYPOTHESIS_SETTINGS
@given(
    scores=st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=25
    ),
    text=st.text("aab?", max_size=40),
)
def test_backtracking_matches_bpe_merging_for_any_vocabulary_including_ties(
    scores, text
):
    segmenter = Segmenter({"a": 0, **scores})
    assert segmenter.segment(text) == segmenter.merged(text)


def test_longest_match_is_skipped_when_unreachable_by_bpe_merges():
    assert Segmenter({"a": 0, "b": 0, "c": 0, "ab": 1, "bc": 2}).segment("abc") == [
        "a",
        "bc",
    ]


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_sentencepiece(library, codec, texts):
    expected = [library.encode(text, add_bos=True, add_eos=True) for text in texts]
    assert (
        codec.encode(pa.array(texts), add_start=True, add_end=True).to_pylist()
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(
    lists=st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 28705]) | st.integers(0, 300), max_size=8
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(library, codec, lists):
    expected = [library.decode(token_ids) or "" for token_ids in lists]
    assert codec.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == expected


def test_edge_case_and_very_long_texts_round_trip(spark, library, piece_model):
    rows = [
        *enumerate_texts(
            [*EDGE_CASE_TEXTS, generate_text(30_000, 1), "ab" * 50_000, " " * 20_000]
        ),
        (None, "x"),
        (None, "x"),
    ]
    decoded_df = decode_pieces(
        encode_pieces(create_documents_df(spark, rows), piece_model), piece_model
    )
    expected = (
        (doc_id, library.encode(text or "", add_eos=True), text or "")
        for doc_id, text in rows
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "ids", "decoded") == sort_rows(
        expected
    )


def test_handles_null_token_ids_and_empty_input(spark, piece_model):
    encoded_df = create_literal_df(
        spark, [(None,), ([],), ([None, 264, 2],)], "ids array<bigint>"
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, piece_model), "decoded") == [
        ("",),
        ("",),
        ("a",),
    ]
    assert encode_pieces(create_documents_df(spark, []), piece_model).collect() == []


def test_round_trip_job_digests_match_sentencepiece(spark, small_shop, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = library.encode(text, add_eos=True)
        texts = " ".join(map(str, token_ids)), library.decode(token_ids)
        return (
            doc_id,
            len(token_ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = (
        build_expected_row(*row)
        for row in read_column_by_doc_id(small_shop, "documents", "text").items()
    )
    assert collect_sorted_rows(jobs.piece_round_trip(spark, small_shop)) == sort_rows(
        expected
    )
