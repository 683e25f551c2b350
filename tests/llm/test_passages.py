"""Test repeated passage removal against brute-force window counts, and the run merge against a plain sort."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepline.llm import jobs
from keepline.llm.dedup import suffix_runs
from keepline.llm.dedup.passages import remove_repeated_passages
from keepline.llm.dedup.suffix_runs import front_encode, merge_runs
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    enumerate_texts,
    generate_text,
    read_column_by_doc_id,
)


def merged(runs: list[list[bytes]]) -> list[tuple[bytes, int]]:
    strings = [string for run in runs for string in run]
    entries = [entry for run in runs for entry in front_encode(run)]
    run_offsets = [0, *accumulate(map(len, runs))]
    merge_order = merge_runs(
        [prefix_length for prefix_length, _ in entries],
        [suffix for _, suffix in entries],
        run_offsets,
    )
    return [(strings[index], prefix_length) for index, prefix_length in merge_order]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.text("ab\0", max_size=6).map(str.encode), min_size=1, max_size=8
        ).map(sorted),
        max_size=9,
    )
)
def test_merge_returns_sorted_strings_with_common_prefix_lengths(runs):
    sorted_strings = sorted(string for run in runs for string in run)
    assert merged(runs) == [
        (b, len(os.path.commonprefix([a, b])))
        for a, b in zip([b"", *sorted_strings], sorted_strings)
    ]


def test_merge_skips_redundant_prefix_comparisons(monkeypatch):
    runs = [
        [b"x" * 1000 + bytes([step, run]) for step in range(50)] for run in range(8)
    ]
    entries = [entry for run in runs for entry in front_encode(run)]
    prefix_lengths = []
    original_common_prefix = suffix_runs.common_prefix
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda *pair: prefix_lengths.append(original_common_prefix(*pair))
        or prefix_lengths[-1],
    )
    assert len(list(merge_runs(*zip(*entries), range(0, 401, 50)))) == 400
    assert sum(length >= 1000 for length in prefix_lengths) == 7


def brute_force_passage_removal(rows: list[tuple], length: int) -> list[tuple]:
    contents = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [
            hash(content[start : start + length])
            for start in range(len(content) - length + 1)
        ]
        for content in contents
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), content, doc_hashes in zip(rows, contents, hashes_by_doc):
        removal_mask = bytearray(len(content))
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if hash_counts[window_hash] > 1
        ):
            removal_mask[start : start + length] = b"\1" * length
        removed_spans = (
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [(offsets[0], offsets[-1] + 1) for offsets in removed_spans],
                kept_bytes,
            )
        )
    return sort_rows(results)


def run_passage_removal(spark, rows: list[tuple], **options) -> list[tuple]:
    return collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows), **options),
        "doc_id",
        "removed",
        "kept_bytes",
    )


def test_removes_repeats_at_length_threshold_without_spanning_document_boundaries(
    spark,
):
    passage, other_passage, split_passage = (
        "".join(random.Random(n).choices("abcdef", k=400)) for n in range(3)
    )
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"<{other_passage[1:]}>",
        f"[{other_passage[1:]}]",
        split_passage,
        split_passage[:200],
        split_passage[200:],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "z" * 400,
        "y" * 401,
        "é" * 3_000,
        f"{generate_text(99, 1)} è {generate_text(99, 1)} é",
    ]
    texts += [generate_text(40_000, 2) + passage]
    rows = [
        *enumerate_texts(texts),
        *[(50, generate_text(90, 3))] * 2,
        (50, generate_text(90, 4)),
        (None, passage),
        (None, generate_text(90, 5)),
    ]
    assert run_passage_removal(spark, rows) == brute_force_passage_removal(rows, 400)


@pytest.mark.parametrize("length, crowd", [(13, 1000), (40, 1000), (40, 3), (1, 3)])
def test_removes_exactly_the_repeated_windows_from_mutated_copies(
    spark, without_broadcasts, length, crowd
):
    rng = random.Random(length)
    base_chars = rng.choices("ab", k=300)
    suffixes = [base_chars[rng.randrange(100) :] for _ in range(30)]
    texts = [
        "".join(rng.choice("abc") if rng.random() < 0.1 else char for char in suffix)
        for suffix in suffixes
    ]
    rows = enumerate_texts(texts + texts[:1] * 40 + ["d"])
    assert run_passage_removal(
        spark, rows, min_bytes=length, crowd=crowd
    ) == brute_force_passage_removal(rows, length)


def test_handles_empty_input(spark):
    assert run_passage_removal(spark, []) == []


def test_job_report_matches_brute_force(spark, small_shop):
    texts = read_column_by_doc_id(small_shop, "documents", "text")
    assert collect_sorted_rows(jobs.repeated_passage_report(spark, small_shop)) == [
        (
            doc_id,
            num_bytes := len(texts[doc_id].encode()),
            num_bytes - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, removed_spans, kept_bytes in brute_force_passage_removal(
            list(texts.items()), 400
        )
    ]
