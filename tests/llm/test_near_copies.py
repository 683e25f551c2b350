"""Test weighted sampling against exact weighted Jaccard, and near-duplicate clusters against brute force."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from keepline.llm import jobs
from keepline.llm.dedup.near_copies import (
    NearDuplicateSettings,
    cluster_near_duplicates,
)
from keepline.llm.dedup.weighted_sampling import consistent_samples
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    enumerate_texts,
    generate_text,
    read_column_by_doc_id,
)


@pytest.mark.parametrize("scale", [1.0, 0.8, 0.3, 7.0])
def test_sample_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**62, 300)
    weights = rng.gamma(1.0, size=300)
    scaled_weights = weights * np.where(np.arange(300) < 200, scale, 1.0)
    collision_rate = np.mean(
        consistent_samples(elements, weights, 4000)
        == consistent_samples(elements, scaled_weights, 4000)
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights, scaled_weights).sum()
        / np.maximum(weights, scaled_weights).sum(),
        abs=0.03,
    )


def brute_force_near_duplicates(
    rows: list[tuple], settings: NearDuplicateSettings
) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    words_by_doc = [re.findall(r"\w+", text.lower()) for text in texts]
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
        for words in words_by_doc
    ]
    doc_frequencies = Counter(
        shingle for counts in shingle_counts for shingle in counts
    )

    def idf(shingle: tuple) -> float:
        base_idf = math.log((len(rows) + 1) / doc_frequencies[shingle], len(rows) + 1)
        return settings.idf_floor + (1 - settings.idf_floor) * base_idf

    vectors = [
        {shingle: count * idf(shingle) for shingle, count in counts.items()}
        for counts in shingle_counts
    ]
    total_weights = [sum(vector.values()) for vector in vectors]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = sum(
            min(vectors[a][shingle], vectors[b][shingle])
            for shingle in vectors[a].keys() & vectors[b].keys()
        )
        if texts[a] == texts[b] or (
            overlap
            and overlap / (total_weights[a] + total_weights[b] - overlap)
            >= settings.threshold
        ):
            for member in (merged_cluster := clusters[a] | clusters[b]):
                clusters[member] = merged_cluster
    cluster_doc_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in clusters
    ]
    return sort_rows(
        (row[0], min(doc_ids, default=None), len(members))
        for row, doc_ids, members in zip(rows, cluster_doc_ids, clusters)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(1, f"{seed} {index}")
    return " ".join(words)


def assert_clusters_match_brute_force(spark, settings: NearDuplicateSettings) -> None:
    variants = [
        apply_random_edits(generate_text(200, 1), 1 + n % 6, n) for n in range(60)
    ]
    edit_chain = [generate_text(200, 2)]
    for step in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, 100 + step))
    shared_prefix_texts = [
        f"{generate_text(60, 3)} {generate_text(60, 200 + n)}" for n in range(10)
    ]
    weighting_cases = [
        generate_text(30, 4),
        " ".join([generate_text(30, 4)] * 5),
        " ".join([generate_text(30, 4)] * 6),
        "Two words",
        "two, WORDS!",
    ]
    long_texts = [
        generate_text(20_000, 5),
        apply_random_edits(generate_text(20_000, 5), 50, 6),
    ]
    rows = enumerate_texts(
        [
            *variants,
            *edit_chain,
            *shared_prefix_texts,
            *weighting_cases,
            *long_texts,
            *EDGE_CASE_TEXTS,
            *[variants[5]] * 40,
        ]
    )
    rows += [
        rows[0],
        (0, generate_text(50, 7)),
        (None, edit_chain[3]),
        (None, generate_text(50, 8)),
    ]
    actual = collect_sorted_rows(
        cluster_near_duplicates(create_documents_df(spark, rows), settings),
        "doc_id",
        "class_id",
        "class_size",
    )
    assert actual == brute_force_near_duplicates(rows, settings)


def test_clusters_match_brute_force_without_idf_floor(spark):
    assert_clusters_match_brute_force(spark, NearDuplicateSettings(idf_floor=0.0))


def test_clusters_match_brute_force_with_small_blocks_and_shuffle_joins(
    spark, without_broadcasts
):
    assert_clusters_match_brute_force(spark, NearDuplicateSettings(block_size=4))


def test_job_keeps_one_document_per_cluster(spark, small_shop):
    expected = brute_force_near_duplicates(
        list(read_column_by_doc_id(small_shop, "documents", "text").items()),
        NearDuplicateSettings(),
    )
    assert collect_sorted_rows(jobs.near_duplicate_classes(spark, small_shop)) == [
        (*row, row[0] == row[1]) for row in expected
    ]
