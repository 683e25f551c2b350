"""Test the grid order join against a brute-force cosine similarity matrix."""

import numpy as np

from keepline.catalog import discover_jobs
from keepline.cli import main
from keepline.functions.literals import create_literal_df
from keepline.llm import jobs
from keepline.llm.dedup.grid_join import (
    GridSettings,
    candidate_leaf_pairs,
    link_embeddings,
)
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import with_clashing_columns


def run_link_embeddings(
    spark, rows: list[tuple], settings: GridSettings = GridSettings()
) -> list[tuple]:
    embeddings_df = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return collect_sorted_rows(
        link_embeddings(with_clashing_columns(embeddings_df), settings)
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(700, 6)) * [1, 1, 1, 0.2, 0.05, 0.05]
    dense_cluster = random_vectors[0] + rng.normal(size=(250, 6)) * 0.01
    vectors = np.concatenate(
        [
            random_vectors,
            dense_cluster,
            np.tile(random_vectors[1], (50, 1)),
            random_vectors[:20] * 3,
        ]
    )
    labels = rng.choice([0, 0, 0, 1], len(vectors))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = np.arange(len(vectors))
    while not np.array_equal(
        propagated_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1),
        component_ids,
    ):
        component_ids = propagated_ids
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert (
        run_link_embeddings(
            spark, rows, GridSettings(axes=3, block_size=40, leaf_size=8)
        )
        == expected
    )


def test_prunes_distant_leaf_pairs():
    points = np.linspace(0, 100, 1024)[:, None]
    pairs = list(
        candidate_leaf_pairs(
            points, range(1024), range(1024), GridSettings(leaf_size=8)
        )
    )
    assert len(pairs) == 128 + 127


def test_invalid_vectors_stay_unlinked_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        (None, [1.0, 0.1], 1),
    ]
    assert run_link_embeddings(spark, rows) == sort_rows(
        [
            *singletons,
            (30, 3, 30, True),
            *[(31, 3, 30, False)] * 2,
            (None, 3, 30, False),
        ]
    )


def test_handles_empty_input(spark):
    assert run_link_embeddings(spark, []) == []


def test_job_runs_from_cli(spark, small_shop, tmp_path):
    argv = ["embedding_duplicates", "--input", small_shop, "--output", str(tmp_path)]
    assert main(argv, discover_jobs(jobs), as_parquet=True) == 0
    output_df = spark.read.parquet(str(tmp_path / "embedding_duplicates"))
    assert collect_sorted_rows(output_df, "vec_id") == collect_sorted_rows(
        spark.read.parquet(f"{small_shop}/embeddings.parquet"), "vec_id"
    )
