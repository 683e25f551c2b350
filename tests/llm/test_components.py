"""Test connected components on path and star graphs partitioned across many tasks."""

import random

from keepline.functions.literals import create_literal_df
from keepline.llm.support.components import connected_components


def test_finds_path_and_star_components_across_partitions(spark, without_broadcasts):
    rng = random.Random(1)
    path_nodes = [node_id.to_bytes(2, "big") for node_id in rng.sample(range(300), 300)]
    star_nodes = [node_id.to_bytes(2, "big") for node_id in range(1000, 1300)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((node, star_nodes[-1]) for node in star_nodes),
    ] * 2
    rng.shuffle(edges)
    actual = connected_components(
        create_literal_df(spark, edges, "node binary, parent binary"),
        links_per_task=250,
    ).collect()
    assert dict(actual) == dict.fromkeys(path_nodes, min(path_nodes)) | dict.fromkeys(
        star_nodes, star_nodes[0]
    )
