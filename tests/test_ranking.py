"""Compare distributed ranking, quantiles and skew joins with single-node reference implementations."""

import random
from collections import Counter
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keepline.functions.literals import create_literal_df
from keepline.operators import ranking
from keepline.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from keepline.operators.quantiles import (
    rank_to_bucket,
    bucket_upper_ranks,
    quantile_buckets,
)
from keepline.operators.ranking import (
    RangePartitionedOrder,
    latest_per_key,
    top_per_group,
)
from keepline.sources.scratch import materialize
from tests.helpers import sort_rows, get_physical_plan, collect_sorted_rows

GROUPS = ["large", "small", None]


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Generate skewed records where one group and one value each account for well over a third of the rows."""
    rng = random.Random(1)
    return [
        (
            rng.choices(GROUPS, [30, 1, 5])[0],
            rng.choice([0, rng.randint(-40, 40)]),
            f"id{i}",
        )
        for i in range(5000)
    ]


@pytest.fixture(scope="module")
def table(spark, records):
    return materialize(
        create_literal_df(
            spark, records, "team string, value int, id string"
        ).repartition(5)
    )


def get_sorted_group(records, group):
    return sorted(record[1:] for record in records if record[0] == group)


def test_running_sums_and_lead_values(table, records, without_broadcasts):
    order = RangePartitionedOrder(table, ["value", "id"], ["team"])
    sums_df = order.with_sums(
        table, {"rank": F.lit(1), "so_far": F.col("value")}, {"size": F.lit(1)}
    )
    expected_sums, expected_leads = [], []
    for group in GROUPS:
        values, ids = zip(*get_sorted_group(records, group))
        expected_sums += zip(
            ids, range(1, len(ids) + 1), accumulate(values), [len(ids)] * len(ids)
        )
        expected_leads += zip(ids, [*ids[1:], None])
    assert collect_sorted_rows(sums_df, "id", "rank", "so_far", "size") == sort_rows(
        expected_sums
    )
    leads_df = order.with_sums(table, {}, following={"next": F.col("id")})
    assert collect_sorted_rows(leads_df, "id", "next") == sort_rows(expected_leads)


def test_returns_rows_at_requested_ranks(table, records):
    order = RangePartitionedOrder(table, ["value", "id"], ["team"])
    ranks_by_group = {
        group: [1, size // 2, size // 2, size]
        for group, size in order.group_sizes().items()
    }
    assert set(ranks_by_group) == {(group,) for group in GROUPS}
    for group, rows in order.rows_at(ranks_by_group).items():
        expected = get_sorted_group(records, *group)
        assert [(row.value, row.id) for row in rows] == [
            expected[rank - 1] for rank in ranks_by_group[group]
        ]


def test_tied_values_are_distributed_across_partitions(spark, without_broadcasts):
    tied_df = materialize(spark.range(40_000).withColumn("value", F.lit(1)))
    ranked_df = (
        RangePartitionedOrder(tied_df, ["value", "id"])
        .with_rank(tied_df, "rank")
        .select("id", "rank", F.spark_partition_id())
    )
    rows = ranked_df.collect()
    assert all(rank == row_id + 1 for row_id, rank, _ in rows)
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values())
        < len(rows) / 4
    )


def test_ranks_are_correct_at_max_range_count(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MIN_RANGES", ranking.MAX_RANGES)
    df = materialize(
        spark.range(130_000).withColumn("name", F.format_string("customer %09d", "id"))
    )
    order = RangePartitionedOrder(df, ["name"])
    assert order.with_rank(df, "rank").where("rank = id + 1").count() == 130_000
    assert [row.id for row in order.rows_at({(): [1, 77_777, 130_000]})[()]] == [
        0,
        77_776,
        129_999,
    ]


@pytest.mark.parametrize("buckets", [4, 5, 10])
def test_rank_to_bucket_matches_pandas(spark, buckets):
    sizes = range(2, 60)
    ranks_df = create_literal_df(
        spark,
        [(size, rank) for size in sizes for rank in range(1, size + 1)],
        "size long, rank long",
    )
    actual = collect_sorted_rows(
        ranks_df.withColumn(
            "bucket", rank_to_bucket(F.col("rank"), F.col("size"), buckets)
        )
    )
    for size, rank, bucket in actual:
        assert bucket == 1 + sum(
            rank > upper_rank for upper_rank in bucket_upper_ranks(size, buckets)
        )
    for size in (7, 14, 22, 59):
        expected = pd.qcut(range(size), buckets, labels=False) + 1
        assert [
            bucket for group_size, _, bucket in actual if group_size == size
        ] == list(expected)


@pytest.mark.parametrize("size, partitions", [(7, 1), (1499, 3), (3003, 11)])
def test_quantile_buckets_match_pandas(spark, size, partitions):
    rng = random.Random(size)
    rows = [
        (f"c{i}", rng.randint(0, 300), rng.choice([1, 1, 2, 3])) for i in range(size)
    ]
    df = materialize(
        create_literal_df(spark, rows, "id string, days int, orders long").repartition(
            partitions
        )
    )
    bucket_cols = quantile_buckets(df, ["days", "orders"], 5, "id", keep_ties=["days"])

    pdf = pd.DataFrame(sorted(rows), columns=df.columns)
    expected_by_value = pd.qcut(pdf.days, 5, labels=False) + 1
    expected_by_rank = pd.qcut(pdf.orders.rank(method="first"), 5, labels=False) + 1
    bucketed_df = df.select("id", *bucket_cols)
    assert collect_sorted_rows(bucketed_df) == list(
        zip(pdf.id, expected_by_value, expected_by_rank)
    )
    assert "Exchange" not in get_physical_plan(bucketed_df)


def test_top_per_group(table, records):
    expected = [
        (group, position, id_)
        for group in GROUPS
        for position, (_, id_) in enumerate(
            get_sorted_group(records, group)[:200], start=1
        )
    ]
    top_df = top_per_group(table, ["team"], ["value", "id"], 200)
    assert collect_sorted_rows(top_df, "team", "position", "id") == sort_rows(expected)
    assert "WindowGroupLimit" in get_physical_plan(top_df)


def test_latest_per_key_keeps_whole_rows(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, None, "only"),
    ]
    latest_df = latest_per_key(
        create_literal_df(spark, rows, "key string, version int, text string"),
        ["key"],
        ["version"],
    )
    assert collect_sorted_rows(latest_df) == [("a", 2, None), (None, None, "only")]


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame where half of the rows are exact duplicates with key 0."""
    return spark.range(0, 20_000, numPartitions=40).selectExpr("id * (id % 2) AS key")


def names(spark):
    return spark.range(0, 10_000).select(
        F.col("id").cast("int").alias("key"), F.col("id").cast("string").alias("name")
    )


def test_small_lookup_uses_broadcast_join(spark, hot_rows):
    assert "BroadcastHashJoin" in get_physical_plan(
        Lookup(names(spark), ["key"]).join(hot_rows)
    )


def test_binary_values_count_towards_broadcast_limit(
    spark, hot_rows, without_broadcasts, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, "10000")
    lookup_df = spark.range(10).select(
        F.col("id").alias("key"), F.lit(bytes(2000)).alias("content")
    )
    assert "Broadcast" not in get_physical_plan(
        Lookup(lookup_df, ["key"]).join(hot_rows)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_distributes_hot_key_across_partitions(
    spark, hot_rows, without_broadcasts, how
):
    lookup = Lookup(names(spark), ["key"])
    joined_df = lookup.join(hot_rows, how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    expected = collect_sorted_rows(hot_rows.join(names(spark), "key", how))
    assert (
        collect_sorted_rows(joined_df)
        == collect_sorted_rows(lookup.join_batch(hot_rows, how))
        == expected
    )
    hot_key_counts = Counter(
        partition_id
        for key, partition_id in joined_df.select(
            "key", F.spark_partition_id()
        ).collect()
        if key == 0
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 3
