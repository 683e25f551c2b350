"""Tests for RFM scores, segments and labels against hand-computed values, and for the jobs that maintain them."""

import logging
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from keepline import DEFAULTS
from keepline.functions.literals import create_literal_df
from keepline.operators import rfm
from keepline.operators.mart import with_value_tier
from keepline.plain_sql import build_query
from keepline.plans.segments import profiles, scoring
from keepline.plans.shop import Shop
from keepline.sources.schemas import CUSTOMERS, PURCHASES, InputError
from tests.helpers import (
    SNAPSHOT_DATE,
    assert_matches_sql,
    days_ago,
    get_file_mtimes,
    get_physical_plan,
    make_purchase,
    read_csv_folder,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

# id, recency, frequency, spend, average order value, R, F, M, RFM total, segment, churned, value tier
WORKED_EXAMPLE = [
    ("01", 0, 4, "400", 100, 5, 5, 5, 15, "Champions", 0, "Platinum"),
    ("02", 5, 1, "20", 20, 5, 1, 1, 7, "New Customers", 0, "Silver"),
    ("03", 10, 3, "150", 50, 5, 4, 4, 13, "Champions", 0, "Platinum"),
    ("04", 10, 2, "1.09", 0.55, 5, 2, 1, 8, "New Customers", 0, "Bronze"),
    ("05", 30, 1, "30", 30, 4, 1, 2, 7, "New Customers", 0, "Silver"),
    ("06", 60, 2, "50", 25, 3, 3, 2, 8, "Needs Attention", 0, "Silver"),
    ("07", 90, 2, "120", 60, 3, 3, 4, 10, "Loyal Customers", 0, "Gold"),
    ("08", 91, 4, "500", 125, 2, 5, 5, 12, "At Risk", 1, "Platinum"),
    ("09", 200, 1, "10", 10, 2, 1, 1, 4, "Hibernating", 1, "Bronze"),
    ("10", 300, 2, "60", 30, 1, 4, 3, 8, "At Risk", 1, "Gold"),
    ("11", 400, 1, "200", 200, 1, 2, 5, 8, "Lost", 1, "Platinum"),
    ("12", 500, 3, "90", 30, 1, 5, 3, 9, "At Risk", 1, "Gold"),
    ("13", 90, 0, "0", 0, 1, 1, 1, 1, "Hibernating", 0, "Bronze"),
    ("14", 91, 0, "0", 0, 1, 1, 1, 1, "Hibernating", 1, "Bronze"),
]


def test_features_match_worked_example(spark, tmp_path):
    customers, purchases = [], []
    for id_, recency, frequency, spend, *_ in WORKED_EXAMPLE:
        customers.append(
            (
                id_,
                days_ago(600 if frequency else recency),
                30,
                "Other",
                "East",
                "Referral",
            )
        )
        purchases += [
            make_purchase(f"{id_}-{n}", id_, days_ago(recency + n), "0" if n else spend)
            for n in range(frequency)
        ]
    input_dir = write_inputs(tmp_path, (CUSTOMERS, customers), (PURCHASES, purchases))
    result = with_value_tier(
        Shop.open(spark, input_dir, [CUSTOMERS, PURCHASES]).features
    )
    columns = "customer_id recency_days frequency avg_order_value r_score f_score m_score rfm_total segment churned"
    assert collect_sorted_rows(result, *columns.split(), "customer_value_tier") == [
        row[:3] + row[4:] for row in WORKED_EXAMPLE
    ]


def test_rfm_segments_writes_output_and_logs_summary(spark, tmp_path, caplog):
    purchases = [
        make_purchase(None, "no ids", days_ago(-2), "5"),
        make_purchase(None, "no ids", None, "7"),
        make_purchase("1", "undated", None),
        make_purchase("2", None, SNAPSHOT_DATE),
    ]
    input_dir = write_inputs(tmp_path / "in", (PURCHASES, purchases))
    with caplog.at_level(logging.INFO, "keepline"):
        for _ in range(2):
            result = scoring.rfm_segments(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(result) == [
        ("no ids", -2, 0, 12.0, None, 5, 1, 1, "511", 7, "New Customers")
    ]
    assert [
        (row["customer_id"], row["monetary"])
        for row in read_csv_folder(tmp_path / "out" / "rfm_segments")
    ] == [("no ids", "12.00")]
    assert (
        "New Customers: 1 buyers" in caplog.text and "left out 1 buyers" in caplog.text
    )


def test_empty_purchases_produce_no_segments(spark, tmp_path):
    assert scoring.rfm_segments(
        spark, write_inputs(tmp_path, (PURCHASES, []))
    ).isEmpty()


def test_missing_columns_fail_before_any_write(spark, tmp_path):
    (tmp_path / "transactions.csv").write_text(
        "customer_id,transaction_date\nA,2025-01-01\n"
    )
    with pytest.raises(InputError, match="transaction_id, amount"):
        scoring.rfm_segments(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_time_of_day_affects_only_recency(spark, tmp_path):
    lines = [
        "1,a,2025-12-30,1",
        "2,b,2025-12-30 12:00:00,1",
        "3,c,2025-12-31T12:00:00,1",
    ]
    (tmp_path / "transactions.csv").write_text(
        "\n".join([",".join(PURCHASES.required), *lines])
    )
    shop = Shop.open(spark, str(tmp_path), [PURCHASES])
    assert collect_sorted_rows(shop.buyers, "customer_id", "recency_days") == [
        ("a", 1),
        ("b", 0),
        ("c", -1),
    ]
    assert collect_sorted_rows(shop[PURCHASES], "transaction_date") == [
        (days_ago(1),),
        (days_ago(1),),
        (SNAPSHOT_DATE,),
    ]


def test_accepts_numeric_ids_and_double_amounts(spark):
    rows = [(i, i, days_ago(i), 0.1 * i) for i in (2, 10, 100)]
    purchases = create_literal_df(
        spark,
        rows,
        "transaction_id long, customer_id long, transaction_date date, amount double",
    )
    buyers = rfm.segment_purchases(purchases, DEFAULTS)
    assert collect_sorted_rows(buyers, "customer_id", "rfm_score") == [
        (2, "511"),
        (10, "333"),
        (100, "155"),
    ]


def test_purchases_are_pruned_and_partially_aggregated_before_single_shuffle(
    spark, small_shop
):
    plan = get_physical_plan(
        rfm.buyer_metrics(
            Shop.open(spark, small_shop, [PURCHASES])[PURCHASES], SNAPSHOT_DATE
        )
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert "IsNotNull(customer_id)" in plan and "category" not in plan


def test_incremental_merge_ingests_only_new_rows(spark, tmp_path):
    output_dir = tmp_path / "out"
    initial_rows = [
        make_purchase("1", "a", None, arrived=date(2025, 2, 1)),
        make_purchase("2", "b", date(2025, 11, 1)),
    ]
    same_quarter_rows = [
        make_purchase("3", "a", date(2025, 11, 2)),
        make_purchase("4", "b", date(2025, 5, 5), arrived=date(2025, 11, 3)),
    ]
    scoring.incremental_rfm_merge(
        spark,
        write_inputs(tmp_path / "first", (PURCHASES, initial_rows)),
        str(output_dir),
    )
    full_input_dir = write_inputs(
        tmp_path / "all", (PURCHASES, initial_rows + same_quarter_rows)
    )
    assert_matches_sql(
        scoring.incremental_rfm_merge(spark, full_input_dir, str(output_dir)),
        full_input_dir,
        "rfm_segments",
    )

    mtimes_before = get_file_mtimes(output_dir)
    assert_matches_sql(
        scoring.incremental_rfm_merge(spark, full_input_dir, str(output_dir)),
        full_input_dir,
        "rfm_segments",
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_backfill_computes_only_incomplete_or_requested_snapshots(
    spark, awkward_shop, tmp_path
):
    history_dir = tmp_path / "rfm_history"
    october_settings = replace(DEFAULTS, snapshot_date=date(2025, 10, 31))
    scoring.monthly_rfm_backfill(
        spark, awkward_shop, str(tmp_path), october_settings, months=10
    )
    (history_dir / "snapshot_date=2025-11-30").mkdir()
    # Simulate a truncated part file left by an interrupted write.
    (history_dir / "snapshot_date=2025-11-30" / "part-0.parquet").write_text(
        "cut short"
    )
    mtimes_before = get_file_mtimes(history_dir)

    result = scoring.monthly_rfm_backfill(
        spark, awkward_shop, str(tmp_path), redo=[date(2025, 3, 31)]
    )
    assert_matches_sql(result, awkward_shop, "monthly_rfm_backfill")
    written_dates = {
        path.parent.name[-10:]
        for path, _ in get_file_mtimes(history_dir).items() - mtimes_before.items()
    }
    assert written_dates == {"2025-03-31", "2025-11-30", "2025-12-31"}


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_approx_scores_are_within_one_percent_of_exact_quintiles(spark, request, shop):
    input_dir = request.getfixturevalue(shop)
    buyers = (
        scoring.approx_rfm_scores(spark, input_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    exact = (
        run_sql(input_dir, build_query("rfm_segments"))
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    for measure, buckets in zip(
        rfm.MEASURES, (6 - buyers.r_score, buyers.f_score, buyers.m_score)
    ):
        values = buyers[measure]
        assert (values == exact[measure]).all()
        assert (
            (values.rank(method="min") - 1) / len(values) <= buckets / 5 + 0.01
        ).all()
        assert (
            values.rank(method="max") / len(values) >= (buckets - 1) / 5 - 0.01
        ).all()
        assert (
            buckets.groupby(values).nunique().max() == 1
            and buckets.groupby(values).max().is_monotonic_increasing
        )
    segment_lookup = run_sql(input_dir, build_query("score_cells")).to_pandas()
    assert len(
        buyers.merge(segment_lookup, on=["r_score", "f_score", "m_score", "segment"])
    ) == len(buyers)


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_order_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, request, shop
):
    input_dir = request.getfixturevalue(shop)
    orders_sql = f"FROM purchases JOIN ({build_query('rfm_segments')}) USING (customer_id) WHERE amount IS NOT NULL"
    amounts = defaultdict(list)
    for row in run_sql(
        input_dir, f"SELECT segment, amount {orders_sql} ORDER BY amount"
    ).to_pylist():
        amounts[row["segment"]].append(float(row["amount"]))

    estimates = profiles.approx_order_quantiles(spark, input_dir).collect()
    assert {row.segment: row.purchases for row in estimates} == {
        name: len(values) for name, values in amounts.items()
    }
    for row in estimates:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank_lo = bisect_left(amounts[row.segment], estimate)
            rank_hi = bisect_right(amounts[row.segment], estimate)
            assert rank_lo < rank_hi
            assert (
                rank_lo / row.purchases - 0.005
                <= quantile
                <= rank_hi / row.purchases + 0.005
            )


def test_duplicate_impact_matches_raw_vs_deduplicated_scores(
    spark, awkward_shop, tmp_path
):
    dedup_sql = (
        f"SELECT * EXCLUDE (deliveries) FROM ({build_query('upsert_purchases')})"
    )
    deduped_rows = run_sql(
        awkward_shop,
        f"{dedup_sql} UNION ALL FROM purchases WHERE transaction_id IS NULL",
    ).to_pylist()
    deduped_shop = write_inputs(
        tmp_path, (PURCHASES, [list(row.values()) for row in deduped_rows])
    )
    raw, deduped = (
        run_sql(shop, build_query("rfm_segments")).to_pandas()
        for shop in (awkward_shop, deduped_shop)
    )
    joined = raw.merge(deduped, "outer", "customer_id").replace({np.nan: None})

    impact = profiles.repeat_delivery_impact(spark, awkward_shop).collect()
    assert {row[:2]: row.buyers for row in impact} == Counter(
        zip(joined.segment_x, joined.segment_y)
    )
    assert (
        sum(row.surplus_purchases for row in impact)
        == raw.frequency.sum() - deduped.frequency.sum()
        > 0
    )
    assert sum(row.surplus_spend for row in impact) == pytest.approx(
        raw.monetary.sum() - deduped.monetary.sum()
    )


def test_kmeans_converges_to_compact_clusters(spark, medium_shop):
    buyers = scoring.rfm_kmeans(spark, medium_shop).toPandas()
    scores = buyers[["r_score", "f_score", "m_score"]]
    centers = buyers[["center_r", "center_f", "center_m"]]
    means = scores.groupby(buyers.cluster_no).mean()
    assert list(means.index) == list(range(1, 10)) and means.values.tolist() == sorted(
        means.values.tolist()
    )
    assert np.allclose(means.loc[buyers.cluster_no], centers)

    assigned_sq_dist = ((scores.values - centers.values) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((scores.values[:, None, :] - means.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert np.allclose(assigned_sq_dist, nearest_sq_dist)
    assert assigned_sq_dist.sum() <= 0.2 * ((scores - scores.mean()) ** 2).values.sum()


def test_kmeans_caps_cluster_count_at_distinct_scores(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        (
            PURCHASES,
            [
                make_purchase("1", "a", days_ago(1)),
                make_purchase("2", "b", days_ago(9)),
            ],
        ),
    )
    assert collect_sorted_rows(scoring.rfm_kmeans(spark, input_dir)) == [
        ("a", 5, 1, 1, 2, 5, 1, 1),
        ("b", 1, 5, 5, 1, 1, 5, 5),
    ]
