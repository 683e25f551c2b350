"""Tests for ingesting exports, publishing inputs and upserting change feeds."""

import math
import re
from datetime import date, datetime

import pytest

from keepline.operators.customers import clamp_signals
from keepline.plans.intake import checks, loading, upserts
from keepline.session import TASK_ROWS_SETTING
from keepline.sources import tables
from keepline.sources.appended_table import AppendOnlyTable
from keepline.sources.schemas import CUSTOMER_UPDATES, CUSTOMERS, PURCHASES, InputError
from keepline.sources.stored_table import VersionedTable
from tests.helpers import (
    assert_matches_sql,
    get_file_mtimes,
    get_physical_plan,
    make_purchase,
    collect_sorted_rows,
    run_sql,
    write_inputs,
    write_table,
)


def test_purchase_lines_get_first_matching_status(spark, awkward_shop):
    lines = collect_sorted_rows(
        loading.load_purchase_files(spark, awkward_shop),
        "file_name",
        "line_no",
        "status",
        "category",
    )
    statuses = {
        (file_name[10], line_no): status for file_name, line_no, status, _ in lines
    }
    assert statuses == {
        **{("a", line_no): "ok" for line_no in (2, 3, 4, 6, 7)},
        **{("a", line_no): "bad_value" for line_no in (*range(8, 16), 19)},
        **{("a", line_no): "bad_shape" for line_no in (16, 17, 18)},
        ("b", 2): "ok",
        **{(file, 2): "bad_header" for file in "cde"},
    }
    assert {category for *_, category in lines} == {None, 'Screens, 27"', "x\\"}


def test_load_is_idempotent_and_quarantines_raw_lines(spark, awkward_shop, tmp_path):
    for _ in range(2):
        loading.load_customer_files(spark, awkward_shop, str(tmp_path))
    loaded_df = spark.read.parquet(str(tmp_path / "customers"))
    assert collect_sorted_rows(loaded_df, "customer_id", "signup_date", "age") == [
        ("A", None, 7),
        ("B", date(2024, 1, 2), -1),
    ]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine" / "customers"))
    )
    assert len(quarantined_rows) == 6
    assert (
        "customers_b.csv",
        5,
        "repeated_key",
        "B,2024-01-03,41,,,",
    ) in quarantined_rows


def test_publish_does_not_overwrite_existing_inputs(
    spark, awkward_shop, small_shop, tmp_path
):
    loading.publish_inputs_if_absent(spark, awkward_shop, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    report_df = loading.publish_inputs_if_absent(spark, small_shop, str(tmp_path))
    assert (
        set(collect_sorted_rows(report_df, "action")) == {("kept",)}
        and get_file_mtimes(tmp_path) == mtimes_before
    )


@pytest.mark.parametrize(
    "present",
    [["customers.csv"], ["customers.csv", "purchases.csv", "engagement/part-0.csv"]],
)
def test_publish_rejects_partially_written_directory(
    spark, awkward_shop, tmp_path, present
):
    for name in present:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("customer_id\n")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(InputError, match="partly set up.*engagement"):
        loading.publish_inputs_if_absent(spark, awkward_shop, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_publish_can_be_retried_after_failure(spark, awkward_shop, tmp_path, stop_at):
    with stop_at(tables, "write_csv", call=3):
        loading.publish_inputs_if_absent(spark, awkward_shop, str(tmp_path))
    report_df = loading.publish_inputs_if_absent(spark, awkward_shop, str(tmp_path))
    assert_matches_sql(report_df, awkward_shop, "publish_inputs_if_absent")


def test_stale_update_does_not_restore_deleted_customer(spark, tmp_path):
    profile = (date(2024, 1, 1), 30, "Other", "East", "Referral")
    null_profile = (None,) * 5
    updates = [
        (1, "removed", datetime(2026, 1, 5), True, *null_profile),
        (2, "returns", datetime(2026, 1, 5), True, *null_profile),
        (3, "blanked", datetime(2026, 1, 5), False, *null_profile),
        (90, "removed", datetime(2026, 1, 4), False, *profile),
        (91, "returns", datetime(2026, 1, 5), False, *profile),
    ]
    customers = [
        (customer_id, *profile) for customer_id in ("removed", "blanked", "untouched")
    ]
    inputs = write_inputs(tmp_path, (CUSTOMERS, customers), (CUSTOMER_UPDATES, updates))
    assert collect_sorted_rows(
        upserts.upsert_customers(spark, inputs), "customer_id", "age", "last_update_id"
    ) == [
        ("blanked", None, 3),
        ("returns", 30, 91),
        ("untouched", 30, None),
    ]


def test_customer_upserts_resume_after_failure(spark, awkward_shop, tmp_path, stop_at):
    with stop_at(VersionedTable, "commit", call=3):
        upserts.upsert_customers(spark, awkward_shop, str(tmp_path))
    for _ in range(2):
        result_df = upserts.upsert_customers(
            spark, awkward_shop, str(tmp_path), batches=2
        )
        assert_matches_sql(result_df, awkward_shop, "upsert_customers")


def test_purchase_upserts_resume_after_failure_with_different_batch_count(
    spark, awkward_shop, tmp_path, stop_at
):
    with stop_at(VersionedTable, "commit", call=2):
        upserts.upsert_purchases(spark, awkward_shop, str(tmp_path), batches=5)
    for _ in range(2):
        result_df = upserts.upsert_purchases(
            spark, awkward_shop, str(tmp_path), batches=2
        )
        assert_matches_sql(result_df, awkward_shop, "upsert_purchases")
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "purchases_without_id")
    )
    assert quarantined_df.count() == len(
        run_sql(awkward_shop, "FROM purchases WHERE transaction_id IS NULL")
    )


def test_purchase_batch_scans_only_files_containing_its_rows(
    spark, tmp_path, monkeypatch
):
    january = date(2025, 1, 1)
    june = date(2025, 6, 30)
    december = date(2025, 12, 31)
    files = {
        "first.parquet": [
            make_purchase("1", "a", january),
            make_purchase(None, "a", january),
            make_purchase(None, "a", january),
        ],
        "both 100% \u00e9+.parquet": [
            make_purchase("", None, january, None),
            make_purchase("1", "a", december, "12"),
        ],
        "middle.parquet": [make_purchase(None, None, june, None, category=None)],
        "last.parquet": [
            make_purchase("2", "b", december),
            make_purchase("2", "b", december),
        ],
        "empty.parquet": [],
    }
    for name, rows in files.items():
        write_table(tmp_path / "the feed" / "purchases" / name, PURCHASES, rows)
    scanned_file_counts = []
    quarantine_sources = []
    commit = VersionedTable.commit
    write = AppendOnlyTable.write

    def commit_spy(table, batch_id, df):
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        scanned_file_counts.append(scan.selectedPartitions().totalNumberOfFiles())
        return commit(table, batch_id, df)

    def write_spy(table, batch_id, df):
        quarantine_sources.extend(df.inputFiles())
        write(table, batch_id, df)

    monkeypatch.setattr(VersionedTable, "commit", commit_spy)
    monkeypatch.setattr(AppendOnlyTable, "write", write_spy)
    result_df = upserts.upsert_purchases(
        spark, str(tmp_path / "the feed"), str(tmp_path / "out")
    )

    combined_inputs = write_inputs(
        tmp_path / "all", (PURCHASES, sum(files.values(), []))
    )
    assert_matches_sql(result_df, combined_inputs, "upsert_purchases")
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "purchases_without_id")
    )
    assert collect_sorted_rows(quarantined_df, "batch", "customer_id") == [
        (0, "a"),
        (0, "a"),
        (1, None),
    ]
    assert scanned_file_counts == [2, 1, 2] and not any(
        "/purchases/" in path for path in quarantine_sources
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [make_purchase(None, "a", date(2025, 1, 1))] * 2,
        [
            make_purchase("1", "a", date(2025, 1, 1)),
            make_purchase("1", None, None, None),
            ("2", *[None] * 6),
        ],
    ],
    ids=["no_rows", "no_ids", "empty_batch_and_nulls"],
)
@pytest.mark.parametrize(
    "path", ["purchases.parquet", "purchases/shop=1/part-0.parquet"]
)
def test_purchase_upserts_handle_empty_batches_and_nulls(spark, tmp_path, rows, path):
    write_table(tmp_path / "in" / path, PURCHASES, rows)
    result_df = upserts.upsert_purchases(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_matches_sql(
        result_df, write_inputs(tmp_path / "all", (PURCHASES, rows)), "upsert_purchases"
    )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "purchases_without_id")
    )
    assert collect_sorted_rows(quarantined_df, *PURCHASES.columns) == [
        row for row in rows if row[0] is None
    ]


def test_clamp_signals_is_idempotent(spark, awkward_shop):
    clamped_df = checks.clamp_signals(spark, awkward_shop).drop("clamped")
    assert collect_sorted_rows(clamp_signals(clamped_df)) == [
        (*row, 0) for row in collect_sorted_rows(clamped_df)
    ]


@pytest.mark.parametrize(
    "shop, min_share", [("medium_shop", 0.002), ("awkward_shop", 0.01)]
)
def test_heavy_buyers_match_exact_counts_above_min_share(
    spark, request, shop, min_share
):
    inputs = request.getfixturevalue(shop)
    counts = (
        run_sql(inputs, "SELECT customer_id FROM purchases")
        .to_pandas()
        .customer_id.value_counts()
    )
    expected = [
        (buyer, count, counts.sum())
        for buyer, count in counts.items()
        if count > min_share * counts.sum()
    ]
    assert expected and collect_sorted_rows(
        checks.approx_heavy_buyers(spark, inputs, min_share)
    ) == sorted(expected)


def test_quality_report_sizes_shuffles_by_input_row_count(spark, small_shop, set_conf):
    set_conf(TASK_ROWS_SETTING, "400")
    report_df = checks.input_quality_report(spark, small_shop)
    plan = get_physical_plan(report_df)
    num_partitions = math.ceil(
        sum(dict(collect_sorted_rows(report_df, "table_name", "total_rows")).values())
        / 400
    )
    assert (
        set(re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan))
        == {str(num_partitions)}
        and "Broadcast" not in plan
    )
    assert_matches_sql(report_df, small_shop, "input_quality_report")
