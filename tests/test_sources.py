"""Tests for CSV I/O, scratch storage, and failure recovery of tables and published runs."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepline import CsvLayout
from keepline.functions.literals import create_literal_df
from keepline.session import TASK_ROWS_SETTING, run_concurrently
from keepline.sources.appended_table import AppendOnlyTable
from keepline.sources.csv_files import read_csv, read_untyped_csv, write_csv
from keepline.sources.export_files import read_export_lines
from keepline.sources.files import Location
from keepline.sources.journal import Journal
from keepline.sources.runs import PublishedRuns
from keepline.sources.schemas import CORE_INPUTS, PURCHASES, InputError
from keepline.sources.scratch import materialize, scratch_scope, get_shared_folder
from keepline.sources.stored_table import (
    KEEP_VERSIONS_SETTING,
    RANGE_ROWS_SETTING,
    VersionedTable,
)
from keepline.sources.tables import read_table, read_tables
from tests.awkward_shop import EDGE_CASE_STRINGS
from tests.helpers import sort_rows, read_csv_folder, collect_sorted_rows

HEADER = "transaction_id,customer_id,transaction_date,amount"
SINGLE_LINE_LAYOUT = CsvLayout(single_line_tables=("purchases",))
COUNTS_SCHEMA = "key string, n bigint"


def test_csv_round_trip_preserves_values(spark, folder, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS[1:],
        "a\rb",
        "\n",
        '"',
        '""',
        "#1",
        "\\N",
        '\\"',
        " ",
        "\t",
        "x" * 100_000,
        None,
    ]
    timestamp = datetime(2025, 3, 30, 2, 30, 1, 123456)
    rows = [
        (
            text,
            "c",
            date(2024, 2, 29),
            Decimal("-9999999999999999.99"),
            text,
            None,
            timestamp,
        )
        for text in texts
    ]
    write_csv(
        create_literal_df(spark, rows, PURCHASES.ddl).coalesce(2), folder / "purchases"
    )

    assert collect_sorted_rows(read_table(folder, PURCHASES)) == sort_rows(rows)
    csv_records = read_csv_folder(tmp_path / "purchases")
    assert sorted(record["category"] for record in csv_records) == sorted(
        text or "" for text in texts
    )


@pytest.mark.parametrize("layout", [CsvLayout(), SINGLE_LINE_LAYOUT])
def test_csv_accepts_reordered_columns_and_crlf_line_endings(folder, tmp_path, layout):
    text = "\ufeffamount,till,transaction_date,customer_id,transaction_id\r\n1.5,9,2025-01-02,007,T1\r\n"
    (tmp_path / "transactions.csv").write_bytes(text.encode())
    assert collect_sorted_rows(read_table(folder, PURCHASES, layout)) == [
        ("T1", "007", date(2025, 1, 2), Decimal("1.50"))
    ]


def test_csv_schema_can_be_inferred(folder, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\nT1,7,2025-01-02,1.5\n")
    inferred_df = read_untyped_csv(folder / "a.csv", infer_types=True)
    assert [data_type for _, data_type in inferred_df.dtypes] == [
        "string",
        "int",
        "date",
        "double",
    ]


# Synthetic files, deliberately malformed.
@pytest.mark.parametrize(
    "second_file, layout, message",
    [
        (
            f"{HEADER}\nT2,A,2025-02-30,1\n",
            CsvLayout(),
            "transaction_date holds '2025-02-30'",
        ),
        (f"{HEADER}\nT2,A,01/02/2025,1\n", CsvLayout(), "declare the layout"),
        (f"{HEADER}\nT2,A,2025-02-03,ten\n", SINGLE_LINE_LAYOUT, "amount holds 'ten'"),
        (
            f'{HEADER}\nT2,A,2025-02-03,"1\n"\n',
            SINGLE_LINE_LAYOUT,
            "leaves a quote open",
        ),
        (f"{HEADER}\nT2,A,2025-02-03\n", SINGLE_LINE_LAYOUT, "does not have 4 fields"),
        (
            "customer_id,transaction_id,transaction_date,amount\nA,T2,2025-02-03,1\n",
            CsvLayout(),
            "FAILED_READ_FILE",
        ),
        (
            "customer_id,transaction_id,transaction_date,amount\nA,T2,2025-02-03,1\n",
            SINGLE_LINE_LAYOUT,
            "header differs",
        ),
    ],
)
def test_read_fails_on_malformed_value_or_header(
    folder, tmp_path, second_file, layout, message
):
    (tmp_path / "a.csv").write_text(f"{HEADER}\nT1,A,2025-01-02,1\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match=message):
        read_csv(folder, PURCHASES, layout).collect()


@pytest.mark.parametrize(
    "layouts, written",
    [((), "2025/01/31"), ((("transaction_date", "MM/dd/yyyy"),), "01/31/2025")],
)
def test_large_spreadsheet_export_is_split_across_partitions(
    folder, tmp_path, set_conf, layouts, written
):
    set_conf("spark.sql.files.maxPartitionBytes", "5000")
    lines = [f'T{i},"a, ""b""",{written},1.5,Frame 8" x 10",1.0' for i in range(500)]
    (tmp_path / "purchases.csv").write_text(
        "\n".join([f"{HEADER},category,discount_used", *lines])
    )
    split_df, unsplit_df = (
        read_table(folder, PURCHASES, CsvLayout(layouts, tables))
        for tables in (("purchases",), ())
    )
    assert split_df.select(F.spark_partition_id()).distinct().count() > 3
    assert (
        collect_sorted_rows(split_df)
        == collect_sorted_rows(unsplit_df)
        == sort_rows(
            (f"T{i}", 'a, "b"', date(2025, 1, 31), Decimal("1.50"), 'Frame 8" x 10"', 1)
            for i in range(500)
        )
    )


def test_validation_reports_all_invalid_inputs_in_one_error(folder, tmp_path):
    (tmp_path / "customers.csv").write_text(
        "customer_id,signup_date,gender,acquisition_channel\n"
    )
    (tmp_path / "purchases.csv").write_text(f"{HEADER}\n")
    with pytest.raises(
        InputError, match="customers lacks .*: age, region; engagement is missing"
    ):
        read_tables(folder, CORE_INPUTS)


def test_rejects_partially_written_input(folder, tmp_path):
    (tmp_path / "purchases" / "_temporary").mkdir(parents=True)
    (tmp_path / "purchases" / "part-0.csv").write_text(f"{HEADER}\n")
    with pytest.raises(InputError, match="half written"):
        read_table(folder, PURCHASES)


def test_export_line_numbers_are_preserved_across_splits(folder, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    files = {
        "purchases_1.csv": [f"line {n}" if n % 7 else "" for n in range(1, 2000)],
        "customers.csv": ["a", "a"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    (tmp_path / "notes.csv").write_text("not an export")
    assert collect_sorted_rows(read_export_lines(folder)) == sort_rows(
        (name, line_no, name[:9], line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_df,) = run_concurrently(
            spark, [lambda: materialize(outer_df.filter("id > 0"))]
        )
        assert inner_df.count() == 2
    assert (
        outer_df.count() == 3 and not Location(spark, inner_df.inputFiles()[0]).exists()
    )


def test_latest_journal_entry_is_visible_to_all_readers(folder):
    writer, reader = Journal(folder), Journal(folder)
    assert reader.latest() is None
    for i in range(7):
        writer.append({"n": i})
        assert reader.latest() == Journal(folder).latest() == {"n": i}
    assert [entry["n"] for entry in reader] == list(range(7))


def make_counts_table(folder, fold_every=1):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return VersionedTable(
        folder, StructType.fromDDL(COUNTS_SCHEMA), ["key"], sum_by_key, fold_every
    )


@pytest.mark.parametrize("fold_every", [1, 3, 10])
def test_versioned_table_commits_are_idempotent(spark, folder, set_conf, fold_every):
    set_conf(RANGE_ROWS_SETTING, "2")
    table = make_counts_table(folder, fold_every)
    assert table.position() == -1 and table.read().isEmpty()
    for batch_id in (0, 2, 9, 10):
        batch_df = create_literal_df(
            spark, [("always", 1), (None, 2), (f"at {batch_id}", 3)], COUNTS_SCHEMA
        )
        assert table.commit(batch_id, batch_df) and not table.commit(batch_id, batch_df)
    assert (
        table.commit(11, create_literal_df(spark, [], COUNTS_SCHEMA))
        and table.position() == 11
    )
    assert collect_sorted_rows(table.read()) == [
        ("always", 4),
        ("at 0", 3),
        ("at 10", 3),
        ("at 2", 3),
        ("at 9", 3),
        (None, 8),
    ]


def test_single_row_batch_rewrites_only_affected_key_range(
    spark, folder, tmp_path, set_conf
):
    set_conf(RANGE_ROWS_SETTING, "200")
    set_conf(KEEP_VERSIONS_SETTING, "1")
    table = make_counts_table(folder)
    table.commit(0, spark.range(1000).selectExpr("string(id) AS key", "1L AS n"))
    files_before = set(table.read().inputFiles())
    table.commit(1, create_literal_df(spark, [("500", 1)], COUNTS_SCHEMA))

    files_after = set(table.read().inputFiles())
    assert (
        spark.read.parquet(*files_after - files_before).count() <= 200
        and len(files_after & files_before) >= 5
    )
    assert table.read().agg(F.count("*"), F.sum("n")).first() == (1000, 1001)
    assert len(list(tmp_path.rglob("*.parquet"))) == len(files_after)


def test_compaction_records_exact_row_counts_without_rereading_ranges(
    spark, folder, set_conf, monkeypatch
):
    set_conf(RANGE_ROWS_SETTING, "150")
    set_conf(TASK_ROWS_SETTING, "70")
    table = make_counts_table(folder)
    read_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        read_paths.extend(paths)
        return original_parquet(reader, *paths)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", parquet_spy)
        for batch_id, step in enumerate((3, 2)):
            table.commit(
                batch_id,
                spark.range(0, 1500, step, 13).selectExpr(
                    "string(id) AS key", "1L AS n"
                ),
            )

    # Each batch is read twice: once to split oversized key ranges and once for the merge.
    assert sum("/changes-" in path for path in read_paths) == 4
    ranges = Journal(folder / "manifests").latest()["ranges"]
    assert not any(
        key_range["folder"].split("/")[0] in path
        for key_range in ranges
        for path in read_paths
    )
    actual_counts = [
        pq.read_table((folder / key_range["folder"]).path).num_rows
        for key_range in ranges
    ]
    assert [key_range["rows"] for key_range in ranges] == actual_counts and len(
        actual_counts
    ) > 5
    assert table.read().agg(F.count("*"), F.sum("n")).first() == (1000, 1250)


def test_per_batch_compaction_merges_pending_changes_from_previous_writer(
    spark, folder, set_conf
):
    set_conf(RANGE_ROWS_SETTING, "2")
    make_counts_table(folder).commit(
        0, create_literal_df(spark, [(key, 1) for key in "abcd"], COUNTS_SCHEMA)
    )
    make_counts_table(folder, fold_every=3).commit(
        1, create_literal_df(spark, [("a", 1)], COUNTS_SCHEMA)
    )
    make_counts_table(folder).commit(
        2, create_literal_df(spark, [("d", 1)], COUNTS_SCHEMA)
    )
    assert collect_sorted_rows(make_counts_table(folder).read()) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 2),
    ]


def test_failed_commit_leaves_previous_version_readable(spark, folder, stop_at):
    batch_df = create_literal_df(spark, [("a", 1)], COUNTS_SCHEMA)
    make_counts_table(folder).commit(1, batch_df)
    with stop_at(Location, "rename_to", call=1):
        make_counts_table(folder).commit(2, batch_df)

    reopened_table = make_counts_table(folder)
    assert (reopened_table.position(), collect_sorted_rows(reopened_table.read())) == (
        1,
        [("a", 1)],
    )
    reopened_table.commit(2, batch_df)
    assert collect_sorted_rows(reopened_table.read()) == [("a", 2)]


def publish_run(
    runs: PublishedRuns, content: str, names=("first", "second"), **options
) -> None:
    with runs.new_run(**options) as run_dir:
        for name in names:
            (run_dir / name).write_text(content)


@pytest.mark.parametrize(
    "step, call",
    [("write_text", n) for n in (1, 2, 3)] + [("rename_to", n) for n in range(1, 6)],
)
def test_publish_is_atomic_for_readers_at_every_failure_point(
    folder, tmp_path, stop_at, step, call
):
    def read_published_contents() -> set[str]:
        return {
            PublishedRuns(folder).find(name).read_text() for name in ("first", "second")
        }

    publish_run(PublishedRuns(folder), "old")
    with stop_at(Location, step, call):
        publish_run(PublishedRuns(folder), "new")
    assert read_published_contents() == (
        {"new"} if step == "rename_to" and call > 1 else {"old"}
    )
    assert (
        len(
            {
                path.read_text()
                for path in (tmp_path / "first", tmp_path / "second")
                if path.exists()
            }
        )
        <= 1
    )

    publish_run(PublishedRuns(folder), "newest")
    assert (
        read_published_contents()
        == {(tmp_path / "first").read_text(), (tmp_path / "second").read_text()}
        == {"newest"}
    )


def test_new_run_unpublishes_outputs_not_written_or_retained(folder, tmp_path):
    runs = PublishedRuns(folder)
    publish_run(runs, "old", ("model", "predictions", "mart"))
    publish_run(runs, "new", ("predictions",), keeping=["model"])
    assert [runs.find(name).read_text() for name in ("model", "predictions")] == [
        "old",
        "new",
    ]
    with pytest.raises(InputError, match="no finished mart"):
        runs.find("mart")


def test_append_only_table_overwrites_replayed_batch_and_skips_incomplete_batch(
    spark, folder, tmp_path
):
    table = AppendOnlyTable(folder, StructType.fromDDL(COUNTS_SCHEMA))
    for batch_id in (0, 1, 1):
        table.write(
            batch_id, create_literal_df(spark, [("a", batch_id)], COUNTS_SCHEMA)
        )
    (tmp_path / "batch=2").mkdir()
    # Simulate a truncated part file left by an interrupted write.
    (tmp_path / "batch=2" / "part-0.parquet").write_text("cut short")
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]
    assert collect_sorted_rows(table.read(first=1)) == [("a", 1)]
