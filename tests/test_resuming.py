"""An incremental run must match a full recompute, regardless of the new rows' timestamps."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from keepline.catalog import JOBS
from keepline.sources.arrivals import (
    BATCH,
    IncrementalSource,
    by_quarter,
    equal_width_splitter,
)
from keepline.sources.schemas import MODEL_SCORES, PURCHASES, InputError
from tests.helpers import (
    assert_matches_sql,
    get_file_mtimes,
    make_purchase,
    collect_sorted_rows,
    write_inputs,
    write_table,
)

RESUMABLE_JOBS = (
    "upsert_purchases",
    "incremental_rfm_merge",
    "stream_rfm_metrics",
    "stream_trailing_activity",
    "stream_lapse_alerts",
    "stream_daily_revenue",
    "stream_winback_purchases",
    "stream_current_risk",
)
SPRING = date(2025, 3, 31)
SUMMER = date(2025, 6, 30)
AUTUMN = date(2025, 9, 30)
WINTER = date(2025, 12, 22)
FIRST_PURCHASES = [
    make_purchase("1", "a", SPRING),
    make_purchase("2", "a", AUTUMN),
    make_purchase("3", "b", AUTUMN),
]
# An update, an exact duplicate and a new buyer at the latest timestamp seen so far, plus a late-arriving row.
LATER_PURCHASES = [
    make_purchase("2", "a", AUTUMN, "12"),
    make_purchase("3", "b", AUTUMN),
    make_purchase("4", "c", AUTUMN),
    make_purchase("5", "a", date(2025, 7, 1)),
]
FIRST_SCORES = [
    ("a", "boosted_trees", SUMMER, 0.9),
    ("a", "boosted_trees", WINTER, 0.8),
]
LATER_SCORES = [
    ("a", "boosted_trees", AUTUMN, 0.1),
    ("b", "boosted_trees", AUTUMN, 0.7),
]


def run_twice(spark, folder: Path, name: str, layout: str) -> None:
    tables = {PURCHASES.name: (PURCHASES, FIRST_PURCHASES, LATER_PURCHASES)}
    tables[MODEL_SCORES.name] = (MODEL_SCORES, FIRST_SCORES, LATER_SCORES)
    full_input_dir = write_inputs(
        folder / "all",
        *((spec, first + later) for spec, first, later in tables.values()),
    )
    for run_index in (0, 1):
        for spec, *batches in tables.values():
            path = folder / "in" / f"{spec.name}.parquet"
            if layout == "files_added":
                write_table(
                    path / f"part-{run_index}.parquet", spec, batches[run_index]
                )
            else:
                write_table(path, spec, sum(batches[: run_index + 1], []))
        result = JOBS[name](spark, str(folder / "in"), str(folder / "out"))
    assert_matches_sql(result, full_input_dir, name)
    assert bool(list((folder / "out").glob("*/inbox"))) == (layout == "file_rewritten")


@pytest.fixture(scope="module")
def second_runs(spark, request, tmp_path_factory):
    """Run the selected test cases concurrently, since each uses only one core."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "second_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["layout"]): pool.submit(
                run_twice, spark, tmp_path_factory.mktemp("resumed"), **case
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
@pytest.mark.parametrize("layout", ["files_added", "file_rewritten"])
def test_ingests_late_rows_and_rows_with_tied_timestamps(second_runs, name, layout):
    second_runs[name, layout].result()


def pending(folder, splitter, done=-1) -> list[tuple]:
    source = IncrementalSource(folder, PURCHASES, "ingested_at", folder / "progress")
    return [
        (transaction_id, batch_id)
        for increment in source.pending(splitter, done)
        for transaction_id, batch_id in collect_sorted_rows(
            increment.rows, "transaction_id", BATCH
        )
        if batch_id in increment.batches
    ]


def test_recorded_batch_assignments_are_stable_across_runs(folder, tmp_path):
    write_inputs(
        tmp_path,
        (
            PURCHASES,
            [
                make_purchase(str(day.month), "a", day)
                for day in (SPRING, SUMMER, AUTUMN)
            ],
        ),
    )
    assert pending(folder, by_quarter) == [("3", 0), ("6", 1), ("9", 2)]
    mtimes_before = get_file_mtimes(tmp_path)
    assert pending(folder, equal_width_splitter(1), done=0) == [("6", 1), ("9", 2)]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_reads_only_new_files_from_partitioned_input(folder, tmp_path):
    for last_batch_id, day in enumerate((SUMMER, SPRING), start=-1):
        path = tmp_path / "purchases" / f"ingested_on={day}" / "part.parquet"
        write_table(path, PURCHASES, [make_purchase(str(day), "a", day)])
        source = IncrementalSource(
            folder, PURCHASES, "ingested_at", folder / "progress"
        )
        (increment,) = source.pending(by_quarter, last_batch_id)
        assert [
            name.endswith(f"{day}/part.parquet") for name in increment.rows.inputFiles()
        ] == [True]


@pytest.mark.parametrize("path", ["purchases.parquet", "purchases/part-0.parquet"])
def test_modifying_ingested_rows_raises_input_error(folder, tmp_path, path):
    write_table(tmp_path / path, PURCHASES, FIRST_PURCHASES)
    pending(folder, by_quarter)
    write_table(tmp_path / path, PURCHASES, LATER_PURCHASES)
    with pytest.raises(
        InputError, match="purchases may only grow, but .* changed or removed"
    ):
        pending(folder, by_quarter)
