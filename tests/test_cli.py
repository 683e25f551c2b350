"""Tests for the CLI, run in-process with the test Spark session."""

from datetime import date

import pytest

from keepline import CsvLayout
from keepline.catalog import JOBS
from keepline.cli import build_parser, main, parse_options
from tests.helpers import read_csv_folder

PURCHASES_CSV = """transaction_id,customer_id,transaction_date,amount
1,a,2025-06-01,5
2,a,2025-06-20,7
3,b,2025-01-01,1
"""


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    (tmp_path / "transactions.csv").write_text(PURCHASES_CSV)
    return ["--input", str(tmp_path), "--output", str(tmp_path / "out")]


def test_job_uses_custom_snapshot_date(folders, tmp_path):
    assert main(["rfm_segments", *folders, "--snapshot-date", "2025-06-30"]) == 0
    output_rows = read_csv_folder(tmp_path / "out" / "rfm_segments")
    assert {row["customer_id"]: row["recency_days"] for row in output_rows} == {
        "a": "10",
        "b": "180",
    }


def test_report_is_written_to_directory_named_after_job(folders, tmp_path, capsys):
    assert main(["approx_heavy_buyers", *folders, "--min-share", "0.4"]) == 0
    assert [
        row["customer_id"]
        for row in read_csv_folder(tmp_path / "out" / "approx_heavy_buyers")
    ] == ["a"]
    assert "estimated_purchases" in capsys.readouterr().out


def test_builds_rfm_segments_from_raw_exports_in_two_commands(spark, tmp_path):
    raw_dir, lines_dir, output_dir = (
        tmp_path / name for name in ("raw", "lines", "out")
    )
    raw_dir.mkdir()
    (raw_dir / "purchases_june.csv").write_text(PURCHASES_CSV)
    assert (
        main(
            [
                "collect_export_lines",
                "--input",
                str(raw_dir),
                "--output",
                str(lines_dir),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "rfm_segments_from_files",
                "--input",
                str(lines_dir),
                "--output",
                str(output_dir),
            ]
        )
        == 0
    )
    assert {
        row["monetary"] for row in read_csv_folder(output_dir / "rfm_segments")
    } == {"12.00", "1.00"}


def test_missing_input_is_reported_without_traceback(folders, capsys):
    assert main(["full_refresh", *folders]) == 2
    assert "customers is missing" in capsys.readouterr().err


def test_invalid_settings_are_reported_as_usage_error(folders, capsys):
    with pytest.raises(SystemExit):
        main(["rfm_segments", *folders, "--high-risk-from", "0.1"])
    assert "risk thresholds" in capsys.readouterr().err


def test_list_options_are_parsed_to_typed_values():
    argv = "monthly_rfm_backfill --input a --output b --months 3 --redo 2025-11-30 2025-12-31".split()
    options = build_parser().parse_args(argv)
    assert (options.months, options.redo) == (
        3,
        [date(2025, 11, 30), date(2025, 12, 31)],
    )


def test_parses_csv_layout_and_mart_dir_options():
    command = "kpi_measures --input a --mart-dir b --date-layout signup_date=dd.MM.yyyy --single-line purchases"
    options = parse_options(command.split())
    assert options.mart_dir == "b"
    assert options.settings.csv == CsvLayout(
        (("signup_date", "dd.MM.yyyy"),), ("purchases",)
    )


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
