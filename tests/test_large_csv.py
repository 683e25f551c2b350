"""CSV files larger than the split size are read in parallel and yield the same records as a single-task read."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keepline.plans.intake.loading import publish_inputs_if_absent
from keepline.sources.csv_files import read_csv
from keepline.sources.schemas import CUSTOMERS, ENGAGEMENT, PURCHASES
from tests.helpers import (
    assert_matches_sql,
    sort_rows,
    make_purchase,
    collect_sorted_rows,
    write_inputs,
)

HEADER = "transaction_id,customer_id,transaction_date,amount,category"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def quote_csv_field(text: str) -> str:
    needs_quotes = text.startswith('"') or any(char in text for char in ",\r\n")
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def generate_garbled_purchases(count: int, seed: int) -> list[tuple]:
    """Generate synthetic purchases with random quotes, delimiters and line breaks in their string fields."""
    rng, characters = random.Random(seed), '"""",,\n\n\n\raé \\#01\ufffe\uffff'

    def random_text() -> str | None:
        return "".join(rng.choices(characters, k=rng.randrange(7))) or None

    return [
        (random_text(), random_text(), date(2025, 1, 31), Decimal(i), random_text())
        for i in range(count)
    ]


def to_csv_bytes(rows: list[tuple], line_ending: str = "\n") -> bytes:
    records = [
        ",".join("" if value is None else quote_csv_field(str(value)) for value in row)
        for row in rows
    ]
    return line_ending.join([HEADER, *records]).encode()


def test_multiline_csv_is_split_across_partitions(folder, tmp_path, set_conf):
    embedded_csv = f"{HEADER}\n" + "T1,A,2025-01-02,1,Books\n\n" * 300
    rows = generate_garbled_purchases(2000, seed=1)
    rows[700:700] = [("T", "A", date(2025, 1, 2), Decimal(1), embedded_csv)] * 2
    rows.append(("T", "A", date(2025, 1, 2), Decimal(1), "\0,"))
    (tmp_path / "purchases.csv").write_bytes(to_csv_bytes(rows))
    set_conf(MAX_PARTITION_BYTES_SETTING, "2000")

    df = read_csv(folder / "purchases.csv", PURCHASES)
    assert df.select(F.spark_partition_id()).distinct().count() > 20
    assert collect_sorted_rows(df) == sort_rows(rows)


def test_splitting_preserves_rows_across_file_sizes_and_line_endings(
    folder, tmp_path, set_conf, without_broadcasts
):
    files = {
        "shop=01/unix.csv": b"\n"
        + to_csv_bytes(generate_garbled_purchases(200, seed=2))
        + b"\n\n",
        "shop=02/unix.csv": to_csv_bytes(generate_garbled_purchases(200, seed=3)),
        "shop=02/windows 100%.csv": "\ufeff".encode()
        + to_csv_bytes(generate_garbled_purchases(200, seed=4), "\r\n")
        + b"\r\n",
        "shop=02/mac.csv": to_csv_bytes(generate_garbled_purchases(200, seed=5), "\r"),
        "shop=03/small.csv": to_csv_bytes(generate_garbled_purchases(5, seed=6)),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    unsplit_df = read_csv(folder, PURCHASES)
    expected = collect_sorted_rows(unsplit_df)
    set_conf(MAX_PARTITION_BYTES_SETTING, "2000")

    split_df = read_csv(folder, PURCHASES)
    assert split_df.dtypes == unsplit_df.dtypes
    assert collect_sorted_rows(split_df) == expected and len(expected) == 805


def get_published_file_sizes(spark, tmp_path, purchases: list[tuple]) -> list[int]:
    """Publish the inputs, verify the reported row counts and return the purchase file sizes in bytes."""
    inputs = write_inputs(
        tmp_path / "in",
        (CUSTOMERS, [(None,) * 6] * 2),
        (PURCHASES, purchases),
        (ENGAGEMENT, []),
    )
    report_df = publish_inputs_if_absent(spark, inputs, str(tmp_path / "out"))
    assert_matches_sql(report_df, inputs, "publish_inputs_if_absent")
    return [
        path.stat().st_size for path in (tmp_path / "out" / "purchases").glob("*.csv")
    ]


def test_published_files_fit_split_size_and_are_read_in_place(
    spark, folder, tmp_path, set_conf
):
    set_conf(MAX_PARTITION_BYTES_SETTING, "4000")
    rows = [
        (*row, None, None) for row in generate_garbled_purchases(200, seed=7)
    ] * 2 + [(None,) * 7]
    assert max(get_published_file_sizes(spark, tmp_path, rows)) <= 4000

    df = read_csv(folder / "out" / "purchases", PURCHASES)
    assert all(path.endswith(".csv") for path in df.inputFiles())
    assert collect_sorted_rows(df) == sort_rows(rows)


def test_publish_counts_all_rows_when_files_exceed_split_size(
    spark, tmp_path, set_conf
):
    set_conf(MAX_PARTITION_BYTES_SETTING, "40000")
    short_row, long_row = (
        make_purchase("1", "a", date(2025, 1, 2), category=text)
        for text in ("Books", "Books\n" * 100)
    )
    assert (
        max(
            get_published_file_sizes(
                spark, tmp_path, [short_row] * 1000 + [long_row] * 200
            )
        )
        > 40000
    )


# Synthetic, deliberately malformed files.
@pytest.mark.parametrize(
    "header, last_record, message",
    [
        (HEADER, 'T2,A,2025-01-02,1,"Books\n', "leaves a quote open"),
        (HEADER, "T2,A,2025-01-02\n", "MALFORMED_RECORD"),
        (
            "customer_id,transaction_id,transaction_date,amount,category",
            "",
            "header differs",
        ),
    ],
)
def test_read_fails_on_malformed_split_file(
    folder, tmp_path, set_conf, header, last_record, message
):
    records = "T1,A,2025-01-02,1,Books\n" * 100
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{records}")
    (tmp_path / "b.csv").write_text(f"{header}\n{records}{last_record}")
    set_conf(MAX_PARTITION_BYTES_SETTING, "2000")
    with pytest.raises(Exception, match=message):
        read_csv(folder, PURCHASES).collect()
