"""Helpers for building small test inputs and comparing results against plain Python or SQL."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from keepline import DEFAULTS, BoostingSettings
from keepline.operators.lookup import BROADCAST_LIMIT_SETTING
from keepline.plain_sql import build_query
from keepline.sources.schemas import TableSpec

SNAPSHOT_DATE = DEFAULTS.snapshot_date

# For tests of the pipeline around model training. Model quality is tested with the default 200 trees.
SMALL_MODEL_SETTINGS = replace(DEFAULTS, boosting=BoostingSettings(trees=5))

# Mimic query plans on a large cluster: no broadcast joins and no coalescing of shuffle partitions.
CLUSTER_PLAN_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def days_ago(days: int) -> date:
    return SNAPSHOT_DATE - timedelta(days=days)


def make_purchase(
    transaction_id: str | None,
    customer_id: str | None,
    transaction_date: date | None,
    amount: str | None = "10",
    arrived: date | None = None,
    category: str | None = "Books",
) -> tuple:
    """Build a purchases row ingested at noon on ``arrived``, which defaults to the transaction date."""
    ingested_at = datetime.combine(
        arrived or transaction_date or SNAPSHOT_DATE, time(12)
    )
    return (
        transaction_id,
        customer_id,
        transaction_date,
        amount and Decimal(amount),
        category,
        0,
        ingested_at,
    )


def write_table(path: Path, spec: TableSpec, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in spec.types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_inputs(folder: Path, *tables: tuple[TableSpec, Iterable[Sequence]]) -> str:
    for spec, rows in tables:
        write_table(folder / f"{spec.name}.parquet", spec, rows)
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def run_sql(input_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(query)
        column_names = [column[0] for column in cursor.description]
        rows = cursor.fetchall()
    return pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_names)}
    )


def assert_matches_sql(result: DataFrame, input_dir: str, query_name: str) -> None:
    """Assert that the result matches the reference SQL, tolerating float error from summation order."""
    expected = run_sql(input_dir, build_query(query_name))
    assert result.columns == expected.column_names
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(row.values() for row in expected.to_pylist())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return actual == expected


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by comparing every churned customer with every non-churned customer."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(margins).mean() + 1) / 2)


def read_csv_folder(folder: Path) -> list[Mapping[str, str]]:
    """Read the records from all CSV part files as a non-Spark consumer would."""
    records = []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each file's modification time, for asserting that no file changed."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
