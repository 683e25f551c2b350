"""Helpers for building small synthetic corpora of random words."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.functions.literals import create_literal_df

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "row",
        "result",
        "key",
        "node",
        "doc",
        "host",
        "spans",
        "ids",
        "kept",
        "score",
        "count",
        "position",
        "length",
    ),
    *("_lane", "_salt", "a.b"),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n",
    "a",
    "!!! ???",
    "naïve 漢字 \U0001f600 é",
    "\x00\ufeff a b ",
]


def generate_text(num_words: int, seed: int | str) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrstkmpé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def enumerate_texts(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (``doc_id``, ``text``) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string")
    )


def read_column_by_doc_id(
    folder: str, table_name: str, column: str
) -> dict[int, object]:
    rows = pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}
