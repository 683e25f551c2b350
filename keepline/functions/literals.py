"""Helpers for converting small Python values to Spark literals and DataFrames."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Convert nested lists and dicts to a single array or struct literal, constant-folded before execution."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has known size statistics and needs no Python worker to read."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
