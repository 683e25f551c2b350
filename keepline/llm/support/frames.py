"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.sources.scratch import ScratchSpace, materialize

_MATERIALIZE_CONF = {
    # Delete shuffle files as soon as the table is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: they contain whole documents and are held by both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest(value: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, enough to make collisions negligible in any corpus."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``columns`` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_rows(df: DataFrame, *result_columns: Column | str) -> DataFrame:
    """Expand the ``row`` struct from ``pack_rows`` and add ``result_columns``, replacing same-named columns."""
    df = df.select("row", *result_columns)
    columns = {
        name.lower(): F.col("row").getField(name).alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {name.lower(): F.col(name) for name in df.columns[1:]}
    return df.select(*columns.values())


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once per row."""
    return unpack_rows(pack_rows(df, result=struct_column), "result.*")


def materialize_with_conf(df: DataFrame) -> DataFrame:
    """Run ``materialize`` with settings that reduce disk and memory use, then restore the session config."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def materialize_and_clean_up(
    compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it created."""
    with ScratchSpace() as scratch:
        result = compute(*args)
    try:
        return materialize_with_conf(result)
    finally:
        scratch.release()


def task_count(spark: SparkSession, total_size: int = 0, max_per_task: int = 1) -> int:
    """Return the session's shuffle partition count, increased if needed so no task exceeds ``max_per_task``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(total_size / max_per_task),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with one row per key.

    Rows are salted with a hash of the ``spread`` column, and each lookup row is replicated only for
    the salts its key uses. No broadcast is needed, and hot keys are split across tasks by salt.
    """
    salted_df = df.withColumn(
        "_lane", F.pmod(F.xxhash64(spread), F.lit(task_count(df.sparkSession)))
    )
    salted_lookup_df = (
        salted_df.select(*keys, "_lane").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_lane"], how).drop("_lane")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    return salted_join(df, df.groupBy(*keys).agg(*aggregates), keys, spread)
