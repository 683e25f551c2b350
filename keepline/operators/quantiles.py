"""Quantile bucketing that locates cut points without a global sort."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keepline.functions.literals import nested_literal
from keepline.operators.ranking import RangePartitionedOrder


def bucket_upper_ranks(size: int, buckets: int) -> list[int]:
    """Return the highest rank in each bucket except the last, for ranks from 1 to ``size``.

    Upper bounds are inclusive and fall at linearly interpolated quantiles of the rank.
    ``ntile`` distributes the remainder differently, so it is not equivalent.
    """
    return [bucket * (size - 1) // buckets + 1 for bucket in range(1, buckets)]


def rank_to_bucket(rank: Column, size: Column, buckets: int) -> Column:
    """Return the 1-based bucket for a rank; the inverse of ``bucket_upper_ranks``."""
    rounded_up = F.call_function("div", (rank - 1) * buckets + size - 2, size - 1)
    return F.when(rank == 1, 1).otherwise(rounded_up).cast("int")


def _assign_bucket(sort_key: Column, cut_points: Iterable[Column | float]) -> Column:
    return sum(
        ((sort_key > cut_point).cast("int") for cut_point in cut_points), F.lit(1)
    )


def quantile_buckets(
    df: DataFrame,
    columns: Sequence[str],
    buckets: int,
    tiebreaker: str,
    keep_ties: Sequence[str] = (),
    group_column: str | None = None,
) -> list[Column]:
    """Return an exact quantile bucket expression for each non-null column; bucket 1 has the lowest values.

    Ties are broken by the unique ``tiebreaker`` column and may be split across buckets, except in
    ``keep_ties`` columns, where tied rows share the lowest bucket that any of them would get.
    ``group_column`` is a column with a fixed set of values, such as snapshot dates, to rank within.

    All cut points are computed in the same three scans of ``df``, which should be materialized. The
    expressions compare each row with a few literals, so the table itself is never shuffled.
    """
    group_by = [group_column] if group_column else []
    stacked = df.select(
        *group_by,
        tiebreaker,
        *columns,
        F.explode(F.lit(list(range(len(columns))))).alias("_column"),
    )
    stacked = stacked.withColumns(
        {
            name: F.when(F.col("_column") == column_index, F.col(name))
            for column_index, name in enumerate(columns)
        }
    )
    order = RangePartitionedOrder(
        stacked, [*columns, tiebreaker], ["_column", *group_by]
    )
    boundary_rows = order.rows_at(
        {
            group: bucket_upper_ranks(size, buckets)
            for group, size in order.group_sizes().items()
        }
    )

    groups = sorted({group[1:] for group in boundary_rows})
    group_index = 0
    if group_column:
        group_values = nested_literal(
            [value for (value,) in groups], ArrayType(df.schema[group_column].dataType)
        )
        group_index = (
            F.array_position(group_values, F.col(group_column)).cast("int") - 1
        )

    bucket_exprs = []
    for column_index, name in enumerate(columns):
        sort_key = [name] if name in keep_ties else [name, tiebreaker]
        cut_points = [
            [
                {field: row[field] for field in sort_key}
                for row in boundary_rows[column_index, *group]
            ]
            for group in groups
        ]
        key_type = StructType([df.schema[field] for field in sort_key])
        group_cut_points = nested_literal(cut_points, ArrayType(ArrayType(key_type)))[
            group_index
        ]
        bucket_exprs.append(
            _assign_bucket(
                F.struct(*sort_key),
                (group_cut_points[i] for i in range(buckets - 1) if groups),
            )
        )
    return bucket_exprs


def approximate_buckets(
    df: DataFrame, columns: Sequence[str], buckets: int, relative_error: float
) -> list[Column]:
    """Approximate ``quantile_buckets`` in one scan using quantile sketches. Equal values share a bucket."""
    probabilities = [bucket / buckets for bucket in range(1, buckets)]
    quantiles = df.approxQuantile(list(columns), probabilities, relative_error)
    return [
        _assign_bucket(F.col(name).cast("double"), cut_points)
        for name, cut_points in zip(columns, quantiles)
    ]
