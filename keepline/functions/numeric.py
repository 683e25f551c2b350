"""Deterministic arithmetic that does not depend on partitioning or row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = "decimal(18,2)"
AMOUNT_TOTAL = "decimal(28,2)"
PROBABILITY_PLACES = 4
POINTS_PER_UNIT = 10**PROBABILITY_PLACES


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing expressions through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def round_half_even(value: Column | str, places: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy.

    Spark's ``round`` and ``bround`` use a double's decimal string representation and differ on
    values such as 0.545, which would shift published figures by a cent.
    """
    scale = 10**places
    return F.rint(as_column(value) * scale) / scale


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, low: float, high: float | None = None) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    clamped = F.when(value < low, low)
    if high is not None:
        clamped = clamped.when(value > high, high)
    return clamped.otherwise(value)


def money_sum(amount: Column | str) -> Column:
    """Sum a decimal amount exactly, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(AMOUNT_TOTAL)


def probability_points(probability: Column | str) -> Column:
    """Convert a published probability to integer basis points, which sum without rounding error."""
    return F.rint(as_column(probability) * POINTS_PER_UNIT).cast("bigint")


def probability_band(probability: Column | str, num_bands: int) -> Column:
    """Bin a probability into equal-width bands over [0, 1], indexed from 0. The last band includes 1."""
    return F.least(
        F.floor(as_column(probability) * num_bands), F.lit(num_bands - 1)
    ).cast("int")


def money_as_double(table: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Apply only after ranking and aggregation are complete."""
    decimal_cols = [
        field.name for field in table.schema if isinstance(field.dataType, DecimalType)
    ]
    return table.withColumns(
        {name: F.col(name).cast("double") for name in decimal_cols}
    )
