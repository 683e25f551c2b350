"""Range bucketing of rows against sorted bounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_range_index(
    df: DataFrame, output_col: str, key: Column, bounds: Column, max_bounds: int
) -> DataFrame:
    """Add a column counting the ``bounds`` below each row's key, given a sorted array of up to ``max_bounds`` values.

    The binary search is unrolled into one column per step so that it stays in codegen. The final
    single-element ``explode`` prevents Catalyst from pushing a later filter down through the steps,
    which would inline each step into the next and grow the expression exponentially.
    """
    step_exprs, index_expr = [], "0"
    for power in reversed(range(max_bounds.bit_length())):
        probe_expr = f"{index_expr} + {2**power}"
        step_exprs.append(
            f"if(_key > try_element_at(_bounds, {probe_expr}), {probe_expr}, {index_expr}) AS _step{power}"
        )
        index_expr = f"_step{power}"
    keyed_df = df.withColumns({"_key": key, "_bounds": bounds})
    return keyed_df.selectExpr("*", *step_exprs).select(
        *df.columns, F.expr(f"explode(array({index_expr}))").alias(output_col)
    )
