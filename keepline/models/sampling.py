"""Stratified holdout split, cross-validation folds and class weights, all with exact class counts.

``randomSplit`` and ``sampleBy`` give approximate sizes that vary with partitioning. Here each class
is ordered by a seeded hash of the customer ID and split at an exact rank.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.functions.conditions import first_match
from keepline.functions.literals import create_literal_df
from keepline.models.inputs import LABEL
from keepline.operators.ranking import RangePartitionedOrder
from keepline.settings import Settings
from keepline.sources.schemas import InputError

CLASSES = (0, 1)

ClassSizes = Mapping[int, int]


def class_sizes(df: DataFrame, label_col: str = LABEL) -> dict[int, int]:
    """Return the row count of each class present in the data."""
    return dict(sorted(df.groupBy(label_col).count().collect()))


def require_both_classes(sizes: ClassSizes, min_rows: int, purpose: str) -> None:
    """Raise an ``InputError`` unless each class has at least ``min_rows`` rows."""
    retained, churned = (sizes.get(label, 0) for label in CLASSES)
    if min(retained, churned) < min_rows:
        raise InputError(
            f"{purpose} needs {min_rows} or more customers in each class, "
            f"but there are {retained} retained and {churned} churned"
        )


def compute_holdout_sizes(sizes: ClassSizes, test_fraction: float) -> dict[int, int]:
    """Return test rows per class. The total is rounded up and allocated by largest remainder; ties go to class 0."""
    total = sum(sizes.values())
    test_rows = math.ceil(total * Fraction(str(test_fraction)))
    test_sizes = {label: test_rows * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(test_rows * sizes[label] % total), label)
    )
    for label in by_remainder[: test_rows - sum(test_sizes.values())]:
        test_sizes[label] += 1
    return test_sizes


def _stratified_split_index(
    df: DataFrame, salt: str, ranks_fn: Callable[[ClassSizes], Mapping[int, list[int]]]
) -> Column:
    """Return each row's zero-based split index, ordering each class by a salted hash.

    ``ranks_fn`` gives, per class, the inclusive upper rank of every split except the last.
    """
    id_hash = F.xxhash64(F.lit(salt), "customer_id")
    order = RangePartitionedOrder(
        df.select(LABEL, id_hash.alias("draw"), "customer_id"),
        ["draw", "customer_id"],
        [LABEL],
    )
    upper_ranks = ranks_fn(
        {label: size for (label,), size in order.group_sizes().items()}
    )
    boundaries = order.rows_at(
        {
            (label,): [rank for rank in ranks if rank]
            for label, ranks in upper_ranks.items()
        }
    )

    def build_split_index(label: int) -> Column:
        past_boundary = (
            (id_hash > boundary.draw)
            | (
                (id_hash == boundary.draw)
                & (F.col("customer_id") > boundary.customer_id)
            )
            for boundary in boundaries[label,]
        )
        return sum(
            (flag.cast("int") for flag in past_boundary),
            F.lit(upper_ranks[label].count(0)),
        )

    return first_match(
        (F.col(LABEL) == label, build_split_index(label)) for label in upper_ranks
    )


def with_holdout(df: DataFrame, settings: Settings) -> DataFrame:
    """Add an ``is_test`` flag to a materialized DataFrame, stratified by the churn label."""

    def get_holdout_ranks(sizes: ClassSizes) -> dict[int, list[int]]:
        require_both_classes(sizes, 2, "a stratified split")
        return {
            label: [test_size]
            for label, test_size in compute_holdout_sizes(
                sizes, settings.test_share
            ).items()
        }

    return df.withColumn(
        "is_test",
        _stratified_split_index(df, f"holdout {settings.seed}", get_holdout_ranks) == 0,
    )


def with_folds(df: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add a zero-based ``fold`` to a materialized DataFrame. Fold sizes within a class differ by at most one row."""

    def get_fold_ranks(sizes: ClassSizes) -> dict[int, list[int]]:
        require_both_classes(sizes, num_folds, "cross-validation")
        return {
            label: [size * fold // num_folds for fold in range(1, num_folds)]
            for label, size in sizes.items()
        }

    return df.withColumn(
        "fold", _stratified_split_index(df, f"folds {seed}", get_fold_ranks)
    )


def balanced_weights(sizes: ClassSizes) -> dict[int, Fraction]:
    """Return row weights that give each non-empty class a total weight of half the row count."""
    return {
        label: Fraction(sum(sizes.values()), len(CLASSES) * size)
        for label, size in sizes.items()
        if size
    }


def boosting_weights(sizes: ClassSizes) -> dict[int, Fraction]:
    """Return row weights of 1 for retained customers and the retained-to-churned ratio for churners."""
    return {0: Fraction(1), 1: Fraction(sizes.get(0, 0), max(sizes.get(1, 0), 1))}


def class_weight_table(df: DataFrame, settings: Settings) -> DataFrame:
    """Return each class's size, training row count, and balanced and boosting weights."""
    sizes = class_sizes(df)
    test_sizes = compute_holdout_sizes(sizes, settings.test_share)
    train_sizes = {label: size - test_sizes[label] for label, size in sizes.items()}
    balanced = {
        label: float(weight) for label, weight in balanced_weights(train_sizes).items()
    }
    boosting = boosting_weights(train_sizes)
    return create_literal_df(
        df.sparkSession,
        [
            (
                label,
                sizes[label],
                train_sizes[label],
                balanced.get(label),
                float(boosting[label]),
            )
            for label in sizes
        ],
        f"{LABEL} int, customers bigint, train_rows bigint, balanced_weight double, boosting_weight double",
    )
