"""Tests for the holdout split, cross-validation folds and categorical encoding."""

import math
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keepline import DEFAULTS
from keepline.functions.literals import create_literal_df
from keepline.models.inputs import CategoryCodes
from keepline.models.sampling import compute_holdout_sizes, with_folds, with_holdout
from keepline.plain_sql import build_query
from keepline.plans.training.preparation import stratified_split
from keepline.sources.schemas import InputError
from tests.helpers import collect_sorted_rows, run_sql


def labelled(spark, num_retained, num_churned):
    return spark.range(num_retained + num_churned).select(
        F.format_string("C%d", "id").alias("customer_id"),
        (F.col("id") < num_churned).cast("int").alias("churned"),
    )


@settings(database=None, derandomize=True)
@given(st.integers(1, 10**13), st.integers(1, 10**13))
def test_holdout_sizes_sum_to_target_and_are_proportional(retained, churned):
    total = retained + churned
    holdout_sizes = compute_holdout_sizes({0: retained, 1: churned}, 0.25)
    assert sum(holdout_sizes.values()) == math.ceil(total / 4)
    assert (
        2 * abs(holdout_sizes[1] * total - sum(holdout_sizes.values()) * churned)
        <= total
    )


def test_tied_remainder_is_assigned_to_retained_class():
    assert compute_holdout_sizes({0: 2, 1: 2}, 0.25) == {0: 1, 1: 0}


@pytest.mark.parametrize(
    "retained, churned, expected", [(2, 2, {0: 1}), (1556, 444, {0: 389, 1: 111})]
)
def test_split_has_exact_class_counts(spark, retained, churned, expected):
    holdout_df = with_holdout(labelled(spark, retained, churned), DEFAULTS).where(
        "is_test"
    )
    assert Counter(row.churned for row in holdout_df.collect()) == expected


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = labelled(spark, 700, 300)
    split = collect_sorted_rows(with_holdout(df, DEFAULTS))
    assert split == collect_sorted_rows(
        with_holdout(df.repartition(3, "customer_id"), DEFAULTS)
    )
    assert split != collect_sorted_rows(with_holdout(df, replace(DEFAULTS, seed=1)))


def test_split_is_unbiased_by_id_tenure_and_spend(spark, medium_shop):
    features = run_sql(medium_shop, build_query("churn_features")).to_pandas()
    split = (
        stratified_split(spark, medium_shop)
        .toPandas()
        .merge(features, on=["customer_id", "churned"])
    )
    assert len(split) == len(features) and split.is_test.sum() == math.ceil(
        len(split) / 4
    )
    for column in ("customer_id", "tenure_days", "monetary"):
        assert split[column].rank(pct=True)[split.is_test].mean() == pytest.approx(
            0.5, abs=0.03
        )


@pytest.mark.parametrize("churned", [0, 1])
def test_split_rejects_class_with_fewer_than_two_rows(spark, churned):
    with pytest.raises(InputError, match=f"10 retained and {churned} churned"):
        with_holdout(labelled(spark, 10, churned), DEFAULTS)


def test_folds_are_balanced_within_each_class(spark):
    sizes = Counter(
        collect_sorted_rows(
            with_folds(labelled(spark, 101, 4), 3, seed=42), "churned", "fold"
        )
    )
    assert sizes == {
        (0, 0): 33,
        (0, 1): 34,
        (0, 2): 34,
        (1, 0): 1,
        (1, 1): 1,
        (1, 2): 2,
    }


def test_category_codes_are_alphabetical_and_null_for_unseen_values(spark):
    def make_profiles(*genders):
        rows = [(gender, "East", None) for gender in genders]
        return create_literal_df(
            spark, rows, "gender string, region string, acquisition_channel string"
        )

    encoder = CategoryCodes.fit(make_profiles("Male", "Male", "Other", "Female", None))
    encoded_df = encoder.encode(
        make_profiles("Female", "Male", "Other", "nan", None, "unseen")
    )
    assert dict(collect_sorted_rows(encoded_df, "gender", "gender_enc")) == {
        "Female": 0,
        "Male": 1,
        "Other": 2,
        "nan": 3,
        None: 3,
        "unseen": None,
    }
