"""Explain churn scores with exact Shapley values of the model's features (TreeSHAP).

The value of a feature subset is the model's expected output given only those features. Splits on
other features are weighted by the fraction of training rows in each branch (Lundberg, Erion and
Lee, 2018). A leaf's contribution then depends only on which of its few path conditions a row
satisfies. A small lookup table is therefore precomputed per leaf, and executors use these tables
to explain whole Arrow batches (Yang, 2021).
"""

import math
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.functions.numeric import ratio
from keepline.models.learners import FittedTrees, build_feature_array
from keepline.models.leaves import Leaf, extract_leaves
from keepline.settings import BOOSTED_TREES


def _leaf_contribution_table(leaf: Leaf) -> np.ndarray:
    """Precompute a leaf's contributions to the Shapley values of its features.

    Entry ``[i, pattern]`` is for the i-th feature, where ``pattern`` is a bitmask of the satisfied
    path conditions.

    The Shapley value is the integral of the marginal contribution as the inclusion probability of
    every other feature goes from 0 to 1 (Owen, 1972). The integrand is a polynomial, so
    Gauss-Legendre quadrature is exact.
    """
    cover_ratios = np.array([interval.share for interval in leaf.intervals.values()])
    num_features = len(cover_ratios)
    deltas = (
        np.arange(2**num_features)[:, None] >> np.arange(num_features) & 1
    ) - cover_ratios
    points, weights = np.polynomial.legendre.leggauss(num_features)
    branch_probs = cover_ratios + deltas * (points[:, None, None] + 1) / 2
    integrals = [
        weights / 2 @ np.delete(branch_probs, i, axis=2).prod(axis=2)
        for i in range(num_features)
    ]
    return leaf.value * deltas.T * np.array(integrals)


def expected_output(leaves: Sequence[Leaf]) -> float:
    """Return the SHAP base value: the model's expected output when no features are known."""
    return sum(
        leaf.value * math.prod(interval.share for interval in leaf.intervals.values())
        for leaf in leaves
    )


def build_shapley_function(leaves: Sequence[Leaf]) -> Callable[[pd.Series], pd.Series]:
    """Build a function mapping feature arrays to Shapley value arrays. Its closure holds only plain arrays."""
    lookups = [
        (
            [
                (index, interval.above, interval.up_to)
                for index, interval in leaf.intervals.items()
            ],
            _leaf_contribution_table(leaf),
        )
        for leaf in leaves
        if leaf.intervals
    ]

    def compute_shapley_values(batch: pd.Series) -> pd.Series:
        inputs = np.stack(batch.to_numpy(), axis=1)
        values = np.zeros(inputs.shape)

        @cache
        def is_in_interval(index: int, lower: float, upper: float) -> np.ndarray:
            return ((inputs[index] > lower) & (inputs[index] <= upper)).view(np.uint8)

        for conditions, table in lookups:
            bitmask = np.zeros(len(batch), np.min_scalar_type(2 ** len(conditions) - 1))
            for condition in reversed(conditions):
                bitmask += bitmask
                bitmask += is_in_interval(*condition)
            pattern = bitmask.astype(np.intp)
            for (index, _, _), contributions in zip(conditions, table):
                values[index] += contributions.take(pattern)
        return pd.Series(list(values.T))

    return compute_shapley_values


def _probability_per_log_odds(base_probability: float) -> Column:
    """Return the secant slope of the logistic curve between the base and predicted probabilities."""
    log_odds_delta = F.aggregate("values", F.lit(0.0), lambda acc, value: acc + value)
    secant = ratio(F.col("churn_probability") - base_probability, log_odds_delta)
    return F.when(F.abs(log_odds_delta) > 1e-9, secant).otherwise(
        base_probability * (1 - base_probability)
    )


def _sort_contributions(inputs: Sequence[str]) -> Column:
    def build_entry(index: int, name: str) -> Column:
        shapley_value = F.col("values")[index]
        return F.struct(
            (-F.abs(shapley_value)).alias("order"),
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("value"),
            shapley_value.alias("shapley_value"),
        )

    return F.sort_array(
        F.array(*(build_entry(index, name) for index, name in enumerate(inputs)))
    )


def explain(trees: FittedTrees, df: DataFrame) -> DataFrame:
    """Return one row per customer and feature, with ``position`` ranked by descending absolute Shapley value.

    ``shapley_value`` is on the model's additive ``scale``: probability for the decision tree,
    log-odds for boosted trees. ``contribution`` rescales it so that a customer's contributions
    sum to their unrounded ``churn_probability`` minus ``base_probability``.
    """
    leaves = extract_leaves(df.sparkSession, trees)
    shapley_udf = F.pandas_udf(build_shapley_function(leaves), "array<double>")
    if trees.name == BOOSTED_TREES:
        base_probability = 1 / (1 + math.exp(-expected_output(leaves)))
        scale = "log_odds"
        slope = _probability_per_log_odds(base_probability)
    else:
        base_probability = expected_output(leaves)
        scale, slope = "probability", F.lit(1.0)

    entries = F.posexplode(_sort_contributions(trees.inputs)).alias("index", "entry")
    return (
        trees.score(df, "churn_probability")
        .withColumn("values", shapley_udf(build_feature_array(trees.inputs)))
        .withColumn("slope", slope)
        .select("customer_id", "churn_probability", "slope", entries)
        .select(
            "customer_id",
            F.lit(trees.name).alias("model"),
            "entry.feature",
            "entry.value",
            (F.col("index") + 1).alias("position"),
            F.lit(scale).alias("scale"),
            "entry.shapley_value",
            (F.col("entry.shapley_value") * F.col("slope")).alias("contribution"),
            F.lit(base_probability).alias("base_probability"),
            "churn_probability",
        )
    )
