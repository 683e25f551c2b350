"""Tests that gradient boosting on cached blocks matches MLlib trained on the same data."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier

from keepline import BoostingSettings
from keepline.models import boosting, learners
from keepline.models.learners import fit_boosted_trees
from keepline.models.leaves import extract_leaves
from keepline.models.shapley import expected_output
from keepline.plans.training import fitting
from tests.awkward_shop import CUSTOMER_IDS
from tests.helpers import SMALL_MODEL_SETTINGS

FEATURE_COLUMNS = ["spend", "logins", "region", "age", "constant"]
SETTINGS = BoostingSettings(trees=10, max_depth=3, input_share=0.7)


@pytest.fixture(scope="module")
def customers(spark):
    """Generate enough synthetic customers that bin thresholds are computed from a sample."""
    features_df = spark.range(70_000, numPartitions=2).selectExpr(
        "string(id) AS customer_id",
        "randn(10) AS spend",
        "if(id % 9 = 0, NULL, int(rand(20) * 20)) AS logins",
        "int(rand(30) * 4) AS region",
        "int(18 + rand(40) * 50) AS age",
        "1 AS constant",
    )
    risk_expr = (
        "spend + coalesce(logins, 30) / 10 + (region % 2) * age / 40 + randn(50)"
    )
    return features_df.selectExpr("*", f"int({risk_expr} > 2.5) AS churned")


def fit_on_blocks(customers, monkeypatch):
    monkeypatch.setattr(learners, "BLOCK_BOOSTING_ROWS", 0)
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("a large table was fitted row by row"),
    )
    return fit_boosted_trees(customers, SETTINGS, 42, FEATURE_COLUMNS)


def score_with_both_models(first_model, second_model, customers) -> np.ndarray:
    scored_df = second_model.score(first_model.score(customers, "first"), "second")
    return scored_df.select("first", "second").toPandas().to_numpy().T


def test_block_boosting_matches_mllib(spark, customers, monkeypatch, folder):
    expected = fit_boosted_trees(customers, SETTINGS, 42, FEATURE_COLUMNS)
    actual = fit_on_blocks(customers, monkeypatch)
    assert np.allclose(
        *score_with_both_models(actual, expected, customers), rtol=0, atol=1e-8
    )
    assert dict(actual.importances()) == pytest.approx(
        dict(expected.importances()), abs=1e-8
    )
    base_values = [
        expected_output(extract_leaves(spark, model)) for model in (actual, expected)
    ]
    assert base_values[0] == pytest.approx(base_values[1], abs=1e-8)

    actual.model.save((folder / "model").path)
    assert (
        GBTClassificationModel.load((folder / "model").path).toDebugString
        == actual.model.toDebugString
    )


def test_block_boosting_is_independent_of_task_count_and_unpersists_rdds(
    spark, customers, monkeypatch
):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    single_task_model = fit_on_blocks(customers, monkeypatch)
    for name, value in (
        ("MIN_ROWS_PER_TASK", 10_000),
        ("MAX_ROWS_PER_TASK", 10_000),
        ("MAX_DIRECT_RESULTS", 2),
    ):
        monkeypatch.setattr(boosting, name, value)
    assert np.array_equal(
        *score_with_both_models(
            single_task_model,
            fit_on_blocks(customers.repartition(5), monkeypatch),
            customers,
        )
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_block_boosting_scores_all_edge_case_customers(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(learners, "BLOCK_BOOSTING_ROWS", 0)
    scored_pdf = fitting.train_boosted_trees(
        spark, awkward_shop, SMALL_MODEL_SETTINGS
    ).toPandas()
    assert (
        sorted(scored_pdf.customer_id) == sorted(CUSTOMER_IDS)
        and scored_pdf.probability.between(0, 1).all()
    )


def test_long_fit_reuses_margins_instead_of_reevaluating_all_trees(
    spark, customers, monkeypatch
):
    train_df = customers.where("customer_id LIKE '%7'")
    settings = BoostingSettings(trees=35, max_depth=1)
    reevaluated_tree_counts = []
    expected = fit_boosted_trees(train_df, settings, 42, FEATURE_COLUMNS)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    def partial_spy(*args, **kwargs):
        reevaluated_tree_counts.append(len(kwargs.get("trees", ())))
        return partial(*args, **kwargs)

    monkeypatch.setattr(boosting, "partial", partial_spy)
    monkeypatch.setattr(learners, "BLOCK_BOOSTING_ROWS", 0)
    actual = fit_boosted_trees(train_df, settings, 42, FEATURE_COLUMNS)
    assert [count for count in reevaluated_tree_counts if count] == [8, 16, 24, 8]
    assert np.allclose(
        *score_with_both_models(actual, expected, train_df), rtol=0, atol=1e-8
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
