"""Tests for fitted models: invariants, holdout performance, extracted rules and explanations."""

import json
import math
from dataclasses import replace
from datetime import date
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from keepline import DEFAULTS, BoostingSettings, TreeSettings
from keepline.functions.literals import create_literal_df
from keepline.models import learners
from keepline.models.churn_model import ChurnModel
from keepline.models.inputs import MODEL_INPUTS, WITHHELD_COLUMNS, feature_matrix
from keepline.models.learners import (
    SPLIT_CANDIDATES,
    fit_boosted_trees,
    fit_decision_tree,
    build_feature_array,
)
from keepline.models.leaves import extract_tree_rules
from keepline.models.selection import TrainingSet, select_model
from keepline.models.shapley import explain
from keepline.operators.history import TRENDS, build_customer_snapshots
from keepline.plans.shop import Shop
from keepline.plans.training import fitting
from keepline.sources.files import Location
from keepline.sources.schemas import CORE_INPUTS, PURCHASES, InputError
from tests.awkward_shop import CUSTOMER_IDS
from tests.helpers import (
    SMALL_MODEL_SETTINGS,
    pairwise_auc,
    make_purchase,
    read_csv_folder,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def data(spark, medium_shop) -> TrainingSet:
    return Shop.open(spark, medium_shop, CORE_INPUTS).training_set()


@pytest.fixture(scope="module")
def tree(data):
    return fit_decision_tree(data.train, DEFAULTS.tree, DEFAULTS.seed)


@pytest.fixture(scope="module")
def selection(data):
    return select_model(data, DEFAULTS)


def test_features_exclude_target_leakage_columns():
    assert len(MODEL_INPUTS) == 14 and not {
        *WITHHELD_COLUMNS,
        "churned",
        "customer_id",
    } & set(MODEL_INPUTS)


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_leaf_probability_equals_class_weighted_churn_rate(spark, request, shop):
    scored_pdf = fitting.train_decision_tree(
        spark, request.getfixturevalue(shop)
    ).toPandas()
    train_pdf = scored_pdf[~scored_pdf.is_test]
    weight = len(train_pdf) / (
        2 * train_pdf.groupby("churned").churned.transform("size")
    )
    churn_rates = (weight * train_pdf.churned).groupby(
        train_pdf.probability
    ).sum() / weight.groupby(train_pdf.probability).sum()
    assert np.allclose(churn_rates, churn_rates.index, rtol=0, atol=1e-12)
    assert (
        1 < len(churn_rates) == scored_pdf.probability.nunique() <= 64
        and train_pdf.probability.value_counts().min() >= 20
    )
    assert (scored_pdf.predicted == (scored_pdf.probability > 0.5)).all()


def test_tree_predictions_match_gini_classifier(data):
    class_counts = dict(data.train.groupBy("churned").count().collect())
    weighted_df = data.train.withColumns(
        {
            "features": array_to_vector(build_feature_array(MODEL_INPUTS)),
            "weight": F.when(F.col("churned") == 1, class_counts[0]).otherwise(
                class_counts[1]
            ),
        }
    )
    gini_model = DecisionTreeClassifier(
        labelCol="churned",
        weightCol="weight",
        maxDepth=4,
        minInstancesPerNode=20,
        maxBins=SPLIT_CANDIDATES,
    ).fit(weighted_df)
    scored_df = fit_decision_tree(data.train, TreeSettings(4, 20), 42).score(
        gini_model.transform(weighted_df).drop("probability")
    )
    assert scored_df.where(
        (F.col("probability") > 0.5) != (F.col("prediction") == 1)
    ).isEmpty()


def test_fit_is_independent_of_partitioning_and_parallelism(spark, data, monkeypatch):
    monkeypatch.setattr(learners, "MIN_ROWS_PER_TASK", 500)
    models = []
    for cores, train_df in ((2, data.train), (4, data.train.repartition(5))):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        models.append(fit_boosted_trees(train_df, SMALL_MODEL_SETTINGS.boosting, 42))
    first, second = (
        dict(collect_sorted_rows(model.score(data.test), "customer_id", "probability"))
        for model in models
    )
    assert first == pytest.approx(second, abs=1e-12)


def test_both_models_reach_expected_holdout_auc_without_leakage(selection, data):
    comparison = {row.model: row for row in selection.comparison.collect()}
    assert all(0.8 <= row.roc_auc <= 0.98 for row in comparison.values())
    assert (
        selection.winner.name
        == max(comparison, key=lambda name: comparison[name].roc_auc)
        == "boosted_trees"
    )
    assert selection.winner.trees.model.getNumTrees == 200

    holdout_pdf = selection.winner.trees.score(data.test).toPandas()
    best_metrics = comparison["boosted_trees"]
    assert best_metrics.roc_auc == round(
        pairwise_auc(holdout_pdf.churned, holdout_pdf.probability), 4
    )
    assert (best_metrics.cases, best_metrics.tp) == (
        len(holdout_pdf),
        (holdout_pdf.churned & (holdout_pdf.probability > 0.5)).sum(),
    )


def test_importances_rank_signals_above_noise(selection):
    importances = selection.importances().toPandas().set_index("feature")
    assert set(importances.index) == set(
        MODEL_INPUTS
    ) and importances.importance.sum() == pytest.approx(1)
    assert importances.sort_values("position").importance.is_monotonic_decreasing
    assert (
        importances.position[["tenure_days", "app_logins_last_30d"]].max()
        < importances.position["gender_enc"]
    )


def test_each_customer_matches_exactly_one_leaf_rule(tree, data):
    rules = sorted(extract_tree_rules(tree, data.rows).collect())
    assert [rule.probability for rule in rules] == sorted(
        (rule.probability for rule in rules), reverse=True
    )
    with duckdb.connect() as connection:
        connection.register("matrix", tree.score(feature_matrix(data.rows)).toArrow())
        matched_ids = []
        for rule in rules:
            matches = connection.execute(
                f"SELECT customer_id, churned, probability FROM matrix WHERE {rule.rule}"
            )
            ids, labels, probabilities = zip(*matches.fetchall())
            assert (len(ids), sum(labels), set(probabilities)) == (
                rule.customers,
                rule.churners,
                {rule.probability},
            )
            assert rule.customers >= 20 and rule.rule.count(" AND ") < 6
            matched_ids += ids
    assert len(matched_ids) == len(set(matched_ids)) == data.rows.count()


def test_tree_without_splits_yields_single_true_rule(data):
    single_leaf_tree = fit_decision_tree(data.train, TreeSettings(min_leaf=10**6), 42)
    assert collect_sorted_rows(
        extract_tree_rules(single_leaf_tree, data.rows),
        "leaf_no",
        "rule",
        "probability",
    ) == [(1, "TRUE", 0.5)]


def test_tree_can_split_nulls_into_separate_leaf(spark):
    rows = [(f"C{i}", None if i % 2 else i - 50, i % 2) for i in range(100)]
    df = create_literal_df(spark, rows, "customer_id string, logins int, churned int")
    highest_risk_leaf = min(
        extract_tree_rules(
            fit_decision_tree(df, DEFAULTS.tree, 42, ["logins"]), df
        ).collect()
    )
    assert (highest_risk_leaf.customers, highest_risk_leaf.probability) == (50, 1.0)
    assert collect_sorted_rows(
        df.where(highest_risk_leaf.rule).select("logins").distinct()
    ) == [(None,)]


def test_save_overwrites_previous_model_and_preserves_scores(
    selection, tree, data, folder
):
    features_df = data.test.drop("gender_enc", "region_enc", "acquisition_channel_enc")
    for model in (selection.winner, ChurnModel(tree, data.codes)):
        model.save(folder)
        loaded_model = ChurnModel.load(folder)
        assert loaded_model.name == model.name
        expected = collect_sorted_rows(
            model.trees.score(data.test), "customer_id", "probability"
        )
        assert (
            collect_sorted_rows(
                loaded_model.score(features_df), "customer_id", "probability"
            )
            == expected
        )
    with pytest.raises(InputError, match="tenure_days, region"):
        loaded_model.score(features_df.drop("tenure_days", "region"))


def test_interrupted_save_preserves_previous_model(
    selection, tree, data, folder, stop_at
):
    with pytest.raises(InputError, match="no completely saved model"):
        ChurnModel.load(folder)
    ChurnModel(tree, data.codes).save(folder)
    with stop_at(Location, "write_text", call=1):
        selection.winner.save(folder)
    assert ChurnModel.load(folder).name == tree.name


@pytest.mark.parametrize("boosted", [False, True])
def test_shapley_values_match_brute_force_computation(spark, boosted):
    """Features are independent on a full factorial grid, so each coalition's value is a group mean."""
    features = ["a", "b", "c", "d"]
    rng = np.random.default_rng(3)
    grid = pd.MultiIndex.from_product(
        [[None, 1, 2], [0, 1, 2], [0, 1], [0, 1], range(12)]
    ).tolist()
    rows = [
        (
            str(i),
            None if pd.isna(a) else a,
            b,
            c,
            d,
            int(rng.random() < (pd.isna(a) * b + c + 0.5) / 4),
        )
        for i, (a, b, c, d, _) in enumerate(grid)
    ]
    df = create_literal_df(
        spark, rows, "customer_id string, a double, b int, c int, d int, churned int"
    )
    if boosted:
        model = fit_boosted_trees(
            df, BoostingSettings(trees=4, row_share=1.0), 42, features
        )
    else:
        model = fit_decision_tree(df, TreeSettings(6, 1), 42, features)

    scored_pdf = model.score(df).toPandas().set_index("customer_id")
    output = (
        np.log(scored_pdf.probability / (1 - scored_pdf.probability))
        if boosted
        else scored_pdf.probability
    )

    def coalition_value(coalition):
        if not coalition:
            return output.mean()
        return output.groupby(
            [scored_pdf[name] for name in coalition], dropna=False
        ).transform("mean")

    explanations_pdf = explain(model, df).toPandas()
    actual = explanations_pdf.pivot(
        index="customer_id", columns="feature", values="shapley_value"
    ).loc[scored_pdf.index]
    for name in features:
        others = [other for other in features if other != name]
        expected = sum(
            (coalition_value([*coalition, name]) - coalition_value(coalition))
            / (len(features) * math.comb(len(others), size))
            for size in range(len(features))
            for coalition in combinations(others, size)
        )
        assert np.allclose(actual[name], expected, rtol=0, atol=1e-12)


def test_contributions_sum_to_predicted_probability(selection, data):
    explanations_pdf = (
        explain(selection.winner.trees, data.rows)
        .toPandas()
        .sort_values(["customer_id", "position"])
    )
    by_customer = explanations_pdf.groupby("customer_id")
    assert (
        len(by_customer) == data.rows.count()
        and (by_customer.feature.nunique() == 14).all()
    )
    reconstructed_probability = (
        by_customer.contribution.sum() + by_customer.base_probability.first()
    )
    assert np.allclose(
        reconstructed_probability,
        by_customer.churn_probability.first(),
        rtol=0,
        atol=1e-9,
    )

    base_probability = explanations_pdf.base_probability.iloc[0]
    log_odds = by_customer.shapley_value.sum() + math.log(
        base_probability / (1 - base_probability)
    )
    assert np.allclose(
        1 / (1 + np.exp(-log_odds)), reconstructed_probability, rtol=0, atol=1e-9
    )
    assert (
        np.diff(explanations_pdf.shapley_value.abs().to_numpy().reshape(-1, 14)) <= 0
    ).all()


def test_tuning_uses_only_training_rows_and_prefers_simpler_tree(
    spark, medium_shop, data
):
    results = fitting.tune_decision_tree(
        spark, medium_shop, depths=(1, 7, 8), leaf_sizes=(300,)
    ).collect()
    by_depth = {row.max_depth: row for row in results}
    assert {row.train_rows for row in results} == {data.train.count()}
    assert all(row.min_auc < row.mean_auc < row.max_auc for row in results)
    assert by_depth[1].mean_auc < by_depth[7].mean_auc == by_depth[8].mean_auc
    assert [row.max_depth for row in results if row.is_best] == [7]


def test_forecast_features_are_point_in_time_correct(spark):
    cutoff = date(2025, 7, 4)
    signup = date(2025, 1, 1)
    signups = {
        "late": signup,
        "edge": signup,
        "silent": cutoff,
        "future": date(2025, 7, 5),
        "undated": None,
    }
    purchases = [
        make_purchase("1", "late", date(2025, 6, 1), "5"),
        make_purchase("2", "late", date(2025, 7, 3), "7", arrived=date(2025, 7, 5)),
        make_purchase("3", "late", date(2025, 10, 3)),
        make_purchase(None, "edge", cutoff, "3"),
        make_purchase("4", "edge", date(2025, 10, 2), arrived=date(2026, 1, 5)),
        make_purchase("5", "silent", None, arrived=signup),
    ]
    snapshots_df = build_customer_snapshots(
        create_literal_df(
            spark, signups.items(), "customer_id string, signup_date date"
        ),
        create_literal_df(spark, purchases, PURCHASES.ddl),
        [cutoff],
        window_days=90,
    )
    assert collect_sorted_rows(snapshots_df.drop("cutoff_date", *TRENDS)) == [
        ("edge", 184, 0, 0, 3, 0),
        ("late", 184, 33, 1, 5, 1),
        ("silent", 0, 0, 0, 0, 1),
    ]


def test_forecast_reaches_expected_out_of_time_auc(spark, medium_shop):
    forecast_pdf = fitting.forward_churn_model(spark, medium_shop).toPandas()
    assert (
        forecast_pdf.customer_id.is_unique
        and forecast_pdf.probability.between(0, 1).all()
    )
    assert 0.7 <= pairwise_auc(forecast_pdf.lapsed, forecast_pdf.probability) <= 0.95


def test_boosted_trees_score_all_edge_case_customers(spark, awkward_shop):
    scored_pdf = fitting.train_boosted_trees(
        spark, awkward_shop, SMALL_MODEL_SETTINGS
    ).toPandas()
    assert (
        sorted(scored_pdf.customer_id) == sorted(CUSTOMER_IDS)
        and scored_pdf.probability.between(0, 1).all()
    )


def test_explanations_cover_all_edge_case_customers(spark, awkward_shop):
    explanations_pdf = fitting.churn_explanations(
        spark, awkward_shop, SMALL_MODEL_SETTINGS
    ).toPandas()
    assert (
        len(explanations_pdf) == 14 * len(CUSTOMER_IDS)
        and np.isfinite(explanations_pdf.contribution).all()
    )


def test_reloaded_best_model_scores_edge_case_customers_identically(
    spark, awkward_shop, without_broadcasts
):
    scored_pdf = fitting.saved_model_scoring(
        spark, awkward_shop, settings=SMALL_MODEL_SETTINGS
    ).toPandas()
    assert (
        len(scored_pdf) == len(CUSTOMER_IDS)
        and (scored_pdf.fitted_probability == scored_pdf.loaded_probability).all()
    )


def test_published_selection_metrics_match_returned_metrics(
    spark, awkward_shop, tmp_path
):
    settings = replace(SMALL_MODEL_SETTINGS, test_share=0.4)
    comparison = fitting.holdout_model_selection(
        spark, awkward_shop, str(tmp_path), settings
    ).collect()
    published = json.loads((tmp_path / "model_comparison.json").read_text())
    assert (
        set(published) == {"decision_tree", "boosted_trees"}
        and sum(row.is_winner for row in comparison) == 1
    )
    for row in comparison:
        assert (
            len(published[row.model]) == 5
            and published[row.model].items() <= row.asDict().items()
        )
        assert (
            row.tp + row.fp + row.fn + row.tn
            == row.test_rows
            == math.ceil(0.4 * len(CUSTOMER_IDS))
        )


def test_importances_are_published_in_descending_order(spark, awkward_shop, tmp_path):
    ranked_df = fitting.feature_importance(
        spark, awkward_shop, str(tmp_path), SMALL_MODEL_SETTINGS
    )
    published = [
        (row["feature"], float(row["importance"]))
        for row in read_csv_folder(tmp_path / "feature_importance")
    ]
    assert published == [
        row[1:]
        for row in collect_sorted_rows(ranked_df, "position", "feature", "importance")
    ]
