"""Tests for model metrics against hand-computed values and brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from keepline.functions.literals import create_literal_df
from keepline.operators.evaluation import (
    METRICS,
    ScoreDistribution,
    approximate_auc,
    compare_models,
    build_confusion_matrix,
)
from keepline.plain_sql import build_query
from keepline.plans.monitoring.quality import calibrate_scores
from keepline.plans.monitoring.runs import approx_roc_auc
from tests.helpers import pairwise_auc, collect_sorted_rows, run_sql

PREDICTIONS_SCHEMA = "model string, churned int, probability double"


def make_predictions(model, tp, fp, fn, tn):
    return (
        [(model, 1, 0.9)] * tp
        + [(model, 0, 0.9)] * fp
        + [(model, 1, 0.5)] * fn
        + [(model, 0, 0.5)] * tn
    )


def test_metrics_match_confusion_matrix_counts(spark):
    predictions = make_predictions("a", 82, 66, 29, 323) + make_predictions(
        "b", 77, 51, 34, 338
    )
    predictions += make_predictions("flags nobody", 0, 0, 1, 3) + make_predictions(
        "no churners", 0, 1, 0, 1
    )
    comparison_df = compare_models(
        ScoreDistribution(
            create_literal_df(spark, predictions, PREDICTIONS_SCHEMA), ["model"]
        ).quality()
    )
    assert collect_sorted_rows(comparison_df, "model", *METRICS, "is_winner") == [
        ("a", 0.81, 0.5541, 0.7387, 0.6332, 0.7845, True),
        ("b", 0.83, 0.6016, 0.6937, 0.6444, 0.7813, False),
        ("flags nobody", 0.75, 0, 0, 0, 0.5, False),
        ("no churners", 0.5, 0, 0, 0, None, False),
    ]
    assert [
        count
        for *_, count in collect_sorted_rows(build_confusion_matrix(comparison_df))
    ] == [82, 29, 66, 323]


def test_boosted_trees_win_tie_after_rounding(spark):
    metrics_df = create_literal_df(
        spark,
        [("a_tree", 0.80004), ("boosted_trees", 0.79996)],
        "model string, roc_auc double",
    )
    comparison_df = compare_models(
        metrics_df.withColumns(dict.fromkeys(METRICS[:-1], F.lit(0.0)))
    )
    assert collect_sorted_rows(comparison_df.where("is_winner"), "model") == [
        ("boosted_trees",)
    ]


def test_roc_curve_drops_only_collinear_midpoints(spark):
    scores = [(1, 0.9), (1, 0.8), (1, 0.7), (1, 0.5), (0, 0.5), (0, 0.2), (0, 0.1)]
    distribution = ScoreDistribution(
        create_literal_df(spark, [("m", *row) for row in scores], PREDICTIONS_SCHEMA),
        ["model"],
    )
    assert collect_sorted_rows(
        distribution.roc_points(), "point_no", "threshold", "tp", "fp"
    ) == [
        (0, None, 0, 0),
        (1, 0.9, 1, 0),
        (2, 0.7, 3, 0),
        (3, 0.5, 4, 1),
        (4, 0.1, 4, 3),
    ]
    assert distribution.roc_points(keep_all=True).count() == 7
    assert distribution.quality().first().roc_auc == pytest.approx(
        pairwise_auc(*zip(*scores))
    )


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_approximate_auc_is_within_tolerance(spark, request, shop):
    input_dir = request.getfixturevalue(shop)
    labelled_scores_sql = f"FROM (SELECT DISTINCT * FROM model_scores) JOIN ({build_query('churn_features')}) USING (customer_id)"
    runs = (
        run_sql(input_dir, labelled_scores_sql)
        .to_pandas()
        .groupby(["model", "scored_on"])
    )
    estimates = approx_roc_auc(spark, input_dir).collect()
    assert len(estimates) == len(runs)
    for row in estimates:
        run_pdf = runs.get_group((row.model, row.scored_on))
        assert (row.cases, row.churners) == (len(run_pdf), run_pdf.churned.sum())
        if run_pdf.churned.nunique() == 1:
            assert row.roc_auc is None
        else:
            assert row.roc_auc == pytest.approx(
                pairwise_auc(run_pdf.churned, run_pdf.probability), abs=0.005
            )


def test_approximate_auc_handles_tightly_clustered_scores(spark):
    predictions = [("m", int(i >= 50), i * 1e-7) for i in range(100)]
    assert collect_sorted_rows(
        approximate_auc(
            create_literal_df(spark, predictions, PREDICTIONS_SCHEMA), ["model"], 0.005
        )
    ) == [("m", 100, 50, 1.0)]


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_isotonic_calibration_matches_max_min_formula(spark, request, shop):
    input_dir = request.getfixturevalue(shop)
    labels_by_score = (
        run_sql(input_dir, build_query("customer_mart"))
        .to_pandas()
        .groupby("churn_probability")
        .churned
    )
    calibration_pdf = (
        calibrate_scores(spark, input_dir)
        .toPandas()
        .set_index("churn_probability")
        .sort_index()
    )
    assert (calibration_pdf.customers == labels_by_score.size()).all() and (
        calibration_pdf.churners == labels_by_score.sum()
    ).all()

    cum_customers, cum_churners = (
        np.append(0, calibration_pdf[name].cumsum())
        for name in ("customers", "churners")
    )

    def compute_min_churn_rate(start: int, i: int) -> float:
        return (
            (cum_churners[i + 1 :] - cum_churners[start])
            / (cum_customers[i + 1 :] - cum_customers[start])
        ).min()

    expected = [
        max(compute_min_churn_rate(start, i) for start in range(i + 1))
        for i in range(len(calibration_pdf))
    ]
    assert np.allclose(calibration_pdf.calibrated, expected, rtol=0, atol=1e-12)
