"""Compare batch scoring with MLlib's native scoring of the same trees."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from keepline.models import learners
from keepline.models.churn_model import ChurnModel
from keepline.models.inputs import CATEGORIES, LABEL, NUMERIC_INPUTS, CategoryCodes
from tests.helpers import SMALL_MODEL_SETTINGS, collect_sorted_rows


def test_model_trained_on_large_table_uses_batch_scoring_before_and_after_save(
    spark, folder, monkeypatch
):
    # Synthetic customer data.
    numeric_exprs = (
        f"nullif(pmod(hash(id, '{name}'), 9), 4) AS {name}" for name in NUMERIC_INPUTS
    )
    category_exprs = (f"string(id % 3) AS {name}" for name in CATEGORIES)
    df = spark.range(600).selectExpr(
        "string(id) AS customer_id",
        f"int(id % 5 = 0) AS {LABEL}",
        *numeric_exprs,
        *category_exprs,
    )
    codes = CategoryCodes.fit(df)
    monkeypatch.setattr(learners, "BLOCK_BOOSTING_ROWS", 0)
    fitted_model = ChurnModel(
        learners.fit_boosted_trees(codes.encode(df), SMALL_MODEL_SETTINGS.boosting, 42),
        codes,
    )
    fitted_model.save(folder)

    threshold_cols = {name: F.col(name) + 0.5 for name in NUMERIC_INPUTS}
    edge_case_cols = {
        "customer_id": F.concat("customer_id", F.lit("b")),
        "age": F.lit(float("nan")),
        "region": F.lit("unseen"),
    }
    scoring_df = df.union(df.withColumns(threshold_cols | edge_case_cols))

    def get_scores(model: ChurnModel) -> dict[str, float]:
        return dict(
            collect_sorted_rows(model.score(scoring_df), "customer_id", "probability")
        )

    expected = get_scores(ChurnModel(replace(fitted_model.trees, margin=None), codes))
    monkeypatch.setattr(
        GBTClassificationModel, "transform", lambda *_: pytest.fail("scored row by row")
    )
    assert (
        get_scores(ChurnModel.load(folder))
        == get_scores(fitted_model)
        == pytest.approx(expected, rel=0, abs=1e-14)
    )
    assert fitted_model.score(df.filter("customer_id = 'nobody'")).collect() == []
