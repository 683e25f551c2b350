"""Fitting both learners on the same rows."""

from unittest.mock import Mock

from keepline.models import learners
from keepline.models.inputs import LABEL, MODEL_INPUTS
from keepline.models.selection import TrainingSet, select_model
from tests.helpers import SMALL_MODEL_SETTINGS


def test_choosing_a_model_counts_and_stores_the_training_rows_once(spark, monkeypatch):
    # The customers are made up for the test.
    inputs = (
        f"pmod(hash(id, {number}), 20) AS {name}"
        for number, name in enumerate(MODEL_INPUTS)
    )
    rows = spark.range(400).selectExpr(
        "string(id) AS customer_id", "id % 4 = 0 AS is_test", *inputs
    )
    steps = {
        name: Mock(wraps=getattr(learners, name))
        for name in ("class_sizes", "checkpoint")
    }
    for name, step in steps.items():
        monkeypatch.setattr(learners, name, step)

    selection = select_model(
        TrainingSet(rows.selectExpr("*", f"int(age > 13) AS {LABEL}"), codes=None),
        SMALL_MODEL_SETTINGS,
    )
    assert [step.call_count for step in steps.values()] == [1, 1]
    assert [row.roc_auc for row in selection.comparison.collect()] == [1.0, 1.0]
