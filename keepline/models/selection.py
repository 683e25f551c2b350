"""Train both models on the same split and select the one with the higher holdout ROC-AUC."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.functions.literals import create_literal_df
from keepline.models.churn_model import ChurnModel
from keepline.models.inputs import LABEL, CategoryCodes
from keepline.models.learners import fit_both_learners
from keepline.models.sampling import with_holdout
from keepline.operators.evaluation import ScoreDistribution, compare_models
from keepline.settings import Settings
from keepline.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingSet:
    """Labelled customers with encoded categories and an ``is_test`` flag, backed by a materialized table."""

    rows: DataFrame
    codes: CategoryCodes

    @classmethod
    def prepare(
        cls, features: DataFrame, codes: CategoryCodes, settings: Settings
    ) -> "TrainingSet":
        """Encode the features and split them into train and test sets.

        Category codes may be fitted on all customers, as they cannot leak the label.
        """
        return cls(with_holdout(materialize(codes.encode(features)), settings), codes)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("is_test"))


@dataclass(frozen=True)
class Selection:
    """The selected model, one row of holdout metrics per candidate, and the holdout score distribution."""

    winner: ChurnModel
    comparison: DataFrame
    holdout: ScoreDistribution

    def importances(self) -> DataFrame:
        """Return the selected model's feature importances (share of total gain), ranked highest first."""
        ranked = enumerate(self.winner.trees.importances(), start=1)
        return create_literal_df(
            self.comparison.sparkSession,
            [
                (feature, self.winner.name, importance, position)
                for position, (feature, importance) in ranked
            ],
            "feature string, model string, importance double, position int",
        )


def select_model(data: TrainingSet, settings: Settings) -> Selection:
    """Fit both models on the training set, evaluate them in one pass over the test set, and select the best."""
    candidates = {
        model.name: model for model in fit_both_learners(data.train, settings)
    }
    scored = data.test
    for name, model in candidates.items():
        scored = model.score(scored, name)
    holdout = ScoreDistribution(
        scored.unpivot(LABEL, list(candidates), "model", "probability"), ["model"]
    )
    comparison = materialize(compare_models(holdout.quality()))
    best_model = candidates[comparison.filter("is_winner").first().model]
    return Selection(ChurnModel(best_model, data.codes), comparison, holdout)
