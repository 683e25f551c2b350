"""Jobs that monitor logged scores across scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.numeric import money_as_double
from keepline.operators import score_history
from keepline.operators.evaluation import approximate_auc
from keepline.plans.shop import Shop
from keepline.settings import DEFAULTS, Settings
from keepline.sources.schemas import CUSTOMERS, MODEL_SCORES, PURCHASES


def score_backtest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest historical risk tiers against actual purchases after each scoring run."""
    shop = Shop.open(spark, input_dir, [PURCHASES, MODEL_SCORES], settings)
    return money_as_double(
        score_history.backtest_tiers(shop[MODEL_SCORES], shop[PURCHASES], settings)
    )


def risk_tier_transitions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count account transitions between risk tiers across consecutive scoring runs."""
    shop = Shop.open(spark, input_dir, [MODEL_SCORES], settings)
    return score_history.tier_transitions(shop[MODEL_SCORES], settings)


def score_drift(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each run's score drift relative to the first run, as a retraining signal."""
    return score_history.score_drift(
        Shop.open(spark, input_dir, [MODEL_SCORES], settings)[MODEL_SCORES]
    )


def approx_roc_auc(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute a low-cost ROC AUC estimate for each scoring run, with a guaranteed error bound."""
    shop = Shop.open(spark, input_dir, [CUSTOMERS, PURCHASES, MODEL_SCORES], settings)
    labeled_scores = shop[MODEL_SCORES].distinct().join(shop.labelled, "customer_id")
    return approximate_auc(labeled_scores, score_history.RUN_KEY, tolerance)
