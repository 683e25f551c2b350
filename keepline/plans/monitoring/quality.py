"""Jobs that evaluate each logged model's latest scores against the current churn label."""

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.numeric import money_as_double
from keepline.operators import evaluation
from keepline.operators.evaluation import METRICS, ScoreDistribution
from keepline.operators.mart import get_latest_scores, with_risk_tier
from keepline.plans.publishing import publish_metrics
from keepline.plans.shop import Shop
from keepline.settings import DEFAULTS, Settings
from keepline.sources.schemas import CUSTOMERS, MODEL_SCORES, PURCHASES
from keepline.sources.scratch import materialize, resolve_output_folder

INPUTS = (CUSTOMERS, PURCHASES, MODEL_SCORES)
SLICE_DIMENSIONS = ("segment", "region", "acquisition_channel")


def _load_labeled_scores(
    spark: SparkSession, input_dir: str, settings: Settings
) -> DataFrame:
    """Load each model's latest unrounded probability per open account, joined to the churn label."""
    shop = Shop.open(spark, input_dir, INPUTS, settings)
    return get_latest_scores(shop[MODEL_SCORES]).join(shop.labelled, "customer_id")


def _load_scored_customers(
    spark: SparkSession, input_dir: str, settings: Settings
) -> DataFrame:
    """Load labeled customers with the churn probability used in reports."""
    shop = Shop.open(spark, input_dir, INPUTS, settings)
    return with_risk_tier(shop.with_logged_probability(shop.labelled), settings)


def _build_model_comparison(labeled_scores: DataFrame) -> DataFrame:
    return evaluation.compare_models(
        ScoreDistribution(labeled_scores, ["model"]).quality()
    )


def model_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate each logged model on five metrics, flag the best model and publish the metrics as JSON."""
    comparison = materialize(
        _build_model_comparison(_load_labeled_scores(spark, input_dir, settings))
    )
    publish_metrics(comparison, resolve_output_folder(spark, output_dir))
    return comparison.select("model", "cases", *METRICS, "is_winner")


def confusion_matrix(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the confusion matrix for the best logged model."""
    return evaluation.build_confusion_matrix(
        _build_model_comparison(_load_labeled_scores(spark, input_dir, settings))
    )


def roc_curve(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the exact ROC curve points for each logged model."""
    return ScoreDistribution(
        _load_labeled_scores(spark, input_dir, settings), ["model"]
    ).roc_points()


def gains_by_decile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's cumulative gains (churners captured) by score decile."""
    return evaluation.gains_by_decile(_load_labeled_scores(spark, input_dir, settings))


def calibration_table(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare logged probabilities with observed churn rates in each probability bin."""
    return evaluation.calibration_table(
        _load_labeled_scores(spark, input_dir, settings)
    )


def model_quality_by_slice(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each logged model by segment, region and channel to find underperforming slices."""
    shop = Shop.open(spark, input_dir, INPUTS, settings)
    labeled_scores = get_latest_scores(shop[MODEL_SCORES]).join(
        shop.features, "customer_id"
    )
    return evaluation.quality_by_slice(labeled_scores, SLICE_DIMENSIONS).select(
        "model",
        "dimension",
        "slice_value",
        "cases",
        "churners",
        "precision",
        "recall",
        "roc_auc",
    )


def threshold_sweep(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the customers flagged and churners captured at each candidate threshold for the High risk tier."""
    return money_as_double(
        evaluation.threshold_sweep(_load_scored_customers(spark, input_dir, settings))
    )


def calibrate_scores(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an isotonic calibration from published probabilities to observed churn rates."""
    return evaluation.isotonic_calibration(
        _load_scored_customers(spark, input_dir, settings)
    )
