"""Jobs that fit, compare and explain the churn models."""

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.functions.numeric import money_as_double
from keepline.functions.rules import predicts_churn
from keepline.models.churn_model import ChurnModel
from keepline.models.forecast import forecast_lapses
from keepline.models.inputs import CODE_COLUMNS, LABEL
from keepline.models.learners import FittedTrees, fit_boosted_trees, fit_decision_tree
from keepline.models.leaves import extract_tree_rules
from keepline.models.selection import TrainingSet, select_model
from keepline.models.shapley import explain
from keepline.models.tuning import cross_validate_tree
from keepline.plans.publishing import MODEL_FOLDER, publish_importances, publish_metrics
from keepline.plans.shop import Shop
from keepline.settings import DEFAULTS, Settings, TreeSettings
from keepline.sources.schemas import CORE_INPUTS, CUSTOMERS, PURCHASES
from keepline.sources.scratch import resolve_output_folder


def _load_training_set(
    spark: SparkSession, input_dir: str, settings: Settings
) -> TrainingSet:
    return Shop.open(spark, input_dir, CORE_INPUTS, settings).training_set()


def _score_all_customers(trees: FittedTrees, data: TrainingSet) -> DataFrame:
    predicted = predicts_churn("probability").cast("int").alias("predicted")
    return trees.score(data.rows).select(
        "customer_id", LABEL, "is_test", "probability", predicted
    )


def train_decision_tree(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a class-balanced decision tree as an interpretable baseline, and score the training and test sets."""
    data = _load_training_set(spark, input_dir, settings)
    return _score_all_customers(
        fit_decision_tree(data.train, settings.tree, settings.seed), data
    )


def train_boosted_trees(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit gradient-boosted trees to improve on the baseline, and score the training and test sets."""
    data = _load_training_set(spark, input_dir, settings)
    return _score_all_customers(
        fit_boosted_trees(data.train, settings.boosting, settings.seed), data
    )


def holdout_model_selection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train both models, evaluate them on the same holdout set and flag the best one."""
    comparison = select_model(
        _load_training_set(spark, input_dir, settings), settings
    ).comparison
    publish_metrics(comparison, resolve_output_folder(spark, output_dir))
    return comparison.select(
        "model",
        F.col("cases").alias("test_rows"),
        F.col("churners").alias("test_churners"),
        *(
            "tp",
            "fp",
            "fn",
            "tn",
            "accuracy",
            "precision",
            "recall",
            "f1_score",
            "roc_auc",
            "is_winner",
        ),
    )


def feature_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the best model's features by importance and publish the ranking."""
    selection = select_model(_load_training_set(spark, input_dir, settings), settings)
    publish_importances(selection, resolve_output_folder(spark, output_dir))
    return selection.importances()


def saved_model_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save and reload the best model, then score all customers with both copies to verify the round trip."""
    data = _load_training_set(spark, input_dir, settings)
    best_model = select_model(data, settings).winner
    folder = resolve_output_folder(spark, output_dir) / MODEL_FOLDER
    best_model.save(folder)
    loaded_model = ChurnModel.load(folder)
    features = best_model.trees.score(data.rows, "fitted_probability").drop(
        *CODE_COLUMNS
    )
    return loaded_model.score(features, "loaded_probability").select(
        "customer_id",
        LABEL,
        F.lit(loaded_model.name).alias("model"),
        "fitted_probability",
        "loaded_probability",
    )


def decision_tree_rules(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract SQL rules from the baseline decision tree, with customer and churner counts per rule."""
    data = _load_training_set(spark, input_dir, settings)
    return extract_tree_rules(
        fit_decision_tree(data.train, settings.tree, settings.seed), data.rows
    )


def churn_explanations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each customer's churn probability from the best model into per-feature Shapley values."""
    data = _load_training_set(spark, input_dir, settings)
    return explain(select_model(data, settings).winner.trees, data.rows)


def tune_decision_tree(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    depths: Sequence[int] = (4, 6, 8),
    leaf_sizes: Sequence[int] = (20, 100),
    folds: int = 3,
) -> DataFrame:
    """Grid-search the baseline tree's depth and leaf size with cross-validation, excluding the holdout set."""
    param_grid = list(starmap(TreeSettings, product(depths, leaf_sizes)))
    return cross_validate_tree(
        _load_training_set(spark, input_dir, settings).train,
        param_grid,
        folds,
        settings.seed,
    )


def forward_churn_model(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast churn with out-of-time validation, training on one period and testing on the next."""
    shop = Shop.open(
        spark, input_dir, [CUSTOMERS, PURCHASES.needing("ingested_at")], settings
    )
    return money_as_double(forecast_lapses(shop[CUSTOMERS], shop[PURCHASES], settings))
