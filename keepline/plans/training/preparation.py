"""Jobs that prepare training data for the churn models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.dates import month_ends
from keepline.functions.numeric import money_as_double
from keepline.models import inputs
from keepline.models.inputs import CODE_COLUMNS, LABEL, CategoryCodes
from keepline.models.sampling import class_weight_table, with_holdout
from keepline.operators.history import build_customer_snapshots
from keepline.plans.publishing import publish_segments
from keepline.plans.shop import Shop
from keepline.settings import DEFAULTS, Settings
from keepline.sources.schemas import (
    CORE_INPUTS,
    CUSTOMERS,
    ENGAGEMENT_HISTORY,
    PURCHASES,
)
from keepline.sources.scratch import materialize, resolve_output_folder


def churn_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the labeled customer feature table and publish the buyer segments."""
    shop = Shop.open(spark, input_dir, CORE_INPUTS, settings)
    publish_segments(
        shop.buyers, shop.buyer_metrics, resolve_output_folder(spark, output_dir)
    )
    return money_as_double(shop.features)


def encode_categories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label-encode gender, region and channel in alphabetical order, and save the mappings."""
    customers = Shop.open(spark, input_dir, [CUSTOMERS], settings)[CUSTOMERS]
    encoder = CategoryCodes.fit(customers)
    encoder.table.write.parquet(
        (resolve_output_folder(spark, output_dir) / "category_codes").path, "overwrite"
    )
    return encoder.encode(customers).select("customer_id", *CODE_COLUMNS)


def feature_matrix(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assemble the features and label, excluding the columns that define churn to avoid target leakage."""
    shop = Shop.open(spark, input_dir, CORE_INPUTS, settings)
    return inputs.feature_matrix(
        CategoryCodes.fit(shop[CUSTOMERS]).encode(shop.features)
    )


def stratified_split(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split customers into training and test sets with exact stratification on the churn label."""
    customers = Shop.open(spark, input_dir, [CUSTOMERS, PURCHASES], settings).labelled
    return with_holdout(materialize(customers.select("customer_id", LABEL)), settings)


def class_weights(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the sample weights that offset class imbalance for the decision tree and boosted trees."""
    return class_weight_table(
        Shop.open(spark, input_dir, [CUSTOMERS, PURCHASES], settings).labelled, settings
    )


def leading_indicator_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, months: int = 9
) -> DataFrame:
    """Build month-end snapshots of each customer's purchase trend and engagement, labeled with subsequent churn.

    The cutoffs are the last ``months`` month ends that are followed by a complete churn window.
    """
    shop = Shop.open(
        spark,
        input_dir,
        [CUSTOMERS, PURCHASES.needing("ingested_at"), ENGAGEMENT_HISTORY],
        settings,
    )
    window_days = settings.churn_window_days
    cutoffs = month_ends(settings.snapshot_date - timedelta(days=window_days), months)
    return money_as_double(
        build_customer_snapshots(
            shop[CUSTOMERS],
            shop[PURCHASES],
            cutoffs,
            window_days,
            shop[ENGAGEMENT_HISTORY],
        )
    )
