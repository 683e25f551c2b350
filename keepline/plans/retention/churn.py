"""Jobs that analyze churn trends, cohort retention, churn window sensitivity and churn drivers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.numeric import money_as_double
from keepline.models.inputs import NUMERIC_INPUTS, WITHHELD_COLUMNS
from keepline.operators import retention
from keepline.plans.shop import Shop
from keepline.settings import DEFAULTS, Settings
from keepline.sources.schemas import CORE_INPUTS, CUSTOMERS, PURCHASES


def churn_rate_trend(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, months: int = 24
) -> DataFrame:
    """Count churned, newly churned and reactivated customers by month."""
    shop = Shop.open(spark, input_dir, [CUSTOMERS, PURCHASES], settings)
    return retention.churn_trend(shop[CUSTOMERS], shop[PURCHASES], months, settings)


def cohort_retention(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention and spend over time for each monthly signup cohort."""
    shop = Shop.open(spark, input_dir, [CUSTOMERS, PURCHASES], settings)
    return money_as_double(
        retention.cohort_retention(
            shop[CUSTOMERS], shop[PURCHASES], settings.snapshot_date
        )
    )


def churn_window_sensitivity(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    windows: Sequence[int] = (30, 60, 90, 180, 365),
) -> DataFrame:
    """Compute the churn rate per segment for each churn window length."""
    features = Shop.open(spark, input_dir, [CUSTOMERS, PURCHASES], settings).features
    return money_as_double(retention.window_sensitivity(features, windows))


def churn_driver_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare churned and retained customers on every numeric column, including those excluded from the model."""
    features = Shop.open(spark, input_dir, CORE_INPUTS, settings).features
    return retention.driver_profile(features, NUMERIC_INPUTS, WITHHELD_COLUMNS)
