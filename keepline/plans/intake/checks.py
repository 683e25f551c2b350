"""Jobs that detect and mitigate data quality issues in the inputs before they reach a model."""

from pyspark.sql import DataFrame, SparkSession

from keepline.operators import customers
from keepline.operators.input_checks import build_quality_report
from keepline.operators.spend import find_heavy_buyers
from keepline.plans.shop import Shop
from keepline.settings import DEFAULTS, Settings
from keepline.settings import DEFAULTS, Settings
from keepline.sources.schemas import CORE_INPUTS, CUSTOMERS, ENGAGEMENT, PURCHASES


def input_quality_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows of each input, and those that would silently distort scores or labels."""
    shop = Shop.open(spark, input_dir, CORE_INPUTS, settings)
    return build_quality_report(
        shop[CUSTOMERS], shop[PURCHASES], shop[ENGAGEMENT], settings.snapshot_date
    )


def clamp_signals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clamp engagement signals to their valid ranges and flag the affected rows."""
    return customers.clamp_signals(
        Shop.open(spark, input_dir, [ENGAGEMENT], settings)[ENGAGEMENT]
    )


def approx_heavy_buyers(
    spark: SparkSession,
    input_dir: str,
    min_share: float = 0.002,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find accounts, such as guest checkouts, with so many purchases that they distort averages."""
    return find_heavy_buyers(
        Shop.open(spark, input_dir, [PURCHASES], settings)[PURCHASES], min_share
    )
