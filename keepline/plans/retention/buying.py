"""Jobs that analyze buyer activity, purchase cadence and revenue concentration."""

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.numeric import money_as_double
from keepline.operators import cadence, spend
from keepline.plans.shop import Shop
from keepline.settings import DEFAULTS, Settings
from keepline.sources.schemas import CUSTOMERS, PURCHASES


def spend_rank(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all customers by spend, with running totals that show revenue concentration."""
    customers = Shop.open(spark, input_dir, [CUSTOMERS, PURCHASES], settings).labelled
    return money_as_double(spend.rank_by_spend(customers))


def approx_active_buyers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct buyers per region for each month and its trailing three-month window."""
    shop = Shop.open(spark, input_dir, [CUSTOMERS, PURCHASES], settings)
    return spend.active_buyers(shop[CUSTOMERS], shop[PURCHASES])


def repurchase_curve(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the time-to-repurchase curve, used to choose the churn window and schedule reminders."""
    return cadence.compute_repurchase_curve(
        Shop.open(spark, input_dir, [PURCHASES], settings)[PURCHASES],
        settings.snapshot_date,
    )


def overdue_buyers(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    min_purchase_days: int = cadence.REGULAR_PURCHASE_DAYS,
) -> DataFrame:
    """List regular buyers who are overdue relative to their own purchase cadence but have not yet churned.

    A regular buyer has purchases on at least ``min_purchase_days`` distinct days.
    """
    purchases = Shop.open(spark, input_dir, [PURCHASES], settings)[PURCHASES]
    return cadence.overdue_buyers(purchases, settings, min_purchase_days)
