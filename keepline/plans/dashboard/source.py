"""Load customer data for the dashboard jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keepline.operators.mart import with_action, with_risk_tier, with_value_tier
from keepline.plans.shop import Shop
from keepline.settings import Settings
from keepline.sources.files import Location
from keepline.sources.runs import PublishedRuns
from keepline.sources.schemas import (
    CUSTOMER_MART,
    CUSTOMERS,
    MODEL_SCORES,
    PURCHASES,
    RISK_COLUMNS,
)
from keepline.sources.scratch import materialize

VALUE_TIER = "customer_value_tier"


def _derive_mart_columns(
    spark: SparkSession, input_dir: str, columns: set[str], settings: Settings
) -> DataFrame:
    needs_risk = bool(columns & set(RISK_COLUMNS))
    needs_segment = bool(columns & {"segment", "recommended_action"})
    needs_purchases = needs_segment or bool(
        columns - {*CUSTOMERS.columns, *RISK_COLUMNS}
    )
    optional_inputs = [(PURCHASES, needs_purchases), (MODEL_SCORES, needs_risk)]
    shop = Shop.open(
        spark,
        input_dir,
        [CUSTOMERS, *(spec for spec, needed in optional_inputs if needed)],
        settings,
    )

    customers = shop[CUSTOMERS]
    if needs_purchases:
        customers = shop.features if needs_segment else shop.labelled
    if needs_risk:
        add_risk_columns = with_action if needs_segment else with_risk_tier
        customers = add_risk_columns(shop.with_logged_probability(customers), settings)
    if VALUE_TIER in columns:
        projected_columns = sorted({"customer_id", "monetary", *columns} - {VALUE_TIER})
        customers = with_value_tier(materialize(customers.select(*projected_columns)))
    return customers


def load_mart_columns(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    settings: Settings,
    mart_dir: str | None,
) -> DataFrame:
    """Load the requested mart columns, one row per customer.

    If ``mart_dir`` is set, they are read unchanged from the current run in that output folder, so
    reports after a refresh never scan the purchases. Otherwise they are derived from the input
    tables and the logged scores, running only the steps that these columns require.
    """
    if mart_dir is None:
        customers = _derive_mart_columns(spark, input_dir, set(columns), settings)
    else:
        customers = PublishedRuns(Location(spark, mart_dir)).read(
            CUSTOMER_MART, settings
        )
    return customers.select(*dict.fromkeys(columns))
