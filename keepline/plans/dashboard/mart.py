"""Jobs that publish the customer mart, with churn risk taken from the logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.functions.numeric import money_as_double
from keepline.operators import changes
from keepline.operators.mart import mart_changes
from keepline.plans.publishing import publish_mart, publish_summary, publish_table
from keepline.plans.shop import Shop
from keepline.session import run_concurrently
from keepline.settings import DEFAULTS, Settings
from keepline.sources.csv_files import read_csv
from keepline.sources.schemas import (
    CORE_INPUTS,
    CUSTOMER_MART,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    ENGAGEMENT,
    MODEL_SCORES,
    PURCHASES,
)
from keepline.sources.scratch import materialize, resolve_output_folder

CAMPAIGN_COLUMNS = ("segment", "customer_value_tier", "recommended_action")


def customer_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the customer mart, one wide row per customer, together with its segment summary."""
    mart = Shop.open(spark, input_dir, [*CORE_INPUTS, MODEL_SCORES], settings).mart
    publish_mart(mart, resolve_output_folder(spark, output_dir))
    return money_as_double(mart)


def segment_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish customer count, mean spend and churn risk per segment, including non-buyers."""
    shop = Shop.open(spark, input_dir, [CUSTOMERS, PURCHASES, MODEL_SCORES], settings)
    return publish_summary(shop.assessed, resolve_output_folder(spark, output_dir))


def mart_csv_roundtrip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the customer mart as CSV and read it back with its schema, as a dashboard would."""
    output = resolve_output_folder(spark, output_dir)
    publish_table(
        Shop.open(spark, input_dir, [*CORE_INPUTS, MODEL_SCORES], settings).mart,
        output,
        CUSTOMER_MART.name,
    )
    return money_as_double(read_csv(output / CUSTOMER_MART.name, CUSTOMER_MART))


def mart_change_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish only the mart rows changed by purchases and customer updates since the snapshot.

    Ranks are computed across all customers, so a row can change even if its own inputs did not.
    ``mart_changes`` holds each change with all its new values, ready to merge into the previous
    mart. The result shows the old and new segment, value tier and action.
    """
    inputs = [
        CUSTOMERS,
        PURCHASES.needing("ingested_at"),
        ENGAGEMENT,
        MODEL_SCORES,
        CUSTOMER_UPDATES,
    ]
    shop = Shop.open(spark, input_dir, inputs, settings)
    versions = changes.snapshot_to_versions(shop[CUSTOMERS]).unionByName(
        shop[CUSTOMER_UPDATES]
    )
    before = shop.with_purchases_ingested_by(settings.snapshot_date)
    after = shop.with_table(
        CUSTOMERS, changes.get_active_customers(changes.newest_versions(versions))
    )
    mart_diff = materialize(
        mart_changes(
            *run_concurrently(spark, [lambda: before.mart, lambda: after.mart])
        )
    )

    metadata_columns = ["customer_id", "change_type", "changed_columns"]
    new_values = mart_diff.select(
        *metadata_columns,
        *(
            f"new.{name}"
            for name in CUSTOMER_MART.columns
            if name not in metadata_columns
        ),
    )
    new_values.write.parquet(
        (resolve_output_folder(spark, output_dir) / "mart_changes").path, "overwrite"
    )
    old_new_columns = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in CAMPAIGN_COLUMNS
        for side in ("old", "new")
    )
    return mart_diff.select(*metadata_columns, *old_new_columns)
