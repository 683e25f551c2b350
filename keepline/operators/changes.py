"""Merge rules that determine the current version of a customer or purchase.

Both rules are associative, so the result does not depend on how a feed is split into batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.operators.ranking import latest_per_key
from keepline.sources.schemas import PROFILE_COLUMNS

# Break ties on ingestion time by row content so that reruns are deterministic.
DEDUP_ORDER = (
    "ingested_at",
    "amount",
    "transaction_date",
    "customer_id",
    "category",
    "discount_used",
)


def snapshot_to_versions(customers: DataFrame) -> DataFrame:
    """Convert a customer snapshot to versions with a null ``changed_at``, so any update supersedes them."""
    return customers.select(
        "customer_id",
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(False).alias("is_deleted"),
        *PROFILE_COLUMNS,
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each customer's latest version. Tombstones are kept so that an older change cannot undo a delete."""
    return latest_per_key(versions, ["customer_id"], ["changed_at", "update_id"])


def get_active_customers(versions: DataFrame) -> DataFrame:
    """Return the profiles of non-deleted customers, given their latest versions."""
    active = versions.filter(~F.col("is_deleted"))
    return active.select(
        "customer_id", *PROFILE_COLUMNS, F.col("update_id").alias("last_update_id")
    )


def to_purchase_deliveries(purchases: DataFrame) -> DataFrame:
    """Return purchases with a non-null ``transaction_id``, each with a delivery count of 1."""
    return purchases.filter(F.col("transaction_id").isNotNull()).withColumn(
        "deliveries", F.lit(1).cast("bigint")
    )


def newest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest ingested row for each transaction, with its total delivery count."""
    return latest_per_key(
        deliveries,
        ["transaction_id"],
        DEDUP_ORDER,
        F.sum("deliveries").alias("deliveries"),
    )


def deduplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Keep the latest ingested row for each transaction, plus all rows with a null ``transaction_id``."""
    deduplicated = newest_deliveries(to_purchase_deliveries(purchases)).drop(
        "deliveries"
    )
    return deduplicated.unionByName(purchases.filter(F.col("transaction_id").isNull()))
