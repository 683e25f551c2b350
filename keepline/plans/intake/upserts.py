"""Jobs that upsert a feed with duplicates, corrections and late-arriving rows into a stored table.

Rerunning with the same output folder resumes any incomplete load, then ingests new rows.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keepline.operators import changes
from keepline.plans.shop import Shop
from keepline.settings import DEFAULTS, Settings
from keepline.sources.appended_table import AppendOnlyTable
from keepline.sources.arrivals import (
    BATCH,
    IncrementalSource,
    IncrementalLoad,
    equal_width_splitter,
)
from keepline.sources.files import Location
from keepline.sources.schemas import CUSTOMER_UPDATES, CUSTOMERS, PURCHASE_FEED
from keepline.sources.scratch import materialize, resolve_output_folder, scratch_scope
from keepline.sources.stored_table import VersionedTable


def upsert_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored customer table, keeping each customer's latest version."""
    shop = Shop.open(spark, input_dir, [CUSTOMERS, CUSTOMER_UPDATES], settings)
    initial_snapshot = changes.snapshot_to_versions(shop[CUSTOMERS])
    folder = resolve_output_folder(spark, output_dir) / "customer_versions"
    source = IncrementalSource(
        Location(spark, input_dir), CUSTOMER_UPDATES, "update_id", folder, settings.csv
    )
    table = VersionedTable(
        folder / "table",
        initial_snapshot.schema,
        ["customer_id"],
        changes.newest_versions,
    )
    # The initial snapshot is batch 0, so the feed's batch IDs are offset by one.
    table.commit(0, initial_snapshot)
    for load in source.pending(
        equal_width_splitter(batches), done=table.position() - 1
    ):
        for batch_id in load.batches:
            table.commit(
                batch_id + 1,
                changes.newest_versions(load.rows.filter(F.col(BATCH) == batch_id)),
            )
    return changes.get_active_customers(table.read())


def _merge_purchases(
    load: IncrementalLoad, table: VersionedTable, quarantine_table: AppendOnlyTable
) -> None:
    """Find null-ID rows and each batch's source files in one scan, then merge each batch from its files."""
    # An empty load may have no input files, in which case the _metadata column is unavailable.
    file_path = F.col("_metadata.file_path") if load.rows.inputFiles() else F.lit("")
    source_rows = load.rows.withColumn("file", file_path)
    observation = Observation()
    observed_rows = source_rows.observe(
        observation, F.collect_set(F.struct(BATCH, "file")).alias("files")
    )
    with scratch_scope():
        null_id_rows = materialize(
            observed_rows.filter(F.col("transaction_id").isNull()).drop("file")
        )
        batch_files = observation.get["files"]
        for batch_id in load.batches:
            batch_filter = F.col(BATCH) == batch_id
            file_filter = F.col("file").isin(
                [path for batch, path in batch_files if batch == batch_id]
            )
            batch_rows = source_rows.filter(file_filter & batch_filter).drop(
                BATCH, "file"
            )
            quarantine_table.write(batch_id, null_id_rows.filter(batch_filter))
            table.commit(
                batch_id,
                changes.newest_deliveries(changes.to_purchase_deliveries(batch_rows)),
            )


def upsert_purchases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest row per transaction and quarantine rows with a null transaction ID."""
    output = resolve_output_folder(spark, output_dir)
    folder = output / "current_purchases"
    source = IncrementalSource(
        Location(spark, input_dir), PURCHASE_FEED, "ingested_at", folder, settings.csv
    )
    schema = changes.to_purchase_deliveries(source.no_rows()).schema
    table = VersionedTable(
        folder / "table", schema, ["transaction_id"], changes.newest_deliveries
    )
    quarantine_table = AppendOnlyTable(
        output / "quarantine" / "purchases_without_id", source.schema
    )
    for load in source.pending(equal_width_splitter(batches), done=table.position()):
        _merge_purchases(load, table, quarantine_table)
    return table.read()
