"""Ingestion jobs that load raw CSV exports into typed tables and initialize the input folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.literals import create_literal_df
from keepline.operators import exports
from keepline.operators.exports import Feed
from keepline.plans.shop import Shop
from keepline.sources.export_files import read_export_lines
from keepline.sources.files import Location
from keepline.sources.schemas import CORE_INPUTS, EXPORT_LINES
from keepline.sources.scratch import resolve_output_folder
from keepline.sources.tables import read_table_all_columns, write_tables_if_absent

log = logging.getLogger(__name__)

SETUP_SCHEMA = "table_name string, action string, row_count bigint, column_count int"


def quarantine(parsed: DataFrame, feed: Feed, output: Location) -> None:
    """Overwrite the feed's quarantine table with the rejected lines and log line counts by status."""
    exports.get_rejected_rows(parsed).write.parquet(
        (output / "quarantine" / feed.name).path, "overwrite"
    )
    log.info(
        "%s lines by status: %s",
        feed.name,
        dict(sorted(parsed.groupBy("status").count().collect())),
    )


def _load_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    """Load a feed, fully overwriting its table and quarantine so that reruns are idempotent."""
    output = resolve_output_folder(spark, output_dir)
    parsed = exports.parse_feed(
        Shop.open(spark, input_dir, [EXPORT_LINES])[EXPORT_LINES], feed
    )
    exports.get_accepted_rows(parsed).write.parquet(
        (output / feed.name).path, "overwrite"
    )
    quarantine(parsed, feed, output)
    return parsed.drop("line_text")


def collect_export_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a folder of raw CSV exports as the table of numbered lines that the loaders read."""
    table_location = resolve_output_folder(spark, output_dir) / EXPORT_LINES.name
    read_export_lines(Location(spark, input_dir)).write.parquet(
        table_location.path, "overwrite"
    )
    return spark.read.parquet(table_location.path)


def load_purchase_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw purchase exports into a typed table; return each line's validation status."""
    return _load_feed(spark, input_dir, output_dir, exports.PURCHASE_FILES)


def load_customer_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw customer exports as one row per customer; return each line's validation status."""
    return _load_feed(spark, input_dir, output_dir, exports.CUSTOMER_FILES)


def load_engagement_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw engagement exports, keeping keys unique to prevent join fan-out."""
    return _load_feed(spark, input_dir, output_dir, exports.ENGAGEMENT_FILES)


def infer_file_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the column types of each export, ignoring any declared schema."""
    return exports.infer_column_types(
        Shop.open(spark, input_dir, [EXPORT_LINES])[EXPORT_LINES]
    )


def _summarize_stored_inputs(folder: Location, was_written: bool) -> list[tuple]:
    """Return the setup action and the current row and column counts for each stored input."""
    tables = {spec.name: read_table_all_columns(folder, spec) for spec in CORE_INPUTS}
    return [
        (name, "written" if was_written else "kept", table.count(), len(table.columns))
        for name, table in tables.items()
    ]


def publish_inputs_if_absent(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize a CSV input folder without overwriting existing inputs.

    The setup runs twice, and the stored rows are counted after each run. The second run checks
    idempotency: the folder should be treated as complete and left unchanged.
    """
    inputs = {
        spec.name: read_table_all_columns(Location(spark, input_dir), spec)
        for spec in CORE_INPUTS
    }
    folder = resolve_output_folder(spark, output_dir)
    report = [
        (run_no, *summary)
        for run_no in (1, 2)
        for summary in _summarize_stored_inputs(
            folder, write_tables_if_absent(folder, CORE_INPUTS, inputs)
        )
    ]
    return create_literal_df(spark, report, f"run_no int, {SETUP_SCHEMA}")
