"""Parse a table of raw CSV export lines into typed rows with a validation status per line.

Each file is parsed using its own header. Headers are attached to lines with a lookup join, so a
file never has to fit in a single task, regardless of its size.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.functions import csv_text
from keepline.functions.conditions import all_of, first_match
from keepline.functions.csv_text import FieldFormat, split_fields
from keepline.functions.numeric import coalesce_zero
from keepline.operators.lookup import Lookup
from keepline.sources.scratch import materialize

OK = "ok"
LINE_KEY = ("file_name", "line_no")


@dataclass(frozen=True)
class Feed:
    """The schema of one type of export file. ``key`` names a column that must be non-null and unique."""

    name: str
    formats: Mapping[str, FieldFormat]
    optional: tuple[str, ...] = ()
    key: str | None = None


PURCHASE_FILES = Feed(
    "purchases",
    {
        "transaction_id": csv_text.TEXT,
        "customer_id": csv_text.TEXT,
        "transaction_date": csv_text.TIMESTAMP,
        "amount": csv_text.MONEY,
        "category": csv_text.TEXT,
        "discount_used": csv_text.FLAG,
    },
    optional=("category", "discount_used"),
)
CUSTOMER_FILES = Feed(
    "customers",
    {
        "customer_id": csv_text.TEXT,
        "signup_date": csv_text.DATE,
        "age": csv_text.INTEGER,
        "gender": csv_text.TEXT,
        "region": csv_text.TEXT,
        "acquisition_channel": csv_text.TEXT,
    },
    key="customer_id",
)
ENGAGEMENT_FILES = Feed(
    "engagement",
    {
        "customer_id": csv_text.TEXT,
        "support_tickets_last_90d": csv_text.INTEGER,
        "app_logins_last_30d": csv_text.INTEGER,
        "email_open_rate": csv_text.MEASUREMENT,
        "avg_support_csat": csv_text.MEASUREMENT,
    },
    key="customer_id",
)

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = {
    "bigint": csv_text.LONG_INTEGER,
    "double": csv_text.NUMBER,
    "date": csv_text.DATE,
    "timestamp": csv_text.TIMESTAMP,
}


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the column ``names`` of each file with a parseable header line."""
    header_lines = lines.filter((F.col("line_no") == 1) & (F.col("line_text") != ""))
    return materialize(
        header_lines.select(
            "file_name", split_fields(F.col("line_text")).alias("names")
        )
    ).dropna()


def _parse_records(lines: DataFrame) -> DataFrame:
    """Split the non-empty lines after the header into ``fields``."""
    data_lines = lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
    return data_lines.select(
        *LINE_KEY, "line_text", split_fields(F.col("line_text")).alias("fields")
    )


def _validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line into typed values and set its status to the first failed row-level check, or ``ok``."""
    layouts = _parse_headers(lines).select(
        "file_name",
        F.array_size("names").alias("width"),
        *(
            F.array_position("names", name).cast("int").alias(f"{name}_at")
            for name in feed.formats
        ),
    )
    records = Lookup(layouts, ["file_name"]).join(_parse_records(lines), "left")
    raw_values = records.withColumns(
        {
            f"{name}_text": F.nullif(
                F.get("fields", F.col(f"{name}_at") - 1), F.lit("")
            )
            for name in feed.formats
        }
    )
    typed = raw_values.withColumns(
        {name: fmt.parse(F.col(f"{name}_text")) for name, fmt in feed.formats.items()}
    )

    has_required_columns = all_of(
        coalesce_zero(f"{name}_at") > 0
        for name in feed.formats
        if name not in feed.optional
    )
    has_valid_values = all_of(
        F.col(f"{name}_text").isNull() | F.col(name).isNotNull()
        for name in feed.formats
    )
    rejection_rules = [
        (~has_required_columns, "bad_header"),
        (~F.array_size("fields").eqNullSafe(F.col("width")), "bad_shape"),
        (~has_valid_values, "bad_value"),
    ]
    if feed.key:
        rejection_rules.append((F.col(feed.key).isNull(), "no_key"))
    return typed.select(
        *LINE_KEY,
        "line_text",
        first_match(rejection_rules, OK).alias("status"),
        *feed.formats,
    )


def _reject_duplicate_keys(validated: DataFrame, key: str) -> DataFrame:
    """Mark all but the first valid line for each key as ``repeated_key``.

    First occurrences are joined back on ``LINE_KEY``, so a hot key cannot skew the join.
    """
    is_ok = F.col("status") == OK
    first_lines = (
        validated.filter(is_ok)
        .groupBy(key)
        .agg(F.min(F.struct(*LINE_KEY)).alias("line"))
    )
    flagged = validated.join(
        first_lines.select("line.*", F.lit(True).alias("is_first")),
        list(LINE_KEY),
        "left",
    )
    status = F.when(is_ok & F.col("is_first").isNull(), "repeated_key").otherwise(
        F.col("status")
    )
    return flagged.withColumn("status", status).drop("is_first")


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per data line of the feed, with its raw text, ``status`` and, if valid, typed values.

    The status is the first match among ``bad_header``, ``bad_shape``, ``bad_value``, ``no_key``,
    ``repeated_key`` and ``ok``. The result is materialized, so it can be reused without reparsing.
    """
    validated = materialize(
        _validate_lines(lines.filter(F.col("feed") == feed.name), feed)
    )
    if feed.key:
        validated = materialize(_reject_duplicate_keys(validated, feed.key))
    return validated.withColumns(
        {name: F.when(F.col("status") == OK, F.col(name)) for name in feed.formats}
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid lines from ``parse_feed`` as typed rows with their source file and line number."""
    return parsed.filter(F.col("status") == OK).drop("status", "line_text")


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with the file, line number, status and raw text needed to correct them."""
    return parsed.filter(F.col("status") != OK).select(*LINE_KEY, "status", "line_text")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, and count filled and blank values."""
    headers = _parse_headers(lines)
    width_lookup = Lookup(
        headers.select("file_name", F.array_size("names").alias("width")), ["file_name"]
    )
    well_formed_fields = F.when(
        F.array_size("fields") == F.col("width"), F.col("fields")
    )
    value = F.col("value")
    column_stats = (
        width_lookup.join(_parse_records(lines))
        .select("file_name", F.posexplode(well_formed_fields).alias("index", "field"))
        .withColumn("value", F.nullif("field", F.lit("")))
        .groupBy("file_name", "index")
        .agg(
            F.count(value).alias("filled"),
            F.count_if(value.isNull()).alias("blank"),
            *(
                F.count(fmt.parse(value)).alias(f"fit_{name}")
                for name, fmt in INFERRED_TYPES.items()
            ),
        )
    )
    non_null_count = F.col("filled")
    inferred_type = first_match(
        (
            ((non_null_count > 0) & (F.col(f"fit_{name}") == non_null_count), name)
            for name in INFERRED_TYPES
        ),
        "string",
    )
    columns = headers.select(
        "file_name", F.posexplode("names").alias("index", "column_name")
    )
    return columns.join(column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        coalesce_zero("filled").alias("filled"),
        coalesce_zero("blank").alias("blank"),
    )
