"""Read and write CSV with a header row, compatible with spreadsheets and BI tools (RFC 4180, UTF-8)."""

import math
import re
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keepline.functions.csv_text import split_fields
from keepline.session import run_concurrently
from keepline.settings import DEFAULTS, CsvLayout
from keepline.sources.csv_records import assemble_records
from keepline.sources.files import Location
from keepline.sources.schemas import InputError, TableSpec, require_columns

# Cap the file size, because files with quoted line breaks are expensive to split across tasks.
ROWS_PER_FILE = 2_000_000

_DIALECT_OPTIONS = {"header": True, "escape": '"', "dateFormat": "yyyy-MM-dd"}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Without an explicit format, Spark would parse an ID such as T1 as a time of day.
_TIMESTAMP_FORMAT = "yyyy-MM-dd[[ ]['T']HH:mm:ss[.SSSSSS]]"
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}
_COMPRESSED_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_HEADER_BYTES = 2**16
_SIZE_SAMPLE_ROWS = 1000
_ESCAPE_SEQUENCES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}
_YEAR_FIRST_PATTERN = (
    r"\A\d{4}[-/]\d\d?[-/]\d\d?(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?)?\z"
)


def _get_split_size(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_rows_per_file(table: DataFrame) -> int:
    """Estimate how many rows per file fit in one input split, based on the table's first rows.

    Targets half the split size, as later rows may be longer. A file that still exceeds it is only slower to read.
    """
    sample_sizes = table.select(
        F.octet_length(F.to_csv(F.struct("*"), _WRITE_OPTIONS)) + 1
    ).head(_SIZE_SAMPLE_ROWS)
    if not sample_sizes:
        return ROWS_PER_FILE
    avg_record_size = sum(size for (size,) in sample_sizes) / len(sample_sizes)
    return min(
        math.ceil(_get_split_size(table.sparkSession) / 2 / avg_record_size),
        ROWS_PER_FILE,
    )


def write_csv(
    table: DataFrame, folder: Location, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite ``folder`` with the table as CSV. Nulls and empty strings are both written as empty fields."""
    table.write.mode("overwrite").options(
        **_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(folder.path)
    folder.mark_finished()


def read_untyped_csv(source: Location, infer_types: bool = False) -> DataFrame:
    """Read a CSV file or directory using its header, with string columns or an inferred schema."""
    return source.spark.read.options(**_READ_OPTIONS, inferSchema=infer_types).csv(
        source.path
    )


def _string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _detect_header_and_line_sep(file: Location) -> tuple[list[str], str]:
    match = re.search(rb"\r\n?|\n", file.read_bytes(_HEADER_BYTES))
    return read_untyped_csv(Location(file.spark, _escape_glob(file.path))).columns, (
        match[0].decode() if match else "\n"
    )


def _parse_fields(records_df: DataFrame, num_fields: int) -> DataFrame:
    """Replace the ``line`` column with its parsed fields, matching the behavior of Spark's CSV reader.

    Unlike that reader, ``from_csv`` stops at U+FFFF and may alter the last field. To work around this,
    the character is escaped and a trailing dummy field is appended.
    """
    line, fields = F.concat("line", F.lit(",")), [
        F.col(f"field_{i}") for i in range(num_fields)
    ]
    for character, escaped in _ESCAPE_SEQUENCES.items():
        line = F.replace(line, F.lit(character), F.lit(escaped))
    for character, escaped in reversed(_ESCAPE_SEQUENCES.items()):
        fields = [
            F.replace(field, F.lit(escaped), F.lit(character)) for field in fields
        ]
    schema = ", ".join(f"field_{i} string" for i in range(num_fields + 1))
    parsed = F.from_csv(
        line, schema, {"escape": _DIALECT_OPTIONS["escape"], "mode": "FAILFAST"}
    )
    passthrough_cols = records_df.drop("line").columns
    # inline() prevents Catalyst from re-parsing the record for every filter.
    return records_df.select(F.inline(F.array(parsed)), *passthrough_cols).select(
        *fields, *passthrough_cols
    )


def _read_split_records(
    source: Location, paths: list[str], header: list[str]
) -> list[DataFrame]:
    """Read the files in parallel splits as string columns, returning one DataFrame per line separator."""
    spark = source.spark
    partition_cols = spark.read.text(source.path).columns[1:]
    data_cols = [name for name in header if name not in partition_cols]
    paths_by_line_sep = defaultdict(list)
    file_formats = run_concurrently(
        spark,
        [partial(_detect_header_and_line_sep, Location(spark, path)) for path in paths],
    )
    for path, (file_header, line_sep) in zip(paths, file_formats):
        if [name.lower() for name in file_header] != [
            name.lower() for name in data_cols
        ]:
            raise InputError(
                f"in {path} the header differs from that of the other files: {', '.join(file_header)}"
            )
        paths_by_line_sep[line_sep].append(_escape_glob(path))

    partition_exprs = [
        F.col(name).alias(f"folder_{i}") for i, name in enumerate(partition_cols)
    ]
    dfs = []
    for line_sep, files in paths_by_line_sep.items():
        reader = spark.read.schema(_string_schema(["value", *partition_cols]))
        text_df = (
            reader.option("basePath", source.path) if partition_cols else reader
        ).text(files, lineSep=line_sep[-1])
        line = (
            F.regexp_replace("value", r"\r\z", "")
            if line_sep == "\r\n"
            else F.col("value")
        )
        records_df = assemble_records(
            text_df.select(line.alias("line"), *partition_exprs), source.path
        )
        dfs.append(
            _parse_fields(records_df, len(data_cols)).toDF(*data_cols, *partition_cols)
        )
    return dfs


def _read_multiline_records(source: Location, header: list[str]) -> DataFrame:
    """Read CSV records that may span multiple lines into string columns.

    Spark reads each multiline file in a single task, so uncompressed files above the split size use a custom reader.
    """
    spark = source.spark
    reader = spark.read.schema(_string_schema(header)).options(
        **_READ_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    split_size = _get_split_size(spark)
    split_paths, unsplit_paths = [], []
    for path, (size, _) in source.file_stamps().items():
        (
            split_paths
            if size > split_size and not path.endswith(_COMPRESSED_SUFFIXES)
            else unsplit_paths
        ).append(path)
    if not split_paths:
        return reader.csv(source.path)
    dfs = _read_split_records(source, split_paths, header)
    if unsplit_paths:
        dfs.append(
            reader.option("basePath", source.path).csv(
                [_escape_glob(path) for path in unsplit_paths]
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def _read_single_line_records(source: Location, header: list[str]) -> DataFrame:
    """Read single-line CSV records into string columns. Files of any size can be split across tasks.

    Spark's single-line mode silently accepts unclosed quotes, so the lines are parsed strictly here.
    """
    line, fields = F.col("line"), F.col("fields")

    def parse_error(reason: str) -> Column:
        return F.raise_error(
            F.concat(
                F.lit(f"{source} is read as one record per line, but {reason}: "), line
            )
        )

    is_record = (
        F.when(fields.isNull(), parse_error("this line leaves a quote open"))
        .when(
            F.size(fields) != len(header),
            parse_error(f"this line does not have {len(header)} fields"),
        )
        .when(~fields[0].isin(header) & ~F.element_at(fields, -1).isin(header), True)
        .when(fields == F.lit(header), False)
        .when(
            2 * F.size(F.array_intersect(fields, F.lit(header))) > len(header),
            parse_error("this header differs"),
        )
        .otherwise(True)
    )
    without_bom = F.when(
        F.col("value").startswith("\ufeff"), F.substr("value", F.lit(2))
    ).otherwise(F.col("value"))
    return (
        source.spark.read.text(source.path)
        .select(without_bom.alias("line"))
        .filter(line != "")
        # explode() prevents Catalyst from re-splitting the line for every filter.
        .withColumn("fields", F.explode(F.array(split_fields(line))))
        .filter(is_record)
        .select(
            *(
                F.nullif(F.get(fields, i), F.lit("")).alias(name)
                for i, name in enumerate(header)
            )
        )
    )


def _cast_column(spec: TableSpec, name: str, date_format: str | None) -> Column:
    raw_col = F.col(name)
    data_type = spec.types[name]
    hint = ""
    if data_type == "string":
        return raw_col
    if date_format:
        value = F.call_function("try_to_date", raw_col, F.lit(date_format))
        if data_type != "date":
            value = F.when(
                value.isNotNull(), F.to_timestamp_ntz(raw_col, F.lit(date_format))
            )
        hint = f" in the layout {date_format}"
    elif data_type in ("date", "timestamp_ntz"):
        value = F.when(
            raw_col.rlike(_YEAR_FIRST_PATTERN),
            F.replace(raw_col, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"),
        )
        hint = "; declare the layout of dates that do not start with the year"
    elif data_type in ("int", "bigint"):
        value = F.when(
            raw_col.contains("."), F.regexp_replace(raw_col, r"\.0*\z", "")
        ).otherwise(raw_col)
    else:
        value = raw_col
    type_name = "date" if hint else data_type
    message = F.concat(
        F.lit(f"{spec.name}.{name} holds '"),
        raw_col,
        F.lit(f"', which is not a valid {type_name}{hint}"),
    )
    return F.coalesce(
        value.try_cast(data_type), F.when(raw_col.isNotNull(), F.raise_error(message))
    )


def read_csv(
    source: Location, spec: TableSpec, layout: CsvLayout = DEFAULTS.csv
) -> DataFrame:
    """Read a CSV file or directory and cast to the declared types; columns may be in any order.

    Integers may end in ``.0``. Dates must be year-first unless ``layout`` specifies a format. A missing
    required column raises immediately. A value that cannot be cast, or a file whose header
    differs from the others, fails the read instead of producing nulls.
    """
    header = read_untyped_csv(source).columns
    require_columns(spec.name, header, spec.required)
    is_single_line = not {spec.name, *spec.other_names}.isdisjoint(
        layout.single_line_tables
    )
    raw_df = (_read_single_line_records if is_single_line else _read_multiline_records)(
        source, header
    )
    date_formats = dict(layout.date_layouts)
    return raw_df.withColumns(
        {
            name: _cast_column(spec, name, date_formats.get(name))
            for name in header
            if name in spec.types
        }
    )
