"""Incremental ingestion of rows appended to an input table since a job last ran.

Progress is tracked by input file rather than by a watermark column, so late-arriving rows are
ingested regardless of their timestamps.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from keepline.functions.conditions import first_match
from keepline.functions.literals import create_literal_df
from keepline.settings import DEFAULTS, CsvLayout
from keepline.sources.files import Location
from keepline.sources.journal import Journal
from keepline.sources.schemas import InputError, TableSpec
from keepline.sources.tables import is_csv_table, require_table, read_table_all_columns

BATCH = "batch"
STREAM_BATCH_BYTES_SETTING = "spark.keepline.streamBatchBytes"
DEFAULT_STREAM_BATCH_BYTES = 16 * 2**30

# Takes the new rows and their ordering column, and returns each batch's inclusive upper bound as an ordinal.
BatchSplitter = Callable[[DataFrame, str], list[int]]


def _to_ordinal(column: str, data_type: DataType) -> Column:
    """Convert an integer, date or timestamp column to an integer ordinal."""
    match data_type:
        case DateType():
            return F.unix_date(column)
        case TimestampType():
            return F.unix_micros(column)
        case TimestampNTZType():
            return F.timestamp_diff(
                "MICROSECOND", F.lit("1970-01-01").cast(data_type), column
            )
    return F.col(column)


def equal_width_splitter(num_batches: int) -> BatchSplitter:
    """Return a splitter that divides the column's range into up to ``num_batches`` equal-width batches."""

    def compute_bounds(rows: DataFrame, column: str) -> list[int]:
        ordinal = _to_ordinal(column, rows.schema[column].dataType)
        lower, upper = (
            value or 0 for value in rows.agg(F.min(ordinal), F.max(ordinal)).first()
        )
        return sorted(
            {
                lower + (upper - lower) * step // num_batches
                for step in range(1, num_batches + 1)
            }
        )

    return compute_bounds


def by_quarter(rows: DataFrame, column: str) -> list[int]:
    """Return the upper bounds for one batch per calendar quarter."""
    quarters = rows.groupBy(F.trunc(F.col(column).cast("date"), "quarter"))
    return sorted(
        end or 0
        for _, end in quarters.agg(
            F.max(_to_ordinal(column, rows.schema[column].dataType))
        ).collect()
    )


def at_once(rows: DataFrame, column: str) -> list[int]:
    """Put all rows in a single batch, without scanning the data."""
    return [0]


def stream_files(
    folder: Location, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream a directory's Parquet files in micro-batches of about ``spark.keepline.streamBatchBytes``."""
    max_bytes = folder.spark.conf.get(
        STREAM_BATCH_BYTES_SETTING, str(DEFAULT_STREAM_BATCH_BYTES)
    )
    return (
        folder.spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_bytes, **options)
        .parquet(folder.path)
    )


class IncrementalLoad(NamedTuple):
    """The pending batch IDs and new rows from one run, with each row tagged by its ``batch``."""

    batches: range
    rows: DataFrame


class IncrementalSource:
    """A per-job incremental reader for an append-only table. Each run records new files in a manifest.

    A Parquet directory is read in place, and its existing files must not change. Single files and CSV
    sources are typically rewritten on append, so they are replayed: their rows are copied into the
    ``inbox`` landing directory, and after each change only the missing rows are copied.
    """

    def __init__(
        self,
        inputs: Location,
        spec: TableSpec,
        order_by: str,
        folder: Location,
        csv: CsvLayout = DEFAULTS.csv,
    ):
        self._spec = spec
        self._order_by = order_by
        self._folder = folder
        self._source = require_table(inputs, spec)
        self._files = self._source.file_stamps()
        self._table = read_table_all_columns(inputs, spec.needing(order_by), csv)
        self.schema = StructType(
            [
                self._table.schema[name]
                for name in spec.columns
                if name in self._table.columns
            ]
        )
        self._receipts = Journal(folder / "receipts")
        self._inbox = folder / "inbox"
        manifest = self._receipts.latest()
        self.is_replayed = (
            manifest["is_replayed"]
            if manifest
            else self._source.is_file() or is_csv_table(self._source)
        )

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with this source's schema."""
        return create_literal_df(self._folder.spark, [], self.schema)

    def _refuse(self, reason: str) -> InputError:
        return InputError(
            f"{self._spec.name} may only grow, but {reason} since it was taken into {self._folder}; "
            "restore it, or start again in a new output folder"
        )

    def _read(self, base_dir: Location, paths: list[str]) -> DataFrame:
        reader = base_dir.spark.read.schema(self.schema).option(
            "basePath", base_dir.path
        )
        return (
            reader.parquet(*paths).select(*self.schema.names)
            if paths
            else self.no_rows()
        )

    def _replayed(self, batch_ids: range) -> DataFrame:
        folders = (self._inbox / f"{BATCH}={batch_id}" for batch_id in batch_ids)
        return self._read(
            self._inbox, [folder.path for folder in folders if folder.exists()]
        )

    def _with_batch(self, rows: DataFrame, manifest: dict) -> DataFrame:
        ordinal = _to_ordinal(self._order_by, self.schema[self._order_by].dataType)
        cases = (
            (ordinal <= end, batch_id)
            for batch_id, end in enumerate(manifest["ends"], manifest["first_batch"])
        )
        return rows.withColumn(BATCH, first_match(cases, manifest["first_batch"]))

    def _staged(self, manifest_id: int) -> Location:
        return self._folder / "staged" / str(manifest_id)

    def _rows_not_replayed(self, batch_ids: range) -> DataFrame:
        source_df = self._table.select(*self.schema.names)
        if not batch_ids:
            return source_df
        if not self._replayed(batch_ids).exceptAll(source_df).isEmpty():
            raise self._refuse("rows were changed or removed")
        return source_df.exceptAll(self._replayed(batch_ids))

    def receive(self, splitter: BatchSplitter) -> None:
        """Write a manifest for any new data, fixing the batch boundaries before any batch is processed."""
        self.hand_over()
        manifests = list(self._receipts)
        first_batch = sum(len(manifest["ends"]) for manifest in manifests)
        if self.is_replayed:
            if manifests and manifests[-1]["files"] == self._files:
                return
            files = self._files
            new_df = self._rows_not_replayed(range(first_batch))
        else:
            ingested_files = {
                path: stats
                for manifest in manifests
                for path, stats in manifest["files"].items()
            }
            if changed_paths := [
                path
                for path, stats in ingested_files.items()
                if self._files.get(path) != stats
            ]:
                raise self._refuse(f"{changed_paths[0]} was changed or removed")
            if not (
                files := {
                    path: stats
                    for path, stats in self._files.items()
                    if path not in ingested_files
                }
            ):
                return
            new_df = self._read(self._source, list(files))

        manifest = {
            "is_replayed": self.is_replayed,
            "first_batch": first_batch,
            "ends": splitter(new_df, self._order_by),
        }
        if self.is_replayed:
            self._with_batch(new_df, manifest).write.parquet(
                self._staged(len(manifests)).path, "overwrite", BATCH
            )
        self._receipts.append(manifest | {"files": files})

    def hand_over(self, after_each: Callable[[], None] = lambda: None) -> None:
        """Move the latest manifest's staged batches into the landing directory, oldest first."""
        staging_dir = self._staged(len(self._receipts) - 1)
        partition_names = [
            name for name in staging_dir.names() if name.startswith(BATCH)
        ]
        for name in sorted(
            partition_names, key=lambda name: int(name.partition("=")[2])
        ):
            (staging_dir / name).rename_to(self._inbox / name)
            after_each()

    def pending(self, splitter: BatchSplitter, done: int) -> Iterator[IncrementalLoad]:
        """Ingest new data and yield every load that has batch IDs greater than ``done``."""
        self.receive(splitter)
        self.hand_over()
        for manifest in self._receipts:
            batch_ids = range(
                max(manifest["first_batch"], done + 1),
                manifest["first_batch"] + len(manifest["ends"]),
            )
            if batch_ids:
                df = (
                    self._replayed(batch_ids)
                    if self.is_replayed
                    else self._read(self._source, list(manifest["files"]))
                )
                yield IncrementalLoad(batch_ids, self._with_batch(df, manifest))

    def stream(self) -> DataFrame:
        """Return the incoming rows as a streaming DataFrame, cast to the declared types."""
        if self.is_replayed:
            self._inbox.create_folder()
            stream_df = stream_files(self._inbox, self.schema, recursiveFileLookup=True)
        else:
            stream_df = stream_files(self._source, self._table.schema)
        return stream_df.select(
            *(F.col(name).cast(self._spec.types[name]) for name in self.schema.names)
        )
