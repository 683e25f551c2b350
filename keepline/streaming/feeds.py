"""Streaming file sources, the jobs that consume them, and a cache for their lookup data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepline.settings import DEFAULTS, Settings
from keepline.sources.appended_table import AppendOnlyTable
from keepline.sources.arrivals import (
    IncrementalSource,
    at_once,
    equal_width_splitter,
    stream_files,
)
from keepline.sources.files import Location
from keepline.sources.schemas import PURCHASE_FEED, TableSpec
from keepline.sources.scratch import ScratchSpace, scratch_scope
from keepline.sources.stored_table import VersionedTable

COMPACTION_INTERVAL = 16
REPLAY_BATCHES = 3

Value = TypeVar("Value")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job in which ``on_batch`` writes each micro-batch to ``table``, read through ``view``.

    Spark records progress in ``checkpoint`` and replays an interrupted batch with the same ID on
    restart. Every ``on_batch`` is idempotent per batch ID, so no rows are lost or duplicated.
    """

    rows: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    checkpoint: Location
    table: VersionedTable | AppendOnlyTable
    view: Callable[..., DataFrame] | None = None

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.on_batch(batch_df, batch_id)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with a Spark trigger, such as ``processingTime="5 minutes"``."""
        writer = self.rows.writeStream.foreachBatch(self._store)
        return (
            writer.option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def result(self, **options: object) -> DataFrame:
        """Return the result as of the last committed batch. It can be read while the job runs.

        Jobs with date-dependent results accept a ``today`` option.
        """
        df = self.table.read()
        return self.view(df, **options) if self.view else df


def incremental_aggregation_job(
    stream_df: DataFrame,
    folder: Location,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    view: Callable[..., DataFrame],
) -> StreamJob:
    """Build a job that aggregates each batch by ``key`` and merges the result into a versioned table.

    Keys never expire, so streaming state would grow without bound and only duplicate the table.
    """
    table = VersionedTable(
        folder / "table", aggregate(stream_df).schema, key, merge, COMPACTION_INTERVAL
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, aggregate(batch_df))

    return StreamJob(stream_df, process_batch, folder / "checkpoint", table, view)


class FileBackedCache(Generic[Value]):
    """Caches a value that a running stream builds from files, rebuilding it when the files change."""

    def __init__(self, sources: Sequence[Location], build: Callable[[], Value]):
        self._sources, self._build = sources, build
        self._stamps = None
        self._value = None
        self._scratch = ScratchSpace()

    def current(self) -> Value:
        fingerprints = [source.file_stamps() for source in self._sources]
        if fingerprints != self._stamps:
            with ScratchSpace() as scratch:
                value = self._build()
            self._scratch.release()
            self._stamps, self._value, self._scratch = fingerprints, value, scratch
        return self._value


@dataclass(frozen=True)
class ParquetFileSource:
    """A streaming source for one table's Parquet files in a folder and its subfolders."""

    folder: Location
    spec: TableSpec

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        self.folder.create_folder()
        return stream_files(self.folder, self.spec.ddl, recursiveFileLookup=True)


def run_stream_job(source: IncrementalSource, job: StreamJob) -> DataFrame:
    """Run a job that reads ``source.stream()`` until all available input is processed, and return its result."""
    if source.is_replayed:
        source.receive(equal_width_splitter(REPLAY_BATCHES))
        query = job.start(processingTime="0 seconds")
        try:
            source.hand_over(after_each=query.processAllAvailable)
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        source.receive(at_once)
        job.catch_up()
    if isinstance(job.table, VersionedTable):
        job.table.fold()
    return job.result()


def run_purchases_stream_job(
    input_dir: str,
    folder: Location,
    job_factory: Callable[[DataFrame], StreamJob],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a job on the purchases in ``input_dir`` and run it with ``run_stream_job``."""
    source = IncrementalSource(
        Location(folder.spark, input_dir),
        PURCHASE_FEED,
        "ingested_at",
        folder,
        settings.csv,
    )
    return run_stream_job(source, job_factory(source.stream()))
