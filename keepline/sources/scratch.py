"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from keepline.sources.files import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scratch_space: ContextVar["ScratchSpace | None"] = ContextVar(
    "scratch_space", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors, and make it MLlib's checkpoint directory if none is set.

    Only a local session may omit the setting, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="keepline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


class ScratchSpace:
    """Tracks the temporary folders created within its ``with`` block for later cleanup."""

    def __init__(self) -> None:
        self.folders: list[TemporaryFolder] = []

    def __enter__(self) -> "ScratchSpace":
        self._token = _current_scratch_space.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _current_scratch_space.reset(self._token)

    def release(self) -> None:
        """Delete the tracked folders. Their tables must not be read afterwards."""
        while self.folders:
            self.folders.pop().remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the temporary tables created in this block when it exits."""
    with ScratchSpace() as scratch:
        try:
            yield
        finally:
            scratch.release()


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a shared folder that lasts until its ``ScratchSpace`` is released or the application ends."""
    folder = TemporaryFolder(get_shared_folder(spark), "keepline-work")
    if scratch := _current_scratch_space.get():
        scratch.folders.append(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of ``output_dir``, defaulting to a unique path in the shared folder."""
    if output_dir is not None:
        return Location(spark, output_dir)
    return get_shared_folder(spark) / f"keepline-output-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, to avoid recomputing it on each use.

    The copy survives executor loss. It is Parquet rather than a row-based checkpoint, so later
    reads benefit from column pruning and joins are planned with accurate size statistics.
    """
    spark = df.sparkSession
    path = (create_temporary_folder(spark) / "table").path
    df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
