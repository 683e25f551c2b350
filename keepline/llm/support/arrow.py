"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import keepline
from keepline.sources.files import TemporaryFolder
from keepline.sources.scratch import get_shared_folder

SLICE_BYTES = 2**20


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without having it installed."""
    package_dir = Path(keepline.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.write(path, path.relative_to(package_dir.parent))
    folder = TemporaryFolder(get_shared_folder(spark), "keepline-code")
    target = folder / f"{Path(folder.path).name}.zip"
    target.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes between consecutive offsets, without copying ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slices_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``target_size`` bytes or list elements to bound memory use. Values are never split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def map_values(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    target_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``column`` using an Arrow UDF."""
    ship_package(spark)

    @F.arrow_udf(from_arrow_type(return_type))
    def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slices_by_size(values, target_size):
                yield func(values[row_slice]).cast(return_type)

    return mapped(column)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch and flatten the results."""
    ship_package(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group as a single record batch. The caller must bound the group size."""
    ship_package(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(pa.concat_batches(group.to_batches()))])

    return df.groupBy(*keys).applyInArrow(process_group, from_arrow_schema(schema))


def map_buckets(
    df: DataFrame,
    buckets: int,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Like ``map_groups`` on the zero-based ``bucket`` column, but with one task per bucket and no sort."""
    ship_package(df.sparkSession)

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bucket_batches := list(batches):
            yield func(pa.concat_batches(bucket_batches))

    return df.repartitionById(buckets, "bucket").mapInArrow(
        process_bucket, from_arrow_schema(schema)
    )
