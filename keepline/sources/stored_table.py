"""A versioned, keyed Parquet table with crash-safe batch upserts."""

import json
from collections import Counter, deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keepline.functions.literals import nested_literal, create_literal_df
from keepline.functions.ranges import with_range_index
from keepline.session import compute_num_partitions
from keepline.sources.files import Location, UniqueFolder
from keepline.sources.journal import Journal

RANGE_ROWS_SETTING = "spark.keepline.rowsPerKeyRange"
DEFAULT_RANGE_ROWS = 4_000_000
KEEP_VERSIONS_SETTING = "spark.keepline.keepVersions"
DEFAULT_KEEP_VERSIONS = 3
# Small tables use smaller key ranges, so a small batch still rewrites only a fraction of the table.
MIN_RANGES = 8
MIN_RANGE_ROWS = 20_000
SAMPLES_PER_RANGE = 32
_RANGE_COLUMN = "key_range"


class _KeyRange(NamedTuple):
    """The keys from ``after`` (exclusive; None if unbounded) to the next range's ``after`` (inclusive)."""

    after: dict | None = None
    folder: str | None = None
    rows: int = 0


class _TableVersion(NamedTuple):
    position: int = -1
    ranges: Sequence[_KeyRange] = (_KeyRange(),)
    changes: Sequence[str] = ()

    def folders(self, range_indices: Iterable[int] | None = None) -> list[str]:
        """Return the folders of the given ranges (all by default) and of the pending changes."""
        ranges = (
            self.ranges
            if range_indices is None
            else [self.ranges[index] for index in range_indices]
        )
        return [
            *(key_range.folder for key_range in ranges if key_range.folder),
            *self.changes,
        ]


def _observe_range_counts(
    indexed_df: DataFrame, ranges: Sequence[_KeyRange], observation: Observation
) -> DataFrame:
    """Count rows per range during the write. Using more bins than ranges ensures no two ranges share a bin."""
    bins = F.histogram_numeric(
        F.col(_RANGE_COLUMN).cast("double"), F.lit(len(ranges) + 1)
    )
    return indexed_df.observe(observation, bins.alias("bins"))


def _get_range_counts(observation: Observation) -> Counter[int]:
    """Return the counts from ``_observe_range_counts``. A range written by several tasks may have several bins."""
    counts = Counter()
    for index, row_count in observation.get["bins"] or []:
        counts[round(index)] += round(row_count)
    return counts


class VersionedTable:
    """A range-partitioned table with one row per ``key``. A manifest lists the folders of each version.

    ``merge`` reduces rows with the same key to one row in the table's schema, and its result must
    not depend on how they were batched. Batch IDs start at 0. The manifest is written last and
    records the batch ID, so data and progress are committed atomically.

    Every ``fold_every``-th batch triggers a compaction, which rewrites only ranges with changed keys.
    Other batches write just their changes, which are merged on read. A writer deletes the folders
    it wrote once none of the last ``spark.keepline.keepVersions`` versions references them.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = 1,
    ):
        self._folder, self._spark = folder, folder.spark
        self._schema = schema
        self._key = list(key)
        self._merge = merge
        self._fold_every = fold_every
        self._manifests = Journal(folder / "manifests")
        self._written: dict[UniqueFolder, set[str]] = {}
        versions_to_keep = int(
            self._spark.conf.get(KEEP_VERSIONS_SETTING, str(DEFAULT_KEEP_VERSIONS))
        )
        self._recent: deque[_TableVersion] = deque(maxlen=max(versions_to_keep, 1))

    def _version(self) -> _TableVersion:
        manifest = self._manifests.latest()
        if manifest is None:
            return _TableVersion()
        return _TableVersion(
            manifest["position"],
            [_KeyRange(**entry) for entry in manifest["ranges"]],
            manifest["changes"],
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *((self._folder / name).path for name in folders)
        )

    def _in_ranges(self, df: DataFrame, ranges: Sequence[_KeyRange]) -> DataFrame:
        key_type = StructType([self._schema[name] for name in self._key])
        bounds = nested_literal(
            [key_range.after for key_range in ranges[1:]], ArrayType(key_type)
        )
        return with_range_index(
            df, _RANGE_COLUMN, F.struct(*self._key), bounds, len(ranges) - 1
        )

    def _changes_per_range(self, version: _TableVersion) -> dict[int, int]:
        return dict(
            self._in_ranges(self._scan(version.changes), version.ranges)
            .groupBy(_RANGE_COLUMN)
            .count()
            .collect()
        )

    def _new_bounds(
        self, version: _TableVersion, change_counts: Mapping[int, int]
    ) -> dict[int, list[dict]]:
        """Sample boundary keys that split each oversized range into ranges of about half the row limit."""
        total_rows = sum(key_range.rows for key_range in version.ranges) + sum(
            change_counts.values()
        )
        max_rows = int(
            self._spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS))
        )
        max_rows = min(max_rows, max(total_rows // MIN_RANGES, MIN_RANGE_ROWS))
        oversized = [
            index
            for index, count in change_counts.items()
            if version.ranges[index].rows + count > max_rows
        ]
        if not oversized:
            return {}
        sample_stride = max(max_rows // (2 * SAMPLES_PER_RANGE), 1)
        step = max(max_rows // (2 * sample_stride), 1)
        key = F.struct(*self._key)
        sampled_df = self._scan(version.folders(oversized)).filter(
            F.pmod(F.xxhash64(key), F.lit(sample_stride)) == 0
        )
        keys_df = self._in_ranges(sampled_df, version.ranges).filter(
            F.col(_RANGE_COLUMN).isin(oversized)
        )
        keys_df = keys_df.groupBy(_RANGE_COLUMN).agg(
            F.sort_array(F.collect_set(key)).alias("keys")
        )
        bounds = F.filter(
            "keys",
            lambda _, i: ((i + 1) % step == 0) & (i + step // 2 + 1 < F.size("keys")),
        )
        return {
            index: json.loads(bounds_json)
            for index, bounds_json in keys_df.select(
                _RANGE_COLUMN, F.to_json(bounds)
            ).collect()
        }

    def _folded(
        self, version: _TableVersion, change_counts: Mapping[int, int]
    ) -> _TableVersion:
        """Compact pending changes into the affected ranges in one shuffle, and return the new version."""
        bounds = self._new_bounds(version, change_counts)
        ranges = []
        for index, key_range in enumerate(version.ranges):
            ranges += (
                map(_KeyRange, [key_range.after, *bounds.get(index, [])])
                if index in change_counts
                else [key_range]
            )

        num_partitions = compute_num_partitions(
            self._spark,
            sum(
                version.ranges[index].rows + count
                for index, count in change_counts.items()
            ),
        )
        merged_df = self._merge(
            self._scan(version.folders(change_counts)).repartitionByRange(
                num_partitions, *self._key
            )
        )
        target = UniqueFolder(self._folder, "ranges")
        observation = Observation()
        indexed_df = _observe_range_counts(
            self._in_ranges(merged_df.select(*self._schema.names), ranges),
            ranges,
            observation,
        )
        indexed_df.sortWithinPartitions(_RANGE_COLUMN, *self._key).write.parquet(
            target.path, "append", partitionBy=_RANGE_COLUMN
        )
        range_counts = _get_range_counts(observation)
        for index, row_count in range_counts.items():
            ranges[index] = _KeyRange(
                ranges[index].after, f"{target.name}/{_RANGE_COLUMN}={index}", row_count
            )
        self._written[target] = {ranges[index].folder for index in range_counts}
        return _TableVersion(version.position, ranges)

    def _publish(self, version: _TableVersion) -> None:
        self._manifests.append(
            version._asdict()
            | {"ranges": [key_range._asdict() for key_range in version.ranges]}
        )
        self._recent.append(version)
        referenced = {
            name for recent_version in self._recent for name in recent_version.folders()
        }
        for target, names in list(self._written.items()):
            if names.isdisjoint(referenced):
                target.remove()
                del self._written[target]
                continue
            for name in names - referenced:
                target.remove(name.removeprefix(f"{target.name}/"))
            names &= referenced

    def position(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._version().position

    def has(self, batch_id: int) -> bool:
        """Return whether the batches up to and including ``batch_id`` are committed."""
        return batch_id <= self.position()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        version = self._version()
        if not version.changes or len(version.folders()) == 1:
            return self._scan(version.folders())
        affected_folders = version.folders(
            self._changes_per_range(version) if len(version.ranges) > 1 else None
        )
        unaffected_folders = sorted(set(version.folders()) - set(affected_folders))
        return self._scan(unaffected_folders).unionByName(
            self._merge(self._scan(affected_folders))
        )

    def commit(self, batch_id: int, changes_df: DataFrame) -> bool:
        """Upsert a batch with one row per key, and return whether it was new. Batch IDs must increase."""
        version = self._version()
        if batch_id <= version.position:
            return False
        target = UniqueFolder(self._folder, "changes")
        observation = Observation()
        df = changes_df.select(*self._schema.names)
        is_single_batch_compaction = self._fold_every == 1 and not version.changes
        if is_single_batch_compaction:
            df = _observe_range_counts(
                self._in_ranges(df, version.ranges), version.ranges, observation
            ).drop(_RANGE_COLUMN)
        df.write.parquet(target.path, "append")
        self._written[target] = {target.name}
        version = _TableVersion(
            batch_id, version.ranges, [*version.changes, target.name]
        )
        if len(version.changes) >= self._fold_every:
            change_counts = (
                _get_range_counts(observation)
                if is_single_batch_compaction
                else self._changes_per_range(version)
            )
            version = self._folded(version, change_counts)
        self._publish(version)
        return True

    def fold(self) -> None:
        """Compact pending changes, so the manifest's folders can be read without merging."""
        version = self._version()
        if version.changes:
            self._publish(self._folded(version, self._changes_per_range(version)))
