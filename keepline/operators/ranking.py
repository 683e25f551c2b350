"""Exact ranks, running sums and top-k queries that avoid processing a whole group in one task."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from keepline.functions.numeric import as_column, coalesce_zero
from keepline.functions.ranges import with_range_index

ROWS_PER_RANGE = 10_000
MIN_RANGES = 128
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 8
TOP_K_SALTS = 256

GroupKey = tuple


class RangePartitionedOrder:
    """A sort order partitioned into ranges of similar size, so that window functions run in parallel.

    A window over a whole table or a heavily skewed group runs in a single task. This class instead
    samples keys to choose range bounds, evaluates windows within each range, and combines the
    results using one summary row per range. The sample affects only load balancing, never the
    result, and the bounds are literals, so they are stable across task retries.

    ``order_by`` is ascending (negate a numeric column for descending) and must be unique within a group.
    ``df`` is scanned several times, so it should be materialized.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        group_by: Sequence[str] = (),
    ):
        self._rows = df
        self._group_by = list(group_by)
        self._order_by = [as_column(column) for column in order_by]
        key_columns = [*map(F.col, group_by), *self._order_by]
        self._key = F.struct(
            *(column.alias(f"k{i}") for i, column in enumerate(key_columns))
        )
        self._bounds, self._bound_count = _sample_bounds(df, self._key)

    def _with_range(self, df: DataFrame) -> DataFrame:
        return with_range_index(
            df, "_range", self._key, self._bounds, self._bound_count
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        """Add a (group, range) partition key, as a struct so that null groups also match in joins."""
        partition_key = F.struct(
            F.struct(*self._group_by).alias("group"), F.col("_range").alias("range")
        )
        return self._with_range(df).withColumn("_part", partition_key).drop("_range")

    @property
    def _within_part(self) -> WindowSpec:
        return Window.partitionBy("_part").orderBy(*self._order_by)

    @property
    def _across_parts(self) -> WindowSpec:
        """The window over a group's per-range summary rows (at most about ``MAX_RANGES``)."""
        return Window.partitionBy("_part.group").orderBy("_part.range")

    def with_sums(
        self,
        df: DataFrame,
        running: Mapping[str, Column],
        overall: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add cumulative sums (``running``) and group totals (``overall``) of non-null expressions.

        ``following`` adds the ``lead`` of non-null expressions over the same window, with null in each
        group's last row. ``df`` must be the DataFrame this order was built on, or one derived from it.
        """
        overall, following = overall or {}, following or {}
        df = self._with_part(df)
        preceding_window = self._across_parts.rowsBetween(Window.unboundedPreceding, -1)
        group_window = self._across_parts.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        range_summaries = (
            df.groupBy("_part")
            .agg(
                *(
                    F.sum(value).alias(name)
                    for name, value in {**running, **overall}.items()
                ),
                *(
                    F.min_by(value, F.struct(*self._order_by)).alias(name)
                    for name, value in following.items()
                ),
            )
            .select(
                "_part",
                *(
                    coalesce_zero(F.sum(name).over(preceding_window)).alias(
                        f"_carried_{name}"
                    )
                    for name in running
                ),
                *(
                    F.lead(name).over(self._across_parts).alias(f"_carried_{name}")
                    for name in following
                ),
                *(F.sum(name).over(group_window).alias(name) for name in overall),
            )
        )
        cumulative_window = self._within_part.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_exprs = {
            name: F.sum(value).over(cumulative_window)
            for name, value in running.items()
        }
        local_exprs |= {
            name: F.lead(value).over(self._within_part)
            for name, value in following.items()
        }
        combined_exprs = {
            name: F.col(name) + F.col(f"_carried_{name}") for name in running
        }
        combined_exprs |= {
            name: F.coalesce(name, f"_carried_{name}") for name in following
        }
        return (
            df.withColumns(local_exprs)
            .join(range_summaries, "_part", "left")
            .withColumns(combined_exprs)
            .drop("_part", *(f"_carried_{name}" for name in combined_exprs))
        )

    def with_rank(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.with_sums(df, {name: F.lit(1)})

    @cached_property
    def _range_sizes(self) -> dict[GroupKey, list[tuple[int, int]]]:
        sizes = defaultdict(list)
        counts = self._with_range(self._rows).groupBy(*self._group_by, "_range").count()
        for *group, range_index, size in counts.collect():
            sizes[tuple(group)].append((range_index, size))
        return {group: sorted(ranges) for group, ranges in sizes.items()}

    def group_sizes(self) -> dict[GroupKey, int]:
        """Return the row count per group. Use only with a fixed set of groups, such as classes or snapshot dates."""
        return {
            group: sum(size for _, size in ranges)
            for group, ranges in self._range_sizes.items()
        }

    def _locate(self, group: GroupKey, rank: int) -> str:
        """Return a rank's location as ``<range index>:<row number within the range>``."""
        remaining = rank
        for range_index, size in self._range_sizes[group]:
            if 0 < remaining <= size:
                return f"{range_index}:{remaining}"
            remaining -= size
        raise IndexError(f"group {group} has no row of rank {rank}")

    def rows_at(
        self, ranks: Mapping[GroupKey, Sequence[int]]
    ) -> dict[GroupKey, list[Row]]:
        """Collect the rows at a few 1-based ranks, sorting only the ranges that contain them."""
        locations = {
            group: [self._locate(group, rank) for rank in targets]
            for group, targets in ranks.items()
        }
        targets = sorted(
            {
                location
                for group_locations in locations.values()
                for location in group_locations
            }
        )
        range_window = Window.partitionBy(*self._group_by, "_range").orderBy(
            *self._order_by
        )
        matched_rows = (
            self._with_range(self._rows)
            .filter(
                F.col("_range").isin(
                    sorted({int(location.split(":")[0]) for location in targets})
                )
            )
            .withColumn(
                "_place", F.concat_ws(":", "_range", F.row_number().over(range_window))
            )
            .filter(F.col("_place").isin(targets))
            .collect()
        )
        rows_by_location = {
            (tuple(row[name] for name in self._group_by), row["_place"]): row
            for row in matched_rows
        }
        return {
            group: [rows_by_location[group, location] for location in locations[group]]
            for group in locations
        }


def _sample_bounds(df: DataFrame, key: Column) -> tuple[Column, int]:
    """Return a constant array of boundary keys that split ``df`` into similar-sized ranges, and its length.

    The sampling rate decreases as the table grows, which caps the sample at about
    ``MAX_RANGES * SAMPLES_PER_RANGE`` keys.
    """
    row_count = df.count()
    num_ranges = min(max(row_count // ROWS_PER_RANGE, MIN_RANGES), MAX_RANGES)
    stride = row_count // (num_ranges * SAMPLES_PER_RANGE) + 1
    sorted_keys = F.sort_array(F.collect_set(key))
    bounds_df = df.filter(F.pmod(F.xxhash64(key), F.lit(stride)) == 0).agg(
        F.filter(
            sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0
        ).alias("bounds")
    )
    ((bounds_json, bound_count),) = bounds_df.select(
        F.to_json("bounds"), F.size("bounds")
    ).collect()
    return (
        F.from_json(F.lit(bounds_json), bounds_df.schema["bounds"].dataType),
        bound_count,
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank in ``position``.

    A first pass takes the top rows per salt, derived from the input partition ID, so the final
    pass sees at most ``TOP_K_SALTS * limit`` rows per group regardless of group size.
    """

    def filter_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    salted = df.withColumn("_lane", F.spark_partition_id() % TOP_K_SALTS)
    return filter_top_k(filter_top_k(salted, *group_by, "_lane"), *group_by).drop(
        "_lane"
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate on ``key``, keeping the last row by ``order_by`` (nulls first) and adding ``extra_aggs``.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    grouped = df.groupBy(*key).agg(latest, *extra_aggs)
    agg_columns = grouped.columns[len(key) + 1 :]
    return grouped.select(
        *key,
        *(f"_latest.{name}" for name in value_columns if name not in agg_columns),
        *agg_columns,
    )
