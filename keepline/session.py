"""Spark session setup, partition sizing and concurrent job execution."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 4
TASK_ROWS_SETTING = "spark.keepline.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000
MIN_TASK_ROWS = 50_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run compiles several hundred classes, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one session per application, a per-session class loader only slows down codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("keepline").config(
        map=SESSION_DEFAULTS | dict(conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per aggregation or sort task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for an aggregation or sort, targeting ``spark.keepline.rowsPerTask`` rows each.

    Spark sizes tasks by compressed shuffle bytes, but narrow rows are dozens of times larger in a hash table.
    """
    rows_per_task = get_rows_per_task(spark)
    return max(
        math.ceil(row_count / rows_per_task),
        min(spark.sparkContext.defaultParallelism, row_count // MIN_TASK_ROWS),
        1,
    )


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that stragglers in one job do not leave cores idle.

    Results are returned in task order. Every task inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
