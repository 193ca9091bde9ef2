"""Spark session setup for the CLI, temporary configuration, and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single load batch generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
"""Recommended settings. Job results do not depend on them."""

UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "6"}
"""Use concurrent file writers to avoid a sort when a task writes to only a few output partitions."""

MAX_CONCURRENT_JOBS = 6

ROWS_PER_TASK = 750_000
"""Target rows per task. This many narrow rows take about 100 MB in a sort or a hash table."""


def build_session(
    app_name: str = "tillhouse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; master and sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Actions inherit the caller's job group, so stopping a stream cancels them too. If one fails,
    its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are not already set. A streaming query keeps the settings it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def size_partitions_for(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that configures enough scan and shuffle partitions for ``row_count`` rows.

    Spark sizes tasks by compressed bytes, but narrow rows are about ten times larger in memory.
    """
    num_tasks = ceil(row_count / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks <= min(
        shuffle_partitions, num_cores := spark.sparkContext.defaultParallelism
    ):
        return nullcontext()
    settings = {
        "spark.sql.files.minPartitionNum": max(num_tasks, num_cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": max(
            num_tasks, num_cores
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            num_tasks, shuffle_partitions
        ),
    }
    return session_defaults(spark, {key: str(count) for key, count in settings.items()})
