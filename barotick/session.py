"""Spark session setup and helpers for partitioning, caching and concurrent actions."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings improve performance or output readability. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch can generate more classes than the default cache holds, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A stream processing a backlog keeps state for all of its windows at once, which may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8
SORT_ROWS_SETTING = "spark.barotick.sortRowsPerTask"
DEFAULT_SORT_ROWS = 1_000_000


def build_session(
    app_name: str = "barotick", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings.

    Master, memory and storage credentials come from spark-submit or ``settings``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return the partition count for sorting ``row_count`` rows, or None if Spark's default is sufficient.

    Spark never exceeds the configured shuffle partitions, and coalesces them by compressed size to as few as about one
    per core. Narrow rows need many times that size during a sort, so per-task memory would grow with the input.
    """
    required = math.ceil(
        row_count / int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    )
    configured = get_shuffle_partitions(spark)
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` across all cores before expensive per-row work, if at least half would be idle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
