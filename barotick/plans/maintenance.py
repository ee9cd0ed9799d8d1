"""Nightly maintenance of tables that streams append to: compact small files, then vacuum superseded ones."""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from barotick.functions.times import HOUR_SECONDS, utc_date
from barotick.session import run_concurrently
from barotick.sources.lake import SILVER_TICKS, SILVER_WEATHER, Lake
from barotick.sources.scratch import materialize
from barotick.sources.table import Table, TableSpec, day_of_part

log = logging.getLogger(__name__)

SILVER_TABLES = {"ticks": SILVER_TICKS, "weather": SILVER_WEATHER}
TARGET_FILE_BYTES = 128 * 1024 * 1024
RETENTION_SECONDS = HOUR_SECONDS


class CompactionReport(NamedTuple):
    """A table's number of current data files before and after compaction."""

    files_before: int
    files_after: int


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> CompactionReport:
    """Rewrite each day's small files into files of about ``target_bytes``, without a shuffle.

    Parts whose files are already large are skipped, so the cost scales with the data appended since the last
    run. Each day is committed separately, and streams can keep appending concurrently.
    """
    part_stats = (
        table.data_files()
        .groupBy("part")
        .agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
        .collect()
    )
    small_parts_by_day = defaultdict(list)
    for stats in part_stats:
        if stats.bytes / stats.files < target_bytes / 2:
            small_parts_by_day[day_of_part(stats.part)].append(stats)

    rewrite_tasks = []
    for parts in small_parts_by_day.values():
        target_file_count = math.ceil(
            sum(stats.bytes for stats in parts) / target_bytes
        )
        if target_file_count < sum(stats.files for stats in parts):
            rewrite_tasks.append(
                partial(
                    table.rewrite, [stats.part for stats in parts], target_file_count
                )
            )
    run_concurrently(table.spark, *rewrite_tasks)

    report = CompactionReport(
        sum(stats.files for stats in part_stats), len(table.read().inputFiles())
    )
    log.info("%s: compacted %d files into %d", table.spec.name, *report)
    return report


def vacuum_table(
    table: Table, retention_seconds: float = RETENTION_SECONDS
) -> DataFrame:
    """Delete the files superseded more than ``retention_seconds`` ago, and list every file with its status.

    The retention period lets readers of an older version finish. ``status`` is 'current', 'retained' (superseded,
    but within retention), 'deleted' or 'expired'. The library deletes only files written by this process; an
    'expired' file was written by another process, and is safe for its owner or a storage lifecycle rule to remove.
    """
    version = table.version()
    retention_cutoff = table.clock() - retention_seconds
    superseded = {
        part: superseded_at
        for part, superseded_at in version.superseded.items()
        if table.files.exists(table.folder(part))
    }
    listing = materialize(table.data_files([*version.parts, *superseded]))

    statuses = dict.fromkeys(version.parts, "current")
    for part, superseded_at in superseded.items():
        if superseded_at >= retention_cutoff:
            statuses[part] = "retained"
        else:
            statuses[part] = (
                "deleted" if table.files.remove_own(table.folder(part)) else "expired"
            )
    deleted_parts = [
        part
        for part in version.superseded
        if statuses.get(part, "deleted") == "deleted"
    ]
    if deleted_parts:
        table.forget(deleted_parts)
    log.info(
        "%s: %d superseded parts gone, %d left",
        table.spec.name,
        len(deleted_parts),
        len(version.superseded) - len(deleted_parts),
    )

    status_df = table.spark.createDataFrame(
        list(statuses.items()), "part string, status string"
    )
    return listing.join(status_df, "part").select("path", "bytes", "status")


def compact_silver(
    lake: Lake, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, CompactionReport]:
    """Compact both silver tables concurrently."""
    compaction_tasks = [
        partial(compact, lake.table(spec), target_bytes)
        for spec in SILVER_TABLES.values()
    ]
    return dict(zip(SILVER_TABLES, run_concurrently(lake.spark, *compaction_tasks)))


def vacuum_tables(
    lake: Lake,
    tables: Mapping[str, TableSpec],
    retention_seconds: float = RETENTION_SECONDS,
) -> DataFrame:
    """Vacuum several tables and return the combined file listing, with each table's key as ``table_name``."""

    def vacuum_by_name(name: str) -> DataFrame:
        return vacuum_table(lake.table(tables[name]), retention_seconds).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            lake.spark, *[partial(vacuum_by_name, name) for name in tables]
        ),
    )


def vacuum_silver(
    lake: Lake, retention_seconds: float = RETENTION_SECONDS
) -> DataFrame:
    """Vacuum the superseded files of both silver tables."""
    return vacuum_tables(lake, SILVER_TABLES, retention_seconds)


def maintain_silver(
    lake: Lake, retention_seconds: float = RETENTION_SECONDS
) -> DataFrame:
    """Compact and vacuum both silver tables, and return the file listing from ``vacuum_silver``."""
    compact_silver(lake)
    return vacuum_silver(lake, retention_seconds)


def silver_checksums(lake: Lake) -> DataFrame:
    """Count rows and series and sum prices or pressures per silver table and day. Maintenance must preserve these."""
    columns = {
        "ticks": ("market_id", "yes_price"),
        "weather": ("location_id", "pressure_sea_level"),
    }
    tables = [
        lake.table(SILVER_TABLES[name])
        .read()
        .select(lit(name), utc_date("event_time"), series_column, value_column)
        for name, (series_column, value_column) in columns.items()
    ]
    return (
        reduce(DataFrame.union, tables)
        .toDF("table_name", "event_date", "series_id", "value")
        .groupBy("table_name", "event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("series_id").alias("series_count"),
            F.sum("value").alias("value_sum"),
        )
    )


def compaction_summary(
    lake: Lake, reports: Mapping[str, CompactionReport]
) -> DataFrame:
    """Return ``silver_checksums`` with each table's file counts from ``compact_silver``."""

    def lookup_file_count(field_name: str) -> Column:
        counts = [getattr(report, field_name) for report in reports.values()]
        return map_from_arrays(lit(list(reports)), lit(counts))[col("table_name")].cast(
            "bigint"
        )

    return silver_checksums(lake).withColumns(
        {field: lookup_file_count(field) for field in CompactionReport._fields}
    )


def maintenance_summary(lake: Lake, file_statuses: DataFrame) -> DataFrame:
    """Summarize each silver table after ``maintain_silver``: row count, checksum and file counts by status.

    A superseded file counts as retained until it is deleted.
    """
    table_stats = silver_checksums(lake).groupBy("table_name")
    table_stats = table_stats.agg(
        F.sum("row_count").alias("row_count"), F.sum("value_sum").alias("value_sum")
    )
    status_groups = {
        "current_files": ["current"],
        "retained_files": ["retained", "expired"],
        "deleted_files": ["deleted"],
    }
    count_aggs = [
        count_if(col("status").isin(statuses)).alias(name)
        for name, statuses in status_groups.items()
    ]
    table_names = lake.spark.range(1).select(
        explode(lit(list(SILVER_TABLES))).alias("table_name")
    )
    file_counts = file_statuses.groupBy("table_name").agg(*count_aggs)
    summary = table_names.join(table_stats, "table_name", "left").join(
        file_counts, "table_name", "left"
    )
    return summary.fillna(0, ["row_count", *status_groups])


def vacuum_summary(lake: Lake, file_statuses: DataFrame) -> DataFrame:
    """Summarize ``vacuum_silver`` file counts and bytes per table and status, with each table's current row count."""
    row_counts = (
        silver_checksums(lake)
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("current_rows"))
    )
    file_stats = file_statuses.groupBy("table_name", "status").agg(
        count("*").alias("file_count"), F.sum("bytes").alias("bytes")
    )
    return file_stats.join(row_counts, "table_name", "left").fillna({"current_rows": 0})
