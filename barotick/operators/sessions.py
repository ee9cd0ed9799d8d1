"""Sessionization and gap detection.

Rows are first aggregated map-side to one per key and time bucket. The window functions that follow see at
most one row per bucket, regardless of how many rows a key has.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, timestamp_seconds

from barotick.functions.times import WINDOW_SECONDS, shift, floor_to_window

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column]


def sessionize(
    events: DataFrame,
    key: str,
    gap_seconds: int,
    aggregates: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Group each key's events into sessions in which consecutive events are at most ``gap_seconds`` apart.

    Returns the key, ``session_start``, ``session_end`` and the aggregates.
    """
    spans = events.withColumns(
        {"session_start": col("event_time"), "session_end": col("event_time")}
    )
    return merge_intervals(spans, key, gap_seconds, aggregates)


def merge_intervals(
    spans: DataFrame,
    key: str,
    gap_seconds: int,
    aggregates: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Merge each key's intervals (``session_start`` to ``session_end``) that are at most ``gap_seconds`` apart.

    The bucket size equals the gap, so all intervals that start in the same bucket belong to the same session.
    """
    start = col("session_start")
    end = col("session_end")
    aggregates = {
        "session_start": (F.min, start),
        "session_end": (F.max, end),
        **(aggregates or {}),
    }
    buckets = spans.groupBy(floor_to_window(start, gap_seconds), key).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    window_spec = Window.partitionBy(key).orderBy(start)
    max_preceding_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_after_gap", start > shift(max_preceding_end, gap_seconds))
        .withColumn("_session", count_if("_after_gap").over(window_spec))
        .groupBy(key, "_session")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()])
        .drop("_session")
    )


def find_non_empty_windows(
    events: DataFrame, keys: Sequence[str], window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return one row per key and non-empty window, with its first and last ``event_time``."""
    return (
        events.where(col("event_time").isNotNull())
        .groupBy(
            *keys, floor_to_window("event_time", window_seconds).alias("window_ts")
        )
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def find_window_gaps(
    non_empty_windows: DataFrame,
    keys: Sequence[str],
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return one row per key and gap of consecutive empty windows in the output of ``find_non_empty_windows``."""
    window_spec = Window.partitionBy(*keys).orderBy("window_ts")
    lagged = non_empty_windows.withColumns(
        {
            "_from": lag("window_ts").over(window_spec) + window_seconds,
            "last_event_before": lag("last_event").over(window_spec),
        }
    )
    return lagged.where(col("_from") < col("window_ts")).select(
        *keys,
        timestamp_seconds("_from").alias("gap_start"),
        timestamp_seconds("window_ts").alias("gap_end"),
        ((col("window_ts") - col("_from")) / window_seconds)
        .cast("bigint")
        .alias("missing_windows"),
        "last_event_before",
        col("first_event").alias("first_event_after"),
    )
