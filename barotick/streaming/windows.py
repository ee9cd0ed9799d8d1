"""Streaming 30-minute windows: append-only ones use Spark's streaming aggregation, updatable ones use stored totals."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, unix_seconds, when, window
from pyspark.sql.streaming import StreamingQuery

from barotick.catalog import job
from barotick.defaults import LATENESS_SECONDS
from barotick.functions.numbers import IncrementalMean
from barotick.functions.times import DAY_SECONDS, WINDOW_SECONDS, shift
from barotick.operators.enrich import (
    filter_not_null,
    filter_valid_readings,
    usable_ticks,
)
from barotick.operators.joins import join_on_window
from barotick.operators.merge import make_reduce_combiner, upsert
from barotick.operators.series import (
    MEASURE_COLUMNS,
    SIGNAL_MEASURES,
    SNAPSHOT_MEASURES,
    by_window,
    weather_means,
)
from barotick.sources.files import Files
from barotick.sources.journal import Journal
from barotick.sources.lake import GOLD_SIGNALS, Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load
from barotick.sources.table import TableSpec
from barotick.streaming.replay import replay
from barotick.streaming.runner import (
    CONTINUOUS_TRIGGER,
    Trigger,
    start_stateful_foreach_batch,
    start_foreach_batch,
)

_WEATHER_MEANS = {
    f"avg_{measure}": IncrementalMean(MEASURE_COLUMNS[measure])
    for measure in SNAPSHOT_MEASURES
}

LIVE_PRICE_WINDOWS = TableSpec(
    "live/price_windows",
    "window_ts bigint, market_id string, avg_yes_price double, min_price double, max_price double, tick_count bigint",
    time="window_ts",
)
LIVE_WEATHER_WINDOWS = TableSpec(
    "live/weather_windows",
    "window_ts bigint, location_id string, reading_count bigint, avg_pressure double, avg_wind_speed double, "
    f"avg_humidity double, avg_temperature double, {', '.join(mean.ddl for mean in _WEATHER_MEANS.values())}",
    time="window_ts",
)
LIVE_SIGNALS = TableSpec(
    "live/market_weather_signals", GOLD_SIGNALS.schema, time="window_ts"
)

_READING_COLUMNS = ("location_id", "event_time", *MEASURE_COLUMNS.values())
# The initial watermark is the Unix epoch and would drop older events, so event times are shifted exactly 2000 years ahead.
_CLOCK_OFFSET_SECONDS = 730_485 * DAY_SECONDS


def _with_watermark(events: DataFrame, lateness_seconds: int) -> DataFrame:
    shifted_events = events.withColumn(
        "clock", shift("event_time", _CLOCK_OFFSET_SECONDS)
    )
    return shifted_events.withWatermark("clock", f"{lateness_seconds} seconds")


def _group_by_window(events: DataFrame, *keys: str) -> GroupedData:
    return events.groupBy(window("clock", f"{WINDOW_SECONDS} seconds"), *keys)


def _with_window_ts(windows: DataFrame) -> DataFrame:
    return windows.withColumn(
        "window_ts", unix_seconds("window.start") - _CLOCK_OFFSET_SECONDS
    ).drop("window")


def start_price_windows(
    lake: Lake,
    ticks: DataFrame,
    trigger: Trigger = CONTINUOUS_TRIGGER,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Append each market's window once the watermark has passed it, then evict it from state."""
    windows = _group_by_window(
        _with_watermark(usable_ticks(ticks), lateness_seconds), "market_id"
    ).agg(
        avg("yes_price").alias("avg_yes_price"),
        F.min("yes_price").alias("min_price"),
        F.max("yes_price").alias("max_price"),
        count("*").alias("tick_count"),
    )
    table = lake.table(LIVE_PRICE_WINDOWS)
    return start_stateful_foreach_batch(
        _with_window_ts(windows),
        table.append,
        lake.checkpoint(LIVE_PRICE_WINDOWS),
        trigger,
    )


def start_weather_windows(
    lake: Lake, readings: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
) -> StreamingQuery:
    """Upsert each batch into the running totals of its windows. Readings may be arbitrarily late.

    The totals are stored alongside the means, so the stream itself is stateless.
    """
    table = lake.table(LIVE_WEATHER_WINDOWS)
    means = _WEATHER_MEANS.values()

    def with_means(totals: DataFrame) -> DataFrame:
        return totals.withColumns(
            {name: mean.value() for name, mean in _WEATHER_MEANS.items()}
        )

    def merge_totals(windows: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum("reading_count").alias("reading_count"),
            *[total for mean in means for total in mean.merged_totals()],
        ]
        return with_means(windows.groupBy("window_ts", "location_id").agg(*agg_exprs))

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        agg_exprs = [
            count("*").alias("reading_count"),
            *[total for mean in means for total in mean.totals()],
        ]
        upsert(
            table,
            with_means(by_window(batch_df, "location_id").agg(*agg_exprs)),
            make_reduce_combiner(merge_totals),
            load,
        )

    valid_readings = filter_valid_readings(readings).select(*_READING_COLUMNS)
    return start_foreach_batch(
        valid_readings, write_batch, lake.checkpoint(LIVE_WEATHER_WINDOWS), trigger
    )


def _create_heartbeat_stream(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Create a stream of (``is_price``, ``event_time``) heartbeats that restores each feed's watermark on restart.

    A checkpoint stores only the minimum of the two watermarks, so the leading feed would appear to lag until its next
    event. Its latest window is still open, though, so its maximum event time can be read from the state store.
    """
    heartbeats = Journal(
        spark,
        posixpath.join(checkpoint, "heartbeats"),
        "is_price boolean, event_time timestamp",
    )
    if Files(spark, checkpoint).names(posixpath.join(checkpoint, "commits")):
        state_df = spark.read.format("statestore").load(checkpoint)
        state_by_feed = state_df.groupBy(
            col("key.market_id").isNotNull().alias("is_price")
        )
        heartbeats.append(
            filter_not_null(
                state_by_feed.agg(F.max("value.max").alias("event_time")), "event_time"
            )
        )
    return heartbeats.read_stream()


def start_live_signals(
    lake: Lake,
    ticks: DataFrame,
    readings: DataFrame,
    trigger: Trigger = CONTINUOUS_TRIGGER,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Append the join of price and weather windows once the watermarks of both feeds have passed them.

    The feeds share one aggregation, which uses the minimum of their watermarks. Both sides of a window are therefore
    finalized and joined in the same batch, so no stream-stream join state is needed.
    """
    checkpoint = lake.checkpoint(LIVE_SIGNALS)
    heartbeats = _create_heartbeat_stream(lake.spark, checkpoint)

    def watermark_feed(events: DataFrame, is_price: bool) -> DataFrame:
        feed_heartbeats = heartbeats.where(col("is_price") == is_price).select(
            "event_time"
        )
        return _with_watermark(
            events.unionByName(feed_heartbeats, allowMissingColumns=True),
            lateness_seconds,
        )

    watermarked_ticks = watermark_feed(usable_ticks(ticks), is_price=True)
    watermarked_readings = watermark_feed(
        filter_valid_readings(readings).select(*_READING_COLUMNS), is_price=False
    )
    combined_events = watermarked_ticks.unionByName(
        watermarked_readings, allowMissingColumns=True
    )
    windows = _group_by_window(combined_events, "market_id", "location_id").agg(
        avg("yes_price").alias("avg_yes_price"),
        count("yes_price").alias("tick_count"),
        *weather_means(SIGNAL_MEASURES),
        F.max(
            when(coalesce("market_id", "location_id").isNotNull(), col("event_time"))
        ).alias("newest"),
    )
    table = lake.table(LIVE_SIGNALS)
    price_columns = ("market_id", "avg_yes_price", "tick_count")

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        prices = filter_not_null(batch_df, "market_id").select(
            "window_ts", *price_columns
        )
        table.append(
            join_on_window(
                prices, filter_not_null(batch_df, "location_id").drop(*price_columns)
            ),
            load,
        )

    return start_stateful_foreach_batch(
        _with_window_ts(windows), write_batch, checkpoint, trigger
    )


@job
def stream_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream finalized 30-minute price windows in append mode.

    A market's window is written once, when event time has passed its end by 10 minutes, and is then evicted from
    state. Windows that are still open at the end of the input are not emitted.
    """
    lake = Lake.scratch(spark)
    replay(
        partial(start_price_windows, lake),
        "event_time",
        usable_ticks(Landing(spark, data_dir).ticks),
    )
    return lake.table(LIVE_PRICE_WINDOWS).read()


@job
def stream_weather_windows_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a continuously updated table of 30-minute weather means.

    Late readings are never dropped: each batch upserts the windows it affects, however old. Returns the final table.
    """
    lake = Lake.scratch(spark, by_day=True)
    readings = Landing(spark, data_dir).readings.select(
        *_READING_COLUMNS, "ingested_at"
    )
    replay(partial(start_weather_windows, lake), "ingested_at", readings)
    total_columns = [name for mean in _WEATHER_MEANS.values() for name in mean.names]
    return lake.table(LIVE_WEATHER_WINDOWS).read().drop(*total_columns)


@job
def stream_market_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the join of price windows and weather windows.

    A window's rows, one per market and location, are written once both feeds have passed its end by 10 minutes.
    Means are unrounded, and every tick is included.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark)
    readings = filter_valid_readings(landing.readings).select(*_READING_COLUMNS)
    replay(
        partial(start_live_signals, lake),
        "event_time",
        usable_ticks(landing.ticks),
        readings,
    )
    return lake.table(LIVE_SIGNALS).read()
