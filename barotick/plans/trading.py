"""Trading activity metrics: time-weighted prices and active market counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_date,
    xxhash64,
)

from barotick.catalog import job
from barotick.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    WINDOW_SECONDS,
    micros_between,
    shift,
    utc_date,
    floor_to_window,
)
from barotick.operators.enrich import EVENT_ORDER, usable_ticks
from barotick.operators.ordered import with_previous
from barotick.sources.landing import Landing

MAX_PRICE_AGE_SECONDS = HOUR_SECONDS
WEEK_DAYS = 7
# 2**16 buckets give distinct counts a standard error of about 0.4 percent.
SKETCH_BITS = 16


def time_weighted_prices(
    ticks: DataFrame, max_standing_seconds: int = MAX_PRICE_AGE_SECONDS
) -> DataFrame:
    """Compute the time-weighted average price and the covered duration per market and window.

    A price is valid until the market's next tick, for at most ``max_standing_seconds``. Among ticks with the same
    timestamp, only the last in sort order (the highest price) has a non-empty interval, so no deduplication is needed.
    """
    start, end = col("start"), col("end")
    price_intervals = (
        with_previous(
            usable_ticks(ticks),
            ["market_id"],
            EVENT_ORDER,
            {"start": "event_time", "price": "yes_price"},
        )
        .where(start < col("event_time"))
        .withColumn("end", least("event_time", shift(start, max_standing_seconds)))
        .withColumn(
            "window_ts",
            explode(
                sequence(
                    floor_to_window(start), floor_to_window(end), lit(WINDOW_SECONDS)
                )
            ),
        )
    )
    window_start = timestamp_seconds("window_ts")
    overlap_micros = micros_between(
        greatest(start, window_start), least(end, shift(window_start, WINDOW_SECONDS))
    )
    return (
        price_intervals.withColumn("stood", overlap_micros)
        .where(window_start < end)
        .groupBy("market_id", "window_ts")
        .agg(
            (F.sum("stood") / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(col("price") * col("stood")) / F.sum("stood")).alias(
                "weighted_price"
            ),
        )
    )


def estimate_active_markets(ticks: DataFrame) -> DataFrame:
    """Return tick counts per UTC day, with approximate daily, trailing-week and cumulative distinct market counts.

    Ticks are scanned once to build a HyperLogLog sketch per day, so the windowed unions process one row per day.
    """
    daily_sketches = (
        usable_ticks(ticks)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("tick_count"),
            hll_sketch_agg(xxhash64("market_id"), SKETCH_BITS).alias("sketch"),
        )
    )

    def estimate_markets_since(day_offset: int) -> Column:
        window_spec = Window.orderBy(unix_date("event_date")).rangeBetween(
            day_offset, 0
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(window_spec))

    return daily_sketches.select(
        "event_date",
        "tick_count",
        hll_sketch_estimate("sketch").alias("markets_day"),
        estimate_markets_since(1 - WEEK_DAYS).alias("markets_week"),
        estimate_markets_since(Window.unboundedPreceding).alias("markets_to_date"),
    )


@job
def time_weighted_price_windows(
    spark: SparkSession,
    data_dir: str,
    max_standing_seconds: int = MAX_PRICE_AGE_SECONDS,
) -> DataFrame:
    """Compute 30-minute time-weighted average prices, independent of polling frequency.

    Each price is weighted by how long it was valid, up to ``max_standing_seconds``, and is carried forward into later
    windows. ``covered_seconds`` is the time within the window that had a valid price.
    """
    return time_weighted_prices(Landing(spark, data_dir).ticks, max_standing_seconds)


@job
def approx_active_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active markets per UTC day, over the trailing week and to date.

    The estimates come from mergeable sketches, with a standard error of about 0.4 percent. Tick counts are exact.
    """
    return estimate_active_markets(Landing(spark, data_dir).ticks)
