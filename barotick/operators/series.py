"""The 30-minute price and weather series.

Raw rows are aggregated map-side. That leaves at most one row per time window for each market or location,
so downstream steps can safely process a whole series in one task.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from barotick.functions.numbers import IncrementalMean
from barotick.functions.times import WINDOW_SECONDS, floor_to_window
from barotick.operators.endpoints import aggregate_partial_endpoints
from barotick.operators.enrich import (
    filter_not_null,
    filter_valid_readings,
    usable_ticks,
)
from barotick.operators.joins import join_on_window
from barotick.session import get_shuffle_partitions

# Maps each measure name to its source column in the readings. The series stores its mean as avg_<name>.
MEASURE_COLUMNS = {
    "pressure": "pressure_sea_level",
    "wind_speed": "wind_speed",
    "humidity": "humidity",
    "temperature": "temperature",
    "precip_prob": "precipitation_probability",
}
SNAPSHOT_MEASURES = ("pressure", "wind_speed", "humidity", "temperature")
SIGNAL_MEASURES = ("wind_speed", "pressure", "humidity", "precip_prob")
PAIR_KEY = ("market_id", "location_id")


def weather_means(measures: Iterable[str]) -> list[Column]:
    """Return aggregate expressions for the unrounded means of ``measures``."""
    return [
        avg(MEASURE_COLUMNS[measure]).alias(f"avg_{measure}") for measure in measures
    ]


def by_window(events: DataFrame, *keys: str) -> GroupedData:
    """Group rows by their event-time window (``window_ts``) and by ``keys``."""
    return events.groupBy(floor_to_window("event_time").alias("window_ts"), *keys)


def repartition_by_market(df: DataFrame) -> DataFrame:
    """Repartition a per-window table by market into a fixed number of partitions.

    The weather join fans these rows out, so the partition count must not depend on their current size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), "market_id")


def repartition_by_time(df: DataFrame) -> DataFrame:
    """Range partition by time, so that the joined rows can be written by day without a shuffle.

    The partition count is fixed, as in ``repartition_by_market``.
    """
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "window_ts", "market_id"
    )


def totals_excluding_first_tick(ticks: DataFrame, mean: IncrementalMean) -> DataFrame:
    """Return totals per window and market for the bronze ticks that have a silver row, partitioned by market.

    A market's first tick has no silver row. It is subtracted from its window's totals, which avoids sorting the
    ticks, and is returned in the ``left_out`` column.
    """
    keys = [floor_to_window("event_time").alias("window_ts"), "market_id"]
    grouped = aggregate_partial_endpoints(
        usable_ticks(ticks), keys, *mean.totals()
    ).groupBy("window_ts", "market_id")
    totals = grouped.agg(*mean.merged_totals(), F.min("first").alias("left_out"))
    is_first_window = col("window_ts") == F.min("window_ts").over(
        Window.partitionBy("market_id")
    )
    return (
        repartition_by_market(totals)
        .withColumn("left_out", when(is_first_window, col("left_out")))
        .withColumns(mean.without(col("left_out.yes_price")))
    )


def price_means(
    totals: DataFrame, mean: IncrementalMean, *extra_columns: Column
) -> DataFrame:
    """Compute the price series from totals per window and market."""
    return totals.where(mean.count > 0).select(
        "window_ts",
        "market_id",
        mean.value().alias("avg_yes_price"),
        mean.count.alias("tick_count"),
        *extra_columns,
    )


def price_windows(ticks: DataFrame) -> DataFrame:
    """Return the mean price and tick count per window and market, partitioned by market.

    As in silver, each market's first tick is excluded.
    """
    mean = IncrementalMean("yes_price")
    return price_means(totals_excluding_first_tick(ticks, mean), mean)


def weather_windows(
    readings: DataFrame, measures: Iterable[str] = SNAPSHOT_MEASURES
) -> DataFrame:
    """Return the reading count and the means of ``measures`` per window and location."""
    grouped = by_window(filter_valid_readings(readings), "location_id")
    return grouped.agg(count("*").alias("reading_count"), *weather_means(measures))


def pressure_series(weather: DataFrame) -> DataFrame:
    """Select the non-null mean pressure per window and location."""
    return filter_not_null(weather, "avg_pressure").select(
        "window_ts", "location_id", "avg_pressure"
    )


def unpivot_measures(weather: DataFrame, value_col: str) -> DataFrame:
    """Unpivot the weather windows to one row per ``measure``, with its mean in ``value_col``. Nulls are dropped."""
    means = [col(f"avg_{measure}").alias(measure) for measure in SNAPSHOT_MEASURES]
    return filter_not_null(
        weather.unpivot(["window_ts", "location_id"], means, "measure", value_col),
        value_col,
    )


def price_pressure_pairs(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each market's price to each location's pressure on the windows that have both."""
    return join_on_window(prices.drop("tick_count"), pressure_series(weather))


def value_at_offset(key: str, value_col: str, num_windows: int) -> Column:
    """Return ``value_col`` exactly ``num_windows`` later (earlier if negative), or null if that window is empty."""
    offset = num_windows * WINDOW_SECONDS
    return F.max(value_col).over(
        Window.partitionBy(key).orderBy("window_ts").rangeBetween(offset, offset)
    )


def with_window_deltas(
    series: DataFrame, key: str, delta_columns: Mapping[str, str]
) -> DataFrame:
    """Add each value's delta from the immediately preceding window, dropping rows with a null delta."""
    delta_exprs = {
        name: col(value_col) - value_at_offset(key, value_col, -1)
        for name, value_col in delta_columns.items()
    }
    return filter_not_null(series.withColumns(delta_exprs), *delta_columns)


def compute_price_deltas(prices: DataFrame) -> DataFrame:
    """Return each market's price change between consecutive windows as ``price_step``."""
    return with_window_deltas(
        prices, "market_id", {"price_step": "avg_yes_price"}
    ).select("window_ts", "market_id", "price_step")


def compute_pressure_deltas(weather: DataFrame) -> DataFrame:
    """Return each location's pressure change between consecutive windows as ``pressure_step``."""
    return with_window_deltas(
        pressure_series(weather), "location_id", {"pressure_step": "avg_pressure"}
    ).drop("avg_pressure")
