"""Severe weather episodes and market prices during them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from barotick.catalog import job
from barotick.functions.times import (
    HOUR_SECONDS,
    WINDOW_SECONDS,
    utc_date,
    floor_to_window,
)
from barotick.functions.weather import WIND_CLASSES, wind_severity
from barotick.operators.endpoints import aggregate_partial_endpoints
from barotick.operators.enrich import (
    enrich_weather,
    filter_valid_readings,
    usable_ticks,
)
from barotick.operators.joins import MaterializedLookup, join_on_window
from barotick.operators.series import by_window, price_windows
from barotick.operators.sessions import sessionize
from barotick.sources.landing import Landing

GALE_GAP_SECONDS = HOUR_SECONDS
EPISODE_KEY = ("location_id", "episode_start", "episode_end")


def find_gale_episodes(
    readings: DataFrame, gap_seconds: int = GALE_GAP_SECONDS
) -> DataFrame:
    """Sessionize each location's readings at or above gale force, allowing gaps of up to ``gap_seconds``."""
    speed = col("wind_speed")
    aggregations = {
        "reading_count": (F.sum, lit(1)),
        "peak_wind_speed": (F.max, speed),
        "peak": (F.min, struct((-speed).alias("calmness"), "event_time")),
        "min_pressure": (F.min, col("pressure_sea_level")),
    }
    gale_readings = filter_valid_readings(readings).where(speed >= WIND_CLASSES["GALE"])
    return sessionize(gale_readings, "location_id", gap_seconds, aggregations).select(
        "location_id",
        col("session_start").alias("episode_start"),
        col("session_end").alias("episode_end"),
        "reading_count",
        "peak_wind_speed",
        col("peak.event_time").alias("peak_time"),
        "min_pressure",
        wind_severity(col("peak_wind_speed")).alias("wind_severity"),
    )


def summarize_episode_prices(ticks: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return each market's first, last, minimum and maximum price during each episode.

    Episodes are exploded into the windows they overlap, which turns the range join into an equi-join. Ticks are
    pre-aggregated per window before the join, except in an episode's first and last windows, which it only
    partially covers.
    """
    window_bounds = floor_to_window("episode_start"), floor_to_window("episode_end")
    episode_windows = episodes.select(
        *EPISODE_KEY,
        explode(sequence(*window_bounds, lit(WINDOW_SECONDS))).alias("window_ts")
    )
    episode_windows = MaterializedLookup(
        episode_windows.withColumn("is_edge", col("window_ts").isin(*window_bounds))
    )
    windowed_ticks = usable_ticks(ticks).withColumn(
        "window_ts", floor_to_window("event_time")
    )
    aggregations = (
        count("*").alias("ticks"),
        F.min("yes_price").alias("least"),
        F.max("yes_price").alias("most"),
    )

    matched_ticks = episode_windows.join(windowed_ticks, ["window_ts"], "semi")
    window_stats = episode_windows.join(
        aggregate_partial_endpoints(
            matched_ticks, ["window_ts", "market_id"], *aggregations
        ),
        ["window_ts"],
    )
    edge_ticks = episode_windows.join(windowed_ticks, ["window_ts"]).where(
        "is_edge AND event_time BETWEEN episode_start AND episode_end"
    )
    return (
        aggregate_partial_endpoints(
            edge_ticks, [*EPISODE_KEY, "market_id"], *aggregations
        )
        .unionByName(window_stats.where("NOT is_edge").drop("window_ts", "is_edge"))
        .groupBy(*EPISODE_KEY, "market_id")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.min("first")["yes_price"].alias("first_price"),
            F.max("last")["yes_price"].alias("last_price"),
            F.min("least").alias("min_price"),
            F.max("most").alias("max_price"),
        )
    )


def daily_wind_distribution(silver_weather: DataFrame) -> DataFrame:
    """Aggregate readings by location, UTC day and wind class, with each class's daily share and pressure anomaly."""
    day_total = F.sum("reading_count").over(
        Window.partitionBy("location_id", "event_date")
    )
    severity_stats = (
        filter_valid_readings(silver_weather)
        .groupBy(
            "location_id", utc_date("event_time").alias("event_date"), "wind_severity"
        )
        .agg(
            count("*").alias("reading_count"),
            count_if(col("wind_speed").isNull()).alias("unknown_wind_count"),
            F.max("wind_gust").alias("max_wind_gust"),
            F.min("pressure_anomaly").alias("min_anomaly"),
            avg("pressure_anomaly").alias("avg_anomaly"),
        )
    )
    return severity_stats.select(
        "location_id",
        "event_date",
        "wind_severity",
        "reading_count",
        "unknown_wind_count",
        (col("reading_count") / day_total).alias("day_share"),
        "max_wind_gust",
        "min_anomaly",
        "avg_anomaly",
    )


def with_weather_extremes(prices: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the minimum pressure and maximum wind speed across all locations to each price window."""

    def argmin_location(value: Column) -> Column:
        return F.min(when(value.isNotNull(), struct(value, "location_id")))[
            "location_id"
        ]

    extremes = (
        by_window(filter_valid_readings(readings), "location_id")
        .agg(
            F.min("pressure_sea_level").alias("pressure"),
            F.max("wind_speed").alias("wind"),
        )
        .groupBy("window_ts")
        .agg(
            count("*").alias("location_count"),
            F.min("pressure").alias("min_pressure"),
            argmin_location(col("pressure")).alias("min_pressure_location"),
            F.max("wind").alias("max_wind_speed"),
            argmin_location(-col("wind")).alias("max_wind_location"),
        )
    )
    return (
        join_on_window(prices, extremes, how="left")
        .select("market_id", "window_ts", "avg_yes_price", *extremes.columns[1:])
        .fillna({"location_count": 0})
    )


@job
def gale_episodes(
    spark: SparkSession, data_dir: str, gap_seconds: int = GALE_GAP_SECONDS
) -> DataFrame:
    """List the gale episodes at each location.

    An episode is a sequence of readings at or above gale force, at most ``gap_seconds`` apart. Each row includes the
    peak wind speed, the time it was first reached, the minimum pressure and the wind class.
    """
    return find_gale_episodes(Landing(spark, data_dir).readings, gap_seconds)


@job
def prices_during_gales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each market's prices during each gale episode.

    Returns the first, last, minimum and maximum price of the ticks between the episode's first and last readings,
    inclusive.
    """
    landing = Landing(spark, data_dir)
    return summarize_episode_prices(landing.ticks, find_gale_episodes(landing.readings))


@job
def daily_wind_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings by location, UTC day and wind class.

    Each row includes the class's share of the day's readings, maximum gust and pressure anomaly. Readings with a
    null wind speed are classified as calm and also counted separately.
    """
    return daily_wind_distribution(enrich_weather(Landing(spark, data_dir).readings))


@job
def market_worst_weather_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each market's price windows to the weather extremes across all locations.

    A storm can make landfall anywhere, so each price window gets the overall minimum pressure and maximum wind speed,
    along with their locations. Windows without weather data are retained.
    """
    landing = Landing(spark, data_dir)
    return with_weather_extremes(price_windows(landing.ticks), landing.readings)
