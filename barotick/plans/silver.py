"""Batch jobs for the silver layer: full rebuilds and latest-value queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from barotick.catalog import job
from barotick.functions.weather import wind_severity
from barotick.operators.enrich import (
    enrich_weather,
    latest_prices,
    price_changes,
    filter_valid_readings,
)
from barotick.session import run_concurrently
from barotick.sources.lake import SILVER_TICKS, SILVER_WEATHER, Lake
from barotick.sources.landing import Landing


def rebuild_silver(lake: Lake, ticks: DataFrame, readings: DataFrame) -> dict[str, int]:
    """Overwrite both silver tables from bronze rows, and return their row counts."""
    counts = run_concurrently(
        lake.spark,
        lambda: lake.table(SILVER_TICKS).overwrite(price_changes(ticks)),
        lambda: lake.table(SILVER_WEATHER).overwrite(enrich_weather(readings)),
    )
    return dict(zip((SILVER_TICKS.name, SILVER_WEATHER.name), counts))


def last_known_weather(readings: DataFrame) -> DataFrame:
    """Return each location's last reading time and its latest non-null wind and pressure with their timestamps.

    Measures have low cardinality, so a hash aggregate finds each value's latest time and only those rows are sorted.
    """

    def latest_non_null(measure: str) -> Column:
        has_value = (col("measure") == measure) & col("value").isNotNull()
        return F.max(when(has_value, struct("event_time", col("value").alias(measure))))

    measures = ["wind_speed", "pressure_sea_level"]
    return (
        filter_valid_readings(readings)
        .unpivot(["location_id", "event_time"], measures, "measure", "value")
        .groupBy("location_id", "measure", "value")
        .agg(F.max("event_time").alias("event_time"))
        .groupBy("location_id")
        .agg(
            F.max("event_time").alias("last_seen"),
            latest_non_null("wind_speed").alias("wind"),
            latest_non_null("pressure_sea_level").alias("pressure"),
        )
        .select(
            "location_id",
            "last_seen",
            col("wind.event_time").alias("wind_time"),
            "wind.wind_speed",
            wind_severity(col("wind.wind_speed")).alias("wind_severity"),
            col("pressure.event_time").alias("pressure_time"),
            "pressure.pressure_sea_level",
        )
    )


@job
def silver_price_changes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the silver ticks from all bronze data, regardless of arrival order.

    Every tick except a market's first gets its previous price in event-time order, the change rounded to 4 decimals,
    the percent change rounded to 2 (null if the previous price is 0) and the direction.
    """
    silver = Lake.at(spark, lake_root).table(SILVER_TICKS)
    silver.overwrite(price_changes(Landing(spark, data_dir).ticks))
    return silver.read()


@job
def latest_price_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each market, as it would appear in silver.

    Ticks are ordered by event time, not arrival time, and ties resolve to the highest price. Markets with a single
    tick are excluded because they have no silver row.
    """
    return (
        latest_prices(Landing(spark, data_dir).ticks)
        .where(col("tick_count") > 1)
        .drop("tick_count")
    )


@job
def latest_weather_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known wind speed and pressure for each location.

    A measure may be null in the latest readings, so each one includes the time it was last reported.
    """
    return last_known_weather(Landing(spark, data_dir).readings)
