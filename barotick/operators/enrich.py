"""Row-level transformations shared by all layers: price changes, moves and forecast changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from barotick.defaults import CHANGE_THRESHOLD_HPA, MOVE_THRESHOLD_PCT
from barotick.functions.numbers import label_sign, percent_change, round_half_away
from barotick.functions.weather import pressure_anomaly, wind_severity
from barotick.operators.endpoints import aggregate_partial_endpoints
from barotick.operators.ordered import with_previous

# Sort orders for a market's ticks. Price is the final tiebreaker, which keeps results deterministic.
EVENT_ORDER = ("event_time", "yes_price")
ARRIVAL_ORDER = ("ingested_at", "event_time", "yes_price")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def usable_ticks(ticks: DataFrame, *more_columns: str) -> DataFrame:
    """Select time, market, price and ``more_columns``, dropping ticks with a null time, market or price."""
    required_columns = ("event_time", "market_id", "yes_price")
    return filter_not_null(ticks, *required_columns).select(
        *required_columns, *more_columns
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null location and event time."""
    return filter_not_null(readings, "location_id", "event_time")


def split_by_ingestion_time(
    df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split bronze rows into those ingested before ``cutoff`` and those ingested at or after it."""
    is_before_cutoff = col("ingested_at") < lit(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def with_price_change(ticks: DataFrame) -> DataFrame:
    """Keep the ticks that have a ``prev_price``, and add the change, percent change and direction."""
    price, prev_price, change, change_pct = map(
        col, ("yes_price", "prev_price", "price_change", "price_change_pct")
    )
    return (
        filter_not_null(ticks, "prev_price")
        .withColumns(
            {
                "price_change": price - prev_price,
                "price_change_pct": percent_change(price, prev_price),
            }
        )
        .withColumns(
            {
                "price_change": round_half_away(change, 4),
                "price_change_pct": round_half_away(change_pct, 2),
            }
        )
        .withColumn("price_direction", label_sign(change, "UP", "DOWN", "FLAT"))
    )


def compute_ordered_changes(ticks: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Compute tick-to-tick price changes per market, sorted by ``order_by``. Each market's first tick is dropped."""
    return with_price_change(
        with_previous(ticks, ["market_id"], order_by, {"prev_price": "yes_price"})
    )


def price_changes(ticks: DataFrame) -> DataFrame:
    """Transform bronze ticks into silver rows, computing price changes in event-time order."""
    return compute_ordered_changes(usable_ticks(ticks), EVENT_ORDER)


def is_move(threshold: float = MOVE_THRESHOLD_PCT) -> Column:
    """Check whether a silver row is a significant move. Two comparisons allow Parquet pushdown; ``abs`` does not."""
    change_pct = col("price_change_pct")
    return (change_pct > threshold) | (change_pct < -threshold)


def significant_moves(
    changes: DataFrame, threshold: float = MOVE_THRESHOLD_PCT
) -> DataFrame:
    """Keep silver rows whose price changed by more than ``threshold`` percent, and add ``abs_change_pct``."""
    return changes.where(is_move(threshold)).withColumn(
        "abs_change_pct", F.abs("price_change_pct")
    )


def price_moves(ticks: DataFrame, threshold: float = MOVE_THRESHOLD_PCT) -> DataFrame:
    """Compute significant price moves from bronze ticks."""
    return significant_moves(price_changes(ticks), threshold)


def enrich_weather(readings: DataFrame) -> DataFrame:
    """Add each reading's wind severity and pressure anomaly."""
    return readings.withColumns(
        {
            "pressure_anomaly": pressure_anomaly(col("pressure_sea_level")),
            "wind_severity": wind_severity(col("wind_speed")),
        }
    )


def with_pressure_change(
    readings: DataFrame, threshold: float = CHANGE_THRESHOLD_HPA
) -> DataFrame:
    """Keep readings that differ from ``prev_pressure`` by more than ``threshold``, and add the change and direction."""
    change = col("pressure_change")
    return (
        readings.withColumn(
            "pressure_change",
            round_half_away(col("pressure_sea_level") - col("prev_pressure"), 2),
        )
        .where(F.abs(change) > threshold)
        .withColumn("change_direction", when(change > 0, "RISE").otherwise("FALL"))
    )


def pressure_changes(
    readings: DataFrame, threshold: float = CHANGE_THRESHOLD_HPA
) -> DataFrame:
    """Return pressure changes exceeding ``threshold`` between a location's consecutive readings in event-time order."""
    columns = ("location_id", "event_time", "pressure_sea_level")
    pressures = filter_not_null(readings, *columns).select(*columns)
    lagged = with_previous(
        pressures, columns[:1], columns[1:], {"prev_pressure": "pressure_sea_level"}
    )
    return with_pressure_change(lagged, threshold)


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each market's latest ``event_time``, its highest price at that time, and its ``tick_count``."""
    return (
        aggregate_partial_endpoints(
            usable_ticks(ticks), ["market_id"], count("*").alias("tick_count")
        )
        .groupBy("market_id")
        .agg(F.max("last").alias("latest"), F.sum("tick_count").alias("tick_count"))
        .select("market_id", "latest.*", "tick_count")
    )
