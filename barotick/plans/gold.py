"""Gold layer: significant price moves, and prices joined with weather in 30-minute windows."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession

from barotick.catalog import job
from barotick.defaults import MOVE_THRESHOLD_PCT
from barotick.functions.numbers import IncrementalMean
from barotick.operators.enrich import (
    price_changes,
    significant_moves,
    filter_valid_readings,
    usable_ticks,
)
from barotick.operators.joins import join_on_window
from barotick.operators.series import (
    MEASURE_COLUMNS,
    repartition_by_time,
    by_window,
    price_means,
)
from barotick.plans.silver import rebuild_silver
from barotick.sources.lake import (
    GOLD_MOVES,
    GOLD_SIGNALS,
    SILVER_TICKS,
    SILVER_WEATHER,
    Lake,
)
from barotick.sources.landing import Landing
from barotick.sources.table import Table

log = logging.getLogger(__name__)

# Decimal places for the means in the signals table.
PRICE_DIGITS = 4
WEATHER_DIGITS = {"wind_speed": 2, "pressure": 2, "humidity": 1, "precip_prob": 1}

PRICE_MEAN = IncrementalMean("yes_price", PRICE_DIGITS)
WEATHER_MEANS = {
    f"avg_{name}": IncrementalMean(MEASURE_COLUMNS[name], digits)
    for name, digits in WEATHER_DIGITS.items()
}
PREVIEW_ROWS = 10


class BuildReport(NamedTuple):
    """A rebuilt table's row count and first rows."""

    row_count: int
    preview: list[Row]


def weather_totals(readings: DataFrame) -> DataFrame:
    """Aggregate the totals used to compute the signals table's weather means, per window and location."""
    totals = [total for mean in WEATHER_MEANS.values() for total in mean.totals()]
    return by_window(filter_valid_readings(readings), "location_id").agg(*totals)


def compute_rounded_weather_means(
    totals: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Compute the signals table's rounded weather means from ``weather_totals`` output."""
    means = [mean.value().alias(name) for name, mean in WEATHER_MEANS.items()]
    return totals.select("window_ts", "location_id", *means, *extra_columns)


def market_weather_signals(
    silver_ticks: DataFrame, silver_weather: DataFrame
) -> DataFrame:
    """Join each market's mean price with each location's weather means, per window.

    The means are rounded before the join fans out the rows.
    """
    totals = by_window(usable_ticks(silver_ticks), "market_id").agg(
        *PRICE_MEAN.totals()
    )
    return join_on_window(
        price_means(repartition_by_time(totals), PRICE_MEAN),
        compute_rounded_weather_means(weather_totals(silver_weather)),
    )


def rebuild_moves(lake: Lake, threshold: float = MOVE_THRESHOLD_PCT) -> BuildReport:
    """Overwrite the gold moves table from the stored silver ticks."""
    moves = significant_moves(lake.table(SILVER_TICKS).read(), threshold)
    return _rebuild(
        lake.table(GOLD_MOVES), moves, ["event_time", "market_id", "yes_price"]
    )


def rebuild_signals(lake: Lake) -> BuildReport:
    """Overwrite the gold signals table from the stored silver tables."""
    signals = market_weather_signals(
        lake.table(SILVER_TICKS).read(), lake.table(SILVER_WEATHER).read()
    )
    return _rebuild(
        lake.table(GOLD_SIGNALS), signals, ["window_ts", "location_id", "market_id"]
    )


def _rebuild(table: Table, df: DataFrame, preview_order: Sequence[str]) -> BuildReport:
    report = BuildReport(
        table.overwrite(df), table.read().orderBy(*preview_order).take(PREVIEW_ROWS)
    )
    log.info(
        "%s: %d rows, starting with\n%s",
        table.spec.name,
        report.row_count,
        "\n".join(map(str, report.preview)),
    )
    return report


@job
def gold_significant_moves(
    spark: SparkSession,
    data_dir: str,
    threshold: float = MOVE_THRESHOLD_PCT,
    lake_root: str | None = None,
) -> DataFrame:
    """Rebuild the gold table of significant moves: silver ticks whose price changed by more than 5 percent.

    The threshold applies to the rounded percent change and is exclusive, so exactly 5 doesn't qualify. A small
    absolute change in a low price can qualify.
    """
    lake = Lake.at(spark, lake_root)
    lake.table(SILVER_TICKS).overwrite(price_changes(Landing(spark, data_dir).ticks))
    rebuild_moves(lake, threshold)
    return lake.table(GOLD_MOVES).read()


@job
def gold_market_weather_signals(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the gold table that joins prices with weather in 30-minute windows.

    The table has one row per window, market and location where both ticks and readings exist. Means are computed
    from decimal sums before rounding, so a rebuild is deterministic regardless of row order.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    rebuild_silver(lake, landing.ticks, landing.readings)
    rebuild_signals(lake)
    return lake.table(GOLD_SIGNALS).read()
