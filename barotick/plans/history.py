"""End-to-end backfill: load historical data into bronze, then rebuild silver, gold moves and the snapshots."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when, zeroifnull

from barotick.catalog import job
from barotick.operators.enrich import filter_valid_readings
from barotick.operators.series import by_window, price_windows, weather_windows
from barotick.plans.backfill import (
    append_price_history,
    append_readings,
    parse_weather_archive,
    decode_json_lines,
)
from barotick.plans.gold import rebuild_moves
from barotick.plans.silver import rebuild_silver
from barotick.schemas import PRICE_FEED, SERIES_KEY, WEATHER_FEED
from barotick.session import run_concurrently, ensure_min_partitions
from barotick.sources.lake import (
    BRONZE_TICKS,
    BRONZE_WEATHER,
    GOLD_MOVES,
    PRICE_SNAPSHOT,
    SILVER_TICKS,
    SILVER_WEATHER,
    WEATHER_SNAPSHOT,
    Lake,
)
from barotick.sources.landing import Landing
from barotick.sources.loads import Load

log = logging.getLogger(__name__)


def run_backfill(lake: Lake, landing: Landing, load_name: str) -> dict[str, int]:
    """Append the three historical sources to bronze, rebuild downstream tables, and return rows added per source.

    Each source is loaded once per ``load_name`` and downstream tables are fully overwritten, so the same call can
    be retried after a failure at any layer.
    """
    ticks = lake.journal(BRONZE_TICKS)
    weather = lake.journal(BRONZE_WEATHER)
    prices = landing.read("price_history")
    markets = landing.read("markets")
    archive_readings = parse_weather_archive(
        ensure_min_partitions(landing.read("weather_archive"))
    )
    backfill_readings = decode_json_lines(landing.read("weather_backfill"), "json_line")
    append_tasks = {
        "price_history": lambda: append_price_history(
            prices, markets, ticks, Load(f"{load_name}/price_history")
        ),
        "weather_archive": lambda: append_readings(
            archive_readings, weather, Load(f"{load_name}/weather_archive")
        ),
        "weather_backfill": lambda: append_readings(
            backfill_readings, weather, Load(f"{load_name}/weather_backfill")
        ),
    }
    counts = dict(
        zip(append_tasks, run_concurrently(lake.spark, *append_tasks.values()))
    )
    for source, count in counts.items():
        log.info("%s: %d rows appended", source, count)

    rebuild_silver(lake, ticks.read(), weather.read())
    price_aggs = avg("yes_price").alias("avg_yes_price"), F.count("*").alias(
        "tick_count"
    )
    price_series = by_window(lake.table(SILVER_TICKS).read(), "market_id").agg(
        *price_aggs
    )
    run_concurrently(
        lake.spark,
        lambda: rebuild_moves(lake),
        lambda: lake.table(PRICE_SNAPSHOT).overwrite(price_series),
        lambda: lake.table(WEATHER_SNAPSHOT).overwrite(
            weather_windows(lake.table(SILVER_WEATHER).read())
        ),
    )
    return counts


def compute_backfill_impact(
    lake: Lake, live_ticks: DataFrame, live_readings: DataFrame
) -> DataFrame:
    """Return each snapshot row's mean, move count, and silver row counts with and without the backfill."""

    def select_metric(df: DataFrame, feed: str, column: str, alias: str) -> DataFrame:
        series_column = "market_id" if feed == PRICE_FEED else "location_id"
        return df.select(lit(feed), series_column, "window_ts", column).toDF(
            *SERIES_KEY, "window_ts", alias
        )

    def count_readings(readings: DataFrame, alias: str) -> DataFrame:
        return select_metric(
            by_window(filter_valid_readings(readings), "location_id").count(),
            WEATHER_FEED,
            "count",
            alias,
        )

    prices = lake.table(PRICE_SNAPSHOT).read()
    moves = by_window(lake.table(GOLD_MOVES).read(), "market_id").count()
    metrics = select_metric(prices, PRICE_FEED, "avg_yes_price", "avg_value")
    for metric_df in (
        select_metric(prices, PRICE_FEED, "tick_count", "row_count"),
        select_metric(
            price_windows(live_ticks), PRICE_FEED, "tick_count", "rows_before"
        ),
        select_metric(moves, PRICE_FEED, "count", "move_count"),
        select_metric(
            lake.table(WEATHER_SNAPSHOT).read(),
            WEATHER_FEED,
            "avg_pressure",
            "avg_value",
        ),
        count_readings(lake.table(SILVER_WEATHER).read(), "row_count"),
        count_readings(live_readings, "rows_before"),
    ):
        metrics = metrics.unionByName(metric_df, allowMissingColumns=True)
    return metrics.groupBy(*SERIES_KEY, "window_ts").agg(
        F.max("avg_value").alias("avg_value"),
        F.max("row_count").alias("row_count"),
        zeroifnull(F.max("rows_before")).alias("rows_before"),
        when(col("feed") == PRICE_FEED, zeroifnull(F.max("move_count"))).alias(
            "move_count"
        ),
    )


@job
def backfill_end_to_end(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    load: str = "history",
) -> DataFrame:
    """Load live and historical data into a lake, and rebuild silver, gold moves and the snapshots.

    Historical rows are treated like live rows, including overlaps. Reruns with the same ``load`` are idempotent.
    Returns each snapshot row with its move count and its silver row counts with and without the backfill.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    null_source_ids = {"message_id": lit(None), "request_id": lit(None)}
    live_load = Load(f"{load}/live")
    run_concurrently(
        spark,
        lambda: lake.journal(BRONZE_TICKS).append(
            landing.ticks.withColumns(null_source_ids), live_load
        ),
        lambda: lake.journal(BRONZE_WEATHER).append(
            landing.readings.withColumns(null_source_ids), live_load
        ),
    )
    run_backfill(lake, landing, load)
    return compute_backfill_impact(lake, landing.ticks, landing.readings)
