"""Staging views over the silver directories, and the two marts built from them."""

import threading

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    timestamp_seconds,
    try_divide,
    when,
)

from barotick.catalog import job
from barotick.functions.numbers import IncrementalMean
from barotick.functions.times import round_to_window, floor_to_window
from barotick.operators.endpoints import aggregate_partial_endpoints
from barotick.operators.enrich import (
    enrich_weather,
    filter_not_null,
    price_changes,
    significant_moves,
    filter_valid_readings,
    usable_ticks,
)
from barotick.operators.joins import join_on_window
from barotick.operators.series import (
    SIGNAL_MEASURES,
    repartition_by_market,
    weather_means,
)
from barotick.plans.silver import rebuild_silver
from barotick.sources.lake import (
    MART_LEAD_LAG,
    MART_SIGNAL_ACCURACY,
    SILVER_TICKS,
    SILVER_WEATHER,
    Lake,
)
from barotick.sources.landing import Landing
from barotick.sources.trees import read_tree

TICKS_VIEW = "staging_ticks"
WEATHER_VIEW = "staging_weather"

MOVE_KEY = ("market_id", "price_direction")
MOVE_SIZE_MEAN = IncrementalMean("abs_change_pct", 2)

# Temp views are session-scoped, and threads working on different lakes may share a session.
_view_lock = threading.Lock()


def stage_ticks(
    spark: SparkSession, path: str, view_name: str = TICKS_VIEW
) -> DataFrame:
    """Register the tick staging view over a directory tree of silver files."""
    return _register_temp_view(read_tree(spark, path, SILVER_TICKS), view_name)


def stage_weather(
    spark: SparkSession, path: str, view_name: str = WEATHER_VIEW
) -> DataFrame:
    """Register the weather staging view over a directory tree of silver files."""
    silver = read_tree(spark, path, SILVER_WEATHER).drop(
        "wind_direction", "weather_code"
    )
    return _register_temp_view(
        silver.withColumnRenamed("precipitation_probability", "precip_probability"),
        view_name,
    )


def _register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    with _view_lock:
        df.createOrReplaceTempView(view_name)
        return df.sparkSession.table(view_name)


def lead_lag_windows(staged_ticks: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Join unrounded price and weather means on the *nearest* half hour. Gold rounds timestamps down instead."""
    window = round_to_window("event_time").alias("window_ts")
    prices = (
        filter_not_null(staged_ticks, "event_time")
        .groupBy(window, "market_id")
        .agg(
            avg("yes_price").alias("avg_yes_price"),
            avg("price_change_pct").alias("avg_price_change_pct"),
            count("*").alias("tick_count"),
        )
    )
    readings = filter_valid_readings(staged_weather).withColumnRenamed(
        "precip_probability", "precipitation_probability"
    )
    weather = readings.groupBy(window, "location_id").agg(
        *weather_means(SIGNAL_MEASURES)
    )
    return join_on_window(repartition_by_market(prices), weather).withColumn(
        "window_start", timestamp_seconds("window_ts")
    )


def move_distribution(moves: DataFrame) -> DataFrame:
    """Aggregate the count, size and price range of ``moves`` per market and direction, keeping the mean's totals."""
    return _summarize_moves(
        moves, MOVE_SIZE_MEAN.totals(), "abs_change_pct", "yes_price", "yes_price"
    )


def combine_move_distributions(distributions: DataFrame) -> DataFrame:
    """Merge several ``move_distribution`` results into one."""
    min_max_columns = ("max_abs_change_pct", "min_price_observed", "max_price_observed")
    return _summarize_moves(
        distributions, MOVE_SIZE_MEAN.merged_totals(), *min_max_columns
    )


def _summarize_moves(
    df: DataFrame,
    totals: list[Column],
    size_column: str,
    min_price_column: str,
    max_price_column: str,
) -> DataFrame:
    return (
        df.groupBy(*MOVE_KEY)
        .agg(
            *totals,
            F.max(size_column).alias("max_abs_change_pct"),
            F.round(F.min(min_price_column), 4).alias("min_price_observed"),
            F.round(F.max(max_price_column), 4).alias("max_price_observed"),
        )
        .withColumns(
            {
                "move_count": MOVE_SIZE_MEAN.count,
                "avg_abs_change_pct": MOVE_SIZE_MEAN.value(),
            }
        )
    )


def rebuild_lead_lag(lake: Lake) -> int:
    """Overwrite the lead/lag mart from the staging views, and return its row count."""
    ticks = stage_ticks(lake.spark, lake.path(SILVER_TICKS.name))
    weather = stage_weather(lake.spark, lake.path(SILVER_WEATHER.name))
    return lake.table(MART_LEAD_LAG).overwrite(lead_lag_windows(ticks, weather))


def rebuild_signal_accuracy(lake: Lake) -> int:
    """Overwrite the signal accuracy mart from the tick staging view, and return its row count."""
    ticks = stage_ticks(lake.spark, lake.path(SILVER_TICKS.name))
    return lake.table(MART_SIGNAL_ACCURACY).overwrite(
        move_distribution(significant_moves(ticks))
    )


def compare_window_rules(ticks: DataFrame) -> DataFrame:
    """Compare the silver ticks assigned to each market and window under the gold and mart windowing rules.

    Ticks are aggregated once per market and (gold window, mart window) pair; each bucket then contributes to both.
    """
    mean = IncrementalMean("yes_price")
    gold_window = col("gold_window")
    mart_window = col("mart_window")
    has_opening_tick = col("first_tick") == F.min("first_tick").over(
        Window.partitionBy("market_id")
    )
    window_columns = floor_to_window("event_time").alias(
        "gold_window"
    ), round_to_window("event_time").alias("mart_window")
    buckets = (
        aggregate_partial_endpoints(
            usable_ticks(ticks), [*window_columns, "market_id"], *mean.totals()
        )
        .groupBy(gold_window, mart_window, "market_id")
        .agg(*mean.merged_totals(), F.min("first").alias("first_tick"))
        .withColumn("left_out", when(has_opening_tick, col("first_tick.yes_price")))
        .withColumns(mean.without(col("left_out")))
        .where(mean.count > 0)
        .select(
            "market_id",
            gold_window,
            mart_window,
            mean.count.alias("ticks"),
            mean.value().alias("price"),
        )
        .withColumn(
            "window_ts", explode(array_distinct(array(gold_window, mart_window)))
        )
    )
    in_gold = gold_window == col("window_ts")
    in_mart = mart_window == col("window_ts")

    def count_ticks(condition: Column) -> Column:
        return F.sum(when(condition, col("ticks")).otherwise(0))

    def compute_mean_price(condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, col("ticks") * col("price"))), count_ticks(condition)
        )

    return buckets.groupBy("market_id", "window_ts").agg(
        count_ticks(in_gold).alias("gold_ticks"),
        count_ticks(in_mart).alias("mart_ticks"),
        count_ticks(in_gold & in_mart).alias("shared_ticks"),
        compute_mean_price(in_gold).alias("gold_price"),
        compute_mean_price(in_mart).alias("mart_price"),
    )


@job
def staging_ticks(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the silver ticks table, and register the ``staging_ticks`` view over its directory tree.

    The marts read silver ticks only through this view, which includes each current file once without copying data.
    """
    silver = Lake.at(spark, lake_root).table(SILVER_TICKS)
    silver.overwrite(price_changes(Landing(spark, data_dir).ticks))
    return stage_ticks(spark, silver.path)


@job
def staging_weather(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the silver weather table, and register the ``staging_weather`` view over its directory tree.

    The view selects and renames the columns that the marts use, without copying data.
    """
    silver = Lake.at(spark, lake_root).table(SILVER_WEATHER)
    silver.overwrite(enrich_weather(Landing(spark, data_dir).readings))
    return stage_weather(spark, silver.path)


@job
def mart_lead_lag(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the mart of unrounded price and weather means per half hour, market and location.

    Unlike gold, the mart assigns rows to the *nearest* half hour and includes the mean percent change.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    rebuild_silver(lake, landing.ticks, landing.readings)
    rebuild_lead_lag(lake)
    return lake.table(MART_LEAD_LAG).read()


@job
def mart_signal_accuracy(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the mart of significant moves, with one row per market and direction.

    Each row holds the move count, the mean and maximum move size, and the range of post-move prices. The result is
    sorted by move count, descending.
    """
    lake = Lake.at(spark, lake_root)
    lake.table(SILVER_TICKS).overwrite(price_changes(Landing(spark, data_dir).ticks))
    rebuild_signal_accuracy(lake)
    return (
        lake.table(MART_SIGNAL_ACCURACY).read().orderBy(desc("move_count"), *MOVE_KEY)
    )


@job
def window_rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the different prices that gold and the mart report for the same half hour.

    Gold rounds a tick's timestamp down, while the mart rounds it to the nearest half hour. Returns the tick count
    and mean price under each rule, and the number of shared ticks, per market and window.
    """
    return compare_window_rules(Landing(spark, data_dir).ticks)
