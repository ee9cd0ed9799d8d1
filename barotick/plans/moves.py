"""Significant price move analysis: magnitudes, bursts, and associated weather conditions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from barotick.catalog import job
from barotick.defaults import MOVE_THRESHOLD_PCT
from barotick.functions.stats import NOISE
from barotick.functions.times import (
    HOUR_SECONDS,
    WINDOW_SECONDS,
    shift,
    utc_date,
    floor_to_window,
)
from barotick.functions.weather import wind_severity
from barotick.operators.asof import join_latest
from barotick.operators.drift import drift_moves
from barotick.operators.enrich import (
    EVENT_ORDER,
    filter_not_null,
    is_move,
    price_changes,
    price_moves,
    filter_valid_readings,
    usable_ticks,
)
from barotick.operators.joins import join_on_window, size_aware_join
from barotick.operators.ordered import with_preceding_max
from barotick.operators.series import (
    PAIR_KEY,
    repartition_by_market,
    by_window,
    pressure_series,
    value_at_offset,
    weather_windows,
)
from barotick.operators.sessions import sessionize
from barotick.sources.landing import Landing
from barotick.sources.scratch import materialize

# Exclusive lower bounds, in percent. Each band extends up to and including the next bound.
MAGNITUDE_BANDS = (5, 10, 20, 50, 100)
DAILY_TOP_N = 10
BURST_GAP_SECONDS = WINDOW_SECONDS
HIT_HORIZON_WINDOWS = 6
WEATHER_MAX_AGE_SECONDS = HOUR_SECONDS
REVERSAL_HORIZON_SECONDS = WINDOW_SECONDS

SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx: the rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000


def select_move_events(moves: DataFrame) -> DataFrame:
    """Select the key and price columns of each move for joining with other events."""
    return moves.select(
        "market_id",
        col("event_time").alias("move_time"),
        "yes_price",
        "price_change_pct",
    )


def magnitude_bands(moves: DataFrame) -> DataFrame:
    """Compute move counts and shares by direction and magnitude band, per market and overall (null ``market_id``)."""
    band = greatest(
        *[when(col("abs_change_pct") > bound, bound) for bound in MAGNITUDE_BANDS]
    )
    group_cols = ["market_id", "price_direction", "band_from"]
    return (
        moves.withColumn("band_from", band)
        .groupingSets([group_cols, group_cols[1:]], *group_cols)
        .agg(count("*").alias("move_count"))
        .withColumn(
            "move_share",
            col("move_count")
            / F.sum("move_count").over(Window.partitionBy("market_id")),
        )
    )


def top_moves_per_day(moves: DataFrame, top: int = DAILY_TOP_N) -> DataFrame:
    """Return the ``top`` largest moves per UTC day. Spark also applies the rank limit before the shuffle."""
    rank_window = Window.partitionBy("move_date").orderBy(
        desc("abs_change_pct"), "event_time", "market_id", "yes_price"
    )
    return (
        moves.withColumn("move_date", utc_date("event_time"))
        .withColumn("move_rank", row_number().over(rank_window))
        .where(col("move_rank") <= top)
        .select(
            "move_date",
            "move_rank",
            "market_id",
            "event_time",
            "yes_price",
            "price_change_pct",
        )
    )


def find_bursts(moves: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Sessionize each market's moves into bursts, with at most ``gap_seconds`` between consecutive moves."""
    move = struct(*EVENT_ORDER, "prev_price")
    aggregations = {
        "move_count": (F.sum, lit(1)),
        "first": (F.min, move),
        "last": (F.max, move),
        "max_abs_change_pct": (F.max, col("abs_change_pct")),
    }
    return sessionize(moves, "market_id", gap_seconds, aggregations).select(
        "market_id",
        col("session_start").alias("burst_start"),
        col("session_end").alias("burst_end"),
        "move_count",
        col("first.prev_price").alias("price_before"),
        col("last.yes_price").alias("price_after"),
        "max_abs_change_pct",
    )


def with_later_price(
    moves: DataFrame, ticks: DataFrame, horizon_seconds: int = REVERSAL_HORIZON_SECONDS
) -> DataFrame:
    """Add the price as of ``horizon_seconds`` after each move, and the fraction of the move retained.

    The as-of lookup unions the time-shifted moves with their market's ticks, sorting ticks first on equal timestamps.
    The added columns are null if the market has no new tick within the horizon, or if the tick data ends before it.
    """
    moves = materialize(
        moves.select(
            "market_id", col("event_time").alias("move_time"), "yes_price", "prev_price"
        )
    )
    shifted_moves = moves.withColumn("event_time", shift("move_time", horizon_seconds))
    quotes = usable_ticks(ticks).select(
        "market_id", "event_time", struct(*EVENT_ORDER).alias("quote")
    )
    timeline = quotes.unionByName(shifted_moves, allowMissingColumns=True).withColumn(
        "is_move", col("quote").isNull()
    )
    max_event_time = usable_ticks(ticks).agg(F.max("event_time")).scalar()
    is_observed = (col("standing.event_time") > col("move_time")) & (
        col("event_time") <= max_event_time
    )
    later_price = col("standing.yes_price")
    prev_price = col("prev_price")
    return (
        with_preceding_max(
            timeline, ["market_id"], ["event_time", "is_move"], col("quote"), "standing"
        )
        .where("is_move")
        .withColumn("standing", when(is_observed, col("standing")))
        .select(
            *moves.columns,
            col("standing.event_time").alias("later_time"),
            later_price.alias("later_price"),
            try_divide(later_price - prev_price, col("yes_price") - prev_price).alias(
                "retained_share"
            ),
        )
    )


def size_quantiles(changes: DataFrame) -> DataFrame:
    """Estimate quantiles of the non-zero absolute percent changes, per market and overall (null ``market_id``)."""
    quantiles = percentile_approx(
        F.abs("price_change_pct"), list(SIZE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        changes.where(col("price_change_pct") != 0)
        .rollup("market_id")
        .agg(
            count("*").alias("change_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(SIZE_QUANTILES)],
        )
    )


def with_weather_asof(
    moves: DataFrame,
    readings: DataFrame,
    max_age_seconds: int = WEATHER_MAX_AGE_SECONDS,
) -> DataFrame:
    """As-of join each move to the latest reading per location. An unmatched move keeps one row with null weather."""
    move_events = materialize(select_move_events(moves))
    valid_readings = filter_valid_readings(readings).select(
        "location_id",
        col("event_time").alias("reading_time"),
        "pressure_sea_level",
        "wind_speed",
    )
    matched = join_latest(
        move_events,
        "move_time",
        valid_readings,
        "location_id",
        "reading_time",
        max_age_seconds,
    )
    return matched.unionByName(
        _moves_without_recent_reading(move_events, valid_readings, max_age_seconds),
        allowMissingColumns=True,
    )


def _moves_without_recent_reading(
    move_events: DataFrame, readings: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Return the moves with no reading from any location in the preceding ``max_age_seconds``, inclusive.

    With time buckets of that length, only the first reading in a move's bucket and the last reading in the previous
    bucket need to be checked.
    """
    bucket_seconds = max(max_age_seconds, 1)
    move_time = col("move_time")
    buckets = readings.groupBy(
        floor_to_window("reading_time", bucket_seconds).alias("cell")
    )
    buckets = buckets.agg(
        F.min("reading_time").alias("first"), F.max("reading_time").alias("last")
    )
    candidates = (
        buckets.select("cell", "first")
        .union(buckets.select(col("cell") + bucket_seconds, "last"))
        .toDF("cell", "time")
    )
    candidates = candidates.groupBy("cell").agg(
        F.min("time").alias("earlier"), F.max("time").alias("later")
    )
    earlier_in_range, later_in_range = (
        col(name).between(shift(move_time, -max_age_seconds), move_time)
        for name in ("earlier", "later")
    )
    joined = size_aware_join(
        move_events.withColumn("cell", floor_to_window(move_time, bucket_seconds)),
        candidates,
        ["cell"],
        "left",
    )
    return joined.where(~(earlier_in_range | later_in_range).eqNullSafe(True)).select(
        *move_events.columns
    )


def hit_rates(
    moves: DataFrame, weather: DataFrame, horizon_windows: int = HIT_HORIZON_WINDOWS
) -> DataFrame:
    """Compute how often pressure is lower ``horizon_windows`` after a price rise, or higher after a price drop."""
    direction = col("price_direction")
    trend = col("trend")
    move_counts = by_window(
        moves.where(direction != "FLAT"), "market_id", "price_direction"
    ).count()
    later_pressure = value_at_offset("location_id", "avg_pressure", horizon_windows)
    trends = filter_not_null(
        pressure_series(weather).withColumn(
            "trend", later_pressure - col("avg_pressure")
        ),
        "trend",
    )
    is_hit = when(direction == "UP", -trend).otherwise(trend) > NOISE
    return (
        join_on_window(repartition_by_market(move_counts), trends)
        .groupBy(*PAIR_KEY, direction)
        .agg(
            F.sum("count").alias("scored_moves"),
            F.sum(when(is_hit, col("count")).otherwise(0)).alias("hits"),
        )
        .withColumn("hit_rate", col("hits") / col("scored_moves"))
    )


def move_rates_by_wind(changes: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the fraction of ticks that are moves, per market, location and severity of the window's peak wind."""
    activity = by_window(changes, "market_id").agg(
        count("*").alias("ticks"), count_if(is_move()).alias("moves")
    )
    severity = wind_severity(F.max("wind_speed")).alias("wind_severity")
    severity_by_window = by_window(filter_valid_readings(readings), "location_id").agg(
        severity
    )
    return (
        join_on_window(repartition_by_market(activity), severity_by_window)
        .groupBy(*PAIR_KEY, "wind_severity")
        .agg(
            count("*").alias("window_count"),
            F.sum("ticks").alias("tick_count"),
            F.sum("moves").alias("move_count"),
        )
        .withColumn("move_rate", col("move_count") / col("tick_count"))
    )


@job
def move_magnitude_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count significant moves by magnitude band and direction.

    The bands have exclusive lower bounds of 5, 10, 20, 50 and 100 percent. Shares sum to 1 for each market and for
    the all-market totals, which have a null ``market_id``.
    """
    return magnitude_bands(price_moves(Landing(spark, data_dir).ticks))


@job
def top_daily_moves(
    spark: SparkSession, data_dir: str, top: int = DAILY_TOP_N
) -> DataFrame:
    """Rank the largest significant moves of each UTC day, across all markets.

    Ties are broken by event time, market and price, so ranks are unique within a day.
    """
    return top_moves_per_day(price_moves(Landing(spark, data_dir).ticks), top)


@job
def move_bursts(
    spark: SparkSession, data_dir: str, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionize each market's significant moves into repricing bursts.

    Consecutive moves at most ``gap_seconds`` apart belong to the same burst. Each row includes the prices before and
    after the burst and the magnitude of its largest move.
    """
    return find_bursts(price_moves(Landing(spark, data_dir).ticks), gap_seconds)


@job
def move_reversals(
    spark: SparkSession, data_dir: str, horizon_seconds: int = REVERSAL_HORIZON_SECONDS
) -> DataFrame:
    """Distinguish sustained moves from bad quotes and spikes, which carry no weather signal.

    Each significant move is matched to the quote as of ``horizon_seconds`` later. ``retained_share`` is 1 if the
    move held, 0 if it fully reverted, and above 1 if the price continued in the same direction. Both it and the quote
    are null if the market has no new tick within the horizon or the data ends before the horizon.
    """
    ticks = Landing(spark, data_dir).ticks
    return with_later_price(price_moves(ticks), ticks, horizon_seconds)


@job
def approx_move_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of price change magnitude to put the 5 percent threshold in context.

    Returns the median, 90th and 99th percentiles of the non-zero absolute percent changes, per market and overall
    (null ``market_id``). Each estimate is an observed value with a rank error of at most 0.1 percent.
    """
    return size_quantiles(price_changes(Landing(spark, data_dir).ticks))


@job
def cumulative_drift_moves(
    spark: SparkSession, data_dir: str, threshold: float = MOVE_THRESHOLD_PCT
) -> DataFrame:
    """Detect cumulative price drift that tick-to-tick comparisons miss.

    Each market's first positive price is its initial anchor. Whenever a tick deviates from the anchor by more than
    ``threshold`` percent, it emits a row and becomes the new anchor.
    """
    return drift_moves(Landing(spark, data_dir).ticks, threshold)


@job
def moves_with_prevailing_weather(
    spark: SparkSession, data_dir: str, max_age_seconds: int = WEATHER_MAX_AGE_SECONDS
) -> DataFrame:
    """Enrich each significant move with the weather available to traders at the time.

    Each move is joined to the latest reading per location within the preceding ``max_age_seconds``. An unmatched
    move keeps one row with null weather columns.
    """
    landing = Landing(spark, data_dir)
    return with_weather_asof(
        price_moves(landing.ticks), landing.readings, max_age_seconds
    )


@job
def move_hit_rate(
    spark: SparkSession, data_dir: str, horizon_windows: int = HIT_HORIZON_WINDOWS
) -> DataFrame:
    """Score each market's moves as a forecast of pressure at each location.

    Storms lower the pressure, so a price rise is a hit if pressure is lower ``horizon_windows`` later (three hours
    by default), and a price drop is a hit if it is higher. Flat moves are not scored.
    """
    landing = Landing(spark, data_dir)
    return hit_rates(
        price_moves(landing.ticks), weather_windows(landing.readings), horizon_windows
    )


@job
def move_rate_by_wind_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the rate of significant moves varies with wind severity.

    Windows are classified by each location's maximum wind speed. Returns the fraction of ticks that are significant
    moves, per market, location and severity.
    """
    landing = Landing(spark, data_dir)
    return move_rates_by_wind(price_changes(landing.ticks), landing.readings)
