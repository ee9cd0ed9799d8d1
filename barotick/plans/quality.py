"""Data quality reports for the bronze layer: gaps, duplicates, lateness, coverage and cadence."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    timestamp_seconds,
    when,
    zeroifnull,
)

from barotick.catalog import job
from barotick.defaults import LATENESS_SECONDS
from barotick.functions.numbers import IncrementalMean
from barotick.functions.times import (
    MICROS_PER_SECOND,
    WINDOW_SECONDS,
    micros_between,
    utc_date,
    floor_to_window,
)
from barotick.operators.enrich import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    compute_ordered_changes,
    filter_not_null,
    is_move,
    filter_valid_readings,
    usable_ticks,
)
from barotick.operators.joins import join_on_window, size_aware_join
from barotick.operators.ordered import with_preceding_max, with_previous
from barotick.operators.ranks import percentile_position, get_values_at_ranks
from barotick.operators.series import by_window, totals_excluding_first_tick
from barotick.operators.sessions import find_non_empty_windows, find_window_gaps
from barotick.plans.gold import gold_market_weather_signals
from barotick.schemas import PRICE_FEED, SERIES_KEY, WEATHER_FEED
from barotick.session import run_concurrently
from barotick.sources.lake import GOLD_SIGNALS, Lake
from barotick.sources.landing import Landing
from barotick.sources.scratch import materialize

BOTH_FEEDS = "both"
MIN_FLATLINE_WINDOWS = 4
GAP_PERCENTILES = {
    "min_gap_seconds": 0,
    "median_gap_seconds": 50,
    "p95_gap_seconds": 95,
    "max_gap_seconds": 100,
}


def union_feed_events(ticks: DataFrame, readings: DataFrame) -> DataFrame:
    """Union both bronze tables into a common schema, with the price or pressure in ``value``."""
    timestamp_cols = ("event_time", "ingested_at")
    prices = ticks.select(lit(PRICE_FEED), "market_id", "yes_price", *timestamp_cols)
    weather = readings.select(
        lit(WEATHER_FEED), "location_id", "pressure_sea_level", *timestamp_cols
    )
    return prices.union(weather).toDF(*SERIES_KEY, "value", *timestamp_cols)


def find_series_gaps(events: DataFrame) -> DataFrame:
    """Find runs of consecutive empty windows in each market and location series."""
    gaps = find_window_gaps(
        find_non_empty_windows(filter_not_null(events, "series_id"), SERIES_KEY),
        SERIES_KEY,
    )
    return gaps.drop("last_event_before", "first_event_after")


def find_outages(events: DataFrame) -> DataFrame:
    """Find runs of consecutive empty windows for each feed and for both feeds combined."""
    non_empty_windows = (
        find_non_empty_windows(events, ["feed"])
        .withColumn("scope", explode(array("feed", lit(BOTH_FEEDS))))
        .groupBy("scope", "window_ts")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
    )
    gaps = find_window_gaps(non_empty_windows, ["scope"])
    return gaps.withColumnsRenamed(
        {"gap_start": "outage_start", "gap_end": "outage_end"}
    )


def find_flatline_runs(
    events: DataFrame, min_windows: int = MIN_FLATLINE_WINDOWS
) -> DataFrame:
    """Find runs of at least ``min_windows`` consecutive windows in which a series has a constant value.

    Uses gaps-and-islands: with windows numbered per series and value, ``window_ts - row_number * WINDOW_SECONDS``
    is constant within a run.
    """
    partition_cols = (*SERIES_KEY, "frozen_value")
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*partition_cols).orderBy("window_ts"))
        .cast("bigint")
    )
    return (
        by_window(
            filter_not_null(events, "series_id", "event_time", "value"), *SERIES_KEY
        )
        .agg(
            F.min("value").alias("frozen_value"),
            F.max("value").alias("greatest"),
            count("*").alias("rows"),
        )
        .where(col("frozen_value") == col("greatest"))
        .withColumn("run", col("window_ts") - row_number * WINDOW_SECONDS)
        .groupBy(*partition_cols, "run")
        .agg(
            timestamp_seconds(F.min("window_ts")).alias("frozen_from"),
            timestamp_seconds(F.max("window_ts") + WINDOW_SECONDS).alias(
                "frozen_until"
            ),
            count("*").alias("window_count"),
            F.sum("rows").alias("row_count"),
        )
        .where(col("window_count") >= min_windows)
        .drop("run")
    )


def daily_quality(events: DataFrame) -> DataFrame:
    """Count rows, null IDs, null values, duplicates and keys with conflicting values, per feed and UTC day."""
    row_count = col("rows")
    has_id = col("series_id").isNotNull()
    has_key = has_id & col("event_time").isNotNull()
    return (
        events.groupBy(*SERIES_KEY, "event_time")
        .agg(
            count("*").alias("rows"),
            count("value").alias("values"),
            (F.min("value") < F.max("value")).alias("conflicts"),
        )
        .groupBy("feed", utc_date("event_time").alias("event_date"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(has_id, 0).otherwise(row_count)).alias("null_ids"),
            F.sum(row_count - col("values")).alias("null_values"),
            F.sum(when(has_key, row_count - 1).otherwise(0)).alias("surplus_rows"),
            count_if(has_key & col("conflicts")).alias("conflicting_keys"),
        )
    )


def daily_lateness(
    events: DataFrame, limit_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Measure lateness against the event-time high watermark of earlier commits, per feed and ingestion date.

    The running maximum is computed over one row per commit and joined back to avoid sorting the events.
    """
    timestamps = filter_not_null(events, "event_time").select(
        "feed", "ingested_at", "event_time"
    )
    commits = materialize(
        timestamps.groupBy("feed", "ingested_at").agg(
            F.max("event_time").alias("newest")
        )
    )
    watermarks = with_preceding_max(
        commits, ["feed"], ["ingested_at"], col("newest"), "mark"
    )
    lateness_micros = greatest(micros_between("event_time", "mark"), lit(0))
    return (
        size_aware_join(timestamps, watermarks.drop("newest"), ["feed", "ingested_at"])
        .groupBy("feed", utc_date("ingested_at").alias("ingest_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(lateness_micros > 0).alias("out_of_order_rows"),
            count_if(lateness_micros > limit_seconds * MICROS_PER_SECOND).alias(
                "too_late_rows"
            ),
            (F.max(lateness_micros) / MICROS_PER_SECOND).alias("max_lateness_seconds"),
        )
    )


def coverage(events: DataFrame, markets: DataFrame, locations: DataFrame) -> DataFrame:
    """Classify each reference or bronze ID as 'covered', 'silent' or 'unlisted', with its counts and time range."""
    reference_ids = (
        markets.select(lit(PRICE_FEED), "market_id")
        .union(locations.select(lit(WEATHER_FEED), "location_id"))
        .toDF(*SERIES_KEY)
        .withColumn("is_listed", lit(True))
    )
    series_stats = (
        filter_not_null(events, "series_id")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("row_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            count_distinct(floor_to_window("event_time")).alias("window_count"),
        )
    )
    status = (
        when(col("row_count").isNull(), "silent")
        .when(col("is_listed"), "covered")
        .otherwise("unlisted")
    )
    return (
        series_stats.join(reference_ids, list(SERIES_KEY), "full")
        .select(
            *SERIES_KEY,
            status.alias("coverage"),
            "row_count",
            "first_event",
            "last_event",
            "window_count"
        )
        .fillna(0, ["row_count", "window_count"])
    )


def compute_interval_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of the interval between consecutive distinct event times, per series."""
    event_times = filter_not_null(events, "series_id", "event_time").select(
        *SERIES_KEY, "event_time"
    )
    lagged = with_previous(
        event_times, SERIES_KEY, ["event_time"], {"previous_time": "event_time"}
    )
    gap_micros = micros_between("previous_time", "event_time")
    gaps = materialize(
        lagged.where(gap_micros > 0).select(*SERIES_KEY, gap_micros.alias("gap"))
    )
    positions = {
        name: percentile_position(percentile)
        for name, percentile in GAP_PERCENTILES.items()
    }
    return get_values_at_ranks(gaps, SERIES_KEY, "gap", positions).select(
        *SERIES_KEY,
        col("group_size").alias("gap_count"),
        *[(col(name) / MICROS_PER_SECOND).alias(name) for name in positions]
    )


def order_sensitivity(ticks: DataFrame) -> DataFrame:
    """Count the moves detected in event order, in arrival order, and in only one of the two, per market.

    Only the first of a set of duplicate ticks can be a move, so column values uniquely identify a move in either order.
    """
    valid_ticks = usable_ticks(ticks, "ingested_at")
    orderings = {"by_event": (*EVENT_ORDER, "ingested_at"), "by_arrival": ARRIVAL_ORDER}

    def detect_moves(ordering_name: str) -> DataFrame:
        moves = compute_ordered_changes(valid_ticks, orderings[ordering_name]).where(
            is_move()
        )
        return moves.select(*valid_ticks.columns, lit(ordering_name).alias("seen"))

    by_event, by_arrival = map(col, orderings)
    move_counts = (
        reduce(
            DataFrame.union,
            run_concurrently(
                ticks.sparkSession, *[partial(detect_moves, name) for name in orderings]
            ),
        )
        .groupBy(*valid_ticks.columns)
        .agg(*[bool_or(col("seen") == name).alias(name) for name in orderings])
        .groupBy("market_id")
        .agg(
            count_if(by_event).alias("event_order_moves"),
            count_if(by_arrival).alias("arrival_order_moves"),
            count_if(~by_event).alias("false_moves"),
            count_if(~by_arrival).alias("missed_moves"),
        )
    )
    return (
        valid_ticks.groupBy("market_id")
        .agg(count("*").alias("tick_count"))
        .join(move_counts, "market_id", "left")
        .fillna(0)
    )


def reconcile_tick_counts(
    ticks: DataFrame, readings: DataFrame, signals: DataFrame
) -> DataFrame:
    """Reconcile bronze tick counts against each step's expected exclusions and ``signals``, per UTC day.

    Each category is counted independently, so ``unexplained_ticks`` is positive if gold is missing ticks and
    negative if it overcounts.
    """
    price_mean = IncrementalMean("yes_price")
    event_date = utc_date(timestamp_seconds("window_ts")).alias("event_date")
    is_incomplete = (
        col("market_id").isNull()
        | col("event_time").isNull()
        | col("yes_price").isNull()
    )
    reading_counts = by_window(filter_valid_readings(readings)).agg(
        count("*").alias("reading_count")
    )
    stage_counts = [
        ticks.groupBy(utc_date("event_time").alias("event_date")).agg(
            count("*").alias("bronze_ticks"),
            count_if(is_incomplete).alias("incomplete_ticks"),
        ),
        join_on_window(
            totals_excluding_first_tick(ticks, price_mean), reading_counts, how="left"
        ).select(
            event_date,
            col("left_out").isNotNull().cast("int").alias("first_ticks"),
            when(col("reading_count").isNull(), price_mean.count).alias(
                "without_weather_ticks"
            ),
        ),
        signals.groupBy(event_date, "window_ts", "market_id").agg(
            F.max("tick_count").alias("gold_ticks")
        ),
    ]
    count_cols = (
        "bronze_ticks",
        "incomplete_ticks",
        "first_ticks",
        "without_weather_ticks",
        "gold_ticks",
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stage_counts)
        .groupBy("event_date")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_cols])
        .withColumn(
            "unexplained_ticks", col(count_cols[0]) - sum(map(col, count_cols[1:]))
        )
    )


def _read_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = Landing(spark, data_dir)
    return union_feed_events(landing.ticks, landing.readings)


@job
def series_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the 30-minute series of every market and location.

    A gap is a run of empty windows between two non-empty windows. Time before a series starts or after it ends does
    not count as a gap.
    """
    return find_series_gaps(_read_landing_events(spark, data_dir))


@job
def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which one or both feeds have no events, so that charts can shade them.

    Each outage includes its range of empty windows and the nearest event before and after it.
    """
    return find_outages(_read_landing_events(spark, data_dir))


@job
def frozen_series(
    spark: SparkSession, data_dir: str, min_windows: int = MIN_FLATLINE_WINDOWS
) -> DataFrame:
    """Find periods in which a market or location kept reporting the same price or pressure.

    An API serving a stale cached response leaves no gap and triggers no silence alert, but it weakens correlations
    and causes a spurious jump on recovery. A period must span at least ``min_windows`` consecutive 30-minute windows.
    """
    return find_flatline_runs(_read_landing_events(spark, data_dir), min_windows)


@job
def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in bronze, per feed and UTC day.

    Reports null IDs, null prices or pressures, duplicate rows for the same ID and event time, and the number of
    duplicated keys with conflicting values.
    """
    return daily_quality(_read_landing_events(spark, data_dir))


@job
def late_arrival_audit(
    spark: SparkSession, data_dir: str, limit_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Report how many rows a lateness threshold would drop, before enforcing it in a stream.

    Lateness is how far a row's event time lags the maximum event time in its feed's earlier commits. Returns the
    out-of-order row count, the count over the threshold and the maximum lateness, per feed and ingestion date.
    """
    return daily_lateness(_read_landing_events(spark, data_dir), limit_seconds)


@job
def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the market and location reference tables with the ingested data.

    Each ID is classified as 'covered', 'silent' (listed but has no rows) or 'unlisted' (has rows but is not listed,
    e.g. a misspelled ID), and reported with its row count, window count and event time range.
    """
    landing = Landing(spark, data_dir)
    return coverage(
        union_feed_events(landing.ticks, landing.readings),
        landing.read("markets"),
        landing.read("locations"),
    )


@job
def polling_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the observed sampling interval of every market and location.

    Live polls and historical data differ in cadence, which affects what counts as one price change. Returns the
    exact minimum, median, 95th-percentile and maximum interval between distinct event times.
    """
    return compute_interval_percentiles(_read_landing_events(spark, data_dir))


@job
def tick_attrition(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Reconcile bronze and gold tick counts to separate expected exclusions from data loss.

    Per UTC day, every bronze tick should fall into exactly one category: null market, time or price; first tick of
    its market; no matching weather window; or counted in the gold signals. Any remainder is reported as unexplained.
    Signals are read from ``lake_root`` if provided, and recomputed otherwise.
    """
    landing = Landing(spark, data_dir)
    if lake_root:
        return reconcile_tick_counts(
            landing.ticks,
            landing.readings,
            Lake(spark, lake_root).table(GOLD_SIGNALS).read(),
        )
    return reconcile_tick_counts(
        landing.ticks, landing.readings, gold_market_weather_signals(spark, data_dir)
    )


@job
def late_tick_false_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving ticks distort move detection in the live stream.

    Per market, counts the moves in event order and in arrival order, along with false positives (arrival order
    only) and missed moves (event order only).
    """
    return order_sensitivity(Landing(spark, data_dir).ticks)
