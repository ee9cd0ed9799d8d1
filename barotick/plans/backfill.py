"""Backfill data that predates live polling: normalize it to the live schemas, then append or merge it."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    get,
    inline,
    lit,
    posexplode,
    struct,
    try_to_timestamp,
    when,
)

from barotick.catalog import job
from barotick.functions.times import format_iso_timestamp, shift
from barotick.operators.decode import decode
from barotick.operators.enrich import filter_valid_readings, usable_ticks
from barotick.operators.joins import size_aware_join
from barotick.operators.merge import make_reduce_combiner, upsert
from barotick.schemas import MEASURE_NAMES, MEASURES, WEATHER_FIELDS, ddl
from barotick.session import run_concurrently, ensure_min_partitions
from barotick.sources.files import unique_name
from barotick.sources.journal import Journal
from barotick.sources.lake import BRONZE_TICKS, BRONZE_WEATHER, Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load
from barotick.sources.scratch import (
    materialize_with_metric,
    scratch_folder,
    temporary_scratch,
)
from barotick.sources.table import Table, TableSpec

log = logging.getLogger(__name__)

LAST_EPOCH_SECOND = 253_402_300_799  # 9999-12-31T23:59:59Z
KMH_PER_MS = 3.6
WIND_MEASURES = ("wind_speed", "wind_gust")
_LOCAL_MINUTE_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z"

LIVE_ORIGIN = "live"
MERGED_TICKS = TableSpec(
    "merged/ticks",
    "market_id string, event_time timestamp, yes_price double, origin string, ingested_at timestamp",
    time="event_time",
)
MERGED_WEATHER = TableSpec(
    "merged/weather",
    f"location_id string, event_time timestamp, {ddl(MEASURES)}, origin string",
    time="event_time",
)
TICK_KEY = ("event_time", "market_id")
READING_KEY = ("event_time", "location_id")


class UpsertReport(NamedTuple):
    """Counts of the keys in a load that were inserted and that matched existing rows."""

    inserted: int
    matched: int


def parse_price_history(history: DataFrame) -> DataFrame:
    """Explode price history responses into one tick per valid point, keeping the other columns."""
    return (
        history.select("*", inline("price_points"))
        .where(col("p").isNotNull() & col("t").between(0, LAST_EPOCH_SECOND))
        .withColumn("event_time", col("t").try_cast("timestamp"))
        .withColumn("ts", format_iso_timestamp("event_time"))
        .withColumnsRenamed({"p": "yes_price", "fetched_at": "ingested_at"})
        .drop("price_points", "t")
    )


def parse_weather_archive(archive: DataFrame) -> DataFrame:
    """Explode archive responses into one reading per valid hour, with times in UTC and wind in m/s."""

    def extract_measure(name: str, sql_type: str) -> Column:
        value = (
            get(name, col("position"))
            if name in archive.columns
            else lit(None).cast(sql_type)
        )
        if name in WIND_MEASURES:
            value = when(col("wind_unit") == "km/h", value / KMH_PER_MS).otherwise(
                value
            )
        return value.alias(name)

    utc_offset = coalesce(col("utc_offset_seconds").cast("bigint"), lit(0))
    return (
        archive.select("*", posexplode("local_times").alias("position", "local_time"))
        .where(col("local_time").rlike(_LOCAL_MINUTE_PATTERN))
        .withColumn(
            "event_time",
            shift(try_to_timestamp(concat("local_time", lit(":00Z"))), -utc_offset),
        )
        .where(col("event_time").isNotNull())
        .select(
            "request_id",
            format_iso_timestamp("event_time").alias("ts"),
            "location_id",
            format_iso_timestamp("event_time", "Z").alias("forecast_time"),
            *[extract_measure(field.name, field.type) for field in MEASURES],
            "event_time",
        )
    )


def write_json_lines(readings: DataFrame, output_dir: str) -> None:
    """Write readings to a new directory of JSON Lines files, using the same JSON keys as weather messages."""
    messages = readings.select(
        *[col(field.name).alias(field.key) for field in WEATHER_FIELDS]
    )
    messages.write.json(output_dir, ignoreNullFields=False)


def decode_json_lines(lines: DataFrame, json_col: str) -> DataFrame:
    """Decode the JSON lines in ``json_col`` into weather rows, as for live messages. Only blank lines are skipped."""
    non_blank_lines = lines.select(json_col).where(col(json_col).rlike(r"[^ \t]"))
    return decode(
        ensure_min_partitions(non_blank_lines), WEATHER_FIELDS, json_col
    ).drop(json_col, "is_object")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read weather rows from JSON Lines files."""
    return decode_json_lines(spark.read.text(path, recursiveFileLookup=True), "value")


def append_readings(
    readings: DataFrame, bronze: Journal, load: Load | None = None
) -> int:
    """Append historical readings to the bronze weather table, and return the number of rows."""
    row_count = bronze.append(
        readings.withColumns(
            {"message_id": lit(None), "ingested_at": current_timestamp()}
        ),
        load,
    )
    log.info("appended %d weather history rows to %s", row_count, bronze.path)
    return row_count


def append_weather_files(path: str, bronze: Journal, load: Load | None = None) -> int:
    """Append JSON Lines history to the bronze weather table, and return the number of rows."""
    return append_readings(read_json_lines(bronze.spark, path), bronze, load)


def append_price_history(
    history: DataFrame, markets: DataFrame, bronze: Journal, load: Load | None = None
) -> int:
    """Append price history to the bronze tick table, and return the number of rows."""
    with_tokens = size_aware_join(
        ensure_min_partitions(history),
        markets.select("market_id", "token_id"),
        ["market_id"],
        "left",
    )
    row_count = bronze.append(
        parse_price_history(with_tokens).withColumn("message_id", lit(None)), load
    )
    log.info("appended %d price history rows to %s", row_count, bronze.path)
    return row_count


def merge_ticks(table: Table, ticks: DataFrame, origin: str) -> None:
    """Upsert one tick per market and time, preferring live ticks, then the latest ingested, then the highest price.

    The tick is selected with a max aggregate, so the merge is idempotent.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        priority = struct(
            (col("origin") == LIVE_ORIGIN).alias("is_live"),
            "ingested_at",
            "yes_price",
            "origin",
        )
        return (
            df.groupBy(*TICK_KEY)
            .agg(F.max(priority).alias("best"))
            .select(*TICK_KEY, "best.*")
            .drop("is_live")
        )

    upsert(
        table,
        usable_ticks(ticks, "ingested_at").withColumn("origin", lit(origin)),
        make_reduce_combiner(deduplicate),
    )


def _deduplicate_readings(
    readings: DataFrame, order_col: str, origin: str
) -> DataFrame:
    return (
        filter_valid_readings(readings)
        .groupBy(*READING_KEY)
        .agg(F.max(struct(order_col, *MEASURE_NAMES)).alias("best"))
        .select(*READING_KEY, "best.*", lit(origin).alias("origin"))
        .drop(order_col)
    )


def _coalesce_readings(preferred: DataFrame, other: DataFrame) -> DataFrame:
    """Full outer join the readings by key, taking each measure from ``preferred``, or from ``other`` if null."""
    origins = col("preferred.origin"), col("other.origin")
    origin = when(origins[0] != origins[1], "both").otherwise(coalesce(*origins))
    measures = [
        coalesce(f"preferred.{name}", f"other.{name}").alias(name)
        for name in MEASURE_NAMES
    ]
    joined = preferred.alias("preferred").join(
        other.alias("other"), list(READING_KEY), "full"
    )
    return joined.select(*READING_KEY, *measures, origin.alias("origin"))


def upsert_live_weather(table: Table, readings: DataFrame) -> None:
    """Upsert the latest ingested bronze reading per location and time. Non-null measures overwrite stored ones."""
    upsert(
        table,
        _deduplicate_readings(readings, "ingested_at", LIVE_ORIGIN),
        lambda stored, live: _coalesce_readings(live, stored),
    )


def upsert_weather_history(table: Table, lines: DataFrame) -> UpsertReport:
    """Insert missing hours and fill null measures from historical JSON lines. No stored value is overwritten."""
    deduplicated = _deduplicate_readings(
        decode(ensure_min_partitions(lines), WEATHER_FIELDS, "json_line"),
        "line_id",
        "backfill",
    )
    with temporary_scratch(table.spark):
        (history, history_count), count_before = run_concurrently(
            table.spark,
            lambda: materialize_with_metric(deduplicated, count("*")),
            table.read().count,
        )
        upsert(table, history, _coalesce_readings)
    inserted_count = table.read().count() - count_before
    report = UpsertReport(inserted_count, history_count - inserted_count)
    log.info("weather history: %d inserted, %d matched", *report)
    return report


@job
def backfill_price_history(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Append the points from price history responses to bronze as regular ticks.

    A point needs a price and a timestamp in the years 1970 to 9999. Its token comes from the markets table, and is
    null for an unlisted market. Returns the backfilled rows of the table.
    """
    landing = Landing(spark, data_dir)
    bronze = Lake.at(spark, lake_root).journal(BRONZE_TICKS)
    append_price_history(
        landing.read("price_history"), landing.read("markets"), bronze, Load.named(load)
    )
    return (
        bronze.read()
        .where(col("request_id").isNotNull())
        .drop("message_id", "ingested_at")
    )


@job
def backfill_weather_archive(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the hourly archive responses as JSON Lines files for the weather backfill.

    A response holds parallel arrays in local time. Each valid hour becomes one record in UTC, with wind in m/s and
    nulls where an array is too short. Returns the records.
    """
    readings = parse_weather_archive(
        ensure_min_partitions(Landing(spark, data_dir).read("weather_archive"))
    )
    write_json_lines(
        readings, Lake.at(spark, lake_root).path(f"backfill/weather/{unique_name()}")
    )
    return readings


@job
def backfill_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append weather history from JSON Lines files to the bronze table of live readings.

    Lines are decoded like live messages, so downstream layers cannot tell them apart. Overlaps and duplicates are
    kept; use ``upsert_weather_backfill`` to deduplicate them. Returns the whole table.
    """
    landing = Landing(spark, data_dir)
    bronze = Lake.scratch(spark).journal(BRONZE_WEATHER)
    staging_dir = scratch_folder(spark, "json-lines")
    run_concurrently(
        spark,
        lambda: bronze.append(landing.readings.withColumn("message_id", lit(None))),
        lambda: landing.read("weather_backfill")
        .select("json_line")
        .write.text(staging_dir),
    )
    append_weather_files(staging_dir, bronze)
    return bronze.read().drop("message_id", "ingested_at")


@job
def merge_price_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Merge live ticks and price history into one deduplicated tick table.

    Keeps one price per market and timestamp, preferring live ticks, then the latest ingested, then the highest price.
    ``origin`` records the source of the selected tick.
    """
    landing = Landing(spark, data_dir)
    table = Lake.at(spark, lake_root, scratch_by_day=True).table(MERGED_TICKS)
    merge_ticks(table, landing.ticks, LIVE_ORIGIN)
    merge_ticks(table, parse_price_history(landing.read("price_history")), "history")
    return table.read().drop("ingested_at")


@job
def upsert_weather_backfill(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Fill gaps in the live readings from weather history with an idempotent upsert.

    Keeps one row per location and timestamp. History adds the timestamps and measures missing from the live feed,
    and never overwrites a live value. ``origin`` is 'live', 'backfill' or 'both'.
    """
    landing = Landing(spark, data_dir)
    table = Lake.at(spark, lake_root, scratch_by_day=True).table(MERGED_WEATHER)
    upsert_live_weather(table, landing.readings)
    upsert_weather_history(table, landing.read("weather_backfill"))
    return table.read()
