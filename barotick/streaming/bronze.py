"""Bronze ingestion: every raw message becomes exactly one typed row, even if its payload is malformed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from barotick.catalog import job
from barotick.functions.times import utc_date
from barotick.operators.decode import decode
from barotick.plans.quality import union_feed_events
from barotick.schemas import FEED_FIELDS, PRICE_FEED, WEATHER_FEED
from barotick.session import ensure_min_partitions
from barotick.sources.lake import BRONZE_TICKS, BRONZE_WEATHER, Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load
from barotick.sources.topics import subscribe
from barotick.streaming.replay import replay_in_batches
from barotick.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    every,
    run_streams_concurrently,
    start_foreach_batch,
)

BRONZE_TABLES = {PRICE_FEED: BRONZE_TICKS, WEATHER_FEED: BRONZE_WEATHER}
# Every micro-batch adds a directory that downstream queries have to list.
BRONZE_TRIGGER = every(30)


def start_bronze(
    lake: Lake, feed: str, topic: str, trigger: Trigger = BRONZE_TRIGGER
) -> StreamingQuery:
    """Append a feed's messages to its bronze table, starting from the earliest message."""
    spec = BRONZE_TABLES[feed]
    bronze = lake.journal(spec)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        decoded = decode(ensure_min_partitions(batch_df), FEED_FIELDS[feed])
        bronze.append(
            decoded.withColumns(
                {"ingested_at": col("received_at"), "request_id": lit(None)}
            ),
            load,
        )

    return start_foreach_batch(
        subscribe(lake.spark, topic), process_batch, lake.checkpoint(spec), trigger
    )


def run_bronze_service(
    lake: Lake, tick_topic: str, weather_topic: str, trigger: Trigger = BRONZE_TRIGGER
) -> None:
    """Run both bronze streams, each with its own checkpoint. Raises as soon as either fails."""
    topics = {PRICE_FEED: tick_topic, WEATHER_FEED: weather_topic}
    run_streams_concurrently(
        [
            partial(start_bronze, lake, feed, topic, trigger)
            for feed, topic in topics.items()
        ]
    )


def summarize_bronze(lake: Lake) -> DataFrame:
    """Return row count, series count and time range per feed and UTC day. Null event times group under a null date."""
    return (
        union_feed_events(
            lake.journal(BRONZE_TICKS).read(), lake.journal(BRONZE_WEATHER).read()
        )
        .groupBy("feed", utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("series_id").alias("series_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def _ingest(lake: Lake, feed: str, topic: str) -> DataFrame:
    start_bronze(lake, feed, topic, AVAILABLE_NOW).awaitTermination()
    return lake.journal(BRONZE_TABLES[feed]).read().drop("request_id", "ingested_at")


@job
def bronze_ticks_ingest(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the tick topic into bronze, one typed row per message.

    Nothing is filtered, so bronze always reconciles with the topic: redeliveries are kept, a field of the wrong type
    becomes null, and a payload that is not a JSON object yields a row of nulls. Returns the bronze table.
    """
    return _ingest(
        Lake.at(spark, lake_root),
        PRICE_FEED,
        Landing(spark, data_dir).path("tick_messages"),
    )


@job
def bronze_weather_ingest(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the weather topic into bronze, one typed row per message.

    Measures are read from their camelCase keys. A quoted number, or a fractional value in an integer measure, nulls
    only that field. Returns the bronze table.
    """
    return _ingest(
        Lake.at(spark, lake_root),
        WEATHER_FEED,
        Landing(spark, data_dir).path("weather_messages"),
    )


@job
def bronze_ingest_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both bronze streams as one service, across a restart, and return a reconciliation summary.

    The topics are replayed in batches, and the service resumes from its checkpoints for each. Returns the row count,
    series count and time range per feed and UTC day; a feed's row counts sum to its message count.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark)
    for ticks, weather in replay_in_batches(
        "received_at", landing.read("tick_messages"), landing.read("weather_messages")
    ):
        run_bronze_service(lake, ticks.inbox, weather.inbox, AVAILABLE_NOW)
    return summarize_bronze(lake)
