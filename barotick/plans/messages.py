"""Data quality checks on raw messages, catching values that the fixed schemas would silently null or ignore."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from barotick.catalog import job
from barotick.functions.payloads import (
    OBJECT_MAP_TYPE,
    as_text,
    json_type,
    deduplicate_keys,
    parse_object,
)
from barotick.operators.decode import decode
from barotick.schemas import FEED_FIELDS, MEASURE_NAMES, PRICE_FEED, WEATHER_FEED, ddl
from barotick.session import cached, run_concurrently, ensure_min_partitions
from barotick.sources.journal import JournalSpec
from barotick.sources.lake import Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load

log = logging.getLogger(__name__)

MESSAGE_TABLES = {PRICE_FEED: "tick_messages", WEATHER_FEED: "weather_messages"}

_MESSAGE_METADATA_SCHEMA = "message_id bigint, received_at timestamp"
QUARANTINE = JournalSpec(
    "quarantine/messages",
    f"feed string, {_MESSAGE_METADATA_SCHEMA}, reason string, payload string",
)
VALID_MESSAGES = {
    feed: JournalSpec(
        f"checked/{feed}",
        f"{_MESSAGE_METADATA_SCHEMA}, {ddl(fields)}, event_time timestamp",
    )
    for feed, fields in FEED_FIELDS.items()
}


def validate_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Decode messages and set ``reason`` to the first failed validation check, or null for valid messages."""
    series_column, value_columns = (
        ("market_id", ["yes_price"])
        if feed == PRICE_FEED
        else ("location_id", MEASURE_NAMES)
    )
    reason = (
        when(~col("is_object"), "not_object")
        .when(col(series_column).isNull(), "no_id")
        .when(col("event_time").isNull(), "bad_time")
        .when(coalesce(*value_columns).isNull(), "no_value")
    )
    if feed == PRICE_FEED:
        reason = reason.when(~col("yes_price").between(0, 1), "price_range")
    return decode(ensure_min_partitions(messages), FEED_FIELDS[feed]).withColumns(
        {"feed": lit(feed), "reason": reason}
    )


def quarantine(
    messages: DataFrame, feed: str, lake: Lake, load: Load | None = None
) -> None:
    """Write a feed's valid messages in decoded form, and quarantine the rest with their raw payload and reason."""
    is_invalid = col("reason").isNotNull()
    # Both feeds append to the same quarantine journal, so each needs its own writer ID.
    feed_load = load and load._replace(writer=f"{load.writer}/{feed}")
    with cached(
        validate_messages(messages, feed).withColumn(
            "payload", when(is_invalid, col("payload"))
        )
    ) as validated:
        valid_count = lake.journal(VALID_MESSAGES[feed]).append(
            validated.where(~is_invalid), load
        )
        quarantined_count = lake.journal(QUARANTINE).append(
            validated.where(is_invalid), feed_load
        )
    log.info(
        "%s messages: %d passed, %d quarantined", feed, valid_count, quarantined_count
    )


def profile_json_keys(messages: DataFrame, feed: str) -> DataFrame:
    """Return a feed's message count and first and last seen times per top-level key and JSON type."""
    json_entries = (
        ensure_min_partitions(messages)
        .select("received_at", parse_object("payload", OBJECT_MAP_TYPE).alias("parsed"))
        .select("received_at", explode(deduplicate_keys(col("parsed"))))
    )
    return (
        json_entries.withColumns(
            {
                "feed": lit(feed),
                "json_key": col("key"),
                "json_type": json_type(col("value")),
            }
        )
        .groupBy("feed", "json_key", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("json_key", as_text(col("json_key")))
        .withColumn(
            "in_schema",
            col("json_key").isin([field.key for field in FEED_FIELDS[feed]]),
        )
    )


@job
def message_quarantine(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Validate the raw messages and quarantine those that downstream layers can't use.

    Valid messages are stored decoded. Returns the quarantined messages with their raw payload and first failure
    reason: 'not_object', 'no_id', 'bad_time', 'no_value' or 'price_range'.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    process_feed = partial(quarantine, lake=lake, load=Load.named(load))
    run_concurrently(
        spark,
        *[
            partial(process_feed, landing.read(name), feed)
            for feed, name in MESSAGE_TABLES.items()
        ],
    )
    return lake.journal(QUARANTINE).read()


@job
def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in producer messages, which the fixed schemas would otherwise hide.

    Returns one row per feed, top-level key and JSON type, with its message count, first and last seen times,
    and whether the key is in the schema.
    """
    landing = Landing(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [
            profile_json_keys(landing.read(name), feed)
            for feed, name in MESSAGE_TABLES.items()
        ],
    )
