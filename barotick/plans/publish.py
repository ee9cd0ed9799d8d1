"""Validate landed price and forecast API responses and publish them to the tick and weather topics."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from barotick.catalog import job
from barotick.functions import payloads
from barotick.functions.payloads import (
    OBJECT_MAP_TYPE,
    TOKEN_TYPE,
    as_object,
    has_field,
    get_field,
    build_object_schema,
    parse_object,
)
from barotick.functions.times import format_iso_timestamp, utc_date
from barotick.operators.decode import decode
from barotick.operators.joins import size_aware_join
from barotick.schemas import (
    MEASURES,
    PRICE_FEED,
    TICK_FIELDS,
    WEATHER_FEED,
    WEATHER_FIELDS,
    Field,
)
from barotick.session import cached, run_concurrently, ensure_min_partitions
from barotick.sources import topics
from barotick.sources.journal import Journal, JournalSpec
from barotick.sources.lake import Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load

log = logging.getLogger(__name__)

HTTP_FIRST_ERROR = 400
HTTP_RATE_LIMITED = 429

REJECTED_POLLS = JournalSpec(
    "quarantine/polls",
    "feed string, response_id bigint, polled_at timestamp, series_id string, http_status int, reason string, "
    "payload string",
)


def with_minutely_forecasts(responses: DataFrame) -> DataFrame:
    """Add ``minutely``: the forecast's per-minute timeline as an array of JSON tokens, or null if missing."""
    schema = build_object_schema(
        {"timelines": build_object_schema({"minutely": ArrayType(TOKEN_TYPE)})}
    )
    timeline = get_field(get_field(col("minutely"), "timelines"), "minutely")
    return (
        ensure_min_partitions(responses)
        .withColumn("minutely", parse_object("payload", schema))
        .withColumn("minutely", timeline)
    )


def validate_price_polls(responses: DataFrame) -> DataFrame:
    """Parse ``yes_price`` from each response and add a rejection ``reason`` (null if valid).

    Falls back to ``mid`` only when ``mid_price`` is absent; an explicit null ``mid_price`` fails validation.
    """
    quotes = col("_quotes")
    price = when(
        has_field(quotes, "mid_price"), get_field(quotes, "mid_price")
    ).otherwise(get_field(quotes, "mid"))
    return (
        responses.withColumn("_quotes", parse_object("payload", OBJECT_MAP_TYPE))
        .withColumn("_quotes", payloads.deduplicate_keys(quotes))
        .withColumn("yes_price", payloads.as_lenient_number(price))
        .withColumns(
            _validation_columns(PRICE_FEED, "market_id", col("yes_price").isNotNull())
        )
        .drop("_quotes")
    )


def validate_forecast_polls(responses: DataFrame) -> DataFrame:
    """Parse the current minute's ``time`` and ``values`` and add a rejection ``reason`` (null if valid)."""
    current_minute = get("minutely", 0)
    is_valid_payload = (
        has_field(as_object(current_minute, OBJECT_MAP_TYPE), "time")
        & col("values").isNotNull()
    )
    return (
        with_minutely_forecasts(responses)
        .withColumn(
            "_minute",
            as_object(current_minute, build_object_schema(["time", "values"])),
        )
        .withColumn("time", get_field(col("_minute"), "time"))
        .withColumn(
            "values",
            as_object(
                get_field(col("_minute"), "values"),
                build_object_schema([m.key for m in MEASURES]),
            ),
        )
        .withColumns(_validation_columns(WEATHER_FEED, "location_id", is_valid_payload))
        .drop("minutely", "_minute")
    )


def _validation_columns(
    feed: str, series_col: str, is_valid_payload: Column
) -> dict[str, Column]:
    status = col("http_status")
    reason = (
        when(status.isNull(), "no_answer")
        .when(status == HTTP_RATE_LIMITED, "rate_limited")
        .when(status >= HTTP_FIRST_ERROR, "http_error")
        .when(~is_valid_payload.eqNullSafe(True), "bad_payload")
    )
    return {"feed": lit(feed), "series_id": col(series_col), "reason": reason}


def build_price_messages(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Validate price polls and add a JSON ``message``. Polls for unlisted markets are also rejected."""
    message = to_json(
        struct(
            format_iso_timestamp("polled_at").alias("ts"),
            "market_id",
            "token_id",
            "yes_price",
        )
    )
    reason = coalesce("reason", when(col("token_id").isNull(), "unlisted_market"))
    with_token_ids = size_aware_join(
        ensure_min_partitions(responses),
        markets.select("market_id", "token_id"),
        ["market_id"],
        "left",
    )
    return validate_price_polls(with_token_ids).withColumns(
        {"message": message, "reason": reason}
    )


def weather_messages(responses: DataFrame) -> DataFrame:
    """Validate forecast polls and add a JSON ``message``. Missing measures are serialized as null."""

    def get_numeric_token(key: str) -> Column:
        token = get_field(col("values"), key)
        return when(payloads.as_type(token, "double").isNotNull(), token)

    message = payloads.build_json_object(
        {
            "ts": payloads.quote(format_iso_timestamp("polled_at")),
            "location_id": payloads.quote("location_id"),
            "forecast_time": payloads.as_json(col("time")),
            **{measure.key: get_numeric_token(measure.key) for measure in MEASURES},
        }
    )
    return (
        validate_forecast_polls(responses)
        .withColumn("message", message)
        .drop("time", "values")
    )


def publish_polls(
    polls: DataFrame, topic: str, quarantine: Journal, load: Load | None = None
) -> int:
    """Publish the messages of valid polls to ``topic``, quarantine the rest, and return the rejected count."""
    is_valid = col("reason").isNull()
    payload = when(is_valid, col("message")).otherwise(col("payload"))
    with cached(polls.withColumn("payload", payload).drop("message")) as cached_polls:
        messages = cached_polls.where(is_valid).select(
            col("response_id").alias("message_id"),
            col("polled_at").alias("received_at"),
            "payload",
        )
        _, rejected_count = run_concurrently(
            polls.sparkSession,
            lambda: topics.publish(messages, topic, load),
            lambda: quarantine.append(cached_polls.where(~is_valid), load),
        )
    log.info("published to %s; %d polls rejected", topic, rejected_count)
    return rejected_count


@job
def publish_price_messages(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    lake_root: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Publish a tick message for each valid price API response.

    A response is valid if its HTTP status is below 400, it contains a price and its market is in the ``markets``
    reference table. Invalid responses go to ``quarantine/polls`` with a reason, so a bad poll never blocks the feed.
    Returns the topic's decoded messages with their response IDs.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    topic = topic or lake.path("topics/ticks")
    polls = build_price_messages(
        landing.read("price_responses"), landing.read("markets")
    )
    publish_polls(polls, topic, lake.journal(REJECTED_POLLS), Load.named(load))
    return _read_published_messages(spark, topic, TICK_FIELDS)


@job
def publish_weather_messages(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    lake_root: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Publish the current minute of each valid forecast as a weather message.

    Only the first entry of the minutely timeline is used, and missing measures are sent as null. Rate-limited and
    other failed polls go to ``quarantine/polls``. Returns the topic's decoded messages with their response IDs.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    topic = topic or lake.path("topics/weather")
    polls = weather_messages(landing.read("forecast_responses"))
    publish_polls(polls, topic, lake.journal(REJECTED_POLLS), Load.named(load))
    output_fields = [
        field._replace(type="double") if field in MEASURES else field
        for field in WEATHER_FIELDS
    ]
    return _read_published_messages(spark, topic, output_fields)


def _read_published_messages(
    spark: SparkSession, topic: str, fields: Sequence[Field]
) -> DataFrame:
    messages = decode(topics.read_topic(spark, topic), fields)
    return messages.select(
        col("message_id").alias("response_id"), *[field.name for field in fields]
    )


@job
def poll_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reliability of both APIs, per market or location and UTC day.

    Each poll has exactly one outcome: no response, rate-limited, other HTTP error, invalid payload, or accepted.
    IDs are not checked against the reference tables.
    """
    landing = Landing(spark, data_dir)
    columns = ("feed", "series_id", utc_date("polled_at").alias("poll_date"), "reason")
    polls = (
        validate_price_polls(ensure_min_partitions(landing.read("price_responses")))
        .select(*columns)
        .unionByName(
            validate_forecast_polls(landing.read("forecast_responses")).select(*columns)
        )
    )
    reason = col("reason")
    return polls.groupBy("feed", "series_id", "poll_date").agg(
        count("*").alias("poll_count"),
        count_if(reason == "no_answer").alias("no_answer"),
        count_if(reason == "rate_limited").alias("rate_limited"),
        count_if(reason == "http_error").alias("http_errors"),
        count_if(reason == "bad_payload").alias("bad_payloads"),
        count_if(reason.isNull()).alias("accepted"),
    )
