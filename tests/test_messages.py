"""Tests for decoding, publishing and validating JSON messages. All payloads, including malformed ones, are synthetic."""

import json
import random

from barotick.operators.decode import decode
from barotick.plans import messages as checks, publish
from barotick.schemas import MEASURES, PRICE_FEED, WEATHER_FEED, WEATHER_FIELDS
from barotick.sources import topics
from barotick.sources.lake import BRONZE_WEATHER
from barotick.sources.landing import SCHEMAS
from barotick.streaming.bronze import start_bronze
from barotick.streaming.runner import AVAILABLE_NOW
from tests.builders import (
    at,
    collect_multiset,
    create_df,
    create_messages_df,
    collect_tuples,
)


def decoded(spark, payloads, *columns):
    rows = collect_tuples(
        decode(create_messages_df(spark, payloads), WEATHER_FIELDS), "payload", *columns
    )
    return {payload: tuple(values) for payload, *values in rows}


def test_number_in_string_field_preserves_original_format(spark):
    values = [
        "1.50",
        "1e3",
        "-0",
        "12345678901234567890.5",
        "1E999",
        "[1.0,2]",
        r'{"a":0.10,"b":"\"#1"}',
        "true",
        "7",
    ]
    expected = {
        f'{{"humidity": 5, "location_id": {value}}}': (value, 5) for value in values
    }
    strings = ["1.50", '[\\"#1"]', "0"]
    expected |= {
        json.dumps({"location_id": text, "humidity": 5}): (text, 5) for text in strings
    }
    assert decoded(spark, expected, "location_id", "humidity") == expected


def create_responses_df(spark, table_name, series_id, responses):
    rows = [
        (response_id, at(0), series_id, status, payload)
        for response_id, (status, payload) in enumerate(responses)
    ]
    return create_df(spark, rows, SCHEMAS[table_name])


def test_malformed_or_non_object_payloads_decode_to_nulls(spark):
    valid = '{"location_id": "a"}'
    with_trailing_data = [
        valid + suffix
        for suffix in (" x", "]", ",", valid, f",{valid}", ',{"end":1}]}', '],"x":[0')
    ]
    malformed = [
        '{"location_id": "a", ' + suffix
        for suffix in ("}", '"x": NaN}', '"ts": [tru]}', '"ts": "\t"}', '"x": 01}')
    ]
    payloads = [
        None,
        "",
        "null",
        "7",
        '"text"',
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
        *with_trailing_data,
        *malformed,
    ]
    assert decoded(spark, payloads, "is_object", "location_id") == dict.fromkeys(
        payloads, (False, None)
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        '{"windSpeed": 7, "humidity": 83}': (7.0, 83),
        ' {"windSpeed": -1.5e1, "humidity": 83.0}\n': (-15.0, None),
        '{"windSpeed": "7.5", "humidity": -3}': (None, -3),
        '{"windSpeed": "NaN", "humidity": "83"}': (None, None),
        '{"windSpeed": 1, "humidity": 1e2}': (1.0, None),
        '{"windSpeed": 1, "humidity": 2147483648}': (1.0, None),
        '{"windSpeed": {"windSpeed": 2}, "humidity": true}': (None, None),
        '{"WINDSPEED": 1, "x": {"windSpeed": 2}, "\\u0068umidity": 5}': (None, 5),
        '{"windSpeed": 1, "windSpeed": "x", "humidity": null, "humidity": 2}': (
            None,
            2,
        ),
    }
    assert decoded(spark, cases, "wind_speed", "humidity") == cases


def test_string_fields_preserve_strings_and_raw_json_of_other_types(spark):
    strings = ["", " a ", "~", '"~"', "\\", "$1", "試験 🌀", 'long \\" ' * 20_000]
    cases = {json.dumps({"location_id": text}): (text,) for text in strings}
    cases |= {
        f'{{"location_id": {value}}}': (value,)
        for value in ("12", "true", '["~a",{"b":"\\""}]')
    }
    assert decoded(spark, cases, "location_id") == cases


def test_decode_matches_strict_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    keys = ["location_id", "windSpeed", "humidity", "Humidity", "error", "end"]
    values = [
        "7",
        "-3",
        "7.5",
        "83.0",
        "2e2",
        "4294967296",
        "null",
        "true",
        '"7"',
        '"a}"',
        '""',
        '"NaN"',
        "[1]",
        "{}",
    ]

    def generate_payload() -> str:
        members = [
            f'"{rng.choice(keys)}": {rng.choice(values)}'
            for _ in range(rng.randrange(5))
        ]
        text = "{" + ", ".join(members) + "}"
        pos = rng.randrange(len(text) + 1)
        char = rng.choice('{}[]",:\\ ')
        return rng.choice(
            [text, text, text, text[:pos], text[pos:], text[:pos] + char + text[pos:]]
        )

    def parse_expected(text: str) -> tuple:
        try:
            parsed = json.loads(text, parse_constant=int)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return False, None, None, None
        location, wind, humidity = map(parsed.get, keys[:3])
        if isinstance(location, float):
            location = json.loads(text, parse_float=str)["location_id"]
        return (
            True,
            (
                location
                if location is None or isinstance(location, str)
                else json.dumps(location)
            ),
            float(wind) if type(wind) in (int, float) else None,
            humidity if type(humidity) is int and abs(humidity) < 2**31 else None,
        )

    cases = {
        text: parse_expected(text) for text in (generate_payload() for _ in range(6000))
    }
    assert (
        decoded(spark, cases, "is_object", "location_id", "wind_speed", "humidity")
        == cases
    )


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    duplicate_key_payload = '{"ts": 1, "ts": "x", "a\\n": 83.0, "o": {"k": 1, "k": 2}}'
    payloads = [duplicate_key_payload, json.dumps({"ts": "", "big": 10**70}), "[1]"]
    drift_df = checks.profile_json_keys(create_messages_df(spark, payloads), PRICE_FEED)
    assert set(
        collect_tuples(drift_df, "json_key", "json_type", "message_count", "in_schema")
    ) == {
        ("ts", "string", 2, True),
        ("a\n", "decimal", 1, False),
        ("o", "object", 1, False),
        ("big", "integer", 1, False),
    }


def test_every_message_is_either_valid_or_quarantined(spark, lake):
    valid_message = {"ts": "2025-09-01T00:00:00Z", "market_id": "a", "yes_price": 1}
    overrides = [
        {},
        {"market_id": None, "ts": "x"},
        {"ts": "x"},
        {"yes_price": "1"},
        {"yes_price": 1.01},
    ]
    checks.quarantine(
        create_messages_df(
            spark,
            [*(json.dumps(valid_message | override) for override in overrides), "{"],
        ),
        PRICE_FEED,
        lake,
    )

    assert collect_tuples(
        lake.journal(checks.VALID_MESSAGES[PRICE_FEED]).read(),
        "message_id",
        "event_time",
    ) == [(0, at(0))]
    reasons = dict(
        collect_tuples(lake.journal(checks.QUARANTINE).read(), "message_id", "reason")
    )
    assert reasons == {
        1: "no_id",
        2: "bad_time",
        3: "no_value",
        4: "price_range",
        5: "not_object",
    }


def test_price_polls_are_published_or_rejected_with_a_reason(spark, lake):
    cases = {
        (200, '{"mid": " 0.12 "}'): 0.12,
        (200, '{"mid": "0.9", "mid_price": 0.13}'): 0.13,
        (200, '{"mid_price": null, "mid": "0.2"}'): "bad_payload",
        (200, '{"mid": "1e999"}'): "bad_payload",
        (200, '{"mid": "0.5f"}'): "bad_payload",
        (429, '{"mid": "0.2"}'): "rate_limited",
        (500, '{"mid": "0.2"}'): "http_error",
        (None, None): "no_answer",
    }
    unlisted_df = create_df(
        spark, [(8, at(0), "A", 200, '{"mid": 1}')], SCHEMAS["price_responses"]
    )
    polls_df = create_responses_df(spark, "price_responses", "a", cases).union(
        unlisted_df
    )
    markets_df = create_df(spark, [("a", "7", None)], SCHEMAS["markets"])
    rejected_journal = lake.journal(publish.REJECTED_POLLS)
    topic = lake.path("topic")

    assert (
        publish.publish_polls(
            publish.build_price_messages(polls_df, markets_df), topic, rejected_journal
        )
        == 7
    )
    published = {
        key: json.loads(text)
        for key, text in collect_tuples(
            topics.read_topic(spark, topic), "message_id", "payload"
        )
    }
    assert published[0] == {
        "ts": "2025-09-01T00:00:00+00:00",
        "market_id": "a",
        "token_id": "7",
        "yes_price": 0.12,
    }
    outcomes = {key: message["yes_price"] for key, message in published.items()}
    outcomes |= dict(collect_tuples(rejected_journal.read(), "response_id", "reason"))
    assert outcomes == dict(enumerate([*cases.values(), "unlisted_market"]))


def test_weather_messages_preserve_number_formats_and_load_into_bronze(spark, lake):
    values = {
        "windSpeed": 5.0,
        "humidity": 83,
        "weatherCode": 1000.5,
        "temperature": "warm",
    }
    payload = json.dumps(
        {"timelines": {"minutely": [{"time": "[now]", "values": values}, "ignored"]}}
    )
    polls_df = publish.weather_messages(
        create_responses_df(spark, "forecast_responses", 'a "b"', [(200, payload)])
    )
    topic = lake.path("topic")
    publish.publish_polls(polls_df, topic, lake.journal(publish.REJECTED_POLLS))

    [(published_payload,)] = collect_tuples(topics.read_topic(spark, topic), "payload")
    metadata = {
        "ts": "2025-09-01T00:00:00+00:00",
        "location_id": 'a "b"',
        "forecast_time": "[now]",
    }
    expected = (
        metadata
        | {measure.key: None for measure in MEASURES}
        | values
        | {"temperature": None}
    )
    assert published_payload == json.dumps(expected, separators=(",", ":"))

    start_bronze(lake, WEATHER_FEED, topic, AVAILABLE_NOW).awaitTermination()
    assert collect_multiset(
        lake.journal(BRONZE_WEATHER).read(), "event_time", "humidity", "weather_code"
    ) == {(at(0), 83, None): 1}


def test_kafka_url_parsing_and_record_conversion(spark):
    options = topics.kafka_options("kafka://one:9092,two:9092/ticks", "subscribe")
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "ticks",
    }
    assert topics.kafka_options("hdfs://cluster/topics/ticks", "subscribe") is None

    rows = [
        (b"{}", partition, offset, at(0)) for partition in (0, 1) for offset in (0, 1)
    ]
    messages_df = topics.from_kafka(
        create_df(
            spark,
            rows,
            "value binary, partition int, offset bigint, timestamp timestamp",
        )
    )
    assert len(collect_multiset(messages_df, "message_id")) == 4
    assert collect_multiset(messages_df, "received_at", "payload") == {(at(0), "{}"): 4}
