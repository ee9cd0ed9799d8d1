"""Synthetic test data for every landing table, with a high proportion of edge cases.

Timestamps fall within a microsecond of a five-minute grid, so ties and exact boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from barotick.defaults import DASHBOARD_LOCATION, DASHBOARD_MARKET
from barotick.schemas import MEASURES, TICK_FIELDS, WEATHER_FIELDS
from barotick.sources.landing import SCHEMAS
from tests.builders import create_arrow_table, at

MARKETS = [DASHBOARD_MARKET] * 4 + ["rain", "Rain", "rain ", "räin", "", "flat", None]
LOCATIONS = [DASHBOARD_LOCATION] * 3 + ["cape", "cape", "Cape", "île", None]
PRICES = [
    0.2,
    0.21,
    0.21001,
    0.19,
    0.22,
    0.20005,
    0.12345,
    0.0,
    0.0001,
    0.00014,
    1.0,
    1.05,
    -1.0,
    None,
]
MEASURE_VALUES = {
    "wind_speed": [0.0, 3.105, 5.5, 6.99, 7.0, 9.25, 16.99, 17.0, 33.0, None],
    "wind_gust": [8.5, 40.0, None],
    "wind_direction": [0.0, 180.0, None],
    "pressure_sea_level": [
        1013.25,
        1013.255,
        1012.25,
        1014.25,
        1014.26,
        1013.5,
        1013.0,
        1009.875,
        None,
    ],
    "humidity": [0, 71, 80, 255, None],
    "precipitation_probability": [0, 15, None, None],
    "temperature": [-0.5, 28.1, 30.0, None],
    "weather_code": [1000, 4000, None],
}
DELAY_MINUTES = [0, 0, 0, 0, 0, 5, 10, 15, 20, 1500]
BROKEN_PAYLOADS = [
    "",
    " \t",
    "not json",
    "[]",
    "42",
    "null",
    "{}",
    '{"ts": "2025-09-01T',
    '{"ts": "soon"}',
]
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 10, tzinfo=timezone.utc)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every landing table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    chance = random.Random(seed)
    ticks = _generate_ticks(chance)
    readings = _generate_readings(chance)
    history_lines = [
        line
        for line in _generate_payloads(chance, readings[::5], WEATHER_FIELDS)
        if line is not None
    ]
    return {
        "market_ticks": ticks,
        "weather_readings": readings,
        "tick_messages": _generate_messages(
            chance, _generate_payloads(chance, ticks[::4], TICK_FIELDS)
        ),
        "weather_messages": _generate_messages(
            chance, _generate_payloads(chance, readings[::4], WEATHER_FIELDS)
        ),
        "price_responses": _generate_responses(
            chance, "market_id", MARKETS[:-1], _generate_price_body
        ),
        "forecast_responses": _generate_responses(
            chance, "location_id", LOCATIONS[:-1], _generate_forecast_body
        ),
        "weather_backfill": [
            {"line_id": line_id, "file_name": "history.jsonl", "json_line": line}
            for line_id, line in enumerate(history_lines + history_lines[:20])
        ],
        "price_history": [
            _generate_price_history(chance, request_id) for request_id in range(30)
        ],
        "weather_archive": [
            _generate_weather_archive(chance, request_id) for request_id in range(30)
        ],
        "markets": [
            {"market_id": name, "token_id": f"7{len(name)}"}
            for name in (DASHBOARD_MARKET, "rain", "quiet")
        ],
        "locations": [
            {"location_id": name, "lat": 1.0, "lon": 2.0}
            for name in (DASHBOARD_LOCATION, "inland")
        ],
        "forecast_polls": _generate_responses(
            chance, "location_id", LOCATIONS[2:4], _generate_forecast_body
        ),
        "market_locations": [
            {"market_id": market, "location_id": location}
            for market, location in zip(MARKETS, LOCATIONS)
        ],
        "market_settlements": _build_settlements(),
    }


def _build_settlements() -> list[tuple]:
    """Build corrected, voided, simultaneous and misspelled settlement notices, plus one that predates the ticks."""
    notices = [
        (0, DASHBOARD_MARKET, 900, "NO"),
        (1, DASHBOARD_MARKET, 500, "YES"),
        (0, "rain", 0, "YES"),
        (0, "rain", 5, "NO"),
        (0, "Rain", 0, "YES"),
        (1, "Rain", 0, "VOID"),
        (0, "rain ", 0, "yes"),
        (0, "räin", None, "NO"),
        (0, "flat", -5000, "NO"),
        (0, "", 100, "NO"),
    ]
    return [
        (n, at(issued), market, at(settled), outcome)
        for n, (issued, market, settled, outcome) in enumerate(notices)
    ]


def _generate_timestamp(chance: random.Random) -> datetime:
    """Return a random timestamp around START, excluding a simulated outage of both feeds."""
    minute = 5 * chance.randrange(-200, 200)
    return at(
        minute + 180 if minute > 300 else minute, chance.choice([0, 0, 0, 0, 1, -1])
    )


def _generate_time_fields(chance: random.Random) -> dict:
    event_time = _generate_timestamp(chance)
    ingested_at = event_time.replace(microsecond=0) + timedelta(
        minutes=chance.choice(DELAY_MINUTES)
    )
    if chance.random() < 0.02:
        return {"ts": "pending", "ingested_at": ingested_at}
    tz = timezone(timedelta(hours=chance.choice([0, -5, 5.5])))
    raw_ts = chance.choice(
        [
            event_time.astimezone(tz).isoformat(),
            event_time.replace(tzinfo=None).isoformat(),
        ]
    )
    return {"ts": raw_ts, "event_time": event_time, "ingested_at": ingested_at}


def _generate_ticks(chance: random.Random) -> list[dict]:
    def make_tick(market: str | None) -> dict:
        price = 0.1 if market == "flat" else chance.choice(PRICES)
        return {
            "market_id": market,
            "token_id": "7",
            "yes_price": price,
            **_generate_time_fields(chance),
        }

    rows = [make_tick(chance.choice(MARKETS)) for _ in range(2000)] + [
        make_tick(f"brief_{n % 40}") for n in range(100)
    ]
    rows += [
        {
            "market_id": "single",
            "event_time": at(1),
            "yes_price": 0.5,
            "ingested_at": at(1),
        },
        {
            "market_id": "spike",
            "event_time": at(1),
            "yes_price": 1e15,
            "ingested_at": at(1),
        },
        {
            "market_id": "spike",
            "event_time": at(2),
            "yes_price": 0.3,
            "ingested_at": at(20),
        },
        *[
            {
                "market_id": "rain",
                "event_time": PRE_EPOCH_TIME,
                "yes_price": 0.2,
                "ingested_at": at(30),
            }
        ]
        * 2,
        {"ingested_at": at(0)},
    ]
    return rows + chance.sample(rows, 200)


def _generate_readings(chance: random.Random) -> list[dict]:
    rows = [
        {
            "location_id": chance.choice(LOCATIONS),
            **_generate_measures(chance),
            **_generate_time_fields(chance),
        }
        for _ in range(1200)
    ]
    rows += [
        {"location_id": "mute", "event_time": at(5), "ingested_at": at(5)},
        {
            "location_id": "cape",
            "event_time": PRE_EPOCH_TIME,
            "pressure_sea_level": 1000.0,
            "ingested_at": at(5),
        },
        {"ingested_at": at(0)},
    ]
    return rows + chance.sample(rows, 100)


def _generate_measures(chance: random.Random) -> dict:
    return {name: chance.choice(values) for name, values in MEASURE_VALUES.items()}


def _to_fuzzed_json(chance: random.Random, row: dict, fields) -> dict:
    """Map a row to its JSON keys, occasionally dropping a key, uppercasing it or changing its value's type."""
    payload = {field.key: row.get(field.name) for field in fields}
    key = chance.choice(list(payload))
    mutation = chance.randrange(12)
    if mutation == 0:
        del payload[key]
    elif mutation == 1:
        payload[key.upper()] = payload.pop(key)
    elif mutation == 2:
        payload[key] = chance.choice(["0.5", 83.0, 7, True, [1], {"a": "b"}])
    return payload


def _generate_payloads(
    chance: random.Random, rows: list[dict], fields
) -> list[str | None]:
    return [json.dumps(_to_fuzzed_json(chance, row, fields)) for row in rows] + [
        *BROKEN_PAYLOADS,
        None,
    ]


def _generate_messages(chance: random.Random, payloads: list[str | None]) -> list[dict]:
    return [
        {
            "message_id": message_id,
            "received_at": _generate_timestamp(chance),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads + payloads[:20])
    ]


def _generate_responses(
    chance: random.Random, id_column: str, ids: list[str], generate_body
) -> list[dict]:
    return [
        {
            "response_id": response_id,
            "polled_at": (polled_at := _generate_timestamp(chance)),
            id_column: chance.choice(ids),
            "http_status": chance.choice([200] * 8 + [399, 400, 429, 503, None]),
            "payload": (
                json.dumps(generate_body(chance, polled_at))
                if response_id % 8
                else chance.choice([*BROKEN_PAYLOADS, None])
            ),
        }
        for response_id in range(250)
    ]


def _generate_price_body(chance: random.Random, _: datetime) -> dict:
    quotes = ["0.12", " 0.5 ", 0.3, 1, "1e-2", "n/a", "NaN", "", True, None]
    return {
        key: chance.choice(quotes)
        for key in chance.sample(["mid", "mid_price", "MID"], 2)
    }


def _generate_forecast_body(chance: random.Random, polled_at: datetime) -> dict:
    def make_entry(lead_minutes: int) -> object:
        forecast_time = (polled_at + timedelta(minutes=lead_minutes)).isoformat()
        values = _to_fuzzed_json(chance, _generate_measures(chance), MEASURES)
        malformed = [
            {"time": forecast_time},
            {"values": values},
            {"time": None, "values": {}},
            {"time": forecast_time, "values": 5},
            None,
            3,
        ]
        return (
            chance.choice(malformed)
            if chance.random() < 0.25
            else {"time": forecast_time, "values": values}
        )

    return {
        "timelines": {
            "minutely": [
                make_entry(5 * step - 5) for step in range(chance.randrange(5))
            ],
            "hourly": [],
        }
    }


def _generate_price_history(chance: random.Random, request_id: int) -> dict:
    points = [
        {
            "t": round(_generate_timestamp(chance).timestamp()),
            "p": chance.choice(PRICES),
        }
        for _ in range(20)
    ]
    points += [
        None,
        {"t": None, "p": 0.5},
        *[{"t": t, "p": 0.5} for t in (-1, 0, 253402300799, 253402300800, 2**62)],
    ]
    return {
        "request_id": request_id,
        "fetched_at": at(request_id % 3),
        "market_id": chance.choice(MARKETS[:-1]),
        "price_points": chance.choice([points, points + points, [], None]),
    }


def _generate_weather_archive(chance: random.Random, request_id: int) -> dict:
    local_times = [
        at(30 * chance.randrange(-40, 40)).strftime("%Y-%m-%dT%H:%M") for _ in range(12)
    ]
    local_times += ["2025-02-30T10:00", "2025-09-01T08:00:00", "2025-09-01 08:00", None]
    measure_arrays = {
        name: chance.choices(values, k=chance.choice([16, 16, 20, 3]))
        for name, values in MEASURE_VALUES.items()
    }
    return {
        "request_id": request_id,
        "fetched_at": at(0),
        "location_id": chance.choice([*LOCATIONS[:-1], "inland"]),
        "utc_offset_seconds": chance.choice([0, -18000, 19800, None]),
        "wind_unit": chance.choice(["m/s", "km/h", "KM/H", None]),
        "local_times": local_times if request_id % 10 else None,
        **measure_arrays,
        **({} if request_id % 7 else {"humidity": None}),
    }
