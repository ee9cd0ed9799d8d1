"""The fields of the two feeds, on the wire and in tables."""

from collections.abc import Iterable
from typing import NamedTuple

PRICE_FEED = "price"
WEATHER_FEED = "weather"
# Where both feeds share a table, a market or a location is named by these columns.
SERIES_KEY = ("feed", "series_id")


class Field(NamedTuple):
    """One value of a message: its column, its JSON key and its type."""

    name: str
    key: str
    type: str


MEASURES = (
    Field("wind_speed", "windSpeed", "double"),
    Field("wind_gust", "windGust", "double"),
    Field("wind_direction", "windDirection", "double"),
    Field("pressure_sea_level", "pressureSeaLevel", "double"),
    Field("humidity", "humidity", "int"),
    Field("precipitation_probability", "precipitationProbability", "int"),
    Field("temperature", "temperature", "double"),
    Field("weather_code", "weatherCode", "int"),
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)

TICK_FIELDS = (
    Field("ts", "ts", "string"),
    Field("market_id", "market_id", "string"),
    Field("token_id", "token_id", "string"),
    Field("yes_price", "yes_price", "double"),
)
WEATHER_FIELDS = (
    Field("ts", "ts", "string"),
    Field("location_id", "location_id", "string"),
    Field("forecast_time", "forecast_time", "string"),
    *MEASURES,
)
FEED_FIELDS = {PRICE_FEED: TICK_FIELDS, WEATHER_FEED: WEATHER_FIELDS}


def ddl(fields: Iterable[Field]) -> str:
    """The fields as the column list of a table."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


MESSAGE_SCHEMA = "message_id bigint, received_at timestamp, payload string"
TICK_SCHEMA = f"{ddl(TICK_FIELDS)}, event_time timestamp, ingested_at timestamp"
READING_SCHEMA = f"{ddl(WEATHER_FIELDS)}, event_time timestamp, ingested_at timestamp"
PRICE_CHANGE_SCHEMA = (
    "event_time timestamp, market_id string, yes_price double, prev_price double, "
    "price_change double, price_change_pct double, price_direction string"
)
