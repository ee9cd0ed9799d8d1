"""The landing zone: input tables stored as Parquet files or directories named ``<table>.parquet``.

A lake root is also accepted, in which case ticks and readings fall back to its bronze tables.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barotick import schemas
from barotick.sources.files import Files, stream_files
from barotick.sources.journal import Journal
from barotick.sources.lake import BRONZE_TICKS, BRONZE_WEATHER, Lake

_FORECAST_RESPONSE_SCHEMA = "response_id bigint, polled_at timestamp, location_id string, http_status int, payload string"
SCHEMAS = {
    "market_ticks": schemas.TICK_SCHEMA,
    "weather_readings": schemas.READING_SCHEMA,
    "tick_messages": schemas.MESSAGE_SCHEMA,
    "weather_messages": schemas.MESSAGE_SCHEMA,
    "price_responses": "response_id bigint, polled_at timestamp, market_id string, http_status int, payload string",
    "forecast_responses": _FORECAST_RESPONSE_SCHEMA,
    "forecast_polls": _FORECAST_RESPONSE_SCHEMA,
    "weather_backfill": "line_id bigint, file_name string, json_line string",
    "price_history": (
        "request_id bigint, fetched_at timestamp, market_id string, price_points array<struct<t: bigint, p: double>>"
    ),
    "weather_archive": (
        "request_id bigint, fetched_at timestamp, location_id string, utc_offset_seconds int, wind_unit string, "
        "local_times array<string>, wind_speed array<double>, wind_gust array<double>, "
        "wind_direction array<double>, pressure_sea_level array<double>, humidity array<int>, "
        "temperature array<double>, weather_code array<int>"
    ),
    "markets": "market_id string, token_id string, question string",
    "locations": "location_id string, lat double, lon double",
    "market_locations": "market_id string, location_id string",
    "market_settlements": (
        "settlement_id bigint, recorded_at timestamp, market_id string, settled_at timestamp, outcome string"
    ),
}
_BRONZE = {"market_ticks": BRONZE_TICKS, "weather_readings": BRONZE_WEATHER}


@dataclass(frozen=True)
class Landing:
    """Reads landing tables with their fixed schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return posixpath.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read the full table."""
        bronze = self._bronze(name)
        return (
            bronze.read()
            if bronze
            else self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream, with no ordering guarantee."""
        bronze = self._bronze(name)
        return (
            bronze.read_stream()
            if bronze
            else stream_files(self.spark, self.path(name), SCHEMAS[name])
        )

    @property
    def ticks(self) -> DataFrame:
        """Bronze price ticks."""
        return self.read("market_ticks")

    @property
    def readings(self) -> DataFrame:
        """Bronze weather readings."""
        return self.read("weather_readings")

    def _bronze(self, name: str) -> Journal | None:
        if name not in _BRONZE:
            return None
        fs = Files(self.spark, self.folder)
        bronze_path = Lake(self.spark, self.folder).path(_BRONZE[name].name)
        use_bronze = fs.exists(bronze_path) and not fs.exists(self.path(name))
        return Journal(self.spark, bronze_path, SCHEMAS[name]) if use_bronze else None
