"""The data lake's medallion tables under one storage root. Job-specific tables are defined with their job."""

import posixpath
import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from barotick import schemas
from barotick.sources.files import require_atomic_renames
from barotick.sources.journal import Journal, JournalSpec
from barotick.sources.scratch import scratch_folder
from barotick.sources.table import Table, TableSpec

# Bronze rows record the ID of their source message or history request for lineage.
BRONZE_TICKS = JournalSpec(
    "bronze/ticks", f"message_id bigint, request_id bigint, {schemas.TICK_SCHEMA}"
)
BRONZE_WEATHER = JournalSpec(
    "bronze/weather", f"message_id bigint, {schemas.READING_SCHEMA}"
)

SILVER_TICKS = TableSpec(
    "silver/ticks", schemas.PRICE_CHANGE_SCHEMA, time="event_time", tracks_changes=True
)
SILVER_WEATHER = TableSpec(
    "silver/weather",
    "event_time timestamp, location_id string, forecast_time string, wind_speed double, wind_gust double, "
    "wind_direction double, pressure_sea_level double, pressure_anomaly double, humidity int, "
    "precipitation_probability int, temperature double, weather_code int, wind_severity string",
    time="event_time",
)

GOLD_MOVES = TableSpec(
    "gold/significant_moves",
    "event_time timestamp, market_id string, yes_price double, price_change double, price_change_pct double, "
    "abs_change_pct double, price_direction string",
)
GOLD_SIGNALS = TableSpec(
    "gold/market_weather_signals",
    "window_ts bigint, market_id string, avg_yes_price double, tick_count bigint, location_id string, "
    "avg_wind_speed double, avg_pressure double, avg_humidity double, avg_precip_prob double",
    time="window_ts",
    clustered=True,
    tracks_changes=True,
)

MART_LEAD_LAG = TableSpec(
    "marts/lead_lag",
    "window_ts bigint, window_start timestamp, market_id string, avg_yes_price double, "
    "avg_price_change_pct double, tick_count bigint, location_id string, avg_wind_speed double, "
    "avg_pressure double, avg_humidity double, avg_precip_prob double",
)
MART_SIGNAL_ACCURACY = TableSpec(
    "marts/signal_accuracy",
    "market_id string, price_direction string, move_count bigint, avg_abs_change_pct double, "
    "max_abs_change_pct double, min_price_observed double, max_price_observed double",
)

PRICE_SNAPSHOT = TableSpec(
    "snapshots/price_windows",
    "window_ts bigint, market_id string, avg_yes_price double, tick_count bigint",
)
WEATHER_SNAPSHOT = TableSpec(
    "snapshots/weather_windows",
    "window_ts bigint, location_id string, avg_pressure double, avg_wind_speed double, avg_humidity double, "
    "avg_temperature double",
)

DERIVED_TABLES = (
    GOLD_MOVES,
    GOLD_SIGNALS,
    MART_LEAD_LAG,
    MART_SIGNAL_ACCURACY,
    PRICE_SNAPSHOT,
    WEATHER_SNAPSHOT,
)


@dataclass(frozen=True)
class Lake:
    """Tables and streaming checkpoints under ``root``.

    ``by_day`` partitions tables that have a time column by UTC day, so merges and compaction rewrite only the affected
    partitions. It adds a shuffle per write, which is unnecessary for a lake that is written once and read in full.
    """

    spark: SparkSession
    root: str
    by_day: bool = True
    checkpoint_root: str | None = None
    clock: Callable[[], float] = time.time

    def __post_init__(self) -> None:
        require_atomic_renames(self.spark, self.root)
        require_atomic_renames(self.spark, self.checkpoint_root or self.root)

    @classmethod
    def scratch(cls, spark: SparkSession, by_day: bool = False) -> "Lake":
        """Create an empty lake in the cluster's checkpoint directory."""
        return cls(spark, scratch_folder(spark, "lake"), by_day)

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, scratch_by_day: bool = False
    ) -> "Lake":
        """Return the lake at ``root``, or a scratch lake if no root is given."""
        return cls(spark, root) if root else cls.scratch(spark, scratch_by_day)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the lake root."""
        return posixpath.join(self.root, name)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``."""
        return Table(
            self.spark,
            self.path(spec.name),
            spec if self.by_day else replace(spec, time=None),
            self.clock,
        )

    def journal(self, spec: JournalSpec) -> Journal:
        """Return the append-only table for ``spec``."""
        return Journal(self.spark, self.path(spec.name), spec.schema)

    def checkpoint(self, spec: TableSpec | JournalSpec) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        return posixpath.join(
            self.checkpoint_root or self.path("checkpoints"), spec.name
        )
