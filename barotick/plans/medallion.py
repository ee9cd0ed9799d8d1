"""End-to-end medallion pipeline: raw messages to bronze, silver, gold and marts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barotick.catalog import job
from barotick.plans import gold, marts
from barotick.plans.silver import rebuild_silver
from barotick.session import run_concurrently
from barotick.sources.lake import (
    BRONZE_TICKS,
    BRONZE_WEATHER,
    GOLD_MOVES,
    GOLD_SIGNALS,
    MART_LEAD_LAG,
    MART_SIGNAL_ACCURACY,
    Lake,
)
from barotick.sources.landing import Landing
from barotick.streaming.bronze import run_bronze_service
from barotick.streaming.runner import AVAILABLE_NOW

log = logging.getLogger(__name__)


def rebuild_from_silver(lake: Lake) -> dict[str, int]:
    """Overwrite both gold tables and both marts, and return their row counts."""
    rebuild_tasks = {
        GOLD_MOVES.name: lambda: gold.rebuild_moves(lake).row_count,
        GOLD_SIGNALS.name: lambda: gold.rebuild_signals(lake).row_count,
        MART_LEAD_LAG.name: lambda: marts.rebuild_lead_lag(lake),
        MART_SIGNAL_ACCURACY.name: lambda: marts.rebuild_signal_accuracy(lake),
    }
    return dict(
        zip(rebuild_tasks, run_concurrently(lake.spark, *rebuild_tasks.values()))
    )


def run_medallion(lake: Lake, tick_topic: str, weather_topic: str) -> dict[str, int]:
    """Ingest the topics' available messages, rebuild all downstream layers, and return each table's row count.

    Bronze resumes from its checkpoints and the other tables are fully overwritten, so the same call can be retried
    after a failure at any layer.
    """
    run_bronze_service(lake, tick_topic, weather_topic, AVAILABLE_NOW)
    ticks = lake.journal(BRONZE_TICKS).read()
    readings = lake.journal(BRONZE_WEATHER).read()
    counts = {BRONZE_TICKS.name: ticks.count(), BRONZE_WEATHER.name: readings.count()}
    counts |= rebuild_silver(lake, ticks, readings)
    counts |= rebuild_from_silver(lake)
    for name, count in counts.items():
        log.info("%s: %d rows", name, count)
    return counts


@job
def medallion_end_to_end(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build every layer of the lake from the two topics: bronze, silver, gold and the marts.

    Each layer reads its input from storage, and every row count is logged. The job is idempotent, including when
    rerun after a failure. Returns the gold signals.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    run_medallion(lake, landing.path("tick_messages"), landing.path("weather_messages"))
    return lake.table(GOLD_SIGNALS).read()
