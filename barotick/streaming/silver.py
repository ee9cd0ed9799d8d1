"""Streaming jobs for the silver layer: price changes in arrival order, and enriched weather readings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barotick.catalog import job
from barotick.defaults import LOAD_CUTOFF
from barotick.functions.times import DAY_SECONDS
from barotick.operators.endpoints import get_last_per_key
from barotick.operators.enrich import (
    ARRIVAL_ORDER,
    compute_ordered_changes,
    enrich_weather,
    filter_not_null,
    latest_prices,
)
from barotick.plans.maintenance import maintain_silver
from barotick.session import cached, run_concurrently
from barotick.sources.lake import (
    BRONZE_TICKS,
    BRONZE_WEATHER,
    SILVER_TICKS,
    SILVER_WEATHER,
    Lake,
)
from barotick.sources.landing import Landing
from barotick.sources.loads import Load
from barotick.sources.scratch import temporary_scratch
from barotick.streaming.replay import TableReplay, replay
from barotick.streaming.runner import (
    AVAILABLE_NOW,
    InputStream,
    Trigger,
    every,
    throttle,
    transform_streams,
    run_streams_concurrently,
    start_foreach_batch,
)
from barotick.streaming.state import DEFAULT_STATE_NAME, ParquetStateStore

TICK_TRIGGER = every(30)
WEATHER_TRIGGER = every(60)

INCOMING_TICK_COLUMNS = ("market_id", *ARRIVAL_ORDER)
LAST_PRICES_SCHEMA = "market_id string, yes_price double"


def arriving_ticks(ticks: DataFrame) -> DataFrame:
    """Select only the columns that ``compute_price_updates`` reads."""
    return ticks.select(*INCOMING_TICK_COLUMNS)


def compute_price_updates(
    last_prices: DataFrame, new_ticks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the price changes for ``new_ticks``, computed in arrival order, and each market's updated last price.

    Each saved price is added as a tick with null timestamps, so it sorts first and produces no output row. Prices of
    markets with no new ticks are carried forward without sorting.
    """
    new_ticks = filter_not_null(new_ticks, "market_id", "yes_price").select(
        *INCOMING_TICK_COLUMNS
    )
    last_prices, active_markets = (
        last_prices.select("market_id", "yes_price"),
        new_ticks.select("market_id").distinct(),
    )
    ticks = new_ticks.unionByName(
        last_prices.join(active_markets, "market_id", "semi"), allowMissingColumns=True
    )
    changes, updated_prices = run_concurrently(
        new_ticks.sparkSession,
        lambda: compute_ordered_changes(ticks, ARRIVAL_ORDER),
        lambda: get_last_per_key(new_ticks, ["market_id"], ARRIVAL_ORDER).select(
            *last_prices.columns
        ),
    )
    return changes, updated_prices.union(
        last_prices.join(active_markets, "market_id", "anti")
    )


def start_silver_ticks(
    lake: Lake,
    ticks: InputStream,
    trigger: Trigger = TICK_TRIGGER,
    state_name: str = DEFAULT_STATE_NAME,
) -> StreamingQuery:
    """Append each tick's change from its market's last *received* price, even if the tick is late.

    If no state exists under ``state_name``, each market's price is initialized from its latest row in silver.
    """
    silver = lake.table(SILVER_TICKS)
    state = ParquetStateStore(
        lake.spark, lake.checkpoint(SILVER_TICKS), LAST_PRICES_SCHEMA, state_name
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        previous_prices = (
            state.before(load)
            if state.exists_before(load)
            else latest_prices(silver.read())
        )
        with cached(batch_df):
            changes, last_prices = compute_price_updates(previous_prices, batch_df)
            state.save(last_prices, load, lambda: silver.append(changes, load))

    return start_foreach_batch(
        transform_streams(arriving_ticks, ticks),
        write_batch,
        lake.checkpoint(SILVER_TICKS),
        trigger,
    )


def start_silver_weather(
    lake: Lake, readings: DataFrame, trigger: Trigger = WEATHER_TRIGGER
) -> StreamingQuery:
    """Append every reading with its wind class and pressure anomaly."""
    silver = lake.table(SILVER_WEATHER)
    return start_foreach_batch(
        enrich_weather(readings),
        silver.append,
        lake.checkpoint(SILVER_WEATHER),
        trigger,
    )


def run_silver_service(
    lake: Lake, trigger: Trigger | None = None, upkeep_seconds: float = DAY_SECONDS
) -> None:
    """Run both silver streams on the lake's bronze tables, with compaction every ``upkeep_seconds``.

    Ticks from the same load are sorted relative to each other, so a load is never split across batches. Maintenance
    runs here because only the process that wrote the small files will delete them.
    """

    def run_maintenance() -> None:
        with temporary_scratch(lake.spark):
            maintain_silver(lake)

    ticks = lake.journal(BRONZE_TICKS).stream_loads()
    readings = lake.journal(BRONZE_WEATHER).read_stream(in_steps=True)
    query_factories = [
        lambda: start_silver_ticks(lake, ticks, trigger or TICK_TRIGGER),
        lambda: start_silver_weather(lake, readings, trigger or WEATHER_TRIGGER),
    ]
    run_streams_concurrently(
        query_factories, meanwhile=throttle(run_maintenance, upkeep_seconds, lake.clock)
    )


@job
def silver_ticks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into silver, each with its change from the market's last received price.

    Ticks are processed in arrival order, so a late tick is compared with the current price and then replaces it. A
    market's first tick produces no row. Returns the silver table.
    """
    lake = Lake.scratch(spark)
    replay(
        partial(start_silver_ticks, lake),
        "ingested_at",
        arriving_ticks(Landing(spark, data_dir).ticks),
    )
    return lake.table(SILVER_TICKS).read()


@job
def silver_ticks_resume(
    spark: SparkSession, data_dir: str, cutoff: datetime = LOAD_CUTOFF
) -> DataFrame:
    """Resume the silver tick stream after its price state is lost at a cutoff.

    The second run recovers each market's price from its latest row in silver, which avoids a spurious first change; a
    market with no row is treated as new. No tick is read twice. Returns the rows from both runs.
    """
    lake = Lake.scratch(spark)
    tick_replay = TableReplay(
        arriving_ticks(Landing(spark, data_dir).ticks), "ingested_at", [cutoff]
    )
    for batch_index, state_name in enumerate((DEFAULT_STATE_NAME, "recovered_rows")):
        tick_replay.deliver(batch_index)
        start_silver_ticks(
            lake, tick_replay.stream, AVAILABLE_NOW, state_name
        ).awaitTermination()
    return lake.table(SILVER_TICKS).read()


@job
def silver_weather_stream(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream readings into silver, adding their wind class and pressure anomaly.

    The wind class thresholds are 7, 17 and 33 m/s, and an unknown speed is classified as calm. The anomaly is the
    deviation from 1013.25 hPa. No rows are dropped. Returns the silver table.
    """
    lake = Lake.at(spark, lake_root)
    start_silver_weather(
        lake, Landing(spark, data_dir).stream("weather_readings"), AVAILABLE_NOW
    ).awaitTermination()
    return lake.table(SILVER_WEATHER).read()
