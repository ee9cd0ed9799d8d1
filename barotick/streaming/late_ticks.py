"""Three strategies to keep late and duplicate ticks from causing false moves: reorder, drop and deduplicate."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from barotick import schemas
from barotick.catalog import job
from barotick.defaults import LATENESS_SECONDS
from barotick.functions.times import shift
from barotick.operators.endpoints import get_last_per_key
from barotick.operators.enrich import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    compute_ordered_changes,
    latest_prices,
    usable_ticks,
    with_price_change,
)
from barotick.operators.joins import size_aware_join
from barotick.operators.ordered import with_preceding_max
from barotick.sources.journal import JournalSpec
from barotick.sources.lake import Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load
from barotick.sources.scratch import materialize
from barotick.sources.table import Table, TableSpec, day_of
from barotick.streaming.replay import replay
from barotick.streaming.runner import (
    CONTINUOUS_TRIGGER,
    InputStream,
    Trigger,
    transform_streams,
    start_foreach_batch,
)
from barotick.streaming.state import ParquetStateStore

log = logging.getLogger(__name__)

_TICK_SCHEMA = "market_id string, event_time timestamp, yes_price double"
_INGESTED_TICK_SCHEMA = f"{_TICK_SCHEMA}, ingested_at timestamp"

REORDERED_CHANGES = TableSpec(
    "live/reordered_changes", schemas.PRICE_CHANGE_SCHEMA, time="event_time"
)
TOO_LATE_TICKS = JournalSpec("quarantine/too_late_ticks", _INGESTED_TICK_SCHEMA)
LOW_LATENCY_CHANGES = TableSpec(
    "live/prompt_changes", schemas.PRICE_CHANGE_SCHEMA, time="event_time"
)
DROPPED_TICKS = JournalSpec("quarantine/dropped_ticks", _INGESTED_TICK_SCHEMA)
UNIQUE_TICKS = TableSpec("live/unique_ticks", _INGESTED_TICK_SCHEMA, time="event_time")

_FINAL_FLUSH = Load("final release")


def start_reordering(
    lake: Lake,
    ticks: InputStream,
    trigger: Trigger = CONTINUOUS_TRIGGER,
    wait_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Append price changes in event-time order, once the watermark has passed them.

    Each market has its own watermark, ``wait_seconds`` before its latest event time. Ticks that arrive behind it
    are quarantined. The state holds each market's last finalized tick and the ticks that are still buffered.
    """
    output = lake.table(REORDERED_CHANGES)
    quarantine = lake.journal(TOO_LATE_TICKS)
    checkpoint = lake.checkpoint(REORDERED_CHANGES)
    state = ParquetStateStore(lake.spark, checkpoint, _TICK_SCHEMA)

    def is_before_watermark(max_time_col: str) -> Column:
        return col("event_time") < shift(max_time_col, -wait_seconds)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if output.version().holds(_FINAL_FLUSH):
            raise RuntimeError(
                f"{output.path} was closed by its final release and takes no more ticks"
            )
        # Ticks from state have no arrival time, so they sort first, in event-time order, and are never flagged late.
        combined = batch_df.unionByName(state.before(load), allowMissingColumns=True)
        with_running_max = with_preceding_max(
            combined,
            ["market_id"],
            ARRIVAL_ORDER,
            col("event_time"),
            "newest_on_arrival",
        )
        max_event_times = combined.groupBy("market_id").agg(
            F.max("event_time").alias("newest_now")
        )
        status = (
            when(is_before_watermark("newest_on_arrival"), "late")
            .when(is_before_watermark("newest_now"), "final")
            .otherwise("open")
        )
        classified = materialize(
            size_aware_join(with_running_max, max_event_times, ["market_id"]).select(
                *combined.columns, status.alias("fate")
            )
        )
        late_ticks, finalized, buffered = (
            classified.where(col("fate") == label)
            for label in ("late", "final", "open")
        )
        state.save(
            latest_prices(finalized).unionByName(buffered, allowMissingColumns=True),
            load,
            lambda: output.append(
                compute_ordered_changes(usable_ticks(finalized), EVENT_ORDER), load
            ),
            lambda: quarantine.append(late_ticks, load),
        )

    return start_foreach_batch(
        transform_streams(_valid_ticks_with_ingestion_time, ticks),
        process_batch,
        checkpoint,
        trigger,
    )


def flush_buffered_ticks(lake: Lake) -> int:
    """Append the price changes for the remaining buffered ticks. Call at end of input, after the stream has stopped."""
    buffered = ParquetStateStore(
        lake.spark, lake.checkpoint(REORDERED_CHANGES), _TICK_SCHEMA
    ).latest()
    return lake.table(REORDERED_CHANGES).append(
        compute_ordered_changes(buffered, EVENT_ORDER), _FINAL_FLUSH
    )


def start_dropping_late(
    lake: Lake, ticks: InputStream, trigger: Trigger = CONTINUOUS_TRIGGER
) -> StreamingQuery:
    """Append price changes immediately, quarantining any tick that is older than its market's latest.

    Accepted ticks increase monotonically in (event time, ingestion time, price). The last accepted tick is
    therefore a running maximum, so no row-by-row loop is needed. The state holds that tick for each market.
    """
    output = lake.table(LOW_LATENCY_CHANGES)
    quarantine = lake.journal(DROPPED_TICKS)
    checkpoint = lake.checkpoint(LOW_LATENCY_CHANGES)
    state = ParquetStateStore(lake.spark, checkpoint, _TICK_SCHEMA)
    order_by = ("event_time", "ingested_at", "yes_price")
    derived_columns = {
        "is_late": col("event_time") < col("last.event_time"),
        "prev_price": col("last.yes_price"),
    }

    def quarantine_late_ticks(late_ticks: DataFrame, load: Load) -> None:
        dropped_count = quarantine.append(late_ticks, load)
        log.info("batch %d: dropped %d late ticks", load.number, dropped_count)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        combined = batch_df.unionByName(state.before(load), allowMissingColumns=True)
        with_running_max = with_preceding_max(
            combined, ["market_id"], ARRIVAL_ORDER, struct(*order_by), "last"
        )
        classified = materialize(
            with_running_max.withColumns(derived_columns).drop("last")
        )
        state.save(
            get_last_per_key(combined, ["market_id"], order_by),
            load,
            lambda: output.append(
                with_price_change(classified.where(~col("is_late"))), load
            ),
            lambda: quarantine_late_ticks(classified.where("is_late"), load),
        )

    return start_foreach_batch(
        transform_streams(_valid_ticks_with_ingestion_time, ticks),
        process_batch,
        checkpoint,
        trigger,
    )


def _read_overlapping_rows(table: Table, ticks: DataFrame) -> DataFrame:
    """Read the stored rows that fall within the event-time range of ``ticks`` on each day.

    The bounds are pushed down to the Parquet scan, so recent ticks read only the last minutes of today's partition.
    """
    micros = unix_micros("event_time")
    daily_bounds = (
        ticks.groupBy(day_of(col("event_time")))
        .agg(F.min(micros), F.max(micros))
        .collect()
    )
    predicates = [
        f"event_time BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        for _, start, end in daily_bounds
    ]
    return table.read(table.parts_on(day for day, _, _ in daily_bounds)).where(
        " OR ".join(predicates) or "false"
    )


def start_deduplicating(
    lake: Lake, ticks: InputStream, trigger: Trigger = CONTINUOUS_TRIGGER
) -> StreamingQuery:
    """Append only the first tick to arrive per market and event time, however late its duplicates arrive.

    ``dropDuplicates`` would keep every key in state indefinitely and pick an arbitrary row within a batch. Instead,
    each batch is anti-joined against the target table, scanning only the time ranges that the batch covers.
    """
    output = lake.table(UNIQUE_TICKS)
    dedup_keys = ["event_time", "market_id"]

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        deduplicated = batch_df.groupBy(*dedup_keys).agg(
            F.min(struct("ingested_at", "yes_price")).alias("first")
        )
        output.append(
            deduplicated.join(
                _read_overlapping_rows(output, batch_df), dedup_keys, "left_anti"
            ).select(*dedup_keys, "first.*"),
            load,
        )

    return start_foreach_batch(
        transform_streams(_valid_ticks_with_ingestion_time, ticks),
        process_batch,
        lake.checkpoint(UNIQUE_TICKS),
        trigger,
    )


def _valid_ticks_with_ingestion_time(ticks: DataFrame) -> DataFrame:
    return usable_ticks(ticks, "ingested_at")


def _read_landing_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_ticks_with_ingestion_time(Landing(spark, data_dir).ticks)


@job
def stream_price_changes_reordered(
    spark: SparkSession, data_dir: str, wait_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Stream price changes in event-time order, at the cost of added latency.

    Ticks are buffered until their market's event time advances by ``wait_seconds``, so out-of-order ticks can be
    reordered. Ticks later than that are quarantined. The buffer is flushed at the end of the input.
    """
    lake = Lake.scratch(spark)
    replay(
        partial(start_reordering, lake, wait_seconds=wait_seconds),
        "ingested_at",
        _read_landing_ticks(spark, data_dir),
    )
    flush_buffered_ticks(lake)
    return lake.table(REORDERED_CHANGES).read()


@job
def stream_price_changes_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream price changes immediately, at the cost of dropping late ticks.

    A tick that is older than its market's latest would cause a false move, so it is quarantined and
    counted in the log.
    """
    lake = Lake.scratch(spark)
    replay(
        partial(start_dropping_late, lake),
        "ingested_at",
        _read_landing_ticks(spark, data_dir),
    )
    return lake.table(LOW_LATENCY_CHANGES).read()


@job
def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream by market and event time, so redeliveries do not inflate counts and means.

    The earliest arrival is kept, with ties broken by lowest price. Duplicates are detected however late
    they arrive.
    """
    lake = Lake.scratch(spark, by_day=True)
    replay(
        partial(start_deduplicating, lake),
        "ingested_at",
        _read_landing_ticks(spark, data_dir),
    )
    return lake.table(UNIQUE_TICKS).read()
