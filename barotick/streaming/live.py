"""A service that runs the streams reading a lake's bronze tables and maintains their output tables."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barotick.functions.times import HOUR_SECONDS
from barotick.operators.enrich import filter_valid_readings, usable_ticks
from barotick.plans import refresh, repair
from barotick.plans.maintenance import compact, vacuum_table
from barotick.sources.journal import Journal, JournalSpec
from barotick.sources.lake import (
    BRONZE_TICKS,
    BRONZE_WEATHER,
    GOLD_SIGNALS,
    SILVER_TICKS,
    Lake,
)
from barotick.sources.loads import Load
from barotick.sources.scratch import temporary_scratch
from barotick.sources.table import TableSpec
from barotick.streaming import alerts, boards, late_ticks, windows
from barotick.streaming.runner import (
    InputStream,
    Trigger,
    every,
    throttle,
    run_streams_concurrently,
    start_foreach_batch,
)

LIVE_TRIGGER = every(60)
_TICKS = (BRONZE_TICKS,)
_WEATHER = (BRONZE_WEATHER,)
_BOTH_FEEDS = _TICKS + _WEATHER

# Read modes control how a backlog is split into micro-batches. Aggregations and merges are order-independent.
_READ_SIZE_LIMITED = partial(Journal.read_stream, in_steps=True)
# Rows from the same load are sorted relative to each other, so they must stay in one batch.
_READ_WHOLE_LOADS = Journal.stream_loads
# Watermarks need Spark's native file source. If a load were split, rows in the second part could be dropped as late.
_READ_UNLIMITED = Journal.read_stream


def start_silver_repair(
    lake: Lake, ticks: DataFrame, trigger: Trigger = LIVE_TRIGGER
) -> StreamingQuery:
    """Keep the silver ticks in event-time order. Replaces the stream that appends in arrival order."""
    return start_foreach_batch(
        ticks,
        partial(repair.merge_arrivals, lake),
        lake.checkpoint(repair.MARKET_DAYS),
        trigger,
    )


def start_gold_refresh(
    lake: Lake, ticks: DataFrame, readings: DataFrame, trigger: Trigger = LIVE_TRIGGER
) -> StreamingQuery:
    """Incrementally refresh the gold signals to match a full rebuild. The feeds are unioned so each batch is one load."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        refresh.refresh_signals(
            lake, usable_ticks(batch_df), filter_valid_readings(batch_df), load
        )

    events = usable_ticks(ticks).unionByName(
        filter_valid_readings(readings), allowMissingColumns=True
    )
    return start_foreach_batch(
        events, write_batch, lake.checkpoint(GOLD_SIGNALS), trigger
    )


class LiveStream(NamedTuple):
    """A stream definition: start function, bronze sources, read mode, and append and merge targets."""

    start: Callable[..., StreamingQuery]
    sources: Sequence[JournalSpec]
    read: Callable[[Journal], InputStream]
    appends: Sequence[TableSpec] = ()
    merges: Sequence[TableSpec] = ()


LIVE_STREAMS = {
    "price_windows": LiveStream(
        windows.start_price_windows,
        _TICKS,
        _READ_UNLIMITED,
        [windows.LIVE_PRICE_WINDOWS],
    ),
    "weather_windows": LiveStream(
        windows.start_weather_windows,
        _WEATHER,
        _READ_SIZE_LIMITED,
        merges=[windows.LIVE_WEATHER_WINDOWS],
    ),
    "signals": LiveStream(
        windows.start_live_signals, _BOTH_FEEDS, _READ_UNLIMITED, [windows.LIVE_SIGNALS]
    ),
    "reordered_changes": LiveStream(
        late_ticks.start_reordering,
        _TICKS,
        _READ_WHOLE_LOADS,
        [late_ticks.REORDERED_CHANGES],
    ),
    "prompt_changes": LiveStream(
        late_ticks.start_dropping_late,
        _TICKS,
        _READ_WHOLE_LOADS,
        [late_ticks.LOW_LATENCY_CHANGES],
    ),
    "unique_ticks": LiveStream(
        late_ticks.start_deduplicating,
        _TICKS,
        _READ_WHOLE_LOADS,
        [late_ticks.UNIQUE_TICKS],
    ),
    "price_board": LiveStream(
        boards.start_price_board,
        _TICKS,
        _READ_SIZE_LIMITED,
        merges=[boards.PRICE_BOARD],
    ),
    "move_mart": LiveStream(
        boards.start_move_mart,
        _TICKS,
        _READ_WHOLE_LOADS,
        [boards.LIVE_MOVES],
        merges=[boards.LIVE_MOVE_MART],
    ),
    "coincidence_alerts": LiveStream(
        alerts.start_coincidence_alerts, _BOTH_FEEDS, _READ_WHOLE_LOADS
    ),
    "silence_alerts": LiveStream(
        alerts.start_silence_alerts, _TICKS, _READ_WHOLE_LOADS
    ),
    "silver_repair": LiveStream(
        start_silver_repair,
        _TICKS,
        _READ_SIZE_LIMITED,
        merges=[SILVER_TICKS, repair.MARKET_DAYS],
    ),
    "gold_refresh": LiveStream(
        start_gold_refresh, _BOTH_FEEDS, _READ_SIZE_LIMITED, merges=refresh.TABLES
    ),
}


def keep_up(lake: Lake, names: Sequence[str]) -> None:
    """Compact the small files appended by the named streams, and vacuum files replaced by compaction or merges."""
    with temporary_scratch(lake.spark):
        for stream in map(LIVE_STREAMS.get, names):
            for spec in stream.appends:
                compact(lake.table(spec))
            for spec in (*stream.appends, *stream.merges):
                vacuum_table(lake.table(spec))


def run_live_service(
    lake: Lake,
    names: Sequence[str],
    trigger: Trigger = LIVE_TRIGGER,
    upkeep_seconds: float = HOUR_SECONDS,
) -> None:
    """Run the named ``LIVE_STREAMS`` concurrently, with maintenance every ``upkeep_seconds``. Raises if any fails."""

    def start_stream(stream: LiveStream) -> StreamingQuery:
        return stream.start(
            lake,
            *[stream.read(lake.journal(source)) for source in stream.sources],
            trigger=trigger
        )

    maintain_if_due = throttle(
        partial(keep_up, lake, names), upkeep_seconds, lake.clock
    )
    run_streams_concurrently(
        [partial(start_stream, LIVE_STREAMS[name]) for name in names],
        meanwhile=maintain_if_due,
    )
