"""Tests for streaming queries and their state under varying batch sizes, batch retries and failures."""

import itertools
import math
import os
import time
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import desc, lit
from barotick.sources.files import BATCH_SETTING
from barotick.sources.journal import JournalSpec
from barotick.sources.lake import (
    BRONZE_TICKS,
    BRONZE_WEATHER,
    GOLD_SIGNALS,
    SILVER_TICKS,
    SILVER_WEATHER,
    Lake,
)
from barotick.sources.landing import SCHEMAS
from barotick.sources.loads import Load
from barotick.sources.table import TableSpec
from barotick.streaming import alerts, boards, bronze, late_ticks, live, silver, windows
from barotick.streaming.replay import (
    NUM_BATCHES_CONF_KEY,
    TableReplay,
    replay_in_batches,
)
from barotick.streaming.runner import (
    AVAILABLE_NOW,
    CONTINUOUS_TRIGGER,
    run_streams_concurrently,
    start_foreach_batch,
)
from barotick.streaming.state import (
    DEFAULT_STATE_NAME,
    MissingStateError,
    ParquetStateStore,
)
from tests.builders import (
    create_arrow_table,
    at,
    collect_multiset,
    readings,
    ticks,
    collect_tuples,
)


class StreamCase(NamedTuple):
    start: Callable
    table: TableSpec | JournalSpec
    order: str = "ingested_at"
    feeds: tuple[str, ...] = ("market_ticks",)


BOTH = ("market_ticks", "weather_readings")
WEATHER = ("weather_readings",)
STREAM_CASES = {
    "silver_ticks_stream": StreamCase(silver.start_silver_ticks, SILVER_TICKS),
    "silver_weather_stream": StreamCase(
        silver.start_silver_weather, SILVER_WEATHER, feeds=WEATHER
    ),
    "stream_price_changes_reordered": StreamCase(
        late_ticks.start_reordering, late_ticks.REORDERED_CHANGES
    ),
    "stream_price_changes_drop_late": StreamCase(
        late_ticks.start_dropping_late, late_ticks.LOW_LATENCY_CHANGES
    ),
    "stream_tick_dedup": StreamCase(
        late_ticks.start_deduplicating, late_ticks.UNIQUE_TICKS
    ),
    "stream_latest_prices": StreamCase(boards.start_price_board, boards.PRICE_BOARD),
    "stream_move_distribution": StreamCase(
        boards.start_move_mart, boards.LIVE_MOVE_MART
    ),
    "stream_price_windows": StreamCase(
        windows.start_price_windows, windows.LIVE_PRICE_WINDOWS, "event_time"
    ),
    "stream_weather_windows_upsert": StreamCase(
        windows.start_weather_windows, windows.LIVE_WEATHER_WINDOWS, feeds=WEATHER
    ),
    "stream_market_weather_join": StreamCase(
        windows.start_live_signals, windows.LIVE_SIGNALS, "event_time", BOTH
    ),
    "stream_move_change_alerts": StreamCase(
        alerts.start_coincidence_alerts, alerts.COINCIDENCE_ALERTS, "event_time", BOTH
    ),
    "stream_silence_alerts": StreamCase(
        alerts.start_silence_alerts, alerts.SILENCE_ALERTS, "event_time"
    ),
    "silver_price_changes": StreamCase(live.start_silver_repair, SILVER_TICKS),
    "gold_market_weather_signals": StreamCase(
        live.start_gold_refresh, GOLD_SIGNALS, feeds=BOTH
    ),
}
OUT_OF_ORDER_TOLERANT_STREAMS = {
    "stream_price_windows",
    "stream_market_weather_join",
    "stream_silence_alerts",
}
# Batch boundaries per feed, in minutes. The weather feed leads at first, then the tick feed does.
BATCH_BOUNDARIES = {
    "market_ticks": (-400, 5, 15),
    "weather_readings": (-200, -195, -100),
}


def delete_last_commit(lake: Lake) -> None:
    """Delete the last commit from the lake's only checkpoint to simulate a crash after a batch wrote its output."""
    [commits_dir] = Path(lake.root).rglob("commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_batches(start_query, order_col, boundaries, *source_dfs):
    """Replay the inputs in batches, restarting the query for each batch and yielding it once it terminates."""
    feeds = [TableReplay(df, order_col, list(map(at, boundaries))) for df in source_dfs]
    for batch_index in range(len(boundaries) + 1):
        for feed in feeds:
            feed.deliver(batch_index)
        query = start_query(*[feed.stream for feed in feeds], trigger=AVAILABLE_NOW)
        query.awaitTermination()
        yield query


def read_latest_state(lake, spec, schema, name=DEFAULT_STATE_NAME):
    return sorted(
        collect_tuples(
            ParquetStateStore(lake.spark, lake.checkpoint(spec), schema, name).latest()
        )
    )


def test_reordering_quarantines_ticks_behind_watermark_and_buffers_the_rest(
    spark, lake
):
    ticks_df = ticks(
        spark,
        ("a", 0, 0.1),
        ("a", 5, 0.2),
        ("a", 30, 0.5),
        ("a", 20, 0.4, 40),
        ("a", 19, 0.3, 40),
    )
    output = lake.table(late_ticks.REORDERED_CHANGES)
    for _ in run_in_batches(
        partial(late_ticks.start_reordering, lake), "ingested_at", [35], ticks_df
    ):
        assert collect_tuples(output.read(), "prev_price", "yes_price") == [(0.1, 0.2)]
    assert collect_tuples(
        lake.journal(late_ticks.TOO_LATE_TICKS).read(), "yes_price"
    ) == [(0.3,)]
    late_ticks.flush_buffered_ticks(lake)
    assert sorted(collect_tuples(output.read(), "prev_price", "yes_price")) == [
        (0.1, 0.2),
        (0.2, 0.4),
        (0.4, 0.5),
    ]


def test_dropped_late_ticks_are_journaled_and_counted(spark, lake, caplog):
    caplog.set_level("INFO", "barotick")
    ticks_df = ticks(spark, ("a", 10, 0.5), ("a", 9, 0.9, 20), ("a", 10, 0.4, 20))
    list(
        run_in_batches(
            partial(late_ticks.start_dropping_late, lake), "ingested_at", [15], ticks_df
        )
    )
    assert collect_tuples(
        lake.table(late_ticks.LOW_LATENCY_CHANGES).read(), "prev_price", "yes_price"
    ) == [(0.5, 0.4)]
    assert collect_tuples(
        lake.journal(late_ticks.DROPPED_TICKS).read(), "yes_price"
    ) == [(0.9,)]
    assert "dropped 1 late ticks" in caplog.text


def test_silence_alert_fires_at_exact_timeout_and_evicts_state(spark, lake):
    ticks_df = ticks(
        spark,
        ("quiet", 0, None),
        ("busy", 40, 0.5),
        ("busy", 40 + 1 / 60e6, 0.5, 50),
        ("quiet", 0, 0.5, 60),
    )
    runs = run_in_batches(
        partial(alerts.start_silence_alerts, lake), "ingested_at", [50, 60], ticks_df
    )
    expected = [("quiet", at(0), at(30))]
    assert [
        collect_tuples(lake.journal(alerts.SILENCE_ALERTS).read()) for _ in runs
    ] == [[], expected, expected]
    assert read_latest_state(lake, alerts.SILENCE_ALERTS, "market_id string") == [
        ("busy",)
    ]
    assert collect_tuples(lake.journal(alerts.LATE_HEARTBEATS).read()) == [
        ("quiet", at(0))
    ]


def test_buffered_events_are_evicted_once_other_feed_advances_past_them(spark, lake):
    ticks_df = ticks(spark, ("a", 0, 0.1), ("a", 1, 0.2), ("a", 100, 0.3))
    pressures = {0: 1000.0, 31: 990.0, 32: 980.0, 75: 970.0}
    weather_df = readings(
        spark,
        *[
            ("x", minute, {"pressure_sea_level": value})
            for minute, value in pressures.items()
        ],
    )
    list(
        run_in_batches(
            partial(alerts.start_coincidence_alerts, lake),
            "event_time",
            [20],
            ticks_df,
            weather_df,
        )
    )
    assert sorted(
        collect_tuples(lake.journal(alerts.COINCIDENCE_ALERTS).read(), "delay_seconds")
    ) == [(-1500.0,), (1800.0,)]
    assert read_latest_state(
        lake, alerts.COINCIDENCE_ALERTS, "event_time timestamp", "open_events"
    ) == [(at(75),), (at(100),)]


def test_late_tick_does_not_duplicate_alert(spark, lake):
    ticks_df = ticks(
        spark,
        ("a", 0, 0.1),
        ("a", 5, 0.2),
        ("a", 3, 0.2, 30),
        ("a", 2, 0.2, 30),
        ("a", 4, 0.1, 30),
    )
    weather_df = readings(
        spark,
        *[
            ("x", minute, {"pressure_sea_level": 1000.0 + 2 * minute})
            for minute in (0, 1)
        ],
    )
    list(
        run_in_batches(
            partial(alerts.start_coincidence_alerts, lake),
            "ingested_at",
            [20],
            ticks_df,
            weather_df,
        )
    )
    assert collect_multiset(
        lake.journal(alerts.COINCIDENCE_ALERTS).read(), "move_time"
    ) == {(at(5),): 1, (at(4),): 1}


def test_finalized_windows_are_evicted_from_state_store(spark, lake):
    ticks_df = ticks(
        spark, ("a", 0, 0.25), ("a", 39, 0.5), ("a", 29, 0.75, 45), ("a", 40, 0.5, 45)
    )
    *_, query = run_in_batches(
        partial(windows.start_price_windows, lake), "ingested_at", [45], ticks_df
    )
    assert collect_tuples(
        lake.table(windows.LIVE_PRICE_WINDOWS).read(), "avg_yes_price", "tick_count"
    ) == [(0.5, 2)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


@pytest.mark.parametrize("ahead", ["ticks", "weather"])
def test_join_preserves_idle_feed_progress_across_restarts(spark, lake, ahead):
    minutes = range(0, 180, 10)
    source_dfs = {
        "ticks": ticks(spark, *[("a", minute, 0.5) for minute in minutes]),
        "weather": readings(spark, *[("x", minute, {}) for minute in minutes]),
    }
    feeds = [
        TableReplay(df, "event_time", [] if name == ahead else [at(50), at(90)])
        for name, df in source_dfs.items()
    ]
    for batch_index in range(3):
        for feed in feeds:
            feed.deliver(batch_index)
        windows.start_live_signals(
            lake, *[feed.stream for feed in feeds], AVAILABLE_NOW
        ).awaitTermination()
    expected = [(at(minute).timestamp(), 3) for minute in range(0, 150, 30)]
    assert (
        sorted(
            collect_tuples(
                lake.table(windows.LIVE_SIGNALS).read(), "window_ts", "tick_count"
            )
        )
        == expected
    )


def test_updates_dropped_by_watermark_are_logged(spark, lake, caplog):
    feed = TableReplay(
        ticks(spark, ("a", 100, 0.5), ("a", 0, 0.5, 200)), "ingested_at", [at(150)]
    )
    for batch_index in range(2):
        feed.deliver(batch_index)
        run_streams_concurrently(
            [partial(windows.start_price_windows, lake, feed.stream, AVAILABLE_NOW)]
        )
    assert caplog.text.count("1 late window updates dropped") == 1


def test_files_are_ingested_exactly_once_regardless_of_age(spark, lake, tmp_path):
    def write_landing_file(table_name, file_index, age_days, row):
        path = tmp_path / f"{table_name}.parquet" / f"{file_index}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(create_arrow_table([row], SCHEMAS[table_name]), path)
        os.utime(path, (time.time() - age_days * 86400,) * 2)

    for file_index, age_days in enumerate([0, 30, 0]):
        write_landing_file(
            "tick_messages", file_index, age_days, {"message_id": file_index}
        )
        write_landing_file(
            "weather_readings", file_index, age_days, {"humidity": file_index}
        )
        messages_df = bronze.bronze_ticks_ingest(spark, str(tmp_path), lake.root)
        weather_df = silver.silver_weather_stream(spark, str(tmp_path), lake.root)
    assert (
        collect_multiset(messages_df, "message_id")
        == collect_multiset(weather_df, "humidity")
        == {(0,): 1, (1,): 1, (2,): 1}
    )


def test_backlog_runs_in_multiple_batches_without_splitting_loads(
    spark, lake, configure
):
    configure(BATCH_SETTING, 1)
    null_source_ids = {"message_id": lit(None), "request_id": lit(None)}
    for load in range(2):
        load_df = ticks(
            spark,
            *[
                ("a", minute, 1.0 + minute, 10 + load)
                for minute in (2 * load + 1, 2 * load)
            ],
        )
        lake.journal(BRONZE_TICKS).append(
            load_df.withColumns(null_source_ids).repartitionByRange(
                2, desc("event_time")
            )
        )
    query = silver.start_silver_ticks(
        lake, lake.journal(BRONZE_TICKS).stream_loads(), AVAILABLE_NOW
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 3
    assert sorted(
        collect_tuples(lake.table(SILVER_TICKS).read(), "prev_price", "yes_price")
    ) == [(1, 2), (2, 3), (3, 4)]


def test_live_stream_backlog_output_is_independent_of_batch_size(
    spark, tmp_path, configure
):
    names = sorted(live.LIVE_STREAMS.keys() - {"price_windows", "signals"})
    table_specs = [
        spec
        for name in names
        for spec in (*live.LIVE_STREAMS[name].appends, *live.LIVE_STREAMS[name].merges)
    ]

    def process_backlog(lake):
        for minutes in [(0, 20), (100,)]:
            ticks_df = ticks(
                spark,
                *[("a", minute, 1.0 + minute, max(minutes)) for minute in minutes],
            )
            weather_df = readings(
                spark,
                *[
                    ("x", minute, {"pressure_sea_level": 900.0 + minute})
                    for minute in minutes
                ],
            )
            for spec, df in [(BRONZE_TICKS, ticks_df), (BRONZE_WEATHER, weather_df)]:
                df = df.withColumns({"message_id": lit(None), "request_id": lit(None)})
                lake.journal(spec).append(
                    df.repartitionByRange(len(minutes), desc("event_time"))
                )
        live.run_live_service(lake, names, AVAILABLE_NOW, upkeep_seconds=math.inf)
        outputs = [
            *map(lake.table, table_specs),
            *map(lake.journal, [alerts.COINCIDENCE_ALERTS, alerts.SILENCE_ALERTS]),
        ]
        batch_counts = [
            len(list(commits_dir.glob("[0-9]")))
            for commits_dir in Path(lake.root).rglob("commits")
        ]
        return batch_counts, [
            sorted(collect_tuples(output.read()), key=repr) for output in outputs
        ]

    batch_counts, single_batch_results = process_backlog(
        Lake(spark, str(tmp_path / "at_once"))
    )
    assert batch_counts == [1] * len(names) and all(single_batch_results)
    configure(BATCH_SETTING, 1)
    assert process_backlog(Lake(spark, str(tmp_path / "in_steps"))) == (
        [3] * len(names),
        single_batch_results,
    )


def test_replay_yields_configured_number_of_batches(spark, configure):
    configure(NUM_BATCHES_CONF_KEY, 250)
    assert (
        len(
            list(
                replay_in_batches(
                    "event_time", ticks(spark, ("a", 0, 0.1), ("a", 1, 0.1))
                )
            )
        )
        == 250
    )


def test_state_store_retains_last_two_batches_and_raises_on_missing_state(
    spark, tmp_path
):
    state_store = ParquetStateStore(spark, str(tmp_path), "id bigint")
    for batch_id in range(4):
        assert state_store.before(Load("stream", batch_id)).count() == batch_id
        state_store.save(spark.range(batch_id + 1), Load("stream", batch_id))
    assert sorted(path.name for path in (tmp_path / DEFAULT_STATE_NAME).iterdir()) == [
        "2",
        "3",
    ]
    with pytest.raises(MissingStateError):
        state_store.before(Load("stream", 9))


def test_silver_service_runs_both_streams_and_compacts(spark, lake):
    null_source_ids = {"message_id": lit(None), "request_id": lit(None)}
    for minute in range(3):
        lake.journal(BRONZE_TICKS).append(
            ticks(spark, ("a", minute, 1.0 + minute)).withColumns(null_source_ids)
        )
        lake.journal(BRONZE_WEATHER).append(
            readings(spark, ("x", minute, {"wind_speed": 20.0})).withColumns(
                null_source_ids
            )
        )
        silver.run_silver_service(
            lake, AVAILABLE_NOW, upkeep_seconds=0 if minute == 2 else 3600
        )
    assert collect_multiset(lake.table(SILVER_TICKS).read(), "price_change_pct") == {
        (100.0,): 1,
        (50.0,): 1,
    }
    assert collect_multiset(lake.table(SILVER_WEATHER).read(), "wind_severity") == {
        ("GALE",): 3
    }
    assert lake.table(SILVER_WEATHER).version().superseded


def test_live_service_runs_all_streams_and_vacuums_superseded_parts(spark, lake):
    clock = itertools.count(step=10_000)
    lake = replace(lake, clock=lambda: next(clock))
    null_source_ids = {"message_id": lit(None), "request_id": lit(None)}
    for run_index, names in enumerate(
        [list(live.LIVE_STREAMS), ["price_board", "unique_ticks"]]
    ):
        minutes = (120 * run_index, 120 * run_index + 1, 120 * run_index + 100)
        ticks_df = ticks(spark, *[("a", minute, 1.0 + minute) for minute in minutes])
        lake.journal(BRONZE_TICKS).append(ticks_df.withColumns(null_source_ids))
        lake.journal(BRONZE_WEATHER).append(
            readings(spark, *[("x", n, {}) for n in minutes]).withColumns(
                null_source_ids
            )
        )
        live.run_live_service(lake, names, AVAILABLE_NOW, upkeep_seconds=math.inf)

    for stream in live.LIVE_STREAMS.values():
        assert all(
            lake.table(spec).version().parts
            for spec in (*stream.appends, *stream.merges)
        )
    price_board = lake.table(boards.PRICE_BOARD)
    unique_ticks = lake.table(late_ticks.UNIQUE_TICKS)
    assert price_board.version().superseded and len(unique_ticks.version().parts) == 2
    live.keep_up(lake, ["price_board", "unique_ticks"])
    assert (
        not price_board.version().superseded and len(unique_ticks.version().parts) == 1
    )
    assert (
        collect_tuples(price_board.read(), "latest_price", "tick_count"),
        unique_ticks.read().count(),
    ) == ([(221.0, 6)], 6)


def test_one_failing_stream_stops_the_others(spark, lake):
    feed = TableReplay(ticks(spark, ("a", 0, 0.1)), "event_time", [])
    feed.deliver(0)
    queries = []

    def start_query(name, write_batch):
        queries.append(
            start_foreach_batch(
                feed.stream, write_batch, lake.path(name), CONTINUOUS_TRIGGER
            )
        )
        return queries[-1]

    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_streams_concurrently(
            [
                partial(start_query, "good", lambda *_: None),
                partial(start_query, "bad", lambda *_: 1 / 0),
            ]
        )
    assert [query.isActive for query in queries] == [False, False]
