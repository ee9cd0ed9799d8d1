"""Tests for the output and idempotency of backfills, incremental loads and the end-to-end pipeline."""

import itertools
import json
from contextlib import contextmanager
from functools import partial

import pytest

from barotick.catalog import get_jobs, build_standalone_sql
from barotick.operators.enrich import price_changes
from barotick.operators.merge import read_with_change_type
from barotick.plans import (
    backfill,
    gold,
    history,
    marts,
    medallion,
    refresh,
    repair,
    silver,
)
from barotick.sources.files import Files
from barotick.sources.lake import (
    BRONZE_TICKS,
    BRONZE_WEATHER,
    GOLD_SIGNALS,
    SILVER_TICKS,
)
from barotick.sources.landing import SCHEMAS, Landing
from barotick.sources.loads import Load
from tests.builders import (
    at,
    collect_multiset,
    create_df,
    readings,
    ticks,
    collect_tuples,
)
from tests.compare import assert_same_rows, run_sql

DAY_MINUTES = 24 * 60


@contextmanager
def stopped_at(table_name: str):
    """Interrupt the enclosed block just before it commits to the given table."""
    original_create_text = Files.create_text

    def create_text_or_fail(files, path, text):
        if f"/{table_name}/" in path:
            raise InterruptedError
        original_create_text(files, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "create_text", create_text_or_fail)
        yield


def test_archive_records_round_trip_through_json_lines(spark, lake, data_dirs):
    archive_df = backfill.parse_weather_archive(
        Landing(spark, data_dirs["odd"]).read("weather_archive")
    ).drop("request_id")
    backfill.write_json_lines(archive_df, lake.path("lines"))
    bronze = lake.journal(BRONZE_WEATHER)
    appended_counts = [
        backfill.append_weather_files(lake.path("lines"), bronze, Load("archive"))
        for _ in range(2)
    ]
    assert appended_counts == [archive_df.count(), 0]
    assert collect_multiset(bronze.read(), *archive_df.columns) == collect_multiset(
        archive_df
    )


@pytest.mark.parametrize(
    "name, options",
    [
        ("publish_price_messages", {"load": "monday"}),
        ("message_quarantine", {"load": "monday"}),
        ("backfill_price_history", {"load": "monday"}),
        ("merge_price_history", {}),
        ("upsert_weather_backfill", {}),
    ],
)
def test_job_is_idempotent(spark, lake, data_dirs, name, options):
    run_job = partial(
        get_jobs()[name], spark, data_dirs["odd"], lake_root=lake.root, **options
    )
    run_job()
    assert_same_rows(
        run_job().toArrow(), run_sql(build_standalone_sql(name), data_dirs["odd"])
    )


def test_history_merge_is_idempotent_after_interruption(spark, lake):
    table = lake.table(backfill.MERGED_TICKS)
    history_df = ticks(spark, ("a", 0, 0.9, 50), ("a", 60, 0.4, 50), ("a", 60, 0.3, 51))
    backfill.merge_ticks(
        table, ticks(spark, ("a", 0, 0.1), ("a", 0, 0.2)), backfill.LIVE_ORIGIN
    )
    with stopped_at(table.spec.name):
        backfill.merge_ticks(table, history_df, "history")
    for _ in range(2):
        backfill.merge_ticks(table, history_df, "history")
        assert collect_multiset(table.read(), "yes_price", "origin") == {
            (0.2, "live"): 1,
            (0.3, "history"): 1,
        }


def test_weather_history_upsert_fills_missing_data_and_reports_counts(spark, lake):
    table = lake.table(backfill.MERGED_WEATHER)
    backfill.upsert_live_weather(
        table, readings(spark, ("a", 0, {"wind_speed": 1.0}), ("a", 5, {}))
    )
    records = [
        {
            "ts": at(minute).isoformat(),
            "location_id": "a",
            "windSpeed": 9,
            "humidity": 80,
        }
        for minute in (0, 60)
    ]
    lines_df = create_df(
        spark,
        [(n, "file", json.dumps(r)) for n, r in enumerate(records)],
        SCHEMAS["weather_backfill"],
    )
    expected = {(1.0, 80, "both"): 1, (None, None, "live"): 1, (9.0, 80, "backfill"): 1}
    for expected_report in (
        backfill.UpsertReport(inserted=1, matched=1),
        backfill.UpsertReport(inserted=0, matched=2),
    ):
        assert backfill.upsert_weather_history(table, lines_df) == expected_report
        assert (
            collect_multiset(table.read(), "wind_speed", "humidity", "origin")
            == expected
        )


def test_late_ticks_repair_only_affected_silver_partitions(spark, lake):
    batches = [
        [
            ("a", 10, 0.1),
            ("a", DAY_MINUTES, 0.2),
            ("a", DAY_MINUTES, 0.2),
            ("a", 3 * DAY_MINUTES, 0.3),
            ("b", DAY_MINUTES, 0.5),
            ("b", DAY_MINUTES + 1, 0.6),
        ],
        [("a", 5, 0.7), ("a", 20, 0.8), ("a", DAY_MINUTES, 0.2), ("c", 0, 0.1)],
        [("a", 1, 0.9), ("c", 0, 0.1)],
    ]
    table = lake.table(SILVER_TICKS)
    repair.merge_arrivals(lake, ticks(spark, *batches[0]), Load("load", 0))
    last_day_parts = table.parts_on({"2025-09-04"})

    for table_name in (SILVER_TICKS.name, repair.MARKET_DAYS.name):
        with stopped_at(table_name):
            repair.merge_arrivals(lake, ticks(spark, *batches[1]), Load("load", 1))
    for _ in range(2):
        repair.merge_arrivals(lake, ticks(spark, *batches[1]), Load("load", 1))
    changed_df = read_with_change_type(table, Load("load", 1), "action").where(
        "action != 'kept'"
    )
    assert collect_multiset(
        changed_df, "prev_price", "yes_price", "action"
    ) == dict.fromkeys(
        [
            (0.7, 0.1, "inserted"),
            (0.1, 0.8, "inserted"),
            (0.8, 0.2, "updated"),
            (0.2, 0.2, "inserted"),
        ],
        1,
    )

    repair.merge_arrivals(lake, ticks(spark, *batches[2]), Load("load", 2))
    assert collect_multiset(table.read()) == collect_multiset(
        price_changes(ticks(spark, *itertools.chain(*batches)))
    )
    assert table.parts_on({"2025-09-04"}) == last_day_parts


def test_refresh_includes_former_first_tick_and_skips_unaffected_partitions(
    spark, lake
):
    weather_df = readings(
        spark, *[("x", day * DAY_MINUTES, {"humidity": 50}) for day in range(4)]
    )
    initial_ticks_df = ticks(
        spark,
        ("a", DAY_MINUTES, 0.1),
        ("a", DAY_MINUTES + 1, 0.2),
        ("a", 2 * DAY_MINUTES, 0.3),
        ("a", 3 * DAY_MINUTES, 0.4),
    )
    late_dfs = ticks(spark, ("a", 0, 0.5), ("a", 1, 0.6)), readings(
        spark, ("x", 2 * DAY_MINUTES, {"humidity": 51})
    )
    table = lake.table(GOLD_SIGNALS)
    refresh.refresh_signals(lake, initial_ticks_df, weather_df, Load("load", 0))
    last_day_parts = table.parts_on({"2025-09-04"})

    with stopped_at(GOLD_SIGNALS.name):
        refresh.refresh_signals(lake, *late_dfs, Load("load", 1))
    for _ in range(2):
        refresh.refresh_signals(lake, *late_dfs, Load("load", 1))
    result_df = read_with_change_type(table, Load("load", 1), "action").orderBy(
        "window_ts"
    )
    assert collect_tuples(
        result_df, "avg_yes_price", "tick_count", "avg_humidity", "action"
    ) == [
        (0.6, 1, 50.0, "inserted"),
        (0.15, 2, 50.0, "updated"),
        (0.3, 1, 50.5, "updated"),
        (0.4, 1, 50.0, "kept"),
    ]
    assert table.parts_on({"2025-09-04"}) == last_day_parts


def test_late_ticks_across_all_days_rewrite_only_affected_windows(spark, lake):
    minutes = [
        day * DAY_MINUTES + 30 * window for day in range(3) for window in range(8)
    ]
    ticks_df = ticks(
        spark, *[("a", minute + offset, 0.5) for minute in minutes for offset in (0, 1)]
    )
    weather_df = readings(
        spark, *[("x", minute, {"humidity": 50}) for minute in minutes]
    )
    table = lake.table(GOLD_SIGNALS)
    refresh.refresh_signals(lake, ticks_df, weather_df, Load("load", 0))
    initial_parts = set(table.version().parts)
    late_ticks_df = ticks(
        spark, *[("a", day * DAY_MINUTES + 65, 0.8) for day in range(3)]
    )
    refresh.refresh_signals(lake, late_ticks_df, weather_df, Load("load", 1))
    rewritten_df = table.read(set(table.version().parts) - initial_parts)
    assert (
        table.read().count(),
        collect_tuples(rewritten_df, "avg_yes_price", "tick_count"),
    ) == (24, [(0.6, 3)] * 3)


def test_resumed_backfill_does_not_load_duplicates(spark, lake, data_dirs):
    with stopped_at(SILVER_TICKS.name):
        history.backfill_end_to_end(spark, data_dirs["odd"], lake.root)
    result = history.backfill_end_to_end(spark, data_dirs["odd"], lake.root).toArrow()
    assert_same_rows(
        result, run_sql(build_standalone_sql("backfill_end_to_end"), data_dirs["odd"])
    )


def test_fully_rebuilt_tables_report_rows_and_reject_incremental_loads(spark, lake):
    ticks_df = ticks(
        spark, *[("a", 20 - minute, 0.1 + minute % 2) for minute in range(15)]
    )
    weather_df = readings(spark, ("x", 0, {}), ("y", 0, {}))
    silver.rebuild_silver(lake, ticks_df, weather_df)
    report = gold.rebuild_moves(lake)
    assert report.row_count == 14
    assert [row.event_time.timestamp() for row in report.preview] == [
        at(m).timestamp() for m in range(7, 17)
    ]
    assert [row.location_id for row in gold.rebuild_signals(lake).preview] == ["x", "y"]

    with pytest.raises(ValueError, match="cannot be repaired"):
        repair.merge_arrivals(lake, ticks_df, Load("load"))
    with pytest.raises(ValueError, match="cannot be refreshed"):
        refresh.refresh_signals(lake, ticks_df, weather_df, Load("load"))


def test_staging_view_is_registered_and_reads_current_silver_files(spark, lake):
    table = lake.table(SILVER_TICKS)
    for price in (0.2, 0.3):
        table.overwrite(price_changes(ticks(spark, ("a", 0, 0.1), ("a", 1, price))))
    marts.stage_ticks(spark, table.path)
    view_df = spark.sql(f"SELECT yes_price FROM {marts.TICKS_VIEW}")
    assert collect_tuples(view_df) == [(0.3,)]
    assert view_df.inputFiles() == table.read().inputFiles()


def test_medallion_pipeline_is_idempotent_after_interruptions(spark, lake, data_dirs):
    landing = Landing(spark, data_dirs["odd"])
    topics = landing.path("tick_messages"), landing.path("weather_messages")
    for table_name in (SILVER_TICKS.name, GOLD_SIGNALS.name):
        with stopped_at(table_name):
            medallion.run_medallion(lake, *topics)
    row_counts = medallion.run_medallion(lake, *topics)

    assert len(row_counts) == 8 and all(row_counts.values())
    assert row_counts[BRONZE_TICKS.name] == landing.read("tick_messages").count()
    assert medallion.run_medallion(lake, *topics) == row_counts
    assert collect_multiset(lake.table(GOLD_SIGNALS).read()) == collect_multiset(
        medallion.medallion_end_to_end(spark, landing.folder)
    )
