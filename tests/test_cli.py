"""Tests for the command-line interface."""

import re
import shutil
from pathlib import Path

import pytest

from barotick.catalog import get_jobs
from barotick.cli import build_parser, main
from barotick.defaults import DASHBOARD_LOCATION, DASHBOARD_MARKET
from barotick.sources import lake as tables
from barotick.sources.landing import Landing
from barotick.streaming.boards import PRICE_BOARD
from tests.builders import at, create_df


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(capsys.readouterr().out.split()) >= get_jobs().keys()


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert set(re.findall(r"`(\w+)`", readme)) >= get_jobs().keys()


def test_timestamp_without_offset_is_parsed_as_utc():
    args = build_parser().parse_args(
        ["run", "silver_ticks_resume", "--data", "x", "--cutoff", "2025-09-01T00:30"]
    )
    assert args.cutoff == at(30)


def test_run_passes_job_parameters_and_writes_output(spark, data_dirs, tmp_path):
    output_path = str(tmp_path / "top")
    main(
        [
            "run",
            "top_daily_moves",
            "--data",
            data_dirs["sample"],
            "--top",
            "2",
            "--out",
            output_path,
        ]
    )
    assert {row.move_rank for row in spark.read.parquet(output_path).collect()} == {
        1,
        2,
    }


def test_builds_all_lake_layers(spark, data_dirs, lake, tmp_path, capsys):
    landing = Landing(spark, data_dirs["sample"])
    history_path = tmp_path / "history.jsonl"
    history_path.write_text('{"ts": "2025-08-01T00:00:00Z", "location_id": "x"}\n\n')
    topic_args = [
        "--tick-topic",
        landing.path("tick_messages"),
        "--weather-topic",
        landing.path("weather_messages"),
    ]
    commands = [
        ["bronze", "--once", *topic_args],
        ["silver", "--once"],
        *[["backfill", "--files", str(history_path)]] * 2,
        ["silver", "--once"],
        ["maintain"],
        ["gold"],
        ["snapshots"],
        [
            "dashboard",
            "--market",
            DASHBOARD_MARKET,
            "--location",
            DASHBOARD_LOCATION,
            "--out",
            str(tmp_path / "page"),
        ],
        ["live", "--once", "price_board"],
        ["handoff", "--out", str(tmp_path / "exports")],
    ]
    for command in commands:
        main([*command, "--lake", lake.root])

    assert (
        lake.table(tables.SILVER_WEATHER).read().count()
        == landing.read("weather_messages").count() + 1
    )
    assert (
        f"{tables.GOLD_SIGNALS.name}\t{lake.table(tables.GOLD_SIGNALS).read().count()}"
        in capsys.readouterr().out
    )
    for spec in (
        tables.GOLD_SIGNALS,
        tables.MART_LEAD_LAG,
        tables.PRICE_SNAPSHOT,
        tables.WEATHER_SNAPSHOT,
    ):
        assert not lake.table(spec).read().isEmpty()
    assert not lake.table(PRICE_BOARD).read().isEmpty()
    exported_df = spark.read.parquet(str(tmp_path / "exports" / "price_windows"))
    assert exported_df.count() == lake.table(tables.PRICE_SNAPSHOT).read().count()
    row_counts = {
        table_dir.name: spark.read.parquet(str(table_dir)).count()
        for table_dir in (tmp_path / "page").iterdir()
    }
    assert (row_counts["headline_figures"], row_counts["fit_line"]) == (1, 100)
    assert row_counts["chart_series"] >= row_counts["scatter_pairs"] > 0

    attrition_df = get_jobs()["tick_attrition"](spark, lake.root)
    assert (
        sum(row.bronze_ticks for row in attrition_df.collect())
        == landing.read("tick_messages").count()
    )


def test_history_load_is_idempotent_and_reports_row_counts(
    spark, data_dirs, lake, capsys
):
    for _ in range(2):
        main(["history", "--lake", lake.root, "--data", data_dirs["odd"]])
    counts = [int(line.split("\t")[1]) for line in capsys.readouterr().out.splitlines()]
    bronze_counts = [
        lake.journal(spec).read().count()
        for spec in (tables.BRONZE_TICKS, tables.BRONZE_WEATHER)
    ]
    assert [counts[0], counts[1] + counts[2]] == bronze_counts and min(
        counts[:3]
    ) > 0 == max(counts[3:])


def test_maintain_lists_expired_files_from_previous_process(spark, lake, tmp_path):
    snapshot = lake.table(tables.PRICE_SNAPSHOT)
    snapshot.overwrite(create_df(spark, [(0, "old", 0.5, 1)], snapshot.spec.schema))
    superseded_files = {Path(path).name for path in snapshot.read().inputFiles()}
    snapshot.overwrite(create_df(spark, [(0, "new", 0.5, 1)], snapshot.spec.schema))

    lake_copy = shutil.copytree(lake.root, tmp_path / "inherited")
    expired_list_path = str(tmp_path / "expired")
    main(
        [
            "maintain",
            "--lake",
            str(lake_copy),
            "--retention-seconds",
            "0",
            "--expired-list",
            expired_list_path,
        ]
    )
    assert {
        Path(row.value).name for row in spark.read.text(expired_list_path).collect()
    } == superseded_files
    assert superseded_files < {path.name for path in lake_copy.rglob("*.parquet")}
