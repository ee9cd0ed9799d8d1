"""Tests for tables, upserts, table maintenance and scratch storage."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from barotick.operators.merge import make_reduce_combiner, make_replace_combiner, upsert
from barotick.plans.maintenance import compact, vacuum_table
from barotick.session import run_concurrently
from barotick.sources.files import Files
from barotick.sources.journal import JournalSpec
from barotick.sources.lake import SILVER_WEATHER
from barotick.sources.loads import Load
from barotick.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    temporary_scratch,
)
from barotick.sources.table import PARTS_DIR, ConcurrentWriteError, Table, TableSpec
from barotick.sources.trees import read_tree
from barotick.streaming.runner import AVAILABLE_NOW, start_foreach_batch
from tests.builders import at, collect_multiset, create_df, collect_tuples

SPEC = TableSpec("counts", "key string, time timestamp, n bigint", time="time")
DAY_MINUTES = 24 * 60


def rows(spark, *records):
    return create_df(
        spark, [(key, at(minute), n) for key, minute, n in records], SPEC.schema
    )


def get_input_files(table: Table) -> set[str]:
    return set(table.read().inputFiles())


def stop_here(*_, **__):
    raise InterruptedError


@pytest.fixture(params=["by day", "whole"])
def table(request, lake) -> Table:
    return replace(lake, by_day=request.param == "by day").table(SPEC)


@pytest.fixture
def journal(lake):
    return lake.journal(JournalSpec("journal", SPEC.schema))


def test_table_starts_empty_and_skips_duplicate_loads(spark, table):
    assert collect_tuples(table.read()) == []
    loads = [
        Load("one", 0),
        Load("one", 0),
        Load("one", 1),
        Load("one", 0),
        Load("two", 0),
        None,
    ]
    assert [
        table.append(rows(spark, ("a", 0, 1), ("b", None, 1)), load) for load in loads
    ] == [2, 0, 2, 0, 2, 2]
    assert collect_multiset(table.read(), "key") == {("a",): 4, ("b",): 4}


def test_concurrent_appends_are_all_committed(spark, table):
    run_concurrently(
        spark, *[lambda n=n: table.append(rows(spark, ("a", 0, n))) for n in range(9)]
    )
    assert table.version().number == 9
    assert sorted(collect_tuples(table.read(), "n")) == [(n,) for n in range(9)]


def test_reads_are_snapshot_isolated_and_failed_write_leaves_table_unchanged(
    spark, table
):
    table.overwrite(rows(spark, ("old", 0, 1)))
    snapshot_df = table.read()
    table.overwrite(table.read().withColumn("key", lit("new")))
    with pytest.raises(PySparkException):
        table.overwrite(table.read().withColumn("key", raise_error("broken")))
    assert (
        collect_tuples(snapshot_df, "key"),
        collect_tuples(table.read(), "key"),
    ) == ([("old",)], [("new",)])


def test_rewriting_stale_parts_raises_concurrent_write_error(spark, table):
    table.append(rows(spark, ("old", 0, 1)))
    stale_parts = table.version().parts
    table.overwrite(rows(spark, ("new", 0, 1)))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(stale_parts, 1)
    assert collect_tuples(table.read(), "key") == [("new",)]


def test_journal_starts_empty_and_skips_duplicate_loads(spark, journal):
    assert collect_tuples(journal.read()) == []
    loads = [
        Load("one", 0),
        Load("one", 0),
        Load("one", 1),
        Load("one", 0),
        Load("two/é", 0),
        None,
    ]
    assert [
        journal.append(rows(spark, ("a", 0, 1), ("b", None, 1)), load) for load in loads
    ] == [2, 0, 2, 0, 2, 2]
    assert journal.append(rows(spark)) == 0
    assert collect_multiset(journal.read(), "key") == {("a",): 4, ("b",): 4}
    assert len(list(Path(journal.path).iterdir())) == 4


def test_stream_processes_rows_exactly_once_despite_retries_and_compaction(
    spark, lake, journal, table, monkeypatch
):
    def process_available():
        start_foreach_batch(
            journal.read_stream(), table.append, lake.checkpoint(SPEC), AVAILABLE_NOW
        ).awaitTermination()

    journal.append(rows(spark, ("a", 0, 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "move", stop_here)
        journal.append(rows(spark, ("b", 0, 1)), Load("writer"))
    for _ in range(2):
        process_available()
        journal.append(rows(spark, ("b", 0, 1)), Load("writer"))
    compact(table)
    process_available()
    assert (
        collect_multiset(journal.read(), "key")
        == collect_multiset(table.read(), "key")
        == {("a",): 1, ("b",): 1}
    )


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent_per_load(
    spark, lake
):
    table = lake.table(SPEC)
    table.append(rows(spark, ("a", 0, 1), ("a", DAY_MINUTES, 1), ("b", DAY_MINUTES, 1)))
    files_before = get_input_files(table)
    sum_combiner = make_reduce_combiner(
        lambda combined_df: combined_df.groupBy("key", "time").agg(
            F.sum("n").alias("n")
        )
    )
    for _ in range(2):
        upsert(
            table,
            rows(spark, ("a", DAY_MINUTES, 10), ("c", 2 * DAY_MINUTES, 10)),
            sum_combiner,
            Load("adder"),
        )

    assert collect_multiset(table.read()) == collect_multiset(
        rows(
            spark,
            ("a", 0, 1),
            ("a", DAY_MINUTES, 11),
            ("b", DAY_MINUTES, 1),
            ("c", 2 * DAY_MINUTES, 10),
        )
    )
    assert [
        Path(path).parent.name for path in files_before & get_input_files(table)
    ] == ["day=2025-09-01"]


def test_upsert_matches_rows_in_unpartitioned_files(spark, lake):
    replace(lake, by_day=False).table(SPEC).append(
        rows(spark, ("a", 0, 1), ("a", DAY_MINUTES, 1))
    )
    upsert(
        lake.table(SPEC),
        rows(spark, ("a", DAY_MINUTES, 2)),
        make_replace_combiner(["key", "time"]),
    )
    assert collect_multiset(lake.table(SPEC).read()) == collect_multiset(
        rows(spark, ("a", 0, 1), ("a", DAY_MINUTES, 2))
    )


def test_compaction_preserves_rows_and_is_idempotent(spark, table, monkeypatch):
    for _ in range(3):
        table.append(
            rows(
                spark,
                ("a", 0, 1),
                ("a", 0, 1),
                (None, None, None),
                ("b", DAY_MINUTES, 2),
            )
        )
    rows_before = collect_multiset(table.read())
    files_before = get_input_files(table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "create_text", stop_here)
        compact(table)
    assert compact(table, target_bytes=10) == (len(files_before), len(files_before))

    expected_file_count = 3 if table.spec.time else 1
    assert compact(table) == (len(files_before), expected_file_count)
    version = table.version()
    assert compact(table) == (expected_file_count, expected_file_count)
    assert table.version() == version
    assert (
        collect_multiset(table.read())
        == collect_multiset(read_tree(spark, table.path, SPEC))
        == rows_before
    )


def test_compact_and_vacuum_are_noops_on_empty_table(table):
    assert compact(table) == (0, 0)
    assert collect_tuples(vacuum_table(table)) == []


def test_vacuum_deletes_superseded_files_only_after_retention_period(spark, table):
    now = SimpleNamespace(seconds=0)
    table.clock = lambda: now.seconds
    table.append(rows(spark, ("old", 0, 1)).coalesce(1))
    table.overwrite(rows(spark, ("new", 0, 1)).coalesce(1))

    def vacuum_at(seconds):
        now.seconds = seconds
        return {
            status: table.files.exists(path)
            for path, status in collect_tuples(vacuum_table(table), "path", "status")
        }

    assert vacuum_at(3600) == {"current": True, "retained": True}
    assert vacuum_at(3601) == {"current": True, "deleted": False}
    assert vacuum_at(10**6) == {"current": True}
    assert collect_tuples(table.read(), "key") == [("new",)]
    assert table.version().superseded == {}
    assert len(table.files.names(table.folder(PARTS_DIR))) == 1


def test_vacuum_reports_but_never_deletes_externally_written_files(
    spark, table, tmp_path
):
    for key in ("old", "new"):
        table.overwrite(rows(spark, (key, 0, 1)))
    external_table = Table(
        spark, str(shutil.copytree(table.path, tmp_path / "foreign")), table.spec
    )
    file_statuses = collect_tuples(
        vacuum_table(external_table, retention_seconds=0), "path", "status"
    )
    assert {status for _, status in file_statuses} == {"current", "expired"}
    assert all(external_table.files.exists(path) for path, _ in file_statuses)
    assert not table.files.remove_own(table.path)


def test_read_tree_recurses_and_skips_hidden_and_non_data_files(spark, tmp_path):
    for folder in ("a", "b/year=2025/deep", "_log", "b/.hidden"):
        rows(spark, (folder, 0, 1)).write.parquet(str(tmp_path / folder))
    (tmp_path / "notes.txt").write_text("no data")
    assert collect_multiset(read_tree(spark, str(tmp_path), SPEC), "key") == {
        ("a",): 1,
        ("b/year=2025/deep",): 1,
    }


def test_read_tree_maps_json_field_names_to_measure_columns(spark, tmp_path):
    create_df(spark, [(1.5, 80)], "windSpeed double, humidity int").write.parquet(
        str(tmp_path / "theirs")
    )
    create_df(spark, [(2.5, 90)], "wind_speed double, humidity int").write.parquet(
        str(tmp_path / "ours")
    )
    weather_df = read_tree(spark, str(tmp_path), SILVER_WEATHER)
    assert collect_multiset(weather_df, "wind_speed", "humidity") == {
        (1.5, 80): 1,
        (2.5, 90): 1,
    }


def test_delta_table_is_never_read_as_plain_parquet(spark, tmp_path):
    rows(spark, ("maybe superseded", 0, 1)).write.parquet(str(tmp_path / "data"))
    (tmp_path / "_delta_log").mkdir()
    with pytest.raises((Py4JJavaError, PySparkException), match="(?i)delta"):
        read_tree(spark, str(tmp_path), SPEC)


def test_temporary_scratch_cleans_up_only_its_own_files(spark):
    [retained_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with temporary_scratch(spark):
        [[temp_file]] = run_concurrently(
            spark, lambda: materialize(spark.range(1, numPartitions=1)).inputFiles()
        )
    assert [Files(spark, path).exists(path) for path in (retained_file, temp_file)] == [
        True,
        False,
    ]


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={CHECKPOINT_SETTING: "hdfs://cluster/shared"}
    )
    assert scratch_folder(configured_spark, "rows").startswith("hdfs://cluster/shared/")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
