"""Tests for exports to external tools and the storage requirements of exports and lakes."""

import pyarrow.parquet as pq
import pytest

from barotick.sources.exports import PREVIOUS_EXPORTS_DIR, export
from barotick.sources.files import Files, new_folder, require_atomic_renames
from barotick.sources.journal import Journal
from barotick.sources.lake import Lake


def read_parquet_ids(directory):
    return sorted(
        row_id
        for file in directory.rglob("*.parquet")
        for row_id in pq.read_table(file)["id"].to_pylist()
    )


def test_export_replaces_output_and_retains_previous_version(spark, tmp_path):
    for count in (3, 5):
        assert export(spark.range(count), str(tmp_path / "series")) == count
    assert (
        read_parquet_ids(tmp_path / "series"),
        read_parquet_ids(tmp_path / PREVIOUS_EXPORTS_DIR),
    ) == ([0, 1, 2, 3, 4], [0, 1, 2])


def test_interrupted_export_recovers_on_retry(spark, tmp_path):
    path = str(tmp_path / "series")
    original_move = Files.move

    def fail_on_final_move(files, source, target):
        if target == path:
            raise InterruptedError
        original_move(files, source, target)

    export(spark.range(1), path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "move", fail_on_final_move)
        export(spark.range(2), path)
    export(spark.range(2), path)
    assert read_parquet_ids(tmp_path / "series") == [0, 1]


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        export(spark.range(5), str(tmp_path / "theirs"))
    assert read_parquet_ids(tmp_path) == [0, 1]


@pytest.mark.parametrize("root", ["s3a://made-up/lake", "gs://made-up/lake"])
def test_rejects_storage_without_atomic_renames(spark, root):
    df = spark.range(1)
    for operation in (
        lambda: Lake(spark, root),
        lambda: Journal(spark, root, "id int"),
        lambda: export(df, root),
    ):
        with pytest.raises(ValueError, match="cannot rename atomically"):
            operation()


def test_scratch_directory_is_allowed_on_object_store(spark):
    require_atomic_renames(spark, new_folder("s3a://made-up/scratch") + "/silver")
