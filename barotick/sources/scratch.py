"""Scratch directories under the cluster's shared checkpoint directory.

A lazily evaluated DataFrame may still read these directories, so outside ``temporary_scratch`` they are left to the
cleanup policy of ``spark.checkpoint.dir``.
"""

import posixpath
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from barotick.sources.files import Files, new_folder, read_folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new scratch directory that is accessible to all executors."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barotick-"))
        root = sc.getCheckpointDir()
    folder = new_folder(posixpath.join(root, "barotick"), f"{prefix}-")
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. Use only when no lazy DataFrame will read them afterwards."""
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            Files(spark, folder).remove_own(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, avoiding recomputation even after executor loss."""
    folder = scratch_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return read_folders(df.sparkSession, [folder], df.schema)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the aggregate ``metric``, computed in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, metric.alias("figure"))),
        observation.get["figure"],
    )
