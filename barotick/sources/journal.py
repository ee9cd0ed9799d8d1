"""An append-only table stored as plain Parquet, with each load committed atomically as a subdirectory.

Files are never rewritten, so no manifest is needed and any Parquet reader can read the table. Unlike the output of
Spark's streaming file sink, it accepts both streaming writes and batch backfills.
"""

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barotick.sources.files import (
    FILE_LISTING_SCHEMA,
    Files,
    conform_to_schema,
    publish_folder,
    read_folders,
    require_atomic_renames,
    stream_files,
    unique_name,
)
from barotick.sources.loads import Load


@dataclass(frozen=True)
class JournalSpec:
    """A journal's path relative to the lake root, and its schema."""

    name: str
    schema: str


@dataclass(frozen=True)
class LoadStream:
    """A stream of file paths, with a ``read`` function that loads the rows for a micro-batch of paths."""

    files: DataFrame
    read: Callable[[DataFrame], DataFrame]


class Journal:
    """Reads and appends to the journal at ``path``. A journal that was never written is empty."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        require_atomic_renames(spark, path)
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._files = Files(spark, path)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return read_folders(
            self.spark,
            [self.path] if self._files.exists(self.path) else [],
            self._schema,
        )

    def read_stream(self, in_steps: bool = False) -> DataFrame:
        """Stream existing and new rows. ``in_steps`` limits micro-batch size and may split a load across batches."""
        self._ensure_folder()
        return stream_files(self.spark, self.path, self._schema, in_steps)

    def stream_loads(self) -> LoadStream:
        """Stream existing and new rows in bounded micro-batches that never split a load.

        Each file directly under the journal root is treated as a separate load.
        """
        self._ensure_folder()
        files = stream_files(
            self.spark,
            self.path,
            FILE_LISTING_SCHEMA,
            in_steps=True,
            file_format="binaryFile",
        )
        return LoadStream(files.select("path"), self._whole_loads)

    def append(self, df: DataFrame, load: Load | None = None) -> int:
        """Append ``df`` and return the row count, or 0 if the subdirectory for ``load`` already exists."""
        name = (
            f"{uuid.uuid5(uuid.NAMESPACE_OID, load.writer).hex}-{load.number}"
            if load
            else unique_name()
        )
        return publish_folder(
            conform_to_schema(df, self._schema), posixpath.join(self.path, name)
        )

    def _whole_loads(self, batch_files: DataFrame) -> DataFrame:
        """Read all rows of every load whose first file is in ``batch_files``."""
        root = self._files.qualified(self.path)
        names_by_dir = defaultdict(set)
        for file in batch_files.collect():
            names_by_dir[posixpath.dirname(file.path)].add(
                posixpath.basename(file.path)
            )
        root_files = [posixpath.join(root, name) for name in names_by_dir.pop(root, ())]
        load_dirs = [
            directory
            for directory, names in names_by_dir.items()
            if self._files.names(directory)[0] in names
        ]
        return read_folders(
            batch_files.sparkSession, root_files + load_dirs, self._schema
        )

    def _ensure_folder(self) -> None:
        if not self._files.exists(self.path):
            self._files.make_folder(self.path)
