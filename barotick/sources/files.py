"""Read and write Parquet directories on any file system that Spark supports.

The library only deletes directories that this process named and wrote. All deletes go through
``Files.remove_own``, which enforces this.
"""

import posixpath
import uuid
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

BATCH_SETTING = "spark.barotick.batchBytes"
DEFAULT_BATCH_BYTES = 64 * 1024**3
# Object stores where a directory rename is a non-atomic, file-by-file copy.
OBJECT_STORES = (
    "cos",
    "cosn",
    "gs",
    "obs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
)
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default, a file stream ignores files over a week older than the newest, which can skip restored or moved files.
_MAX_FILE_AGE = "365000d"

_private_folders: set[str] = set()


def unique_name() -> str:
    """Generate a file or directory name that is unique across writers."""
    return uuid.uuid4().hex


def new_folder(parent: str, prefix: str = "") -> str:
    """Return a unique directory path and register it as owned by this process, without creating it."""
    path = posixpath.join(parent, prefix + unique_name())
    _private_folders.add(path)
    return path


def require_atomic_renames(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if ``path`` is on an object store without atomic directory renames.

    Working directories owned by this process are exempt because they have no other readers.
    """
    scheme = (
        urlsplit(path).scheme
        or urlsplit(spark._jsc.hadoopConfiguration().get("fs.defaultFS")).scheme
    )
    if scheme in OBJECT_STORES and not path.startswith(tuple(_private_folders)):
        raise ValueError(
            f"{path} is on {scheme}, which cannot rename atomically, so readers could see half a change"
        )


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the approximate input byte limit per micro-batch, used to process a backlog incrementally."""
    return int(spark.conf.get(BATCH_SETTING, str(DEFAULT_BATCH_BYTES)))


class Files:
    """A minimal wrapper around the Hadoop FileSystem for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._system.isFile(self._path(path))

    def names(self, path: str) -> list[str]:
        """List the non-hidden entries in the directory at ``path``, sorted by name."""
        statuses = (
            self._system.listStatus(self._path(path)) if self.exists(path) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        """Create the directory at ``path`` and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Atomically rename ``source`` to ``target`` without overwriting an existing path."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"cannot move {source} to {target}")
            )
        if source in _private_folders:
            _private_folders.remove(source)
            _private_folders.add(target)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        staging_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{unique_name()}"
        )
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_path, path)

    def remove_own(self, path: str) -> bool:
        """Delete a directory or partition if this process owns it, and return whether it was deleted.

        Deleting the last partition also deletes its parent directory.
        """
        parent = posixpath.dirname(path)
        if _private_folders.isdisjoint((path, parent)):
            return False
        self._system.delete(self._path(path), True)
        _private_folders.discard(path)
        if parent in _private_folders and not self.names(parent):
            self.remove_own(parent)
        return True


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet files under ``paths`` recursively. With no paths, tell the optimizer that the result is empty."""
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    return df if paths else df.limit(0)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    in_steps: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream a single file, or all existing and new files under a directory, recursively and regardless of age.

    ``in_steps`` caps each micro-batch at ``get_batch_bytes``, so files written together may arrive in separate batches.
    """
    if Files(spark, path).is_file(path):
        # The streaming file source only accepts a single file as a glob pattern.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    rate_limit = {"maxBytesPerTrigger": get_batch_bytes(spark)} if in_steps else {}
    return spark.readStream.load(
        path,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        **rate_limit,
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``. A missing column raises an error."""
    return df.selectExpr(
        *[f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema]
    )


def write_folder(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write ``df`` to a new Parquet directory and return the row count, observed so the plan runs only once."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(
        path, partitionBy=partition_by
    )
    return observation.get["rows"]


def publish_folder(df: DataFrame, path: str, if_empty: bool = False) -> int:
    """Write a Parquet directory atomically and return the number of rows added.

    An existing directory was published by an earlier attempt and is left unchanged. An empty DataFrame is
    published only when ``if_empty`` is set.
    """
    fs = Files(df.sparkSession, path)
    if fs.exists(path):
        return 0
    staging_dir = new_folder(posixpath.dirname(path), "_draft-")
    row_count = write_folder(df, staging_dir)
    if row_count or if_empty:
        fs.move(staging_dir, path)
    else:
        fs.remove_own(staging_dir)
    return row_count
