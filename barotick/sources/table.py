"""A versioned Parquet table with atomic commits, for overwrites, merges and compaction.

Spark writes the data to immutable directories called *parts*. A numbered JSON manifest in ``_versions`` lists
the parts that make up the table, and a write is committed when the next manifest appears. Readers therefore
see a consistent snapshot, and an interrupted write leaves the table unchanged.

Like Spark's streaming checkpoints, this requires a file system with atomic renames. Appends and compaction
may run concurrently; overwrites and merges assume a single writer.
"""

import bisect
import json
import posixpath
import threading
import time
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    pmod,
    regexp_extract,
    unix_seconds,
)
from pyspark.sql.types import StructType

from barotick.functions.times import DAY_SECONDS, WINDOW_SECONDS, utc_date
from barotick.sources.files import (
    FILE_LISTING_SCHEMA,
    Files,
    conform_to_schema,
    new_folder,
    read_folders,
    write_folder,
)
from barotick.sources.loads import Load

VERSIONS_DIR = "_versions"
PARTS_DIR = "parts"
DAY_COLUMN = "day"
UNDATED = "undated"
WINDOW_MARK = "w"
DEFAULT_WRITER = ""
CHANGE_TRACKING_SCHEMA = "changed_by string, change_type string"

# A rename can overwrite an existing file on local file systems, so serialize commits within the process.
_commit_lock = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another writer replaced the parts that this write was based on. Retry the job."""


@dataclass(frozen=True)
class TableSpec:
    """A table's location in the lake, schema and partitioning.

    ``time`` is the timestamp or epoch-seconds column whose UTC date partitions the table. Rows are shuffled by day
    before writing, unless the input is already ``clustered`` by time. ``by_window`` stores each half-hour window
    in its own part, which can be replaced independently. With ``tracks_changes``, each row also records whether
    and how the latest incremental load changed it.
    """

    name: str
    schema: str
    time: str | None = None
    clustered: bool = False
    by_window: bool = False
    tracks_changes: bool = False


@dataclass
class Version:
    """A table manifest: the active parts, each writer's latest load, and when each old part was superseded."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    superseded: dict[str, float] = field(default_factory=dict)

    def holds(self, load: Load | None) -> bool:
        """Return whether ``load`` is already committed. Anonymous writes are never treated as duplicates."""
        return (
            load is not None
            and load.writer != DEFAULT_WRITER
            and self.loads.get(load.writer, -1) >= load.number
        )


def day_of(time: Column) -> Column:
    """Return the day partition value for a timestamp or epoch-seconds column."""
    return coalesce(utc_date(time.cast("timestamp")).cast("string"), lit(UNDATED))


def window_name(time: Column) -> Column:
    """Return the partition value for a ``by_window`` table: the day and the index of its half-hour window."""
    window_index = floor(
        pmod(unix_seconds(time.cast("timestamp")), lit(DAY_SECONDS)) / WINDOW_SECONDS
    )
    return concat_ws(WINDOW_MARK, day_of(time), window_index.cast("string"))


def day_of_part(part: str) -> str | None:
    """Return a part's day or window partition value, or None if it is unpartitioned."""
    return part.partition(f"/{DAY_COLUMN}=")[2] or None


class Table:
    """Reads and writes the table at ``path``. A table that was never written is empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        clock: Callable[[], float] = time.time,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.clock = clock
        self.files = Files(spark, path)
        self._stored = StructType.fromDDL(
            f"{spec.schema}, {CHANGE_TRACKING_SCHEMA}"
            if spec.tracks_changes
            else spec.schema
        )

    def version(self) -> Version:
        """Return the current version. Version numbers are contiguous, so a binary search avoids a directory listing."""

        def is_missing(version_number: int) -> bool:
            return not self.files.exists(self._version_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            Version(**json.loads(self.files.read_text(self._version_path(latest))))
            if latest
            else Version()
        )

    def folder(self, part: str) -> str:
        """Return the full path of a part."""
        return posixpath.join(self.path, part)

    def parts_on(self, partitions: Iterable[str]) -> list[str]:
        """Return the active parts that may overlap ``partitions``, given as ``day_of`` or ``window_name`` values."""
        requested = set(partitions)
        enclosing = {
            None,
            *requested,
            *(value.partition(WINDOW_MARK)[0] for value in requested),
        }
        partition_by_part = {part: day_of_part(part) for part in self.version().parts}
        return [
            part
            for part, value in partition_by_part.items()
            if value in enclosing or value.partition(WINDOW_MARK)[0] in requested
        ]

    def read(
        self, parts: Iterable[str] | None = None, with_changes: bool = False
    ) -> DataFrame:
        """Read the current version, or only the given parts."""
        return read_folders(
            self.spark,
            self._folders(parts),
            self._stored if with_changes else self.spec.schema,
        )

    def data_files(self, parts: Iterable[str] | None = None) -> DataFrame:
        """List the ``part``, ``path`` and ``bytes`` of each file in the current version, or in the given parts."""
        part = regexp_extract(
            "path", f"/({PARTS_DIR}/[^/]+(?:/{DAY_COLUMN}=[^/]+)?)/[^/]+$", 1
        )
        listing = self.spark.read.load(
            self._folders(parts),
            "binaryFile",
            FILE_LISTING_SCHEMA,
            recursiveFileLookup=True,
        )
        return listing.select(part.alias("part"), "path", col("length").alias("bytes"))

    def append(self, df: DataFrame, load: Load | None = None) -> int:
        """Append ``df`` and return its row count, or 0 if ``load`` is already committed."""
        return self.replace((), df, load)

    def overwrite(self, df: DataFrame, load: Load | None = None) -> int:
        """Overwrite the table with ``df`` and return its row count, or 0 if ``load`` is already committed."""
        return self.replace(self.version().parts, df, load)

    def replace(
        self, parts: Collection[str], df: DataFrame, load: Load | None = None
    ) -> int:
        """Replace ``parts`` with ``df`` and return its row count, or 0 if ``load`` is already committed."""
        if load and self.version().holds(load):
            return 0
        if self.spec.tracks_changes and "changed_by" not in df.columns:
            df = df.withColumns({"changed_by": lit(None), "change_type": lit(None)})
        df = conform_to_schema(df, self._stored)
        part = self._new_part()
        if self.spec.time:
            with_day = df.withColumn(
                DAY_COLUMN,
                (window_name if self.spec.by_window else day_of)(col(self.spec.time)),
            )
            # Rebalance to keep the file count per day low and to split days that are too large for one task.
            row_count = write_folder(
                (
                    with_day
                    if self.spec.clustered
                    else with_day.hint("rebalance", DAY_COLUMN)
                ),
                self.folder(part),
                DAY_COLUMN,
            )
            added = [
                f"{part}/{partition_dir}"
                for partition_dir in self.files.names(self.folder(part))
            ]
        else:
            row_count = write_folder(df, self.folder(part))
            added = [part] if row_count else []
        if not added:
            self.files.remove_own(self.folder(part))
        self._commit(added, parts, load or Load(DEFAULT_WRITER))
        return row_count

    def rewrite(self, parts: Sequence[str], max_files: int) -> None:
        """Compact ``parts``, which must belong to the same day partition, into at most ``max_files`` files."""
        day = day_of_part(parts[0])
        part = self._new_part() + (f"/{DAY_COLUMN}={day}" if day else "")
        write_folder(
            self.read(parts, with_changes=True).coalesce(max_files), self.folder(part)
        )
        self._commit(added=[part], removed=parts)

    def forget(self, parts: Collection[str]) -> None:
        """Stop tracking superseded parts that no longer exist."""
        self._commit(forgotten=parts)

    def _folders(self, parts: Iterable[str] | None) -> list[str]:
        return [
            self.folder(part)
            for part in (self.version().parts if parts is None else parts)
        ]

    def _new_part(self) -> str:
        return f"{PARTS_DIR}/{posixpath.basename(new_folder(self.folder(PARTS_DIR)))}"

    def _commit(
        self,
        added: Sequence[str] = (),
        removed: Collection[str] = (),
        load: Load | None = None,
        forgotten: Collection[str] = (),
    ) -> None:
        removed, forgotten = set(removed), set(forgotten)
        while True:
            with _commit_lock:
                current = self.version()
                if current.holds(load):
                    return
                if not removed.issubset(current.parts):
                    raise ConcurrentWriteError(self.path)
                superseded = current.superseded | dict.fromkeys(
                    sorted(removed), self.clock()
                )
                next_version = Version(
                    number=current.number + 1,
                    parts=[part for part in current.parts if part not in removed]
                    + list(added),
                    loads=current.loads | ({load.writer: load.number} if load else {}),
                    superseded={
                        part: superseded_at
                        for part, superseded_at in superseded.items()
                        if part not in forgotten
                    },
                )
                try:
                    self.files.create_text(
                        self._version_path(next_version.number),
                        json.dumps(asdict(next_version)),
                    )
                    return
                except FileExistsError:
                    continue

    def _version_path(self, version_number: int) -> str:
        return posixpath.join(self.path, VERSIONS_DIR, f"{version_number:012d}.json")
