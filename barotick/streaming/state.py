"""Streaming state persisted as a DataFrame between micro-batches.

``transformWithState`` passes all of a key's rows in a batch to one Python call, so a hot market key stalls the
stream whenever it processes a backlog. The order-dependent streams instead join each batch with a few state rows per
market, and use the same skew-resistant operators as the batch jobs, entirely inside the JVM.
"""

import posixpath
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from barotick.session import run_concurrently
from barotick.sources.files import Files, publish_folder
from barotick.sources.loads import Load

DEFAULT_STATE_NAME = "saved_rows"


class MissingStateError(RuntimeError):
    """Raised when the checkpoint has advanced but the corresponding state is missing."""


class ParquetStateStore:
    """Stores state as one Parquet directory per batch, inside the stream's checkpoint.

    A batch reads only the previous batch's directory, so a retry produces the same output and state regardless of
    where the first attempt failed.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        schema: str,
        name: str = DEFAULT_STATE_NAME,
    ):
        self._spark = spark
        self._root = posixpath.join(checkpoint, name)
        self._schema = schema
        self._files = Files(spark, checkpoint)

    def exists_before(self, load: Load) -> bool:
        """Return whether state exists for the batch before ``load``."""
        return self._files.exists(self._folder(load.number - 1))

    def before(self, load: Load) -> DataFrame:
        """Return the state that ``load`` starts from, which is empty for a stream's first batch."""
        if load.number == 0:
            return self._read()
        if not self.exists_before(load):
            raise MissingStateError(self._folder(load.number - 1))
        return self._read(load.number - 1)

    def latest(self) -> DataFrame:
        """Return the state saved by the most recent batch."""
        return self._read(*sorted(map(int, self._files.names(self._root)))[-1:])

    def save(
        self, df: DataFrame, load: Load, *output_writers: Callable[[], Any]
    ) -> None:
        """Save ``df`` as the state after ``load``, running the batch's ``output_writers`` concurrently."""
        state_df = df.select(*self._read().columns)
        run_concurrently(
            self._spark,
            lambda: publish_folder(state_df, self._folder(load.number), if_empty=True),
            *output_writers
        )
        self._files.remove_own(self._folder(load.number - 2))

    def _read(self, *batch_ids: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder, batch_ids)
        )

    def _folder(self, batch_id: int) -> str:
        return posixpath.join(self._root, str(batch_id))
