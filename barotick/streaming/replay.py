"""Replay stored tables through a streaming job in time order, to reprocess history with the live code."""

import math
import posixpath
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from barotick.session import run_concurrently
from barotick.sources.files import Files, stream_files
from barotick.sources.scratch import scratch_folder
from barotick.streaming.runner import AVAILABLE_NOW

NUM_BATCHES_CONF_KEY = "spark.barotick.replayDeliveries"
MIN_BATCHES = 2
# Each batch runs as one distributed job, so its size can scale with the number of cores.
ROWS_PER_CORE = 5_000_000

_BATCH_COLUMN = "delivery"


class TableReplay:
    """A table split into time-ordered batches, and a file stream that receives them one at a time.

    Rows with the same timestamp are always in the same batch.
    """

    def __init__(
        self, df: DataFrame, time: str, boundaries: Sequence[Column | datetime]
    ):
        spark = df.sparkSession
        replay_dir = scratch_folder(spark, "replay")
        self._waiting = posixpath.join(replay_dir, "waiting")
        self.inbox = posixpath.join(replay_dir, "inbox")
        self._files = Files(spark, replay_dir)
        batch_expr = when(col(time).isNull(), 0)
        for batch_index, boundary in enumerate(boundaries):
            batch_expr = batch_expr.when(col(time) < boundary, batch_index)
        df.withColumn(
            _BATCH_COLUMN, batch_expr.otherwise(len(boundaries))
        ).write.parquet(self._waiting, partitionBy=_BATCH_COLUMN)
        self._files.make_folder(self.inbox)
        self.stream = stream_files(spark, self.inbox, df.schema)

    def deliver(self, batch_index: int) -> None:
        """Publish a staged batch to the stream's input directory in a single move."""
        staged_path = posixpath.join(self._waiting, f"{_BATCH_COLUMN}={batch_index}")
        if self._files.exists(staged_path):
            self._files.move(staged_path, posixpath.join(self.inbox, str(batch_index)))


def replay_in_batches(time: str, *tables: DataFrame) -> Iterator[list[TableReplay]]:
    """Replay each of ``tables`` in roughly equal batches, ordered by its ``time`` column. Yields after every batch."""
    spark = tables[0].sparkSession
    configured_batches = spark.conf.get(NUM_BATCHES_CONF_KEY, None)
    num_batches = int(configured_batches or MIN_BATCHES)
    if num_batches < 1:
        raise ValueError(f"{NUM_BATCHES_CONF_KEY} must be at least 1")
    row_counts, boundaries = zip(
        *run_concurrently(
            spark,
            *[
                partial(_get_size_and_boundaries, table, time, num_batches)
                for table in tables
            ],
        )
    )
    required_batches = math.ceil(
        sum(row_counts) / ROWS_PER_CORE / spark.sparkContext.defaultParallelism
    )
    if not configured_batches and required_batches > num_batches:
        num_batches, boundaries = required_batches, [
            _get_size_and_boundaries(table, time, required_batches)[1]
            for table in tables
        ]

    replays = run_concurrently(
        spark,
        *[
            partial(TableReplay, table, time, table_boundaries)
            for table, table_boundaries in zip(tables, boundaries)
        ],
    )
    for batch_index in range(num_batches):
        for table_replay in replays:
            table_replay.deliver(batch_index)
        yield replays


def replay(
    start_query: Callable[..., StreamingQuery], time: str, *tables: DataFrame
) -> None:
    """Run ``start_query(*streams, trigger=...)`` once per batch, resuming from its checkpoint each time."""
    for replays in replay_in_batches(time, *tables):
        start_query(
            *[table_replay.stream for table_replay in replays], trigger=AVAILABLE_NOW
        ).awaitTermination()


def _get_size_and_boundaries(
    table: DataFrame, time: str, count: int
) -> tuple[int, list[Column]]:
    """Return the table's row count and the timestamps that split it into ``count`` roughly equal batches."""
    quantiles = percentile_approx(
        unix_micros(time), [i / count for i in range(count)], 100 * count
    )
    row_count, lower_bounds = table.agg(F.count("*"), quantiles).first()
    return row_count, [
        timestamp_micros(lit(micros)) for micros in (lower_bounds or [])[1:]
    ]
