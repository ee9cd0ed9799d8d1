"""Start streaming queries that write to tables, and await their termination."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from barotick.session import cached
from barotick.sources.journal import LoadStream
from barotick.sources.loads import Load
from barotick.sources.scratch import temporary_scratch

log = logging.getLogger(__name__)

# Keyword arguments for DataStreamWriter.trigger.
Trigger = Mapping[str, Any]
# Either a streaming DataFrame or a stream of whole journal loads.
InputStream = DataFrame | LoadStream

AVAILABLE_NOW: Trigger = {"availableNow": True}
_POLL_SECONDS = 0.05
_REPORT_SECONDS = 30


def every(seconds: int) -> Trigger:
    """Return a processing-time trigger. With 0 seconds, each batch starts as soon as the previous one finishes."""
    return {"processingTime": f"{seconds} seconds"}


CONTINUOUS_TRIGGER = every(0)


def transform_streams(
    transform: Callable[..., DataFrame], *streams: InputStream
) -> InputStream:
    """Apply a stateless ``transform`` to one or more streams, which must all be of the same type."""
    if isinstance(streams[0], DataFrame):
        return transform(*streams)

    def read_batch(files: DataFrame) -> DataFrame:
        return transform(
            *[
                stream.read(files.where(col("source") == index))
                for index, stream in enumerate(streams)
            ]
        )

    tagged_files = [
        stream.files.withColumn("source", lit(index))
        for index, stream in enumerate(streams)
    ]
    return LoadStream(reduce(DataFrame.union, tagged_files), read_batch)


def start_foreach_batch(
    stream: InputStream,
    write: Callable[[DataFrame, Load], Any],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write`` with each micro-batch and the ``Load`` that identifies it.

    Spark retries an interrupted batch under the same load. Tables skip loads they have already committed, so writes
    are idempotent. The query id is tied to the checkpoint, so batches under a new checkpoint are new loads.
    """
    source, read_batch = (
        (stream.files, stream.read)
        if isinstance(stream, LoadStream)
        else (stream, lambda df: df)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with temporary_scratch(spark):
            write(
                read_batch(batch_df),
                Load(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

    writer = (
        source.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(write_batch).start()


def start_stateful_foreach_batch(
    stream: DataFrame,
    write: Callable[[DataFrame, Load], Any],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Like ``start_foreach_batch``, for a stream that uses Spark's state store.

    The state store is updated as a side effect of computing a batch, so each batch is fully materialized exactly
    once, even if ``write`` reads it twice or skips it as already committed.
    """

    def materialize_and_write(batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df):
            if batch_df.count():
                write(batch_df, load)

    return start_foreach_batch(stream, materialize_and_write, checkpoint, trigger, mode)


def throttle(
    action: Callable[[], Any], interval_seconds: float, clock: Callable[[], float]
) -> Callable[[], None]:
    """Return a function that runs ``action`` only if ``interval_seconds`` have elapsed since creation or the last run."""
    next_run_time = clock() + interval_seconds

    def run_if_due() -> None:
        nonlocal next_run_time
        if clock() >= next_run_time:
            action()
            next_run_time = clock() + interval_seconds

    return run_if_due


def report_late_rows(query: StreamingQuery, last_reported_batch: int = -1) -> int:
    """Warn about rows dropped by the watermark since ``last_reported_batch``, and return the last batch id reported."""
    for progress in query.recentProgress:
        num_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if num_dropped and progress.batchId > last_reported_batch:
            log.warning(
                "stream %s, batch %d: %d late window updates dropped",
                query.id,
                progress.batchId,
                num_dropped,
            )
            last_reported_batch = progress.batchId
    return last_reported_batch


def run_streams_concurrently(
    query_factories: Sequence[Callable[[], StreamingQuery]],
    meanwhile: Callable[[], None] | None = None,
) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others and raise its error."""
    last_reported: dict[StreamingQuery, int] = {}

    def report() -> None:
        last_reported.update(
            {
                query: report_late_rows(query, batch_id)
                for query, batch_id in last_reported.items()
            }
        )

    with ExitStack() as cleanup:
        cleanup.callback(report)
        for start_query in query_factories:
            query = start_query()
            cleanup.callback(query.stop)
            last_reported[query] = -1
        active_queries, report_if_due = list(last_reported), throttle(
            report, _REPORT_SECONDS, time.monotonic
        )
        while active_queries := [
            query
            for query in active_queries
            if not query.awaitTermination(_POLL_SECONDS)
        ]:
            report_if_due()
            if meanwhile:
                meanwhile()
