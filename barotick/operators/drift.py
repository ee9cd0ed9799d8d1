"""Detect price moves relative to an anchor price that resets whenever the drift exceeds a threshold.

Each anchor depends on all earlier ones, so a sequential scan would limit each market to one task. Instead, ticks are
range-partitioned, sorted and split into blocks of bounded size, and three passes give the exact result:

1. For each block, compute the final anchor for every tick that could be its first move. There are few candidates,
   since only a new high or low can be the first to leave the threshold band around an unknown anchor.
2. For each market, scan these small summaries in order to resolve each block's actual starting anchor.
3. For each block, emit the moves starting from that anchor.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barotick.defaults import MOVE_THRESHOLD_PCT
from barotick.functions.numbers import percent_change, round_half_away
from barotick.operators.enrich import usable_ticks
from barotick.session import get_shuffle_partitions
from barotick.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An entry is a candidate for the block's first move; its exit is the resulting final anchor of the block.
_BLOCK_SCHEMA = (
    "market_id string, first_micros bigint, entries array<bigint>, entry_prices array<double>, "
    "exit_micros array<bigint>, exit_prices array<double>, micros array<bigint>, prices array<double>, "
    "next_moves array<bigint>"
)
_TICK_ARRAYS = ("micros", "prices", "next_moves")
_BLOCK_START_SCHEMA = (
    "block bigint, entry bigint, anchor_micros bigint, anchor_price double"
)

Batches = Iterator[pa.RecordBatch]


def drift_moves(ticks: DataFrame, threshold: float = MOVE_THRESHOLD_PCT) -> DataFrame:
    """Return the positive-price ticks that drift more than ``threshold`` percent from the anchor and so reset it."""
    # The smallest unrounded drift that exceeds the threshold after rounding to 2 decimals.
    limit = (math.floor(Decimal(str(threshold)) * 100) + 0.5) / 100
    sort_columns = ["market_id", "micros", "yes_price"]
    # Use the input partition ID as the last range key so that even duplicate ticks are spread across tasks.
    # Fix the partition count, since duplicates compress so well that Spark would coalesce those partitions.
    sorted_ticks = (
        usable_ticks(ticks)
        .where(col("yes_price") > 0)
        .select("market_id", unix_micros("event_time").alias("micros"), "yes_price")
        .withColumn("source", spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(ticks.sparkSession), *sort_columns, "source"
        )
        .drop("source")
        .sortWithinPartitions(*sort_columns)
    )
    blocks = materialize(
        _map_arrow_batches(
            sorted_ticks, _summarize_blocks, limit, _BLOCK_SCHEMA
        ).withColumn("block", monotonically_increasing_id())
    )
    summaries = (
        blocks.drop(*_TICK_ARRAYS)
        .repartition("market_id")
        .sortWithinPartitions("block")
    )
    anchored_blocks = blocks.select("block", "market_id", *_TICK_ARRAYS).join(
        _map_arrow_batches(
            summaries, _resolve_block_starts, limit, _BLOCK_START_SCHEMA
        ),
        "block",
    )
    return _moves_along_paths(anchored_blocks).where(F.abs("drift_pct") > threshold)


def _moves_along_paths(blocks: DataFrame) -> DataFrame:
    """Emit each tick on the path from a block's entry, with its drift from the previous move or the block's anchor."""

    @arrow_udf("array<int>")
    def build_path(next_moves: pa.Array, entries: pa.Array) -> pa.Array:
        paths = [
            list(_traverse_path(successors.values.to_numpy(), entry.as_py()))
            for successors, entry in zip(next_moves, entries)
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    tick_index = col("tick")
    prev_index = get("path", col("step") - 1)
    return (
        blocks.withColumn("path", build_path("next_moves", "entry"))
        .select("*", posexplode("path").alias("step", "tick"))
        .select(
            "market_id",
            timestamp_micros(get("micros", tick_index)).alias("event_time"),
            get("prices", tick_index).alias("yes_price"),
            timestamp_micros(
                coalesce(get("micros", prev_index), "anchor_micros")
            ).alias("anchor_time"),
            coalesce(get("prices", prev_index), "anchor_price").alias("anchor_price"),
        )
        .withColumn(
            "drift_pct",
            round_half_away(percent_change(col("yes_price"), col("anchor_price")), 2),
        )
    )


def _map_arrow_batches(
    df: DataFrame, func: Callable[..., Iterable[list[tuple]]], limit: float, schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It takes the partition's Arrow batches and yields lists of rows."""
    arrow_schema, func = to_arrow_schema(StructType.fromDDL(schema)), partial(
        func, limit=limit
    )

    def process_partition(batches: Batches) -> Batches:
        for rows in filter(None, func(batches)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def _summarize_blocks(batches: Batches, limit: float) -> Iterator[list[tuple]]:
    """Summarize each block: one market's consecutive ticks within an Arrow batch, which bounds its size."""
    for batch in batches:
        runs = pc.run_end_encode(batch["market_id"])
        columns = (
            np.split(batch[name].to_numpy(), runs.run_ends.to_numpy()[:-1])
            for name in ("micros", "yes_price")
        )
        blocks = []
        for market_id, micros, prices in zip(runs.values.to_pylist(), *columns):
            next_moves = _next_move_indices(prices, limit)
            entries = _candidate_entry_indices(prices, limit)
            exits = _path_ends(next_moves)[entries]
            summary = (
                micros[0],
                entries,
                prices[entries],
                micros[exits],
                prices[exits],
            )
            blocks.append((market_id, *summary, micros, prices, next_moves))
        yield blocks


def _resolve_block_starts(batches: Batches, limit: float) -> Iterator[list[tuple]]:
    """Yield the first move and starting anchor of each block with a move. A market's first tick is its own anchor."""
    market_id = anchor = None
    for batch in batches:
        starts = []
        for block in batch.to_pandas().itertuples(index=False):
            if block.market_id != market_id:
                market_id = block.market_id
                anchor = (block.first_micros, block.entry_prices[0])
                move_indices = [0]
            else:
                move_indices = np.flatnonzero(
                    _reaches_drift_limit(block.entry_prices, anchor[1], limit)
                )
            if len(move_indices):
                starts.append((block.block, block.entries[move_indices[0]], *anchor))
                anchor = (
                    block.exit_micros[move_indices[0]],
                    block.exit_prices[move_indices[0]],
                )
        yield starts


def _reaches_drift_limit(
    prices: np.ndarray, anchors: np.ndarray | float, limit: float
) -> np.ndarray:
    return np.abs((prices - anchors) / anchors * 100) >= limit


def _next_move_indices(prices: np.ndarray, limit: float) -> np.ndarray:
    """For each price taken as the anchor, return the index of the next move, or the block size if there is none.

    Searches a min/max sparse table for all anchors at once, skipping ranges of 2**level prices that stay in the band.
    """
    last_index = len(prices) - 1
    highs = [prices]
    lows = [prices]
    indices = np.arange(len(prices))
    for level in range(last_index.bit_length() - 1):
        shifted_indices = np.minimum(indices + 2**level, last_index)
        highs.append(np.maximum(highs[-1], highs[-1][shifted_indices]))
        lows.append(np.minimum(lows[-1], lows[-1][shifted_indices]))
    next_indices = indices + 1
    for level in reversed(range(len(highs))):
        starts = np.minimum(next_indices, last_index)
        within_band = ~(
            _reaches_drift_limit(highs[level][starts], prices, limit)
            | _reaches_drift_limit(lows[level][starts], prices, limit)
        )
        next_indices += within_band * 2**level
    return np.minimum(next_indices, len(prices))


def _candidate_entry_indices(prices: np.ndarray, limit: float) -> np.ndarray:
    """Return the indices of new running highs and lows, until their range exceeds any anchor's threshold band."""
    running_max = np.maximum.accumulate(prices)[:-1]
    running_min = np.minimum.accumulate(prices)[:-1]
    is_new_extreme = (prices[1:] > running_max) | (prices[1:] < running_min)
    padded_limit = limit * 1.001 / 100
    within_band = running_max * (1 - padded_limit) <= running_min * (1 + padded_limit)
    return np.flatnonzero(np.concatenate(([True], is_new_extreme & within_band)))


def _path_ends(next_moves: np.ndarray) -> np.ndarray:
    """Return the last index on the path of moves from each tick, using pointer jumping."""
    ends = np.where(
        next_moves < len(next_moves), next_moves, np.arange(len(next_moves))
    )
    for _ in range(len(ends).bit_length()):
        ends = ends[ends]
    return ends


def _traverse_path(next_moves: np.ndarray, index: int) -> Iterator[int]:
    while index < len(next_moves):
        yield index
        index = int(next_moves[index])
