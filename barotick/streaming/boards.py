"""Summary tables maintained by upserting each micro-batch. The tables themselves store the running aggregates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when
from pyspark.sql.streaming import StreamingQuery

from barotick.catalog import job
from barotick.operators.enrich import significant_moves, usable_ticks
from barotick.operators.merge import make_reduce_combiner, upsert
from barotick.plans.marts import (
    MOVE_SIZE_MEAN,
    combine_move_distributions,
    move_distribution,
)
from barotick.session import cached
from barotick.sources.lake import GOLD_MOVES, MART_SIGNAL_ACCURACY, Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load
from barotick.sources.table import TableSpec
from barotick.streaming.replay import replay
from barotick.streaming.runner import (
    CONTINUOUS_TRIGGER,
    InputStream,
    Trigger,
    transform_streams,
    start_foreach_batch,
)
from barotick.streaming.silver import (
    LAST_PRICES_SCHEMA,
    compute_price_updates,
    arriving_ticks,
)
from barotick.streaming.state import ParquetStateStore

PRICE_BOARD = TableSpec(
    "live/price_board",
    "market_id string, latest_time timestamp, latest_price double, previous_time timestamp, previous_price double, "
    "price_delta double, tick_count bigint",
)
LIVE_MOVES = TableSpec("live/significant_moves", GOLD_MOVES.schema, time="event_time")
LIVE_MOVE_MART = TableSpec(
    "live/signal_accuracy", f"{MART_SIGNAL_ACCURACY.schema}, {MOVE_SIZE_MEAN.ddl}"
)


def price_board(quotes: DataFrame) -> DataFrame:
    """Return, per market, the highest price at each of the two latest event times and the total ``tick_count``.

    Spark applies the rank limit before shuffling by market, so each task shuffles at most two rows per market.
    """
    latest_first = Window.partitionBy("market_id").orderBy(desc("event_time"))
    max_prices = quotes.groupBy("market_id", "event_time").agg(
        F.max("yes_price").alias("yes_price")
    )
    pivot_columns = [
        F.max(when(col("place") == rank, col(column))).alias(f"{prefix}_{suffix}")
        for rank, prefix in ((1, "latest"), (2, "previous"))
        for column, suffix in (("event_time", "time"), ("yes_price", "price"))
    ]
    return (
        max_prices.withColumn("place", row_number().over(latest_first))
        .where(col("place") <= 2)
        .groupBy("market_id")
        .agg(*pivot_columns)
        .withColumn("price_delta", col("latest_price") - col("previous_price"))
        .join(
            quotes.groupBy("market_id").agg(F.sum("tick_count").alias("tick_count")),
            "market_id",
        )
    )


def board_after(board: DataFrame, ticks: DataFrame) -> DataFrame:
    """Merge new ticks into a ``price_board``, using each market's two stored quotes instead of its full history."""
    latest = board.select("market_id", "latest_time", "latest_price", "tick_count")
    previous = board.select("market_id", "previous_time", "previous_price", lit(0))
    new_quotes = ticks.select(
        "market_id", "event_time", "yes_price", lit(1).alias("tick_count")
    )
    return price_board(
        usable_ticks(new_quotes.union(latest).union(previous), "tick_count")
    )


def start_price_board(
    lake: Lake, ticks: InputStream, trigger: Trigger = CONTINUOUS_TRIGGER
) -> StreamingQuery:
    """Upsert the price board rows for the markets in each micro-batch. Ticks may arrive in any order."""
    board = lake.table(PRICE_BOARD)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        upsert(board, batch_df, board_after, load)

    return start_foreach_batch(
        transform_streams(usable_ticks, ticks),
        process_batch,
        lake.checkpoint(PRICE_BOARD),
        trigger,
    )


def start_move_mart(
    lake: Lake, ticks: InputStream, trigger: Trigger = CONTINUOUS_TRIGGER
) -> StreamingQuery:
    """Append the significant moves detected in arrival order and upsert their aggregates into the mart."""
    moves_table = lake.table(LIVE_MOVES)
    mart = lake.table(LIVE_MOVE_MART)
    checkpoint = lake.checkpoint(LIVE_MOVE_MART)
    state = ParquetStateStore(lake.spark, checkpoint, LAST_PRICES_SCHEMA)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        changes, last_prices = compute_price_updates(state.before(load), batch_df)
        with cached(significant_moves(changes)) as moves:
            state.save(
                last_prices,
                load,
                lambda: moves_table.append(moves, load),
                lambda: upsert(
                    mart,
                    move_distribution(moves),
                    make_reduce_combiner(combine_move_distributions),
                    load,
                ),
            )

    return start_foreach_batch(
        transform_streams(arriving_ticks, ticks), process_batch, checkpoint, trigger
    )


@job
def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into a table of each market's two latest prices.

    The table also stores the price delta and the market's tick count. A late tick may become the previous price,
    but never overwrites a newer one.
    """
    lake = Lake.scratch(spark)
    replay(
        partial(start_price_board, lake),
        "ingested_at",
        arriving_ticks(Landing(spark, data_dir).ticks),
    )
    return lake.table(PRICE_BOARD).read()


@job
def stream_move_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into a live copy of the significant moves mart.

    Moves are detected in arrival order, as in the silver stream. Each is stored and then aggregated by
    market and direction.
    """
    lake = Lake.scratch(spark)
    replay(
        partial(start_move_mart, lake),
        "ingested_at",
        arriving_ticks(Landing(spark, data_dir).ticks),
    )
    return lake.table(LIVE_MOVE_MART).read().drop(*MOVE_SIZE_MEAN.names)
