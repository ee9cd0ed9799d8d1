"""Find the first and last row of each group without a full sort.

``min`` or ``max`` over a struct prevents hash aggregation, which forces Spark to sort every input row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    rint,
    shiftleft,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from barotick.operators.joins import size_aware_join

TIME_BITS = 42
PRICE_BITS = 21
PRICE_SCALE = 1e6


def aggregate_partial_endpoints(
    ticks: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Group usable ticks by ``keys``, computing ``aggregates`` and the ``first`` and ``last`` (time, price) structs.

    Time and price are bit-packed into one long. Whatever does not fit (the high timestamp bits, and any price that is
    not a multiple of 1e-6 between 0 and 2) is added to the grouping key. The result is exact and almost always has
    one row per key, but a key may have several partial aggregates, which the caller must merge.
    """
    price = col("yes_price")
    micros = unix_micros("event_time")
    scaled_price = rint(price * PRICE_SCALE)
    is_packable = price.between(0, 2) & (scaled_price / PRICE_SCALE == price)
    time_offset = micros.bitwiseAND((1 << TIME_BITS) - 1)
    packed = ticks.withColumns(
        {
            "_era": shiftright(micros, TIME_BITS),
            "_odd_price": when(is_packable, 0.0).otherwise(price),
            "_packed": shiftleft(time_offset, PRICE_BITS)
            + when(is_packable, scaled_price).otherwise(0).cast("bigint"),
        }
    )

    def unpack(tick: Column) -> Column:
        event_time = timestamp_micros(
            shiftleft("_era", TIME_BITS) + shiftright(tick, PRICE_BITS)
        )
        unpacked_price = (
            col("_odd_price") + tick.bitwiseAND((1 << PRICE_BITS) - 1) / PRICE_SCALE
        )
        return struct(event_time.alias("event_time"), unpacked_price.alias("yes_price"))

    endpoints = unpack(F.min("_packed")).alias("first"), unpack(F.max("_packed")).alias(
        "last"
    )
    return (
        packed.groupBy(*keys, "_era", "_odd_price")
        .agg(*aggregates, *endpoints)
        .drop("_era", "_odd_price")
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``order_by`` columns of each key's last row. A second pass sorts only ties on the first column."""
    max_per_key = df.groupBy(*keys).agg(F.max(order_by[0]).alias("_greatest"))
    candidates = size_aware_join(df, max_per_key, keys).where(
        col(order_by[0]).eqNullSafe(col("_greatest"))
    )
    return (
        candidates.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("_last"))
        .select(*keys, "_last.*")
    )
