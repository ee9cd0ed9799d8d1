"""Exact order statistics of durations per group, without sending a large group to a single task.

``F.median`` and ``F.percentile`` hold a whole group in one task's memory. Here the values are ranked in
slices of bounded size, and only the rows at the requested ranks are kept.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, when

from barotick.operators.ordered import with_rank

# Maps a group size to a 1-based rank in ascending order.
Position = Callable[[Column], Column]


def percentile_position(percentile: int) -> Position:
    """Return a nearest-rank function: ``group_size * percentile / 100``, rounded up, with a minimum of 1."""
    return lambda group_size: greatest(ceil(group_size * percentile / 100), lit(1))


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    micros_col: str,
    rank_fns: Mapping[str, Position],
) -> DataFrame:
    """Return each group's ``group_size`` and the value of the bigint column ``micros_col`` at each named rank.

    ``df`` is read several times; materialize it if it is expensive to compute.
    """
    ranked = with_rank(
        df.select(*keys, micros_col), keys, [micros_col], "_rank", "group_size"
    )
    target_ranks = {
        name: rank_fn(col("group_size")) for name, rank_fn in rank_fns.items()
    }
    agg_exprs = [
        F.max(when(col("_rank") == rank, col(micros_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        ranked.where(col("_rank").isin(*target_ranks.values()))
        .groupBy(*keys, "group_size")
        .agg(*agg_exprs)
    )
