"""Ordered window operations per key that handle skew by splitting hot keys across tasks.

A window partitioned by market puts the busiest market in one task. Here a key that is too large for one task
is range partitioned into *slices* of about equal size, and the window runs per slice. The slice boundaries
follow the data distribution, so hot keys, busy hours, bulk commits and duplicate rows are all split.
Larger inputs get more slices and more tasks, which keeps the number of rows sorted per task roughly constant.

Boundaries (``cuts``) are rows sampled from the input. They affect only partitioning, never the result. Finding
them takes one extra pass over the ordering columns, so materialize an input that is expensive to compute.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from barotick.session import get_shuffle_partitions, estimate_sort_partitions
from barotick.sources.scratch import materialize

SLICES_PER_TASK = 4
MAX_SLICES = 8192
SAMPLE_FRACTION = 1 / 256
SAMPLES_PER_SLICE = 16

_SLICE = "_slice"
_COPY = "_copy"
_CARRY = "_carry"
_PART = "_part"
_TOTAL = "_total"


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row of the same key, or nulls for the key's first row.

    ``order_by`` is ascending with nulls first. ``lag_columns`` maps each new column to an ``order_by`` column.
    The row preceding a slice is the previous slice's upper boundary, so one shuffle is enough.
    """
    sliced = _Sliced.of(df, keys, order_by)
    lag_exprs = {
        name: call_function("lag", col(column), lit(1), sliced.cut_before(column)).over(
            sliced.window
        )
        for name, column in lag_columns.items()
    }
    return sliced.dealt.withColumns(lag_exprs).drop(_SLICE, _COPY)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum non-null ``value`` over all preceding rows of the same key as ``output_col``."""
    sliced = _Sliced.of(df, keys, order_by)
    result = sliced.dealt.withColumn(
        output_col,
        F.max(value).over(sliced.window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    if sliced.cuts is not None:
        # One row per boundary, so at most MAX_SLICES rows are broadcast.
        preceding_maxima = (
            sliced.rows.where(sliced.cut_has_own_key(col(_SLICE)))
            .groupBy(*keys, _SLICE)
            .agg(F.max(value).alias(_CARRY))
            .withColumn(
                _CARRY, F.max(_CARRY).over(Window.partitionBy(*keys).orderBy(_SLICE))
            )
            .select((col(_SLICE) + 1).alias(_SLICE), _CARRY)
        )
        preceding_max = when(sliced.cut_has_own_key(col(_SLICE) - 1), col(_CARRY))
        result = result.join(broadcast(preceding_maxima), _SLICE, "left").withColumn(
            output_col, greatest(output_col, preceding_max)
        )
    return result.drop(_SLICE, _COPY, _CARRY)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rank_col: str,
    size_col: str,
) -> DataFrame:
    """Add the 1-based row number within each key as ``rank_col``, and the key's row count as ``size_col``.

    Rows that tie on ``order_by`` get consecutive numbers.
    """
    sliced = _Sliced.of(df, keys, order_by)
    unbounded_window = sliced.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result = sliced.dealt.withColumns(
        {
            rank_col: row_number().over(sliced.window).cast("bigint"),
            size_col: count("*").over(unbounded_window),
        }
    )
    if sliced.cuts is not None:
        # One row per boundary plus one per split key, so fewer than 2 * MAX_SLICES rows are broadcast.
        join_key = struct(*keys, _SLICE).alias(_PART)
        key_window = Window.partitionBy(*keys)
        preceding_count = F.sum("count").over(key_window.orderBy(_SLICE)) - col("count")
        slice_offsets = (
            sliced.rows.where(
                sliced.cut_has_own_key(col(_SLICE))
                | sliced.cut_has_own_key(col(_SLICE) - 1)
            )
            .groupBy(*keys, _SLICE)
            .count()
            .select(
                join_key,
                preceding_count.alias(_CARRY),
                F.sum("count").over(key_window).alias(_TOTAL),
            )
        )
        adjusted_columns = {
            rank_col: col(rank_col) + zeroifnull(_CARRY),
            size_col: coalesce(_TOTAL, size_col),
        }
        result = (
            result.select("*", join_key)
            .join(broadcast(slice_offsets), _PART, "left")
            .withColumns(adjusted_columns)
        )
    return result.drop(_SLICE, _COPY, _PART, _CARRY, _TOTAL)


@dataclass(frozen=True)
class _Sliced:
    """Rows with a slice index: the number of boundaries that sort before them. Slice n ends with boundary n."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column | None
    tasks: int | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "_Sliced":
        dtypes = dict(df.dtypes)
        # Encode timestamps as microseconds so that they round-trip through JSON without losing precision.
        sort_columns = [
            unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
            for name in (*keys, *order_by)
        ]
        sort_keys_df = df.select(*sort_columns)
        boundaries, num_partitions = _find_slice_boundaries(sort_keys_df, keys)
        if not boundaries:
            return cls(
                df.withColumn(_SLICE, lit(0)), keys, order_by, None, num_partitions
            )
        if len(set(boundaries)) < len(boundaries):
            # Duplicates of one row fill a whole slice. Materialize a unique ID as a tiebreaker to split them.
            df_with_ids = materialize(
                df.withColumn(_COPY, monotonically_increasing_id())
            )
            return cls.of(df_with_ids, keys, [*order_by, _COPY])

        boundary_array = from_json(
            lit(f"[{','.join(boundaries)}]"), ArrayType(sort_keys_df.schema)
        )
        # Binary search for the slice index, with one projection per step.
        sort_key = struct(*sort_columns)
        slice_index = lit(0)
        for bit in reversed(range(len(boundaries).bit_length())):
            is_after_boundary = (
                get(boundary_array, slice_index + (2**bit - 1)) < sort_key
            )
            df = df.withColumn(
                _SLICE,
                when(is_after_boundary, slice_index + 2**bit).otherwise(slice_index),
            )
            slice_index = col(_SLICE)
        # A generator's output is opaque to the optimizer, which would otherwise inline the search into every filter.
        return cls(
            df.withColumn(_SLICE, explode(array(_SLICE))),
            keys,
            order_by,
            boundary_array,
            num_partitions,
        )

    @property
    def dealt(self) -> DataFrame:
        """The input for ``window``, repartitioned if it needs more tasks. This replaces the window's own shuffle."""
        if self.tasks is None:
            return self.rows
        # The optimizer drops a constant slice column from the window, so including it would cause a second shuffle.
        partition_columns = self.keys if self.cuts is None else [*self.keys, _SLICE]
        return self.rows.repartition(self.tasks, *partition_columns)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    def cut_has_own_key(self, index: Column) -> Column:
        boundary = get(self.cuts, index)
        return boundary.isNotNull() & (
            struct(*[boundary[key].alias(key) for key in self.keys])
            == struct(*self.keys)
        )

    def cut_before(self, column: str) -> Column:
        if self.cuts is None:
            return lit(None)
        index = col(_SLICE) - 1
        value = when(self.cut_has_own_key(index), get(self.cuts, index)[column])
        return (
            timestamp_micros(value)
            if dict(self.rows.dtypes)[column] == "timestamp"
            else value
        )


def _find_slice_boundaries(
    sort_keys_df: DataFrame, keys: Sequence[str]
) -> tuple[list[str], int | None]:
    """Return the slice boundaries and the partition count from ``estimate_sort_partitions``.

    Boundaries are evenly spaced rows, sorted and encoded as JSON, from the keys that are larger than one slice.
    """
    num_slices = min(
        SLICES_PER_TASK * get_shuffle_partitions(sort_keys_df.sparkSession), MAX_SLICES
    )
    samples, estimated_rows = _draw(sort_keys_df, keys, num_slices)
    num_partitions = estimate_sort_partitions(sort_keys_df.sparkSession, estimated_rows)
    if (
        num_partitions
        and (required_slices := min(SLICES_PER_TASK * num_partitions, MAX_SLICES))
        > num_slices
    ):
        samples, _ = _draw(sort_keys_df, keys, required_slices)
    boundaries = samples[SAMPLES_PER_SLICE - 1 :: SAMPLES_PER_SLICE]
    boundaries_per_key = Counter(key for key, _ in boundaries)
    return [
        row for key, row in boundaries if boundaries_per_key[key] > 1
    ], num_partitions


def _draw(
    sort_keys_df: DataFrame, keys: Sequence[str], num_slices: int
) -> tuple[list[tuple[str, str]], float]:
    """Return a sorted random sample as (key JSON, row JSON) pairs, and the estimated total row count."""
    # Take a fixed number of rows from each of `num_slices` random buckets: a bounded, uniform sample without a count.
    bucket_window = Window.partitionBy(floor("_draw")).orderBy("_draw")
    # The random value of the last row taken from a bucket estimates the fraction of the bucket that was skipped.
    skipped_fraction = when(
        col("_place") == SAMPLES_PER_SLICE, 1 - col("_draw") % 1
    ).otherwise(0)
    samples = (
        sort_keys_df.sample(SAMPLE_FRACTION, seed=1)
        .withColumn("_draw", rand(seed=2) * num_slices)
        .withColumn("_place", row_number().over(bucket_window))
        .where(col("_place") <= SAMPLES_PER_SLICE)
        .orderBy(*sort_keys_df.columns)
        .select(
            to_json(struct(*keys)),
            to_json(struct(*sort_keys_df.columns)),
            skipped_fraction,
        )
        .take(SAMPLES_PER_SLICE * num_slices)
    )
    effective_fraction = SAMPLE_FRACTION * (
        1 - sum(fraction for _, _, fraction in samples) / num_slices
    )
    return [(key, row) for key, row, _ in samples], len(samples) / effective_fraction
