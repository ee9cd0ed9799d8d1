"""Joins that handle skewed keys on the larger side.

Markets and locations share no key, so they are joined on time alone. There are only 48 windows a day, and a storm can
concentrate a large share of all markets in a few of them. Joining ticks on market has the same skew problem.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from barotick.session import get_shuffle_partitions, estimate_sort_partitions
from barotick.sources.scratch import materialize_with_metric

BROADCAST_SETTING = "spark.barotick.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
KEY_SAMPLE_FRACTION = 1 / 64
FAN_OUT_TASKS = 64
# Fixed memory overhead per row (including its hash table entry) and per field, excluding strings and nested values.
ROW_BYTES = 64
FIELD_BYTES = 16

_EXACT_TYPES = ("string", "int", "bigint", "boolean", "date", "timestamp")
# Bytes per array element: the value plus its null flag, rounded up.
_ELEMENT_BYTES = {"array<int>": 5, "array<bigint>": 9, "array<double>": 9}
_KEY = "_key"
_SALT = "_salt"
_NUM_SALTS = "_salts"


def join_on_window(
    markets: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join every market row with every weather row of the same ``window_ts``."""
    return size_aware_join(markets, weather, ["window_ts"], how)


def size_aware_join(
    large_df: DataFrame, small_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting ``small_df`` only if its measured size is small enough."""
    return MaterializedLookup(small_df).join(large_df, on, how)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's in-memory size when broadcast."""
    size_bytes = lit(ROW_BYTES + FIELD_BYTES * len(df.columns)).cast("bigint")
    for name, sql_type in df.dtypes:
        is_nested = sql_type.startswith(("array", "map", "struct"))
        if sql_type in _ELEMENT_BYTES:
            size_bytes += FIELD_BYTES + _ELEMENT_BYTES[sql_type] * coalesce(
                array_size(name), lit(0)
            ).cast("bigint")
        elif is_nested or sql_type in ("string", "binary"):
            # An 8-byte nested value serializes to at least 2 JSON characters, hence the factor of 4.
            length = (
                4 * octet_length(to_json(name)) if is_nested else octet_length(name)
            )
            size_bytes += coalesce(length, lit(0))
    return size_bytes


class MaterializedLookup:
    """The small side of one or more joins, materialized once to shared storage while measuring its uncompressed size."""

    def __init__(self, df: DataFrame):
        self.rows, size_bytes = materialize_with_metric(
            df, F.sum(estimate_row_bytes(df))
        )
        self.fits_broadcast = (size_bytes or 0) <= get_broadcast_threshold(
            df.sparkSession
        )

    def join(
        self, large_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``large_df`` to the lookup, broadcasting if it fits to avoid a shuffle and preserve partitioning."""
        if self.fits_broadcast:
            return large_df.join(broadcast(self.rows), list(on), how)
        return skew_join(large_df, self.rows, on, how)


def skew_join(
    large_df: DataFrame, small_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys in proportion to their frequency in ``large_df``.

    Frequencies are estimated from a sample, in an extra pass. Only keys that exceed one task's share are salted, so
    only their ``small_df`` rows are replicated. There are fewer hot keys than tasks, which bounds their broadcast size.
    The task count scales with ``large_df``, so that each task sorts a bounded number of its rows.
    """
    key_counts = (
        large_df.select(*on).sample(KEY_SAMPLE_FRACTION, seed=1).groupBy(*on).count()
    )
    key_counts, sample_size = materialize_with_metric(key_counts, F.sum("count"))
    sort_partitions = estimate_sort_partitions(
        large_df.sparkSession, (sample_size or 0) / KEY_SAMPLE_FRACTION
    )
    join_key = struct(*on).alias(_KEY)
    tasks = sort_partitions or get_shuffle_partitions(large_df.sparkSession)
    salt_counts = key_counts.select(
        join_key, ceil(col("count") * tasks / (sample_size or 1)).alias(_NUM_SALTS)
    )
    hot_keys = broadcast(salt_counts.where(col(_NUM_SALTS) > 1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", join_key)
            .join(hot_keys, _KEY, "left")
            .drop(_KEY)
            .fillna({_NUM_SALTS: 1})
        )

    return _salted_join(
        with_salt_count(large_df), with_salt_count(small_df), on, how, sort_partitions
    )


def fan_out_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    max_salts: float = FAN_OUT_TASKS,
) -> DataFrame:
    """Run a salted inner join on low-cardinality keys that are all hot, such as the windows of one micro-batch.

    Every key is salted without sampling. Replicating ``small_df`` is cheap relative to the size of the output.
    """
    num_salts = lit(min(get_shuffle_partitions(large_df.sparkSession), max_salts))
    return _salted_join(
        large_df.withColumn(_NUM_SALTS, num_salts),
        small_df.withColumn(_NUM_SALTS, num_salts),
        on,
        "inner",
        tasks=None,
    )


def _salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    how: str,
    tasks: int | None,
) -> DataFrame:
    """Salt ``large_df``, replicate ``small_df`` rows once per salt value, and join on the keys and the salt.

    Salts must be deterministic when a task is retried after executor loss, so they depend only on the partition ID
    and exact-typed columns. Floats are excluded because a recomputed mean may differ in its last bits.
    """
    hash_columns = [
        name for name, sql_type in large_df.dtypes if sql_type in _EXACT_TYPES
    ]
    salted_df = large_df.withColumn(
        _SALT, pmod(xxhash64(*hash_columns, spark_partition_id()), col(_NUM_SALTS))
    )
    replicated_df = small_df.withColumn(
        _SALT, explode(sequence(lit(0), col(_NUM_SALTS) - 1))
    )
    if tasks:
        salted_df = salted_df.repartition(tasks, *on, _SALT)
        replicated_df = replicated_df.repartition(tasks, *on, _SALT)
    return (
        salted_df.drop(_NUM_SALTS)
        .join(replicated_df.drop(_NUM_SALTS).hint("merge"), [*on, _SALT], how)
        .drop(_SALT)
    )
