"""Partition documents into size-limited shards using extendible hashing (Fagin et al., 1979).

A shard is a bucket of all rows that share a hash prefix. Only oversized buckets are split, by extending the prefix by
one bit, so rows in all other shards keep their assignment as the corpus grows.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from barotick.llm.corpus import text_column
from barotick.operators.joins import size_aware_join
from barotick.sources.scratch import materialize, materialize_with_metric

SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 60
# Number of split levels resolved in one pass over the hashes.
BITS_PER_PASS = 10
ID_BYTES = 8


@dataclass(frozen=True)
class Directory:
    """Hash directory of a corpus. ``buckets`` has ``depth``, ``prefix``, ``shard_rows`` and ``shard_bytes``."""

    buckets: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, max_bytes: int = SHARD_BYTES) -> "Directory":
        """Split buckets until each fits in ``max_bytes``. A row's size is its UTF-8 text plus eight bytes for its id.

        Rows are hashed on ``doc_id`` and ``text``, so duplicate texts and duplicate or null ids do not cause skew.
        A single row, or rows equal in both columns, cannot be split: if they exceed the limit, they get a dedicated
        shard. Empty buckets are omitted, and empty input yields no buckets.
        """
        if max_bytes < 1:
            raise ValueError("a shard needs room for a byte")
        rows = materialize(
            documents.select(_row_hash().alias("hash"), row_size().alias("bytes"))
        )
        bucket_dfs = []
        for min_depth in range(0, HASH_BITS, BITS_PER_PASS):
            max_depth = min_depth + BITS_PER_PASS
            is_pending = col("splits") & (col("depth") == max_depth)
            tree, num_pending = materialize_with_metric(
                _compute_bucket_sizes(rows, min_depth, max_depth, max_bytes),
                count_if(is_pending),
            )
            parents = tree.where("splits").selectExpr(
                "depth + 1 AS depth", "prefix AS parent"
            )
            unsplit = (
                tree.where(~col("splits"))
                .drop("splits")
                .withColumn("parent", shiftright("prefix", 1))
            )
            bucket_dfs += [
                unsplit.where(col("depth") == 0),
                unsplit.join(parents, ["depth", "parent"], "semi"),
            ]
            if not num_pending:
                break
            rows = rows.withColumn("prefix", _hash_prefix(col("hash"), lit(max_depth)))
            rows = materialize(
                size_aware_join(
                    rows, tree.where(is_pending).select("prefix"), ["prefix"], "semi"
                )
            )
        return cls(
            materialize(reduce(DataFrame.unionByName, bucket_dfs).drop("parent"))
        )

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add ``shard`` (``s`` followed by the bucket's prefix bits), ``shard_rows`` and ``shard_bytes`` to each row.

        All rows are preserved, including duplicates. Input columns are preserved too, unless an output column of the
        same name replaces them. The outputs are null for a new row that hashes to a previously empty bucket.
        """
        num_buckets, max_depth = self.buckets.agg(count("*"), F.max("depth")).first()
        # Very large rows can make individual buckets deep. These share an entry to avoid doubling the directory.
        global_depth = lit(min(max_depth or 0, num_buckets.bit_length() + 1))
        suffix_bits = HASH_BITS - col("depth")
        hash_start, hash_end = (
            call_function("shiftleft", col("prefix") + step, suffix_bits)
            for step in (0, 1)
        )
        entry = explode(
            sequence(
                _hash_prefix(hash_start, global_depth),
                _hash_prefix(hash_end - 1, global_depth),
            )
        )
        entries = self.buckets.select(
            entry.alias("entry"), struct(*self.buckets.columns).alias("bucket")
        )
        entries = entries.groupBy("entry").agg(collect_list("bucket").alias("buckets"))

        hashed = documents.select(struct("*").alias("row"), _row_hash().alias("hash"))
        joined = size_aware_join(
            hashed.withColumn("entry", _hash_prefix(col("hash"), global_depth)),
            entries,
            ["entry"],
            "left",
        )
        matching_buckets = F.filter(
            "buckets",
            lambda bucket: _hash_prefix(col("hash"), bucket["depth"])
            == bucket["prefix"],
        )
        bucket = col("bucket")
        shard_columns = {
            "shard": concat(
                lit("s"), lpad(F.bin(bucket["prefix"]), bucket["depth"], lit("0"))
            ),
            "shard_rows": bucket["shard_rows"],
            "shard_bytes": bucket["shard_bytes"],
        }
        input_columns = {
            name: col("row")[name]
            for name in documents.columns
            if name.lower() not in shard_columns
        }
        columns = [
            column.alias(name)
            for name, column in (input_columns | shard_columns).items()
        ]
        return joined.withColumn("bucket", get(matching_buckets, 0)).select(*columns)


def row_size() -> Column:
    """Return the size in bytes of a row's id and text. Null text counts as empty."""
    return (ID_BYTES + coalesce(octet_length(text_column()), lit(0))).cast("long")


def write_shards(
    documents: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file in ``shard=<name>`` under a new ``output_dir``, and read the rows back.

    Edge cases are handled as in ``Directory.build`` and ``Directory.assign``.
    """
    assigned = Directory.build(documents, max_bytes).assign(documents)
    assigned.repartition("shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return documents.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def _row_hash() -> Column:
    return shiftrightunsigned(xxhash64("doc_id", text_column()), 64 - HASH_BITS)


def _hash_prefix(hash_value: Column, depth: Column) -> Column:
    return call_function("shiftright", hash_value, HASH_BITS - depth)


def _compute_bucket_sizes(
    rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the size and ``splits`` flag of every non-empty bucket from ``min_depth`` to ``max_depth`` inclusive."""
    deepest_buckets = rows.groupBy(_hash_prefix(col("hash"), lit(max_depth))).agg(
        count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    levels = deepest_buckets.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    return levels.groupBy(
        "depth", _hash_prefix(col("low"), col("depth")).alias("prefix")
    ).agg(
        F.sum("rows").alias("shard_rows"),
        F.sum("bytes").alias("shard_bytes"),
        ((F.sum("bytes") > max_bytes) & (F.min("low") < F.max("high"))).alias("splits"),
    )
