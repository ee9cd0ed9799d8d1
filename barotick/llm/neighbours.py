"""Approximate nearest neighbour search by inner product.

Vectors are hash-partitioned by id into fixed-size shards, so clusters of similar vectors cannot cause skew, and each
shard builds a forest of random-projection trees. Queries are broadcast to the stored shards in fixed-size blocks, so
the index is never reshuffled.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    struct,
    try_divide,
    xxhash64,
)

from barotick.llm.batches import map_batches, map_each_group
from barotick.llm.corpus import deduplicate_by_key
from barotick.llm.projection_forest import Forest
from barotick.sources.scratch import materialize, materialize_with_metric

NUM_NEIGHBOURS = 20
# Total vector components per shard or query block: 8 MiB in double precision.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 20


@dataclass(frozen=True)
class ForestSettings:
    """Build and search parameters for each shard's forest.

    Each shard is calibrated against brute-force search on up to ``trials`` of its vectors, to determine how many
    leaves a query must probe to reach the target ``recall``. All vectors are indexed.
    """

    trees: int = 32
    leaf_size: int = 64
    recall: float = 0.95
    trials: int = 64
    shard_values: int = SHARD_VALUES
    seed: int = 1

    def __post_init__(self) -> None:
        if self.trees < 1 or self.leaf_size < 2 or not 0 < self.recall <= 1:
            raise ValueError(
                "a forest needs a tree, room for two vectors in a leaf, and a recall in (0, 1]"
            )


def build_index(
    embeddings: DataFrame,
    k: int = NUM_NEIGHBOURS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding`` with one row per shard, tuned for ``k`` neighbours.

    The index can be stored as Parquet. Rows with a null id are dropped, as are vectors that are null, empty or zero or
    that contain a null or non-finite component. Duplicate ids keep the greatest valid vector. Other columns are ignored.
    """
    vectors = _filter_valid_embeddings(embeddings)
    num_values = embeddings.agg(
        F.sum(array_size(col("embedding").cast("array<double>")))
    ).first()[0]
    shard = pmod(
        xxhash64("vec_id"), math.ceil((num_values or 1) / settings.shard_values)
    )
    sharded = vectors.withColumns({"dimension": size("embedding"), "shard": shard})
    build_shard = partial(_build_shard_index, k=k, settings=settings)
    return materialize(
        map_each_group(
            sharded,
            ["dimension", "shard"],
            build_shard,
            "dimension int, leaves int, forest binary",
        )
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    exact: bool = False,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the double-precision inner product, with ties broken by the smaller id. A query is compared only with
    vectors of the same dimension, excluding its own id. Queries are filtered and deduplicated as in ``build_index``.
    The result is empty if either input is. ``exact`` runs a brute-force search, the ground truth for ``recall``.
    """
    queries, num_values = materialize_with_metric(
        _filter_valid_embeddings(queries), F.sum(size("embedding"))
    )
    num_blocks = math.ceil((num_values or 1) / block_values)
    shards = index.withColumn("leaves", lit(None).cast("int")) if exact else index
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    results = []
    for block_id in range(num_blocks):
        query_block = queries.where(pmod(xxhash64("vec_id"), num_blocks) == block_id)
        query_block = query_block.groupBy(size("embedding").alias("dimension"))
        query_block = query_block.agg(
            collect_list(struct("vec_id", "embedding")).alias("queries")
        )
        candidates = map_batches(
            shards.join(broadcast(query_block), "dimension"),
            partial(_search_shard, k=k),
            "query_id long, vec_id long, score double",
            sized_by="forest",
            limit=1,
        )
        ranked = candidates.select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        results.append(materialize(ranked.where(col("rank") <= k)))
    return reduce(DataFrame.union, results)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if the ground truth is empty."""
    hits = ground_truth.join(
        retrieved.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = ~exists("embedding", lambda component: component.isNull())
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )
    return deduplicate_by_key(valid_vectors, "vec_id", "embedding")


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _build_shard_index(
    shard: pa.RecordBatch, k: int, settings: ForestSettings
) -> tuple[list, list, list]:
    vectors = _to_matrix(shard["embedding"])
    forest = Forest.grow(
        shard["vec_id"].to_numpy(),
        vectors,
        settings.trees,
        settings.leaf_size,
        settings.seed,
    )
    return (
        [vectors.shape[1]],
        [forest.leaves_for_recall(settings.recall, k, settings.trials)],
        [forest.to_bytes()],
    )


def _search_shard(
    shard: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    forest = Forest.from_bytes(shard["forest"][0].as_py())
    num_leaves = shard["leaves"][0].as_py()
    query_ids, queries = shard["queries"].flatten().flatten()
    neighbours = [
        forest.rerank(query, query_id, forest.candidates(query, num_leaves), k)
        for query_id, query in zip(query_ids.to_pylist(), _to_matrix(queries))
    ]
    ids, scores = zip(*neighbours)
    return (
        np.repeat(query_ids.to_numpy(), list(map(len, ids))),
        np.concatenate(ids),
        np.concatenate(scores),
    )
