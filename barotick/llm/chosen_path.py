"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each document is represented by a MinHash signature. Two signatures match at a given position with probability equal
to the Jaccard similarity of their sets. Each tree node samples its own positions and routes documents to child nodes
by their MinHash values at those positions. A node samples 1 / threshold positions on average, so a similar pair is
expected to keep sharing one path, while dissimilar documents are quickly separated.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count_if,
    explode_outer,
    flatten,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from barotick.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    find_run_offsets,
)
from barotick.llm.batches import map_group_batches
from barotick.llm.components import label_local_components
from barotick.llm.words import mix64
from barotick.operators.joins import size_aware_join
from barotick.sources.scratch import materialize, materialize_with_metric

NUM_PERMUTATIONS = 128
MINHASH_BYTES = 4
_PERMUTATIONS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_PROBABILITY_RESOLUTION = 1 << 20


def compute_minhashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of ``NUM_PERMUTATIONS`` values for each set. Empty sets get all zeros."""
    elements = shingles.astype(np.uint32) | 1
    permuted = np.empty_like(elements)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    minima = [
        np.minimum.reduceat(np.multiply(elements, factor, out=permuted), starts)
        for factor in _PERMUTATIONS
    ]
    minhashes = np.zeros((len(sizes), NUM_PERMUTATIONS), np.uint32)
    minhashes[sizes > 0] = np.stack(minima, axis=1)
    return minhashes


def compute_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Hash each MinHash value to one byte, which is enough to estimate similarity."""
    return mix64(minhashes.astype(np.uint64)).astype(np.uint8)


@dataclass(frozen=True)
class ChosenPathSearch:
    """Candidate search with enough trees to find a pair at exactly ``threshold`` with probability ``recall``.

    Nodes with at most ``leaf_size`` documents are compared pairwise, and larger nodes are split again. Nodes that
    are still oversized at ``max_depth`` are dense with similar documents, so further splits would not shrink them.
    """

    threshold: float
    recall: float = 0.99999
    leaf_size: int = 128
    max_depth: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.recall < 1 or self.max_depth < 1:
            raise ValueError(
                "recall must lie strictly between 0 and 1, and a tree needs a level"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch positions. This filter uses a tenth of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 10)
        )

    @property
    def trees(self) -> int:
        """Number of trees needed to meet ``recall``, even for a pair that must descend to ``max_depth``."""
        match_counts = np.arange(NUM_PERMUTATIONS + 1)
        survival_probs = (match_counts >= self.min_agreement).astype(float)
        for _ in range(self.max_depth):
            survival_probs = 1 - np.prod(
                [
                    1 - prob * survival_probs * match_counts / NUM_PERMUTATIONS
                    for prob in self._choices
                ],
                axis=0,
            )
        return next(
            num_trees
            for num_trees in count(1)
            if self._agreement_chances @ (1 - survival_probs) ** num_trees
            <= 1 - self.recall
        )

    def search(self, signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the candidate groups found in the leaves, and the remaining dense nodes.

        ``signatures`` must have ``doc_id``, ``tokens`` and ``sketch``. Both results have ``group`` (the smallest id in
        the group) and ``doc_id``, so their size scales with the number of documents rather than pairs.
        """
        minhashes = signatures.select("doc_id", "tokens")
        paths = minhashes.withColumn("nodes", sequence(lit(1), lit(self.trees)))
        is_oversized = col("size") > self.leaf_size
        leaves = []
        for depth in range(1, self.max_depth + 1):
            assignments, num_oversized_rows = materialize_with_metric(
                _drop_singleton_nodes(self._branch(paths)), count_if(is_oversized)
            )
            leaves.append(assignments.where(~is_oversized).select("members", "doc_id"))
            oversized = assignments.where(is_oversized)
            if not num_oversized_rows:
                break
            if depth == 1:
                minhashes = materialize(
                    size_aware_join(
                        minhashes,
                        oversized.select("doc_id").distinct(),
                        ["doc_id"],
                        "semi",
                    )
                )
            paths = (
                oversized.groupBy("doc_id")
                .agg(collect_list("node").alias("nodes"))
                .join(minhashes, "doc_id")
            )
        leaf_sketches = (
            reduce(DataFrame.union, leaves)
            .distinct()
            .join(signatures.select("doc_id", "sketch"), "doc_id")
        )
        compare = partial(_compare_leaves, min_agreement=self.min_agreement)
        leaf_groups = map_group_batches(
            leaf_sketches, "members", ["doc_id"], compare, "group long, doc_id long"
        )
        return leaf_groups, oversized.select("group", "doc_id")

    @property
    def _choices(self) -> list[float]:
        """Probability that a node samples a first position, a second position, and so on."""
        return [
            min(1.0, 1 / self.threshold - sample_index)
            for sample_index in range(math.ceil(1 / self.threshold))
        ]

    @property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial distribution of the number of matching MinHash values for a pair at the threshold."""
        p, q = self.threshold, 1.0 - self.threshold
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, k) * p**k * q ** (NUM_PERMUTATIONS - k)
                for k in range(NUM_PERMUTATIONS + 1)
            ]
        )

    def _branch(self, paths: DataFrame) -> DataFrame:
        """Expand each document's ``nodes`` into one row per assigned child node."""
        children = paths.select(
            "doc_id", flatten(transform("nodes", self._children)).alias("children")
        )
        return children.select("doc_id", explode_outer("children").alias("node")).where(
            col("node").isNotNull()
        )

    def _children(self, node: Column) -> Column:
        """Return a document's child node ids, with null for skipped samples. Sampling depends only on the node id."""
        children = []
        for sample_index, prob in enumerate(self._choices):
            sample_hash = xxhash64(node, lit(sample_index))
            position = pmod(sample_hash, NUM_PERMUTATIONS).cast("int")
            child = xxhash64(
                sample_hash,
                substring("tokens", position * MINHASH_BYTES + 1, MINHASH_BYTES),
            )
            children.append(
                when(
                    pmod(xxhash64(sample_hash), _PROBABILITY_RESOLUTION)
                    < prob * _PROBABILITY_RESOLUTION,
                    child,
                )
            )
        return array(*children)


def _drop_singleton_nodes(assignments: DataFrame) -> DataFrame:
    """Keep assignments to nodes with multiple documents, adding each node's size, smallest id and membership hash.

    Node counts are aggregated map-side and materialized so that Spark can split skewed join partitions.
    """
    node_stats = assignments.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("group"),
        bit_xor(xxhash64("doc_id")).alias("members"),
    )
    return assignments.join(materialize(node_stats.where(col("size") > 1)), "node")


def _compare_leaves(
    leaves: pa.RecordBatch, min_agreement: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare sketches pairwise in each leaf and return the group and id of each document with a candidate match."""
    doc_ids = leaves["doc_id"].to_numpy()
    sketches = get_bytes_and_offsets(leaves["sketch"])[0].reshape(-1, NUM_PERMUTATIONS)
    labels = np.empty(len(doc_ids), np.int64)
    for start, end in pairwise(find_run_offsets(leaves["members"].to_numpy()).tolist()):
        match_counts = (
            (sketches[start:end, None] == sketches[start:end])
            .view(np.uint8)
            .sum(axis=2, dtype=np.uint8)
        )
        labels[start:end] = start + label_local_components(
            match_counts >= min_agreement
        )
    has_match = np.bincount(labels)[labels] > 1
    return doc_ids[labels[has_match]], doc_ids[has_match]
