"""Verify links within candidate groups on full shingle sets, without materializing every pair.

Documents are compared in cells of bounded size. Each cell emits one link per document, to the first member of its
connected component. A group too large for one cell is split into blocks, and a block pair is skipped only if it cannot
change the group's connected components.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from barotick.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    iter_batch_slices,
    find_run_offsets,
    sum_segments,
)
from barotick.llm.batches import map_batches, map_group_batches
from barotick.llm.components import label_local_components
from barotick.llm.shingles import JaccardSimilarity
from barotick.operators.joins import MaterializedLookup, size_aware_join
from barotick.sources.scratch import materialize

BLOCK_DOCUMENTS = 512
# When sizing blocks, a document's weight is its shingle count divided by this value, rounded up.
SHINGLES_PER_WEIGHT_UNIT = 1024
NUM_PIVOTS = 16


def find_isolated_members(
    texts: DataFrame, members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``group`` and ``doc_id`` of the ``members`` with too many unshared shingles to match any other member.

    Shingles found in only one text are absent from every intersection and enlarge every union, even with the group's
    smallest set. This pruning is exact, and avoids comparing documents that only share a template.
    """
    shingle_owners = map_batches(
        texts,
        partial(_find_shingle_owners, similarity),
        "shingle long, doc_id long, size long",
    )
    shingle_stats = shingle_owners.groupBy("shingle").agg(
        count("*").alias("batches"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        shingle_stats.where("batches = 1 AND doc_id IS NOT NULL")
        .groupBy("doc_id", "size")
        .count()
    )
    min_sizes = members.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    may_link = similarity.holds(
        col("size") - col("count"), greatest("size", col("smallest") + col("count"))
    )
    return (
        size_aware_join(members, min_sizes, ["group"])
        .join(unshared_counts, "doc_id")
        .where(~may_link)
        .select("group", "doc_id")
    )


@dataclass(frozen=True)
class SimilarityLinker:
    """Links similar documents in ``texts``, which has ``doc_id`` and ``text`` columns."""

    texts: DataFrame
    similarity: JaccardSimilarity
    block_documents: int = BLOCK_DOCUMENTS

    def confirm(self, members: DataFrame) -> DataFrame:
        """Return (``doc_id``, ``root``) links with the same connected components as the similar pairs in each group.

        ``members`` must contain distinct rows of ``group``, ``doc_id`` and ``n_shingles``.
        """
        members = materialize(members)
        group_stats = members.groupBy("group").agg(
            count("*").alias("size"),
            self._blocks(F.sum(_document_weight())).alias("blocks"),
            min_by("doc_id", "n_shingles").alias("shortest"),
        )
        large_groups = MaterializedLookup(group_stats.where(col("blocks") > 1))
        block_links = materialize(
            self._within_blocks(
                large_groups.join(members, ["group"], "left").fillna({"blocks": 1})
            )
        )
        links = (
            block_links
            if large_groups.rows.isEmpty()
            else block_links.union(
                self._across_blocks(large_groups.join(block_links, ["group"]))
            )
        )
        return links.select("doc_id", "root")

    def _within_blocks(self, members: DataFrame) -> DataFrame:
        """Compare members within each block. A few pivots are replicated to all of a group's blocks to connect them.

        The shortest member is always a pivot: among documents that share a template, it is most similar to the rest.
        """
        doc_hash = xxhash64("doc_id")
        is_shortest = col("doc_id") == col("shortest")
        is_pivot = (col("blocks") > 1) & (
            is_shortest | (pmod(doc_hash, col("size")) < NUM_PIVOTS)
        )
        cells = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(
            array(pmod(doc_hash, "blocks"))
        )
        return self._compare(members, cells, rank=(~is_pivot).cast("int"))

    def _across_blocks(self, block_links: DataFrame) -> DataFrame:
        """Compare the non-core members of each large group with all of its members.

        The core consists of the members linked to the most common root. They are already connected, so a group of
        near-duplicates is processed in linear time.
        """
        members = materialize(
            block_links.groupBy("group", "doc_id", "n_shingles").agg(
                F.min("root").alias("root")
            )
        )
        component_weights = members.groupBy("group", "root").agg(
            F.sum(_document_weight()).alias("seats")
        )
        layout = component_weights.groupBy("group").agg(
            max_by("root", "seats").alias("core"),
            self._blocks(F.max("seats")).alias("core_blocks"),
            self._blocks(F.sum("seats") - F.max("seats")).alias("stray_blocks"),
        )
        non_core_blocks = col("stray_blocks")
        core_blocks = col("core_blocks")
        doc_hash = xxhash64("doc_id")
        in_core = col("root") == col("core")
        block = when(in_core, non_core_blocks + pmod(doc_hash, core_blocks)).otherwise(
            pmod(doc_hash, non_core_blocks)
        )
        other_blocks = array_remove(
            sequence(
                lit(0),
                when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks)
                - 1,
            ),
            block,
        )
        cells = transform(
            other_blocks,
            lambda other: xxhash64(least(block, other), greatest(block, other)),
        )
        return self._compare(
            size_aware_join(members, layout.where(non_core_blocks > 0), ["group"]),
            cells,
            rank=lit(0),
        )

    def _compare(self, members: DataFrame, cells: Column, rank: Column) -> DataFrame:
        """Replicate each member to its ``cells``, and in each link it to its component's first member by ``rank``."""
        cell_members = size_aware_join(self.texts, members, ["doc_id"]).select(
            "group",
            "doc_id",
            "n_shingles",
            "text",
            rank.alias("rank"),
            explode(cells).alias("cell"),
        )
        return map_group_batches(
            cell_members.withColumn("cell", xxhash64("group", "cell")),
            "cell",
            ["rank", "doc_id"],
            partial(_link_cells, self.similarity),
            "group long, doc_id long, n_shingles long, root long",
        )

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.block_documents)


def _document_weight() -> Column:
    return ceil(col("n_shingles") / SHINGLES_PER_WEIGHT_UNIT)


def _find_shingle_owners(
    similarity: JaccardSimilarity, batch: pa.RecordBatch
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each distinct shingle in a batch with its document's id and set size. Shared shingles get a null id."""
    shingles, sizes = similarity.sets(batch["text"])
    order = np.argsort(shingles)
    bounds = find_run_offsets(shingles[order])
    first_indices = order[bounds[:-1]]
    doc_indices = get_parent_indices(sizes)[first_indices]
    ids = pa.array(batch["doc_id"].to_numpy()[doc_indices], mask=np.diff(bounds) > 1)
    return shingles[first_indices].view(np.int64), ids, sizes[doc_indices]


def _link_cells(
    similarity: JaccardSimilarity, cells: pa.RecordBatch
) -> tuple[pa.Array, ...]:
    bounds = find_run_offsets(cells["cell"].to_numpy())
    weights = sum_segments(cells["n_shingles"].to_numpy(), np.diff(bounds))
    roots = np.empty(len(cells), np.int64)
    for chunk in iter_batch_slices(weights, BLOCK_DOCUMENTS * SHINGLES_PER_WEIGHT_UNIT):
        row_start = bounds[chunk.start]
        row_end = bounds[chunk.stop]
        shingles, sizes = similarity.sets(cells["text"][row_start:row_end])
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(bounds[chunk.start : chunk.stop + 1] - row_start):
            adjacency = similarity.matrix(
                shingles[offsets[start] : offsets[end]], sizes[start:end]
            )
            roots[row_start + start : row_start + end] = (
                row_start + start + label_local_components(adjacency)
            )
    return (
        cells["group"],
        cells["doc_id"],
        cells["n_shingles"],
        cells["doc_id"].take(roots),
    )
