"""Random projection forest for approximate maximum inner product search over the vectors of one shard."""

import heapq
import io
import math
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from barotick.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges


@dataclass(frozen=True)
class Forest:
    """Balanced trees in which all nodes of a level share one random direction and each splits at its own median.

    Vectors are deduplicated: ``copies`` holds each one's occurrence count, and ``ids`` is sorted by vector, then id.
    ``splits`` holds each tree's medians in heap order, and ``leaves`` holds its vector indices in leaf order.
    """

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> "Forest":
        """Build a forest over the vectors. The result does not depend on input order."""
        vectors, inverse, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        # An extra coordinate puts all vectors on a sphere, where the largest inner product is the smallest angle.
        scaled = vectors / np.abs(vectors).max()
        sq_norms = (scaled**2).sum(axis=1)
        points = np.column_stack(
            [scaled, np.sqrt(sq_norms.max() - sq_norms)]
        ) / math.sqrt(sq_norms.max())

        size = len(points)
        depth = max(0, math.ceil(math.log2(len(points) / leaf_size)))
        directions = np.random.default_rng(seed).normal(
            size=(trees, depth, points.shape[1])
        )
        if 0 < depth <= points.shape[1]:
            directions = np.linalg.qr(directions.mT).Q.mT
        splits = np.zeros((trees, 1 << depth))
        leaves = np.tile(np.arange(size, dtype=np.int32), (trees, 1))
        for tree in range(trees):
            for level, projections in enumerate(directions[tree] @ points.T):
                nodes = get_parent_indices(np.diff(_get_node_bounds(size, level)))
                midpoints = _get_node_bounds(size, level + 1)[1::2]
                leaves[tree] = order = leaves[tree][
                    np.lexsort((projections[leaves[tree]], nodes))
                ]
                splits[tree, 1 << level : 2 << level] = (
                    projections[order[midpoints - 1]] + projections[order[midpoints]]
                ) / 2
        return cls(
            ids[np.lexsort((ids, inverse))],
            counts,
            vectors,
            directions[:, :, :-1],
            splits,
            leaves,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        """Deserialize a forest written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the forest for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def leaves_by_promise(self, query: np.ndarray, num_leaves: int) -> list[np.ndarray]:
        """Return the vector indices of the ``num_leaves`` leaves nearest to ``query``, using best-first search.

        All trees share one priority queue, keyed by the sum of squared margins of the splits crossed to reach a branch.
        """
        scaled_query = query / np.abs(query).max()
        projections = (
            self.directions @ (scaled_query / np.linalg.norm(scaled_query))
        ).tolist()
        first_leaf = self.splits.shape[1]
        bounds = self._leaf_bounds
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        nearest_leaves = []
        while queue and len(nearest_leaves) < num_leaves:
            distance, tree, node = heapq.heappop(queue)
            splits = self._split_lists[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - splits[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            nearest_leaves.append(
                self.leaves[
                    tree, bounds[node - first_leaf] : bounds[node - first_leaf + 1]
                ]
            )
        return nearest_leaves

    def candidates(self, query: np.ndarray, num_leaves: int | None) -> np.ndarray:
        """Return the distinct vector indices in the nearest ``num_leaves`` leaves, or all indices if it is None."""
        if num_leaves is None:
            return np.arange(len(self.vectors))
        seen = np.zeros(len(self.vectors), bool)
        seen[np.concatenate(self.leaves_by_promise(query, num_leaves))] = True
        return np.flatnonzero(seen)

    def rerank(
        self, query: np.ndarray, query_id: int, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and exact inner products, excluding ``query_id``. Ties go to the smaller id."""
        scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
        if len(scores) > k + 1:
            top_mask = scores >= np.partition(scores, -k - 1)[-k - 1]
            candidates = candidates[top_mask]
            scores = scores[top_mask]
        counts = np.minimum(self.copies[candidates], k + 1)
        ids = self.ids[concat_ranges(self._first_ids[candidates], counts)]
        scores = np.repeat(scores, counts)
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != query_id][:k]
        return ids[order], scores[order]

    def leaves_for_recall(self, recall: float, k: int, trials: int) -> int:
        """Estimate how many leaves to probe to reach ``recall`` at ``k``, against brute-force ground truth.

        Up to ``trials`` indexed vectors are sampled as queries. Self-matches are excluded.
        """
        size = len(self.vectors)
        total_leaves = self.splits.size
        query_rows = np.random.default_rng(size).permutation(size)[:trials]
        ground_truth = [
            np.argsort(-(self.vectors @ self.vectors[row]))[: k + 1]
            for row in query_rows
        ]
        num_probes = len(self.splits)
        while size > 1:
            probe_counts = []
            for row, neighbours in zip(query_rows, ground_truth):
                leaves = self.leaves_by_promise(self.vectors[row], num_probes)
                first_seen = np.full(size, total_leaves)
                np.minimum.at(
                    first_seen,
                    np.concatenate(leaves),
                    get_parent_indices(list(map(len, leaves))) + 1,
                )
                probe_counts.extend(first_seen[neighbours[neighbours != row][:k]])
            if (
                required_probes := int(
                    np.quantile(probe_counts, recall, method="higher")
                )
            ) <= num_probes:
                return max(required_probes, len(self.splits))
            num_probes *= 4
        return num_probes

    @cached_property
    def _split_lists(self) -> list[list[float]]:
        return self.splits.tolist()

    @cached_property
    def _leaf_bounds(self) -> list[int]:
        return _get_node_bounds(len(self.vectors), self.directions.shape[1]).tolist()

    @cached_property
    def _first_ids(self) -> np.ndarray:
        return lengths_to_offsets(self.copies)


def _get_node_bounds(size: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * size >> level
