"""Word shingling and Jaccard similarity between documents' shingle sets."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from barotick.llm.arrays import lengths_to_offsets, get_parent_indices, find_run_offsets
from barotick.llm.words import (
    Words,
    fingerprint_strings,
    fingerprint_windows,
    get_window_starts,
)

MATRIX_CELLS = 4 * 1024 * 1024

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Tests whether sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )

    def holds(self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        """Return whether the intersection and union sizes meet the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints of each text's distinct shingles, and the shingle count per text.

        Only ASCII letters are lowercased. A non-blank text shorter than a shingle yields one shingle of all its words.
        """
        words = Words.of(pc.ascii_lower(texts))
        pad_counts = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        padded = np.insert(
            fingerprint_strings(words.strings), np.repeat(words.starts, pad_counts), 0
        )
        lengths = words.counts + pad_counts
        shingles = fingerprint_windows(padded, self.shingle_words)[
            get_window_starts(lengths, self.shingle_words)
        ]
        counts = np.maximum(lengths - self.shingle_words + 1, 0)
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = find_run_offsets(shingles, get_parent_indices(counts))[:-1]
        return shingles[distinct_indices], np.diff(
            np.searchsorted(distinct_indices, offsets)
        )

    def matrix(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the exact pairwise boolean similarity matrix for a small number of non-empty shingle sets."""
        order = np.argsort(shingles)
        doc_freqs = np.diff(find_run_offsets(shingles[order]))
        rows = get_parent_indices(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
        columns = get_parent_indices(doc_freqs[doc_freqs > 1])
        chunk_width = MATRIX_CELLS // len(sizes)
        intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
        for start, end in pairwise(find_run_offsets(columns // chunk_width).tolist()):
            incidence = np.zeros(
                (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
            )
            incidence[rows[start:end], columns[start:end] - columns[start]] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersection_sizes, sizes)
        return self.holds(
            intersection_sizes, sizes[:, None] + sizes - intersection_sizes
        )
