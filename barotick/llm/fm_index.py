"""A word-level FM-index over one shard, with vectorized backward search."""

import numpy as np

from barotick.llm.arrays import lengths_to_offsets, get_parent_indices, find_run_offsets

SEARCH_BATCH_SIZE = 16_384


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, using the pointerless wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max(initial=1)).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            packed_bits = np.packbits(
                np.pad(is_set, (0, 32 - len(is_set) % 32)), bitorder="little"
            ).view("<u4")
            # Each block stores 32 data bits in its low half and the count of preceding set bits in its high half.
            blocks = (
                lengths_to_offsets(np.bitwise_count(packed_bits))[:-1] << 32
                | packed_bits
            )
            left = np.compress(~is_set, symbols)
            right = np.compress(is_set, symbols)
            self._levels.append((bit, blocks, len(left)))
            symbols = np.concatenate([left, right])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank (occurrences before its position), plus a constant per-symbol offset."""
        for bit, blocks, num_zeros in self._levels:
            one_ranks = _rank(blocks, positions)
            positions = np.where(
                symbols >> bit & 1, num_zeros + one_ranks, positions - one_ranks
            )
        return positions

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the smallest symbol in each non-empty range from ``bounds[0]`` to ``bounds[1]`` (exclusive)."""
        min_symbols = np.zeros(bounds.shape[1], np.int64)
        for _, blocks, num_zeros in self._levels:
            one_ranks = _rank(blocks, bounds)
            zero_ranks = bounds - one_ranks
            only_ones = zero_ranks[0] == zero_ranks[1]
            min_symbols = 2 * min_symbols + only_ones
            bounds = np.where(only_ones, num_zeros + one_ranks, zero_ranks)
        return min_symbols


class FMIndex:
    """Index for finding the first document that contains a pattern of up to ``depth`` symbols.

    Stores the Burrows-Wheeler transform and the document id of each suffix as wavelet trees. Neither the text nor
    its suffix array is retained.
    """

    def __init__(self, text: np.ndarray, documents: np.ndarray, depth: int):
        """Index ``text``, given each symbol's document id in ``documents``. Both must contain small integers."""
        suffix_array = _sort_rotations(text, depth)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._documents = WaveletTree(documents[suffix_array])
        symbol_offsets = lengths_to_offsets(np.bincount(text))[:-1]
        self._shifts = symbol_offsets - self._transform.descend(
            np.arange(len(symbol_offsets)), np.zeros_like(symbol_offsets)
        )

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        doc_cutoffs: np.ndarray,
    ) -> np.ndarray:
        """For each end offset, return the length of the longest suffix of ``query[:end]`` found in the index.

        Each search considers only documents with an id below its ``doc_cutoffs`` entry, and stops at its
        ``max_lengths`` entry, which must be between 1 and the index depth.
        """
        lengths = np.zeros(len(ends), np.int64)
        for batch_start in range(0, len(ends), SEARCH_BATCH_SIZE):
            active = np.arange(
                batch_start, min(batch_start + SEARCH_BATCH_SIZE, len(ends))
            )
            bounds = np.repeat([[0], [self._size]], len(active), axis=1)
            while len(active):
                symbols = query[ends[active] - lengths[active] - 1]
                bounds = (
                    self._transform.descend(symbols, bounds) + self._shifts[symbols]
                )
                found = (bounds[0] < bounds[1]) & (
                    self._documents.minimum(bounds) < doc_cutoffs[active]
                )
                lengths[active[found]] += 1
                can_extend = found & (lengths[active] < max_lengths[active])
                active = active[can_extend]
                bounds = np.compress(can_extend, bounds, axis=1)
        return lengths


def _rank(blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Count the set bits before each position."""
    block = blocks.take(positions >> 5)
    return (block >> 32) + np.bitwise_count(block & ((1 << (positions & 31)) - 1))


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort rotations by their first ``depth`` symbols, which is sufficient for patterns up to that length."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        keys = ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        run_lengths = np.diff(find_run_offsets(keys[order]))
        prefix_length *= 2
        if prefix_length >= depth or len(run_lengths) == len(text):
            return order
        ranks[order] = get_parent_indices(run_lengths)
