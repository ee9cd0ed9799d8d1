"""Tokenise batches of texts and compute 64-bit fingerprints of words and word n-grams."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barotick.llm.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts: a flat, ordered array of words and the word count of each text."""

    strings: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = cls(
            token_lists.flatten(),
            token_lists.value_lengths().to_numpy().astype(np.int64),
        )
        return words.where(pc.binary_length(words.strings).to_numpy() > 0)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word."""
        return lengths_to_offsets(self.counts)[:-1]

    def where(self, mask: np.ndarray) -> "Words":
        """Filter words by a boolean mask, preserving text boundaries."""
        return (
            self
            if mask.all()
            else Words(self.strings.filter(mask), sum_segments(mask, self.counts))
        )

    def texts(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.strings, self.counts), pa.scalar(" ", self.strings.type)
        )

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words of each given span with single spaces."""
        return Words(self.strings.take(concat_ranges(starts, lengths)), lengths).texts()


def strip_punctuation(words: pa.Array) -> pa.Array:
    """Strip leading and trailing punctuation from each word."""
    return pc.replace_substring_regex(words, r"^[^\pL\pN]+|[^\pL\pN\pM]+$", "")


def get_window_starts(counts: np.ndarray, size: int) -> np.ndarray:
    """Return the start offsets of all windows of ``size`` words that fit within a single text."""
    return concat_ranges(
        lengths_to_offsets(counts)[:-1], np.maximum(counts - size + 1, 0)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def fingerprint_strings(strings: pa.Array) -> np.ndarray:
    """Fingerprint each string by hashing all of its bytes in 8-byte chunks."""
    data, offsets = get_bytes_and_offsets(strings)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(bytes_left, 8)).view(np.uint64)
        return mix64(
            (uint64_view[starts] << unused_bits)
            + (bytes_left + 1).view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = np.diff(offsets)
    hashes = hash_chunks(offsets[:-1], lengths)
    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = hash_chunks(
        np.repeat(offsets[long_indices], tail_counts) + tail_offsets,
        np.repeat(lengths[long_indices], tail_counts) - tail_offsets,
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def fingerprint_windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint the window of ``size`` word hashes starting at each position, zero-padded past the end."""
    window_hashes = word_hashes.copy()
    for offset in range(1, size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes[:-offset] += word_hashes[offset:]
    return mix64(window_hashes)


def make_span_fingerprinter(
    word_hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a function that fingerprints spans of ``word_hashes`` by start and size, in constant time per span."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    powers = np.cumprod(np.full(len(word_hashes), GOLDEN_GAMMA))
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(word_hashes * np.cumprod(np.full(len(word_hashes), inverse))),
    )

    def fingerprint_spans(starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        ends = starts + sizes
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]
            + np.asarray(sizes, np.uint64)
        )

    return fingerprint_spans
