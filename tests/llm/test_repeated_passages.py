"""Tests comparing the FM-index with a text scan, and passage deduplication with a brute-force set of all windows."""

import random

import numpy as np
import pytest

from barotick.llm.fm_index import FMIndex, WaveletTree
from barotick.llm.repeated_passages import (
    remove_repeated_passages,
    find_repeated_intervals,
)
from barotick.operators.joins import BROADCAST_SETTING
from tests.builders import collect_multiset, collect_tuples
from tests.llm.brute_force import deduplicate_passages
from tests.llm.builders import (
    documents,
    replace_random_words,
    generate_text,
    assign_random_ids,
    with_conflicting_columns,
)


def compute_expected_rows(texts, window=13):
    return {
        (doc_id, *result): 1
        for doc_id, result in deduplicate_passages(texts, window).items()
    }


@pytest.mark.parametrize("size", [1, 31, 32, 33, 500])
def test_wavelet_tree_range_count_and_range_minimum(size):
    rng = np.random.default_rng(size)
    symbols = rng.integers(0, 11, size)
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 99)
    starts = rng.integers(0, size, 99)
    ends = rng.integers(starts, size) + 1
    subarrays = [symbols[start:end] for start, end in zip(starts, ends)]
    counts = tree.descend(query_symbols, ends) - tree.descend(query_symbols, starts)
    assert counts.tolist() == [
        np.sum(subarray == symbol) for subarray, symbol in zip(subarrays, query_symbols)
    ]
    assert tree.minimum(np.stack([starts, ends])).tolist() == [
        subarray.min() for subarray in subarrays
    ]


@pytest.mark.parametrize("depth", [1, 5, 40])
def test_matching_statistics_for_unindexed_text(depth):
    rng = np.random.default_rng(depth)
    texts = [bytes(rng.choice([1, 1, 1, 2, 3], 60).tolist()) + b"\0" for _ in range(8)]
    query_text = (
        texts[1][10:50] + bytes(rng.integers(1, 4, 80).tolist()) + texts[6][:30]
    )
    index = FMIndex(np.array(list(b"".join(texts))), np.repeat(np.arange(8), 61), depth)
    ends = np.arange(1, len(query_text) + 1)
    doc_cutoffs = rng.integers(0, 9, len(query_text))
    match_lengths = index.matching_statistics(
        np.array(list(query_text)), ends, np.minimum(ends, depth), doc_cutoffs
    )
    assert match_lengths.tolist() == [
        max(
            length
            for length in range(min(end, depth) + 1)
            if query_text[end - length : end] in b"".join(texts[:doc_cutoff])
        )
        for end, doc_cutoff in zip(ends, doc_cutoffs)
    ]


def test_removes_shared_passages_and_duplicates_across_small_shards(spark):
    rng = random.Random(1)
    shared_passage = generate_text(rng, 20)
    short_phrase = generate_text(rng, 9)
    base_text = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, 8)} {shared_passage} {generate_text(rng, 5)} {short_phrase} {generate_text(rng, 7)}"
        for _ in range(600)
    ]
    texts += [replace_random_words(rng, base_text, rng.randrange(8)) for _ in range(30)]
    texts = assign_random_ids(
        rng, texts + ["ha " * rng.randrange(5, 400) for _ in range(20)]
    )
    assert collect_multiset(
        remove_repeated_passages(documents(spark, texts), shard_words=800)
    ) == compute_expected_rows(texts)


@pytest.mark.parametrize("window", [1, 6, 13])
def test_handles_frequent_partial_matches_in_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = assign_random_ids(
        rng, [" ".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(60)]
    )
    assert collect_multiset(
        remove_repeated_passages(documents(spark, texts), window, 5000)
    ) == compute_expected_rows(texts, window)


def test_handles_edge_cases_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_SETTING, -1)
    rng = random.Random(2)
    long_text = generate_text(rng, 100_000)
    thirteen_words = generate_text(rng, 13)
    twelve_words = generate_text(rng, 12)
    texts = {
        1: None,
        2: "",
        3: "\t",
        4: f"{thirteen_words} {thirteen_words}",
        5: thirteen_words.replace(" ", "\n "),
        6: thirteen_words.upper(),
    }
    texts |= {
        7: twelve_words,
        8: twelve_words,
        9: long_text,
        2**62: replace_random_words(rng, long_text, 900),
    }
    docs_df = documents(
        spark, [*texts.items(), (4, texts[4]), (9, "a"), (None, thirteen_words)]
    )
    result_df = remove_repeated_passages(with_conflicting_columns(docs_df))
    assert collect_multiset(result_df) == compute_expected_rows(texts) | {
        (None, 13, 0, thirteen_words): 1
    }


def test_intervals_use_zero_based_word_offsets(spark):
    passage = generate_text(random.Random(3), 30)
    assert collect_tuples(
        find_repeated_intervals(documents(spark, {1: passage, 2: f"a b {passage} c"}))
    ) == [(2, 2, 32)]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(remove_repeated_passages(documents(spark, {}))) == []
