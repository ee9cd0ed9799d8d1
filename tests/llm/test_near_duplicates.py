"""Tests comparing near-duplicate grouping with a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barotick.llm.chosen_path import ChosenPathSearch, compute_minhashes
from barotick.llm.components import connected_components
from barotick.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from barotick.llm.set_links import find_isolated_members
from barotick.llm.shingles import JaccardSimilarity
from barotick.operators.joins import BROADCAST_SETTING
from tests.builders import collect_multiset, create_file_backed_df, collect_tuples
from tests.llm import brute_force
from tests.llm.builders import (
    assert_other_columns_unchanged,
    documents,
    replace_random_words,
    generate_text,
    assign_random_ids,
    with_conflicting_columns,
)


def collect_groups(groups_df):
    return {
        doc_id: (size, component)
        for doc_id, size, component, _ in collect_tuples(groups_df)
    }


def find_singleton_ids(spark, texts):
    member_rows = [
        (0, doc_id, len(brute_force.get_shingles(text)))
        for doc_id, text in texts.items()
    ]
    members_df = create_file_backed_df(
        spark, member_rows, "group bigint, doc_id bigint, n_shingles bigint"
    )
    return sorted(
        doc_id
        for _, doc_id in collect_tuples(
            find_isolated_members(
                documents(spark, texts), members_df, JaccardSimilarity()
            )
        )
    )


def test_large_clusters_chains_and_boilerplate_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 200)
    boilerplate = generate_text(rng, 80)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    variants = [
        replace_random_words(rng, base_text, rng.choice([0, 1, 1, 2, 3, 4, 5, 6]))
        for _ in range(150)
    ]
    texts = assign_random_ids(
        rng,
        [
            *variants,
            *chain,
            *(f"{boilerplate} {generate_text(rng, n % 40)}" for n in range(80)),
        ],
    )
    search = ChosenPathSearch(0.8, leaf_size=8, max_depth=2)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), search=search, block_documents=20
    )
    assert collect_groups(groups_df) == brute_force.near_duplicate_groups(texts, 0.8)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(2), {}
    for pair_index in range(400):
        words = generate_text(rng, 104).split()
        texts |= {
            2 * pair_index: " ".join(words),
            2 * pair_index + 1: " ".join(words[: 89 - pair_index % 2]),
        }
    actual = collect_groups(
        find_near_duplicate_groups(documents(spark, texts), JaccardSimilarity(0.85))
    )
    assert actual == brute_force.near_duplicate_groups(texts, 0.85)
    assert sum(doc_id != component for doc_id, (_, component) in actual.items()) == 200


def test_handles_edge_cases_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_SETTING, -1)
    rng = random.Random(3)
    long_text = generate_text(rng, 150_000)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "One two",
        5: "one\tTWO ",
        6: "É",
        7: "é",
        8: "a " * 50,
        9: "a " * 5,
    }
    texts |= {
        10: long_text,
        11: replace_random_words(rng, long_text, 500),
        12: None,
        2**62: "one two",
    }
    docs_df = documents(
        spark, [*texts.items(), (4, "One two"), (7, "a lesser text"), (None, "one two")]
    )
    groups_df = find_near_duplicate_groups(with_conflicting_columns(docs_df))
    expected = brute_force.near_duplicate_groups(texts, 0.8) | {None: (1, None)}
    assert collect_multiset(groups_df) == {
        (doc_id, size, component, doc_id == component): 1
        for doc_id, (size, component) in expected.items()
    }


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(3, "a b"), (2, "A b"), (2, "A b"), (4, None), (5, None), (None, "a b")]
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs_df))
    assert collect_multiset(deduplicated_df, "doc_id", "text") == {
        (2, "A b"): 1,
        (4, None): 1,
        (5, None): 1,
        (None, "a b"): 1,
    }
    assert_other_columns_unchanged(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_near_duplicate_groups(documents(spark, {}))) == []


def test_documents_that_only_share_boilerplate_are_not_compared(spark):
    rng = random.Random(4)
    boilerplate = generate_text(rng, 100)
    duplicate_body = generate_text(rng, 40)
    texts = {
        doc_id: f"{boilerplate} {duplicate_body if doc_id < 2 else generate_text(rng, 40)}"
        for doc_id in range(30)
    }
    assert find_singleton_ids(spark, texts) == list(range(2, 30))


def test_templated_documents_are_compared_only_if_near_duplicates(spark):
    rng = random.Random(7)
    template = generate_text(rng, 100)
    texts = {
        doc_id: f"{template} {generate_text(rng, 10 + doc_id % 10)}"
        for doc_id in range(40)
    }
    # A document with a 14-word suffix is exactly at the threshold against one with the shortest suffix (10 words).
    expected_singleton_ids = [
        doc_id
        for doc_id, (_, component) in brute_force.near_duplicate_groups(
            texts, 0.8
        ).items()
        if component
    ]
    assert (
        find_singleton_ids(spark, texts)
        == expected_singleton_ids
        == [doc_id for doc_id in texts if doc_id % 10 > 4]
    )


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((700, leaf) for leaf in range(300, 900)),
        (950, 950),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    actual = collect_tuples(
        connected_components(
            create_file_backed_df(spark, edges, "one bigint, other bigint")
        )
    )
    assert sorted(actual) == sorted(
        pair
        for pair in brute_force.find_connected_components(edges).items()
        if pair[0] != pair[1]
    )


def test_minhashes_collide_independently_at_jaccard_rate():
    rng = random.Random(6)
    word_lists = [generate_text(rng, 104).split() for _ in range(500)]
    texts = pa.array(
        [" ".join(words[:length]) for words in word_lists for length in (104, 84)]
    )
    minhashes = compute_minhashes(*JaccardSimilarity().sets(texts))
    collision_rates = (minhashes[0::2] == minhashes[1::2]).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert collision_rates.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / minhashes.shape[1]), rel=0.1
    )


def test_tree_count_increases_with_recall_and_depth():
    assert ChosenPathSearch(1.0).trees == 1
    assert (
        ChosenPathSearch(0.8, recall=0.9).trees
        < ChosenPathSearch(0.8).trees
        < ChosenPathSearch(0.8, max_depth=8).trees
    )
    with pytest.raises(ValueError):
        ChosenPathSearch(0.8, recall=1.0)
