"""Tests comparing nearest-neighbour search with a brute-force reference."""

import math

import numpy as np
import pytest

from barotick.llm.neighbours import (
    ForestSettings,
    build_index,
    find_nearest_neighbours,
    recall,
)
from barotick.llm.projection_forest import Forest
from tests.builders import create_file_backed_df, collect_tuples
from tests.llm.brute_force import nearest
from tests.llm.builders import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def test_recall_across_shards_and_blocks_with_unnormalised_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(4000, 16)) * rng.lognormal(0, 0.3, (4000, 1))).astype(
        np.float32
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_file_backed_df(spark, vectors.items(), VECTOR_SCHEMA)
    index_df = build_index(
        vectors_df, settings=ForestSettings(trees=8, leaf_size=16, shard_values=25_000)
    )
    queries_df = vectors_df.where("vec_id % 40 = 0")
    approximate_df = find_nearest_neighbours(index_df, queries_df, block_values=800)
    exact_df = find_nearest_neighbours(index_df, queries_df, exact=True)
    assert index_df.count() == 3
    assert sorted(collect_tuples(exact_df, "query_id", "rank", "vec_id")) == [
        (query_id, *ranked_neighbour)
        for query_id in range(0, 4000, 40)
        for ranked_neighbour in enumerate(nearest(vectors, query_id, 20), 1)
    ]
    assert recall(approximate_df, exact_df) >= 0.9
    assert approximate_df.count() == 2000
    for query_id, _, neighbour_id, score in collect_tuples(approximate_df):
        assert score == pytest.approx(
            math.sumprod(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 80, axis=0) + 0.1 * rng.normal(
        size=(8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.grow(np.arange(8000), vectors, trees=8, leaf_size=32, seed=1)
    num_leaves = forest.leaves_for_recall(0.95, k=20, trials=64)
    candidate_fractions, recalls = [], []
    for query_id in range(0, 8000, 100):
        candidates = forest.candidates(vectors[query_id], num_leaves)
        candidate_fractions.append(len(candidates) / 8000)
        true_neighbours = np.argsort(-(vectors @ vectors[query_id]))[1:21]
        recalls.append(
            np.isin(
                true_neighbours,
                forest.rerank(vectors[query_id], query_id, candidates, 20)[0],
            ).mean()
        )
    assert np.mean(candidate_fractions) < 0.05 and np.mean(recalls) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = create_file_backed_df(
        spark,
        [(n, [1.0, 0.0] if n % 3 == 0 else [0.5, n / 1000]) for n in range(900)],
        VECTOR_SCHEMA,
    )
    index_df = build_index(vectors_df, 3, ForestSettings(shard_values=700))
    neighbours_df = find_nearest_neighbours(index_df, vectors_df.where("vec_id = 3"), 3)
    assert sorted(collect_tuples(neighbours_df)) == [
        (3, 1, 0, 1.0),
        (3, 2, 6, 1.0),
        (3, 3, 9, 1.0),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, -1.0]),
        (2, [-3.0, 0.0]),
        (3, [1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_file_backed_df(
            spark, rows + list(enumerate(invalid_vectors, 10)), VECTOR_SCHEMA
        )
    )
    assert sorted(
        collect_tuples(find_nearest_neighbours(build_index(vectors_df), vectors_df))
    ) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]


def test_handles_empty_tables(spark):
    empty_df = create_file_backed_df(spark, [], VECTOR_SCHEMA)
    vectors_df = create_file_backed_df(spark, [(1, [1.0]), (2, [2.0])], VECTOR_SCHEMA)
    empty_result_df = find_nearest_neighbours(build_index(empty_df), vectors_df)
    assert (
        collect_tuples(empty_result_df)
        == collect_tuples(find_nearest_neighbours(build_index(vectors_df), empty_df))
        == []
    )
    assert recall(empty_result_df, empty_result_df) == 1
