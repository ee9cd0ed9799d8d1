"""Tests comparing extendible hashing with a reference that splits buckets recursively."""

import random

import pytest
from pyspark.sql.functions import xxhash64

from barotick.llm.sharding import Directory, write_shards
from barotick.operators.joins import BROADCAST_SETTING
from tests.builders import collect_multiset, collect_tuples
from tests.llm.builders import (
    assert_other_columns_unchanged,
    documents,
    with_conflicting_columns,
)


def compute_expected_shards(rows, limit, prefix=""):
    """Map each document ID to its expected shard, given (doc_id, hash_bits, size) rows."""
    if (
        sum(size for *_, size in rows) <= limit
        or len({hash_bits for _, hash_bits, _ in rows}) == 1
    ):
        return {doc_id: f"s{prefix}" for doc_id, *_ in rows}
    low_bucket, high_bucket = (
        [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"
    )
    return compute_expected_shards(
        low_bucket, limit, prefix + "0"
    ) | compute_expected_shards(high_bucket, limit, prefix + "1")


def collect_shard_assignments(docs_df, limit):
    return dict(
        collect_tuples(
            Directory.build(docs_df, limit).assign(docs_df), "doc_id", "shard"
        )
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    return documents(
        spark,
        {doc_id: "é" * int(rng.paretovariate(1.2) * 10) for doc_id in range(3000)},
    )


@pytest.mark.parametrize("limit", [150, 20_000, 10**9])
def test_only_oversized_buckets_split(corpus, limit):
    hashed_rows = collect_tuples(
        corpus.select("doc_id", xxhash64("doc_id", "text"), "text")
    )
    rows = [
        (doc_id, f"{row_hash % 2**64:064b}", 8 + len(text.encode()))
        for doc_id, row_hash, text in hashed_rows
    ]
    assert collect_shard_assignments(corpus, limit) == compute_expected_shards(
        rows, limit
    )


def test_corpus_growth_only_moves_rows_to_descendant_shards(corpus, configure):
    configure(BROADCAST_SETTING, -1)
    before = collect_shard_assignments(corpus.where("doc_id < 2700"), 5000)
    after = collect_shard_assignments(corpus, 5000)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        len(before) / 2
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_writes_edge_case_rows_with_one_file_per_shard(spark, tmp_path):
    edge_case_rows = [
        (1, None),
        (2, ""),
        (None, None),
        (3, "x" * 1_000_000),
        *[(4, "the same row")] * 20,
    ]
    docs_df = documents(
        spark,
        edge_case_rows
        + [(doc_id, "a copy") for doc_id in range(10, 60)]
        + [(5, str(n)) for n in range(50)],
    )
    written_df = write_shards(
        with_conflicting_columns(docs_df), str(tmp_path / "shards"), 200
    )
    assert collect_multiset(written_df, "doc_id", "text") == collect_multiset(docs_df)
    assert collect_multiset(
        written_df.where("shard_bytes > 200"), "doc_id", "shard_rows"
    ) == {(3, 1): 1, (4, 20): 20}
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(
        collect_multiset(written_df, "shard")
    )
    assert_other_columns_unchanged(written_df, "shard")


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        collect_tuples(write_shards(documents(spark, {}), str(tmp_path / "shards")))
        == []
    )
