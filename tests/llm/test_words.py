"""Tests for tokenization, string fingerprints, group batching and deduplication."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barotick.llm.batches import map_group_batches
from barotick.llm.corpus import deduplicate_by_key
from barotick.llm.words import Words, fingerprint_strings
from tests.builders import collect_multiset, create_file_backed_df, collect_tuples
from tests.llm.brute_force import split_words
from tests.llm.builders import (
    assert_other_columns_unchanged,
    documents,
    with_conflicting_columns,
)

fast_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0\0😀"), max_size=5))
def test_splits_words_only_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.texts().to_pylist() == [" ".join(split_words(text)) for text in texts]


@fast_settings
@given(st.lists(st.text("ab\0", max_size=30), max_size=40))
def test_fingerprints_match_iff_strings_are_equal(strings):
    fingerprints = fingerprint_strings(
        pa.array(strings + strings[::-1], pa.string())
    ).tolist()
    assert fingerprints == fingerprints[::-1]
    assert len(set(fingerprints)) == len(set(strings))


def test_fingerprints_depend_on_block_order():
    swapped = [
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
        "a" * 8 + "x" * 8 + "b" * 8,
    ]
    assert len(set(fingerprint_strings(pa.array(swapped)).tolist())) == 3


def test_groups_are_not_split_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    df = create_file_backed_df(
        spark, [(key,) for key in range(1, 12) for _ in range(key)], "key bigint"
    )
    sizes_df = map_group_batches(
        df,
        "key",
        [],
        lambda batch: np.unique_counts(batch["key"].to_numpy()),
        "key long, size long",
    )
    assert sorted(collect_tuples(sizes_df)) == [(key, key) for key in range(1, 12)]


def test_deduplication_keeps_max_text_per_id(spark):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (1, None),
            (2, None),
            (2, None),
            (3, "c"),
            (None, "d"),
            (None, "d"),
        ],
    )
    result_df = deduplicate_by_key(with_conflicting_columns(docs_df))
    assert collect_multiset(result_df, "doc_id", "text") == {
        (1, "b"): 1,
        (2, None): 1,
        (3, "c"): 1,
        (None, "d"): 2,
    }
    assert_other_columns_unchanged(result_df)
