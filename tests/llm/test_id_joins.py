"""Tests comparing Bloom-filtered ID joins with standard Spark joins."""

import pytest
from pyspark.sql.functions import col

from barotick.llm.id_joins import PAGE_BYTES, join_by_id, split_by_bloom_filter
from barotick.operators.joins import BROADCAST_SETTING
from tests.builders import collect_multiset, create_file_backed_df
from tests.llm.builders import get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_heavily_loaded_bloom_filter_preserves_join_results(spark, configure, how):
    configure(BROADCAST_SETTING, PAGE_BYTES)
    doc_ids = [*range(-500, 500), 3, 3, 4, None]
    docs_df = create_file_backed_df(
        spark,
        [(doc_id, f"text {doc_id}") for doc_id in doc_ids],
        "doc_id int, text string",
    )
    flagged_ids = [*range(-15_000, 15_000, 3), 6, None]
    findings_df = create_file_backed_df(
        spark, [(doc_id, 1) for doc_id in flagged_ids], "doc_id bigint, finding int"
    )
    joined_df = join_by_id(docs_df, findings_df, how)
    assert "_bitmap" in get_physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        docs_df.join(findings_df, ["doc_id"], how)
    )


def test_skips_bloom_filter_above_broadcast_threshold(spark, configure):
    configure(BROADCAST_SETTING, PAGE_BYTES)
    joined_df = join_by_id(
        spark.range(-5, 5).toDF("doc_id"), spark.range(100_000).toDF("doc_id"), "anti"
    )
    assert "_bitmap" not in get_physical_plan(joined_df)
    assert collect_multiset(joined_df) == {(doc_id,): 1 for doc_id in range(-5, 0)}


@pytest.mark.parametrize("every", [10, 50_000])
def test_bloom_filter_split_has_few_false_positives_and_no_shuffle(spark, every):
    docs_df = spark.range(100_000).toDF("doc_id")
    is_member = col("doc_id") % every == 0
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs_df, docs_df.where(is_member), pages=5
    )
    assert unmatched_df.where(is_member).isEmpty()
    assert candidates_df.where(~is_member).count() < 900
    assert candidates_df.count() + unmatched_df.count() == 100_000
    assert "hashpartitioning" not in get_physical_plan(
        candidates_df
    ) + get_physical_plan(unmatched_df)
