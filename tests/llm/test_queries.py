"""Integration tests that run each operator on its full sample table."""

import hashlib
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from barotick.catalog import build_standalone_sql
from barotick.llm import queries
from barotick.llm.corpus import read_table
from barotick.llm.tokenization import MODEL_FILE
from tests.builders import collect_tuples
from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def column(data_dir, table_name, column_name):
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_report, queries.repeated_passage_report]
)
def test_exact_results_match_reference_sql(spark, sample, query):
    assert_same_rows(
        query(spark, sample).toArrow(),
        run_sql(build_standalone_sql(query.__name__), sample),
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_report, queries.repeated_passage_report]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: query(spark, data_dir).toArrow())
        # Drop the shuffle output three times, one fewer than Spark's stage attempt limit.
        for _ in range(3):
            wait([future], timeout=1)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(
            future.result(), run_sql(build_standalone_sql(query.__name__), data_dir)
        )


def test_chat_digests_match_reference_sql(spark, sample):
    expected = run_sql(build_standalone_sql("chat_digests"), sample)
    actual = queries.chat_digests(read_table(spark, sample, "conversations")).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)


def test_url_rule_verdicts_match_reference_sql(spark, sample):
    verdicts_df = queries.url_verdicts(spark, sample)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        rule_verdicts_df.toArrow(),
        run_sql(build_standalone_sql("url_rule_verdicts"), sample),
    )
    assert set(collect_tuples(verdicts_df, "verdict")) == {("allow",), ("block",)}


def test_token_ids_match_sentencepiece(spark, sample):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    )
    encoded = {
        doc_id: reference_tokenizer.encode(text)
        for doc_id, text in column(sample, "documents", "text").items()
    }
    expected = [
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in encoded.items()
    ]
    assert sorted(collect_tuples(queries.tokenized_documents(spark, sample))) == sorted(
        expected
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample):
    def normalise_text(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = list(map(normalise_text, column(sample, "benchmark", "text").values()))
    texts = {
        doc_id: normalise_text(text)
        for doc_id, text in column(sample, "documents", "text").items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_tuples(
                queries.contamination_report(spark, sample), "doc_id", "contaminated"
            )
        )
        == expected
    )


def test_neighbour_recall_is_at_least_90_percent(spark, sample):
    vectors = column(sample, "embeddings", "embedding")
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    expected = {
        (query_id, neighbour_id)
        for query_id in query_ids
        for neighbour_id in brute_force.nearest(vectors, query_id, 20)
    }
    actual = set(
        collect_tuples(
            queries.embedding_neighbours(spark, sample), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_every_document_is_in_one_shard(spark, sample):
    sizes = {
        doc_id: 8 + len(text.encode())
        for doc_id, text in column(sample, "documents", "text").items()
    }
    expected = [
        (doc_id, "s", size, len(sizes), sum(sizes.values()))
        for doc_id, size in sizes.items()
    ]
    assert sorted(collect_tuples(queries.document_shards(spark, sample))) == sorted(
        expected
    )


def test_pii_report_counts_and_includes_all_certain_spans(spark, sample):
    texts = column(sample, "documents", "text")
    report = collect_tuples(queries.personal_data_report(spark, sample))
    assert len(report) == len(texts)
    for doc_id, *counts, digest, spans in report:
        expected_spans = brute_force.certain_spans(texts[doc_id])
        counts_by_kind, serialized_spans = Counter(
            kind for kind, *_ in expected_spans
        ), [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            counts_by_kind[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(spark, data_root):
    labels = column(data_root / "sf0.1", "labels", "toxic")
    predictions = collect_tuples(
        queries.toxicity_scores(spark, str(data_root / "sf0.1")).where("held_out"),
        "doc_id",
        "predicted",
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
