"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from barotick.llm.corpus import read_table
from barotick.llm.tokenization import load_tokenizer
from barotick.sources.scratch import materialize
from tests.builders import create_arrow_table, collect_multiset, collect_tuples
from tests.llm.builders import (
    assert_other_columns_unchanged,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    article = generate_text(rng, 300)
    benchmark_item = generate_text(rng, 20)
    long_text = generate_text(rng, 100_000)
    texts = {
        1: f"{article} you idiot",
        2: article,
        3: replace_random_words(rng, article, 2),
        4: f"{generate_text(rng, 50)} {benchmark_item}",
    }
    texts |= {
        5: "write to jo@mail.example",
        6: None,
        7: "",
        8: long_text,
        None: "no id",
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*texts.items(), (5, texts[5])],
        benchmark=[(1, benchmark_item), (None, None)],
    )

    docs_df = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert result_df.columns == docs_df.columns
        dropped_ids_by_stage.append(
            sorted(
                collect_multiset(docs_df, "doc_id")
                - collect_multiset(result_df, "doc_id")
            )
        )
        docs_df = result_df
    assert dropped_ids_by_stage == [[(1,)], [(3,), (5,)], [(4,)], [], []]
    assert collect_tuples(docs_df.where("doc_id = 5"), "text", "n_chars") == [
        ("write to [EMAIL]", 16)
    ]
    output_texts, token_ids, token_counts = zip(
        *collect_tuples(docs_df, "text", "token_ids", "n_tokens")
    )
    assert load_tokenizer().decode(pa.array(token_ids)).to_pylist() == list(
        output_texts
    )
    assert list(token_counts) == [
        None if doc_token_ids is None else len(doc_token_ids)
        for doc_token_ids in token_ids
    ]
    assert_other_columns_unchanged(docs_df, "token_ids", "n_tokens")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert collect_tuples(result_df) == []
