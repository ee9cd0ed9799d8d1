"""Queries that run each operator over its full table in a corpus folder, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
)

from barotick.llm.chat import (
    format_conversations,
    extract_loss_text,
    parse_turns,
    to_text_parts,
)
from barotick.llm.corpus import select_id_and_text, read_table, text_column
from barotick.llm.decontamination import flag_contamination
from barotick.llm.near_duplicates import find_near_duplicate_groups
from barotick.llm.neighbours import build_index, find_nearest_neighbours
from barotick.llm.pii import find_personal_data, fit_span_classifier
from barotick.llm.pii_labelers import PII_KINDS
from barotick.llm.repeated_passages import remove_repeated_passages
from barotick.llm.sharding import row_size, write_shards
from barotick.llm.shingles import JaccardSimilarity
from barotick.llm.tokenization import encode_and_verify, load_tokenizer
from barotick.llm.toxicity import fit_toxicity, score_toxicity
from barotick.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, extract_path
from barotick.operators.joins import size_aware_join
from barotick.session import ensure_min_partitions
from barotick.sources.scratch import scratch_folder

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
NUM_FOLDS = 5


def near_duplicate_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's five-word shingle count, its near-duplicate group, and whether to keep it."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(threshold)
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts and remaining text's hash."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the ids decode to the original text."""
    documents = ensure_min_partitions(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    encoded = encode_and_verify(documents, load_tokenizer(model_path))
    return encoded.selectExpr(
        "doc_id", "token_ids", "bigint(array_size(token_ids)) AS n_tokens", "round_trip"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with different numbers, names or units."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to the purity of its path template.

    In addition to the rules, templates are learned from pages whose path ends in the id of a labelled document. Such a
    page is labelled unwanted if that document is toxic or low quality.
    """
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        bool_or((col("toxic") == 1) | (col("quality") == 0)).alias("unwanted")
    )
    doc_id = regexp_extract(
        extract_path(col("url")), r"/([0-9]+)(?:/|\.\w+)?$", 1
    ).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    classified = classify_urls(
        size_aware_join(pages, labels, ["doc_id"], "left"), col("unwanted"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 20
) -> DataFrame:
    """Find the 20 nearest other vectors, by inner product, of each vector whose id is divisible by ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.where(col("vec_id") % query_stride == 0)
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 64 MiB, and read each one's shard assignment back from the files."""
    sharded = write_shards(
        read_table(spark, data_dir, "documents"),
        output_dir or scratch_folder(spark, "shards"),
    )
    return sharded.select(
        "doc_id", "shard", row_size().alias("n_bytes"), "shard_rows", "shard_bytes"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of those marked ``certain``."""
    documents = select_id_and_text(read_table(spark, data_dir, "documents"))
    detections = find_personal_data(
        ensure_min_partitions(documents), fit_span_classifier(documents)
    )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(name: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == name))
            .cast("long")
            .alias(f"n_{name}")
        )

    return detections.select(
        "doc_id",
        *[count_spans(kind.name) for kind in PII_KINDS if kind.certain],
        sha2(format_spans(F.filter("spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then hash the turns and loss text parsed back from the output."""
    turns = conversations.select(
        "conv_id", "turn", "role", to_text_parts(text_column()).alias("parts")
    )
    parsed = format_conversations(turns).withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "trained": extract_loss_text(col("formatted"), col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "expanded_tokens",
    )


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the holdout fold (one of five), whose labels are never trained on."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = select_id_and_text(read_table(spark, data_dir, "documents"))
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return score_toxicity(ensure_min_partitions(documents), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
