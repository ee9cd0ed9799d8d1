"""Turn raw documents into clean token sequences for training a language model.

Every stage is a function ``(spark, docs, sf_dir) -> DataFrame``, where ``sf_dir`` is the corpus directory, which also
contains the labels and the benchmark. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from barotick.llm.corpus import read_table
from barotick.llm.decontamination import drop_contaminated
from barotick.llm.near_duplicates import drop_near_duplicates
from barotick.llm.pii import fit_span_classifier, redact_personal_data
from barotick.llm.queries import is_held_out
from barotick.llm.tokenization import encode_texts, load_tokenizer
from barotick.llm.toxicity import drop_toxic, fit_toxicity
from barotick.session import ensure_min_partitions
from barotick.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags. Null and empty texts are kept."""
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return drop_toxic(ensure_min_partitions(docs), fit_toxicity(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (similarity >= 0.8), and one row per duplicated id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``, which is null for a null text."""
    redacted = redact_personal_data(docs, fit_span_classifier(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ``token_ids`` and ``n_tokens``. Both are null for a null text."""
    return encode_texts(docs, load_tokenizer()).withColumn(
        "n_tokens", array_size("token_ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
