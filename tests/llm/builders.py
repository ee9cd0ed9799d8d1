"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_file_backed_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
anchor bucket component_id count depth entry group hash host kept label n_tokens node place prefix row rule score
segment shape shard spans start template token_ids toxic verdict version words
""".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random lowercase words that are very unlikely to share a phrase with any other generated text."""
    return " ".join(
        "".join(rng.choices("bdfgjkqvwxz", k=rng.randrange(3, 12)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Key the texts by unique random ids, which are unrelated to their order and may be negative."""
    return dict(zip(rng.sample(range(-len(texts), 9 * len(texts)), len(texts)), texts))


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | list[tuple]
) -> DataFrame:
    return create_file_backed_df(
        spark, texts.items() if isinstance(texts, Mapping) else texts, DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def assert_other_columns_unchanged(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    table = result_df.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    for name in {*CONFLICTING_COLUMN_NAMES, "odd.name"} - set(replaced_columns):
        assert set(table[name].to_pylist()) == {"mine"}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
