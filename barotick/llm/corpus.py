"""Helpers for reading corpus tables and for deduplicating and filtering documents by id."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from barotick.llm.id_joins import join_by_id
from barotick.operators.joins import MaterializedLookup


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def text_column() -> Column:
    """Return ``text`` cast to string, so that it has the right type even when every value is null."""
    return col("text").cast("string")


def with_typed_text(documents: DataFrame) -> DataFrame:
    """Return the documents with their ``text`` column cast to string."""
    return documents.withColumn("text", text_column())


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions in downstream operators."""
    return documents.select(col("doc_id").cast("long"), text_column())


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep one row per ``key``, choosing the greatest ``order_by`` value. All rows with a null key are kept.

    Duplicates are detected by counting keys alone, so rows with a unique key skip the full-row aggregation.
    """
    duplicate_keys = MaterializedLookup(
        df.where(col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(col("count") > 1)
        .select(key)
    )
    if duplicate_keys.rows.isEmpty():
        return df
    duplicates = duplicate_keys.join(_packed(df, key), [key], "semi")
    deduplicated = duplicates.groupBy(key).agg(
        max_by("row", struct(f"row.{order_by}")).alias("row")
    )
    return deduplicated.union(
        duplicate_keys.join(_packed(df, key), [key], "anti")
    ).select("row.*")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, preserving column order."""
    return join_by_id(_packed(documents, "doc_id"), ids, "anti").select("row.*")


def _packed(df: DataFrame, key: str) -> DataFrame:
    """Select the key and pack the full row into a struct to avoid column name collisions in joins."""
    return df.select(key, struct("*").alias("row"))
