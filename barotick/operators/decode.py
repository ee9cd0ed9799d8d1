"""Decode JSON messages into typed rows, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from barotick.functions.payloads import (
    as_type,
    restore_number_literals,
    get_field,
    build_object_schema,
    parse_typed_object,
    parse_object,
)
from barotick.functions.times import parse_iso_timestamp
from barotick.schemas import Field


def decode(
    messages: DataFrame, fields: Sequence[Field], payload_column: str = "payload"
) -> DataFrame:
    """Parse each JSON payload, adding columns for ``fields``, ``event_time`` and an ``is_object`` flag.

    No rows are dropped. A type mismatch nulls only the affected field; a payload that is not a JSON object
    nulls all fields. Only payloads that fail typed parsing fall back to a second, token-level parse.
    """
    typed, tokens = col("_typed"), col("_tokens")
    schema = StructType.fromDDL(
        ", ".join(f"{field.key} {field.type}" for field in fields)
    )

    def extract_field(field: Field) -> Column:
        return coalesce(
            typed[field.key], as_type(get_field(tokens, field.key), field.type)
        ).alias(field.name)

    string_fields = [field for field in fields if field.type == "string"]
    return (
        messages.withColumn("_typed", parse_typed_object(payload_column, schema))
        .withColumn(
            "_tokens",
            parse_object(
                when(typed.isNull(), col(payload_column)),
                build_object_schema(schema.names),
            ),
        )
        .select(
            *messages.columns,
            (typed.isNotNull() | tokens.isNotNull()).alias("is_object"),
            *map(extract_field, fields),
        )
        .withColumn("event_time", parse_iso_timestamp("ts"))
        .withColumns(
            {
                field.name: restore_number_literals(
                    col(field.name), payload_column, field.key
                )
                for field in string_fields
            }
        )
    )
