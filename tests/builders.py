"""Helpers for building and collecting small test DataFrames."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barotick import schemas
from barotick.sources.scratch import materialize

START = datetime(2025, 9, 1, tzinfo=timezone.utc)


def at(minutes: float | None, micros: int = 0) -> datetime | None:
    """Return the timestamp at the given offset from START, or None if ``minutes`` is None."""
    return (
        None
        if minutes is None
        else START + timedelta(minutes=minutes, microseconds=micros)
    )


def create_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_file_backed_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Like ``create_df``, but tasks read the rows from files. The optimizer would evaluate a local relation itself."""
    return materialize(create_df(spark, rows, schema))


def ticks(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create bronze ticks from (market, minute, price) or (market, minute, price, arrival minute) tuples."""
    records = [
        {
            "market_id": market,
            "event_time": at(minute),
            "yes_price": price,
            "ingested_at": at(*arrival or [minute]),
        }
        for market, minute, price, *arrival in rows
    ]
    return create_df(spark, records, schemas.TICK_SCHEMA)


def readings(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create bronze readings from (location, minute, dict of measures) tuples."""
    records = [
        {
            "location_id": location,
            "event_time": at(minute),
            "ingested_at": at(minute),
            **measures,
        }
        for location, minute, measures in rows
    ]
    return create_df(spark, records, schemas.READING_SCHEMA)


def create_messages_df(
    spark: SparkSession, payloads: Iterable[str | None]
) -> DataFrame:
    return create_df(
        spark,
        [(index, at(index), payload) for index, payload in enumerate(payloads)],
        schemas.MESSAGE_SCHEMA,
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison."""
    return Counter(collect_tuples(df, *columns))
