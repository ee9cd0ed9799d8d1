"""Run vectorized functions on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from barotick.llm.arrays import iter_batch_slices, find_run_offsets

BATCH_BYTES = 4 * 1024 * 1024

# Takes a record batch and returns the output columns in schema order, as arrays or lists.
BatchFunction = Callable[[pa.RecordBatch], Sequence[Any]]


def map_batches(
    df: DataFrame,
    func: BatchFunction,
    schema: StructType | str,
    sized_by: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows, each with about ``limit`` bytes or elements in column ``sized_by``."""
    build_result = _make_result_builder(schema)
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named_batch = batch.rename_columns(column_names)
            for batch_slice in _iter_column_slices(named_batch[sized_by], limit):
                yield build_result(func(named_batch[batch_slice]))

    # Rename columns to their positions because ``mapInArrow`` cannot handle names containing a dot.
    return df.toDF(*map(str, range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def with_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence[Any]],
    schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to a string or array column.

    Entire rows pass through the Python worker. A scalar UDF would buffer them on the executor heap while it runs.
    """
    new_fields = DataType.fromDDL(schema)
    padded_df = df.withColumns(
        {
            field.name: lit(None).cast(field.dataType)
            for field in new_fields
            if field.name != input_col
        }
    )

    def compute_columns(batch: pa.RecordBatch) -> list:
        new_columns = dict(zip(new_fields.names, func(batch[input_col])))
        return [
            new_columns.get(name, column)
            for name, column in zip(batch.column_names, batch.columns)
        ]

    return map_batches(padded_df, compute_columns, padded_df.schema, input_col, limit)


def map_group_batches(
    df: DataFrame, key: str, sort_cols: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to sorted batches of one or more complete groups. The caller must bound the group size."""
    build_result = _make_result_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending_batches, batch])
            last_group_start = int(find_run_offsets(batch[key].to_numpy())[-2])
            if last_group_start:
                yield build_result(func(batch[:last_group_start]))
            pending_batches = [batch[last_group_start:]]
        yield from (build_result(func(batch)) for batch in pending_batches)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *sort_cols)
        .mapInArrow(process_partition, schema)
    )


def map_each_group(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to one complete group at a time. The caller must bound the group size."""
    build_result = _make_result_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [build_result(func(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _iter_column_slices(values: pa.Array, limit: int) -> Iterator[slice]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return iter_batch_slices(lengths.fill_null(0).to_numpy(), limit)


def _make_result_builder(
    schema: StructType | str,
) -> Callable[[Sequence[Any]], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(
        DataType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)
