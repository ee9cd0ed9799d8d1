"""Upsert rows into a stored table and track the changes made by a load."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from barotick.sources.loads import Load
from barotick.sources.scratch import materialize_with_metric, temporary_scratch
from barotick.sources.table import Table, day_of

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "kept"

# Takes the existing rows and the updates, and returns the merged rows to write.
Combiner = Callable[[DataFrame, DataFrame], DataFrame]


def upsert(
    table: Table, updates: DataFrame, combiner: Combiner, load: Load | None = None
) -> None:
    """Merge ``updates`` with the existing rows for the affected days. Other days are not read.

    A ``combiner`` that accumulates needs a ``load`` for idempotency, so that a repeated merge is detected and skipped.
    """
    version = table.version()
    if version.holds(load):
        return
    with temporary_scratch(table.spark):
        parts = version.parts
        if parts and table.spec.time:
            updates, affected_days = materialize_with_metric(
                updates, collect_set(day_of(col(table.spec.time)))
            )
            parts = table.parts_on(affected_days)
        table.replace(
            parts, combiner(table.read(parts, with_changes=True), updates), load
        )


def make_replace_combiner(keys: Sequence[str]) -> Combiner:
    """Return a combiner that replaces existing rows matched on ``keys`` and inserts unmatched updates."""
    return lambda existing, updates: existing.join(
        updates, list(keys), "left_anti"
    ).unionByName(updates)


def make_reduce_combiner(reducer: Callable[[DataFrame], DataFrame]) -> Combiner:
    """Return a combiner that unions existing rows with updates and applies ``reducer`` to get one row per key."""
    return lambda existing, updates: reducer(existing.unionByName(updates))


def has_other_writers(table: Table, companion: Table, load: Load) -> bool:
    """Check whether ``table`` has writers other than that of ``load`` and those recorded in ``companion``."""
    return bool(
        table.version().loads.keys() - companion.version().loads.keys() - {load.writer}
    )


def mark(df: DataFrame, load: Load, change_type: Column) -> DataFrame:
    """Set each row's change-tracking columns for ``load``. A null ``change_type`` preserves the existing values."""
    tracking_columns = {
        "changed_by": when(change_type.isNotNull(), str(load)),
        "change_type": change_type,
    }
    if "changed_by" in df.columns:
        tracking_columns = {
            name: coalesce(new_value, name)
            for name, new_value in tracking_columns.items()
        }
    return df.withColumns(tracking_columns)


def change_type_for_load(load: Load) -> Column:
    """Return the change type of a row in a change-tracking table, or null if ``load`` did not change it."""
    return when(col("changed_by") == str(load), col("change_type"))


def read_with_change_type(table: Table, load: Load, output_column: str) -> DataFrame:
    """Read a change-tracking table, labeling each row as inserted, updated or kept by its latest ``load``."""
    change_type = coalesce(change_type_for_load(load), lit(UNCHANGED))
    return (
        table.read(with_changes=True)
        .withColumn(output_column, change_type)
        .drop("changed_by", "change_type")
    )
