"""Connected components for distributed edge lists and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from barotick.sources.scratch import materialize, materialize_with_metric


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``component_id``, the smallest id in its component, omitting those root documents.

    ``pairs`` has two id columns. Each edge is directed towards its smaller id. In each iteration, a document keeps
    only its smallest parent and attaches its other parents to that one. Pointer jumping then redirects edges to
    grandparents, so path lengths shrink geometrically. A parent may have any number of children: its rows are
    aggregated map-side, and both joins read materialized tables, which lets Spark split skewed partitions.
    """
    id_columns = pairs.columns
    edges = pairs.select(
        greatest(*id_columns).alias("child"), least(*id_columns).alias("parent")
    )
    edges, num_changed = materialize_with_metric(
        edges.where("child != parent").distinct(), count("*")
    )
    while num_changed:
        min_parents = materialize(
            edges.groupBy("child").agg(F.min("parent").alias("lowest"))
        )
        needs_relink = col("parent") != col("lowest")
        relinked = edges.join(min_parents, "child").select(
            when(needs_relink, col("parent")).otherwise(col("child")).alias("child"),
            col("lowest").alias("parent"),
            needs_relink.alias("changed"),
        )
        with_grandparents = relinked.join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        next_edges = with_grandparents.groupBy(
            "child", coalesce("grandparent", "parent").alias("parent")
        ).agg(bool_or(col("changed") | col("grandparent").isNotNull()).alias("changed"))
        edges, num_changed = materialize_with_metric(next_edges, count_if("changed"))
    return edges.select(
        col("child").alias("doc_id"), col("parent").alias("component_id")
    )


def label_local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex with its component's smallest index. ``adjacency`` must be symmetric with a true diagonal."""
    labels = adjacency.argmax(axis=1)
    while True:
        next_labels = np.where(adjacency, labels[labels], len(labels)).min(axis=1)
        if np.array_equal(next_labels, labels):
            return labels
        labels = next_labels
