"""Split documents into passages and assign each a route, a partition key shared by identical word windows.

A window's anchor is the minimum fingerprint of the shorter n-grams inside it. Identical windows have the same anchor,
so a window whose anchor occurs in no other document cannot be a duplicate and needs no route. An anchor's route is the
smallest id of the documents that contain it, which keeps a copied passage together in one partition.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    sort_array,
    struct,
    when,
)

from barotick.llm.arrays import get_parent_indices, find_run_offsets
from barotick.llm.batches import map_batches
from barotick.llm.id_joins import join_by_id
from barotick.llm.words import (
    Words,
    fingerprint_strings,
    fingerprint_windows,
    get_window_starts,
)
from barotick.operators.joins import KEY_SAMPLE_FRACTION
from barotick.session import ensure_min_partitions
from barotick.sources.scratch import materialize_with_metric

MAX_HOT_ANCHORS = 250_000
MIN_HOT_ANCHOR_SAMPLES = 4


def route_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return ``route``, ``doc_id``, ``start``, ``words`` and ``text`` of passages covering all possible duplicate windows.

    ``texts`` must have unique ids. ``start`` is a 0-based word offset.
    """
    anchors = _build_anchor_runs(ensure_min_partitions(texts), window).join(
        broadcast(_route_hot_anchors(texts, window)), "anchor", "left"
    )
    # Hot anchors already have a route, so salt them with doc_id to avoid skew.
    anchor_window = Window.partitionBy(
        "anchor", when(col("route").isNotNull(), col("doc_id"))
    )
    min_doc_id = F.min("doc_id").over(anchor_window)
    max_doc_id = F.max("doc_id").over(anchor_window)
    routed = anchors.withColumn(
        "route", coalesce("route", when(min_doc_id < max_doc_id, min_doc_id))
    ).dropna(subset="route")
    return map_batches(
        join_by_id(texts, _merge_adjacent_runs(routed)),
        partial(_extract_passages, window=window),
        "route long, doc_id long, start int, words int, text string",
    )


def _build_anchor_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per run of consecutive windows with the same anchor, from ``start`` to ``end`` (exclusive)."""
    return map_batches(
        texts,
        partial(_find_anchors, window=window),
        "anchor long, doc_id long, start int, end int",
    )


def _find_anchors(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    words = Words.of(batch["text"])
    ngram_size = (window + 1) // 2
    ngram_hashes = fingerprint_windows(
        fingerprint_strings(words.strings), ngram_size
    ).view(np.int64)
    min_hashes = ngram_hashes.copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    starts = get_window_starts(words.counts, window)
    doc_indices = get_parent_indices(np.maximum(words.counts - window + 1, 0))
    run_offsets = find_run_offsets(min_hashes[starts], doc_indices)
    starts = starts[run_offsets[:-1]]
    doc_indices = doc_indices[run_offsets[:-1]]
    positions = starts - words.starts[doc_indices]
    return (
        min_hashes[starts],
        batch["doc_id"].to_numpy()[doc_indices],
        positions,
        positions + np.diff(run_offsets),
    )


def _route_hot_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Assign a route to each anchor that is frequent in a document sample. Sampling only affects partitioning.

    At most ``MAX_HOT_ANCHORS`` anchors can reach the frequency threshold, which bounds the broadcast size.
    """
    sample_counts = _build_anchor_runs(
        texts.sample(KEY_SAMPLE_FRACTION, seed=1), window
    ).groupBy("anchor")
    sample_counts = sample_counts.agg(
        count("*").alias("draws"), F.min("doc_id").alias("route")
    )
    frequent, total = materialize_with_metric(
        sample_counts.where(col("draws") >= MIN_HOT_ANCHOR_SAMPLES), F.sum("draws")
    )
    return frequent.where(col("draws") * MAX_HOT_ANCHORS >= (total or 0)).drop("draws")


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs with the same route and collect them into one row per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    merges_with_prev = (lag("end").over(doc_window) == col("start")) & (
        lag("route").over(doc_window) == col("route")
    )
    merges_with_next = (lead("start").over(doc_window) == col("end")) & (
        lead("route").over(doc_window) == col("route")
    )
    flagged = runs.withColumns(
        {
            "opens": ~merges_with_prev.eqNullSafe(True),
            "closes": ~merges_with_next.eqNullSafe(True),
        }
    )
    boundaries = flagged.where("opens OR closes").groupBy("doc_id")
    boundaries = boundaries.agg(
        sort_array(collect_list(when(col("opens"), struct("start", "route")))).alias(
            "openings"
        ),
        sort_array(collect_list(when(col("closes"), col("end")))).alias("ends"),
    )
    return boundaries.selectExpr(
        "doc_id", "openings.route AS routes", "openings.start AS starts", "ends"
    )


def _extract_passages(batch: pa.RecordBatch, window: int) -> tuple:
    words = Words.of(batch["text"])
    doc_indices = get_parent_indices(batch["starts"].value_lengths().to_numpy())
    starts = batch["starts"].flatten().to_numpy()
    lengths = batch["ends"].flatten().to_numpy() - starts + window - 1
    passages = words.passages(words.starts[doc_indices] + starts, lengths)
    return (
        batch["routes"].flatten(),
        batch["doc_id"].take(doc_indices),
        starts,
        lengths,
        passages,
    )
