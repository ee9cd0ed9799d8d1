"""Exact substring deduplication: remove passages that appear verbatim in an earlier document.

Passages are sharded by content, so a document is searched only in shards where it can match and the cost scales with
corpus size, not shard count. Each shard builds an FM-index and queries it with its own passages, reporting the
intervals where the matching statistics against earlier documents reach the window length.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    pmod,
    xxhash64,
)

from barotick.llm.arrays import covered, get_parent_indices, find_run_offsets
from barotick.llm.batches import map_batches, map_each_group
from barotick.llm.corpus import select_id_and_text, deduplicate_by_key
from barotick.llm.fm_index import FMIndex
from barotick.llm.id_joins import join_by_id
from barotick.llm.passage_routing import route_passages
from barotick.llm.words import Words, get_window_starts
from barotick.operators.joins import size_aware_join
from barotick.session import ensure_min_partitions
from barotick.sources.scratch import materialize_with_metric

WINDOW_WORDS = 13
SHARD_WORDS = 250_000
# Search coarse to fine: every 64th window, then every 8th that is still unmatched, then all remaining windows.
STRIDES = (64, 8, 1)
_INTERVAL_SCHEMA = "doc_id long, starts array<int>, offset int, words int, text string"


def find_repeated_intervals(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return word ranges (``doc_id``, ``start``, ``end``) covering exactly the windows found in an earlier document.

    Word offsets are zero-based, ends are exclusive, and ranges may overlap. Edge cases are handled as in
    ``remove_repeated_passages``.
    """
    return _search_all_shards(
        deduplicate_by_key(select_id_and_text(documents)), window, shard_words
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single spaces.

    A word is removed if it is among ``window`` consecutive words that also occur in a document with a smaller id.
    Windows are matched against the original input, and repeats within a single document are kept.

    Null or blank text has no words and yields an empty string. Long texts are not truncated. Rows are deduplicated by
    id, keeping the greatest text. Rows with a null id are excluded from matching and keep all their words. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input yields empty output.
    """
    texts = deduplicate_by_key(select_id_and_text(documents))
    intervals = _search_all_shards(texts, window, shard_words).groupBy("doc_id")
    intervals = intervals.agg(
        flatten(collect_list(array("start", "end"))).alias("cuts")
    )
    joined = join_by_id(ensure_min_partitions(texts), intervals, "left")
    return map_batches(
        joined,
        _remove_intervals,
        "doc_id long, n_words long, n_removed long, text string",
    )


def _search_all_shards(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Search the shards in repeated passes until every window is resolved.

    A skewed routing key that is too large for one shard is salted by document. A window that occurs first in its split
    may still have an earlier duplicate in another, so it is searched again in the next pass under its own routing key.
    Each pass leaves one copy of a window per split, so even a passage found in every document needs only a few passes.
    """
    if window < 1 or shard_words < 8 * window:
        raise ValueError(
            "a window needs a word, and a shard needs room for eight windows"
        )
    passages = route_passages(texts.dropna(subset="doc_id"), window).withColumn(
        "starts", array("start")
    )
    interval_dfs = []
    while True:
        shards = _assign_shards(passages.drop("start"), shard_words)
        results = map_each_group(
            shards, ["shard"], partial(_search_shard, window=window), _INTERVAL_SCHEMA
        )
        results, num_unresolved = materialize_with_metric(results, count("text"))
        exploded = results.withColumn("start", explode("starts")).withColumn(
            "start", col("start") + col("offset")
        )
        interval_dfs.append(
            exploded.where("text IS NULL").selectExpr(
                "doc_id", "start", "start + words AS end"
            )
        )
        if not num_unresolved:
            return reduce(DataFrame.union, interval_dfs)
        windows = exploded.where("text IS NOT NULL").groupBy("doc_id", "words", "text")
        passages = windows.agg(collect_list("start").alias("starts")).withColumn(
            "route", xxhash64("text")
        )


def _assign_shards(passages: DataFrame, shard_words: int) -> DataFrame:
    """Assign each passage a ``shard``, and set ``is_split`` if its routing key is salted across shards."""
    passages, total_words = materialize_with_metric(passages, F.sum("words"))
    routes = passages.groupBy("route").agg(
        ceil(2 * F.sum("words") / shard_words).alias("parts")
    )
    joined = size_aware_join(
        passages, routes.where(col("parts") > 1), ["route"], "left"
    )
    salt = pmod(xxhash64("doc_id"), col("parts"))
    shard = pmod(xxhash64("route", salt), math.ceil((total_words or 1) / shard_words))
    return joined.select(
        shard.alias("shard"),
        salt.isNotNull().alias("is_split"),
        "doc_id",
        "starts",
        "text",
    )


def _search_shard(shard: pa.RecordBatch, window: int) -> tuple:
    """Return a shard's repeated intervals (with null text) and its unresolved windows (with their text)."""
    words = Words.of(shard["text"])
    starts = get_window_starts(words.counts, window)
    passage_indices = get_parent_indices(words.counts - window + 1)
    is_repeated = _flag_repeated_windows(words, shard["doc_id"].to_numpy(), window)

    bounds = find_run_offsets(is_repeated, passage_indices)
    is_match = is_repeated[bounds[:-1]]
    matches = bounds[:-1][is_match]
    lengths = np.diff(bounds)[is_match] + window - 1
    unresolved = np.flatnonzero(
        ~is_repeated & shard["is_split"].to_numpy(zero_copy_only=False)[passage_indices]
    )
    unresolved_lengths = np.full(len(unresolved), window)

    output_windows = np.concatenate([matches, unresolved])
    rows = passage_indices[output_windows]
    texts = pa.concat_arrays(
        [
            pa.nulls(len(matches), words.strings.type),
            words.passages(starts[unresolved], unresolved_lengths),
        ]
    )
    offsets = starts[output_windows] - words.starts[rows]
    return (
        shard["doc_id"].take(rows),
        shard["starts"].take(rows),
        offsets,
        np.append(lengths, unresolved_lengths),
        texts,
    )


def _flag_repeated_windows(
    words: Words, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a boolean mask of the windows that also occur in a passage of an earlier document.

    A matching statistic that exceeds the window length by ``n`` also marks the ``n`` preceding windows as repeated.
    """
    # Terminate each passage with the sentinel 0 so that matches cannot cross passage boundaries.
    text = np.insert(
        words.strings.dictionary_encode().indices.to_numpy() + 1,
        words.starts + words.counts,
        0,
    )
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    index = FMIndex(
        text, np.repeat(doc_ranks, words.counts + 1), depth=window + max(STRIDES) - 1
    )

    starts = get_window_starts(words.counts, window)
    passage_indices = get_parent_indices(words.counts - window + 1)
    ends = starts + passage_indices + window
    words_before = starts - words.starts[passage_indices]
    words_after = words.counts[passage_indices] - window - words_before
    is_repeated = np.zeros(len(starts), bool)
    for stride in STRIDES:
        probes = np.flatnonzero(~is_repeated & (words_after % stride == 0))
        limits = window + np.minimum(words_before[probes], stride - 1)
        excess = (
            index.matching_statistics(
                text, ends[probes], limits, doc_ranks[passage_indices[probes]]
            )
            - window
        )
        is_repeated |= covered(
            (probes - excess)[excess >= 0], probes[excess >= 0] + 1, len(starts)
        )
    return is_repeated


def _remove_intervals(batch: pa.RecordBatch) -> tuple:
    words = Words.of(batch["text"])
    doc_indices = get_parent_indices(
        pc.list_value_length(batch["cuts"]).fill_null(0).to_numpy()
    )
    bounds = batch["cuts"].flatten().to_numpy() + words.starts[doc_indices]
    remaining_words = words.where(
        ~covered(bounds[0::2], bounds[1::2], len(words.strings))
    )
    return (
        batch["doc_id"],
        words.counts,
        words.counts - remaining_words.counts,
        remaining_words.texts(),
    )
