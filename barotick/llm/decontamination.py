"""Detect benchmark items in a corpus, including copies with altered numbers, names or units.

Documents and items are converted to templates that replace these words with typed slots, and the template windows
are hash-joined. A match counts only if its slot values map consistently, one-to-one, between item and document.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barotick.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from barotick.llm.batches import map_batches
from barotick.llm.corpus import select_id_and_text, text_column, exclude_ids
from barotick.llm.words import (
    Words,
    strip_punctuation,
    fingerprint_strings,
    mix64,
    make_span_fingerprinter,
    get_window_starts,
)
from barotick.operators.joins import MaterializedLookup, size_aware_join
from barotick.session import ensure_min_partitions

log = logging.getLogger(__name__)

LITERAL, NUMBER, UNIT, NAME = range(4)
# Word kinds treated as slots in each template variant. Variants with fewer slots still match copies that differ in
# letter case or consist mostly of numbers.
SLOT_KIND_VARIANTS = ((), (NUMBER, UNIT), (NUMBER, UNIT, NAME))
MAX_BLOOM_WORDS = 1 << 21

# Numerals with an optional short suffix, such as "3rd" or "5km", and capitalised words.
NUMBER_PATTERN = r"^\pN[\pN.,:/-]*\pL{0,3}$"
NAME_PATTERN = r"^\p{Lu}['’]?\pL*\p{Ll}[\pL-]*$"
# Spelled-out English numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, currency, etc. Treated as slots after a number, with an optional "s".
UNITS = """
mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet yard mile
mg g kg milligram gram kilogram ounce oz pound lb ton tonne ml l milliliter liter litre cup pint quart gallon
second minute hour day week month year mph kph km/h m/s knot cent dollar euro yen rupee usd eur
percent degree celsius fahrenheit kelvin acre hectare watt volt joule calorie byte kb mb gb
""".split()
# Common English sentence openers, which are not treated as names when capitalised.
SENTENCE_OPENERS = """
a after all an and are as at before but by calculate can compute did do does each every find for from given he her his
how if in is it its let of on she since so solve suppose that the their then there these they this to was we what when
where which while who why with you
""".split()

_WINDOW_SCHEMA = """
id long, version long, length long, has_grown boolean,
position long, template long, kinds array<tinyint>, words array<long>
"""
# Batches of word spans, each a pair of (starts, sizes) arrays.
_Spans = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds that determine whether a document contains a benchmark item.

    Templates are joined on windows of ``window`` words. A window with fewer than ``window / 2`` literals is expanded
    until it has that many. An item with too few literals for this, or shorter than a window, is matched in full if it
    has at least ``min_literals`` literals. With fewer, it would match any sequence of numbers or a generic phrase such
    as "Why not?"; see ``unspecific_items``.

    Consistent matches must cover ``min_words`` words of the item, or all of a shorter item. A match is consistent if
    it has at most ``tolerance`` conflicts per slot, since two numbers may be equal in one text by chance.
    """

    window: int = 8
    min_words: int = 13
    tolerance: float = 0.2
    min_literals: int = 3

    @property
    def window_literals(self) -> int:
        """Minimum number of literal words per window."""
        return (self.window + 1) // 2


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``matched_words`` and ``changed_slots`` for each item found in a document.

    The corpus is scanned once and is not shuffled: only windows that pass the benchmark's Bloom filter reach the
    join. ``benchmark`` must have ``item_id`` and ``text``.

    Matching ignores case and punctuation around words. Null and empty texts never match, and long texts are not
    truncated. Rows with duplicate or null ids are matched independently and reported once under that id. Other columns
    are ignored. The result is empty if either input is. Logs a warning with the count of any ``unspecific_items``.
    """
    if num_unspecific := unspecific_items(benchmark, matching).count():
        log.warning(
            "%d benchmark items are too unspecific to be sought in all forms; see unspecific_items",
            num_unspecific,
        )
    item_windows = _extract_windows(
        benchmark.select(col("item_id").cast("long"), text_column()),
        matching,
        _iter_item_spans,
    )
    item_lookup = MaterializedLookup(
        item_windows.toDF(
            *(
                name if name == "template" else f"item_{name}"
                for name in item_windows.columns
            )
        )
    )
    sizes = item_lookup.rows.agg(collect_set(F.size("item_kinds"))).first()[0]
    candidate_spans = partial(
        _iter_candidate_spans, sizes=sizes, bloom=_build_bloom_filter(item_lookup.rows)
    )
    doc_windows = _extract_windows(
        ensure_min_partitions(select_id_and_text(documents)), matching, candidate_spans
    )
    joined = item_lookup.join(
        doc_windows.withColumnRenamed("id", "doc_id"), ["template"]
    )

    pair_keys = ["doc_id", "version", "item_id", "item_version", "item_length"]
    # Evaluate alignments with and without expanded windows, so that their slots cannot invalidate an adjacent match.
    expansion_flags = array(
        when(F.size("kinds") <= matching.window, False),
        when(col("item_has_grown"), True),
    )
    aligned_words = joined.withColumn(
        "with_grown", explode(array_compact(expansion_flags))
    ).select(
        *pair_keys,
        "with_grown",
        (col("position") - col("item_position")).alias("shift"),
        "item_position",
        posexplode(arrays_zip("kinds", "item_words", "words")).alias("step", "binding"),
    )
    word_position = col("item_position") + col("step")
    is_slot = col("binding.kinds") != LITERAL
    alignments = aligned_words.groupBy(*pair_keys, "with_grown", "shift").agg(
        collect_set(word_position).alias("covered"),
        F.size(collect_set(when(is_slot, word_position))).alias("slots"),
        collect_set(
            when(col("binding.item_words") != col("binding.words"), word_position)
        ).alias("changed"),
        collect_set(when(is_slot, struct("binding.item_words", "binding.words"))).alias(
            "bindings"
        ),
    )
    # On either side, each binding of a value after its first counts as a conflict.
    num_distinct_values = F.size(array_distinct("bindings.item_words")) + F.size(
        array_distinct("bindings.words")
    )
    consistent = alignments.where(
        2 * F.size("bindings") - num_distinct_values
        <= matching.tolerance * col("slots")
    )
    coverage = consistent.select(
        *pair_keys, "changed", explode("covered").alias("at")
    ).groupBy(*pair_keys)
    coverage = coverage.agg(
        F.size(collect_set("at")).alias("matched_words"),
        F.size(
            collect_set(when(array_contains("changed", col("at")), col("at")))
        ).alias("changed_slots"),
    )
    matches = coverage.where(
        col("matched_words") >= least(lit(matching.min_words), "item_length")
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("matched_words").alias("matched_words"),
        F.min("changed_slots").alias("changed_slots"),
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and the longest match's statistics for each row.

    Rows with a null id are never flagged. Other edge cases are handled as in ``find_benchmark_matches``.
    """
    matches = find_benchmark_matches(documents, benchmark, matching).groupBy("doc_id")
    matches = matches.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max(struct("matched_words", "changed_slots")).alias("longest"),
    )
    matches = matches.select(
        "doc_id", lit(True).alias("contaminated"), "item_ids", "longest.*"
    )
    flagged = size_aware_join(
        select_id_and_text(documents).select("doc_id"), matches, ["doc_id"], "left"
    )
    flagged = flagged.fillna(
        {"contaminated": False, "matched_words": 0, "changed_slots": 0}
    )
    return flagged.withColumn("item_ids", coalesce("item_ids", array()))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    contaminated_ids = (
        find_benchmark_matches(documents, benchmark, matching)
        .select("doc_id")
        .distinct()
    )
    return exclude_ids(documents, contaminated_ids)


def unspecific_items(
    benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``item_id``, ``text`` and ``sought_verbatim`` for items with too few literals to let all slots vary.

    ``sought_verbatim`` is false when an item is too short to be searched for at all, including when its text is null.
    """

    def filter_unspecific(batch: pa.RecordBatch) -> list[pa.Array]:
        _, kinds, word_counts = _canonicalize_words(batch["text"])
        batch = batch.append_column(
            "sought_verbatim",
            pa.array(_is_specific(word_counts, word_counts, matching)),
        )
        return batch.filter(
            ~_is_specific(
                sum_segments(kinds == LITERAL, word_counts), word_counts, matching
            )
        ).columns

    items = benchmark.select(col("item_id").cast("long"), text_column())
    return map_batches(
        items, filter_unspecific, "item_id long, text string, sought_verbatim boolean"
    )


class _TemplatedWords:
    """A batch of tokenized texts in which words of ``slot_kinds`` are replaced by typed placeholders."""

    def __init__(
        self,
        values: np.ndarray,
        kinds: np.ndarray,
        word_counts: np.ndarray,
        slot_kinds: Sequence[int],
    ):
        self.kinds = np.where(np.isin(kinds, slot_kinds), kinds, LITERAL)
        self.counts = word_counts
        self.is_literal = self.kinds == LITERAL
        placeholders = mix64(np.arange(NAME + 1, dtype=np.uint64))
        self.templates = make_span_fingerprinter(
            np.where(self.is_literal, values, placeholders[self.kinds])
        )


def _extract_windows(
    texts: DataFrame,
    matching: MatchSettings,
    spans: Callable[[_TemplatedWords, MatchSettings], _Spans],
) -> DataFrame:
    versioned = texts.toDF("id", "text").withColumn("version", xxhash64("text"))
    return map_batches(
        versioned,
        partial(_build_template_windows, matching=matching, spans=spans),
        _WINDOW_SCHEMA,
    )


def _canonicalize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprint and kind of each normalized word, and the word count of each text."""
    words = Words.of(texts)
    encoded = words.strings.dictionary_encode()
    vocabulary = pc.replace_substring_regex(
        strip_punctuation(encoded.dictionary), "['’][sS]$", ""
    )
    lowercased = pc.utf8_lower(vocabulary)
    kind_masks = [
        pc.or_(
            pc.match_substring_regex(lowercased, NUMBER_PATTERN),
            pc.is_in(lowercased, pa.array(NUMBER_WORDS)),
        ),
        pc.is_in(lowercased, pa.array(UNITS + [f"{unit}s" for unit in UNITS])),
        pc.and_not(
            pc.match_substring_regex(vocabulary, NAME_PATTERN),
            pc.is_in(lowercased, pa.array(SENTENCE_OPENERS)),
        ),
    ]
    kind_by_code = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in kind_masks],
        [NUMBER, UNIT, NAME],
        LITERAL,
    )

    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(lowercased).to_numpy() > 0)[codes]
    codes = codes[is_word]
    word_counts = sum_segments(is_word, words.counts)
    kinds = kind_by_code.astype(np.int8)[codes]
    follows_number = np.append(False, kinds == NUMBER)
    follows_number[lengths_to_offsets(word_counts)] = False
    kinds[(kinds == UNIT) & ~follows_number[:-1]] = LITERAL
    return fingerprint_strings(lowercased)[codes], kinds, word_counts


def _has_window(
    literal_counts: np.ndarray, word_counts: np.ndarray, matching: MatchSettings
) -> np.ndarray:
    return (word_counts >= matching.window) & (
        literal_counts >= matching.window_literals
    )


def _is_specific(
    literal_counts: np.ndarray, word_counts: np.ndarray, matching: MatchSettings
) -> np.ndarray:
    return _has_window(literal_counts, word_counts, matching) | (word_counts > 0) & (
        literal_counts >= matching.min_literals
    )


def _expand_windows(
    is_literal: np.ndarray, word_counts: np.ndarray, matching: MatchSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return window starts and sizes, expanding windows to the right as needed to include enough literals."""
    starts = get_window_starts(word_counts, matching.window)
    literal_positions = np.flatnonzero(is_literal)
    starts = starts[
        np.searchsorted(literal_positions, starts) + matching.window_literals
        <= len(literal_positions)
    ]
    first_literal = np.searchsorted(literal_positions, starts)
    sizes = np.maximum(
        literal_positions[first_literal + matching.window_literals - 1] + 1 - starts,
        matching.window,
    )
    # A window that starts far from the next literal contains a shorter window with enough coverage. Keeping them all
    # would be quadratic in the number of consecutive slots.
    is_needed = literal_positions[first_literal] - starts < max(
        matching.min_words, matching.window
    )
    is_needed |= np.isin(starts, lengths_to_offsets(word_counts))
    return starts[is_needed], sizes[is_needed]


def _iter_item_spans(reading: _TemplatedWords, matching: MatchSettings) -> _Spans:
    """Yield right- and left-expanded item windows, then the full span of sufficiently specific items with no window."""
    is_literal = reading.is_literal
    word_counts = reading.counts
    yield _expand_windows(is_literal, word_counts, matching)
    reversed_starts, sizes = _expand_windows(
        is_literal[::-1], word_counts[::-1], matching
    )
    is_expanded = sizes > matching.window
    yield (len(is_literal) - reversed_starts - sizes)[is_expanded], sizes[is_expanded]
    literal_counts = sum_segments(is_literal, word_counts)
    use_full_span = _is_specific(literal_counts, word_counts, matching) & ~_has_window(
        literal_counts, word_counts, matching
    )
    yield lengths_to_offsets(word_counts)[:-1][use_full_span], word_counts[
        use_full_span
    ]


def _iter_candidate_spans(
    reading: _TemplatedWords,
    matching: MatchSettings,
    sizes: Sequence[int],
    bloom: np.ndarray,
) -> _Spans:
    """Yield spans that match the size of a benchmark window and whose template passes the Bloom filter."""
    starts = np.arange(len(reading.kinds))
    literals_before = lengths_to_offsets(reading.is_literal)
    for size in sorted({matching.window, *sizes}):
        starts = starts[
            : np.searchsorted(starts, len(reading.kinds) - size, side="right")
        ]
        if size > matching.window:
            starts = starts[
                literals_before[starts + size] - literals_before[starts]
                <= matching.window_literals
            ]
        block_indices, bitmasks = _compute_bloom_bits(
            reading.templates(starts, size), len(bloom)
        )
        candidate_starts = starts[bloom[block_indices] & bitmasks == bitmasks]
        yield candidate_starts, np.full(len(candidate_starts), size)


def _build_template_windows(
    batch: pa.RecordBatch, matching: MatchSettings, spans: Callable[..., _Spans]
) -> tuple:
    fingerprints, kinds, word_counts = _canonicalize_words(batch["text"])
    offsets = lengths_to_offsets(word_counts)
    variant_windows = []
    previous_variant = None
    for slot_kinds in SLOT_KIND_VARIANTS:
        variant = _TemplatedWords(fingerprints, kinds, word_counts, slot_kinds)
        starts, sizes = map(np.concatenate, zip(*spans(variant, matching)))
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        templates = variant.templates(starts, sizes)
        keep = starts + sizes <= offsets[row_indices + 1]
        if previous_variant is not None:
            keep &= templates != previous_variant.templates(starts, sizes)
        starts, sizes = starts[keep], sizes[keep]
        variant_windows.append(
            (
                starts,
                sizes,
                row_indices[keep],
                templates[keep],
                variant.kinds[concat_ranges(starts, sizes)],
            )
        )
        previous_variant = variant
    starts, sizes, row_indices, templates, window_kinds = map(
        np.concatenate, zip(*variant_windows)
    )
    return (
        batch["id"].take(row_indices),
        batch["version"].take(row_indices),
        word_counts[row_indices],
        np.isin(row_indices, row_indices[sizes > matching.window]),
        starts - offsets[row_indices],
        templates.view(np.int64),
        to_list_array(window_kinds, sizes),
        to_list_array(fingerprints[concat_ranges(starts, sizes)].view(np.int64), sizes),
    )


def _compute_bloom_bits(
    templates: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each template's 64-bit block index in the Bloom filter and the bitmask of its three probes."""
    templates = templates.view(np.int64)
    bitmasks = (
        1 << (templates & 63) | 1 << (templates >> 6 & 63) | 1 << (templates >> 12 & 63)
    )
    return templates >> 18 & num_blocks - 1, bitmasks


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 16 MiB. A very large benchmark adds false positives but no false negatives."""
    num_blocks = min(1 << (2 * windows.count()).bit_length(), MAX_BLOOM_WORDS)
    bitmasks = map_batches(
        windows.select("template", "item_kinds"),
        lambda batch: _compute_bloom_bits(batch["template"].to_numpy(), num_blocks),
        "place long, bits long",
        sized_by="item_kinds",
    )
    blocks = bitmasks.groupBy("place").agg(bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(num_blocks, np.int64)
    bloom[blocks["place"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom
