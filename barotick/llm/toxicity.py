"""Score document toxicity from the verbal attacks that a finite-state grammar matches in each clause.

Labels are used to learn the corpus-specific insult terms (words and stems), their weights, and the multipliers for
targeting, negation and reported speech. For a given model, the score depends only on the text.
"""

import pickle
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, sqrt, xxhash64

from barotick.llm.arrays import lengths_to_offsets, get_parent_indices, find_run_offsets
from barotick.llm.batches import map_batches, map_group_batches, with_columns
from barotick.llm.corpus import select_id_and_text, with_typed_text
from barotick.llm.fitting import descend, draw, sigmoid
from barotick.llm.toxicity_grammar import (
    CUES,
    HARM,
    HARM_VERBS,
    INSULT,
    PLAIN,
    PRIOR_STRENGTHS,
    QUOTE,
    NEGATION_WINDOW,
    SEED_INSULTS,
    Grammar,
)
from barotick.llm.words import Words, strip_punctuation
from barotick.sources.scratch import materialize, materialize_with_metric

MAX_EXAMPLES = 100_000
# Fit on the driver up to this many attacks. Above it, the gradient is aggregated on the executors.
MAX_LOCAL_ATTACKS = 1_000_000
STEM_LENGTHS = (5, 7)
STEM_MARKER = "*"
# A candidate term's toxic rate must have a Wilson lower bound, at this z-score, above the base rate.
WILSON_Z_SCORE = 4.0
SEED_WEIGHT = 0.6
PRIOR_SHARPNESS = 4.0
# Regularisation strengths: an L2 penalty towards the priors and an L1 penalty on learned term weights.
STIFFNESS, SPARSITY = 4.0, 0.5

_SEED_TERMS = (*HARM_VERBS, *SEED_INSULTS)
# Lookup table from a bitmask of marks to its 0/1 indicator vector.
_MARK_BITS = (
    np.arange(1 << len(PRIOR_STRENGTHS))[:, None] >> np.arange(len(PRIOR_STRENGTHS)) & 1
)
_PLAIN_RUN_PATTERN = re.compile(f"{re.escape(PLAIN)}{{{NEGATION_WINDOW + 1},}}")


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted ``terms`` in rank order, and the grammar that matches them in context. The defaults need no training.

    A document is toxic if its weighted attacks sum to at least 1. ``sharpness`` is the slope of the sigmoid that
    converts the sum to a probability.
    """

    terms: Sequence[str] = _SEED_TERMS
    weights: Sequence[float] = (SEED_WEIGHT,) * len(_SEED_TERMS)
    grammar: Grammar = field(default_factory=Grammar)
    sharpness: float = PRIOR_SHARPNESS

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        weights = np.asarray(self.weights)
        totals = np.zeros(len(texts))
        for (row, term, _, strength), count in self.attacks(texts).items():
            totals[row] += weights[term] * strength * _dampen_count(count)
        return pa.array(sigmoid(self.sharpness * (totals - 1)))

    def attacks(self, texts: pa.Array) -> Counter:
        """Count attacks by (row, term, marks, strength). Only clauses that contain a term are parsed."""
        words = Words.of(_normalise_punctuation(texts))
        encoded = words.strings.dictionary_encode()
        codes = encoded.indices.to_numpy()
        term_by_code, class_by_code = self._classify(encoded.dictionary)
        ends_clause = pc.match_substring_regex(
            encoded.dictionary, r"[.!?;][^\pL\pN]*$"
        ).to_numpy(zero_copy_only=False)
        is_boundary = np.append(True, ends_clause[codes])
        is_boundary[lengths_to_offsets(words.counts)] = True
        offsets = np.flatnonzero(is_boundary)
        classes = class_by_code[codes].tobytes().decode()

        matches = np.flatnonzero((term_by_code < len(self.terms))[codes])
        clause_ids = np.searchsorted(offsets, matches, side="right") - 1
        rows = (np.searchsorted(words.starts, matches, side="right") - 1).tolist()
        term_ids = term_by_code[codes[matches]].tolist()
        attack_counts, parse_cache = Counter(), {}
        for start in find_run_offsets(clause_ids)[:-1].tolist():
            clause = _PLAIN_RUN_PATTERN.sub(
                PLAIN * NEGATION_WINDOW,
                classes[offsets[clause_ids[start]] : offsets[clause_ids[start] + 1]],
            )
            if clause not in parse_cache:
                parse_cache[clause] = self.grammar.attacks(clause)
            for match_index, marks, strength in parse_cache[clause]:
                attack_counts[
                    rows[start], term_ids[start + match_index], marks, strength
                ] += 1
        return attack_counts

    @cached_property
    def _lexicon(self) -> tuple[pa.Array, np.ndarray]:
        """The terms and their word classes as bytes, with a trailing ``PLAIN`` class for unmatched words."""
        classes = [
            ord(HARM if term in HARM_VERBS else INSULT) for term in self.terms
        ] + [ord(PLAIN)]
        return pa.array(self.terms, pa.string()), np.array(classes, np.uint8)

    def _classify(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's top-ranked term index (``len(self.terms)`` if unmatched) and class byte."""
        words = pc.utf8_lower(strip_punctuation(vocabulary))
        unmatched_id = len(self.terms)
        lexicon, class_by_term = self._lexicon
        term_ids = np.min(
            [
                pc.index_in(form, lexicon).fill_null(unmatched_id).to_numpy()
                for form in _get_words_and_stems(words)
            ],
            axis=0,
        )
        classes = class_by_term[term_ids]
        for symbol, cues in CUES.items():
            is_cue = pc.is_in(
                vocabulary if symbol == QUOTE else words, pa.array(cues)
            ).to_numpy(zero_copy_only=False)
            term_ids[is_cue], classes[is_cue] = unmatched_id, ord(symbol)
        return term_ids, classes


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    local_attacks: int = MAX_LOCAL_ATTACKS,
) -> ToxicityModel:
    """Fit a toxicity model from ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled documents are sampled by a hash of their id, which keeps the labels small enough
    to broadcast. Every significant term is included. If the examples contain more than ``local_attacks`` attacks,
    each iteration runs as a Spark job, which is slower but computes the same gradient. Texts are deduplicated and
    treated as toxic if any of their labels is toxic. Label rows containing nulls are ignored. The default model is
    returned unless there are both toxic and non-toxic examples.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    valid_labels = materialize(
        valid_labels.join(
            select_id_and_text(documents).select("doc_id"), "doc_id", "semi"
        ).distinct()
    )
    labelled = select_id_and_text(documents).join(
        broadcast(draw(valid_labels, max_examples, "doc_id")), "doc_id"
    )
    examples = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    counts = array(count_if("toxic"), F.count("*"))
    examples, (toxic_count, total_count) = materialize_with_metric(
        examples.withColumn("example", xxhash64("text")), counts
    )
    if not 0 < toxic_count < total_count:
        return ToxicityModel()
    model = ToxicityModel(
        terms=[*_SEED_TERMS, *_rank_toxic_terms(examples, toxic_count / total_count)]
    )
    schema = "example long, toxic boolean, term int, marks int, count int"
    with _attack_aggregator(
        map_batches(examples, partial(_extract_example_attacks, model), schema),
        local_attacks,
    ) as aggregate:
        return _fit_weights(model.terms, aggregate, toxic_count, total_count)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add the probability that each row's ``text`` is toxic, without a shuffle.

    Null and empty texts get the lowest score, and long texts are not truncated. Rows are scored independently,
    including duplicates, and empty input gives empty output. An existing ``output`` column is replaced; all other
    columns are preserved.
    """
    return with_columns(
        with_typed_text(documents),
        "text",
        lambda texts: [model.scores(texts)],
        f"`{output}` double",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""

    def filter_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return batch.filter(pc.less(model.scores(batch["text"]), threshold)).columns

    typed_documents = with_typed_text(documents)
    return map_batches(typed_documents, filter_batch, typed_documents.schema)


def _normalise_punctuation(texts: pa.Array) -> pa.Array:
    """Pad quotation marks so they become separate tokens, and replace line breaks with full stops."""
    return pc.replace_substring_regex(
        pc.replace_substring(texts, "\n", " . "), "|".join(CUES[QUOTE]), r" \0 "
    )


def _get_words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words, followed by one array of stems per stem length."""
    return [
        words,
        *(
            pc.utf8_replace_slice(words, length, 2**31 - 1, STEM_MARKER)
            for length in STEM_LENGTHS
        ),
    ]


def _dampen_count(count: np.ndarray | int) -> np.ndarray:
    """Apply sublinear scaling to the count of a repeated attack."""
    return 1 + np.log(count)


def _count_terms(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each word and stem in a batch with its total and toxic document frequencies."""
    words = Words.of(batch["text"])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    encoded = words.strings.dictionary_encode()
    doc_indices = get_parent_indices(words.counts)
    terms, doc_counts, toxic_counts = [], [], []
    for length, form in zip(
        (1, *STEM_LENGTHS),
        _get_words_and_stems(pc.utf8_lower(strip_punctuation(encoded.dictionary))),
    ):
        form = form.dictionary_encode()
        pairs = np.sort(
            form.indices.to_numpy().astype(np.int64)[encoded.indices.to_numpy()] << 32
            | doc_indices
        )
        pairs = pairs[find_run_offsets(pairs)[:-1]]
        is_term = (
            pc.utf8_length(pc.utf8_rtrim(form.dictionary, STEM_MARKER)).to_numpy()
            >= length
        )
        terms.append(form.dictionary.filter(is_term))
        doc_counts.append(np.bincount(pairs >> 32)[is_term])
        toxic_counts.append(
            np.bincount(
                pairs[is_toxic[pairs & 0xFFFFFFFF]] >> 32, minlength=len(is_term)
            )[is_term]
        )
    return (
        pa.concat_arrays(terms),
        np.concatenate(doc_counts),
        np.concatenate(toxic_counts),
    )


def _rank_toxic_terms(examples: DataFrame, base_rate: float) -> list[str]:
    """Return all words and stems associated with toxicity, by descending Wilson lower bound of their toxic rate."""
    counts = map_batches(
        examples, _count_terms, "term string, documents long, toxic long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    doc_count = col("documents")
    toxic_count = col("toxic")
    margin = WILSON_Z_SCORE * sqrt(
        toxic_count * (1 - toxic_count / doc_count) + WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (toxic_count + WILSON_Z_SCORE**2 / 2 - margin) / (
        doc_count + WILSON_Z_SCORE**2
    )
    is_candidate = (
        (lower_bound > base_rate)
        & (toxic_count / doc_count > (1 + base_rate) / 2)
        & ~col("term").isin(*_SEED_TERMS)
    )
    candidates = (
        counts.where(is_candidate).select("term", lower_bound.alias("bound")).toArrow()
    )
    return candidates.sort_by([("bound", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def _extract_example_attacks(model: ToxicityModel, batch: pa.RecordBatch) -> tuple:
    attacks = [
        (
            row,
            term,
            sum(1 << bit for bit, mark in enumerate(PRIOR_STRENGTHS) if mark in marks),
            count,
        )
        for (row, term, marks, _), count in model.attacks(batch["text"]).items()
    ]
    rows, *attack_columns = np.array(attacks, np.int64).reshape(-1, 4).T
    return batch["example"].take(rows), batch["toxic"].take(rows), *attack_columns


@dataclass(frozen=True)
class _Block:
    """A batch of training examples with their labels and all of their attacks, stored as NumPy arrays."""

    example: np.ndarray
    term: np.ndarray
    marks: np.ndarray
    amount: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, attacks: pa.Table | pa.RecordBatch) -> "_Block":
        example, toxic, term, marks, count = (
            column.to_numpy(zero_copy_only=False) for column in attacks.columns
        )
        _, first_indices, example = np.unique(
            example, return_index=True, return_inverse=True
        )
        return cls(
            example,
            term,
            marks.astype(np.uint8),
            _dampen_count(count),
            toxic[first_indices],
        )

    def label_counts(self) -> np.ndarray:
        """Return the counts of non-toxic and toxic examples."""
        return np.bincount(self.labels, minlength=2)

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Return this block's loss gradient with respect to the term weights, log strengths and log sharpness."""
        num_terms = len(params) - len(PRIOR_STRENGTHS) - 1
        weights = params[self.term]
        sharpness = np.exp(params[-1])
        strengths = self.amount * np.exp(_MARK_BITS @ params[num_terms:-1])[self.marks]
        logits = sharpness * (np.bincount(self.example, weights * strengths) - 1)
        errors = sigmoid(logits) - self.labels
        weight_grads = sharpness * errors[self.example] * strengths
        mark_grads = (
            np.bincount(self.marks, weight_grads * weights, len(_MARK_BITS))
            @ _MARK_BITS
        )
        return np.concatenate(
            [
                np.bincount(self.term, weight_grads, num_terms),
                mark_grads,
                [errors @ logits],
            ]
        )


@contextmanager
def _attack_aggregator(
    attacks: DataFrame, local_attacks: int
) -> Iterator[Callable[..., np.ndarray]]:
    """Split ``attacks`` into blocks and yield a function that sums ``block_fn(block, *args)`` over them."""
    attacks, count = materialize_with_metric(attacks, F.count("*"))
    if count <= local_attacks:
        local_block = _Block.of(
            attacks.toArrow().sort_by([(name, "ascending") for name in attacks.columns])
        )
        yield lambda block_fn, *args: block_fn(local_block, *args)
        return

    sc, (key, *sort_columns) = attacks.sparkSession.sparkContext, attacks.columns
    # Serialise only the arrays, because executors may not be able to import _Block.
    serialised = map_group_batches(
        attacks,
        key,
        sort_columns,
        lambda batch: [[pickle.dumps(vars(_Block.of(batch)))]],
        "block binary",
    )
    num_partitions = min(sc.defaultParallelism, count // MAX_LOCAL_ATTACKS + 1)
    blocks = (
        serialised.rdd.map(lambda row: pickle.loads(row.block))
        .coalesce(num_partitions)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def aggregate(block_fn: Callable[..., np.ndarray], *args: np.ndarray) -> np.ndarray:
        broadcast_args = sc.broadcast(args)
        try:
            return blocks.map(
                lambda arrays: block_fn(_Block(**arrays), *broadcast_args.value)
            ).treeReduce(np.add)
        finally:
            broadcast_args.destroy()

    try:
        yield aggregate
    finally:
        blocks.unpersist()


def _fit_weights(
    terms: Sequence[str],
    aggregate: Callable[..., np.ndarray],
    toxic_count: int,
    total_count: int,
) -> ToxicityModel:
    """Jointly fit term weights, mark strengths and sharpness.

    A word that only co-occurs with real insults adds no predictive value, so its weight shrinks towards zero.
    """
    # Examples without attacks all share one logit, so only their non-toxic and toxic counts are needed.
    no_attack_counts = np.array([total_count - toxic_count, toxic_count]) - aggregate(
        _Block.label_counts
    )

    is_learned = np.arange(len(terms)) >= len(_SEED_TERMS)
    prior = np.concatenate(
        [
            np.where(is_learned, 0, SEED_WEIGHT),
            np.log([*PRIOR_STRENGTHS.values(), PRIOR_SHARPNESS]),
        ]
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        gradient = aggregate(_Block.gradient, params) + STIFFNESS * (params - prior)
        no_attack_logit = -np.exp(params[-1])
        gradient[: len(terms)] += SPARSITY * is_learned
        gradient[-1] += (
            no_attack_logit
            * no_attack_counts
            @ (sigmoid(no_attack_logit) - np.arange(2))
        )
        return gradient

    fitted_params = descend(
        compute_gradient,
        prior,
        rate=0.05,
        floor=np.where(np.arange(len(prior)) < len(terms), 0, -np.inf),
    )
    grammar = Grammar(
        dict(zip(PRIOR_STRENGTHS, np.exp(fitted_params[len(terms) : -1])))
    )
    return ToxicityModel(
        terms,
        fitted_params[: len(terms)].tolist(),
        grammar,
        float(np.exp(fitted_params[-1])),
    )
