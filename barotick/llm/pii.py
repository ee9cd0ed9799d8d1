"""Detect and redact personally identifiable information (PII) using weak supervision, without hand-labelled spans.

Labelers vote on candidate spans. Expectation-maximisation uses their agreement across the corpus to estimate each
labeler's reliability, and from that the probability that each candidate is PII. A logistic classifier is trained on
these soft labels, and also learns shape and context features that the labelers do not cover.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barotick.llm.batches import map_batches, with_columns
from barotick.llm.corpus import text_column, with_typed_text
from barotick.llm.fitting import descend, draw, sigmoid
from barotick.llm.pii_labelers import PII_KINDS, LABELERS, Candidate, find_candidates
from barotick.session import ensure_min_partitions
from barotick.sources.scratch import materialize

MAX_EXAMPLES = 50_000
FEATURE_BUCKETS = 1 << 15
# Each labeler's prior reliability, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
EM_ITERATIONS = 200
# The prior log-odds of a span, and the sample weight of a span with no votes, which is used as a negative example.
BASE_LOG_ODDS, UNVOTED_WEIGHT = -1.0, 0.2

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
_NUM_FEATURES = 5
_KIND_ORDER = {kind.name: index for index, kind in enumerate(PII_KINDS)}

Span = tuple[str, int, int, bool, float]


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted PII classifier: estimated ``reliabilities`` per labeler, and weights for votes and hashed features."""

    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's PII spans, sorted by start and kind.

        ``certain`` spans are always kept. Other predicted spans are dropped if they overlap a higher-ranked span.
        """
        candidates = list(find_candidates(texts))
        votes, features = _featurize_candidates(candidates)
        probabilities = sigmoid(
            BASE_LOG_ODDS
            + votes @ self.vote_weights
            + self.feature_weights[features].sum(axis=1)
        )
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for (row, kind, start, end, *_), probability in zip(
            candidates, probabilities.tolist()
        ):
            if kind.certain or probability >= 0.5:
                spans_by_row[row].append(
                    (
                        kind.name,
                        start,
                        end,
                        kind.certain,
                        1.0 if kind.certain else probability,
                    )
                )
        return [
            _drop_overlapping_spans(spans) if len(spans) > 1 else spans
            for spans in spans_by_row
        ]

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first tag."""
        return pa.array(map(_redact, texts.to_pylist(), self.spans(texts)), pa.string())


def fit_span_classifier(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanClassifier:
    """Estimate labeler reliabilities from all candidates in ``text``, then train the classifier.

    Estimation only collects a count per vote pattern, of which there are at most ``3 ** len(LABELERS)``. The
    classifier is trained on a hash-based sample of at most ``max_examples`` distinct candidates. If there are no
    candidates, it weights the votes by the prior reliability.
    """
    schema = "certain boolean, votes array<tinyint>, features array<int>"
    candidates = map_batches(
        ensure_min_partitions(documents.select(text_column())), _examples, schema
    )
    examples = materialize(candidates.groupBy("certain", "votes", "features").count())
    patterns = examples.groupBy("certain", "votes").agg(F.sum("count").alias("count"))
    patterns = (
        patterns.orderBy("certain", "votes").limit(2 * 3 ** len(LABELERS)).toArrow()
    )
    reliabilities = estimate_reliabilities(
        _to_matrix(patterns["votes"], len(LABELERS)),
        patterns["certain"].to_numpy(),
        patterns["count"].to_numpy(),
    )
    sample = draw(examples, max_examples, "certain", "votes", "features").toArrow()
    votes = _to_matrix(sample["votes"], len(LABELERS))
    features = _to_matrix(sample["features"], _NUM_FEATURES)
    weights = _train(
        votes,
        features,
        _compute_posterior(votes, sample["certain"].to_numpy(), reliabilities),
        reliabilities,
    )
    by_labeler = {
        labeler.__name__: float(reliability)
        for labeler, reliability in zip(LABELERS, reliabilities)
    }
    return SpanClassifier(
        by_labeler, weights[: len(LABELERS)], weights[len(LABELERS) :]
    )


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier, output_col: str = "spans"
) -> DataFrame:
    """Add a column of the PII spans in ``text``, without a shuffle. Offsets are in code points and end-exclusive.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are ``certain`` and are
    reported regardless of the classifier's score. Null and empty texts have no spans, and long texts are not truncated.
    Rows are processed independently, including duplicates, and empty input gives empty output. Other columns are
    preserved, but an existing ``output_col`` is overwritten.
    """
    typed = with_typed_text(documents)
    return with_columns(
        typed,
        "text",
        lambda texts: [classifier.spans(texts)],
        f"`{output_col}` {SPANS_SCHEMA}",
    )


def redact_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace the ``find_personal_data`` spans in ``text`` with tags, preserving nulls, rows and other columns."""
    return with_columns(
        with_typed_text(documents),
        "text",
        lambda texts: [classifier.redacted(texts)],
        "text string",
    )


def estimate_reliabilities(
    votes: np.ndarray, certain: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation over vote pattern counts.

    Labelers are assumed to make independent errors and to be no worse than chance. A single vote on an uncertain span
    carries no information about its labeler, so it is excluded.
    """
    vote_counts = (votes != 0) * (
        counts * (certain | (np.count_nonzero(votes, axis=1) > 1))
    )[:, None]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_ITERATIONS):
        posterior = _compute_posterior(votes, certain, reliabilities)[:, None]
        correct = (vote_counts * np.where(votes > 0, posterior, 1 - posterior)).sum(
            axis=0
        ) + PRIOR_VOTES * PRIOR_RELIABILITY
        reliabilities = np.maximum(
            correct / (vote_counts.sum(axis=0) + PRIOR_VOTES), 0.5
        )
    return reliabilities


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _compute_posterior(
    votes: np.ndarray, certain: np.ndarray, reliabilities: np.ndarray
) -> np.ndarray:
    return np.where(certain, 1.0, sigmoid(votes @ _log_odds(reliabilities)))


def _train(
    votes: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on soft labels, regularised towards the reliability-weighted vote.

    Each example is also included with its votes masked. Otherwise the votes would fully explain the labels and the
    model would learn nothing from the features.
    """
    has_votes = votes.any(axis=1)
    labels, sample_weights = labels * has_votes, np.where(
        has_votes, 1.0, UNVOTED_WEIGHT
    )
    votes, prior = votes.astype(float), np.append(
        _log_odds(reliabilities), np.zeros(FEATURE_BUCKETS)
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        feature_logits = BASE_LOG_ODDS + weights[len(LABELERS) :][features].sum(axis=1)
        errors = sample_weights * (
            sigmoid(feature_logits + votes @ weights[: len(LABELERS)]) - labels
        )
        total_errors = errors + sample_weights * (sigmoid(feature_logits) - labels)
        feature_gradient = np.bincount(
            features.ravel(), np.repeat(total_errors, _NUM_FEATURES), FEATURE_BUCKETS
        )
        return np.append(errors @ votes, feature_gradient) + weights - prior

    return descend(compute_gradient, prior, rate=0.1)


def _hash_features(candidate: Candidate) -> list[int]:
    """Hash a span's shape, prefix and context words into feature buckets, namespaced by PII kind."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", candidate.text[:24]))
    features = (
        shape,
        candidate.text[:4].lower(),
        candidate.before[-1:],
        candidate.before[-2:],
        candidate.after[:1],
    )
    keys = (
        f"{candidate.kind.name} {index} {feature}"
        for index, feature in enumerate(features)
    )
    return [zlib.crc32(key.encode()) % FEATURE_BUCKETS for key in keys]


def _featurize_candidates(
    candidates: Sequence[Candidate],
) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array(
        [[labeler(candidate) for labeler in LABELERS] for candidate in candidates],
        np.int8,
    )
    features = np.array(
        [_hash_features(candidate) for candidate in candidates], np.int32
    )
    return votes.reshape(-1, len(LABELERS)), features.reshape(-1, _NUM_FEATURES)


def _examples(batch: pa.RecordBatch) -> tuple[list, list, list]:
    candidates = list(find_candidates(batch["text"]))
    votes, features = _featurize_candidates(candidates)
    return (
        [candidate.kind.certain for candidate in candidates],
        votes.tolist(),
        features.tolist(),
    )


def _to_matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _drop_overlapping_spans(spans: list[Span]) -> list[Span]:
    is_covered = np.zeros(max(span[2] for span in spans), bool)
    selected = []
    for span in sorted(spans, key=lambda span: span[3:], reverse=True):
        _, start, end, certain, _ = span
        if certain or not is_covered[start:end].any():
            is_covered[start:end] = True
            selected.append(span)
    return sorted(selected, key=lambda span: (span[1], _KIND_ORDER[span[0]]))


def _redact(text: str | None, spans: list[Span]) -> str | None:
    parts, prev_end = [], 0
    for kind, start, end, *_ in spans:
        if start >= prev_end:
            parts += text[prev_end:start], f"[{kind.upper()}]"
        prev_end = max(prev_end, end)
    return "".join(parts) + text[prev_end:] if spans else text
