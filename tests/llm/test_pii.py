"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barotick.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)
from barotick.llm.pii_labelers import GIVEN_NAMES, SURNAMES
from tests.builders import collect_multiset, collect_tuples
from tests.llm.brute_force import certain_spans
from tests.llm.builders import (
    assert_other_columns_unchanged,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "007",
    "😀",
    "b.org",
    "4111 1111 1111 1111",
    "1.2.3",
]
REDACTION_CASES = {
    "😀 Write to jo@mail.example, or call +1 (017) 555-0100.": "😀 Write to [EMAIL], or call [PHONE].",
    "from 10.0.0.255 but not 10.0.0.256": "from [IP] but not 10.0.0.256",
    "root@10.0.0.1 paid with 4111-1111-1111-1111": "[EMAIL] paid with [CARD]",
    "please call (555) 010-0199 today": "please call [LOCAL_PHONE] today",
    "her ssn is 078-05-1120": "her ssn is [SSN]",
    "pay to GB82 WEST 1234 5698 7654 32 now": "pay to [IBAN] now",
    "jo [at] example [dot] org": "[SPELLED_EMAIL]",
    "she was born on 1980-02-03 and lives at 12 Mill Lane": "she was born on [BIRTH_DATE] and lives at [ADDRESS]",
    "ask Dr. Okonkwo or Maria Schmidt": "ask [NAME] or [NAME]",
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'token = "[SECRET]"',
}
TEXTS_WITHOUT_PII = [
    "see commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0",
    "order 9807915762804491 left on 2024-05-06 at 10:15:30",
    "the General Public License applies in New York",
    "Quarterly Results",
]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_span_classifier(documents(spark, {}))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=10,
    )
)
def test_certain_spans_match_reference_patterns(untrained, texts):
    actual = [
        [span[:3] for span in spans if span[3]]
        for spans in untrained.spans(pa.array(texts))
    ]
    assert actual == list(map(certain_spans, texts))


def test_labeler_votes_redact_pii_and_preserve_clean_texts(untrained):
    assert untrained.redacted(
        pa.array([*REDACTION_CASES, *TEXTS_WITHOUT_PII])
    ).to_pylist() == [*REDACTION_CASES.values(), *TEXTS_WITHOUT_PII]


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        labels
        * np.where(rng.random((20_000, 5)) < true_reliabilities, 1, -1)
        * (rng.random((20_000, 5)) < 0.6)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(
        patterns, np.zeros(len(counts), bool), counts
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_classifier_detects_held_out_names_missed_by_labelers(spark, untrained):
    rng = random.Random(2)

    def generate_sentences(template, count, use_known_names=False):
        names = (
            f"{rng.choice(sorted(GIVEN_NAMES))} {rng.choice(sorted(SURNAMES))}"
            for _ in range(count)
        )
        return [
            template.format(
                (name if use_known_names else generate_text(rng, 2)).title()
            )
            for name in names
        ]

    person_template = "the patient {} recovered"
    place_template = "we sailed past {} yesterday"
    corpus = (
        generate_sentences(person_template, 200, use_known_names=True)
        + generate_sentences(person_template, 60)
        + generate_sentences(place_template, 200)
    )
    trained = fit_span_classifier(documents(spark, dict(enumerate(corpus))))
    held_out = pa.array(
        generate_sentences(person_template, 50) + generate_sentences(place_template, 50)
    )
    assert not any(untrained.spans(held_out))
    assert list(map(bool, trained.spans(held_out))) == [True] * 50 + [False] * 50


def test_handles_edge_cases_without_shuffle(spark):
    long_prefix = f"{'x' * 300_000} {'7' * 300_000}.1.1.1 {'1-' * 100_000} "
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(1, None), (2, ""), (3, f"{long_prefix}a@b.c"), *[(None, "1.2.3.4")] * 2],
        )
    )
    classifier = fit_span_classifier(docs_df)
    detected_df = find_personal_data(docs_df, classifier)
    redacted_df = redact_personal_data(docs_df, classifier)
    spans_by_doc = {
        doc_id: [tuple(span.values())[:3] for span in spans]
        for doc_id, spans in collect_tuples(detected_df, "doc_id", "spans")
    }
    assert spans_by_doc == {
        1: [],
        2: [],
        3: [("email", len(long_prefix), len(long_prefix) + 5)],
        None: [("ip", 0, 7)],
    }
    assert collect_multiset(redacted_df, "text") == {
        (None,): 1,
        ("",): 1,
        (f"{long_prefix}[EMAIL]",): 1,
        ("[IP]",): 2,
    }
    assert "Exchange" not in get_physical_plan(detected_df) + get_physical_plan(
        redacted_df
    )
    assert_other_columns_unchanged(detected_df, "spans")
    assert_other_columns_unchanged(redacted_df)


def test_empty_input_returns_no_rows(spark, untrained):
    assert collect_tuples(find_personal_data(documents(spark, {}), untrained)) == []
