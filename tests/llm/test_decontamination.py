"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import random

import pytest

from barotick.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    flag_contamination,
    unspecific_items,
)
from barotick.operators.joins import BROADCAST_SETTING
from tests.builders import collect_multiset, create_file_backed_df, collect_tuples
from tests.llm.builders import (
    assert_other_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
WALK_TEMPLATE = "{} walks {} {} to school and {} walks {} {} to work. How much farther does {} walk than {} does every morning?"
QUESTION = WALK_TEMPLATE.format("Tom", 5, "miles", "Ann", 3, "miles", "Tom", "Ann")
SHORT_QUESTION = "Which gas do green plants take in by day?"
SEQUENCE_QUESTION = "Continue 2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, SEQUENCE_QUESTION),
    (4, "Why not?"),
    (5, None),
    (6, ""),
]
SUM_TEMPLATE = "Add {} kg, {} kg, {} kg and {} kg, then subtract {} kg"
SHORT_SUM_TEMPLATE = "Add up {} kg, {} kg, {} kg and {} kg"
MEDIAN_TEMPLATE = "Sort {} and give the median of {}"
DIGITS_TEMPLATE = (
    "Here is a row of digits that a faulty meter has shown us on its dial today: {}"
)
BENCHMARK_ITEMS += [
    (7, SUM_TEMPLATE.format(12, 7, 30, 4, 9)),
    (8, SHORT_SUM_TEMPLATE.format(12, 7, 30, 4)),
]
BENCHMARK_ITEMS += [
    (9, MEDIAN_TEMPLATE.format([*range(40)], [*range(40, 80)])),
    (10, DIGITS_TEMPLATE.format("1 2 3 4" + " 0" * 12)),
]
BENCHMARK_ITEMS += [
    (11, "Who wrote the novel Pride and Prejudice?"),
    (12, "Who wrote Hamlet?"),
    (13, "What is 12 times 7?"),
]
FILLER = generate_text(random.Random(1), 100_000)

CASES = {
    "word for word": (f"Homework: {QUESTION} Thanks.", [1]),
    "in lower case and other punctuation": (QUESTION.lower().replace(" ", " | "), [1]),
    "in upper case": (QUESTION.upper(), [1]),
    "with other parameters": (
        WALK_TEMPLATE.format("Émile", "12.5", "km", "Li", "seven", "km", "Émile", "Li"),
        [1],
    ),
    "with a word put in": (QUESTION.replace("work.", "work. So,"), [1]),
    "at the end of a very long text": (f"{FILLER} {QUESTION}", [1]),
    "with two items": (f"{SHORT_QUESTION}\n{QUESTION}", [1, 2]),
    "an item that is mostly numbers": (SEQUENCE_QUESTION, [3]),
    "mostly slots, with other numbers": (
        f"Task 2: 1 {SUM_TEMPLATE.format(5, 81, 6, 22, 3)} 4 times",
        [7],
    ),
    "too few literal words for a window": (
        f"Now {SHORT_SUM_TEMPLATE.format(5, 81, 6, 22)} please",
        [8],
    ),
    "long runs of other numbers": (
        MEDIAN_TEMPLATE.format([*range(100, 140)], [*range(200, 240)]),
        [9],
    ),
    "part of a run of other numbers": (
        f"Take {[*range(100, 120)]} and give the median",
        [9],
    ),
    "quoted beside numbers that do not correspond": (
        DIGITS_TEMPLATE.format([*range(301, 317)]),
        [10],
    ),
    "mostly slots, with numbers that do not correspond": (
        SUM_TEMPLATE.format(5, 5, 5, 5, 5),
        [],
    ),
    "mostly slots, with another question": (
        "Add 5 kg, 81 kg, 6 kg and 22 kg, then eat 3 kg",
        [],
    ),
    "with names that do not correspond": (
        WALK_TEMPLATE.format("Bo", 9, "km", "Cy", 2, "hours", "Di", "Ed"),
        [],
    ),
    "with plain words in the slots": (
        WALK_TEMPLATE.format("he", "many", "ways", "she", "few", "ways", "he", "she"),
        [],
    ),
    "only a phrase of an item": ("Tom walks 5 miles to school and Ann walks home", []),
    "other numbers in a row": ("Continue " + ", ".join(map(str, range(100, 130))), []),
    "an item shorter than a window": (
        "Quiz: who wrote the novel Pride and Prejudice? Answer below.",
        [11],
    ),
    "nothing but an item of three words": ("WHO WROTE HAMLET", [12]),
    "a short item with other numbers": ("So what is 3 times 40, then?", [13]),
    "only a part of a short item": ("Who wrote the novel Pride and", []),
    "a short item with another name and little else": ("Who wrote Macbeth?", []),
    "an item too short to tell": ("Why not?", []),
    "no text": (None, []),
    "an empty text": ("", []),
}


@pytest.fixture(scope="module")
def flags(spark):
    docs_df = documents(spark, dict(enumerate(text for text, _ in CASES.values())))
    result_df = flag_contamination(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(
            create_file_backed_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
        ),
    )
    return dict(zip(CASES, result_df.orderBy("doc_id").collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_flags_expected_benchmark_items(flags, case):
    assert (flags[case].item_ids, flags[case].contaminated) == (
        CASES[case][1],
        bool(CASES[case][1]),
    )


def test_counts_matched_words_and_changed_slots(flags):
    match_counts = {
        case: (row.matched_words, row.changed_slots) for case, row in flags.items()
    }
    assert match_counts["word for word"] == (24, 0)
    assert match_counts["with other parameters"] == (24, 8)
    assert match_counts["mostly slots, with other numbers"] == (14, 5)
    assert match_counts["long runs of other numbers"] == (86, 80)


def test_handles_duplicate_and_null_ids_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_SETTING, -1)
    docs_df = documents(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (2, "clean"),
            (2, "clean"),
            (3, SEQUENCE_QUESTION),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(docs_df),
        create_file_backed_df(
            spark, [(1, QUESTION), (None, SEQUENCE_QUESTION)], ITEM_SCHEMA
        ),
    )
    assert collect_multiset(clean_df, "doc_id", "text") == {
        (2, "clean"): 2,
        (None, None): 1,
    }
    assert_other_columns_unchanged(clean_df)


def test_windows_do_not_cross_document_boundaries(spark):
    split_question_df = documents(
        spark, {1: "Which gas do green", 2: "plants take in by day?"}
    ).coalesce(1)
    assert (
        drop_contaminated(
            split_question_df,
            create_file_backed_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
        ).count()
        == 2
    )


def test_unspecific_items_are_reported_and_match_with_lower_min_literals(spark, caplog):
    items_df = create_file_backed_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    docs_df = documents(spark, {1: "Well, why not?", 2: "Who wrote Hamlet? Guess."})
    reported = collect_tuples(unspecific_items(items_df), "item_id", "sought_verbatim")
    assert dict(reported) == {3: True, 4: False, 5: False, 6: False, 8: True, 12: True}
    assert collect_tuples(drop_contaminated(docs_df, items_df), "doc_id") == [(1,)]
    assert "6 benchmark items" in caplog.text
    assert (
        collect_tuples(
            drop_contaminated(docs_df, items_df, MatchSettings(min_literals=1))
        )
        == []
    )


def test_handles_empty_tables(spark):
    no_benchmark_result_df = flag_contamination(
        documents(spark, {1: QUESTION}), create_file_backed_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_tuples(no_benchmark_result_df) == [(1, False, [], 0, 0)]
    assert (
        collect_tuples(
            flag_contamination(
                documents(spark, {}),
                create_file_backed_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
            )
        )
        == []
    )
