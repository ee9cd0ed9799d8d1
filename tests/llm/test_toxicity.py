"""Tests for rule-based toxicity detection and model training. All offensive sentences are synthetic."""

import random

import pyarrow as pa
import pytest

from barotick.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.builders import collect_multiset, create_file_backed_df, collect_tuples
from tests.llm.builders import (
    assert_other_columns_unchanged,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
MARKER_CASES = {
    "You are an idiot!": [{"aimed"}],
    "What an IDIOT you are": [{"aimed"}],
    "The fool is a card in the deck.": [set()],
    "You are not an idiot.": [{"aimed", "negated"}],
    "It is not raining so go out you idiot": [{"aimed"}],
    "She said you were a moron": [{"aimed", "reported"}],
    'The sign read "idiot" and you are a moron': [{"aimed", "reported"}, {"aimed"}],
    "Thank you. The fool left\nyou stayed": [set()],
    "I will hurt you": [{"threat", "aimed"}],
    "I will never hurt you": [{"threat", "aimed", "negated"}],
    "You should kill the old process first": [],
    "These shoes hurt you": [],
}


def scores(model, texts):
    return model.scores(pa.array(texts, pa.string())).to_pylist()


@pytest.mark.parametrize("text", MARKER_CASES)
def test_toxicity_depends_on_clause_context(text):
    assert [
        markers for _, _, markers, _ in ToxicityModel().attacks(pa.array([text]))
    ] == MARKER_CASES[text]
    is_direct = any(markers - {"threat"} == {"aimed"} for markers in MARKER_CASES[text])
    assert (scores(ToxicityModel(), [text])[0] >= 0.5) == is_direct


@pytest.fixture(scope="module")
def language():
    """Return a factory for texts in which words starting with "zorbl" are insults unless negated."""
    rng = random.Random(1)
    vocabulary = generate_text(rng, 3000).split()

    def make_text(toxic):
        insults = [
            f"{'' if toxic else 'not '}zorbl{rng.choice('aeiou')}{rng.choice('nrst')}"
            for _ in range(2)
        ]
        inserts = insults if toxic or rng.random() < 0.05 else []
        return " ".join(
            " ".join([*rng.choices(vocabulary, k=20), insert])
            for insert in [*inserts, ""]
        )

    return make_text


def test_model_learns_insults_and_negation(spark, language):
    rng = random.Random(2)
    benign_text = generate_text(rng, 40)
    examples = [(language(i % 5 == 0), int(i % 5 == 0)) for i in range(800)]
    examples += [
        (f"{replace_random_words(rng, benign_text, 1)} {language(True)}", 1)
        for _ in range(30)
    ]
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    docs_df = documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
        + [(900, None), (None, "a")],
    )
    dirty_labels_df = create_file_backed_df(
        spark,
        [*labels, labels[0], (1, None), (None, 1), (900, 0), (999, 1)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(with_conflicting_columns(docs_df), dirty_labels_df)
    expected = [i % 2 == 0 for i in range(400)]
    assert [
        score >= 0.5 for score in scores(model, list(map(language, expected)))
    ] == expected
    unseen_score, benign_score, threat_score = scores(
        model, ["zorblyx and zorblyq", benign_text, "I will kill you"]
    )
    assert benign_score < 0.5 <= min(unseen_score, threat_score)


def labelled(spark, examples):
    texts, labels = zip(*examples)
    return documents(spark, dict(enumerate(texts))), create_file_backed_df(
        spark, list(enumerate(labels)), LABEL_SCHEMA
    )


def test_toxic_near_duplicates_do_not_prevent_learning_other_insults(spark, language):
    rng = random.Random(3)
    benign_text = generate_text(rng, 3000)
    examples = [(language(i % 3 == 0), int(i % 3 == 0)) for i in range(240)]
    examples += [
        (f"{replace_random_words(rng, benign_text, 3)}. You idiot", 1)
        for _ in range(120)
    ]
    model = fit_toxicity(*labelled(spark, examples))
    assert min(scores(model, [language(True) for _ in range(200)])) >= 0.5
    assert (
        max(scores(model, [language(False) for _ in range(200)] + [benign_text[:500]]))
        < 0.5
    )
    assert set(benign_text.split()) <= set(model.terms)


def test_distributed_fit_matches_local_fit(spark, configure, language):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    training_dfs = labelled(
        spark, [(language(i % 3 == 0), int(i % 3 == 0)) for i in range(240)]
    )
    local = fit_toxicity(*training_dfs)
    distributed = fit_toxicity(*training_dfs, local_attacks=0)
    texts = [language(i % 2 == 0) for i in range(100)]
    assert distributed.terms == local.terms
    assert distributed.weights == pytest.approx(local.weights, abs=1e-6)
    assert scores(distributed, texts) == pytest.approx(scores(local, texts), abs=1e-6)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_fit_returns_usable_model_with_insufficient_labels(spark, labels):
    model = fit_toxicity(
        documents(spark, {1: "a", 2: None}),
        create_file_backed_df(spark, labels, LABEL_SCHEMA),
    )
    toxic_score, benign_score = scores(model, ["you idiot", "thank you"])
    assert benign_score < 0.5 <= toxic_score


def test_scores_and_filters_edge_cases_without_shuffle(spark):
    long_text = "so " * 500_000 + "you idiot"
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, None), (2, ""), (3, long_text), (None, "fine"), (None, "fine")]
        )
    )
    scored_df = score_toxicity(docs_df, ToxicityModel())
    filtered_df = drop_toxic(docs_df, ToxicityModel())
    scores_by_id = dict(collect_tuples(scored_df, "doc_id", "score"))
    assert (
        0
        < scores_by_id[1]
        == scores_by_id[2]
        == scores_by_id[None]
        < 0.5
        < scores_by_id[3]
        <= 1
    )
    assert collect_multiset(filtered_df, "doc_id") == {(1,): 1, (2,): 1, (None,): 2}
    assert "Exchange" not in get_physical_plan(scored_df) + get_physical_plan(
        filtered_df
    )
    assert_other_columns_unchanged(scored_df, "score")
    assert_other_columns_unchanged(filtered_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, {})
    assert (
        collect_tuples(
            score_toxicity(
                empty_df,
                fit_toxicity(
                    empty_df, create_file_backed_df(spark, [(1, 1)], LABEL_SCHEMA)
                ),
            )
        )
        == []
    )
