"""Tests for the transducer-based tokenizer: parity with SentencePiece and encode/decode round trips."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barotick.llm.piece_model import read_piece_model
from barotick.llm.tokenization import (
    MODEL_FILE,
    Tokenizer,
    decode_ids,
    encode_texts,
    load_tokenizer,
)
from tests.builders import collect_multiset, create_df, collect_tuples
from tests.llm.builders import (
    assert_other_columns_unchanged,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

TEXTS = st.lists(
    st.text(max_size=40) | st.text("aaethrs   ▁\n.=-0é漢😀", max_size=80),
    min_size=1,
    max_size=20,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    )


def build_random_model(rng, model_type):
    """Build a random model over a small alphabet. BPE ranks have ties and arbitrary order to exercise all merge cases."""
    model = ModelProto()
    model.trainer_spec.model_type = model_type
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multi_char_pieces = {
        "".join(rng.choices("aabc▁", k=rng.randrange(2, 6))) for _ in range(120)
    }
    for piece in sorted({*"abc▁", *multi_char_pieces}):
        score = (
            rng.randrange(12) if model_type == TrainerSpec.BPE else rng.uniform(1, 9)
        )
        model.pieces.add(piece=piece, score=-score)
    return model


def with_character_map(model):
    serialized_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_normalizer_spec()
    model.normalizer_spec.precompiled_charsmap = (
        type(model.normalizer_spec).FromString(serialized_spec).precompiled_charsmap
    )
    return model


def encode_with_both_tokenizers(model, texts):
    serialized_model = model.SerializeToString()
    actual = (
        Tokenizer(read_piece_model(serialized_model))
        .encode(pa.array(texts))
        .to_pylist()
    )
    return actual, SentencePieceProcessor(model_proto=serialized_model).encode(texts)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(library, texts):
    token_ids = load_tokenizer().encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert load_tokenizer().decode(token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize("seed", range(10))
def test_bpe_matches_sentencepiece_for_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaabbc  ▁?", k=rng.randrange(40))) for _ in range(300)
    ]
    actual, expected = encode_with_both_tokenizers(
        build_random_model(rng, TrainerSpec.BPE), texts
    )
    assert actual == expected


@pytest.mark.parametrize("seed", range(5))
def test_unigram_model_selects_most_likely_segmentation(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aaabbc  ?", k=rng.randrange(40))) for _ in range(300)]
    actual, expected = encode_with_both_tokenizers(
        build_random_model(rng, TrainerSpec.UNIGRAM), texts
    )
    # Ignore order because permutations of the same pieces have equal likelihood.
    assert list(map(sorted, actual)) == list(map(sorted, expected))


def test_applies_character_map_before_encoding():
    model = with_character_map(build_random_model(random.Random(0), TrainerSpec.BPE))
    actual, expected = encode_with_both_tokenizers(
        model, ["ＡＢ\u3000c", " a\t\nB ", "a\u0301b ﬁ ㏄", "\u200b", "", "c\x01a"]
    )
    assert actual == expected


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("model_type", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_user_defined_pieces_are_neither_split_nor_normalised(model_type, seed):
    rng = random.Random(seed)
    model = build_random_model(rng, model_type)
    user_defined_pieces = ["<T>", "<T>a", "a<", "\n", "\n\n", "▁É", "Éa", "cabcab"]
    for piece in user_defined_pieces:
        model.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    fragments = [*"aaabbc  <T>É\u0301", *user_defined_pieces[:5], "cab"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    actual, expected = encode_with_both_tokenizers(
        with_character_map(model) if seed == 0 else model, texts
    )
    to_comparable = list if model_type == TrainerSpec.BPE else sorted
    assert list(map(to_comparable, actual)) == list(map(to_comparable, expected))
    tokenizer = Tokenizer(read_piece_model(model.SerializeToString()))
    assert tokenizer.decode(tokenizer.encode(pa.array(["a <T>\n\nb"]))).to_pylist() == [
        "a <T>\n\nb"
    ]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="word or character model"):
        read_piece_model(
            build_random_model(random.Random(0), TrainerSpec.WORD).SerializeToString()
        )


def test_edge_cases_round_trip_without_shuffle(spark, library):
    texts = [
        None,
        "",
        " ",
        "</s><unk>",
        "twice",
        "twice",
        "a" * 100_000,
        " " * 5000,
        generate_text(random.Random(1), 200_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    result_df = decode_ids(
        encode_texts(docs_df, load_tokenizer()), load_tokenizer(), output="decoded"
    )
    assert "Exchange" not in get_physical_plan(result_df)
    actual = collect_tuples(result_df, "text", "token_ids", "decoded")
    assert len(actual) == len(texts)
    assert all(
        decoded == text
        and token_ids == (None if text is None else library.encode(text))
        for text, token_ids, decoded in actual
    )
    assert_other_columns_unchanged(result_df, "token_ids")


def test_decodes_control_tokens_partial_utf8_and_invalid_ids(spark, library):
    lead_byte_id = library.piece_to_id("<0xE6>")
    word_id = library.piece_to_id("▁word")
    cases = [
        ([1, word_id, 2], "word"),
        ([word_id, lead_byte_id], "word\ufffd"),
        ([word_id, None, -1], "word ⁇  ⁇ "),
    ]
    cases_df = create_df(spark, cases, "token_ids array<int>, expected string")
    assert collect_multiset(
        decode_ids(cases_df, load_tokenizer()), "text", "expected"
    ) == {(text, text): 1 for _, text in cases}


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(encode_texts(documents(spark, {}), load_tokenizer())) == []
