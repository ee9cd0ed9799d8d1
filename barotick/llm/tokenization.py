"""Encode texts as SentencePiece token ids and decode them, without a shuffle."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barotick.llm.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    sum_segments,
)
from barotick.llm.batches import with_columns
from barotick.llm.corpus import with_typed_text
from barotick.llm.piece_model import SPACE_MARKER, PieceModel, read_piece_model
from barotick.llm.piece_transducer import PieceTransducer, Trie, select_leftmost_matches

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_IDS_TYPE = "array<int>"
# Each distinct word is encoded once per batch, so larger batches reduce repeated work.
ENCODE_BATCH_BYTES = 4 * 1024 * 1024
LATTICE_BYTES = 64 * 1024
DECODE_BATCH_IDS = 1024 * 1024


class Normaliser:
    """Applies a model's normalisation as a cascade of finite-state rewrites: character map, then whitespace rules."""

    def __init__(self, model: PieceModel):
        self._squeezes = model.squeezes_spaces
        self.prefix = model.prefix
        protected = (
            {piece.replace(" ", SPACE_MARKER) for piece in model.user_ids}
            if model.character_map
            else set()
        )
        rules = model.character_map | {piece: piece for piece in protected}
        self._sources = Trie({source: rule_id for rule_id, source in enumerate(rules)})
        self._targets = list(rules.values())
        self._is_spared = np.array([source in protected for source in rules])

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts, representing the space marker as a plain space."""
        if self._targets:
            texts = pa.array(map(self._map_characters, texts.to_pylist()), pa.string())
        if self._squeezes:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self.prefix),
        )
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        return pc.utf8_rtrim(texts, " ") if self._squeezes else texts

    def _map_characters(self, text: str) -> str:
        """Replace the leftmost-longest matches, leaving user-defined pieces unchanged."""
        starts, lengths, rule_ids = self._sources.matches(
            _to_code_points(text), np.array([0, len(text)])
        )
        output, cursor = [], 0
        for match in select_leftmost_matches(
            starts, lengths, preferred=self._is_spared[rule_ids]
        ):
            output += text[cursor : starts[match]], self._targets[rule_ids[match]]
            cursor = starts[match] + lengths[match]
        return "".join(output) + text[cursor:]


class Tokenizer:
    """A compiled unigram or BPE model. Its size scales with the vocabulary, not the corpus."""

    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        self._transducer = PieceTransducer(model)
        self._splits_at_spaces = not any(
            " " in piece.lstrip(" ") for piece in model.ids | model.user_ids
        )
        self._unknown = model.unknown_id
        self._byte_ids = np.array(model.byte_ids)
        self._surfaces = pa.array(model.surfaces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, running the transducer once per distinct word in the batch."""
        data, offsets = get_bytes_and_offsets(
            self._normaliser.apply(texts.fill_null(""))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        chunks = iter_batch_slices(
            pc.binary_length(words.dictionary).to_numpy(), LATTICE_BYTES
        )
        encoded = pa.chunked_array(
            [self._transduce(words.dictionary[chunk]) for chunk in chunks],
            pa.list_(pa.int32()),
        )
        ids_by_word = encoded.combine_chunks().take(words.indices)
        counts = sum_segments(
            ids_by_word.value_lengths().to_numpy(),
            np.diff(np.searchsorted(word_offsets, offsets)),
        )
        return to_list_array(ids_by_word.flatten(), counts, nulls=texts.is_null())

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of token ids to text using the inverse transducer, which has a single path."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where((0 <= ids) & (ids < len(self._surfaces)), ids, self._unknown)
        )
        joined = pc.binary_join(
            to_list_array(
                surfaces, pc.list_value_length(sequences).fill_null(0).to_numpy()
            ),
            b"",
        )
        texts = [
            raw.decode(errors="replace").removeprefix(self._normaliser.prefix)
            for raw in joined.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=sequences.is_null().to_numpy(zero_copy_only=False)
        )

    def _transduce(self, words: pa.Array) -> pa.ListArray:
        data = get_bytes_and_offsets(words)[0]
        lengths = pc.utf8_length(words).to_numpy()
        ids, last_char_indices = self._transducer.shortest_paths(
            _to_code_points(data.tobytes().decode()), lengths
        )
        token_offsets = np.searchsorted(last_char_indices, lengths_to_offsets(lengths))
        unk_indices = np.flatnonzero(ids == self._unknown)
        repeats = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
            repeats[unk_indices] = np.diff(char_offsets)[last_char_indices[unk_indices]]
            fallback_bytes = data[
                concat_ranges(
                    char_offsets[last_char_indices[unk_indices]], repeats[unk_indices]
                )
            ]
            ids = np.repeat(ids, repeats)
            ids[ids == self._unknown] = self._byte_ids[fallback_bytes]
        else:
            # Without byte fallback, consecutive unknown characters collapse into one unknown token.
            repeats[unk_indices] = (ids[unk_indices - 1] != self._unknown) | np.isin(
                unk_indices, token_offsets
            )
            ids = np.repeat(ids, repeats)
        return to_list_array(
            ids.astype(np.int32), sum_segments(repeats, np.diff(token_offsets))
        )


def load_tokenizer(model_path: str | None = None) -> Tokenizer:
    """Load and compile a local model file, defaulting to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    return _compile_tokenizer(
        Path(model_path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()
    )


def encode_texts(
    documents: DataFrame, tokenizer: Tokenizer, output: str = "token_ids"
) -> DataFrame:
    """Add the token ids of each row's ``text``, matching the SentencePiece library, without BOS or EOS tokens.

    Null text yields null and empty text an empty array. Long texts are not truncated, and strings such as ``</s>`` are
    treated as ordinary text. Rows are encoded independently, including duplicates, and empty input yields empty output.
    Input columns are preserved, except that an existing ``output`` column is replaced.
    """
    return with_columns(
        with_typed_text(documents),
        "text",
        lambda texts: [tokenizer.encode(texts)],
        f"`{output}` {TOKEN_IDS_TYPE}",
        ENCODE_BATCH_BYTES,
    )


def encode_and_verify(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode like ``encode_texts`` and, in the same pass, add ``round_trip``: whether the ids decode to the input."""

    def encode_and_verify_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = tokenizer.encode(texts)
        return ids, pc.equal(tokenizer.decode(ids), texts).fill_null(True)

    schema = f"token_ids {TOKEN_IDS_TYPE}, round_trip boolean"
    return with_columns(
        with_typed_text(documents),
        "text",
        encode_and_verify_batch,
        schema,
        ENCODE_BATCH_BYTES,
    )


def decode_ids(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Add the normalised text decoded from each row's token ids.

    A null list yields null, and control ids are skipped. Null or out-of-vocabulary ids decode as the unknown piece,
    and invalid UTF-8 bytes as U+FFFD. Rows and other columns are handled as in ``encode_texts``.
    """
    return with_columns(
        df,
        ids_col,
        lambda sequences: [tokenizer.decode(sequences)],
        f"`{output}` string",
        DECODE_BATCH_IDS,
    )


@lru_cache(maxsize=2)
def _compile_tokenizer(serialized_model: bytes) -> Tokenizer:
    return Tokenizer(read_piece_model(serialized_model))


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
