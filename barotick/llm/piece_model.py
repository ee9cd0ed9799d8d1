"""Parse a SentencePiece model file into plain Python values, so tasks can use it without the SentencePiece library."""

from dataclasses import dataclass

from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_Piece = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary and its normalisation rules. Pieces and ``surfaces`` use a plain space for ``SPACE_MARKER``."""

    ids: dict[str, int]
    user_ids: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    by_merges: bool
    character_map: dict[str, str]
    squeezes_spaces: bool
    prefix: str


def read_piece_model(serialized: bytes) -> PieceModel:
    """Parse a serialized unigram or BPE model. Raises ``ValueError`` if it uses unsupported features."""
    model = ModelProto.FromString(serialized)
    _validate_supported_features(model)
    vocab = [
        (piece.type, piece.piece.replace(SPACE_MARKER, " ")) for piece in model.pieces
    ]
    ids = {
        text: piece_id
        for piece_id, (kind, text) in enumerate(vocab)
        if kind == _Piece.NORMAL
    }
    user_ids = {
        text: piece_id
        for piece_id, (kind, text) in enumerate(vocab)
        if kind == _Piece.USER_DEFINED
    }
    byte_ids = {
        int(text[1:-1], 16): piece_id
        for piece_id, (kind, text) in enumerate(vocab)
        if kind == _Piece.BYTE
    }
    unknown_id = [kind for kind, _ in vocab].index(_Piece.UNKNOWN)

    surfaces = {piece_id: text.encode() for text, piece_id in (ids | user_ids).items()}
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
    surfaces[unknown_id] = model.trainer_spec.unk_surface.encode()
    normalizer_spec = model.normalizer_spec
    rules = (
        SentencePieceNormalizer(model_proto=serialized).decompile()
        if normalizer_spec.precompiled_charsmap
        else []
    )
    return PieceModel(
        ids=ids,
        user_ids=user_ids,
        scores=[piece.score for piece in model.pieces],
        surfaces=[surfaces.get(piece_id, b"") for piece_id in range(len(vocab))],
        byte_ids=[byte_ids[byte] for byte in sorted(byte_ids)],
        unknown_id=unknown_id,
        by_merges=model.trainer_spec.model_type == TrainerSpec.BPE,
        character_map=dict(rules),
        squeezes_spaces=normalizer_spec.remove_extra_whitespaces,
        prefix=" " * normalizer_spec.add_dummy_prefix,
    )


def _validate_supported_features(model: ModelProto) -> None:
    unsupported = {
        "a word or character model": model.trainer_spec.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "unused pieces": any(piece.type == _Piece.UNUSED for piece in model.pieces),
        "white space as a suffix": model.trainer_spec.treat_whitespace_as_suffix,
        "unescaped white space": not model.normalizer_spec.escape_whitespaces,
        "a denormaliser": model.denormalizer_spec.precompiled_charsmap,
    }
    if detected := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"cannot compile {' or '.join(detected)}")
