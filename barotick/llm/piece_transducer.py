"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

The transducer is the closure of a trie of pieces, with a fallback arc for out-of-vocabulary characters. Composing it
with an input gives a lattice, and the encoding is the lattice's shortest path in the tropical semiring.

In a unigram model, a piece's cost is its negated score. BPE scores are merge ranks and cannot be meaningfully summed.
However, a piece sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe,
2023). For BPE, the lattice is therefore also composed with an acceptor of valid pairs before taking the shortest path.

User-defined pieces, such as chat markers, have a negative cost in a unigram model. In a BPE model, their
leftmost-longest matches are kept and all overlapping arcs are removed.
"""

import math
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from barotick.llm.arrays import (
    covered,
    lengths_to_offsets,
    get_parent_indices,
    find_run_offsets,
)
from barotick.llm.piece_model import PieceModel

# These match SentencePiece: the extra cost of an unknown character over the rarest piece, and the bonus
# for each byte of a user-defined piece after the first.
FALLBACK_PENALTY = 10.0
USER_PIECE_BONUS = 0.1
_CODE_POINT_BITS = 21
_BOUNDARY = (1 << _CODE_POINT_BITS) - 1
_PAIR_CACHE_SIZE = 1_048_573


class Trie:
    """A deterministic automaton that maps each of the given strings to its id."""

    def __init__(self, entries: Mapping[str, int]):
        arcs: dict[int, int] = {}
        final_outputs = {}
        for string, entry_id in entries.items():
            state = 0
            for character in string:
                state = arcs.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(arcs) + 1
                )
            final_outputs[state] = entry_id
        self._arcs = pd.Index(list(arcs), dtype=np.int64)
        self._outputs = np.full(len(arcs) + 1, -1)
        self._outputs[list(final_outputs)] = list(final_outputs.values())

    def matches(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every match in the inputs delimited by ``offsets``, shortest first."""
        continuations = np.append(code_points, _BOUNDARY)
        continuations[offsets] = _BOUNDARY
        starts = np.arange(len(code_points))
        keys = code_points
        results = []
        while not results or len(starts):
            length = len(results) + 1
            states = self._arcs.get_indexer(keys) + 1
            active = np.flatnonzero(states)
            starts, states = starts[active], states[active]
            entry_ids = self._outputs[states]
            accepted = np.flatnonzero(entry_ids >= 0)
            results.append(
                (starts[accepted], np.full(len(accepted), length), entry_ids[accepted])
            )
            keys = states << _CODE_POINT_BITS | continuations[starts + length]
        return tuple(map(np.concatenate, zip(*results)))


def select_leftmost_matches(
    starts: np.ndarray, lengths: np.ndarray, preferred: np.ndarray | bool = False
) -> np.ndarray:
    """Return the indices of the leftmost non-overlapping matches, breaking ties by ``preferred``, then longest."""
    order = np.lexsort((-lengths, ~np.broadcast_to(preferred, len(starts)), starts))
    selected, prev_end = [], 0
    for match_index, start, length in zip(
        order.tolist(), starts[order].tolist(), lengths[order].tolist()
    ):
        if start >= prev_end:
            selected.append(match_index)
            prev_end = start + length
    return np.array(selected, np.int64)


class MergeOrderAcceptor:
    """An acceptor whose state is the previous piece and which accepts any piece that can follow it under BPE.

    A pair is valid unless, at some step of building the two pieces from their characters, the symbols at their
    boundary would merge first. There are too many arcs to enumerate, so they are computed lazily.
    """

    def __init__(self, ids: Mapping[str, int], ranks: np.ndarray):
        self._size = len(ranks)
        rank_by_piece = {
            piece: float(ranks[piece_id]) for piece, piece_id in ids.items()
        }
        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: rank
            for piece, rank in rank_by_piece.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_ranks = np.array([*merges.values(), math.inf])

        # For the left and right side of each piece, record the successive boundary symbols and the maximum rank
        # of the merges applied while each one is at the boundary.
        shape = (2, self._size, max(map(len, ids), default=1))
        self._symbols = np.full(shape, -self._size**2)
        self._until = np.full(shape, math.inf, np.float32)
        self.reachable = {}
        for piece, piece_id in ids.items():
            history = list(_trace_merges(piece, rank_by_piece))
            if history[-1][0] == piece:
                self.reachable[piece] = piece_id
                for side in (0, 1):
                    max_ranks: dict[int, float] = {}
                    for step in history:
                        max_ranks[ids[step[side]]] = max(
                            step[2], max_ranks.get(ids[step[side]], -math.inf)
                        )
                    self._symbols[side, piece_id, : len(max_ranks)] = list(max_ranks)
                    self._until[side, piece_id, : len(max_ranks)] = list(
                        max_ranks.values()
                    )

    def accepts(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in which the right piece may follow the left piece."""
        pairs = left_ids * self._size + right_ids
        slots = pairs % _PAIR_CACHE_SIZE
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            entries[misses] = self._remembered[slots[misses]] = pairs[
                misses
            ] << 1 | self._stay_apart(left_ids[misses], right_ids[misses])
        return (entries & 1).astype(bool)

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        is_valid = np.ones(len(left_ids), bool)
        active = np.arange(len(left_ids))
        left_step = right_step = np.zeros_like(active)
        while len(active):
            left = (1, left_ids[active], left_step)
            right = (0, right_ids[active], right_step)
            rank = self._merge_ranks[
                self._merges.get_indexer(
                    self._symbols[left] * self._size + self._symbols[right]
                )
            ]
            left_max_rank = self._until[left]
            right_max_rank = self._until[right]
            # Rank ties are broken in favour of the leftmost merge.
            would_merge = (rank < left_max_rank) & (rank <= right_max_rank)
            is_valid[active[would_merge]] = False
            still_active = ~would_merge & np.isfinite(
                np.minimum(left_max_rank, right_max_rank)
            )
            advance_left = left_max_rank <= right_max_rank
            active = active[still_active]
            left_step = (left_step + advance_left)[still_active]
            right_step = (right_step + ~advance_left)[still_active]
        return is_valid


class PieceTransducer:
    """A weighted transducer over a model's pieces. The fallback arc emits the unknown id."""

    def __init__(self, model: PieceModel):
        self._fallback = model.unknown_id
        self._user_ids = list(model.user_ids.values())
        pieces, self._costs, self._order = model.ids, -np.array(model.scores), None
        if model.by_merges:
            # A character that is itself a user-defined piece is never merged.
            mergeable = {
                piece: piece_id
                for piece, piece_id in pieces.items()
                if model.user_ids.keys().isdisjoint(piece)
            }
            self._order = MergeOrderAcceptor(mergeable, self._costs)
            pieces, self._costs = self._order.reachable, np.ones(len(self._costs))
        self._trie = Trie(pieces | model.user_ids)
        self._costs[self._user_ids] = [
            -USER_PIECE_BONUS * (len(piece.encode()) - 1) for piece in model.user_ids
        ]
        self._costs[self._fallback] = self._costs.max() + FALLBACK_PENALTY

    def shortest_paths(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on each input's shortest path, and the position of each piece's last code point.

        All paths pass through the positions that no arc spans, so the lattices split there into short independent
        segments. Each step relaxes the outgoing arcs at one depth across all segments.
        """
        starts, spans, pieces, max_spans = self._compose(
            code_points, lengths_to_offsets(lengths)
        )
        positions = np.arange(len(code_points))
        segment_ends = (
            np.flatnonzero(
                np.maximum.accumulate(positions + max_spans) == positions + 1
            )
            + 1
        )
        segment_sizes = np.diff(segment_ends, prepend=0)
        segment_ids = get_parent_indices(segment_sizes)
        depths = (positions - (segment_ends - segment_sizes)[segment_ids]).astype(
            np.min_scalar_type(segment_sizes.max())
        )[starts]
        order = np.argsort(depths, kind="stable")
        # A segment of n code points has n + 1 states.
        sources = (positions + segment_ids)[starts[order]]
        spans = spans[order]
        pieces = pieces[order]
        end_states = segment_ends + np.arange(len(segment_ends))

        distance = np.full(end_states[-1] + 1, math.inf)
        distance[end_states - segment_sizes] = 0
        last_piece = np.full(len(distance), self._fallback)
        last_span = np.zeros(len(distance), np.int64)
        for start, end in pairwise(find_run_offsets(depths[order]).tolist()):
            source = sources[start:end]
            span = spans[start:end]
            piece = pieces[start:end]
            target = source + span
            cost = distance[source] + self._costs[piece]
            should_relax = cost < distance[target]
            if self._order:
                should_relax &= self._order.accepts(last_piece[source], piece)
            relaxed = np.flatnonzero(should_relax)
            updated = target[relaxed]
            distance[updated], last_piece[updated], last_span[updated] = (
                cost[relaxed],
                piece[relaxed],
                span[relaxed],
            )

        on_path = np.zeros(len(distance), bool)
        while len(end_states):
            on_path[end_states] = True
            end_states = end_states - last_span[end_states]
            end_states = end_states[last_span[end_states] > 0]
        return last_piece[on_path], np.flatnonzero(on_path[positions + segment_ids + 1])

    def _compose(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of each lattice arc, and the maximum arc length from each position."""
        starts, spans, pieces = self._trie.matches(code_points, offsets)
        unknown = np.flatnonzero(
            np.bincount(starts[spans == 1], minlength=len(code_points)) == 0
        )
        ones = np.ones_like(unknown)
        arcs = (
            np.append(starts, unknown),
            np.append(spans, ones),
            np.append(pieces, ones * self._fallback),
        )
        if self._order and self._user_ids:
            arcs = self._around_user_pieces(*arcs, len(code_points))
        max_spans = np.ones(len(code_points), np.int64)
        np.maximum.at(max_spans, *arcs[:2])
        return *arcs, max_spans

    def _around_user_pieces(
        self, starts: np.ndarray, spans: np.ndarray, pieces: np.ndarray, size: int
    ) -> tuple:
        """Keep the arcs of the leftmost-longest user-defined pieces and drop any other arcs that overlap them."""
        user_arcs = np.flatnonzero(np.isin(pieces, self._user_ids))
        selected = user_arcs[
            select_leftmost_matches(starts[user_arcs], spans[user_arcs])
        ]
        coverage_cumsum = lengths_to_offsets(
            covered(starts[selected], starts[selected] + spans[selected], size)
        )
        keep_mask = coverage_cumsum[starts] == coverage_cumsum[starts + spans]
        keep_mask[selected] = True
        return starts[keep_mask], spans[keep_mask], pieces[keep_mask]


def _trace_merges(
    piece: str, rank_by_piece: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Yield the first symbol, last symbol and next merge rank at each step of encoding ``piece`` in isolation."""
    symbols = list(piece)
    while True:
        ranks = [
            rank_by_piece.get(left + right, math.inf)
            for left, right in pairwise(symbols)
        ]
        min_rank = min(ranks, default=math.inf)
        yield symbols[0], symbols[-1], min_rank
        if min_rank == math.inf:
            return
        index = ranks.index(min_rank)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
