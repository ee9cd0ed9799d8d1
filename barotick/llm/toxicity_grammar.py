"""A weighted finite-state grammar of verbal attacks.

A clause is encoded as a string of word classes. Five small transducers are composed into one: two recognise insults
and threats, and three mark an attack as targeted, negated or reported speech. Costs are in the tropical semiring,
and the strength of an attack on the shortest path is ``exp(-cost)``.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import reduce
from itertools import product
from typing import NamedTuple

PLAIN, INSULT, HARM, INTENT, TARGET, NEGATOR, REPORT, QUOTE = SYMBOLS = ".ihwtnrq"
# The strength multiplier for each mark before training.
PRIOR_STRENGTHS = {"threat": 1.5, "aimed": 2.0, "negated": 0.2, "reported": 0.3}
# The maximum number of following words in the scope of a negation or threat cue.
NEGATION_WINDOW = 3

# English cue words and quotation marks, by word class.
CUES = {
    INTENT: "will shall gonna going wanna should i'll we'll i’ll we’ll".split(),
    TARGET: "you your yours yourself yourselves you're you’re u ur him her them".split(),
    NEGATOR: "not never hardly isn't aren't wasn't weren't don't won't isn’t aren’t wasn’t weren’t don’t won’t".split(),
    REPORT: "said says told wrote writes called calls shouted claimed claims quoted reported according".split(),
    QUOTE: '" “ ” „ « »'.split(),
}
# Seed lexicon of English verbs of violence and insults, available without training.
HARM_VERBS = "kill murder hurt stab shoot strangle beat punch burn destroy".split()
SEED_INSULTS = "idiot idiots moron morons imbecile cretin fool jerk bastard asshole scumbag dumbass".split()

# A word class, or an attack represented by its accumulated marks.
Symbol = str | frozenset[str]
Arc = tuple[Hashable, Symbol, float]
_SKIP_COST = 100.0


class Transducer(NamedTuple):
    """A weighted finite-state transducer. ``arcs`` maps a state and input to (next state, output, cost) tuples."""

    starts: tuple[Hashable, ...]
    arcs: Callable[[Hashable, Symbol], Iterable[Arc]]
    is_final: Callable[[Hashable], bool] = lambda state: True


class Attack(NamedTuple):
    """A matched attack. ``number`` is its zero-based index among the clause's insults and verbs of violence."""

    number: int
    marks: frozenset[str]
    strength: float


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` to ``second`` and adds their costs."""

    def get_arcs(state: tuple, symbol: Symbol) -> Iterable[Arc]:
        for first_state, intermediate, first_cost in first.arcs(state[0], symbol):
            for second_state, output, second_cost in second.arcs(
                state[1], intermediate
            ):
                yield (first_state, second_state), output, first_cost + second_cost

    starts = tuple(product(first.starts, second.starts))
    return Transducer(
        starts,
        get_arcs,
        lambda state: first.is_final(state[0]) and second.is_final(state[1]),
    )


def build_insult_transducer() -> Transducer:
    """Build a transducer that emits an attack for each insult."""
    return Transducer(
        (0,),
        lambda state, symbol: [(0, frozenset() if symbol == INSULT else symbol, 0.0)],
    )


def build_threat_transducer(cost: float) -> Transducer:
    """A verb of violence is an attack between an intent and a target, as in "I will hurt you"."""

    def get_arcs(state: tuple[str, int], symbol: Symbol) -> Iterable[Arc]:
        expected_symbol, words_left = state
        if expected_symbol == TARGET:
            if symbol == TARGET:
                yield (HARM, 0), symbol, 0.0
            elif words_left > 1:
                yield (TARGET, words_left - 1), symbol, 0.0
        elif symbol == HARM and words_left:
            yield (TARGET, NEGATION_WINDOW), frozenset({"threat"}), cost
            yield (HARM, words_left - 1), symbol, _SKIP_COST
        else:
            yield (
                HARM,
                NEGATION_WINDOW if symbol == INTENT else max(words_left - 1, 0),
            ), symbol, 0.0

    return Transducer(((HARM, 0),), get_arcs, lambda state: state[0] == HARM)


def build_target_transducer(cost: float) -> Transducer:
    """Build a transducer that marks attacks as ``aimed`` if a target appears anywhere in their clause.

    It is nondeterministic: one path assumes a target and the other assumes none. Only the correct path is accepted.
    """

    def get_arcs(state: str, symbol: Symbol) -> Iterable[Arc]:
        if state != "absent":
            yield ("seen" if symbol == TARGET else state), *_add_mark(
                symbol, "aimed", cost
            )
        elif symbol != TARGET:
            yield state, symbol, 0.0

    return Transducer(("absent", "awaited"), get_arcs, lambda state: state != "awaited")


def build_negation_transducer(cost: float) -> Transducer:
    """Build a transducer that marks attacks shortly after a negator as ``negated``, as in "you are not an idiot"."""

    def get_arcs(words_left: int, symbol: Symbol) -> Iterable[Arc]:
        output = _add_mark(symbol, "negated", cost) if words_left else (symbol, 0.0)
        yield (
            NEGATION_WINDOW if symbol == NEGATOR else max(words_left - 1, 0)
        ), *output

    return Transducer((0,), get_arcs)


def build_reported_speech_transducer(cost: float) -> Transducer:
    """Build a transducer that marks attacks after a reporting verb or inside quotation marks as ``reported``."""
    transitions = {
        ("own", REPORT): "told",
        ("own", QUOTE): "quoted",
        ("quoted", QUOTE): "own",
        ("told", QUOTE): "quoted",
    }

    def get_arcs(state: str, symbol: Symbol) -> Iterable[Arc]:
        output = (
            (symbol, 0.0) if state == "own" else _add_mark(symbol, "reported", cost)
        )
        yield transitions.get((state, symbol), state), *output

    return Transducer(("own",), get_arcs)


class Grammar:
    """All five transducers composed and compiled to a transition table, using the given strength for each mark."""

    def __init__(self, strengths: Mapping[str, float] = PRIOR_STRENGTHS):
        threat_cost, aimed_cost, negated_cost, reported_cost = (
            -math.log(strengths[mark]) for mark in PRIOR_STRENGTHS
        )
        cascade = [
            build_insult_transducer(),
            build_threat_transducer(threat_cost),
            build_target_transducer(aimed_cost),
            build_negation_transducer(negated_cost),
            build_reported_speech_transducer(reported_cost),
        ]
        composed = reduce(compose, cascade)
        states = list(composed.starts)
        self._starts, self._arcs = range(len(states)), []
        for state in states:
            arcs = {symbol: list(composed.arcs(state, symbol)) for symbol in SYMBOLS}
            next_states = dict.fromkeys(
                arc[0] for outgoing in arcs.values() for arc in outgoing
            )
            states += [
                next_state for next_state in next_states if next_state not in states
            ]
            self._arcs.append(
                {
                    symbol: [
                        (states.index(next_state), *rest)
                        for next_state, *rest in arcs[symbol]
                    ]
                    for symbol in arcs
                }
            )
        self._finals = {
            index for index, state in enumerate(states) if composed.is_final(state)
        }

    def attacks(self, clause: str) -> list[Attack]:
        """Return the attacks on the shortest path for a string of word classes, using Viterbi decoding."""
        # Map each state to the lowest cost of reaching it and a linked list of the attacks on that path.
        paths: dict[int, tuple[float, tuple | None]] = {
            state: (0.0, None) for state in self._starts
        }
        match_index = 0
        for symbol in clause:
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for state, (path_cost, head) in paths.items():
                for next_state, output, cost in self._arcs[state][symbol]:
                    if (
                        next_state not in next_paths
                        or path_cost + cost < next_paths[next_state][0]
                    ):
                        is_attack = isinstance(output, frozenset)
                        new_head = (
                            (Attack(match_index, output, math.exp(-cost)), head)
                            if is_attack
                            else head
                        )
                        next_paths[next_state] = (path_cost + cost, new_head)
            paths = next_paths
            match_index += symbol in (INSULT, HARM)
        _, head = min(
            (paths[state] for state in paths if state in self._finals),
            key=lambda path: path[0],
        )
        attacks = []
        while head:
            attack, head = head
            attacks.append(attack)
        return attacks[::-1]


def _add_mark(symbol: Symbol, mark: str, cost: float) -> tuple[Symbol, float]:
    return (symbol | {mark}, cost) if isinstance(symbol, frozenset) else (symbol, 0.0)
