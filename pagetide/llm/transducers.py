"""Weighted finite-state transducers (WFSTs) for scoring abusive clauses.

A clause is a sequence of word classes terminated by ``END``. Five small transducers each rewrite the sequence and
scale the weights of its attacks (abuse and threats). They are composed once into a single transition table. An
attack's weight is the product of the transducers' weights, and a clause's weight is the sum over its attacks:

    that idiot                    1.0     insult
    you are an idiot              3.0     targeted insult
    you are not an idiot          0.3     targeted insult, negated
    she said you are an idiot     0.75    targeted insult in reported speech
    I will hurt you               4.0     targeted violence with intent
    kill the process              0.0     violence without a target
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce
from itertools import accumulate

import numpy as np

# After this many consecutive neutral words, additional ones do not change any transducer's state.
MAX_GAP = 4


class Symbol(IntEnum):
    """Transducer alphabet: word classes, the clause terminator, and attack tags emitted for downstream transducers."""

    WORD = 0
    INSULT = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    END = auto()
    ABUSE = auto()
    THREAT = auto()


Arc = tuple[Hashable, Symbol, float]
# A deterministic transducer maps a state and an input to ``(next state, output, weight)``. The initial state is None.
Transducer = Callable[[Hashable, Symbol], Arc]

_ATTACK_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)


def insults(seen: int | None, symbol: Symbol) -> Arc:
    """Tag insults as abuse, down-weighting those after the fourth in a clause to limit the effect of repetition."""
    if symbol == Symbol.INSULT:
        return min((seen or 0) + 1, 4), Symbol.ABUSE, 0.1 if seen == 4 else 1.0
    return None if symbol == Symbol.END else seen, symbol, 1.0


def threats(state: tuple[Symbol, int, float] | None, symbol: Symbol) -> Arc:
    """Tag ``[INTENT] VIOLENCE TARGET`` as a threat, allowing short gaps. Intent multiplies the weight by four."""
    expected, words_left, weight = state or (None, 0, 1.0)
    if symbol == Symbol.INTENT:
        return (Symbol.VIOLENCE, 3, 4.0), symbol, 1.0
    if symbol == Symbol.VIOLENCE:
        return (Symbol.TARGET, 3, weight), symbol, 1.0
    if symbol == expected:
        return None, Symbol.THREAT, weight
    return (
        (
            (expected, words_left - 1, weight)
            if words_left > 1 and symbol != Symbol.END
            else None
        ),
        symbol,
        1.0,
    )


def make_scope_transducer(
    trigger: Symbol, window: int | None, affected: Iterable[Symbol], factor: float
) -> Transducer:
    """Build a transducer that scales ``affected`` attacks by ``factor`` within ``window`` words after ``trigger``.

    If ``window`` is None, the scope extends to the end of the clause.
    """

    def transition(words_left: int | None, symbol: Symbol) -> Arc:
        if symbol == trigger:
            return window or 1, symbol, 1.0
        if not words_left or symbol == Symbol.END:
            return None, symbol, 1.0
        return (
            words_left - bool(window) or None,
            symbol,
            factor if symbol in affected else 1.0,
        )

    return transition


targets = make_scope_transducer(Symbol.TARGET, MAX_GAP, [Symbol.ABUSE], 3.0)
negations = make_scope_transducer(Symbol.NEGATION, MAX_GAP, _ATTACK_SYMBOLS, 0.1)
reported_speech = make_scope_transducer(Symbol.REPORT, None, _ATTACK_SYMBOLS, 0.25)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` to ``second``. States are pairs and weights multiply."""

    def transition(state: tuple | None, symbol: Symbol) -> Arc:
        left, right = state or (None, None)
        left, intermediate, left_weight = first(left, symbol)
        right, output, right_weight = second(right, intermediate)
        return (
            (left, right) if left or right else None,
            output,
            left_weight * right_weight,
        )

    return transition


@dataclass(frozen=True)
class Grammar:
    """A composed transducer stored as next-state and attack-weight tables, indexed by state and symbol."""

    next_states: list[list[int]]
    attack_weights: np.ndarray

    @classmethod
    def compile(
        cls,
        parts: Iterable[Transducer] = (
            insults,
            threats,
            targets,
            negations,
            reported_speech,
        ),
    ) -> Grammar:
        """Compose ``parts`` from left to right and build the tables for all reachable states."""
        transducer = reduce(compose, parts)
        states = [None]
        state_ids = {None: 0}
        next_states = []
        weights = []
        for state in states:
            arcs = [transducer(state, symbol) for symbol in Symbol]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            next_states.append([state_ids[next_state] for next_state, _, _ in arcs])
            weights.append(
                [weight * (output in _ATTACK_SYMBOLS) for _, output, weight in arcs]
            )
        return cls(next_states, np.array(weights))

    def weigh(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of each clause in a sequence of complete clauses."""
        states = accumulate(
            symbols.tolist(),
            lambda state, symbol: self.next_states[state][symbol],
            initial=0,
        )
        weights = self.attack_weights[
            np.fromiter(states, np.intp, len(symbols)), symbols
        ]
        is_end = symbols == Symbol.END
        return np.bincount(np.cumsum(is_end) - is_end, weights)
