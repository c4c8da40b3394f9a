"""Weighted finite-state transducers that rewrite one symbol at a time.

Weights are multiplied along a path and summed over all paths that accept an input.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

State = Hashable
# The output symbol, the weight and the next state.
Arc = tuple[str, float, State]
# The candidate (symbol, weight) pairs for one word.
WeightedSymbols = Sequence[tuple[str, float]]


class Transducer(NamedTuple):
    """A deterministic transducer, with at most one arc per state and input symbol.

    A path is rejected when there is no arc for its next symbol.
    """

    symbols: Sequence[str]
    start: State
    arcs: dict[tuple[State, str], Arc]
    finals: dict[State, float]


def build_transducer(
    symbols: Sequence[str],
    start: State,
    transition: Callable[[State, str], Arc | None],
    final_weight: Callable[[State], float] = lambda state: 1.0,
) -> Transducer:
    """Build a transducer of the states reachable from `start` via `transition`, numbered from 0."""
    states, state_ids, arcs = [start], {start: 0}, {}
    for state in states:
        for symbol in symbols:
            if arc := transition(state, symbol):
                output, weight, next_state = arc
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[state_ids[state], symbol] = output, weight, state_ids[next_state]
    return Transducer(symbols, 0, arcs, dict(enumerate(map(final_weight, states))))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that applies `second` to the output of `first`."""

    def transition(state: State, symbol: str) -> Arc | None:
        first_arc = first.arcs.get((state[0], symbol))
        second_arc = first_arc and second.arcs.get((state[1], first_arc[0]))
        return second_arc and (
            second_arc[0],
            first_arc[1] * second_arc[1],
            (first_arc[2], second_arc[2]),
        )

    def final_weight(state: State) -> float:
        return first.finals[state[0]] * second.finals[state[1]]

    return build_transducer(
        first.symbols, (first.start, second.start), transition, final_weight
    )


def total_weight(transducer: Transducer, words: Iterable[WeightedSymbols]) -> float:
    """Sum the weights of all paths over `words` in linear time, using the forward algorithm."""
    state_weights = {transducer.start: 1.0}
    for candidates in words:
        next_weights = defaultdict(float)
        for state, state_weight in state_weights.items():
            for symbol, weight in candidates:
                if arc := transducer.arcs.get((state, symbol)):
                    next_weights[arc[2]] += state_weight * weight * arc[1]
        state_weights = next_weights
    return sum(
        weight * transducer.finals[state] for state, weight in state_weights.items()
    )
