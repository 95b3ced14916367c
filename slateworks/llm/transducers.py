"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path, and decoding selects the highest-weight path.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from math import exp, log
from operator import itemgetter

Arc = tuple[Hashable, float, Hashable]

_EPSILON = 1e-300


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arcs(state, symbol)`` returns transitions as (output symbol, weight, next state)."""

    start: Hashable
    arcs: Callable[[Hashable, Hashable], Iterable[Arc]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output. State pairs are expanded lazily."""
        arc_cache: dict[tuple, list[Arc]] = {}

        def arcs(state: tuple, symbol: Hashable) -> list[Arc]:
            if (state, symbol) not in arc_cache:
                arc_cache[state, symbol] = [
                    (
                        output_symbol,
                        weight * other_weight,
                        (next_state, other_next_state),
                    )
                    for intermediate_symbol, weight, next_state in self.arcs(
                        state[0], symbol
                    )
                    for output_symbol, other_weight, other_next_state in other.arcs(
                        state[1], intermediate_symbol
                    )
                ]
            return arc_cache[state, symbol]

        return Transducer((self.start, other.start), arcs)

    def best_path(
        self, symbols: Iterable[Hashable]
    ) -> tuple[float, list[Hashable]] | None:
        """Return the weight and output symbols of the Viterbi path, or None if no path consumes the whole input.

        Paths are compared in log space to avoid underflow on long inputs.
        """
        paths = {self.start: (0.0, ())}
        for symbol in symbols:
            prev_paths, paths = paths, {}
            for state, (prev_log_weight, backpointer) in prev_paths.items():
                for output_symbol, weight, next_state in self.arcs(state, symbol):
                    log_weight = prev_log_weight + log(weight or _EPSILON)
                    if next_state not in paths or log_weight > paths[next_state][0]:
                        paths[next_state] = log_weight, (backpointer, output_symbol)
        if not paths:
            return None
        (log_weight, backpointer), output = max(paths.values(), key=itemgetter(0)), []
        while backpointer:
            backpointer, output_symbol = backpointer
            output.append(output_symbol)
        return exp(log_weight), output[::-1]
