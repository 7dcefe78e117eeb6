"""Small weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path, and the best path is the one with the highest weight.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from operator import itemgetter
from typing import NamedTuple


class Arc(NamedTuple):
    """A weighted transition between two states."""

    source: Hashable
    reads: str
    writes: str
    target: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with arcs indexed by source state and input symbol."""

    starts: frozenset
    finals: frozenset
    arcs: dict[Hashable, dict[str, list[Arc]]]

    @classmethod
    def of(
        cls, starts: Iterable, finals: Iterable, arcs: Iterable[Arc]
    ) -> "Transducer":
        """Build a transducer from a flat list of arcs."""
        index = defaultdict(dict)
        for arc in arcs:
            index[arc.source].setdefault(arc.reads, []).append(arc)
        return cls(frozenset(starts), frozenset(finals), dict(index))

    def leaving(self, state: Hashable, symbol: str) -> list[Arc]:
        """Return the outgoing arcs of ``state`` that consume ``symbol``."""
        return self.arcs.get(state, {}).get(symbol, [])

    def compose(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output. States become pairs."""
        starts = [(left, right) for left in self.starts for right in other.starts]
        seen = set(starts)
        pending = list(starts)
        arcs = []
        while pending:
            left, right = source = pending.pop()
            for first in (
                arc for group in self.arcs.get(left, {}).values() for arc in group
            ):
                for second in other.leaving(right, first.writes):
                    target = (first.target, second.target)
                    weight = first.weight * second.weight
                    arcs.append(Arc(source, first.reads, second.writes, target, weight))
                    if target not in seen:
                        seen.add(target)
                        pending.append(target)
        finals = [(a, b) for a, b in seen if a in self.finals and b in other.finals]
        return Transducer.of(starts, finals, arcs)

    def best_substitutions(
        self, symbols: Sequence[str], substitutes: Mapping[int, str]
    ) -> Iterator[tuple[int, float, Hashable]]:
        """Score each single-position substitution in ``symbols`` in one forward-backward pass.

        Yields the position of each accepted substitution with its best path's weight and end state.
        """
        forward = [dict.fromkeys(self.starts, 1.0)]
        reachable = [set(self.starts)]
        for pos, symbol in enumerate(symbols):
            forward.append({})
            for state, weight in forward[pos].items():
                for arc in self.leaving(state, symbol):
                    best_weight = forward[-1].get(arc.target, 0.0)
                    forward[-1][arc.target] = max(best_weight, weight * arc.weight)
            steps = product(reachable[pos], [symbol, substitutes.get(pos)])
            reachable.append(
                {arc.target for step in steps for arc in self.leaving(*step)}
            )

        def find_best_path(
            state: Hashable, symbol: str, prefix_weight: float = 1.0
        ) -> tuple[float, Hashable]:
            arcs = [
                arc for arc in self.leaving(state, symbol) if arc.target in backward
            ]
            paths = [
                (
                    prefix_weight * arc.weight * backward[arc.target][0],
                    backward[arc.target][1],
                )
                for arc in arcs
            ]
            return max(paths, key=itemgetter(0), default=(0.0, None))

        backward = {state: (1.0, state) for state in self.finals}
        for pos in reversed(range(min(substitutes, default=0), len(symbols))):
            if pos in substitutes:
                paths = [
                    find_best_path(s, substitutes[pos], weight)
                    for s, weight in forward[pos].items()
                ]
                weight, final_state = max(paths, key=itemgetter(0), default=(0.0, None))
                if weight:
                    yield pos, weight, final_state
            backward = {
                state: find_best_path(state, symbols[pos]) for state in reachable[pos]
            }
