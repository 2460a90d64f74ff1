"""Probabilistic automata inferred from example strings.

Examples are laid out as a prefix tree with counts.  Two states merge when their
ending and branching frequencies, and those of all states below them, agree within
a Hoeffding bound.  What remains is a small automaton that generalises over the
examples and gives every string a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


class Automaton:
    """Counts of a prefix tree or of the automaton made from it; state 0 starts."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.passed: list[dict[str, int]] = [{}]
        self.ended = [0]
        self.seen = [0]

    def add(self, word: str) -> None:
        """Count one example."""
        at = 0
        for c in word:
            self.seen[at] += 1
            self.passed[at][c] = self.passed[at].get(c, 0) + 1
            if c not in self.next[at]:
                self.next[at][c] = len(self.next)
                self.next.append({})
                self.passed.append({})
                self.ended.append(0)
                self.seen.append(0)
            at = self.next[at][c]
        self.seen[at] += 1
        self.ended[at] += 1

    def _alike(self, a: int, b: int, confidence: float) -> bool:
        """Whether two states and everything below them have compatible frequencies."""
        width = math.sqrt(0.5 * math.log(2 / confidence))
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            bound = width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for c in self.passed[a].keys() | self.passed[b].keys():
                if abs(self.passed[a].get(c, 0) / n - self.passed[b].get(c, 0) / m) > bound:
                    return False
                if c in self.next[a] and c in self.next[b]:
                    pairs.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of ``state`` and the tree below it to ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.seen[into] += self.seen[state]
            self.ended[into] += self.ended[state]
            for c, n in self.passed[state].items():
                self.passed[into][c] = self.passed[into].get(c, 0) + n
                if c in self.next[into]:
                    pairs.append((self.next[into][c], self.next[state][c]))
                else:
                    self.next[into][c] = self.next[state][c]

    def merge(self, confidence: float) -> None:
        """Merge compatible states, from the start outwards."""
        kept = [0]
        while edges := [(s, c, t) for s in kept for c, t in self.next[s].items() if t not in kept]:
            source, symbol, state = max(edges, key=lambda e: (self.seen[e[2]], -e[2]))
            same = next((k for k in kept if self._alike(k, state, confidence)), None)
            if same is None:
                kept.append(state)
            else:
                self.next[source][symbol] = same
                self._fold(same, state)

    def log_likelihood(self, word: str, symbols: int) -> float:
        """Natural logarithm of the word's probability, with add-one-half counts for the unseen."""
        at, total = 0, 0.0
        for c in [*word, None]:
            n = self.seen[at] if at is not None else 0
            count = 0 if at is None else self.ended[at] if c is None else self.passed[at].get(c, 0)
            total += math.log((count + 0.5) / (n + 0.5 * (symbols + 1)))
            at = None if at is None or c is None else self.next[at].get(c)
        return total


def infer(examples: Iterable[str], confidence: float = 0.01) -> Automaton:
    """The automaton of the examples; a smaller ``confidence`` merges more states."""
    out = Automaton()
    for word in examples:
        out.add(word)
    out.merge(confidence)
    return out
