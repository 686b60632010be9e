"""Learn the format of short strings as a probabilistic automaton.

The sample's prefix tree is folded: going outward from the root, a state is merged
into an earlier one whose continuations it matches within a statistical bound, and
kept if none does. What is left says how likely each next kind of character, or
the end, is. A prefix that all strings of a family share is kept letter by letter.
"""

from __future__ import annotations

import math
from collections import deque
from dataclasses import dataclass, field
from itertools import pairwise
from statistics import fmean, pstdev

#: Chance below which two states count as different.
ALPHA = 0.05
#: A string further from the sample's mean than so many standard deviations does not fit.
DEVIATIONS = 3.5
_END = ""
_KINDS = str.maketrans(
    dict.fromkeys("0123456789", "0") | dict.fromkeys("abcdef", "a") | dict.fromkeys("ghijklmnopqrstuvwxyz", "z")
    | dict.fromkeys("ABCDEF", "A") | dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "Z")
)


@dataclass
class Format:
    """``visits[s]``: how often each kind of character, or the end, followed in state ``s``; ``after[s]``: the next states."""

    visits: list[dict[str, int]] = field(default_factory=lambda: [{}])
    after: list[dict[str, int]] = field(default_factory=lambda: [{}])
    least: float = 0.0
    most: float = 0.0
    changes: float = 0.0
    prefix: str = ""

    def _alike(self, a: int, b: int) -> bool:
        """Whether the continuations of two states agree, here and further on."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            x, y = self.visits[a], self.visits[b]
            n, m = sum(x.values()), sum(y.values())
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n**-0.5 + m**-0.5)
            if bound < 1 and any(abs(x.get(k, 0) / n - y.get(k, 0) / m) > bound for k in {*x, *y}):
                return False
            todo += [(self.after[a][k], self.after[b][k]) for k in self.after[b] if k in self.after[a]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a subtree's visits to a state and to those that follow it."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            for k, n in self.visits[tree].items():
                self.visits[into][k] = self.visits[into].get(k, 0) + n
            for k, child in self.after[tree].items():
                if k in self.after[into]:
                    todo.append((self.after[into][k], child))
                else:
                    self.after[into][k] = child

    def likelihood(self, text: str) -> float:
        """Mean log2 chance of each character's kind and of the end; what was never seen counts as one visit in a thousand."""
        if not text.startswith(self.prefix):
            return -math.inf
        text, state, total = text[len(self.prefix) :], 0, 0.0
        for k in [*text.translate(_KINDS), _END]:
            seen = self.visits[state]
            total += math.log2(max(seen.get(k, 0) / max(1, sum(seen.values())), 0.001))
            state = self.after[state].get(k, 0)
        return total / (len(text) + 1)

    def fits(self, text: str) -> bool:
        """Whether a string is as likely as the sample's, and as mixed: names made of words change less between cases and digits."""
        return self.least <= self.likelihood(text) <= self.most and _changes(text[len(self.prefix) :]) >= self.changes


def _changes(text: str) -> float:
    """The share of neighbouring characters of which one is a digit, a small or a capital letter and the other is not."""
    kinds = [(c.isdigit(), c.islower(), c.isupper()) for c in text]
    return sum(a != b for a, b in pairwise(kinds)) / max(1, len(text) - 1)


def learn_format(sample: list[str], prefix: str = "") -> Format:
    """Learn the format of strings that begin with ``prefix``.

    ``least`` and ``most`` lie ``DEVIATIONS`` standard deviations around the mean likelihood of the
    sample, and ``changes`` as far below its mean share of changes between kinds of characters.
    """
    made = Format(prefix=prefix)
    for text in sample:
        state = 0
        for k in text[len(prefix) :].translate(_KINDS):
            made.visits[state][k] = made.visits[state].get(k, 0) + 1
            if k not in made.after[state]:
                made.visits.append({})
                made.after.append({})
                made.after[state][k] = len(made.visits) - 1
            state = made.after[state][k]
        made.visits[state][_END] = made.visits[state].get(_END, 0) + 1
    kept, todo = [0], deque((0, k) for k in sorted(made.after[0]))
    while todo:
        parent, k = todo.popleft()
        state = made.after[parent][k]
        if state in kept:
            continue
        same = next((r for r in kept if made._alike(r, state)), None)
        if same is None:
            kept.append(state)
            todo.extend((state, x) for x in sorted(made.after[state]))
            continue
        made.after[parent][k] = same
        made._fold(same, state)
        todo.extend((r, x) for r in kept for x in sorted(made.after[r]) if made.after[r][x] not in kept)
    number = {state: i for i, state in enumerate(kept)}
    made.visits = [made.visits[s] for s in kept]
    made.after = [{k: number[t] for k, t in made.after[s].items()} for s in kept]
    if sample:
        reached = [made.likelihood(text) for text in sample]
        spread = DEVIATIONS * pstdev(reached) + 1e-9
        made.least, made.most = fmean(reached) - spread, fmean(reached) + spread
        mixed = [_changes(text[len(prefix) :]) for text in sample]
        made.changes = fmean(mixed) - DEVIATIONS * pstdev(mixed) - 1e-9
    return made
