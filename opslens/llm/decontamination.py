"""Find and remove passages of test items in training texts with a generalised suffix automaton.

All items' word sequences go into one automaton. Training words stream through it
while it tracks the longest run of words, ending here, that some item holds. Runs
of at least ``window`` words are leaks; a whole item shorter than that is one too.

Only words, and pairs of neighbours, that items hold can take part in a leak.
Stretches without them are passed over before the automaton is asked, which
changes no result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from opslens.llm.texts import Texts, Words, with_text_columns, words
from opslens.sources.tables import scratch_path

WINDOW = 10
#: Items with more characters than this in all are spread over several automata, scanned one after another.
ITEM_CHARS = 4_000_000
#: A document is dropped if leaks cover more than this share of its words.
MOST_COVERED = 0.5


@dataclass
class Automaton:
    """Every run of words that an item holds leads from state 0 to a state; a run with no next word is followed by its longest known end."""

    window: int
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    holders: dict[int, set] = field(default_factory=dict)  # by the state of a window: the items with it
    short: dict[int, set] = field(default_factory=dict)  # by the state of a whole item below the window
    shortest: int = 0
    vocabulary: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, word: int) -> int:
        """Make the state after ``p`` and ``word`` stand for no run longer than ``p``'s and that word."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        own = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = own
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = own
            p = self.link[p]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest run known after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        after = self.next[state].get(word)
        return (0, 0) if after is None else (after, length + 1)

    def window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a longer run."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state


def build(items: list[tuple[str, str]], window: int = WINDOW) -> Automaton:
    """Build the automaton of ``(item id, text)`` pairs; items without words are left out."""
    made = Automaton(window)
    texts = [text.encode() for _, text in items]
    found = words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    made.vocabulary, ids = np.unique(found.hashes, return_inverse=True)
    sequences = [(name, ids[a:b].tolist()) for (name, _), a, b in zip(items, found.bounds, found.bounds[1:], strict=False) if b > a]
    for _, sequence in sequences:
        last = 0
        for word in sequence:
            last = made._extend(last, word)
    pairs: set[int] = set()
    for name, sequence in sequences:
        state = length = 0
        pairs.update(a * len(made.vocabulary) + b for a, b in zip(sequence, sequence[1:], strict=False))
        for word in sequence:
            state, length = made.step(state, length, word)
            if length >= window:
                made.holders.setdefault(made.window_state(state), set()).add(name)
        if len(sequence) < window:
            made.short.setdefault(state, set()).add(name)
    made.pairs = np.array(sorted(pairs), np.int64)
    made.shortest = min([window, *(len(s) for _, s in sequences)])
    return made


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each value's place in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1, np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def leaks(ids: np.ndarray, bounds: np.ndarray, automaton: Automaton) -> dict[int, tuple[list[tuple[int, int]], set]]:
    """By text: the merged spans of words that leaks cover, counted over the slice, and the items with a leak."""
    known = ids >= 0
    joined = np.zeros(len(ids), bool)  # with the word before, in the same text
    joined[1:] = known[1:] & known[:-1]
    joined[bounds[(bounds < len(ids))]] = False
    at = np.flatnonzero(joined)
    joined[at] = _among(ids[at - 1] * len(automaton.vocabulary) + ids[at], automaton.pairs) >= 0
    first = np.flatnonzero(known & ~joined)
    last = np.flatnonzero(known & ~np.append(joined[1:], False)) + 1
    long = last - first >= automaton.shortest
    result: dict[int, tuple[list[tuple[int, int]], set]] = {}
    for a, b in zip(first[long].tolist(), last[long].tolist(), strict=True):
        spans, items = result.setdefault(int(np.searchsorted(bounds, a, "right")) - 1, ([], set()))
        state = length = 0
        for i, word in enumerate(ids[a:b].tolist(), a + 1):
            state, length = automaton.step(state, length, word)
            hit = 0
            if length >= automaton.window:
                hit = length
                items |= automaton.holders[automaton.window_state(state)]
            end = state if automaton.short else 0
            while end > 0:
                if end in automaton.short and automaton.length[end] <= length:
                    hit = max(hit, automaton.length[end])
                    items |= automaton.short[end]
                end = automaton.link[end]
            if hit:
                begin = i - hit
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, i))
    return {k: v for k, v in result.items() if v[0]}


_FOUND = [
    StructField("leak_words", LongType()),
    StructField("leak_spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
    StructField("leak_items", ArrayType(StringType())),
]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_leaks(
    df: DataFrame,
    items: DataFrame,
    item_id: str = "item_id",
    text: str = "text",
    window: int = WINDOW,
    cut: bool = False,
    item_chars: int = ITEM_CHARS,
) -> DataFrame:
    """Add ``leak_words`` (words of the text), ``leak_spans`` (in words from 0, end exclusive) and ``leak_items`` (sorted).

    With ``cut``, the text is kept, without its leaks. A NULL text has no words. Items with a NULL ID are reported as an empty text;
    items without words match nothing. Items are read to the driver one bounded
    part at a time, ``item_chars`` characters or so each; with more than one part,
    the texts are written and read between them.
    """
    spark = df.sparkSession
    rows = items.where(F.col("text").isNotNull()).select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), "text")
    parts = max(1, math.ceil((rows.agg(F.sum(F.length("text"))).first()[0] or 0) / item_chars))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
    for k in range(parts):
        automaton = build([tuple(r) for r in rows.where(part == k).distinct().collect()], window)
        last = k == parts - 1
        fields = [*_FOUND, StructField(text, StringType())] if cut and last else _FOUND
        df = with_text_columns(df, fields, _scanner(spark.sparkContext.broadcast(automaton), k > 0, cut and last), text, not last)
        if not last:
            df.write.parquet(path := scratch_path(spark, "leaks"))
            df = spark.read.parquet(path)
    return df


def _without(some: Texts, found: Words, spans: list[list[tuple[int, int]]]) -> pa.Array:
    """The texts of a slice without the given spans of their words."""
    texts = some.batch.column(some.batch.schema.names[-1])
    if not any(spans):
        return texts
    out = texts.to_pylist()
    for k, own in enumerate(spans):
        if own:
            whole, at, left = some.text(k), 0, []
            for a, b in own:
                first, last = int(found.bounds[k]) + a, int(found.bounds[k]) + b - 1
                left.append(whole[at : found.starts[first] - some.offsets[k]])
                at = int(found.ends[last] - some.offsets[k])
            out[k] = b"".join([*left, whole[at:]]).decode()
    return pa.array(out, texts.type)


def _scanner(sent, again: bool, cut: bool):
    def compute(some: Texts) -> list[pa.Array]:
        automaton = sent.value
        found = words(some.data, some.offsets)
        hits = leaks(_among(found.hashes, automaton.vocabulary), found.bounds, automaton)
        spans, items = [[] for _ in range(len(some))], [[] for _ in range(len(some))]
        for k, (own, names) in hits.items():
            spans[k] = [(a - int(found.bounds[k]), b - int(found.bounds[k])) for a, b in own]
            items[k] = sorted(names)
        if again:  # what earlier parts of the items gave
            for k, (before, names) in enumerate(zip(some.batch["leak_spans"].to_pylist(), some.batch["leak_items"].to_pylist(), strict=True)):
                spans[k] = _merged(spans[k] + [(x["start"], x["end"]) for x in before])
                items[k] = sorted({*items[k], *names})
        as_structs = [[{"start": a, "end": b} for a, b in own] for own in spans]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        arrays = [pa.array(np.diff(found.bounds)), pa.array(as_structs, kind), pa.array(items, pa.list_(pa.string()))]
        return [*arrays, _without(some, found, spans)] if cut else arrays

    return compute


def covered_words(spans: str = "leak_spans"):
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def remove_leaks(df: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, most_covered: float = MOST_COVERED) -> DataFrame:
    """``df`` with every leak cut out of its text; rows that leaks cover by more than ``most_covered`` of their words are dropped.

    Texts without a leak stay as they are, NULL ones too. Columns are those of ``df``.
    """
    found = find_leaks(df, items, text=text, window=window, cut=True)
    return found.where(covered_words() <= most_covered * F.col("leak_words")).select(*(f"`{c}`" for c in df.columns))
