"""Run vectorised code over a text column, half a megabyte at a time, and hash its words.

Texts reach Python as Arrow buffers of UTF-8 bytes. Work is done on slices of
bounded size, so memory depends on the longest single text, never on how many
texts a partition holds.

A word is a run of ASCII letters (A-Z read as a-z), digits and non-ASCII
characters; everything else separates words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1000

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for every byte; upper-case ASCII letters share their lower-case letter's.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]


def _power(way: str, n: int) -> np.ndarray:
    """At least ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[way]) < n:
        base = _BASE if way == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return _powers[way]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``; equal spans hash alike wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values))[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(values))[starts])


@dataclass
class Texts:
    """Some rows of a table with the bytes of their texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    batch: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[Texts]:
    """Cut record batches into slices of bounded size; a NULL text has no bytes."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if texts.null_count:
            texts = texts.fill_null("")
        wide = pa.types.is_large_string(texts.type)
        at = np.frombuffer(texts.buffers()[1] or bytes(8), np.int64 if wide else np.int32)
        at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(at, at[first] + size, "right")) - 1
            last = min(max(last, first + 1), first + rows, len(texts))
            yield Texts(batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first])
            first = last


def with_text_columns(
    df: DataFrame,
    fields: list[StructField],
    compute: Callable[[Texts], list[pa.Array]],
    text: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Add columns computed from whole texts; columns of the same names are replaced.

    ``compute`` gets a slice, with all columns of ``df``, the text's last, and returns an
    array for each of ``fields``. The text itself is left out of the result unless ``keep_text`` is set or a field replaces it.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new and (keep_text or f.name.lower() != text.lower())]
    names = [f.name for f in kept]
    whole = "_text"
    while whole in (c.lower() for c in df.columns):
        whole += "_"
    taken = df.select(*(df[f"`{c}`"] for c in df.columns if c.lower() != text.lower()), df[text].alias(whole))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in slices(batches, whole):
            own = {n: some.batch.column(some.batch.schema.get_field_index(n)) for n in some.batch.schema.names}
            arrays = [own[whole if n.lower() == text.lower() else n] for n in names] + compute(some)
            yield pa.RecordBatch.from_arrays(arrays, names=names + [f.name for f in fields])

    return taken.mapInArrow(run, StructType([StructField(f.name, f.dataType) for f in kept] + fields))


@dataclass
class Words:
    """The words of some texts, in order: hashes, first and last byte, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of each run of bytes marked as ``inside``; a run ends where its text does."""
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of all texts of a slice. ``bounds`` has one entry more than there are texts."""
    starts, ends = runs(_WORD[data], offsets)
    found = []
    done = 0
    while done < len(starts):  # a very long text is hashed in parts, each ending with a word
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + 2 * SLICE_BYTES, "right")))
        a, b = starts[done], ends[upto - 1]
        found.append(span_hashes(FOLDED_VALUES[data[a:b]], starts[done:upto] - a, ends[done:upto] - a))
        done = upto
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))
