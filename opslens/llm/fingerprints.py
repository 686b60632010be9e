"""Fingerprint texts by locally consistent parsing, so that texts sharing long passages have like fingerprints.

A text is cut into short phrases at places that depend only on the few characters
around them. Deterministic coin tossing finds such places: each symbol is relabelled by
the lowest bit in which it differs from the one before, until few labels are left, and
phrases begin where a label is larger than its neighbours'. Phrases get names and are
parsed again in the same way, level by level. A passage therefore has the same inner
phrases wherever it stands.

A fingerprint keeps, of all phrase names from the second level up, the smallest of each
of 64 classes, as four hexadecimal digits each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from opslens.llm.texts import BYTE_VALUES, Texts, mix, span_hashes, with_text_columns

CLASSES = 64
DIGITS = 4
#: Relabellings at each level: 64 bits leave at most 128 labels, then 14, 8 and 6.
TOSSES = 4
#: The first level whose phrases count; below, phrases are too short to tell texts apart.
LOWEST_LEVEL = 2

_DEBRUIJN = 0x03F79D71B4CB0A89
_BIT = np.zeros(64, np.uint8)
for _k in range(64):
    _BIT[((_DEBRUIJN << _k) & (1 << 64) - 1) >> 58] = _k


def _lowest_bit(x: np.ndarray) -> np.ndarray:
    """The place of the lowest bit set in each value."""
    wide = x.astype(np.uint64)
    return _BIT[((wide & (~wide + np.uint64(1))) * np.uint64(_DEBRUIJN)) >> np.uint64(58)]


_LOW8 = np.array([8, *((x & -x).bit_length() - 1 for x in range(1, 256))], np.uint8)


def _toss(labels: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Relabel each symbol by the lowest bit in which it differs from the one before; a text's first one by its own lowest bit."""
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[begins] = ~labels[begins]
    differ = labels ^ before
    at = _LOW8[differ] if labels.dtype == np.uint8 else _lowest_bit(differ)
    return 2 * at + ((labels >> at.astype(labels.dtype)) & labels.dtype.type(1)).astype(np.uint8)


def phrases(symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: the names of all phrases and which of them begin a text.

    ``begins`` holds the places where texts begin; every text has at least one symbol.
    """
    first = np.zeros(len(symbols), bool)
    first[begins] = True
    changes = first.copy()
    changes[1:] |= symbols[1:] != symbols[:-1]
    values = BYTE_VALUES[symbols] if symbols.dtype == np.uint8 else symbols
    if not changes.all():  # a run of equal symbols becomes one symbol
        at = np.flatnonzero(changes)
        run = np.diff(np.append(at, len(symbols))).astype(np.uint64)
        values = np.where(run > 1, mix(values[at] + run), values[at])
        symbols, first = (symbols[at] if symbols.dtype == np.uint8 else values), first[at]
        begins = np.flatnonzero(first)
    labels = symbols
    for _ in range(TOSSES):
        labels = _toss(labels, begins)
    starts = first.copy()
    starts[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    after = np.append(first[1:], True)
    starts &= first | ~after  # a phrase of one symbol at a text's end joins the one before
    at = np.flatnonzero(starts)
    return span_hashes(values, at, np.append(at[1:], len(values))), np.flatnonzero(first[at])


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The fingerprint of each text of a slice; an empty text's has only zeros."""
    sizes = np.diff(offsets)
    filled = np.flatnonzero(sizes)
    least = np.full((len(sizes), CLASSES), (1 << 64) - 1, np.uint64)
    symbols, begins, owner = data, offsets[filled], filled
    level = 0
    while len(owner):
        symbols, begins = phrases(symbols, begins)
        level += 1
        ends = np.append(begins[1:], len(symbols))
        if level >= LOWEST_LEVEL or (ends - begins == 1).any():
            counts = ends - begins
            use = np.repeat((counts == 1) | (level >= LOWEST_LEVEL), counts)
            names = mix(symbols[use])
            cell = np.repeat(owner, counts)[use] * CLASSES + (names >> np.uint64(58)).astype(np.int64)
            np.minimum.at(least.reshape(-1), cell, names & np.uint64((1 << 58) - 1))
        going = ends - begins > 1
        keep = np.repeat(going, ends - begins)
        left = (ends - begins)[going]
        symbols, owner = symbols[keep], owner[going]
        begins = np.cumsum(left) - left
    short = ((mix(least) % np.uint64(0xFFFF)) + np.uint64(1)).astype(">u2")
    short[least == np.uint64((1 << 64) - 1)] = 0
    return [row.tobytes().hex() for row in short]


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint", keep_text: bool = False) -> DataFrame:
    """Add the fingerprint of every whole text; a NULL text has that of an empty one."""

    def compute(some: Texts) -> list[pa.Array]:
        return [pa.array(fingerprints(some.data, some.offsets), pa.string())]

    return with_text_columns(df, [StructField(name, StringType())], compute, text, keep_text)


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts' phrases is shared, from 0 to 1, by their fingerprints; 1 for two empty ones."""
    part = lambda x, k: F.substring(x, k * DIGITS + 1, F.lit(DIGITS))
    classes = F.sequence(F.lit(0), F.lit(CLASSES - 1))
    none = "0" * DIGITS
    used = F.size(F.filter(classes, lambda k: (part(a, k) != none) | (part(b, k) != none)))
    same = F.size(F.filter(classes, lambda k: (part(a, k) == part(b, k)) & (part(a, k) != none)))
    return F.when(a == b, F.lit(1.0)).otherwise(same / used)
