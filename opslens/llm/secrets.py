"""Find credentials in texts: by three fixed patterns, and by formats learned from what those patterns find.

Strings that the patterns single out serve as labelled credentials. Those that begin
alike, as the tokens of one service do, are a family. Each family's format is inferred
from a bounded sample of them as a probabilistic automaton. Every other long string with
letters and digits is then scored by how likely a format makes it, and reported if it is
as likely as the labelled ones.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from opslens.llm.formats import Format, learn_format
from opslens.llm.texts import Texts, with_text_columns
from opslens.sources.tables import scratch_path

#: Labelled credentials of each kind that a format is learned from at most.
SAMPLE = 1000
#: Shortest string that is scored by its format.
CANDIDATE = 20
#: So many labelled credentials with the same beginning are a family of their own.
FAMILY = 5
KINDS = ("assign", "access", "hex", "format")
MASK = "[secret]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")  # the same runs as those of any length, less the short ones
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % CANDIDATE)
_PREFIX = re.compile(r"[A-Za-z][A-Za-z0-9]{1,9}[_-](?:[a-z]{2,8}[_-])?|[A-Z]{4}")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))
_LONG = np.zeros(256, bool)
_LONG[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = True

Span = tuple[int, str, int, int]  # start, kind, end, start of the credential itself


def worth_reading(some: Texts) -> list[int]:
    """The texts with a keyword or a long unbroken string; no other text can hold a finding."""
    of = set()
    lower = some.data.tobytes().translate(_LOWER)
    for word in _KEYWORDS:
        at = lower.find(word)
        while at >= 0:
            k = int(np.searchsorted(some.offsets, at, "right")) - 1
            of.add(k)
            at = lower.find(word, int(some.offsets[k + 1]))
    breaks = np.concatenate([[-1], np.flatnonzero(~_LONG[some.data]), [len(some.data)]])
    for at in breaks[:-1][np.diff(breaks) > CANDIDATE] + 1:
        end = breaks[np.searchsorted(breaks, at)]
        of.update(range(int(np.searchsorted(some.offsets, at, "right")) - 1, int(np.searchsorted(some.offsets, end, "left"))))
    return sorted(of)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then by kind."""
    found = [(m.start(), "assign", m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    found += [(m.start(), "access", m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), "hex", m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def _mixed(text: str) -> bool:
    return any(c.isdigit() for c in text) and any(c.isalpha() for c in text)


def _outside(start: int, end: int, known: list[Span]) -> list[tuple[int, int]]:
    """What the ``known`` spans leave of a string."""
    left = []
    for a, _, b, _ in known:
        if a < end and start < b:
            left.append((start, a))
            start = max(start, b)
    return [(a, b) for a, b in [*left, (start, end)] if b - a >= CANDIDATE]


def format_spans(text: str, formats: dict[str, Format], known: list[Span]) -> list[Span]:
    """Long strings outside ``known`` spans, or long parts of them, that one of the formats makes as likely as its own credentials."""
    found = []
    for m in _CANDIDATE.finditer(text):
        for start, end in _outside(m.start(), m.end(), known):
            own = text[start:end]
            for f in sorted(formats.values(), key=lambda f: f.prefix, reverse=True) if _mixed(own) else ():  # those with a prefix first
                at = own.find(f.prefix)  # a path or a name can stand before a prefix
                if 0 <= at <= len(own) - CANDIDATE and f.fits(own[at:]):
                    found.append((start + at, "format", end, start + at))
                    break
    return found


_FIELDS = [StructField(n, StringType() if n == "kind" else LongType()) for n in ("kind", "start", "end", "value")]
_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))


def labelled_credentials(df: DataFrame, text: str = "text", sample: int = SAMPLE) -> dict[str, list[str]]:
    """Distinct credentials that the fixed patterns find in any text, ``sample`` of each kind at most, drawn by a hash of their text."""

    def compute(some: Texts) -> list[pa.Array]:
        out: list[list[dict]] = [[] for _ in range(len(some))]
        for k in worth_reading(some):
            whole = some.text(k).decode("utf-8", "replace")
            for _, kind, end, value in pattern_spans(whole):
                if end - value >= CANDIDATE and _mixed(whole[value:end]):
                    out[k].append({"kind": kind, "value": whole[value:end]})
        return [pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))]

    pair = StructType([StructField("kind", StringType()), StructField("value", StringType())])
    found = with_text_columns(df.select(F.col(text).alias("text")), [StructField("found", ArrayType(pair))], compute)
    path = scratch_path(df.sparkSession, "credentials")
    found.select(F.explode("found").alias("x")).select("x.*").distinct().withColumn("at", F.xxhash64("value")).write.parquet(path)
    values = df.sparkSession.read.parquet(path)
    # one of the kinds can be rare: each gets a sample of its own
    return {
        kind: [r["value"] for r in values.where(F.col("kind") == kind).orderBy("at", "value").limit(sample).collect()]
        for kind in KINDS[:3]
    }


def families(values: list[str]) -> dict[str, list[str]]:
    """The credentials by the beginning that they share with enough others; those without one under an empty string."""
    begin = {v: m[0] if (m := _PREFIX.match(v)) else "" for v in values}
    shared = Counter(begin.values())
    found: dict[str, list[str]] = {}
    for value, prefix in begin.items():
        found.setdefault(prefix if shared[prefix] >= FAMILY else "", []).append(value)
    return found


def learn_formats(df: DataFrame, text: str = "text", sample: int = SAMPLE) -> dict[str, Format]:
    """A format for each family of each kind of credential that the texts hold."""
    labelled = labelled_credentials(df, text, sample)
    return {f"{kind} {prefix}".strip(): learn_format(own, prefix) for kind, values in labelled.items() for prefix, own in families(values).items()}


def find_secrets(df: DataFrame, formats: dict[str, Format], text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``secrets``: an array of ``kind``, ``start``, ``end`` and ``value``, by start.

    Positions count characters; ``end`` is exclusive and ``value`` is where the
    credential itself begins, after its name. A NULL or empty text has none.
    Without formats, only the fixed patterns' findings are reported.
    """

    def compute(some: Texts) -> list[pa.Array]:
        out: list[list[dict]] = [[] for _ in range(len(some))]
        for k in worth_reading(some):
            whole = some.text(k).decode("utf-8", "replace")
            known = pattern_spans(whole)
            spans = sorted(known + format_spans(whole, formats, known), key=lambda x: (x[0], KINDS.index(x[1])))
            out[k] = [{"kind": kind, "start": a, "end": b, "value": v} for a, kind, b, v in spans]
        return [pa.array(out, _TYPE)]

    return with_text_columns(df, [StructField("secrets", ArrayType(StructType(_FIELDS)))], compute, text, keep_text)


def mask_secrets(df: DataFrame, text: str = "text", mask: str = MASK) -> DataFrame:
    """``df`` with every credential in its texts replaced by ``mask``; other texts stay as they are, NULL ones too."""
    formats = learn_formats(df, text)

    def compute(some: Texts) -> list[pa.Array]:
        texts = some.batch.column(some.batch.schema.names[-1])
        changed = {}
        for k in worth_reading(some):
            whole = some.text(k).decode("utf-8", "replace")
            known = pattern_spans(whole)
            left, at = [], 0
            for a, b in sorted((value, end) for _, _, end, value in known + format_spans(whole, formats, known)):
                if a >= at:
                    left += [whole[at:a], mask]
                at = max(at, b)
            if left:
                changed[k] = "".join([*left, whole[at:]])
        return [pa.array([changed.get(k, x) for k, x in enumerate(texts.to_pylist())], texts.type) if changed else texts]

    return with_text_columns(df, [StructField(text, StringType())], compute, text).select(*(f"`{c}`" for c in df.columns))
