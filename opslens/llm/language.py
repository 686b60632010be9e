"""Identify a text's language by rank-order profiles of its most frequent character n-grams.

A language's profile lists its most frequent n-grams (one to three characters,
words padded by a blank) in order of frequency. A text is given to the language
whose profile has the text's own most frequent n-grams at the nearest ranks: each
n-gram adds the distance between its two ranks, or the profile's size where the
profile lacks it.

N-grams are kept as hashes of ``GRAM_BITS`` bits, so counts have a fixed size
however large the corpus is, and any script works alike.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from opslens.llm.texts import Texts, slices, with_text_columns

GRAM_BITS = 18
PROFILE_SIZE = 400
#: Counts of so many languages are held at once in a task before they are handed on.
LANGUAGES_HELD = 32
UNDETERMINED = "und"


@functools.cache
def _lower_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    letters = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (x := chr(c)).isalpha():
            letters[c] = ord(low) if len(low := x.lower()) == 1 else c
    return letters


def grams(some: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed n-grams of a slice of texts, the text each belongs to, and which texts have a letter."""
    points = np.frombuffer(some.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    leading = np.zeros(len(some.data) + 1, np.int64)
    np.cumsum((some.data & 0xC0) != 0x80, out=leading[1:])
    of = np.repeat(np.arange(len(some), dtype=np.int32), np.diff(leading[some.offsets]))
    letters = _lower_letters()[points[: len(of)]]
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0  # the first separator after a word stays as its blank
    x, of = letters[kept], of[kept]
    spread = (x * np.uint32(0x9E3779B1)) ^ (x >> np.uint32(7))
    found, owner = [], []
    for n in (1, 2, 3):
        m = max(0, len(x) - n + 1)
        gram = spread[:m] * np.uint32(2 * n + 1)
        for k in range(1, n):
            gram = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B) + spread[k : k + m]
        gram = (gram * np.uint32(0xC2B2AE35)) >> np.uint32(32 - GRAM_BITS)
        real = (of[:m] == of[n - 1 : n - 1 + m]) & (x[n // 2 : n // 2 + m] > 0)
        found.append(gram[real])
        owner.append(of[:m][real])
    return np.concatenate(found), np.concatenate(owner), np.bincount(of[x > 0], minlength=len(some)) > 0


def gram_counts(labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, gram, n)``: how often each hashed n-gram occurs in all texts of each language."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())

    def run(batches):
        held: dict[str, np.ndarray] = {}

        def handed_on():
            for name, counts in held.items():
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(counts[at], pa.int64())],
                    names=["lang", "gram", "n"],
                )
            held.clear()

        for some in slices(batches, "text"):
            gram, owner, _ = grams(some)
            names = some.batch.column("lang").to_pylist()
            known = {name: k for k, name in enumerate(dict.fromkeys(names))}
            spoken = np.array([known[name] for name in names])[owner]
            for name, k in known.items():
                counts = np.bincount(gram[spoken == k], minlength=1 << GRAM_BITS)
                held[name] = held[name] + counts if name in held else counts
                if len(held) > LANGUAGES_HELD:
                    yield from handed_on()
        yield from handed_on()

    found = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang")).mapInArrow(run, "lang string, gram int, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Profiles:
    """Languages, the n-grams that any of their profiles has, and each n-gram's rank in each profile."""

    languages: list[str]
    columns: np.ndarray  # by hashed n-gram: its column, or -1
    ranks: np.ndarray  # languages x columns


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Learn a profile from all labelled texts of each language; ties in frequency go by the n-gram's hash.

    What reaches the driver is ``size`` rows for each language.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    total = Window.partitionBy("lang")
    rows = (
        gram_counts(labelled, text, lang)
        .select("lang", "gram", (F.col("n") / F.sum("n").over(total)).alias("share"), (F.row_number().over(order) - 1).alias("rank"))
        .where(F.col("rank") < size)
        .collect()
    )
    languages = sorted({r["lang"] for r in rows})
    shares: dict[int, float] = {}
    for r in rows:
        shares[r["gram"]] = shares.get(r["gram"], 0.0) + r["share"]
    common_first = sorted(shares, key=lambda g: (-shares[g], g))  # equal counts in a text are then ranked by general frequency
    columns = np.full(1 << GRAM_BITS, -1, np.int32)
    columns[common_first] = np.arange(len(common_first))
    ranks = np.full((len(languages), len(common_first)), -1, np.int32)
    for r in rows:
        ranks[languages.index(r["lang"]), columns[r["gram"]]] = r["rank"]
    return Profiles(languages, columns, ranks)


def nearest(some: Texts, profiles: Profiles, size: int) -> tuple[list[str], np.ndarray]:
    """Each text's language and a score: 1 less the distance as a share of the largest possible one."""
    gram, owner, lettered = grams(some)
    width = profiles.ranks.shape[1]
    column = profiles.columns[gram]
    known = column >= 0
    counts = np.bincount(owner[known].astype(np.int64) * width + column[known], minlength=len(some) * width)
    counts = counts.reshape(len(some), width)
    order = np.argsort(-counts, axis=1, kind="stable")[:, :size]
    used = np.take_along_axis(counts, order, 1) > 0
    own = np.arange(order.shape[1])
    away = np.empty((len(some), len(profiles.languages)))
    for k, ranks in enumerate(profiles.ranks):
        at = ranks[order]
        away[:, k] = np.where(used, np.where(at >= 0, np.minimum(np.abs(at - own), size), size), 0).sum(1)
    best = away.argmin(1)
    most = np.maximum(used.sum(1) * size, 1)
    score = np.where(lettered & used.any(1), 1 - away[np.arange(len(some)), best] / most, 0.0)
    return [profiles.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered, strict=True)], score


def identify(df: DataFrame, profiles: Profiles, text: str = "text", size: int = PROFILE_SIZE, keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, judged by its whole text.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every
    text if no language was learned. A text whose n-grams no profile has goes to the
    first language by name with score 0.
    """
    sent = df.sparkSession.sparkContext.broadcast(profiles)

    def compute(some: Texts) -> list[pa.Array]:
        if not sent.value.languages:
            return [pa.array([UNDETERMINED] * len(some), pa.string()), pa.array(np.zeros(len(some)))]
        names, score = nearest(some, sent.value, size)
        return [pa.array(names, pa.string()), pa.array(score)]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return with_text_columns(df, fields, compute, text, keep_text)


def with_letters(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text has a letter of any script."""
    found = with_text_columns(df, [StructField("_lettered", BooleanType())], lambda some: [pa.array(grams(some)[2])], text, True)
    return found.where("_lettered").select(*(f"`{c}`" for c in df.columns))
