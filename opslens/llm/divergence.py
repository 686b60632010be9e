"""Audit how the sources of a language differ in their words.

Words are counted by sorting pointers to where they begin in the texts' own buffers. A
slice's pointers are sorted by eight bytes of the word at a time: first all of them by the
first eight, then each run of equals by the next eight, until no run goes on. A run of
equal words then gives its count in each source and the number of documents it is in.

A source's share of a word is its count plus one, by all its counts plus one for each word
of the language, in parts per billion. How far share ``p`` departs from share ``q`` is
``(p - q)**2 / q``. All arithmetic is on whole numbers, rounded down.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.llm.components import written
from opslens.llm.texts import runs, slices

#: A word counts if so many documents of its language have it.
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
PARTS = 1_000_000_000
#: Bytes of text and documents whose words are sorted together.
SORTED_BYTES, SORTED_ROWS = 8 << 20, 10_000
#: Cells of a table of words by sources that are compared at once.
CELLS = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
#: Keeps the first so many of eight bytes.
_FIRST = np.array([((1 << 64) - 1) ^ ((1 << 8 * (8 - n)) - 1) for n in range(9)], np.uint64)


def sort_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the words ``data[start:end]`` by their bytes, and where in it each run of equal words begins.

    Equal words keep their order. No word holds a zero byte.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))  # the eight bytes from each place on

    def key(of: np.ndarray, depth: int) -> np.ndarray:
        at = np.minimum(starts[of] + depth, ends[of])
        return eight[at].astype(np.uint64) & _FIRST[np.minimum(ends[of] - at, 8)]

    own = key(np.arange(len(starts)), 0)
    order = np.argsort(own, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = own[order[1:]] != own[order[:-1]]
    depth = 8
    while True:
        run = np.cumsum(new) - 1
        longer = np.zeros(int(run[-1]) + 1 if len(run) else 0, bool)
        longer[run[ends[order] - starts[order] > depth]] = True
        longer &= np.bincount(run, minlength=len(longer)) > 1
        at = np.flatnonzero(longer[run])
        if not len(at):
            return order, np.flatnonzero(new)
        own = key(order[at], depth)
        inner = np.lexsort((own, run[at]))
        order[at], own = order[at][inner], own[inner]
        new[at[1:]] |= own[1:] != own[:-1]
        depth += 8


def count_words(df: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``documents`` of the texts in ``df``; a term may have several rows, whose counts add up."""

    def run(batches):
        for some in slices(batches, "text", SORTED_BYTES, SORTED_ROWS):
            data = _LOWER[some.data]
            starts, ends = runs(_LETTER[data], some.offsets)
            if not len(starts):
                continue
            names = [some.batch.column(some.batch.schema.get_field_index(c)).dictionary_encode() for c in ("lang", "source")]
            lang, source = (np.asarray(x.indices).astype(np.int64) for x in names)
            group = lang * len(names[1].dictionary) + source
            # documents of a group stand together, so each run of equal words is sorted by group and document
            text = np.searchsorted(some.offsets, starts, "right") - 1
            by_group = np.argsort(group[text], kind="stable")
            starts, ends, text = starts[by_group], ends[by_group], text[by_group]
            order, first = sort_words(data, starts, ends)
            text = text[order]
            new = np.zeros(len(order), bool)
            new[first] = True
            document = new.copy()
            document[1:] |= text[1:] != text[:-1]
            new[1:] |= group[text[1:]] != group[text[:-1]]
            at = np.flatnonzero(new)
            word = order[at]
            sizes = ends[word] - starts[word]
            upto = np.concatenate([[0], np.cumsum(sizes)])
            letters = data[np.arange(upto[-1]) + np.repeat(starts[word] - upto[:-1], sizes)]
            terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [names[0].dictionary.take(pa.array(lang[text[at]])), names[1].dictionary.take(pa.array(source[text[at]])), terms,
                 pa.array(np.diff(np.append(at, len(order)))), pa.array(np.add.reduceat(document.astype(np.int64), at))],
                names=["lang", "source", "term", "n", "documents"],
            )

    return df.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, documents long")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """One plus ``counts / totals`` in parts per billion, rounded down; by long division in steps of a thousand, which never overflow."""
    share, left = counts // totals, counts % totals
    for _ in range(3):
        share, left = share * 1000 + left * 1000 // totals, left * 1000 % totals
    return 1 + share


def _share(count: Column, total: Column) -> Column:
    exact = lambda x: x.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", exact(count) * F.lit(PARTS).cast("decimal(10,0)"), exact(total))


def _departure(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def pair_departures(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: how far each source departs from each other one of its language, over all kept terms.

    ``kept`` has a row for each language and term, with its ``counts`` by source. The totals
    of all sources go to every task; the result has a row for each pair of them.
    """
    totals: dict[str, tuple[list[str], list[int]]] = {}
    for r in groups.orderBy("lang", "source").toLocalIterator():
        names, sums = totals.setdefault(r["lang"], ([], []))
        names.append(r["source"])
        sums.append(r["total"])
    sent = groups.sparkSession.sparkContext.broadcast(totals)

    def run(batches):
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                names, sums = sent.value[lang]
                sums = np.array(sums, np.int64)
                counts = batch.column("counts").filter(pa.array(np.asarray(langs.indices) == k))
                row = np.repeat(np.arange(len(counts)), np.asarray(counts.value_lengths()))
                entries = counts.flatten()
                column = np.asarray(pc.index_in(entries.field("source"), pa.array(names)))
                n = np.asarray(entries.field("n"))
                values = np.zeros((len(names), len(names)), np.int64)
                step = max(1, CELLS // len(names))
                for at in range(0, len(counts), step):
                    table = np.ones((min(step, len(counts) - at), len(names)), np.int64)
                    own = slice(*np.searchsorted(row, (at, at + len(table))))
                    table[row[own] - at, column[own]] += n[own]
                    p = shares(table, sums).T
                    for i in range(len(names)):
                        values[i] += ((p[i] - p) ** 2 // p).sum(1)
                i, j = np.nonzero(~np.eye(len(names), dtype=bool))
                which = pa.array(names)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(i)), which.take(pa.array(i)), which.take(pa.array(j)), pa.array(values[i, j])], names=["lang", "source", "item", "value"])

    some = kept.select("lang", "counts").mapInArrow(run, "lang string, source string, item string, value long")
    summed = some.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    return pairs.join(summed, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0).cast("long")))


def audit_sources(df: DataFrame, top: int = TOP_TERMS, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source of a language apart.

    Part ``pair`` ranks the language's other sources by how far this one's shares depart from
    theirs, part ``term`` the ``top`` words that it uses more than the whole language does.
    NULLs are read as empty text. Repeated rows count each. A source without words still has
    its pairs; an empty table gives no rows.
    """
    named = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = count_words(named).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    kept = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = written(kept.where(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term", "counts"), "terms")
    cells = kept.select("lang", "term", F.explode("counts").alias("c")).select("lang", "term", "c.source", "c.n")
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sums = cells.groupBy("lang", "source").agg(F.sum("n").alias("sum"))
    groups = named.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = written(groups.select("lang", "source", F.coalesce(F.coalesce("sum", F.lit(0)) + F.col("terms"), F.lit(0)).alias("total"), "sum", "terms"), "groups")

    whole = groups.groupBy("lang").agg((F.sum("sum") + F.first("terms")).alias("whole"))
    of_lang = kept.select("lang", "term", F.explode("counts").alias("c"), F.aggregate("counts.n", F.lit(0).cast("long"), lambda s, n: s + n).alias("all"))
    own = of_lang.select("lang", "term", "c.*", "all").join(groups.select("lang", "source", "total"), ["lang", "source"]).join(whole, "lang")
    own = own.select("lang", "source", F.col("term").alias("item"), _share(F.col("n") + 1, F.col("total")).alias("p"), _share(F.col("all") + 1, F.col("whole")).alias("q"))
    own = own.where("p > q").select("lang", "source", "item", _departure(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda found, part: found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pair_departures(kept, groups), "pair").union(ranked(own, "term").where(F.col("rank") <= top))
