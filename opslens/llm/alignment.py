"""Align two tokenizers on the same texts, and count which of their tokens end together.

A text is cut wherever a token of either tokenizer ends at the same byte. The two tokens
that end at such a place are linked. How often each pair is linked in the whole corpus tells
which token of one vocabulary stands for one of the other.

Equal texts are brought together by a shuffle on the whole text, so that each distinct text
is tokenised once; its links count as often as the text occurs.

Of two linked tokens, one ends with the other. So there are at most as many pairs as the
two vocabularies have bytes, whatever the corpus, and their counts fit into every task.

Both tokenizers always split before a blank that stands between two words. What lies between
such places is aligned once and remembered.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from opslens.llm.components import written
from opslens.llm.texts import Texts, with_text_columns
from opslens.llm.tokens import WORD_AND_MARKS, Encoder, entry_bytes

#: Pieces of text that a worker remembers, and the longest of them; beyond that it starts afresh.
REMEMBERED, LONGEST = 700_000, 100

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def _vocabularies(settings: str, model: bytes) -> tuple[Tokenizer, list[bytes], SentencePieceProcessor, list[bytes]]:
    """Both tokenizers, and the bytes that each of their tokens stands for."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    first = Tokenizer.from_str(settings)
    first.encode_special_tokens = True  # a control token's name in a text is ordinary text
    second = SentencePieceProcessor(model_proto=model)
    pieces = [second.id_to_piece(k) for k in range(second.get_piece_size())]
    as_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
    return first, [entry_bytes(first.id_to_token(k) or "") for k in range(first.get_vocab_size())], second, as_bytes


def linkable_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """All pairs of tokens of which one ends with the other, in ascending order, as ``first id * len(second) + second id``."""
    found = set()
    for own, other, code in ((first, second, lambda a, b: a * len(second) + b), (second, first, lambda b, a: a * len(second) + b)):
        ids: dict[bytes, list[int]] = {}
        for k, token in enumerate(other):
            ids.setdefault(token, []).append(k)
        for k, token in enumerate(own):
            found.update(code(k, x) for at in range(len(token)) for x in ids.get(token[at:], ()))
    return np.array(sorted(found), np.int64)


class Aligner(dict):
    """Maps a piece of text after a blank to its groups as text, its links, and its number of tokens in either vocabulary.

    A piece whose tokens do not add up to its bytes maps to None. Marks after a word are
    remembered apart from it where no token of the second vocabulary can hold the end of one
    and the beginning of the other; the first tokenizer always splits there.
    """

    def __init__(self, settings: str, model: bytes):
        super().__init__()
        self.first, self.first_bytes, self.second, self.second_bytes = _vocabularies(settings, model)
        self.encoder = Encoder(settings, literal=True)
        self.sizes = [len(x) for x in self.first_bytes], [len(x) for x in self.second_bytes]
        self.pairs = linkable_pairs(self.first_bytes, self.second_bytes)
        pieces = [self.second.id_to_piece(k) for k in range(len(self.second_bytes))]
        self.joined = {p[k : k + 2] for p in pieces for k in range(len(p) - 1)}
        self.splits = not any("▁" in p.lstrip("▁") for p in pieces)

    def __missing__(self, piece: str) -> tuple[str, bytes, int, int] | None:
        simple = WORD_AND_MARKS.fullmatch(piece)
        if simple and not simple[2]:
            a = array("I", self.encoder.word(" " + piece)).tolist() if len(piece) <= LONGEST else self.first.encode(" " + piece, add_special_tokens=False).ids
        elif simple and simple[1][-1] + simple[2][0] not in self.joined:
            word, marks = self[simple[1]], self.marks(*simple.groups())
            return word and (f"{word[0]};{marks[0]}", word[1] + marks[1], word[2] + marks[2], word[3] + marks[3])
        else:
            a = self.first.encode(" " + piece, add_special_tokens=False).ids
        found = self.align((" " + piece).encode(), a, self.second.encode(piece))
        if len(piece) <= LONGEST:
            self[piece] = found
        return found

    def marks(self, word: str, marks: str) -> tuple[str, bytes, int, int]:
        """Marks as they stand after a word that no token joins them with; kept under a key that no piece has."""
        key = " " + marks
        if key not in self:
            ids = self.second.encode(word + marks)
            at, left = len(ids), len(marks)
            while left > 0:
                at -= 1
                left -= self.sizes[1][ids[at]]
            self[key] = self.align(marks.encode(), self.first.encode(marks, add_special_tokens=False).ids, ids[at:])
        return self[key]

    def align(self, whole: bytes, a: list[int], b: list[int]) -> tuple[str, bytes, int, int] | None:
        if b"".join([self.first_bytes[k] for k in a]) != whole or b"".join([self.second_bytes[k] for k in b]) != whole:
            return None
        (sizes, others), vocabulary = self.sizes, len(self.second_bytes)
        groups, links, i, j, at, other, own, begin = [], [], 0, 0, 0, 0, 0, 0
        for i, token in enumerate(a, 1):
            at += sizes[token]
            while other < at:
                other += others[b[j]]
                j += 1
            if other == at:
                groups.append(f"{','.join(map(str, a[own:i]))}|{','.join(map(str, b[begin:j]))}")
                links.append(token * vocabulary + b[j - 1])
                own, begin = i, j
        return ";".join(groups), array("q", links).tobytes(), len(a), len(b)

    def text(self, text: str) -> tuple[str, np.ndarray, int, int]:
        """What ``align`` gives for a whole text; all empty if the tokens do not add up to it."""
        if len(self) > REMEMBERED:
            self.clear()
        pieces = [self[p] for p in (_BETWEEN_WORDS.split(text) if self.splits else [text])] if text else [None]
        if None in pieces:
            return "", np.zeros(0, np.int64), 0, 0
        groups, links, a, b = zip(*pieces, strict=True)
        return ";".join(groups), np.frombuffer(b"".join(links), np.int64), sum(a), sum(b)


@functools.lru_cache(maxsize=1)
def aligner(settings: str, model: bytes) -> Aligner:
    """The worker's aligner for these tokenizers, with all it remembers."""
    return Aligner(settings, model)


def align_texts(df: DataFrame, settings: str, model: bytes, text: str = "text") -> DataFrame:
    """``df`` with ``groups``, ``n_a``, ``n_b`` and ``n_groups`` in place of the text, and its ``links``: pair numbers and how often each stands.

    ``groups`` lists the IDs of both tokenizers between places where both end a token, as
    ``a1,a2|b1;a3|b2,b3``. A NULL or empty text, or one that its tokens do not add up to, has none.
    """
    sent = df.sparkSession.sparkContext.broadcast((settings, model))

    def compute(some: Texts) -> list[pa.Array]:
        worker = aligner(*sent.value)
        align = worker.text
        groups, links, a, b = zip(*(align(some.text(k).decode("utf-8", "replace")) for k in range(len(some))), strict=True)
        counted = [np.unique(x, return_counts=True) for x in links]
        bounds = np.cumsum([0, *(len(x) for x, _ in counted)]).astype(np.int32)
        codes, times = (np.concatenate(x) for x in zip(*counted, strict=True))
        lists = lambda which: pa.ListArray.from_arrays(bounds, which.astype(np.int32))
        return [pa.array(groups), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([len(x) for x in links], pa.int64()), lists(np.searchsorted(worker.pairs, codes)), lists(times)]

    numbers = [StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups")]
    lists = [StructField(n, ArrayType(IntegerType())) for n in ("pairs", "times")]
    return with_text_columns(df, [StructField("groups", StringType()), *numbers, *lists], compute, text)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of the lists, and where each list begins among them."""
    return np.asarray(lists.flatten()), np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])


def count_pairs(aligned: DataFrame, pairs: int) -> DataFrame:
    """``pair`` and ``n``: how many links of all texts hold each pair; a text counts ``copies`` times."""

    def run(batches):
        counts = np.zeros(pairs, np.int64)
        for batch in batches:
            which, bounds = _flat(batch.column("pairs"))
            np.add.at(counts, which, _flat(batch.column("times"))[0] * np.repeat(np.asarray(batch.column("copies")), np.diff(bounds)))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["pair", "n"])

    return aligned.select("pairs", "times", "copies").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_documents(df: DataFrame, settings: str, model: bytes, keep: dict[str, Column] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How two tokenizers align on every document, and how usual its links are in the whole corpus.

    Gives ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    most frequent of its second token, ties included), ``count_sum`` (of all links' frequencies) and
    the columns ``keep`` makes of ``groups``, by default the groups themselves. ``settings`` and
    ``model`` are the contents of the tokenizers' files.

    A NULL or empty text, and one that its tokens do not add up to, has zeros and NULL in the
    kept columns. Repeated rows count each. An empty table gives no rows.
    """
    spark = df.sparkSession
    keep = keep or {"groups": F.col("groups")}
    digest = F.unhex(F.sha2(F.col(text), 256)).alias("key")
    distinct = df.where(F.col(text) != "").groupBy(F.col(text).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    aligned = align_texts(distinct.select(F.unhex(F.sha2("text", 256)).alias("key"), "copies", "text"), settings, model)
    aligned = written(aligned.where("n_groups > 0").withColumns(keep).drop(*({"groups"} - keep.keys())), "aligned")

    _, first, _, second = _vocabularies(settings, model)
    codes = linkable_pairs(first, second)
    counts = np.zeros(len(codes), np.int64)
    found = count_pairs(aligned, len(codes)).toArrow()  # a row for each linkable pair at most
    counts[np.asarray(found.column("pair"))] = np.asarray(found.column("n"))
    most = np.zeros(len(second), np.int64)
    np.maximum.at(most, codes % len(second), counts)
    sent = spark.sparkContext.broadcast((counts, counts == most[codes % len(second)]))

    def measure(batches):
        counts, best = sent.value
        for batch in batches:
            which, bounds = _flat(batch.column("pairs"))
            times = _flat(batch.column("times"))[0].astype(np.int64)
            total = lambda x: pa.array(np.add.reduceat(x, bounds[:-1]) if len(bounds) > 1 else np.zeros(0, np.int64))
            kept = [batch.column(c) for c in batch.schema.names if c not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays([*kept, total(times * best[which]), total(times * counts[which])], names=[c for c in batch.schema.names if c not in ("pairs", "times")] + ["n_best", "count_sum"])

    own = aligned.drop("copies").withColumn("n_links", F.col("n_groups"))
    schema = own.drop("pairs", "times").schema.add("n_best", LongType()).add("count_sum", LongType())
    measured = own.mapInArrow(measure, schema)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = df.select(F.col(doc_id).alias("doc_id"), digest).join(measured, "key", "left")
    return rows.select("doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), *keep)
