"""Pack tokenised documents into as few fixed-length training sequences as best-fit packing can.

Only the number of pieces of each length is needed to plan the packing, so the plan is
made from a histogram that has one entry for each possible length, however many
documents there are. The plan says where the first, second, ... piece of each length
goes; pieces are numbered within their length and take the place of their number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from opslens.llm.ranks import with_rank
from opslens.llm.texts import Texts, with_text_columns
from opslens.llm.tokens import encoder
from opslens.sources.tables import scratch_path

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Places of the plan that one row is spread into at a time.
_SPREAD = 10_000


@dataclass
class Places:
    """``count`` pieces of one ``length``, from number ``first`` on: ``each`` in a sequence, side by side from ``offset`` on."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Places]:
    """Best-fit decreasing over counts: each piece, longest first, goes where the least room is left that holds it.

    Sequences with equal room are handled together, as ranges of their numbers.
    """
    places: list[Places] = []
    rooms: list[int] = []
    ranges: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def add(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in ranges:
                insort(rooms, room)
            ranges.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                opened = -(-left // (capacity // length))
                add(capacity, sequences, opened)
                sequences += opened
                continue
            room = rooms[at]
            first, n = ranges[room].pop()
            if not ranges[room]:
                del ranges[room], rooms[at]
            each = min(room // length, left)
            filled = min(n, left // each)
            places.append(Places(length, done, filled * each, first, each, capacity - room))
            add(room, first + filled, n - filled)
            add(room - each * length, first, filled)
            done += filled * each
            left -= filled * each
    return places


_PIECE = StructType(
    [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("ids_crc32", LongType())]
)
_PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))


def token_pieces(df: DataFrame, settings: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, text: str = "text") -> DataFrame:
    """One row for each piece of at most ``size`` tokens of each document, which ends with ``end_id``; a NULL text is empty.

    Adds ``piece`` (from 0), ``start`` (the document's tokens before it), ``length`` and
    ``ids_crc32``, the checksum of its token IDs. The text is left out.
    """
    sent = df.sparkSession.sparkContext.broadcast(settings)
    end = end_id.to_bytes(4, "little")

    def compute(some: Texts) -> list[pa.Array]:
        encode = encoder(sent.value).encode
        out = []
        for k in range(len(some)):
            ids = encode(some.text(k).decode("utf-8", "replace")) + end
            cuts = range(0, len(ids), 4 * size)
            out.append([
                {"piece": p, "start": a // 4, "length": min(size, (len(ids) - a) // 4), "ids_crc32": zlib.crc32(ids[a : a + 4 * size])}
                for p, a in enumerate(cuts)
            ])
        return [pa.array(out, _PIECES)]

    found = with_text_columns(df, [StructField("_pieces", ArrayType(_PIECE))], compute, text)
    own = {"_pieces", *(f.name for f in _PIECE)}
    return found.select(*(f"`{c}`" for c in found.columns if c.lower() not in own), F.explode("_pieces").alias("_p")).select("*", "_p.*").drop("_p")


def pack(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``order`` names the columns that tell pieces of equal length apart; rows equal in
    them take any of their places. The driver gets one count for each length.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "length long, first long, count long, sequence long, each long, base long"
    plan = spark.createDataFrame([astuple(p) for p in plan_packing(counts, capacity)], schema)
    spread = plan.select("*", F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(_SPREAD))).alias("_from")).repartition("length", "_from")
    places = spread.select("*", F.explode(F.sequence("_from", F.least(F.col("count"), F.col("_from") + _SPREAD) - 1)).alias("_k")).select(
        F.col("length").alias("_length"),
        (F.col("first") + F.col("_k")).alias("_number"),
        (F.col("sequence") + F.floor(F.col("_k") / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("base") + F.col("_k") % F.col("each") * F.col("length")).alias("offset"),
    )
    numbered = with_rank(pieces.drop("sequence_id", "offset"), "length", order, "_rank")
    joined = numbered.join(places, (F.col("length") == F.col("_length")) & (F.col("_rank") == F.col("_number")))
    return joined.drop("_length", "_number", "_rank")


def pack_documents(df: DataFrame, settings: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise, cut and pack documents: the columns of ``token_pieces`` for ``doc_id`` with ``sequence_id`` and ``offset``.

    An empty table gives no pieces.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), settings).write.parquet(path)
    return pack(spark.read.parquet(path), ["doc_id", "piece", "ids_crc32"])
