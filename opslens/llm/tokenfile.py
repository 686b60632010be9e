"""Store token IDs compactly and read them back: patched frame-of-reference blocks.

IDs are cut into blocks of 128. A block stores its smallest ID, the differences to it
in as many bits as nine in ten of them need, and the larger ones in a list of
exceptions. A segment holds the blocks of many documents in a row and an index of
where each block starts, so any of them can be read alone.

A token file is a folder of Parquet files with a row for each segment: its number, the
documents in it with their lengths, the number of IDs and the packed blocks. Segments
are numbered in ascending order of documents.

A packed segment, all numbers low byte first: number of IDs and of blocks; each block's
start, counted from the first; then the blocks: smallest ID (4 bytes), width in bits
(1), number of exceptions (1), the packed differences (16 bytes for each bit), places
of the exceptions (1 byte each) and their differences (4 bytes each).
"""

from __future__ import annotations

import zlib
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opslens.llm.texts import slices
from opslens.llm.tokens import encoder

BLOCK = 128
#: Share of a block's IDs that its width must hold.
COVERED = 0.9
SEGMENT_IDS = 1_000_000
END_ID = 2


def _lanes(width: int) -> list[tuple[int, int, int]]:
    """For each place of a block: the 64-bit word and bit where its difference starts."""
    return [(j, j * width >> 6, j * width & 63) for j in range(BLOCK)]


def pack_ids(ids: np.ndarray) -> bytes:
    """Pack any number of unsigned 32-bit IDs into a segment."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(2, np.uint32).tobytes()
    full = np.concatenate([ids, np.full(blocks * BLOCK - n, ids[-1])]).astype(np.uint64).reshape(blocks, BLOCK)
    least = full.min(1)
    full -= least[:, None]
    needed = np.frexp(full.astype(np.float64))[1].astype(np.uint8)  # bits of each difference
    at = int(np.ceil(COVERED * BLOCK)) - 1
    width = np.partition(needed, at, axis=1)[:, at]
    outside = needed > width[:, None]
    patches = outside.sum(1)
    sizes = 6 + 16 * width.astype(np.int64) + 5 * patches
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)

    def put(at: np.ndarray, values: np.ndarray) -> None:
        own = np.ascontiguousarray(values).view(np.uint8).reshape(len(at), -1)
        out[at[:, None] + np.arange(own.shape[1])] = own

    put(starts, least.astype("<u4"))
    out[starts + 4], out[starts + 5] = width, patches
    row, place = np.nonzero(outside)
    first = np.cumsum(patches) - patches
    nth = np.arange(len(row)) - first[row]
    tail = starts + 6 + 16 * width.astype(np.int64)
    out[tail[row] + nth] = place
    if len(row):
        put(tail[row] + patches[row] + 4 * nth, full[row, place].astype("<u4"))
    full[outside] = 0
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        values, words = np.ascontiguousarray(full[own].T), np.zeros((2 * w, len(own)), np.uint64)
        for j, word, bit in _lanes(w):
            words[word] |= values[j] << np.uint64(bit)
            if bit + w > 64:
                words[word + 1] |= values[j] >> np.uint64(64 - bit)
        put(starts[own] + 6, words.T.astype("<u8"))
    return np.array([n, blocks], "<u4").tobytes() + starts.astype("<u4").tobytes() + out.tobytes()


def unpack_ids(segment: bytes) -> np.ndarray:
    """All IDs of a packed segment."""
    n, blocks = np.frombuffer(segment, "<u4", 2).tolist()
    if not n:
        return np.zeros(0, np.uint32)
    starts = np.frombuffer(segment, "<u4", blocks, 8).astype(np.int64)
    data = np.frombuffer(segment, np.uint8, offset=8 + 4 * blocks)
    take = lambda at, size: np.ascontiguousarray(data[at[:, None] + np.arange(size)])
    least = take(starts, 4).view("<u4")[:, 0]
    width, patches = data[starts + 4].astype(np.int64), data[starts + 5].astype(np.int64)
    full = np.zeros((blocks, BLOCK), np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        words = np.ascontiguousarray(take(starts[own] + 6, 16 * w).view("<u8").T)
        values, mask = np.empty((BLOCK, len(own)), np.uint64), np.uint64((1 << w) - 1)
        for j, word, bit in _lanes(w):
            values[j] = words[word] >> np.uint64(bit)
            if bit + w > 64:
                values[j] |= words[word + 1] << np.uint64(64 - bit)
        full[own] = (values & mask).T
    row = np.repeat(np.arange(blocks), patches)
    nth = np.arange(len(row)) - (np.cumsum(patches) - patches)[row]
    tail = starts + 6 + 16 * width
    if len(row):
        full[row, data[tail[row] + nth]] = take(tail[row] + patches[row] + 4 * nth, 4).view("<u4")[:, 0]
    return (full + least[:, None]).astype(np.uint32).reshape(-1)[:n]


def _range_of(column: str, bounds: list[int]) -> Column:
    """In which of the ranges between ascending ``bounds`` a number lies, NULL in the first; found in two steps, by groups of bounds."""
    if not bounds:
        return F.lit(0)
    step = ceil(sqrt(len(bounds)))
    groups = [bounds[k : k + step] for k in range(0, len(bounds), step)]
    passed = lambda of: F.size(F.filter(of, lambda b: b <= F.col(column)))
    group = passed(F.array(*(F.lit(g[0]).cast("long") for g in groups)))
    within = passed(F.element_at(F.array(*(F.array(*(F.lit(b).cast("long") for b in g)) for g in groups)), F.greatest(group, F.lit(1))))
    return F.when(F.col(column).isNull() | (group == 0), 0).otherwise((group - 1) * step + within)


_DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))


def write_tokens(df: DataFrame, settings: str, path: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole documents and write them to a new token file in ascending order of ``doc_id``, NULL first.

    Each document ends with ``end_id``; a NULL text is empty. A document is never split
    over segments, so a segment has ``SEGMENT_IDS`` or as many as its last document needs.
    """
    sent = df.sparkSession.sparkContext.broadcast(settings)
    end = end_id.to_bytes(4, "little")

    def run(batches):
        part, held, documents, size, number = TaskContext.get().partitionId(), [], [], 0, 0

        def segment():
            packed = pack_ids(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([number]), pa.array([documents], _DOCUMENTS), pa.array([size]), pa.array([packed], pa.binary())],
                names=["part", "segment", "documents", "n_ids", "blocks"],
            )

        for some in slices(batches, "text"):
            encode = encoder(sent.value).encode
            for k, name in enumerate(some.batch.column("doc_id").to_pylist()):
                ids = encode(some.text(k).decode("utf-8", "replace")) + end
                held.append(ids)
                documents.append({"doc_id": name, "n_tokens": len(ids) // 4})
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    held, documents, size, number = [], [], 0, number + 1
        if documents:
            yield segment()

    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "part long, segment long, documents array<struct<doc_id:long,n_tokens:long>>, n_ids long, blocks binary"
    # the ranges are found from the IDs alone, so that the texts are read once
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted({int(b) for b in docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts)})
    docs.repartitionById(len(bounds) + 1, _range_of("doc_id", bounds)).sortWithinPartitions("doc_id").mapInArrow(run, schema).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document of a token file, from its unpacked IDs.

    ``start`` counts the IDs of all documents before it. What is summed in one task is a
    row for each part that was written, then one for each segment of a part.
    """
    segments = spark.read.parquet(path)
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn("part_start", F.coalesce(F.sum("n").over(before("part")), F.lit(0)))
    starts = segments.select("part", "segment", F.coalesce(F.sum("n_ids").over(before("part", "segment")), F.lit(0)).alias("own_start"))
    starts = starts.join(parts.select("part", "part_start"), "part").select("part", "segment", (F.col("own_start") + F.col("part_start")).alias("first"))

    def run(batches):
        for batch in batches:
            for part, number, documents, blocks in zip(*(batch.column(c) for c in ("part", "segment", "documents", "blocks")), strict=True):
                ids = unpack_ids(blocks.as_py()).astype("<u4").tobytes()
                own = documents.as_py()
                ends = np.cumsum([d["n_tokens"] for d in own])
                begins = ends - [d["n_tokens"] for d in own]
                checks = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.as_py()] * len(own)), pa.array([number.as_py()] * len(own)), pa.array([d["doc_id"] for d in own], pa.int64()),
                        pa.array(begins), pa.array(ends - begins), pa.array(checks, pa.int64()),
                    ],
                    names=["part", "segment", "doc_id", "own", "n_tokens", "ids_crc32"],
                )

    read = segments.select("part", "segment", "documents", "blocks").mapInArrow(run, "part long, segment long, doc_id long, own long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["part", "segment"]).select("doc_id", (F.col("own") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
