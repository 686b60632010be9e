"""Deal documents over a fixed number of shards of near-equal bytes, keeping equal texts together.

Groups of equal texts are packed by best-fit decreasing: the largest group first, each
into the shard with the least room that still holds it, found by binary search in a
list ordered by room. The shards' capacity is the smallest at which the wanted number
is enough. A group that is larger than a shard's share is cut into parts of that size. A
document that is larger gets a shard of its own, and the others share what is left.

The plan is made from the number of groups of each size. There are fewer sizes than
the square root of twice all bytes, so the driver can hold them.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.ranks import with_rank
from opslens.sources.tables import scratch_path

#: Bytes that a document takes besides its text.
OVERHEAD = 16


def fill_shards(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """``(size, first, after, shard)``: groups ``first`` up to ``after`` of a size go to that shard. Opens shards as needed."""
    rooms: list[tuple[int, int]] = []
    dealt = []
    shards = 0
    for size in sorted(counts, reverse=True):
        done, left = 0, counts[size]
        while left:
            at = bisect_left(rooms, (size, -1))
            if at == len(rooms):
                rooms.append((max(capacity, size), shards))
                shards += 1
                continue
            room, shard = rooms.pop(at)
            n = min(left, room // size)
            dealt.append((size, done, done + n, shard))
            insort(rooms, (room - n * size, shard))
            done, left = done + n, left - n
    return dealt


def fair_share(counts: dict[int, int], shards: int) -> int:
    """Bytes for each shard that is left when every group larger than that has a shard of its own."""
    total = sum(size * n for size, n in counts.items())
    for size in sorted(counts, reverse=True):
        if size * shards <= total or shards <= counts[size]:
            break
        total, shards = total - counts[size] * size, shards - counts[size]
    return -(-total // shards)


def plan_shards(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """The plan with the smallest capacity, within a factor of two of the slack, that needs no more than ``shards``."""
    share = fair_share(counts, shards)
    slack = 0
    while True:
        plan = fill_shards(counts, share + slack)
        if len({shard for *_, shard in plan}) <= shards:
            return plan
        slack = max(1, 2 * slack)


def shard_documents(df: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, the gapless place within the shard.

    A NULL text is grouped with empty ones. Repeated rows each get a slot. An empty table gives no rows.
    """
    spark = df.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    path = scratch_path(spark, "shards")
    df.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(whole) + OVERHEAD).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        F.md5(whole).alias("key"),
    ).write.parquet(path)
    docs = spark.read.parquet(path)
    share = -(-(docs.agg(F.sum("size")).first()[0] or 0) // shards)
    cut = with_rank(docs, "key", ["doc_id"], "_place").withColumn(
        "part", F.floor(F.col("_place") / F.greatest(F.lit(1), F.floor(F.lit(share) / F.col("size")))).cast("long")
    )
    cut.drop("_place").write.parquet(parts_path := scratch_path(spark, "parts"))
    cut = spark.read.parquet(parts_path)
    groups = cut.groupBy("key", "part").agg(F.sum("size").alias("bytes"))
    groups.write.parquet(groups_path := scratch_path(spark, "groups"))
    groups = spark.read.parquet(groups_path)
    counts = {r["bytes"]: r["count"] for r in groups.groupBy("bytes").count().collect()}
    plan = spark.createDataFrame(plan_shards(counts, shards), "_bytes long, _first long, _after long, shard int")
    placed = with_rank(groups, "bytes", ["key", "part"], "_rank").join(
        plan, (F.col("bytes") == F.col("_bytes")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_after"))
    )
    dealt = cut.join(placed.select(F.col("key"), F.col("part"), "shard"), ["key", "part"])
    return with_rank(dealt.drop("key", "part"), "shard", ["doc_id", "text_crc32"], "slot")
