"""Link vectors of high cosine similarity by comparing them tile by tile, most telling dimensions first.

Vectors are turned to the principal axes of a sample, so that the leading coordinates hold
most of their length. Two blocks of vectors are compared a tile at a time: the products of
the leading coordinates are summed first, and what the rest can add is at most the product
of the two remaining lengths. A pair is dropped as soon as it cannot reach the threshold any
more; what is left is decided by its cosine in double precision. Every pair is covered.

Vectors whose first coordinates differ by more than the threshold's chord cannot be linked,
so blocks lie in strips of that width and meet only those of the same and the next strip.

Equal vectors are one node, however many rows hold them. From each pair of blocks come, for
each vector, its number of links and one representative of those it is connected with there,
never the linked pairs themselves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from opslens.llm.components import contract, written

THRESHOLD = 0.95
#: The axes are fitted to so many vectors. They decide how early pairs are dropped, not which are linked.
SAMPLE = 4096
BLOCK = 8192
TILE = 1024
#: Coordinates summed before each look at the bound.
STEP = 16
#: Above this share of a tile's pairs, all of them are carried on at once.
DENSE = 0.05
#: Rounding that single precision may add to a bound.
SLACK = 1e-4


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; scaled first, since squares of very large or small numbers leave the range."""
    scaled = vectors / np.abs(vectors).max(1)[:, None]
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, the one along which unit vectors are longest first."""
    if not len(vectors):
        return np.eye(vectors.shape[1])
    unit = _unit(vectors)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def _padded(lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows of a matrix, shorter ones filled up with zeros, and their lengths; a NULL counts as not a number."""
    sizes = np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)
    values = np.asarray(lists.flatten().cast(pa.float64()).fill_null(np.nan))
    full = np.zeros((len(sizes), width))
    full[np.arange(width) < sizes[:, None]] = values
    return full, sizes


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``a`` and ``b`` whose cosine is at least ``threshold``; each pair once if both are the ``same``."""
    unit = [_unit(x) for x in (a, b)]
    turned = [(x @ axes).astype(np.float32) for x in unit]
    width = axes.shape[1]
    stops = [*range(STEP, width, STEP), width]
    rest = [np.stack([np.sqrt((x[:, s:].astype(np.float64) ** 2).sum(1)) for s in stops], 1).astype(np.float32) for x in turned]
    least = np.float32(threshold - SLACK)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for i in range(0, len(a), TILE):
        for j in range(i if same else 0, len(b), TILE):
            p, q = (x[k : k + TILE] for x, k in zip(turned, (i, j), strict=True))
            u, v = (x[k : k + TILE] for x, k in zip(rest, (i, j), strict=True))
            done = 0
            for k, stop in enumerate(stops):  # the rest's bound is one more coordinate of the product
                first = slice(0, stop)
                reach = np.hstack([p[:, first], u[:, k : k + 1]]) @ np.hstack([q[:, first], v[:, k : k + 1]]).T
                alive = reach >= least
                left = int(np.count_nonzero(alive))
                done = k
                if left <= DENSE * alive.size:
                    break
            if not left:
                continue
            x, y = np.nonzero(alive)
            if same and i == j:
                keep = x < y
                x, y = x[keep], y[keep]
            dots = None
            for k in range(done + 1, len(stops)):  # few are left: carry on pair by pair
                part = slice(stops[k - 1], stops[k])
                if dots is None:
                    dots = np.einsum("ij,ij->i", p[x, : stops[k - 1]], q[y, : stops[k - 1]])
                dots = dots + np.einsum("ij,ij->i", p[x, part], q[y, part])
                keep = dots + u[x, k] * v[y, k] >= least
                x, y, dots = x[keep], y[keep], dots[keep]
            for at in range(0, len(x), 1 << 16):
                own, other = x[at : at + (1 << 16)] + i, y[at : at + (1 << 16)] + j
                near = np.einsum("ij,ij->i", unit[0][own], unit[1][other]) >= threshold
                found.append((own[near], other[near]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def first_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``(a, b)`` connect it with."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` once for each pair of blocks they take part in: ``pair``, and whether they are its ``first`` block."""
    sizes = nodes.groupBy("width", "strip").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    beside = lambda by, name: sizes.select("width", (F.col("strip") + by).alias("strip"), F.col("blocks").alias(name))
    around = sizes.join(beside(-1, "after"), ["width", "strip"], "left").join(beside(1, "before"), ["width", "strip"], "left")
    # two vectors of length 1 are at most 2 apart, so each width has a few strips only
    placed = nodes.join(F.broadcast(around), ["width", "strip"]).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))

    def partners(count: str, pair):
        return F.transform(F.sequence(F.lit(1), F.col(count)), lambda k: pair(k.cast("int") - 1))

    block, strip = F.col("block"), F.col("strip")
    entry = lambda s, x, t, y, first: F.struct(s.alias("s"), x.alias("x"), t.alias("t"), y.alias("y"), first.alias("first"))
    within = partners("blocks", lambda k: entry(strip, F.least(block, k), strip, F.greatest(block, k), block <= k))
    after = F.when(F.col("after").isNotNull(), partners("after", lambda k: entry(strip, block, strip + 1, k, F.lit(True))))
    before = F.when(F.col("before").isNotNull(), partners("before", lambda k: entry(strip - 1, k, strip, block, F.lit(False))))
    every = F.concat(within, F.coalesce(after, F.array()), F.coalesce(before, F.array()))
    return placed.withColumn("pair", F.explode(every)).select("width", "pair.*", "key", "copies", "vector")


def link_vectors(df: DataFrame, threshold: float = THRESHOLD, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row: how many other rows are linked to it, and the smallest ID reachable by links.

    A vector that is NULL, empty or zero, or holds a NULL or non-finite component, links with
    nothing, nor do vectors of different lengths. Equal vectors are linked with each other.
    Rows with the same ID count each; a row without one counts for the others and has the
    smallest ID that it reaches. An empty table gives no rows.
    """
    spark = df.sparkSession
    single = df.schema[vector].dataType == ArrayType(FloatType())
    kind = f"array<{'float' if single else 'double'}>"
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast(kind).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    usable = F.exists("vector", lambda x: x != 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sample = rows.where((F.size("vector") == width) & usable).orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
    axes = principal_axes(_padded(sample.column("vector").combine_chunks(), max(1, width))[0])
    sent = spark.sparkContext.broadcast(axes)
    chord = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK

    def describe(batches):
        for batch in batches:
            lists = batch.column("vector")
            full, sizes = _padded(lists, sent.value.shape[0])
            good = np.isfinite(full).all(1) & (full != 0).any(1)
            strip = np.zeros(len(good), np.int32)
            strip[good] = np.floor(_unit(full[good]) @ sent.value[:, 0] / chord)
            exact = full + 0.0  # a negative zero becomes a plain one
            keys = [hashlib.blake2b(exact[k, : sizes[k]].tobytes(), digest_size=16).digest() if good[k] else None for k in range(len(sizes))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(keys, pa.binary()), pa.array(sizes.astype(np.int32)), pa.array(strip), lists],
                names=["vec_id", "key", "width", "strip", "vector"],
            )

    rows = written(rows.mapInArrow(describe, f"vec_id long, key binary, width int, strip int, vector {kind}"), "vectors")
    nodes = rows.where("key is not null").groupBy("key", "width", "strip").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"), F.first("vector").alias("vector")
    )
    nodes = written(nodes, "distinct")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        size = group.column("width")[0].as_py()
        same = group.column("s")[0] == group.column("t")[0] and group.column("x")[0] == group.column("y")[0]
        first = np.asarray(group.column("first"))
        own = np.flatnonzero(first)
        other = own if same else np.flatnonzero(~first)
        full, _ = _padded(pa.concat_arrays(group.column("vector").chunks), size)
        turn = sent.value[:size] if size == sent.value.shape[0] else np.eye(size)
        a, b = linked_pairs(full[own], full[other], turn, threshold, same)
        a, b = own[a], other[b]
        copies, links = np.asarray(group.column("copies")), np.zeros(len(first), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        keys, linked = group.column("key"), np.flatnonzero(links)
        return pa.table({"a": keys.take(pa.array(linked)), "b": keys.take(pa.array(first_connected(len(first), a, b)[linked])), "n": links[linked]})

    links = written(_blocks(nodes).groupBy("width", "s", "x", "t", "y").applyInArrow(compare, "a binary, b binary, n long"), "links")
    roots = contract(links)
    classes = nodes.select("key", "copies", "least")
    if roots is None:
        classes = classes.withColumn("root", F.col("key"))
    else:
        classes = classes.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    classes = classes.join(links.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("others")), "key", "left")
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classes.join(named, "root").select("key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("vec_id", "key").join(classes, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
