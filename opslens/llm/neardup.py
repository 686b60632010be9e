"""Group near-duplicate texts by consistent weighted sampling of their TF-IDF shingles.

A shingle is five words in a row. It weighs more the more often it stands in its text,
and a little less if a large share of all texts have it. Sixty-four samples are drawn
from each text such that two texts draw the same one with a chance equal to their
weighted Jaccard similarity. Texts that agree in all samples of a band meet in a
bucket. In a small bucket all pairs are compared. In a larger one each text is compared
with two members chosen by hash, which is linear in the bucket's size. A pair is a link
if its exact weighted Jaccard similarity reaches the threshold; linked texts form classes.

Texts made from one template fill large buckets without being near each other, and near
pairs hide among them. So the texts of large buckets that are not all linked are compared
exactly, by what each has changed against the bucket's centre, the shingles that most of its
texts have. A text that is not near the centre is near another only if they share about half
of the other's changes. Texts that changed the same template each in their own way share few.

Equal texts are one node from the start, however many copies there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, LongType, StructField

from opslens.llm.components import contract, written
from opslens.llm.texts import Texts, mix, slices, with_text_columns, words

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 16, 4
#: Pairs whose samples agree less than this are not compared further; four standard errors below the threshold.
LEAST_AGREEMENT = 0.6
#: All pairs are compared in buckets of up to so many texts.
SMALL = 8
#: The centre of a larger bucket is what most of about so many of its texts have.
VOTERS = 32
#: Rounding that single precision may add to a share of a text's weight.
SLACK = 1e-4
#: Shingles are counted in so many bits of their hash, so the counts have a fixed size.
COUNT_BITS = 18
#: Shingles of a larger share of all texts than this weigh less, down to ``LEAST_IDF`` for one that all have.
#: The effect is small on purpose: a large group of near copies makes its own text common.
COMMON, LEAST_IDF = 0.01, 0.8

_SAMPLES = BANDS * ROWS
_TABLE = 1 << 16
_random = np.random.default_rng(5)
#: The random draws of the sampling scheme, picked by hash: two gamma variables and a uniform one.
_RATE = _random.gamma(2.0, 1.0, _TABLE).astype(np.float32)
_LOG_C = np.log(_random.gamma(2.0, 1.0, _TABLE)).astype(np.float32)
_SHIFT = _random.random(_TABLE, np.float32)
_UNIT = _LOG_C + _RATE * _SHIFT - _RATE  # the scheme's rank for a weight of 1
_FACTORS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingles(some: Texts) -> list[np.ndarray]:
    """The hashed shingles of each text, in order, repeated ones too; a text of fewer than five words is one shingle."""
    found = words(some.data, some.offsets)
    h, n = found.hashes, len(found.hashes)
    joined = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS if len(joined) else 0):
        joined = joined * _STEP + h[k : k + len(joined)]
    joined = mix(joined)
    out = []
    for a, b in zip(found.bounds.tolist(), found.bounds[1:].tolist(), strict=False):
        if 0 < b - a < SHINGLE_WORDS:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for x in h[a:b]:
                    whole = whole * _STEP + x
            out.append(mix(np.array([whole])))
        else:
            out.append(joined[a : max(a, b - SHINGLE_WORDS + 1)])
    return out


def _bucket(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(df: DataFrame, text: str = "text") -> np.ndarray:
    """How many texts have a shingle of each hashed bucket, and last the number of all texts with words.

    Every task adds up counts of a fixed size; the driver gets ``partial`` sums of them.
    """
    size, partial = (1 << COUNT_BITS) + 1, 16

    def count(batches):
        counts = np.zeros(size, np.int64)
        for some in slices(batches, "text"):
            for own in shingles(some):
                if len(own):
                    counts[np.unique(_bucket(own))] += 1
                    counts[-1] += 1
        if counts[-1]:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() % partial]), pa.array([counts.tobytes()])], names=["part", "counts"])

    def add(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["counts"])

    counted = df.select(F.col(text).alias("text")).mapInArrow(count, "part long, counts binary")
    total = np.zeros(size, np.int64)
    for row in counted.repartition(partial, "part").mapInArrow(add, "counts binary").toLocalIterator():
        total += np.frombuffer(row["counts"], np.int64)
    return total


def shingle_weights(df: DataFrame, text: str = "text") -> np.ndarray:
    """A weight for each hashed shingle bucket, by the share of all texts with words that have it."""
    total = shingle_counts(df, text)
    share = total[:-1] / max(1, total[-1])
    common = np.log(np.maximum(share, COMMON) / COMMON) / np.log(1 / COMMON)
    return (1 - (1 - LEAST_IDF) * common).astype(np.float32)


def weigh(own: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in ascending order and their weights."""
    distinct, times = np.unique(own, return_counts=True)
    return distinct, (1 + np.log(times)).astype(np.float32) * idf[_bucket(distinct)]


def draw(distinct: np.ndarray, weight: np.ndarray, factors: np.ndarray = _FACTORS) -> np.ndarray:
    """A sample for each factor of a text with shingles, as hashes; ties go to the smaller shingle."""
    samples = np.arange(len(factors))
    best = np.full(len(factors), np.inf, np.float32)
    drawn = np.zeros(len(factors), np.uint64)
    for a in range(0, len(distinct), 1 << 14):  # a very long text in parts
        own, log_w = distinct[a : a + (1 << 14)], np.log(weight[a : a + (1 << 14)])
        at = (own[None, :] * factors[:, None]) >> np.uint64(48)
        rank = _UNIT[at]
        other = np.flatnonzero(log_w)
        if len(other):
            i = at[:, other]
            step = np.floor(log_w[other] / _RATE[i] + _SHIFT[i])
            rank[:, other] = _LOG_C[i] - _RATE[i] * (step - _SHIFT[i]) - _RATE[i]
        first = rank.argmin(1)
        least = rank[samples, first]
        i = at[samples, first]
        step = np.floor(log_w[first] / _RATE[i] + _SHIFT[i]).astype(np.int64)
        better = least < best
        drawn[better] = mix(own[first] + step.astype(np.uint64) * _STEP)[better]
        best = np.minimum(best, least)
    return drawn


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the shared weight by the joint weight."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64))
    joint = float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - shared
    return shared / joint if joint else 0.0


def candidate_pairs(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(a, b, agreement)`` for texts that meet in a small bucket, or in a large one with one of its two chosen members."""
    order = F.struct(F.xxhash64("key", "bucket"), "key")
    chosen = members.groupBy("bucket").agg(F.min(order).alias("first"), F.max(order).alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    others = chosen.select("bucket", F.explode(F.array("first.key", "last.key")).alias("other"))
    small = members.join(chosen.where(F.col("n").between(4, SMALL)).select("bucket"), "bucket")  # of three, two chosen ones make all pairs
    pairs = members.join(others, "bucket").select("key", "other").union(small.join(small.withColumnRenamed("key", "other"), "bucket").where("key < other").select("key", "other"))
    return _agreeing(pairs.where("key <> other").select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct(), nodes)


def _agreeing(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose samples agree well enough, with their ``agreement``."""
    samples = lambda name: nodes.select(F.col("key").alias(name), F.col("samples").alias(f"{name}_samples"))
    agree = F.aggregate(F.zip_with("a_samples", "b_samples", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return pairs.join(samples("a"), "a").join(samples("b"), "b").select("a", "b", (agree / _SAMPLES).alias("agreement")).where(F.col("agreement") >= LEAST_AGREEMENT)


def unsettled(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``(bucket, key, n, root)``: the members of large buckets that are not all linked, how many the bucket has, and their classes."""
    large = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SMALL)
    large = members.join(large, "bucket")
    if roots is None:
        return large.withColumn("root", F.col("key"))
    rooted = large.join(roots.withColumnRenamed("node", "key"), "key", "left").select("bucket", "key", "n", F.coalesce("root", "key").alias("root"))
    apart = rooted.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    return rooted.join(apart.select("bucket"), "bucket")


def centres(large: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``(bucket, centre)``: the shingles that most texts of a bucket have, with the weight that they have most often.

    About ``VOTERS`` texts of each bucket decide. No link depends on it: a centre that fits
    badly only makes more pairs to compare.
    """
    sent = texts.sparkSession.sparkContext.broadcast(idf)

    def compute(some: Texts) -> list[pa.Array]:
        both = [weigh(own, sent.value) for own in shingles(some)]
        return [pa.array([d.view(np.int64) for d, _ in both], pa.list_(pa.int64())), pa.array([w for _, w in both], pa.list_(pa.float32()))]

    voters = large.where(F.pmod(F.xxhash64("key", "bucket"), "n") < VOTERS).select("bucket", "key")
    fields = [StructField("shingle", ArrayType(LongType())), StructField("weight", ArrayType(FloatType()))]
    weighed = with_text_columns(texts.join(voters.select("key").distinct(), "key"), fields, compute)
    votes = voters.join(weighed, "key").select("bucket", F.explode(F.arrays_zip("shingle", "weight")).alias("of")).select("bucket", "of.*")
    # few votes of a shingle meet before they are dealt out, so they are counted only after that, in plain numbers
    votes = votes.repartition("bucket", "shingle").groupBy("bucket", "shingle", "weight").agg(F.count(F.lit(1)).alias("n"))
    usual = F.max_by("weight", F.col("n") + F.col("weight") / 100)  # of equally frequent weights the largest
    votes = votes.groupBy("bucket", "shingle").agg(F.sum("n").alias("votes"), usual.alias("weight")).where("votes > 1")
    most = votes.join(voters.groupBy("bucket").agg(F.count(F.lit(1)).alias("voters")), "bucket").where("2 * votes > voters")
    return most.groupBy("bucket").agg(F.collect_list(F.struct("shingle", "weight")).alias("centre"))


def changes(large: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """What each text of a bucket has more or less of than the bucket's centre, those that few texts share first.

    ``rests`` holds the weight of each change and all after it. ``excess`` is the weight of all
    changes less the text's part of what two near texts may differ in, and ``slack`` its rounding.
    """
    sent = texts.sparkSession.sparkContext.broadcast((idf, shingle_counts(texts)))
    differing = (1 - threshold) / (1 + threshold)  # of the weight of both texts of a pair at the threshold

    def compute(some: Texts) -> list[pa.Array]:
        idf, counts = sent.value
        centre = some.batch.column("centre")
        bounds, of_centre = centre.offsets.to_numpy(), centre.values
        centre_shingles, centre_weights = of_centre.field("shingle").to_numpy().view(np.uint64), of_centre.field("weight").to_numpy()
        excess, slack, changed, rests = [], [], [], []
        for own, a, b in zip(shingles(some), bounds[:-1], bounds[1:], strict=True):
            distinct, weight = weigh(own, idf)
            every, at = np.unique(np.concatenate([distinct, centre_shingles[a:b]]), return_inverse=True)
            change = np.zeros(len(every))
            change[at[: len(distinct)]] = weight
            change[at[len(distinct) :]] -= centre_weights[a:b]
            every, change = every[change != 0], change[change != 0]
            having = counts[_bucket(every)]
            order = np.lexsort((every, np.where(change > 0, having, counts[-1] - having)))
            every, change = every[order], change[order]
            total = float(weight.sum(dtype=np.float64))
            excess.append(float(np.abs(change).sum()) - differing * total)
            slack.append(SLACK * total)
            changed.append(np.where(change > 0, every, ~every).view(np.int64))
            rests.append(np.cumsum(np.abs(change)[::-1])[::-1].astype(np.float32))
        return [pa.array(excess, pa.float64()), pa.array(slack, pa.float64()), pa.array(changed, pa.list_(pa.int64())), pa.array(rests, pa.list_(pa.float32()))]

    fields = [StructField("excess", DoubleType()), StructField("slack", DoubleType()), StructField("changes", ArrayType(LongType())), StructField("rests", ArrayType(FloatType()))]
    both = large.join(centres(large, texts, idf), "bucket", "left").join(texts, "key")
    return with_text_columns(both, fields, compute).drop("centre", "n")


def hidden_pairs(changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` of texts of one bucket but different classes that may be near: with the bucket's innermost text, and others.

    Two texts are near if the weight of the changes they share reaches half the sum of their
    excesses. So a text is near the innermost one, which has the least excess, if it is near
    any text without a change in common. All others share a change among those that few have.
    A change that many texts of one class share does not pair them with each other: each pair
    has a text outside the change's largest class.
    """
    inner = changed.groupBy("bucket").agg(F.min(F.struct("excess", "key", "root", "slack")).alias("inner"))
    changed = changed.join(inner, "bucket").withColumn("slack", F.col("slack") + F.col("inner.slack"))
    reach = F.col("excess") + F.col("inner.excess")
    around = changed.where((reach <= F.col("slack")) & (F.col("root") != F.col("inner.root")))
    around = around.select(F.least("key", "inner.key").alias("a"), F.greatest("key", "inner.key").alias("b")).distinct()

    # the weight that a text shares at least with one of greater excess, and with any other
    greater = (F.col("excess") + F.greatest("excess", -F.col("inner.excess"))) / 2 - F.col("slack")
    linked = reach < -F.col("slack")
    needed = changed.select(
        "bucket", "key", "excess", F.when(linked, F.col("inner.root")).otherwise(F.col("root")).alias("root"), greater.alias("greater"),
        F.when(linked, greater).otherwise(reach / 2 - F.col("slack")).alias("any"), F.explode(F.arrays_zip("changes", "rests")).alias("of"),
    )
    rare = needed.where("of.rests >= any").select("key", "excess", "root", F.xxhash64("bucket", "of.changes").alias("change"), F.expr("of.rests >= greater").alias("own"))

    sizes = rare.groupBy("change", "root").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own"))
    shared = sizes.groupBy("change").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("classes"), F.max("own").alias("any"))
    entries = written(rare.join(shared.where("classes > 1 and any").select("change", "largest"), "change").withColumn("outside", F.col("root") != F.col("largest")).drop("largest"), "rare")
    side = lambda name, which: entries.where(which).select("change", *(F.col(c).alias(f"{name}_{c}") for c in ("key", "excess", "root")))
    both = side("a", "own and outside").join(side("b", "true"), "change").union(side("a", "own and not outside").join(side("b", "outside"), "change"))
    both = both.where("a_root <> b_root and (a_excess < b_excess or a_excess = b_excess and a_key < b_key)")
    return around, both.select(F.least("a_key", "b_key").alias("a"), F.greatest("a_key", "b_key").alias("b")).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs, with all their columns, whose exact similarity reaches the threshold."""
    sent = pairs.sparkSession.sparkContext.broadcast(idf)
    side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"{name}_text"))

    def compute(some: Texts) -> list[pa.Array]:
        first = shingles(some)
        near = []
        for others in slices(iter([some.batch]), "b_text"):
            for own in shingles(others):
                near.append(similarity(weigh(first[len(near)], sent.value), weigh(own, sent.value)) >= threshold)
        return [pa.array(near)]

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return with_text_columns(both, [StructField("near", BooleanType())], compute, "a_text").where("near").drop("near", "b_text")


def _between(pairs: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are not in one class yet."""
    if roots is None:
        return pairs.select("a", "b")
    to = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    both = pairs.join(to("a"), "a", "left").join(to("b"), "b", "left")
    return both.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")


def _grouped(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, key)`` of every row, and for every text's ``key`` its smallest ``doc_id`` and the ``root`` of its class."""
    spark: SparkSession = docs.sparkSession
    idf = shingle_weights(docs)
    sent = spark.sparkContext.broadcast(idf)

    def compute(some: Texts) -> list[pa.Array]:
        bands, samples = [], []
        for own in shingles(some):
            if len(own):
                drawn = draw(*weigh(own, sent.value))
                bands.append(mix((drawn.reshape(BANDS, ROWS) * _FACTORS[:ROWS]).sum(1)).view(np.int64))
                samples.append((drawn & np.uint64(0xFFFF)).astype(np.int64))
            else:
                bands.append([])
                samples.append([])
        return [pa.array(bands, pa.list_(pa.int64())), pa.array(samples, pa.list_(pa.int64()))]

    fields = [StructField("bands", ArrayType(LongType())), StructField("samples", ArrayType(LongType()))]
    keyed = docs.withColumn("key", F.unhex(F.md5("text")))
    rows = with_text_columns(keyed, fields, compute).withColumn("samples", F.col("samples").cast("array<int>"))
    rows = written(rows, "samples")
    nodes = rows.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("samples").alias("samples"))
    nodes = written(nodes, "nodes")
    members = nodes.select("key", F.posexplode("bands").alias("band", "value")).select("key", F.xxhash64("band", "value").alias("bucket"))
    pairs = written(candidate_pairs(members, nodes), "pairs", narrow=True)

    def texts_of(keys: DataFrame) -> DataFrame:
        first = keys.distinct().join(nodes.select("key", F.col("doc_id").alias("of")), "key")
        found = keyed.join(first, "key").where(F.col("doc_id").eqNullSafe(F.col("of"))).select("key", "text").dropDuplicates(["key"])
        return written(found, "texts")

    texts = texts_of(pairs.select(F.col("a").alias("key")).union(pairs.select("b")))

    # first each text's likeliest partner; then the pairs that could still join two classes
    likeliest = pairs.groupBy("a").agg(F.max_by("b", F.struct("agreement", "b")).alias("b"))
    roots = contract(confirmed(likeliest, texts, idf, threshold))
    left = _between(pairs.join(likeliest, ["a", "b"], "left_anti"), roots)
    roots = contract(confirmed(left, texts, idf, threshold), roots)

    apart = written(unsettled(members, roots), "members", narrow=True)
    if not apart.isEmpty():
        texts = texts_of(apart.select("key"))
        around, others = hidden_pairs(written(changes(apart, texts, idf, threshold), "changes"))
        found = written(around.union(_agreeing(others, nodes).select("a", "b")).distinct(), "pairs", narrow=True)
        roots = contract(confirmed(found, texts, idf, threshold), roots)

    classes = nodes.select("key", "doc_id", F.col("key").alias("root"))
    if roots is not None:
        classes = nodes.join(roots.withColumnRenamed("node", "key"), "key", "left").select("key", "doc_id", F.coalesce("root", "key").alias("root"))
    return rows.select("doc_id", "key"), classes


def near_duplicates(df: DataFrame, threshold: float = THRESHOLD, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``class_id`` and ``class_size`` for every row: the smallest ID of its class of equal and near texts.

    A NULL text is a class of its own; a text without words is only like equal texts.
    Rows with the same ID count each. An empty table gives no rows.
    """
    rows, classes = _grouped(df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), threshold)
    sizes = rows.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    of_root = classes.join(sizes, "key").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.sum("n").alias("class_size"))
    named = classes.join(of_root, "root").select("key", "class_id", "class_size")
    alone = rows.where("key is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return rows.join(named, "key").select("doc_id", "class_id", "class_size").union(alone)


def drop_near_duplicates(df: DataFrame, threshold: float = THRESHOLD, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each class of equal and near texts: one with the smallest ID. Rows without a text stay."""
    _, classes = _grouped(df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), threshold)
    first = classes.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    first = first.select(F.col("first.key").alias("_key"), F.col("first.doc_id").alias("_first"))
    kept = df.withColumn("_key", F.unhex(F.md5(F.col(text)))).join(first, "_key").where(F.col(doc_id).cast("long").eqNullSafe(F.col("_first")))
    return kept.dropDuplicates(["_key"]).select(df.columns).union(df.where(F.col(text).isNull()))
