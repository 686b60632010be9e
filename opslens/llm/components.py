"""Connected components of links, found by joins: no component ever lies in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.sources.tables import scratch_path


#: Tables of narrow rows are written in one file for so many shuffle partitions.
PARTITIONS_PER_FILE = 16


def written(df: DataFrame, name: str, narrow: bool = False) -> DataFrame:
    """``df`` as a table in the shared folder: nothing before it is computed again.

    ``narrow`` rows, such as pairs of keys, are dealt evenly over fewer and larger files: a file
    for each shuffle partition takes longer to write and to open than to fill.
    """
    path = scratch_path(df.sparkSession, name)
    if narrow:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(-(-partitions // PARTITIONS_PER_FILE))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def contract(links: DataFrame, known: DataFrame | None = None) -> DataFrame | None:
    """``(node, root)`` for every node of the links ``(a, b)``: the same root for all that are connected.

    Each round joins every node to its smallest neighbour if that is smaller, which at
    least halves the nodes that still have links. ``known`` holds the result for earlier links,
    to which these are added. None if there are no links at all.
    """
    if known is not None:
        to = lambda name: known.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
        between = links.select("a", "b").join(to("a"), "a", "left").join(to("b"), "b", "left")
        added = contract(between.select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")))
        if added is None:
            return known
        onward = added.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = known.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        return written(moved.union(added.join(known, "node", "left_anti").select("node", "root")), "roots", narrow=True)
    links = written(links.select("a", "b").where("a <> b").distinct(), "links", narrow=True)
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = written(both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("root")), "parents", narrow=True)
        if roots is None:
            roots = parents
        else:
            onward = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = written(roots.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots", narrow=True)
        to = lambda name: parents.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
        links = links.join(to("a"), "a").join(to("b"), "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        links = written(links.where("a <> b").distinct(), "links", narrow=True)
    return roots
