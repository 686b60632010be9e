"""Number the rows of each group from 0 without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def with_rank(df: DataFrame, group: str, order: list[str], name: str, salts: int = SALTS) -> DataFrame:
    """Add ``name``: each row's place in its ``group``, gapless from 0 and fixed by ``order``.

    Rows of a group are dealt over ``salts`` parts by a hash of ``order``, numbered
    within each part, and moved on by the size of the parts before. Rows equal in
    ``order`` are numbered in any order.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int"))
    within = Window.partitionBy(group, "_salt").orderBy(*order)
    sizes = salted.groupBy(group, "_salt").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(group).alias("_group"), F.col("_salt").alias("_part"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")
    )
    return (
        salted.withColumn("_row", F.row_number().over(within) - 1)
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_salt") == F.col("_part")))
        .withColumn(name, (F.col("_row") + F.col("_before")).cast("long"))
        .drop("_salt", "_row", "_group", "_part", "_before")
    )
