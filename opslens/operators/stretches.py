"""Split time into stretches by how many periods cover it.

Periods run from their start up to but excluding their end. Every start adds one and every
end takes one away; steps at the same instant are summed first, so periods that only touch
leave no trace, and repeated instants are combined before the shuffle. A running sum then
gives the number of active periods from each instant on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_counts(periods: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """``(*keys, at, active)``: periods active from each instant at which one starts or ends."""
    edges = F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("_step")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("_step")),
    )
    steps = periods.select(*keys, F.inline(edges)).groupBy(*keys, "at").agg(F.sum("_step").alias("_step"))
    so_far = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(*keys, "at", F.sum("_step").over(so_far).alias("active"))


def stretches(periods: DataFrame, keys: list[str], start: str, end: str, kind: Callable[[Column], Column]) -> DataFrame:
    """``(*keys, kind, from_at, to_at)``: the longest stretches in which ``kind(active)`` stays the same.

    They cover the time between the first start and the last end of each key.
    """
    in_order = Window.partitionBy(*keys).orderBy("at")
    marked = active_counts(periods, keys, start, end).withColumn("kind", kind(F.col("active")))
    changes = marked.withColumn("_before", F.lag("kind").over(in_order)).where(~F.col("kind").eqNullSafe(F.col("_before")))
    return changes.select(*keys, "kind", F.col("at").alias("from_at"), F.lead("at").over(in_order).alias("to_at")).where(
        F.col("to_at").isNotNull()
    )
