"""Exact interpolated medians per group, without holding any group's values in one task.

Spark's exact ``percentile`` keeps a count per distinct value of each group in
one aggregation buffer; for continuous values (durations to the microsecond)
that is one entry per row, so a group holding a third of all rows must fit in
one task's memory. Here the median is found by ranks instead:

1. the rows are range-partitioned on ``(group keys, value)``, so a large group
   is spread over many partitions, each holding a sorted slice of it;
2. rows are counted per group and partition (a small table), and a running sum
   over the partitions of each group gives the rank at which each slice starts;
3. only the slices holding the two middle ranks are kept, and the rows of each
   kept slice are ranked inside it (one slice is at most one partition);
4. the median is the lower middle value plus the fraction of the gap to the
   upper one, as in ``percentile(value, 0.5)``: position ``0.5 * (n - 1)``.

NULL values are ignored, as in the built-in aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ALL = "_all_rows"


def exact_median(
    df: DataFrame,
    keys: list[str],
    value: str,
    alias: str,
    partitions: int | None = None,
    count_alias: str | None = None,
) -> DataFrame:
    """``(*keys, alias)``: the exact interpolated median of ``value`` per group (all rows when ``keys`` is empty).

    With ``count_alias`` the number of non-NULL values of the group is returned too.
    """
    group = list(keys) if keys else [_ALL]
    data = df.select(*([F.col(k) for k in keys] or [F.lit(0).alias(_ALL)]), F.col(value).cast("double").alias("_v"))
    data = data.where(F.col("_v").isNotNull())
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a seeded sample of the input, so a recomputed stage places rows the same way.
    ranged = data.repartitionByRange(n_parts, *group, "_v").withColumn("_slice", F.spark_partition_id())

    slices = ranged.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    by_group = Window.partitionBy(*group)
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(
        *group,
        "_slice",
        "_rows",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(by_group).alias("_n"),
    )
    position = (F.col("_n") - 1) / F.lit(2.0)
    targets = starts.select(
        *group,
        "_slice",
        "_start",
        F.floor(position).alias("_lo"),
        F.ceil(position).alias("_hi"),
        (position - F.floor(position)).alias("_frac"),
        "_rows",
        "_n",
    ).where(
        ((F.col("_lo") >= F.col("_start")) & (F.col("_lo") < F.col("_start") + F.col("_rows")))
        | ((F.col("_hi") >= F.col("_start")) & (F.col("_hi") < F.col("_start") + F.col("_rows")))
    )
    # Group keys may be NULL (a group of its own, as in groupBy), so they are matched null-safely.
    # At most two rows per group; adaptive execution broadcasts it from its measured size at run time.
    wanted = targets.select(
        *[F.col(k).alias(f"_t_{k}") for k in group],
        F.col("_slice").alias("_t_slice"),
        "_start",
        "_lo",
        "_hi",
        "_frac",
        "_n",
    )
    on = F.col("_slice") == F.col("_t_slice")
    for k in group:
        on = on & F.col(k).eqNullSafe(F.col(f"_t_{k}"))
    kept = ranged.join(wanted, on).drop(*[f"_t_{k}" for k in group], "_t_slice")
    in_slice = Window.partitionBy(*group, "_slice").orderBy("_v")
    ranked = kept.withColumn("_rank", F.col("_start") + F.row_number().over(in_slice) - 1)
    middle = ranked.where((F.col("_rank") == F.col("_lo")) | (F.col("_rank") == F.col("_hi")))
    medians = middle.groupBy(*group).agg(
        F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.first("_frac").alias("_frac"), F.first("_n").alias("_n")
    )
    extra = [F.col("_n").alias(count_alias)] if count_alias else []
    result = medians.select(
        *group, (F.col("_low") + F.col("_frac") * (F.col("_high") - F.col("_low"))).alias(alias), *extra
    )
    return result.drop(_ALL) if not keys else result
