"""Interval and range joins expressed as equi-joins plus a range condition.

Spark has no interval join. A join on an equality key plus a range predicate is
still a hash or sort-merge join on the key (never a nested loop); when there is
no natural key, ``range_join_by_bins`` adds one by cutting each interval into bins,
joining on the bins of the point and then applying the exact range condition.

Sums over the points of an interval need no join at all: see ``totals_within``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A bin is an hour wide at the first level, and at each next one so many times as wide.
SPREAD, LEVELS = 8, 4


def valid_at(point: Column, start: Column, end: Column, end_inclusive: bool = True) -> Column:
    """``start <= point`` and (``end`` is NULL, or ``point <= end`` / ``point < end``)."""
    upper = point <= end if end_inclusive else point < end
    return (start <= point) & (end.isNull() | upper)


def nested_bins(start: Column, end: Column) -> Column:
    """The fewest aligned bins that cover all hours from ``start`` to ``end``, as ``(level, bin)``.

    A bin of a level is ``SPREAD`` times as wide as one of the level below, so a long
    interval takes a few wide bins inside and narrow ones at its ends only.
    """
    hour = lambda t: F.floor(F.unix_seconds(t) / 3600).cast("long")
    first, after = hour(start), hour(end) + 1
    bin_of = lambda level: lambda k: F.struct(F.lit(level).alias("level"), k.alias("bin"))
    up, down = (lambda level: F.ceil(first / SPREAD**level).cast("long")), (lambda level: F.floor(after / SPREAD**level).cast("long"))
    parts = []
    for level in range(LEVELS):
        a, b = up(level), down(level)
        runs = [(a, b)]
        if level < LEVELS - 1:  # what the next level covers is left out
            inner = up(level + 1) < down(level + 1)
            runs = [(a, F.when(inner, SPREAD * up(level + 1)).otherwise(b)), (F.when(inner, SPREAD * down(level + 1)).otherwise(b), b)]
        for x, y in runs:
            parts.append(F.when(x < y, F.transform(F.sequence(x, F.greatest(x, y - 1)), bin_of(level))))
    return F.flatten(F.array_compact(F.array(*parts)))


def range_join_by_bins(intervals: DataFrame, points: DataFrame, start: str, end: str, point: str) -> DataFrame:
    """Every (interval, point) pair with ``start <= point <= end`` (both inclusive).

    Intervals are exploded into nested bins, so a year takes fewer than a hundred rows;
    points are keyed by their bin at each level. Each point of an interval lies in exactly one
    of its bins. Column names of the two sides must not clash (except the internal ``_at``).

    The intervals of a point follow each other in the result. So a column of the points holds
    equal values in a row, which take next to no space in a columnar file, however many pairs there are.
    """
    # An interval that ends before it starts holds no point.
    binned = intervals.where(F.col(start) <= F.col(end)).withColumn("_at", F.explode(nested_bins(F.col(start), F.col(end))))
    hour = F.floor(F.unix_seconds(F.col(point)) / 3600)
    levels = F.array(*(F.struct(F.lit(k).alias("level"), F.floor(hour / SPREAD**k).cast("long").alias("bin")) for k in range(LEVELS)))
    joined = points.withColumn("_at", F.explode(levels)).join(binned, "_at").where(F.col(point).between(F.col(start), F.col(end)))
    return joined.select(*(F.col(f"`{c}`") for c in intervals.columns + points.columns))


def totals_within(intervals: DataFrame, points: DataFrame, key: str, start: str, end: str, point: str, values: list[str]) -> DataFrame:
    """``key`` and the sum of each of ``values`` over the points with ``start <= point <= end`` (both inclusive).

    Running totals are looked up at both ends of an interval: what is summed up to its end, less
    what comes before its start. So an interval takes two rows, however long it is and however many
    points it holds. Totals run within each hour; those of whole hours are added up in one small table.
    """
    hour = lambda df: df.withColumn("_hour", F.date_trunc("hour", "_time"))
    marks = F.array(
        F.struct(F.col(start).alias("time"), F.lit(0).alias("place"), F.lit(-1).alias("sign")),
        F.struct(F.col(end).alias("time"), F.lit(2).alias("place"), F.lit(1).alias("sign")),
    )
    ends = intervals.where(F.col(start) <= F.col(end)).select(F.col(key).alias("_key"), F.explode(marks).alias("m"))
    ends = ends.select("_key", F.col("m.time").alias("_time"), F.col("m.place").alias("_place"), F.col("m.sign").alias("_sign"))
    events = hour(points.select(F.col(point).alias("_time"), F.lit(1).alias("_place"), *values).unionByName(ends, allowMissingColumns=True))
    upto = Window.partitionBy("_hour").orderBy("_time", "_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.select("_key", "_hour", "_sign", *(F.coalesce(F.sum(v).over(upto), F.lit(0)).alias(v) for v in values)).where("_sign is not null")
    whole = events.groupBy("_hour").agg(*(F.sum(v).alias(v) for v in values))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select("_hour", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values))
    summed = within.join(before, "_hour").groupBy("_key").agg(*(F.sum(F.col("_sign") * (F.col(v) + F.col(f"_before_{v}"))).alias(v) for v in values))
    return summed.withColumnRenamed("_key", key)
