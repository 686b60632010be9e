"""Pairs and sums over intervals against brute force, on made-up intervals from seconds to years."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from opslens.operators import intervals


def _made_up(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 2, 28, 22, 30, tzinfo=dt.timezone.utc)
    at = lambda: start + dt.timedelta(seconds=draw.choice([0, 3600, draw.randrange(400 * 86400)]))
    points = [(at(), draw.randrange(-5, 50)) for _ in range(400)]
    windows = []
    for k in range(120):
        a = draw.choice([at(), points[k][0]])
        windows.append((k, a, draw.choice([a, a - dt.timedelta(hours=1), a + dt.timedelta(hours=draw.randrange(1, 9000)), points[k + 1][0]])))
    frames = spark.createDataFrame(windows, "k long, a timestamp, b timestamp"), spark.createDataFrame(points, "p timestamp, v long")
    expected = {k: [(p, v) for p, v in points if a <= p <= b] for k, a, b in windows}
    return frames, expected, {k: (a, b) for k, a, b in windows}


def test_range_join_equals_all_pairs(spark):
    (windows, points), expected, _ = _made_up(spark)
    found = intervals.range_join_by_bins(windows, points, "a", "b", "p").select("k", "v").collect()
    assert Counter(map(tuple, found)) == Counter((k, v) for k, own in expected.items() for _, v in own)


def test_the_intervals_of_a_point_follow_each_other(spark):
    windows = spark.range(60).selectExpr("id k", "timestamp'2026-03-01 10:00:00' a", "timestamp'2026-03-01 10:30:00' b")
    points = spark.range(70).selectExpr("timestamp'2026-03-01 10:10:00' p", "id v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent to every task
    try:
        found = [r["v"] for r in intervals.range_join_by_bins(windows, points, "a", "b", "p").select("v", "k").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(found) == 60 * 70
    assert sum(x != y for x, y in zip(found, found[1:], strict=False)) == 69


def test_totals_equal_sums_over_pairs(spark):
    (windows, points), expected, ends = _made_up(spark)
    found = intervals.totals_within(windows, points.withColumn("n", F.lit(1)), "k", "a", "b", "p", ["n", "v"])
    assert {r["k"]: (r["n"], r["v"]) for r in found.collect()} == {k: (len(own), sum(v for _, v in own)) for k, own in expected.items() if ends[k][0] <= ends[k][1]}


def test_a_year_takes_few_bins(spark):
    year = spark.sql("SELECT timestamp'2026-01-01 00:30:00' a, timestamp'2027-01-01 05:00:00' b")
    bins = year.select(intervals.nested_bins(F.col("a"), F.col("b")).alias("x")).first()["x"]
    covered = Counter(h for level, k in bins for h in range(k * intervals.SPREAD**level, (k + 1) * intervals.SPREAD**level))
    assert len(bins) < 100 and set(covered.values()) == {1} and len(covered) == 365 * 24 + 6
