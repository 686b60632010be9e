"""The rank-based exact median equals Spark's exact percentile, also for a group holding most rows."""

import random

import pytest
from pyspark.sql import functions as F

from opslens.operators.quantiles import exact_median


def _builtin(df, keys, value):
    return {tuple(r[k] for k in keys): r["m"] for r in df.groupBy(*keys).agg(F.percentile(value, 0.5).alias("m")).collect()}


def test_hot_group_ties_nulls_and_small_groups(spark):
    # Made-up values: one group holds 80% of rows, with ties; odd and even sizes; a one-row and an all-NULL group.
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 500)) + rng.random() * (i % 2)) for i in range(4000)]
    rows += [("even", float(v)) for v in (1, 2, 3, 10)] + [("odd", float(v)) for v in (5, 1, 9)]
    rows += [("one", 7.5), ("nulls", None), ("nulls", None), (None, 4.0), (None, 6.0)]
    rows += [("warm", float(rng.gauss(100, 30))) for _ in range(900)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"],): r["m"] for r in exact_median(df, ["g"], "v", "m", partitions=16).collect()}
    expected = {k: v for k, v in _builtin(df, ["g"], "v").items() if v is not None}
    assert got.keys() == expected.keys()
    for key in expected:
        assert got[key] == pytest.approx(expected[key], rel=1e-12, abs=1e-12), key


def test_whole_table_and_real_durations(spark, tiny):
    runs = spark.read.parquet(f"{tiny}/batch_runs.parquet").where(F.col("end_time") > F.col("start_time"))
    runs = runs.withColumn("d", (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6))
    got = {(r["location"],): r["m"] for r in exact_median(runs, ["location"], "d", "m", partitions=7).collect()}
    expected = _builtin(runs, ["location"], "d")
    assert got.keys() == expected.keys()
    for key in expected:
        assert got[key] == pytest.approx(expected[key], rel=1e-12)
    overall = exact_median(runs, [], "d", "m").first()["m"]
    assert overall == pytest.approx(runs.agg(F.percentile("d", 0.5)).first()[0], rel=1e-12)
