"""Approximate aggregates stay within their stated error of the exact values; the forecast beats its baseline."""

import math
import os

import pytest
from pyspark.sql import functions as F

from opslens import jobs
from opslens.plans import forecast


def _rank_error(values, estimate, q):
    """How far, as a fraction of the group, the estimate's rank is from the wanted rank ``q``."""
    ordered = sorted(values)
    below = sum(1 for v in ordered if v < estimate)
    at_or_below = sum(1 for v in ordered if v <= estimate)
    target = q * len(ordered)
    if below <= target <= at_or_below:
        return 0.0
    return min(abs(below - target), abs(at_or_below - target)) / len(ordered)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_distinct_runs_within_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    usage = spark.read.parquet(f"{base}/billing_usage.parquet")
    exact = {
        (r["usage_date"], r["sku_name"]): (r["runs"], r["rows"])
        for r in usage.groupBy("usage_date", "sku_name").agg(
            F.count_distinct("usage_metadata.job_run_id").alias("runs"), F.count(F.lit(1)).alias("rows")
        ).collect()
    }
    got = {(r["usage_date"], r["sku_name"]): (r["runs"], r["rows"]) for r in jobs.approx_distinct_runs_by_sku_day(spark, base).collect()}
    assert got.keys() == exact.keys()
    for key, (runs, rows) in exact.items():
        assert got[key][1] == rows
        assert abs(got[key][0] - runs) <= 0.05 * runs, key


def test_duration_quantiles_within_rank_error(spark, tiny):
    runs = spark.read.parquet(f"{tiny}/batch_runs.parquet").where(F.col("end_time") > F.col("start_time"))
    values = {}
    for r in runs.select("location", ((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6).alias("d")).collect():
        values.setdefault(r["location"], []).append(r["d"])
    for r in jobs.approx_duration_quantiles(spark, tiny).collect():
        group = values[r["location"]]
        assert r["runs"] == len(group)
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_error(group, r[column], q) <= 1 / 10000 + 1 / len(group), (r["location"], q)


def test_forecast_beats_location_medians_on_later_runs(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    runs = spark.read.parquet(f"{base}/batch_runs.parquet")
    predicted = forecast.run_duration_forecast(runs).cache()
    finished_later = forecast._finished(runs).where(F.col("start_time") >= F.lit(forecast.DEFAULT_SPLIT))
    assert predicted.count() == finished_later.count() > 0
    assert predicted.where(F.col("predicted_seconds").isNull()).count() == 0
    model, baseline = forecast.forecast_error(runs, predicted)
    assert math.isfinite(model) and model <= baseline * 1.001
