"""The failure model is checked on held-out later runs: calibrated, never worse than the base rate."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from opslens.plans import failures


@pytest.fixture(scope="module")
def scored(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    timeline = spark.read.parquet(f"{base}/run_timeline.parquet")
    specs = spark.read.parquet(f"{base}/run_specs.parquet")
    out = failures.run_failure_classifier(timeline, specs).cache()
    return timeline, out


def test_every_run_is_scored_once(scored):
    timeline, out = scored
    assert out.count() == timeline.select("run_id").distinct().count()
    assert out.select("run_id").distinct().count() == out.count()
    bad = out.where(~F.col("failure_probability").between(0.0, 1.0) | F.col("failure_probability").isNull())
    assert bad.count() == 0
    # Canceled and unfinished runs are scored but carry no label.
    unlabelled = out.where(F.col("failed").isNull()).select("result_state").distinct().collect()
    assert {r["result_state"] for r in unlabelled} <= {None, "CANCELED"}


def test_held_out_runs_are_no_worse_than_the_base_rate(scored):
    _, out = scored
    report = failures.evaluate(out, "test")
    assert report["runs"] > 20
    assert report["log_loss"] <= report["base_log_loss"] * 1.02
    assert abs(report["predicted_rate"] - report["base_rate"]) < 0.05


def test_a_real_signal_is_learned(spark):
    # Made-up runs for the test: configuration "risky" fails 80% of the time, the rest 5%.
    rng = random.Random(7)
    start = dt.datetime(2026, 7, 1)
    periods, documents = [], []
    for i in range(1200):
        config = rng.choice(["risky", "steady", "steady", "steady"])
        failed = rng.random() < (0.8 if config == "risky" else 0.05)
        t0 = start + dt.timedelta(hours=3 * i)
        run_id = str(10_000 + i)
        periods.append(("w", "42", run_id, "a", t0, t0 + dt.timedelta(minutes=30),
                        "FAILED" if failed else "SUCCEEDED", None, None, None, {"config_name": config}))
        doc = (f'{{"job_id": 42, "run_id": {run_id}, "start_time": {int(t0.timestamp() * 1000)}, "end_time": 0, '
               f'"cluster_spec": {{"new_cluster": {{"node_type_id": "gp4_v3", "num_workers": 4}}}}}}')
        documents.append((run_id, t0, doc))
    timeline = spark.createDataFrame(
        periods,
        "workspace_id string, job_id string, run_id string, account_id string, period_start_time timestamp, "
        "period_end_time timestamp, result_state string, termination_code string, trigger_type string, "
        "run_type string, custom_tags map<string,string>",
    )
    specs = spark.createDataFrame(documents, "run_id string, fetched_at timestamp, document string")
    out = failures.run_failure_classifier(timeline, specs)
    report = failures.evaluate(out, "test")
    assert report["runs"] > 100
    assert report["auc"] > 0.85
    assert report["log_loss"] < 0.8 * report["base_log_loss"]
    risky = out.where((F.col("config_name") == "risky") & (F.col("split") == "test"))
    assert risky.agg(F.avg("failure_probability")).first()[0] == pytest.approx(0.8, abs=0.1)


def test_runs_are_learned_from_in_few_partitions(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        timeline, specs = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("run_timeline", "run_specs"))
        out = failures.run_failure_classifier(timeline, specs, reg_param=1.0)
        assert out.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
