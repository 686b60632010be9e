"""Physical plans have the shape the jobs rely on at scale: pruned partitions, pushed filters, no nested loops."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from opslens import jobs
from opslens.sources import files


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_scan_prunes_to_one_folder(spark, tiny):
    full = spark.read.parquet(f"{tiny}/ledger_entries.parquet")
    first_day = full.agg(F.min("business_date")).first()[0]
    ledger = full.where(F.col("business_date") < F.lit(first_day + dt.timedelta(days=5)))
    out = tempfile.mkdtemp(prefix="plan-test-", dir="/tmp") + "/ledger"
    files.write_partitioned(ledger, out, ["business_date", "business_group_location"])
    day = first_day
    part = files.scan_partition(spark, out, ledger.schema, business_date=day, business_group_location="NORTH_HUB")
    plan = _plan(part)
    assert "PartitionFilters: [" in plan and "business_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    expected = ledger.where((F.col("business_date") == day) & (F.col("business_group_location") == "NORTH_HUB"))
    assert part.count() == expected.count()


def test_job_usage_filters_reach_the_scan(spark, tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(jobs.job_compute_usage(spark, tiny))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(billing_origin_product,JOBS)" in pushed and "EqualTo(usage_type,COMPUTE_TIME)" in pushed
    schema = plan.split("ReadSchema: ")[1]
    assert "memo" not in schema and "custom_tags" not in schema


def test_interval_and_range_joins_have_no_nested_loops(spark, tiny):
    for df in (jobs.price_usage(spark, tiny), jobs.usage_in_run_window(spark, tiny), jobs.usage_totals(spark, tiny)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_validation_predicts_run_failures(spark, tiny):
    problems = {r["ID"] for r in jobs.validate_rule_items(spark, tiny).collect()}
    failed = {r["ID"] for r in jobs.dq_rule_counts(spark, tiny).where(F.col("error").isNotNull()).collect()}
    assert failed and failed == problems
