"""Jobs on inputs that are easy to get wrong: stored tables in several files, other time zones, odd queries and windows."""

import pytest
from pyspark.sql import functions as F

from opslens import jobs
from opslens.operators.intervals import range_join_by_bins
from opslens.sources.catalog import dataset_tables
from opslens.sources.tables import scratch_path


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def in_parts(spark, tiny):
    base = scratch_path(spark, "in-parts")
    for name in ("messages", "billing_usage"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job", ["consume_events", "message_dedup_stream", "stream_message_counts", "stream_usage_net_by_run"])
def test_streams_read_tables_stored_in_parts(job, spark, tiny, in_parts):
    whole = _rows(getattr(jobs, job)(spark, tiny))
    assert whole and _rows(getattr(jobs, job)(spark, in_parts)) == whole
    assert dataset_tables(spark, in_parts) == ["billing_usage", "messages"]


@pytest.mark.parametrize("job", ["round_to_slot", "usual_start", "run_schedule_deviation", "node_type_cost_share", "message_event_counts", "table_query_popularity"])
def test_days_and_times_are_utc_in_any_session(job, spark, tiny):
    count = lambda: getattr(jobs, job)(spark, tiny).select([F.col(c).cast("long") if t == "timestamp" else F.col(c) for c, t in getattr(jobs, job)(spark, tiny).dtypes])
    utc = _rows(count())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert _rows(count()) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_window_that_ends_before_it_starts_holds_nothing(spark):
    windows = spark.sql("SELECT * FROM VALUES (1, TIMESTAMP'2026-01-01 05:00', TIMESTAMP'2026-01-01 02:00'), (2, TIMESTAMP'2026-01-01 01:00', TIMESTAMP'2026-01-01 04:00') AS t(id, a, b)")
    points = spark.sql("SELECT TIMESTAMP'2026-01-01 03:00' AS p")
    assert [r["id"] for r in range_join_by_bins(windows, points, "a", "b", "p").collect()] == [2]
