"""Run schedules: when does each site usually start its batch run, and how long does it take?

Input is a history of batch runs ``(run_key, location, start_time, end_time)``.
Recent completed runs (the last 180 days before ``as_of``, finished after they
started) drive the usual start (the most frequent ten-minute slot of the day)
and the exact median duration per location.

Per-location aggregates are small (one row per location or per location and
slot); runs are joined back to them by location. The exact median keeps each
location's distinct durations in one aggregation buffer, which suits run
histories (thousands of runs per site); ``approx_duration_quantiles`` is the
bounded-memory alternative for very large histories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.clock import (
    add_to_time_of_day,
    clock_seconds,
    duration_text,
    elapsed_seconds,
    round_to_slot as slot_of,
    time_of_day_minutes,
    time_of_day_text,
    utc_midnight,
)
from opslens.operators.quantiles import exact_median

DEFAULT_AS_OF = dt.date(2027, 1, 1)
DEFAULT_DAYS = 180


def recent_completed_runs(runs: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Runs started on or after midnight of ``as_of - days`` that ended after they started, with durations."""
    cutoff = utc_midnight(as_of - dt.timedelta(days=days))
    return runs.where(
        (F.col("start_time") >= cutoff) & F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time"))
    ).select(
        "run_key",
        "location",
        "start_time",
        "end_time",
        elapsed_seconds(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
    )


def round_to_slot(runs: DataFrame, minutes: int = 10) -> DataFrame:
    """Every run's start rounded to the nearest ``minutes`` slot, and the slot's time of day."""
    return runs.select("run_key", _slot(runs, minutes).alias("start_slot")).withColumn(
        "slot_time", time_of_day_text(F.col("start_slot"))
    )


def _slot(runs: DataFrame, minutes: int = 10):
    return slot_of(F.col("start_time"), minutes)


def usual_start(recent: DataFrame) -> DataFrame:
    """Per location: the slot time held by most runs (ties: earliest time of day), and its run count."""
    per_slot = recent.groupBy("location", time_of_day_text(_slot(recent)).alias("slot_time")).agg(
        F.count(F.lit(1)).alias("runs_at_slot")
    )
    best = Window.partitionBy("location").orderBy(F.col("runs_at_slot").desc(), F.col("slot_time").asc())
    return (
        per_slot.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select("location", F.col("slot_time").alias("usual_start"), "runs_at_slot")
    )


def median_duration(recent: DataFrame) -> DataFrame:
    """Per location: the exact interpolated median duration in seconds.

    Ranked over range partitions (``operators.quantiles``), so a location with a
    large share of the runs is not held in one task.
    """
    return exact_median(recent, ["location"], "duration_seconds", "median_duration_seconds")


def usual_schedule(recent: DataFrame) -> DataFrame:
    """Per location: usual start, expected end (start plus median, wrapped at midnight) and median."""
    joined = usual_start(recent).join(median_duration(recent), "location")
    return joined.select(
        "location",
        F.col("usual_start").alias("start_time"),
        add_to_time_of_day(F.col("usual_start"), F.col("median_duration_seconds")).alias("end_time"),
        "median_duration_seconds",
    ).orderBy("start_time", "location")


def usual_schedule_text(recent: DataFrame) -> DataFrame:
    """Per location: usual start and the median written as days, hours, minutes and seconds."""
    joined = usual_start(recent).join(median_duration(recent), "location")
    return joined.select(
        "location",
        F.col("usual_start").alias("usual_start_time"),
        duration_text(F.col("median_duration_seconds"), "dhms").alias("usual_duration"),
    ).orderBy("usual_start_time", "location")


def format_duration(runs: DataFrame) -> DataFrame:
    """Every finished run's duration in the four report styles."""
    finished = runs.where(F.col("end_time") > F.col("start_time"))
    s = elapsed_seconds(F.col("start_time"), F.col("end_time"))
    return finished.select(
        "run_key",
        duration_text(s, "compact").alias("compact"),
        duration_text(s, "hms").alias("hms"),
        duration_text(s, "hms_rounded").alias("hms_rounded"),
        duration_text(s, "dhms").alias("dhms"),
    )


def run_schedule_deviation(recent: DataFrame) -> DataFrame:
    """Signed minutes between each recent run's start and its location's usual start, in [-720, 720)."""
    usual = usual_start(recent).select("location", "usual_start")
    joined = recent.join(usual, "location")
    diff = time_of_day_minutes(F.col("start_time")) - clock_seconds(F.col("usual_start")) / F.lit(60.0)
    return joined.select(
        "run_key",
        "location",
        "usual_start",
        (F.pmod(diff + F.lit(720.0), F.lit(1440.0)) - F.lit(720.0)).alias("deviation_minutes"),
    )


def long_running_runs(recent: DataFrame, factor: float = 2.0) -> DataFrame:
    """Recent runs that took more than ``factor`` times their location's median duration."""
    joined = recent.join(median_duration(recent), "location")
    return joined.where(F.col("duration_seconds") > F.lit(factor) * F.col("median_duration_seconds")).select(
        "run_key", "location", "duration_seconds", "median_duration_seconds"
    )


def approx_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per location over all finished runs: run count and approximate 50th, 90th and 99th percentiles."""
    finished = runs.where(F.col("end_time") > F.col("start_time")).select(
        "location", elapsed_seconds(F.col("start_time"), F.col("end_time")).alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return finished.groupBy("location").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q")).select(
        "location",
        "runs",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
