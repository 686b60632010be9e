"""When job runs were active: gaps and overlaps in their timelines, peaks of concurrent runs, and billing outside them.

A run is ``(workspace_id, job_id, run_id)``; its timeline is a set of periods, each from its
start up to but excluding its end. Periods that don't end after their start are ignored, and
repeated periods count once. Instants are handled as microseconds, so no result depends on
the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.functions.clock import MICROS_PER_SECOND
from opslens.operators.stretches import active_counts, stretches
from opslens.plans.cost import RUN_KEYS

HOUR = 3600 * MICROS_PER_SECOND


def distinct_periods(timeline: DataFrame) -> DataFrame:
    """``(run keys, s, e)``: each period of a run once, in microseconds."""
    return (
        timeline.where(F.col("period_end_time") > F.col("period_start_time"))
        .select(*RUN_KEYS, F.unix_micros("period_start_time").alias("s"), F.unix_micros("period_end_time").alias("e"))
        .distinct()
    )


def busy_stretches(timeline: DataFrame) -> DataFrame:
    """``(run keys, s, e)``: the unbroken stretches during which each run was active; they never touch."""
    found = stretches(distinct_periods(timeline), RUN_KEYS, "s", "e", lambda active: active > 0)
    return found.where("kind").select(*RUN_KEYS, F.col("from_at").alias("s"), F.col("to_at").alias("e"))


def run_timeline_anomalies(timeline: DataFrame) -> DataFrame:
    """Per run: stretches ``missing`` from the middle of its timeline and those where periods ``overlap``."""

    def kind(active: Column) -> Column:
        return F.when(active == 0, "missing").when(active > 1, "overlap").otherwise("single")

    found = stretches(distinct_periods(timeline), RUN_KEYS, "s", "e", kind).where(F.col("kind") != "single")
    return found.select(
        *RUN_KEYS,
        F.col("kind").alias("anomaly"),
        F.timestamp_micros("from_at").alias("start_time"),
        F.timestamp_micros("to_at").alias("end_time"),
        ((F.col("to_at") - F.col("from_at")) / F.lit(float(MICROS_PER_SECOND))).alias("seconds"),
    )


def peak_concurrent_runs(timeline: DataFrame) -> DataFrame:
    """Per workspace and UTC day: the most runs active at one instant, and the first such instant.

    Runs are counted hour by hour, so a busy workspace is spread over many tasks; a day's
    peak is the greatest of its hours'.
    """
    hours = F.sequence(F.floor(F.col("s") / HOUR), F.floor((F.col("e") - 1) / HOUR))
    pieces = busy_stretches(timeline).select("workspace_id", "s", "e", F.explode(hours).alias("hour")).select(
        "workspace_id",
        "hour",
        F.greatest("s", F.col("hour") * HOUR).alias("s"),
        F.least("e", (F.col("hour") + 1) * HOUR).alias("e"),
    )
    peak = F.max(F.struct("active", (-F.col("at")).alias("earliest")))
    per_day = (
        active_counts(pieces, ["workspace_id", "hour"], "s", "e")
        .groupBy("workspace_id", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day"))
        .agg(peak.alias("peak"))
    )
    return per_day.select(
        "workspace_id", "day", F.col("peak.active").alias("peak_runs"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_time")
    )


def run_billing_audit(usage: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per run: billed job compute, the part billed while the run wasn't active, and a status.

    A record is outside when no stretch of its time falls within a period of its run. Records
    are summed per run and time span before they meet the run's active stretches. Statuses, first that applies:
    ``no timeline``, ``not billed``, ``billed while inactive``, ``consistent``.
    """
    records = (
        usage.where((F.col("billing_origin_product") == "JOBS") & (F.col("usage_type") == "COMPUTE_TIME"))
        .select(
            "record_id",
            "workspace_id",
            F.col("usage_metadata.job_id").alias("job_id"),
            F.col("usage_metadata.job_run_id").alias("run_id"),
            F.unix_micros("usage_start_time").alias("from_at"),
            F.unix_micros("usage_end_time").alias("to_at"),
            "usage_quantity",
        )
        .where(F.col("job_id").isNotNull() & F.col("run_id").isNotNull())
        .dropDuplicates(["record_id"])
    )
    span = [*RUN_KEYS, "from_at", "to_at"]
    billed = records.groupBy(*span).agg(F.sum("usage_quantity").alias("quantity"))
    busy = busy_stretches(timeline).select(*[F.col(k).alias(f"_{k}") for k in RUN_KEYS], "s", "e")
    inside = F.greatest("from_at", "s") < F.least("to_at", "e")
    for k in RUN_KEYS:
        inside = inside & (F.col(k) == F.col(f"_{k}"))
    checked = billed.join(busy, inside, "left").groupBy(*span).agg(
        F.first("quantity").alias("quantity"), (F.count("s") == 0).alias("outside")
    )
    per_run = checked.groupBy(*RUN_KEYS).agg(
        F.sum("quantity").alias("billed"),
        F.sum(F.when(F.col("outside"), F.col("quantity"))).alias("unseen"),
        F.bool_or("outside").alias("any_outside"),
    )
    runs = timeline.select(*RUN_KEYS).distinct().withColumn("in_timeline", F.lit(True))
    status = (
        F.when(F.col("in_timeline").isNull(), "no timeline")
        .when(F.col("billed").isNull(), "not billed")
        .when(F.col("any_outside"), "billed while inactive")
        .otherwise("consistent")
    )
    return per_run.join(runs, RUN_KEYS, "full").select(
        *RUN_KEYS,
        F.coalesce("billed", F.lit(0)).cast("decimal(28,6)").alias("billed_quantity"),
        F.coalesce("unseen", F.lit(0)).cast("decimal(28,6)").alias("outside_quantity"),
        status.alias("status"),
    )
