"""Score each job run's hourly usage, and each run's cost, against the history of its job.

Every run bills usage hour by hour. An hour is unusual when its net quantity
is far from what the job usually bills in an hour. The score is a robust
z-score, so a few huge hours cannot hide themselves by inflating the spread:

    z = (quantity - median) / (1.4826 * MAD)

with the median and the median absolute deviation (MAD) over all hourly
quantities of the job. When more than half of a job's hours bill exactly the
median (MAD = 0), the spread falls back to 1.2533 times the mean absolute
deviation; when that is 0 too, every hour equals the median and scores 0.
An hour is flagged when ``|z|`` exceeds ``threshold`` (3.5 by default). The
same score over one priced cost per run (``run_cost_anomalies``) finds runs
that cost far more or less than their job's usual run.

Plan: redelivered records are removed with a group by record ID, then
quantities are netted per run and hour (corrections included), both with
partial aggregation. Job medians come from ``percentile_approx``, a bounded
sketch merged map-side, so a job holding a large share of all rows never puts
all its values in one task (an exact median would). The per-job statistics
have one row per job; they are broadcast after a size check. The hourly
table is read three times (median, deviation, scores); a job should write it
once and score the written table, so the ledger is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.plans.cost import job_compute_usage

# Scale factors that make MAD and the mean absolute deviation estimate a normal standard deviation.
MAD_TO_SD = 1.4826
MEAN_AD_TO_SD = 1.2533
DEFAULT_THRESHOLD = 3.5
# Relative error of the approximate median is about 1 / accuracy.
DEFAULT_ACCURACY = 10000


def hourly_run_usage(usage: DataFrame) -> DataFrame:
    """``(job_id, run_id, usage_hour, quantity, records)``: net job compute quantity per run and hour."""
    records = (
        job_compute_usage(usage)
        .where(F.col("job_id").isNotNull() & F.col("run_id").isNotNull())
        .dropDuplicates(["record_id"])
    )
    return records.groupBy("job_id", "run_id", F.date_trunc("hour", "usage_start_time").alias("usage_hour")).agg(
        F.sum("usage_quantity").cast("double").alias("quantity"),
        F.count(F.lit(1)).alias("records"),
    )


def robust_profile(df: DataFrame, keys: list[str], value: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``(*keys, count, median, mad, mean_ad)`` of ``value`` per group, from mergeable sketches."""
    centre = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.percentile_approx(value, 0.5, accuracy).alias("median")
    )
    deviations = df.join(centre, keys).select(
        *keys, F.abs(F.col(value) - F.col("median")).alias("_dev")
    )
    spread = deviations.groupBy(*keys).agg(
        F.percentile_approx("_dev", 0.5, accuracy).alias("mad"), F.avg("_dev").alias("mean_ad")
    )
    return centre.join(spread, keys)


def robust_z_scores(
    df: DataFrame, keys: list[str], value: str, threshold: float = DEFAULT_THRESHOLD, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """``df`` with its group's ``count``, ``median`` and ``mad``, ``robust_z`` and ``is_anomaly``.

    ``df`` is read three times (median, deviation, scores); materialize it first when it is costly.
    """
    profile = robust_profile(df, keys, value, accuracy)
    scale = F.coalesce(
        F.nullif(F.col("mad") * F.lit(MAD_TO_SD), F.lit(0.0)),
        F.nullif(F.col("mean_ad") * F.lit(MEAN_AD_TO_SD), F.lit(0.0)),
    )
    z = F.when(scale.isNull(), F.lit(0.0)).otherwise((F.col(value) - F.col("median")) / scale)
    return (
        df.join(profile, keys)
        .withColumn("robust_z", z)
        .withColumn("is_anomaly", F.abs("robust_z") > F.lit(threshold))
        .drop("mean_ad")
    )


def usage_anomaly_scores(
    usage: DataFrame, threshold: float = DEFAULT_THRESHOLD, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Per run and hour: net quantity, the job's median and spread, the robust z-score and the flag."""
    return score_hourly_usage(hourly_run_usage(usage), threshold, accuracy)


def score_hourly_usage(
    hourly: DataFrame, threshold: float = DEFAULT_THRESHOLD, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Scores for a table of ``hourly_run_usage``, which is read three times (materialize it first)."""
    return robust_z_scores(hourly, ["job_id"], "quantity", threshold, accuracy).select(
        "job_id",
        "run_id",
        "usage_hour",
        "quantity",
        "records",
        F.col("count").alias("job_hours"),
        F.col("median").alias("job_median"),
        F.col("mad").alias("job_mad"),
        "robust_z",
        "is_anomaly",
    )


def run_cost_anomalies(
    run_costs: DataFrame, threshold: float = DEFAULT_THRESHOLD, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Per priced run: its cost, the usual cost of its job's runs, the robust z-score and the flag.

    ``run_costs`` has one row per run (``workspace_id, job_id, run_id,
    total_run_usd``); each run is scored against all runs of its job.
    """
    costs = run_costs.withColumn("run_usd", F.col("total_run_usd").cast("double"))
    return robust_z_scores(costs, ["workspace_id", "job_id"], "run_usd", threshold, accuracy).select(
        "workspace_id",
        "job_id",
        "run_id",
        "run_usd",
        F.col("count").alias("job_runs"),
        F.col("median").alias("job_median_usd"),
        F.col("mad").alias("job_mad_usd"),
        "robust_z",
        "is_anomaly",
    )


def run_anomaly_summary(scores: DataFrame) -> DataFrame:
    """Per run: hours scored, hours flagged and the largest absolute score."""
    return scores.groupBy("job_id", "run_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if("is_anomaly").alias("anomalous_hours"),
        F.max(F.abs("robust_z")).alias("max_abs_z"),
    )
