"""Forecast batch run durations from location and start time.

Durations are skewed and heavy-tailed, and the error measure is the mean
absolute error, which the median minimizes. The model is therefore a table of
medians: per location and start hour of day when that cell has enough training
runs, else per location, else over all runs. Whether the finer cells help is
decided on a validation window (the last ``validation_days`` of training): if
they do not beat the per-location medians there, the per-location medians are
used. Fitting is a grouped exact median (rank-based, so a busy location is
spread over tasks); scoring is a join to the median table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.functions.clock import elapsed_seconds, utc_midnight
from opslens.operators.quantiles import exact_median

DEFAULT_SPLIT = dt.date(2026, 12, 2)


def _finished(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time"))).select(
        "run_key",
        "location",
        "start_time",
        F.hour("start_time").alias("start_hour"),
        elapsed_seconds(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
    )


def _medians(train: DataFrame, min_cell_runs: int):
    """Median tables of one training set, from one pass, written once and reused by every prediction.

    The three levels (location and hour, location, all runs) are stacked as one
    keyed table, so one rank-based median computes them all.
    """
    stacked = train.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("level"), F.col("location"), F.col("start_hour")),
                F.struct(F.lit(1).alias("level"), F.col("location"), F.lit(None).cast("int").alias("start_hour")),
                F.struct(
                    F.lit(2).alias("level"),
                    F.lit(None).cast("string").alias("location"),
                    F.lit(None).cast("int").alias("start_hour"),
                ),
            )
        ).alias("k"),
        "duration_seconds",
    ).select("k.*", "duration_seconds")
    medians = exact_median(
        stacked, ["level", "location", "start_hour"], "duration_seconds", "median", count_alias="runs"
    ).checkpoint()
    by_cell = medians.where((F.col("level") == 0) & (F.col("runs") >= min_cell_runs)).select(
        "location", "start_hour", F.col("median").alias("cell_median")
    )
    by_location = medians.where(F.col("level") == 1).select("location", F.col("median").alias("location_median"))
    # One number: the fallback for locations without training runs.
    overall = medians.where(F.col("level") == 2).select("median").first()
    return by_cell, by_location, (overall["median"] if overall else None)


def _predict(rows: DataFrame, medians, fine: bool) -> DataFrame:
    by_cell, by_location, overall = medians
    scored = rows.join(by_location, "location", "left")
    chain = [F.col("location_median"), F.lit(overall).cast("double")]
    if fine:
        scored = scored.join(by_cell, ["location", "start_hour"], "left")
        chain = [F.col("cell_median"), *chain]
    return scored.withColumn("predicted_seconds", F.greatest(F.coalesce(*chain), F.lit(0.0)))


def _mae(scored: DataFrame) -> float | None:
    return scored.agg(F.avg(F.abs(F.col("predicted_seconds") - F.col("duration_seconds")))).first()[0]


def choose_model(train: DataFrame, validation_days: int, min_cell_runs: int) -> bool:
    """True when per-(location, hour) medians beat per-location medians on the validation window."""
    last = train.agg(F.max("start_time")).first()[0]
    if last is None:
        return False
    cut = F.lit(last) - F.expr(f"INTERVAL {validation_days} DAYS")
    fit, hold = train.where(F.col("start_time") < cut), train.where(F.col("start_time") >= cut)
    medians = _medians(fit, min_cell_runs)
    fine = _mae(_predict(hold, medians, True))
    coarse = _mae(_predict(hold, medians, False))
    return fine is not None and coarse is not None and fine < coarse


def run_duration_forecast(
    runs: DataFrame,
    split: dt.date = DEFAULT_SPLIT,
    validation_days: int = 28,
    min_cell_runs: int = 8,
) -> DataFrame:
    """``(run_key, predicted_seconds)`` for every finished run starting on or after ``split``."""
    finished = _finished(runs)
    cutoff = utc_midnight(split)
    train = finished.where(F.col("start_time") < cutoff)
    future = finished.where(F.col("start_time") >= cutoff)
    fine = choose_model(train, validation_days, min_cell_runs)
    return _predict(future, _medians(train, min_cell_runs), fine).select("run_key", "predicted_seconds")


def forecast_error(runs: DataFrame, forecast: DataFrame, split: dt.date = DEFAULT_SPLIT) -> tuple[float, float]:
    """``(model MAE, baseline MAE)`` over the forecast rows; the baseline predicts each location's median."""
    finished = _finished(runs)
    train = finished.where(F.col("start_time") < utc_midnight(split))
    actual = finished.join(forecast, "run_key")
    baseline = _predict(actual.drop("predicted_seconds"), _medians(train, 1), False)
    model = actual.select(F.avg(F.abs(F.col("predicted_seconds") - F.col("duration_seconds")))).first()[0]
    return model, _mae(baseline)
