"""Robust usage scores equal a brute-force pandas computation over the same records."""

import math

import pandas as pd
import pytest

from opslens import jobs


def _lower_median(values):
    ordered = sorted(values)
    return ordered[math.ceil(0.5 * len(ordered)) - 1]


def _expected(base):
    raw = pd.read_parquet(f"{base}/billing_usage.parquet")
    meta = pd.json_normalize(raw["usage_metadata"].tolist())
    raw = raw.assign(job_id=meta["job_id"].values, run_id=meta["job_run_id"].values)
    kept = raw[
        (raw["billing_origin_product"] == "JOBS")
        & (raw["usage_type"] == "COMPUTE_TIME")
        & raw["job_id"].notna()
        & raw["run_id"].notna()
    ].drop_duplicates("record_id")
    start = pd.to_datetime(kept["usage_start_time"])
    if start.dt.tz is not None:
        start = start.dt.tz_convert(None)
    kept = kept.assign(hour=start.dt.floor("h"),
                       q=kept["usage_quantity"].astype(float))
    hourly = kept.groupby(["job_id", "run_id", "hour"], as_index=False)["q"].sum()
    out = {}
    for job, part in hourly.groupby("job_id"):
        median = _lower_median(part["q"].tolist())
        dev = (part["q"] - median).abs()
        mad = _lower_median(dev.tolist())
        scale = mad * 1.4826 or dev.mean() * 1.2533
        for r in part.itertuples():
            out[(job, r.run_id, r.hour.to_pydatetime())] = (r.q, median, 0.0 if not scale else (r.q - median) / scale)
    return out


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_scores_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = _expected(base)
    got = jobs.usage_anomaly_scores(spark, base).collect()
    assert len(got) == len(expected)
    for r in got:
        q, median, z = expected[(r["job_id"], r["run_id"], r["usage_hour"])]
        assert r["quantity"] == pytest.approx(q, abs=1e-9)
        assert r["job_median"] == pytest.approx(median, abs=1e-9)
        assert r["robust_z"] == pytest.approx(z, rel=1e-9, abs=1e-9)
        assert r["is_anomaly"] == (abs(z) > 3.5)
    assert any(r["is_anomaly"] for r in got) or folder == "odd"


def test_generic_scores_on_made_up_groups(spark):
    from opslens.plans import anomalies

    # Made-up values: a large group with one outlier, a group where most values tie (MAD 0),
    # a constant group and a single-row group.
    rows = [("big", float(v)) for v in list(range(100)) * 5] + [("big", 10_000.0)]
    rows += [("ties", 5.0)] * 9 + [("ties", 6.0), ("ties", 50.0)]
    rows += [("flat", 2.0)] * 4 + [("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = anomalies.robust_z_scores(df, ["g"], "v").collect()
    assert len(got) == len(rows)
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append(r)
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby("g"):
        median = _lower_median(part["v"].tolist())
        dev = (part["v"] - median).abs()
        scale = _lower_median(dev.tolist()) * 1.4826 or dev.mean() * 1.2533
        for r in by_group[g]:
            assert r["median"] == median
            expected = 0.0 if not scale else (r["v"] - median) / scale
            assert r["robust_z"] == pytest.approx(expected, rel=1e-9, abs=1e-9)
    flagged = {(r["g"], r["v"]) for r in got if r["is_anomaly"]}
    assert flagged == {("big", 10_000.0), ("ties", 50.0)}


def test_run_cost_anomalies_score_every_priced_run(spark, tiny):
    from opslens.plans import cost

    usage = spark.read.parquet(f"{tiny}/billing_usage.parquet")
    prices = spark.read.parquet(f"{tiny}/list_prices.parquet")
    runs = cost.run_costs(usage, prices).collect()
    got = {r["run_id"]: r for r in jobs.run_cost_anomalies(spark, tiny).collect()}
    assert set(got) == {r["run_id"] for r in runs}
    for r in runs:
        row = got[r["run_id"]]
        assert row["run_usd"] == pytest.approx(float(r["total_run_usd"]))
        if row["job_mad_usd"]:
            assert row["robust_z"] == pytest.approx((row["run_usd"] - row["job_median_usd"]) / (1.4826 * row["job_mad_usd"]))
