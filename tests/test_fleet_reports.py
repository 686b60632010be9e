"""Statement shapes, column profiles, release waves and run status, against plain Python or written-out rows."""

import datetime as dt
import decimal
import json
from collections import Counter, defaultdict

import pytest

from opslens import jobs
from opslens.plans import timeline


def _text(value):
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
        return text.rstrip("0").rstrip(".")
    return str(value)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_column_profile_equals_a_count_in_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{base}/ledger_entries.parquet").collect()
    found = {r["column_name"]: r for r in jobs.ledger_column_profile(spark, base).collect()}
    assert set(found) == set(rows[0].asDict())
    for name, r in found.items():
        held = Counter(row[name] for row in rows if row[name] is not None)
        order = (lambda v: v.encode()) if all(isinstance(v, str) for v in held) else (lambda v: v)
        values = sorted(held, key=order)
        top = max(values, key=lambda v: held[v]) if values else None
        blank = sum(n for v, n in held.items() if isinstance(v, str) and not v.strip(" "))
        want = (len(rows) - sum(held.values()), blank, len(held))
        assert (r["null_rows"], r["blank_rows"], r["distinct_values"]) == want, name
        ends = (_text(values[0]), _text(values[-1]), _text(top), held[top]) if values else (None, None, None, 0)
        assert (r["min_value"], r["max_value"], r["top_value"], r["top_rows"]) == ends, name


def _requirements(spark, needs):
    """Made-up repositories, each with a requirements file."""
    rows = [(name, "requirements.txt", "\n".join(wanted)) for name, wanted in needs.items()]
    return spark.createDataFrame(rows, "repository string, file_name string, content string")


def test_stream_run_status_equals_a_fold_in_python(spark, tiny):
    latest, count = {}, defaultdict(int)
    messages = {(r["partition_id"], r["offset"]): r for r in spark.read.parquet(f"{tiny}/messages.parquet").collect()}
    for key, r in messages.items():
        try:
            body = json.loads(bytes(r["value"]).decode())
            run, event = body["run_id"], body["event"]
        except (ValueError, KeyError, TypeError):
            continue
        count[run] += 1
        latest[run] = max(latest.get(run, ()), (r["enqueued_time"], *key, event))
    want = {(run, count[run], last[3], last[0]) for run, last in latest.items()}
    assert want and {tuple(r) for r in jobs.stream_run_status(spark, tiny).collect()} == want


def test_touching_periods_are_no_anomaly_and_peaks_reach_over_midnight(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    periods = [("r1", at(1, 22), at(1, 23)), ("r1", at(1, 23), at(2, 2)), ("r1", at(1, 23), at(2, 2)), ("r1", at(2, 3), at(2, 3)),
               ("r2", at(2, 1), at(2, 4)), ("r2", at(2, 2), at(2, 3)), ("r2", at(2, 6), at(2, 7)), ("r3", at(2, 2), at(2, 3))]
    table = spark.createDataFrame([("w", "j", *p) for p in periods], "workspace_id string, job_id string, run_id string, period_start_time timestamp, period_end_time timestamp")
    found = {tuple(r)[2:6] for r in timeline.run_timeline_anomalies(table).collect()}
    assert found == {("r2", "overlap", at(2, 2), at(2, 3)), ("r2", "missing", at(2, 4), at(2, 6))}
    peaks = {tuple(r)[1:] for r in timeline.peak_concurrent_runs(table).collect()}
    assert peaks == {(dt.date(2026, 1, 1), 1, at(1, 22)), (dt.date(2026, 1, 2), 2, at(2, 1))}


def test_untagged_cost_is_shared_by_own_cost(spark):
    schema = "record_id string, usage_date date, custom_tags map<string,string>, sku_name string, usage_start_time timestamp, usage_quantity decimal(18,6)"
    at = dt.datetime(2026, 1, 5)
    usage = [("1", {"team": " Red "}, 3), ("1", {"team": " Red "}, 3), ("2", {"team": "blue"}, 1), ("3", {"team": " "}, 2), ("4", None, 2)]
    usage = spark.createDataFrame([(i, at.date(), tags, "S", at, decimal.Decimal(q)) for i, tags, q in usage], schema)
    prices = spark.sql("SELECT 'USD' currency_code, 'S' sku_name, TIMESTAMP'2026-01-01' price_start_time, CAST(NULL AS TIMESTAMP) price_end_time, named_struct('default', CAST(2 AS DECIMAL(12,6))) pricing")
    from opslens.plans.cost import team_chargeback

    found = {(r["team"], float(r["direct_usd"]), r["shared_usd"], r["total_usd"]) for r in team_chargeback(usage, prices).collect()}
    assert found == {("red", 6.0, 6.0, 12.0), ("blue", 2.0, 2.0, 4.0)}
    only_untagged = team_chargeback(usage.where("record_id > '2'"), prices).collect()
    assert [(r["team"], r["shared_usd"], r["total_usd"]) for r in only_untagged] == [(None, 0.0, 8.0)]
