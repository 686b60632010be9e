"""Reference SQL (DuckDB dialect) stating what each timeline job returns."""

_PERIODS = """
p AS (
  SELECT DISTINCT workspace_id, job_id, run_id, period_start_time AS s, period_end_time AS e
  FROM run_timeline WHERE period_end_time > period_start_time
)"""

RUN_TIMELINE_ANOMALIES_SQL = f"""
WITH {_PERIODS},
cuts AS (SELECT workspace_id, job_id, run_id, s AS t FROM p UNION SELECT workspace_id, job_id, run_id, e FROM p),
slices AS (SELECT *, lead(t) OVER (PARTITION BY workspace_id, job_id, run_id ORDER BY t) AS u FROM cuts),
kinds AS (
  SELECT x.workspace_id, x.job_id, x.run_id, x.t, x.u,
         CASE count(p.s) WHEN 0 THEN 'missing' WHEN 1 THEN 'single' ELSE 'overlap' END AS anomaly
  FROM slices x LEFT JOIN p ON p.workspace_id = x.workspace_id AND p.job_id = x.job_id AND p.run_id = x.run_id
   AND p.s <= x.t AND p.e >= x.u
  WHERE x.u IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id, run_id ORDER BY t)
            - row_number() OVER (PARTITION BY workspace_id, job_id, run_id, anomaly ORDER BY t) AS stretch
  FROM kinds
)
SELECT workspace_id, job_id, run_id, anomaly, min(t) AS start_time, max(u) AS end_time,
       (epoch_us(max(u)) - epoch_us(min(t))) / 1e6 AS seconds
FROM numbered WHERE anomaly <> 'single' GROUP BY workspace_id, job_id, run_id, anomaly, stretch
"""

PEAK_CONCURRENT_RUNS_SQL = f"""
WITH {_PERIODS},
d AS (
  SELECT *, unnest(range(epoch_us(s) // 86400000000, (epoch_us(e) - 1) // 86400000000 + 1)) AS day_number FROM p
),
instants AS (SELECT DISTINCT workspace_id, day_number, greatest(epoch_us(s), day_number * 86400000000) AS t FROM d),
counts AS (
  SELECT i.workspace_id, i.day_number, i.t, count(DISTINCT (d.job_id, d.run_id)) AS n
  FROM instants i JOIN d ON d.workspace_id = i.workspace_id AND d.day_number = i.day_number
   AND epoch_us(d.s) <= i.t AND epoch_us(d.e) > i.t
  GROUP BY ALL
)
SELECT workspace_id, DATE '1970-01-01' + day_number::INTEGER AS day, max(n) AS peak_runs,
       to_timestamp(0) + to_microseconds(arg_min(t, (-n, t))) AS peak_time
FROM counts GROUP BY workspace_id, day_number
"""

RUN_BILLING_AUDIT_SQL = f"""
WITH {_PERIODS},
b AS (
  SELECT DISTINCT ON (record_id) record_id, workspace_id, usage_metadata.job_id AS job_id,
         usage_metadata.job_run_id AS run_id, usage_start_time AS us, usage_end_time AS ue, usage_quantity AS q
  FROM billing_usage
  WHERE billing_origin_product = 'JOBS' AND usage_type = 'COMPUTE_TIME'
    AND usage_metadata.job_id IS NOT NULL AND usage_metadata.job_run_id IS NOT NULL
),
c AS (
  SELECT *, NOT EXISTS (
    SELECT 1 FROM p WHERE p.workspace_id = b.workspace_id AND p.job_id = b.job_id AND p.run_id = b.run_id
       AND greatest(p.s, b.us) < least(p.e, b.ue)) AS outside
  FROM b
),
r AS (
  SELECT workspace_id, job_id, run_id, sum(q) AS billed, sum(q) FILTER (WHERE outside) AS unseen, bool_or(outside) AS o
  FROM c GROUP BY ALL
),
t AS (SELECT DISTINCT workspace_id, job_id, run_id, true AS present FROM run_timeline)
SELECT workspace_id, job_id, run_id, coalesce(billed, 0)::DECIMAL(28,6) AS billed_quantity,
       coalesce(unseen, 0)::DECIMAL(28,6) AS outside_quantity,
       CASE WHEN present IS NULL THEN 'no timeline' WHEN billed IS NULL THEN 'not billed'
            WHEN o THEN 'billed while inactive' ELSE 'consistent' END AS status
FROM r FULL JOIN t USING (workspace_id, job_id, run_id)
"""
