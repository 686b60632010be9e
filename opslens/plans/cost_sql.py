"""Reference SQL (DuckDB dialect) stating what each cost job returns.

Each constant runs over the data set's tables registered as views under their
own names. Tests compare the Spark jobs with these results.
"""

_JOB_USAGE = """
ju AS (
  SELECT record_id, workspace_id, sku_name, usage_start_time, usage_quantity, record_type, usage_date,
         usage_metadata.job_id AS job_id, usage_metadata.job_run_id AS run_id,
         usage_metadata.node_type AS node_type,
         usage_metadata.product_features.is_accelerated AS is_accelerated,
         identity_metadata.run_as AS run_as, custom_tags['config_test'] AS config_name
  FROM billing_usage
  WHERE billing_origin_product = 'JOBS' AND usage_type = 'COMPUTE_TIME'
)"""

_USD_PRICES = """
p AS (
  SELECT sku_name AS p_sku, price_start_time AS p_start, price_end_time AS p_end, pricing."default" AS unit_price
  FROM list_prices WHERE currency_code = 'USD'
)"""


def _priced(source: str, alias: str) -> str:
    return f"""
{alias} AS (
  SELECT s.*, p.p_start, p.unit_price, s.usage_quantity * p.unit_price AS usage_usd
  FROM {source} s LEFT JOIN p
    ON s.sku_name = p.p_sku AND p.p_start <= s.usage_start_time
   AND (p.p_end >= s.usage_start_time OR p.p_end IS NULL)
)"""


_PRICED_JOB_USAGE = f"WITH {_JOB_USAGE}, {_USD_PRICES}, {_priced('ju', 'pu')}"

_TIMELINE_SUMMARY = """
tl AS (
  SELECT workspace_id, job_id, run_id,
         min(period_start_time) AS run_start_time, max(period_end_time) AS run_end_time,
         sum((epoch_us(period_end_time) - epoch_us(period_start_time)) // 1000000)::BIGINT
           AS execution_duration_seconds,
         arg_max(result_state, (period_end_time, result_state)) FILTER (WHERE result_state IS NOT NULL)
           AS result_state
  FROM run_timeline GROUP BY ALL
)"""

FLATTEN_USAGE_SQL = """
SELECT record_id, workspace_id, sku_name, usage_start_time, usage_quantity, record_type,
       usage_metadata.job_id AS job_id, usage_metadata.job_run_id AS run_id,
       usage_metadata.node_type AS node_type,
       usage_metadata.product_features.is_accelerated AS is_accelerated,
       identity_metadata.run_as AS run_as, custom_tags['config_test'] AS config_name
FROM billing_usage
"""

JOB_COMPUTE_USAGE_SQL = f"""
WITH {_JOB_USAGE}
SELECT record_id, workspace_id, sku_name, usage_start_time, usage_quantity, job_id, run_id, node_type, is_accelerated
FROM ju
"""

TAGGED_ORIGINAL_USAGE_SQL = f"""
WITH {_JOB_USAGE}
SELECT record_id, workspace_id, job_id, run_id, config_name, node_type, is_accelerated, sku_name, usage_quantity
FROM ju
WHERE config_name IS NOT NULL AND NOT contains(sku_name, 'SERVERLESS')
  AND record_type = 'ORIGINAL' AND usage_quantity > 0
"""

PRICE_USAGE_SQL = f"""
{_PRICED_JOB_USAGE}
SELECT record_id, sku_name, usage_start_time, usage_quantity, unit_price, usage_usd FROM pu
"""

COST_BREAKDOWN_SQL = f"""
{_PRICED_JOB_USAGE}
SELECT workspace_id, job_id, run_id, node_type, is_accelerated, sku_name,
       min(run_as) AS run_as, sum(usage_usd) AS usage_usd, sum(usage_quantity) AS usage_quantity
FROM pu GROUP BY workspace_id, job_id, run_id, node_type, is_accelerated, sku_name
"""

RUN_DURATIONS_SQL = f"""
WITH {_TIMELINE_SUMMARY}
SELECT workspace_id, job_id, run_id, run_start_time, run_end_time, execution_duration_seconds FROM tl
"""

LATEST_RUN_STATE_SQL = f"""
WITH {_TIMELINE_SUMMARY}
SELECT workspace_id, job_id, run_id, result_state FROM tl
"""

RUN_COST_REPORT_SQL = f"""
{_PRICED_JOB_USAGE}, {_TIMELINE_SUMMARY},
bd AS (
  SELECT workspace_id, job_id, run_id, node_type, is_accelerated, sku_name,
         min(run_as) AS run_as, sum(usage_usd) AS usage_usd, sum(usage_quantity) AS usage_quantity
  FROM pu GROUP BY workspace_id, job_id, run_id, node_type, is_accelerated, sku_name
)
SELECT bd.*, tl.run_start_time, tl.run_end_time, tl.execution_duration_seconds, tl.result_state,
       sum(bd.usage_usd) OVER (PARTITION BY bd.workspace_id, bd.job_id, bd.run_id) AS total_run_usd
FROM bd LEFT JOIN tl
  ON bd.workspace_id = tl.workspace_id AND bd.job_id = tl.job_id AND bd.run_id = tl.run_id
ORDER BY bd.is_accelerated DESC, bd.node_type, tl.run_start_time
"""

CONFIG_COST_COMPARISON_SQL = f"""
WITH {_JOB_USAGE}, {_USD_PRICES},
tu AS (
  SELECT * FROM ju
  WHERE config_name IS NOT NULL AND NOT contains(sku_name, 'SERVERLESS')
    AND record_type = 'ORIGINAL' AND usage_quantity > 0
), {_priced('tu', 'pt')},
sums AS (
  SELECT workspace_id, job_id, run_id, config_name, node_type, is_accelerated, sku_name,
         sum(usage_usd) AS total_usd, sum(usage_quantity) AS total_dbus
  FROM pt GROUP BY ALL
),
tl AS (
  SELECT workspace_id, job_id, run_id, custom_tags['config_name'] AS config_name,
         sum((epoch_us(period_end_time) - epoch_us(period_start_time)) // 1000000)::BIGINT AS secs,
         arg_max(result_state, (period_end_time, result_state)) FILTER (WHERE result_state IS NOT NULL)
           AS result_state
  FROM run_timeline GROUP BY ALL
)
SELECT s.workspace_id, s.job_id, s.run_id, s.config_name, s.node_type, s.is_accelerated, s.sku_name,
       s.total_usd, s.total_dbus, tl.secs / 60.0 AS duration_minutes,
       CASE WHEN tl.secs IS NOT NULL AND tl.secs <> 0 AND s.total_usd IS NOT NULL
            THEN s.total_usd::DOUBLE / (tl.secs / 3600.0) END AS usd_per_hour,
       tl.result_state,
       count(*) OVER (PARTITION BY s.workspace_id, s.job_id, s.run_id) AS raw_record_count
FROM sums s LEFT JOIN tl
  ON s.workspace_id = tl.workspace_id AND s.job_id = tl.job_id AND s.run_id = tl.run_id
 AND s.config_name = tl.config_name
ORDER BY s.config_name, tl.secs
"""

USAGE_STATEMENT_SQL = """
SELECT usage_metadata.job_run_id AS run_id, usage_start_time, usage_end_time, sku_name,
       usage_quantity AS dbu, usage_metadata.job_id AS job_id, usage_metadata.run_name AS run_name,
       CASE WHEN custom_tags['job_type'] IS NULL OR custom_tags['job_type'] = '' THEN 'N/A'
            ELSE custom_tags['job_type'] END AS job_type,
       cloud,
       sum(usage_quantity) OVER (PARTITION BY usage_metadata.job_run_id) AS run_total_dbu
FROM billing_usage
WHERE usage_unit = 'DBU' AND usage_quantity <> 0 AND usage_metadata.job_run_id IS NOT NULL
ORDER BY usage_start_time
"""

RATE_CARD_COST_SQL = """
WITH s AS (
  SELECT usage_metadata.job_run_id AS run_id, usage_quantity AS dbu,
         CASE split_part(sku_name, '_', 1) || '_JOBS_COMPUTE'
              WHEN 'AUTOMATED_JOBS_COMPUTE' THEN 0.20
              WHEN 'INTERACTIVE_JOBS_COMPUTE' THEN 0.35
              WHEN 'SERVERLESS_JOBS_COMPUTE' THEN 0.55
              WHEN 'PREMIUM_JOBS_COMPUTE' THEN 0.40
              ELSE 0.30 END AS rate
  FROM billing_usage
  WHERE usage_unit = 'DBU' AND usage_quantity <> 0 AND usage_metadata.job_run_id IS NOT NULL
)
SELECT run_id, count(*) AS rows, sum(dbu) AS total_dbu, sum(dbu * rate)::DOUBLE AS estimated_cost_usd
FROM s GROUP BY run_id
"""

_RECORD_MATCHES = f"""
WITH {_JOB_USAGE}, {_USD_PRICES},
r AS (SELECT DISTINCT ON (record_id) * FROM ju),
m AS (
  SELECT r.record_id, r.sku_name, r.usage_start_time, r.usage_quantity, count(p.p_start) AS price_rows
  FROM r LEFT JOIN p
    ON r.sku_name = p.p_sku AND p.p_start <= r.usage_start_time
   AND (p.p_end >= r.usage_start_time OR p.p_end IS NULL)
  GROUP BY ALL
)"""

UNPRICED_USAGE_SQL = f"""
{_RECORD_MATCHES}
SELECT record_id, sku_name, usage_start_time, usage_quantity FROM m WHERE price_rows = 0
"""

DOUBLE_PRICED_USAGE_SQL = f"""
{_RECORD_MATCHES}
SELECT record_id, sku_name, usage_start_time, price_rows FROM m WHERE price_rows >= 2
"""

USAGE_CORRECTIONS_BY_RUN_SQL = """
WITH r AS (
  SELECT DISTINCT ON (record_id) usage_metadata.job_run_id AS run_id, record_type, usage_quantity
  FROM billing_usage WHERE usage_metadata.job_run_id IS NOT NULL
)
SELECT run_id,
       coalesce(sum(usage_quantity) FILTER (WHERE record_type = 'ORIGINAL'), 0) AS original_qty,
       coalesce(sum(usage_quantity) FILTER (WHERE record_type = 'RETRACTION'), 0) AS retracted_qty,
       coalesce(sum(usage_quantity) FILTER (WHERE record_type = 'RESTATEMENT'), 0) AS restated_qty,
       coalesce(sum(usage_quantity), 0) AS net_qty
FROM r GROUP BY run_id
"""

DUPLICATE_USAGE_RECORDS_SQL = """
SELECT record_id, count(*) AS copies FROM billing_usage GROUP BY record_id HAVING count(*) >= 2
"""

LATE_USAGE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) usage_date, ingestion_date FROM billing_usage)
SELECT usage_date, count(*) AS records,
       count(*) FILTER (WHERE ingestion_date - usage_date > 2) AS late_records,
       max(ingestion_date - usage_date)::INTEGER AS max_lag_days
FROM r GROUP BY usage_date
"""

JOB_RELIABILITY_SQL = f"""
WITH {_TIMELINE_SUMMARY}
SELECT workspace_id, job_id, count(*) AS runs,
       count(*) FILTER (WHERE result_state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE result_state IS NOT NULL AND result_state <> 'SUCCEEDED') AS other_final,
       count(*) FILTER (WHERE result_state IS NULL) AS unknown,
       CASE WHEN count(result_state) > 0
            THEN (count(*) FILTER (WHERE result_state = 'SUCCEEDED'))::DOUBLE / count(result_state) END
         AS success_rate
FROM tl GROUP BY workspace_id, job_id
"""

COST_PER_SUCCESSFUL_RUN_SQL = f"""
{_PRICED_JOB_USAGE}, {_TIMELINE_SUMMARY},
c AS (SELECT workspace_id, job_id, sum(usage_usd) AS total_usd FROM pu GROUP BY ALL),
s AS (SELECT workspace_id, job_id, count(*) FILTER (WHERE result_state = 'SUCCEEDED') AS n FROM tl GROUP BY ALL)
SELECT c.workspace_id, c.job_id, c.total_usd, coalesce(s.n, 0)::BIGINT AS succeeded_runs,
       CASE WHEN coalesce(s.n, 0) > 0 THEN c.total_usd::DOUBLE / s.n END AS usd_per_success
FROM c LEFT JOIN s ON c.workspace_id = s.workspace_id AND c.job_id = s.job_id
"""

NODE_TYPE_COST_SHARE_SQL = f"""
{_PRICED_JOB_USAGE},
m AS (
  SELECT date_trunc('month', usage_start_time)::DATE AS month, node_type, is_accelerated, sum(usage_usd) AS usd
  FROM pu GROUP BY ALL
)
SELECT month, node_type, is_accelerated, usd,
       CASE WHEN sum(usd) OVER (PARTITION BY month) <> 0
            THEN usd::DOUBLE / (sum(usd) OVER (PARTITION BY month))::DOUBLE END AS share
FROM m
"""

RUN_BUSY_SECONDS_SQL = """
WITH v AS (
  SELECT workspace_id, job_id, run_id, epoch_us(period_start_time) AS s, epoch_us(period_end_time) AS e
  FROM run_timeline WHERE period_end_time > period_start_time
),
r AS (
  SELECT *, max(e) OVER (PARTITION BY workspace_id, job_id, run_id ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM v
),
i AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY workspace_id, job_id, run_id ORDER BY s, e
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM r
),
b AS (
  SELECT workspace_id, job_id, run_id, sum(len) AS busy
  FROM (SELECT workspace_id, job_id, run_id, island, max(e) - min(s) AS len FROM i GROUP BY ALL) GROUP BY ALL
),
sp AS (
  SELECT workspace_id, job_id, run_id, max(epoch_us(period_end_time)) - min(epoch_us(period_start_time)) AS span
  FROM run_timeline GROUP BY ALL
)
SELECT sp.workspace_id, sp.job_id, sp.run_id, coalesce(b.busy, 0) / 1e6 AS busy_seconds,
       sp.span / 1e6 AS span_seconds, sp.span / 1e6 - coalesce(b.busy, 0) / 1e6 AS gap_seconds
FROM sp LEFT JOIN b ON sp.workspace_id = b.workspace_id AND sp.job_id = b.job_id AND sp.run_id = b.run_id
"""

TOP_COST_RUNS_SQL = f"""
{_PRICED_JOB_USAGE},
c AS (
  SELECT workspace_id, job_id, run_id, sum(usage_usd) AS total_run_usd
  FROM pu WHERE run_id IS NOT NULL GROUP BY ALL HAVING sum(usage_usd) IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY total_run_usd DESC, run_id))::INTEGER AS rank,
       workspace_id, job_id, run_id, total_run_usd
FROM c ORDER BY total_run_usd DESC, run_id LIMIT 10
"""

DAILY_COST_BY_SKU_SQL = f"""
WITH {_USD_PRICES},
r AS (SELECT DISTINCT ON (record_id) record_id, usage_date, sku_name, usage_start_time, usage_quantity FROM billing_usage),
m AS (
  SELECT r.record_id, r.usage_date, r.sku_name, any_value(r.usage_quantity) AS q,
         sum(r.usage_quantity * p.unit_price) AS usd, count(p.p_start) AS n
  FROM r LEFT JOIN p
    ON r.sku_name = p.p_sku AND p.p_start <= r.usage_start_time
   AND (p.p_end >= r.usage_start_time OR p.p_end IS NULL)
  GROUP BY ALL
)
SELECT usage_date, sku_name, sum(q) AS quantity, sum(usd) AS usd, count(*) FILTER (WHERE n = 0) AS unpriced_records
FROM m GROUP BY ALL
"""

JOB_COST_BY_MONTH_SQL = f"""
WITH {_JOB_USAGE}, {_USD_PRICES},
r AS (SELECT DISTINCT ON (record_id) * FROM ju),
m AS (
  SELECT r.record_id, r.workspace_id, r.job_id, r.run_id, date_trunc('month', r.usage_date)::DATE AS month,
         any_value(r.usage_quantity) AS q, sum(r.usage_quantity * p.unit_price) AS usd
  FROM r LEFT JOIN p
    ON r.sku_name = p.p_sku AND p.p_start <= r.usage_start_time
   AND (p.p_end >= r.usage_start_time OR p.p_end IS NULL)
  GROUP BY ALL
)
SELECT workspace_id, job_id, month, sum(q) AS net_quantity, sum(usd) AS net_usd, count(DISTINCT run_id) AS runs
FROM m GROUP BY ALL
"""

PRICE_LIST_GAPS_SQL = """
WITH p AS (
  SELECT sku_name, price_start_time AS s, coalesce(price_end_time, TIMESTAMP '9999-12-31 00:00:00') AS e
  FROM list_prices WHERE currency_code = 'USD'
),
w AS (
  SELECT sku_name, s, e,
         max(e) OVER (PARTITION BY sku_name ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM p
),
u AS (SELECT sku_name, min(usage_start_time) AS first_use, max(usage_start_time) AS last_use
      FROM billing_usage GROUP BY sku_name),
ps AS (SELECT sku_name, min(s) AS first_s, max(e) AS last_e FROM p GROUP BY sku_name)
SELECT sku_name, 'gap' AS kind, reach AS from_time, s AS to_time
FROM w WHERE reach < TIMESTAMP '9999-12-31 00:00:00' AND s > reach
UNION ALL
SELECT sku_name, 'overlap', s,
       CASE WHEN least(e, reach) < TIMESTAMP '9999-12-31 00:00:00' THEN least(e, reach) END
FROM w WHERE s < reach
UNION ALL
SELECT u.sku_name, 'no_price', first_use, last_use
FROM u WHERE NOT EXISTS (SELECT 1 FROM ps WHERE ps.sku_name = u.sku_name)
UNION ALL
SELECT u.sku_name, 'before_first', first_use, first_s FROM u JOIN ps ON ps.sku_name = u.sku_name
WHERE first_use < first_s
UNION ALL
SELECT u.sku_name, 'after_last', last_e, last_use FROM u JOIN ps ON ps.sku_name = u.sku_name
WHERE last_e < TIMESTAMP '9999-12-31 00:00:00' AND last_use > last_e
"""

TEAM_CHARGEBACK_SQL = f"""
WITH {_USD_PRICES},
r AS (SELECT DISTINCT ON (record_id) * FROM billing_usage), {_priced("r", "pr")},
c AS (
  SELECT date_trunc('month', usage_date)::DATE AS month, nullif(lower(trim(custom_tags['team'])), '') AS team,
         coalesce(sum(usage_usd), 0)::DECIMAL(38,12) AS direct_usd
  FROM pr GROUP BY ALL
),
m AS (
  SELECT month, coalesce(sum(direct_usd) FILTER (WHERE team IS NOT NULL), 0) AS own,
         coalesce(sum(direct_usd) FILTER (WHERE team IS NULL), 0) AS open
  FROM c GROUP BY month
)
SELECT month, team, direct_usd,
       CASE WHEN own = 0 THEN 0.0::DOUBLE ELSE open::DOUBLE * direct_usd::DOUBLE / own::DOUBLE END AS shared_usd,
       direct_usd::DOUBLE + CASE WHEN own = 0 THEN 0.0 ELSE open::DOUBLE * direct_usd::DOUBLE / own::DOUBLE END AS total_usd
FROM c JOIN m USING (month) WHERE team IS NOT NULL OR own = 0
"""
