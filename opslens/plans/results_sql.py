"""Reference SQL (DuckDB dialect) stating what each rule-result job returns."""

_SIDES = """
l AS (SELECT result_date, rule_id, location, total_count, dq_count FROM dq_results WHERE snapshot = 'table1'),
r AS (SELECT result_date, rule_id, location, total_count, dq_count FROM dq_results WHERE snapshot = 'table2')"""

_ON = """l.result_date IS NOT DISTINCT FROM r.result_date AND l.rule_id IS NOT DISTINCT FROM r.rule_id
   AND l.location IS NOT DISTINCT FROM r.location"""

SIDE_ROW_COUNTS_SQL = f"""
WITH {_SIDES}
SELECT (SELECT count(*) FROM l) AS left_rows, (SELECT count(*) FROM r) AS right_rows,
       (SELECT count(*) FROM l) = (SELECT count(*) FROM r) AS same_count,
       (SELECT count(*) FROM l) = 0 AND (SELECT count(*) FROM r) = 0 AS both_empty
"""

ALIGN_RULE_RESULTS_SQL = f"""
WITH {_SIDES},
lt AS (SELECT *, true AS inl FROM l), rt AS (SELECT *, true AS inr FROM r)
SELECT CASE WHEN inl THEN lt.result_date ELSE rt.result_date END AS result_date,
       CASE WHEN inl THEN lt.rule_id ELSE rt.rule_id END AS rule_id,
       CASE WHEN inl THEN lt.location ELSE rt.location END AS location,
       lt.total_count AS total_count_q1, lt.dq_count AS dq_count_q1,
       rt.total_count AS total_count_q2, rt.dq_count AS dq_count_q2,
       CASE WHEN inl AND inr THEN 'both' WHEN inl THEN 'left_only' ELSE 'right_only' END AS presence
FROM lt FULL OUTER JOIN rt
  ON lt.result_date IS NOT DISTINCT FROM rt.result_date AND lt.rule_id IS NOT DISTINCT FROM rt.rule_id
 AND lt.location IS NOT DISTINCT FROM rt.location
"""

CELL_DIFF_SQL = f"""
WITH {_SIDES},
p AS (SELECT l.result_date, l.rule_id, l.location, l.total_count AS lt, r.total_count AS rt,
             l.dq_count AS ld, r.dq_count AS rd FROM l JOIN r ON {_ON})
SELECT result_date, rule_id, location, 'total_count' AS column_name, lt::VARCHAR AS left_value,
       rt::VARCHAR AS right_value FROM p WHERE lt IS DISTINCT FROM rt
UNION ALL
SELECT result_date, rule_id, location, 'dq_count', ld::VARCHAR, rd::VARCHAR FROM p WHERE ld IS DISTINCT FROM rd
"""

COMPARE_EXACT_SQL = f"""
WITH {_SIDES},
k AS (
  SELECT result_date, rule_id, location,
         count(*) FILTER (WHERE s = 'l') AS a, count(*) FILTER (WHERE s = 'r') AS b
  FROM (SELECT *, 'l' AS s FROM l UNION ALL SELECT *, 'r' AS s FROM r) GROUP BY ALL
),
d AS (
  SELECT count(*) AS n FROM l JOIN r ON {_ON}
  WHERE l.total_count IS DISTINCT FROM r.total_count OR l.dq_count IS DISTINCT FROM r.dq_count
),
v AS (
  SELECT CASE WHEN (SELECT count(*) FROM l) <> (SELECT count(*) FROM r) THEN 'row_count'
              WHEN (SELECT count(*) FROM k WHERE a <> b) > 0 OR (SELECT n FROM d) > 0 THEN 'cells' END AS f
)
SELECT f IS NULL AS equal, f AS first_failed FROM v
"""

_COUNTED = f"""
WITH {_SIDES},
c AS (
  SELECT result_date, rule_id, location, total_count, dq_count,
         count(*) FILTER (WHERE s = 'l') AS a, count(*) FILTER (WHERE s = 'r') AS b
  FROM (SELECT *, 'l' AS s FROM l UNION ALL SELECT *, 'r' AS s FROM r) GROUP BY ALL
)"""

UNMATCHED_ROWS_SQL = f"""
{_COUNTED}
SELECT result_date, rule_id, location, total_count, dq_count FROM c WHERE a + b = 1
"""

COMPARE_ANY_COLUMN_ORDER_SQL = UNMATCHED_ROWS_SQL

MULTISET_DIFF_SQL = f"""
{_COUNTED}
SELECT CASE WHEN a > b THEN 'left' ELSE 'right' END AS side,
       result_date, rule_id, location, total_count, dq_count, abs(a - b) AS surplus
FROM c WHERE a <> b
"""

COMPARE_SLICES_SQL = f"""
WITH {_SIDES},
u AS (SELECT *, 'l' AS s FROM l UNION ALL SELECT *, 'r' AS s FROM r),
t AS (
  SELECT location, result_date, 'CP' AS type, rule_id, total_count, NULL::BIGINT AS dq_count, s FROM u
  UNION ALL
  SELECT location, result_date, 'FULL', rule_id, total_count, dq_count, s FROM u
),
c AS (
  SELECT location, result_date, type, rule_id, total_count, dq_count,
         count(*) FILTER (WHERE s = 'l') AS a, count(*) FILTER (WHERE s = 'r') AS b
  FROM t GROUP BY ALL
)
SELECT location, result_date, type, bool_and(a = b) AS passed FROM c GROUP BY ALL
"""

DQ_RULE_TREND_SQL = """
SELECT rule_id, location, count(DISTINCT result_date) AS dates, sum(total_count) AS total, sum(dq_count) AS dq,
       CASE WHEN sum(total_count) <> 0 THEN sum(dq_count) / sum(total_count) END AS dq_ratio
FROM dq_results WHERE snapshot = 'table1' GROUP BY ALL
"""

DQ_RESULT_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM dq_results WHERE snapshot = 'table1'),
g AS (SELECT rule_id, location, result_date, sum(dq_count) AS dq FROM d GROUP BY ALL)
SELECT rule_id, location, result_date, dq,
       lag(result_date) OVER w AS prev_date, lag(dq) OVER w AS prev_dq, dq - lag(dq) OVER w AS change
FROM g WINDOW w AS (PARTITION BY rule_id, location ORDER BY result_date)
"""

RULE_RESULT_FRESHNESS_SQL = """
SELECT rule_id, location,
       max(CASE WHEN snapshot = 'table1' THEN result_date END) AS latest_q1,
       max(CASE WHEN snapshot = 'table2' THEN result_date END) AS latest_q2,
       datediff('day', max(CASE WHEN snapshot = 'table2' THEN result_date END),
                       max(CASE WHEN snapshot = 'table1' THEN result_date END)) AS lag_days,
       CASE WHEN datediff('day', max(CASE WHEN snapshot = 'table2' THEN result_date END),
                                 max(CASE WHEN snapshot = 'table1' THEN result_date END)) > 0 THEN 'table2'
            WHEN datediff('day', max(CASE WHEN snapshot = 'table2' THEN result_date END),
                                 max(CASE WHEN snapshot = 'table1' THEN result_date END)) < 0 THEN 'table1'
       END AS behind
FROM dq_results
WHERE snapshot IN ('table1', 'table2')
GROUP BY rule_id, location
"""

RULE_FLAG_RATE_SHIFT_SQL = """
WITH d AS (
  SELECT rule_id, location, result_date, sum(dq_count)::DOUBLE / sum(total_count)::DOUBLE AS flagged_ratio
  FROM (SELECT DISTINCT * FROM dq_results
        WHERE snapshot = 'table1' AND total_count IS NOT NULL AND dq_count IS NOT NULL)
  GROUP BY ALL HAVING sum(total_count) <> 0
),
u AS (SELECT *, median(flagged_ratio) OVER (PARTITION BY rule_id, location) AS usual_ratio FROM d),
s AS (SELECT *, median(abs(flagged_ratio - usual_ratio)) OVER (PARTITION BY rule_id, location) AS spread FROM u)
SELECT rule_id, location, result_date, flagged_ratio, usual_ratio,
       CASE WHEN spread <> 0 THEN 0.6745 * (flagged_ratio - usual_ratio) / spread END AS score
FROM s
WHERE CASE WHEN spread = 0 THEN flagged_ratio <> usual_ratio
           ELSE abs(0.6745 * (flagged_ratio - usual_ratio) / spread) > 3.5 END
"""
