"""Reference SQL (DuckDB dialect) stating what each cost-estimate job returns."""

_RUNS = """
latest AS (SELECT run_id, arg_max(document, fetched_at) AS document FROM run_specs GROUP BY run_id),
runs AS (
  SELECT run_id,
         make_timestamptz((json_extract(document, '$.start_time')::BIGINT) * 1000) AS start_time,
         CASE WHEN coalesce(json_extract(document, '$.end_time')::BIGINT, 0) <> 0
              THEN make_timestamptz((json_extract(document, '$.end_time')::BIGINT) * 1000) END AS end_time,
         CASE WHEN coalesce(json_extract(document, '$.end_time')::BIGINT, 0) <> 0
              THEN (json_extract(document, '$.end_time')::BIGINT - json_extract(document, '$.start_time')::BIGINT)
                   / 3600000.0 END AS hours,
         json_extract_string(document, '$.cluster_spec.new_cluster.node_type_id') AS node_type,
         json_extract(document, '$.cluster_spec.new_cluster.num_workers')::INTEGER AS workers,
         coalesce(upper(json_extract_string(document, '$.cluster_spec.new_cluster.aws_attributes.availability'))
                  = 'SPOT', false) AS spot
  FROM latest
)"""

_PRICES = """
elig AS (
  SELECT * FROM vm_offers WHERE NOT contains(productName, 'Windows') AND NOT contains(productName, 'Low Priority')
),
op AS (
  SELECT vm_size, region,
         arg_min(retailPrice, offer_seq) FILTER (WHERE NOT contains(skuName, 'Spot')) AS od,
         arg_min(retailPrice, offer_seq) FILTER (WHERE contains(skuName, 'Spot')) AS sp
  FROM elig GROUP BY ALL
),
grid AS (
  SELECT s.vm_size, r.region, f.spot
  FROM (SELECT DISTINCT node_type AS vm_size FROM runs WHERE node_type IS NOT NULL) s,
       (SELECT DISTINCT region FROM vm_offers) r, (VALUES (false), (true)) f(spot)
),
vp AS (
  SELECT g.vm_size, g.region, g.spot,
         (CASE WHEN g.spot THEN coalesce(op.sp, coalesce(op.od, 0.5) * 0.7) ELSE coalesce(op.od, 0.5) END)::DOUBLE
           AS hourly_price
  FROM grid g LEFT JOIN op ON g.vm_size = op.vm_size AND g.region = op.region
)"""

PARSE_RUN_SPECS_SQL = f"WITH {_RUNS} SELECT * FROM runs"

RESOLVE_VM_PRICE_SQL = f"WITH {_RUNS}, {_PRICES} SELECT * FROM vp"

_PAIRS = """
pairs AS (
  SELECT r.run_id, u.record_id, u.usage_start_time, u.sku_name, u.usage_quantity
  FROM runs r JOIN billing_usage u
    ON u.usage_unit = 'DBU' AND u.usage_start_time BETWEEN r.start_time AND r.end_time
  WHERE r.end_time IS NOT NULL
)"""

USAGE_IN_RUN_WINDOW_SQL = f"WITH {_RUNS}, {_PAIRS} SELECT * FROM pairs"

_TOTALS = """
totals AS (
  SELECT r.run_id, count(p.run_id) AS usage_rows, coalesce(sum(p.usage_quantity), 0) AS total_dbu,
         coalesce(sum(p.usage_quantity) FILTER (WHERE contains(lower(p.sku_name), 'accel')), 0) AS accel_dbu
  FROM runs r LEFT JOIN pairs p ON r.run_id = p.run_id
  WHERE r.end_time IS NOT NULL GROUP BY r.run_id
)"""

USAGE_TOTALS_SQL = f"WITH {_RUNS}, {_PAIRS}, {_TOTALS} SELECT * FROM totals"

ESTIMATE_RUN_COST_SQL = f"""
WITH {_RUNS}, {_PAIRS}, {_TOTALS}, {_PRICES}
SELECT r.run_id, t.total_dbu::DOUBLE AS total_dbu, t.accel_dbu::DOUBLE AS accel_dbu,
       t.total_dbu::DOUBLE * CASE WHEN t.accel_dbu > 0 THEN 0.75 ELSE 0.55 END AS dbu_cost,
       vp.hourly_price AS vm_price, vp.hourly_price * r.hours * r.workers AS vm_cost,
       t.total_dbu::DOUBLE * CASE WHEN t.accel_dbu > 0 THEN 0.75 ELSE 0.55 END
         + vp.hourly_price * r.hours * r.workers AS total_cost,
       r.spot
FROM runs r JOIN totals t ON r.run_id = t.run_id
LEFT JOIN vp ON vp.vm_size = r.node_type AND vp.region = 'uk-west' AND vp.spot = r.spot
WHERE r.end_time IS NOT NULL
"""

SPOT_SAVINGS_SQL = f"""
WITH {_RUNS}, {_PRICES}
SELECT r.run_id, r.spot, od.hourly_price * r.hours * r.workers AS on_demand_cost,
       sp.hourly_price * r.hours * r.workers AS spot_cost,
       (od.hourly_price - sp.hourly_price) * r.hours * r.workers AS saving
FROM runs r
LEFT JOIN vp od ON od.vm_size = r.node_type AND od.region = 'uk-west' AND NOT od.spot
LEFT JOIN vp sp ON sp.vm_size = r.node_type AND sp.region = 'uk-west' AND sp.spot
WHERE r.end_time IS NOT NULL
"""
