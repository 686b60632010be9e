"""Reference SQL (DuckDB dialect) stating what each run-schedule job returns."""

_RECENT = """
rc AS (
  SELECT run_key, location, start_time, end_time,
         (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds
  FROM batch_runs
  WHERE start_time >= TIMESTAMPTZ '2026-07-05 00:00:00+00' AND end_time IS NOT NULL AND end_time > start_time
)"""

_SLOT = "date_trunc('hour', start_time) + to_minutes((round(minute(start_time) / 10.0) * 10)::INTEGER)"

_USUAL = f"""
slots AS (
  SELECT location, strftime({_SLOT}, '%H:%M:%S') AS slot_time, count(*) AS n FROM rc GROUP BY ALL
),
us AS (
  SELECT location, slot_time AS usual_start, n AS runs_at_slot
  FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY n DESC, slot_time) AS k FROM slots)
  WHERE k = 1
),
md AS (SELECT location, quantile_cont(duration_seconds, 0.5) AS median_duration_seconds FROM rc GROUP BY ALL)"""

RECENT_COMPLETED_RUNS_SQL = f"WITH {_RECENT} SELECT * FROM rc"

ROUND_TO_SLOT_SQL = f"""
SELECT run_key, {_SLOT} AS start_slot, strftime({_SLOT}, '%H:%M:%S') AS slot_time FROM batch_runs
"""

USUAL_START_SQL = f"WITH {_RECENT}, {_USUAL} SELECT * FROM us"

MEDIAN_DURATION_SQL = f"WITH {_RECENT}, {_USUAL} SELECT * FROM md"

_CLOCK = "printf('%02d:%02d:%02d', ({s}) // 3600, (({s}) % 3600) // 60, ({s}) % 60)"

USUAL_SCHEDULE_SQL = f"""
WITH {_RECENT}, {_USUAL},
j AS (
  SELECT us.location, us.usual_start, md.median_duration_seconds,
         (split_part(us.usual_start, ':', 1)::INT * 3600 + split_part(us.usual_start, ':', 2)::INT * 60
          + split_part(us.usual_start, ':', 3)::INT + floor(md.median_duration_seconds)::BIGINT) % 86400 AS e
  FROM us JOIN md ON us.location = md.location
)
SELECT location, usual_start AS start_time, {_CLOCK.format(s="e")} AS end_time, median_duration_seconds
FROM j ORDER BY start_time, location
"""


def _dhms(x: str) -> str:
    return f"""concat_ws(' ',
    CASE WHEN {x} // 86400 > 0 THEN ({x} // 86400)::VARCHAR || 'd' END,
    CASE WHEN ({x} % 86400) // 3600 > 0 THEN (({x} % 86400) // 3600)::VARCHAR || 'h' END,
    CASE WHEN ({x} % 3600) // 60 > 0 THEN (({x} % 3600) // 60)::VARCHAR || 'm' END,
    ({x} % 60)::VARCHAR || 's')"""


def _hms(x: str, keep_seconds: bool) -> str:
    seconds = f"({x} % 60)::VARCHAR || 's'" if keep_seconds else f"CASE WHEN {x} % 60 > 0 THEN ({x} % 60)::VARCHAR || 's' END"
    return f"""concat_ws(' ',
    CASE WHEN {x} // 3600 > 0 THEN ({x} // 3600)::VARCHAR || 'h' END,
    CASE WHEN ({x} % 3600) // 60 > 0 THEN (({x} % 3600) // 60)::VARCHAR || 'm' END,
    {seconds})"""


USUAL_SCHEDULE_TEXT_SQL = f"""
WITH {_RECENT}, {_USUAL},
j AS (SELECT us.location, us.usual_start, floor(md.median_duration_seconds)::BIGINT AS w
      FROM us JOIN md ON us.location = md.location)
SELECT location, usual_start AS usual_start_time, {_dhms("w")} AS usual_duration
FROM j ORDER BY usual_start_time, location
"""

FORMAT_DURATION_SQL = f"""
WITH d AS (
  SELECT run_key, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS s FROM batch_runs WHERE end_time > start_time
),
w AS (SELECT run_key, floor(s)::BIGINT AS f, round(s)::BIGINT AS r FROM d)
SELECT run_key, {_hms("f", False)} AS compact, {_hms("f", True)} AS hms, {_hms("r", True)} AS hms_rounded,
       {_dhms("f")} AS dhms
FROM w
"""

RUN_SCHEDULE_DEVIATION_SQL = f"""
WITH {_RECENT}, {_USUAL},
j AS (
  SELECT rc.run_key, rc.location, us.usual_start,
         (epoch_us(rc.start_time) % 86400000000) / 60e6
         - (split_part(us.usual_start, ':', 1)::INT * 60 + split_part(us.usual_start, ':', 2)::INT
            + split_part(us.usual_start, ':', 3)::INT / 60.0) AS d
  FROM rc JOIN us ON rc.location = us.location
)
SELECT run_key, location, usual_start, ((d + 720) % 1440 + 1440) % 1440 - 720 AS deviation_minutes FROM j
"""

LONG_RUNNING_RUNS_SQL = f"""
WITH {_RECENT}, {_USUAL}
SELECT rc.run_key, rc.location, rc.duration_seconds, md.median_duration_seconds
FROM rc JOIN md ON rc.location = md.location
WHERE rc.duration_seconds > 2 * md.median_duration_seconds
"""
