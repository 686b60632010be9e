"""Query-log analytics: which tables and columns do logged statements use, and who uses them?

Input is a log of executed statements ``(query_id, submitted_at, user_name,
statement_text, ...)`` at any size. Every statement is read by native regex
expressions on the executors (see ``opslens.functions.sqltext``); results are
exploded to one row per reference and aggregated with ordinary shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.clock import utc_day

WATCHED_COLUMNS = ["status", "amount", "business_date", "currency"]
