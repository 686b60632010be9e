"""Reference SQL (DuckDB dialect) for the general table operations."""

GROUPED_TOTAL_SQL = """
SELECT business_group_location, sum(amount) AS total_amount
FROM ledger_entries WHERE amount > 100 GROUP BY business_group_location
"""
