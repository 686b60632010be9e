"""opslens: Spark jobs for checking data and understanding the jobs that produce it.

The package is a set of functions that take and return Spark DataFrames. It
creates no SparkSession and keeps no global state; callers pass a session and
the folder that holds their tables.

Sub-packages:

* ``sources``   - reading and writing tables, CSV, partitioned folders, file listings
* ``functions`` - column expressions (time slots, duration text, SQL-text patterns)
* ``operators`` - reusable relational building blocks (size-checked broadcast,
  interval and range joins, multiset comparison, transitive closure)
* ``plans``     - whole jobs by subject: data-quality rules, reconciliation,
  job cost, cost estimates, run schedules, query logs, dependency manifests
* ``streaming`` - publishing and consuming message streams with checkpoints
* ``jobs``      - one entry point per job, taking ``(spark, base_dir)``
"""

__all__ = ["jobs"]
