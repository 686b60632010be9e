"""Read a slice of a table from a relational database, with the work done by the database.

Spark's JDBC source turns column selection into the ``SELECT`` list and simple
comparisons into the ``WHERE`` clause of the query it sends, so only the rows
and columns asked for cross the network (``explain()`` lists them under
``PushedFilters`` and ``ReadSchema``). A big slice can be read by several tasks
at once, each with its own range of a numeric ``partition_column``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_RESULT_COLUMNS = ["result_date", "rule_id", "location", "total_count", "dq_count"]


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str],
    equals: dict[str, object],
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """The rows of ``table`` where every ``column = value`` of ``equals`` holds, in ``columns`` only.

    ``properties`` carries the driver class, user and password. With
    ``partition_column``, ``bounds`` and ``num_partitions`` the read is split
    into that many range queries (the bounds only set the stride; no row is
    left out).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("pushDownPredicate", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if bounds is None or num_partitions is None:
            raise ValueError("partition_column needs bounds and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    for column, value in equals.items():
        df = df.where(F.col(column) == F.lit(value))
    return df.select(*columns)


def read_rule_results(
    spark: SparkSession,
    url: str,
    table: str,
    snapshot: str,
    day: dt.date,
    location: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """One snapshot, date and location of a rule-result table: its five result columns, repeats kept."""
    return scan_jdbc(
        spark,
        url,
        table,
        RULE_RESULT_COLUMNS,
        {"snapshot": snapshot, "result_date": day, "location": location},
        properties,
    )
