"""The column catalog of a data set: ``(table_name, column_name)`` of its tables, lower-cased.

The tables are found by listing the folder; their columns come from file footers, so
no data is read and the cost does not depend on the tables' sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.sources.tables import read_table


def dataset_tables(spark: SparkSession, base: str) -> list[str]:
    """Names of all tables in the folder, each a file or a folder named ``<table>.parquet``."""
    files = spark.read.format("binaryFile").load(f"{base.rstrip('/')}/*.parquet").select("path")
    names = files.select(F.regexp_extract("path", r"([^/]+)\.parquet(?:/.*)?$", 1).alias("name")).distinct()
    return sorted(r["name"] for r in names.collect())


def dataset_catalog(spark: SparkSession, base: str, tables: list[str] | None = None) -> DataFrame:
    pairs = [(name.lower(), f.name.lower()) for name in tables or dataset_tables(spark, base) for f in read_table(spark, base, name).schema.fields]
    return spark.createDataFrame(pairs, "table_name string, column_name string")
