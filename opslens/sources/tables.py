"""Open the tables of a data set by name, and find a shared folder for intermediate output.

A data set is a folder holding one Parquet file (or folder) per table, named
``<table>.parquet``. Tables are opened lazily: creating the DataFrame reads only
the footer, and Catalyst pushes column selections and filters into the scan.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Open table ``name`` of the data set in ``base``; with ``schema``, missing columns read as NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def table_exists(spark: SparkSession, base: str, name: str) -> bool:
    try:
        spark.read.parquet(table_path(base, name))
    except AnalysisException:
        return False
    return True


class TableSet:
    """Opens each table of a data set once and hands out the same DataFrame on every request."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._open: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = read_table(self.spark, self.base, name)
        return self._open[name]

    def exists(self, name: str) -> bool:
        if name in self._open:
            return True
        return table_exists(self.spark, self.base, name)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store), never a
    machine-local folder, so that output survives the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder is configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/opslens/{name}-{uuid.uuid4().hex}"
