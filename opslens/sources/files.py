"""Partitioned table folders, folders of files with differing columns, and file listings."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opslens.sources.tables import scratch_path


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` as a folder tree ``<by[0]>=v/<by[1]>=w/...``; overwrite replaces only written partitions.

    Rows are rebalanced by the partition columns first, so each folder gets
    few files; adaptive execution splits a partition value that holds a large
    share of the rows over several tasks instead of one.
    """
    (
        df.hint("rebalance", *by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def scan_partition(
    spark: SparkSession, path: str, schema: StructType | None = None, **equals
) -> DataFrame:
    """Read the rows of a partitioned folder whose partition columns equal ``equals``.

    The filter is on partition columns only, so Catalyst prunes to the matching
    folders (``PartitionFilters`` in the plan) and no other file is opened.
    With ``schema``, partition columns keep their declared types instead of
    inferred ones.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    for column, value in equals.items():
        df = df.where(F.col(column).isNull() if value is None else F.col(column) == F.lit(value))
    return df


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder whose files have differing columns as one table (missing columns read as NULL)."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def _list_folders(batches: Iterator[pa.RecordBatch], store: str) -> Iterator[pa.RecordBatch]:
    """What each folder holds. A local folder that a link leads to is listed under its real path."""
    files = fs.LocalFileSystem() if not store else fs.FileSystem.from_uri(store)[0]
    for batch in batches:
        for folder in batch.column("path").to_pylist():
            found = files.get_file_info(fs.FileSelector(folder))
            is_folder = [f.type == fs.FileType.Directory for f in found]
            paths = [os.path.realpath(f.path) if folder_too and not store else f.path for f, folder_too in zip(found, is_folder, strict=True)]
            modified = pa.array([f.mtime for f in found], pa.timestamp("us", "UTC"))
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(is_folder, pa.bool_()), pa.array([f.size for f in found], pa.int64()), modified], names=["path", "is_folder", "size_bytes", "modified"])


def file_inventory(spark: SparkSession, root: str, newest_first: bool = True) -> DataFrame:
    """Every file under ``root``: name, path, size in bytes, modification time; newest first.

    The tree is walked level by level: the folders of a level are dealt over tasks, each of
    which lists some. What they hold is written to the shared folder, and the folders among it
    are the next level. No folder is listed twice, even if links lead to it in a circle.

    Hidden and empty files are listed too, which Spark's own readers skip. ``root`` is a
    path on storage that all executors see, or a URI that Arrow can open (``hdfs://``, ``s3://``).
    """
    local = re.sub(r"^file:/+", "/", root)
    store = root if re.match(r"\w[\w+.-]+://", local) else ""
    start = fs.FileSystem.from_uri(store)[1] if store else os.path.realpath(local)
    prefix = store[: store.rindex(start.split("/")[0])] if store else ""
    work = scratch_path(spark, "file_inventory")
    folders = seen = spark.createDataFrame([(start,)], "path string")
    level = 0
    while not folders.isEmpty():
        schema = "path string, is_folder boolean, size_bytes long, modified timestamp"
        folders.repartition("path").mapInArrow(lambda batches: _list_folders(batches, store), schema).write.parquet(f"{work}/level={level}")
        found = spark.read.parquet(f"{work}/level={level}").where("is_folder").select("path").distinct()
        folders = found.join(seen, "path", "left_anti")
        seen = spark.read.schema(schema).parquet(work).where("is_folder").select("path").union(spark.createDataFrame([(start,)], "path string"))
        level += 1
    if not level:
        raise FileNotFoundError(root)
    out = spark.read.schema(schema).parquet(work).where("not is_folder").select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("name"), F.concat(F.lit(prefix), "path").alias("path"), "size_bytes", "modified"
    )
    order: list[Column] = [F.col("modified").desc() if newest_first else F.col("modified").asc(), F.col("path")]
    return out.orderBy(*order)
