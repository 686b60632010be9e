"""Readers and writers: Parquet tables by name, CSV, partitioned folders, file listings."""

from opslens.sources.tables import TableSet, read_table, scratch_path, table_exists

__all__ = ["TableSet", "read_table", "scratch_path", "table_exists"]
