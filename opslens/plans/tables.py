"""General table operations: filtered projections, grouped totals and ordered previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_project(df: DataFrame, predicate: Column | str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Rows matching ``predicate`` (a Column or SQL text), reduced to ``columns``; both reach the scan."""
    if predicate is not None:
        df = df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    return df.select(*columns) if columns else df


def grouped_total(df: DataFrame, key: str, value: str, above=None, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per ``key`` over rows with ``value > above`` (strict; NULL values dropped).

    Partial sums are computed per task before the shuffle, so a key holding a
    large share of the rows costs one row per task, not one per input row.
    """
    if above is not None:
        df = df.where(F.col(value) > F.lit(above))
    return df.groupBy(key).agg(F.sum(value).alias(name or f"total_{value}"))


def ordered_report(df: DataFrame, keys: list[Column | str] | None = None, limit: int | None = None) -> DataFrame:
    """Sorted by ``keys`` (all columns when None); with ``limit``, the first rows only (a top-n plan)."""
    ordered = df.orderBy(*(keys or df.columns))
    return ordered.limit(limit) if limit is not None else ordered
