"""Profile every column of a table: missing, blank, distinct, extreme and dominant values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from opslens.functions.values import value_text


def _rank(field: StructField, scale: int) -> tuple[Column, Column]:
    """What a value is ordered by before its text: an exact number and a floating one, NULL for texts."""
    value, kind = F.col(f"`{field.name}`"), field.dataType
    exact, real = F.lit(None), F.lit(None)
    if isinstance(kind, (IntegralType, DecimalType)):
        exact = value
    elif isinstance(kind, BooleanType):
        exact = value.cast("int")
    elif isinstance(kind, DateType):
        exact = F.unix_date(value)
    elif isinstance(kind, TimestampType):
        exact = F.unix_micros(value)
    elif isinstance(kind, (DoubleType, FloatType)):
        real = value
    return exact.cast(DecimalType(38, scale)), real.cast("double")


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column of ``table``, over all its rows, repeats included.

    The dominant value is the least of the most frequent ones. Cells are counted per column
    and value first, combined before the shuffle, so a frequent value costs no task more than
    another, and distinct counts are exact.
    """
    fields = table.schema.fields
    scale = max((f.dataType.scale for f in fields if isinstance(f.dataType, DecimalType)), default=0)
    cells = []
    for f in fields:
        exact, real = _rank(f, scale)
        cells.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
                exact.alias("exact"),
                real.alias("real"),
                value_text(F.col(f"`{f.name}`"), f.dataType).alias("value"),
            )
        )
    counted = table.select(F.inline(F.array(*cells))).groupBy("column_name", "is_text", "exact", "real", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    held = F.col("value").isNotNull()
    ordered = F.when(held, F.struct("exact", "real", "value"))
    found = counted.groupBy("column_name").agg(
        F.sum(F.when(~held, F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.col("is_text") & (F.trim("value") == ""), F.col("n"))).alias("blank_rows"),
        F.count("value").alias("distinct_values"),
        F.min(ordered)["value"].alias("min_value"),
        F.max(ordered)["value"].alias("max_value"),
        F.min(F.when(held, F.struct((-F.col("n")).alias("n"), "exact", "real", "value"))).alias("top"),
    )
    names = table.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(found, "column_name", "left").select(
        "column_name",
        *[F.coalesce(c, zero).alias(c) for c in ("null_rows", "blank_rows", "distinct_values")],
        "min_value",
        "max_value",
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.n"), zero).alias("top_rows"),
    )
