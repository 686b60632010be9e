"""Compare two tables of any size: by key, by cell, as multisets, and per slice.

Every comparison is one shuffle keyed by the compared values (a null-safe join
or a group by all columns), never a row-by-row loop and never a global row
number. Repeated rows are handled by counting them per side in one
aggregation, so a value repeated millions of times becomes one group with two
counts, pre-aggregated map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT, RIGHT = "left", "right"


def _tagged_union(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    return left.select(*columns, F.lit(LEFT).alias("_side")).unionByName(
        right.select(*columns, F.lit(RIGHT).alias("_side"))
    )


def side_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: rows of each side (repeats counted), whether they agree, whether both are empty."""
    counts = _tagged_union(left, right, []).agg(
        F.count_if(F.col("_side") == LEFT).alias("left_rows"),
        F.count_if(F.col("_side") == RIGHT).alias("right_rows"),
    )
    return counts.select(
        "left_rows",
        "right_rows",
        (F.col("left_rows") == F.col("right_rows")).alias("same_count"),
        ((F.col("left_rows") == 0) & (F.col("right_rows") == 0)).alias("both_empty"),
    )


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lk].eqNullSafe(right[rk]) for lk, rk in pairs])


def align(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    suffixes: tuple[str, str] = ("_q1", "_q2"),
) -> DataFrame:
    """Full outer join on ``keys`` with NULL matching NULL; repeated keys multiply.

    Planned as an inner join and two anti joins, so a key repeated many times
    on both sides is split over several tasks by adaptive skew handling.

    Key columns come from whichever side is present; other columns keep their
    values with a suffix per side. ``presence`` is ``left_only``, ``right_only``
    or ``both``, taken from which side matched (a NULL key is still present).
    """
    measures_l = [c for c in left.columns if c not in keys]
    measures_r = [c for c in right.columns if c not in keys]
    l = left.select(
        *[F.col(k).alias(f"_lk_{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(c + suffixes[0]) for c in measures_l],
        F.lit(True).alias("_in_left"),
    )
    r = right.select(
        *[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(c + suffixes[1]) for c in measures_r],
        F.lit(True).alias("_in_right"),
    )
    on = _null_safe_on(l, r, [(f"_lk_{i}", f"_rk_{i}") for i in range(len(keys))])
    # The full outer join is written as an inner join plus the unmatched rows of each side (anti
    # joins): adaptive execution can split a hot key in all three, but not in a full outer join.
    both = l.join(r, on, "inner")
    left_only = l.join(r, on, "left_anti")
    right_only = r.join(l, on, "left_anti")
    joined = both.unionByName(left_only, allowMissingColumns=True).unionByName(right_only, allowMissingColumns=True)
    in_left = F.coalesce(F.col("_in_left"), F.lit(False))
    in_right = F.coalesce(F.col("_in_right"), F.lit(False))
    presence = F.when(in_left & in_right, "both").when(in_left, "left_only").otherwise("right_only")
    return joined.select(
        *[F.when(in_left, F.col(f"_lk_{i}")).otherwise(F.col(f"_rk_{i}")).alias(k) for i, k in enumerate(keys)],
        *[c + suffixes[0] for c in measures_l],
        *[c + suffixes[1] for c in measures_r],
        presence.alias("presence"),
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    measures: list[str],
    status: str | None = None,
) -> DataFrame:
    """Aligned rows with NULL measures read as 0 and a status label.

    Labels, first that applies: ``Only in Query 1``, ``Only in Query 2``,
    ``Mismatch`` (any measure differs), ``Matching``. ``status`` keeps one label.
    """
    aligned = align(left.select(*keys, *measures), right.select(*keys, *measures), keys)
    filled = aligned.select(
        *keys,
        *[F.coalesce(F.col(f"{m}_q1"), F.lit(0)).alias(f"{m}_q1") for m in measures],
        *[F.coalesce(F.col(f"{m}_q2"), F.lit(0)).alias(f"{m}_q2") for m in measures],
        "presence",
    )
    differs = reduce(lambda a, b: a | b, [F.col(f"{m}_q1") != F.col(f"{m}_q2") for m in measures])
    label = (
        F.when(F.col("presence") == "left_only", "Only in Query 1")
        .when(F.col("presence") == "right_only", "Only in Query 2")
        .when(differs, "Mismatch")
        .otherwise("Matching")
    )
    out = filled.withColumn("status", label).drop("presence")
    return out.where(F.col("status") == status) if status else out


def cell_diff(left: DataFrame, right: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Every differing cell of rows aligned on ``keys`` (NULL equals NULL): key, column, left and right text.

    Only keys present on both sides are compared; a repeated key pairs with
    every row of the other side with that key. Two NULLs are equal.
    """
    columns = columns or [c for c in left.columns if c not in keys]
    l = left.select(*[F.col(k).alias(f"_lk_{i}") for i, k in enumerate(keys)], *[F.col(c).alias(f"_l_{c}") for c in columns])
    r = right.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)], *[F.col(c).alias(f"_r_{c}") for c in columns])
    on = _null_safe_on(l, r, [(f"_lk_{i}", f"_rk_{i}") for i in range(len(keys))])
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_l_{c}").cast("string").alias("left_value"),
                F.col(f"_r_{c}").cast("string").alias("right_value"),
                (~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}"))).alias("_differs"),
            )
            for c in columns
        ]
    )
    exploded = l.join(r, on, "inner").select(
        *[F.col(f"_lk_{i}").alias(k) for i, k in enumerate(keys)],
        F.inline(F.filter(cells, lambda cell: cell["_differs"])),
    )
    return exploded.drop("_differs")


def compare_exact(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """One row ``(equal, first_failed)``: checks ``columns``, ``row_count``, ``cells`` in that order.

    ``cells`` passes when every key (NULL equal NULL) has as many rows on each
    side and no differing cell between rows of equal keys. That is decided in
    one aggregation per key (row counts per side, least and greatest row of
    values), without pairing the rows of repeated keys.
    """
    spark = left.sparkSession
    if left.columns != right.columns:
        return spark.createDataFrame([(False, "columns")], "equal boolean, first_failed string")
    values = F.struct(*[c for c in left.columns if c not in keys])
    per_key = _tagged_union(left, right, left.columns).groupBy(*keys).agg(
        F.count_if(F.col("_side") == LEFT).alias("_a"),
        F.count_if(F.col("_side") == RIGHT).alias("_b"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    verdict = per_key.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).alias("_la"),
        F.coalesce(F.sum("_b"), F.lit(0)).alias("_rb"),
        F.count_if((F.col("_a") != F.col("_b")) | ~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_bad"),
    )
    first_failed = F.when(F.col("_la") != F.col("_rb"), "row_count").when(F.col("_bad") > 0, "cells")
    return verdict.select(first_failed.isNull().alias("equal"), first_failed.alias("first_failed"))


def unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows occurring exactly once in the union of both sides (by name, NULL equal NULL), each once."""
    columns = left.columns
    counted = left.unionByName(right.select(*columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.where(F.col("_n") == 1).select(*columns)


def require_same_columns_any_order(left: DataFrame, right: DataFrame) -> None:
    """Raise ``ValueError`` unless both sides have the same column names with the same types."""
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    if set(ltypes) != set(rtypes):
        raise ValueError(f"column names differ: {sorted(set(ltypes) ^ set(rtypes))}")
    wrong = [n for n in ltypes if ltypes[n] != rtypes[n]]
    if wrong:
        raise ValueError(f"column types differ: {wrong}")


def compare_any_column_order(left: DataFrame, right: DataFrame) -> DataFrame:
    """Unmatched rows of two tables whose columns pair up by name in any order; fails on other schemas."""
    require_same_columns_any_order(left, right)
    return unmatched_rows(left, right.select(*left.columns))


def multiset_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(side, columns..., surplus)``: for each distinct row, the side holding more copies and how many more."""
    columns = left.columns
    per_row = _tagged_union(left, right.select(*columns), columns).groupBy(*columns).agg(
        F.count_if(F.col("_side") == LEFT).alias("_a"), F.count_if(F.col("_side") == RIGHT).alias("_b")
    )
    return per_row.where(F.col("_a") != F.col("_b")).select(
        F.when(F.col("_a") > F.col("_b"), F.lit(LEFT)).otherwise(F.lit(RIGHT)).alias("side"),
        *columns,
        F.abs(F.col("_a") - F.col("_b")).alias("surplus"),
    )


def compare_slices(
    actual: DataFrame,
    expected: DataFrame,
    slice_columns: list[str],
    compared: dict[str, list[str]],
) -> DataFrame:
    """Pass or fail per slice and comparison type.

    A slice passes a type when the multisets of its rows projected on that
    type's columns are equal on both sides. Types share one scan: every row is
    exploded once per type, with the columns a type does not compare blanked.
    """
    # Slice columns are already part of every group key.
    all_columns = sorted(
        {c for cols in compared.values() for c in cols if c not in slice_columns}, key=actual.columns.index
    )
    rows = _tagged_union(actual, expected, [*slice_columns, *all_columns])
    typed = rows.withColumn("type", F.explode(F.array(*[F.lit(t) for t in compared])))
    projected = typed.select(
        *slice_columns,
        "type",
        *[
            F.when(F.col("type").isin([t for t, cols in compared.items() if c in cols]), F.col(c)).alias(c)
            for c in all_columns
        ],
        "_side",
    )
    per_row = projected.groupBy(*slice_columns, "type", *all_columns).agg(
        F.count_if(F.col("_side") == LEFT).alias("_a"), F.count_if(F.col("_side") == RIGHT).alias("_b")
    )
    return per_row.groupBy(*slice_columns, "type").agg(F.bool_and(F.col("_a") == F.col("_b")).alias("passed"))
