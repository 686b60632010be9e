"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return normalize(float(value))
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, int):
        return normalize(float(value)) if abs(value) > 2**53 else float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of(records):
    return [tuple(normalize(v) for v in r) for r in records]


def _coarse(value):
    if isinstance(value, float):
        return f"{value:.5g}"
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return repr(value)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return repr(tuple(_coarse(v) for v in row))


def assert_same_rows(spark_df, base: str, sql: str, ordered: bool = False):
    columns, expected = duckdb_rows(base, sql)
    actual = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns]
    got, want = rows_of(actual), rows_of(expected)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    if len(got) != len(want) or not all(_close(a, b) for a, b in zip(got, want)):
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
