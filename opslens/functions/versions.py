"""Version specifiers as native column expressions: does a version satisfy ``>=3.8,<4``?

A specifier is a comma-separated list of clauses, all of which must hold.
Clauses use the operators ``>= > <= < == != ~= ===`` of Python packaging,
``==`` and ``!=`` with a trailing ``.*`` prefix match, plus Poetry's caret
(``^3.9``: same first non-zero part) and tilde (``~3.9``: same major and minor)
and ``*`` for any version. Release numbers compare as integer arrays padded
with zeros, so ``3.10`` is above ``3.9`` and ``3.10`` equals ``3.10.0``.
Pre-release and local suffixes are not read; a clause that cannot be read does
not hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLAUSE = r"^(~=|===|==|!=|<=|>=|<|>|\^|~)?([0-9]+(?:\.[0-9]+)*)(\.\*)?$"
_WIDTH = 4


def release_parts(version: Column) -> Column:
    """``array<int>`` of the release numbers, padded with zeros to at least four parts."""
    parts = F.transform(F.split(version, r"\."), lambda p: p.cast("int"))
    padded = F.concat(parts, F.array_repeat(F.lit(0), F.greatest(F.lit(0), F.lit(_WIDTH) - F.size(parts))))
    return padded


def _prefix(parts: Column, n: Column) -> Column:
    return F.slice(parts, 1, n)


def _clause_holds(clause: Column, target: Column) -> Column:
    text = F.regexp_replace(clause, r"\s", "")
    op = F.regexp_extract(text, _CLAUSE, 1)
    number = F.regexp_extract(text, _CLAUSE, 2)
    wildcard = F.regexp_extract(text, _CLAUSE, 3) != ""
    given = F.size(F.split(number, r"\."))
    v = release_parts(number)
    t = target
    equal = F.when(wildcard, _prefix(t, given) == _prefix(v, given)).otherwise(t == v)
    # First non-zero part of the version, for the caret: ^0.3 allows 0.3.x only.
    first_nonzero = F.coalesce(F.array_position(F.transform(v, lambda x: x != 0), True).cast("int"), given)
    caret_len = F.least(first_nonzero, given)
    tilde_len = F.when(given >= 2, F.lit(2)).otherwise(F.lit(1))
    compatible_len = F.greatest(given - 1, F.lit(1))
    holds = (
        F.when(op == "===", text == F.concat(F.lit("==="), number))
        .when(op == ">=", t >= v)
        .when(op == ">", t > v)
        .when(op == "<=", t <= v)
        .when(op == "<", t < v)
        .when((op == "==") | (op == ""), equal)
        .when(op == "!=", ~equal)
        .when(op == "~=", (t >= v) & (_prefix(t, compatible_len) == _prefix(v, compatible_len)) & (given >= 2))
        .when(op == "^", (t >= v) & (_prefix(t, caret_len) == _prefix(v, caret_len)))
        .when(op == "~", (t >= v) & (_prefix(t, tilde_len) == _prefix(v, tilde_len)))
    )
    readable = text.rlike(_CLAUSE)
    return (text == "*") | (readable & F.coalesce(holds, F.lit(False)))


def satisfies(specifier: Column, version: str) -> Column:
    """True when ``version`` meets every clause of ``specifier``; NULL for a NULL or blank specifier."""
    target = release_parts(F.lit(version))
    clauses = F.filter(F.split(specifier, ","), lambda c: F.trim(c) != "")
    return F.when(F.size(clauses) > 0, F.forall(clauses, lambda c: _clause_holds(c, target)))
