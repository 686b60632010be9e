"""Python-version compatibility of declared dependencies, on made-up manifests and against the packaging library."""

import pytest
from packaging.specifiers import SpecifierSet
from pyspark.sql import functions as F

from opslens.functions.versions import satisfies

SPECIFIERS = [
    ">=3.8", "<4,>=3.9", "~=3.9", ">=3.7,<3.10", ">=3.11", "==3.10.*", "!=3.10.*", "==3.10", ">3.10",
    "<=3.10.0", "~=3.10.1", "==3.*", ">=3.9, <3.11", ">=3.10, !=3.10.1", ">=2.7", "!=3.10", "<3.10.0",
]


@pytest.mark.parametrize("target", ["3.10", "3.9", "3.12.1", "2.7"])
def test_specifiers_agree_with_packaging(spark, target):
    df = spark.createDataFrame([(s,) for s in SPECIFIERS], "spec string")
    got = {r["spec"]: r["ok"] for r in df.select("spec", satisfies(F.col("spec"), target).alias("ok")).collect()}
    for spec in SPECIFIERS:
        assert got[spec] == SpecifierSet(spec).contains(target), spec


def test_poetry_operators_and_blanks(spark):
    cases = {"^3.9": True, "~3.9": False, "~3.10": True, "^0.3": False, "*": True, "junk": False, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "spec string")
    got = {r["spec"]: r["ok"] for r in df.select("spec", satisfies(F.col("spec"), "3.10").alias("ok")).collect()}
    assert got == cases
