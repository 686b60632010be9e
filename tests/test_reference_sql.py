"""Every job that has reference SQL returns the same rows as that SQL, on the small and the odd tables."""

import importlib
import pkgutil

import pytest

import opslens.plans
from opslens import jobs

from compare import assert_same_rows


def _reference_queries():
    cases = {}
    for info in pkgutil.iter_modules(opslens.plans.__path__):
        if not info.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"opslens.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                cases[attr[: -len("_SQL")].lower()] = getattr(module, attr)
    return cases


REFERENCE = _reference_queries()


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, base), base, REFERENCE[name])
