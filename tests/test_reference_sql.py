"""Every job that has reference SQL returns the same rows and columns as that SQL."""

import importlib

import pytest

from tests.conftest import oracle_dirs
from tests.oracle import assert_same

MODULES = ["commission_jobs", "invoice_jobs", "report_jobs", "listing_jobs", "ingest_jobs", "admin_jobs", "workflow_jobs",
           "performance_jobs", "edit_jobs"]

CASES = []
for _m in MODULES:
    _mod = importlib.import_module(f"fieldledger.plans.{_m}")
    for _name, _sql in _mod.REFERENCE_SQL.items():
        CASES.append(pytest.param(getattr(_mod, _name), _sql, id=_name))


@pytest.mark.parametrize("base", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql(spark, base, job, sql):
    assert_same(job(spark, base), base, sql)
