"""Plan checks: batch jobs stay on the JVM and never pair every row with every row."""

import contextlib
import importlib
import inspect
import io

import pytest

from tests.conftest import data_dir

MODULES = ["commission_jobs", "invoice_jobs", "report_jobs", "listing_jobs", "workflow_jobs",
           "ingest_jobs", "admin_jobs", "performance_jobs", "edit_jobs"]
# Jobs that run their work while being called (writes, streams) are checked elsewhere.
EXCLUDED = {"report_pack"}


def batch_jobs():
    for m in MODULES:
        mod = importlib.import_module(f"fieldledger.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "base_dir"] \
                    and name not in EXCLUDED and not name.startswith("_"):
                yield pytest.param(fn, id=name)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", list(batch_jobs()))
def test_no_python_and_no_pairing_joins(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_flagship_scan_is_pruned_and_filtered(spark):
    from fieldledger.plans.commission_jobs import monthly_commission_statement
    plan = plan_text(monthly_commission_statement(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(deleted_at), IsNotNull(id)]" in plan
    assert "ReadSchema: struct<sale_id:bigint,commission_amount:decimal(14,2)>" in plan
    assert "notes" not in plan


def test_period_report_filters_reach_the_scan(spark):
    from fieldledger.plans.report_jobs import sales_by_rep
    plan = plan_text(sales_by_rep(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(sale_date,2025-01-01)" in plan
    assert "LessThanOrEqual(sale_date,2025-12-31)" in plan
