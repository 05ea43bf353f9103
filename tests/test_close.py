"""The day-end close: against the single jobs, in two steps against one, and stopped on the way."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldledger.plans import close_jobs, commission_jobs, edit_jobs, workflow_jobs
from fieldledger.sources.catalog import Tables
from fieldledger.sources.releases import current_folder, latest_release
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def copy(folder, keep=None):
    """The small tables in a folder of their own, with the change events up to the middle if ``keep`` is given."""
    for name in os.listdir(SMALL):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(SMALL, name), folder / name)
    if keep is not None:
        events = pq.read_table(os.path.join(SMALL, "change_events.parquet"))
        middle = sorted(events["seq"].to_pylist())[int(len(events) * keep)]
        pq.write_table(events.filter(pc.less_equal(events["seq"], middle)), folder / "change_events.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted(map(repr, df.select(*columns).collect()))


@pytest.fixture(scope="module")
def closed(spark, tmp_path_factory):
    base = copy(tmp_path_factory.mktemp("whole"))
    close_jobs.day_end_close(spark, base)
    return base, Tables(spark, current_folder(spark, base))


def test_closed_tables_match_the_single_jobs(spark, closed):
    base, new = closed
    for job, table in ((workflow_jobs.expense_workflow, new.expense_claims), (workflow_jobs.feedback_workflow, new.feedback_tickets),
                       (workflow_jobs.drop_lifecycle, new.sample_drops)):
        result = job(spark, base)
        assert rows(table, *result.columns) == rows(result, *result.columns)
    tiers = edit_jobs.tier_maintenance(spark, base)
    assert rows(new.commission_tiers, *tiers.columns) == rows(tiers, *tiers.columns)
    names = ["id", "name", "type", "phone", "credit_limit", "rep_id"]
    assert rows(new.accounts, *names) == rows(edit_jobs.client_edits(spark, base), *names)
    paid = workflow_jobs.apply_payments(spark, base).select("id", "paid_amount", "payment_status")
    stored = new.invoices.join(paid.select("id"), "id", "left_semi")
    assert rows(stored, "id", F.col("paid_amount").cast("double"), "payment_status") == rows(
        paid, "id", F.col("paid_amount").cast("double"), "payment_status")


def test_archives_and_commissions_follow_from_the_new_tables(spark, closed):
    base, new = closed
    fields = ("id", "deleted_at", "deleted_by", "delete_reason")
    for entity, table in (("invoice", new.invoices), ("client", new.accounts), ("user", new.staff)):
        touched = workflow_jobs.archive_restore(spark, base).where(F.col("entity") == entity)
        assert rows(table.join(touched.select("id"), "id", "left_semi"), *fields) == rows(touched, *fields)
    statement = commission_jobs.monthly_commission_statement(spark, new.base_dir)
    key = ("rep_id", "period_year", "period_month")
    earned = new.commission_ledger.where("total_commission <> 0 or sales_total <> 0")
    amounts = [F.col(c).cast("double") for c in ("sales_total", "base_total", "total_commission")]
    assert rows(earned, *key, *amounts) == rows(statement.where("total_commission <> 0 or sales_total <> 0"), *key, *amounts)
    assert new.commission_ledger.select("id").distinct().count() == new.commission_ledger.count()


def test_two_closes_equal_one(spark, closed, tmp_path):
    base = copy(tmp_path, keep=0.5)
    close_jobs.day_end_close(spark, base)
    copy(tmp_path)
    assert {r.release for r in close_jobs.day_end_close(spark, base).collect()} == {2}
    assert {r.release for r in close_jobs.day_end_close(spark, base).collect()} == {2}  # nothing new
    twice = Tables(spark, current_folder(spark, base))
    for name in ("staff", "accounts", "invoices", "invoice_lines", "feedback_tickets", "expense_claims", "sample_drops", "commission_tiers"):
        assert rows(twice.get(name), "*") == rows(closed[1].get(name), "*"), name


def test_a_stopped_close_changes_nothing_for_readers(spark, closed, tmp_path, monkeypatch):
    base = copy(tmp_path)

    def stop(*_):
        raise OSError("stopped on purpose")

    monkeypatch.setattr(close_jobs, "refresh_ledger", stop)  # after most tables are written
    with pytest.raises(OSError, match="on purpose"):
        close_jobs.day_end_close(spark, base)
    assert latest_release(spark, base) is None and current_folder(spark, base) == base
    monkeypatch.undo()
    close_jobs.day_end_close(spark, base)
    assert rows(Tables(spark, current_folder(spark, base)).products, "*") == rows(closed[1].products, "*")


def test_the_ledger_reads_a_stored_statement(spark, tmp_path, monkeypatch):
    read = []

    def note(ledger, statement, now):
        read.extend(statement.inputFiles())
        raise OSError("stopped on purpose")

    monkeypatch.setattr(close_jobs, "refresh_ledger", note)
    with pytest.raises(OSError, match="on purpose"):
        close_jobs.Close(spark, copy(tmp_path), None, close_jobs.CLOSE_AS_OF).write()
    assert read and all("/statement/" in path for path in read)  # not computed again from the lines at each use
