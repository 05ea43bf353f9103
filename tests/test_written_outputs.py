"""Jobs that write datasets: what they write equals what their queries return."""

import glob
import json
import os
from collections import Counter
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from fieldledger.plans import extract_jobs, listing_jobs, report_jobs
from fieldledger.operators import attachments as A
from fieldledger.operators import clients as CL
from fieldledger.operators import reports as R
from fieldledger.sources.catalog import Tables
from fieldledger.sources.workspace import fresh_batch
from tests.conftest import oracle_dirs
from tests.oracle import norm


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("base", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_report_pack_datasets_equal_their_queries(spark, base):
    manifest = {r["dataset"]: r["rows"] for r in report_jobs.report_pack(spark, base).collect()}
    root = spark.conf.get("spark.fieldledger.workspace")
    batch = max(glob.glob(f"{root}/report_pack/batch-*"), key=os.path.getmtime)
    assert os.path.exists(f"{batch}/_COMMITTED")
    assert json.load(open(f"{batch}/_COMMITTED"))["rows"] == manifest
    expected = {
        "sales_by_rep": report_jobs.sales_by_rep(spark, base),
        "top_products": report_jobs.top_products(spark, base),
        "top_clients": report_jobs.top_clients(spark, base, k=20),
        "sales_by_region": report_jobs.sales_by_region(spark, base),
        "expenses_by_rep": report_jobs.expenses_by_rep(spark, base),
        "period_totals": report_jobs.period_totals(spark, base),
    }
    for name, df in expected.items():
        written = spark.read.parquet(f"{batch}/{name}")
        assert rows(written.select(*df.columns)) == rows(df), name
        assert manifest[name] == df.count()


def test_daily_sums_are_stored_until_a_table_changes(spark, tmp_path):
    base = str(tmp_path)
    source = Tables(spark, oracle_dirs()[0])
    for name in ("invoices", "invoice_lines", "expense_claims"):
        source.get(name).write.parquet(f"{base}/{name}.parquet")
    folders = []
    for _ in range(2):
        days = report_jobs.daily_sums(Tables(spark, base))
        folders.append(os.path.dirname(days["sales"].inputFiles()[0]))
    assert folders[0] == folders[1]
    source.invoices.limit(5).withColumn("id", -source.invoices["id"]).write.mode("append").parquet(f"{base}/invoices.parquet")
    days = report_jobs.daily_sums(Tables(spark, base))
    assert os.path.dirname(days["sales"].inputFiles()[0]) != folders[0]
    live = Tables(spark, base).invoices.where("deleted_at is null")
    assert days["sales"].selectExpr("sum(records)", "sum(total)").first() == live.selectExpr("count(*)", "sum(total)").first()
    for report in (R.sales_trend_monthly, R.sales_trend_weekly):
        assert rows(report(days["sales"], None, None)) == rows(report(live, None, None))
    claims = Tables(spark, base).expense_claims
    assert rows(R.expenses_by_category(days["claims"], None, None)) == rows(R.expenses_by_category(claims, None, None))


def test_contacts_csv_round_trip(spark):
    base = oracle_dirs()[0]
    t = Tables(spark, base)
    exported = listing_jobs.contacts_csv(spark, base)
    direct = CL.contacts_export(CL.client_contacts(t.accounts, t.staff), t.accounts)
    assert exported.columns == CL.CONTACT_EXPORT_COLUMNS
    assert rows(exported.fillna("")) == rows(direct)
    assert [int(r["#"]) for r in exported.collect()] == list(range(1, exported.count() + 1))
    # An accountant's name must be that of the client in the same row.
    names = {(a["name"], a["accountant_name"] or "") for a in t.accounts.select("name", "accountant_name").collect()}
    assert {(r["Name"], r["Accountant"] or "") for r in exported.collect()} <= names


def test_old_extracts_are_upgraded_once(spark):
    # Two made-up invoice lines: one with a discount of 12.5% in its total, one without a quantity.
    old = spark.createDataFrame([(1, 7, 3, 2, D("10.00"), D("17.50"), D("5.00"), D("0.88")),
                                 (2, 7, 3, 0, D("10.00"), D("0.00"), D("5.00"), D("0.00"))],
                                "id BIGINT, sale_id BIGINT, product_id BIGINT, qty INT, unit_price DECIMAL(14,2), "
                                "line_total DECIMAL(14,2), commission_pct DECIMAL(5,2), commission_amount DECIMAL(14,2)")
    new = extract_jobs.upgraded(old, "invoice_lines")
    assert {r["id"]: r["disc_pct"] for r in new.collect()} == {1: D("12.50"), 2: D("0.00")}
    assert extract_jobs.upgraded(new, "invoice_lines").collect() == new.collect()
    folder = f"{fresh_batch(spark, 'tests')}/extract"
    old.write.parquet(f"{folder}/invoice_lines.parquet")
    got = {r["table_name"]: (r["row_count"], r["added_columns"]) for r in extract_jobs.upgrade_extract(spark, folder).collect()}
    assert got["invoice_lines"] == (2, ["disc_pct"])
    assert got["staff"][0] == 0 and "email" in got["staff"][1]


@pytest.mark.parametrize("base", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_active_clients_within_two_percent(spark, base):
    got = {r["bucket"]: r["active_clients"]
           for r in report_jobs.active_clients_monthly_approx(spark, base).collect()}
    inv = pq.read_table(os.path.join(base, "invoices.parquet")).to_pylist()
    exact = {}
    for r in inv:
        if r["deleted_at"] is None:
            exact.setdefault(r["sale_date"].strftime("%Y-%m"), set()).add(r["client_id"])
    assert set(got) == set(exact)
    for bucket, ids in exact.items():
        assert abs(got[bucket] - len(ids)) <= 0.02 * len(ids)


def test_files_under_an_upload_folder_are_found(spark, tmp_path):
    # Made-up files; one record below has none.
    folder = tmp_path / "uploads" / "kyc" / "7"
    folder.mkdir(parents=True)
    (folder / "1_form.pdf").write_bytes(b"abc")
    files = A.file_listing(spark, f"{tmp_path}/uploads")
    assert [tuple(r) for r in files.collect()] == [("uploads/kyc/7/1_form.pdf", 3)]
    docs = spark.createDataFrame([("kyc", 1, 7, "/uploads/kyc/7/1_form.pdf", 2), ("kyc", 2, 7, "uploads/kyc/7/2_form.pdf", 2)],
                                 "kind STRING, doc_id BIGINT, owner_id BIGINT, file_path STRING, owner_rep_id BIGINT")
    staff = spark.createDataFrame([(2, "Rep")], "id BIGINT, name STRING")
    assert {r["doc_id"]: r["exists"] for r in A.resolve_attachments(docs, staff, files).collect()} == {1: True, 2: False}
