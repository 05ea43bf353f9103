"""Hand-worked cases on small rows built here, including odd rows.

All names, amounts and ids below are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldledger.operators import attachments as A
from fieldledger.operators import clients as CL
from fieldledger.operators import commissions as C
from fieldledger.operators import inventory as INV
from fieldledger.operators import invoicing as I
from fieldledger.operators import reports as R
from fieldledger.operators import workflows as W
from fieldledger.operators.ordinals import with_position
from fieldledger.sources.schemas import TABLE_DDL
from fieldledger.streaming.lockouts import lock_sessions

T0 = dt.datetime(2025, 3, 3, 9, 0, 0)


def frame(spark, table, rows):
    schema = spark.createDataFrame([], TABLE_DDL[table]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def tiers(spark):
    # The demo bands: 0%, 1.5%, 3% and an uncapped 5%.
    return frame(spark, "commission_tiers", [
        {"id": 1, "label": "Base", "min_amount": D("0"), "max_amount": D("499999.99"), "bonus_pct": D("0")},
        {"id": 2, "label": "Silver", "min_amount": D("500000"), "max_amount": D("999999.99"),
         "bonus_pct": D("1.5")},
        {"id": 3, "label": "Gold", "min_amount": D("1000000"), "max_amount": D("1999999.99"),
         "bonus_pct": D("3")},
        {"id": 4, "label": "Platinum", "min_amount": D("2000000"), "max_amount": None,
         "bonus_pct": D("5")}])


def test_line_pricing_rounds_half_away_from_zero(spark):
    lines = frame(spark, "invoice_lines", [
        {"id": 1, "sale_id": 1, "product_id": 1, "qty": 3, "unit_price": D("19.99"),
         "disc_pct": D("12.5"), "line_total": D("52.47"), "commission_pct": D("7"),
         "commission_amount": D("3.67")},
        {"id": 2, "sale_id": 1, "product_id": 1, "qty": 1, "unit_price": D("0.25"),
         "disc_pct": D("50"), "line_total": D("0.12"), "commission_pct": D("0"),
         "commission_amount": D("0")},
        {"id": 3, "sale_id": 9, "product_id": 9, "qty": 2, "unit_price": D("10"), "disc_pct": None,
         "line_total": D("20"), "commission_pct": D("5"), "commission_amount": D("1")}])
    got = {r["id"]: r for r in I.price_lines(lines).collect()}
    assert got[1]["expected_line_total"] == D("52.47") and got[1]["expected_commission"] == D("3.67")
    assert got[2]["expected_line_total"] == D("0.13") and not got[2]["line_matches"]
    assert got[3]["expected_line_total"] == D("20.00") and got[3]["commission_matches"]


def test_implied_discount(spark):
    lines = frame(spark, "invoice_lines", [
        {"id": 1, "qty": 3, "unit_price": D("19.99"), "disc_pct": None, "line_total": D("52.47")},
        {"id": 2, "qty": 0, "unit_price": D("19.99"), "disc_pct": None, "line_total": D("0")},
        {"id": 3, "qty": 2, "unit_price": D("5"), "disc_pct": D("7.5"), "line_total": D("9.25")}])
    got = {r["id"]: (r["disc_pct"], r["implied"]) for r in I.implied_discount(lines).collect()}
    assert got == {1: (D("12.51"), True), 2: (D("0.00"), True), 3: (D("7.50"), False)}


def test_flat_discount_may_exceed_subtotal(spark):
    inv = frame(spark, "invoices", [{"id": 1, "subtotal": D("100"), "discount": D("150"),
                                     "tax_pct": D("16"), "tax_amount": D("-8"), "total": D("-58"),
                                     "paid_amount": D("0"), "payment_status": "paid"}])
    lines = frame(spark, "invoice_lines", [{"id": 1, "sale_id": 1, "line_total": D("100")}])
    r = I.invoice_totals(inv, lines).collect()[0]
    assert (r["tax_amount"], r["total"], r["payment_status"]) == (D("-8.00"), D("-58.00"), "paid")
    assert r["totals_match"]


def test_tier_edges_and_overlaps(spark):
    amounts = spark.createDataFrame([(D(x),) for x in ("0", "499999.99", "500000", "2000000", "-1")],
                                    "sales_total DECIMAL(24,2)")
    got = {r["sales_total"]: (r["bonus_pct"], r["tier_label"])
           for r in C.match_tier(amounts, "sales_total", tiers(spark)).collect()}
    assert got[D("0.00")] == (D("0.00"), "Base")
    assert got[D("499999.99")] == (D("0.00"), "Base")
    assert got[D("500000.00")] == (D("1.50"), "Silver")
    assert got[D("2000000.00")] == (D("5.00"), "Platinum")
    assert got[D("-1.00")] == (D("0.00"), "No tier")
    overlapping = tiers(spark).unionByName(frame(spark, "commission_tiers", [
        {"id": 9, "label": "Overlap", "min_amount": D("400000"), "max_amount": D("600000"),
         "bonus_pct": D("2")}]))
    got = {r["sales_total"]: r["tier_label"]
           for r in C.match_tier(amounts, "sales_total", overlapping).collect()}
    assert got[D("499999.99")] == "Overlap" and got[D("500000.00")] == "Silver"


def test_commission_modes_differ_on_multi_line_invoices(spark):
    inv = frame(spark, "invoices", [{"id": 1, "rep_id": 2, "sale_date": dt.date(2026, 4, 28),
                                     "subtotal": D("600000"), "deleted_at": None},
                                    {"id": 2, "rep_id": 2, "sale_date": dt.date(2026, 4, 29),
                                     "subtotal": D("5"), "deleted_at": T0}])
    lines = frame(spark, "invoice_lines", [
        {"id": 1, "sale_id": 1, "commission_amount": D("10")},
        {"id": 2, "sale_id": 1, "commission_amount": D("10")},
        {"id": 3, "sale_id": 2, "commission_amount": D("1")}])
    doc = C.commission_statement(inv, lines, tiers(spark), "documented").collect()[0]
    coded = C.commission_statement(inv, lines, tiers(spark), "as_coded").collect()[0]
    assert (doc["sales_total"], doc["bonus_total"], doc["invoice_count"]) == (
        D("600000.00"), D("9000.00"), 1)
    assert (coded["sales_total"], coded["bonus_total"], coded["invoice_count"]) == (
        D("1200005.00"), D("36000.15"), 2)


@pytest.mark.parametrize("last,want", [("A-9999", "INV-2026-10000"), ("DRAFT", "INV-2026-0001"),
                                        (None, "INV-2026-0001"), ("INV-2026-0041", "INV-2026-0042")])
def test_invoice_numbering(spark, last, want):
    rows = [] if last is None else [{"id": 5, "invoice_no": last}, {"id": 1, "invoice_no": "X-77"}]
    got = I.number_invoices(frame(spark, "invoices", rows), "INV-2026-").collect()[0][0]
    assert got == want


def test_drop_conversion_window(spark):
    staff = frame(spark, "staff", [{"id": 2, "name": "Rep"}])
    day0 = dt.date(2025, 5, 10)
    drops, invoices = [], []
    cases = {1: (-1, "paid", None, 0), 2: (0, "paid", None, 0), 3: (30, "partial", None, 0),
             4: (31, "paid", None, 0), 5: (5, "unpaid", None, 0), 6: (5, "paid", T0, 0),
             7: (None, None, None, 1)}
    for i, (offset, status, deleted, cash) in cases.items():
        drops.append({"id": i, "client_id": i, "rep_id": 2, "drop_date": day0,
                      "payment_collected": D(cash), "items": []})
        if offset is not None:
            invoices.append({"id": i, "client_id": i, "sale_date": day0 + dt.timedelta(days=offset),
                             "payment_status": status, "deleted_at": deleted})
    got = {r["drop_id"]: r["converted"] for r in R.drop_conversions(
        frame(spark, "sample_drops", drops), frame(spark, "invoices", invoices), staff,
        dt.date(2025, 1, 1), dt.date(2025, 12, 31)).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False, 5: False, 6: False, 7: True}


@pytest.mark.parametrize("days", [0, 30, 75])
def test_drop_conversions_equal_all_pairs(spark, days):
    rng = random.Random(days)
    day0 = dt.date(1969, 11, 1)  # days before 1970 have negative numbers
    drops = [(i, rng.randint(1, 4), day0 + dt.timedelta(days=rng.randint(0, 400))) for i in range(150)]
    sales = [(i, rng.randint(1, 4), day0 + dt.timedelta(days=rng.randint(0, 500))) for i in range(12)]
    got = {r["drop_id"]: r["converted"] for r in R.drop_conversions(
        frame(spark, "sample_drops", [{"id": i, "client_id": c, "rep_id": 2, "drop_date": d, "payment_collected": D(0), "items": []}
                                      for i, c, d in drops]),
        frame(spark, "invoices", [{"id": i, "client_id": c, "sale_date": d, "payment_status": "paid"} for i, c, d in sales]),
        frame(spark, "staff", [{"id": 2, "name": "Rep"}]), None, None, days).collect()}
    assert got == {i: any(c == sc and 0 <= (sd - d).days <= days for _, sc, sd in sales) for i, c, d in drops}


def test_iso_week_buckets(spark):
    inv = frame(spark, "invoices", [{"id": 1, "sale_date": dt.date(2027, 1, 1), "total": D("1"),
                                     "paid_amount": D("0")},
                                    {"id": 2, "sale_date": dt.date(2024, 12, 30), "total": D("1"),
                                     "paid_amount": D("0")}])
    got = {r["bucket"]: r["label"] for r in R.sales_trend_weekly(inv, None, None).collect()}
    assert got == {202653: "Wk 53 2026", 202501: "Wk 01 2025"}


def test_resolution_hours_truncate(spark):
    staff = frame(spark, "staff", [{"id": 2, "name": "Rep"}])
    t = frame(spark, "feedback_tickets", [
        {"id": 1, "rep_id": 2, "status": "resolved", "created_at": T0,
         "updated_at": T0 + dt.timedelta(hours=1, minutes=59)},
        {"id": 2, "rep_id": 2, "status": "closed", "created_at": T0,
         "updated_at": T0 + dt.timedelta(hours=2, minutes=59)},
        {"id": 3, "rep_id": 2, "status": "open", "created_at": T0, "updated_at": T0}])
    r = R.feedback_resolution(t, staff, None, None).collect()[0]
    assert (r["tickets"], r["resolved"], r["avg_hours"]) == (3, 2, 1.5)


def _ledger(spark, opening, moves):
    products = frame(spark, "products", [{"id": 1, "stock_qty": opening}])
    m = spark.createDataFrame(
        [(1, src, ref, T0 + dt.timedelta(minutes=ref), 0 if src == "sale" else 1, qty)
         for ref, (src, qty) in enumerate(moves, start=1)],
        "product_id LONG, source STRING, ref_id LONG, at TIMESTAMP_NTZ, kind_order INT, qty LONG")
    return [r["stock_after"] for r in INV.stock_ledger(products, m).orderBy("ref_id").collect()]


def test_floored_stock(spark):
    assert _ledger(spark, 5, [("sale", 8), ("restock", 10)]) == [0, 10]
    assert _ledger(spark, 5, [("restock", 10), ("sale", 8)]) == [15, 7]
    # An edit to a negative level is not floored until the next sale.
    assert _ledger(spark, 5, [("stock_edit", -4), ("restock", 1), ("sale", 1), ("restock", 2)]) == [
        -4, -3, 0, 2]


def _events(spark, rows):
    base = {"ts": T0, "actor_id": 1, "actor_role": "admin", "entity": "expense"}
    out = []
    for seq, r in enumerate(rows, start=1):
        e = dict(base, seq=seq, **r)
        e["ts"] = T0 + dt.timedelta(minutes=seq)
        out.append(e)
    return frame(spark, "change_events", out + out[:1])  # the first event delivered twice


def test_expense_payment_only_while_approved(spark):
    claims = frame(spark, "expense_claims", [{"id": 1, "status": "pending"},
                                             {"id": 2, "status": "pending"}])
    ev = _events(spark, [{"entity_id": 1, "action": "expense.pay"},
                         {"entity_id": 1, "action": "expense.approve"},
                         {"entity_id": 1, "action": "expense.pay"},
                         {"entity_id": 1, "action": "expense.pay"},
                         {"entity_id": 2, "action": "expense.approve"},
                         {"entity_id": 2, "action": "expense.pay"},
                         {"entity_id": 2, "action": "expense.reject", "note": "  dup  "}])
    got = {r["id"]: r for r in W.expense_workflow(claims, W.expense_events(claims, ev)).collect()}
    assert got[1]["status"] == "paid" and got[1]["paid_at"] == T0 + dt.timedelta(minutes=3)
    assert got[2]["status"] == "rejected" and got[2]["paid_at"] == T0 + dt.timedelta(minutes=6)
    assert got[2]["review_notes"] == "dup"


def test_archive_first_wins_and_restore_clears(spark):
    products = frame(spark, "products", [{"id": 7}])
    tables = {t: frame(spark, t, []) for t in W.ARCHIVE_TABLES.values()}
    tables["products"] = products
    ev = _events(spark, [{"entity": "product", "entity_id": 7, "action": "product.archive", "note": "a"},
                         {"entity": "product", "entity_id": 7, "action": "product.archive", "note": "b"}])
    r = W.archive_restore(W.archive_events(ev, tables)).collect()[0]
    assert r["delete_reason"] == "a"
    ev = _events(spark, [{"entity": "product", "entity_id": 7, "action": "product.archive", "note": "a"},
                         {"entity": "product", "entity_id": 7, "action": "product.restore"},
                         {"entity": "product", "entity_id": 7, "action": "product.archive", "note": " "}])
    r = W.archive_restore(W.archive_events(ev, tables)).collect()[0]
    assert r["delete_reason"] == "No reason provided"


def test_upload_rules(spark):
    at = dt.datetime(2026, 1, 2, 3, 4, 5)
    up = spark.createDataFrame(
        [("kyc", 4, 1, "a b.PDF", 5 * 1024 * 1024, at, ""),
         ("kyc", 4, 2, "a b.PDF", 5 * 1024 * 1024 + 1, at, "Licence"),
         ("kyc", 4, 3, "a.gif", 10, at, None)],
        "kind STRING, owner_id LONG, upload_id LONG, file_name STRING, size_bytes LONG, "
        "uploaded_at TIMESTAMP_NTZ, doc_type STRING")
    got = {r["upload_id"]: r for r in A.accept_uploads(up).collect()}
    epoch = int((at - dt.datetime(1970, 1, 1)).total_seconds())
    assert got[1]["accepted"] and got[1]["stored_path"] == f"uploads/kyc/4/{epoch}_a_b.PDF"
    assert got[1]["doc_type"] == "Document"
    assert not got[2]["accepted"] and not got[3]["accepted"]


def test_directors_keep_numbering_gaps(spark):
    acc = frame(spark, "accounts", [{"id": 1, "directors": "  A\r\n\r\nB \rC\n"},
                                    {"id": 2, "directors": None}])
    got = [(r["client_id"], r["position"], r["director"])
           for r in CL.client_directors(acc).orderBy("position").collect()]
    assert got == [(1, 1, "A"), (1, 3, "B"), (1, 4, "C")]


def test_lockout_example():
    import pandas as pd
    step = lock_sessions()
    us = 1_000_000
    rows = [(i + 1, i * us, False) for i in range(5)] + [(6, 303 * us, False), (7, 304 * us, False)]
    batch = pd.DataFrame(rows, columns=["seq", "ts_us", "success"])

    class State:
        exists = False

        def update(self, value):
            self.value = value

    state = State()
    out = next(step((9,), iter([batch]), state))
    assert list(out["locked_until_us"]) == [304 * us]
    assert state.value[0] == 1  # the attempt at 304 s counted, the one at 303 s did not


def test_positions_match_a_plain_sort(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["b", "a", "c", None]), rnd.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id LONG, name STRING, grp INT")
    order = [F.col("grp").desc(), F.col("name").asc_nulls_first(), F.col("id").desc()]
    got = with_position(df, order)
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.select("id", "position").collect()) == sorted(
        want.select("id", "position").collect())
    by_id = with_position(df, [F.col("id").desc()], ["id"])
    assert {r["id"]: r["position"] for r in by_id.collect()} == {i: 2000 - i for i in range(2000)}
    tied = with_position(df.withColumn("same", F.lit("x")), [F.col("same").asc()], ["id"])
    assert sorted(r["position"] for r in tied.collect()) == list(range(1, 2001))
    assert with_position(df.where("false"), order).collect() == []


def test_positions_of_rows_with_one_date_and_name_come_from_many_tasks(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(5000).select("id", F.lit("2025-01-01").alias("day"), F.lit("same").alias("name"))
        got = with_position(df, [F.col("day").desc(), F.col("name").asc(), F.col("id").asc()], ["id"])
        assert {r["id"]: r["position"] for r in got.collect()} == {i: i + 1 for i in range(5000)}
        assert len(got.inputFiles()) > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_distinct_estimate_within_two_percent(spark):
    rows = [(i, i % 50_000, dt.date(2025, 1 + i % 3, 1), None) for i in range(300_000)]
    inv = spark.createDataFrame(rows, "id LONG, client_id LONG, sale_date DATE, deleted_at TIMESTAMP_NTZ")
    got = {r["bucket"]: r["active_clients"] for r in R.active_clients_monthly_approx(inv).collect()}
    exact = {f"2025-0{m + 1}": len({i % 50_000 for i in range(300_000) if i % 3 == m}) for m in range(3)}
    for bucket, n in exact.items():
        assert abs(got[bucket] - n) <= 0.02 * n


def test_previous_value_across_blocks(spark):
    from fieldledger.operators.ordinals import with_previous
    rows = [(k, s, f"v{s}") for k in (1, 2) for s in range(k, 60, 3)]
    df = spark.createDataFrame(rows, "k LONG, s LONG, v STRING")
    got = {(r["k"], r["s"]): (r["prev_v"], r["is_first"])
           for r in with_previous(df, "k", "s", ["v"], block=7).collect()}
    for k in (1, 2):
        seqs = sorted(s for kk, s, _ in rows if kk == k)
        for i, s in enumerate(seqs):
            assert got[(k, s)] == ((f"v{seqs[i - 1]}", False) if i else (None, True))
