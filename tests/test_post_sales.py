"""Posting sale submissions equals a plain Python reading of the same rules."""

import datetime as dt
import glob
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from fieldledger.plans.sales_jobs import post_sales, post_state_folder
from tests.conftest import oracle_dirs
from tests.oracle import norm
from tests.sequential import load

PREFIX = re.compile(r"^[ \t\n\r\x0b\x0c]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)")
CENT = Decimal("0.01")
AS_OF = dt.date(2025, 12, 31)


def num(s):
    m = PREFIX.match(s or "")
    return Decimal(m.group(1)) if m else Decimal(0)


def r2(x):
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def parse_date(s):
    t = (s or "").strip(" \t\n\r\x0b\x0c")
    if t == "":
        return AS_OF, True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None, False
    try:
        return dt.date.fromisoformat(t), True
    except ValueError:
        return None, False


def model(base):
    accounts = {r["id"] for r in load(base, "accounts")}
    staff = {r["id"] for r in load(base, "staff")}
    products = {r["id"] for r in load(base, "products")}
    seen = {}
    for r in load(base, "order_requests"):
        seen.setdefault(r["request_id"], r)
    out = []
    for rid, r in seen.items():
        rep = r["actor_id"] if r["actor_role"] == "rep" else r["rep_id"]
        rep = rep or 0
        client = r["client_id"] or 0
        sale_date, ok_date = parse_date(r["sale_date"])
        lines = []
        for ln in r["lines"] or []:
            pid = ln["product_id"] or 0
            qty = int(num(ln["qty"]))
            if pid > 0 and qty > 0:
                disc = min(max(num(ln["disc_pct"]), Decimal(0)), Decimal(100))
                price = r2(num(ln["unit_price"]))
                lines.append((pid, r2(qty * price * (1 - disc / 100))))
        ok = (client != 0 and client in accounts and rep != 0 and rep in staff and lines
              and all(p in products for p, _ in lines) and ok_date)
        row = [rid, bool(ok), client, rep, sale_date, len(lines)]
        if ok:
            sub = sum((lt for _, lt in lines), Decimal(0))
            discount, paid = r2(num(r["discount"])), r2(num(r["paid_amount"]))
            tax = r2((sub - discount) * num(r["tax_pct"]) / 100)
            total = sub - discount + tax
            status = "unpaid" if paid <= 0 else ("partial" if paid < total else "paid")
            row += [sub, discount, tax, total, paid, status]
        else:
            row += [None] * 6
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("base", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_post_sales_matches_model(spark, base):
    got = Counter(tuple(norm(v) for v in r) for r in post_sales(spark, base).collect())
    want = Counter(tuple(norm(v) for v in r) for r in model(base))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_post_sales_writes_numbered_invoices_once(spark):
    base = oracle_dirs()[0]
    first = post_sales(spark, base)
    accepted = first.filter("accepted").count()
    again = post_sales(spark, base)
    assert again.count() == first.count()
    folder = post_state_folder(spark, base, AS_OF)
    batches = glob.glob(f"{folder}/batch-*/invoices")
    written = sum(pq.read_table(b).num_rows for b in batches)
    assert written == accepted
    numbers = sorted(pq.read_table(batches[0]).column("invoice_no").to_pylist())
    assert all(n.startswith("INV-2025-") for n in numbers)
    digits = sorted(int(n.rsplit("-", 1)[1]) for n in numbers)
    assert digits == list(range(digits[0], digits[0] + len(digits)))


def test_large_and_precise_typed_numbers(spark):
    """Made-up orders: what can't be stored rejects its own order only, and tax is rounded once."""
    from fieldledger.operators import orders as O

    line = "array(struct(1L as product_id, '{}' as qty, '{}' as unit_price, '0' as disc_pct))"
    orders = [("1", "3000000000", "0.01", "0", "0"), ("2", "1", "10000000000000", "0", "0"),
              ("3", "1", "33.33", "0.015", "0"), ("4", "1", "5", "0", "1" + "0" * 30)]
    raw = spark.sql(" union all ".join(
        f"select {i}L request_id, timestamp_ntz'2025-01-01' submitted_at, 1L actor_id, 'admin' actor_role, 1L client_id, "
        f"1L rep_id, '2025-01-01' sale_date, '{tax}' tax_pct, '0' discount, '{paid}' paid_amount, 'x' payment_method, "
        f"'' notes, {line.format(qty, price)} lines" for i, qty, price, tax, paid in orders))
    one = spark.sql("select 1L id, cast(5 as decimal(5,2)) base_commission_pct")
    parsed = O.parse_requests(raw, None)
    got = {r.request_id: r for r in O.post_orders(parsed, O.priced_lines(parsed, one), one, one).collect()}
    assert [got[i].accepted for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert got[1].subtotal == 30_000_000 and got[2].reasons == got[4].reasons == ["number out of range"]
    assert got[3].tax_amount == 0
