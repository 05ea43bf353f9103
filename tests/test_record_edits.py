"""Client and product forms against versions that apply them one by one.

All names, SKUs and ids built here are made up for the tests.
"""

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fieldledger.operators import edits as E
from fieldledger.operators.ordinals import with_earlier
from fieldledger.plans import edit_jobs
from fieldledger.sources.catalog import Tables
from fieldledger.sources.schemas import TABLE_DDL
from tests.conftest import oracle_dirs

WS = " \t\n\r\x0b\x0c"
CLIENT = ("name", "type", "contact_person", "phone", "email", "region", "city", "kyc_status", "rep_id", "credit_limit",
          "credit_period_days")
PRODUCT = ("sku", "name", "category", "manufacturer", "unit", "price", "cost", "base_commission_pct", "stock_qty",
           "reorder_level", "batch_no", "expiry_date", "status")


def in_order(edits, entity):
    return sorted({e["seq"]: e for e in edits if e["entity"] == entity and e["op"] == "save" and e[entity]}.values(),
                  key=lambda e: e["seq"])


def clients_one_by_one(accounts, edits):
    live = {a["id"]: {c: a[c] for c in CLIENT} | {"edits": 0} for a in accounts}
    for e in in_order(edits, "client"):
        f, role, i = e["client"].asDict(), e["actor_role"], e["entity_id"]
        new = i is None
        if new:
            i = max(live, default=0) + 1
            live[i] = {"edits": 0, "kyc_status": "pending", "rep_id": e["actor_id"] if role == "rep" else f["rep_id"] or None}
        elif i not in live or role == "rep" and live[i]["rep_id"] != e["actor_id"]:
            continue
        for c in ("name", "contact_person", "phone", "email", "region", "city"):
            live[i][c] = (f[c] or "").strip(WS)
        live[i]["type"] = f["type"] if f["type"] in ("clinic", "hospital", "wholesaler", "other") else "pharmacy"
        live[i]["credit_limit"], live[i]["credit_period_days"] = f["credit_limit"] or D(0), f["credit_period_days"]
        if role == "admin":
            live[i]["kyc_status"], live[i]["rep_id"] = f["kyc_status"] or "pending", f["rep_id"] or None
        live[i]["edits"] += 1
    return {(i, *(r[c] for c in CLIENT), r["edits"]) for i, r in live.items()}


def products_one_by_one(products, edits):
    live = {p["id"]: {c: p[c] for c in PRODUCT} | {"edits": 0} for p in products}
    top = max(live, default=0)
    for e in in_order(edits, "product"):
        if e["actor_role"] != "admin":
            continue
        f, i = e["product"].asDict(), e["entity_id"]
        if i is None:
            top += 1
            i = top
        elif i not in live:
            continue
        own = {c: (f[c] or "").strip(WS) for c in ("sku", "name", "category", "manufacturer", "unit", "batch_no")}
        taken = {p["sku"].strip(WS).lower() for k, p in live.items() if k != i}
        if not own["sku"] or not own["name"] or own["sku"].lower() in taken:
            continue
        own["unit"] = own["unit"] or "pack"
        own |= {c: f[c] or 0 for c in ("price", "cost", "base_commission_pct", "stock_qty", "reorder_level")}
        own |= {"expiry_date": f["expiry_date"], "status": "inactive" if f["status"] == "inactive" else "active"}
        live[i] = own | {"edits": live.get(i, {"edits": 0})["edits"] + 1}
    return {(i, *(r[c] for c in PRODUCT), r["edits"]) for i, r in live.items()}


@pytest.mark.parametrize("base", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_forms_match_edits_applied_one_by_one(spark, base):
    t = Tables(spark, base)
    edits = t.record_edits.collect()
    assert {tuple(r) for r in edit_jobs.client_edits(spark, base).collect()} == clients_one_by_one(t.accounts.collect(), edits)
    assert {tuple(r) for r in edit_jobs.product_edits(spark, base).collect()} == products_one_by_one(t.products.collect(), edits)


def record_edits(spark, entity, rows):
    """rows: (seq, actor_id, actor_role, entity_id, form as a dict)."""
    kind = spark.createDataFrame([], TABLE_DDL["record_edits"]).schema[entity].dataType
    out = []
    for seq, actor, role, i, form in rows:
        row = {"seq": seq, "actor_id": actor, "actor_role": role, "entity": entity, "entity_id": i, "op": "save",
               entity: form and tuple(form.get(f) for f in kind.names)}
        out.append(tuple(row.get(c) for c in spark.createDataFrame([], TABLE_DDL["record_edits"]).columns))
    return spark.createDataFrame(out, TABLE_DDL["record_edits"])


def stored(spark, table, rows):
    columns = spark.createDataFrame([], TABLE_DDL[table]).columns
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], TABLE_DDL[table])


@pytest.mark.parametrize("seed", range(3))
def test_products_that_pass_on_their_skus(spark, seed):
    """Few SKUs for many products, so that most forms depend on earlier ones."""
    rng = random.Random(seed)
    products = stored(spark, "products", [{"id": i, "sku": f"S{i}" if i < 4 else " s3", "name": "n"} for i in range(1, 5 * (seed > 0))])
    rows = [(s, 1, rng.choice(["admin"] * 9 + ["rep"]), rng.choice([None, 1, 2, 3, 5, 6, 9]),
             rng.choice([None] + [{"sku": f" {rng.choice('sS')}{rng.randrange(1, 8)}", "name": "x"}] * 9)) for s in range(1, 120)]
    edits = record_edits(spark, "product", rows + rows[:20])
    got = E.edited_products(products, E.applied_product_edits(products, edits)).select("id", *PRODUCT, "edits").collect()
    assert {tuple(r) for r in got} == products_one_by_one(products.collect(), edits.collect())


@pytest.mark.parametrize("seed", range(2))
def test_clients_that_change_hands(spark, seed):
    rng = random.Random(seed)
    accounts = stored(spark, "accounts", [{"id": i, "name": "n", "kyc_status": "verified", "rep_id": i} for i in range(1, 4 * seed + 1)])
    rows = [(s * 40_000, rng.randrange(1, 4), rng.choice(["admin", "rep", "rep", "accountant"]), rng.choice([None, 1, 2, 3, 5, 7]),
             {"name": f" {s}", "rep_id": rng.randrange(4), "kyc_status": rng.choice([None, "", "rejected"])}) for s in range(1, 90)]
    edits = record_edits(spark, "client", rows + rows[:9])
    got = E.edited_clients(accounts, E.applied_client_edits(accounts, edits)).select("id", *CLIENT, "edits").collect()
    assert {tuple(r) for r in got} == clients_one_by_one(accounts.collect(), edits.collect())


def test_earlier_rows_across_blocks(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), i, rng.choice([None, 1, 2])) for i in range(60)]
    got = with_earlier(spark.createDataFrame(rows, "k string, at long, v long"), "k", "at", {"total": F.col("v")}, {"last": F.col("v")}, 7)
    for r in got.collect():
        before = [(i, v) for k, i, v in rows if k == r.k and i < r["at"] and v is not None]
        assert r.total == sum(v for _, v in before) and (r["last"] and tuple(r["last"])) == (before[-1] if before else None)
