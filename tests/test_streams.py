"""Streams equal their batch results, over several micro-batches and a restart."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldledger.plans import commission_jobs, listing_jobs, stream_jobs
from fieldledger.sources.catalog import Tables
from fieldledger.streaming import commissions, lockouts, payments, stock
from fieldledger.streaming.state import PartedTable
from tests import sequential as S
from tests.conftest import oracle_dirs
from tests.oracle import norm


def rows(df_or_rows):
    items = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return Counter(tuple(norm(v) for v in r) for r in items)


def split_feed(base: str, table: str, parts: int, order: str) -> str:
    """The table's rows in ``order`` cut into ``parts`` files, in a new folder."""
    folder = tempfile.mkdtemp(prefix=f"feed-{table}-")
    t = pq.read_table(os.path.join(base, f"{table}.parquet")).sort_by(order)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def final_stock(spark, base):
    ledger = listing_jobs.stock_ledger(spark, base)
    last = {}
    for r in ledger.collect():
        key = (r["at"], 0 if r["source"] == "sale" else 1, r["ref_id"])
        if r["product_id"] not in last or key > last[r["product_id"]][0]:
            last[r["product_id"]] = (key, r["stock_after"])
    out = []
    for p in S.load(base, "products"):
        q = last.get(p["id"], (None, p["stock_qty"]))[1]
        out.append((p["id"], q, p["status"] == "active" and q <= p["reorder_level"]))
    return out


@pytest.mark.parametrize("base", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_stream_jobs_equal_batch(spark, base):
    assert rows(stream_jobs.stream_commissions(spark, base)) == rows(
        commission_jobs.monthly_commission_statement(spark, base))
    assert rows(stream_jobs.stream_lockouts(spark, base)) == rows(S.lockouts(base))
    applied = [r for r in S.apply_payments(base) if r[3] > 0]
    assert rows(stream_jobs.stream_payment_status(spark, base)) == rows(
        [(i, p, s) for i, p, s, _ in applied])
    assert rows(stream_jobs.stream_stock_alerts(spark, base)) == rows(final_stock(spark, base))


def test_commission_stream_over_batches_and_restart(spark):
    base = oracle_dirs()[0]
    t = Tables(spark, base)
    inv = split_feed(base, "invoices", 4, "id")
    lines = split_feed(base, "invoice_lines", 3, "id")
    root = tempfile.mkdtemp(prefix="stream-")
    commissions.run_commission_stream(spark, inv, lines, t.commission_tiers, root, 2)
    want = rows(commission_jobs.monthly_commission_statement(spark, base))
    assert rows(commissions.current_statement(spark, root)) == want
    # A restart with a re-delivered file changes nothing.
    pq.write_table(pq.read_table(os.path.join(inv, "part-000.parquet")),
                   os.path.join(inv, "part-900.parquet"))
    commissions.run_commission_stream(spark, inv, lines, t.commission_tiers, root, 2)
    assert rows(commissions.current_statement(spark, root)) == want


@pytest.mark.parametrize("order", ["ts", "reverse", "shuffled"])
def test_lockouts_from_files_in_any_order(spark, order):
    """Made-up attempts of a few sessions, in files that arrive out of order and partly twice."""
    rng = random.Random(order)
    start = dt.datetime(2025, 1, 1)
    rows_ = [(s, start + dt.timedelta(seconds=s * 20 + rng.randrange(60)), rng.randrange(1, 4), rng.random() < 0.12) for s in range(400)]
    folder = tempfile.mkdtemp(prefix="feed-attempts-")
    files = [rows_[k * 80:k * 80 + 90] for k in range(5)]
    files = {"ts": files, "reverse": files[::-1], "shuffled": [rng.sample(rows_, 300), rng.sample(rows_, 300), rows_]}[order]
    for k, part in enumerate(files):
        table = pa.table({"seq": [r[0] for r in part], "ts": pa.array([r[1] for r in part], pa.timestamp("us")),
                          "entity": ["session"] * len(part), "entity_id": [r[2] for r in part],
                          "action": ["login.success" if r[3] else "login.failure" for r in part]})
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
    want, state = [], {}
    for seq, ts, session, ok in rows_:
        failures, until = state.get(session, (0, None))
        if until and ts < until:
            continue
        failures = 0 if ok else failures + 1
        if failures == 5:
            failures, until = 0, ts + dt.timedelta(seconds=300)
            want.append((session, ts, until, seq))
        state[session] = failures, until
    root = tempfile.mkdtemp(prefix="stream-")
    lockouts.run_lockout_stream(spark, folder, root, 1)
    assert rows(lockouts.current_locks(spark, root)) == rows(want) and want


def test_parted_state_over_merges(spark):
    root = tempfile.mkdtemp(prefix="parts-")
    schema = spark.createDataFrame([], "k long, v long").schema
    table = PartedTable(root, "t", schema, "k", merge_every=3)
    for epoch in range(8):
        for _ in range(1 + epoch % 2):  # some epochs are replayed
            table.write(spark.createDataFrame([(k, epoch) for k in range(epoch, epoch + 5)], schema), epoch)
    every = {(k, e) for e in range(8) for k in range(e, e + 5)}
    assert {tuple(r) for r in PartedTable(root, "t", schema, "k", 3).before(spark, 8).collect()} == every
    parts = table.parts_of(spark.createDataFrame([(4,)], "k long"))
    some = {tuple(r) for r in table.before(spark, 7, parts).collect()}
    assert len(parts) == 1 and {(4, e) for e in range(5)} <= some < every
    assert not os.path.exists(f"{root}/t/epoch=2") and os.path.exists(f"{root}/t/epoch=7")


def test_lockout_and_payment_streams_over_batches(spark):
    base = oracle_dirs()[-1]
    t = Tables(spark, base)
    events = split_feed(base, "change_events", 5, "seq")
    root = tempfile.mkdtemp(prefix="stream-")
    lockouts.run_lockout_stream(spark, events, root, 2)
    lockouts.run_lockout_stream(spark, events, root, 2)
    assert rows(lockouts.current_locks(spark, root)) == rows(S.lockouts(base))
    root = tempfile.mkdtemp(prefix="stream-")
    payments.run_payment_stream(spark, events, t.invoices, root, 2)
    applied = [(i, p, s) for i, p, s, n in S.apply_payments(base) if n > 0]
    assert rows(payments.current_payments(spark, root)) == rows(applied)


@pytest.mark.parametrize("reverse", [False, True])
def test_stock_stream_over_batches(spark, reverse):
    """Feeds in several files, in either order, give the ledger's final stock."""
    base = oracle_dirs()[0]
    t = Tables(spark, base)
    root = tempfile.mkdtemp(prefix="stream-")
    inv, lines = split_feed(base, "invoices", 3, "id"), split_feed(base, "invoice_lines", 3, "id")
    events = split_feed(base, "change_events", 3, "seq")
    if reverse:  # later events arrive first
        for k, part in enumerate(sorted(os.listdir(events))):
            os.utime(os.path.join(events, part), (1_000_000 - k, 1_000_000 - k))
    stock.run_stock_stream(spark, lines, inv, events, t.products, root, 1)
    assert rows(stock.current_stock(spark, root, t.products)) == rows(final_stock(spark, base))


def test_stock_stream_surfaces_moves_older_than_applied_state(spark):
    import shutil

    from fieldledger.streaming.state import EpochTables
    from fieldledger.streaming.stock import MOVES

    base = oracle_dirs()[0]
    t = Tables(spark, base)
    root = tempfile.mkdtemp(prefix="stream-")
    events = split_feed(base, "change_events", 1, "seq")
    inv, lines = tempfile.mkdtemp(prefix="feed-inv-"), tempfile.mkdtemp(prefix="feed-lines-")
    stock.run_stock_stream(spark, lines, inv, events, t.products, root)
    # The sales arrive only after every stock event has been applied.
    shutil.copy(os.path.join(base, "invoices.parquet"), os.path.join(inv, "part-000.parquet"))
    shutil.copy(os.path.join(base, "invoice_lines.parquet"), os.path.join(lines, "part-000.parquet"))
    stock.run_stock_stream(spark, lines, inv, events, t.products, root)

    products = {p["id"] for p in S.load(base, "products")}
    last = {}
    for e in S.feed(base, "product.restock", "product.stock_edit"):
        valid = e["qty"] is not None and (e["action"] == "product.stock_edit" or e["qty"] > 0)
        if e["entity_id"] in products and valid:
            key = (e["ts"], 1, e["seq"])
            last[e["entity_id"]] = max(last.get(e["entity_id"], key), key)
    created = {i["id"]: i["created_at"] for i in S.load(base, "invoices")}
    want = {ln["id"] for ln in S.load(base, "invoice_lines")
            if ln["sale_id"] in created and ln["product_id"] in last
            and (created[ln["sale_id"]], 0, ln["id"]) <= last[ln["product_id"]]}
    late = EpochTables(spark, root).all("late", MOVES).collect()
    assert {r["ref_id"] for r in late} == want and all(r["source"] == "sale" for r in late)
    assert want
