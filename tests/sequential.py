"""Plain Python models of the workflows: apply events one by one in seq order.

They read the same Parquet files as the Spark jobs and serve as the expected
results for the set-wise Spark operators.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq

WS = " \t\n\r\x0b\x0c"


def load(base: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def feed(base: str, *actions: str) -> list[dict]:
    seen = {}
    for e in load(base, "change_events"):
        if e["action"] in actions and e["seq"] not in seen:
            seen[e["seq"]] = e
    return [seen[s] for s in sorted(seen)]


def strip(s):
    return None if s is None else s.strip(WS)


def note_or(note, default):
    t = strip(note)
    return default if not t else t


def not_rep_or_owner(e, owner):
    return e["actor_role"] != "rep" or (e["actor_id"] is not None and e["actor_id"] == owner)


def pay_status(total, paid):
    if paid >= total:
        return "paid"
    return "partial" if paid > 0 else "unpaid"


def kyc_review(base):
    acc = {r["id"]: r for r in load(base, "accounts")}
    state = {i: (r["kyc_status"], r["kyc_notes"]) for i, r in acc.items()}
    for e in feed(base, "client.kyc"):
        if e["entity_id"] in acc and e["actor_role"] == "admin" and e["status"] in (
                "pending", "verified", "rejected"):
            state[e["entity_id"]] = (e["status"], strip(e["note"]) or "")
    return [(i, s, n) for i, (s, n) in state.items()]


def toggle_users(base):
    staff = {r["id"]: r for r in load(base, "staff")}
    n = {i: 0 for i in staff}
    status = {i: r["status"] for i, r in staff.items()}
    for e in feed(base, "user.toggle"):
        if e["entity_id"] in staff and e["actor_role"] == "admin":
            n[e["entity_id"]] += 1
            i = e["entity_id"]
            status[i] = "suspended" if status[i] == "active" else "active"
    return [(i, n[i], status[i]) for i in staff]


def expense_workflow(base):
    rows = {r["id"]: dict(r) for r in load(base, "expense_claims")}
    for e in feed(base, "expense.approve", "expense.reject", "expense.pay"):
        r = rows.get(e["entity_id"])
        if r is None or e["actor_role"] not in ("admin", "accountant"):
            continue
        if e["action"] == "expense.pay":
            if r["status"] == "approved":
                r["status"] = "paid"
                r["paid_at"] = e["ts"]
        else:
            r["status"] = "approved" if e["action"] == "expense.approve" else "rejected"
            r["approved_by"] = e["actor_id"]
            r["approved_at"] = e["ts"]
            r["review_notes"] = strip(e["note"]) or ""
    return [(i, r["status"], r["approved_by"], r["approved_at"], r["paid_at"], r["review_notes"])
            for i, r in rows.items()]


def feedback_workflow(base):
    rows = {r["id"]: dict(r) for r in load(base, "feedback_tickets")}
    for e in feed(base, "feedback.status"):
        r = rows.get(e["entity_id"])
        if r is None or e["status"] not in ("open", "in_progress", "resolved", "closed"):
            continue
        if not not_rep_or_owner(e, r["rep_id"]):
            continue
        follow = strip(e["note"]) or ""
        if e["status"] != r["status"] or follow != r["follow_up"]:
            r["updated_at"] = e["ts"]
        r["status"], r["follow_up"] = e["status"], follow
    return [(i, r["status"], r["follow_up"], r["updated_at"]) for i, r in rows.items()]


def drop_lifecycle(base):
    rows = {r["id"]: dict(r) for r in load(base, "sample_drops")}
    acts = ("drop.drop", "drop.reschedule", "drop.no_show", "drop.pickup", "drop.cancel")
    for e in feed(base, *acts):
        r = rows.get(e["entity_id"])
        if r is None or not not_rep_or_owner(e, r["rep_id"]):
            continue
        a = e["action"]
        day = e["event_date"] or e["ts"].date()
        if a == "drop.drop":
            r.update(status="dropped", drop_date=day, next_pickup_date=e["next_date"])
        elif a == "drop.reschedule":
            if e["event_date"] is None:
                continue
            r.update(status="rescheduled", next_pickup_date=e["event_date"],
                     reschedule_reason=strip(e["note"]) or "")
        elif a == "drop.no_show":
            r.update(status="no_show", reschedule_reason=note_or(e["note"], "No show"))
        elif a == "drop.pickup":
            r.update(status="picked_up", pickup_date=day,
                     payment_collected=e["amount"] if e["amount"] is not None else Decimal("0"),
                     payment_method=strip(e["method"]) or "")
        else:
            r.update(status="cancelled")
    return [(i, r["status"], r["drop_date"], r["pickup_date"], r["next_pickup_date"],
             r["payment_collected"], r["payment_method"], r["reschedule_reason"])
            for i, r in rows.items()]


ARCHIVE = {"user": "staff", "product": "products", "client": "accounts", "invoice": "invoices",
           "drop": "sample_drops", "feedback": "feedback_tickets", "expense": "expense_claims"}


def archive_restore(base):
    tables = {e: {r["id"]: dict(r) for r in load(base, t)} for e, t in ARCHIVE.items()}
    acts = [f"{e}.{o}" for e in ARCHIVE for o in ("archive", "restore")]
    touched = set()
    for e in feed(base, *acts):
        ent, op = e["action"].split(".")
        r = tables[ent].get(e["entity_id"])
        if r is None:
            continue
        role = e["actor_role"]
        if op == "restore":
            if role != "admin":
                continue
            touched.add((ent, e["entity_id"]))
            r.update(deleted_at=None, deleted_by=None, delete_reason=None)
            continue
        if ent in ("user", "product", "client"):
            ok = role == "admin"
        elif ent == "feedback":
            ok = role in ("admin", "accountant")
        else:
            ok = not_rep_or_owner(e, r.get("rep_id"))
        if ent == "user" and e["actor_id"] == e["entity_id"]:
            ok = False
        if not ok:
            continue
        touched.add((ent, e["entity_id"]))
        if r["deleted_at"] is None:
            r.update(deleted_at=e["ts"], deleted_by=e["actor_id"],
                     delete_reason=note_or(e["note"], "No reason provided"))
    return [(ent, i, tables[ent][i]["deleted_at"], tables[ent][i]["deleted_by"],
             tables[ent][i]["delete_reason"]) for ent, i in touched]


def apply_payments(base):
    inv = {r["id"]: dict(r, n=0) for r in load(base, "invoices")}
    for e in feed(base, "invoice.payment"):
        r = inv.get(e["entity_id"])
        if r is None or e["amount"] is None or not not_rep_or_owner(e, r["rep_id"]):
            continue
        r["paid_amount"] += e["amount"]
        r["n"] += 1
        r["payment_status"] = pay_status(r["total"], r["paid_amount"])
    return [(i, r["paid_amount"], r["payment_status"], r["n"]) for i, r in inv.items()]


def restock(base):
    prods = {r["id"]: dict(r, n=0) for r in load(base, "products")}
    for e in feed(base, "product.restock"):
        r = prods.get(e["entity_id"])
        if r is None or e["qty"] is None or e["qty"] <= 0:
            continue
        r["stock_qty"] += e["qty"]
        r["n"] += 1
        if e["batch_no"] is not None and strip(e["batch_no"]) != "":
            r["batch_no"] = e["batch_no"]
        if e["event_date"] is not None:
            r["expiry_date"] = e["event_date"]
    return [(i, r["stock_qty"], r["batch_no"], r["expiry_date"], r["n"]) for i, r in prods.items()]


def sample_returns(base):
    drops = {r["id"]: r for r in load(base, "sample_drops")}
    prods = {r["id"]: dict(r, back=0) for r in load(base, "products")}
    for e in feed(base, "drop.pickup"):
        d = drops.get(e["entity_id"])
        if d is None or not not_rep_or_owner(e, d["rep_id"]):
            continue
        items = {it["id"]: it for it in d["items"]}
        for p in e["picks"] or []:
            it = items.get(p["item_id"])
            if it is None:
                continue
            if p["qty_returned"] is not None and p["qty_returned"] > 0 and it["product_id"] in prods:
                prods[it["product_id"]]["back"] += p["qty_returned"]
    return [(i, r["back"], r["stock_qty"] + r["back"]) for i, r in prods.items()]


def stock_ledger(base):
    prods = {r["id"]: r for r in load(base, "products")}
    inv = {r["id"]: r for r in load(base, "invoices")}
    moves = []
    for line in load(base, "invoice_lines"):
        if line["sale_id"] in inv and line["product_id"] in prods:
            moves.append((line["product_id"], inv[line["sale_id"]]["created_at"], 0, line["id"],
                          "sale", line["qty"]))
    for e in feed(base, "product.restock", "product.stock_edit"):
        if e["entity_id"] not in prods or e["qty"] is None:
            continue
        if e["action"] == "product.restock" and e["qty"] > 0:
            moves.append((e["entity_id"], e["ts"], 1, e["seq"], "restock", e["qty"]))
        elif e["action"] == "product.stock_edit":
            moves.append((e["entity_id"], e["ts"], 1, e["seq"], "stock_edit", e["qty"]))
    stock = {i: r["stock_qty"] for i, r in prods.items()}
    out = []
    for pid, at, _, ref, src, qty in sorted(moves):
        if src == "sale":
            stock[pid] = max(0, stock[pid] - qty)
        elif src == "restock":
            stock[pid] += qty
        else:
            stock[pid] = qty
        out.append((pid, src, ref, at, stock[pid]))
    return out


def last_login(base):
    staff = load(base, "staff")
    ev = {}
    for e in load(base, "change_events"):
        if e["action"] == "login.success":
            ev.setdefault(e["actor_id"], {})[e["seq"]] = e["ts"]
    out = []
    for r in staff:
        times = list(ev.get(r["id"], {}).values())
        cands = [t for t in times + [r["last_login_at"]] if t is not None]
        out.append((r["id"], max(cands) if cands else None, len(ev.get(r["id"], {}))))
    return out


def set_commission_status(base):
    led = {r["id"]: dict(r) for r in load(base, "commission_ledger")}
    for e in feed(base, "commission.status"):
        r = led.get(e["entity_id"])
        if r is None or e["actor_role"] != "admin" or e["status"] not in ("pending", "approved", "paid"):
            continue
        r["status"] = e["status"]
        if e["status"] == "approved":
            r["approved_at"], r["approved_by"] = e["ts"], e["actor_id"]
        elif e["status"] == "paid":
            r["paid_at"] = e["ts"]
    return [(i, r["status"], r["approved_at"], r["approved_by"], r["paid_at"]) for i, r in led.items()]


def lockouts(base, limit=5, seconds=300):
    per = {}
    for e in feed(base, "login.failure", "login.success"):
        if e["entity"] == "session":
            per.setdefault(e["entity_id"], []).append(e)
    out = []
    for sid, evs in per.items():
        count, until = 0, None
        for e in evs:
            if until is not None and e["ts"] < until:
                continue
            if e["action"] == "login.success":
                count = 0
                continue
            count += 1
            if count >= limit:
                until = e["ts"] + dt.timedelta(seconds=seconds)
                out.append((sid, e["ts"], until, e["seq"]))
                count = 0
    return out
