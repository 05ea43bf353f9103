"""Applying batches of change events to snapshots.

Each operator takes a snapshot table and the change feed and returns the new
snapshot (plus audit rows where the workflow records them). The result
equals applying the events one by one in ``seq`` order, but it is computed
set-wise: a field written by several events takes the value of the
highest-seq event writing it, found with ``max(struct(seq, value))``, which
also keeps nulls that an event writes on purpose. Where an event's effect
depends on the state at that moment (expense payment, archive after restore,
feedback change detection) the state is derived with windows over each row's
own events, partitioned by the row id.

The feed is at-least-once: a repeated ``seq`` is an exact copy and counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.money import payment_status, total
from fieldledger.functions.text import is_blank, trim_ws
from fieldledger.operators.ordinals import with_previous

AUDIT_COLUMNS = ["seq", "actor_id", "action", "entity", "entity_id", "details", "ip", "created_at"]

# Soft-deletable tables by the entity name used in the change feed.
ARCHIVE_TABLES = {
    "user": "staff",
    "product": "products",
    "client": "accounts",
    "invoice": "invoices",
    "drop": "sample_drops",
    "feedback": "feedback_tickets",
    "expense": "expense_claims",
}


def feed(events: DataFrame, *actions: str) -> DataFrame:
    """Events with one of ``actions``, each seq once."""
    return events.filter(F.col("action").isin(*actions)).dropDuplicates(["seq"])


def not_rep_or_owner(owner: Column) -> Column:
    """The actor is not a rep, or is the rep who owns the row."""
    return (F.coalesce(F.col("actor_role"), F.lit("")) != "rep") | (
        F.coalesce(F.col("actor_id") == owner, F.lit(False)))


def note_or(default: str) -> Column:
    """Trimmed note, or ``default`` when it is null or blank."""
    t = trim_ws(F.col("note"))
    return F.when(t.isNull() | (t == ""), F.lit(default)).otherwise(t)


def last_write(cond: Column, value: Column) -> Column:
    """(seq, value) of the highest-seq event satisfying ``cond``; null when none."""
    return F.max(F.when(cond, F.struct(F.col("seq").alias("s"), value.alias("v"))))


def audit_rows(applied: DataFrame, entity: str, details: Column) -> DataFrame:
    return applied.select(
        F.col("seq"), F.col("actor_id"), F.col("action"), F.lit(entity).alias("entity"),
        F.col("entity_id"), details.alias("details"), F.col("ip"),
        F.col("ts").alias("created_at"))


def _targets(events: DataFrame, target: DataFrame, cols: list[str]) -> DataFrame:
    """Events joined to the row they name (inner: unknown ids drop out)."""
    t = target.select(F.col("id").alias("__tid"), *[F.col(c).alias(f"t_{c}") for c in cols])
    return events.join(t, F.col("entity_id") == F.col("__tid"), "inner").drop("__tid")


# -- commissions -----------------------------------------------------------------

COMMISSION_STATUSES = ("pending", "approved", "paid")


def set_commission_status(ledger: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admin status changes on ledger rows; approved and paid stamp their times."""
    ev = _targets(feed(events, "commission.status"), ledger, [])
    applied = ev.filter((F.col("actor_role") == "admin")
                        & F.col("status").isin(*COMMISSION_STATUSES))
    per = applied.groupBy("entity_id").agg(
        last_write(F.lit(True), F.col("status")).alias("w_status"),
        last_write(F.col("status") == "approved",
                   F.struct(F.col("ts"), F.col("actor_id"))).alias("w_appr"),
        last_write(F.col("status") == "paid", F.col("ts")).alias("w_paid"))
    out = (ledger.join(per, F.col("id") == F.col("entity_id"), "left")
           .select("id",
                   F.coalesce(F.col("w_status.v"), F.col("status")).alias("status"),
                   F.when(F.col("w_appr").isNotNull(), F.col("w_appr.v.ts"))
                   .otherwise(F.col("approved_at")).alias("approved_at"),
                   F.when(F.col("w_appr").isNotNull(), F.col("w_appr.v.actor_id"))
                   .otherwise(F.col("approved_by")).alias("approved_by"),
                   F.when(F.col("w_paid").isNotNull(), F.col("w_paid.v"))
                   .otherwise(F.col("paid_at")).alias("paid_at")))
    audit = audit_rows(applied, "commission", F.concat(F.lit("status="), F.col("status")))
    return out, audit


# -- invoices --------------------------------------------------------------------

def applied_payments(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Payment events that apply: known invoice, an amount, and a permitted actor."""
    ev = _targets(feed(events, "invoice.payment"), invoices, ["rep_id"])
    return ev.filter(F.col("amount").isNotNull() & not_rep_or_owner(F.col("t_rep_id")))


def payment_events(events: DataFrame) -> DataFrame:
    """Payment events with an amount, in the columns that ``payment_sums`` reads.

    ``payer_rep`` is the rep who booked a payment; ``by_rep`` without it stands for an unknown rep.
    """
    by_rep = F.coalesce(F.col("actor_role") == "rep", F.lit(False))
    return events.where((F.col("action") == "invoice.payment") & F.col("amount").isNotNull()).select(
        "seq", "entity_id", by_rep.alias("by_rep"), F.when(by_rep, F.col("actor_id")).alias("payer_rep"), "amount")


def payment_sums(payments: DataFrame) -> DataFrame:
    """Payments summed per invoice and booking rep, whichever of them may book on the invoice."""
    return payments.groupBy("entity_id", "by_rep", "payer_rep").agg(
        total(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("payments"), F.max("seq").alias("last_seq"))


def merge_payment_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("entity_id", "by_rep", "payer_rep").agg(
        total(F.sum("amount")).alias("amount"), F.sum("payments").alias("payments"), F.max("last_seq").alias("last_seq"))


def permitted_sums(invoices: DataFrame, sums: DataFrame) -> DataFrame:
    """Sums booked on known invoices by office staff or by the invoice's own rep."""
    owners = invoices.select(F.col("id").alias("entity_id"), "rep_id")
    return sums.join(owners, "entity_id").where(~F.col("by_rep") | (F.col("payer_rep") == F.col("rep_id")))


def apply_payments(invoices: DataFrame, sums: DataFrame) -> DataFrame:
    """New paid amount and status per invoice from permitted sums; invoices without payments keep theirs."""
    per = sums.groupBy("entity_id").agg(total(F.sum("amount")).alias("p_sum"), F.sum("payments").alias("p_n"))
    joined = invoices.join(per, F.col("id") == F.col("entity_id"), "left")
    paid = total(F.col("paid_amount") + F.coalesce(F.col("p_sum"), F.lit(0)))
    return joined.select(
        "id",
        paid.alias("paid_amount"),
        F.when(F.col("p_n") > 0, payment_status(F.col("total"), paid))
        .otherwise(F.col("payment_status")).alias("payment_status"),
        F.coalesce("p_n", F.lit(0)).cast("bigint").alias("payments_applied"))


# -- products --------------------------------------------------------------------

def counted_restocks(products: DataFrame, events: DataFrame) -> DataFrame:
    ev = _targets(feed(events, "product.restock"), products, [])
    return ev.filter(F.col("qty").isNotNull() & (F.col("qty") > 0))


def restock_events(events: DataFrame) -> DataFrame:
    """Restocks with a positive quantity, in the columns that ``restock_sums`` reads."""
    return events.where((F.col("action") == "product.restock") & (F.col("qty") > 0)).select(
        "seq", "entity_id", "qty", "batch_no", "event_date")


def restock_sums(restocks: DataFrame) -> DataFrame:
    """Quantity, count, latest non-blank batch and latest expiry restocked per product."""
    return restocks.groupBy("entity_id").agg(
        F.sum("qty").alias("r_qty"), F.count(F.lit(1)).alias("r_n"),
        last_write(~is_blank(F.col("batch_no")), F.col("batch_no")).alias("r_batch"),
        last_write(F.col("event_date").isNotNull(), F.col("event_date")).alias("r_exp"),
        F.max("seq").alias("last_seq"))


def merge_restock_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("entity_id").agg(
        *(F.sum(c).alias(c) for c in ("r_qty", "r_n")), *(F.max(c).alias(c) for c in ("r_batch", "r_exp", "last_seq")))


def restock(products: DataFrame, sums: DataFrame) -> DataFrame:
    """Add restocked quantities; the latest non-blank batch and latest expiry replace."""
    return (products.join(sums, F.col("id") == F.col("entity_id"), "left")
            .select(F.col("id").alias("product_id"),
                    (F.col("stock_qty").cast("bigint") + F.coalesce("r_qty", F.lit(0)))
                    .cast("bigint").alias("stock_qty"),
                    F.coalesce(F.col("r_batch.v"), F.col("batch_no")).alias("batch_no"),
                    F.coalesce(F.col("r_exp.v"), F.col("expiry_date")).alias("expiry_date"),
                    F.coalesce("r_n", F.lit(0)).cast("bigint").alias("restocks")))


# -- sample drops ----------------------------------------------------------------

DROP_ACTIONS = ("drop.drop", "drop.reschedule", "drop.no_show", "drop.pickup", "drop.cancel")
DROP_STATUS = {"drop.drop": "dropped", "drop.reschedule": "rescheduled",
               "drop.no_show": "no_show", "drop.pickup": "picked_up",
               "drop.cancel": "cancelled"}


def applied_drop_events(drops: DataFrame, events: DataFrame) -> DataFrame:
    ev = _targets(feed(events, *DROP_ACTIONS), drops, ["rep_id"])
    ok = not_rep_or_owner(F.col("t_rep_id")) & ~(
        (F.col("action") == "drop.reschedule") & F.col("event_date").isNull())
    return ev.filter(ok)


def drop_lifecycle(drops: DataFrame, applied: DataFrame) -> DataFrame:
    """Each field of a drop from the highest-seq applied event that writes it."""
    a = F.col("action")
    status_map = F.create_map(*[F.lit(x) for kv in DROP_STATUS.items() for x in kv])
    event_day = F.coalesce(F.col("event_date"), F.to_date(F.col("ts")))
    per = applied.groupBy("entity_id").agg(
        last_write(F.lit(True), status_map[a]).alias("w_status"),
        last_write(a == "drop.drop", event_day).alias("w_drop"),
        last_write(a == "drop.pickup", event_day).alias("w_pick"),
        last_write(a.isin("drop.drop", "drop.reschedule"),
                   F.when(a == "drop.drop", F.col("next_date")).otherwise(F.col("event_date")))
        .alias("w_next"),
        last_write(a == "drop.pickup", F.coalesce(F.col("amount"), F.lit(0)).cast("DECIMAL(14,2)"))
        .alias("w_cash"),
        last_write(a == "drop.pickup", F.coalesce(trim_ws(F.col("method")), F.lit("")))
        .alias("w_method"),
        last_write(a.isin("drop.reschedule", "drop.no_show"),
                   F.when(a == "drop.no_show", note_or("No show"))
                   .otherwise(F.coalesce(trim_ws(F.col("note")), F.lit("")))).alias("w_reason"))

    def pick(w: str, stored: str) -> Column:
        return F.when(F.col(w).isNotNull(), F.col(f"{w}.v")).otherwise(F.col(stored)).alias(stored)

    return (drops.join(per, F.col("id") == F.col("entity_id"), "left")
            .select("id", pick("w_status", "status"), pick("w_drop", "drop_date"),
                    pick("w_pick", "pickup_date"), pick("w_next", "next_pickup_date"),
                    pick("w_cash", "payment_collected"), pick("w_method", "payment_method"),
                    pick("w_reason", "reschedule_reason")))


def drop_audit(applied: DataFrame) -> DataFrame:
    return audit_rows(applied, "drop", F.concat(F.lit("status="), F.element_at(
        F.create_map(*[F.lit(x) for kv in DROP_STATUS.items() for x in kv]), F.col("action"))))


def sample_pickups(drops: DataFrame, events: DataFrame) -> DataFrame:
    """Applied picks: one row per (pickup event, pick) naming an item of that drop."""
    items = drops.select(F.col("id").alias("drop_id"), F.explode("items").alias("it")).select(
        "drop_id", F.col("it.id").alias("item_id"), F.col("it.product_id").alias("product_id"))
    ev = _targets(feed(events, "drop.pickup"), drops, ["rep_id"]).filter(
        not_rep_or_owner(F.col("t_rep_id")))
    picks = ev.select("seq", "entity_id", F.explode("picks").alias("p")).select(
        "seq", F.col("entity_id").alias("drop_id"), F.col("p.item_id").alias("item_id"),
        F.col("p.qty_used").alias("qty_used"), F.col("p.qty_returned").alias("qty_returned"))
    return picks.join(items, ["drop_id", "item_id"], "inner")


def sample_items_after(drops: DataFrame, picks: DataFrame) -> DataFrame:
    """Drop items with the used and returned counts of their highest-seq pick."""
    last = picks.groupBy("drop_id", "item_id").agg(
        F.max(F.struct("seq", "qty_used", "qty_returned")).alias("w"))
    items = drops.select(F.col("id").alias("drop_id"), F.explode("items").alias("it")).select(
        "drop_id", F.col("it.id").alias("item_id"), F.col("it.product_id").alias("product_id"),
        F.col("it.qty_dropped").alias("qty_dropped"), F.col("it.qty_used").alias("qty_used0"),
        F.col("it.qty_returned").alias("qty_returned0"))
    return (items.join(last, ["drop_id", "item_id"], "left")
            .select("drop_id", "item_id", "product_id", "qty_dropped",
                    F.when(F.col("w").isNotNull(), F.col("w.qty_used"))
                    .otherwise(F.col("qty_used0")).alias("qty_used"),
                    F.when(F.col("w").isNotNull(), F.col("w.qty_returned"))
                    .otherwise(F.col("qty_returned0")).alias("qty_returned")))


def sample_returns(products: DataFrame, picks: DataFrame) -> DataFrame:
    """Positive returns added back to each product's stock on every pickup."""
    back = picks.filter(F.col("qty_returned") > 0).groupBy("product_id").agg(
        F.sum("qty_returned").alias("r"))
    return (products.select(F.col("id").alias("pid"), "stock_qty")
            .join(back, F.col("pid") == F.col("product_id"), "left")
            .select(F.col("pid").alias("product_id"),
                    F.coalesce("r", F.lit(0)).cast("bigint").alias("returned_units"),
                    (F.col("stock_qty") + F.coalesce("r", F.lit(0))).cast("bigint")
                    .alias("stock_qty")))


# -- expenses --------------------------------------------------------------------

def expense_events(expenses: DataFrame, events: DataFrame) -> DataFrame:
    """Review events (approve, reject, pay) in order, each marked with whether it took effect.

    approve and reject always apply. A pay applies only while the claim is
    approved: straight after an approve, or as the first event on a claim
    stored as approved. Every pay after it sees status paid and is refused.
    """
    ev = _targets(feed(events, "expense.approve", "expense.reject", "expense.pay"),
                  expenses, ["status"])
    ev = ev.filter(F.col("actor_role").isin("admin", "accountant"))
    ev = with_previous(ev, "entity_id", "seq", ["action"])
    prev = F.col("prev_action")
    pay_ok = F.when(F.col("is_first"), F.col("t_status") == "approved") \
        .otherwise(prev == "expense.approve")
    effective = F.when(F.col("action") == "expense.pay", pay_ok).otherwise(F.lit(True))
    return ev.withColumn("effective", effective).drop("prev_action", "is_first")


def expense_workflow(expenses: DataFrame, reviewed: DataFrame) -> DataFrame:
    a = F.col("action")
    eff = reviewed.filter("effective")
    review = a.isin("expense.approve", "expense.reject")
    per = eff.groupBy("entity_id").agg(
        last_write(F.lit(True), F.when(a == "expense.approve", "approved")
                   .when(a == "expense.reject", "rejected").otherwise("paid")).alias("w_status"),
        last_write(review, F.struct(F.col("actor_id"), F.col("ts"),
                                    F.coalesce(trim_ws(F.col("note")), F.lit(""))
                                    .alias("note"))).alias("w_review"),
        last_write(a == "expense.pay", F.col("ts")).alias("w_paid"))
    rv = F.col("w_review").isNotNull()
    return (expenses.join(per, F.col("id") == F.col("entity_id"), "left")
            .select("id",
                    F.coalesce(F.col("w_status.v"), F.col("status")).alias("status"),
                    F.when(rv, F.col("w_review.v.actor_id")).otherwise(F.col("approved_by"))
                    .alias("approved_by"),
                    F.when(rv, F.col("w_review.v.ts")).otherwise(F.col("approved_at"))
                    .alias("approved_at"),
                    F.when(F.col("w_paid").isNotNull(), F.col("w_paid.v"))
                    .otherwise(F.col("paid_at")).alias("paid_at"),
                    F.when(rv, F.col("w_review.v.note")).otherwise(F.col("review_notes"))
                    .alias("review_notes")))


def expense_audit(reviewed: DataFrame) -> DataFrame:
    details = F.when(F.col("effective"), F.lit("applied")).otherwise(F.lit("refused: not approved"))
    return audit_rows(reviewed, "expense", details)


# -- feedback --------------------------------------------------------------------

FEEDBACK_STATUSES = ("open", "in_progress", "resolved", "closed")


def feedback_events(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Applied status events, each marked with whether it really changed the ticket.

    Every event sets both status and follow-up, so the state before an event
    is the previous event's values, or the stored ones before the first.
    """
    ev = _targets(feed(events, "feedback.status"), tickets, ["rep_id", "status", "follow_up"])
    ev = ev.filter(F.col("status").isin(*FEEDBACK_STATUSES) & not_rep_or_owner(F.col("t_rep_id")))
    ev = ev.withColumn("new_follow_up", F.coalesce(trim_ws(F.col("note")), F.lit("")))
    ev = with_previous(ev, "entity_id", "seq", ["status", "new_follow_up"])
    first = F.col("is_first")
    prev_status = F.when(first, F.col("t_status")).otherwise(F.col("prev_status"))
    prev_follow = F.when(first, F.col("t_follow_up")).otherwise(F.col("prev_new_follow_up"))
    changed = ~(F.col("status").eqNullSafe(prev_status)
                & F.col("new_follow_up").eqNullSafe(prev_follow))
    return ev.withColumn("changed", changed).drop("prev_status", "prev_new_follow_up", "is_first")


def feedback_workflow(tickets: DataFrame, applied: DataFrame) -> DataFrame:
    per = applied.groupBy("entity_id").agg(
        last_write(F.lit(True), F.struct(F.col("status"), F.col("new_follow_up"))).alias("w"),
        last_write(F.col("changed"), F.col("ts")).alias("w_ts"))
    return (tickets.join(per, F.col("id") == F.col("entity_id"), "left")
            .select("id",
                    F.coalesce(F.col("w.v.status"), F.col("status")).alias("status"),
                    F.when(F.col("w").isNotNull(), F.col("w.v.new_follow_up"))
                    .otherwise(F.col("follow_up")).alias("follow_up"),
                    F.coalesce(F.col("w_ts.v"), F.col("updated_at")).alias("updated_at")))


# -- clients ---------------------------------------------------------------------

KYC_STATUSES = ("pending", "verified", "rejected")


def kyc_events(accounts: DataFrame, events: DataFrame) -> DataFrame:
    ev = _targets(feed(events, "client.kyc"), accounts, [])
    return ev.filter((F.col("actor_role") == "admin") & F.col("status").isin(*KYC_STATUSES))


def kyc_review(accounts: DataFrame, applied: DataFrame) -> DataFrame:
    per = applied.groupBy("entity_id").agg(last_write(
        F.lit(True), F.struct(F.col("status"),
                              F.coalesce(trim_ws(F.col("note")), F.lit("")).alias("note"))).alias("w"))
    return (accounts.join(per, F.col("id") == F.col("entity_id"), "left")
            .select("id",
                    F.coalesce(F.col("w.v.status"), F.col("kyc_status")).alias("kyc_status"),
                    F.when(F.col("w").isNotNull(), F.col("w.v.note"))
                    .otherwise(F.col("kyc_notes")).alias("kyc_notes")))


# -- archive and restore ---------------------------------------------------------

def archive_events(events: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Permitted archive and restore events of every soft-deletable table."""
    actions = [f"{e}.{op}" for e in ARCHIVE_TABLES for op in ("archive", "restore")]
    ev = feed(events, *actions).withColumn("op", F.substring_index("action", ".", -1)) \
        .withColumn("ent", F.substring_index("action", ".", 1))
    parts = []
    for entity, table in ARCHIVE_TABLES.items():
        target = tables[table]
        owner = (F.col("rep_id") if "rep_id" in target.columns and entity in
                 ("invoice", "drop", "expense") else F.lit(None).cast("bigint"))
        rows = target.select(F.col("id").alias("__tid"), owner.alias("t_owner"),
                             F.col("deleted_at").alias("t_deleted_at"),
                             F.col("deleted_by").alias("t_deleted_by"),
                             F.col("delete_reason").alias("t_delete_reason"))
        parts.append(ev.filter(F.col("ent") == entity)
                     .join(rows, F.col("entity_id") == F.col("__tid"), "inner").drop("__tid"))
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    role = F.coalesce(F.col("actor_role"), F.lit(""))
    ent = F.col("ent")
    archive_ok = (F.when(ent.isin("user", "product", "client"), role == "admin")
                  .when(ent == "feedback", role.isin("admin", "accountant"))
                  .otherwise(not_rep_or_owner(F.col("t_owner"))))
    archive_ok = archive_ok & ~((ent == "user") & F.coalesce(F.col("actor_id") == F.col("entity_id"),
                                                             F.lit(False)))
    permitted = F.when(F.col("op") == "archive", archive_ok).otherwise(role == "admin")
    return ev.filter(permitted)


def archive_changes(permitted: DataFrame) -> DataFrame:
    """The permitted events that changed their row: archives of live rows, restores of archived ones."""
    ev = with_previous(permitted.withColumn("row", F.concat_ws(".", "ent", "entity_id")), "row", "seq", ["op"])
    stored = F.when(F.col("t_deleted_at").isNull(), "restore").otherwise("archive")
    return ev.filter(F.col("op") != F.when(F.col("is_first"), stored).otherwise(F.col("prev_op")))


def archive_restore(permitted: DataFrame) -> DataFrame:
    """Deletion fields per touched row.

    After the last restore the row is live, so the first archive after it
    sets the fields. With no restore, the first archive applies only to a row
    stored live; a row stored archived keeps its stored fields.
    """
    key = ["ent", "entity_id"]
    restores = permitted.groupBy(*key).agg(
        F.max(F.when(F.col("op") == "restore", F.col("seq"))).alias("__lr"))
    ev = permitted.join(restores, key, "inner")
    after = (F.col("op") == "archive") & (
        F.when(F.col("__lr").isNull(), F.col("t_deleted_at").isNull())
        .otherwise(F.col("seq") > F.col("__lr")))
    reason = note_or("No reason provided")
    per = ev.groupBy(*key).agg(
        F.min(F.when(after, F.struct(F.col("seq"), F.col("ts"), F.col("actor_id"),
                                     reason.alias("reason")))).alias("a"),
        F.max("__lr").alias("lr"),
        F.first("t_deleted_at").alias("t_deleted_at"),
        F.first("t_deleted_by").alias("t_deleted_by"),
        F.first("t_delete_reason").alias("t_delete_reason"))
    has_a = F.col("a").isNotNull()
    restored = F.col("lr").isNotNull()
    null_ts = F.lit(None).cast("timestamp_ntz")
    return per.select(
        F.col("ent").alias("entity"), F.col("entity_id").alias("id"),
        F.when(has_a, F.col("a.ts")).when(restored, null_ts).otherwise(F.col("t_deleted_at"))
        .alias("deleted_at"),
        F.when(has_a, F.col("a.actor_id")).when(restored, F.lit(None).cast("bigint"))
        .otherwise(F.col("t_deleted_by")).alias("deleted_by"),
        F.when(has_a, F.col("a.reason")).when(restored, F.lit(None).cast("string"))
        .otherwise(F.col("t_delete_reason")).alias("delete_reason"))


# -- staff -----------------------------------------------------------------------

def toggle_users(staff: DataFrame, events: DataFrame) -> DataFrame:
    """Each admin toggle flips active and suspended; parity decides the result."""
    ev = _targets(feed(events, "user.toggle"), staff, []).filter(F.col("actor_role") == "admin")
    per = ev.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    flipped = F.when(F.col("status") == "active", F.lit("suspended")).otherwise(F.lit("active"))
    return (staff.join(per, F.col("id") == F.col("entity_id"), "left")
            .select("id", n.alias("toggles"),
                    F.when(n % 2 == 1, flipped).otherwise(F.col("status")).alias("status")))


def last_login(staff: DataFrame, events: DataFrame) -> DataFrame:
    """Latest of the stored login time and every successful login in the feed."""
    ok = events.filter(F.col("action") == "login.success").groupBy("actor_id").agg(
        F.max("ts").alias("feed_ts"), F.count_distinct("seq").alias("logins"))
    return (staff.join(ok, F.col("id") == F.col("actor_id"), "left")
            .select("id", F.greatest("last_login_at", "feed_ts").alias("last_login_at"),
                    F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins")))
