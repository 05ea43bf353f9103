"""Batch workflow jobs: apply the change feed to the stored snapshots.

Every run starts from the current tables and covers the whole feed, so rows added since the
last run are always included and a rerun over the same inputs gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators import workflows as W
from fieldledger.sources.catalog import Tables
from fieldledger.sources.feed_totals import feed_totals
from fieldledger.sources.sinks import write_batch_table


def _last_seq(sums: DataFrame) -> DataFrame:
    """The last event a written table includes."""
    return sums.agg(F.max("last_seq").alias("last_seq"))


def apply_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the feed's payments to invoices and re-derive their payment status.

    Payments are kept summed, so a later run reads only the files that the feed has gained.
    """
    t = Tables(spark, base_dir)
    sums = feed_totals(t, "payment_sums", "change_events", W.payment_events, W.payment_sums, W.merge_payment_sums)
    paid = W.apply_payments(t.invoices, W.permitted_sums(t.invoices, sums))
    return write_batch_table(spark, "apply_payments", paid, extra={"applied": _last_seq(sums)})


def restock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add restocked quantities; latest batch and expiry replace the stored ones.

    Restocks are kept summed, as payments are.
    """
    t = Tables(spark, base_dir)
    sums = feed_totals(t, "restock_sums", "change_events", W.restock_events, W.restock_sums, W.merge_restock_sums)
    return write_batch_table(spark, "restock", W.restock(t.products, sums), extra={"applied": _last_seq(sums)})


def sample_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record pickups on drop items and add positive returns back to stock."""
    t = Tables(spark, base_dir)
    picks = W.sample_pickups(t.sample_drops, t.change_events).persist()
    try:
        items = W.sample_items_after(t.sample_drops, picks)
        stock = W.sample_returns(t.products, picks)
        return write_batch_table(spark, "sample_returns", stock, extra={"drop_items": items})
    finally:
        picks.unpersist()


def drop_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sample drop's state after its drop, reschedule, no-show, pickup and cancel events."""
    t = Tables(spark, base_dir)
    applied = W.applied_drop_events(t.sample_drops, t.change_events)
    drops = W.drop_lifecycle(t.sample_drops, applied)
    return write_batch_table(spark, "drop_lifecycle", drops,
                             extra={"audit": W.drop_audit(applied)})


def expense_workflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each expense claim after review and payment decisions, paying only approved claims."""
    t = Tables(spark, base_dir)
    reviewed = W.expense_events(t.expense_claims, t.change_events)
    claims = W.expense_workflow(t.expense_claims, reviewed)
    return write_batch_table(spark, "expense_workflow", claims,
                             extra={"audit": W.expense_audit(reviewed)})


def feedback_workflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticket's status and follow-up after status events."""
    t = Tables(spark, base_dir)
    return W.feedback_workflow(t.feedback_tickets,
                               W.feedback_events(t.feedback_tickets, t.change_events))


def kyc_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's KYC status and notes after admin decisions."""
    t = Tables(spark, base_dir)
    return W.kyc_review(t.accounts, W.kyc_events(t.accounts, t.change_events))


def _archive_tables(t: Tables) -> dict[str, DataFrame]:
    return {table: t.get(table) for table in W.ARCHIVE_TABLES.values()}


def archive_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletion fields of every row touched by permitted archive or restore events."""
    t = Tables(spark, base_dir)
    return W.archive_restore(W.archive_events(t.change_events, _archive_tables(t)))


def toggle_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's status after admin toggles."""
    t = Tables(spark, base_dir)
    return W.toggle_users(t.staff, t.change_events)


def last_login(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staff member's latest successful login."""
    t = Tables(spark, base_dir)
    return W.last_login(t.staff, t.change_events)


def audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit row per change applied by the batch workflows, in seq order.

    Refused expense payments are logged too, as the expense workflow records
    every decision it receives.
    """
    t = Tables(spark, base_dir)
    ev = t.change_events
    payments = W.applied_payments(t.invoices, ev)
    parts = [
        W.audit_rows(payments, "invoice", F.concat(F.lit("amount="), F.col("amount").cast("string"))),
        W.set_commission_status(t.commission_ledger, ev)[1],
        W.drop_audit(W.applied_drop_events(t.sample_drops, ev)),
        W.expense_audit(W.expense_events(t.expense_claims, ev)),
        W.audit_rows(W.feedback_events(t.feedback_tickets, ev), "feedback",
                     F.concat(F.lit("status="), F.col("status"))),
        W.audit_rows(W.kyc_events(t.accounts, ev), "client",
                     F.concat(F.lit("kyc_status="), F.col("status"))),
        W.audit_rows(W.counted_restocks(t.products, ev), "product",
                     F.concat(F.lit("qty="), F.col("qty").cast("string"))),
        W.audit_rows(W.archive_changes(W.archive_events(ev, _archive_tables(t))), "", F.col("op"))
        .withColumn("entity", F.substring_index("action", ".", 1)),
        W.audit_rows(W.feed(ev, "user.toggle").filter(F.col("actor_role") == "admin")
                     .join(t.staff.select(F.col("id").alias("entity_id")), "entity_id", "left_semi"),
                     "user", F.lit("toggle")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select(*W.AUDIT_COLUMNS))
    return write_batch_table(spark, "audit_trail", out.select(*W.AUDIT_COLUMNS))


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _feed(*actions: str) -> str:
    names = ", ".join(f"'{a}'" for a in actions)
    return f"(SELECT DISTINCT ON (seq) * FROM change_events WHERE action IN ({names}))"


def _owner_ok(owner: str) -> str:
    return f"(coalesce(ev.actor_role, '') <> 'rep' OR coalesce(ev.actor_id = {owner}, false))"


TOGGLE_USERS_SQL = f"""
WITH n AS (SELECT ev.entity_id, count(*) AS n FROM {_feed('user.toggle')} ev
           WHERE ev.actor_role = 'admin' AND ev.entity_id IN (SELECT id FROM staff) GROUP BY 1)
SELECT s.id, coalesce(n.n, 0)::BIGINT AS toggles,
       CASE WHEN coalesce(n.n, 0) % 2 = 1
            THEN CASE WHEN s.status = 'active' THEN 'suspended' ELSE 'active' END
            ELSE s.status END AS status
FROM staff s LEFT JOIN n ON n.entity_id = s.id
"""

LAST_LOGIN_SQL = """
WITH ok AS (SELECT actor_id, max(ts) AS t, count(DISTINCT seq) AS n FROM change_events
            WHERE action = 'login.success' GROUP BY actor_id)
SELECT s.id,
       CASE WHEN s.last_login_at IS NULL THEN ok.t WHEN ok.t IS NULL THEN s.last_login_at
            ELSE greatest(s.last_login_at, ok.t) END AS last_login_at,
       coalesce(ok.n, 0)::BIGINT AS logins
FROM staff s LEFT JOIN ok ON ok.actor_id = s.id
"""

KYC_REVIEW_SQL = f"""
WITH ok AS (
    SELECT ev.entity_id, arg_max({{'s': ev.status, 'n': coalesce(trim(ev.note, {_WS}), '')}}, ev.seq) AS v
    FROM {_feed('client.kyc')} ev
    WHERE ev.actor_role = 'admin' AND ev.status IN ('pending', 'verified', 'rejected')
      AND ev.entity_id IN (SELECT id FROM accounts)
    GROUP BY 1)
SELECT a.id, coalesce(ok.v.s, a.kyc_status) AS kyc_status,
       CASE WHEN ok.entity_id IS NULL THEN a.kyc_notes ELSE ok.v.n END AS kyc_notes
FROM accounts a LEFT JOIN ok ON ok.entity_id = a.id
"""

APPLY_PAYMENTS_SQL = f"""
WITH p AS (
    SELECT ev.entity_id, sum(ev.amount) AS s, count(*) AS n
    FROM {_feed('invoice.payment')} ev JOIN invoices i ON i.id = ev.entity_id
    WHERE ev.amount IS NOT NULL AND {_owner_ok('i.rep_id')}
    GROUP BY 1)
SELECT i.id, (i.paid_amount + coalesce(p.s, 0))::DECIMAL(24,2) AS paid_amount,
       CASE WHEN p.n IS NULL THEN i.payment_status
            WHEN i.paid_amount + p.s >= i.total THEN 'paid'
            WHEN i.paid_amount + p.s > 0 THEN 'partial' ELSE 'unpaid' END AS payment_status,
       coalesce(p.n, 0)::BIGINT AS payments_applied
FROM invoices i LEFT JOIN p ON p.entity_id = i.id
"""

RESTOCK_SQL = f"""
WITH r AS (
    SELECT ev.entity_id, sum(ev.qty) AS q, count(*) AS n,
           arg_max({{'v': ev.batch_no}}, ev.seq)
               FILTER (WHERE ev.batch_no IS NOT NULL AND trim(ev.batch_no, {_WS}) <> '') AS b,
           arg_max({{'v': ev.event_date}}, ev.seq) FILTER (WHERE ev.event_date IS NOT NULL) AS e
    FROM {_feed('product.restock')} ev
    WHERE ev.qty IS NOT NULL AND ev.qty > 0 AND ev.entity_id IN (SELECT id FROM products)
    GROUP BY 1)
SELECT p.id AS product_id, (p.stock_qty + coalesce(r.q, 0))::BIGINT AS stock_qty,
       coalesce(r.b.v, p.batch_no) AS batch_no, coalesce(r.e.v, p.expiry_date) AS expiry_date,
       coalesce(r.n, 0)::BIGINT AS restocks
FROM products p LEFT JOIN r ON r.entity_id = p.id
"""

DROP_LIFECYCLE_SQL = f"""
WITH ok AS (
    SELECT ev.* FROM {_feed('drop.drop', 'drop.reschedule', 'drop.no_show', 'drop.pickup',
                            'drop.cancel')} ev
    JOIN sample_drops d ON d.id = ev.entity_id
    WHERE {_owner_ok('d.rep_id')} AND NOT (ev.action = 'drop.reschedule' AND ev.event_date IS NULL)),
f AS (
    SELECT entity_id,
           arg_max(CASE action WHEN 'drop.drop' THEN 'dropped' WHEN 'drop.reschedule' THEN 'rescheduled'
                   WHEN 'drop.no_show' THEN 'no_show' WHEN 'drop.pickup' THEN 'picked_up'
                   ELSE 'cancelled' END, seq) AS st,
           arg_max({{'v': coalesce(event_date, ts::DATE)}}, seq) FILTER (WHERE action = 'drop.drop') AS dd,
           arg_max({{'v': coalesce(event_date, ts::DATE)}}, seq) FILTER (WHERE action = 'drop.pickup') AS pd,
           arg_max({{'v': CASE WHEN action = 'drop.drop' THEN next_date ELSE event_date END}}, seq)
               FILTER (WHERE action IN ('drop.drop', 'drop.reschedule')) AS np,
           arg_max({{'v': coalesce(amount, 0)::DECIMAL(14,2)}}, seq) FILTER (WHERE action = 'drop.pickup')
               AS cash,
           arg_max({{'v': coalesce(trim(method, {_WS}), '')}}, seq) FILTER (WHERE action = 'drop.pickup')
               AS pm,
           arg_max({{'v': CASE WHEN action = 'drop.no_show'
                             THEN coalesce(nullif(trim(note, {_WS}), ''), 'No show')
                             ELSE coalesce(trim(note, {_WS}), '') END}}, seq)
               FILTER (WHERE action IN ('drop.reschedule', 'drop.no_show')) AS rr
    FROM ok GROUP BY 1)
SELECT d.id, coalesce(f.st, d.status) AS status,
       CASE WHEN f.dd IS NULL THEN d.drop_date ELSE f.dd.v END AS drop_date,
       CASE WHEN f.pd IS NULL THEN d.pickup_date ELSE f.pd.v END AS pickup_date,
       CASE WHEN f.np IS NULL THEN d.next_pickup_date ELSE f.np.v END AS next_pickup_date,
       CASE WHEN f.cash IS NULL THEN d.payment_collected ELSE f.cash.v END AS payment_collected,
       CASE WHEN f.pm IS NULL THEN d.payment_method ELSE f.pm.v END AS payment_method,
       CASE WHEN f.rr IS NULL THEN d.reschedule_reason ELSE f.rr.v END AS reschedule_reason
FROM sample_drops d LEFT JOIN f ON f.entity_id = d.id
"""

EXPENSE_WORKFLOW_SQL = f"""
WITH ok AS (
    SELECT ev.*, e.status AS t_status
    FROM {_feed('expense.approve', 'expense.reject', 'expense.pay')} ev
    JOIN expense_claims e ON e.id = ev.entity_id
    WHERE ev.actor_role IN ('admin', 'accountant')),
o AS (SELECT *, lag(action) OVER (PARTITION BY entity_id ORDER BY seq) AS prev FROM ok),
eff AS (
    SELECT * FROM o WHERE action <> 'expense.pay'
        OR CASE WHEN prev IS NULL THEN t_status = 'approved' ELSE prev = 'expense.approve' END),
f AS (
    SELECT entity_id,
           arg_max(CASE action WHEN 'expense.approve' THEN 'approved'
                   WHEN 'expense.reject' THEN 'rejected' ELSE 'paid' END, seq) AS st,
           arg_max({{'by': actor_id, 'at': ts, 'note': coalesce(trim(note, {_WS}), '')}}, seq)
               FILTER (WHERE action IN ('expense.approve', 'expense.reject')) AS rv,
           arg_max({{'at': ts}}, seq) FILTER (WHERE action = 'expense.pay') AS pd
    FROM eff GROUP BY 1)
SELECT e.id, coalesce(f.st, e.status) AS status,
       CASE WHEN f.rv IS NULL THEN e.approved_by ELSE f.rv.by END AS approved_by,
       CASE WHEN f.rv IS NULL THEN e.approved_at ELSE f.rv.at END AS approved_at,
       CASE WHEN f.pd IS NULL THEN e.paid_at ELSE f.pd.at END AS paid_at,
       CASE WHEN f.rv IS NULL THEN e.review_notes ELSE f.rv.note END AS review_notes
FROM expense_claims e LEFT JOIN f ON f.entity_id = e.id
"""

FEEDBACK_WORKFLOW_SQL = f"""
WITH ok AS (
    SELECT ev.*, t.status AS t_status, t.follow_up AS t_follow,
           coalesce(trim(ev.note, {_WS}), '') AS fu
    FROM {_feed('feedback.status')} ev JOIN feedback_tickets t ON t.id = ev.entity_id
    WHERE ev.status IN ('open', 'in_progress', 'resolved', 'closed') AND {_owner_ok('t.rep_id')}),
o AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps, lag(fu) OVER w AS pf
    FROM ok WINDOW w AS (PARTITION BY entity_id ORDER BY seq)),
c AS (
    SELECT *, NOT ((status IS NOT DISTINCT FROM CASE WHEN rn = 1 THEN t_status ELSE ps END)
                   AND (fu IS NOT DISTINCT FROM CASE WHEN rn = 1 THEN t_follow ELSE pf END)) AS changed
    FROM o),
f AS (
    SELECT entity_id, arg_max({{'s': status, 'f': fu}}, seq) AS v,
           arg_max({{'at': ts}}, seq) FILTER (WHERE changed) AS u
    FROM c GROUP BY 1)
SELECT t.id, coalesce(f.v.s, t.status) AS status,
       CASE WHEN f.v IS NULL THEN t.follow_up ELSE f.v.f END AS follow_up,
       CASE WHEN f.u IS NULL THEN t.updated_at ELSE f.u.at END AS updated_at
FROM feedback_tickets t LEFT JOIN f ON f.entity_id = t.id
"""

_ARCHIVE_TARGETS = "\nUNION ALL ".join(
    f"SELECT '{ent}' AS ent, id, {'rep_id' if ent in ('invoice', 'drop', 'expense') else 'NULL::BIGINT'}"
    f" AS owner, deleted_at, deleted_by, delete_reason FROM {table}"
    for ent, table in W.ARCHIVE_TABLES.items())

ARCHIVE_RESTORE_SQL = f"""
WITH t AS ({_ARCHIVE_TARGETS}),
ev AS (
    SELECT *, split_part(action, '.', 1) AS e, split_part(action, '.', 2) AS op
    FROM {_feed(*[f"{e}.{o}" for e in W.ARCHIVE_TABLES for o in ("archive", "restore")])}),
p AS (
    SELECT ev.*, t.owner, t.deleted_at AS t_da, t.deleted_by AS t_db, t.delete_reason AS t_dr
    FROM ev JOIN t ON t.ent = ev.e AND t.id = ev.entity_id
    WHERE CASE WHEN ev.op = 'restore' THEN coalesce(ev.actor_role, '') = 'admin'
               ELSE (CASE WHEN ev.e IN ('user', 'product', 'client') THEN coalesce(ev.actor_role, '') = 'admin'
                          WHEN ev.e = 'feedback' THEN coalesce(ev.actor_role, '') IN ('admin', 'accountant')
                          ELSE {_owner_ok('t.owner')} END)
                    AND NOT (ev.e = 'user' AND coalesce(ev.actor_id = ev.entity_id, false)) END),
lr AS (SELECT e, entity_id, max(seq) FILTER (WHERE op = 'restore') AS lr,
              any_value(t_da) AS t_da, any_value(t_db) AS t_db, any_value(t_dr) AS t_dr
       FROM p GROUP BY 1, 2),
a AS (
    SELECT p.e, p.entity_id,
           arg_min({{'ts': p.ts, 'by': p.actor_id,
                     'r': coalesce(nullif(trim(p.note, {_WS}), ''), 'No reason provided')}}, p.seq) AS a
    FROM p JOIN lr USING (e, entity_id)
    WHERE p.op = 'archive' AND CASE WHEN lr.lr IS NULL THEN p.t_da IS NULL ELSE p.seq > lr.lr END
    GROUP BY 1, 2)
SELECT lr.e AS entity, lr.entity_id AS id,
       CASE WHEN a.a IS NOT NULL THEN a.a.ts WHEN lr.lr IS NOT NULL THEN NULL ELSE lr.t_da END AS deleted_at,
       CASE WHEN a.a IS NOT NULL THEN a.a.by WHEN lr.lr IS NOT NULL THEN NULL ELSE lr.t_db END AS deleted_by,
       CASE WHEN a.a IS NOT NULL THEN a.a.r WHEN lr.lr IS NOT NULL THEN NULL ELSE lr.t_dr END
           AS delete_reason
FROM lr LEFT JOIN a USING (e, entity_id)
"""

SAMPLE_RETURNS_SQL = f"""
WITH ok AS (
    SELECT ev.seq, ev.entity_id, ev.picks FROM {_feed('drop.pickup')} ev
    JOIN sample_drops d ON d.id = ev.entity_id WHERE {_owner_ok('d.rep_id')}),
pk AS (SELECT ok.entity_id AS drop_id, unnest(ok.picks) AS p FROM ok),
items AS (SELECT d.id AS drop_id, unnest(d.items) AS it FROM sample_drops d),
back AS (
    SELECT items.it.product_id AS product_id, sum(pk.p.qty_returned) AS r
    FROM pk JOIN items ON items.drop_id = pk.drop_id AND items.it.id = pk.p.item_id
    WHERE pk.p.qty_returned > 0 GROUP BY 1)
SELECT p.id AS product_id, coalesce(back.r, 0)::BIGINT AS returned_units,
       (p.stock_qty + coalesce(back.r, 0))::BIGINT AS stock_qty
FROM products p LEFT JOIN back ON back.product_id = p.id
"""

# Reference SQL of each job above, by job name.
REFERENCE_SQL = {
    "toggle_users": TOGGLE_USERS_SQL,
    "last_login": LAST_LOGIN_SQL,
    "kyc_review": KYC_REVIEW_SQL,
    "apply_payments": APPLY_PAYMENTS_SQL,
    "restock": RESTOCK_SQL,
    "drop_lifecycle": DROP_LIFECYCLE_SQL,
    "expense_workflow": EXPENSE_WORKFLOW_SQL,
    "feedback_workflow": FEEDBACK_WORKFLOW_SQL,
    "archive_restore": ARCHIVE_RESTORE_SQL,
    "sample_returns": SAMPLE_RETURNS_SQL,
}
