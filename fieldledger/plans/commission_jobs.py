"""Commission jobs over a folder of field-sales tables.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their own names; the test suite runs them on DuckDB
and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldledger.operators import commissions as C
from fieldledger.operators.workflows import set_commission_status as apply_commission_status
from fieldledger.sources.catalog import Tables
from fieldledger.sources.sinks import write_batch_table

BOARD_PERIOD = "2025-12"
SNAPSHOT_AT = dt.datetime(2026, 1, 1)


def monthly_commission_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rep's monthly commission, each live invoice counted once."""
    t = Tables(spark, base_dir)
    return C.commission_statement(t.invoices, t.invoice_lines, t.commission_tiers, "documented")


def commission_statement_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly commission with archived invoices included and each subtotal counted per line."""
    t = Tables(spark, base_dir)
    return C.commission_statement(t.invoices, t.invoice_lines, t.commission_tiers, "as_coded")


def commission_board(spark: SparkSession, base_dir: str, period: str = BOARD_PERIOD) -> DataFrame:
    """Every live rep's commission for one month with the ledger's id and status."""
    t = Tables(spark, base_dir)
    return C.commission_board(t.staff, t.invoices, t.invoice_lines, t.commission_tiers,
                              t.commission_ledger, period)


def commission_leaderboard(spark: SparkSession, base_dir: str, period: str = BOARD_PERIOD,
                           by: str = "total_commission", direction: str = "desc") -> DataFrame:
    """The month's board ranked by one column."""
    return C.commission_leaderboard(commission_board(spark, base_dir, period), by, direction)


def commission_totals(spark: SparkSession, base_dir: str, period: str = BOARD_PERIOD) -> DataFrame:
    """Grand totals of the month's board."""
    t = Tables(spark, base_dir)
    board = C.commission_board(t.staff, t.invoices, t.invoice_lines, t.commission_tiers,
                               None, period)
    return C.commission_totals(board)


def tier_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commission tiers in order with overlap and gap flags."""
    return C.tier_schedule(Tables(spark, base_dir).commission_tiers)


def snapshot_commissions(spark: SparkSession, base_dir: str, period: str = BOARD_PERIOD,
                         now: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Upsert the month's board into the ledger, written to a fresh batch folder."""
    t = Tables(spark, base_dir)
    board = C.commission_board(t.staff, t.invoices, t.invoice_lines, t.commission_tiers,
                               None, period)
    ledger = C.snapshot_commissions(t.commission_ledger, board, period, now)
    return write_batch_table(spark, "commission_ledger", ledger)


def set_commission_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply admin status changes to the ledger and append their audit rows."""
    t = Tables(spark, base_dir)
    ledger, audit = apply_commission_status(t.commission_ledger, t.change_events)
    written = write_batch_table(spark, "commission_status", ledger, extra={"audit": audit})
    return written.select("id", "status", "approved_at", "approved_by", "paid_at")


_PER_SALE = """per_sale AS (
    SELECT sale_id, count(*) AS line_count, sum(commission_amount) AS line_commission
    FROM invoice_lines GROUP BY sale_id)"""

_TIER_PICK = """LEFT JOIN LATERAL (
    SELECT label, bonus_pct FROM commission_tiers ct
    WHERE ct.min_amount <= m.sales_total
      AND (ct.max_amount IS NULL OR m.sales_total <= ct.max_amount)
    ORDER BY ct.min_amount DESC, ct.id DESC LIMIT 1) t ON true"""

_STATEMENT_SELECT = f"""
SELECT m.rep_id, m.period_year, m.period_month, m.sales_total, m.base_total, m.invoice_count,
       coalesce(t.label, 'No tier') AS tier_label,
       coalesce(t.bonus_pct, 0)::DECIMAL(5,2) AS bonus_pct,
       round(m.sales_total * coalesce(t.bonus_pct, 0) * 0.01, 2)::DECIMAL(24,2) AS bonus_total,
       (m.base_total + round(m.sales_total * coalesce(t.bonus_pct, 0) * 0.01, 2))::DECIMAL(24,2)
           AS total_commission
FROM m {_TIER_PICK}"""

MONTHLY_COMMISSION_STATEMENT_SQL = f"""
WITH {_PER_SALE},
m AS (
    SELECT i.rep_id, year(i.sale_date)::INT AS period_year, month(i.sale_date)::INT AS period_month,
           sum(i.subtotal)::DECIMAL(24,2) AS sales_total,
           sum(p.line_commission)::DECIMAL(24,2) AS base_total,
           count(*)::BIGINT AS invoice_count
    FROM invoices i JOIN per_sale p ON p.sale_id = i.id
    WHERE i.deleted_at IS NULL
    GROUP BY 1, 2, 3)
{_STATEMENT_SELECT}
"""

COMMISSION_STATEMENT_AS_CODED_SQL = f"""
WITH m AS (
    SELECT i.rep_id, year(i.sale_date)::INT AS period_year, month(i.sale_date)::INT AS period_month,
           sum(i.subtotal)::DECIMAL(24,2) AS sales_total,
           sum(l.commission_amount)::DECIMAL(24,2) AS base_total,
           count(DISTINCT i.id)::BIGINT AS invoice_count
    FROM invoices i JOIN invoice_lines l ON l.sale_id = i.id
    GROUP BY 1, 2, 3)
{_STATEMENT_SELECT}
"""

_BOARD_BASE = f"""
WITH {_PER_SALE},
sales AS (
    SELECT i.rep_id, sum(i.subtotal) AS sales_total, sum(p.line_commission) AS base_total,
           count(*) AS invoice_count
    FROM invoices i JOIN per_sale p ON p.sale_id = i.id
    WHERE i.deleted_at IS NULL AND i.sale_date >= DATE '2025-12-01' AND i.sale_date < DATE '2026-01-01'
    GROUP BY 1),
m AS (
    SELECT s.id AS rep_id, s.name AS rep_name,
           coalesce(x.sales_total, 0)::DECIMAL(24,2) AS sales_total,
           coalesce(x.base_total, 0)::DECIMAL(24,2) AS base_total,
           coalesce(x.invoice_count, 0)::BIGINT AS invoice_count
    FROM staff s LEFT JOIN sales x ON x.rep_id = s.id
    WHERE s.role = 'rep' AND s.deleted_at IS NULL),
b AS (
    SELECT m.*, coalesce(t.label, 'No tier') AS tier_label,
           coalesce(t.bonus_pct, 0)::DECIMAL(5,2) AS bonus_pct,
           round(m.sales_total * coalesce(t.bonus_pct, 0) * 0.01, 2)::DECIMAL(24,2) AS bonus_total,
           (m.base_total + round(m.sales_total * coalesce(t.bonus_pct, 0) * 0.01, 2))::DECIMAL(24,2)
               AS total_commission
    FROM m {_TIER_PICK}),
led AS (
    SELECT rep_id, min(id) AS ledger_id, arg_min(status, id) AS status
    FROM commission_ledger WHERE period_year = 2025 AND period_month = 12 GROUP BY rep_id),
board AS (
    SELECT b.*, coalesce(led.ledger_id, 0)::BIGINT AS ledger_id, coalesce(led.status, 'live') AS status
    FROM b LEFT JOIN led ON led.rep_id = b.rep_id)
"""

COMMISSION_BOARD_SQL = _BOARD_BASE + """
SELECT rep_id, rep_name, sales_total, base_total, invoice_count, tier_label, bonus_pct,
       bonus_total, total_commission, ledger_id, status FROM board
"""

COMMISSION_LEADERBOARD_SQL = _BOARD_BASE + """
SELECT (row_number() OVER (ORDER BY total_commission DESC, rtrim(lower(rep_name)) ASC, rep_id ASC))::INT
           AS rank,
       rep_id, rep_name, sales_total, invoice_count, total_commission, status FROM board
"""

COMMISSION_TOTALS_SQL = _BOARD_BASE + """
SELECT count(*)::BIGINT AS rep_count,
       coalesce(sum(sales_total), 0)::DECIMAL(24,2) AS sales_total,
       coalesce(sum(base_total), 0)::DECIMAL(24,2) AS base_total,
       coalesce(sum(bonus_total), 0)::DECIMAL(24,2) AS bonus_total,
       coalesce(sum(total_commission), 0)::DECIMAL(24,2) AS total_commission
FROM board
"""

TIER_SCHEDULE_SQL = """
WITH o AS (
    SELECT *, row_number() OVER (ORDER BY min_amount, id) AS position,
           lead(min_amount) OVER (ORDER BY min_amount, id) AS next_min
    FROM commission_tiers)
SELECT position::INT AS position, id, label, min_amount, max_amount, bonus_pct,
       max_amount IS NULL AS uncapped,
       coalesce(next_min IS NOT NULL AND (max_amount IS NULL OR next_min <= max_amount), false)
           AS overlaps_next,
       coalesce(next_min IS NOT NULL AND max_amount IS NOT NULL AND next_min > max_amount + 0.01, false)
           AS gap_to_next
FROM o
"""

# Reference SQL of each job above, by job name.
REFERENCE_SQL = {
    "monthly_commission_statement": MONTHLY_COMMISSION_STATEMENT_SQL,
    "commission_statement_as_coded": COMMISSION_STATEMENT_AS_CODED_SQL,
    "commission_board": COMMISSION_BOARD_SQL,
    "commission_leaderboard": COMMISSION_LEADERBOARD_SQL,
    "commission_totals": COMMISSION_TOTALS_SQL,
    "tier_schedule": TIER_SCHEDULE_SQL,
}

SNAPSHOT_COMMISSIONS_SQL = _BOARD_BASE.replace(
    "coalesce(led.ledger_id, 0)::BIGINT AS ledger_id", "led.ledger_id") + """,
upd AS (
    SELECT l.id, l.rep_id, l.period_year, l.period_month,
           coalesce(b.sales_total, l.sales_total)::DECIMAL(24,2) AS sales_total,
           coalesce(b.base_total, l.base_total)::DECIMAL(24,2) AS base_total,
           coalesce(b.bonus_pct, l.bonus_pct)::DECIMAL(5,2) AS bonus_pct,
           coalesce(b.bonus_total, l.bonus_total)::DECIMAL(24,2) AS bonus_total,
           coalesce(b.total_commission, l.total_commission)::DECIMAL(24,2) AS total_commission,
           l.status,
           CASE WHEN b.rep_id IS NULL THEN l.generated_at ELSE TIMESTAMP '2026-01-01 00:00:00' END
               AS generated_at,
           l.approved_at, l.approved_by, l.paid_at, l.notes
    FROM commission_ledger l
    LEFT JOIN board b ON b.rep_id = l.rep_id AND l.period_year = 2025 AND l.period_month = 12),
fresh AS (
    SELECT (SELECT coalesce(max(id), 0) FROM commission_ledger)
               + row_number() OVER (ORDER BY b.rep_id) AS id,
           b.rep_id, 2025 AS period_year, 12 AS period_month, b.sales_total, b.base_total,
           b.bonus_pct, b.bonus_total, b.total_commission, 'pending' AS status,
           TIMESTAMP '2026-01-01 00:00:00' AS generated_at, NULL::TIMESTAMP AS approved_at,
           NULL::BIGINT AS approved_by, NULL::TIMESTAMP AS paid_at, NULL::VARCHAR AS notes
    FROM board b WHERE b.ledger_id IS NULL)
SELECT * FROM upd UNION ALL SELECT * FROM fresh
"""
REFERENCE_SQL["snapshot_commissions"] = SNAPSHOT_COMMISSIONS_SQL

SET_COMMISSION_STATUS_SQL = """
WITH ok AS (
    SELECT ev.* FROM (SELECT DISTINCT ON (seq) * FROM change_events WHERE action IN ('commission.status')) ev
    WHERE ev.actor_role = 'admin' AND ev.status IN ('pending', 'approved', 'paid')
      AND ev.entity_id IN (SELECT id FROM commission_ledger)),
f AS (
    SELECT entity_id, arg_max(status, seq) AS st,
           arg_max({'at': ts, 'by': actor_id}, seq) FILTER (WHERE status = 'approved') AS ap,
           arg_max({'at': ts}, seq) FILTER (WHERE status = 'paid') AS pd
    FROM ok GROUP BY 1)
SELECT l.id, coalesce(f.st, l.status) AS status,
       CASE WHEN f.ap IS NULL THEN l.approved_at ELSE f.ap.at END AS approved_at,
       CASE WHEN f.ap IS NULL THEN l.approved_by ELSE f.ap.by END AS approved_by,
       CASE WHEN f.pd IS NULL THEN l.paid_at ELSE f.pd.at END AS paid_at
FROM commission_ledger l LEFT JOIN f ON f.entity_id = l.id
"""
REFERENCE_SQL["set_commission_status"] = SET_COMMISSION_STATUS_SQL
