"""Jobs on the credit of clients, the targets of reps, and the margins and safety of products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldledger.operators import performance as P
from fieldledger.operators import registers as RG
from fieldledger.sources.catalog import Tables

AS_OF = dt.date(2025, 12, 31)
YEAR = 2025


def credit_control(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """What every live client owes and what is overdue; overdue debt stops further credit."""
    t = Tables(spark, base_dir)
    return P.credit_control(t.accounts, t.invoices, as_of)


def rep_target_attainment(spark: SparkSession, base_dir: str, year: int = YEAR) -> DataFrame:
    """Every live rep's monthly sales as a share of their target."""
    t = Tables(spark, base_dir)
    return P.target_attainment(t.staff, t.invoices, year)


def product_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each product earned after commission and cost."""
    t = Tables(spark, base_dir)
    return P.product_margins(t.products, t.invoices, t.invoice_lines)


def adverse_event_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products to follow up because adverse events were reported for their sales."""
    t = Tables(spark, base_dir)
    return P.adverse_event_products(t.feedback_tickets, t.invoices, t.invoice_lines, t.products)


def sales_register_filtered(spark: SparkSession, base_dir: str, payment_status: str | None = "unpaid",
                            start=dt.date(YEAR, 1, 1), end=dt.date(YEAR, 12, 31)) -> DataFrame:
    """Each rep's own register page; a filter that is None restricts nothing."""
    t = Tables(spark, base_dir)
    return RG.sales_register_by_rep(t.invoices, t.accounts, t.staff, payment_status=payment_status, start=start, end=end)


CREDIT_CONTROL_SQL = """
WITH i AS (
    SELECT a.id, v.total - v.paid_amount AS owes,
           v.sale_date + CASE WHEN a.credit_period_days > 0 THEN a.credit_period_days ELSE 30 END AS due
    FROM accounts a JOIN invoices v ON v.client_id = a.id
    WHERE v.deleted_at IS NULL AND v.total > v.paid_amount),
s AS (
    SELECT id, sum(owes) AS owed, sum(owes) FILTER (WHERE due < DATE '2025-12-31') AS overdue,
           min(due) FILTER (WHERE due < DATE '2025-12-31') AS oldest
    FROM i GROUP BY id)
SELECT a.id AS client_id, a.credit_limit, coalesce(s.owed, 0)::DECIMAL(24,2) AS owed,
       coalesce(s.overdue, 0)::DECIMAL(24,2) AS overdue, s.oldest::DATE AS oldest_due_date,
       coalesce(s.owed, 0) > a.credit_limit AS over_limit, coalesce(s.overdue, 0) > 0 AS stop_credit
FROM accounts a LEFT JOIN s USING (id) WHERE a.deleted_at IS NULL
"""

REP_TARGET_ATTAINMENT_SQL = """
WITH m AS (
    SELECT s.id, r.month, s.rep_profile.monthly_target AS target,
           coalesce((SELECT sum(subtotal) FROM invoices v WHERE v.rep_id = s.id AND v.deleted_at IS NULL
                     AND year(v.sale_date) = 2025 AND month(v.sale_date) = r.month), 0)::DECIMAL(24,2) AS sold
    FROM staff s CROSS JOIN (SELECT unnest(range(1, 13))::INTEGER AS month) r
    WHERE s.role = 'rep' AND s.deleted_at IS NULL)
SELECT id AS rep_id, month, sold AS sales_total, target AS monthly_target,
       CASE WHEN target > 0 THEN ((sold * 200000 + target * 100)::HUGEINT // (target * 200)::HUGEINT)::DECIMAL(30,1) / 10
       END::DECIMAL(30,1) AS attainment_pct,
       CASE WHEN target > 0 THEN sold >= target END AS met
FROM m
"""

PRODUCT_MARGINS_SQL = """
WITH s AS (
    SELECT l.product_id, sum(l.qty) AS units, sum(l.line_total) AS revenue, sum(l.commission_amount) AS commission
    FROM invoice_lines l JOIN invoices v ON v.id = l.sale_id WHERE v.deleted_at IS NULL GROUP BY 1)
SELECT s.product_id, s.units::BIGINT AS units, s.revenue, s.commission,
       nullif(p.cost, 0) * s.units::BIGINT AS cost_of_goods,
       s.revenue - s.commission - nullif(p.cost, 0) * s.units::BIGINT AS margin
FROM s JOIN products p ON p.id = s.product_id
"""

ADVERSE_EVENT_PRODUCTS_SQL = """
WITH named AS (
    SELECT DISTINCT l.product_id, f.id, f.severity, f.client_id, f.created_at
    FROM feedback_tickets f JOIN invoices v ON v.id = f.sale_id JOIN invoice_lines l ON l.sale_id = v.id
    WHERE f.deleted_at IS NULL AND f.type = 'adverse_event'),
sold AS (
    SELECT l.product_id, sum(l.qty) AS units FROM invoice_lines l JOIN invoices v ON v.id = l.sale_id
    WHERE v.deleted_at IS NULL GROUP BY 1)
SELECT n.product_id, count(*) AS reports, count(*) FILTER (WHERE n.severity = 'critical') AS critical,
       count(DISTINCT n.client_id) AS clients, max(n.created_at) AS last_reported_at,
       coalesce(any_value(s.units), 0)::BIGINT AS units_sold
FROM named n JOIN products p ON p.id = n.product_id LEFT JOIN sold s ON s.product_id = n.product_id
GROUP BY n.product_id
"""

SALES_REGISTER_FILTERED_SQL = """
SELECT v.rep_id, row_number() OVER (PARTITION BY v.rep_id ORDER BY v.sale_date DESC, v.id DESC) AS position,
       v.id, v.invoice_no, v.sale_date, a.name AS client_name, s.name AS rep_name, v.subtotal, v.tax_amount,
       v.total, v.paid_amount, v.payment_status
FROM invoices v JOIN accounts a ON a.id = v.client_id JOIN staff s ON s.id = v.rep_id
WHERE v.deleted_at IS NULL AND v.payment_status = 'unpaid'
  AND v.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

# Reference SQL of each job above, by job name.
REFERENCE_SQL = {
    "credit_control": CREDIT_CONTROL_SQL,
    "rep_target_attainment": REP_TARGET_ATTAINMENT_SQL,
    "product_margins": PRODUCT_MARGINS_SQL,
    "adverse_event_products": ADVERSE_EVENT_PRODUCTS_SQL,
    "sales_register_filtered": SALES_REGISTER_FILTERED_SQL,
}
