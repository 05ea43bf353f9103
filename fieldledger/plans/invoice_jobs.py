"""Invoice jobs: pricing checks, totals, dues, numbering and printable details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldledger.operators import invoicing as I
from fieldledger.sources.catalog import Tables

NEXT_PREFIX = "INV-2025-"


def price_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored line re-priced, with flags where stored amounts disagree."""
    return I.price_lines(Tables(spark, base_dir).invoice_lines)


def invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each invoice's totals and status recomputed from its lines."""
    t = Tables(spark, base_dir)
    return I.invoice_totals(t.invoices, t.invoice_lines)


def implied_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line's discount, derived on legacy lines that lack one."""
    return I.implied_discount(Tables(spark, base_dir).invoice_lines)


def invoice_dues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Due dates from the client's credit period and signed/floored balances."""
    t = Tables(spark, base_dir)
    return I.invoice_dues(t.invoices, t.accounts)


def number_invoices(spark: SparkSession, base_dir: str, prefix: str = NEXT_PREFIX) -> DataFrame:
    """The next invoice number continuing from the highest-id invoice."""
    return I.number_invoices(Tables(spark, base_dir).invoices, prefix)


def invoice_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printable invoice headers with bill-to, terms, rep contact, due date and balances."""
    t = Tables(spark, base_dir)
    return I.invoice_headers(t.invoices, t.accounts, t.staff, t.invoice_lines)


def invoice_line_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered invoice lines with the product's current SKU, batch and expiry."""
    t = Tables(spark, base_dir)
    return I.invoice_line_details(t.invoice_lines, t.products)


PRICE_LINES_SQL = """
WITH p AS (
    SELECT id, sale_id, line_total, commission_amount, commission_pct,
           round(qty * unit_price * (1 - coalesce(disc_pct, 0) * 0.01), 2)::DECIMAL(24,2) AS e
    FROM invoice_lines)
SELECT id, sale_id, e AS expected_line_total,
       round(e * commission_pct * 0.01, 2)::DECIMAL(24,2) AS expected_commission,
       line_total = e AS line_matches,
       commission_amount = round(e * commission_pct * 0.01, 2) AS commission_matches
FROM p
"""

INVOICE_TOTALS_SQL = """
WITH l AS (SELECT sale_id, count(*) AS n, sum(line_total) AS s FROM invoice_lines GROUP BY sale_id),
r AS (
    SELECT i.*, coalesce(l.n, 0)::BIGINT AS line_count, coalesce(l.s, 0)::DECIMAL(24,2) AS sub
    FROM invoices i LEFT JOIN l ON l.sale_id = i.id),
t AS (SELECT *, round((sub - discount) * tax_pct * 0.01, 2)::DECIMAL(24,2) AS tax FROM r),
u AS (SELECT *, (sub - discount + tax)::DECIMAL(24,2) AS tot FROM t)
SELECT id, line_count, sub AS subtotal, tax AS tax_amount, tot AS total,
       CASE WHEN paid_amount >= tot THEN 'paid' WHEN paid_amount > 0 THEN 'partial'
            ELSE 'unpaid' END AS payment_status,
       (subtotal = sub AND tax_amount = tax AND total = tot) AS totals_match,
       payment_status = CASE WHEN paid_amount >= tot THEN 'paid' WHEN paid_amount > 0
            THEN 'partial' ELSE 'unpaid' END AS status_matches
FROM u
"""

IMPLIED_DISCOUNT_SQL = """
WITH c AS (
    SELECT id, disc_pct, qty, unit_price,
           (qty::HUGEINT * (unit_price * 100)::HUGEINT) AS g,
           ((qty::HUGEINT * (unit_price * 100)::HUGEINT) - (line_total * 100)::HUGEINT) * 10000 AS x
    FROM invoice_lines)
SELECT id,
       coalesce(disc_pct,
                CASE WHEN qty > 0 AND unit_price > 0 THEN
                    (CASE WHEN x >= 0 THEN (2 * x + g) // (2 * g)
                          ELSE -((-2 * x + g) // (2 * g)) END)::DECIMAL(20,0) * 0.01
                     ELSE 0 END)::DECIMAL(5,2) AS disc_pct,
       disc_pct IS NULL AS implied
FROM c
"""

INVOICE_DUES_SQL = """
SELECT i.id, i.client_id, i.sale_date,
       CASE WHEN a.credit_period_days IS NULL OR a.credit_period_days = 0 THEN NULL
            ELSE (i.sale_date + a.credit_period_days)::DATE END AS due_date,
       (i.total - i.paid_amount)::DECIMAL(24,2) AS balance,
       greatest(i.total - i.paid_amount, 0)::DECIMAL(24,2) AS balance_due
FROM invoices i LEFT JOIN accounts a ON a.id = i.client_id
"""

NUMBER_INVOICES_SQL = """
WITH last AS (SELECT arg_max(invoice_no, id) AS no FROM invoices),
d AS (SELECT regexp_extract(coalesce(no, ''), '([0-9]+)$', 1) AS digits FROM last),
n AS (SELECT (CASE WHEN digits = '' THEN 0 ELSE digits::DECIMAL(38,0) END + 1)::DECIMAL(38,0)::VARCHAR
             AS s FROM d)
SELECT 'INV-2025-' || CASE WHEN length(s) < 4 THEN lpad(s, 4, '0') ELSE s END AS next_invoice_no
FROM n
"""

INVOICE_HEADERS_SQL = """
WITH d AS (SELECT sale_id, bool_or(coalesce(disc_pct > 0, false)) AS any_disc
           FROM invoice_lines GROUP BY sale_id)
SELECT i.id, i.invoice_no, i.sale_date, a.name AS client_name, a.address AS client_address,
       a.phone AS client_phone, a.payment_terms, s.name AS rep_name, s.phone AS rep_phone,
       CASE WHEN a.credit_period_days IS NULL OR a.credit_period_days = 0 THEN NULL
            ELSE (i.sale_date + a.credit_period_days)::DATE END AS due_date,
       i.total, (i.total - i.paid_amount)::DECIMAL(24,2) AS balance,
       greatest(i.total - i.paid_amount, 0)::DECIMAL(24,2) AS balance_due,
       coalesce(d.any_disc, false) AS any_line_discounted
FROM invoices i JOIN accounts a ON a.id = i.client_id JOIN staff s ON s.id = i.rep_id
LEFT JOIN d ON d.sale_id = i.id
"""

INVOICE_LINE_DETAILS_SQL = """
SELECT l.id, l.sale_id, (row_number() OVER (PARTITION BY l.sale_id ORDER BY l.id))::INT AS line_no,
       p.sku, p.name AS product_name, l.qty,
       round(l.unit_price * (1 - coalesce(l.disc_pct, 0) * 0.01), 2)::DECIMAL(24,2) AS net_unit_price,
       l.line_total, p.batch_no, p.expiry_date
FROM invoice_lines l JOIN products p ON p.id = l.product_id
"""

# Reference SQL of each job above, by job name.
REFERENCE_SQL = {
    "price_lines": PRICE_LINES_SQL,
    "invoice_totals": INVOICE_TOTALS_SQL,
    "implied_discount": IMPLIED_DISCOUNT_SQL,
    "invoice_dues": INVOICE_DUES_SQL,
    "number_invoices": NUMBER_INVOICES_SQL,
    "invoice_headers": INVOICE_HEADERS_SQL,
    "invoice_line_details": INVOICE_LINE_DETAILS_SQL,
}
