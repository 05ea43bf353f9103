"""Period report, dashboard and scorecard jobs.

The default period is the 2025 calendar year and the default dashboard date
is its last day; every job takes other values as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldledger.operators import daily_sums as D
from fieldledger.operators import reports as R
from fieldledger.sources.catalog import Tables
from fieldledger.sources.derived import stored
from fieldledger.sources.sinks import write_batch

PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2025, 12, 31)
TREND_START = dt.date(2023, 1, 1)
AS_OF = dt.date(2025, 12, 31)


def sales_by_rep(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Invoice count, subtotal, total and paid per rep over the period."""
    t = Tables(spark, base_dir)
    return R.sales_by_rep(t.invoices, t.staff, start, end)


def top_products(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END, k=25):
    """The k products with the most line revenue in the period."""
    t = Tables(spark, base_dir)
    return R.top_products(t.invoice_lines, t.invoices, t.products, start, end, k)


def top_clients(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END, k=25):
    """The k clients with the largest invoiced total in the period."""
    t = Tables(spark, base_dir)
    return R.top_clients(t.invoices, t.accounts, start, end, k)


def sales_by_region(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Invoices and total by the client's region, spellings merged."""
    t = Tables(spark, base_dir)
    return R.sales_by_region(t.invoices, t.accounts, start, end)


def sales_trend_monthly(spark: SparkSession, base_dir: str, start=TREND_START, end=PERIOD_END):
    """Invoices, total and paid per calendar month."""
    return R.sales_trend_monthly(Tables(spark, base_dir).invoices, start, end)


def sales_trend_weekly(spark: SparkSession, base_dir: str, start=TREND_START, end=PERIOD_END):
    """Invoices, total and paid per ISO week."""
    return R.sales_trend_weekly(Tables(spark, base_dir).invoices, start, end)


def trend_series_json(spark: SparkSession, base_dir: str, start=TREND_START, end=PERIOD_END):
    """The monthly trend as ordered chart series."""
    return R.trend_series(R.sales_trend_monthly(Tables(spark, base_dir).invoices, start, end))


def drop_conversions(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Whether each sample drop of the period converted."""
    t = Tables(spark, base_dir)
    return R.drop_conversions(t.sample_drops, t.invoices, t.staff, start, end)


def conversion_summary(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Drops, conversions, rate and cash of the period."""
    t = Tables(spark, base_dir)
    return R.conversion_summary(R.drop_conversions(t.sample_drops, t.invoices, t.staff, start, end))


def conversion_by_rep(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Drop conversions per rep who made the drops."""
    t = Tables(spark, base_dir)
    conv = R.drop_conversions(t.sample_drops, t.invoices, t.staff, start, end)
    return R.conversion_by_rep(conv, t.staff)


def period_totals(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Total invoiced, collected and expensed in the period."""
    t = Tables(spark, base_dir)
    return R.period_totals(t.invoices, t.expense_claims, t.staff, start, end)


def feedback_by_status(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Tickets created in the period per status, all four listed."""
    return R.feedback_by_status(Tables(spark, base_dir).feedback_tickets, start, end)


def feedback_by_severity(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Tickets created in the period per severity, all four listed."""
    return R.feedback_by_severity(Tables(spark, base_dir).feedback_tickets, start, end)


def feedback_resolution(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Per rep: tickets, resolved ones and mean whole hours to resolve."""
    t = Tables(spark, base_dir)
    return R.feedback_resolution(t.feedback_tickets, t.staff, start, end)


def expenses_by_category(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Approved or paid claims per category."""
    return R.expenses_by_category(Tables(spark, base_dir).expense_claims, start, end)


def expenses_by_rep(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Claims of every status per rep with pending and paid parts."""
    t = Tables(spark, base_dir)
    return R.expenses_by_rep(t.expense_claims, t.staff, start, end)


def expense_status_totals(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """One row of claim amounts by status."""
    return R.expense_status_totals(Tables(spark, base_dir).expense_claims, start, end)


def open_receivables(spark: SparkSession, base_dir: str):
    """Invoices not fully paid and what is still owed on them."""
    return R.open_receivables(Tables(spark, base_dir).invoices)


def dashboard_kpis(spark: SparkSession, base_dir: str, as_of=AS_OF):
    """The head-office dashboard figures."""
    t = Tables(spark, base_dir)
    return R.dashboard_kpis(t.invoices, t.feedback_tickets, t.products, t.accounts, as_of)


def rep_period_scorecard(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """One row per live rep across sales, sampling, feedback and expenses."""
    t = Tables(spark, base_dir)
    return R.rep_period_scorecard(t.staff, t.invoices, t.sample_drops, t.feedback_tickets,
                                  t.expense_claims, start, end)


def client_activity_summary(spark: SparkSession, base_dir: str):
    """One row per live client summarising its invoicing, drops and open tickets."""
    t = Tables(spark, base_dir)
    return R.client_activity_summary(t.accounts, t.invoices, t.sample_drops, t.feedback_tickets)


def active_clients_monthly_approx(spark: SparkSession, base_dir: str):
    """Estimated distinct buying clients per month."""
    return R.active_clients_monthly_approx(Tables(spark, base_dir).invoices)


def daily_sums(t: Tables) -> dict[str, DataFrame]:
    """Sales, products and claims summed per day; stored, and renewed when the tables change."""
    return stored(t, "daily_sums", ("invoices", "invoice_lines", "expense_claims"), lambda t: {
        "sales": D.sales_per_day(t.invoices),
        "products": D.products_per_day(t.invoice_lines, t.invoices),
        "claims": D.claims_per_day(t.expense_claims),
    })


def period_datasets(t: Tables, start=PERIOD_START, end=PERIOD_END) -> dict[str, DataFrame]:
    """The printable period report's six datasets, from the daily sums of the period."""
    days = daily_sums(t)
    sales, claims = days["sales"], days["claims"]
    return {
        "sales_by_rep": R.sales_by_rep(sales, t.staff, start, end),
        "top_products": R.best_products(R.period_invoices(days["products"], start, end), t.products, 25),
        "top_clients": R.top_clients(sales, t.accounts, start, end, 20),
        "sales_by_region": R.sales_by_region(sales, t.accounts, start, end),
        "expenses_by_rep": R.expenses_by_rep(claims, t.staff, start, end),
        "period_totals": R.period_totals(sales, claims, t.staff, start, end),
    }


def report_pack(spark: SparkSession, base_dir: str, start=PERIOD_START, end=PERIOD_END):
    """Write the printable period report's six datasets as one committed batch.

    They come from stored daily sums, so the report of another period does not read the
    invoices and lines again.
    """
    _, rows = write_batch(spark, "report_pack", period_datasets(Tables(spark, base_dir), start, end))
    return spark.createDataFrame([(k, int(v)) for k, v in rows.items()],
                                 "dataset STRING, rows BIGINT")


_LIVE = "deleted_at IS NULL AND sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
_LIVE_TREND = "deleted_at IS NULL AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"
_TICKETS = ("deleted_at IS NULL AND created_at >= TIMESTAMP '2025-01-01 00:00:00' "
            "AND created_at < TIMESTAMP '2026-01-01 00:00:00'")
_CLAIMS = "deleted_at IS NULL AND spent_on BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"

SALES_BY_REP_SQL = f"""
SELECT i.rep_id, s.name AS rep_name, count(*)::BIGINT AS invoices,
       sum(i.subtotal)::DECIMAL(24,2) AS subtotal, sum(i.total)::DECIMAL(24,2) AS total,
       sum(i.paid_amount)::DECIMAL(24,2) AS paid
FROM invoices i JOIN staff s ON s.id = i.rep_id
WHERE i.deleted_at IS NULL AND i.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY i.rep_id, s.name
"""

TOP_PRODUCTS_SQL = f"""
WITH per AS (
    SELECT l.product_id, sum(l.qty)::BIGINT AS units, sum(l.line_total)::DECIMAL(24,2) AS revenue
    FROM invoice_lines l
    WHERE l.sale_id IN (SELECT id FROM invoices WHERE {_LIVE})
    GROUP BY l.product_id),
r AS (
    SELECT (row_number() OVER (ORDER BY per.revenue DESC, per.product_id))::INT AS rank,
           per.product_id, p.sku, p.name, per.units, per.revenue
    FROM per JOIN products p ON p.id = per.product_id)
SELECT * FROM r WHERE rank <= 25
"""

TOP_CLIENTS_SQL = f"""
WITH per AS (
    SELECT client_id, count(*)::BIGINT AS invoices, sum(total)::DECIMAL(24,2) AS total,
           sum(paid_amount)::DECIMAL(24,2) AS paid, sum(total - paid_amount)::DECIMAL(24,2) AS balance
    FROM invoices WHERE {_LIVE} GROUP BY client_id),
r AS (
    SELECT (row_number() OVER (ORDER BY per.total DESC, per.client_id))::INT AS rank,
           per.client_id, a.name, a.kyc_status, per.invoices, per.total, per.paid, per.balance
    FROM per JOIN accounts a ON a.id = per.client_id)
SELECT * FROM r WHERE rank <= 25
"""

SALES_BY_REGION_SQL = f"""
WITH j AS (
    SELECT a.region, i.total,
           CASE WHEN a.region IS NULL OR rtrim(a.region) = '' THEN NULL
                ELSE lower(rtrim(a.region)) END AS k
    FROM invoices i JOIN accounts a ON a.id = i.client_id
    WHERE i.deleted_at IS NULL AND i.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
SELECT coalesce(min(CASE WHEN k IS NOT NULL THEN region END), 'Unassigned') AS region,
       count(*)::BIGINT AS invoices, sum(total)::DECIMAL(24,2) AS total
FROM j GROUP BY k
"""

SALES_TREND_MONTHLY_SQL = f"""
SELECT strftime(sale_date, '%Y-%m') AS bucket, min(strftime(sale_date, '%b %Y')) AS label,
       count(*)::BIGINT AS invoices, sum(total)::DECIMAL(24,2) AS total,
       sum(paid_amount)::DECIMAL(24,2) AS paid
FROM invoices WHERE {_LIVE_TREND} GROUP BY 1
"""

SALES_TREND_WEEKLY_SQL = f"""
SELECT (isoyear(sale_date) * 100 + week(sale_date))::INT AS bucket,
       min('Wk ' || lpad(week(sale_date)::VARCHAR, 2, '0') || ' ' || isoyear(sale_date)::VARCHAR)
           AS label,
       count(*)::BIGINT AS invoices, sum(total)::DECIMAL(24,2) AS total,
       sum(paid_amount)::DECIMAL(24,2) AS paid
FROM invoices WHERE {_LIVE_TREND} GROUP BY 1
"""

TREND_SERIES_JSON_SQL = f"""
WITH m AS (
    SELECT strftime(sale_date, '%Y-%m') AS bucket, min(strftime(sale_date, '%b %Y')) AS label,
           sum(total)::DECIMAL(24,2) AS total, sum(paid_amount)::DECIMAL(24,2) AS paid
    FROM invoices WHERE {_LIVE_TREND} GROUP BY 1)
SELECT coalesce(list(label ORDER BY bucket), []) AS labels,
       coalesce(list(total ORDER BY bucket), []) AS invoiced,
       coalesce(list(paid ORDER BY bucket), []) AS collected
FROM m
"""

_CONVERSIONS = """
conv AS (
    SELECT d.id AS drop_id, d.client_id, d.rep_id, d.drop_date,
           (d.payment_collected > 0 OR EXISTS (
               SELECT 1 FROM invoices i
               WHERE i.client_id = d.client_id AND i.deleted_at IS NULL
                 AND i.payment_status IN ('partial', 'paid')
                 AND i.sale_date BETWEEN d.drop_date AND d.drop_date + 30)) AS converted,
           d.payment_collected AS cash
    FROM sample_drops d
    WHERE d.deleted_at IS NULL AND d.drop_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
      AND d.rep_id IN (SELECT id FROM staff))"""

_RATE = """CASE WHEN count(*) = 0 THEN 0::DECIMAL(4,1)
     ELSE ((2000 * count_if(converted) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.1
     END::DECIMAL(4,1)"""

DROP_CONVERSIONS_SQL = f"WITH {_CONVERSIONS} SELECT * FROM conv"

CONVERSION_SUMMARY_SQL = f"""
WITH {_CONVERSIONS}
SELECT count(*)::BIGINT AS drops, count_if(converted)::BIGINT AS converted, {_RATE} AS rate,
       coalesce(sum(cash), 0)::DECIMAL(24,2) AS cash
FROM conv
"""

CONVERSION_BY_REP_SQL = f"""
WITH {_CONVERSIONS}
SELECT c.rep_id, s.name AS rep_name, count(*)::BIGINT AS drops,
       count_if(converted)::BIGINT AS converted, {_RATE} AS rate,
       coalesce(sum(cash), 0)::DECIMAL(24,2) AS cash
FROM conv c JOIN staff s ON s.id = c.rep_id GROUP BY c.rep_id, s.name
"""

PERIOD_TOTALS_SQL = f"""
SELECT (SELECT coalesce(sum(total), 0) FROM invoices
        WHERE {_LIVE} AND rep_id IN (SELECT id FROM staff))::DECIMAL(24,2) AS invoiced,
       (SELECT coalesce(sum(paid_amount), 0) FROM invoices
        WHERE {_LIVE} AND rep_id IN (SELECT id FROM staff))::DECIMAL(24,2) AS collected,
       (SELECT coalesce(sum(amount), 0) FROM expense_claims
        WHERE {_CLAIMS} AND rep_id IN (SELECT id FROM staff))::DECIMAL(24,2) AS expensed
"""

FEEDBACK_BY_STATUS_SQL = f"""
SELECT v.status, (SELECT count(*) FROM feedback_tickets t WHERE {_TICKETS} AND t.status = v.status)
           ::BIGINT AS tickets
FROM (VALUES ('open'), ('in_progress'), ('resolved'), ('closed')) v(status)
"""

FEEDBACK_BY_SEVERITY_SQL = f"""
SELECT v.severity, (SELECT count(*) FROM feedback_tickets t WHERE {_TICKETS}
                    AND t.severity = v.severity)::BIGINT AS tickets
FROM (VALUES ('low'), ('medium'), ('high'), ('critical')) v(severity)
"""

FEEDBACK_RESOLUTION_SQL = f"""
SELECT t.rep_id, s.name AS rep_name, count(*)::BIGINT AS tickets,
       count_if(t.status IN ('resolved', 'closed'))::BIGINT AS resolved,
       avg(CASE WHEN t.status IN ('resolved', 'closed')
                THEN date_sub('hour', t.created_at, t.updated_at) END)::DOUBLE AS avg_hours
FROM feedback_tickets t JOIN staff s ON s.id = t.rep_id
WHERE t.deleted_at IS NULL AND t.created_at >= TIMESTAMP '2025-01-01 00:00:00'
  AND t.created_at < TIMESTAMP '2026-01-01 00:00:00'
GROUP BY t.rep_id, s.name
"""

EXPENSES_BY_CATEGORY_SQL = f"""
SELECT min(category) AS category, count(*)::BIGINT AS claims, sum(amount)::DECIMAL(24,2) AS amount
FROM expense_claims WHERE {_CLAIMS} AND status IN ('approved', 'paid')
GROUP BY rtrim(lower(category))
"""

EXPENSES_BY_REP_SQL = f"""
SELECT e.rep_id, s.name AS rep_name, count(*)::BIGINT AS claims,
       sum(e.amount)::DECIMAL(24,2) AS amount,
       count_if(e.status = 'pending')::BIGINT AS pending_claims,
       coalesce(sum(e.amount) FILTER (WHERE e.status = 'pending'), 0)::DECIMAL(24,2) AS pending_amount,
       coalesce(sum(e.amount) FILTER (WHERE e.status = 'paid'), 0)::DECIMAL(24,2) AS paid_amount
FROM expense_claims e JOIN staff s ON s.id = e.rep_id
WHERE e.deleted_at IS NULL AND e.spent_on BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY e.rep_id, s.name
"""

EXPENSE_STATUS_TOTALS_SQL = f"""
SELECT coalesce(sum(amount) FILTER (WHERE status = 'pending'), 0)::DECIMAL(24,2) AS pending,
       coalesce(sum(amount) FILTER (WHERE status = 'approved'), 0)::DECIMAL(24,2) AS approved,
       coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0)::DECIMAL(24,2) AS paid,
       coalesce(sum(amount) FILTER (WHERE status = 'rejected'), 0)::DECIMAL(24,2) AS rejected
FROM expense_claims WHERE {_CLAIMS}
"""

OPEN_RECEIVABLES_SQL = """
SELECT count(*)::BIGINT AS invoices, coalesce(sum(total - paid_amount), 0)::DECIMAL(24,2) AS outstanding
FROM invoices WHERE payment_status <> 'paid'
"""

DASHBOARD_KPIS_SQL = """
SELECT (SELECT count(*) FROM invoices WHERE sale_date >= DATE '2025-12-01'
        AND sale_date < DATE '2026-01-01')::BIGINT AS month_sales,
       (SELECT coalesce(sum(total), 0) FROM invoices WHERE sale_date >= DATE '2025-12-01'
        AND sale_date < DATE '2026-01-01')::DECIMAL(24,2) AS month_total,
       (SELECT count(*) FROM invoices WHERE payment_status <> 'paid')::BIGINT AS open_invoices,
       (SELECT coalesce(sum(total - paid_amount), 0) FROM invoices WHERE payment_status <> 'paid')
           ::DECIMAL(24,2) AS outstanding,
       (SELECT count(*) FROM feedback_tickets WHERE status IN ('open', 'in_progress'))::BIGINT
           AS open_tickets,
       (SELECT count(*) FROM products WHERE status = 'active' AND expiry_date IS NOT NULL
        AND expiry_date <= DATE '2025-12-31' + 90)::BIGINT AS expiring,
       (SELECT count(*) FROM products WHERE status = 'active' AND stock_qty <= reorder_level)::BIGINT
           AS low_stock,
       (SELECT count(*) FROM accounts WHERE kyc_status = 'pending')::BIGINT AS pending_kyc
"""

REP_PERIOD_SCORECARD_SQL = f"""
WITH {_CONVERSIONS},
reps AS (SELECT id AS rep_id FROM staff WHERE role = 'rep' AND deleted_at IS NULL),
s AS (SELECT rep_id, count(*) AS invoices, sum(total) AS invoiced, sum(paid_amount) AS collected
      FROM invoices WHERE {_LIVE} GROUP BY rep_id),
c AS (SELECT rep_id, count(*) AS drops, count_if(converted) AS converted FROM conv GROUP BY rep_id),
f AS (SELECT rep_id, count(*) AS tickets, count_if(status IN ('resolved', 'closed')) AS resolved
      FROM feedback_tickets WHERE {_TICKETS} GROUP BY rep_id),
e AS (SELECT rep_id, sum(amount) AS expensed FROM expense_claims WHERE {_CLAIMS} GROUP BY rep_id)
SELECT reps.rep_id, coalesce(s.invoices, 0)::BIGINT AS invoices,
       coalesce(s.invoiced, 0)::DECIMAL(24,2) AS invoiced,
       coalesce(s.collected, 0)::DECIMAL(24,2) AS collected,
       coalesce(c.drops, 0)::BIGINT AS drops, coalesce(c.converted, 0)::BIGINT AS converted,
       coalesce(f.tickets, 0)::BIGINT AS tickets, coalesce(f.resolved, 0)::BIGINT AS resolved,
       coalesce(e.expensed, 0)::DECIMAL(24,2) AS expensed
FROM reps LEFT JOIN s USING (rep_id) LEFT JOIN c USING (rep_id) LEFT JOIN f USING (rep_id)
LEFT JOIN e USING (rep_id)
"""

CLIENT_ACTIVITY_SUMMARY_SQL = """
WITH s AS (SELECT client_id, count(*) AS invoices, sum(total) AS invoiced,
                  sum(total - paid_amount) AS balance, max(sale_date) AS last_sale_date
           FROM invoices WHERE deleted_at IS NULL GROUP BY client_id),
d AS (SELECT client_id, count(*) AS drops FROM sample_drops WHERE deleted_at IS NULL GROUP BY client_id),
t AS (SELECT client_id, count(*) AS open_tickets FROM feedback_tickets
      WHERE deleted_at IS NULL AND status IN ('open', 'in_progress') GROUP BY client_id)
SELECT a.id AS client_id, coalesce(s.invoices, 0)::BIGINT AS invoices,
       coalesce(s.invoiced, 0)::DECIMAL(24,2) AS invoiced,
       coalesce(s.balance, 0)::DECIMAL(24,2) AS balance, s.last_sale_date,
       coalesce(d.drops, 0)::BIGINT AS drops, coalesce(t.open_tickets, 0)::BIGINT AS open_tickets
FROM accounts a LEFT JOIN s ON s.client_id = a.id LEFT JOIN d ON d.client_id = a.id
LEFT JOIN t ON t.client_id = a.id
WHERE a.deleted_at IS NULL
"""

# Reference SQL of each job above, by job name.
REFERENCE_SQL = {
    "sales_by_rep": SALES_BY_REP_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_clients": TOP_CLIENTS_SQL,
    "sales_by_region": SALES_BY_REGION_SQL,
    "sales_trend_monthly": SALES_TREND_MONTHLY_SQL,
    "sales_trend_weekly": SALES_TREND_WEEKLY_SQL,
    "trend_series_json": TREND_SERIES_JSON_SQL,
    "drop_conversions": DROP_CONVERSIONS_SQL,
    "conversion_summary": CONVERSION_SUMMARY_SQL,
    "conversion_by_rep": CONVERSION_BY_REP_SQL,
    "period_totals": PERIOD_TOTALS_SQL,
    "feedback_by_status": FEEDBACK_BY_STATUS_SQL,
    "feedback_by_severity": FEEDBACK_BY_SEVERITY_SQL,
    "feedback_resolution": FEEDBACK_RESOLUTION_SQL,
    "expenses_by_category": EXPENSES_BY_CATEGORY_SQL,
    "expenses_by_rep": EXPENSES_BY_REP_SQL,
    "expense_status_totals": EXPENSE_STATUS_TOTALS_SQL,
    "open_receivables": OPEN_RECEIVABLES_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "rep_period_scorecard": REP_PERIOD_SCORECARD_SQL,
    "client_activity_summary": CLIENT_ACTIVITY_SUMMARY_SQL,
}
