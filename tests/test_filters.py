"""Register filters, search and rep scope against SQL over the same tables."""

import datetime as dt

from fieldledger.operators import clients as CL
from fieldledger.operators import registers as RG
from fieldledger.operators import reports as R
from fieldledger.sources.catalog import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same

BASE = data_dir("sf0.01")


def test_filtered_sales_register_page(spark):
    t = Tables(spark, BASE)
    got = RG.sales_register(t.invoices, t.accounts, t.staff, limit=20, rep_id=3,
                            payment_status="paid", start=dt.date(2024, 1, 1),
                            end=dt.date(2025, 6, 30))
    assert_same(got, BASE, """
        SELECT row_number() OVER (ORDER BY i.sale_date DESC, i.id DESC) AS position, i.id,
               i.invoice_no, i.sale_date, a.name AS client_name, s.name AS rep_name, i.total,
               i.paid_amount, i.payment_status
        FROM invoices i JOIN accounts a ON a.id = i.client_id JOIN staff s ON s.id = i.rep_id
        WHERE i.deleted_at IS NULL AND i.rep_id = 3 AND i.payment_status = 'paid'
          AND i.sale_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
        ORDER BY i.sale_date DESC, i.id DESC LIMIT 20""")


def test_archived_directory_with_search(spark):
    t = Tables(spark, BASE)
    got = CL.client_directory(t.accounts, t.staff, show="all", q="a", kyc_status="verified")
    assert_same(got, BASE, """
        SELECT row_number() OVER (ORDER BY rtrim(lower(a.name)), a.id) AS position, a.id, a.name,
               a.type, a.region, a.kyc_status, s.name AS rep_name
        FROM accounts a LEFT JOIN staff s ON s.id = a.rep_id
        WHERE a.kyc_status = 'verified' AND (a.name ILIKE '%a%' OR a.phone ILIKE '%a%'
              OR a.contact_person ILIKE '%a%')""")


def test_rep_scope_on_dashboard(spark):
    t = Tables(spark, BASE)
    got = R.dashboard_kpis(t.invoices, t.feedback_tickets, t.products, t.accounts,
                           dt.date(2025, 12, 31), role="rep", user_id=3)
    assert_same(got, BASE, """
        SELECT (SELECT count(*) FROM invoices WHERE rep_id = 3 AND sale_date >= DATE '2025-12-01'
                AND sale_date < DATE '2026-01-01')::BIGINT AS month_sales,
               (SELECT coalesce(sum(total), 0) FROM invoices WHERE rep_id = 3
                AND sale_date >= DATE '2025-12-01' AND sale_date < DATE '2026-01-01')::DECIMAL(24,2)
                   AS month_total,
               (SELECT count(*) FROM invoices WHERE rep_id = 3 AND payment_status <> 'paid')::BIGINT
                   AS open_invoices,
               (SELECT coalesce(sum(total - paid_amount), 0) FROM invoices WHERE rep_id = 3
                AND payment_status <> 'paid')::DECIMAL(24,2) AS outstanding,
               (SELECT count(*) FROM feedback_tickets WHERE rep_id = 3
                AND status IN ('open', 'in_progress'))::BIGINT AS open_tickets,
               (SELECT count(*) FROM products WHERE status = 'active' AND expiry_date IS NOT NULL
                AND expiry_date <= DATE '2025-12-31' + 90)::BIGINT AS expiring,
               (SELECT count(*) FROM products WHERE status = 'active'
                AND stock_qty <= reorder_level)::BIGINT AS low_stock,
               (SELECT count(*) FROM accounts WHERE rep_id = 3 AND kyc_status = 'pending')::BIGINT
                   AS pending_kyc""")
