"""Register, directory and inventory listing jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.text import fold_key
from fieldledger.operators import maintenance as M
from fieldledger.operators.ordinals import with_position
from fieldledger.operators import client_index as IX
from fieldledger.operators import clients as CL
from fieldledger.operators import inventory as INV
from fieldledger.operators import registers as RG
from fieldledger.sources.catalog import Tables
from fieldledger.sources.derived import stored
from fieldledger.sources.sinks import write_batch_table
from fieldledger.sources.workspace import commit, fresh_batch

AS_OF = dt.date(2025, 12, 31)
UPCOMING_FROM = dt.date(2025, 6, 1)
SEARCH_TERM = " odelo "


def sales_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """All live invoices with client and rep names, newest first."""
    t = Tables(spark, base_dir)
    return RG.sales_register(t.invoices, t.accounts, t.staff)


def sales_register_totals(spark: SparkSession, base_dir: str, limit: int | None = 500) -> DataFrame:
    """Totals over the first page of the sales register."""
    t = Tables(spark, base_dir)
    return RG.sales_register_totals(t.invoices, t.accounts, t.staff, limit)


def expense_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """All live expense claims with rep, client and approver names, newest first."""
    t = Tables(spark, base_dir)
    return RG.expense_register(t.expense_claims, t.staff, t.accounts)


def expense_register_totals(spark: SparkSession, base_dir: str, limit: int | None = 500):
    """Totals over the first page of the expense register."""
    t = Tables(spark, base_dir)
    return RG.expense_register_totals(t.expense_claims, t.staff, limit)


def drop_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """All live sample drops with names, newest scheduled first."""
    t = Tables(spark, base_dir)
    return RG.drop_register(t.sample_drops, t.accounts, t.staff)


def drop_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sample drop item with product SKU and name."""
    t = Tables(spark, base_dir)
    return RG.drop_lines(t.sample_drops, t.products)


def feedback_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """All live feedback tickets with names, newest first."""
    t = Tables(spark, base_dir)
    return RG.feedback_register(t.feedback_tickets, t.accounts, t.staff)


# The registers that can be read by the page, with the tables that they list.
PAGED_REGISTERS = {
    "sales": (sales_register, ("invoices", "accounts", "staff")),
    "expenses": (expense_register, ("expense_claims", "staff", "accounts")),
    "drops": (drop_register, ("sample_drops", "accounts", "staff")),
    "feedback": (feedback_register, ("feedback_tickets", "accounts", "staff")),
}


def register_page(spark: SparkSession, base_dir: str, register: str = "sales", page: int = 1, size: int = 500) -> DataFrame:
    """One page of a register, counted from 1; empty beyond the last page.

    The register is stored in its order, once for all pages, and renewed when its tables change. A page
    reads only the part that holds its positions.
    """
    job, sources = PAGED_REGISTERS[register]
    rows = stored(Tables(spark, base_dir), f"{register}_register", sources,
                  lambda t: {"rows": job(spark, t.base_dir).orderBy("position")})["rows"]
    return rows.where(F.col("position").between((page - 1) * size + 1, page * size))


def client_recent_sales(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each client's ten latest invoices."""
    t = Tables(spark, base_dir)
    return RG.client_recent_sales(t.invoices, t.staff, k)


def recent_sales(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """The latest invoices for the dashboard."""
    t = Tables(spark, base_dir)
    return RG.recent_sales(t.invoices, t.accounts, t.staff, k)


def upcoming_drops(spark: SparkSession, base_dir: str, as_of=UPCOMING_FROM, k: int = 6):
    """The soonest scheduled or dropped sample drops from a date."""
    t = Tables(spark, base_dir)
    return RG.upcoming_drops(t.sample_drops, t.accounts, t.staff, as_of, k)


def client_map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live clients with both coordinates, written as JSON lines and returned."""
    points = CL.client_map_points(Tables(spark, base_dir).accounts)
    batch = fresh_batch(spark, "client_map_points")
    points.write.json(f"{batch}/points")
    commit(spark, batch, {"job": "client_map_points"})
    return spark.read.schema(points.schema).json(f"{batch}/points")


def contacts_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The client contacts list exported as CSV with a header; returns the exported rows."""
    t = Tables(spark, base_dir)
    rows = CL.contacts_export(CL.client_contacts(t.accounts, t.staff), t.accounts)
    batch = fresh_batch(spark, "contacts_csv")
    (rows.write.option("header", "true").option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{batch}/contacts"))
    commit(spark, batch, {"job": "contacts_csv"})
    return (spark.read.option("header", "true").option("escape", '"')
            .schema(rows.schema).csv(f"{batch}/contacts"))


def client_directors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered director names of every client."""
    return CL.client_directors(Tables(spark, base_dir).accounts)


def kyc_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One account-opening profile per client."""
    return CL.kyc_profiles(Tables(spark, base_dir).accounts)


def client_search(spark: SparkSession, base_dir: str, q: str = SEARCH_TERM) -> DataFrame:
    """Live clients matching a search term in name, phone or contact person.

    Terms with three characters in a row are looked up in a stored index, which is renewed when
    the accounts change; shorter ones are compared with every client.
    """
    t = Tables(spark, base_dir)
    wanted = IX.term_runs(spark, q)
    if not wanted:
        return CL.client_search(t.accounts, q)
    runs = stored(t, "client_runs", ("accounts",), lambda t: {"runs": IX.client_runs(t.accounts)})["runs"]
    counts = stored(t, "client_run_counts", ("accounts",), lambda t: {"counts": IX.run_counts(runs)})["counts"]
    return IX.search_index(runs, counts, wanted, q)


def distinct_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct regions of live clients, spellings merged."""
    return CL.distinct_regions(Tables(spark, base_dir).accounts)


def kyc_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live clients in total and by KYC status."""
    return CL.kyc_summary(Tables(spark, base_dir).accounts)


def client_document_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every client's documents, newest first."""
    return CL.client_document_history(Tables(spark, base_dir).accounts)


def client_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live clients by name with their rep."""
    t = Tables(spark, base_dir)
    return CL.client_directory(t.accounts, t.staff)


def pick_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reps, clients and products that entry forms offer, each list by name."""
    t = Tables(spark, base_dir)
    lists = M.pick_lists(t.staff, t.accounts, t.products)
    key = fold_key(F.col("name"))
    placed = [with_position(rows, [key.asc(), F.col("id").asc()])
              .select(F.lit(name).alias("list"), "position", "id", "name") for name, rows in lists.items()]
    return reduce(DataFrame.union, placed)


def client_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live clients' contact and credit details grouped by region."""
    t = Tables(spark, base_dir)
    return CL.client_contacts(t.accounts, t.staff)


def user_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live staff by role then name with rep profile details."""
    return CL.user_roster(Tables(spark, base_dir).staff)


def low_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active products at or below their reorder level."""
    return INV.low_stock(Tables(spark, base_dir).products)


def expiring_stock(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 90):
    """Active products expiring within the given days, expired included."""
    return INV.expiring_stock(Tables(spark, base_dir).products, as_of, days)


def inventory_counts(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Counts of active, low-stock and expiring products."""
    return INV.inventory_counts(Tables(spark, base_dir).products, as_of)


def inventory_by_expiry(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Active products by expiry with low-stock and expiry-band flags."""
    return INV.inventory_by_expiry(Tables(spark, base_dir).products, as_of)


def product_catalogue(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Live products, inactive first, then by name."""
    return INV.product_catalogue(Tables(spark, base_dir).products, as_of)


def deplete_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product stock after all units sold, floored at zero."""
    t = Tables(spark, base_dir)
    return INV.deplete_stock(t.products, t.invoice_lines, t.invoices)


def stock_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock after every sale, restock and stock edit, per product in time order."""
    t = Tables(spark, base_dir)
    moves = INV.stock_moves(t.invoice_lines, t.invoices, t.change_events)
    ledger = INV.stock_ledger(t.products, moves)
    written = write_batch_table(spark, "stock_ledger", ledger)
    return written.select("product_id", "source", "ref_id", "at", "stock_after")


SALES_REGISTER_SQL = """
SELECT row_number() OVER (ORDER BY i.sale_date DESC, i.id DESC) AS position, i.id, i.invoice_no,
       i.sale_date, a.name AS client_name, s.name AS rep_name, i.total, i.paid_amount,
       i.payment_status
FROM invoices i JOIN accounts a ON a.id = i.client_id JOIN staff s ON s.id = i.rep_id
WHERE i.deleted_at IS NULL
"""

REGISTER_PAGE_SQL = f"SELECT * FROM ({SALES_REGISTER_SQL}) WHERE position <= 500"

SALES_REGISTER_TOTALS_SQL = """
WITH r AS (
    SELECT i.* FROM invoices i JOIN accounts a ON a.id = i.client_id JOIN staff s ON s.id = i.rep_id
    WHERE i.deleted_at IS NULL ORDER BY i.sale_date DESC, i.id DESC LIMIT 500)
SELECT count(*)::BIGINT AS invoices, coalesce(sum(total), 0)::DECIMAL(24,2) AS total,
       coalesce(sum(paid_amount), 0)::DECIMAL(24,2) AS paid,
       (coalesce(sum(total), 0) - coalesce(sum(paid_amount), 0))::DECIMAL(24,2) AS due
FROM r
"""

EXPENSE_REGISTER_SQL = """
SELECT row_number() OVER (ORDER BY e.spent_on DESC, e.id DESC) AS position, e.id, e.spent_on,
       s.name AS rep_name, e.category, e.amount, e.status, a.name AS client_name,
       ap.name AS approver_name
FROM expense_claims e JOIN staff s ON s.id = e.rep_id
LEFT JOIN accounts a ON a.id = e.client_id LEFT JOIN staff ap ON ap.id = e.approved_by
WHERE e.deleted_at IS NULL
"""

EXPENSE_REGISTER_TOTALS_SQL = """
WITH r AS (
    SELECT e.* FROM expense_claims e WHERE e.deleted_at IS NULL AND e.rep_id IN (SELECT id FROM staff)
    ORDER BY e.spent_on DESC, e.id DESC LIMIT 500)
SELECT count(*)::BIGINT AS claims, coalesce(sum(amount), 0)::DECIMAL(24,2) AS amount,
       coalesce(sum(amount) FILTER (WHERE status = 'pending'), 0)::DECIMAL(24,2) AS pending,
       coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0)::DECIMAL(24,2) AS paid
FROM r
"""

DROP_REGISTER_SQL = """
SELECT row_number() OVER (ORDER BY d.scheduled_date DESC, d.id DESC) AS position, d.id,
       a.name AS client_name, s.name AS rep_name, d.scheduled_date, d.drop_date,
       CASE WHEN d.status = 'picked_up' THEN NULL ELSE d.next_pickup_date END AS next_pickup_date,
       d.status, d.payment_collected, len(d.items)::INT AS item_count
FROM sample_drops d JOIN accounts a ON a.id = d.client_id JOIN staff s ON s.id = d.rep_id
WHERE d.deleted_at IS NULL
"""

DROP_LINES_SQL = """
WITH it AS (SELECT id AS drop_id, unnest(items) AS it FROM sample_drops)
SELECT it.drop_id, it.it.id AS item_id, p.sku, p.name AS product_name, it.it.qty_dropped,
       it.it.qty_used, it.it.qty_returned
FROM it JOIN products p ON p.id = it.it.product_id
"""

FEEDBACK_REGISTER_SQL = """
SELECT row_number() OVER (ORDER BY f.created_at DESC, f.id DESC) AS position, f.id, f.created_at,
       a.name AS client_name, s.name AS rep_name, f.type, f.severity, f.status, f.message
FROM feedback_tickets f JOIN accounts a ON a.id = f.client_id JOIN staff s ON s.id = f.rep_id
WHERE f.deleted_at IS NULL
"""

CLIENT_RECENT_SALES_SQL = """
WITH r AS (
    SELECT i.client_id,
           (row_number() OVER (PARTITION BY i.client_id ORDER BY i.sale_date DESC, i.id DESC))::INT
               AS rank,
           i.id, i.invoice_no, i.sale_date, i.total, i.payment_status, s.name AS rep_name
    FROM invoices i JOIN staff s ON s.id = i.rep_id)
SELECT * FROM r WHERE rank <= 10
"""

RECENT_SALES_SQL = """
WITH r AS (
    SELECT (row_number() OVER (ORDER BY i.sale_date DESC, i.id DESC))::INT AS rank, i.id,
           i.invoice_no, i.sale_date, a.name AS client_name, s.name AS rep_name, i.total
    FROM invoices i JOIN accounts a ON a.id = i.client_id JOIN staff s ON s.id = i.rep_id)
SELECT * FROM r WHERE rank <= 6
"""

UPCOMING_DROPS_SQL = """
WITH r AS (
    SELECT (row_number() OVER (ORDER BY d.scheduled_date, d.id))::INT AS rank, d.id,
           d.scheduled_date, d.status, a.name AS client_name, s.name AS rep_name
    FROM sample_drops d JOIN accounts a ON a.id = d.client_id JOIN staff s ON s.id = d.rep_id
    WHERE d.status IN ('scheduled', 'dropped') AND d.scheduled_date >= DATE '2025-06-01')
SELECT * FROM r WHERE rank <= 6
"""

CLIENT_MAP_POINTS_SQL = """
SELECT id, name, lat, lng, kyc_status FROM accounts
WHERE deleted_at IS NULL AND lat IS NOT NULL AND lng IS NOT NULL
"""

_DIRECTOR_PIECES = """
    SELECT id AS client_id, generate_subscripts(p, 1) AS position, unnest(p) AS piece
    FROM (SELECT id, regexp_split_to_array(trim(directors, ' ' || chr(9) || chr(10) || chr(13)
                 || chr(11) || chr(12)), '\\r\\n|\\n|\\r') AS p
          FROM accounts WHERE directors IS NOT NULL)"""

CLIENT_DIRECTORS_SQL = f"""
WITH x AS ({_DIRECTOR_PIECES})
SELECT client_id, position::INT AS position,
       trim(piece, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS director
FROM x WHERE trim(piece, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> ''
"""

CLIENT_SEARCH_SQL = """
SELECT id, name, phone, contact_person FROM accounts
WHERE deleted_at IS NULL AND (name ILIKE '%odelo%' OR phone ILIKE '%odelo%'
                              OR contact_person ILIKE '%odelo%')
"""

DISTINCT_REGIONS_SQL = """
SELECT min(region) AS region FROM accounts
WHERE deleted_at IS NULL AND region IS NOT NULL AND rtrim(region) <> ''
GROUP BY rtrim(lower(region))
"""

KYC_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS clients, count_if(kyc_status = 'verified')::BIGINT AS verified,
       count_if(kyc_status = 'pending')::BIGINT AS pending,
       count_if(kyc_status = 'rejected')::BIGINT AS rejected
FROM accounts WHERE deleted_at IS NULL
"""

CLIENT_DOCUMENT_HISTORY_SQL = """
WITH d AS (SELECT id AS client_id, unnest(documents) AS d FROM accounts)
SELECT client_id,
       (row_number() OVER (PARTITION BY client_id ORDER BY d.uploaded_at DESC, d.id DESC))::INT AS rank,
       d.id AS doc_id, d.doc_type, regexp_extract(d.file_path, '[^/]*$') AS file_name,
       d.uploaded_at
FROM d
"""

CLIENT_DIRECTORY_SQL = """
SELECT row_number() OVER (ORDER BY rtrim(lower(a.name)), a.id) AS position, a.id, a.name, a.type,
       a.region, a.kyc_status, s.name AS rep_name
FROM accounts a LEFT JOIN staff s ON s.id = a.rep_id
WHERE a.deleted_at IS NULL
"""

PICK_LISTS_SQL = """
WITH entries AS (
  SELECT 'active_reps' AS list, id, name FROM staff WHERE role = 'rep' AND status = 'active'
  UNION ALL SELECT 'live_reps', id, name FROM staff WHERE role = 'rep' AND deleted_at IS NULL
  UNION ALL SELECT 'all_clients', id, name FROM accounts
  UNION ALL SELECT 'live_clients', id, name FROM accounts WHERE deleted_at IS NULL
  UNION ALL SELECT 'active_products', id, name FROM products WHERE status = 'active')
SELECT list, row_number() OVER (PARTITION BY list ORDER BY rtrim(lower(name)), id) AS position, id, name
FROM entries
"""

CLIENT_CONTACTS_SQL = """
SELECT row_number() OVER (ORDER BY rtrim(lower(a.region)) ASC NULLS FIRST, rtrim(lower(a.name)), a.id)
           AS position,
       a.id, a.name, a.type, a.contact_person, a.phone, a.email, a.region, a.city, a.kyc_status,
       a.credit_limit, a.credit_period_days, s.name AS rep_name, s.phone AS rep_phone
FROM accounts a LEFT JOIN staff s ON s.id = a.rep_id
WHERE a.deleted_at IS NULL
"""

USER_ROSTER_SQL = """
SELECT row_number() OVER (ORDER BY CASE role WHEN 'admin' THEN 1 WHEN 'rep' THEN 2
                                             WHEN 'accountant' THEN 3 ELSE 4 END,
                                   rtrim(lower(name)), id) AS position,
       id, name, email, role, status, rep_profile.region AS region,
       rep_profile.monthly_target AS monthly_target
FROM staff WHERE deleted_at IS NULL
"""

LOW_STOCK_SQL = """
SELECT id AS product_id, sku, name, stock_qty, reorder_level,
       (reorder_level - stock_qty)::INT AS shortfall
FROM products WHERE status = 'active' AND stock_qty <= reorder_level
"""

EXPIRING_STOCK_SQL = """
SELECT id AS product_id, sku, expiry_date, (expiry_date - DATE '2025-12-31')::INT AS days_left,
       stock_qty
FROM products
WHERE status = 'active' AND expiry_date IS NOT NULL AND expiry_date <= DATE '2025-12-31' + 90
"""

INVENTORY_COUNTS_SQL = """
SELECT count(*)::BIGINT AS active_products, count_if(stock_qty <= reorder_level)::BIGINT AS low_stock,
       count_if(expiry_date IS NOT NULL AND expiry_date <= DATE '2025-12-31' + 90)::BIGINT AS expiring
FROM products WHERE status = 'active'
"""

INVENTORY_BY_EXPIRY_SQL = """
SELECT row_number() OVER (ORDER BY expiry_date ASC NULLS LAST, lower(name), id) AS position,
       id AS product_id, name, expiry_date, stock_qty, stock_qty <= reorder_level AS low,
       coalesce(expiry_date <= DATE '2025-12-31' + 30, false) AS within_30,
       coalesce(expiry_date <= DATE '2025-12-31' + 90, false) AS within_90
FROM products WHERE status = 'active'
"""

PRODUCT_CATALOGUE_SQL = """
SELECT row_number() OVER (ORDER BY CASE WHEN status = 'inactive' THEN 0 ELSE 1 END, lower(name), id)
           AS position,
       id AS product_id, sku, name, status, price, stock_qty, stock_qty <= reorder_level AS low,
       coalesce(expiry_date <= DATE '2025-12-31' + 90, false) AS expiring
FROM products WHERE deleted_at IS NULL
"""

DEPLETE_STOCK_SQL = """
WITH s AS (SELECT product_id, sum(qty) AS units FROM invoice_lines
           WHERE sale_id IN (SELECT id FROM invoices) GROUP BY product_id)
SELECT p.id AS product_id, coalesce(s.units, 0)::BIGINT AS units_sold,
       greatest(0, p.stock_qty - coalesce(s.units, 0))::BIGINT AS stock_qty
FROM products p LEFT JOIN s ON s.product_id = p.id
"""

# Reference SQL of each job above, by job name.
REFERENCE_SQL = {
    "pick_lists": PICK_LISTS_SQL,
    "sales_register": SALES_REGISTER_SQL,
    "sales_register_totals": SALES_REGISTER_TOTALS_SQL,
    "expense_register": EXPENSE_REGISTER_SQL,
    "expense_register_totals": EXPENSE_REGISTER_TOTALS_SQL,
    "drop_register": DROP_REGISTER_SQL,
    "drop_lines": DROP_LINES_SQL,
    "feedback_register": FEEDBACK_REGISTER_SQL,
    "client_recent_sales": CLIENT_RECENT_SALES_SQL,
    "recent_sales": RECENT_SALES_SQL,
    "upcoming_drops": UPCOMING_DROPS_SQL,
    "client_map_points": CLIENT_MAP_POINTS_SQL,
    "client_directors": CLIENT_DIRECTORS_SQL,
    "client_search": CLIENT_SEARCH_SQL,
    "register_page": REGISTER_PAGE_SQL,
    "distinct_regions": DISTINCT_REGIONS_SQL,
    "kyc_summary": KYC_SUMMARY_SQL,
    "client_document_history": CLIENT_DOCUMENT_HISTORY_SQL,
    "client_directory": CLIENT_DIRECTORY_SQL,
    "client_contacts": CLIENT_CONTACTS_SQL,
    "user_roster": USER_ROSTER_SQL,
    "low_stock": LOW_STOCK_SQL,
    "expiring_stock": EXPIRING_STOCK_SQL,
    "inventory_counts": INVENTORY_COUNTS_SQL,
    "inventory_by_expiry": INVENTORY_BY_EXPIRY_SQL,
    "product_catalogue": PRODUCT_CATALOGUE_SQL,
    "deplete_stock": DEPLETE_STOCK_SQL,
}

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _blank_null(col: str) -> str:
    return f"nullif(trim({col}, {_WS}), '')"


KYC_PROFILES_SQL = f"""
SELECT id AS client_id, {_blank_null("name")} AS name, {_blank_null("license_no")} AS license_no,
       {_blank_null("tax_pin")} AS tax_pin,
       coalesce(list_filter(list_transform(
           regexp_split_to_array(trim(coalesce(directors, ''), {_WS}), '\\r\\n|\\n|\\r'),
           lambda x: trim(x, {_WS})), lambda x: x <> ''), []) AS directors,
       list_filter([trim(trade_ref_1, {_WS}), trim(trade_ref_2, {_WS}), trim(trade_ref_3, {_WS})],
                   lambda x: x IS NOT NULL AND x <> '') AS trade_refs,
       nullif(concat_ws(' / ', {_blank_null("accountant_name")}, {_blank_null("accountant_phone")}),
              '') AS accountant,
       {_blank_null("payment_terms")} AS payment_terms, credit_period_days,
       {_blank_null("signed_name")} AS signatory, {_blank_null("signed_position")} AS signatory_position,
       signed_at
FROM accounts
"""

REFERENCE_SQL["kyc_profiles"] = KYC_PROFILES_SQL
