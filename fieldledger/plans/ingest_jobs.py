"""Ingest jobs: validate extracts by the entry forms' rules and split the quarantine.

Each job reads the extract with its declared schema, writes accepted rows and
rejected rows (with their errors) into one committed batch, and returns one
row per input row read back from that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators import ingest as V
from fieldledger.operators.validation import constraint_violations as violations
from fieldledger.sources.catalog import Tables
from fieldledger.sources.sinks import write_batch
from fieldledger.sources.workspace import fresh_batch, commit


def _split_write(spark: SparkSession, job: str, checked: DataFrame,
                 extra: dict[str, DataFrame] | None = None) -> DataFrame:
    datasets = {"accepted": checked.filter("accepted"),
                "quarantine": checked.filter(~F.col("accepted")), **(extra or {})}
    batch, _ = write_batch(spark, job, datasets)
    read = [spark.read.schema(checked.schema).parquet(f"{batch}/{n}") for n in ("accepted", "quarantine")]
    return read[0].unionByName(read[1])


def ingest_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalise a client-account extract and write it as a table."""
    prepared = V.prepare_accounts(Tables(spark, base_dir).accounts)
    batch = fresh_batch(spark, "ingest_accounts")
    prepared.write.parquet(f"{batch}/accounts")
    commit(spark, batch, {"job": "ingest_accounts"})
    out = spark.read.schema(prepared.schema).parquet(f"{batch}/accounts")
    return out.select("id", "name", "type", "region", "contact_person", "phone", "email",
                      "kyc_status", "changed")


def ingest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate a product extract, quarantining rows without SKU or name."""
    checked = V.prepare_products(Tables(spark, base_dir).products)
    return _split_write(spark, "ingest_products", checked).select(
        "id", "sku", "name", "unit", "status", "accepted", "errors")


def ingest_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate a staff extract and give each accepted new rep an empty profile."""
    checked = V.prepare_staff(Tables(spark, base_dir).staff)
    out = _split_write(spark, "ingest_staff", checked,
                       extra={"rep_profiles": V.empty_profiles(checked)})
    return out.select("id", "role", "status", "accepted", "errors", "needs_profile")


def ingest_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate a sample-drop extract, keeping only usable items."""
    checked = V.prepare_drops(Tables(spark, base_dir).sample_drops)
    return _split_write(spark, "ingest_drops", checked).select(
        "id", "kept_items", "accepted", "errors")


def ingest_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate an expense-claim extract."""
    checked = V.prepare_expenses(Tables(spark, base_dir).expense_claims)
    return _split_write(spark, "ingest_expenses", checked).select(
        "id", "category", "client_id", "accepted", "errors")


def ingest_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate a feedback extract."""
    checked = V.prepare_feedback(Tables(spark, base_dir).feedback_tickets)
    return _split_write(spark, "ingest_feedback", checked).select(
        "id", "message", "sale_id", "accepted", "errors")


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that break the declared key, uniqueness, value-list and reference rules."""
    t = Tables(spark, base_dir)
    names = ("staff", "products", "accounts", "invoices", "invoice_lines", "sample_drops",
             "feedback_tickets", "expense_claims", "commission_ledger")
    return violations({n: t.get(n) for n in names})


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _trim(col: str) -> str:
    return f"trim({col}, {_WS})"


INGEST_ACCOUNTS_SQL = f"""
WITH n AS (
    SELECT id, type AS s_type, name AS s_name, region AS s_region, contact_person AS s_cp,
           phone AS s_phone, email AS s_email,
           CASE WHEN type IN ('pharmacy', 'clinic', 'hospital', 'wholesaler', 'other') THEN type
                ELSE 'pharmacy' END AS type,
           {_trim("coalesce(name, '')")} AS name, {_trim("coalesce(region, '')")} AS region,
           {_trim("coalesce(contact_person, '')")} AS contact_person,
           {_trim("coalesce(phone, '')")} AS phone, {_trim("coalesce(email, '')")} AS email,
           CASE WHEN kyc_status IS NULL OR {_trim("kyc_status")} = '' THEN 'pending'
                ELSE kyc_status END AS kyc_status
    FROM accounts)
SELECT id, name, type, region, contact_person, phone, email, kyc_status,
       ((type IS DISTINCT FROM s_type)::INT + (name IS DISTINCT FROM s_name)::INT
        + (region IS DISTINCT FROM s_region)::INT + (contact_person IS DISTINCT FROM s_cp)::INT
        + (phone IS DISTINCT FROM s_phone)::INT + (email IS DISTINCT FROM s_email)::INT)::INT
           AS changed
FROM n
"""

INGEST_PRODUCTS_SQL = f"""
WITH n AS (
    SELECT id, {_trim("coalesce(sku, '')")} AS sku, {_trim("coalesce(name, '')")} AS name,
           CASE WHEN {_trim("coalesce(unit, '')")} = '' THEN 'pack' ELSE {_trim("unit")} END AS unit,
           CASE WHEN status = 'inactive' THEN 'inactive' ELSE 'active' END AS status
    FROM products),
e AS (
    SELECT *, list_filter([CASE WHEN sku = '' THEN 'sku required' END,
                           CASE WHEN name = '' THEN 'name required' END], lambda x: x IS NOT NULL)
              AS errors FROM n)
SELECT id, sku, name, unit, status, len(errors) = 0 AS accepted, errors FROM e
"""

INGEST_STAFF_SQL = f"""
WITH e AS (
    SELECT id, role, CASE WHEN status = 'suspended' THEN 'suspended' ELSE 'active' END AS status,
           rep_profile,
           list_filter([CASE WHEN role IS NULL OR role NOT IN ('admin', 'rep', 'accountant')
                             THEN 'bad role' END,
                        CASE WHEN NOT coalesce(regexp_full_match({_trim("email")},
                                  '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false)
                             THEN 'bad email' END], lambda x: x IS NOT NULL) AS errors
    FROM staff)
SELECT id, role, status, len(errors) = 0 AS accepted, errors,
       len(errors) = 0 AND role = 'rep' AND rep_profile IS NULL AS needs_profile
FROM e
"""

INGEST_DROPS_SQL = """
WITH k AS (
    SELECT id, client_id, rep_id, scheduled_date,
           len(list_filter(coalesce(items, []),
                           lambda it: coalesce(it.product_id > 0 AND it.qty_dropped > 0, false)))::INT
               AS kept_items
    FROM sample_drops),
e AS (
    SELECT *, list_filter([CASE WHEN client_id IS NULL OR client_id = 0 THEN 'client required' END,
                           CASE WHEN rep_id IS NULL OR rep_id = 0 THEN 'rep required' END,
                           CASE WHEN scheduled_date IS NULL THEN 'date required' END,
                           CASE WHEN kept_items = 0 THEN 'no items' END], lambda x: x IS NOT NULL)
              AS errors FROM k)
SELECT id, kept_items, len(errors) = 0 AS accepted, errors FROM e
"""

INGEST_EXPENSES_SQL = f"""
WITH e AS (
    SELECT id,
           CASE WHEN category IS NULL OR {_trim("category")} = '' THEN 'Other'
                ELSE {_trim("category")} END AS category,
           CASE WHEN client_id = 0 THEN NULL ELSE client_id END AS client_id,
           list_filter([CASE WHEN amount IS NULL OR amount <= 0 THEN 'amount must be positive' END,
                        CASE WHEN description IS NULL OR {_trim("description")} = ''
                             THEN 'description required' END], lambda x: x IS NOT NULL) AS errors
    FROM expense_claims)
SELECT id, category, client_id, len(errors) = 0 AS accepted, errors FROM e
"""

INGEST_FEEDBACK_SQL = f"""
WITH e AS (
    SELECT id, {_trim("message")} AS message,
           CASE WHEN sale_id = 0 THEN NULL ELSE sale_id END AS sale_id,
           list_filter([CASE WHEN client_id IS NULL OR client_id = 0 THEN 'client required' END,
                        CASE WHEN rep_id IS NULL OR rep_id = 0 THEN 'rep required' END,
                        CASE WHEN message IS NULL OR {_trim("message")} = ''
                             THEN 'message required' END], lambda x: x IS NOT NULL) AS errors
    FROM feedback_tickets)
SELECT id, message, sale_id, len(errors) = 0 AS accepted, errors FROM e
"""

# Reference SQL of each job above, by job name.
REFERENCE_SQL = {
    "ingest_accounts": INGEST_ACCOUNTS_SQL,
    "ingest_products": INGEST_PRODUCTS_SQL,
    "ingest_staff": INGEST_STAFF_SQL,
    "ingest_drops": INGEST_DROPS_SQL,
    "ingest_expenses": INGEST_EXPENSES_SQL,
    "ingest_feedback": INGEST_FEEDBACK_SQL,
}


def _violations_sql() -> str:
    from fieldledger.operators.validation import KEYED_TABLES, REFERENCES, VALUE_LISTS
    parts = [f"SELECT '{t}', 'duplicate', 'id', 0, id::VARCHAR FROM {t} GROUP BY id "
             "HAVING count(*) > 1" for t in KEYED_TABLES]
    parts += [
        "SELECT 'invoices', 'duplicate', 'invoice_no', 0, invoice_no FROM invoices "
        "WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(*) > 1",
        "SELECT 'products', 'duplicate', 'sku', 0, sku FROM products "
        "WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1",
        "SELECT 'staff', 'duplicate', 'email', 0, lower(email) FROM staff "
        "WHERE email IS NOT NULL GROUP BY lower(email) HAVING count(*) > 1",
        "SELECT 'commission_ledger', 'duplicate', 'rep_id,period_year,period_month', 0, "
        "concat_ws(',', rep_id, period_year, period_month) FROM commission_ledger "
        "GROUP BY rep_id, period_year, period_month HAVING count(*) > 1",
    ]
    for (t, c), allowed in VALUE_LISTS.items():
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{t}', 'bad_value', '{c}', id, {c} FROM {t} "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN ({values})")
    for (t, c), target in REFERENCES.items():
        parts.append(f"SELECT '{t}', 'missing_ref', '{c}', id, {c}::VARCHAR FROM {t} "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {target})")
    body = "\nUNION ALL\n".join(parts)
    return ("SELECT DISTINCT col0 AS table_name, col1 AS rule, col2 AS column_name, "
            f"col3::BIGINT AS row_id, col4 AS value FROM (\n{body}\n) v(col0, col1, col2, col3, col4)")


CONSTRAINT_VIOLATIONS_SQL = _violations_sql()
REFERENCE_SQL["constraint_violations"] = CONSTRAINT_VIOLATIONS_SQL
