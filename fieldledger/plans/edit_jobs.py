"""Jobs on what users enter: edit forms, quick-added products and settings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators import edits as E
from fieldledger.operators import maintenance as M
from fieldledger.sources.catalog import Tables
from fieldledger.sources.sinks import write_batch_table


def staff_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write staff with the last valid edits of users and profiles; return their main columns."""
    t = Tables(spark, base_dir)
    staff = write_batch_table(spark, "staff_edits", E.edited_staff(t.staff, t.record_edits))
    return staff.select("id", "name", "email", "phone", "role", "status", F.col("rep_profile.region").alias("region"),
                        F.col("rep_profile.monthly_target").alias("monthly_target"), "user_seq", "profile_seq")


def tier_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the commission tiers as admins' additions, changes and deletions leave them."""
    t = Tables(spark, base_dir)
    return write_batch_table(spark, "tier_maintenance", E.edited_tiers(t.commission_tiers, t.record_edits))


def client_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the accounts as saved client forms leave them, and an audit row per form; return what the forms cover."""
    t = Tables(spark, base_dir)
    applied = write_batch_table(spark, "client_forms", E.applied_client_edits(t.accounts, t.record_edits))
    clients = write_batch_table(spark, "client_edits", E.edited_clients(t.accounts, applied),
                                extra={"audit": E.edit_audit(applied, "client")})
    return clients.select("id", "name", "type", "contact_person", "phone", "email", "region", "city", "kyc_status",
                          "rep_id", "credit_limit", "credit_period_days", "edits")


def product_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the products as admins' product forms leave them, and an audit row per form; return what the forms cover."""
    t = Tables(spark, base_dir)
    applied = E.applied_product_edits(t.products, t.record_edits)
    products = write_batch_table(spark, "product_edits", E.edited_products(t.products, applied),
                                 extra={"audit": E.edit_audit(applied, "product")})
    return products.select("id", "sku", "name", "category", "manufacturer", "unit", "price", "cost", "base_commission_pct",
                           "stock_qty", "reorder_level", "batch_no", "expiry_date", "status", "edits")


def upsert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product, client, staff member and tier after all saved forms, as one list of JSON records."""
    tables = {"products": product_edits, "accounts": client_edits, "staff": staff_edits, "commission_tiers": tier_maintenance}
    records = [job(spark, base_dir).select(F.lit(name).alias("table_name"), "id", F.to_json(F.struct("*")).alias("record"))
               for name, job in tables.items()]
    return reduce(DataFrame.unionByName, records)


def new_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which quick-added products have a new SKU, and why the others are refused."""
    t = Tables(spark, base_dir)
    return M.new_skus(t.product_requests.withColumnRenamed("id", "candidate_id"), t.products)


def settings_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored or known setting with its value, or its default when it has none."""
    return M.resolve_settings(Tables(spark, base_dir).settings, M.defaults_frame(spark))


STAFF_EDITS_SQL = r"""
WITH saves AS (SELECT DISTINCT * FROM record_edits WHERE op = 'save'),
mail AS (SELECT *, trim("user".email, E' \t\n\r\x0b\x0c') AS address FROM saves
         WHERE entity = 'user' AND actor_role = 'admin' AND "user".role IN ('admin', 'rep', 'accountant')),
users AS (
    SELECT entity_id, seq, "user" AS u, address FROM mail
    WHERE NOT regexp_matches(address, '\s') AND len(string_split(address, '@')) = 2
      AND split_part(address, '@', 1) <> '' AND regexp_matches(split_part(address, '@', 2), '.\..')
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY seq DESC) = 1),
profiles AS (
    SELECT entity_id, seq, profile AS p FROM saves
    WHERE entity = 'profile' AND actor_role = 'rep' AND actor_id = entity_id AND profile IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY seq DESC) = 1)
SELECT s.id,
       CASE WHEN u.seq IS NULL THEN s.name ELSE coalesce(trim(u.u.name, E' \t\n\r\x0b\x0c'), '') END AS name,
       CASE WHEN u.seq IS NULL THEN s.email ELSE u.address END AS email,
       CASE WHEN u.seq IS NULL THEN s.phone ELSE coalesce(trim(u.u.phone, E' \t\n\r\x0b\x0c'), '') END AS phone,
       CASE WHEN u.seq IS NULL THEN s.role ELSE u.u.role END AS role,
       CASE WHEN u.seq IS NULL THEN s.status WHEN u.u.status = 'suspended' THEN 'suspended' ELSE 'active' END AS status,
       CASE WHEN p.seq IS NULL THEN s.rep_profile.region
            ELSE coalesce(trim(p.p.region, E' \t\n\r\x0b\x0c'), '') END AS region,
       CASE WHEN p.seq IS NULL THEN s.rep_profile.monthly_target ELSE coalesce(p.p.monthly_target, 0) END AS monthly_target,
       u.seq AS user_seq, p.seq AS profile_seq
FROM staff s LEFT JOIN users u ON u.entity_id = s.id LEFT JOIN profiles p ON p.entity_id = s.id
"""

NEW_SKUS_SQL = r"""
WITH c AS (SELECT id, sku, name, lower(coalesce(trim(sku, E' \t\n\r\x0b\x0c'), '')) AS k,
                  coalesce(trim(name, E' \t\n\r\x0b\x0c'), '') AS n FROM product_requests),
known AS (SELECT *, k IN (SELECT lower(trim(sku, E' \t\n\r\x0b\x0c')) FROM products) AS stored FROM c),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k, n = '' ORDER BY id) AS place FROM known)
SELECT id AS candidate_id, sku, name, reason IS NULL AS accepted, reason
FROM (SELECT *, CASE WHEN k = '' THEN 'sku required' WHEN n = '' THEN 'name required' WHEN stored THEN 'sku exists'
                     WHEN place > 1 THEN 'duplicate in batch' END AS reason FROM ranked)
"""

SETTINGS_RESOLUTION_SQL = """
WITH d(key, fallback) AS (VALUES
    ('vat_default_pct', '16.00'), ('invoice_prefix', 'INV-{year}-'), ('company_name', ''),
    ('company_address', ''), ('company_phone', ''), ('company_email', ''))
SELECT coalesce(s.key, d.key) AS key, coalesce(s.value, d.fallback) AS value,
       CASE WHEN s.value IS NULL THEN 'default' ELSE 'stored' END AS source
FROM settings s FULL JOIN d ON d.key = s.key
"""

# Reference SQL of the jobs above, by job name.
REFERENCE_SQL = {
    "staff_edits": STAFF_EDITS_SQL,
    "new_skus": NEW_SKUS_SQL,
    "settings_resolution": SETTINGS_RESOLUTION_SQL,
}
