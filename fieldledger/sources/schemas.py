"""Declared schemas of the field-sales tables.

Every table is read with its schema stated here, never inferred. Money is
decimal(14,2), percentages decimal(5,2) (5.00 is 5%), timestamps are zoneless.
A column missing from an older extract reads as null, so extracts written
before a column existed conform to the current layout on read.
"""

from __future__ import annotations

MONEY = "DECIMAL(14,2)"
PCT = "DECIMAL(5,2)"
TOTAL = "DECIMAL(24,2)"

_ARCHIVE = "deleted_at TIMESTAMP_NTZ, deleted_by BIGINT, delete_reason STRING"

TABLE_DDL: dict[str, str] = {
    "staff": (
        "id BIGINT, name STRING, email STRING, phone STRING, role STRING, status STRING, "
        "last_login_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, "
        f"{_ARCHIVE}, "
        "rep_profile STRUCT<id_number: STRING, license_no: STRING, region: STRING, "
        f"monthly_target: {MONEY}, hire_date: DATE, bank_name: STRING, next_of_kin: STRING>"
    ),
    "products": (
        "id BIGINT, sku STRING, name STRING, category STRING, manufacturer STRING, "
        f"country_of_origin STRING, unit STRING, price {MONEY}, cost {MONEY}, "
        f"base_commission_pct {PCT}, stock_qty INT, reorder_level INT, batch_no STRING, "
        "expiry_date DATE, status STRING, description STRING, created_at TIMESTAMP_NTZ, "
        f"updated_at TIMESTAMP_NTZ, {_ARCHIVE}"
    ),
    "commission_tiers": (
        f"id BIGINT, label STRING, min_amount {MONEY}, max_amount {MONEY}, bonus_pct {PCT}, "
        "created_at TIMESTAMP_NTZ"
    ),
    "accounts": (
        "id BIGINT, name STRING, type STRING, license_no STRING, tax_pin STRING, "
        "contact_person STRING, contact_role STRING, phone STRING, email STRING, "
        "address STRING, postal_address STRING, region STRING, city STRING, "
        "lat DECIMAL(10,7), lng DECIMAL(10,7), kyc_status STRING, kyc_notes STRING, "
        f"rep_id BIGINT, credit_limit {MONEY}, directors STRING, accountant_name STRING, "
        "accountant_phone STRING, bank_name STRING, bank_branch STRING, payment_terms STRING, "
        "credit_period_days INT, trade_ref_1 STRING, trade_ref_2 STRING, trade_ref_3 STRING, "
        "signed_name STRING, signed_position STRING, signed_at DATE, notes STRING, "
        f"created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, {_ARCHIVE}, "
        "documents ARRAY<STRUCT<id: BIGINT, doc_type: STRING, file_path: STRING, "
        "uploaded_by: BIGINT, uploaded_at: TIMESTAMP_NTZ>>"
    ),
    "invoices": (
        "id BIGINT, invoice_no STRING, client_id BIGINT, rep_id BIGINT, sale_date DATE, "
        f"subtotal {MONEY}, tax_pct {PCT}, tax_amount {MONEY}, discount {MONEY}, total {MONEY}, "
        f"payment_status STRING, paid_amount {MONEY}, payment_method STRING, notes STRING, "
        f"created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, {_ARCHIVE}"
    ),
    "invoice_lines": (
        f"id BIGINT, sale_id BIGINT, product_id BIGINT, qty INT, unit_price {MONEY}, "
        f"disc_pct {PCT}, line_total {MONEY}, commission_pct {PCT}, commission_amount {MONEY}"
    ),
    "sample_drops": (
        "id BIGINT, client_id BIGINT, rep_id BIGINT, scheduled_date DATE, drop_date DATE, "
        f"pickup_date DATE, next_pickup_date DATE, payment_collected {MONEY}, "
        "payment_method STRING, reschedule_reason STRING, status STRING, notes STRING, "
        f"created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, {_ARCHIVE}, "
        "items ARRAY<STRUCT<id: BIGINT, product_id: BIGINT, qty_dropped: INT, qty_used: INT, "
        "qty_returned: INT>>"
    ),
    "feedback_tickets": (
        "id BIGINT, client_id BIGINT, rep_id BIGINT, sale_id BIGINT, type STRING, "
        "severity STRING, message STRING, status STRING, follow_up STRING, "
        f"created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, {_ARCHIVE}"
    ),
    "expense_claims": (
        f"id BIGINT, rep_id BIGINT, spent_on DATE, category STRING, amount {MONEY}, "
        "description STRING, receipt_path STRING, client_id BIGINT, status STRING, "
        "review_notes STRING, approved_by BIGINT, approved_at TIMESTAMP_NTZ, "
        "paid_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, "
        f"{_ARCHIVE}"
    ),
    "commission_ledger": (
        "id BIGINT, rep_id BIGINT, period_year INT, period_month INT, "
        f"sales_total {MONEY}, base_total {MONEY}, bonus_pct {PCT}, bonus_total {MONEY}, "
        f"total_commission {MONEY}, status STRING, generated_at TIMESTAMP_NTZ, "
        "approved_at TIMESTAMP_NTZ, approved_by BIGINT, paid_at TIMESTAMP_NTZ, notes STRING"
    ),
    "change_events": (
        "seq BIGINT, ts TIMESTAMP_NTZ, actor_id BIGINT, actor_role STRING, entity STRING, "
        f"entity_id BIGINT, action STRING, status STRING, amount {MONEY}, qty INT, "
        "event_date DATE, next_date DATE, method STRING, note STRING, batch_no STRING, "
        "picks ARRAY<STRUCT<item_id: BIGINT, qty_used: INT, qty_returned: INT>>, ip STRING"
    ),
    "order_requests": (
        "request_id BIGINT, submitted_at TIMESTAMP_NTZ, actor_id BIGINT, actor_role STRING, "
        "client_id BIGINT, rep_id BIGINT, sale_date STRING, tax_pct STRING, discount STRING, "
        "paid_amount STRING, payment_method STRING, notes STRING, "
        "lines ARRAY<STRUCT<product_id: BIGINT, qty: STRING, unit_price: STRING, "
        "disc_pct: STRING>>"
    ),
    "record_edits": (
        "seq BIGINT, ts TIMESTAMP_NTZ, actor_id BIGINT, actor_role STRING, entity STRING, entity_id BIGINT, op STRING, "
        f"product STRUCT<sku: STRING, name: STRING, category: STRING, manufacturer: STRING, unit: STRING, price: {MONEY}, "
        f"cost: {MONEY}, base_commission_pct: {PCT}, stock_qty: INT, reorder_level: INT, batch_no: STRING, "
        "expiry_date: DATE, status: STRING>, "
        "client STRUCT<name: STRING, type: STRING, contact_person: STRING, phone: STRING, email: STRING, region: STRING, "
        f"city: STRING, kyc_status: STRING, rep_id: BIGINT, credit_limit: {MONEY}, credit_period_days: INT>, "
        "user STRUCT<name: STRING, email: STRING, phone: STRING, role: STRING, status: STRING>, "
        f"profile STRUCT<id_number: STRING, license_no: STRING, region: STRING, monthly_target: {MONEY}, "
        "hire_date: DATE, bank_name: STRING, next_of_kin: STRING>, "
        f"tier STRUCT<label: STRING, min_amount: {MONEY}, max_amount: {MONEY}, bonus_pct: {PCT}>"
    ),
    "product_requests": (
        "id BIGINT, submitted_at TIMESTAMP_NTZ, actor_id BIGINT, actor_role STRING, name STRING, sku STRING, price STRING"
    ),
    "stored_files": "id BIGINT, path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
    "settings": "id BIGINT, key STRING, value STRING, updated_at TIMESTAMP_NTZ",
}

# The stored audit log.
AUDIT_DDL = (
    "seq BIGINT, actor_id BIGINT, action STRING, entity STRING, entity_id BIGINT, "
    "details STRING, ip STRING, created_at TIMESTAMP_NTZ"
)
