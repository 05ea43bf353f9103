"""Column functions and small helpers on rows built here (made-up values)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fieldledger.functions import coerce, formats, text
from fieldledger.operators import maintenance as M
from fieldledger.sources.catalog import conform


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_money_and_date_formats(spark):
    assert one(spark, formats.format_money, D("1234.5"), "DECIMAL(14,2)") == "KES 1,234.50"
    assert one(spark, formats.format_money, D("0.125"), "DECIMAL(14,3)") == "KES 0.13"
    assert one(spark, formats.format_date, dt.date(2026, 4, 28), "DATE") == "28 Apr 2026"
    assert one(spark, formats.format_date, None, "DATE") == formats.EM_DASH
    assert one(spark, formats.format_date, "0000-00-00", "STRING") == formats.EM_DASH
    assert one(spark, formats.role_label, "rep", "STRING") == "Sales Rep"
    assert one(spark, formats.first_word, "  Amina Otieno ", "STRING") == "Amina"


def test_text_helpers(spark):
    assert one(spark, text.clean_text, " <b>Hi</b>\n", "STRING") == "Hi"
    assert one(spark, text.clean_text, None, "STRING") == ""
    assert one(spark, text.enum_label, "in_progress", "STRING") == "In progress"
    assert one(spark, lambda c: text.escape_html(c, True), "a&b<'c'>\n", "STRING") == \
        "a&amp;b&lt;&#039;c&#039;&gt;<br />\n"
    assert one(spark, lambda c: text.text_preview(c, 10), "abcdefghijkl", "STRING") == "abcdefg..."
    assert one(spark, text.safe_file_name, "a b(1).PDF", "STRING") == "a_b_1_.PDF"
    assert one(spark, text.file_extension, "dir/x.Tar.GZ", "STRING") == "gz"


def test_typed_numbers(spark):
    cases = {" 12.5abc": D("12.5"), "-3": D("-3"), "1,000": D("1"), "abc": D("0"), "": D("0"),
             ".5": D("0.5"), "2e2": D("200"), None: D("0")}
    for raw, want in cases.items():
        assert one(spark, coerce.numeric_prefix, raw, "STRING") == want
    assert one(spark, coerce.typed_int, "3.9", "STRING") == 3
    assert one(spark, coerce.typed_money, "10.005", "STRING") == D("10.01")
    assert one(spark, coerce.typed_date, "2025-02-30", "STRING") is None
    assert one(spark, coerce.typed_date, "2025-02-28", "STRING") == dt.date(2025, 2, 28)


def test_conform_is_idempotent(spark):
    old = spark.createDataFrame([(1, 7, 2, D("3.00"), D("6.00"))],
                                "id LONG, sale_id LONG, qty INT, unit_price DECIMAL(14,2), "
                                "line_total DECIMAL(14,2)")
    once = conform(old, "invoice_lines")
    twice = conform(once, "invoice_lines")
    assert once.schema == twice.schema and once.collect() == twice.collect()
    assert once.first()["disc_pct"] is None


def test_settings_and_keyed_merges(spark):
    stored = spark.createDataFrame([("vat_default_pct", "14.00"), ("company_name", ""),
                                    ("invoice_prefix", None)], "key STRING, value STRING")
    got = {r["key"]: (r["value"], r["source"])
           for r in M.resolve_settings(stored, M.defaults_frame(spark)).collect()}
    assert got["vat_default_pct"] == ("14.00", "stored")
    assert got["company_name"] == ("", "stored")
    assert got["invoice_prefix"] == ("INV-{year}-", "default")
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id LONG, name STRING")
    rows = spark.createDataFrame([(9, "c"), (3, "d")], "id LONG, name STRING")
    appended = M.append_rows(target, rows.drop("id").withColumn("k", F.lit(1)), "id", order="name")
    assert sorted((r["id"], r["name"]) for r in appended.collect()) == [
        (1, "a"), (2, "b"), (3, "c"), (4, "d")]
    assert sorted(r["id"] for r in M.delete_records(target, rows.filter("id = 9")
                                                   .withColumn("id", F.lit(1).cast("long")),
                                                   "id").collect()) == [2]
    assert sorted(r["id"] for r in M.insert_missing(target, rows, "id").collect()) == [1, 2, 3, 9]
    assert [r["id"] for r in M.lookup_records(target, [2]).collect()] == [2]


def test_upsert_protects_fields_from_non_admins(spark):
    target = spark.createDataFrame([(1, "Old", "pending")], "id LONG, name STRING, kyc_status STRING")
    changes = spark.createDataFrame(
        [(1, 1, "rep", "New", "verified"), (1, 2, "admin", "Newer", "rejected"),
         (1, 3, "rep", "Newest", "verified"), (5, 4, "rep", "Fresh", "verified")],
        "id LONG, seq LONG, actor_role STRING, name STRING, kyc_status STRING")
    got = {r["id"]: (r["name"], r["kyc_status"])
           for r in M.upsert_records(target, changes, "id", protected=("kyc_status",)).collect()}
    assert got == {1: ("Newest", "rejected"), 5: ("Fresh", None)}


def test_report_defaults_and_blank_values(spark):
    from fieldledger.functions.dates import default_report_start
    assert default_report_start(dt.date(2026, 4, 30)) == dt.date(2026, 2, 1)
    assert default_report_start(dt.date(2026, 1, 15)) == dt.date(2025, 11, 1)
    assert one(spark, lambda c: coerce.blank_default(c, "pack"), "  ", "STRING") == "pack"
    assert one(spark, lambda c: coerce.blank_default(c, "x", zero_is_blank=True), "0", "STRING") == "x"
    assert one(spark, lambda c: coerce.blank_default(c, "x"), "0", "STRING") == "0"


def test_pick_lists(spark):
    staff = spark.createDataFrame(
        [(1, "Zed", "rep", "active", None), (2, "amy", "rep", "suspended", None),
         (3, "Bo", "rep", "active", dt.datetime(2025, 1, 1)), (4, "Al", "admin", "active", None)],
        "id LONG, name STRING, role STRING, status STRING, deleted_at TIMESTAMP_NTZ")
    accounts = spark.createDataFrame([(7, "C", None)], "id LONG, name STRING, deleted_at TIMESTAMP_NTZ")
    products = spark.createDataFrame([(9, "P", "inactive")], "id LONG, name STRING, status STRING")
    lists = M.pick_lists(staff, accounts, products)
    assert {r["id"] for r in lists["active_reps"].collect()} == {3, 1}
    assert {r["id"] for r in lists["live_reps"].collect()} == {2, 1}
    assert lists["active_products"].count() == 0
