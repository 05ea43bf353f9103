"""Posting raw sale-entry submissions as priced invoices.

A submission is accepted or rejected whole. Typed numbers are read by their
numeric prefix, lines without a product or quantity are dropped, line
discounts are clamped to 0..100, and the order is priced exactly like a
stored invoice. Accepted orders become invoice rows, line rows (with the
product's commission rate frozen on each line), stock reductions and audit
rows; rejected ones go to a quarantine with their reasons.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.coerce import (numeric_prefix, typed_date, typed_int, typed_money,
                                          typed_percent)
from fieldledger.functions.money import (clamp, creation_status, fraction, percent_of, r2, total)
from fieldledger.functions.text import is_blank
from fieldledger.operators.invoicing import header_amounts, next_number_from
from fieldledger.operators.ordinals import with_position
from fieldledger.operators.scope import max_id

RESULT_COLUMNS = ["request_id", "accepted", "client_id", "rep_id", "sale_date", "line_count",
                  "subtotal", "discount", "tax_amount", "total", "paid_amount", "payment_status"]


def parse_requests(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """One parsed row per request id (a resubmission is an exact copy)."""
    req = raw.dropDuplicates(["request_id"])
    rep = F.when(F.col("actor_role") == "rep", F.col("actor_id")).otherwise(F.col("rep_id"))
    blank_date = is_blank(F.col("sale_date"))
    parsed_date = typed_date(F.col("sale_date"))
    lines = F.transform(F.coalesce(F.col("lines"), F.array()), lambda ln, i: F.struct(
        (i + 1).alias("line_pos"),
        F.coalesce(ln["product_id"], F.lit(0)).alias("product_id"),
        typed_int(ln["qty"]).alias("qty"),
        typed_money(ln["unit_price"]).alias("unit_price"),
        F.round(clamp(numeric_prefix(ln["disc_pct"]), 0, 100), 6).cast("DECIMAL(9,6)").alias("disc")))
    kept = F.filter(lines, lambda ln: (ln["product_id"] > 0) & (ln["qty"] > 0))
    # A number too large to store rejects its order; nothing is cut to fit.
    too_large = F.exists(lines, lambda ln: (ln["product_id"] > 0) & (
        ln["qty"].isNull() | ln["unit_price"].isNull() | ln["disc"].isNull()))
    tax_pct, discount, paid = (typed_percent(F.col("tax_pct")), typed_money(F.col("discount")),
                               typed_money(F.col("paid_amount")))
    return req.select(
        "request_id", "submitted_at", "actor_id", "actor_role",
        F.coalesce(F.col("client_id"), F.lit(0)).alias("client_id"),
        F.coalesce(rep, F.lit(0)).alias("rep_id"),
        F.when(blank_date, F.lit(as_of)).otherwise(parsed_date).alias("sale_date"),
        (~blank_date & parsed_date.isNull()).alias("bad_date"),
        tax_pct.alias("tax_pct"), discount.alias("discount"), paid.alias("paid_amount"),
        (too_large | tax_pct.isNull() | discount.isNull() | paid.isNull()).alias("too_large"),
        F.col("payment_method"), F.col("notes"),
        kept.alias("lines"))


def priced_lines(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Surviving lines priced, with the product's current commission rate."""
    prod = products.select(F.col("id").alias("p_id"), F.col("base_commission_pct"))
    lines = parsed.select("request_id", F.explode("lines").alias("ln")).select(
        "request_id", "ln.*")
    line_total = r2(F.col("qty").cast("DECIMAL(10,0)") * F.col("unit_price")
                    * (F.lit(Decimal("1")) - fraction(F.col("disc"))))
    return (lines.join(prod, F.col("product_id") == F.col("p_id"), "left")
            .withColumn("line_total", line_total)
            .withColumn("known_product", F.col("p_id").isNotNull()))


def post_orders(parsed: DataFrame, lines: DataFrame, accounts: DataFrame,
                staff: DataFrame) -> DataFrame:
    """Per request: acceptance, reasons and the priced header."""
    per = lines.groupBy(F.col("request_id").alias("l_req")).agg(
        F.count(F.lit(1)).cast("int").alias("line_count"),
        total(F.sum("line_total")).alias("l_sub"),
        F.bool_and("known_product").alias("all_known"))
    acc = accounts.select(F.col("id").alias("a_id")).distinct()
    rep = staff.select(F.col("id").alias("s_id")).distinct()
    j = (parsed.join(per, F.col("request_id") == F.col("l_req"), "left")
         .join(acc, F.col("client_id") == F.col("a_id"), "left")
         .join(rep, F.col("rep_id") == F.col("s_id"), "left"))
    reasons = F.filter(F.array(
        F.when((F.col("client_id") == 0) | F.col("a_id").isNull(), F.lit("unknown client")),
        F.when((F.col("rep_id") == 0) | F.col("s_id").isNull(), F.lit("unknown rep")),
        F.when(F.coalesce(F.col("line_count"), F.lit(0)) == 0, F.lit("no lines")),
        F.when(~F.coalesce(F.col("all_known"), F.lit(True)), F.lit("unknown product")),
        F.when(F.col("bad_date"), F.lit("bad sale date")),
        F.when(F.col("too_large") | F.col("h_total").isNull(), F.lit("number out of range"))),
        lambda x: x.isNotNull())
    # Amounts of 14 digits keep the product with the tax rate exact until it is rounded.
    sub = F.coalesce(F.col("l_sub"), F.lit(Decimal("0"))).try_cast("DECIMAL(14,2)")
    tax, tot = header_amounts(sub, F.col("discount"), F.col("tax_pct"))
    j = j.withColumn("h_total", tot.try_cast("DECIMAL(14,2)"))
    j = j.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
    ok = F.col("accepted")
    sub, tax, tot = (total(c) for c in (sub, tax, tot))
    return j.select(
        "request_id", "accepted", "client_id", "rep_id", "sale_date",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("int").alias("line_count"),
        F.when(ok, sub).alias("subtotal"),
        F.when(ok, F.col("discount")).cast("DECIMAL(14,2)").alias("discount"),
        F.when(ok, tax).alias("tax_amount"),
        F.when(ok, tot).alias("total"),
        F.when(ok, F.col("paid_amount")).cast("DECIMAL(14,2)").alias("paid_amount"),
        F.when(ok, creation_status(tot, F.col("paid_amount"))).alias("payment_status"),
        "reasons", "tax_pct", "submitted_at", "actor_id", "payment_method", "notes")


def new_invoices(posted: DataFrame, invoices: DataFrame, prefix: str) -> DataFrame:
    """Accepted orders as invoice rows, numbered on from the highest-id invoice.

    Ids and numbers follow request id order and are gap-free.
    """
    acc = posted.filter("accepted")
    ranked = with_position(acc, [F.col("request_id").asc()], name="ordinal")
    top = invoices.agg(F.coalesce(F.max("id"), F.lit(0).cast("bigint")).alias("top_id"),
                       F.max_by("invoice_no", "id").alias("last_no")).first()
    return ranked.select(
        (F.lit(top["top_id"]) + F.col("ordinal")).alias("id"),
        next_number_from(F.lit(top["last_no"]).cast("string"), F.col("ordinal"), prefix)
        .alias("invoice_no"),
        "client_id", "rep_id", "sale_date",
        F.col("subtotal").cast("DECIMAL(14,2)").alias("subtotal"),
        F.round(F.col("tax_pct"), 2).cast("DECIMAL(5,2)").alias("tax_pct"),
        F.col("tax_amount").cast("DECIMAL(14,2)").alias("tax_amount"),
        "discount", F.col("total").cast("DECIMAL(14,2)").alias("total"),
        "payment_status", "paid_amount", "payment_method", "notes",
        F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
        F.lit(None).cast("bigint").alias("deleted_by"),
        F.lit(None).cast("string").alias("delete_reason"),
        "request_id", "actor_id")


def new_lines(lines: DataFrame, headers: DataFrame, existing_lines: DataFrame) -> DataFrame:
    """Line rows of the accepted orders, ids continuing from the highest line id."""
    j = lines.join(headers.select(F.col("request_id"), F.col("id").alias("sale_id")),
                   "request_id", "inner")
    ranked = with_position(j, [F.col("request_id").asc(), F.col("line_pos").asc()], name="ordinal")
    top = max_id(existing_lines)
    return ranked.select(
        (F.lit(top) + F.col("ordinal")).alias("id"), "sale_id", "product_id",
        F.col("qty").cast("bigint").alias("qty"), "unit_price",
        F.round(F.col("disc"), 2).cast("DECIMAL(5,2)").alias("disc_pct"),
        F.col("line_total").cast("DECIMAL(14,2)").alias("line_total"),
        F.col("base_commission_pct").alias("commission_pct"),
        percent_of(F.col("line_total"), F.col("base_commission_pct")).cast("DECIMAL(14,2)")
        .alias("commission_amount"))


def reduced_stock(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products with units sold on the new lines taken off their stock, floored at 0."""
    sold = lines.groupBy(F.col("product_id").alias("pid")).agg(F.sum("qty").alias("sold"))
    stock: Column = F.greatest(F.lit(0), F.col("stock_qty") - F.coalesce(F.col("sold"), F.lit(0)))
    return (products.join(sold, F.col("id") == F.col("pid"), "left")
            .withColumn("stock_qty", stock.cast("bigint")).drop("pid", "sold"))


def order_audit(headers: DataFrame) -> DataFrame:
    return headers.select(
        F.lit(None).cast("bigint").alias("seq"), F.col("actor_id"),
        F.lit("sale.create").alias("action"), F.lit("invoice").alias("entity"),
        F.col("id").alias("entity_id"),
        F.concat(F.lit("invoice_no="), F.col("invoice_no"), F.lit(" total="),
                 F.col("total").cast("string")).alias("details"),
        F.lit(None).cast("string").alias("ip"), F.col("created_at"))
