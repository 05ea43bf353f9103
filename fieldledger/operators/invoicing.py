"""Pricing invoice lines and deriving invoice totals, dues and numbers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.money import (creation_status, discounted, fraction, payment_status,
                                         percent_of, r2, total, zero_total)


def price_lines(lines: DataFrame) -> DataFrame:
    """Re-price each line; flag stored totals or commissions that disagree."""
    expected = discounted(F.col("qty"), F.col("unit_price"), F.col("disc_pct"))
    return (lines.withColumn("expected_line_total", expected)
            .withColumn("expected_commission",
                        percent_of(F.col("expected_line_total"), F.col("commission_pct")))
            .select("id", "sale_id", "expected_line_total", "expected_commission",
                    (F.col("line_total") == F.col("expected_line_total")).alias("line_matches"),
                    (F.col("commission_amount") == F.col("expected_commission"))
                    .alias("commission_matches")))


def header_amounts(subtotal, discount, tax_pct):
    """(tax_amount, total) from a subtotal, a flat discount and a VAT rate."""
    tax = r2((subtotal - discount) * fraction(tax_pct))
    return tax, total(subtotal - discount + tax)


def invoice_totals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute subtotal, tax, total and status from the lines of each invoice."""
    per = lines.groupBy(F.col("sale_id")).agg(
        F.count(F.lit(1)).alias("line_count"), total(F.sum("line_total")).alias("l_sub"))
    j = invoices.join(per, F.col("id") == F.col("sale_id"), "left")
    sub = F.coalesce(F.col("l_sub"), zero_total())
    tax, tot = header_amounts(sub, F.col("discount"), F.col("tax_pct"))
    status = payment_status(tot, F.col("paid_amount"))
    return j.select(
        "id", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        sub.alias("subtotal"), tax.alias("tax_amount"), tot.alias("total"),
        status.alias("payment_status"),
        ((F.col("subtotal") == sub) & (F.col("tax_amount") == tax) & (F.col("total") == tot))
        .alias("totals_match"),
        (F.col("payment_status") == status).alias("status_matches"))


def discount_of_amounts():
    """The discount that a line's total implies, in percent; 0 without a quantity or price."""
    gross = F.col("qty").cast("DECIMAL(20,0)") * F.col("unit_price")
    return F.when((F.col("qty") > 0) & (F.col("unit_price") > 0),
                  F.round((F.lit(Decimal("1")) - F.col("line_total") / gross) * 100, 2)) \
        .otherwise(F.lit(Decimal("0"))).cast("DECIMAL(5,2)")


def implied_discount(lines: DataFrame) -> DataFrame:
    """Stored discount, or the one implied by the stored line total on legacy lines."""
    return lines.select(
        "id", F.coalesce(F.col("disc_pct"), discount_of_amounts()).alias("disc_pct"),
        F.col("disc_pct").isNull().alias("implied"))


def due_date(sale_date, credit_days):
    """Sale date plus the credit period; null when the period is null or 0."""
    return F.date_add(sale_date, F.nullif(credit_days, F.lit(0)))


def invoice_dues(invoices: DataFrame, accounts: DataFrame) -> DataFrame:
    acc = accounts.select(F.col("id").alias("a_id"), "credit_period_days")
    balance = total(F.col("total") - F.col("paid_amount"))
    return (invoices.join(acc, F.col("client_id") == F.col("a_id"), "left")
            .select("id", "client_id", "sale_date",
                    due_date(F.col("sale_date"), F.col("credit_period_days")).alias("due_date"),
                    balance.alias("balance"),
                    F.greatest(balance, zero_total()).alias("balance_due")))


def next_number_from(last_no, ordinal, prefix: str):
    """prefix + (trailing number of ``last_no`` + ordinal), zero padded to 4 digits.

    With no trailing digits (or no last invoice) numbering restarts at 1.
    Padding never truncates a longer number.
    """
    digits = F.regexp_extract(F.coalesce(last_no, F.lit("")), r"([0-9]+)$", 1)
    base = F.when(digits == "", F.lit(0).cast("DECIMAL(38,0)")).otherwise(
        digits.cast("DECIMAL(38,0)"))
    n = (base + ordinal).cast("DECIMAL(38,0)").cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(n) < 4, F.lpad(n, 4, "0")).otherwise(n))


def last_invoice_no(invoices: DataFrame) -> DataFrame:
    """One row: invoice_no of the highest-id invoice, archived or not (null when none)."""
    return invoices.agg(F.max_by("invoice_no", "id").alias("last_no"))


def number_invoices(invoices: DataFrame, prefix: str) -> DataFrame:
    if prefix and prefix[-1].isdigit():
        raise ValueError("an invoice prefix must not end in a digit")
    return last_invoice_no(invoices).select(
        next_number_from(F.col("last_no"), F.lit(1), prefix).alias("next_invoice_no"))


def invoice_headers(invoices: DataFrame, accounts: DataFrame, staff: DataFrame,
                    lines: DataFrame) -> DataFrame:
    acc = accounts.select(F.col("id").alias("a_id"), F.col("name").alias("client_name"),
                          F.col("address").alias("client_address"),
                          F.col("phone").alias("client_phone"), "payment_terms",
                          "credit_period_days")
    rep = staff.select(F.col("id").alias("s_id"), F.col("name").alias("rep_name"),
                       F.col("phone").alias("rep_phone"))
    disc = lines.groupBy(F.col("sale_id")).agg(
        F.bool_or(F.coalesce(F.col("disc_pct") > 0, F.lit(False))).alias("any_disc"))
    balance = total(F.col("total") - F.col("paid_amount"))
    return (invoices.join(acc, F.col("client_id") == F.col("a_id"), "inner")
            .join(rep, F.col("rep_id") == F.col("s_id"), "inner")
            .join(disc, F.col("id") == F.col("sale_id"), "left")
            .select("id", "invoice_no", "sale_date", "client_name", "client_address",
                    "client_phone", "payment_terms", "rep_name", "rep_phone",
                    due_date(F.col("sale_date"), F.col("credit_period_days")).alias("due_date"),
                    "total", balance.alias("balance"),
                    F.greatest(balance, zero_total()).alias("balance_due"),
                    F.coalesce("any_disc", F.lit(False)).alias("any_line_discounted")))


def invoice_line_details(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Numbered lines of each invoice with the product's current details.

    Numbering is a window per invoice; an invoice's lines are few, so the
    window partitions stay small whatever the table size.
    """
    prod = products.select(F.col("id").alias("p_id"), "sku", F.col("name").alias("product_name"),
                           "batch_no", "expiry_date")
    net = r2(F.col("unit_price") * (F.lit(Decimal("1")) - fraction(
        F.coalesce(F.col("disc_pct"), F.lit(Decimal("0"))))))
    return (lines.join(prod, F.col("product_id") == F.col("p_id"), "inner")
            .select("id", "sale_id",
                    F.row_number().over(Window.partitionBy("sale_id").orderBy("id")).cast("int")
                    .alias("line_no"),
                    "sku", "product_name", "qty", net.alias("net_unit_price"), "line_total",
                    "batch_no", "expiry_date"))


__all__ = ["price_lines", "invoice_totals", "implied_discount", "invoice_dues",
           "number_invoices", "invoice_headers", "invoice_line_details", "creation_status"]
