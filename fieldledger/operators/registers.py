"""Registers: the sorted lists of invoices, claims, drops and tickets.

Full registers carry a gap-free position from a sort over all tasks (see
``ordinals``), never from a single-partition window. First-page totals and the
dashboard's short lists are top-k plans (``orderBy().limit()``), which Spark
runs as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.dates import as_date, in_dates
from fieldledger.functions.money import money_sum, total
from fieldledger.operators.ordinals import with_position
from fieldledger.operators.scope import archive_scope, live, optional_filters, rep_scope


def _names(df: DataFrame, key: str, out: str, extra: dict[str, str] | None = None) -> DataFrame:
    cols = [F.col("id").alias(key), F.col("name").alias(out)]
    cols += [F.col(src).alias(dst) for src, dst in (extra or {}).items()]
    return df.select(*cols)


def _newest(date_col: str) -> list[Column]:
    return [F.col(date_col).desc(), F.col("id").desc()]


def sales_register_rows(invoices: DataFrame, accounts: DataFrame, staff: DataFrame,
                        show: str = "live", rep_id: int | None = None,
                        payment_status: str | None = None, start=None, end=None) -> DataFrame:
    """Invoices in the chosen archive state with a known client and rep, named.

    Optional filters: rep, payment status and an inclusive sale-date window.
    """
    rows = optional_filters(archive_scope(invoices, show), rep_id=rep_id,
                            payment_status=payment_status)
    rows = rows.filter(in_dates(F.col("sale_date"), start, end))
    return (rows.join(_names(accounts, "client_id", "client_name"), "client_id", "inner")
            .join(_names(staff, "rep_id", "rep_name"), "rep_id", "inner"))


def sales_register(invoices: DataFrame, accounts: DataFrame, staff: DataFrame,
                   limit: int | None = None, **filters) -> DataFrame:
    """The sales register, newest first; ``limit`` keeps the first rows (a page)."""
    rows = sales_register_rows(invoices, accounts, staff, **filters)
    order = _newest("sale_date")
    if limit is not None:
        rows = rows.orderBy(*order).limit(limit)
    return with_position(rows, order, [
        "id", "invoice_no", "sale_date", "client_name", "rep_name", "total",
        "paid_amount", "payment_status"])


def sales_register_by_rep(invoices: DataFrame, accounts: DataFrame, staff: DataFrame, **filters) -> DataFrame:
    """Every rep's own register, newest first, with positions that start anew for each rep.

    Rows are numbered within a sale date and follow the counts of the rep's later dates,
    so a rep with a large share of all invoices is spread over many tasks.
    """
    rows = sales_register_rows(invoices, accounts, staff, **filters)
    day = Window.partitionBy("rep_id", "sale_date").orderBy(F.col("id").desc())
    newer = Window.partitionBy("rep_id").orderBy(F.col("sale_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("rep_id", "sale_date").agg(F.count("*").alias("n")).select(
        "rep_id", "sale_date", F.coalesce(F.sum("n").over(newer), F.lit(0)).alias("before"))
    return rows.withColumn("own", F.row_number().over(day)).join(counts, ["rep_id", "sale_date"]).select(
        "rep_id", (F.col("before") + F.col("own")).alias("position"), "id", "invoice_no", "sale_date", "client_name",
        "rep_name", "subtotal", "tax_amount", "total", "paid_amount", "payment_status")


def sales_register_totals(invoices: DataFrame, accounts: DataFrame, staff: DataFrame,
                          limit: int | None = 500, **filters) -> DataFrame:
    """Totals over the register's first ``limit`` rows (all rows when None)."""
    rows = sales_register_rows(invoices, accounts, staff, **filters)
    if limit is not None:
        rows = rows.orderBy(F.col("sale_date").desc(), F.col("id").desc()).limit(limit)
    return rows.agg(F.count(F.lit(1)).alias("invoices"), money_sum(F.col("total")).alias("total"),
                    money_sum(F.col("paid_amount")).alias("paid")).select(
        "invoices", "total", "paid", total(F.col("total") - F.col("paid")).alias("due"))


def expense_register_rows(claims: DataFrame, staff: DataFrame, accounts: DataFrame,
                          show: str = "live", rep_id: int | None = None, status: str | None = None,
                          category: str | None = None, start=None, end=None) -> DataFrame:
    rows = optional_filters(archive_scope(claims, show), rep_id=rep_id, status=status,
                            category=category).filter(in_dates(F.col("spent_on"), start, end))
    return (rows
            .join(_names(staff, "rep_id", "rep_name"), "rep_id", "inner")
            .join(_names(accounts, "client_id", "client_name"), "client_id", "left")
            .join(_names(staff, "approved_by", "approver_name"), "approved_by", "left"))


def expense_register(claims: DataFrame, staff: DataFrame, accounts: DataFrame,
                     limit: int | None = None, **filters) -> DataFrame:
    rows = expense_register_rows(claims, staff, accounts, **filters)
    order = _newest("spent_on")
    if limit is not None:
        rows = rows.orderBy(*order).limit(limit)
    return with_position(rows, order, [
        "id", "spent_on", "rep_name", "category", "amount", "status", "client_name",
        "approver_name"])


def expense_register_totals(claims: DataFrame, staff: DataFrame, limit: int | None = 500) -> DataFrame:
    rows = live(claims).join(staff.select(F.col("id").alias("rep_id")), "rep_id", "left_semi")
    if limit is not None:
        rows = rows.orderBy(F.col("spent_on").desc(), F.col("id").desc()).limit(limit)
    return rows.agg(
        F.count(F.lit(1)).alias("claims"), money_sum(F.col("amount")).alias("amount"),
        money_sum(F.when(F.col("status") == "pending", F.col("amount"))).alias("pending"),
        money_sum(F.when(F.col("status") == "paid", F.col("amount"))).alias("paid"))


def drop_register(drops: DataFrame, accounts: DataFrame, staff: DataFrame, show: str = "live",
                  rep_id: int | None = None, status: str | None = None) -> DataFrame:
    rows = (optional_filters(archive_scope(drops, show), rep_id=rep_id, status=status)
            .join(_names(accounts, "client_id", "client_name"), "client_id", "inner")
            .join(_names(staff, "rep_id", "rep_name"), "rep_id", "inner")
            .withColumn("next_pickup_date", F.when(F.col("status") == "picked_up", F.lit(None))
                        .otherwise(F.col("next_pickup_date")).cast("date"))
            .withColumn("item_count", F.size("items").cast("int")))
    order = _newest("scheduled_date")
    return with_position(rows, order, [
        "id", "client_name", "rep_name", "scheduled_date", "drop_date",
        "next_pickup_date", "status", "payment_collected", "item_count"])


def drop_lines(drops: DataFrame, products: DataFrame) -> DataFrame:
    items = drops.select(F.col("id").alias("drop_id"), F.explode("items").alias("it")).select(
        "drop_id", F.col("it.id").alias("item_id"), F.col("it.product_id").alias("product_id"),
        F.col("it.qty_dropped").alias("qty_dropped"), F.col("it.qty_used").alias("qty_used"),
        F.col("it.qty_returned").alias("qty_returned"))
    prod = products.select(F.col("id").alias("product_id"), "sku", F.col("name").alias("product_name"))
    return items.join(prod, "product_id", "inner").select(
        "drop_id", "item_id", "sku", "product_name", "qty_dropped", "qty_used", "qty_returned")


def feedback_register(tickets: DataFrame, accounts: DataFrame, staff: DataFrame,
                      show: str = "live", rep_id: int | None = None, status: str | None = None,
                      type: str | None = None) -> DataFrame:
    rows = (optional_filters(archive_scope(tickets, show), rep_id=rep_id, status=status, type=type)
            .join(_names(accounts, "client_id", "client_name"), "client_id", "inner")
            .join(_names(staff, "rep_id", "rep_name"), "rep_id", "inner"))
    order = _newest("created_at")
    return with_position(rows, order, [
        "id", "created_at", "client_name", "rep_name", "type", "severity", "status",
        "message"])


def client_recent_sales(invoices: DataFrame, staff: DataFrame, k: int = 10) -> DataFrame:
    """Each client's k latest invoices; Spark limits each client's rows before the shuffle."""
    rows = invoices.join(_names(staff, "rep_id", "rep_name"), "rep_id", "inner")
    w = Window.partitionBy("client_id").orderBy(F.col("sale_date").desc(), F.col("id").desc())
    return (rows.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("client_id", "rank", "id", "invoice_no", "sale_date", "total",
                    "payment_status", "rep_name"))


def _top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_sales(invoices: DataFrame, accounts: DataFrame, staff: DataFrame, k: int = 6,
                 role: str = "admin", user_id: int | None = None) -> DataFrame:
    """The latest invoices; a rep sees only their own."""
    rows = (rep_scope(invoices, role, user_id).join(_names(accounts, "client_id", "client_name"), "client_id", "inner")
            .join(_names(staff, "rep_id", "rep_name"), "rep_id", "inner"))
    return _top(rows, [F.col("sale_date").desc(), F.col("id").desc()], k).select(
        "rank", "id", "invoice_no", "sale_date", "client_name", "rep_name", "total")


def upcoming_drops(drops: DataFrame, accounts: DataFrame, staff: DataFrame, as_of: dt.date,
                   k: int = 6, role: str = "admin", user_id: int | None = None) -> DataFrame:
    """The soonest scheduled or dropped visits; a rep sees only their own."""
    rows = (rep_scope(drops, role, user_id).filter(F.col("status").isin("scheduled", "dropped")
                         & (F.col("scheduled_date") >= F.lit(as_date(as_of))))
            .join(_names(accounts, "client_id", "client_name"), "client_id", "inner")
            .join(_names(staff, "rep_id", "rep_name"), "rep_id", "inner"))
    return _top(rows, [F.col("scheduled_date").asc(), F.col("id").asc()], k).select(
        "rank", "id", "scheduled_date", "status", "client_name", "rep_name")
