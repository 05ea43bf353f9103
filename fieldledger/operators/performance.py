"""Credit standing of clients, target attainment of reps, and margins and safety of products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.dates import as_date
from fieldledger.functions.money import money_sum, total
from fieldledger.operators.scope import live

DEFAULT_CREDIT_DAYS = 30


def credit_control(accounts: DataFrame, invoices: DataFrame, as_of) -> DataFrame:
    """What every live client owes, what is overdue, and whether credit stops.

    An invoice is due after the client's credit period, or 30 days without one. Amounts
    are first summed per client and sale date, so a client with many invoices is no hot key.
    """
    owing = live(invoices).filter(F.col("total") > F.col("paid_amount"))
    days = owing.groupBy("client_id", "sale_date").agg(
        money_sum(F.col("total") - F.col("paid_amount")).alias("amount"))
    terms = live(accounts).select(
        F.col("id").alias("client_id"), "credit_limit",
        F.when(F.col("credit_period_days") > 0, F.col("credit_period_days"))
        .otherwise(DEFAULT_CREDIT_DAYS).alias("period"))
    due = F.date_add("sale_date", F.col("period"))
    late = due < F.lit(as_date(as_of))
    return (terms.join(days, "client_id", "left").groupBy("client_id", "credit_limit").agg(
        money_sum(F.col("amount")).alias("owed"), money_sum(F.when(late, F.col("amount"))).alias("overdue"),
        F.min(F.when(late, due)).alias("oldest_due_date"))
        .withColumns({"over_limit": F.col("owed") > F.col("credit_limit"), "stop_credit": F.col("overdue") > 0}))


def target_attainment(staff: DataFrame, invoices: DataFrame, year: int) -> DataFrame:
    """Every live rep's invoiced sales against the monthly target, for each month of a year."""
    sold = (live(invoices).filter(F.col("sale_date").between(F.lit(as_date(f"{year}-01-01")), F.lit(as_date(f"{year}-12-31"))))
            .groupBy("rep_id", F.month("sale_date").alias("month")).agg(money_sum(F.col("subtotal")).alias("sold")))
    reps = live(staff).filter(F.col("role") == "rep").select(
        F.col("id").alias("rep_id"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
        F.col("rep_profile.monthly_target").alias("monthly_target"))
    target = F.when(F.col("monthly_target") > 0, F.col("monthly_target"))
    # Whole tenths of a percent: twice the amount plus the target, over twice the target, rounds halves up.
    tenths = F.expr("CAST(abs(sales_total) * 100 AS DECIMAL(26,0)) * 2000 + CAST(monthly_target * 100 AS DECIMAL(16,0))")
    twice = F.expr("CAST(monthly_target * 200 AS DECIMAL(17,0))")
    share = ((tenths - tenths % twice) / twice).cast("DECIMAL(29,0)") * F.lit("0.1").cast("DECIMAL(2,1)")
    return (reps.join(sold, ["rep_id", "month"], "left")
            .withColumn("sales_total", total(F.coalesce("sold", F.lit(0))))
            .select("rep_id", "month", "sales_total", "monthly_target",
                    F.when(target.isNotNull(), F.when(F.col("sales_total") < 0, -share).otherwise(share))
                    .cast("DECIMAL(30,1)").alias("attainment_pct"),
                    (F.col("sales_total") >= target).alias("met")))


def product_margins(products: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue less commission and cost of goods of every product sold on live invoices.

    A cost of 0 means that none was entered; then cost of goods and margin are null.
    """
    sums = (lines.join(live(invoices).select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
            .groupBy("product_id").agg(F.sum("qty").alias("units"), money_sum(F.col("line_total")).alias("revenue"),
                                       money_sum(F.col("commission_amount")).alias("commission")))
    cost = F.when(F.col("cost") != 0, F.col("units").cast("DECIMAL(20,0)") * F.col("cost"))
    return (sums.join(products.select(F.col("id").alias("product_id"), "cost"), "product_id")
            .select("product_id", "units", "revenue", "commission", total(cost).alias("cost_of_goods"),
                    total(F.col("revenue") - F.col("commission") - cost).alias("margin")))


def adverse_event_products(tickets: DataFrame, invoices: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products on invoices that adverse events were reported for, with all units sold of them."""
    reports = live(tickets).filter((F.col("type") == "adverse_event") & F.col("sale_id").isNotNull()).select(
        F.col("id").alias("ticket_id"), "sale_id", "client_id", "severity", "created_at")
    known = invoices.select(F.col("id").alias("sale_id"))
    named = (lines.select("sale_id", "product_id").distinct().join(reports, "sale_id")
             .join(known, "sale_id", "left_semi").groupBy("product_id").agg(
        F.count("*").alias("reports"), F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_distinct("client_id").alias("clients"), F.max("created_at").alias("last_reported_at")))
    sold = (lines.join(live(invoices).select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
            .groupBy("product_id").agg(F.sum("qty").alias("units")))
    return (named.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
            .join(sold, "product_id", "left")
            .select("product_id", "reports", "critical", "clients", "last_reported_at",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold")))
