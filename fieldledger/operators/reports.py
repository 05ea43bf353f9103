"""Period reports: sales, sample conversions, feedback, expenses and dashboards.

Every report is one declarative plan. Facts are filtered on bare columns (the
filters reach the Parquet scan), aggregated to the report's grain, and only
then joined to dimensions for names, so each join sees pre-aggregated rows.
Grand totals are global aggregates that are 0, not missing, on empty input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.dates import (as_date, elapsed_hours, in_dates, in_days, month_bounds,
                                         month_bucket, month_label, week_bucket, week_label)
from fieldledger.functions.money import money_sum, rate_pct, total, zero_total
from fieldledger.functions.text import fold_key
from fieldledger.operators.scope import live, rep_scope, side_by_side

UNASSIGNED = "Unassigned"
FEEDBACK_STATUSES = ("open", "in_progress", "resolved", "closed")
FEEDBACK_SEVERITIES = ("low", "medium", "high", "critical")
RESOLVED = ("resolved", "closed")
CONVERTING_STATUSES = ("partial", "paid")


def _staff_names(staff: DataFrame, key: str = "rep_id", name: str = "rep_name") -> DataFrame:
    return staff.select(F.col("id").alias(key), F.col("name").alias(name))


def period_invoices(invoices: DataFrame, start, end) -> DataFrame:
    return live(invoices).filter(in_dates(F.col("sale_date"), start, end))


def records(rows: DataFrame, condition: Column | None = None) -> Column:
    """Number of records; a row of daily sums stands for as many as its column ``records`` says."""
    n = F.col("records") if "records" in rows.columns else F.lit(1)
    counted = F.sum(n if condition is None else F.when(condition, n))
    return F.coalesce(counted, F.lit(0)).cast("bigint")


def zero_count() -> Column:
    return F.lit(0).cast("bigint")


# -- sales -----------------------------------------------------------------------

def sales_by_rep(invoices: DataFrame, staff: DataFrame, start, end) -> DataFrame:
    per = period_invoices(invoices, start, end).groupBy("rep_id").agg(
        records(invoices).alias("invoices"), money_sum(F.col("subtotal")).alias("subtotal"),
        money_sum(F.col("total")).alias("total"), money_sum(F.col("paid_amount")).alias("paid"))
    return per.join(_staff_names(staff), "rep_id", "inner").select(
        "rep_id", "rep_name", "invoices", "subtotal", "total", "paid")


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows under ``order`` with a 1-based rank (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(lines: DataFrame, invoices: DataFrame, products: DataFrame, start, end,
                 k: int = 25) -> DataFrame:
    sales = period_invoices(invoices, start, end).select(F.col("id").alias("inv_id"))
    counted = lines.join(sales, F.col("sale_id") == F.col("inv_id"), "left_semi")
    return best_products(counted, products, k)


def best_products(lines: DataFrame, products: DataFrame, k: int = 25) -> DataFrame:
    """The k products with the largest revenue in ``lines``."""
    per = lines.groupBy("product_id").agg(
        F.sum("qty").cast("bigint").alias("units"), money_sum(F.col("line_total")).alias("revenue"))
    named = per.join(products.select(F.col("id").alias("product_id"), "sku", "name"),
                     "product_id", "inner")
    ranked = _ranked(named, [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return ranked.select("rank", "product_id", "sku", "name", "units", "revenue")


def top_clients(invoices: DataFrame, accounts: DataFrame, start, end, k: int = 25) -> DataFrame:
    per = period_invoices(invoices, start, end).groupBy("client_id").agg(
        records(invoices).alias("invoices"), money_sum(F.col("total")).alias("total"),
        money_sum(F.col("paid_amount")).alias("paid"),
        money_sum(F.col("total") - F.col("paid_amount")).alias("balance"))
    named = per.join(accounts.select(F.col("id").alias("client_id"), "name", "kyc_status"),
                     "client_id", "inner")
    ranked = _ranked(named, [F.col("total").desc(), F.col("client_id").asc()], k)
    return ranked.select("rank", "client_id", "name", "kyc_status", "invoices", "total", "paid",
                         "balance")


def region_key(region: Column) -> Column:
    """Grouping key of a free-text region; null for missing or blank."""
    trimmed = F.rtrim(region)
    return F.when(region.isNull() | (trimmed == ""), F.lit(None)).otherwise(F.lower(trimmed))


def sales_by_region(invoices: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    per_client = period_invoices(invoices, start, end).groupBy("client_id").agg(
        records(invoices).alias("n"), total(F.sum("total")).alias("t"))
    acc = accounts.select(F.col("id").alias("client_id"), "region")
    j = per_client.join(acc, "client_id", "inner").withColumn("__k", region_key(F.col("region")))
    grouped = j.groupBy("__k").agg(
        F.min(F.when(F.col("__k").isNotNull(), F.col("region"))).alias("label"),
        F.sum("n").cast("bigint").alias("invoices"), money_sum(F.col("t")).alias("total"))
    return grouped.select(F.coalesce("label", F.lit(UNASSIGNED)).alias("region"),
                          "invoices", "total")


def sales_trend_monthly(invoices: DataFrame, start, end) -> DataFrame:
    inv = period_invoices(invoices, start, end)
    return inv.groupBy(month_bucket(F.col("sale_date")).alias("bucket")).agg(
        F.first(month_label(F.col("sale_date"))).alias("label"),
        records(invoices).alias("invoices"), money_sum(F.col("total")).alias("total"),
        money_sum(F.col("paid_amount")).alias("paid"))


def sales_trend_weekly(invoices: DataFrame, start, end) -> DataFrame:
    inv = period_invoices(invoices, start, end)
    return inv.groupBy(week_bucket(F.col("sale_date")).alias("bucket")).agg(
        F.first(week_label(F.col("sale_date"))).alias("label"),
        records(invoices).alias("invoices"), money_sum(F.col("total")).alias("total"),
        money_sum(F.col("paid_amount")).alias("paid"))


def trend_series(trend: DataFrame) -> DataFrame:
    """One row of chart series in bucket order; the trend has one row per month."""
    pts = F.sort_array(F.collect_list(F.struct("bucket", "label", "total", "paid")))
    return (trend.agg(pts.alias("p"))
            .select(F.transform("p", lambda x: x["label"]).alias("labels"),
                    F.transform("p", lambda x: x["total"]).alias("invoiced"),
                    F.transform("p", lambda x: x["paid"]).alias("collected")))


# -- sample conversions ----------------------------------------------------------

# Days whose sales share one row, as bits of a 64-bit number.
DAY_BLOCK = 31

def drop_conversions(drops: DataFrame, invoices: DataFrame, staff: DataFrame, start, end,
                     days: int = 30) -> DataFrame:
    """Whether each drop in range converted: cash, or a paying sale within ``days``.

    Sale days are kept as one bit each in blocks of ``DAY_BLOCK`` days, one row per client
    and block. A drop meets only the blocks its days touch (two, for 30 days), so a client with
    many sales or drops never produces all drop × sale pairs.
    """
    scope = (live(drops).filter(in_dates(F.col("drop_date"), start, end))
             .join(staff.select(F.col("id").alias("rep_id")), "rep_id", "left_semi")
             .select(F.col("id").alias("drop_id"), "client_id", "rep_id", "drop_date",
                     F.col("payment_collected").alias("cash")))
    last_day = as_date(end) + dt.timedelta(days=days) if end is not None else None
    sale_day = F.unix_date("sale_date")
    sale_days = (live(invoices).filter(F.col("payment_status").isin(*CONVERTING_STATUSES))
                 .filter(in_dates(F.col("sale_date"), start, last_day))
                 .groupBy(F.col("client_id").alias("s_client"), F.floor(sale_day / DAY_BLOCK).alias("s_block"))
                 .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(sale_day, F.lit(DAY_BLOCK)))).alias("s_days")))
    first = F.unix_date("drop_date")
    cand = scope.select("drop_id", "client_id", first.alias("first"), F.explode(F.sequence(
        F.floor(first / DAY_BLOCK), F.floor((first + days) / DAY_BLOCK))).alias("block"))
    # The drop's days inside the block, from bit ``low`` to bit ``high``.
    low = F.greatest(F.col("first") - F.col("block") * DAY_BLOCK, F.lit(0)).cast("int")
    high = F.least(F.col("first") + days - F.col("block") * DAY_BLOCK, F.lit(DAY_BLOCK - 1)).cast("int")
    one = F.lit(1).cast("bigint")
    wanted = F.call_function("shiftleft", one, high + 1) - F.call_function("shiftleft", one, low)
    hits = (cand.withColumn("wanted", wanted)
            .join(sale_days, (F.col("client_id") == F.col("s_client")) & (F.col("block") == F.col("s_block"))
                  & (F.col("wanted").bitwiseAND(F.col("s_days")) != 0), "left_semi")
            .select(F.col("drop_id").alias("hit_id")).distinct())
    return (scope.join(hits, F.col("drop_id") == F.col("hit_id"), "left")
            .select("drop_id", "client_id", "rep_id", "drop_date",
                    ((F.col("cash") > 0) | F.col("hit_id").isNotNull()).alias("converted"),
                    "cash"))


def _conversion_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("drops"), F.count_if("converted").alias("converted"),
            money_sum(F.col("cash")).alias("cash")]


def conversion_summary(conversions: DataFrame) -> DataFrame:
    return conversions.agg(*_conversion_aggs()).select(
        "drops", "converted", rate_pct(F.col("converted"), F.col("drops")).alias("rate"), "cash")


def conversion_by_rep(conversions: DataFrame, staff: DataFrame) -> DataFrame:
    per = conversions.groupBy("rep_id").agg(*_conversion_aggs())
    return per.join(_staff_names(staff), "rep_id", "inner").select(
        "rep_id", "rep_name", "drops", "converted",
        rate_pct(F.col("converted"), F.col("drops")).alias("rate"), "cash")


# -- feedback --------------------------------------------------------------------

def period_tickets(tickets: DataFrame, start, end) -> DataFrame:
    return live(tickets).filter(in_days(F.col("created_at"), start, end))


def _value_counts(df: DataFrame, column: str, values: tuple[str, ...], out: str) -> DataFrame:
    """One row per listed value with its count, 0 when absent."""
    counts = df.agg(*[F.count_if(F.col(column) == v).alias(f"__{i}") for i, v in enumerate(values)])
    rows = F.array(*[F.struct(F.lit(v).alias(column), F.col(f"__{i}").alias(out))
                     for i, v in enumerate(values)])
    return counts.select(F.inline(rows))


def feedback_by_status(tickets: DataFrame, start, end) -> DataFrame:
    return _value_counts(period_tickets(tickets, start, end), "status", FEEDBACK_STATUSES, "tickets")


def feedback_by_severity(tickets: DataFrame, start, end) -> DataFrame:
    return _value_counts(period_tickets(tickets, start, end), "severity", FEEDBACK_SEVERITIES,
                         "tickets")


def feedback_resolution(tickets: DataFrame, staff: DataFrame, start, end) -> DataFrame:
    done = F.col("status").isin(*RESOLVED)
    per = period_tickets(tickets, start, end).groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(done).alias("resolved"),
        F.avg(F.when(done, elapsed_hours(F.col("created_at"), F.col("updated_at"))))
        .cast("double").alias("avg_hours"))
    return per.join(_staff_names(staff), "rep_id", "inner").select(
        "rep_id", "rep_name", "tickets", "resolved", "avg_hours")


# -- expenses --------------------------------------------------------------------

def period_claims(claims: DataFrame, start, end) -> DataFrame:
    return live(claims).filter(in_dates(F.col("spent_on"), start, end))


def expenses_by_category(claims: DataFrame, start, end) -> DataFrame:
    ok = period_claims(claims, start, end).filter(F.col("status").isin("approved", "paid"))
    return (ok.groupBy(fold_key(F.col("category")).alias("__k"))
            .agg(F.min("category").alias("category"), records(claims).alias("claims"),
                 money_sum(F.col("amount")).alias("amount"))
            .select("category", "claims", "amount"))


def _status_sum(status: str) -> Column:
    return money_sum(F.when(F.col("status") == status, F.col("amount")))


def expenses_by_rep(claims: DataFrame, staff: DataFrame, start, end) -> DataFrame:
    per = period_claims(claims, start, end).groupBy("rep_id").agg(
        records(claims).alias("claims"), money_sum(F.col("amount")).alias("amount"),
        records(claims, F.col("status") == "pending").alias("pending_claims"),
        _status_sum("pending").alias("pending_amount"), _status_sum("paid").alias("paid_amount"))
    return per.join(_staff_names(staff), "rep_id", "inner").select(
        "rep_id", "rep_name", "claims", "amount", "pending_claims", "pending_amount", "paid_amount")


def expense_status_totals(claims: DataFrame, start, end) -> DataFrame:
    return period_claims(claims, start, end).agg(
        *[_status_sum(s).alias(s) for s in ("pending", "approved", "paid", "rejected")])


def period_totals(invoices: DataFrame, claims: DataFrame, staff: DataFrame, start, end) -> DataFrame:
    reps = staff.select(F.col("id").alias("rep_id"))
    sales = period_invoices(invoices, start, end).join(reps, "rep_id", "left_semi").agg(
        money_sum(F.col("total")).alias("invoiced"), money_sum(F.col("paid_amount")).alias("collected"))
    spent = period_claims(claims, start, end).join(reps, "rep_id", "left_semi").agg(
        money_sum(F.col("amount")).alias("expensed"))
    return side_by_side(sales, spent)


# -- dashboards ------------------------------------------------------------------

def open_receivables(invoices: DataFrame, role: str = "admin",
                     user_id: int | None = None) -> DataFrame:
    return rep_scope(invoices, role, user_id).filter(F.col("payment_status") != "paid").agg(
        F.count(F.lit(1)).alias("invoices"),
        money_sum(F.col("total") - F.col("paid_amount")).alias("outstanding"))


def expiring_by(as_of, days: int = 90) -> Column:
    return F.col("expiry_date").isNotNull() & (
        F.col("expiry_date") <= F.lit(as_date(as_of) + dt.timedelta(days=days)))


def is_low() -> Column:
    return F.col("stock_qty") <= F.col("reorder_level")


def dashboard_kpis(invoices: DataFrame, tickets: DataFrame, products: DataFrame,
                   accounts: DataFrame, as_of, role: str = "admin",
                   user_id: int | None = None) -> DataFrame:
    """Dashboard figures; a rep's scope limits all but the product counts to their rows."""
    d = as_date(as_of)
    invoices = rep_scope(invoices, role, user_id)
    tickets = rep_scope(tickets, role, user_id)
    accounts = rep_scope(accounts, role, user_id)
    start, stop = month_bounds(d.year, d.month)
    in_month = (F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(stop))
    unpaid = F.col("payment_status") != "paid"
    sales = invoices.agg(
        F.count_if(in_month).alias("month_sales"),
        money_sum(F.when(in_month, F.col("total"))).alias("month_total"),
        F.count_if(unpaid).alias("open_invoices"),
        money_sum(F.when(unpaid, F.col("total") - F.col("paid_amount"))).alias("outstanding"))
    open_t = tickets.agg(F.count_if(F.col("status").isin("open", "in_progress")).alias("open_tickets"))
    active = F.col("status") == "active"
    stock = products.agg(F.count_if(active & expiring_by(d)).alias("expiring"),
                         F.count_if(active & is_low()).alias("low_stock"))
    kyc = accounts.agg(F.count_if(F.col("kyc_status") == "pending").alias("pending_kyc"))
    return side_by_side(sales, open_t, stock, kyc)


def rep_period_scorecard(staff: DataFrame, invoices: DataFrame, drops: DataFrame,
                         tickets: DataFrame, claims: DataFrame, start, end) -> DataFrame:
    reps = live(staff).filter(F.col("role") == "rep").select(F.col("id").alias("rep_id"))
    sales = period_invoices(invoices, start, end).groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("invoices"), money_sum(F.col("total")).alias("invoiced"),
        money_sum(F.col("paid_amount")).alias("collected"))
    conv = drop_conversions(drops, invoices, staff, start, end).groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("drops"), F.count_if("converted").alias("converted"))
    fb = period_tickets(tickets, start, end).groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("status").isin(*RESOLVED))
        .alias("resolved"))
    ex = period_claims(claims, start, end).groupBy("rep_id").agg(
        money_sum(F.col("amount")).alias("expensed"))
    out = reps
    for part in (sales, conv, fb, ex):
        out = out.join(part, "rep_id", "left")
    counts = {"invoices", "drops", "converted", "tickets", "resolved"}
    columns = ["invoices", "invoiced", "collected", "drops", "converted", "tickets", "resolved",
               "expensed"]
    return out.select("rep_id", *[
        F.coalesce(c, zero_count() if c in counts else zero_total()).alias(c) for c in columns])


def client_activity_summary(accounts: DataFrame, invoices: DataFrame, drops: DataFrame,
                            tickets: DataFrame) -> DataFrame:
    clients = live(accounts).select(F.col("id").alias("client_id"))
    sales = live(invoices).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("invoices"), money_sum(F.col("total")).alias("invoiced"),
        money_sum(F.col("total") - F.col("paid_amount")).alias("balance"),
        F.max("sale_date").alias("last_sale_date"))
    dr = live(drops).groupBy("client_id").agg(F.count(F.lit(1)).alias("drops"))
    op = (live(tickets).filter(F.col("status").isin("open", "in_progress"))
          .groupBy("client_id").agg(F.count(F.lit(1)).alias("open_tickets")))
    out = clients.join(sales, "client_id", "left").join(dr, "client_id", "left") \
        .join(op, "client_id", "left")
    return out.select("client_id", F.coalesce("invoices", zero_count()).alias("invoices"),
                      F.coalesce("invoiced", zero_total()).alias("invoiced"),
                      F.coalesce("balance", zero_total()).alias("balance"),
                      "last_sale_date",
                      F.coalesce("drops", zero_count()).alias("drops"),
                      F.coalesce("open_tickets", zero_count()).alias("open_tickets"))


# Sketch size of the distinct-count estimate: 2^16 buckets give a relative
# standard error near 0.4%, so a 2% error bound is about five standard errors.
# Small cardinalities are counted exactly by the sketch.
SKETCH_LG_K = 16


def active_clients_monthly_approx(invoices: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buying clients per month, from one HLL sketch per month.

    The sketches are built per partition and merged, so no client list is
    ever gathered in one place, and a hot client costs nothing extra.
    """
    return live(invoices).groupBy(month_bucket(F.col("sale_date")).alias("bucket")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_k)).cast("double")
        .alias("active_clients"))
