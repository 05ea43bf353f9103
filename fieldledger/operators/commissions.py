"""Monthly commissions: line commissions plus a tier bonus on the month's sales.

Two counting modes exist. ``documented`` counts each live invoice's subtotal
once. ``as_coded`` includes archived invoices and sums the subtotal once per
line, for reconciling with ledgers that were computed that way.

Lines are aggregated per invoice before the join, so the fact-to-fact join
sees one row per invoice on each side and the month aggregation is a small
partial-then-final aggregate per (rep, year, month).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.dates import month_bounds, ntz, parse_period
from fieldledger.functions.money import money_sum, zero_total, percent_of, total
from fieldledger.functions.text import fold_key
from fieldledger.operators.ordinals import with_position
from fieldledger.operators.scope import live, max_id

NO_TIER = "No tier"
PCT = "DECIMAL(5,2)"

STATEMENT_COLUMNS = ["rep_id", "period_year", "period_month", "sales_total", "base_total",
                     "invoice_count", "tier_label", "bonus_pct", "bonus_total", "total_commission"]


def per_invoice_lines(lines: DataFrame) -> DataFrame:
    """Line count and commission per invoice (sale_id)."""
    return lines.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_sum(F.col("commission_amount")).alias("line_commission"))


def rep_month_sales(invoices: DataFrame, lines: DataFrame, mode: str = "documented",
                    start: dt.date | None = None, stop: dt.date | None = None) -> DataFrame:
    """Per rep and calendar month of sale_date: sales_total, base_total, invoice_count.

    Only invoices with at least one line count. ``start``/``stop`` (half-open)
    restrict sale_date and reach the scan as pushed filters.
    """
    inv = invoices if mode == "as_coded" else live(invoices)
    if start is not None:
        inv = inv.filter(F.col("sale_date") >= F.lit(start))
    if stop is not None:
        inv = inv.filter(F.col("sale_date") < F.lit(stop))
    inv = inv.select("id", "rep_id", "sale_date", "subtotal")
    if start is not None or stop is not None:  # sum only the lines of these invoices
        lines = lines.join(inv.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
    joined = inv.join(per_invoice_lines(lines), F.col("id") == F.col("sale_id"), "inner")
    sales = F.col("subtotal") * F.col("line_count") if mode == "as_coded" else F.col("subtotal")
    return (joined.groupBy("rep_id",
                           F.year("sale_date").alias("period_year"),
                           F.month("sale_date").alias("period_month"))
            .agg(total(F.sum(sales)).alias("sales_total"),
                 total(F.sum("line_commission")).alias("base_total"),
                 F.count(F.lit(1)).alias("invoice_count")))


def match_tier(df: DataFrame, amount: str, tiers: DataFrame) -> DataFrame:
    """Add tier_label and bonus_pct for ``amount``: a range lookup in the tiers.

    A tier matches when min_amount ≤ amount ≤ max_amount (null max is uncapped);
    of several the largest min_amount, then the larger id, wins; none gives 0%
    and 'No tier'. The tier table is configuration that does not grow with the data,
    so it is written into the plan as a literal array: each row picks its tier with
    an array filter, with no join and no shuffle.
    """
    bands = tiers.select("min_amount", "id", "max_amount", "label", "bonus_pct").collect()
    amt = F.col(amount)
    if bands:
        literal = F.array(*[F.struct(
            F.lit(b["min_amount"]).cast("DECIMAL(14,2)").alias("min_amount"),
            F.lit(b["id"]).cast("bigint").alias("id"),
            F.lit(b["max_amount"]).cast("DECIMAL(14,2)").alias("max_amount"),
            F.lit(b["label"]).cast("string").alias("label"),
            F.lit(b["bonus_pct"]).cast(PCT).alias("bonus_pct")) for b in bands])
        best = F.array_max(F.filter(literal, lambda t: (t["min_amount"] <= amt) &
                                    (t["max_amount"].isNull() | (amt <= t["max_amount"]))))
    else:
        best = F.lit(None).cast("struct<min_amount: decimal(14,2), id: bigint, "
                                "max_amount: decimal(14,2), label: string, bonus_pct: decimal(5,2)>")
    return (df.withColumn("__best", best)
            .withColumn("tier_label", F.coalesce(F.col("__best.label"), F.lit(NO_TIER)))
            .withColumn("bonus_pct", F.coalesce(F.col("__best.bonus_pct"),
                                                F.lit(Decimal("0.00"))).cast(PCT))
            .drop("__best"))


def apply_bonus(df: DataFrame) -> DataFrame:
    """bonus_total = r2(sales_total × bonus_pct/100) on the whole amount; plus base."""
    return (df.withColumn("bonus_total", percent_of(F.col("sales_total"), F.col("bonus_pct")))
            .withColumn("total_commission",
                        total(F.col("base_total") + F.col("bonus_total"))))


def commission_statement(invoices: DataFrame, lines: DataFrame, tiers: DataFrame,
                         mode: str = "documented") -> DataFrame:
    """Every rep's commission for every month with sales."""
    months = rep_month_sales(invoices, lines, mode)
    return apply_bonus(match_tier(months, "sales_total", tiers)).select(*STATEMENT_COLUMNS)


def ledger_status(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """The ledger row of each rep for one month (the lowest id if a key repeats)."""
    return (ledger.filter((F.col("period_year") == year) & (F.col("period_month") == month))
            .groupBy(F.col("rep_id").alias("l_rep"))
            .agg(F.min(F.struct("id", "status")).alias("__l"))
            .select("l_rep", F.col("__l.id").alias("ledger_id"),
                    F.col("__l.status").alias("ledger_status")))


def live_reps(staff: DataFrame) -> DataFrame:
    return live(staff).filter(F.col("role") == "rep").select(
        F.col("id").alias("rep_id"), F.col("name").alias("rep_name"))


def commission_board(staff: DataFrame, invoices: DataFrame, lines: DataFrame,
                     tiers: DataFrame, ledger: DataFrame | None, period: str) -> DataFrame:
    """Every live rep for one month, zero-filled, tier matched after filling."""
    year, month = parse_period(period)
    start, stop = month_bounds(year, month)
    sales = rep_month_sales(invoices, lines, "documented", start, stop).drop(
        "period_year", "period_month").withColumnRenamed("rep_id", "s_rep")
    board = (live_reps(staff).join(sales, F.col("rep_id") == F.col("s_rep"), "left")
             .select("rep_id", "rep_name",
                     F.coalesce("sales_total", zero_total()).alias("sales_total"),
                     F.coalesce("base_total", zero_total()).alias("base_total"),
                     F.coalesce("invoice_count", F.lit(0).cast("bigint")).alias("invoice_count")))
    board = apply_bonus(match_tier(board, "sales_total", tiers))
    if ledger is not None:
        board = (board.join(ledger_status(ledger, year, month),
                            F.col("rep_id") == F.col("l_rep"), "left")
                 .withColumn("ledger_id", F.coalesce("ledger_id", F.lit(0).cast("bigint")))
                 .withColumn("status", F.coalesce("ledger_status", F.lit("live"))))
    else:
        board = (board.withColumn("ledger_id", F.lit(0).cast("bigint"))
                 .withColumn("status", F.lit("live")))
    return board.select("rep_id", "rep_name", "sales_total", "base_total", "invoice_count",
                        "tier_label", "bonus_pct", "bonus_total", "total_commission",
                        "ledger_id", "status")


LEADERBOARD_COLUMNS = ("rep_name", "sales_total", "base_total", "bonus_total",
                       "total_commission", "invoice_count")


def commission_leaderboard(board: DataFrame, by: str = "rep_name",
                           direction: str = "desc") -> DataFrame:
    """Rank the board by one allowed column; anything else means rep name.

    The board has one row per rep, so a single ordered window over it is small.
    """
    by = by if by in LEADERBOARD_COLUMNS else "rep_name"
    key: Column = F.lower("rep_name") if by == "rep_name" else F.col(by)
    key = key.desc() if str(direction).lower() == "desc" else key.asc()
    order = [key, fold_key(F.col("rep_name")).asc(), F.col("rep_id").asc()]
    ranked = with_position(board, order, ["rep_id", "rep_name", "sales_total", "invoice_count",
                                          "total_commission", "status"], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def commission_totals(board: DataFrame) -> DataFrame:
    """Grand totals across the board; zeros when it is empty."""
    return board.agg(F.count(F.lit(1)).alias("rep_count"),
                     money_sum(F.col("sales_total")).alias("sales_total"),
                     money_sum(F.col("base_total")).alias("base_total"),
                     money_sum(F.col("bonus_total")).alias("bonus_total"),
                     money_sum(F.col("total_commission")).alias("total_commission"))


def tier_schedule(tiers: DataFrame) -> DataFrame:
    """Tiers by minimum amount with uncapped, overlap and gap flags."""
    w = Window.orderBy(F.col("min_amount").asc(), F.col("id").asc())
    nxt = F.lead("min_amount").over(w)
    cent = F.lit(Decimal("0.01"))
    return tiers.select(
        F.row_number().over(w).cast("int").alias("position"),
        "id", "label", "min_amount", "max_amount", "bonus_pct",
        F.col("max_amount").isNull().alias("uncapped"),
        F.coalesce(nxt.isNotNull() & (F.col("max_amount").isNull() | (nxt <= F.col("max_amount"))),
                   F.lit(False)).alias("overlaps_next"),
        F.coalesce(nxt.isNotNull() & F.col("max_amount").isNotNull()
                   & (nxt > F.col("max_amount") + cent), F.lit(False)).alias("gap_to_next"))


LEDGER_COLUMNS = ["id", "rep_id", "period_year", "period_month", "sales_total", "base_total",
                  "bonus_pct", "bonus_total", "total_commission", "status", "generated_at",
                  "approved_at", "approved_by", "paid_at", "notes"]


def snapshot_commissions(ledger: DataFrame, board: DataFrame, period: str,
                         now: dt.datetime) -> DataFrame:
    """Upsert the board into the ledger on (rep, year, month).

    Existing rows take the new amounts and generated_at and keep their id,
    status, approval stamps and notes. New rows are pending with ids above
    every existing id, numbered by rep id.
    """
    year, month = parse_period(period)
    amounts = ["sales_total", "base_total", "bonus_pct", "bonus_total", "total_commission"]
    b = board.select(F.col("rep_id").alias("b_rep"), *[F.col(c).alias(f"b_{c}") for c in amounts])
    current = ledger.select(*LEDGER_COLUMNS)
    is_period = (F.col("period_year") == year) & (F.col("period_month") == month)
    merged = current.join(b, is_period & (F.col("rep_id") == F.col("b_rep")), "left")
    updated = merged.select(
        "id", "rep_id", "period_year", "period_month",
        *[F.when(F.col("b_rep").isNotNull(), F.col(f"b_{c}")).otherwise(F.col(c))
          .cast(PCT if c == "bonus_pct" else "DECIMAL(24,2)").alias(c) for c in amounts],
        "status",
        F.when(F.col("b_rep").isNotNull(), ntz(now)).otherwise(F.col("generated_at"))
        .alias("generated_at"),
        "approved_at", "approved_by", "paid_at", "notes")
    existing = current.filter(is_period).select(F.col("rep_id").alias("e_rep"))
    fresh = b.join(existing, F.col("b_rep") == F.col("e_rep"), "left_anti")
    top = max_id(current)
    new_rows = with_position(fresh, [F.col("b_rep").asc()], name="ordinal").select(
        (F.lit(top) + F.col("ordinal")).cast("bigint").alias("id"),
        F.col("b_rep").alias("rep_id"),
        F.lit(year).cast("int").alias("period_year"),
        F.lit(month).cast("int").alias("period_month"),
        *[F.col(f"b_{c}").cast("DECIMAL(24,2)" if c != "bonus_pct" else PCT).alias(c)
          for c in amounts],
        F.lit("pending").alias("status"),
        ntz(now).alias("generated_at"),
        F.lit(None).cast("timestamp_ntz").alias("approved_at"),
        F.lit(None).cast("bigint").alias("approved_by"),
        F.lit(None).cast("timestamp_ntz").alias("paid_at"),
        F.lit(None).cast("string").alias("notes"))
    return updated.unionByName(new_rows)


def refresh_ledger(ledger: DataFrame, statement: DataFrame, now: dt.datetime) -> DataFrame:
    """The ledger with the amounts of a statement over all months.

    Rows keep their id, status, stamps and notes; a month that has no commission any more is 0. New
    rows are pending, with ids above every existing id, by month and rep.
    """
    amounts = ["sales_total", "base_total", "bonus_pct", "bonus_total", "total_commission"]
    key = ["rep_id", "period_year", "period_month"]
    fresh = statement.select(*key, F.struct(*amounts).alias("now"))
    joined = ledger.join(fresh, key, "left")
    kept = joined.withColumns({c: F.coalesce(f"now.{c}", F.lit(0)) for c in amounts} | {"generated_at": ntz(now)})
    added = with_position(fresh.join(ledger, key, "left_anti"), [F.col(c) for c in (*key[1:], key[0])], name="ordinal")
    added = added.select((F.lit(max_id(ledger)) + F.col("ordinal")).alias("id"), *key, "now.*",
                         F.lit("pending").alias("status"), ntz(now).alias("generated_at"))
    return kept.select(*ledger.columns).unionByName(added, allowMissingColumns=True)
