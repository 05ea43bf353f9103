"""Stock levels, expiry bands and stock movements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.dates import as_date
from fieldledger.operators.ordinals import with_position
from fieldledger.operators.scope import archive_scope
from fieldledger.operators.workflows import feed


def within_days(as_of, days: int) -> Column:
    """Expiry on or before as_of + days (already expired included; null never)."""
    return F.col("expiry_date").isNotNull() & (
        F.col("expiry_date") <= F.lit(as_date(as_of) + dt.timedelta(days=days)))


def low() -> Column:
    return F.col("stock_qty") <= F.col("reorder_level")


def active(products: DataFrame) -> DataFrame:
    return products.filter(F.col("status") == "active")


def low_stock(products: DataFrame) -> DataFrame:
    return active(products).filter(low()).select(
        F.col("id").alias("product_id"), "sku", "name", "stock_qty", "reorder_level",
        (F.col("reorder_level") - F.col("stock_qty")).cast("int").alias("shortfall"))


def expiring_stock(products: DataFrame, as_of, days: int = 90) -> DataFrame:
    return active(products).filter(within_days(as_of, days)).select(
        F.col("id").alias("product_id"), "sku", "expiry_date",
        F.datediff(F.col("expiry_date"), F.lit(as_date(as_of))).cast("int").alias("days_left"),
        "stock_qty")


def inventory_counts(products: DataFrame, as_of) -> DataFrame:
    return active(products).agg(F.count(F.lit(1)).alias("active_products"),
                                F.count_if(low()).alias("low_stock"),
                                F.count_if(within_days(as_of, 90)).alias("expiring"))


def inventory_by_expiry(products: DataFrame, as_of, only: str | None = None) -> DataFrame:
    """Active products by expiry; ``only`` = 'low' or 'expiring' narrows the list."""
    rows = active(products)
    if only == "low":
        rows = rows.filter(low())
    elif only == "expiring":
        rows = rows.filter(within_days(as_of, 90))
    name = F.lower(F.col("name"))
    return with_position(
        rows, [F.col("expiry_date").asc_nulls_last(), name.asc(), F.col("id").asc()],
        [F.col("id").alias("product_id"), "name", "expiry_date", "stock_qty", low().alias("low"),
         within_days(as_of, 30).alias("within_30"), within_days(as_of, 90).alias("within_90")])


def product_catalogue(products: DataFrame, as_of, show: str = "live") -> DataFrame:
    rows = archive_scope(products, show)
    inactive_first = F.when(F.col("status") == "inactive", F.lit(0)).otherwise(F.lit(1))
    name = F.lower(F.col("name"))
    return with_position(
        rows, [inactive_first.asc(), name.asc(), F.col("id").asc()],
        [F.col("id").alias("product_id"), "sku", "name", "status", "price", "stock_qty",
         low().alias("low"), within_days(as_of, 90).alias("expiring")])


def deplete_stock(products: DataFrame, lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Stock after all units sold on lines of existing invoices, floored at 0."""
    sold = (lines.join(invoices.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
            .groupBy("product_id").agg(F.sum("qty").alias("units")))
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return (products.select(F.col("id").alias("product_id"), "stock_qty")
            .join(sold, "product_id", "left")
            .select("product_id", units.alias("units_sold"),
                    F.greatest(F.lit(0), F.col("stock_qty") - units).cast("bigint")
                    .alias("stock_qty")))


# Move kinds in their tie order at the same instant: sales before events.
SALE, RESTOCK, EDIT = "sale", "restock", "stock_edit"


def stock_moves(lines: DataFrame, invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Every stock move, also of unknown products: (product_id, source, ref_id, at, kind_order, qty)."""
    sales = (lines.join(invoices.select(F.col("id").alias("sale_id"), F.col("created_at").alias("at")),
                        "sale_id", "inner")
             .select("product_id", F.lit(SALE).alias("source"), F.col("id").alias("ref_id"), "at",
                     F.lit(0).alias("kind_order"), F.col("qty").cast("bigint").alias("qty")))
    ev = feed(events, "product.restock", "product.stock_edit")
    restocks = ev.filter((F.col("action") == "product.restock") & (F.col("qty") > 0))
    edits = ev.filter((F.col("action") == "product.stock_edit") & F.col("qty").isNotNull())
    moves = sales
    for df, source in ((restocks, RESTOCK), (edits, EDIT)):
        moves = moves.unionByName(df.select(
            F.col("entity_id").alias("product_id"), F.lit(source).alias("source"),
            F.col("seq").alias("ref_id"), F.col("ts").alias("at"), F.lit(1).alias("kind_order"),
            F.col("qty").cast("bigint").alias("qty")))
    return moves


def _compose(rows: DataFrame, part: list[str], order: list[Column]) -> DataFrame:
    """Running composition of stock moves within ``part``, in ``order``.

    Each row is a move x -> max(x + b, c) (``c`` null means no lower bound) or,
    when ``reset``, the constant c. Adds S (running sum of b), C (the running
    bound) and R (a reset has happened), so that the stock after the row is
    C when R, else max(x + S, C) for the stock x before the first row.
    """
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("S", F.sum("b").over(upto))
            .withColumn("seg", F.sum(F.col("reset").cast("int")).over(upto)))
    in_seg = Window.partitionBy(*part, "seg").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("C", F.col("S") + F.max(F.col("c") - F.col("S")).over(in_seg))
            .withColumn("R", F.col("seg") > 0))


def _apply(x: Column) -> Column:
    bound = F.greatest(x + F.col("S"), F.col("C"))
    return F.when(F.col("R"), F.col("C")).otherwise(bound)


_ORDER = ["at", "kind_order", "ref_id"]


def _as_functions(moves: DataFrame) -> DataFrame:
    """Each move as x -> max(x + b, c), or as the constant c if it is a reset, with its minute as ``chunk``."""
    return moves.select(
        "product_id", "source", "ref_id", "at", "kind_order",
        F.date_trunc("minute", F.col("at")).alias("chunk"),
        F.when(F.col("source") == SALE, -F.col("qty"))
        .when(F.col("source") == RESTOCK, F.col("qty")).otherwise(F.lit(0)).cast("bigint").alias("b"),
        F.when(F.col("source") == SALE, F.lit(0))
        .when(F.col("source") == EDIT, F.col("qty")).cast("bigint").alias("c"),
        (F.col("source") == EDIT).alias("reset"))


def _summaries(composed: DataFrame, part: list[str], order: list[str]) -> DataFrame:
    """The composition of all moves of each ``part``, as one function (b, c, reset)."""
    last = F.max_by(F.struct("S", "C", "R"), F.struct(*order))
    return composed.groupBy(*part).agg(last.alias("f")).select(
        *part, F.when(F.col("f.R"), F.lit(0)).otherwise(F.col("f.S")).alias("b"), F.col("f.C").alias("c"), F.col("f.R").alias("reset"))


def day_summaries(moves: DataFrame) -> DataFrame:
    """What a product's moves of one day do to its stock, as one function: product_id, day, b, c, reset."""
    minutes = _summaries(_compose(_as_functions(moves), ["product_id", "chunk"], [F.col(c) for c in _ORDER]),
                         ["product_id", "chunk"], _ORDER).withColumn("day", F.to_date("chunk"))
    return _summaries(_compose(minutes, ["product_id", "day"], [F.col("chunk")]), ["product_id", "day"], ["chunk"])


def stock_after_days(opening: DataFrame, days: DataFrame) -> DataFrame:
    """Stock (product_id, stock_qty) after all days, from an opening stock of the same form."""
    whole = _compose(days, ["product_id"], [F.col("day")]).groupBy("product_id").agg(F.max_by(F.struct("S", "C", "R"), "day").alias("f"))
    return whole.join(opening, "product_id").select("product_id", "f.*", "stock_qty").select(
        "product_id", _apply(F.col("stock_qty")).cast("bigint").alias("stock_qty"))


def stock_ledger(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Stock after each move: sales floor at 0, restocks add, edits set.

    Every move is a function of the stock before it, x -> max(x + b, c): a sale
    is (−qty, 0), a restock (+qty, no floor) and an edit the constant qty.
    These compose into the same form, so the ledger is a two-level scan: moves
    are composed within chunks of one product and one minute, the chunk
    summaries are composed in order per product, and each move is then
    evaluated from the stock its chunk starts with. No window holds all of a
    product's moves, so a product on a large share of all lines is spread
    over many tasks.
    """
    local = _compose(_as_functions(moves), ["product_id", "chunk"], [F.col(c) for c in _ORDER])
    opening = products.select(F.col("id").alias("product_id"),
                              F.col("stock_qty").cast("bigint").alias("opening"))
    chunks = _compose(_summaries(local, ["product_id", "chunk"], _ORDER), ["product_id"],
                      [F.col("chunk")]).join(opening, "product_id", "inner")
    after = _apply(F.col("opening"))
    chunks = chunks.select(
        "product_id", "chunk",
        F.coalesce(F.lag(after).over(Window.partitionBy("product_id").orderBy("chunk")),
                   F.col("opening")).alias("x"))
    rows = local.join(chunks, ["product_id", "chunk"], "inner")
    return rows.select("product_id", "source", "ref_id", "at", "kind_order",
                       _apply(F.col("x")).cast("bigint").alias("stock_after"))


def final_stock(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each product's stock after its last move, or the stored stock without moves."""
    last = ledger.groupBy("product_id").agg(
        F.max_by("stock_after", F.struct("at", "kind_order", "ref_id")).alias("final"))
    return (products.select(F.col("id").alias("product_id"), "stock_qty", "reorder_level", "status")
            .join(last, "product_id", "left")
            .select("product_id",
                    F.coalesce("final", F.col("stock_qty").cast("bigint")).alias("stock_qty"),
                    ((F.col("status") == "active")
                     & (F.coalesce("final", F.col("stock_qty").cast("bigint")) <= F.col("reorder_level")))
                    .alias("low")))
