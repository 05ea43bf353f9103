"""Keeping product stock and the low-stock flag current from streams of moves.

Sales (invoice lines, timed by their invoice's creation), restocks and
absolute stock edits arrive as three streams; products are static. A sale
becomes a move once both its line and its invoice have arrived. What a product's moves of one day
do to its stock is stored as one function; a micro-batch works these out anew for the days that its
moves fall on, and composes the days of those products in order, from their opening stock. A
late move therefore costs its own day, however long the product's history. Moves ordered before the last
one already applied to their product are also listed in the ``late`` table.

All state but the stock itself is stored by a hash of the invoice or product id, and a micro-batch
reads only the parts it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger.operators.inventory import day_summaries, stock_after_days
from fieldledger.streaming.state import EpochTables, PartedTable, read_feed


def _schema(fields: list[tuple[str, str]]) -> StructType:
    return StructType.fromJson({"type": "struct", "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in fields]})


INVOICES = _schema([("id", "long"), ("created_at", "timestamp_ntz")])
LINES = _schema([("id", "long"), ("sale_id", "long"), ("product_id", "long"), ("qty", "integer")])
EVENTS = _schema([("seq", "long"), ("ts", "timestamp_ntz"), ("action", "string"),
                  ("entity_id", "long"), ("qty", "integer")])
STOCK = _schema([("product_id", "long"), ("stock_qty", "long"), ("last_at", "timestamp_ntz"),
                 ("last_kind", "integer"), ("last_ref", "long")])
MOVES = _schema([("product_id", "long"), ("source", "string"), ("ref_id", "long"),
                 ("at", "timestamp_ntz"), ("kind_order", "integer"), ("qty", "long")])
# A day is written again when moves are added to it; the row of the latest epoch counts.
DAYS = _schema([("product_id", "long"), ("day", "date"), ("b", "long"), ("c", "long"), ("reset", "boolean"), ("written", "long")])


class StockUpdater:
    def __init__(self, root: str, products: DataFrame):
        self.root = root
        self.products = products
        self.invoices = PartedTable(root, "invoices", INVOICES, "id")
        self.lines = PartedTable(root, "lines", LINES, "sale_id")
        self.events = PartedTable(root, "events", EVENTS, "entity_id")
        self.moves = PartedTable(root, "moves", MOVES, "product_id")
        self.days = PartedTable(root, "days", DAYS, "product_id")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        st = EpochTables(spark, self.root)
        known = self.products.select(F.col("id").alias("product_id"))
        b_inv = batch.filter(F.col("kind") == "invoice").select(*INVOICES.fieldNames()) \
            .dropDuplicates(["id"])
        b_lin = batch.filter(F.col("kind") == "line").select(*LINES.fieldNames()) \
            .dropDuplicates(["id"])
        b_ev = batch.filter(F.col("kind") == "event").select(*EVENTS.fieldNames()) \
            .dropDuplicates(["seq"])
        parts = self.invoices.parts_of(b_inv.select("id").union(b_lin.select("sale_id")))
        inv_state = self.invoices.before(spark, epoch, parts)
        lin_state = self.lines.before(spark, epoch, parts)
        ev_state = self.events.before(spark, epoch, self.events.parts_of(b_ev))
        new_inv = self.invoices.write(b_inv.join(inv_state.select("id"), "id", "left_anti"), epoch)
        new_lin = self.lines.write(b_lin.join(lin_state.select("id"), "id", "left_anti"), epoch)
        new_ev = self.events.write(b_ev.join(ev_state.select("seq"), "seq", "left_anti"), epoch)

        all_inv = inv_state.unionByName(new_inv).select(F.col("id").alias("sale_id"), "created_at")
        sales = new_lin.join(all_inv, "sale_id", "inner").unionByName(
            lin_state.join(new_inv.select(F.col("id").alias("sale_id"), "created_at"),
                           "sale_id", "inner"))
        sale_moves = sales.select("product_id", F.lit("sale").alias("source"),
                                  F.col("id").alias("ref_id"), F.col("created_at").alias("at"),
                                  F.lit(0).alias("kind_order"), F.col("qty").cast("bigint").alias("qty"))
        restocks = new_ev.filter((F.col("action") == "product.restock") & (F.col("qty") > 0))
        edits = new_ev.filter((F.col("action") == "product.stock_edit") & F.col("qty").isNotNull())
        moves = sale_moves
        for df, source in ((restocks, "restock"), (edits, "stock_edit")):
            moves = moves.unionByName(df.select(
                F.col("entity_id").alias("product_id"), F.lit(source).alias("source"),
                F.col("seq").alias("ref_id"), F.col("ts").alias("at"), F.lit(1).alias("kind_order"),
                F.col("qty").cast("bigint").alias("qty")))
        moves = moves.join(known, "product_id", "left_semi")

        prev = st.latest("stock", STOCK, below=epoch)
        if prev is None:
            prev = self.products.select(
                F.col("id").alias("product_id"), F.col("stock_qty").cast("bigint").alias("stock_qty"),
                F.lit(None).cast("timestamp_ntz").alias("last_at"),
                F.lit(None).cast("int").alias("last_kind"), F.lit(None).cast("bigint").alias("last_ref"))
        key = F.struct("at", "kind_order", "ref_id")
        last = F.struct(F.col("last_at").alias("at"), F.col("last_kind").alias("kind_order"),
                        F.col("last_ref").alias("ref_id"))
        judged = moves.join(prev.select("product_id", "last_at", "last_kind", "last_ref"),
                            "product_id", "left") \
            .withColumn("on_time", F.col("last_at").isNull() | (key > last))
        st.write("late", judged.filter(~F.col("on_time")).select(*MOVES.fieldNames()), epoch)
        new = self.moves.write(judged.select(*MOVES.fieldNames()), epoch)
        parts = self.moves.parts_of(new)
        touched = new.select("product_id", F.to_date("at").alias("day")).distinct()
        redone = new.unionByName(self.moves.before(spark, epoch, parts).withColumn("day", F.to_date("at"))
                                 .join(touched, ["product_id", "day"], "left_semi").drop("day"))
        earlier = self.days.before(spark, epoch, parts)
        days = self.days.write(day_summaries(redone).withColumn("written", F.lit(epoch).cast("bigint")), epoch)
        every = (days.unionByName(earlier.join(touched.select("product_id").distinct(), "product_id", "left_semi"))
                 .groupBy("product_id", "day").agg(F.max_by(F.struct("b", "c", "reset"), "written").alias("f"))
                 .select("product_id", "day", "f.*"))
        opening = self.products.select(F.col("id").alias("product_id"), F.col("stock_qty").cast("bigint").alias("stock_qty"))
        now = stock_after_days(opening, every).withColumnRenamed("stock_qty", "now")
        newest = new.groupBy("product_id").agg(F.max(key).alias("newest"))
        ends = F.greatest("newest", F.when(F.col("last_at").isNotNull(), last))
        stock = (prev.join(now, "product_id", "left").join(newest, "product_id", "left").withColumn("end", ends)
                 .select("product_id", F.coalesce("now", "stock_qty").alias("stock_qty"), F.col("end.at").alias("last_at"),
                         F.col("end.kind_order").alias("last_kind"), F.col("end.ref_id").alias("last_ref")))
        st.write("stock", stock, epoch)


def run_stock_stream(spark: SparkSession, lines_path: str, invoices_path: str, events_path: str,
                     products: DataFrame, root: str, files_per_trigger: int | None = None) -> None:
    inv = read_feed(spark, invoices_path, "invoices", files_per_trigger).select(
        F.lit("invoice").alias("kind"), *INVOICES.fieldNames())
    lines = read_feed(spark, lines_path, "invoice_lines", files_per_trigger).select(
        F.lit("line").alias("kind"), *LINES.fieldNames())
    events = (read_feed(spark, events_path, "change_events", files_per_trigger)
              .filter(F.col("action").isin("product.restock", "product.stock_edit"))
              .select(F.lit("event").alias("kind"), *EVENTS.fieldNames()))
    feed = inv.unionByName(lines, allowMissingColumns=True).unionByName(
        events, allowMissingColumns=True)
    query = (feed.writeStream.foreachBatch(StockUpdater(root, products))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_stock(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """One row per product: current stock and the low-stock flag."""
    latest = EpochTables(spark, root).latest("stock", STOCK)
    prod = products.select(F.col("id").alias("product_id"), "status", "reorder_level",
                           F.col("stock_qty").cast("bigint").alias("stored"))
    cur = prod if latest is None else prod.join(latest, "product_id", "left")
    qty = F.coalesce(F.col("stock_qty"), F.col("stored")) if latest is not None else F.col("stored")
    return cur.select("product_id", qty.alias("stock_qty"),
                      ((F.col("status") == "active") & (qty <= F.col("reorder_level"))).alias("low"))
