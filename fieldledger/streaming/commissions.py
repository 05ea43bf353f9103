"""Keeping the monthly commission statement current from streams of invoices and lines.

Invoices and lines arrive in any order and may be re-delivered. Each
micro-batch keeps only rows not seen before, then adds to the per-month
aggregate exactly what those rows contribute:

* a new live invoice contributes its subtotal, one invoice and the
  commission of all its lines so far, once it has at least one line;
* new lines of an invoice seen earlier contribute their commission, plus the
  invoice's subtotal and count if they are its first lines.

Invoices and lines seen so far are stored by a hash of the invoice id, so a micro-batch reads only
the parts that its own invoices fall into.

The aggregate is one row per (rep, year, month), so the tier match after each
batch is small. Back-dated invoices simply land in their own month; there is
no watermark and nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger.functions.money import total
from fieldledger.operators.commissions import STATEMENT_COLUMNS, apply_bonus, match_tier
from fieldledger.streaming.state import EpochTables, PartedTable, read_feed

INVOICE_STATE = StructType.fromJson({"type": "struct", "fields": [
    {"name": "id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "rep_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "sale_date", "type": "date", "nullable": True, "metadata": {}},
    {"name": "subtotal", "type": "decimal(14,2)", "nullable": True, "metadata": {}},
    {"name": "deleted_at", "type": "timestamp_ntz", "nullable": True, "metadata": {}}]})
LINE_STATE = StructType.fromJson({"type": "struct", "fields": [
    {"name": "id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "sale_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "commission_amount", "type": "decimal(14,2)", "nullable": True, "metadata": {}}]})
MONTHS = StructType.fromJson({"type": "struct", "fields": [
    {"name": "rep_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "period_year", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "period_month", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "sales_total", "type": "decimal(24,2)", "nullable": True, "metadata": {}},
    {"name": "base_total", "type": "decimal(24,2)", "nullable": True, "metadata": {}},
    {"name": "invoice_count", "type": "long", "nullable": True, "metadata": {}}]})


def _month(df: DataFrame) -> list:
    return ["rep_id", F.year("sale_date").alias("period_year"),
            F.month("sale_date").alias("period_month")]


class CommissionUpdater:
    """The foreachBatch function: fold one micro-batch into the statement."""

    def __init__(self, root: str, tiers: DataFrame):
        self.root = root
        self.tiers = tiers
        self.invoices = PartedTable(root, "invoices", INVOICE_STATE, "id")
        self.lines = PartedTable(root, "lines", LINE_STATE, "sale_id")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        st = EpochTables(spark, self.root)
        b_inv = (batch.filter(F.col("kind") == "invoice")
                 .select(*INVOICE_STATE.fieldNames()).dropDuplicates(["id"]))
        b_lin = (batch.filter(F.col("kind") == "line")
                 .select(*LINE_STATE.fieldNames()).dropDuplicates(["id"]))
        parts = self.invoices.parts_of(b_inv.select("id").union(b_lin.select("sale_id")))
        inv_state = self.invoices.before(spark, epoch, parts)
        lin_state = self.lines.before(spark, epoch, parts)
        new_inv = self.invoices.write(b_inv.join(inv_state.select("id"), "id", "left_anti"), epoch)
        new_lin = self.lines.write(b_lin.join(lin_state.select("id"), "id", "left_anti"), epoch)

        new_per = new_lin.groupBy("sale_id").agg(
            F.count(F.lit(1)).alias("n_new"), total(F.sum("commission_amount")).alias("c_new"))
        touched = new_per.select("sale_id").unionByName(new_inv.select(F.col("id").alias("sale_id")))
        old_per = (lin_state.join(touched, "sale_id", "left_semi").groupBy("sale_id")
                   .agg(F.count(F.lit(1)).alias("n_old"),
                        total(F.sum("commission_amount")).alias("c_old")))
        zero = F.lit(0)
        fresh = (new_inv.filter(F.col("deleted_at").isNull())
                 .join(old_per, F.col("id") == F.col("sale_id"), "left").drop("sale_id")
                 .join(new_per, F.col("id") == F.col("sale_id"), "left")
                 .filter(F.coalesce("n_old", zero) + F.coalesce("n_new", zero) > 0)
                 .select(*_month(new_inv), F.col("subtotal").alias("d_sales"),
                         (F.coalesce("c_old", zero) + F.coalesce("c_new", zero)).alias("d_base"),
                         F.lit(1).cast("bigint").alias("d_n")))
        first_lines = F.coalesce(F.col("n_old"), zero) == 0
        known = (inv_state.filter(F.col("deleted_at").isNull())
                 .join(new_per, F.col("id") == F.col("sale_id"), "inner").drop("sale_id")
                 .join(old_per, F.col("id") == F.col("sale_id"), "left")
                 .select(*_month(inv_state),
                         F.when(first_lines, F.col("subtotal")).otherwise(zero).alias("d_sales"),
                         F.col("c_new").alias("d_base"),
                         F.when(first_lines, 1).otherwise(0).cast("bigint").alias("d_n")))
        delta = fresh.unionByName(known).select(
            "rep_id", "period_year", "period_month",
            total(F.col("d_sales")).alias("sales_total"), total(F.col("d_base")).alias("base_total"),
            F.col("d_n").alias("invoice_count"))
        prev = st.latest("months", MONTHS, below=epoch)
        parts = delta if prev is None else prev.unionByName(delta)
        months = parts.groupBy("rep_id", "period_year", "period_month").agg(
            total(F.sum("sales_total")).alias("sales_total"),
            total(F.sum("base_total")).alias("base_total"),
            F.sum("invoice_count").cast("bigint").alias("invoice_count"))
        months = st.write("months", months, epoch)
        statement = apply_bonus(match_tier(months, "sales_total", self.tiers))
        st.write("statement", statement.select(*STATEMENT_COLUMNS), epoch)


def run_commission_stream(spark: SparkSession, invoices_path: str, lines_path: str,
                          tiers: DataFrame, root: str, files_per_trigger: int | None = None):
    """Consume everything available in the feeds, then stop (restartable)."""
    inv = read_feed(spark, invoices_path, "invoices", files_per_trigger).select(
        F.lit("invoice").alias("kind"), *INVOICE_STATE.fieldNames())
    lines = read_feed(spark, lines_path, "invoice_lines", files_per_trigger).select(
        F.lit("line").alias("kind"), *LINE_STATE.fieldNames())
    feed = inv.unionByName(lines, allowMissingColumns=True)
    query = (feed.writeStream.foreachBatch(CommissionUpdater(root, tiers))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_statement(spark: SparkSession, root: str) -> DataFrame:
    st = EpochTables(spark, root)
    schema = StructType([*MONTHS.fields])
    latest = st.latest("statement", _statement_schema(schema))
    if latest is None:
        return spark.createDataFrame([], _statement_schema(schema)).select(*STATEMENT_COLUMNS)
    return latest.select(*STATEMENT_COLUMNS)


def _statement_schema(months: StructType) -> StructType:
    return StructType.fromJson({"type": "struct", "fields": [
        *[f.jsonValue() for f in months.fields],
        {"name": "tier_label", "type": "string", "nullable": True, "metadata": {}},
        {"name": "bonus_pct", "type": "decimal(5,2)", "nullable": True, "metadata": {}},
        {"name": "bonus_total", "type": "decimal(24,2)", "nullable": True, "metadata": {}},
        {"name": "total_commission", "type": "decimal(24,2)", "nullable": True, "metadata": {}}]})
