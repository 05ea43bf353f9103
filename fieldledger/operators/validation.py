"""Declared table rules that the stored files do not enforce, checked set-wise.

Ids and references are first checked in blocks of 64 ids, which leaves few rows to look at
one by one. Other unique columns are grouped counts, and value lists are ``isin`` filters;
all checks are unioned into one report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.sources.sinks import write_batch_table

# Value lists of the enumerated columns, in declaration order.
VALUE_LISTS = {
    ("staff", "role"): ("admin", "rep", "accountant"),
    ("staff", "status"): ("active", "suspended"),
    ("products", "status"): ("active", "inactive"),
    ("accounts", "type"): ("pharmacy", "clinic", "hospital", "wholesaler", "other"),
    ("accounts", "kyc_status"): ("pending", "verified", "rejected"),
    ("invoices", "payment_status"): ("unpaid", "partial", "paid"),
    ("sample_drops", "status"): ("scheduled", "dropped", "rescheduled", "no_show", "picked_up",
                                 "cancelled"),
    ("feedback_tickets", "type"): ("praise", "suggestion", "complaint", "adverse_event"),
    ("feedback_tickets", "severity"): ("low", "medium", "high", "critical"),
    ("feedback_tickets", "status"): ("open", "in_progress", "resolved", "closed"),
    ("expense_claims", "status"): ("pending", "approved", "rejected", "paid"),
    ("commission_ledger", "status"): ("pending", "approved", "paid"),
}

# (table, column) -> referenced table (by id).
REFERENCES = {
    ("invoices", "client_id"): "accounts",
    ("invoices", "rep_id"): "staff",
    ("invoice_lines", "sale_id"): "invoices",
    ("invoice_lines", "product_id"): "products",
    ("sample_drops", "client_id"): "accounts",
    ("sample_drops", "rep_id"): "staff",
    ("feedback_tickets", "client_id"): "accounts",
    ("feedback_tickets", "rep_id"): "staff",
    ("feedback_tickets", "sale_id"): "invoices",
    ("expense_claims", "rep_id"): "staff",
    ("expense_claims", "client_id"): "accounts",
    ("expense_claims", "approved_by"): "staff",
    ("commission_ledger", "rep_id"): "staff",
}


KEYED_TABLES = ("staff", "products", "accounts", "invoices", "invoice_lines", "sample_drops",
                "feedback_tickets", "expense_claims", "commission_ledger")

# Columns that must be unique, besides each table's id: (table, column, key).
UNIQUE_COLUMNS = (
    ("invoices", "invoice_no", lambda: F.col("invoice_no")),
    ("products", "sku", lambda: F.col("sku")),
    ("staff", "email", lambda: F.lower(F.col("email"))),
    ("commission_ledger", "rep_id,period_year,period_month",
     lambda: F.concat_ws(",", "rep_id", "period_year", "period_month")),
)


def _stack(df: DataFrame, items: list[Column]) -> DataFrame:
    """One row per non-null struct in ``items`` (an explode of a filtered array)."""
    return df.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v")) \
        .select("v.*")


def _block(ref: str | Column) -> Column:
    return F.shiftright(ref, 6)


def _place(ref: Column) -> Column:
    """The place of an id within its block, from 0 to 63."""
    return ref.bitwiseAND(F.lit(63)).cast("int")


def _bit(ref: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), _place(ref))


def _references(t: str) -> dict[str, str]:
    return {c: target for (tt, c), target in REFERENCES.items() if tt == t}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def id_blocks(tables: dict[str, DataFrame]) -> DataFrame:
    """The ids of each table in blocks of 64: how many ``rows`` hold them, and which exist
    (``stored``) and are referred to (``pointed``), one bit for each id.

    Ids are mostly consecutive, so a block stands for many rows and the grouping needs little
    memory. Scattered ids give the same result with more blocks.
    """
    none = F.lit(None).cast("bigint")
    parts = []
    for t in KEYED_TABLES:
        own = F.col("id").cast("bigint")
        items = [F.when(own.isNotNull(), F.struct(
            F.lit(t).alias("target"), _block(own).alias("block"), _bit(own).alias("stored"), none.alias("pointed")))]
        for c, target in _references(t).items():
            ref = F.col(c).cast("bigint")
            items.append(F.when(ref.isNotNull(), F.struct(
                F.lit(target).alias("target"), _block(ref).alias("block"), none.alias("stored"), _bit(ref).alias("pointed"))))
        parts.append(_stack(tables[t], items))
    zero = F.lit(0).cast("bigint")
    return _union(parts).groupBy("target", "block").agg(
        F.count("stored").alias("rows"), F.coalesce(F.bit_or("stored"), zero).alias("stored"),
        F.coalesce(F.bit_or("pointed"), zero).alias("pointed"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """All rule violations, checked together over all tables.

    The blocks of ids that hold a repeated or an unknown id are written first; they are few,
    so the rows that use them are found without moving the others. The other unique columns
    are stacked and counted together, and value lists are checked row by row.
    """
    spark = tables[KEYED_TABLES[0]].sparkSession
    unknown = F.col("pointed").bitwiseAND(F.bitwise_not("stored"))
    faulty = write_batch_table(spark, "faulty_ids", id_blocks(tables).select(
        "target", "block", (F.col("rows") > F.bit_count("stored")).alias("repeated"), unknown.alias("unknown"))
        .where("repeated or unknown <> 0"))

    ids = _union([tables[t].select(F.lit(t).alias("target"), F.col("id").cast("bigint").alias("id")) for t in KEYED_TABLES])
    repeated = (ids.withColumn("block", _block("id")).join(faulty.where("repeated").select("target", "block"), ["target", "block"])
                .groupBy("target", "id").count().where("count > 1")
                .select(F.col("target").alias("table_name"), F.lit("id").alias("column_name"), F.col("id").cast("string").alias("value")))

    # Grouped by a number instead of two names, as every row takes part.
    names = F.array(*(F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, c, _ in UNIQUE_COLUMNS))
    values = _union([tables[t].select(F.lit(i).alias("rule"), expr().cast("string").alias("value"))
                     for i, (t, _, expr) in enumerate(UNIQUE_COLUMNS)])
    shared = (values.where("value is not null").groupBy("rule", "value").count().where("count > 1")
              .select(names[F.col("rule")].alias("name"), "value").select("name.*", "value"))
    duplicates = repeated.unionByName(shared).select(
        "table_name", F.lit("duplicate").alias("rule"), "column_name", F.lit(0).cast("bigint").alias("row_id"), "value")

    bad = []
    for t in sorted({t for t, _ in VALUE_LISTS}):
        items = [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.struct(
            F.lit(t).alias("table_name"), F.lit("bad_value").alias("rule"),
            F.lit(c).alias("column_name"), F.col("id").cast("bigint").alias("row_id"),
            F.col(c).cast("string").alias("value"))) for (tt, c), allowed in VALUE_LISTS.items()
            if tt == t]
        bad.append(_stack(tables[t], items))

    pointing = _union([_stack(tables[t], [F.when(F.col(c).isNotNull(), F.struct(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
        F.col("id").cast("bigint").alias("row_id"), F.lit(target).alias("target"),
        F.col(c).cast("bigint").alias("ref"))) for c, target in _references(t).items()])
        for t in sorted({t for t, _ in REFERENCES})])
    missing = (pointing.withColumn("block", _block("ref"))
               .join(faulty.where("unknown <> 0").select("target", "block", "unknown"), ["target", "block"])
               .where(F.getbit("unknown", _place(F.col("ref"))) == 1)
               .select("table_name", F.lit("missing_ref").alias("rule"), "column_name", "row_id",
                       F.col("ref").cast("string").alias("value")))
    return _union([duplicates, missing, *bad]).distinct()
