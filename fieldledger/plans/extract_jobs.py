"""Bringing extracts of earlier versions to today's tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.invoicing import discount_of_amounts
from fieldledger.sources.catalog import conform
from fieldledger.sources.schemas import TABLE_DDL
from fieldledger.sources.sinks import write_batch
from fieldledger.sources.workspace import path_exists

BUSINESS_TABLES = ("staff", "products", "accounts", "invoices", "invoice_lines", "sample_drops",
                   "feedback_tickets", "expense_claims")


def upgraded(df: DataFrame, table: str) -> DataFrame:
    """An extract of ``table`` with today's columns; one that has them all stays as it is.

    Added columns are null, but no payment was collected on drops, and lines get the
    discount that their amounts imply.
    """
    if table == "invoice_lines" and "disc_pct" not in df.columns:
        df = df.withColumn("disc_pct", discount_of_amounts())
    return conform(df, table, {"payment_collected": Decimal("0.00")})


def upgrade_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the business tables of the extract in ``folder`` as current tables.

    A table that the extract lacks becomes an empty one. Returns each table's name,
    row_count and added_columns, the columns that the extract lacked, by name.
    """
    tables, added = {}, {}
    for name in BUSINESS_TABLES:
        path = f"{folder}/{name}.parquet"
        found = spark.read.parquet(path) if path_exists(spark, path) else None
        current = spark.createDataFrame([], TABLE_DDL[name])
        tables[name] = current if found is None else upgraded(found, name)
        added[name] = sorted(set(current.columns) - set(found.columns if found else []))
    _, counts = write_batch(spark, "upgrade_extract", tables)
    return spark.createDataFrame([(name, counts[name], added[name]) for name in BUSINESS_TABLES],
                                 "table_name string, row_count bigint, added_columns array<string>")
