"""Sums per day from which the reports of any period follow.

Each row stands for all live records of one day with the same keys and says how many
they are. Columns are named as in the tables, so the period reports read them as they
read the tables themselves. Rows lie in order of days: a period reads only its own part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.money import total
from fieldledger.operators.scope import live


def _per_day(records: DataFrame, day: str, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    grouped = records.groupBy(day, *keys).agg(*(c.alias(name) for name, c in sums.items()), F.count("*").alias("records"))
    return grouped.withColumn("deleted_at", F.lit(None).cast("timestamp_ntz")).orderBy(day)


def sales_per_day(invoices: DataFrame) -> DataFrame:
    """Live invoices summed per sale date, rep and client."""
    return _per_day(live(invoices), "sale_date", ["rep_id", "client_id"],
                    {c: total(F.sum(c)) for c in ("subtotal", "total", "paid_amount")})


def products_per_day(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Lines of live invoices summed per sale date and product.

    An invoice id that occurs on several dates counts on the first one.
    """
    sold = live(invoices).groupBy(F.col("id").alias("sale_id")).agg(F.min("sale_date").alias("sale_date"))
    return _per_day(lines.join(sold, "sale_id"), "sale_date", ["product_id"],
                    {"qty": F.sum("qty"), "line_total": total(F.sum("line_total"))})


def claims_per_day(claims: DataFrame) -> DataFrame:
    """Live expense claims summed per day, rep, category and status."""
    return _per_day(live(claims), "spent_on", ["rep_id", "category", "status"], {"amount": total(F.sum("amount"))})
