"""Posting raw sale submissions: invoices, lines, stock, audit and quarantine."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators import orders as O
from fieldledger.sources.catalog import Tables
from fieldledger.sources.workspace import commit, read_progress, state_dir, write_progress

POST_AS_OF = dt.date(2025, 12, 31)
# Part of the progress key: a change to how orders post starts a new history.
POST_STATE_VERSION = "3"


def post_state_folder(spark: SparkSession, base_dir: str, as_of: dt.date = POST_AS_OF) -> str:
    """The folder holding the progress note and batches of post_sales for these inputs."""
    return state_dir(spark, "post_sales", f"{POST_STATE_VERSION}:{base_dir.rstrip('/')}:{as_of}")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def post_sales(spark: SparkSession, base_dir: str, as_of: dt.date = POST_AS_OF) -> DataFrame:
    """Turn raw submissions into invoices, accepting or rejecting each order whole.

    Each run writes one committed batch: the new invoices (numbered on from the
    highest-id invoice, prefix INV-<as_of year>-), their lines, products with
    reduced stock, one audit row per accepted order, and the quarantined
    requests with their reasons. The progress note lists the batches posted so
    far for these inputs; requests in them are not posted again, and a rerun
    with nothing new writes nothing. The result lists every request once.
    """
    t = Tables(spark, base_dir)
    prefix = f"INV-{as_of.year}-"
    parsed = O.parse_requests(t.order_requests, as_of)
    lines = O.priced_lines(parsed, t.products).persist()
    posted = O.post_orders(parsed, lines, t.accounts, t.staff).persist()
    try:
        return _post(spark, t, prefix, lines, posted, as_of)
    finally:
        posted.unpersist()
        lines.unpersist()


def _post(spark: SparkSession, t: Tables, prefix: str, lines: DataFrame, posted: DataFrame,
          as_of: dt.date) -> DataFrame:
    folder = post_state_folder(spark, t.base_dir, as_of)
    batches = (read_progress(spark, folder) or {}).get("batches", [])

    def earlier(name: str) -> list[DataFrame]:
        return [spark.read.parquet(f"{b}/{name}") for b in batches]

    fresh = posted
    invoices, invoice_lines = t.invoices, t.invoice_lines
    if batches:
        done = _union(earlier("posted")).select("request_id")
        fresh = posted.join(done, "request_id", "left_anti")
        invoices = _union([invoices, *earlier("invoices")])
        invoice_lines = _union([invoice_lines, *earlier("invoice_lines")])

    if not batches or fresh.limit(1).count() > 0:
        batch = f"{folder}/batch-{uuid.uuid4().hex}"
        headers = O.new_invoices(fresh, invoices, prefix)
        headers.write.parquet(f"{batch}/invoices")
        headers = spark.read.parquet(f"{batch}/invoices")
        new_lines = O.new_lines(lines, headers, invoice_lines)
        new_lines.write.parquet(f"{batch}/invoice_lines")
        new_lines = spark.read.parquet(f"{batch}/invoice_lines")
        # Stock as it is today, less the units of every batch posted so far.
        sold = _union([new_lines, *earlier("invoice_lines")])
        O.reduced_stock(t.products, sold).write.parquet(f"{batch}/products")
        O.order_audit(headers).write.parquet(f"{batch}/audit")
        (fresh.filter(~F.col("accepted")).select("request_id", "reasons")
         .write.parquet(f"{batch}/quarantine"))
        fresh.select(*O.RESULT_COLUMNS).write.parquet(f"{batch}/posted")
        commit(spark, batch, {"job": "post_sales"})
        batches = [*batches, batch]
        write_progress(spark, folder, {"batches": batches})
    return _union(earlier("posted")).select(*O.RESULT_COLUMNS)
