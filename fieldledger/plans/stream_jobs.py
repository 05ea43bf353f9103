"""Structured Streaming jobs over the table feeds.

Each job reads its feeds as file streams with declared schemas, runs until
everything available is consumed (``availableNow``), and returns the current
result table. Checkpoints and state live in the shared workspace under a
folder keyed by the input folder, so rerunning a job resumes from its
checkpoint and applies nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldledger.sources.catalog import Tables
from fieldledger.streaming import commissions, lockouts, payments, stock
from fieldledger.streaming.state import feed_path, stream_root

STREAM_VERSION = "6"


def _root(spark: SparkSession, job: str, base_dir: str) -> str:
    return stream_root(spark, job, f"{STREAM_VERSION}:{base_dir.rstrip('/')}")


def stream_commissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly commission statement kept current from invoice and line streams."""
    t = Tables(spark, base_dir)
    root = _root(spark, "stream_commissions", base_dir)
    commissions.run_commission_stream(spark, feed_path(base_dir, "invoices"),
                                      feed_path(base_dir, "invoice_lines"),
                                      t.commission_tiers, root)
    return commissions.current_statement(spark, root)


def stream_stock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product stock and low-stock flags kept current from sales and stock events."""
    t = Tables(spark, base_dir)
    root = _root(spark, "stream_stock_alerts", base_dir)
    stock.run_stock_stream(spark, feed_path(base_dir, "invoice_lines"),
                           feed_path(base_dir, "invoices"), feed_path(base_dir, "change_events"),
                           t.products, root)
    return stock.current_stock(spark, root, t.products)


def stream_lockouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session lockouts found in the stream of login attempts."""
    root = _root(spark, "stream_lockouts", base_dir)
    lockouts.run_lockout_stream(spark, feed_path(base_dir, "change_events"), root)
    return lockouts.current_locks(spark, root)


def stream_payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice paid amounts and statuses kept current from the payment stream."""
    t = Tables(spark, base_dir)
    root = _root(spark, "stream_payment_status", base_dir)
    payments.run_payment_stream(spark, feed_path(base_dir, "change_events"), t.invoices, root)
    return payments.current_payments(spark, root)
