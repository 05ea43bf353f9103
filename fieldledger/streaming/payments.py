"""Keeping invoice paid amounts and payment status current from a payment stream.

Payment events are joined with the static invoices (stream-static join) to
check that the invoice exists and that the actor may take its payments. The
permitted payments are grouped by invoice, and Spark's state store keeps, per
invoice, the seqs already applied and their total in cents, so a re-delivered
event changes nothing. Each micro-batch writes the new paid amount and status
of just the invoices it changed, under its own epoch number; an invoice's
current state is its row from the latest epoch that touched it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from fieldledger.functions.money import payment_status, total
from fieldledger.operators.workflows import not_rep_or_owner
from fieldledger.streaming.state import EpochTables, read_feed

APPLIED = "invoice_id LONG, applied_cents LONG"
STATE = "seqs ARRAY<LONG>, applied_cents LONG"
PAID = StructType.fromJson({"type": "struct", "fields": [
    {"name": "id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "paid_amount", "type": "decimal(24,2)", "nullable": True, "metadata": {}},
    {"name": "payment_status", "type": "string", "nullable": True, "metadata": {}}]})


def invoice_payments(key, batches: Iterator[pd.DataFrame], state: GroupState
                     ) -> Iterator[pd.DataFrame]:
    """The state function: add an invoice's new payments to its running total."""
    seqs, cents = (set(state.get[0] or []), state.get[1]) if state.exists else (set(), 0)
    added = 0
    for rows in batches:
        for seq, amount in zip(rows["seq"], rows["cents"]):
            if int(seq) not in seqs:
                seqs.add(int(seq))
                cents += int(amount)
                added += 1
    state.update((sorted(seqs), cents))
    out = [(int(key[0]), cents)] if added else []
    yield pd.DataFrame(out, columns=["invoice_id", "applied_cents"])


class PaidWriter:
    """The foreachBatch function: write the changed invoices' paid amount and status."""

    def __init__(self, root: str, invoices: DataFrame):
        self.root = root
        self.invoices = invoices

    def __call__(self, applied: DataFrame, epoch: int) -> None:
        st = EpochTables(applied.sparkSession, self.root)
        base = self.invoices.select(F.col("id").alias("invoice_id"), "total", "paid_amount")
        paid = total(F.col("paid_amount") + F.col("applied_cents").cast("DECIMAL(24,0)")
                     * F.lit(0.01).cast("DECIMAL(3,2)"))
        changed = applied.join(base, "invoice_id", "inner").select(
            F.col("invoice_id").alias("id"), paid.alias("paid_amount"),
            payment_status(F.col("total"), paid).alias("payment_status"))
        st.write("paid", changed, epoch)


def run_payment_stream(spark: SparkSession, events_path: str, invoices: DataFrame, root: str,
                       files_per_trigger: int | None = None) -> None:
    owners = invoices.select(F.col("id").alias("entity_id"), F.col("rep_id").alias("owner"))
    payments = (read_feed(spark, events_path, "change_events", files_per_trigger)
                .filter((F.col("action") == "invoice.payment") & F.col("amount").isNotNull())
                .join(owners, "entity_id", "inner")
                .filter(not_rep_or_owner(F.col("owner")))
                .select("entity_id", "seq", (F.col("amount") * 100).cast("bigint").alias("cents")))
    applied = payments.groupBy("entity_id").applyInPandasWithState(
        invoice_payments, APPLIED, STATE, "append", GroupStateTimeout.NoTimeout)
    query = (applied.writeStream.foreachBatch(PaidWriter(root, invoices))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice that received a payment, with its latest paid amount and status."""
    rows = EpochTables(spark, root).all("paid", PAID)
    return rows.groupBy("id").agg(F.max_by(F.struct("paid_amount", "payment_status"), "epoch")
                                  .alias("s")).select("id", "s.paid_amount", "s.payment_status")
