"""Closing the day: all feeds applied to all tables, published as one release.

A close starts from the latest release and takes what the feeds have gained since: saved
forms first, then orders, then the change events, each in its own order. Every table is
written into a new folder, then the commission ledger and the period report are derived
from them, and only then is the folder published. A close that stops on the way leaves
the latest release as it is; the next one starts again from there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators import edits as E
from fieldledger.operators import inventory as V
from fieldledger.operators import orders as O
from fieldledger.operators import workflows as W
from fieldledger.operators.commissions import commission_statement, refresh_ledger
from fieldledger.plans.report_jobs import period_datasets
from fieldledger.sources.catalog import Tables, conform
from fieldledger.sources.releases import latest_release, publish, releases_folder
from fieldledger.sources.sinks import write_batch_table

CLOSE_AS_OF = dt.date(2025, 12, 31)
TABLES = ("staff", "accounts", "products", "commission_tiers", "invoices", "invoice_lines", "sample_drops",
          "feedback_tickets", "expense_claims", "commission_ledger")


def _changed(table: DataFrame, result: DataFrame) -> DataFrame:
    """``table`` with the columns that ``result`` has for some of its ids."""
    columns = [c for c in result.columns if c in table.columns and c != "id"]
    joined = table.join(result.select("id", F.struct(*columns).alias("__new")), "id", "left")
    return joined.select(*(F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in table.columns))


def _with_events(table: DataFrame, events: DataFrame, apply: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a workflow to the rows that ``events`` name, and leave the others alone."""
    named = table.join(events.select(F.col("entity_id").alias("id")).distinct(), "id", "left_semi")
    return _changed(table, apply(named))


class Close:
    """One close: the tables so far, the new feed rows, and the folder that is being filled."""

    def __init__(self, spark: SparkSession, base_dir: str, before: dict | None, as_of: dt.date):
        self.spark, self.as_of = spark, as_of
        self.number = before["number"] + 1 if before else 1
        self.folder = f"{releases_folder(spark, base_dir)}/release-{uuid.uuid4().hex}"
        seen = before["seen"] if before else {}
        feeds = Tables(spark, base_dir)
        self.tables = {name: Tables(spark, before["folder"] if before else base_dir).get(name) for name in TABLES}
        self.events = self._new(feeds.change_events, seen.get("change_events"))
        self.edits = self._new(feeds.record_edits, seen.get("record_edits"))
        self.requests = feeds.order_requests
        self.posted = spark.read.parquet(f"{before['folder']}/posted_requests") if before else None
        if before:
            self.requests = self.requests.join(self.posted, "request_id", "left_anti")
        self.seen = {name: rows.agg(F.max("seq")).first()[0] or seen.get(name)
                     for name, rows in (("change_events", self.events), ("record_edits", self.edits))}
        self.has_news = self.seen != seen or not self.requests.isEmpty()

    @staticmethod
    def _new(feed: DataFrame, seen: int | None) -> DataFrame:
        # A feed's seq is its order of arrival, so what is new lies above what was seen.
        return feed if seen is None else feed.where(F.col("seq") > seen)

    def _store(self, name: str, df: DataFrame) -> None:
        conform(df, name).write.parquet(f"{self.folder}/{name}.parquet")

    def apply_forms(self) -> None:
        t = self.tables
        t["staff"] = E.edited_staff(t["staff"], self.edits).select(*t["staff"].columns)
        clients = write_batch_table(self.spark, "client_forms", E.applied_client_edits(t["accounts"], self.edits))
        t["accounts"] = E.edited_clients(t["accounts"], clients).drop("edits")
        t["products"] = E.edited_products(t["products"], E.applied_product_edits(t["products"], self.edits)).drop("edits")
        tiers = E.edited_tiers(t["commission_tiers"], self.edits)
        t["commission_tiers"] = tiers.join(t["commission_tiers"].select("id", "created_at"), "id", "left")

    def post_orders(self) -> None:
        """Add the accepted orders; their lines are also kept apart, as they are what was sold since."""
        t = self.tables
        parsed = O.parse_requests(self.requests, self.as_of)
        lines = write_batch_table(self.spark, "order_lines", O.priced_lines(parsed, t["products"]))
        posted = write_batch_table(self.spark, "orders", O.post_orders(parsed, lines, t["accounts"], t["staff"]))
        self.sold = write_batch_table(self.spark, "order_invoices", O.new_invoices(posted, t["invoices"], f"INV-{self.as_of.year}-"))
        self.sold_lines = write_batch_table(self.spark, "order_invoice_lines", O.new_lines(lines, self.sold, t["invoice_lines"]))
        t["invoices"] = t["invoices"].unionByName(conform(self.sold, "invoices"))
        t["invoice_lines"] = t["invoice_lines"].unionByName(conform(self.sold_lines, "invoice_lines"))
        done = posted.select("request_id")
        (done if self.posted is None else self.posted.union(done)).write.parquet(f"{self.folder}/posted_requests")

    def apply_events(self) -> None:
        t, ev = self.tables, self.events
        # Archiving depends on owners and earlier archiving only, which no other event changes.
        archived = write_batch_table(self.spark, "archived", W.archive_restore(
            W.archive_events(ev, {table: t[table] for table in W.ARCHIVE_TABLES.values()})))
        t["staff"] = _changed(_with_events(t["staff"], W.feed(ev, "user.toggle"), lambda rows: W.toggle_users(rows, ev)),
                              W.last_login(t["staff"], ev))
        t["accounts"] = _with_events(t["accounts"], W.feed(ev, "client.kyc"), lambda rows: W.kyc_review(rows, W.kyc_events(rows, ev)))
        t["invoices"] = _with_events(t["invoices"], W.feed(ev, "invoice.payment"),
                                     lambda rows: W.apply_payments(rows, W.permitted_sums(rows, W.payment_sums(W.payment_events(W.feed(ev, "invoice.payment"))))))
        self._move_stock()
        t["sample_drops"] = _with_events(t["sample_drops"], W.feed(ev, *W.DROP_ACTIONS), self._drops)
        t["feedback_tickets"] = _with_events(t["feedback_tickets"], W.feed(ev, "feedback.status"),
                                             lambda rows: W.feedback_workflow(rows, W.feedback_events(rows, ev)))
        t["expense_claims"] = _with_events(t["expense_claims"], W.feed(ev, "expense.approve", "expense.reject", "expense.pay"),
                                           lambda rows: W.expense_workflow(rows, W.expense_events(rows, ev)))
        t["commission_ledger"] = _with_events(t["commission_ledger"], W.feed(ev, "commission.status"),
                                              lambda rows: W.set_commission_status(rows, ev)[0])
        for entity, table in W.ARCHIVE_TABLES.items():
            t[table] = _changed(t[table], archived.where(F.col("entity") == entity))

    def _move_stock(self) -> None:
        """Stock after the new sales, restocks and stock edits in order of time, then the samples that came back."""
        t, ev = self.tables, self.events
        products = t["products"]
        after = V.final_stock(products, V.stock_ledger(products, V.stock_moves(self.sold_lines, self.sold, ev)))
        restocked = W.restock(products, W.restock_sums(W.restock_events(W.feed(ev, "product.restock")))).drop("stock_qty")
        back = W.sample_returns(products, W.sample_pickups(t["sample_drops"], ev)).select("product_id", "returned_units")
        moved = after.join(restocked, "product_id").join(back, "product_id").select(
            F.col("product_id").alias("id"), (F.col("stock_qty") + F.col("returned_units")).cast("int").alias("stock_qty"),
            "batch_no", "expiry_date")
        t["products"] = _changed(products, moved)

    def _drops(self, rows: DataFrame) -> DataFrame:
        items = W.sample_items_after(rows, W.sample_pickups(rows, self.events)).groupBy(F.col("drop_id").alias("id")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("item_id").alias("id"), "product_id", "qty_dropped", "qty_used", "qty_returned"))).alias("items"))
        state = W.drop_lifecycle(rows, W.applied_drop_events(rows, self.events))
        return state.join(items, "id", "left").withColumn("items", F.coalesce("items", F.array().cast(rows.schema["items"].dataType)))

    def write(self) -> dict[str, int]:
        """Write all tables, then what follows from them; returns the rows of each dataset."""
        for name in TABLES[:-1]:
            self._store(name, self.tables[name])
        new = Tables(self.spark, self.folder)
        statement = write_batch_table(self.spark, "statement", commission_statement(
            new.invoices, new.invoice_lines, new.commission_tiers))
        self._store("commission_ledger", refresh_ledger(self.tables["commission_ledger"], statement,
                                                        dt.datetime.combine(self.as_of, dt.time(23, 59, 59))))
        report = period_datasets(new, dt.date(self.as_of.year, 1, 1), self.as_of)
        for name, df in report.items():
            df.write.parquet(f"{self.folder}/report/{name}")
        paths = {name: new.path(name) for name in TABLES} | {f"report/{name}": f"{self.folder}/report/{name}" for name in report}
        return {name: self.spark.read.parquet(path).count() for name, path in paths.items()}


def day_end_close(spark: SparkSession, base_dir: str, as_of: dt.date = CLOSE_AS_OF) -> DataFrame:
    """Bring every table up to date with all feeds and publish the result as one release.

    Returns the datasets of the latest release with their rows. Without news in the feeds it stays as it is.
    Read the tables with ``Tables(spark, current_folder(spark, base_dir))``.
    """
    before = latest_release(spark, base_dir)
    close = Close(spark, base_dir, before, as_of)
    if before is None or close.has_news:
        close.apply_forms()
        close.post_orders()
        close.apply_events()
        rows = close.write()
        before = publish(spark, base_dir, close.folder, {"number": close.number, "seen": close.seen, "rows": rows})
    return spark.createDataFrame([(before["number"], name, n) for name, n in sorted(before["rows"].items())],
                                 "release INT, dataset STRING, rows BIGINT")
