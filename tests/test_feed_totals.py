"""Payments and restocks from a feed that gains files equal those from the whole feed."""

import glob
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldledger.plans import workflow_jobs as J
from fieldledger.sources.catalog import Tables
from fieldledger.sources.workspace import state_dir
from tests import sequential as S
from tests.conftest import oracle_dirs
from tests.oracle import norm

JOBS = [(J.apply_payments, S.apply_payments, "payment_sums"), (J.restock, S.restock, "restock_sums")]


def rows(items):
    return Counter(tuple(norm(v) for v in r) for r in items)


def progress(spark, name, base):
    with open(f"{state_dir(spark, name, base)}/progress.json") as note:
        return json.load(note)


@pytest.mark.parametrize("source", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("job,model,name", JOBS, ids=lambda v: getattr(v, "__name__", None))
def test_later_runs_read_only_new_files(spark, tmp_path, source, job, model, name):
    base, t = str(tmp_path), Tables(spark, source)
    for table in ("invoices", "products"):
        t.get(table).write.parquet(f"{base}/{table}.parquet")
    events = t.change_events
    feed = f"{base}/change_events.parquet"
    third = F.pmod(F.xxhash64("seq"), F.lit(3))
    # The seqs of the three files interleave, and the last file repeats part of the first.
    batches = [third == 0, third == 1, (third == 2) | ((third == 0) & (F.col("seq") % 2 == 0))]
    for chosen in batches:
        events.where(chosen).coalesce(1).write.mode("append").parquet(feed)
        got = job(spark, base)
    assert rows(got.collect()) == rows(model(source))
    runs = progress(spark, name, base)["runs"]
    assert len(runs) == 3
    action = "invoice.payment" if job is J.apply_payments else "product.restock"
    for run, chosen in zip(runs, batches):
        read = spark.read.parquet(run["events"]).count()
        assert read <= events.where(chosen & (F.col("action") == action)).select("seq").distinct().count()
    assert rows(job(spark, base).collect()) == rows(model(source))
    assert progress(spark, name, base)["runs"] == runs


def test_a_rewritten_feed_is_counted_anew(spark, tmp_path):
    base, t = str(tmp_path), Tables(spark, oracle_dirs()[0])
    t.products.write.parquet(f"{base}/products.parquet")
    feed = f"{base}/change_events.parquet"
    t.change_events.write.parquet(feed)
    J.restock(spark, base)
    t.change_events.where("seq % 2 = 0").write.mode("overwrite").parquet(feed)
    got = J.restock(spark, base).agg(F.sum("restocks")).first()[0]
    known = t.products.select(F.col("id").alias("entity_id"))
    assert got == t.change_events.where("seq % 2 = 0 and action = 'product.restock' and qty > 0").dropDuplicates(["seq"]).join(
        known, "entity_id").count()


def test_events_without_a_number_count_once(spark, tmp_path):
    # Made-up events: two files hold the same restock without a seq; a third file has none of the kind.
    base, t = str(tmp_path), Tables(spark, oracle_dirs()[0])
    product = t.products.where("id is not null").first()
    t.products.where(F.col("id") == product["id"]).write.parquet(f"{base}/products.parquet")
    event = t.change_events.limit(1).withColumns({
        "seq": F.lit(None).cast("bigint"), "action": F.lit("product.restock"), "qty": F.lit(5), "entity_id": F.lit(product["id"])})
    for rows_of_file in (event, event, event.withColumn("action", F.lit("login.success"))):
        rows_of_file.write.mode("append").parquet(f"{base}/change_events.parquet")
        got = J.restock(spark, base).first()
        assert (got["restocks"], got["stock_qty"]) == (1, product["stock_qty"] + 5)
    assert len(glob.glob(f"{base}/change_events.parquet/*.parquet")) == 3
