"""The constraint report on tables with known faults, and how many groups its check of ids makes."""

import pytest
from pyspark.sql import functions as F

from fieldledger.operators import validation as V
from fieldledger.sources.schemas import TABLE_DDL


def tables(spark, **rows):
    """All checked tables: the given rows (dicts), the others empty."""
    frames = {}
    for name in V.KEYED_TABLES:
        schema = spark.createDataFrame([], TABLE_DDL[name]).schema
        frames[name] = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows.get(name, [])], schema)
    return frames


def test_faults_at_the_edges_of_id_blocks(spark):
    found = V.constraint_violations(tables(
        spark, staff=[{"id": i, "email": f"{i}@x.test"} for i in (-1, 0, 63, 64, 64, 1 << 40)] + [{"id": 5, "email": "63@X.test"}],
        accounts=[{"id": 127}, {"id": 128}, {"id": None}],
        invoices=[{"id": 1, "client_id": 127, "rep_id": -1}, {"id": 2, "client_id": 126, "rep_id": 62},
                  {"id": 3, "client_id": 129, "rep_id": 1 << 40}, {"id": 4, "client_id": None, "rep_id": (1 << 40) + 63}],
        feedback_tickets=[{"id": 1, "sale_id": 4, "status": "lost"}, {"id": 1, "sale_id": 5}]))
    assert sorted(map(tuple, found.collect())) == sorted([
        ("staff", "duplicate", "id", 0, "64"), ("staff", "duplicate", "email", 0, "64@x.test"),
        ("staff", "duplicate", "email", 0, "63@x.test"), ("feedback_tickets", "duplicate", "id", 0, "1"),
        ("invoices", "missing_ref", "client_id", 2, "126"), ("invoices", "missing_ref", "rep_id", 2, "62"),
        ("invoices", "missing_ref", "client_id", 3, "129"), ("invoices", "missing_ref", "rep_id", 4, str((1 << 40) + 63)),
        ("feedback_tickets", "missing_ref", "sale_id", 1, "5"), ("feedback_tickets", "bad_value", "status", 1, "lost")])


@pytest.mark.parametrize("n", [6_400, 64_000])
def test_ids_are_grouped_by_the_block_and_not_one_by_one(spark, n):
    frames = tables(spark)
    ids = spark.range(n)
    frames["invoices"] = ids.select("id", F.lit(None).cast("bigint").alias("client_id"), F.lit(None).cast("bigint").alias("rep_id"))
    frames["invoice_lines"] = ids.select("id", F.col("id").alias("sale_id"), F.lit(None).cast("bigint").alias("product_id"))
    blocks = V.id_blocks(frames)
    assert blocks.count() == 2 * n // 64
    assert blocks.where("target = 'invoices' and rows = 64 and stored = -1 and pointed = -1").count() == n // 64
