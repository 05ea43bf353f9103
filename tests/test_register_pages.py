"""Pages of a register put together are the register."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldledger.plans import listing_jobs as J
from fieldledger.sources.catalog import Tables
from tests.conftest import oracle_dirs


@pytest.mark.parametrize("register", ["sales", "feedback"])
def test_pages_make_up_the_register(spark, register):
    base = oracle_dirs()[0]
    whole = sorted(tuple(r) for r in J.PAGED_REGISTERS[register][0](spark, base).collect())
    size = len(whole) // 3 + 1
    pages = [[tuple(r) for r in J.register_page(spark, base, register, page, size).collect()] for page in (1, 2, 3, 4)]
    assert [sorted(p) for p in pages] == [whole[:size], whole[size:2 * size], whole[2 * size:], []]


def test_a_page_reads_its_part_and_follows_the_tables(spark, tmp_path):
    base, t = str(tmp_path), Tables(spark, oracle_dirs()[0])
    for table in ("invoices", "accounts", "staff"):
        t.get(table).write.parquet(f"{base}/{table}.parquet")
    first = J.register_page(spark, base, size=20)
    assert "GreaterThanOrEqual(position,1)" in first._jdf.queryExecution().executedPlan().toString()
    assert first.select(F.input_file_name()).distinct().count() <= 2
    newest = first.where("position = 1").first()
    # A made-up invoice a day after the newest one.
    t.invoices.where(F.col("id") == newest["id"]).limit(1).withColumns(
        {"id": F.lit(10 ** 9).cast("bigint"), "sale_date": F.date_add("sale_date", 1)}).write.mode("append").parquet(f"{base}/invoices.parquet")
    after = J.register_page(spark, base, size=20)
    assert Counter(r["id"] for r in after.where("position <= 2").collect()) == Counter([10 ** 9, newest["id"]])
