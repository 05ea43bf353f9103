"""The stored index finds the same clients as comparing a term with every client."""

from collections import Counter

import pytest

from fieldledger.operators import client_index as IX
from fieldledger.operators import clients as CL
from fieldledger.plans import listing_jobs
from fieldledger.sources.catalog import Tables
from tests.conftest import oracle_dirs

# Made-up clients: accents, one that changes length in lower case, wildcards, short and missing fields, a repeat, a deleted one.
CLIENTS = [(1, "Modelo Pharma", "0712 345", None, None), (1, "Modelo Pharma", "0712 345", None, None),
           (2, "ÉCOLE Santé", "", "Ana Odelo", None), (3, "İstanbul Care", None, "Li", None), (None, "Nameless modelo", "07", "x", None),
           (4, "100% Care_Ltd", "+254", "ab", None), (5, None, None, None, None), (6, "Modelo Gone", "1", "1", "2025-01-01 00:00:00"),
           (7, "ΟΔΟΣ Clinic", "0712", "aaaa", None)]
TERMS = [" odelo ", "MODELO", "école", "ecole", "istanbul", "İST", "0712", "m%pharma", "o_elo", "100%", "care_ltd", "aaa", "aaaaa",
         "ab", "zzz", "%", "_", "", None, "οδοσ", "ΟΔΟΣ", "a%b", "lo ph"]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_finds_what_a_full_comparison_finds(spark):
    accounts = spark.createDataFrame(CLIENTS, "id BIGINT, name STRING, phone STRING, contact_person STRING, deleted_at STRING")
    runs = IX.client_runs(accounts).cache()
    counts = IX.run_counts(runs).cache()
    looked_up = 0
    for q in TERMS:
        wanted = IX.term_runs(spark, q)
        if wanted:
            looked_up += 1
            assert rows(IX.search_index(runs, counts, wanted, q)) == rows(CL.client_search(accounts, q)), q
    assert looked_up >= 15


@pytest.mark.parametrize("base", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_job_finds_the_same_clients(spark, base):
    accounts = Tables(spark, base).accounts
    for q in (" odelo ", "a%an", "07", ""):
        assert rows(listing_jobs.client_search(spark, base, q)) == rows(CL.client_search(accounts, q)), q


def test_only_the_rows_of_one_run_are_read(spark):
    found = listing_jobs.client_search(spark, oracle_dirs()[0])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(run," in plan and "accounts.parquet" not in plan
