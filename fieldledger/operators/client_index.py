"""Client search by three-letter runs: a term is looked up instead of compared with every client.

The index holds a live client's searched fields once for each run of three characters in them, in order of the
runs. A client that matches a term holds every run of it, so only the clients of its rarest run are compared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.clients import SEARCH_COLUMNS, search_match
from fieldledger.operators.scope import live

RUN = 3


def _runs(text: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(text) - RUN + 1)
    return F.when(F.length(text) >= RUN, F.transform(starts, lambda i: F.substring(text, i, F.lit(RUN)))).otherwise(F.array().cast("array<string>"))


def client_runs(accounts: DataFrame) -> DataFrame:
    """One row per live client and run of its searched fields, in lower case."""
    found = F.array_distinct(F.flatten(F.array(*(_runs(F.lower(F.coalesce(c, F.lit("")))) for c in SEARCH_COLUMNS))))
    # Sorted by client too, so that a run that most clients share is spread over many tasks.
    return live(accounts).select(F.explode(found).alias("run"), "id", *SEARCH_COLUMNS).orderBy("run", "id")


def run_counts(runs: DataFrame) -> DataFrame:
    return runs.groupBy("run").agg(F.count("*").alias("clients")).orderBy("run")


def term_runs(spark: SparkSession, q: str | None) -> set[str]:
    """The runs that every match of a term holds; none if it has no three characters between wildcards."""
    if not q or "\\" in q:  # an escaped wildcard is left to the plain comparison
        return set()
    # Lower-cased by Spark, as the clients' fields are.
    term = spark.sql("SELECT lower(:term) AS term", args={"term": q.strip(" \t\n\r\x0b\x0c")}).first()["term"]
    return {piece[i:i + RUN] for piece in re.split("[%_]", term) for i in range(len(piece) - RUN + 1)}


def search_index(runs: DataFrame, counts: DataFrame, wanted: set[str], q: str) -> DataFrame:
    """Live clients with ``q`` in a searched field, from the clients of the rarest of its runs ``wanted``."""
    clients = {r["run"]: r["clients"] for r in counts.where(F.col("run").isin(sorted(wanted))).collect()}
    rarest = min(sorted(wanted), key=lambda run: clients.get(run, 0))
    return runs.where((F.col("run") == rarest) & search_match(q, SEARCH_COLUMNS)).select("id", *SEARCH_COLUMNS)
