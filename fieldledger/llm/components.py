"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import saved


def connected_components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """The smallest id each linked id can reach: rows of (id, root).

    ``links`` has columns a and b. Each round links every id to the smallest id
    among its neighbours, first for its larger and then for its smaller neighbours,
    until every component is a star around its smallest id. Ids without links have no row.
    With ``rounds``, it stops after so many; ids with one root are then connected, but
    ids of one component may still have different roots.
    """
    edges = saved(_oriented(links).distinct(), "links")
    done = 0
    while done != rounds and not _stars(edges):
        edges = saved(_small_star(_large_star(edges)).distinct(), "links")
        done += 1
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "id")
    return roots.union(roots.select("root", "root").distinct()).groupBy("id").agg(F.min("root").alias("root"))


def _stars(edges: DataFrame) -> bool:
    """Whether every id has one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def _oriented(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _oriented(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _oriented(moved.union(lowest.select("a", "m")))
