"""Nearest neighbours by learned partitions.

A sample's neighbour graph is cut into balanced parts with few neighbours across cuts.
A small classifier then learns from a vector alone which parts its neighbours lie in.
Every vector is stored in its most probable part, and a query visits as many of its
most probable parts as the sample needs for the wanted recall. What it finds there is
ranked by exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.llm.common import adam, saved, unit_hash

SAMPLE = 4000
PARTS = 16
GRAPH_DEGREE = 10
RECALL = 0.97
#: How many vectors a part should hold, and how many sampled ones it takes to learn one.
ROWS_PER_PART = 1 << 16
SAMPLED_PER_PART = 60
BLOCK = 8192
QUERY_BLOCK = 1024


@dataclass
class Router:
    weights: list[np.ndarray]
    visits: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        hidden, bias, out, out_bias = self.weights
        return np.maximum(vectors @ hidden + bias, 0) @ out + out_bias


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph (a row of neighbours per node) into parts of nearly equal size.

    Parts first grow breadth first; then every node moves to the part that holds most of
    its neighbours, as long as that part has room.
    """
    n = len(graph)
    room = int(np.ceil(1.05 * n / parts))
    around: list[set[int]] = [set(map(int, own)) for own in graph]
    for i, own in enumerate(graph):
        for j in own:
            around[int(j)].add(i)
    order, seen = [], np.zeros(n, bool)
    for root in range(n):
        queue = [root] if not seen[root] else []
        seen[root] = True
        for i in queue:
            fresh = [j for j in around[i] if not seen[j]]
            seen[fresh] = True
            queue += fresh
        order += queue
    part = np.zeros(n, int)
    part[order] = np.arange(n) * parts // max(n, 1)
    sizes = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        for i in range(n):
            votes = np.bincount(part[list(around[i])], minlength=parts) if around[i] else np.zeros(parts)
            votes = np.where((sizes < room) | (np.arange(parts) == part[i]), votes, -1)
            best = int(votes.argmax())
            if votes[best] > votes[part[i]]:
                sizes[part[i]] -= 1
                sizes[best] += 1
                part[i] = best
    return part


def learn_router(vectors: np.ndarray, parts: int = PARTS, k: int = 20, recall: float = RECALL) -> Router:
    """Partition a sample's neighbour graph and fit a two-layer classifier to it."""
    n, width = vectors.shape
    near = vectors @ vectors.T
    np.fill_diagonal(near, -np.inf)
    wide = min(max(k, GRAPH_DEGREE), n - 1)
    graph = np.argsort(-near, axis=1, kind="stable")[:, :wide]
    part = balanced_parts(graph[:, :GRAPH_DEGREE], parts)
    goal = np.eye(parts)[part] * 0.3
    for column in graph.T:
        goal += np.eye(parts)[part[column]] * 0.7 / max(wide, 1)
    random = np.random.default_rng(3)
    hidden = 64

    def gradient(params: list[np.ndarray]) -> list[np.ndarray]:
        a, b, c, d = params
        inner = np.maximum(vectors @ a + b, 0)
        out = inner @ c + d
        share = np.exp(out - out.max(axis=1, keepdims=True))
        slope = (share / share.sum(axis=1, keepdims=True) - goal) / n
        back = (slope @ c.T) * (inner > 0)
        return [vectors.T @ back + 1e-4 * a, back.sum(axis=0), inner.T @ slope + 1e-4 * c, slope.sum(axis=0)]

    weights = adam(gradient, [random.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden),
                              random.normal(0, hidden ** -0.5, (hidden, parts)), np.zeros(parts)], 150, 0.02)
    router = Router(weights, parts)
    scores = router.scores(vectors)
    stored = scores.argmax(axis=1)
    turn = np.argsort(np.argsort(-scores, axis=1, kind="stable"), axis=1)
    needed = np.take_along_axis(turn, stored[graph[:, :k]], axis=1)  # visits until each neighbour is met
    met = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / max(needed.size, 1)
    router.visits = int(np.searchsorted(met, recall) + 1)
    return router


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, inner product) of each query's k best; equal products go to smaller ids."""
    near = queries @ vectors.T
    cut = np.full(len(near), -np.inf)
    if k < len(ids):
        cut = np.partition(near, -k, axis=1)[:, -k] - 1e-9 * np.abs(near).max(axis=1)
    row, column = np.nonzero(near >= cut[:, None])
    exact = np.empty(len(row))
    for at in range(0, len(row), 1 << 16):  # summed alike for equal vectors, unlike a matrix product
        part = slice(at, at + (1 << 16))
        exact[part] = (queries[row[part]] * vectors[column[part]]).sum(axis=1)
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    best = (place < k) & (ids[column] != query_ids[row])
    return query_ids[row[best]], ids[column[best]], exact[best]


def search(rows: DataFrame, is_query: Column, k: int = 20, parts: int | None = None, sample: int = SAMPLE,
           recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors, by inner product, of every row that is a query.

    Needs ``vec_id`` (unique, not null) and ``embedding``; other columns are ignored. Null and
    zero vectors, those with null or non-finite components, and those of another width than
    the most common one take no part. All other rows are indexed; only the partition is learned
    from about ``sample`` of them. By default the number of parts grows with the table, as far as
    the sample can tell them apart. A query never finds itself. Returns query_id, rank (from 1),
    vec_id and score (in double precision), ties to the smaller vec_id: ``k`` rows per query, or all
    other vectors if there are fewer.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                         is_query.alias("is_query")).where(finite & F.exists("embedding", lambda x: x != 0))
    common = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, total = common
    usable = usable.where(F.size("embedding") == width)
    chosen = usable.where(unit_hash(F.col("vec_id")) < sample / total).select("embedding").collect()
    vectors = np.array([r["embedding"] for r in chosen]).reshape(-1, width)
    parts = parts or max(PARTS, min(sample // SAMPLED_PER_PART, total // ROWS_PER_PART))
    if len(vectors) > 10 * parts:
        router = learn_router(vectors, parts, k, recall)
    else:  # too few to learn from: one part
        router = Router([np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("embedding").flatten().to_numpy().reshape(-1, width)
            order = np.argsort(-router.scores(own), axis=1, kind="stable").astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "part": pa.array(order[:, 0]),
                "turn": pa.array([o if q else None for o, q in zip(order, batch.column("is_query").to_pylist(), strict=True)],
                                 pa.list_(pa.int32())),
                "vector": pa.array([v.tobytes() for v in own], pa.binary())})

    index = saved(usable.mapInArrow(routed, "vec_id long, part int, turn array<int>, vector binary"), "index")
    sizes = dict(index.groupBy("part").count().collect())  # one row for each part
    held = F.array(*(F.lit(sizes.get(part, 0)).cast("long") for part in range(max(sizes) + 1)))
    # A query goes on past its usual visits until the parts visited hold k other vectors.
    start = F.struct(F.lit(0).cast("long").alias("met"), F.lit(0).alias("visits"))
    enough = F.aggregate("turn", start, lambda a, part: F.when(a["met"] > k, a).otherwise(F.struct(
        (a["met"] + F.coalesce(F.get(held, part), F.lit(0))).alias("met"), (a["visits"] + 1).alias("visits"))))
    visited = F.slice("turn", 1, F.greatest(enough["visits"], F.lit(router.visits)))
    spread = F.xxhash64("vec_id")

    def blocks(own: DataFrame, name: str, block: Column) -> DataFrame:
        return own.groupBy("part", block.alias("block")).agg(
            F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("vector").alias(name))

    def split(own: DataFrame, size: int) -> DataFrame:
        return own.withColumn("blocks", F.ceil(F.get(held, F.col("part")) / size))

    # Each block of vectors is a task's work of its own; the queries that visit its part go to all of its blocks.
    stored = blocks(split(index, BLOCK), "vectors", F.pmod(spread, "blocks"))
    asked = index.where("turn is not null").select("vec_id", "vector", F.explode(visited).alias("part"))
    queries = (blocks(split(asked, QUERY_BLOCK), "queries", F.pmod(spread, F.greatest("blocks", F.lit(1)))).drop("block")
               .transform(split, BLOCK).where("blocks > 0")
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(lists: pa.Array, i: int) -> np.ndarray:
            return np.frombuffer(b"".join(lists[i].values.to_pylist())).reshape(-1, width)

        for batch in batches:
            for i in range(batch.num_rows):
                ids = [batch.column(f"{c}_ids")[i].values.to_numpy() for c in ("queries", "vectors")]
                found = _nearest(matrix(batch.column("queries"), i), ids[0], matrix(batch.column("vectors"), i), ids[1], k + 1)
                yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found), strict=True)))

    found = queries.join(stored, ["part", "block"]).drop("part", "block").mapInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
