"""Mixing sources to target weights along a time-varying curriculum.

A source's weight changes linearly over the training run. Its integral up to a time is
the share of the source's words due by then, so inverting it turns a document's place
in its source's stream of words into a training position. Sorting by position gives
the curriculum. A source that needs more words than it has repeats its stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.llm.common import saved

WEIGHTS = (1.0, 2.0, 3.0)
#: How much each of these weights falls (below 0) or grows over the run; between -1 and 1.
TILTS = (-0.5, 0.0, 0.5)
MOST_REPEATS = 3
ROWS_PER_BUCKET = 200_000
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[float], most: int = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target is above ``most`` times its size.

    What a capped source can't take is shared again among the others by weight.
    """
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    found = [0.0] * len(sizes)
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * each > most * sizes[i]}
        for i in full or open_:
            found[i] = float(most * sizes[i]) if full else weights[i] * each
        left -= sum(found[i] for i in full)
        open_ = open_ - full if full else set()
    return found


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, tilts: tuple[float, ...] = TILTS,
        most: int = MOST_REPEATS, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """How often and where in the training run each document is taken.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Sources in order
    of their code points, null last, take ``weights`` in turn. A document's size is its
    number of words; a null text has none. Documents are taken whole, in a repeatable
    random order. Returns one row per document: doc_id, size, source_size, target, taken
    and positions (0 to 1, one for each time it is taken), sorted by first position. The
    table of sources must fit the driver. An empty table gives an empty result.
    """
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "sizes")
    sources = sorted(((r["source"], r["n"], r["total"]) for r in sized.groupBy("source").agg(
        F.count("*").alias("n"), F.sum("size").alias("total")).collect()), key=lambda s: (s[0] is None, s[0] or ""))
    own = [weights[i % len(weights)] for i in range(len(sources))]
    wanted = targets([total for _, _, total in sources], own, most)
    table = docs.sparkSession.createDataFrame(
        [(name, total, target, tilts[i % len(tilts)], n // rows_per_bucket + 1)
         for i, ((name, n, total), target) in enumerate(zip(sources, wanted, strict=True))],
        "name string, source_size long, target double, tilt double, buckets long")
    spread = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 40))
    rows = (sized.join(table, F.col("source").eqNullSafe(F.col("name"))).withColumn("spread", spread)
            .withColumn("bucket", F.floor(F.col("spread") * F.col("buckets") / (1 << 40))))
    before = rows.groupBy("name", "bucket").agg(F.sum("size").alias("n")).select(
        F.col("name").alias("its_name"), F.col("bucket").alias("its_bucket"),
        F.coalesce(F.sum("n").over(Window.partitionBy("name").orderBy("bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    running = Window.partitionBy("name", "bucket").orderBy("spread", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = (rows.withColumn("upto", F.sum("size").over(running))
              .join(before, F.col("name").eqNullSafe(F.col("its_name")) & (F.col("bucket") == F.col("its_bucket")))
              .withColumn("middle", F.col("before") + F.col("upto") - F.col("size") / 2))
    times = F.when(F.col("source_size") == 0, 1).otherwise(
        F.floor((F.col("target") - F.col("middle")) / F.col("source_size")) + 1)
    times = F.least(F.greatest(times, F.lit(0)), F.lit(most)).cast("int")

    def position(k):
        due = F.when(F.col("target") > 0, (F.col("middle") + k * F.col("source_size")) / F.col("target")).otherwise(0.5)
        # The due share at time t is t + tilt * (t * t - t).
        rest = 1 - F.col("tilt")
        root = F.sqrt(rest * rest + 4 * F.col("tilt") * due)
        return F.when(F.col("tilt") == 0, due).otherwise((root - rest) / (2 * F.col("tilt")))

    mixed = placed.withColumn("times", times).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"),
        F.when(F.col("times") > 0, F.transform(F.sequence(F.lit(0), F.col("times") - 1), position))
        .otherwise(F.array().cast("array<double>")).alias("positions"))
    return saved(mixed, "mix").orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: a document's row once for each time it is taken, in training order."""
    taken = mix(docs).select(F.col("doc_id").alias("id"), F.explode("positions").alias("position"))
    joined = docs.join(taken, docs["doc_id"] == taken["id"])
    return joined.orderBy(taken["position"], taken["id"]).select(*(docs[c] for c in docs.columns))
