"""Near duplicates by ProbMinHash signatures, banding and verification.

A text is the set of its word shingles; one that occurs n times weighs 1 + ln(n), so that a
line repeated a hundred times counts for more than one, but not for a hundred. In a signature
every shingle is a Poisson process whose rate is its weight; each arrival lands in a random
register, and a register keeps its earliest arrival. Two texts agree in a register with
the probability Jaccard similarity of their weights. For texts without repeats that is the
Jaccard similarity of their shingle sets. A shingle stops as soon as its next arrival
is later than every register, so most shingles cost one or two draws.

Registers are banded. Within a band's bucket every text is compared with one leader,
which is linear in the bucket and joins most of a group. Texts outside the largest group
of their bucket are then compared with all texts of other groups: signatures block against
block inside tasks, of which only promising pairs leave. The closest of them are verified
first; then all that still lie between different groups. All pairs kept have an exact
probability Jaccard similarity at or above the threshold; groups are the connected
components of these links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import mix64, saved, slices
from fieldledger.llm.components import connected_components
from fieldledger.llm.shingles import shingles, words

WIDTH = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
BLOCK = 512
#: Registers of the finer sketch that decides which pairs are worth an exact comparison.
FINE = 512
#: How far the agreement of two sketches may fall short of the similarity: four standard
#: deviations at 0.8, which about one pair in 20,000 exceeds.
SLACK = 0.15
FINE_SLACK = 0.075
SLICE = 1 << 19
TEXTS = 2048


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def weighted_shingles(own: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of a text, in order, and their weights."""
    items, counts = shingles(own, width)
    return items, 1 + np.log(counts)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """ProbMinHash of weighted sets given as (hashes, weights): one row of registers each."""
    best = np.full((len(texts), registers), np.inf)
    winner = np.zeros((len(texts), registers), np.uint64)
    flat_best, flat_winner = best.reshape(-1), winner.reshape(-1)
    latest = np.full(len(texts), np.inf)
    for first, last in slices(np.array([len(h) for h, _ in texts]), SLICE):
        sizes = [len(h) for h, _ in texts[first:last]]
        all_items = np.concatenate([h for h, _ in texts[first:last]])
        all_rates = np.concatenate([w for _, w in texts[first:last]])
        all_owner = np.repeat(np.arange(first, last), sizes)
        for at in range(0, len(all_items), SLICE):
            item, rate = all_items[at:at + SLICE], all_rates[at:at + SLICE]
            owner = all_owner[at:at + SLICE]
            time, draw = np.zeros(len(item)), 0
            while len(item):
                draw += 1
                bits = mix64(item + np.uint64(draw * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
                time = time - np.log(_uniform(bits)) / rate
                place = owner * registers + (mix64(bits) % np.uint64(registers)).astype(np.int64)
                early = np.flatnonzero(time < flat_best[place])
                early = early[np.argsort(-time[early], kind="stable")]
                flat_best[place[early]] = time[early]  # of equal places the last, the earliest, stays
                flat_winner[place[early]] = item[early]
                touched = np.unique(owner) if len(owner) < registers else slice(first, last)
                latest[touched] = best[touched].max(axis=1)
                going = time < latest[owner]
                item, rate, owner, time = item[going], rate[going], owner[going], time[going]
    return winner


def _signed(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """doc_id, digest of the text, a 16-bit sketch per register, and the band keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix64(np.arange(bands * rows, dtype=np.uint64) + np.uint64(77))
        for batch in batches:
            found = [(row, weighted_shingles(own, width)) for row, own in words(batch.column("text"))]
            sketch: list[bytes | None] = [None] * batch.num_rows
            keys: list[np.ndarray | None] = [None] * batch.num_rows
            for at in range(0, len(found), TEXTS):
                part = found[at:at + TEXTS]
                signed = signatures([own for _, own in part], bands * rows)
                low = (mix64(signed) & np.uint64(0xFFFF)).astype(np.uint16)
                banded = mix64((mix64(signed ^ salt)).reshape(len(part), bands, rows).sum(axis=2, dtype=np.uint64))
                for (row, _), small, key in zip(part, low, banded.view(np.int64), strict=True):
                    sketch[row], keys[row] = small.tobytes(), key
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "digest": batch.column("digest"),
                "sketch": pa.array(sketch, pa.binary()), "bands": pa.array(keys, pa.list_(pa.int64()))})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        sign, "doc_id long, digest binary, sketch binary, bands array<long>")


def _shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """doc_id, the text's shingles in order with their weights, and an 8-bit sketch of them per fine register."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, weighted_shingles(own, width)) for row, own in words(batch.column("text"))]
            fine: list[bytes] = []
            for at in range(0, len(found), TEXTS):
                signed = signatures([own for _, own in found[at:at + TEXTS]], FINE)
                fine += [own.tobytes() for own in (mix64(signed) & np.uint64(0xFF)).astype(np.uint8)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array([r for r, _ in found], pa.int64())),
                "items": pa.array([h.tobytes() for _, (h, _) in found], pa.binary()),
                # Most texts repeat nothing; theirs are left out.
                "weights": pa.array([None if w.max() == 1 else w.tobytes() for _, (_, w) in found], pa.binary()),
                "fine": pa.array(fine, pa.binary())})

    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(
        sets, "doc_id long, items binary, weights binary, fine binary")


def probability_jaccard(x: np.ndarray, x_weights: np.ndarray, y: np.ndarray, y_weights: np.ndarray) -> float:
    """The probability Jaccard similarity of two weighted sets, each without repeats.

    It sums ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over common items i. In the order of y_i / x_i, the
    first part of the items takes the maximum from x and the rest from y.
    """
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    u, v = x_weights[i], y_weights[j]
    order = np.argsort(v / u)
    u, v = u[order], v[order]
    from_x = x_weights.sum() - u.sum() + np.cumsum(u)
    from_y = y_weights.sum() - np.cumsum(v)
    return float((1 / (from_x / u + from_y / v)).sum())


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose weighted shingles have at least the given similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def weighted(batch: pa.RecordBatch, side: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for items, weights in zip(batch.column(side), batch.column(f"{side}_weights"), strict=True):
                own = np.frombuffer(items.as_buffer(), np.uint64)
                yield own, np.frombuffer(weights.as_buffer()) if weights.is_valid else np.ones(len(own))

        for batch in batches:
            found = [probability_jaccard(*x, *y) for x, y in zip(weighted(batch, "x"), weighted(batch, "y"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(np.array(found, float) >= similarity - 1e-9))

    def side(id_name: str, name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(id_name), F.col("items").alias(name), F.col("weights").alias(f"{name}_weights"))

    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInArrow(check, "a long, b long")


def _remaining(buckets: DataFrame, sketches: DataFrame, roots: DataFrame, similarity: float, bands: int,
               closest: bool) -> DataFrame:
    """Promising pairs of different groups within buckets, found block against block.

    Only texts outside the largest group of their bucket are compared, with all others. A pair that
    shares several buckets leaves only the first. With ``closest``, only pairs
    whose sketches reach the similarity are returned, and for a text and another group only
    the best one of two blocks: enough to join most groups, but not to keep the others apart.
    """
    least = similarity if closest else similarity - FINE_SLACK
    grouped = buckets.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "key", "band", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    mixed = (grouped.groupBy("key", "root").agg(F.count("*").alias("own"))
             .groupBy("key").agg(F.sum("own").alias("n"), F.max(F.struct("own", "root")).alias("main")).where("n > main.own"))
    rows = saved(grouped.join(mixed.select(
        "key", F.col("main.root").alias("main"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("n") - F.col("main.own")) / BLOCK).cast("int").alias("few")), "key").join(sketches, "doc_id"), "mixed")
    text = F.collect_list(F.struct("doc_id", "root", "sketch", "fine"))
    spread = F.xxhash64("doc_id")
    # Every block of the right side goes to a task of its own, with all blocks of the left.
    left = (rows.where("root <> main").groupBy("key", "band", "main", "blocks", F.pmod(spread, "few").alias("i"))
            .agg(text.alias("left")).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    right = rows.groupBy("key", F.pmod(spread, "blocks").cast("int").alias("j")).agg(text.alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def side(own: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            return (own.field("doc_id").to_numpy(), own.field("root").to_numpy(),
                    np.frombuffer(b"".join(own.field("sketch").to_pylist()), np.uint16).reshape(len(own), -1),
                    np.frombuffer(b"".join(own.field("fine").to_pylist()), np.uint8).reshape(len(own), -1))

        for batch in batches:
            a, b = [], []
            for k, (band, main) in enumerate(zip(batch.column("band").to_pylist(), batch.column("main").to_pylist(), strict=True)):
                x, x_root, x_sketch, x_fine = side(batch.column("left")[k].values)
                y, y_root, y_sketch, y_fine = side(batch.column("right")[k].values)
                for i in range(len(x)):
                    # Two texts outside the main group meet twice; the smaller one leads.
                    fit = np.flatnonzero((y_root != x_root[i]) & ((y_root == main) | (y > x[i])))
                    same = y_sketch[fit] == x_sketch[i]
                    near = np.count_nonzero(same, axis=1) >= (similarity - SLACK) * same.shape[1]
                    fit, same = fit[near], same[near]
                    fit = fit[same.reshape(len(fit), bands, x_sketch.shape[1] // bands).all(axis=2).argmax(axis=1) == band]
                    near = (y_fine[fit] == x_fine[i]).mean(axis=1)
                    fit, near = fit[near >= least], near[near >= least]
                    if closest:
                        fit = fit[np.argsort(-near, kind="stable")]
                        fit = fit[np.unique(y_root[fit], return_index=True)[1]]
                    a += [x[i]] * len(fit)
                    b += y[fit].tolist()
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    found = left.join(right, ["key", "j"]).select("band", "main", "left", "right").mapInArrow(compare, "a long, b long")
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose weighted word shingles have at least the given probability Jaccard similarity.

    Needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Identical texts always share a group, empty and null texts too; a text without
    words has no other near duplicates. A text of fewer than ``width`` words is one
    shingle. Returns one row per document: doc_id, group_id (the smallest doc_id of
    the group), copy_of (the smallest doc_id with the same text), group_size, kept.
    """
    signed = saved(_signed(docs, width, bands, rows), "signatures")
    copies = saved(signed.groupBy("digest").agg(F.min("doc_id").alias("copy_of")), "texts")
    texts = signed.where("sketch is not null").join(copies, F.col("doc_id") == F.col("copy_of"), "left_semi")
    banded = texts.select("doc_id", F.posexplode("bands").alias("band", "value")).select(
        "doc_id", "band", F.xxhash64("band", "value").alias("key"))
    # One leader for each bucket; it is the same in most buckets of a group, so few pairs arise.
    order = F.struct(F.xxhash64("doc_id").alias("h"), "doc_id")
    leaders = banded.groupBy("key").agg(F.min(order)["doc_id"].alias("leader"), F.count("*").alias("n")).where("n > 1")
    buckets = saved(banded.join(leaders.drop("n"), "key"), "buckets")
    sets = saved(_shingle_sets(docs, buckets.select("doc_id").distinct(), width), "shingles")
    pairs = buckets.where("doc_id <> leader").select(
        F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct()
    links = saved(_verified(pairs, sets, similarity), "verified")
    roots = connected_components(links, 1)
    sketches = saved(texts.select("doc_id", "sketch").join(sets.select("doc_id", "fine"), "doc_id"), "sketches")
    # Once the closest pairs have joined most groups, every promising pair between groups is compared.
    for closest in (True, False):
        more = saved(_verified(_remaining(buckets, sketches, roots, similarity, bands, closest), sets, similarity), "verified")
        links = links.union(more)
        roots = connected_components(links)
    grouped = (signed.select("doc_id", "digest").join(copies, "digest")
               .join(roots.withColumnRenamed("id", "copy_of"), "copy_of", "left")
               .select("doc_id", F.coalesce("root", "copy_of").alias("group_id"), "copy_of"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select(
        "doc_id", "group_id", "copy_of", "group_size", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
