"""Exact duplicates by composable polynomial fingerprints.

Each text is cut into pieces. A piece's fingerprint is a polynomial of its
UTF-8 bytes modulo a prime, and the fingerprint of a text follows from those of
its pieces: ``f(a + b) = f(a) * base ** len(b) + f(b)``. Pieces can therefore be
hashed anywhere, so one huge document is no single unit of work. Texts with
equal fingerprints are then compared piece by piece with one text of their group,
so an accidental collision never joins different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import byte_view, saved

PRIME = (1 << 31) - 1
BASES = (1_000_003, 1_664_525_017 % PRIME)
PIECE_CHARS = 1 << 20
RUN = 1 << 16


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.int64)
    for i in range(1, n):
        out[i] = out[i - 1] * base % prime
    return out


def polynomial(data: np.ndarray, powers: np.ndarray, base: int, prime: int) -> int:
    """The fingerprint of a byte array, from runs that are combined by length."""
    total = 0
    for at in range(0, len(data), RUN):
        run = data[at:at + RUN]
        own = int(np.dot(run.astype(np.int64) + 1, powers[:len(run)][::-1])) % prime
        total = (total * pow(base, len(run), prime) + own) % prime
    return total


def _pieces(docs: DataFrame, piece_chars: int) -> DataFrame:
    """One row for each piece of each text; an empty text has one empty piece."""
    count = F.greatest(F.lit(1), F.ceil(F.length("text") / piece_chars)).cast("int")
    return (docs.withColumn("piece", F.explode(F.sequence(F.lit(0), count - 1)))
            .withColumn("part", F.when(F.length("text") <= piece_chars, F.col("text"))
                        .otherwise(F.substring("text", F.col("piece") * piece_chars + 1, F.lit(piece_chars)))))


def fingerprints(docs: DataFrame, piece_chars: int = PIECE_CHARS, prime: int = PRIME) -> DataFrame:
    """doc_id, text_sha256, n_bytes and the two halves of each text's fingerprint."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [_powers(base, prime, RUN) for base in BASES]
        for batch in batches:
            data, at = byte_view(batch.column("part"))
            sizes = np.diff(at)
            out = {name: batch.column(name) for name in ("doc_id", "text_sha256", "piece")}
            out["n_bytes"] = pa.array(sizes)
            for k, base in enumerate(BASES):
                own = [polynomial(data[a:b], powers[k], base, prime) for a, b in zip(at[:-1], at[1:], strict=True)]
                out[f"hash_{k}"] = pa.array(own, pa.int64())
                out[f"shift_{k}"] = pa.array([pow(base, int(n), prime) for n in sizes], pa.int64())
            yield pa.RecordBatch.from_pydict(out)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pieces = _pieces(texts.withColumn("text_sha256", F.sha2("text", 256)), piece_chars)
    rows = pieces.select("doc_id", "text_sha256", "piece", "part").mapInArrow(
        hashed, "doc_id long, text_sha256 string, piece int, n_bytes long, "
                "hash_0 long, shift_0 long, hash_1 long, shift_1 long")

    def combined(k: int):
        return F.aggregate("pieces", F.lit(0).cast("long"),
                           lambda total, p: (total * p[f"shift_{k}"] + p[f"hash_{k}"]) % prime)

    parts = F.struct("piece", "hash_0", "shift_0", "hash_1", "shift_1")
    return (rows.groupBy("doc_id", "text_sha256")
            .agg(F.sum("n_bytes").alias("n_bytes"), F.array_sort(F.collect_list(parts)).alias("pieces"))
            .select("doc_id", "text_sha256", "n_bytes", combined(0).alias("print_0"), combined(1).alias("print_1")))


def _differing(docs: DataFrame, prints: DataFrame, key: list[str], piece_chars: int) -> DataFrame:
    """Ids of texts that differ from the text with the largest id of their fingerprint."""
    groups = (prints.groupBy(*key).agg(F.max("doc_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    members = prints.join(groups, key).select("doc_id", "first_id")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shared = saved(texts.join(members, "doc_id"), "equal_fingerprints")
    first = _pieces(shared.where("doc_id = first_id"), piece_chars).select(
        "first_id", "piece", F.col("part").alias("first_part"))
    others = _pieces(shared.where("doc_id <> first_id"), piece_chars).select("first_id", "piece", "doc_id", "part")
    return (others.join(first, ["first_id", "piece"], "left")
            .where(~F.col("part").eqNullSafe(F.col("first_part"))).select("doc_id").distinct())


def exact_duplicates(docs: DataFrame, piece_chars: int = PIECE_CHARS, prime: int = PRIME) -> DataFrame:
    """Group documents with identical texts; of each group the largest doc_id stays.

    Needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored. A
    null text counts as empty, and all empty texts form one group. Nothing is
    normalised. Returns one row per document: doc_id, keep_id, group_size, kept,
    text_sha256. An empty table gives an empty result.
    """
    key = ["n_bytes", "print_0", "print_1"]
    prints = saved(fingerprints(docs, piece_chars, prime), "fingerprints")
    differing = _differing(docs, prints, key, piece_chars).withColumn("collided", F.lit(True))
    # Texts that collided with a different text group by their own digest.
    classed = prints.join(differing, "doc_id", "left").withColumn(
        "variant", F.when(F.col("collided"), F.col("text_sha256")).otherwise(F.lit("")))
    classed = classed.select("doc_id", "text_sha256", *key, "variant")
    # Written first, and only groups of several texts: Spark can then split the join where one text has very many copies.
    groups = saved(classed.groupBy(*key, "variant").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"), "groups")
    keep_id = F.coalesce("keep_id", "doc_id")
    return classed.join(groups, [*key, "variant"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
