"""URL rules looked up in Bloom filter cascades, without a join.

A cascade answers exactly for every key of a known universe: its first filter holds
the listed keys, the second the keys of the universe that pass the first by accident,
the third the listed keys that pass the second by accident, and so on until no
accident is left. Here the universe is every (host suffix, path prefix) of the
corpus that a rule could name, so one pass over the URLs finds all accidents of the
first filter; what follows only concerns sets about as large as the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import mix64

Rule = tuple[str, str, str]
HASHES = 8


@dataclass
class BloomFilter:
    bits: np.ndarray
    salt: int

    def _places(self, keys: np.ndarray) -> np.ndarray:
        salted = mix64(keys ^ np.uint64(self.salt))
        steps = np.arange(HASHES, dtype=np.uint64)[:, None]
        return (salted[:, 0] + steps * (salted[:, 1] | np.uint64(1))) % np.uint64(len(self.bits))

    @classmethod
    def of(cls, keys: np.ndarray, rate: float, salt: int) -> BloomFilter:
        """A filter of 128-bit keys that other keys pass with about the given probability."""
        size = int(np.ceil(len(keys) * HASHES / -np.log1p(-rate ** (1 / HASHES)))) + 64
        made = cls(np.zeros(size, bool), salt)
        made.bits[made._places(keys)] = True
        return made

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[self._places(keys)].all(axis=0)


@dataclass
class Cascade:
    levels: list[BloomFilter]

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for keys of the universe."""
        found = np.full(len(keys), len(self.levels) % 2 == 1)
        going = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            passed = level.has(keys[going])
            found[going[~passed]] = depth % 2 == 1
            going = going[passed]
        return found


def _hashed(key) -> F.Column:
    return F.array(F.xxhash64(key), F.xxhash64(F.lit("second"), key))


def _matrix(lists: pa.Array) -> np.ndarray:
    """Pairs of 64-bit hashes as rows."""
    return lists.flatten().to_numpy().view(np.uint64).reshape(-1, 2)


def _in_list(keys: np.ndarray, listed: np.ndarray) -> np.ndarray:
    pair = np.dtype([("a", np.uint64), ("b", np.uint64)])
    return np.isin(np.ascontiguousarray(keys).view(pair).ravel(), np.ascontiguousarray(listed).view(pair).ravel())


def build_cascade(universe: DataFrame, listed: list[str], size: int) -> Cascade:
    """A cascade of the listed keys over a universe of about ``size`` keys.

    ``universe`` has a column ``hashes``, a list of hash pairs per row. The list must fit
    the driver; so do the first filter's accidents, whose expected number is that of the list.
    """
    if not listed:
        return Cascade([])
    spark = universe.sparkSession
    rows = spark.createDataFrame([(key,) for key in listed], "key string").select(_hashed(F.col("key")).alias("h"))
    inside = np.array([r["h"] for r in rows.collect()], np.int64).view(np.uint64)
    first = BloomFilter.of(inside, min(1 / 256, len(listed) / max(size, 1)), 1)

    def accidents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _matrix(batch.column("hashes").flatten())
            keys = np.unique(keys[first.has(keys)], axis=0)
            keys = keys[~_in_list(keys, inside)].view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": pa.array(keys[:, 0]), "b": pa.array(keys[:, 1])})

    wrong = universe.select("hashes").mapInArrow(accidents, "a long, b long").distinct().collect()
    outside = np.array([(r["a"], r["b"]) for r in wrong], np.int64).reshape(-1, 2).view(np.uint64)
    levels, held, against = [first], outside, inside
    while len(held):
        levels.append(BloomFilter.of(held, 0.5, len(levels) + 1))
        held, against = against[levels[-1].has(against)], held
    return Cascade(levels)


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` are (verdict, host, path), verdict allow or block. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. Needs ``page_id`` and ``url``; other
    columns are ignored. Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; path: from there up to ``?``, ``#`` or the end. A null URL or one
    without ``://`` has neither. Returns page_id, host, path, rule (host and path of the
    deciding rule, null if none fits) and verdict; no rule means no listing: ``default``.
    """
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), upper, upper.lower()).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    depth = max(host.count(".") + 1 for _, host, _ in rules)
    lengths = sorted({len(path) for _, _, path in rules})
    labels = F.slice(F.reverse(F.split("host", r"\.")), 1, depth)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda n: F.array_join(F.reverse(F.slice(labels, F.lit(1), n)), "."))
    keys = F.flatten(F.transform(hosts, lambda host: F.array(*(
        F.when(F.length("path") >= n, F.concat(host, F.substring("path", 1, n))) for n in lengths))))
    keyed = split.withColumn("keys", F.array_distinct(F.array_compact(keys))).withColumn(
        "hashes", F.transform("keys", _hashed))
    size = pages.count() * depth * len(lengths)
    cascades = {verdict: build_cascade(keyed, [host + path for v, host, path in rules if v == verdict], size)
                for verdict in ("allow", "block")}

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _matrix(batch.column("hashes").flatten())
            texts = batch.column("keys").flatten().to_pylist()
            row = np.repeat(np.arange(batch.num_rows), batch.column("keys").value_lengths().to_numpy())
            rule: list[str | None] = [None] * batch.num_rows
            verdict = [default] * batch.num_rows
            for name, cascade in cascades.items():
                for i in np.flatnonzero(cascade.has(hashes)) if cascade.levels else ():
                    own = rule[row[i]]
                    if own is None or len(texts[i]) >= len(own):
                        rule[row[i]], verdict[row[i]] = texts[i], name
            out = {c: batch.column(c) for c in ("page_id", "host", "path")}
            yield pa.RecordBatch.from_pydict(out | {"rule": pa.array(rule, pa.string()),
                                                    "verdict": pa.array(verdict, pa.string())})

    return keyed.mapInArrow(decide, "page_id long, host string, path string, rule string, verdict string")
