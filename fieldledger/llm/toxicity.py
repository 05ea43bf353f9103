"""Toxicity of texts, scored after their disguised words are restored.

What makes a text toxic is learned as a list of words and word beginnings, since insults
are inflected too. An entry counts once for each different word pair around it, so copies
of one labelled text are no evidence; it is listed if toxic texts hold it far more often
than chance allows among all entries tried.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import adam, sample_per_class, saved, sigmoid
from fieldledger.llm.deobfuscate import Restorer, WordReader, character_counts

TOXIC_TEXTS = 2000
CLEAN_TEXTS = 5000
BEGINNINGS = (4, 5, 6)
LEAST_PLACES = 5
MOST_EVIDENCE = 10.0


def entries(word: str) -> list[str]:
    """A word and its beginnings, which end with a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


@dataclass
class ToxicityModel:
    counts: np.ndarray
    evidence: dict[str, float] = field(default_factory=dict)
    slope: float = 0.0
    base: float = 0.0


class Weigher:
    """Sums up the evidence in texts; remembers the listed entry of recent words."""

    MOST_REMEMBERED = 1 << 18

    def __init__(self, model: ToxicityModel) -> None:
        self._evidence = model.evidence
        self._reader = WordReader(Restorer(model.counts))
        self._known: dict[str, str | None] = {}

    def _entry(self, word: str) -> str | None:
        listed = [e for e in entries(word) if e in self._evidence]
        return max(listed, key=self._evidence.__getitem__) if listed else None

    def weigh(self, text: str) -> float:
        """The evidence of all different listed entries, up to a limit."""
        if len(self._known) > self.MOST_REMEMBERED:
            self._known.clear()
        found = set()
        for word in set(self._reader.words(text)):
            if word not in self._known:
                self._known[word] = self._entry(word)
            found.add(self._known[word])
        return min(MOST_EVIDENCE, sum(self._evidence[e] for e in found - {None}))


def _places(toxic: DataFrame, model: ToxicityModel) -> dict[str, int]:
    """Entries of toxic texts with at least ``LEAST_PLACES`` different surroundings, and how many."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(Restorer(model.counts))
        for batch in batches:
            rows = set()
            for text in batch.column("text").to_pylist():
                words = ["", *reader.words(text), ""]
                around = {e: f"{a} {b}" for a, word, b in zip(words, words[1:], words[2:], strict=False)
                          for e in entries(word)}
                rows.update(around.items())
            columns = list(zip(*rows, strict=True)) or [[], []]
            yield pa.RecordBatch.from_pydict({"entry": pa.array(columns[0], pa.string()),
                                              "around": pa.array(columns[1], pa.string())})

    rows = toxic.select("text").mapInArrow(read, "entry string, around string")
    counts = rows.select("entry", F.xxhash64("around").alias("around")).distinct().groupBy("entry").count()
    return {r["entry"]: r["count"] for r in counts.where(F.col("count") >= LEAST_PLACES).collect()}


def _texts_with(clean: DataFrame, wanted: frozenset[str], model: ToxicityModel) -> dict[str, int]:
    """In how many clean texts each wanted entry occurs."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(Restorer(model.counts))
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total.update({e for word in set(reader.words(text)) for e in entries(word)} & wanted)
        yield pa.RecordBatch.from_pydict({"entry": pa.array(list(total), pa.string()),
                                          "n": pa.array(list(total.values()), pa.int64())})

    rows = clean.select("text").mapInArrow(read, "entry string, n long")
    return {r["entry"]: r["n"] for r in rows.groupBy("entry").agg(F.sum("n").alias("n")).collect()}


def train(texts: DataFrame, labelled: DataFrame, toxic_texts: int = TOXIC_TEXTS,
          clean_texts: int = CLEAN_TEXTS) -> ToxicityModel:
    """Learn from about ``toxic_texts`` toxic and ``clean_texts`` other texts at most.

    ``texts`` (text) gives the character model and is counted whole; ``labelled`` has
    doc_id, text and toxic (0 or 1).
    """
    model = ToxicityModel(character_counts(texts))
    usable = labelled.where(F.col("toxic").isin(0, 1)).withColumn("text", F.coalesce("text", F.lit("")))
    sample = saved(sample_per_class(usable.where("toxic = 1"), "doc_id", "toxic", toxic_texts)
                   .union(sample_per_class(usable.where("toxic = 0"), "doc_id", "toxic", clean_texts)), "sample")
    toxic, clean = (sample.where(F.col("toxic") == k) for k in (1, 0))
    sizes = toxic.count(), clean.count()
    if not all(sizes):
        model.base = 12.0 if sizes[0] else -12.0
        return model
    places = _places(toxic, model)
    held = _texts_with(clean, frozenset(places), model)
    share = sizes[0] / sum(sizes)
    for entry, n in places.items():
        m = held.get(entry, 0)
        rate = n / (n + m)
        gain = n * np.log(rate / share) + (m * np.log((1 - rate) / (1 - share)) if m else 0)
        if rate > share and gain > np.log(len(places)) + 3:
            model.evidence[entry] = float(np.log((n + 0.5) / (m + 0.5) * sizes[1] / sizes[0]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigher = Weigher(model)
        for batch in batches:
            found = [weigher.weigh(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").cast(pa.int32()),
                                              "weight": batch.column("weight"), "evidence": pa.array(found, pa.float64())})

    rows = sample.select("text", "toxic", "weight").mapInArrow(weigh, "toxic int, weight double, evidence double")
    y, w, x = np.array([(r["toxic"], r["weight"], r["evidence"]) for r in rows.collect()]).T
    w = w / w.sum()

    def gradient(params: list[np.ndarray]) -> list[np.ndarray]:
        gap = w * (sigmoid(params[0] * x + params[1]) - y)
        return [np.array((gap * x).sum() + 1e-4 * params[0]), np.array(gap.sum())]

    slope, base = adam(gradient, [np.array(0.5), np.array(0.0)], 600, 0.05)
    model.slope, model.base = max(float(slope), 0.0), float(base)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns but ``text``, with ``score`` added or replaced: the probability that a text is toxic.

    A null or empty text scores as one without listed words.
    """
    rows = docs.select(*(c for c in docs.columns if c not in ("text", "score")), F.coalesce("text", F.lit("")).alias("text"))
    schema = rows.drop("text").schema.add("score", "double")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigher = Weigher(model)
        for batch in batches:
            found = np.array([weigher.weigh(text) for text in batch.column("text").to_pylist()])
            out = {c: batch.column(c) for c in batch.schema.names if c != "text"}
            out["score"] = pa.array(sigmoid(model.slope * found + model.base))
            yield pa.RecordBatch.from_pydict(out)

    return rows.mapInArrow(rate, schema)
