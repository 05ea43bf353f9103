"""Text quality by positive-unlabelled learning.

Only trusted good texts are labelled; the rest of the web is a mixture of good and bad.
The share of good ones in it is estimated from the two sets alone: where a ranking of
texts is best, nearly all unlabelled ones are good, so their share there against that of
the trusted ones is the share of good. The risk of calling bad texts good is then the
risk on unlabelled texts less the part its good ones cause, and never counts below zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import adam, sample_per_class, sigmoid, unit_hash

TEXTS = 6000
HIDDEN = 24
DECAY = 1e-4

# Slopes of the loss by the outputs for good and unlabelled texts.
Slopes = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def describe(text: str) -> list[float]:
    """Shape of a text: shares of word and character kinds, and how much it repeats."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    plain = sum(map(str.isalnum, words))
    lines = text.split("\n")
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    marks = sum(map(text.count, "#$%&*|<>{}[]=_~^\\/@+"))
    usual = sum(map(text.count, ".,;:'\"?()-"))
    return [np.log1p(len(words)), size / n / 10, plain / n, sum(map(str.isupper, words)) / n,
            sum(map(str.istitle, words)) / n, len(set(words)) / n ** 0.8, again / n, marks / size * 10,
            usual / size * 10, text.count("!") / n, len(set(lines)) / len(lines), sum(map(len, words)) / n / 10]


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def score(self, described: np.ndarray) -> np.ndarray:
        x = np.clip((described - self.centre) / self.spread, -5, 5)
        a, b, c, d = self.weights
        return sigmoid(np.tanh(x @ a + b) @ c + d)


def _network(good: np.ndarray, unlabelled: np.ndarray, slopes: Slopes, steps: int) -> QualityModel:
    centre, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    p, u = (np.clip((x - centre) / spread, -5, 5) for x in (good, unlabelled))
    random = np.random.default_rng(11)
    weights = [random.normal(0, p.shape[1] ** -0.5, (p.shape[1], HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]

    def gradient(params: list[np.ndarray]) -> list[np.ndarray]:
        a, b, c, d = params
        inner = [np.tanh(x @ a + b) for x in (p, u)]
        slope_p, slope_u = slopes(*(h @ c + d for h in inner))
        total = [DECAY * a, np.zeros_like(b), DECAY * c, np.zeros_like(d)]
        for x, h, slope in ((p, inner[0], slope_p / len(p)), (u, inner[1], slope_u / len(u))):
            back = np.outer(slope, c) * (1 - h * h)
            for k, part in enumerate((x.T @ back, back.sum(axis=0), h.T @ slope, slope.sum(keepdims=True))):
                total[k] = total[k] + part
        return total

    return QualityModel(centre, spread, adam(gradient, weights, steps, 0.01))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500) -> QualityModel:
    """Minimise the non-negative unbiased risk for a class prior, with logistic loss."""
    def slopes(out_p: np.ndarray, out_u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bad = np.logaddexp(0, out_u).mean() - prior * np.logaddexp(0, out_p).mean()
        if bad >= 0:
            return np.full_like(out_p, -prior), sigmoid(out_u)
        return prior * sigmoid(out_p), -sigmoid(out_u)  # the bad part is overfitted: step back from it

    return _network(good, unlabelled, slopes, steps)


def share_of_good(good: np.ndarray, unlabelled: np.ndarray, steps: int = 150) -> float:
    """Estimate how many of the unlabelled texts are good, without any text known to be bad.

    A model that tells trusted from unlabelled texts ranks the texts it was not fitted on.
    Above any rank, (share of unlabelled) / (share of trusted) is at least the share sought, and
    equals it where no bad text ranks that high. The rank taken is the one with the smallest
    upper bound of that quotient, so that chance in a short list does not pass for a small share.
    """
    def slopes(out_p: np.ndarray, out_u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -sigmoid(-out_p), sigmoid(out_u)

    found = []
    random = np.random.default_rng(12)
    good, unlabelled = random.permutation(good), random.permutation(unlabelled)
    for half in (0, 1):
        model = _network(good[half::2], unlabelled[half::2], slopes, steps)
        p, u = (np.sort(model.score(x[1 - half::2])) for x in (good, unlabelled))
        above_p = 1 - np.arange(len(p)) / len(p)
        above_u = 1 - np.searchsorted(u, p) / len(u)
        chance = np.sqrt(np.log(40) / 2 / len(p)) + np.sqrt(np.log(40) / 2 / len(u))
        best = np.argmin((above_u + chance) / above_p)
        found.append(above_u[best] / above_p[best])
    least = 1 / (len(unlabelled) + 2)
    return float(np.clip(np.mean(found), least, 1 - least))


def _described(rows: DataFrame) -> np.ndarray:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"x": pa.array(found, pa.list_(pa.float64()))})

    texts = rows.select(F.coalesce("text", F.lit("")).alias("text"))
    return np.array([r["x"] for r in texts.mapInArrow(read, "x array<double>").collect()]).reshape(-1, len(describe("")))


def train(unlabelled: DataFrame, labelled: DataFrame, texts: int = TEXTS) -> QualityModel | None:
    """Fit on about ``texts`` trusted good texts and as many unlabelled ones at most.

    ``labelled`` has doc_id, text and quality; only rows of quality 1 are read, the trusted ones.
    None without at least two trusted and two unlabelled texts.
    """
    good = _described(sample_per_class(labelled.where("quality = 1"), "doc_id", "quality", texts))
    share = texts / max(unlabelled.count(), 1)
    others = _described(unlabelled.where(unit_hash(F.lit("unlabelled"), F.col("doc_id")) < share))
    if min(len(good), len(others)) < 2:
        return None
    return fit(good, others, share_of_good(good, others))


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All columns but ``text``, with ``score`` added or replaced: the probability that a text is good.

    A null text scores as an empty one. Without a model every score is 0.5.
    """
    rows = docs.select(*(c for c in docs.columns if c not in ("text", "score")), F.coalesce("text", F.lit("")).alias("text"))
    if model is None:
        return rows.drop("text").withColumn("score", F.lit(0.5))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([describe(text) for text in batch.column("text").to_pylist()]).reshape(-1, len(model.centre))
            out = {c: batch.column(c) for c in batch.schema.names if c != "text"}
            yield pa.RecordBatch.from_pydict(out | {"score": pa.array(model.score(found))})

    return rows.mapInArrow(rate, rows.drop("text").schema.add("score", "double"))
