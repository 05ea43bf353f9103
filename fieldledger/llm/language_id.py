"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1 bits. For each bit a binary classifier over
hashed character n-grams predicts which side a text's language is on. Decoding takes
the codeword with the smallest loss against all predictions, where a bit counts for a
language as much as its classifier proved right on that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import adam, byte_view, sample_per_class, sigmoid, slices

DIMENSIONS = 4096
ROWS_PER_LANGUAGE = 600
AMBIGUOUS = 0.9

#: Lower-case ASCII letters and all bytes of other letters stay; the rest is a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def ngram_features(column: pa.Array, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Square roots of hashed 2- and 3-gram counts of each text's letters, at unit length."""
    data, at = byte_view(pc.utf8_lower(pc.fill_null(column, "")))
    out = np.zeros((len(column), dimensions), np.float32)
    for first, last in slices(np.diff(at), 1 << 20):
        counts = np.zeros((last - first) * dimensions)
        for start in range(int(at[first]), int(at[last]), 1 << 20):
            run = _LETTERS[data[start:min(at[last], start + (1 << 20) + 2)]].astype(np.uint32)
            row = np.repeat(np.arange(last - first), np.diff(np.clip(at[first:last + 1], start, start + len(run))))
            for width in (2, 3):
                code = sum(run[i:len(run) - width + 1 + i] << np.uint32(8 * i) for i in range(width))
                inside = (row[:len(code)] == row[width - 1:]) & (run[1:len(code) + 1] != 32)
                slot = (code * np.uint32(2654435761) + np.uint32(width * 40503)) >> np.uint32(7)
                place = row[:len(code)] * dimensions + slot % np.uint32(dimensions)
                counts += np.bincount(place[inside], minlength=len(counts))
        out[first:last] = np.sqrt(counts).reshape(last - first, dimensions)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(classes: int) -> np.ndarray:
    """A +1/-1 codeword for each class: every split of up to five classes, else random bits.

    Of a hundred random codes the one with the largest least distance is taken.
    """
    if classes <= 5:
        bits = [[1] + [1 if (split >> i) & 1 else -1 for i in range(classes - 1)]
                for split in range(2 ** (classes - 1) - 1)]
        return np.array(bits, dtype=float).T.reshape(classes, -1)
    random = np.random.default_rng(5)
    length = int(np.ceil(10 * np.log2(classes)))
    codes = [random.choice([-1.0, 1.0], (classes, length)) for _ in range(100)]
    return min(codes, key=lambda c: (c @ c.T - 2 * length * np.eye(classes)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, features: np.ndarray) -> np.ndarray:
        """The weighted loss of every codeword for each row."""
        margin = features @ self.weights[:-1] + self.weights[-1]
        return np.stack([np.logaddexp(0, -margin * word) @ own
                         for word, own in zip(self.code, self.trust, strict=True)], axis=1)


def train(labelled: DataFrame, label: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE,
          dimensions: int = DIMENSIONS) -> LanguageModel:
    """Fit the bit classifiers on at most about ``rows_per_language`` texts of each language."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ngram_features(batch.column("text"), dimensions).astype(np.float16)
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"),
                                              "vector": pa.array([v.tobytes() for v in found], pa.binary())})

    usable = labelled.where(F.col("text").isNotNull() & F.col(label).isNotNull())
    sample = sample_per_class(usable, "doc_id", label, rows_per_language)
    rows = sample.select(F.col(label).alias("label"), "text").mapInArrow(
        vectors, "label string, vector binary").collect()
    languages = sorted({r["label"] for r in rows})
    code = codewords(len(languages)) if languages else np.zeros((0, 0))
    x = np.array([np.frombuffer(r["vector"], np.float16) for r in rows], np.float32).reshape(-1, dimensions)
    own = np.searchsorted(languages, [r["label"] for r in rows]) if rows else np.zeros(0, int)
    side = code[own].astype(np.float32)

    def gradient(params: list[np.ndarray]) -> list[np.ndarray]:
        weights, bias = params
        slope = -side * sigmoid(-side * (x @ weights + bias)) / max(1, len(x))
        return [x.T @ slope + 1e-5 * weights, slope.sum(axis=0)]

    weights, bias = adam(gradient, [np.zeros((dimensions, code.shape[1]), np.float32),
                                    np.zeros(code.shape[1], np.float32)], steps=80, rate=0.3)
    right = (side * (x @ weights + bias)) > 0
    trust = np.array([right[own == k].mean(axis=0) for k in range(len(languages))]).reshape(code.shape)
    return LanguageModel(languages, code, np.vstack([weights, bias]), trust)


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, keep: list[Column | str] | None = None) -> DataFrame:
    """Predict each text's language.

    Needs ``doc_id`` and ``text``. Returns doc_id, the columns in ``keep``, lang_pred, score
    (0 to 1) and ambiguous (the best codeword is hardly nearer than the next). A null text
    or one without a letter is ``und`` with score 0, as is every text if nothing was learned.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            best = np.zeros(batch.num_rows, int)
            for at in range(0, batch.num_rows, 256):
                loss = model.losses(ngram_features(batch.column("text").slice(at, 256), len(model.weights) - 1))
                near = np.exp(loss.min(axis=1, keepdims=True) - loss)
                best[at:at + 256], score[at:at + 256] = loss.argmin(axis=1), 1 / near.sum(axis=1)
            known = batch.column("lettered").to_numpy(zero_copy_only=False)
            out = {c: batch.column(c) for c in batch.schema.names if c not in ("text", "lettered")}
            out["lang_pred"] = pa.array([model.languages[b] if k else "und" for b, k in zip(best, known, strict=True)],
                                        pa.string())
            out["score"] = pa.array(np.where(known, score, 0.0))
            out["ambiguous"] = pa.array(known & (score < AMBIGUOUS))
            yield pa.RecordBatch.from_pydict(out)

    rows = docs.select("doc_id", *(keep or []), "text",
                       has_letter("text").alias("lettered"))
    schema = (rows.drop("text", "lettered").schema.add("lang_pred", "string").add("score", "double")
              .add("ambiguous", "boolean"))
    if not model.languages:
        return rows.drop("text", "lettered").withColumns(
            {"lang_pred": F.lit("und"), "score": F.lit(0.0), "ambiguous": F.lit(False)})
    return rows.mapInArrow(predict, schema)
