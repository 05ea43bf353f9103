"""The corpus jobs: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm import (exact_dedup, filter_audit, language_id, main_text, merkle, mixture, near_dedup, neighbours,
                             packing, quality, toxicity, url_rules, warc)
from fieldledger.llm.common import fold, table


def vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with identical texts, and which of each group stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose five-word shingles are at least 80% alike, by group."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), vocabulary(), 1024)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three of four folds of the labelled ones."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    model = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs, model, ["held_out"])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with weights 1, 2, 3 by source."""
    return mixture.mix(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    return neighbours.search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def _labelled(spark: SparkSession, folder: str, docs: DataFrame, label: str) -> DataFrame:
    return docs.select("doc_id", "text").join(table(spark, folder, "labels").select("doc_id", label), "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from two of three folds of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "text")
    model = toxicity.train(docs, _labelled(spark, folder, docs.where("not held_out"), "toxic"))
    return toxicity.score(docs, model).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned from four of five folds of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "text")
    seen = docs.where("not held_out")
    model = quality.train(seen, _labelled(spark, folder, seen, "quality"))
    return quality.score(docs, model).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back from it."""
    return warc.archive_pages(table(spark, folder, "pages"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against a copy in which a third lost its capitals."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return merkle.manifest(table(spark, folder, "documents"), F.when(fold(F.col("doc_id"), 3) == 0, lowered).otherwise(F.col("text")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes, in every order, by language."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
