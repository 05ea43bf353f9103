"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, documents, folder of tables). It works on all that the
stage before it kept, and its result is written and read again before the next one. An
empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm import exact_dedup, language_id, mixture, near_dedup, packing
from fieldledger.llm.common import saved
from fieldledger.llm.jobs import vocabulary


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a letter, null and empty texts too.

    If no document has a language to learn from, all others stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letter("text"))
    return language_id.identify(docs, model, [F.struct("*").alias("row")]).where("lang_pred <> 'und'").select("row.*")


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of identical texts; a null text is an empty one."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of nearly identical texts."""
    return near_dedup.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source to its target weight, in training order; rows repeat as often as they are taken."""
    return mixture.mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack every row into sequences of 1024 tokens; later sequences hold later stretches of the mix."""
    return packing.packed_documents(packing.in_stretches(docs), vocabulary(), 1024)


STAGES = [
    ("language", known_language),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
