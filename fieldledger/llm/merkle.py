"""A Merkle manifest: one digest for a dataset, and a short proof for every row.

Rows are leaves of one tree per group, and the roots of the groups are leaves of a last
tree. A level of a tree is one string of hexadecimal digests. Trees are cut into aligned
blocks of 512 nodes, and each block climbs three levels on its own: a parent is the digest
of a fixed-width substring, and what lies beside a node in that substring is its part of
the proof. The blocks' top digests are the nodes of the next stage, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import saved
from fieldledger.operators.ordinals import with_position

FAN = 8
WIDTH = 64  # characters of a digest
CLIMB = 3  # levels a block climbs in one stage
BLOCK = FAN ** CLIMB
_LEVELS = [f"level_{k}" for k in range(CLIMB + 1)]


def digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of some values, each with its length in bytes before it; a null is ``-``."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _parents(level: Column) -> Column:
    """The next level: each eight digests in a row, or what is left of them, become one."""
    last = F.floor((F.length(level) - 1) / (FAN * WIDTH)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(
        F.substring(level, i * FAN * WIDTH + 1, F.lit(FAN * WIDTH)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes with their levels. ``nodes``: tree, n (its nodes), at (from 0), node, own (anything).

    A tree of several blocks climbs all levels in each of them; the only block of a tree stops at one node.
    """
    order = F.array_sort(F.collect_list(F.struct("at", "node", "own")))
    blocks = nodes.groupBy("tree", "n", F.floor(F.col("at") / BLOCK).alias("block")).agg(order.alias("nodes"))
    blocks = blocks.withColumn(_LEVELS[0], F.array_join(F.transform("nodes", lambda x: x["node"]), ""))
    for below, level in zip(_LEVELS, _LEVELS[1:], strict=False):
        going = (F.col("n") > BLOCK) | (F.length(below) > WIDTH)
        blocks = blocks.withColumn(level, F.when(going, _parents(F.col(below))))
    return saved(blocks.withColumn("top", F.coalesce(*reversed(_LEVELS))), "blocks")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every stage, until each tree has one top."""
    largest = nodes.agg(F.max("n")).first()[0]
    stages = [_blocks(nodes)]
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        stages.append(_blocks(stages[-1].select(
            "tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("at"), F.col("top").alias("node"),
            F.lit(None).cast("int").alias("own"))))
    return stages


def _beside(i: Column) -> Column:
    """For the i-th node of a block: what lies left and right of it and of each of its ancestors."""
    found = []
    for k, (level, above) in enumerate(zip(_LEVELS, _LEVELS[1:], strict=False)):
        at = F.floor(i / FAN ** k).cast("int")
        run = F.substring(level, F.floor(at / FAN).cast("int") * FAN * WIDTH + 1, F.lit(FAN * WIDTH))
        found.append(F.when(F.col(above).isNotNull(), F.struct(
            F.substring(run, F.lit(1), at % FAN * WIDTH).alias("left"),
            F.substring(run, (at % FAN + 1) * WIDTH + 1, F.lit(FAN * WIDTH)).alias("right"))))
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def _descend(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node of the first stage with its path. ``tops``: tree, roots and path above each tree."""
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for blocks in reversed(stages):
        placed = blocks.join(above.withColumnRenamed("at", "block"), ["tree", "block"])
        above = placed.select("tree", "roots", F.inline(F.transform("nodes", lambda x, i: F.struct(
            x["at"].alias("at"), x["own"].alias("own"), F.concat(_beside(i), F.col("path")).alias("path")))))
        if blocks is not stages[0]:
            above = above.drop("own")
    return above


def proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Build the trees over ``leaves`` and give each leaf its proof.

    ``leaves`` needs ``leaf`` (a digest), ``group`` and ``order``. There is one tree per value of
    ``group``, with leaves by ``order``, nulls first, ties by digest. Returns all columns
    plus subroot (of the group), root (of everything, groups in order) and path: what lies
    left and right of the leaf and of each ancestor, from the bottom up. Repeated rows are
    separate leaves. An empty table gives an empty result.
    """
    kept = leaves.columns
    placed = with_position(leaves, [F.col(group).asc_nulls_first(), F.col(order).asc_nulls_first(), F.col("leaf")],
                           [F.col(group).alias("__group"), F.col("leaf").alias("__leaf"), F.struct(*kept).alias("own")], "place")
    groups = placed.groupBy("__group").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    groups = saved(with_position(groups, [F.col("__group").asc_nulls_first()], name="tree"), "groups")
    nodes = placed.join(groups.withColumnRenamed("__group", "its_group"), F.col("__group").eqNullSafe(F.col("its_group")))
    nodes = nodes.select("tree", "n", (F.col("place") - F.col("first")).alias("at"), F.col("__leaf").alias("node"), "own")
    total = groups.count()
    if not total:
        return leaves.select("*", *(F.lit("").alias(c) for c in ("subroot", "root")),
                             F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    stages = _climb(nodes)
    last = _climb(stages[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(total).cast("long").alias("n"),
                                    (F.col("tree") - 1).alias("at"), F.col("top").alias("node"),
                                    F.struct("tree", "top").alias("own")))
    whole = last[-1].select("tree", F.struct(F.col("top").alias("root")).alias("roots"),
                            F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = saved(_descend(last, whole).select(
        F.col("own.tree").alias("tree"), "path",
        F.struct(F.col("own.top").alias("subroot"), F.col("roots.root").alias("root")).alias("roots")), "subroots")
    return _descend(stages, tops).select("own.*", "roots.*", "path")


def proof_digest(path: Column) -> Column:
    """The digest of all digests beside a path, from the bottom up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]), 256))


def manifest(docs: DataFrame, altered: Column) -> DataFrame:
    """The manifest of documents, checked against texts that may have been changed since.

    Needs doc_id, source, lang, n_chars and text; other columns are ignored. ``altered`` is the
    text as found now. Returns doc_id, leaf, subroot (of the language), root, proof_sha256,
    folded_root (which follows from the text found and the stored proof) and verified.
    Nulls count as values of their own; texts are hashed whole.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = saved(docs.select("doc_id", "lang", digest(*fields, F.col("text")).alias("leaf"),
                               digest(*fields, altered).alias("found")), "leaves")
    proven = proofs(leaves, "lang", "doc_id").withColumn("folded_root", folded(F.col("found"), F.col("path")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
