"""The Merkle manifest against a plain recursive version."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from fieldledger.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, root string, path string, tree int, own int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def beside(tree, i):
    out = []
    for level in tree[:-1]:
        start = i // 8 * 8
        out.append(("".join(level[start:i]), "".join(level[i + 1:start + 8])))
        i //= 8
    return out


def expected(rows, found):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf(*r) for r in groups[g]]) for g in names}
    last = levels([trees[g][-1][0] for g in names])
    for k, g in enumerate(names):
        for i, row in enumerate(groups[g]):
            path = beside(trees[g], i) + beside(last, k)
            node = leaf(*row[:4], found(row))
            for left, right in path:
                node = sha(left + node + right)
            yield (row[0], trees[g][0][i], trees[g][-1][0], last[-1][0], sha("".join(a + b for a, b in path)),
                   node, node == last[-1][0])


@pytest.mark.parametrize("sizes", [[1], [1, 1], [8, 9, 64, 65, 2], [512, 513, 1], [4700]])
def test_manifest_matches_plain_trees(spark, sizes):
    rng = random.Random(sum(sizes))
    langs = [None, "", "de", "é", "zz"]
    rows = [(rng.choice([3, 7]) * 10_000 + at * 5000 + i, rng.choice([None, "", "s"]), langs[at], rng.choice([None, 5]),
             rng.choice([None, "", "Ab é", "x" * 999])) for at, n in enumerate(sizes) for i in range(n)]
    rows = list({r[0]: r for r in rows}.values())
    rng.shuffle(rows)

    def found(row):
        return row[4].lower() if row[4] and zlib.crc32(str(row[0]).encode()) % 3 == 0 else row[4]

    docs = spark.createDataFrame([(*r, "x", "x", "x", 1, 1) for r in rows], SCHEMA)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle.manifest(docs, changed).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, found))


def test_many_groups(spark):
    rows = [(i, None, f"{i:04d}", None, "x") for i in range(600)]
    got = merkle.manifest(spark.createDataFrame([(*r, "x", "x", "x", 1, 1) for r in rows], SCHEMA), F.col("text")).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, lambda r: r[4]))


def test_repeated_and_missing_rows(spark):
    one = (7, "s", "en", 1, "text", "x", "x", "x", 1, 1)
    got = merkle.manifest(spark.createDataFrame([one, one, (None, *one[1:])], SCHEMA), F.col("text")).collect()
    assert len(got) == 3 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    empty = merkle.manifest(spark.createDataFrame([], SCHEMA), F.col("text"))
    assert empty.collect() == [] and empty.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
