"""Text profiles and the filter audit against plain versions. All texts here are made up."""

import random
import re
from itertools import permutations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from fieldledger.llm import byte_profile, filter_audit

NAMES = ("words", "distinct_words", "capitals", "symbols", "code_points")


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)), len(text))


def texts():
    rng = random.Random(8)
    out = [None, "", " ", "a", "\x0b\x0c\r", "a b   c\x85d", "A" * 300 + " " + "A" * 299 + "B " + "A" * 300,
           "𝄞 é É #", "one  two\tone\none", "x" * 700_000 + " " + "y " * 400_000 + "x" * 700_000, "end ", " start"]
    letters = "ab B\né #x\t"
    return out + ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(300)]


def check():
    column = pa.array(texts(), pa.string())
    for part in (column, column[3:40], column[:0]):
        found = byte_profile.profiles(part)
        assert list(zip(*(found[n].tolist() for n in NAMES), strict=True)) == [plain(t) for t in part.to_pylist()]


def test_profiles_match_plain_counts():
    check()


def test_colliding_words_are_told_apart(monkeypatch):
    """With a hash of two values, only the comparison of bytes keeps words apart."""
    monkeypatch.setattr(byte_profile.SpanTable, "_hashes", lambda self, start, size, text: (size % 2).astype(np.uint64))
    column = pa.array([t for t in texts() if len(t or "") < 1000], pa.string())
    assert byte_profile.profiles(column)["distinct_words"].tolist() == [plain(t)[1] for t in column.to_pylist()]


def rows():
    rng = random.Random(9)
    pool = [None, "", "word " * 120, "A B C", "a # b", " ".join(map(str, range(150))), " ".join(map(str, range(150))) + " |",
            "LOUD " + " ".join(map(str, range(99))), "B" * 50 + " $" + " ".join(map(str, range(99)))]
    return [(i * 7 % 101, rng.choice([None, "", "en", "de"]), rng.choice(pool), "x", "x") for i in range(101)]


def expected(docs, labels):
    order = sorted(docs)
    seen, fails = set(), {}
    for doc_id, lang, text, *_ in order:
        words, different, capitals, symbols, points = plain(text)
        own = [words < 100, 100 * different < 80 * words, 100 * capitals > 10 * points, symbols > 0, (text or "") in seen]
        seen.add(text or "")
        fails[doc_id] = (lang or "", {x for x, failed in zip("ABCDE", own, strict=True) if failed})
    out = []
    for part in {p for p, _ in fails.values()}:
        mine = {i: f for i, (p, f) in fails.items() if p == part}
        removed = {}
        for name in map("".join, permutations("ABCDE")):
            for k, x in enumerate(name):
                removed[name, k + 1] = {i for i, f in mine.items() if x in f and not f & set(name[:k])}
        for (name, step), gone in removed.items():
            x = name[step - 1]
            out.append((part, name, step, sum(not f & set(name[:step]) for f in mine.values()), len(gone),
                        sum(x in f for f in mine.values()) - len(gone), sum(f == {x} for f in mine.values()),
                        sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                        sum(len(g) for (n, s), g in removed.items() if n[s - 1] == x)))
    return sorted(out)


@pytest.fixture(scope="module")
def tables(spark):
    docs = rows()
    labels = {i: (i % 2, i % 3 // 2) for i in range(0, 101, 2)}
    return (docs, labels, spark.createDataFrame(docs, "doc_id long, lang string, text string, digest string, words string"),
            spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"))


def test_audit_matches_every_order_worked_out(tables):
    docs, labels, left, right = tables
    assert sorted(map(tuple, filter_audit.audit(left, right).collect())) == expected(docs, labels)


def test_audit_matches_sql(tables):
    documents, labels = tables[2].toPandas(), tables[3].toPandas()
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("labels", labels)
    want = con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall()
    assert sorted(map(tuple, filter_audit.audit(tables[2], tables[3]).collect())) == sorted(want)


def test_repeated_rows_are_no_copies_of_each_other(spark):
    rows = [(1, "en", "t"), (1, "en", "t"), (2, "en", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (got.kept, got.removed) == (2, 1)
    assert filter_audit.audit(docs.where("false"), labels).collect() == []
