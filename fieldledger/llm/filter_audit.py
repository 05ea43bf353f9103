"""How text filters interact: what each removes alone, after others, and in every order.

Each document fails some of the filters. Which ones is all that the order of filters can
depend on, so documents are first counted by the set they fail; every order is then
worked out from these counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.byte_profile import profiles
from fieldledger.llm.common import saved

MEASURES = ("words", "distinct_words", "capitals", "symbols", "code_points")
#: Each filter's letter and when a document fails it; E, a copy of an earlier text, is found apart.
CONDITIONS = {
    "A": "words < 100",
    "B": "100 * distinct_words < 80 * words",
    "C": "100 * capitals > 10 * code_points",
    "D": "symbols > 0",
}
COPY = "E"


def measured(docs: DataFrame) -> DataFrame:
    """All columns but ``text``, with the counts of ``MEASURES`` and ``digest``, the text's SHA-256.

    Needs ``text``; a null counts as empty. Columns with the names of counts are replaced.
    """
    added = (*MEASURES, "digest", "text")
    rows = docs.select(*(c for c in docs.columns if c not in added), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    schema = rows.drop("text").schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = profiles(batch.column("text"))
            out = {c: batch.column(c) for c in batch.schema.names if c != "text"}
            yield pa.RecordBatch.from_pydict(out | {name: pa.array(found[name]) for name in MEASURES})

    return rows.mapInArrow(count, schema)


def _by_failures(rows: DataFrame) -> DataFrame:
    """Documents counted by part, good, toxic and ``fails``, the set of filters that they fail, as bits.

    ``rows``: doc_id, digest, part, good, toxic and fails without copies. A copy is a row whose
    text occurs with a smaller doc_id. The first rows of all texts are found by a minimum,
    which is taken before the shuffle too, so a text with very many copies is no burden.
    """
    kind = ["part", "good", "toxic", "fails"]
    one = rows.groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*kind)).alias("rows"))  # repeated rows only
    first = (one.groupBy("digest").agg(F.min(F.struct("doc_id", "rows")).alias("first"))
             .select(F.inline("first.rows")).groupBy(*kind).agg(F.count("*").alias("n")))
    every = rows.groupBy(*kind).agg(F.count("*").alias("n"))
    copies = F.lit(1 << len(CONDITIONS))
    later = every.union(first.withColumn("n", -F.col("n"))).withColumn("fails", F.col("fails").bitwiseOR(copies))
    return first.union(later).groupBy(*kind).agg(F.sum("n").alias("n"))


def interactions(rows: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, for each part.

    ``rows``: one per document with doc_id, digest, part, good and toxic (booleans) and the
    columns that ``CONDITIONS`` name. Returns part, filter_order, step and, in documents: kept after
    the step, removed by it, redundant (fail it but were removed before), unique_fails (fail no
    other filter), good_lost, toxic_lost, and shapley: what the filter removes in all orders together.
    """
    letters = [*CONDITIONS, COPY]
    fails = sum((F.when(F.expr(c), 1 << k).otherwise(0) for k, c in enumerate(CONDITIONS.values())), F.lit(0))
    counted = _by_failures(rows.select("doc_id", "digest", "part", "good", "toxic", fails.alias("fails")))
    steps = []
    for order in permutations(range(len(letters))):
        name = "".join(letters[k] for k in order)
        steps += [{"filter_order": name, "step": i + 1, "before": sum(1 << k for k in order[:i]), "own": 1 << own}
                  for i, own in enumerate(order)]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,before:int,own:int>>")
    pairs = counted.select("*", F.inline(listed))
    own = F.col("fails").bitwiseAND(F.col("own")) != 0
    before = F.col("fails").bitwiseAND(F.col("before")) != 0
    removed = own & ~before
    # Among the filters that a document fails, each comes first in an equal share of all orders.
    first_in = f"n * {factorial(len(letters))} div bit_count(fails)"

    def total(which: Column, value: str = "n") -> Column:
        return F.sum(F.when(which, F.expr(value)).otherwise(0)).cast("long")

    return pairs.groupBy("part", "filter_order", "step").agg(
        total(~own & ~before).alias("kept"), total(removed).alias("removed"), total(own & before).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"), total(own, first_in).alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of five text filters, by language.

    A document fails A with under 100 words, B if under 80% of its words are different, C if over
    10% of its code points are A to Z, D if it holds one of ``#$%&*|``, and E if a document
    with a smaller doc_id has the same text. Needs doc_id, text and lang, and of labels doc_id, quality and
    toxic; documents without labels are neither good nor toxic. A null language is part ''.
    An empty table gives an empty result.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = measured(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")).join(marks, "doc_id", "left")
    return interactions(saved(rows.select("doc_id", "digest", "part", *MEASURES, *(
        F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))), "profiles"))


FILTER_AUDIT_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
failed AS (
    SELECT doc_id, part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           len(words) < 100 AS a, 100 * len(list_distinct(words)) < 80 * len(words) AS b,
           100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) AS c,
           regexp_matches(text, '[#$%&*|]') AS d, doc_id > min(doc_id) OVER (PARTITION BY text) AS e
    FROM split LEFT JOIN labels USING (doc_id)),
sets AS (
    SELECT part, good, toxic, n, list_filter(['A', 'B', 'C', 'D', 'E'], lambda x, i: [a, b, c, d, e][i]) AS fails
    FROM (SELECT part, good, toxic, a, b, c, d, e, count(*) AS n FROM failed GROUP BY ALL)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT [p.x, q.x, r.x, s.x, t.x] AS o FROM letters p, letters q, letters r, letters s, letters t
    WHERE len(list_distinct([p.x, q.x, r.x, s.x, t.x])) = 5),
steps AS (SELECT o, unnest([1, 2, 3, 4, 5]) AS step FROM orders),
counted AS (
    SELECT part, array_to_string(o, '') AS filter_order, step, o[step] AS own,
           sum(n) FILTER (NOT list_has_any(fails, o[:step])) AS kept,
           sum(n) FILTER (list_contains(fails, o[step]) AND NOT list_has_any(fails, o[:step - 1])) AS removed,
           sum(n) FILTER (list_contains(fails, o[step]) AND list_has_any(fails, o[:step - 1])) AS redundant,
           sum(n) FILTER (fails = [o[step]]) AS unique_fails,
           sum(n) FILTER (good AND list_contains(fails, o[step]) AND NOT list_has_any(fails, o[:step - 1])) AS good_lost,
           sum(n) FILTER (toxic AND list_contains(fails, o[step]) AND NOT list_has_any(fails, o[:step - 1])) AS toxic_lost
    FROM sets, steps GROUP BY ALL)
SELECT part, filter_order, step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, own), 0)::BIGINT AS shapley
FROM counted
"""
