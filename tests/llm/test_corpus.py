"""The corpus operators on small made-up rows, compared with plain versions.

All texts, pages and insults here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldledger.llm import (deobfuscate, exact_dedup, html_blocks, language_id, main_text, mixture, near_dedup,
                             neighbours, packing, quality, toxicity, url_rules)
from fieldledger.llm.common import mix64
from fieldledger.llm.jobs import vocabulary
from fieldledger.llm.page_layouts import MARK, labelled_pages
from fieldledger.llm.tokens import byte_bpe_encoder

# Columns whose names clash with those the operators add.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, kept string, "
          "position string, piece string, root string, size string")


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def documents(spark, texts, source="a"):
    rows = [(i, t, "en", source, None, "x", "x", "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "", " ", "a", "a", "\n\n", "é" * 5, "!!! ???", "word " * 30_000, "x" * 200_000, "one two three"]


@pytest.mark.parametrize("prime", [exact_dedup.PRIME, 7])
def test_exact_duplicates_match_grouping_by_text(spark, prime):
    """With a tiny prime most fingerprints collide; the comparison must keep texts apart."""
    rng = random.Random(1)
    texts = ODD + [rng.choice("abcd") * rng.randint(1, 3) for _ in range(80)]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(spark, texts), 1000, prime).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own = groups[text or ""]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(own), len(own), i == max(own))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(12):
        base = sentence(rng, 120).split()
        for _ in range(5):
            own = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                own[rng.randrange(len(own))] = sentence(rng, 1)
            texts.append(" ".join(own))

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "")
            if same or sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: find(i) for i in range(len(texts))}


def edited(rng, words, runs):
    """The words with each run (start, length) replaced by new ones."""
    own = list(words)
    for start, length in runs:
        own[start:start + length] = [f"new{rng.randrange(10**12)}" for _ in range(length)]
    return own


def groups_of(spark, texts):
    return [r.group_id for r in near_dedup.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()]


def test_near_duplicates_just_above_the_threshold(spark):
    """Of the 14 texts of a family the first two are 0.801 alike, all others 0.789 or less."""
    rng = random.Random(13)
    texts = []
    for _ in range(150):
        base = sentence(rng, 140).split()
        texts += [" ".join(edited(rng, base, [(5 + 9 * k, (3, 4)[k] if k < 2 else 5)])) for k in range(14)]
    assert groups_of(spark, texts) == [i - (i % 14 == 1) for i in range(2100)]


def test_groups_join_by_any_of_their_pairs(spark):
    """Two pairs of texts, of which only one text each is 0.801 like the other; the rest are 0.789 alike or less."""
    rng = random.Random(14)
    texts = []
    for _ in range(100):
        first = sentence(rng, 140).split()
        second = edited(rng, first, [(30, 1), (60, 1), (90, 1)])
        texts += [" ".join(own) for own in (first, edited(rng, first, [(139, 1)]), second, edited(rng, second, [(0, 1)]))]
    assert groups_of(spark, texts) == [i - i % 4 for i in range(400)]


def weighed(text):
    words = text.split()
    return {k: 1 + np.log(n) for k, n in Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)).items()}


def alike(a, b):
    """The probability Jaccard similarity by its definition."""
    every = a.keys() | b.keys()
    return sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in every) for i in a.keys() & b.keys())


def test_repeated_passages_weigh_by_their_logarithm(spark):
    """Pairs of texts that share most words, and passages that repeat in one of them or in both."""
    rng = random.Random(15)
    texts = []
    for k in range(30):
        shared, extra = sentence(rng, 100), sentence(rng, 8 + k % 10)
        texts += [f"{shared} " + f"{extra} " * (1 + k % 3 * 10), shared + f" {extra}" * (1 + k // 3)]
    near = [alike(weighed(a), weighed(b)) for a, b in zip(texts[::2], texts[1::2], strict=True)]
    assert any(x < 0.8 for x in near) and any(x > 0.8 for x in near)
    assert groups_of(spark, texts) == [i - (i % 2) * (near[i // 2] >= 0.8) for i in range(60)]


def test_verified_similarity_is_probability_jaccard():
    rng = np.random.default_rng(6)
    for _ in range(50):
        x, y = (np.sort(rng.choice(30, rng.integers(1, 20), False)).astype(np.uint64) for _ in range(2))
        v, w = (1 + np.log(rng.integers(1, 9, len(own))) for own in (x, y))
        exact = alike(dict(zip(x.tolist(), v, strict=True)), dict(zip(y.tolist(), w, strict=True)))
        assert near_dedup.probability_jaccard(x, v, y, w) == pytest.approx(exact)


def test_probminhash_estimates_probability_jaccard():
    items = mix64(np.arange(1, 301, dtype=np.uint64))
    a, b = (items[:200], np.ones(200)), (items[50:], np.full(250, 2.0))
    signed = near_dedup.signatures([a, b], 4000)
    p, q = np.r_[np.full(200, 1 / 200), np.zeros(100)], np.r_[np.zeros(50), np.full(250, 1 / 250)]
    both = (p > 0) & (q > 0)
    exact = sum(1 / np.maximum(p / p[i], q / q[i]).sum() for i in np.flatnonzero(both))
    assert abs((signed[0] == signed[1]).mean() - exact) < 0.03


def test_encoder_matches_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = byte_bpe_encoder(vocabulary())
    for text in ["", " ", "a  b \n c ", "don't  stop 12345 ***", "a  <|endoftext|>\n\n b", "日本語 и é x", sentence(random.Random(3), 500)]:
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\t", "\n", " \u3000"])
def test_very_long_white_space(space):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    run = space * (1_200_000 // len(space))
    for text in (f"a{run}b", f"a{run}", f"{run}<|endoftext|> b{run}\nc"):
        assert byte_bpe_encoder(vocabulary())(text) == reference.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(spark):
    rng = random.Random(4)
    texts = ODD[:9] + [sentence(rng, rng.randint(1, 90)) for _ in range(60)]
    encode, size = byte_bpe_encoder(vocabulary()), 64
    rows = packing.packed_documents(documents(spark, texts), vocabulary(), size).collect()
    ids = {i: np.array([*encode(t or ""), 2], "<u4") for i, t in enumerate(texts)}
    at = Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == at[r.doc_id] and r.length <= size
        assert r.length == size or r.piece == 0
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        at[r.doc_id] += r.length
    assert at == Counter({i: len(own) for i, own in ids.items()})
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= size
    assert len(filled) <= 1.1 * sum(filled.values()) / size + 1


def test_plan_is_as_good_as_best_fit_on_single_pieces():
    rng = random.Random(5)
    for _ in range(100):
        counts = {n: rng.choice([0, 1, 2, rng.randint(1, 30)]) for n in range(1, 33)}
        rooms = []
        for n in sorted(counts, reverse=True):
            for _ in range(counts[n]):
                fit = min((i for i, room in enumerate(rooms) if room >= n), key=rooms.__getitem__, default=None)
                if fit is None:
                    rooms.append(32 - n)
                else:
                    rooms[fit] -= n
        assert packing.plan(counts, 32)[1] <= len(rooms) + 1


def test_mix_reaches_targets(spark):
    rng = random.Random(6)
    parts = [documents(spark, [sentence(rng, rng.randint(1, 9)) for _ in range(n)] + ODD[:4], name)
             .withColumn("doc_id", F.col("doc_id") + 1000 * k) for k, (name, n) in enumerate([("b", 600), ("a", 60), (None, 300)])]
    docs = parts[0].union(parts[1]).union(parts[2])
    rows = mixture.mix(docs, rows_per_bucket=100).collect()
    by = {}
    for r in rows:
        by.setdefault(r.doc_id // 1000, []).append(r)
    sizes = [sum(r.size for r in by[k]) for k in (1, 0, 2)]  # in order of their names
    for k, target in zip((1, 0, 2), mixture.targets(sizes, [1, 2, 3]), strict=True):
        assert by[k][0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in by[k]) - target) <= 9
        assert all(r.taken == r.size * len(r.positions) <= 3 * r.size and all(0 <= p <= 1 for p in r.positions)
                   for r in by[k])
    again = mixture.mix(docs, rows_per_bucket=100).collect()
    assert again == rows
    taken = mixture.mixed_documents(docs)
    assert taken.columns == docs.columns and taken.count() == sum(len(r.positions) for r in rows)


def test_targets_stop_at_three_times_the_size():
    assert mixture.targets([10, 1000, 1000], [3, 1, 1]) == [30.0, 990.0, 990.0]
    assert mixture.targets([], []) == [] and mixture.targets([0, 5], [1, 1]) == [0.0, 5.0]


def test_language_on_held_out_texts(spark):
    rng = random.Random(7)
    letters = {"aa": "abcde", "bb": "cdefgh", "cc": "éàab", "dd": "xyzab", "ee": "opqr", "ff": "жшщab"}
    rows = [(i, " ".join("".join(rng.choice(own) for _ in range(5)) for _ in range(30)), lang)
            for i, (lang, own) in enumerate(list(letters.items()) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "abc", None)],
                                 "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 180 or doc_id >= 900"), rows_per_language=100)
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i >= 180]) > 0.95
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred in letters
    nothing = language_id.train(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_codewords_differ():
    for classes in (2, 4, 5, 9, 40):
        code = language_id.codewords(classes)
        distance = (code[:, None] != code).sum(axis=2) + 99 * np.eye(classes)
        assert distance.min() >= (1 if classes == 2 else 2)


def reader_of(text):
    counts = np.zeros((27,) * 4)
    codes = [0 if c == " " else ord(c) - 96 for c in text]
    for own in zip(codes, codes[1:], codes[2:], codes[3:], strict=False):
        counts[own] += 1
    return deobfuscate.WordReader(deobfuscate.Restorer(counts))


# Made-up text for the character model.
SPOKEN = "the idiot and the stupid moron said trash to a worthless loser as a well known committee took the book " * 20


@pytest.mark.parametrize("typed, words", [
    ("1d10t tr@sh, m0r0n!! stuuupid i.d.i.o.t worthle$$", ["idiot", "trash", "moron", "stupid", "idiot", "worthless"]),
    ("1d107 id-iot st-up-id iiddiioott", ["idiot", "idiot", "stupid", "idiot"]),
    ("m0rón!", ["morón"]), ("well-known committee took 2023 10:30 book", ["well", "known", "committee", "took", "2023", "10:30", "book"])])
def test_disguised_words_are_restored(typed, words):
    assert reader_of(SPOKEN).words(typed) == words


@pytest.mark.parametrize("typed, words", [("so l o s e r.", ["loser"]), ("l  o  s  e  r", ["loser"]), ("l\to\ts\te\tr", ["loser"]),
                                          ("l o s e r m o r o n", ["loser", "moron"]), ("l o s e r  m o r o n", ["loser", "moron"])])
def test_spaced_words_are_joined(typed, words):
    assert reader_of(SPOKEN).words(typed)[-len(words):] == words


def test_viterbi_finds_the_best_of_all_readings():
    rng = random.Random(16)
    restorer = reader_of(SPOKEN)._restorer
    for _ in range(150):
        word = "".join(rng.choice("idot015$|.-ll  é") for _ in range(rng.randrange(1, 7))).strip() or "1"
        price = {}
        for reading in product(*restorer.lattice(word)):
            text = "".join(letters for letters, _ in reading)
            own = restorer.cost(text + "\0")[0] + sum(cost for _, cost in reading)
            price[text] = min(own, price.get(text, np.inf))
        assert price[restorer.restore(word)] == pytest.approx(min(price.values()))
    assert len(restorer.restore("ab1" * 30_000)) >= 60_000


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words, toxic = sentence(rng, 30).split(), int(i % 4 == 0)
        if toxic:
            words[rng.randrange(30)] = rng.choice(["gromlik", "zwuffel" + rng.choice(["en", "ig", "ung"])])
        rows.append((i, " ".join(words), toxic, "x"))
    docs = spark.createDataFrame([*rows, (900, None, None, "x"), (901, "gr0ml1k", None, "x")],
                                 "doc_id long, text string, toxic int, score string")
    model = toxicity.train(docs, docs.where("doc_id < 400"))
    got = {r.doc_id: r.score for r in toxicity.score(docs.drop("toxic"), model).collect()}
    assert np.mean([(got[i] >= 0.7) == bool(toxic) for i, _, toxic, _ in rows[400:]]) > 0.97
    assert got[900] < 0.3 and got[901] >= 0.7


def test_quality_from_positives_and_unlabelled(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 60) if i % 3 else (sentence(rng, 1) + "### ") * 40, int(bool(i % 3)), "x") for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None, "x")], "doc_id long, text string, quality int, score string")
    model = quality.train(docs, docs.where("doc_id < 400"))
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(good) for i, _, good, _ in rows[400:]]) > 0.97
    assert 0 <= got[900] <= 1


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9, 1.0])
def test_share_of_good_is_found_without_bad_labels(share):
    rng = np.random.default_rng(19)
    good = rng.normal(size=(3000, 4))
    bad = rng.normal(size=(4000, 4)) + [3, 0, 0, -3]
    mixed = np.where(rng.random((4000, 1)) < share, rng.normal(size=(4000, 4)), bad)
    assert abs(quality.share_of_good(good, mixed) - share) < 0.07


def test_quality_reads_only_labels_of_good_texts(spark):
    rng = random.Random(20)
    rows = [(i, sentence(rng, 60) if i % 4 else "$$ ## " * rng.randint(5, 50), int(bool(i % 4))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    positives = docs.where("quality = 1 and doc_id < 500")
    got = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, positives)).collect()}
    assert np.mean([(got[i] >= 0.3) == bool(good) for i, _, good in rows]) > 0.98
    assert quality.train(docs, positives.where("quality = 0")) is None


def test_url_rules_match_plain_lookup(spark):
    rng = random.Random(10)
    hosts = ["a.org", "x.a.org", "b.org", "xa.org", "A.ORG", "org", "c.com", "..", ""]
    paths = ["", "/", "/en/", "/en/1", "/es/2?q=/en/", "#/en/", "?x"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{h}{p}" for h in hosts for p in paths] + [None, "", "a.org/en/"]
    rules = [("allow", "org", "/"), ("block", "a.org", "/en/"), ("allow", "a.org", "/en/1"), ("block", "com", "")]
    rules += [("block", f"h{i}.net", "/") for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (got[i].host, got[i].path) == (host, path)
        assert (got[i].rule, got[i].verdict) == (max(fits)[1:] if fits else (None, "allow"))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(1200, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0]), (5100, [])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.search(data, F.col("vec_id") % 20 == 0, 20, parts=8).collect():
        found.setdefault(r.query_id, {})[r.rank] = r
    exact = vectors.astype(float)
    assert found.keys() == set(range(0, 1200, 20))
    hits = 0
    for i, own in found.items():
        assert sorted(own) == list(range(1, 21))
        near = (exact * exact[i]).sum(axis=1)
        best = [j for j in np.lexsort((np.arange(1200), -near)) if j != i][:20]
        hits += len(set(best) & {r.vec_id for r in own.values()})
        assert all(r.score == pytest.approx(near[r.vec_id]) for r in own.values())
    assert hits / 20 / len(found) >= 0.9
    tied = [found[100][k].vec_id for k in range(1, 21) if 100 <= found[100][k].vec_id < 160]
    assert len(tied) > 10 and tied == list(range(101, 101 + len(tied)))
    few = neighbours.search(data.where("vec_id < 5 or vec_id > 1200"), F.col("vec_id") % 20 == 0, 20)
    assert few.count() == 4


@pytest.mark.parametrize("parts", [None, 12])
def test_every_query_finds_enough(spark, parts):
    """Clusters much smaller than the number of neighbours wanted, and one vector that is longer than the rest."""
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(60, 32)) * 5
    rows = [(i, (centres[i % 60] + rng.normal(size=32) * 0.1).tolist()) for i in range(400)] + [(900, [1.0] * 33)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(data, F.col("vec_id") % 20 == 0, 20, parts).groupBy("query_id").count().collect()
    assert dict(map(tuple, found)) == dict.fromkeys(range(0, 400, 20), 20)


def test_main_text_of_held_out_layouts():
    model, wrong, total = main_text.train(), 0, 0
    for page in labelled_pages(60, seed=99):
        blocks = html_blocks.leaf_blocks(page)
        marked = [b.text.startswith(MARK) for b in blocks]
        for block in blocks:
            block.text = block.text.removeprefix(MARK) or "-"
        wrong += sum(a != b for a, b in zip(marked, model.is_main(blocks), strict=True))
        total += len(blocks)
    assert wrong < 0.02 * total


@pytest.mark.parametrize("icon", ['<svg class="x"/>', "<svg/>", "<svg>", '<svg class="x"><title>No</title></svg>'])
def test_text_after_an_icon_is_kept(icon):
    assert [b.text for b in html_blocks.leaf_blocks(f"<p>One</p>{icon}<p>Two</p>")] == ["One", "Two"]
    if icon.endswith("/>"):
        assert [b.text for b in html_blocks.leaf_blocks(f"{icon}<p>One</p><svg>No</svg><p>Two")] == ["One", "Two"]


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><script>var a="<p>";</script></head><body><nav><a href="/">Home</a></nav>'
            '<article><h1>All  about\n it</h1><p>First &amp; <b>best.<p>Second<br>line.<div class="ad">Buy this.</div>'
            '</article><!-- <p>x</p> --><footer>&copy; us</footer>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<p"), (5, "u", "<script>x")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract(pages).collect()}
    assert got[1].text == "All about it\n\nFirst & best.\n\nSecond line." and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == got[5].text == ""


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert exact_dedup.exact_duplicates(docs).count() == near_dedup.near_duplicates(docs).count() == 0
    assert packing.packed_documents(docs, vocabulary()).count() == mixture.mix(docs).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_rules.judge_urls(pages, [("block", "a", "/")]).count() == main_text.extract(pages).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.search(vectors, F.col("vec_id") % 20 == 0).count() == 0
    labelled = docs.select("doc_id", "text", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    assert toxicity.score(docs, toxicity.train(docs, labelled)).count() == 0
    assert quality.score(docs, quality.train(docs, labelled)).count() == 0


def test_pipeline_on_few_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(12)
    texts = ODD[:9] + [sentence(rng, 80) for _ in range(40)]
    documents(spark, texts + texts).withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(
        str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 20 and packed.where("offset + length > 1024").isEmpty()


def test_pipeline_keeps_unlabelled_documents_and_the_order_of_the_mix(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(17)
    rows = [(i, sentence(rng, 12) if i else "123 !", None, f"s{i % 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 399
    assert corpus_pipeline.known_language(spark, docs.where("false"), "").count() == 0
    docs.repartition(5).write.parquet(str(tmp_path / "mix"))
    stored = spark.read.parquet(str(tmp_path / "mix"))
    stretched = packing.in_stretches(stored, most=4, rows=50)
    place = {r.doc_id: r[packing.STRETCH] for r in stretched.collect()}
    assert sorted(Counter(place.values()).items()) == [(0, 100), (1, 100), (2, 100), (3, 100)]
    packed = packing.packed_documents(stretched, vocabulary(), 64).collect()
    order = sorted((r.sequence_id, place[r.doc_id]) for r in packed)
    assert len({r.doc_id for r in packed}) == 400 and [s for _, s in order] == sorted(s for _, s in order)
