"""Web archives: round trips, revisits, segments and damage. All pages here are made up."""

import glob
import gzip
import hashlib
import random

import pytest

from fieldledger.llm import warc

SCHEMA = "page_id long, url string, html string, record_type string, payload string, digest string"


def pages(spark, htmls, url="http://a.example/"):
    return spark.createDataFrame([(i, url, h, "x", "x", "x") for i, h in enumerate(htmls)], SCHEMA)


def expected(htmls, least):
    """What a plain reading of the pages says about each record."""
    payloads = [h or "" for h in htmls]
    out = {}
    for i, own in enumerate(payloads):
        last = max(k for k, other in enumerate(payloads) if other == own)
        data = own.encode()
        revisit = len(data) >= least and last != i
        out[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last if revisit else None)
    return out


def test_pages_survive_the_archive(spark):
    rng = random.Random(4)
    tricky = "WARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 9
    htmls = [None, "", "", " ", "é€𝄞" * 400, tricky, tricky, "x" * 100_000, "x" * 100_000, "same" * 30, "same" * 30]
    htmls += ["".join(rng.choice("ab\r\n é") for _ in range(rng.randrange(300))) for _ in range(40)]
    got = warc.archive_pages(pages(spark, htmls), least=50, segment_chars=97, chunk_chars=31).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == expected(htmls, 50) and len(got) == len(htmls)


def test_repeated_rows_and_odd_urls(spark):
    rows = [(1, "http://a/\r\nX: y", "p" * 2000), (1, "http://a/\r\nX: y", "p" * 2000), (1, None, "q"), (3, None, "p" * 2000)]
    got = sorted(map(tuple, warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
                     .select("page_id", "payload_bytes", "record_type", "refers_to").collect()))
    assert got == [(1, 1, "response", None), (1, 2000, "revisit", 3), (3, 2000, "response", None)]


def test_no_pages(spark):
    assert warc.archive_pages(pages(spark, []).where("false")).collect() == []


def archive(spark, htmls, segment_chars):
    folder = warc.write_archives(warc.with_revisits(pages(spark, htmls)).coalesce(1), segment_chars)
    return b"".join(open(path, "rb").read() for path in glob.glob(f"{folder}/*.txt"))


def read(spark, *files):
    return warc.read_archives(spark.createDataFrame([(f,) for f in files], "content binary"))


def test_segments_are_put_together_across_compressed_files(spark):
    text = "".join(map(str, range(3000)))
    found = list(warc.records(archive(spark, [text], 1000)))
    assert len(found) > 10 and {f["warc-type"] for f, _ in found[1:]} == {"continuation"}

    def record(fields, block):
        return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"

    files = [gzip.compress(record(*one)) for one in reversed(found)]
    rows = read(spark, *files, files[3]).collect()  # one segment twice
    assert [(bytes(r.payload).decode(), r.intact, r.target_uri) for r in rows] == [(text, True, "http://a.example/")]
    for lost in (0, 4):  # a lost last and middle segment
        rows = read(spark, *files[:lost], *files[lost + 1:]).collect()
        assert [(r.payload, r.intact) for r in rows] == [(None, False)]


def test_changed_payloads_are_noticed(spark):
    data = archive(spark, ["made up"], 1000)
    assert [r.intact for r in read(spark, data).collect()] == [True]
    assert [r.intact for r in read(spark, data.replace(b"made up", b"made-up")).collect()] == [False]
    assert [r.intact for r in read(spark, data.replace(b"\r\n7\r\n", b"\r\n5\r\n")).collect()] == [False]


@pytest.mark.parametrize("body, content", [(b"0\r\n\r\n", b""), (b"3;note=1\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n", b"abc0123456789")])
def test_dechunked(body, content):
    assert warc.dechunked(body) == content
    with pytest.raises(ValueError):
        warc.dechunked(body[:-3])
