"""Web archives (WARC 1.1): writing pages as records and reading archives back.

A page is an HTTP response with chunked transfer framing. A block longer than a record
may hold is cut into segments: the first record keeps the page's identity, continuation
records name it as their origin. Records are therefore small whatever the page, and an
archive file is never larger than one task can read. Of equal payloads only one is
written; the others are revisits that refer to it.

Reading walks each file from record to record. Whole records are decoded on the spot;
only segments are shuffled, by origin, put in order, checked against the total length
and decoded like the rest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import saved
from fieldledger.sources.workspace import fresh_batch

SEGMENT_CHARS = 1 << 14
CHUNK_CHARS = 1 << 12
RECORDS_PER_FILE = 8192
#: Smaller payloads are written again rather than referred to.
LEAST_REVISITED = 1000
BATCH_BYTES = 1 << 24

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_digest string, intact boolean"


def with_revisits(pages: DataFrame, least: int = LEAST_REVISITED) -> DataFrame:
    """page_id, url, payload and refers_to: the page that keeps an equal payload, or null.

    Of equal payloads of at least ``least`` bytes the one with the largest page_id is kept.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("same", F.sha2("payload", 256))
    # Only groups of several pages are written, so that the pages of a large group can be spread in the join.
    kept = saved(rows.where(F.octet_length("payload") >= least).groupBy("same")
                 .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    return rows.join(kept, "same", "left").select(
        "page_id", "url", "payload", F.when(F.col("kept_id") != F.col("page_id"), F.col("kept_id")).alias("refers_to"))


def _cut(text: Column, size: int) -> Column:
    """A text in parts of ``size`` characters; one pass, however long it is."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))


def _record_id(page_id: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(":"), digest, F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, segment_chars: int = SEGMENT_CHARS, chunk_chars: int = CHUNK_CHARS,
                   records_per_file: int = RECORDS_PER_FILE) -> str:
    """Write rows of (page_id, url, payload, refers_to) as WARC files into a new folder; returns the folder.

    A null url is left out of the record, a line break in one is escaped. An empty payload
    is a response without chunks. An empty table gives a folder without records.
    """
    digest = F.sha1("payload")
    framed = F.transform(_cut(F.col("payload"), chunk_chars), lambda c: F.concat(
        F.lower(F.hex(F.octet_length(c))), F.lit("\r\n"), c, F.lit("\r\n")))
    revisit = F.col("refers_to").isNotNull()
    blocks = pages.select(
        _record_id(F.col("page_id"), digest).alias("id"), _record_id(F.col("refers_to"), digest).alias("original"),
        digest.alias("digest"), revisit.alias("revisit"),
        F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("uri"),
        F.when(revisit, F.lit(HTTP_HEAD)).otherwise(
            F.concat(F.lit(HTTP_HEAD), F.array_join(framed, ""), F.lit("0\r\n\r\n"))).alias("block"))
    parts = blocks.select("*", F.octet_length("block").alias("total"), _cut(F.col("block"), segment_chars).alias("parts"))
    parts = parts.select("*", F.size("parts").alias("n"), F.posexplode("parts").alias("k", "part"))
    first, several = F.col("k") == 0, F.col("n") > 1
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.when(first, F.col("id")).otherwise(
            F.concat(F.rtrim("id", F.lit(">")), F.lit(":"), (F.col("k") + 1).cast("string"), F.lit(">")))),
        _field("WARC-Date", now),
        _field("WARC-Target-URI", F.col("uri")),
        _field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _field("WARC-Refers-To", F.col("original")),
        _field("WARC-Profile", F.when(F.col("revisit"), REVISIT_PROFILE)),
        _field("WARC-Segment-Number", F.when(several, F.col("k") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, F.col("id"))),
        _field("WARC-Segment-Total-Length", F.when(several & (F.col("k") == F.col("n") - 1), F.col("total"))),
        _field("Content-Type", F.when(first, "application/http; msgtype=response")),
        _field("Content-Length", F.octet_length("part")),
        F.lit("\r\n"), "part")
    folder = f"{fresh_batch(pages.sparkSession, 'corpus')}/warc"
    # Every record ends with two line breaks, which is what the text writer puts between its rows.
    (parts.select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", records_per_file).text(folder))
    return folder


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive file."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:head].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = head + 4 + int(fields["content-length"])
        yield fields, data[head + 4:end]
        at = end + 4


def dechunked(body: bytes) -> bytes:
    """The content of a body in chunked transfer framing; raises ValueError if it is damaged."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk doesn't end where it should")
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:at])
        at += 2


def payload(block: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        raise ValueError("no end of the HTTP header")
    framing = [v.strip().lower() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n"))
               if k.strip().lower() == b"transfer-encoding"]
    return dechunked(body) if b"chunked" in framing else body


def _decoded(fields: dict[str, str], block: bytes) -> tuple[bytes | None, str | None, bool]:
    """Payload, its SHA-1 in hex, and whether framing and stated digest hold. A revisit has no payload."""
    if fields["warc-type"] == "revisit":
        return None, None, True
    try:
        found = payload(block) if fields.get("content-type", "").startswith("application/http") else block
    except ValueError:
        return None, None, False
    digest = hashlib.sha1(found)
    kind, _, stated = fields.get("warc-payload-digest", "").partition(":")
    own = {digest.hexdigest(), base64.b32encode(digest.digest()).decode().lower()}
    return found, digest.hexdigest(), kind.lower() != "sha1" or stated.lower() in own


def _rows(fields: dict[str, str], block: bytes) -> tuple:
    return (fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"),
            fields.get("warc-refers-to"), *_decoded(fields, block))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``BATCH_BYTES``, counted in column ``size_of``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_of] or b"") + 1000
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


_RECORD_ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                           ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_digest", pa.string()),
                           ("intact", pa.bool_())])
_SEGMENT_ARROW = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                            ("fields", pa.map_(pa.string(), pa.string())), ("part", pa.binary())])


def read_archives(files: DataFrame) -> DataFrame:
    """The records of WARC files, segmented ones put together again.

    ``files`` has the column ``content``, as Spark's ``binaryFile`` source gives it; files may
    be compressed with gzip. Returns one row per record: record_id, record_type, target_uri,
    refers_to, payload (null for revisits), payload_digest (SHA-1 in hex) and intact. A record
    with a missing segment, a wrong total length, broken framing or another digest than stated
    has intact = false, and no payload unless only the digest differs. Repeated segments count once.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_rows(fields, block) for batch in batches for file in batch.column("content")
                             for fields, block in records(file.as_py()) if "warc-segment-number" not in fields),
                            _RECORD_ARROW, 4)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in batches:
                for file in batch.column("content"):
                    for fields, block in records(file.as_py()):
                        if "warc-segment-number" in fields:
                            number, total = int(fields["warc-segment-number"]), fields.get("warc-segment-total-length")
                            yield (fields.get("warc-segment-origin-id", fields["warc-record-id"]), number,
                                   total and int(total), list(fields.items()) if number == 1 else None, block)
        yield from _batches(found(), _SEGMENT_ARROW, 4)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in batches:
                for fields, block, complete in zip(*(batch.column(c) for c in ("fields", "block", "complete")), strict=True):
                    own = dict(fields.as_py())
                    row = _rows(own, block.as_py() if complete.as_py() else b"")
                    yield row if complete.as_py() else (*row[:4], None, None, False)
        yield from _batches(found(), _RECORD_ARROW, 4)

    content = files.select("content")
    single = content.mapInArrow(whole, _RECORD)
    parts = content.mapInArrow(segments, "origin string, number int, total long, fields map<string,string>, part binary")
    ordered = (parts.groupBy("origin", "number").agg(F.first("part").alias("part"), F.max("total").alias("total"),
                                                     F.first("fields", True).alias("fields"))
               .groupBy("origin").agg(F.array_sort(F.collect_list(F.struct("number", "part"))).alias("parts"),
                                      F.max("total").alias("total"), F.first("fields", True).alias("fields")))
    # Binary values are joined as strings, which copies their bytes as they are.
    joined = ordered.select("fields", "total", F.array_join(F.transform("parts", lambda p: p["part"].cast("string")), "")
                            .cast("binary").alias("block"), (F.element_at("parts", -1)["number"] == F.size("parts")).alias("gapless"))
    complete = F.col("gapless") & (F.octet_length("block") == F.col("total"))
    joined = joined.where("fields is not null").select("fields", "block", F.coalesce(complete, F.lit(False)).alias("complete"))
    return single.unionByName(joined.mapInArrow(decode, _RECORD))


def archive_pages(pages: DataFrame, least: int = LEAST_REVISITED, segment_chars: int = SEGMENT_CHARS,
                  chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Write pages as WARC files, read them back and describe each page's record.

    Needs ``page_id`` (not null), ``url`` and ``html``; other columns are ignored. A null html is
    an empty payload. Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page that keeps a revisit's payload); digest and size are those of what was read. Rows
    with the same page_id and the same html are one record and give one row. An empty table
    gives an empty result.
    """
    folder = write_archives(with_revisits(pages, least), segment_chars, chunk_chars)
    files = pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder)
    read = saved(read_archives(files).select("record_id", "record_type", "refers_to", "payload_digest",
                                             F.octet_length("payload").cast("long").alias("payload_bytes"))
                 .dropDuplicates(["record_id"]), "records")

    def page(record_id: str) -> Column:
        return F.split_part(F.col(record_id), F.lit(":"), F.lit(3)).cast("long")

    responses = read.where("record_type = 'response'")
    kept = saved(responses.join(read.select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi")
                 .select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest"), "revisited")
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(kept, "refers_to", "left")
    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
sized AS (SELECT page_id, payload, strlen(payload) AS payload_bytes,
                 max(page_id) OVER (PARTITION BY payload) AS kept_id FROM payloads)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id <> kept_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id <> kept_id THEN kept_id END AS refers_to
FROM sized
"""
