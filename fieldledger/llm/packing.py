"""Packing documents into fixed-length training sequences by best fit over lengths.

Best fit only looks at lengths, so it runs on the histogram of piece lengths: its
cost depends on the sequence length, not on the number of documents. The plan is a
list of slot runs: pieces of one length with consecutive ranks go to consecutive
sequences at one offset. Pieces then take their slots by their rank within their length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.llm.common import saved
from fieldledger.llm.tokens import byte_bpe_encoder

END_OF_TEXT = 2
ROWS_PER_BUCKET = 200_000
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Column with the stretch of the training run that a row belongs to.
STRETCH = "__stretch"
STRETCHES = 64
ROWS_PER_STRETCH = 10_000


def token_pieces(docs: DataFrame, vocabulary: str, size: int, end: int = END_OF_TEXT,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of each document's ids, each at most ``size`` long.

    A document's ids end with ``end``. Only longer documents are cut; their first piece
    takes the remainder. With ``with_ids`` the ids themselves are returned too, and a column
    ``STRETCH`` of the documents stays with their pieces.
    """
    stretched = STRETCH in docs.columns
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(vocabulary)
        for batch in batches:
            rows, ids, origin = [], [], []
            for row, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)):
                own = np.array([*encode(text), end], dtype="<u4")
                edges = [0, *range(len(own) % size or size, len(own) + 1, size)] if len(own) > size else [0, len(own)]
                for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(own[a:b].tobytes())))
                    origin.append(row)
                    if with_ids:
                        ids.append(own[a:b].astype(np.int32))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            out = {n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)}
            if with_ids:
                out["ids"] = pa.array(ids, pa.list_(pa.int32()))
            if stretched:
                out[STRETCH] = batch.column(STRETCH).take(pa.array(origin, pa.int64()))
            yield pa.RecordBatch.from_pydict(out)

    kept = [STRETCH] if stretched else []
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *kept).mapInArrow(
        cut, PIECE_COLUMNS + (", ids array<int>" if with_ids else "") + (f", {STRETCH} int" if stretched else ""))


def plan(counts: dict[int, int], size: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, first rank, pieces, first sequence, offset) and the number of
    sequences. Sequences with equal room are kept as ranges, so the work is bounded by
    the number of different lengths.
    """
    runs, sequences = [], 0
    open_by_room: dict[int, list[tuple[int, int]]] = {}  # room left -> ranges (first sequence, how many)
    rooms: list[int] = []

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in open_by_room:
                open_by_room[room] = []
                bisect.insort(rooms, room)
            open_by_room[room].append((first, many))

    for length in sorted((n for n in counts if counts[n]), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                # Each new sequence is filled with this length before the next one opens.
                each = size // length
                room, first, many = size, sequences, max(1, left // each)
                sequences += many
            used = min(many, left)
            fits = min(room // length, max(1, left // many))
            for k in range(fits):
                runs.append((length, rank, used, first, size - room + k * length))
                rank, left = rank + used, left - used
            leave(room - fits * length, first, used)
            leave(room, first + used, many - used)
    return runs, sequences


def pack(pieces: DataFrame, size: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` needs doc_id, piece and length (1 to ``size``) and must be a stored
    table, as it is read several times. Sequences are gapless from offset 0. With a column
    ``STRETCH`` (small numbers from 0), no sequence mixes stretches, and those of later stretches have larger ids.
    """
    total = pieces.count()
    stretch = F.col(STRETCH) if STRETCH in pieces.columns else F.lit(0)
    # Pieces of one length and stretch are alike to the plan.
    alike = (stretch.cast("long") * (size + 1) + F.col("length")).alias("alike")
    bucketed = pieces.select("*", alike, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(total // rows_per_bucket + 1)).cast("int").alias("bucket"))
    counts = bucketed.groupBy("alike", "bucket").agg(F.count("*").alias("n"))
    before = counts.select("alike", "bucket", F.coalesce(F.sum("n").over(
        Window.partitionBy("alike").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    histograms: dict[int, dict[int, int]] = {}
    for r in pieces.groupBy(alike).count().collect():
        histograms.setdefault(r["alike"] // (size + 1), {})[r["alike"] % (size + 1)] = r["count"]
    planned, first = [], 0
    for at, histogram in sorted(histograms.items()):
        own, sequences = plan(histogram, size)
        planned += [(at * (size + 1) + length, rank, many, first + sequence, offset) for length, rank, many, sequence, offset in own]
        first += sequences
    runs = np.array(sorted(planned), dtype=np.int64).reshape(-1, 5)
    ranked = bucketed.withColumn("own", F.row_number().over(
        Window.partitionBy("alike", "bucket").orderBy("doc_id", "piece")) - 1)
    ranked = (ranked.join(before, ["alike", "bucket"])
              .withColumn("rank", F.col("before") + F.col("own")).drop("bucket", "own", "before"))
    schema = ranked.drop("rank", "alike").schema.add("sequence_id", "long").add("offset", "long")

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs are sorted by length and first rank; one sorted key finds a piece's run.
        key = (runs[:, 0] << 40) + runs[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            wanted = (batch.column("alike").to_numpy() << 40) + rank
            run = runs[np.searchsorted(key, wanted, "right") - 1]
            out = {c: batch.column(c) for c in batch.schema.names if c not in ("rank", "alike")}
            out["sequence_id"] = pa.array(run[:, 3] + rank - run[:, 1])
            out["offset"] = pa.array(run[:, 4])
            yield pa.RecordBatch.from_pydict(out)

    return ranked.mapInArrow(seated, schema)


def in_stretches(docs: DataFrame, most: int = STRETCHES, rows: int = ROWS_PER_STRETCH) -> DataFrame:
    """Add ``STRETCH``: a stored table's rows in their order, cut into up to ``most`` runs of ``rows`` rows or more.

    The order is that of the files' names and the rows in them, as a sorted table is written.
    """
    placed = docs.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    files = placed.groupBy("__file").count().orderBy("__file").collect()  # one row for each file
    total = sum(r["count"] for r in files)
    size, starts, at = max(rows, -(-total // most)), [], 0
    for r in files:
        starts.append((r["__file"], at))
        at += r["count"]
    # Stored, so that Spark knows its size and doesn't move the documents to join a small table.
    first = saved(docs.sparkSession.createDataFrame(starts, "__file string, __first long"), "files")
    # The last stretch takes what is left over, so that none is short.
    stretch = F.least(F.floor((F.col("__first") + F.col("__row")) / size), F.lit(max(0, total // size - 1)))
    return placed.join(first, "__file").withColumn(STRETCH, stretch.cast("int")).drop("__file", "__row", "__first")


def packed_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end: int = END_OF_TEXT) -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as best fit finds.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text is
    the single token ``end``. A repeated row is packed each time. Returns one row per piece:
    doc_id, piece, start, length, ids_crc32, sequence_id, offset. An empty table gives an empty result.
    After ``in_stretches``, sequences follow the order of the documents stretch by stretch.
    """
    return pack(saved(token_pieces(docs, vocabulary, size, end), "pieces"), size).drop(STRETCH)
