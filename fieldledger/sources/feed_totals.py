"""Totals of an event feed, kept so that each file of the feed is read once.

A feed is a table whose folder gains files. Events may arrive late, and any event may arrive
again in a later file; each ``seq`` counts once. A run reads only the files added since the last
one, leaves out the events it has counted before, and merges the rest into the stored totals.
If a file that was read is gone or has changed, everything is counted anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.sources.catalog import Tables, read_table
from fieldledger.sources.derived import table_files
from fieldledger.sources.workspace import fresh_batch, read_progress, state_dir, write_progress


def feed_totals(tables: Tables, name: str, table: str, select: Callable[[DataFrame], DataFrame],
                summarise: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The totals of all events that ``select`` takes from the feed ``table``.

    ``select`` keeps ``seq`` and what ``summarise`` needs. ``summarise`` turns events into totals per key, and ``merge`` brings
    totals of the same keys together, so merging the totals of two sets of events gives those of both.
    """
    spark = tables.spark
    folder = state_dir(spark, name, tables.base_dir)
    note = read_progress(spark, folder)
    batch = fresh_batch(spark, name)
    # Listed before any event is read: a file that arrives in between is listed by the next run, and its events count once.
    table_files(tables, (table,)).write.parquet(f"{batch}/files")
    files = spark.read.parquet(f"{batch}/files")
    added = None
    if note:
        known = spark.read.schema(files.schema).parquet(note["files"])
        if known.join(files, files.columns, "left_anti").isEmpty():
            added = [r["path"] for r in files.join(known, files.columns, "left_anti").select("path").collect()]
        else:
            note = None
    if note and not added:
        return spark.read.parquet(note["totals"])

    feed = read_table(spark, added, table, tables.fmt) if note else tables.get(table)
    select(feed).dropDuplicates(["seq"]).sort("seq").write.parquet(f"{batch}/events")
    events = spark.read.parquet(f"{batch}/events")
    low, high, unnumbered = events.agg(F.min("seq"), F.max("seq"), F.count(F.when(F.col("seq").isNull(), 1))).first()
    runs = note["runs"] if note else []
    # Only runs whose events overlap the new ones can hold repeats, and only that stretch of them is read.
    overlapping = [r["events"] for r in runs if (unnumbered and r["unnumbered"])
                   or (low is not None and r["low"] is not None and r["low"] <= high and low <= r["high"])]
    counted = events
    if overlapping:
        stretch = F.col("seq").isNull() if low is None else F.col("seq").between(low, high) | F.col("seq").isNull()
        earlier = spark.read.schema(events.schema).parquet(*overlapping).where(stretch).select(F.col("seq").alias("__seen"))
        counted = events.join(earlier, F.col("seq").eqNullSafe(F.col("__seen")), "left_anti")
    totals = summarise(counted)
    if note:
        totals = merge(spark.read.parquet(note["totals"]).unionByName(totals))
    totals.write.parquet(f"{batch}/totals")
    runs = [*runs, {"events": f"{batch}/events", "low": low, "high": high, "unnumbered": unnumbered}]
    write_progress(spark, folder, {"files": f"{batch}/files", "totals": f"{batch}/totals", "runs": runs})
    return spark.read.parquet(f"{batch}/totals")
