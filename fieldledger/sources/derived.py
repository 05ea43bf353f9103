"""Tables derived from others, stored once and renewed when their sources change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.sources.catalog import Tables
from fieldledger.sources.sinks import write_batch
from fieldledger.sources.workspace import read_progress, state_dir, write_progress


def table_files(tables: Tables, names: tuple[str, ...]) -> DataFrame:
    """Path, size and time of each file of the tables; no file is opened."""
    files = tables.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([tables.path(n) for n in names])
    return files.select("path", "length", "modificationTime")


def files_state(tables: Tables, names: tuple[str, ...]) -> list[int]:
    """A digest of the names, sizes and times of the tables' files."""
    row = table_files(tables, names).agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return [int(v or 0) for v in row]


def stored(tables: Tables, name: str, sources: tuple[str, ...], build: Callable[[Tables], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """The datasets that ``build`` derives from the tables ``sources``, read from storage.

    They are built by the first call and again once any file of ``sources`` has changed. Each
    build goes to a new folder, so readers of the one before are not disturbed.
    """
    spark = tables.spark
    folder = state_dir(spark, name, tables.base_dir)
    state = files_state(tables, sources)
    note = read_progress(spark, folder)
    if note is None or note["state"] != state:
        batch, rows = write_batch(spark, name, build(tables))
        note = {"state": state, "batch": batch, "datasets": sorted(rows)}
        write_progress(spark, folder, note)
    return {dataset: spark.read.parquet(f"{note['batch']}/{dataset}") for dataset in note["datasets"]}
