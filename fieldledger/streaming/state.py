"""Epoch-numbered state tables for ``foreachBatch`` stream jobs.

Each micro-batch (epoch) writes what it adds under ``<table>/epoch=<n>``,
replacing that folder if the epoch is replayed after a restart. Reads for
epoch n only see epochs below n, so a replayed epoch recomputes exactly what
it wrote the first time and nothing is counted twice. Spark only moves past
an epoch once its batch function returned, so every lower epoch is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fieldledger.sources.schemas import TABLE_DDL
from fieldledger.sources.workspace import state_dir, workspace_root


def feed_path(base_dir: str, table: str) -> str:
    """Source path of a table's feed: its file, or every file of its folder."""
    return f"{base_dir.rstrip('/')}/{table}.parquet*"


def read_feed(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None):
    reader = spark.readStream.schema(TABLE_DDL[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def stream_root(spark: SparkSession, job: str, key: str) -> str:
    workspace_root(spark)
    return state_dir(spark, job, key)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


class EpochTables:
    """State tables of one stream job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame, epoch: int) -> DataFrame:
        """Write this epoch's rows (replacing a replayed epoch) and read them back."""
        target = f"{self.path(table)}/epoch={epoch}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def before(self, table: str, epoch: int, schema: StructType) -> DataFrame:
        """Rows written by all epochs below ``epoch`` (empty when none)."""
        full = StructType([*schema.fields, StructField("epoch", IntegerType())])
        if not _exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], full).drop("epoch")
        rows = self.spark.read.schema(full).parquet(self.path(table))
        return rows.filter(F.col("epoch") < epoch).drop("epoch")

    def latest(self, table: str, schema: StructType, below: int | None = None) -> DataFrame | None:
        """The rows of the highest epoch (below ``below`` when given), or None."""
        full = StructType([*schema.fields, StructField("epoch", IntegerType())])
        if not _exists(self.spark, self.path(table)):
            return None
        rows = self.spark.read.schema(full).parquet(self.path(table))
        if below is not None:
            rows = rows.filter(F.col("epoch") < below)
        top = rows.agg(F.max("epoch").alias("m")).collect()[0]["m"]
        if top is None:
            return None
        return rows.filter(F.col("epoch") == top).drop("epoch")

    def all(self, table: str, schema: StructType) -> DataFrame:
        full = StructType([*schema.fields, StructField("epoch", IntegerType())])
        if not _exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path(table))


PARTS = 32
MERGE_EVERY = 16


class PartedTable:
    """All rows that a stream has kept, split by a hash of ``key``, so that an epoch reads only the parts it touches.

    Every ``MERGE_EVERY`` epochs the rows so far are merged into one folder. Folders that are merged are not
    read again; those written by this object are removed, and older ones may be.
    """

    def __init__(self, root: str, name: str, schema: StructType, key: str, merge_every: int = MERGE_EVERY):
        self.path = f"{root}/{name}"
        self.schema, self.key, self.merge_every = schema, key, merge_every
        self._made: list[str] = []

    def _parted(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", F.pmod(F.xxhash64(F.col(self.key).cast("bigint")), F.lit(PARTS)).cast("int"))

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of some rows."""
        return [r["part"] for r in self._parted(rows.select(self.key)).select("part").distinct().collect()]

    def before(self, spark: SparkSession, epoch: int, parts: list[int] | None = None) -> DataFrame:
        """Rows written by all epochs below ``epoch``, in the given parts or in all."""
        merged = next((m for m in range(epoch - epoch % self.merge_every, 0, -self.merge_every)
                       if _exists(spark, f"{self.path}/merged={m}/_SUCCESS")), 0)
        folders = [f"{self.path}/merged={merged}"] * bool(merged) + [f"{self.path}/epoch={e}" for e in range(merged, epoch)]
        full = StructType([*self.schema.fields, StructField("part", IntegerType())])
        rows = spark.createDataFrame([], full)
        for folder in folders:  # at most MERGE_EVERY and one
            rows = rows.unionByName(spark.read.schema(full).parquet(folder))
        return (rows if parts is None else rows.where(F.col("part").isin(parts))).drop("part")

    def write(self, df: DataFrame, epoch: int) -> DataFrame:
        """Write this epoch's rows (replacing a replayed epoch) and read them back."""
        spark = df.sparkSession
        if epoch and epoch % self.merge_every == 0 and not _exists(spark, f"{self.path}/merged={epoch}/_SUCCESS"):
            self._write(self.before(spark, epoch), f"{self.path}/merged={epoch}")
            for folder in self._made:
                remove_folder(spark, folder)
            self._made = []
        folder = f"{self.path}/epoch={epoch}"
        self._write(df, folder)
        self._made.append(folder)
        return spark.read.schema(self.schema).parquet(folder).select(*self.schema.names)

    def _write(self, df: DataFrame, folder: str) -> None:
        self._parted(df).repartition("part").write.mode("overwrite").partitionBy("part").parquet(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
