"""Reading the field-sales tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.sources.schemas import TABLE_DDL


class Tables:
    """The field-sales tables stored under one folder, one dataset per table.

    ``fmt`` is any Spark file format (parquet, json, csv, orc). Tables are read
    lazily with their declared schema, so column pruning and filters reach the
    scan. A table that is absent from the folder can be supplied by ``extra``
    (for example a frame a caller read over JDBC).
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet",
                 extra: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(extra or {})

    def path(self, name: str) -> str:
        suffix = {"parquet": ".parquet"}.get(self.fmt, "")
        return f"{self.base_dir}/{name}{suffix}"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path(name), name, self.fmt)
        return self._frames[name]


def read_table(spark: SparkSession, path: str | list[str], table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema; extra source columns are dropped."""
    reader = spark.read.schema(TABLE_DDL[table]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def conform(df: DataFrame, table: str, defaults: dict[str, object] | None = None) -> DataFrame:
    """An extract in the table's current layout: missing columns added with their
    default (null unless given), columns cast to their declared types, extras dropped.

    Applying it twice changes nothing. Older extracts without a column (for
    example invoice lines without ``disc_pct``) read the same way as new ones.
    """
    schema = df.sparkSession.createDataFrame([], TABLE_DDL[table]).schema
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)
