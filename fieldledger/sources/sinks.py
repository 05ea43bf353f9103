"""Writing job outputs: one fresh batch folder per run, committed last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldledger.sources.workspace import commit, fresh_batch


def write_batch(spark: SparkSession, job: str, datasets: dict[str, DataFrame],
                fmt: str = "parquet") -> tuple[str, dict[str, int]]:
    """Write every dataset under one new batch folder, then mark it complete.

    Returns the batch folder and the row count of each dataset as written
    (read back from the files, so the counts describe what a reader sees).
    """
    batch = fresh_batch(spark, job)
    rows: dict[str, int] = {}
    for name, df in datasets.items():
        df.write.mode("errorifexists").format(fmt).save(f"{batch}/{name}")
    for name in datasets:
        rows[name] = spark.read.format(fmt).load(f"{batch}/{name}").count()
    commit(spark, batch, {"job": job, "rows": rows})
    return batch, rows


def write_batch_table(spark: SparkSession, job: str, df: DataFrame,
                      extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write ``df`` (and side outputs such as audit rows) and return it read back.

    Reading the written table back cuts the lineage, so later steps do not
    recompute the job and an executor loss after the write cannot change it.
    """
    batch = fresh_batch(spark, job)
    df.write.mode("errorifexists").parquet(f"{batch}/{job}")
    for name, side in (extra or {}).items():
        side.write.mode("errorifexists").parquet(f"{batch}/{name}")
    commit(spark, batch, {"job": job, "datasets": [job, *(extra or {})]})
    return spark.read.schema(df.schema).parquet(f"{batch}/{job}")
