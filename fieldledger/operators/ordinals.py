"""Positions and previous rows for results too large for one task.

A plain ``row_number() OVER (ORDER BY ...)`` moves every row into one task. Here the rows
are sorted once over all tasks, and each task's rows follow those of the tasks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.sources.workspace import fresh_batch

# Rows per block of a unique integer order column.
ID_BLOCK = 1 << 16
# monotonically_increasing_id: the sorted part is in the upper bits, the row in the lower 33.
ROW_BITS = 33


def with_position(df: DataFrame, order: list[Column], columns: list[str | Column] | None = None,
                  name: str = "position") -> DataFrame:
    """``name``, the gap-free place of each row under ``order`` from 1, before ``columns``.

    Spark samples the sort keys and deals the rows into parts of about equal size, whatever
    their values. The sorted parts are written to the workspace, so that places and counts
    come from one and the same sort even if executors are lost. Rows that tie under
    ``order`` get different places.
    """
    spark = df.sparkSession
    placed = df.orderBy(*order).select(F.monotonically_increasing_id().alias("__at"), *(columns or ["*"]))
    path = f"{fresh_batch(spark, 'positions')}/sorted"
    placed.write.parquet(path)
    rows = spark.read.schema(placed.schema).parquet(path).withColumn("__part", F.shiftright("__at", ROW_BITS))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("__part").agg(F.count("*").alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    place = F.col("__before") + F.col("__at").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return rows.join(offsets, "__part").select(
        place.alias(name), *(c for c in placed.columns if c != "__at"))


def with_previous(df: DataFrame, key: str, order: str, values: list[str],
                  block: int = ID_BLOCK) -> DataFrame:
    """Add ``prev_<v>`` (the value of the row before, within ``key`` in ``order``) and
    ``is_first`` (no row before).

    ``order`` is a unique integer column. Rows are split into blocks of ``order``;
    the previous row is found within the block, and the first row of a block
    takes the last row of the key's previous non-empty block, from a window over
    the small table of block summaries. A key with a large share of all rows is
    therefore spread over many window partitions instead of one.
    """
    # Dealt by key and block, as rows that arrive dealt by key alone would stay together.
    tagged = df.withColumn("__blk", F.floor(F.col(order) / F.lit(block))).repartition(key, "__blk")
    within = Window.partitionBy(key, "__blk").orderBy(order)
    for v in values:
        tagged = tagged.withColumn(f"__in_{v}", F.lag(v).over(within))
    tagged = tagged.withColumn("__pos", F.row_number().over(within))
    last = tagged.groupBy(key, "__blk").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("__last"))
    carried = last.select(key, "__blk", F.lag("__last").over(
        Window.partitionBy(key).orderBy("__blk")).alias("__carry"))
    out = tagged.join(carried, [key, "__blk"], "inner")
    first_in_block = F.col("__pos") == 1
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(first_in_block, F.col(f"__carry.{v}"))
                             .otherwise(F.col(f"__in_{v}")))
    out = out.withColumn("is_first", first_in_block & F.col("__carry").isNull())
    return out.drop("__blk", "__pos", "__carry", *[f"__in_{v}" for v in values])


def with_earlier(df: DataFrame, key: str, order: str, sums: dict[str, Column] | None = None,
                 latest: dict[str, Column] | None = None, block: int = ID_BLOCK) -> DataFrame:
    """Add what the earlier rows of the same ``key`` come to: sums, and latest values as (at, value).

    ``order`` is an integer column without ties within a key. A latest value is that of the
    last earlier row where the column is not null, and null without one; an earlier value can itself be null inside a struct.
    As in ``with_previous``, rows are split into blocks of ``order``, so a key with a large share of all rows is
    spread over many window partitions.
    """
    values = {name: (F.sum, c) for name, c in (sums or {}).items()}
    values |= {name: (F.max, F.when(c.isNotNull(), F.struct(F.col(order).alias("at"), c.alias("value"))))
               for name, c in (latest or {}).items()}
    before = (Window.unboundedPreceding, -1)
    tagged = df.withColumn("__blk", F.floor(F.col(order) / F.lit(block))).repartition(key, "__blk")
    within = Window.partitionBy(key, "__blk").orderBy(order).rowsBetween(*before)
    blocks = tagged.groupBy(key, "__blk").agg(*(fold(c).alias(name) for name, (fold, c) in values.items()))
    across = Window.partitionBy(key).orderBy("__blk").rowsBetween(*before)
    carried = blocks.select(key, "__blk", *(fold(name).over(across).alias(f"__carry_{name}") for name, (fold, _) in values.items()))
    out = tagged.withColumns({f"__in_{name}": fold(c).over(within) for name, (fold, c) in values.items()}).join(carried, [key, "__blk"])
    zero = F.lit(0)
    return out.withColumns({name: F.coalesce(f"__in_{name}", zero) + F.coalesce(f"__carry_{name}", zero) if fold is F.sum
                            else F.coalesce(f"__in_{name}", f"__carry_{name}") for name, (fold, _) in values.items()}).drop(
        "__blk", *(f"__{part}_{name}" for name in values for part in ("in", "carry")))
