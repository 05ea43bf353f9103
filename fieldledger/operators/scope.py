"""Row scopes shared by every operator: archive state, rep scope, reference checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def live(df: DataFrame) -> DataFrame:
    """Rows not archived (deleted_at is null)."""
    return df.filter(F.col("deleted_at").isNull())


def archive_scope(df: DataFrame, show: str = "live") -> DataFrame:
    """'live', 'archived' or 'all' rows of the driving table only."""
    if show == "live":
        return live(df)
    if show == "archived":
        return df.filter(F.col("deleted_at").isNotNull())
    return df


def rep_scope(df: DataFrame, role: str = "admin", user_id: int | None = None,
              column: str = "rep_id") -> DataFrame:
    """A rep sees only their own rows; admins and accountants see all."""
    if role == "rep":
        return df.filter(F.col(column) == F.lit(user_id))
    return df


def optional_filters(df: DataFrame, **equals) -> DataFrame:
    """AND the given equality filters; '' or 0 or None means no filter."""
    for column, value in equals.items():
        if value is None or value == "" or value == 0:
            continue
        df = df.filter(F.col(column) == F.lit(value))
    return df


def scalar(df: DataFrame, expr: Column):
    """One aggregate value of ``df`` (one small action; Spark aggregates per partition)."""
    return df.agg(expr.alias("__v")).first()["__v"]


def max_id(df: DataFrame, key: str = "id") -> int:
    """The highest key, 0 for an empty table."""
    return scalar(df, F.coalesce(F.max(key), F.lit(0).cast("bigint")))


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Several one-row aggregates with distinct columns as a single row.

    The rows are stacked (each filling only its own columns) and folded with
    ``max``, which keeps every value; no join is involved.
    """
    stacked = one_row_frames[0]
    for df in one_row_frames[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    cols = [c for df in one_row_frames for c in df.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
