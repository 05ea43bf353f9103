"""Table maintenance: settings, new SKUs, last-write-wins edits, inserts and deletes.

All of these are key-based merges expressed as joins: ``left_anti`` for
insert-if-absent and delete, latest-change-per-key for upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.dates import ntz
from fieldledger.functions.text import is_blank, trim_ws
from fieldledger.operators.ordinals import with_position
from fieldledger.operators.scope import max_id

# Functional settings and their defaults: the VAT rate used on new invoices and
# the invoice number prefix ({year} is the sale year).
DEFAULT_SETTINGS = {
    "vat_default_pct": "16.00",
    "invoice_prefix": "INV-{year}-",
    "company_name": "",
    "company_address": "",
    "company_phone": "",
    "company_email": "",
}


def defaults_frame(spark: SparkSession, defaults: dict[str, str] | None = None) -> DataFrame:
    items = sorted((defaults or DEFAULT_SETTINGS).items())
    return spark.createDataFrame(items, "key STRING, value STRING")


def insert_missing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key is absent from target are appended; present keys are kept."""
    return target.unionByName(rows.join(target.select(key), key, "left_anti"),
                              allowMissingColumns=True)


def delete_records(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return target.join(keys.select(key), key, "left_anti")


def resolve_settings(stored: DataFrame, defaults: DataFrame) -> DataFrame:
    """Each key's value: the stored one, or the default for a missing key or a null value.

    An empty stored string is a value and is kept. ``source`` tells which applied.
    """
    s = stored.select("key", F.col("value").alias("stored_value"))
    d = defaults.select("key", F.col("value").alias("default_value"))
    j = s.join(d, "key", "full_outer")
    return j.select("key",
                    F.coalesce("stored_value", "default_value").alias("value"),
                    F.when(F.col("stored_value").isNotNull(), F.lit("stored"))
                    .otherwise(F.lit("default")).alias("source"))


def new_skus(candidates: DataFrame, products: DataFrame) -> DataFrame:
    """Accept candidates whose SKU is new, ignoring case; the first in the batch wins.

    Existing SKUs count whether their product is live or archived. Candidates
    are ordered by ``candidate_id``; per folded SKU only the earliest can be
    accepted. Candidates without a name or SKU are refused and claim none.
    """
    existing = products.select(F.lower(trim_ws(F.col("sku"))).alias("__k")).distinct()
    c = candidates.withColumn("__k", F.lower(F.coalesce(trim_ws(F.col("sku")), F.lit(""))))
    # The earliest named candidate of each SKU, from an aggregate, as one SKU may be asked for often.
    firsts = c.where(~is_blank(F.col("name"))).groupBy("__k").agg(F.min("candidate_id").alias("__first"))
    known = c.join(existing.withColumn("__e", F.lit(True)), "__k", "left").join(firsts, "__k", "left")
    reason = (F.when(F.col("__k") == "", F.lit("sku required"))
              .when(is_blank(F.col("name")), F.lit("name required"))
              .when(F.col("__e").isNotNull(), F.lit("sku exists"))
              .when(F.col("candidate_id") != F.col("__first"), F.lit("duplicate in batch")))
    return known.select("candidate_id", "sku", "name", reason.isNull().alias("accepted"),
                        reason.alias("reason"))


def upsert_records(target: DataFrame, changes: DataFrame, key: str = "id",
                   protected: tuple[str, ...] = (), privileged: tuple[str, ...] = ("admin",)
                   ) -> DataFrame:
    """Last write wins per key, by ``seq``; unknown keys are inserted.

    ``changes`` has the key, ``seq``, ``actor_role`` and the target's columns
    (a change writes every column it carries). A protected column takes its
    value only from changes made by a privileged role; other changes keep
    the value it had before them.
    """
    cols = [c for c in target.columns if c != key]
    latest = F.max(F.struct("seq", *[F.col(c) for c in cols])).alias("__all")
    priv = F.col("actor_role").isin(*privileged)
    aggs = [latest] + [
        F.max(F.when(priv, F.struct(F.col("seq"), F.col(c).alias("v")))).alias(f"__p_{c}")
        for c in protected]
    per = changes.groupBy(key).agg(*aggs)
    j = target.withColumn("__t", F.lit(True)).join(per, key, "full_outer")
    out = []
    for c in cols:
        if c in protected:
            out.append(F.when(F.col(f"__p_{c}").isNotNull(), F.col(f"__p_{c}.v"))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("__all").isNotNull(), F.col(f"__all.{c}"))
                       .otherwise(F.col(c)).alias(c))
    return j.select(key, *out)


def append_rows(target: DataFrame, rows: DataFrame, key: str = "id",
                order: str | None = None, stamp=None) -> DataFrame:
    """New rows appended with ids above every existing id, in ``order``.

    Numbering is gap-free; ``stamp`` (a timestamp) fills created_at and updated_at.
    """
    order = order or rows.columns[0]
    ranked = with_position(rows, [F.col(order).asc()], name="__n")
    top = max_id(target, key)
    fresh = ranked.withColumn(key, (F.lit(top) + F.col("__n")).cast("bigint"))
    if stamp is not None:
        fresh = fresh.withColumn("created_at", ntz(stamp)).withColumn("updated_at", ntz(stamp))
    fresh = fresh.drop("__n")
    return target.unionByName(fresh.select(*[c for c in target.columns if c in fresh.columns]),
                              allowMissingColumns=True)


def lookup_records(df: DataFrame, keys, key: str = "id") -> DataFrame:
    """Rows of ``df`` for a set of keys, given as a list or as a one-column frame."""
    if not isinstance(keys, DataFrame):
        kind = df.select(key).schema[key].dataType
        keys = df.sparkSession.createDataFrame([(k,) for k in keys], f"{key} {kind.simpleString()}")
    return df.join(keys.select(F.col(keys.columns[0]).alias(key)), key, "left_semi")


def pick_lists(staff: DataFrame, accounts: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The id and name lists the entry forms offer, by name.

    "Active" (status) and "live" (not archived) are separate tests.
    """
    def ids(df: DataFrame) -> DataFrame:
        return df.select("id", "name")

    reps = staff.filter(F.col("role") == "rep")
    return {
        "active_reps": ids(reps.filter(F.col("status") == "active")),
        "live_reps": ids(reps.filter(F.col("deleted_at").isNull())),
        "all_clients": ids(accounts),
        "live_clients": ids(accounts.filter(F.col("deleted_at").isNull())),
        "active_products": ids(products.filter(F.col("status") == "active")),
    }
