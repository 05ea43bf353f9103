"""Batch ingest: the entry forms' rules applied to whole extracts.

Each validator returns its input cleaned, plus ``errors`` (an array of rule
messages in a fixed order) and ``accepted`` (no errors), so a caller can split
accepted rows from the quarantine in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.text import is_blank, trim_ws

CLIENT_TYPES = ("pharmacy", "clinic", "hospital", "wholesaler", "other")
ROLES = ("admin", "rep", "accountant")
# An email: one @, something before it, a dotted part after it, no white space.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def errors_of(*rules: tuple[Column, str]) -> Column:
    """The messages of the rules that fail, in the order given."""
    return F.filter(F.array(*[F.when(bad, F.lit(msg)) for bad, msg in rules]),
                    lambda x: x.isNotNull())


def with_errors(df: DataFrame, *rules: tuple[Column, str]) -> DataFrame:
    return (df.withColumn("errors", errors_of(*rules))
            .withColumn("accepted", F.size("errors") == 0))


def missing_id(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == 0)


def cleaned(col: str) -> Column:
    """Null to '', white space trimmed."""
    return trim_ws(F.coalesce(F.col(col), F.lit("")))


ACCOUNT_FIELDS = ("type", "name", "region", "contact_person", "phone", "email")


def prepare_accounts(raw: DataFrame) -> DataFrame:
    """The client form's normalisation; ``changed`` counts fields that differ from stored."""
    norm = {
        "type": F.when(F.col("type").isin(*CLIENT_TYPES), F.col("type")).otherwise(F.lit("pharmacy")),
        **{c: cleaned(c) for c in ("name", "region", "contact_person", "phone", "email")},
    }
    kyc = F.when(is_blank(F.col("kyc_status")), F.lit("pending")).otherwise(F.col("kyc_status"))
    changed = sum((~norm[c].eqNullSafe(F.col(c))).cast("int") for c in ACCOUNT_FIELDS)
    return raw.select("*", *[norm[c].alias(f"__n_{c}") for c in ACCOUNT_FIELDS],
                      kyc.alias("__n_kyc"), changed.cast("int").alias("changed")) \
        .drop(*ACCOUNT_FIELDS, "kyc_status") \
        .withColumnsRenamed({**{f"__n_{c}": c for c in ACCOUNT_FIELDS}, "__n_kyc": "kyc_status"})


def prepare_products(raw: DataFrame) -> DataFrame:
    unit = cleaned("unit")
    out = raw.withColumns({
        "sku": cleaned("sku"), "name": cleaned("name"),
        "unit": F.when(unit == "", F.lit("pack")).otherwise(unit),
        "status": F.when(F.col("status") == "inactive", F.lit("inactive")).otherwise(F.lit("active")),
    })
    return with_errors(out, (F.col("sku") == "", "sku required"),
                       (F.col("name") == "", "name required"))


def prepare_staff(raw: DataFrame) -> DataFrame:
    email = trim_ws(F.col("email"))
    good_email = F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))
    out = raw.withColumn("status", F.when(F.col("status") == "suspended", F.lit("suspended"))
                         .otherwise(F.lit("active")))
    out = with_errors(out, (~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), "bad role"),
                      (~good_email, "bad email"))
    return out.withColumn("needs_profile", F.col("accepted") & (F.col("role") == "rep")
                          & F.col("rep_profile").isNull())


def usable_items(items: Column) -> Column:
    return F.filter(items, lambda it: F.coalesce((it["product_id"] > 0) & (it["qty_dropped"] > 0),
                                                 F.lit(False)))


def prepare_drops(raw: DataFrame) -> DataFrame:
    out = raw.withColumn("items", usable_items(F.coalesce(F.col("items"), F.array())))
    out = out.withColumn("kept_items", F.size("items").cast("int"))
    return with_errors(out, (missing_id("client_id"), "client required"),
                       (missing_id("rep_id"), "rep required"),
                       (F.col("scheduled_date").isNull(), "date required"),
                       (F.col("kept_items") == 0, "no items"))


def prepare_expenses(raw: DataFrame) -> DataFrame:
    cat = trim_ws(F.col("category"))
    out = raw.withColumns({
        "category": F.when(cat.isNull() | (cat == ""), F.lit("Other")).otherwise(cat),
        "client_id": F.when(F.col("client_id") == 0, F.lit(None).cast("bigint"))
        .otherwise(F.col("client_id")),
    })
    return with_errors(out, (F.coalesce(F.col("amount") <= 0, F.lit(True)), "amount must be positive"),
                       (is_blank(F.col("description")), "description required"))


def prepare_feedback(raw: DataFrame) -> DataFrame:
    out = raw.withColumns({
        "message": trim_ws(F.col("message")),
        "sale_id": F.when(F.col("sale_id") == 0, F.lit(None).cast("bigint")).otherwise(F.col("sale_id")),
    })
    return with_errors(out, (missing_id("client_id"), "client required"),
                       (missing_id("rep_id"), "rep required"),
                       (F.coalesce(F.col("message") == "", F.lit(True)), "message required"))


def empty_profiles(staff: DataFrame) -> DataFrame:
    """An empty rep profile row for every accepted rep that lacks one."""
    return staff.filter("needs_profile").select(
        F.col("id").alias("user_id"),
        F.struct(*[F.lit(None).cast(t).alias(n) for n, t in (
            ("id_number", "string"), ("license_no", "string"), ("region", "string"),
            ("monthly_target", "decimal(14,2)"), ("hire_date", "date"), ("bank_name", "string"),
            ("next_of_kin", "string"))]).alias("rep_profile"))
