"""Client accounts: directory, contacts, search, KYC profiles and documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.text import base_name, blank_to_null, enum_label, fold_key, split_lines, trim_ws
from fieldledger.operators.ordinals import with_position
from fieldledger.operators.scope import archive_scope, live, optional_filters

ROLE_ORDER = ("admin", "rep", "accountant")


def client_map_points(accounts: DataFrame) -> DataFrame:
    return (live(accounts).filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .select("id", "name", "lat", "lng", "kyc_status"))


def client_directors(accounts: DataFrame) -> DataFrame:
    """Numbered director names; blank lines are dropped but keep their number."""
    pieces = split_lines(trim_ws(F.col("directors")))
    return (accounts.filter(F.col("directors").isNotNull())
            .select(F.col("id").alias("client_id"), F.posexplode(pieces).alias("pos", "raw"))
            .select("client_id", (F.col("pos") + 1).cast("int").alias("position"),
                    trim_ws(F.col("raw")).alias("director"))
            .filter(F.col("director") != ""))


def director_list(directors: Column) -> Column:
    """Non-blank trimmed director lines in order; empty when null."""
    lines = F.transform(split_lines(trim_ws(F.coalesce(directors, F.lit("")))), trim_ws)
    return F.filter(lines, lambda x: x != "")


def kyc_profiles(accounts: DataFrame) -> DataFrame:
    """One account-opening record per client."""
    refs = F.filter(F.array(*[trim_ws(F.col(f"trade_ref_{i}")) for i in (1, 2, 3)]),
                    lambda x: x.isNotNull() & (x != ""))
    accountant = F.concat_ws(" / ", blank_to_null(F.col("accountant_name")),
                             blank_to_null(F.col("accountant_phone")))
    return accounts.select(
        F.col("id").alias("client_id"),
        blank_to_null(F.col("name")).alias("name"),
        blank_to_null(F.col("license_no")).alias("license_no"),
        blank_to_null(F.col("tax_pin")).alias("tax_pin"),
        director_list(F.col("directors")).alias("directors"),
        refs.alias("trade_refs"),
        F.nullif(accountant, F.lit("")).alias("accountant"),
        blank_to_null(F.col("payment_terms")).alias("payment_terms"),
        "credit_period_days",
        blank_to_null(F.col("signed_name")).alias("signatory"),
        blank_to_null(F.col("signed_position")).alias("signatory_position"),
        "signed_at")


SEARCH_COLUMNS = ("name", "phone", "contact_person")


def search_match(q: str | None, columns: tuple[str, ...]) -> Column | None:
    """Case-insensitive substring match of the trimmed term in any column (None: no filter).

    ``%`` and ``_`` in the term keep their wildcard meaning; null fields never match.
    """
    term = (q or "").strip(" \t\n\r\x0b\x0c")
    if not term:
        return None
    cond = None
    for c in columns:
        hit = F.coalesce(F.col(c).ilike(f"%{term}%"), F.lit(False))
        cond = hit if cond is None else cond | hit
    return cond


def client_search(accounts: DataFrame, q: str, columns: tuple[str, ...] = SEARCH_COLUMNS) -> DataFrame:
    """Live clients with ``q`` in any of ``columns``; a blank term matches every live client."""
    rows = live(accounts)
    cond = search_match(q, columns)
    if cond is not None:
        rows = rows.filter(cond)
    return rows.select("id", "name", "phone", "contact_person")


def distinct_regions(accounts: DataFrame) -> DataFrame:
    rows = live(accounts).filter(F.col("region").isNotNull() & (F.rtrim(F.col("region")) != ""))
    return rows.groupBy(fold_key(F.col("region"))).agg(F.min("region").alias("region")) \
        .select("region")


def kyc_summary(accounts: DataFrame) -> DataFrame:
    return live(accounts).agg(
        F.count(F.lit(1)).alias("clients"),
        *[F.count_if(F.col("kyc_status") == s).alias(s) for s in ("verified", "pending", "rejected")])


def client_document_history(accounts: DataFrame) -> DataFrame:
    """Each client's documents newest first; a client's documents are few."""
    docs = accounts.select(F.col("id").alias("client_id"), F.explode("documents").alias("d"))
    w = Window.partitionBy("client_id").orderBy(F.col("d.uploaded_at").desc(), F.col("d.id").desc())
    return docs.select("client_id", F.row_number().over(w).cast("int").alias("rank"),
                       F.col("d.id").alias("doc_id"), F.col("d.doc_type").alias("doc_type"),
                       base_name(F.col("d.file_path")).alias("file_name"),
                       F.col("d.uploaded_at").alias("uploaded_at"))


def _rep_lookup(staff: DataFrame, with_phone: bool = False) -> DataFrame:
    cols = [F.col("id").alias("rep_id"), F.col("name").alias("rep_name")]
    if with_phone:
        cols.append(F.col("phone").alias("rep_phone"))
    return staff.select(*cols)


def _client_scope(accounts: DataFrame, show: str, q: str | None, search_cols: tuple[str, ...],
                  **equals) -> DataFrame:
    rows = optional_filters(archive_scope(accounts, show), **equals)
    cond = search_match(q, search_cols)
    return rows if cond is None else rows.filter(cond)


def client_directory(accounts: DataFrame, staff: DataFrame, show: str = "live",
                     rep_id: int | None = None, kyc_status: str | None = None,
                     q: str | None = None) -> DataFrame:
    """Clients by name with their rep; optional archive state, rep, KYC and search filters."""
    rows = _client_scope(accounts, show, q, ("name", "phone", "contact_person"), rep_id=rep_id,
                         kyc_status=kyc_status).join(_rep_lookup(staff), "rep_id", "left")
    key = fold_key(F.col("name"))
    return with_position(rows, [key.asc(), F.col("id").asc()],
                         ["id", "name", "type", "region", "kyc_status", "rep_name"])


def client_contacts(accounts: DataFrame, staff: DataFrame, q: str | None = None,
                    region: str | None = None, kyc_status: str | None = None,
                    type: str | None = None, rep_id: int | None = None) -> DataFrame:
    """Live clients' contact and credit details; the search also looks at email."""
    rows = _client_scope(accounts, "live", q, ("name", "phone", "contact_person", "email"),
                         region=region, kyc_status=kyc_status, type=type, rep_id=rep_id)
    rows = rows.join(_rep_lookup(staff, with_phone=True), "rep_id", "left")
    region = fold_key(F.col("region"))
    name = fold_key(F.col("name"))
    return with_position(rows, [region.asc_nulls_first(), name.asc(), F.col("id").asc()],
                         ["id", "name", "type", "contact_person", "phone", "email", "region", "city",
                          "kyc_status", "credit_limit", "credit_period_days", "rep_name", "rep_phone"])


def role_rank(role: Column) -> Column:
    """Position of a role in admin, rep, accountant order; other values last."""
    pos = F.array_position(F.array(*[F.lit(r) for r in ROLE_ORDER]), role)
    return F.when(pos > 0, pos).otherwise(F.lit(len(ROLE_ORDER) + 1))


def user_roster(staff: DataFrame, show: str = "live") -> DataFrame:
    rows = archive_scope(staff, show).select("id", "name", "email", "role", "status",
                              F.col("rep_profile.region").alias("region"),
                              F.col("rep_profile.monthly_target").alias("monthly_target"))
    name = fold_key(F.col("name"))
    rank = role_rank(F.col("role"))
    return with_position(rows, [rank.asc(), name.asc(), F.col("id").asc()],
                         ["id", "name", "email", "role", "status", "region", "monthly_target"])


# The header of the contacts export.
CONTACT_EXPORT_COLUMNS = ["#", "Name", "Type", "Contact Person", "Role", "Phone", "Email", "City", "Region",
                          "KYC Status", "License No", "KRA PIN", "Assigned Rep", "Rep Phone", "Credit Limit",
                          "Payment Terms", "Credit Period (Days)", "Accountant", "Accountant Phone", "Registered"]


def contacts_export(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """The contacts list as its 20 export columns, sorted and numbered from 1 in list order.

    Type and KYC status are capitalised and the credit limit has thousands
    separators; blank fields export as empty strings.
    """
    extra = accounts.select("id", "contact_role", "payment_terms", "license_no", "tax_pin", "accountant_name",
                            "accountant_phone", "created_at")
    cols = [F.col("position"), F.col("name"), enum_label(F.col("type")), F.col("contact_person"), F.col("contact_role"),
            F.col("phone"), F.col("email"), F.col("city"), F.col("region"), enum_label(F.col("kyc_status")),
            F.col("license_no"), F.col("tax_pin"), F.col("rep_name"), F.col("rep_phone"),
            F.format_number(F.round(F.col("credit_limit"), 2), 2), F.col("payment_terms"), F.col("credit_period_days"),
            F.col("accountant_name"), F.col("accountant_phone"), F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")]
    return contacts.join(extra, "id", "left").orderBy("position").select(
        *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for c, n in zip(cols, CONTACT_EXPORT_COLUMNS, strict=True)])
