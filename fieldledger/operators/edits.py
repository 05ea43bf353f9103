"""Saved edit forms applied to staff, rep profiles, clients, products and commission tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.text import trim_ws
from fieldledger.operators.ingest import EMAIL_PATTERN, ROLES
from fieldledger.operators.maintenance import max_id
from fieldledger.operators.ordinals import with_earlier, with_position
from fieldledger.sources.schemas import MONEY, PCT
from fieldledger.sources.sinks import write_batch_table

CLIENT_TYPES = ("pharmacy", "clinic", "hospital", "wholesaler", "other")
# Before every seq.
START = -(1 << 62)


def _entered(col: str) -> Column:
    """Text as a form stores it: trimmed, and empty when missing."""
    return F.coalesce(trim_ws(F.col(col)), F.lit(""))


def _latest(edits: DataFrame, seq: str, value: Column, name: str) -> DataFrame:
    """The value and seq of each row's last edit; repeats of an edit change nothing."""
    return edits.groupBy(F.col("entity_id").alias("id")).agg(
        F.max("seq").alias(seq), F.max_by(value, "seq").alias(name))


def edited_staff(staff: DataFrame, edits: DataFrame) -> DataFrame:
    """Staff after the last valid edit of each user and of each rep's own profile.

    Admins edit users, who need a known role and a well-formed email; reps edit their own
    profile, which is created when there is none. An edit replaces all fields of its form.
    Adds ``user_seq`` and ``profile_seq``, the edits that won.
    """
    saves = edits.where("op = 'save'")
    users = saves.where((F.col("entity") == "user") & (F.col("actor_role") == "admin")
                        & F.col("user.role").isin(*ROLES) & trim_ws(F.col("user.email")).rlike(EMAIL_PATTERN))
    status = F.when(F.col("user.status") == "suspended", "suspended").otherwise("active")
    user = F.struct(*(_entered(f"user.{c}").alias(c) for c in ("name", "email", "phone")),
                    F.col("user.role").alias("role"), status.alias("status"))
    profiles = saves.where("entity = 'profile' and actor_role = 'rep' and actor_id = entity_id and profile is not null")
    profile = F.col("profile").withField("region", _entered("profile.region")).withField(
        "monthly_target", F.coalesce("profile.monthly_target", F.lit(0).cast(MONEY)))
    joined = (staff.join(_latest(users, "user_seq", user, "new_user"), "id", "left")
              .join(_latest(profiles, "profile_seq", profile, "new_profile"), "id", "left"))
    changed = {c: F.when(F.col("user_seq").isNotNull(), F.col(f"new_user.{c}")).otherwise(F.col(c))
               for c in ("name", "email", "phone", "role", "status")}
    return joined.withColumns(changed | {"rep_profile": F.coalesce("new_profile", "rep_profile")}).drop(
        "new_user", "new_profile")


def edited_tiers(tiers: DataFrame, edits: DataFrame) -> DataFrame:
    """The tier table after admins' additions, changes and deletions, in ``seq`` order.

    An id is never used twice, so a tier lives from its addition to its first deletion and
    has the values of its last save in between. Tier edits are few: additions are numbered
    in one task.
    """
    valid = edits.where("entity = 'tier' and actor_role = 'admin' and (op = 'delete' or (op = 'save' and tier is not null))")
    valid = valid.dropDuplicates(["seq"]).select("seq", "entity_id", "op", F.struct(
        _entered("tier.label").alias("label"),
        F.coalesce("tier.min_amount", F.lit(0).cast(MONEY)).alias("min_amount"),
        F.col("tier.max_amount").alias("max_amount"),
        F.coalesce("tier.bonus_pct", F.lit(0).cast(PCT)).alias("bonus_pct")).alias("entry"))
    top = tiers.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    added = valid.where("op = 'save' and entity_id is null").select(
        (F.lit(top) + F.row_number().over(Window.orderBy("seq"))).cast("bigint").alias("id"),
        F.col("seq").alias("since"), "entry")
    stored = tiers.select("id", F.lit(None).cast("bigint").alias("since"),
                          F.struct("label", "min_amount", "max_amount", "bonus_pct").alias("entry"))
    changes = valid.where("entity_id is not null").select(F.col("entity_id").alias("id"), "seq", "op", F.col("entry").alias("later"))
    applied = F.col("since").isNull() | (F.col("seq") > F.col("since"))
    saved = F.when(applied & (F.col("op") == "save"), F.col("seq"))
    after = stored.unionByName(added).join(changes, "id", "left").groupBy("id").agg(
        F.first("entry").alias("entry"), F.max_by("later", saved).alias("later"), F.max(saved).alias("saved"),
        F.coalesce(F.bool_or(applied & (F.col("op") == "delete")), F.lit(False)).alias("deleted"))
    now = F.when(F.col("saved").isNotNull(), F.col("later")).otherwise(F.col("entry"))
    return after.where("not deleted").select("id", now.alias("now")).select("id", "now.*")


def _numbered(edits: DataFrame, entity: str, stored: DataFrame) -> DataFrame:
    """The saves of one kind of form, each seq once, with the ``id`` they are about.

    A save without an id adds a record (``adds``); it takes the id above the highest one so far.
    """
    saves = edits.where((F.col("entity") == entity) & (F.col("op") == "save") & F.col(entity).isNotNull()).dropDuplicates(["seq"])
    saves = saves.select("seq", "ts", "actor_id", "actor_role", F.col("entity_id").alias("id"), F.col(entity).alias("form"))
    added = with_position(saves.where("id is null"), [F.col("seq")], name="place")
    added = added.withColumn("id", (F.lit(max_id(stored)) + F.col("place")).cast("bigint")).drop("place")
    return saves.where("id is not null").withColumn("adds", F.lit(False)).unionByName(added.withColumn("adds", F.lit(True)))


def _with_added(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The stored records and the added ones, which were created when they were saved."""
    return stored.unionByName(added.select("id", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at")), True)


def edit_audit(applied: DataFrame, entity: str) -> DataFrame:
    """An audit row for each applied edit."""
    return applied.select("seq", "actor_id", F.concat(F.lit(f"{entity}."), F.when(F.col("adds"), "add").otherwise("edit")).alias("action"),
                          F.lit(entity).alias("entity"), F.col("id").alias("entity_id"),
                          F.concat(F.lit("name="), "entry.name").alias("details"), F.lit(None).cast("string").alias("ip"),
                          F.col("ts").alias("created_at"))


def applied_client_edits(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """The client forms that take effect, in any order, with ``entry``, what each writes.

    Reps edit only clients that are theirs at that moment. Since only admins hand clients over, that follows
    from the last admin's edit before. ``entry.kyc_status`` and ``entry.rep_id`` count for admins and new clients only.
    """
    saves = _numbered(edits, "client", accounts)
    admin, text = F.col("actor_role") == "admin", ("name", "contact_person", "phone", "email", "region", "city")
    rep = F.when(F.col("actor_role") == "rep", F.col("actor_id")).otherwise(F.nullif("form.rep_id", F.lit(0)))
    kyc = F.when(admin & (F.col("form.kyc_status") != ""), F.col("form.kyc_status")).otherwise("pending")
    saves = saves.withColumn("entry", F.struct(
        *(_entered(f"form.{c}").alias(c) for c in text),
        F.when(F.col("form.type").isin(*CLIENT_TYPES), F.col("form.type")).otherwise("pharmacy").alias("type"),
        F.coalesce("form.credit_limit", F.lit(0).cast(MONEY)).alias("credit_limit"),
        F.col("form.credit_period_days").alias("credit_period_days"), kyc.alias("kyc_status"), rep.alias("rep_id"))).drop("form")
    stored = accounts.select("id", F.struct("rep_id").alias("stored"))
    born = saves.where("adds").select("id", F.col("seq").alias("born"))
    known = saves.join(stored, "id", "left").join(born, "id", "left").where("stored is not null or seq >= born").drop("born")
    owners = with_earlier(known, "id", "seq", latest={"owner": F.when(admin | F.col("adds"), F.struct("entry.rep_id"))})
    own = F.when(F.col("owner").isNotNull(), F.col("owner.value.rep_id")).otherwise(F.col("stored.rep_id"))
    allowed = F.col("adds") | (F.col("actor_role") != "rep") | F.coalesce(own == F.col("actor_id"), F.lit(False))
    return owners.where(allowed).drop("owner", "stored")


def edited_clients(accounts: DataFrame, applied: DataFrame) -> DataFrame:
    """Accounts after the client forms that take effect, with ``edits``, how many did."""
    decides = (F.col("actor_role") == "admin") | F.col("adds")
    per = applied.groupBy("id").agg(F.max_by("entry", "seq").alias("entry"), F.count("*").alias("edits"), F.max_by(
        F.struct("entry.kyc_status", "entry.rep_id"), F.when(decides, F.col("seq"))).alias("decided"),
        F.max(F.when(decides, F.col("seq"))).alias("decided_at"))
    rows = _with_added(accounts, applied.where("adds")).join(per, "id", "left")
    changed = {c: F.when(F.col("edits") > 0, F.col(f"entry.{c}")).otherwise(F.col(c)) for c in (
        "name", "type", "contact_person", "phone", "email", "region", "city", "credit_limit", "credit_period_days")}
    changed |= {c: F.when(F.col("decided_at").isNotNull(), F.col(f"decided.{c}")).otherwise(F.col(c)) for c in ("kyc_status", "rep_id")}
    return rows.withColumns(changed | {"edits": F.coalesce("edits", F.lit(0))}).select(*accounts.columns, "edits")


def applied_product_edits(products: DataFrame, edits: DataFrame) -> DataFrame:
    """The admins' product forms that take effect, with ``entry``, what each writes.

    A form is refused if another product has its SKU at that moment, which depends on the earlier forms that
    took effect. All are first taken to; each round then decides every form from the decisions of the round
    before. A form only depends on earlier ones, so the decisions settle from the first form on, in as many rounds as the
    longest chain of forms that block or free each other's SKU.
    """
    saves = _numbered(edits.where("actor_role = 'admin'"), "product", products)
    numbers = {"price": MONEY, "cost": MONEY, "base_commission_pct": PCT, "stock_qty": "int", "reorder_level": "int"}
    unit = _entered("form.unit")
    entry = F.struct(*(_entered(f"form.{c}").alias(c) for c in ("sku", "name", "category", "manufacturer", "batch_no")),
                     F.when(unit == "", "pack").otherwise(unit).alias("unit"),
                     *(F.coalesce(f"form.{c}", F.lit(0).cast(kind)).alias(c) for c, kind in numbers.items()),
                     F.col("form.expiry_date").alias("expiry_date"),
                     F.when(F.col("form.status") == "inactive", "inactive").otherwise("active").alias("status"))
    stored = products.select("id", F.lower(trim_ws(F.col("sku"))).alias("stored_key"))
    forms = (saves.withColumn("entry", entry).drop("form").join(stored, "id", "left")
             .withColumn("key", F.lower("entry.sku")).where("key <> '' and entry.name <> ''").withColumn("applies", F.lit(True)))
    holders = stored.groupBy(F.col("stored_key").alias("key")).agg(F.count("*").alias("change")).withColumn("seq", F.lit(START))
    while True:
        forms = write_batch_table(products.sparkSession, "product_forms", forms)
        held = with_earlier(forms, "id", "seq", latest={"last": F.when(F.col("applies"), F.col("key"))})
        held = held.withColumn("held_key", F.coalesce("last.value", "stored_key")).drop("last")
        takes = F.col("applies") & ~F.col("key").eqNullSafe(F.col("held_key"))
        moves = held.withColumn("change", takes.cast("bigint")).unionByName(
            held.where(takes & F.col("held_key").isNotNull()).select("seq", F.col("held_key").alias("key"), F.lit(-1).alias("change")), True)
        counted = with_earlier(moves.unionByName(holders, True), "key", "seq", sums={"holding": F.col("change")}).where("id is not null")
        others = F.col("holding") - F.col("key").eqNullSafe(F.col("held_key")).cast("bigint")
        # A new product exists once its addition took effect, and then holds a SKU.
        decided = (F.col("adds") | F.col("held_key").isNotNull()) & (others <= 0)
        forms = counted.select(*(c for c in forms.columns if c != "applies"), decided.alias("applies"), F.col("applies").alias("before"))
        forms = write_batch_table(products.sparkSession, "product_forms", forms)
        settled = forms.where("applies <> before").isEmpty()
        forms = forms.drop("before")
        if settled:
            return forms.where("applies").drop("applies", "key", "stored_key")


def edited_products(products: DataFrame, applied: DataFrame) -> DataFrame:
    """Products after the forms that take effect, with ``edits``, how many did."""
    per = applied.groupBy("id").agg(F.max_by("entry", "seq").alias("entry"), F.count("*").alias("edits"))
    rows = _with_added(products, applied.where("adds")).join(per, "id", "left")
    fields = applied.select("entry.*").columns
    changed = {c: F.when(F.col("edits") > 0, F.col(f"entry.{c}")).otherwise(F.col(c)) for c in fields}
    return rows.withColumns(changed | {"edits": F.coalesce("edits", F.lit(0))}).select(*products.columns, "edits")
