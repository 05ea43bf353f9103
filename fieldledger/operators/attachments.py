"""Uploaded files: the acceptance rules, stored paths and owner resolution.

Uploads are described by rows (owner kind and id, original file name, size,
upload time). A file listing, when needed, comes from Spark's ``binaryFile``
source with only path and length selected, so file contents are never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.dates import ntz
from fieldledger.functions.text import base_name, file_extension, is_blank, safe_file_name

# Accepted file extensions (any case) and the largest accepted size, inclusive.
ALLOWED_EXTENSIONS = ("pdf", "jpg", "jpeg", "png")
MAX_BYTES = 5 * 1024 * 1024
UPLOAD_ROOT = "uploads"
EPOCH = dt.datetime(1970, 1, 1)


def accept_uploads(uploads: DataFrame, root: str = UPLOAD_ROOT) -> DataFrame:
    """Accept or reject each upload and give accepted ones their stored path.

    ``uploads`` has kind, owner_id, file_name, size_bytes (null when unknown),
    uploaded_at and doc_type. The stored path is
    ``<root>/<kind>/<owner id>/<epoch seconds>_<safe name>``; a blank document
    type becomes 'Document'. An unknown size is not checked (size_checked is false).
    """
    ext = file_extension(F.col("file_name"))
    reason = (F.when(~ext.isin(*ALLOWED_EXTENSIONS), F.lit("file type not allowed"))
              .when(F.col("size_bytes") > MAX_BYTES, F.lit("file larger than 5 MB")))
    epoch = F.timestamp_diff("SECOND", ntz(EPOCH), F.col("uploaded_at"))
    stored = F.concat_ws("/", F.lit(root), F.col("kind"), F.col("owner_id").cast("string"),
                         F.concat(epoch.cast("string"), F.lit("_"), safe_file_name(F.col("file_name"))))
    return uploads.select(
        "kind", "owner_id", "upload_id", "file_name", "size_bytes",
        F.col("size_bytes").isNotNull().alias("size_checked"),
        reason.isNull().alias("accepted"), reason.alias("reason"),
        F.when(reason.isNull(), stored).alias("stored_path"),
        F.when(is_blank(F.col("doc_type")), F.lit("Document")).otherwise(F.col("doc_type"))
        .alias("doc_type"))


def stored_name(path) -> F.Column:
    """Original file name inside a stored path: the base name without its time prefix."""
    return F.regexp_replace(base_name(path), r"^[0-9]+_", "")


def under_root(path) -> F.Column:
    """A recorded path as the file listing has it: without leading slashes and backslashes."""
    return F.regexp_replace(path, r"^[/\\]+", "")


def uploads_from_tables(accounts: DataFrame, claims: DataFrame, files: DataFrame) -> DataFrame:
    """The KYC documents and expense receipts recorded in the tables, as uploads.

    Their sizes come from ``files`` (path, size_bytes); a missing file has no size.
    """
    docs = accounts.select(F.col("id").alias("owner_id"), F.explode("documents").alias("d")).select(
        F.lit("kyc").alias("kind"), "owner_id", F.col("d.id").alias("upload_id"),
        stored_name(F.col("d.file_path")).alias("file_name"), under_root(F.col("d.file_path")).alias("path"),
        F.col("d.uploaded_at").alias("uploaded_at"), F.col("d.doc_type").alias("doc_type"))
    receipts = claims.filter(F.col("receipt_path").isNotNull()).select(
        F.lit("receipts").alias("kind"), F.col("id").alias("owner_id"),
        F.col("id").alias("upload_id"), stored_name(F.col("receipt_path")).alias("file_name"),
        under_root(F.col("receipt_path")).alias("path"), F.col("created_at").alias("uploaded_at"),
        F.lit("Receipt").alias("doc_type"))
    return docs.unionByName(receipts).join(files.select("path", "size_bytes"), "path", "left")


def stored_documents(accounts: DataFrame, claims: DataFrame) -> DataFrame:
    """Every stored document with its owning rep: the client's rep or the claim's rep."""
    docs = accounts.select(F.col("id").alias("owner_id"), F.col("rep_id").alias("owner_rep_id"),
                           F.explode("documents").alias("d")).select(
        F.lit("kyc").alias("kind"), F.col("d.id").alias("doc_id"), "owner_id",
        F.col("d.file_path").alias("file_path"), "owner_rep_id")
    receipts = claims.filter(F.col("receipt_path").isNotNull()).select(
        F.lit("receipts").alias("kind"), F.col("id").alias("doc_id"), F.col("id").alias("owner_id"),
        F.col("receipt_path").alias("file_path"), F.col("rep_id").alias("owner_rep_id"))
    return docs.unionByName(receipts)


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Path from the root's own name on, and size, of every file under ``root`` (contents are not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length"))
    prefix = root.rstrip("/").rsplit("/", 1)[0] + "/"
    return files.select(F.substring_index(F.col("path"), prefix, -1).alias("path"),
                        F.col("length").alias("size_bytes"))


def resolve_attachments(documents: DataFrame, staff: DataFrame, files: DataFrame) -> DataFrame:
    """Owning rep of each document and whether its file is among ``files`` (path)."""
    reps = staff.select(F.col("id").alias("owner_rep_id"), F.col("name").alias("rep_name"))
    listed = files.select("path").distinct().withColumn("hit", F.lit(True))
    out = (documents.withColumn("path", under_root(F.col("file_path")))
           .join(reps, "owner_rep_id", "left").join(listed, "path", "left"))
    return out.select("kind", "doc_id", "owner_id", "file_path", "owner_rep_id", "rep_name",
                      F.coalesce("hit", F.lit(False)).alias("exists"))


def unmatched_attachments(documents: DataFrame, files: DataFrame) -> DataFrame:
    """Records without a stored file, and stored files (id, path) without a record.

    ``documents`` are those of ``stored_documents``; records without a path are left out.
    """
    source = F.when(F.col("kind") == "kyc", "document").otherwise("receipt")
    records = documents.where("file_path <> ''").select(
        source.alias("source"), F.col("doc_id").alias("ref_id"), under_root(F.col("file_path")).alias("path"),
        F.col("owner_rep_id").alias("rep_id"))
    columns = ["issue", "source", "ref_id", "path", "rep_id"]
    missing = records.join(files.select("path"), "path", "left_anti").withColumn("issue", F.lit("missing"))
    unused = files.join(records.select("path"), "path", "left_anti").select(
        F.lit("unused").alias("issue"), F.lit("file").alias("source"), F.col("id").alias("ref_id"), "path",
        F.lit(None).cast("bigint").alias("rep_id"))
    return missing.select(columns).unionByName(unused)
