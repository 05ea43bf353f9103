"""Attachment jobs: accept uploads and resolve stored documents to their reps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldledger.operators import attachments as A
from fieldledger.sources.catalog import Tables


def ingest_attachments(spark: SparkSession, base_dir: str) -> DataFrame:
    """KYC documents and receipts accepted by type and size, with their stored paths.

    The uploads are the documents and receipts recorded in the tables, with the
    sizes of their stored files.
    """
    t = Tables(spark, base_dir)
    return A.accept_uploads(A.uploads_from_tables(t.accounts, t.expense_claims, t.stored_files))


def resolve_attachments(spark: SparkSession, base_dir: str,
                        upload_root: str | None = None) -> DataFrame:
    """Each recorded document's owning rep, and whether its file exists.

    Files are those under ``upload_root``, or else those the stored_files table lists.
    """
    t = Tables(spark, base_dir)
    docs = A.stored_documents(t.accounts, t.expense_claims)
    files = A.file_listing(spark, upload_root) if upload_root else t.stored_files
    return A.resolve_attachments(docs, t.staff, files)


def attachment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded documents and receipts without a stored file, and files without a record."""
    t = Tables(spark, base_dir)
    return A.unmatched_attachments(A.stored_documents(t.accounts, t.expense_claims), t.stored_files)


INGEST_ATTACHMENTS_SQL = """
WITH up AS (
    SELECT 'kyc' AS kind, a.id AS owner_id, d.id AS upload_id,
           regexp_replace(regexp_extract(d.file_path, '[^/]*$'), '^[0-9]+_', '') AS file_name,
           d.uploaded_at, d.doc_type, ltrim(d.file_path, '/\\') AS path
    FROM accounts a, unnest(a.documents) AS u(d)
    UNION ALL
    SELECT 'receipts', id, id, regexp_replace(regexp_extract(receipt_path, '[^/]*$'), '^[0-9]+_', ''),
           created_at, 'Receipt', ltrim(receipt_path, '/\\')
    FROM expense_claims WHERE receipt_path IS NOT NULL),
x AS (
    SELECT up.*, f.size_bytes, lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) IN ('pdf', 'jpg', 'jpeg', 'png') AS typed,
           coalesce(f.size_bytes > 5242880, false) AS large
    FROM up LEFT JOIN stored_files f ON f.path = up.path)
SELECT kind, owner_id, upload_id, file_name, size_bytes, size_bytes IS NOT NULL AS size_checked,
       typed AND NOT large AS accepted,
       CASE WHEN NOT typed THEN 'file type not allowed' WHEN large THEN 'file larger than 5 MB' END AS reason,
       CASE WHEN typed AND NOT large THEN
           'uploads/' || kind || '/' || owner_id::VARCHAR || '/'
           || floor(epoch(uploaded_at))::BIGINT::VARCHAR || '_'
           || regexp_replace(file_name, '[^A-Za-z0-9._-]', '_', 'g') END AS stored_path,
       CASE WHEN doc_type IS NULL OR trim(doc_type, ' ' || chr(9) || chr(10) || chr(13) || chr(11)
                 || chr(12)) = '' THEN 'Document' ELSE doc_type END AS doc_type
FROM x
"""

RESOLVE_ATTACHMENTS_SQL = """
WITH docs AS (
    SELECT 'kyc' AS kind, d.id AS doc_id, a.id AS owner_id, d.file_path, a.rep_id AS owner_rep_id
    FROM accounts a, unnest(a.documents) AS u(d)
    UNION ALL
    SELECT 'receipts', id, id, receipt_path, rep_id FROM expense_claims WHERE receipt_path IS NOT NULL)
SELECT docs.kind, docs.doc_id, docs.owner_id, docs.file_path, docs.owner_rep_id, s.name AS rep_name,
       coalesce(ltrim(docs.file_path, '/\\') IN (SELECT path FROM stored_files), false) AS exists
FROM docs LEFT JOIN staff s ON s.id = docs.owner_rep_id
"""

ATTACHMENT_AUDIT_SQL = """
WITH records AS (
    SELECT 'document' AS source, d.id AS ref_id, d.file_path AS recorded, a.rep_id
    FROM accounts a, unnest(a.documents) AS u(d)
    UNION ALL SELECT 'receipt', id, receipt_path, rep_id FROM expense_claims),
named AS (SELECT source, ref_id, ltrim(recorded, '/\\') AS path, rep_id FROM records WHERE recorded <> '')
SELECT 'missing' AS issue, source, ref_id, path, rep_id FROM named
WHERE NOT EXISTS (SELECT 1 FROM stored_files f WHERE f.path = named.path)
UNION ALL
SELECT 'unused', 'file', id, path, NULL FROM stored_files f WHERE NOT EXISTS (SELECT 1 FROM named WHERE named.path = f.path)
"""

# Reference SQL of each job above, by job name.
REFERENCE_SQL = {
    "ingest_attachments": INGEST_ATTACHMENTS_SQL,
    "resolve_attachments": RESOLVE_ATTACHMENTS_SQL,
    "attachment_audit": ATTACHMENT_AUDIT_SQL,
}
