"""Validate knowledge-base uploads, split them into chunks and list stored chunks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import strings
from callweave.functions.columns import literal_map, fill_null, fill_nulls_with_zero
from callweave.operators.scaling import (
    join_skewed_aggregate,
    top_per_group,
    with_computed,
)
from callweave.sources.folders import materialize

MAX_BYTES = 5 * 1024 * 1024
CHUNK_TOKENS = 128
WAITING_STATUSES = ("pending", "processing")

# MIME types by file extension.
MIME_TYPES = {
    "pdf": "application/pdf",
    "doc": "application/msword",
    "docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "txt": "text/plain",
    "json": "application/json",
    "html": "text/html",
    "md": "text/markdown",
}
UNKNOWN_MIME_TYPE = "application/octet-stream"

# Document metadata that search requires on each chunk.
DOCUMENT_COLUMNS = (
    "document_id",
    "document_uuid",
    "organization_id",
    "filename",
    "retrieval_mode",
    "processing_status",
)
VECTOR_FIELDS = ("chunk_index", "embedding_model", "embedding")
TEXT_FIELDS = ("chunk_text", "contextualized_text")


def _content_bytes() -> Column:
    return fill_null("content", b"")


def _content_text() -> Column:
    """Return a document's text, or null if it is too large or not valid UTF-8."""
    return F.when(
        F.length(_content_bytes()) <= MAX_BYTES,
        F.try_validate_utf8(_content_bytes().cast("string")),
    )


def _split_by_tokens(max_tokens: int) -> Column:
    """Split a ``chunked`` document's text into chunks of up to ``max_tokens`` tokens in a single pass."""
    token_pattern = f"[^{strings.SPACE}]++"
    chunk_pattern = (
        f"{token_pattern}(?:{strings.SPACE}++{token_pattern}){{0,{max_tokens - 1:d}}}+"
    )
    return F.when(
        F.col("retrieval_mode") == "chunked",
        F.regexp_extract_all(_content_text(), F.lit(chunk_pattern), 0),
    )


def cut_chunks(
    documents: DataFrame, max_tokens: int = CHUNK_TOKENS, overlap: int = 0
) -> DataFrame:
    """Split each active, readable document in ``chunked`` mode into chunks of whitespace-delimited tokens.

    Each chunk ends with the first ``overlap`` tokens of the next. ``overlap`` cannot exceed half of ``max_tokens``.
    """
    if not 0 <= 2 * overlap <= max_tokens or max_tokens < 1:
        raise ValueError(
            "A chunk needs at least one token, and the overlap can be at most half of it."
        )
    chunked_docs = with_computed(
        documents.where("is_active"), stretches=_split_by_tokens(max_tokens - overlap)
    )
    if overlap:
        next_chunks = F.slice("stretches", 2, F.size("stretches"))
        overlapping_chunks = F.zip_with(
            "stretches",
            next_chunks,
            lambda chunk, next_chunk: F.concat_ws(
                " ", chunk, F.slice(strings.words(next_chunk), 1, overlap)
            ),
        )
        chunked_docs = with_computed(chunked_docs, stretches=overlapping_chunks)
    space_count = F.octet_length("chunk_text") - F.octet_length(
        F.replace("chunk_text", F.lit(" "))
    )
    return (
        chunked_docs.select(
            "document_id", F.posexplode("stretches").alias("chunk_index", "chunk_text")
        )
        .withColumn("chunk_text", strings.normalize_whitespace("chunk_text"))
        .withColumn("token_count", space_count + 1)
    )


def with_uploaded_content(documents: DataFrame, uploads: DataFrame) -> DataFrame:
    """Update each document's content and size from its latest upload at ``<document_uuid>/<file name>``.

    Only the size is available for files that were too large to read.
    """
    files = uploads.withColumn("document_uuid", F.substring_index("file_key", "/", 1))
    latest_uploads = files.groupBy("document_uuid").agg(
        F.max_by(
            F.struct("size_bytes", "content"), F.struct("modified_at", "file_key")
        ).alias("upload")
    )
    column_updates = {
        name: F.when(F.isnull("upload"), F.col(name)).otherwise(F.col(f"upload.{name}"))
        for name in ("size_bytes", "content")
    }
    return (
        documents.join(latest_uploads, "document_uuid", "left")
        .withColumns(column_updates)
        .select(documents.columns)
    )


def _with_size_and_hash(documents: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``file_hash``. The hash is null for oversized documents."""
    size = F.coalesce(F.length("content"), "size_bytes", F.lit(0)).cast("bigint")
    return with_computed(
        documents,
        size_bytes=size,
        file_hash=F.when(size <= MAX_BYTES, F.sha2(_content_bytes(), 256)),
    )


def is_waiting() -> Column:
    """Return whether a document is pending or still processing."""
    return F.col("processing_status").isin(*WAITING_STATUSES)


def file_hashes(documents: DataFrame) -> DataFrame:
    """Return each document's ``file_hash``, which is null for oversized documents."""
    return _with_size_and_hash(documents).select("document_id", "file_hash")


def find_waiting_duplicates(
    active_docs: DataFrame, known_hashes: DataFrame
) -> DataFrame:
    """Find unprocessed documents that duplicate an older one in the same tenant, comparing only ``file_hashes``.

    ``duplicate_of`` is the UUID of the oldest matching document.
    """
    dedup_keys = ["organization_id", "file_hash"]
    order_by = ["created_at", "document_id", "document_uuid"]
    hashes = materialize(
        active_docs.select("organization_id", *order_by, "processing_status").join(
            known_hashes, "document_id"
        )
    )
    originals = hashes.groupBy(*dedup_keys).agg(
        F.min(F.struct(*order_by))["document_uuid"].alias("duplicate_of")
    )
    return (
        join_skewed_aggregate(hashes.where(is_waiting()), originals, dedup_keys)
        .where("duplicate_of != document_uuid")
        .select("document_id", "duplicate_of")
    )


def validate_uploads(
    documents: DataFrame, duplicates: DataFrame, max_tokens: int = CHUNK_TOKENS
) -> DataFrame:
    """Validate active, unprocessed documents and return their updated rows.

    A document fails if it is ``too_large``, a ``duplicate`` of its tenant's oldest active document with the
    same content, or ``unreadable`` as UTF-8. ``duplicates`` is the output of ``find_waiting_duplicates``.
    """
    is_too_large = F.isnull("file_hash")
    is_valid = F.isnull("error")
    error = (
        F.when(is_too_large, "too_large")
        .when(F.isnotnull("duplicate_of"), "duplicate")
        .when(F.isnull(_content_text()), "unreadable")
    )
    extension = F.lower(F.regexp_extract("filename", r"\.([^.]*)\z", 1))
    needs_full_text = is_valid & (F.col("retrieval_mode") == "full_document")
    column_updates = {
        "mime_type": F.when(
            ~is_too_large,
            fill_null(literal_map(MIME_TYPES)[extension], UNKNOWN_MIME_TYPE),
        ),
        "processing_status": F.when(is_valid, "completed").otherwise("failed"),
        "full_text": F.when(needs_full_text, _content_text()).otherwise(
            F.col("full_text")
        ),
        "total_chunks": fill_null(
            F.when(is_valid, F.array_size(_split_by_tokens(max_tokens))), 0
        ),
        # Clear any chunks left by an interrupted attempt; the chunk table supersedes them.
        "chunks": F.slice("chunks", 1, 0),
    }
    active_docs = documents.where("is_active").drop("duplicate_of")
    return (
        _with_size_and_hash(active_docs.where(is_waiting()))
        .join(duplicates, "document_id", "left")
        .transform(with_computed, error=error)
        .withColumns(column_updates)
        .select(documents.columns)
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each document. Each revision is a full snapshot."""
    return top_per_group(
        revisions,
        ["document_id"],
        [F.desc("revised_at"), F.desc("revision_id")],
        1,
        "age",
    )


def stored_chunks(
    documents: DataFrame,
    chunk_table: DataFrame | None = None,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return the chunks of all active documents, each with its ``position`` and document metadata.

    A document's rows in ``chunk_table`` override the chunks it was exported with.
    Spark reads every field of an exploded array, so pass only the required ``fields`` to prune the
    text or vector columns. With ``fields`` set, a null chunk appears as a row of nulls.
    """
    active_docs = documents.where("is_active")
    chunks = (
        F.arrays_zip(*(F.col(f"chunks.{name}").alias(name) for name in fields))
        if fields
        else "chunks"
    )
    exported_chunks = (
        active_docs.select(
            *DOCUMENT_COLUMNS, F.posexplode(chunks).alias("position", "chunk")
        )
        .where("chunk is not null")
        .select(*DOCUMENT_COLUMNS, "position", "chunk.*")
    )
    if chunk_table is None:
        return exported_chunks
    updated_chunks = chunk_table.join(
        active_docs.select(*DOCUMENT_COLUMNS), "document_id"
    ).select(exported_chunks.columns)
    unchanged_chunks = exported_chunks.join(
        chunk_table.select("document_id").distinct(), "document_id", "left_anti"
    )
    return unchanged_chunks.unionByName(updated_chunks)


def passage_text(default: str | None = None) -> Column:
    """Return a chunk's contextualized text if non-empty, falling back to ``chunk_text`` and then ``default``."""
    return F.coalesce(
        strings.first_non_empty("contextualized_text"), "chunk_text", F.lit(default)
    )


def deletion_requests(revisions: DataFrame) -> DataFrame:
    """Return the documents whose latest revision is inactive. A restore cancels earlier deletion requests."""
    return (
        latest_revisions(revisions)
        .where("not is_active")
        .select("revision_id", "document_uuid", "organization_id")
    )


def deletion_outcomes(
    requests: DataFrame, documents: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return each deletion request's ``outcome`` and its tenant's document and chunk counts after all deletions.

    A request only matches a document in its own tenant. ``chunks`` is the output of ``stored_chunks``.
    """
    join_keys = ["document_uuid", "organization_id"]
    chunk_counts = chunks.groupBy("document_id").count()
    tenant_docs = materialize(
        documents.join(requests.select("organization_id").distinct(), "organization_id")
        .join(chunk_counts, "document_id", "left")
        .select(*join_keys, "document_id", "is_active", "count")
    )
    remaining_counts = (
        tenant_docs.where("is_active")
        .join(requests, join_keys, "left_anti")
        .groupBy("organization_id")
        .agg(F.count("*").alias("documents_left"), F.sum("count").alias("chunks_left"))
    )
    outcome = F.when(F.isnull("document_id"), "not_found").when(
        F.col("is_active"), "retired"
    )
    enriched_requests = requests.join(tenant_docs, join_keys, "left").withColumnRenamed(
        "count", "chunks_withdrawn"
    )
    return join_skewed_aggregate(
        enriched_requests, remaining_counts, ["organization_id"], "left"
    ).select(
        *requests.columns,
        "document_id",
        outcome.otherwise("already_inactive").alias("outcome"),
        *fill_nulls_with_zero("chunks_withdrawn", "documents_left", "chunks_left"),
    )
