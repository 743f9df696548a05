"""Reference implementations for document ingestion, chunking and brute-force similarity search."""

import hashlib
import math

from tests.bruteforce import common as c
from tests.bruteforce.common import Row

MAX_FILE_BYTES = 5_242_880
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


def _get_active_documents(db):
    return [document for document in db.kb_documents if document.is_active]


def _decode_content(document):
    try:
        return (document.content or b"").decode()
    except UnicodeDecodeError:
        return None


def _chunk_document(document):
    should_chunk = (
        document.retrieval_mode == "chunked"
        and len(document.content or b"") <= MAX_FILE_BYTES
    )
    tokens = c.words(_decode_content(document) or "") if should_chunk else []
    return [tokens[start : start + 128] for start in range(0, len(tokens), 128)]


def chunk_documents(db):
    for document in _get_active_documents(db):
        for index, tokens in enumerate(_chunk_document(document)):
            yield document.document_id, index, " ".join(tokens), len(tokens)


def ingest_documents(db):
    oldest_first = sorted(
        _get_active_documents(db),
        key=lambda document: (document.created_at, document.document_id),
    )
    for (_, content), group in c.group_by(
        oldest_first, lambda d: (d.organization_id, d.content or b"")
    ).items():
        for document in (
            document
            for document in group
            if document.processing_status in ("pending", "processing")
        ):
            if len(content) > MAX_FILE_BYTES:
                yield document.document_id, len(
                    content
                ), None, None, "failed", "too_large", None, 0
                continue
            extension = "".join(document.filename.lower().split(".")[1:][-1:])
            metadata = (
                len(content),
                hashlib.sha256(content).hexdigest(),
                MIME_TYPES.get(extension, "application/octet-stream"),
            )
            if document is not group[0]:
                yield document.document_id, *metadata, "failed", "duplicate", group[
                    0
                ].document_uuid, 0
            elif _decode_content(document) is None:
                yield document.document_id, *metadata, "failed", "unreadable", None, 0
            else:
                yield document.document_id, *metadata, "completed", None, None, len(
                    _chunk_document(document)
                )


def chunks(db):
    """Return the stored chunks of active documents."""
    return [
        Row(
            chunk,
            document=document,
            place=position,
            text=chunk.contextualized_text or chunk.chunk_text,
        )
        for document in _get_active_documents(db)
        for position, chunk in enumerate(document.chunks or [])
        if chunk
    ]


def embed_chunks(db):
    """Yield one row per chunk, omitting the columns generated by the embedding model."""
    for document_id, group in c.group_by(
        chunks(db), lambda chunk: chunk.document.document_id
    ).items():
        yield from (
            (document_id, chunk.place, chunk.text or "", len(group), 64)
            for chunk in group
        )


def is_comparable(row):
    vector = row.embedding or []
    return (
        row.embedding_model is not None
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    )


def _dot(vector, other):
    return math.fsum(a * b for a, b in zip(vector, other, strict=True))


def requests(db):
    """Yield each search request with its tenant, document filter and the tenant's comparable chunks, most similar first."""
    chunk_groups = c.group_by(
        filter(is_comparable, chunks(db)),
        lambda chunk: (
            chunk.document.organization_id,
            chunk.embedding_model,
            len(chunk.embedding),
        ),
    )
    for event in db.events("kb-search"):
        request = Row(
            event.kb_request or {},
            key=(event.run_id, event.seq),
            tenant=db.workflow(event).organization_id,
        )
        vector, ranked = request.embedding, []
        for chunk in (
            chunk_groups[request.tenant, request.embedding_model, len(vector)]
            if is_comparable(request)
            else []
        ):
            norm_product = math.sqrt(
                _dot(vector, vector) * _dot(chunk.embedding, chunk.embedding)
            )
            ranked.append(
                Row(chunk, similarity=_dot(vector, chunk.embedding) / norm_product)
            )
        ranked.sort(
            key=lambda chunk: (
                -chunk.similarity,
                chunk.document.document_id,
                c.nulls_last(chunk.chunk_index),
            )
        )
        yield Row(
            request, ranked=ranked, named=set(request.document_uuids or []) - {None}
        )


def get_candidate_chunks(request):
    return [
        chunk
        for chunk in request.ranked
        if not request.named or chunk.document.document_uuid in request.named
    ]


def search_knowledge_base(db):
    for request in requests(db):
        for rank, chunk in enumerate(get_candidate_chunks(request)[:5], 1):
            if (
                request.min_similarity is None
                or chunk.similarity >= request.min_similarity
            ):
                yield *request.key, rank, chunk.document.document_id, chunk.chunk_index, chunk.similarity


def _is_completed_full_document(document):
    return (document.retrieval_mode, document.processing_status) == (
        "full_document",
        "completed",
    )


def retrieve_passages(db):
    full_documents = c.group_by(
        sorted(
            filter(_is_completed_full_document, _get_active_documents(db)),
            key=lambda d: d.document_id,
        ),
        "organization_id",
    )
    for request in requests(db):
        requested = [
            d
            for d in full_documents[request.tenant]
            if d.document_uuid in request.named and d.full_text
        ]
        passages = [
            Row(document=document, chunk_index=0, text=document.full_text, similarity=1)
            for document in requested
        ]
        candidates = [
            chunk
            for chunk in request.ranked
            if chunk.document.document_uuid in request.named
            and not _is_completed_full_document(chunk.document)
        ]
        passages += (request.ranked if request.document_uuids is None else candidates)[
            :3
        ]
        for position, passage in enumerate(passages, 1):
            source = (
                passage.document.document_id,
                passage.chunk_index,
                passage.document.filename,
            )
            yield *request.key, position, *source, passage.text, c.round_exact(
                passage.similarity, 4
            )


def retrieval_stats(db):
    passages = c.group_by(retrieve_passages(db), lambda row: row[:2])
    for key in ((event.run_id, event.seq) for event in db.events("kb-search")):
        scores = [row[7] for row in passages[key]]
        score_stats = (
            c.round_exact(c.mean(scores), 4),
            min(scores, default=None),
            max(scores, default=None),
        )
        yield *key, len(scores), *score_stats, sorted({row[5] for row in passages[key]})


def retire_documents(db):
    def document_key(row):
        return row.document_uuid, row.organization_id

    def count_chunks(document):
        return sum(chunk is not None for chunk in document.chunks or [])

    revisions = sorted(
        db.kb_document_revisions, key=lambda row: (row.revised_at, row.revision_id)
    )
    retire_requests = [
        row
        for row in {row.document_id: row for row in revisions}.values()
        if not row.is_active
    ]
    documents_by_key = {
        document_key(document): document for document in db.kb_documents
    }
    remaining = [
        document
        for document in _get_active_documents(db)
        if document_key(document) not in map(document_key, retire_requests)
    ]
    for request in retire_requests:
        target = documents_by_key.get(document_key(request), Row())
        outcome = (
            "retired"
            if target.is_active
            else "already_inactive" if target else "not_found"
        )
        remaining_counts = [
            count_chunks(document)
            for document in remaining
            if document.organization_id == request.organization_id
        ]
        retired_count = count_chunks(target) if target.is_active else 0
        yield request.revision_id, *document_key(
            request
        ), target.document_id, outcome, retired_count, len(remaining_counts), sum(
            remaining_counts
        )
