"""Knowledge base jobs: document ingestion, chunking, embedding, indexing and search."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callweave import views
from callweave.models import EmbeddingModel, HashingEmbedder
from callweave.operators import documents, inference, vector_index, vector_search
from callweave.operators.scaling import filter_by_ids, build_id_range_filter
from callweave.sources.files import read_binary_files
from callweave.sources.folders import materialize
from callweave.sources.results import INGESTED_DOCUMENTS, RETIRED_DOCUMENTS
from callweave.sources.tables import (
    DOCUMENT_REVISIONS,
    DOCUMENTS,
    EVENTS,
    WORKFLOWS,
    SnapshotTable,
    Table,
)
from callweave.sources.warehouse import Warehouse

__all__ = [
    "approximate_vector_search",
    "chunk_documents",
    "embed_chunks",
    "ingest_documents",
    "retire_documents",
    "retrieval_stats",
    "retrieve_passages",
    "search_knowledge_base",
    "train_vector_index",
    "update_vector_index",
]

DEFAULT_EMBEDDER = HashingEmbedder()

CHUNKS = Table(
    "kb_chunks",
    ("document_id", "position"),
    """document_id bigint, position int, chunk_index int, chunk_text string, contextualized_text string,
    embedding_model string, dimension int, embedding array<float>""",
)
DOCUMENT_HASHES = Table(
    "document_hashes", DOCUMENTS.key, "document_id bigint, file_hash string"
)
SAVED_VECTORS = Table("saved_vectors", ("text_hash",), inference.VECTOR_SCHEMA)
INDEX_CENTROIDS = SnapshotTable(
    "vector_index_centres",
    (*vector_index.INDEX_KEY, "list_id"),
    f"{vector_index.CENTROID_SCHEMA}, training_id string",
)
UNINDEXED_CHUNKS = Table(
    "unindexed_chunks",
    (*CHUNKS.key, "training_id"),
    f"{vector_index.ASSIGNED_CHUNK_SCHEMA}, training_id string",
)
INDEX_LISTS = replace(
    UNINDEXED_CHUNKS, name="vector_index_lists", partition_by="list_id"
)
INDEX_DIRECTORY = Table(
    "vector_index_directory",
    ("document_id", "training_id"),
    f"{vector_index.DIRECTORY_SCHEMA}, training_id string, source_stamp bigint",
)

_DELETION_SCHEMA = "revision_id bigint, document_uuid string, organization_id bigint"
_LIST_COLUMNS = [
    "document_id",
    "position",
    "embedding_model",
    "dimension",
    "list_id",
    "centre_similarity",
]


def _read_chunks(
    warehouse: Warehouse, fields: Sequence[str] = (), predicate: Column | str = "true"
) -> DataFrame:
    written_chunks = (
        warehouse.read(CHUNKS).where(predicate) if warehouse.exists(CHUNKS) else None
    )
    return documents.stored_chunks(
        warehouse.read(views.documents).where(predicate), written_chunks, fields
    )


def _read_vectors(
    warehouse: Warehouse, document_ids: DataFrame | None = None
) -> DataFrame:
    if document_ids is None:
        return _read_chunks(warehouse, documents.VECTOR_FIELDS)
    chunks_in_range = _read_chunks(
        warehouse,
        documents.VECTOR_FIELDS,
        build_id_range_filter(document_ids, "document_id"),
    )
    return chunks_in_range.join(document_ids, "document_id", "left_semi")


def _read_search_requests(warehouse: Warehouse) -> DataFrame:
    return vector_search.extract_search_requests(
        warehouse.read(EVENTS), warehouse.read(WORKFLOWS)
    )


def _embed_with_cache(
    warehouse: Warehouse, chunks: DataFrame, text_col: str, model: EmbeddingModel
) -> DataFrame:
    """Add embeddings of ``text_col`` to ``chunks``, caching them first so that they are never recomputed."""
    for vectors in inference.embed(
        chunks, text_col, model, warehouse.read(SAVED_VECTORS)
    ):
        warehouse.append(SAVED_VECTORS, vectors)
    return inference.with_embedding(
        chunks, text_col, model, warehouse.read(SAVED_VECTORS)
    )


def ingest_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: EmbeddingModel = DEFAULT_EMBEDDER,
    folder: str | None = None,
    max_tokens: int = documents.CHUNK_TOKENS,
) -> DataFrame:
    """Chunk and embed new uploads, rejecting oversized, duplicate and non-text files.

    Content is read from the document table or from the ``<document_uuid>/<name>`` files under
    ``folder``. An invalid file does not fail the batch. Chunks are upserted into ``kb_chunks`` by document and
    position before the status is updated, so a restart completes an interrupted document without duplicating chunks.
    Hashes are stored in ``document_hashes``, so a processed document is never rehashed.
    """
    warehouse = Warehouse(spark, source, target)
    active_docs = warehouse.read(views.documents).where("is_active")
    hashes = warehouse.read(DOCUMENT_HASHES)
    is_processed = F.expr("document_id = hashed_id") & ~documents.is_waiting()
    pending_docs = active_docs.join(
        hashes.selectExpr("document_id as hashed_id"), is_processed, "left_anti"
    )
    pending_docs = materialize(pending_docs.select("document_id"))
    uploads = filter_by_ids(
        warehouse.read(views.documents), pending_docs, "document_id"
    )
    if folder is not None:
        files = read_binary_files(spark, folder, documents.MAX_BYTES)
        uploads = materialize(documents.with_uploaded_content(uploads, files))
    warehouse.upsert(DOCUMENT_HASHES, documents.file_hashes(uploads))

    duplicates = documents.find_waiting_duplicates(
        active_docs, warehouse.read(DOCUMENT_HASHES)
    )
    validated = materialize(documents.validate_uploads(uploads, duplicates, max_tokens))
    chunks = documents.cut_chunks(
        validated.where("error is null"), max_tokens
    ).selectExpr("*", "chunk_index as position")
    warehouse.upsert(
        CHUNKS,
        _embed_with_cache(warehouse, chunks, "chunk_text", model),
        replacing=validated.select("document_id"),
    )
    return warehouse.upsert(INGESTED_DOCUMENTS, validated).selectExpr(
        "document_id",
        "size_bytes",
        "file_hash",
        "mime_type",
        "processing_status as status",
        "error",
        "duplicate_of",
        "total_chunks",
    )


def retire_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    requests: DataFrame | Sequence[tuple[str, int]] | None = None,
) -> DataFrame:
    """Soft-delete documents by marking them inactive, which excludes them from search and retrieval.

    Each request has a ``document_uuid`` and ``organization_id``. ``requests`` defaults to the latest revisions that
    deactivate a document. Returns one outcome row per request; an unknown document does not fail the batch.
    """
    warehouse = Warehouse(spark, source, target)
    if requests is None:
        requests = documents.deletion_requests(warehouse.read(DOCUMENT_REVISIONS))
    elif not isinstance(requests, DataFrame):
        requests = spark.createDataFrame(
            [(None, *request) for request in requests], _DELETION_SCHEMA
        )
    requests = materialize(requests.to(StructType.fromDDL(_DELETION_SCHEMA)))
    outcomes = documents.deletion_outcomes(
        requests, warehouse.read(views.documents), _read_chunks(warehouse)
    )
    retired = outcomes.where("outcome = 'retired'").selectExpr(
        "document_id", "false as is_active"
    )
    warehouse.append(RETIRED_DOCUMENTS, retired.distinct())
    return outcomes


def chunk_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_tokens: int = documents.CHUNK_TOKENS,
    overlap: int = 0,
) -> DataFrame:
    """Split each document into chunks of up to ``max_tokens`` words for embedding and retrieval."""
    return documents.cut_chunks(
        Warehouse(spark, source, target).read(views.documents), max_tokens, overlap
    )


def embed_chunks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: EmbeddingModel = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Re-embed the knowledge base with ``model`` and upsert the new vectors into ``kb_chunks``.

    Each distinct text is embedded once, and a restart reuses the embeddings cached in ``saved_vectors``.
    """
    warehouse = Warehouse(spark, source, target)
    text_col = documents.passage_text(default="").alias("embedded_text")
    chunks = _read_chunks(warehouse).select("*", text_col)
    embedded_chunks = warehouse.upsert(
        CHUNKS, _embed_with_cache(warehouse, chunks, "embedded_text", model)
    )
    chunk_counts = embedded_chunks.groupBy("document_id").agg(
        F.count("*").cast("int").alias("total_chunks")
    )
    return embedded_chunks.join(chunk_counts, "document_id").select(
        "document_id",
        "position",
        text_col,
        "total_chunks",
        "dimension",
        "embedding_model",
        "embedding",
    )


def search_knowledge_base(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    k: int = vector_search.DEFAULT_SEARCH_TOP_K,
) -> DataFrame:
    """Run an exact nearest-neighbor search, returning the top ``k`` chunks within each request's tenant.

    A request can filter by document and set a minimum similarity.
    """
    warehouse = Warehouse(spark, source, target)
    return vector_search.search(
        materialize(_read_search_requests(warehouse)), _read_vectors(warehouse), k
    )


def retrieve_passages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    k: int = vector_search.DEFAULT_PASSAGE_TOP_K,
) -> DataFrame:
    """Retrieve the passages that an agent receives as context for each query.

    Documents in full-document mode come first if the request lists them, followed by the ``k``
    most similar chunks.
    """
    warehouse = Warehouse(spark, source, target)
    requests = materialize(_read_search_requests(warehouse))
    chunk_texts = _read_chunks(warehouse, documents.TEXT_FIELDS)
    return vector_search.passages(
        requests,
        warehouse.read(views.documents),
        _read_vectors(warehouse),
        chunk_texts,
        k,
    )


def retrieval_stats(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute passage counts and similarity statistics per query to find gaps in knowledge base coverage."""
    passages = retrieve_passages(spark, source, target)
    return vector_search.compute_passage_stats(
        Warehouse(spark, source, target).read(EVENTS), passages
    )


def _compute_source_fingerprints(warehouse: Warehouse) -> DataFrame:
    """Return a fingerprint per active document that changes on any write to its chunk files, without reading chunks."""
    file_stamps = warehouse.file_stamps(DOCUMENTS, "document_id").union(
        warehouse.file_stamps(CHUNKS, "document_id")
    )
    fingerprints = (
        file_stamps.distinct()
        .groupBy("document_id")
        .agg(F.bit_xor("file_stamp").alias("source_stamp"))
    )
    return fingerprints.join(
        warehouse.read(views.documents).where("is_active"), "document_id", "left_semi"
    )


@dataclass(frozen=True)
class _SavedIndex:
    """A persisted index scoped to one ``training_id``, so lists and centroids from different versions never mix."""

    warehouse: Warehouse
    training_id: str
    centres: DataFrame

    @classmethod
    def trained(
        cls,
        warehouse: Warehouse,
        lists: int = vector_index.DEFAULT_NUM_LISTS,
        seed: int = 0,
    ) -> "_SavedIndex":
        """Train and save a new index. Centroids are written last, so the previous index stays active until then."""
        fingerprints = _compute_source_fingerprints(warehouse)
        chunks = materialize(
            vector_search.filter_valid_embeddings(_read_vectors(warehouse))
        )
        index = cls(
            warehouse,
            uuid.uuid4().hex,
            materialize(vector_index.train_centroids(chunks, lists, seed)),
        )
        index.save(
            materialize(vector_index.assign_to_centroids(chunks, index.centres)),
            fingerprints,
        )
        warehouse.replace(
            INDEX_CENTROIDS,
            index.centres.withColumn("training_id", F.lit(index.training_id)),
        )
        return index

    @classmethod
    def latest(cls, warehouse: Warehouse, seed: int = 0) -> "_SavedIndex":
        """Load the active index, or train one if none exists."""
        centroids = warehouse.read(INDEX_CENTROIDS)
        first_row = centroids.select("training_id").first()
        return (
            cls(warehouse, first_row.training_id, centroids)
            if first_row
            else cls.trained(warehouse, seed=seed)
        )

    def read(self, table: Table) -> DataFrame:
        return (
            self.warehouse.read(table)
            .where(F.col("training_id") == self.training_id)
            .drop("training_id")
        )

    def save(self, chunks: DataFrame, fingerprints: DataFrame) -> None:
        """Replace the index entries of the documents in ``fingerprints`` with ``chunks``, writing only changes."""
        directory = fingerprints.join(
            vector_index.build_list_directory(chunks), "document_id", "left"
        )
        outputs = (
            chunks.where("list_id is not null"),
            chunks.where("list_id is null"),
            directory,
        )
        training_id_col = F.lit(self.training_id).alias("training_id")
        for table, df in zip(
            (INDEX_LISTS, UNINDEXED_CHUNKS, INDEX_DIRECTORY), outputs, strict=True
        ):
            self.warehouse.upsert(
                table,
                df.select("*", training_id_col),
                replacing=fingerprints.select("document_id", training_id_col),
            )

    def changed_documents(self) -> DataFrame:
        """Return the IDs of documents added, removed or rewritten since the last index update."""
        indexed = self.read(INDEX_DIRECTORY).selectExpr(
            "document_id", "source_stamp as indexed_stamp"
        )
        joined = _compute_source_fingerprints(self.warehouse).join(
            indexed, "document_id", "full"
        )
        return joined.where("not source_stamp <=> indexed_stamp").select("document_id")


def train_vector_index(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    lists: int = vector_index.DEFAULT_NUM_LISTS,
    seed: int = 0,
) -> DataFrame:
    """Train an inverted file (IVF) index with ``lists`` clusters and return each chunk's list assignment.

    Writes the centroids to ``vector_index_centres``, the chunks to ``vector_index_lists`` (partitioned by list so
    that a search can skip most of them) and the document-to-list mapping to ``vector_index_directory``.
    """
    return (
        _SavedIndex.trained(Warehouse(spark, source, target), lists, seed)
        .read(INDEX_LISTS)
        .select(_LIST_COLUMNS)
    )


def update_vector_index(
    spark: SparkSession, source: str, target: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Incrementally update the saved index without retraining, and return each chunk's change status.

    A document's latest row in ``kb_document_revisions`` is its new state. Newly ingested, retired and re-exported
    documents are also applied. Only added and changed chunks are assigned to centroids and written. A chunk with
    no index for its model and dimension is reported with a null list and stored in ``unindexed_chunks``.
    """
    warehouse = Warehouse(spark, source, target)
    index = _SavedIndex.latest(warehouse, seed)
    revisions = documents.latest_revisions(warehouse.read(DOCUMENT_REVISIONS))
    affected_docs = (
        index.changed_documents().union(revisions.select("document_id")).distinct()
    )
    affected_docs = materialize(
        affected_docs.join(
            _compute_source_fingerprints(warehouse), "document_id", "left"
        )
    )
    saved_chunks = index.read(INDEX_LISTS).union(index.read(UNINDEXED_CHUNKS))
    existing_assignments = materialize(
        filter_by_ids(saved_chunks, affected_docs, "document_id")
    )

    before = vector_index.resolve_list_assignments(
        _read_vectors(warehouse, affected_docs), existing_assignments, index.centres
    )
    revised_chunks = documents.stored_chunks(revisions, fields=documents.VECTOR_FIELDS)
    revised_assignments = vector_index.resolve_list_assignments(
        revised_chunks, existing_assignments, index.centres
    )
    after = materialize(
        revised_assignments.unionByName(
            before.join(revisions, "document_id", "left_anti")
        )
    )
    index.save(after, affected_docs)
    return vector_index.diff_list_assignments(
        before,
        after,
        saved_chunks.join(affected_docs, "document_id", "left_anti"),
        index.centres,
    )


def approximate_vector_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    k: int = vector_search.DEFAULT_SEARCH_TOP_K,
    probes: int = vector_index.DEFAULT_NUM_PROBES,
    min_candidates: int = vector_index.MIN_CANDIDATES,
) -> DataFrame:
    """Run an approximate nearest-neighbor search, trading a little recall for a much smaller scan.

    Reuses the index saved under the target, or trains one if none exists. Each request scans its ``probes``
    nearest lists, then further lists until it has ``min_candidates`` chunks. Vectors are read only from
    probed lists and from documents that have changed since the last index update.
    """
    warehouse = Warehouse(spark, source, target)
    index = _SavedIndex.latest(warehouse)
    changed_docs = materialize(index.changed_documents())
    tables = INDEX_LISTS, UNINDEXED_CHUNKS, INDEX_DIRECTORY
    indexed, unindexed, directory = (
        index.read(table).join(changed_docs, "document_id", "left_anti")
        for table in tables
    )
    if not changed_docs.isEmpty():
        new_assignments = vector_index.resolve_list_assignments(
            _read_vectors(warehouse, changed_docs), indexed.limit(0), index.centres
        )
        unindexed = unindexed.unionByName(new_assignments)
        directory = directory.drop("source_stamp").union(
            vector_index.build_list_directory(new_assignments)
        )
    probe_plan = vector_index.plan_probes(
        _read_search_requests(warehouse),
        directory,
        index.centres,
        probes,
        max(k, min_candidates),
    )
    return vector_index.search(
        probe_plan,
        vector_index.prune_unprobed_lists(indexed, probe_plan).unionByName(unindexed),
        k,
    )
