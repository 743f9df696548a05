"""Exact cosine similarity search over each tenant's knowledge base, and passage retrieval for agents."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import numbers, vectors
from callweave.functions.columns import fill_null, fill_null_array
from callweave.operators.documents import passage_text
from callweave.operators.runs import map_workflows_to_organizations
from callweave.operators.scaling import top_per_group
from callweave.operators.tiles import TileInput, map_tiles

DEFAULT_SEARCH_TOP_K = 5
DEFAULT_PASSAGE_TOP_K = 3
# With 1,536-dimensional vectors, each side of a tile takes about 100 MB.
VECTORS_PER_TILE = 8192

REQUEST_KEY = ["run_id", "seq"]
# Vectors are comparable only within the same tenant, model and dimension.
POOL_KEY = ["organization_id", "embedding_model", "dimension"]

_MAX_SCORES_PER_BATCH = 2**20
_MATCH_SCHEMA = "run_id bigint, seq int, document_id bigint, chunk_index int, position int, similarity double"


def extract_search_requests(events: DataFrame, workflows: DataFrame) -> DataFrame:
    """Extract deduplicated knowledge-base search requests from all tenants' call events."""
    return (
        events.where("event_type = 'kb-search'")
        .select(*REQUEST_KEY, "workflow_id", "kb_request.*")
        .dropDuplicates(REQUEST_KEY)
        .join(map_workflows_to_organizations(workflows).dropna(), "workflow_id")
        .withColumn(
            "document_uuids", F.array_distinct(F.array_compact("document_uuids"))
        )
    )


def filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Keep the requests or chunks that have a model and a valid embedding, and add its ``dimension``."""
    valid_df = df.where(
        F.isnotnull("embedding_model") & vectors.is_valid_vector("embedding")
    )
    return valid_df.withColumn("dimension", F.size("embedding"))


def normalize_document_filters(requests: DataFrame) -> DataFrame:
    """Replace empty ``document_uuids`` arrays with null, meaning no document filter."""
    return requests.withColumn(
        "document_uuids", F.when(F.size("document_uuids") > 0, F.col("document_uuids"))
    )


def _build_exclusion_mask(requests: pa.Table, uuids: pa.Array) -> np.ndarray:
    """Build a request-by-UUID mask that is true where the request's document filter excludes the UUID."""
    filters = requests["document_uuids"].combine_chunks()
    excluded = np.repeat(np.asarray(filters.is_valid())[:, None], len(uuids), axis=1)
    uuid_indices = pc.index_in(pc.list_flatten(filters), uuids)
    excluded[
        pc.list_parent_indices(filters).filter(uuid_indices.is_valid()),
        uuid_indices.drop_null(),
    ] = False
    return excluded


def _top_k_in_tile(k: int, requests: pa.Table, chunks: pa.Table) -> pa.Table:
    """Return the top ``k`` chunks for each request in a tile."""
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("document_id", "chunk_index", "position")]
    )
    requests = requests.take(pc.sort_indices(requests["document_uuids"].is_valid()))
    query_vectors = vectors.to_matrix(requests["embedding"])
    chunk_vectors = vectors.to_matrix(chunks["embedding"])
    # Score each distinct unit vector once, so duplicates tie exactly and argmax picks the first.
    unit_vectors, inverse_indices = vectors.distinct_rows(
        vectors.l2_normalize(chunk_vectors)
    )
    labels = (
        chunks["named_as"].combine_chunks().dictionary_encode(null_encoding="encode")
    )

    # Score requests in batches. Those with a document filter sort last, so most batches need no mask.
    request_rows, chunk_rows = [], []
    batch_size = max(1, _MAX_SCORES_PER_BATCH // chunks.num_rows)
    for start in range(0, requests.num_rows, batch_size):
        scores = np.take(
            query_vectors[start : start + batch_size] @ unit_vectors.T,
            inverse_indices,
            axis=1,
        )
        excluded = _build_exclusion_mask(
            requests.slice(start, batch_size), labels.dictionary
        )
        if excluded.any():
            np.putmask(scores, np.take(excluded, labels.indices, axis=1), -np.inf)
        rows = np.arange(len(scores))
        for _ in range(min(k, chunks.num_rows)):
            best_indices = scores.argmax(axis=1)
            has_match = scores[rows, best_indices] > -np.inf
            request_rows.append(start + rows[has_match])
            chunk_rows.append(best_indices[has_match])
            scores[rows, best_indices] = -np.inf

    request_rows, chunk_rows = np.concatenate(request_rows), np.concatenate(chunk_rows)
    return pa.table(
        {
            **{name: requests[name].take(request_rows) for name in REQUEST_KEY},
            **{
                name: chunks[name].take(chunk_rows)
                for name in ("document_id", "chunk_index", "position")
            },
            "similarity": vectors.cosine_similarities(
                query_vectors[request_rows], chunk_vectors[chunk_rows]
            ),
        }
    )


def find_tile_matches(
    requests: DataFrame,
    chunks: DataFrame,
    k: int,
    pool_key: list[str],
    per_tile: int,
    filter_key: Column | None = None,
) -> DataFrame:
    """Find each request's top ``k`` chunks in every tile of its pool, to be merged by ``select_top_k_matches``.

    A request with a document filter matches only the chunks whose ``filter_key`` is in that filter.
    """
    label = F.col("document_uuid") if filter_key is None else filter_key
    labeled_chunks = chunks.select(
        *pool_key,
        "document_uuid",
        label.alias("named_as"),
        "document_id",
        "chunk_index",
        "position",
        "embedding",
    )
    return map_tiles(
        TileInput(
            requests.select(*pool_key, *REQUEST_KEY, "embedding", "document_uuids"),
            REQUEST_KEY,
            per_tile,
        ),
        TileInput(labeled_chunks, ["document_uuid"], per_tile),
        pool_key,
        partial(_top_k_in_tile, k),
        _MATCH_SCHEMA,
        only_keys="document_uuids",
    )


def select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches for each request, with their ``rank``."""
    order = [
        F.desc("similarity"),
        "document_id",
        F.asc_nulls_last("chunk_index"),
        "position",
    ]
    return top_per_group(matches, REQUEST_KEY, order, k, "rank").select(
        *REQUEST_KEY, "rank", "document_id", "chunk_index", "similarity", "position"
    )


def search(
    requests: DataFrame,
    chunks: DataFrame,
    k: int = DEFAULT_SEARCH_TOP_K,
    per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return the ``k`` most similar chunks for each request, excluding those below its ``min_similarity``."""
    matches = find_tile_matches(
        filter_valid_embeddings(normalize_document_filters(requests)),
        filter_valid_embeddings(chunks),
        k,
        POOL_KEY,
        per_tile,
    )
    thresholds = requests.select(*REQUEST_KEY, "min_similarity").dropna()
    return (
        select_top_k_matches(matches, k)
        .join(thresholds, REQUEST_KEY, "left")
        .where("min_similarity is null or similarity >= min_similarity")
        .drop("position", "min_similarity")
    )


def passages(
    requests: DataFrame,
    documents: DataFrame,
    chunks: DataFrame,
    chunk_texts: DataFrame,
    k: int = DEFAULT_PASSAGE_TOP_K,
    per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Retrieve each request's passages: its listed documents in ``full_document`` mode, then the top ``k`` chunks.

    Unlike in ``search``, an empty document list means the agent has no documents, so nothing is returned.
    """
    is_full_document = F.expr(
        "retrieval_mode = 'full_document' and processing_status = 'completed'"
    )
    document_matches = (
        requests.select(
            *REQUEST_KEY,
            "organization_id",
            F.explode("document_uuids").alias("document_uuid"),
        )
        .join(
            documents.where(is_full_document).where("is_active and full_text != ''"),
            ["organization_id", "document_uuid"],
        )
        .selectExpr(
            *REQUEST_KEY,
            "0 as rank",
            "document_id",
            "0 as chunk_index",
            "1d as similarity",
            "-1 as position",
        )
    )
    filter_key = F.when(~is_full_document, F.col("document_uuid"))
    chunk_matches = select_top_k_matches(
        find_tile_matches(
            filter_valid_embeddings(requests),
            filter_valid_embeddings(chunks),
            k,
            POOL_KEY,
            per_tile,
            filter_key,
        ),
        k,
    )

    # Join the text last to avoid shuffling a long document once for every request that references it.
    texts = chunk_texts.select(
        "document_id", "position", "filename", passage_text().alias("text")
    ).union(
        documents.where(is_full_document).selectExpr(
            "document_id", "-1", "filename", "full_text"
        )
    )
    result_position = F.row_number().over(
        Window.partitionBy(*REQUEST_KEY).orderBy("rank", "document_id")
    )
    return (
        document_matches.unionByName(chunk_matches)
        .withColumn("place", result_position)
        .join(texts, ["document_id", "position"])
        .select(
            *REQUEST_KEY,
            F.col("place").alias("position"),
            "document_id",
            "chunk_index",
            "filename",
            "text",
            numbers.round_half_even("similarity", 4).alias("similarity"),
        )
    )


def compute_passage_stats(events: DataFrame, found: DataFrame) -> DataFrame:
    """Compute the passage count, similarity statistics and source files per search, including those with no results."""
    stats = found.groupBy(*REQUEST_KEY).agg(
        F.count("*").cast("int").alias("result_count"),
        numbers.rounded_mean("similarity", 4).alias("avg_similarity"),
        F.min("similarity").alias("min_similarity"),
        F.max("similarity").alias("max_similarity"),
        F.sort_array(F.collect_set("filename")).alias("source_files"),
    )
    return (
        events.where("event_type = 'kb-search'")
        .select(*REQUEST_KEY)
        .distinct()
        .join(stats, REQUEST_KEY, "left")
        .withColumns(
            {
                "result_count": fill_null("result_count", 0),
                "source_files": fill_null_array("source_files"),
            }
        )
    )
