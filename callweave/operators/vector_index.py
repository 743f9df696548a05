"""Inverted-file (IVF) index: chunks are clustered into lists by centroid, and searches probe only a few lists.

Each embedding model and dimension has its own index, trained on all its vectors with MLlib k-means. A list
directory maps each document to the lists holding its chunks, so a search can be planned without reading vectors.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from callweave.functions import vectors
from callweave.functions.columns import let
from callweave.operators.tiles import TileInput, map_tiles
from callweave.operators.vector_search import (
    POOL_KEY,
    REQUEST_KEY,
    DEFAULT_SEARCH_TOP_K,
    VECTORS_PER_TILE,
    select_top_k_matches,
    filter_valid_embeddings,
    find_tile_matches,
    normalize_document_filters,
)
from callweave.sources.folders import materialize

DEFAULT_NUM_LISTS = 100
DEFAULT_NUM_PROBES = 25
# Scanning this many chunks is cheaper than pruning them.
MIN_CANDIDATES = 64

INDEX_KEY = ["embedding_model", "dimension"]
CENTROID_SCHEMA = (
    "embedding_model string, dimension int, list_id int, centre array<double>"
)
ASSIGNED_CHUNK_SCHEMA = """document_id bigint, position int, embedding_model string, dimension int, list_id int,
    centre_similarity double, organization_id bigint, document_uuid string, chunk_index int, embedding array<float>"""

DIRECTORY_SCHEMA = """document_id bigint, organization_id bigint, document_uuid string,
    lists array<struct<embedding_model: string, dimension: int, list_id: int, count: bigint>>"""

_CHUNK_KEY = ["document_id", "position"]
_ASSIGNMENT_COLUMNS = ["list_id", "centre_similarity"]
# Training stops once no centroid moves by more than this cosine distance, regardless of the iteration count.
_TOLERANCE = 1e-4
_VALUES_PER_TASK = 4 * 1024 * 1024
_MAX_CONCURRENT_FITS = 4
# Sentinel list ID for a chunk without an index, and for all lists of a pool that is scanned in full.
_UNASSIGNED_LIST_ID = -1


def _assign_tile(chunks: pa.Table, centres: pa.Table) -> pa.Table:
    centres = centres.sort_by("list_id")
    points = vectors.l2_normalize(vectors.to_matrix(chunks["embedding"]))
    centroid_matrix = vectors.to_matrix(centres["centre"])
    scores = points @ centroid_matrix.T
    # Pick the first centroid within rounding error of the best score, so identical vectors share a list.
    nearest = (scores >= scores.max(axis=1, keepdims=True) - 1e-12).argmax(axis=1)
    similarity = pa.array(vectors.cosine_similarities(points, centroid_matrix[nearest]))
    return chunks.append_column(
        "list_id", centres["list_id"].take(nearest)
    ).append_column("centre_similarity", similarity)


def _unsharded_centroids(centres: DataFrame) -> TileInput:
    """Wrap the centroids in a tile input that is never sharded."""
    return TileInput(centres, INDEX_KEY, 2**31 - 1)


def _select_indexable_chunks(chunks: DataFrame) -> DataFrame:
    return filter_valid_embeddings(chunks).select(
        *_CHUNK_KEY, *POOL_KEY, "document_uuid", "chunk_index", "embedding"
    )


def assign_to_centroids(
    chunks: DataFrame, centres: DataFrame, per_tile: int = VECTORS_PER_TILE
) -> DataFrame:
    """Assign each indexable chunk to its nearest centroid, adding ``list_id`` and ``centre_similarity``."""
    chunk_input = TileInput(_select_indexable_chunks(chunks), _CHUNK_KEY, per_tile)
    return map_tiles(
        chunk_input,
        _unsharded_centroids(centres),
        INDEX_KEY,
        _assign_tile,
        ASSIGNED_CHUNK_SCHEMA,
    )


def _fit_k_means(
    points: DataFrame, index: Row, lists: int, seed: int, values_per_task: int
) -> DataFrame:
    """Fit ``lists`` centroids for one index. Each MLlib iteration broadcasts them and shuffles only cluster sums."""
    index_points = points.where(
        (F.col("embedding_model") == index.embedding_model)
        & (F.col("dimension") == index.dimension)
    )
    # Random sampling depends on the partitioning, so partition and sort by the vectors alone for reproducibility.
    partitioned = index_points.repartition(
        math.ceil(index["count"] * index.dimension / values_per_task), "direction"
    )
    features = partitioned.sortWithinPartitions("direction").withColumn(
        "features", array_to_vector("direction")
    )
    k_means = KMeans(
        k=lists,
        seed=seed,
        distanceMeasure="cosine",
        weightCol="copies",
        tol=_TOLERANCE,
        maxIter=2**30,
    )
    # Round off floating-point noise caused by summation order.
    centroids = np.round(k_means.fit(features).clusterCenters(), 12)
    return points.sparkSession.createDataFrame(
        pa.table(
            {
                "list_id": pa.array(range(len(centroids)), pa.int32()),
                "centre": vectors.to_list_array(centroids),
            }
        )
    ).select(*(F.lit(index[name]).alias(name) for name in INDEX_KEY), "*")


def train_centroids(
    chunks: DataFrame,
    lists: int = DEFAULT_NUM_LISTS,
    seed: int = 0,
    values_per_task: int = _VALUES_PER_TASK,
) -> DataFrame:
    """Train each index on all its vectors with cosine k-means until convergence. Deterministic for a given seed.

    If an index has at most ``lists`` distinct unit vectors, each becomes a centroid, as it would with k-means.
    """
    l2_norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    unit_vector = let(
        l2_norm, lambda norm: F.transform("embedding", lambda x: x / norm)
    )
    points = (
        filter_valid_embeddings(chunks)
        .groupBy(*INDEX_KEY, unit_vector.alias("direction"))
        .agg(F.count("*").alias("copies"))
    )
    points = materialize(points)
    index_sizes = materialize(points.groupBy(*INDEX_KEY).count())
    is_small = F.col("count") <= lists
    list_id = (
        F.row_number().over(Window.partitionBy(*INDEX_KEY).orderBy("direction")) - 1
    )
    small_index_points = points.join(index_sizes.where(is_small), INDEX_KEY)
    centroids = small_index_points.select(
        *INDEX_KEY, list_id.alias("list_id"), F.col("direction").alias("centre")
    )
    fit_index = partial(
        _fit_k_means, points, lists=lists, seed=seed, values_per_task=values_per_task
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        return reduce(
            DataFrame.union,
            pool.map(fit_index, index_sizes.where(~is_small).toLocalIterator()),
            centroids,
        )


def resolve_list_assignments(
    chunks: DataFrame, saved_assignments: DataFrame, centres: DataFrame
) -> DataFrame:
    """Reuse each indexable chunk's saved list if its vector is unchanged, otherwise assign its nearest centroid.

    ``list_id`` is null if there is no index for the chunk's model and dimension.
    """
    join_keys = [*_CHUNK_KEY, "embedding_model", "embedding"]
    saved = saved_assignments.select(*join_keys, *_ASSIGNMENT_COLUMNS)
    joined = materialize(
        _select_indexable_chunks(chunks).join(saved, join_keys, "left")
    )
    unassigned = joined.where("list_id is null").drop(*_ASSIGNMENT_COLUMNS)
    assigned = unassigned.join(
        assign_to_centroids(unassigned, centres).select(
            *_CHUNK_KEY, *_ASSIGNMENT_COLUMNS
        ),
        _CHUNK_KEY,
        "left",
    )
    return joined.where("list_id is not null").unionByName(materialize(assigned))


def diff_list_assignments(
    before: DataFrame, after: DataFrame, unchanged: DataFrame, centres: DataFrame
) -> DataFrame:
    """Compare two ``resolve_list_assignments`` results and return each chunk's change ``action`` and ``centre``.

    Chunks of ``unchanged`` documents appear in neither result and are marked ``kept``.
    """

    def to_struct(assignments: DataFrame, name: str) -> DataFrame:
        return assignments.select(
            *_CHUNK_KEY,
            F.struct(*INDEX_KEY, *_ASSIGNMENT_COLUMNS, "embedding").alias(name)
        )

    action = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(
            F.expr(
                "old.embedding_model = new.embedding_model and old.embedding = new.embedding"
            ),
            "kept",
        )
        .otherwise("changed")
    )
    changes = (
        to_struct(before, "old")
        .join(to_struct(after, "new"), _CHUNK_KEY, "full")
        .select(
            *_CHUNK_KEY, action.alias("action"), F.coalesce("new", "old").alias("chunk")
        )
        .select(*_CHUNK_KEY, "action", "chunk.*")
        .drop("embedding")
        .union(
            unchanged.select(
                *_CHUNK_KEY, F.lit("kept"), *INDEX_KEY, *_ASSIGNMENT_COLUMNS
            )
        )
    )
    return changes.join(centres, [*INDEX_KEY, "list_id"], "left").select(
        *changes.columns, "centre"
    )


def build_list_directory(assigned_chunks: DataFrame) -> DataFrame:
    """Return the ``lists`` that hold each document's chunks, with the chunk ``count`` per list."""
    document_columns = ["document_id", "organization_id", "document_uuid"]
    counts = (
        assigned_chunks.fillna(_UNASSIGNED_LIST_ID, "list_id")
        .groupBy(*document_columns, *INDEX_KEY, "list_id")
        .count()
    )
    return counts.groupBy(*document_columns).agg(
        F.sort_array(F.collect_list(F.struct(*counts.columns[3:]))).alias("lists")
    )


def _select_probe_lists(
    probes: int, candidates: int, requests: pa.Table, centres: pa.Table
) -> pa.Table:
    """Select the tenant's nearest ``probes`` lists per request, adding more until they hold ``candidates`` chunks."""
    centroid_matrix = vectors.to_matrix(centres.sort_by("list_id")["centre"])
    tenant_lists = requests["lists"].combine_chunks()
    entries = pc.list_flatten(tenant_lists)
    sizes = np.zeros((requests.num_rows, len(centroid_matrix)), np.int64)
    sizes[pc.list_parent_indices(tenant_lists), entries.field("list_id")] = (
        entries.field("count")
    )

    order = np.argsort(
        -(vectors.to_matrix(requests["embedding"]) @ centroid_matrix.T),
        axis=1,
        kind="stable",
    )
    sizes = np.take_along_axis(sizes, order, axis=1)
    probe_mask = (sizes > 0) & (
        ((sizes > 0).cumsum(axis=1) <= probes)
        | (sizes.cumsum(axis=1) - sizes < candidates)
    )
    offsets = np.concatenate([[0], probe_mask.sum(axis=1).cumsum()]).astype(np.int32)
    return requests.append_column(
        "probed", pa.ListArray.from_arrays(offsets, order[probe_mask].astype(np.int32))
    )


@dataclass(frozen=True)
class ProbePlan:
    """Search plan for a set of requests: the ``lists`` to read and the probes of each request (``visits``).

    Both have a ``cell`` column identifying one list in the pool, or all of its lists if the pool is scanned in full.
    """

    lists: DataFrame
    visits: DataFrame


def plan_probes(
    requests: DataFrame,
    list_directory: DataFrame,
    centres: DataFrame,
    probes: int = DEFAULT_NUM_PROBES,
    candidates: int = MIN_CANDIDATES,
    per_tile: int = VECTORS_PER_TILE,
) -> ProbePlan:
    """Route each request to its nearest ``probes`` lists, using the ``list_directory`` of all documents.

    Only lists containing the tenant's chunks count, and more are added until they hold ``candidates`` chunks, so a
    request returns as many rows as an exact search. A request with a document filter probes those documents' lists.
    If the tenant has few chunks or the model has no index, all lists are scanned. These cases give exact results.
    """
    document_lists = list_directory.select(
        "organization_id", "document_uuid", F.inline("lists")
    )
    is_split = (F.size("lists") > probes) & (F.col("chunk_count") > candidates)
    pools = materialize(
        document_lists.groupBy(*POOL_KEY, "list_id")
        .agg(F.sum("count").alias("count"))
        .groupBy(*POOL_KEY)
        .agg(
            F.collect_list(F.struct("list_id", "count")).alias("lists"),
            F.sum("count").alias("chunk_count"),
        )
        .select(*POOL_KEY, "lists", is_split.alias("is_split"))
    )
    request_columns = [*POOL_KEY, *REQUEST_KEY, "embedding", "document_uuids"]
    pool_requests = materialize(
        filter_valid_embeddings(normalize_document_filters(requests))
        .select(request_columns)
        .join(pools, POOL_KEY)
    )

    probed_schema = """organization_id bigint, embedding_model string, dimension int, run_id bigint, seq int,
        embedding array<float>, document_uuids array<string>, probed array<int>"""
    unfiltered_input = TileInput(
        pool_requests.where("is_split and document_uuids is null"),
        REQUEST_KEY,
        per_tile,
    )
    select_lists = partial(_select_probe_lists, probes, candidates)
    nearest_probes = map_tiles(
        unfiltered_input,
        _unsharded_centroids(centres),
        INDEX_KEY,
        select_lists,
        probed_schema,
    )
    document_probes = (
        pool_requests.where("is_split")
        .select(
            *POOL_KEY, *REQUEST_KEY, F.explode("document_uuids").alias("document_uuid")
        )
        .join(document_lists, [*POOL_KEY, "document_uuid"])
        .groupBy(*REQUEST_KEY)
        .agg(F.collect_set("list_id").alias("probed"))
    )
    full_scans = pool_requests.where("not is_split").select(
        *request_columns, F.lit([_UNASSIGNED_LIST_ID])
    )
    routed = materialize(
        nearest_probes.union(
            pool_requests.join(document_probes, REQUEST_KEY).select(
                *request_columns, "probed"
            )
        ).union(full_scans)
    )
    request_cells = routed.withColumn("cell", F.explode("probed"))

    cell = (
        F.when(F.col("is_split"), F.col("list_id"))
        .otherwise(_UNASSIGNED_LIST_ID)
        .alias("cell")
    )
    cells = pools.select("*", F.inline("lists")).select(*POOL_KEY, "list_id", cell)
    return ProbePlan(
        materialize(
            cells.join(
                request_cells.select(*POOL_KEY, "cell").distinct(), [*POOL_KEY, "cell"]
            )
        ),
        request_cells,
    )


def prune_unprobed_lists(saved_assignments: DataFrame, plan: ProbePlan) -> DataFrame:
    """Prune the ``list_id`` partitions of ``saved_assignments`` that no request probes."""
    # Safe to broadcast: the row count is bounded by the number of lists in an index.
    probed_list_ids = (
        plan.lists.where(F.col("list_id") > _UNASSIGNED_LIST_ID)
        .select("list_id")
        .distinct()
    )
    return saved_assignments.join(F.broadcast(probed_list_ids), "list_id", "left_semi")


def search(
    plan: ProbePlan,
    assigned_chunks: DataFrame,
    k: int = DEFAULT_SEARCH_TOP_K,
    per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return the ``k`` most similar chunks for each request from the lists it probes in ``plan``."""
    probed_chunks = assigned_chunks.fillna(_UNASSIGNED_LIST_ID, "list_id").join(
        plan.lists, [*POOL_KEY, "list_id"]
    )
    return select_top_k_matches(
        find_tile_matches(plan.visits, probed_chunks, k, [*POOL_KEY, "cell"], per_tile),
        k,
    ).drop("position")
