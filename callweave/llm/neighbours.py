"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing and exact reranking.

Every row is hashed once, into one bucket of each table, and a query travels only to the buckets that it probes.
Buckets are dealt into cells of about one tile's size, and a cell that a hot bucket overfills is cut into several
tiles. A tile scores each bucket's rows against its visitors and returns every query's best few, so candidates
never become rows. Among unit vectors the nearest by Euclidean distance are the nearest by cosine.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions import vectors
from callweave.llm import batches
from callweave.llm.multiprobe import HashFamily, LSHConfig
from callweave.operators.scaling import top_per_group
from callweave.operators.tiles import TileInput, map_tiles
from callweave.sources.folders import materialize

ROWS_PER_TILE = 16_384
# Sending a query to one more bucket costs about as much as scoring this many candidates.
PROBE_COST = 100

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
# A matrix product is off from the exact cosine by far less than this.
_ROUNDING_TOLERANCE = 1e-9
_SCORE_BATCH_SIZE = 2**20
# The shapes that are tried: projections per table, and slot widths as multiples of a neighbour's distance.
_PROJECTIONS = (2, 4, 6, 8, 11, 14, 18, 24)
_WIDTHS = (32, 4, 3, 2)

# A query and its true neighbours, as unit vectors.
_GroundTruth = tuple[np.ndarray, np.ndarray]


def filter_valid_embeddings(rows: DataFrame) -> DataFrame:
    """The ``vec_id``, ``embedding`` and ``dimension`` of the rows that have an id and a direction."""
    narrow = rows.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.size("embedding").alias("dimension"),
    )
    return narrow.where(F.isnotnull("vec_id") & vectors.is_valid_vector("embedding"))


def _rank_within_groups(*groups: np.ndarray) -> np.ndarray:
    """For sorted rows, the place of each among those that agree in all ``groups``."""
    begins = np.any(
        [np.diff(group, prepend=group[:1]) != 0 for group in groups], axis=0
    )
    steps = np.arange(len(begins))
    return steps - np.maximum.accumulate(steps * begins)


def _generate_candidates(
    k: int, asked: pa.Table, filed: pa.Table
) -> Iterator[np.ndarray]:
    """Pairs of a row in ``asked`` and one in ``filed``, among them the ``k`` nearest in each visited bucket."""
    queries, units = (
        vectors.l2_normalize(vectors.to_matrix(side["embedding"]))
        for side in (asked, filed)
    )
    buckets = filed["bucket"].to_numpy()
    copies = vectors.distinct_rows(units)[1]
    rows = np.lexsort((filed["vec_id"].to_numpy(), copies, buckets))
    rows = rows[_rank_within_groups(buckets[rows], copies[rows]) < k]
    visitors = np.argsort(asked["bucket"].to_numpy())
    visited, firsts = np.unique(asked["bucket"].to_numpy()[visitors], return_index=True)
    bounds = (
        np.searchsorted(buckets[rows], visited, side) for side in ("left", "right")
    )
    for own, start, end in zip(np.split(visitors, firsts[1:]), *bounds, strict=True):
        for slab in (
            np.array_split(own, len(own) * (end - start) // _SCORE_BATCH_SIZE + 1)
            if start < end
            else ()
        ):
            rough = queries[slab] @ units[rows[start:end]].T
            last = -min(k, end - start)
            query, row = np.nonzero(
                rough
                >= np.partition(rough, last, axis=1)[:, [last]] - _ROUNDING_TOLERANCE
            )
            yield np.stack([slab[query], rows[start + row]])


def _find_nearest_in_tile(k: int, asked: pa.Table, filed: pa.Table) -> pa.Table:
    """Each query's ``k`` best candidates in a tile, by their exact score. It may have found itself besides."""
    query, row = np.hstack(
        [np.zeros((2, 0), np.int64), *_generate_candidates(k + 1, asked, filed)]
    )
    ids = np.stack([asked["vec_id"].to_numpy()[query], filed["vec_id"].to_numpy()[row]])
    order = np.lexsort(ids)
    once = order[(_rank_within_groups(*ids[:, order]) == 0) & (ids[0] != ids[1])[order]]
    queries = vectors.to_matrix(asked["embedding"])
    matrix = vectors.to_matrix(filed["embedding"])
    slabs = np.array_split(once, len(once) * matrix.shape[1] // _SCORE_BATCH_SIZE + 1)
    scores = np.concatenate(
        [
            vectors.cosine_similarities(queries[query[slab]], matrix[row[slab]])
            for slab in slabs
        ]
    )
    query_ids, vec_ids = ids[:, once]
    best = np.lexsort((vec_ids, -scores, query_ids))
    best = best[_rank_within_groups(query_ids[best]) < k]
    return pa.table(
        {"query_id": query_ids[best], "vec_id": vec_ids[best], "score": scores[best]}
    )


def _search_buckets(
    visits: DataFrame, filed: DataFrame, k: int, cells: int, rows_per_tile: int
) -> DataFrame:
    """The ``k`` nearest of the ``filed`` rows that share a ``bucket`` with a query's ``visits``."""
    cell = F.pmod(F.xxhash64("bucket"), F.lit(cells))
    sides = (
        TileInput(side.withColumn("cell", cell), ["vec_id"], rows_per_tile)
        for side in (visits, filed)
    )
    found = map_tiles(
        *sides, ["dimension", "cell"], partial(_find_nearest_in_tile, k), _RESULT_SCHEMA
    ).repartition("query_id")
    ranked = top_per_group(
        found.distinct(), ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _exact_search(
    queries: DataFrame, rows: DataFrame, k: int, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    return _search_buckets(
        *(side.withColumn("bucket", F.lit(0)) for side in (queries, rows)),
        k,
        1,
        rows_per_tile,
    )


def with_buckets(
    rows: DataFrame, hashing: LSHConfig, probing: bool = False
) -> DataFrame:
    """Each ``usable`` row once for every ``bucket`` that it is filed in or, if it is ``probing``, that it visits."""
    families = {}

    def buckets(embeddings: pa.Array) -> pa.Array:
        dimensions = embeddings.value_lengths().to_numpy()
        found = []
        for dimension in np.unique(dimensions).tolist():
            family = families[dimension] = families.get(dimension) or HashFamily(
                hashing, dimension
            )
            units = vectors.l2_normalize(
                vectors.to_matrix(embeddings.filter(dimensions == dimension))
            )
            keys = (
                [family.probe_sequence(unit)[: hashing.probes] for unit in units]
                if probing
                else family.keys(units)
            )
            found.append(vectors.to_list_array(np.array(keys, np.int64)))
        return pa.concat_arrays(found).take(
            np.argsort(np.argsort(dimensions, kind="stable"))
        )

    hashed = materialize(
        rows.withColumn(
            "bucket", batches.make_sliced_udf(buckets, "array<bigint>")("embedding")
        )
    )
    return hashed.withColumn("bucket", F.explode("bucket"))


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    least = (
        filter_valid_embeddings(rows)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    return materialize(least.withColumn("dimension", F.size("embedding")))


def _evaluate_lsh_config(
    hashing: LSHConfig,
    pairs: list[_GroundTruth],
    others: np.ndarray,
    count: int,
    recall: float,
) -> tuple[float, LSHConfig]:
    """The work per query to reach ``recall`` among ``count`` rows like ``others``, and ``hashing`` with its probes."""
    family = HashFamily(hashing, others.shape[1])
    sequences = np.array([family.probe_sequence(query) for query, _ in pairs])
    needed = []
    for sequence, (_, neighbours) in zip(sequences, pairs, strict=True):
        met = (family.keys(neighbours)[:, :, None] == sequence).any(axis=1)
        needed += np.where(met.any(axis=1), met.argmax(axis=1) + 1, math.inf).tolist()
    if math.isinf(enough := np.quantile(needed, recall, method="higher")):
        return math.inf, hashing
    probed = sequences[:, : max(int(enough), hashing.probes)]
    keys = np.sort(family.keys(others), axis=None)
    collisions = (
        np.searchsorted(keys, probed, "right") - np.searchsorted(keys, probed)
    ).sum() / len(pairs)
    return PROBE_COST * probed.shape[1] + collisions * count / len(others), replace(
        hashing, probes=probed.shape[1]
    )


def tune_lsh_config(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    sample_queries: int = 128,
    sample_rows: int = 2048,
    start: LSHConfig = LSHConfig(),
) -> LSHConfig:
    """``start`` with the projections, slot width and further probes that reach ``recall`` with the least work.

    Both tables are ``usable`` rows. At most ``sample_queries`` of the commonest length are chosen by hash and
    searched exactly against all rows. Only they, their neighbours and ``sample_rows`` others are collected.
    """

    def sample(side: DataFrame, size: int) -> DataFrame:
        return side.orderBy(F.xxhash64("vec_id", F.lit(start.seed + size))).limit(size)

    is_common = F.col("dimension") == F.lit(
        queries.agg(F.mode("dimension", deterministic=True)).first()[0]
    )
    rows = rows.where(is_common)
    asked = materialize(sample(queries.where(is_common), sample_queries))
    truth = rows.join(F.broadcast(_exact_search(asked, rows, k)), "vec_id")
    grouped = truth.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.collect_list("embedding").alias("neighbours")
    )
    pairs = [
        (
            vectors.l2_normalize(np.array([row.embedding]))[0],
            vectors.l2_normalize(np.array(row.neighbours)),
        )
        for row in grouped.join(F.broadcast(asked), "vec_id").collect()
    ]
    if not pairs:
        return start
    others = vectors.l2_normalize(
        vectors.to_matrix(sample(rows, sample_rows).toArrow()["embedding"])
    )
    count = rows.count()
    distances = np.concatenate(
        [np.linalg.norm(neighbours - query, axis=1) for query, neighbours in pairs]
    )
    reach = max(float(np.quantile(distances, 0.9)), 0.01)
    shapes = (
        replace(start, projections=size, width=reach * factor)
        for size, factor in product(_PROJECTIONS, _WIDTHS)
    )
    return min(
        (_evaluate_lsh_config(shape, pairs, others, count, recall) for shape in shapes),
        key=itemgetter(0),
    )[1]


def find_nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    hashing: LSHConfig | None = None,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """The ``k`` nearest ``rows`` found for each query: ``query_id``, ``rank``, ``vec_id`` and the cosine ``score``.

    Both tables have ``vec_id`` and ``embedding``. Every row is indexed, and is a candidate for the queries of
    its length that have another id. A query gets ``k`` rows, or all its candidates; ties go to the smaller
    id. Null ids and vectors that are null, zero or hold a null or non-finite value take no part. Of rows
    that share an id, the least vector counts. An empty table gives no rows. Without ``hashing``, the index is
    first fitted by ``tune``. The rare query whose probes find too few rows is searched exactly.
    """
    queries = _deduplicate_by_id(queries)
    rows = _deduplicate_by_id(rows)
    hashing = hashing or tune_lsh_config(queries, rows, k)
    # Cells are half full on average, so that only a hot bucket makes one overflow.
    cells = 2 * rows.count() * hashing.tables // rows_per_tile + 1
    visits = with_buckets(queries, hashing, probing=True)
    filed = with_buckets(rows, hashing)
    found = materialize(_search_buckets(visits, filed, k, cells, rows_per_tile))
    served = found.where(F.col("rank") == k).select("query_id")
    short = materialize(
        queries.join(served, F.col("vec_id") == F.col("query_id"), "left_anti")
    )
    if short.isEmpty():
        return found
    return found.join(served, "query_id").union(
        _exact_search(short, rows, k, rows_per_tile)
    )
