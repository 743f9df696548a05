"""Product quantization to one byte per subvector, with codebooks trained on all vectors by Lloyd's algorithm.

Components are scaled to an integer grid, so distances and means are exact and results do not depend on row
order. Each iteration is one shuffle-free pass that stores every subvector's assigned centroid and distance.
In the next iteration, a subvector whose centroid is unchanged can only be reassigned to a centroid that moved,
so it is compared with only those. Only the codebooks and their sums are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import vectors
from callweave.functions.columns import ColumnOrName
from callweave.llm import batches
from callweave.llm.frames import make_rolling_materializer

_STATE_COLUMN_TYPES = {
    "grid": "binary",
    "code": "binary",
    "distances": "binary",
    "error": "bigint",
    "totals": "array<bigint>",
}


@dataclass(frozen=True)
class QuantizationConfig:
    """Settings for ``parts`` codebooks of ``entries`` centroids each. Component ``x`` maps to ``floor(scale * x)``."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if not (self.parts > 0 and 0 < self.entries <= 256 and self.rounds >= 0):
            raise ValueError("There must be at least one part, and 1 to 256 entries.")

    def on_grid(self, lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Scale equal-length vectors to an integer array indexed by vector, subvector and component."""
        grid = np.floor(vectors.to_matrix(lists) * self.scale)
        if np.abs(grid).max() >= math.isqrt(2**61 // grid.shape[1]):
            raise ValueError(
                "Squared distances would not fit 64 bits; lower the scale."
            )
        return grid.astype(np.int64).reshape(len(grid), self.parts, -1)


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids (``entries``) indexed by subvector, code and component, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def decode(self, code: ColumnOrName) -> Column:
        """Reconstruct a vector from its code, using the midpoint of its grid cell."""

        def decode_batch(codes: pa.Array) -> pa.Array:
            indices = _unpack_rows(codes, np.uint8)
            grid = self.entries[np.arange(len(self.entries)), indices].reshape(
                len(codes), -1
            )
            return vectors.to_list_array((grid + 0.5) / self.scale)

        return batches.make_sliced_udf(decode_batch, "array<double>")(code)


def _pack_rows(rows: np.ndarray, dtype: type) -> pa.Array:
    return batches.split_at_offsets(
        rows.astype(dtype).ravel(), np.arange(len(rows) + 1) * rows[0].size
    ).cast(pa.binary())


def _unpack_rows(values: pa.Array, dtype: type) -> np.ndarray:
    return (
        batches.get_bytes_and_offsets(values)[0]
        .view(dtype)
        .astype(np.int64)
        .reshape(len(values), -1)
    )


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance. Ties go to the lowest index."""
    distances = (
        (points * points).sum(axis=1, keepdims=True)
        - 2 * points @ entries.T
        + (entries * entries).sum(axis=1)
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def update_assignments(
    points: np.ndarray,
    entries: np.ndarray,
    moved: np.ndarray,
    index: np.ndarray,
    distance: np.ndarray,
):
    """Update each point's centroid ``index`` and ``distance`` in place, given a mask of ``entries`` that ``moved``."""
    moved_indices = np.flatnonzero(moved)
    if not len(moved_indices):
        return
    stale = np.flatnonzero(moved[index])
    unchanged = np.flatnonzero(~moved[index])
    index[stale], distance[stale] = nearest(points[stale], entries)

    nearest_moved, candidate_distance = nearest(
        points[unchanged], entries[moved_indices]
    )
    candidate = moved_indices[nearest_moved]
    reassign = (candidate_distance < distance[unchanged]) | (
        (candidate_distance == distance[unchanged]) & (candidate < index[unchanged])
    )
    index[unchanged[reassign]], distance[unchanged[reassign]] = (
        candidate[reassign],
        candidate_distance[reassign],
    )


def _assign_batches(
    quantization: QuantizationConfig,
    entries: np.ndarray,
    moved: np.ndarray,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one assignment step. The first row of each batch holds its per-centroid sums and counts in ``totals``."""
    for batch in filter(len, rows):
        if "vector" in batch.schema.names:
            grid = quantization.on_grid(batch["vector"])
            code, distances = np.zeros((2, *grid.shape[:2]), np.int64)
        else:
            grid = _unpack_rows(batch["grid"], np.int32).reshape(
                len(batch), quantization.parts, -1
            )
            code = _unpack_rows(batch["code"], np.uint8)
            distances = _unpack_rows(batch["distances"], np.int64)
        totals = np.zeros((*entries.shape[:2], entries.shape[2] + 1), np.int64)
        for part, points in enumerate(grid.swapaxes(0, 1)):
            update_assignments(
                points, entries[part], moved[part], code[:, part], distances[:, part]
            )
            np.add.at(
                totals[part],
                code[:, part],
                np.pad(points, [(0, 0), (0, 1)], constant_values=1),
            )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "grid": _pack_rows(grid, np.int32),
                "code": _pack_rows(code, np.uint8),
                "distances": _pack_rows(distances, np.int64),
                "error": distances.sum(axis=1),
                "totals": batches.in_first_row(totals.ravel(), len(batch)),
            }
        )


def _compute_centroids(assignments_df: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the floored mean of its subvectors. Centroids of empty clusters are unchanged."""
    sums_df = (
        assignments_df.select(F.posexplode("totals").alias("place", "total"))
        .groupBy("place")
        .agg(F.sum(F.col("total").cast("decimal(28,0)")))
    )
    totals = np.array(
        [int(total) for _, total in sorted(sums_df.collect())], object
    ).reshape(*entries.shape[:2], -1)
    counts = totals[..., -1:]
    return np.where(
        counts > 0, totals[..., :-1] // np.maximum(counts, 1), entries
    ).astype(np.int64)


def _filter_valid_vectors(
    rows: DataFrame, key: str, vector_col: str, parts: int
) -> DataFrame:
    """Return ``key``, ``vector`` and ``row`` for finite vectors of the most common length divisible by ``parts``."""
    nested_df = rows.select(
        F.col(key).alias("key"),
        F.col(vector_col).alias("vector"),
        F.struct("*").dropFields(vector_col).alias("row"),
    )
    size = F.array_size("vector")
    # Spark orders NaN above all other numbers, so this also rejects NaN.
    is_finite = (F.array_max("vector") < math.inf) & (F.array_min("vector") > -math.inf)
    finite_df = nested_df.where(
        is_finite
        & (F.array_size(F.array_compact("vector")) == size)
        & (size % parts == 0)
    )
    return finite_df.where(
        size == F.lit(finite_df.agg(F.mode(size, deterministic=True)).first()[0])
    )


def quantize_vectors(
    rows: DataFrame,
    quantization: QuantizationConfig = QuantizationConfig(),
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, Codebooks]:
    """Replace ``vector_col`` with a ``code`` (one byte per subvector) and squared ``error``; also return the codebooks.

    Codebooks are initialized from the rows with the smallest ``key``, or from all rows if there are too few. Null
    keys sort last, ties are broken by vector, and duplicate rows each count. A row is dropped if its vector is null or
    empty, has a null or non-finite component, or differs from the most common length divisible by the number of
    subvectors. If no valid vectors remain, the DataFrame and codebooks are both empty.
    """
    valid_df = _filter_valid_vectors(rows, key, vector_col, quantization.parts)
    state_df = valid_df.select(
        "row",
        *(
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in _STATE_COLUMN_TYPES.items()
        )
    )
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("key"), "vector")
        .limit(quantization.entries)
        .select("vector")
        .toArrow()
    )
    entries = np.zeros((quantization.parts, 0, 0), np.int64)
    if seeds.num_rows:
        materialize = make_rolling_materializer(rows.sparkSession)
        schema = state_df.schema

        def assign_centroids(
            df: DataFrame, entries: np.ndarray, moved: np.ndarray
        ) -> DataFrame:
            return materialize(
                df.mapInArrow(
                    partial(_assign_batches, quantization, entries, moved), schema
                )
            )

        entries = quantization.on_grid(seeds["vector"]).swapaxes(0, 1)
        state_df = assign_centroids(
            valid_df.drop("key"), entries, np.ones(entries.shape[:2], bool)
        )
        for _ in range(quantization.rounds):
            previous_entries, entries = entries, _compute_centroids(state_df, entries)
            moved = (entries != previous_entries).any(axis=2)
            if not moved.any():
                break
            state_df = assign_centroids(
                state_df.drop("error", "totals"), entries, moved
            )
    encoded_row = (
        F.col("row").withField("code", F.col("code")).withField("error", F.col("error"))
    )
    return state_df.select(encoded_row.alias("row")).select("row.*"), Codebooks(
        entries, quantization.scale
    )
