"""Helpers for embedding vectors, as Spark columns and as NumPy matrices within a task."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from callweave.functions.columns import ColumnOrName


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Check whether all elements of a vector are non-null and finite, and at least one is nonzero."""
    # Spark orders NaN above all other numbers, and array_contains returns null on a miss if any element is null.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & ~F.array_contains(vector, F.lit(math.inf).cast("float"))
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(lists)).astype(np.float64).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated rows and each input row's index into them. Input order is not preserved."""
    row_bytes = (
        np.ascontiguousarray(matrix + 0.0)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    _, unique_indices, inverse_indices = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return matrix[unique_indices], inverse_indices


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise cosine similarity of two matrices.

    Matrix multiplication can round the same pair differently depending on its position. Element-wise
    operations avoid this, so identical vectors get identical scores in every task.
    """
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
