"""Sparse vectors of hashed features, represented as parallel arrays of indexes and values."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from callweave.llm import batches

FEATURE_BITS = 22

SparseVector = tuple[np.ndarray, np.ndarray]
Featurizer = Callable[[pa.Array], Iterable[SparseVector]]


def count_hashed_features(hashes: np.ndarray) -> SparseVector:
    """Map 64-bit hashes to feature indexes and return the distinct indexes with their counts."""
    return np.unique(
        (hashes >> (64 - FEATURE_BITS)).astype(np.int32), return_counts=True
    )


def unit_counts(hashes: np.ndarray) -> SparseVector:
    """Weight each hashed feature by the square root of its relative frequency, giving a unit L2 norm."""
    indexes, counts = count_hashed_features(hashes)
    return indexes, np.sqrt(counts / max(len(hashes), 1))


def build_indicator_features(*names: str) -> SparseVector:
    """Build a sparse vector with a value of 1 for each named feature."""
    return count_hashed_features(batches.hash_strings(pa.array(names, pa.string())))


def sum_sparse_vectors(*parts: SparseVector) -> SparseVector:
    """Sum sparse vectors by concatenating them. Duplicate indexes are not merged."""
    indexes, values = zip(*parts, strict=True)
    return np.concatenate(indexes), np.concatenate(values, dtype=np.float32)
