"""Multi-probe p-stable locality-sensitive hashing (LSH) for unit vectors.

Each table hashes a vector to the slots ``floor((a . v + b) / width)`` of several Gaussian projections. A
near neighbour outside the query's bucket most likely lies just across the slot boundaries closest to
the query. A *perturbation* increments or decrements some slots and is scored by the sum of the squared
distances to the crossed boundaries. Buckets are probed across all tables in ascending score order
(Lv, Josephson, Wang, Charikar and Li, VLDB 2007).
"""

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LSHConfig:
    """LSH index parameters. ``probes`` is the total number of probes per query across all tables."""

    tables: int = 6
    projections: int = 14
    width: float = 3.0
    probes: int = 64
    perturbations: int = 128
    seed: int = 0


def generate_perturbations(projections: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbations with the lowest expected score as binary rows; the first is all zeros.

    Column ``j`` represents a query's ``j``-th nearest boundary. Its mirror column is the opposite boundary of
    the same slot, so no perturbation includes both.
    """
    ranks = np.arange(1, projections + 1)
    near_scores = ranks * (ranks + 1) / (4 * (projections + 1) * (projections + 2))
    expected_scores = np.concatenate(
        [near_scores, (1 - ranks / (projections + 1) + near_scores)[::-1]]
    )
    perturbations = [()]
    heap = [(expected_scores[0], (0,))]
    while heap and len(perturbations) < count:
        _, boundaries = heapq.heappop(heap)
        if not any(
            len(expected_scores) - 1 - boundary in boundaries for boundary in boundaries
        ):
            perturbations.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(expected_scores):
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(
                    heap, (expected_scores[list(successor)].sum(), successor)
                )
    return np.array(
        [
            np.isin(np.arange(len(expected_scores)), boundaries)
            for boundaries in perturbations
        ],
        np.float64,
    )


class HashFamily:
    """LSH functions for vectors of a given dimension, seeded to be identical in every task.

    A bucket key is a random linear combination of its slots, so perturbed keys can be computed by addition.
    All terms are integers small enough to be represented exactly as doubles.
    """

    def __init__(self, hashing: LSHConfig, dimension: int):
        rng = np.random.default_rng([hashing.seed, dimension])
        shape = (hashing.tables, hashing.projections)
        self._directions = rng.standard_normal((dimension, *shape)) / hashing.width
        self._shifts = rng.random(shape)
        self._steps = rng.integers(2**42, size=shape).astype(np.float64)
        self._table_keys = rng.integers(2**42, size=hashing.tables)
        self._perturbations = generate_perturbations(
            hashing.projections, hashing.perturbations
        )

    def _positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(unit_vectors, self._directions, 1) + self._shifts

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return (np.floor(self._positions(unit_vectors)) * self._steps).sum(
            axis=-1
        ) + self._table_keys

    def probe_sequence(self, unit_vector: np.ndarray) -> np.ndarray:
        """Return bucket keys across all tables, ordered by estimated likelihood of containing a neighbour."""
        offsets = self._positions(unit_vector) % 1
        distances = np.hstack([offsets, 1 - offsets])
        key_deltas = np.hstack([-self._steps, self._steps])
        order = distances.argsort(axis=1)
        scores = np.take_along_axis(distances, order, 1) ** 2 @ self._perturbations.T
        keys = (
            np.take_along_axis(key_deltas, order, 1) @ self._perturbations.T
            + self.keys(unit_vector)[:, None]
        )
        return keys.ravel()[scores.argsort(axis=None)]
