"""Tests for approximate nearest neighbour search against exact search."""

import math

import numpy as np
import pytest

from callweave.llm.multiprobe import HashFamily, LSHConfig, generate_perturbations
from callweave.llm.neighbours import (
    PROBE_COST,
    find_nearest_neighbours,
    tune_lsh_config,
    filter_valid_embeddings,
    with_buckets,
)
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def _l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _generate_clustered_vectors(count, topics=100):
    rng = np.random.default_rng(1)
    return rng.normal(size=(topics, 32))[
        rng.integers(topics, size=count)
    ] + 0.3 * rng.normal(size=(count, 32))


def compute_recall(found, matrix):
    """Assert that scores are exact and correctly ranked, then return recall@5."""
    unit_vectors = _l2_normalize(np.array(matrix, np.float32).astype(float))
    hits = []
    for query_id in range(0, len(unit_vectors), 50):
        rows = sorted(row[1:] for row in found if row[0] == query_id)
        similarities = np.where(
            np.arange(len(unit_vectors)) == query_id,
            -2,
            unit_vectors @ unit_vectors[query_id],
        )
        assert [rank for rank, _, _ in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
        assert [score for _, _, score in rows] == pytest.approx(
            [similarities[n] for _, n, _ in rows], abs=1e-12
        )
        hits += [score >= np.sort(similarities)[-5] - 1e-12 for _, _, score in rows]
    return np.mean(hits)


@pytest.mark.parametrize(
    "matrix",
    [
        _generate_clustered_vectors(4000),
        np.random.default_rng(2).normal(size=(4000, 48)),
    ],
)
def test_recall_over_many_shards(matrix, spark):
    vectors_df = corpus.create_df(
        spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, rows_per_tile=700
    )
    assert compute_recall(collect_tuples(neighbours_df), matrix) >= 0.9


def test_search_cost_scales_roughly_linearly_for_clustered_vectors(spark):
    def measure_search_cost(count):
        matrix = _generate_clustered_vectors(count, topics=count // 40)
        vectors_df = filter_valid_embeddings(
            corpus.create_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
        )
        queries_df = vectors_df.where("vec_id % 50 = 0")
        lsh_config = tune_lsh_config(queries_df, vectors_df)
        assert (
            compute_recall(
                collect_tuples(
                    find_nearest_neighbours(queries_df, vectors_df, hashing=lsh_config)
                ),
                matrix,
            )
            >= 0.9
        )
        probes_df = with_buckets(queries_df, lsh_config, probing=True)
        return (
            PROBE_COST * probes_df.count()
            + probes_df.join(with_buckets(vectors_df, lsh_config), "bucket").count()
        )

    assert measure_search_cost(32_000) < 5 * measure_search_cost(8000)


def test_more_probes_improve_recall_while_scanning_few_rows():
    unit_vectors = _l2_normalize(_generate_clustered_vectors(5000))
    family = HashFamily(LSHConfig(tables=4, width=1.2), 32)
    keys = family.keys(unit_vectors)
    true_neighbours = np.argsort(-unit_vectors[:100] @ unit_vectors.T)[:, 1:6]

    def measure_recall_and_scan_fraction(n_probes):
        is_candidate = np.array(
            [
                np.isin(keys, family.probe_sequence(vector)[:n_probes]).any(axis=1)
                for vector in unit_vectors[:100]
            ]
        )
        return (
            np.take_along_axis(is_candidate, true_neighbours, 1).mean(),
            is_candidate.mean(),
        )

    (baseline_recall, _), (multiprobe_recall, scan_fraction) = (
        measure_recall_and_scan_fraction(4),
        measure_recall_and_scan_fraction(400),
    )
    assert baseline_recall < 0.4 < 0.8 < multiprobe_recall
    assert scan_fraction < 0.02


def test_perturbations_start_at_nearest_boundaries_and_exclude_opposing_steps():
    perturbations = generate_perturbations(3, 1000)
    assert [np.flatnonzero(row).tolist() for row in perturbations[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]
    assert len(np.unique(perturbations, axis=0)) == len(perturbations) == 3**3


def test_handles_ties_duplicates_and_invalid_embeddings(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors = (
        [(n, [2.0, 0.0]) for n in range(100, 400)]
        + list(enumerate(invalid_embeddings))
        + [(None, [1.0, 0.0])]
    )
    vectors += [
        (100, [2.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [-1.0, 0.0, 0.0]),
        (30, [1.0]),
    ]
    vectors_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, vectors, VECTOR_SCHEMA), "score", "dimension"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id <= 20 or vec_id in (30, 102)"),
        vectors_df,
        3,
        LSHConfig(width=0.1),
        50,
    )
    assert_rows_equal(
        neighbours_df,
        [(102, 1, 100, 1.0), (102, 2, 101, 1.0), (102, 3, 103, 1.0), (20, 1, 21, -1.0)],
    )


def test_empty_input(spark):
    empty_df = corpus.create_df(spark, [], VECTOR_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).isEmpty()
