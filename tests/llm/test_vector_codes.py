"""Test product quantization against Lloyd's k-means with a full scan in every iteration."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from callweave.llm import queries, vector_codes
from callweave.llm.vector_codes import QuantizationConfig
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import (
    preserves_conflicting_columns,
    create_df,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def run_lloyd_kmeans(rows, config):
    """Run k-means on each subspace and return the per-row codes, per-row squared errors and codebooks."""
    subvector_dim = len(rows[0][1]) // config.parts
    scaled_vectors = [
        [math.floor(config.scale * value) for value in row[1]] for row in rows
    ]
    order = sorted(
        range(len(rows)),
        key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1]),
    )
    codes, errors, codebooks = [b""] * len(rows), [0] * len(rows), []
    for start in range(0, subvector_dim * config.parts, subvector_dim):
        points = [vector[start : start + subvector_dim] for vector in scaled_vectors]
        codebook = [points[i] for i in order[: config.entries]]
        for iteration in range(config.rounds + 1):
            assignments = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(point, centroid, strict=True)), i)
                    for i, centroid in enumerate(codebook)
                )
                for point in points
            ]
            for i in range(len(codebook) if iteration < config.rounds else 0):
                cluster = [
                    point
                    for point, (_, index) in zip(points, assignments, strict=True)
                    if index == i
                ]
                codebook[i] = [
                    sum(values) // len(cluster) for values in zip(*cluster, strict=True)
                ] or codebook[i]
        codebooks.append(codebook)
        codes = [
            code + bytes([index])
            for code, (_, index) in zip(codes, assignments, strict=True)
        ]
        errors = [
            error + distance
            for error, (distance, _) in zip(errors, assignments, strict=True)
        ]
    return codes, errors, codebooks


@pytest.mark.parametrize(("count", "rounds"), [(3, 2), (150, 0), (150, 5)])
def test_codes_match_reference_with_ties_and_invalid_vectors(spark, count, rounds):
    rng = random.Random(count)
    config = QuantizationConfig(parts=2, entries=6, rounds=rounds, scale=2)
    rows = [
        (rng.randrange(90), [rng.randint(-9, 9) / 4 for _ in range(4)], None)
        for _ in range(count)
    ]
    rows += [rows[0], (None, [0.0] * 4, 1)]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 0.0, 0.0],
        [math.nan] * 4,
        [0.0, 0.0, 0.0, -math.inf],
        [1.0] * 3,
        [1.0] * 6,
    ]
    input_df = create_df(
        spark, [*rows, *((-1, vector, 0) for vector in invalid_vectors)], SCHEMA
    )
    encoded_df, codebooks = vector_codes.quantize_vectors(
        with_conflicting_columns(input_df, "code", "error", "grid", "key", "vector"),
        config,
    )
    codes, errors, expected_codebooks = run_lloyd_kmeans(rows, config)
    assert_rows_equal(
        collect_tuples(encoded_df, "vec_id", "code", "error"),
        zip([row[0] for row in rows], codes, errors, strict=True),
    )
    assert codebooks.entries.tolist() == expected_codebooks
    assert (
        preserves_conflicting_columns(encoded_df)
        and "embedding" not in encoded_df.columns
    )


def test_subvector_with_unchanged_centroid_is_compared_only_to_moved_centroids(
    monkeypatch,
):
    comparison_counts = []
    original_nearest = vector_codes.nearest

    def nearest_spy(points, centroids):
        comparison_counts.append(len(points) * len(centroids))
        return original_nearest(points, centroids)

    monkeypatch.setattr(vector_codes, "nearest", nearest_spy)
    points = np.array([[0], [7], [13], [30]])
    assignments = np.array([0, 1, 1, 3])
    distances = np.array([0, 9, 9, 0])
    moved_mask = np.array([True, False, True, False])
    vector_codes.update_assignments(
        points, np.array([[4], [10], [16], [30]]), moved_mask, assignments, distances
    )
    assert (assignments.tolist(), distances.tolist()) == ([0, 0, 1, 3], [16, 9, 9, 0])
    assert sum(comparison_counts) == 1 * 4 + 3 * 2


def test_reconstruction_error_matches_reported_error(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-64, 64) / 64 for _ in range(16)], 0)
        for vec_id in range(60)
    ]
    encoded_df, codebooks = vector_codes.quantize_vectors(
        create_df(spark, rows, SCHEMA), QuantizationConfig(rounds=1)
    )
    for vec_id, error, decoded in collect_tuples(
        encoded_df.select("vec_id", "error", codebooks.decode("code"))
    ):
        assert (
            sum(
                (4096 * (x - y) + 0.5) ** 2
                for x, y in zip(rows[vec_id][1], decoded, strict=True)
            )
            == error
        )


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]])
def test_empty_or_null_input_produces_no_codes(spark, rows):
    encoded_df, codebooks = vector_codes.quantize_vectors(
        create_df(spark, rows, SCHEMA)
    )
    assert (encoded_df.columns, encoded_df.count(), codebooks.entries.size) == (
        ["vec_id", "label", "code", "error"],
        0,
        0,
    )


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        vector_codes.quantize_vectors(create_df(spark, [(1, [1e30] * 8, 0)], SCHEMA))


def test_sample_embedding_codes_and_per_label_errors_match_reference(
    spark, samples, tmp_path
):
    sample_rows = pq.read_table(samples / "sf0.001" / "embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], row["embedding"], row["label"] or None) for row in sample_rows
    ]
    create_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, errors, codebooks = run_lloyd_kmeans(rows, QuantizationConfig())
    error_by_label = Counter()
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    for row, error in zip(rows, errors, strict=True):
        error_by_label[row[2]] += error
    expected = [
        (row[0], code.hex(), error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors, strict=True)
    ]
    assert_rows_equal(queries.embedding_codes(spark, str(tmp_path)), expected)
