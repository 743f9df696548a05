"""Test text statistics against reference counts and robust estimates against known distributions."""

import numpy as np
import pytest

from callweave.llm import outliers
from callweave.llm.quality_rules import (
    STATISTIC_COLUMNS,
    apply_quality_rules,
    compute_text_statistics,
)
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm import corpus


def test_text_statistics_match_reference_counts(spark):
    generator = corpus.TextGenerator(4)
    fragments = ["a", "b", "A", "#", "<é>", "😀", " ", " ", " ", "\n", "\r", "\t", " "]
    texts = [
        "".join(generator.choices(fragments, k=generator.randrange(80)))
        for _ in range(300)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "go on " * 50_000,
        generator.prose(20_000),
    ]
    stats_df = compute_text_statistics(corpus.documents(spark, texts), "doc_id").select(
        "doc_id", *STATISTIC_COLUMNS
    )
    assert_rows_equal(
        stats_df,
        [(doc_id, *corpus.statistics(text)) for doc_id, text in enumerate(texts)],
    )


def test_robust_estimates_ignore_outlier_cluster_per_stratum(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([5, -3], covariance, 4000)
    contaminated = np.vstack([clean[:3000] + 10, rng.normal([18, 2], 0.2, (1000, 2))])
    rows = (
        [(0, point) for point in clean.tolist()]
        + [(1, point) for point in contaminated.tolist()]
        + [(2, [1.0, 2.0])] * 9
    )
    points_df = corpus.create_df(spark, rows, "stratum bigint, point array<double>")
    estimates = sorted(
        collect_tuples(
            outliers.fit_robust_estimates(points_df, [0.01, 0.01], 0.6),
            "stratum",
            "centre",
            "precision",
        )
    )
    assert np.ravel([centre for _, centre, _ in estimates]) == pytest.approx(
        [5, -3, 15, 7, 1, 2], abs=0.1
    )
    assert np.linalg.inv(np.reshape(estimates[0][2], (2, 2))) == pytest.approx(
        covariance, abs=0.12
    )
    assert estimates[2][2] == pytest.approx([1e4, 0, 0, 1e4], abs=1e-3)


def _fit_mcd_naive(points, noise, support_fraction):
    """Return the minimum covariance determinant (MCD) mean and covariance, using full sorts and random restarts."""
    rng = np.random.default_rng(0)
    support_size = round(support_fraction * len(points))
    candidates = []
    correction = outliers.consistency_factor(support_fraction, 2)
    for _ in range(20):
        subset = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(30):
            covariance = correction * np.cov(subset.T, bias=True) + np.diag(noise) ** 2
            offsets = points - subset.mean(axis=0)
            subset = points[
                np.argsort((offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1))[
                    :support_size
                ]
            ]
        candidates.append(
            (
                np.linalg.det(covariance),
                subset.mean(axis=0).tolist(),
                covariance.tolist(),
            )
        )
    return [np.array(estimate) for estimate in min(candidates)[1:]]


def test_mahalanobis_distances_match_naive_mcd_with_shrinkage(spark):
    rng, noise = np.random.default_rng(1), [0.3, 0.3]
    parent_points = np.vstack(
        [rng.normal(0, 1, (300, 2)), rng.uniform(9, 40, (200, 2))]
    )
    child_points = np.vstack(
        [rng.normal(2, 0.5, (6, 2)), rng.uniform(-60, -20, (4, 2))]
    )
    rows = [
        (stratum, point)
        for stratum, points in enumerate((parent_points, child_points))
        for point in points.tolist()
    ]
    points_df = corpus.create_df(spark, rows, "stratum bigint, point array<double>")
    estimates_df = outliers.fit_robust_estimates(points_df, noise, 0.6).join(
        points_df.groupBy("stratum").count(), "stratum"
    )
    shrunk_df = outliers.shrink_estimates(
        spark.sql("select array(0L, 1L) as path"), estimates_df, 2, 10
    )
    actual = collect_tuples(
        points_df.where("stratum = 1")
        .join(shrunk_df)
        .select(outliers.squared_mahalanobis_distance(2))
    )

    estimate_pairs = zip(
        _fit_mcd_naive(parent_points, noise, 0.6),
        _fit_mcd_naive(child_points, noise, 0.6),
        strict=True,
    )
    centre, covariance = ((parent + child) / 2 for parent, child in estimate_pairs)
    expected = (
        (child_points - centre) @ np.linalg.inv(covariance) * (child_points - centre)
    ).sum(axis=1)
    assert sorted(np.ravel(actual)) == pytest.approx(sorted(expected), rel=1e-6)


def test_outliers_are_detected_per_source(spark):
    generator = corpus.TextGenerator(5)
    clean = [generator.prose(generator.randint(6, 30)) for _ in range(150)]
    corrupted = [
        variant
        for text in clean[:10]
        for variant in (
            text.upper(),
            text.replace(" ", " | "),
            text.replace(" ", "!!! "),
        )
    ]
    mostly_uppercase = [generator.prose().upper() for _ in range(50)] + [
        generator.prose()
    ]
    texts = [
        *clean,
        *corrupted,
        *mostly_uppercase,
        "buy it now " * 40,
        generator.prose().upper(),
        *corpus.EDGE_CASE_TEXTS,
    ]
    sources = (
        ["web"] * 180
        + [None] * 51
        + ["web", "rare"]
        + ["web"] * len(corpus.EDGE_CASE_TEXTS)
    )
    docs_df = corpus.documents(spark, texts, sources=sources)
    singleton_strata_df = corpus.create_df(
        spark,
        [(998, clean[0], "xx", "web", 0), (999, corrupted[0], None, "web", 0)],
        corpus.DOCUMENT_SCHEMA,
    )
    docs_df = docs_df.union(docs_df.where("doc_id = 0")).union(singleton_strata_df)
    result_df = apply_quality_rules(
        corpus.with_conflicting_columns(docs_df, "kept", "n_words")
    )
    verdicts = collect_tuples(result_df, "doc_id", "base_failed", "kept")
    assert sorted(doc_id for doc_id, _, kept in verdicts if kept) == [
        0,
        *range(150),
        *range(180, 230),
        998,
    ]
    expected_failed = [
        words < 50 or 2 * repeats > words
        for words, *_, repeats in map(corpus.statistics, texts)
    ]
    assert all(
        failed == expected_failed[doc_id]
        for doc_id, failed, _ in verdicts
        if doc_id < 998
    )
    assert corpus.preserves_conflicting_columns(result_df)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(corpus.documents(spark, [])).isEmpty()
