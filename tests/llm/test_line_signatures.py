"""Tests for the LSH band types against pure Python reference results."""

import random
from bisect import bisect_left

from pyspark.sql import functions as F

from callweave.llm.line_signatures import (
    LineSimilarity,
    compute_binned_bands,
    compute_minhash_bands,
    shingles,
    with_ring_bands,
)
from tests.compare import collect_tuples
from tests.llm import corpus

LINE_SCHEMA = "node bigint, line string"
# All characters are distinct, so a prefix of length n + 7 has n distinct shingles.
ALPHABET = "".join(map(chr, range(0x20000, 0x22000)))


def _create_lines_df(spark, sizes):
    return corpus.create_df(
        spark, [(size, ALPHABET[: size + 7]) for size in sizes], LINE_SCHEMA
    )


def test_ring_band_uses_next_distinct_hashes_after_its_offset(spark):
    repeating_df = corpus.create_df(spark, [(0, ALPHABET[:90] * 5)], LINE_SCHEMA)
    lines_df = _create_lines_df(
        spark, [80, 81, 127, 128, 129, 255, 256, 512, 8000]
    ).union(repeating_df)
    signatures = (
        with_ring_bands(lines_df, LineSimilarity())
        .select("node", shingles("line", 8), "bands")
        .collect()
    )

    band_spacing = 2**64 // 20
    first_offset = random.Random(0).randrange(band_spacing) - 2**63
    windows = []
    for node, hashes, _ in signatures:
        ring = sorted(set(hashes))
        starts = [
            bisect_left(ring, first_offset + band * band_spacing) for band in range(20)
        ]
        windows += [
            (node, band, (ring + ring)[start : start + 4])
            for band, start in enumerate(starts)
        ]
    reference_df = corpus.create_df(
        spark, windows, "node bigint, band int, minima array<bigint>"
    )
    actual = [
        (node, band, value)
        for node, _, bands in signatures
        for band, value in enumerate(bands)
    ]
    assert sorted(actual) == sorted(
        collect_tuples(
            reference_df.select("node", "band", F.xxhash64("band", "minima"))
        )
    )


def test_potentially_similar_sets_share_a_band_type(spark):
    signatures_df = with_ring_bands(
        _create_lines_df(spark, range(1, 140)), LineSimilarity()
    )
    band_types = {
        size: flags
        for size, *flags in collect_tuples(
            signatures_df.select("node", F.col("bands").isNotNull(), "is_small")
        )
    }
    size_pairs = [
        (small, large)
        for small in band_types
        for large in band_types
        if 4 * large <= 5 * small <= 5 * large
    ]
    assert all(
        any(a and b for a, b in zip(band_types[small], band_types[large], strict=True))
        for small, large in size_pairs
    )
    assert (band_types[79], band_types[80], band_types[100]) == (
        [False, True],
        [True, True],
        [True, False],
    )


def test_minhash_bands_depend_only_on_shingle_set(spark):
    lines_df = corpus.create_df(
        spark, [(1, "ab" * 400), (2, "ba" * 9), (3, "a"), (4, "abc" * 9)], LINE_SCHEMA
    )
    bands = {
        row.node: row.bands
        for row in compute_minhash_bands(lines_df, LineSimilarity()).collect()
    }
    assert bands[1] == bands[2]
    assert len({*bands[1], *bands[3], *bands[4]}) == 60


def test_binned_bands_depend_only_on_shingle_set(spark):
    cycle = ALPHABET[:300]
    rows = [
        (1, cycle * 2),
        (2, cycle[50:] + cycle * 4),
        (3, ALPHABET[300:900]),
        (4, "too short"),
    ]
    signatures_df = compute_binned_bands(
        corpus.create_df(spark, rows, LINE_SCHEMA), ["node"], LineSimilarity()
    )
    bands = {row.node: row.bands for row in signatures_df.collect()}
    assert bands.keys() == {1, 2, 3}
    assert bands[1] == bands[2]
    assert len({*bands[1], *bands[3]}) == 40


def test_line_is_large_only_if_all_similar_lines_fill_bins(spark):
    repeating_df = corpus.create_df(spark, [(0, ALPHABET[:124] * 50)], LINE_SCHEMA)
    signatures_df = compute_binned_bands(
        _create_lines_df(spark, [*range(100, 200), 8000]).union(repeating_df),
        ["node"],
        LineSimilarity(),
    )
    large_nodes = {row.node for row in signatures_df.collect() if row.is_large}
    assert min(large_nodes) * 4 >= LineSimilarity().fills_bins * 5
    assert large_nodes >= {*range(175, 200), 8000}
