"""Tests for line deduplication against a naive all-pairs implementation."""

import math

import pytest

from callweave.llm import buckets, line_dedup
from callweave.llm.line_dedup import LineSimilarity, deduplicate_lines
from callweave.llm.line_signatures import compute_binned_bands
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm import corpus

EMOJI = [chr(0x1F600 + n) for n in range(30)]


def _shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def dedup_lines_naive(texts):
    lines_by_doc = [(text or "").split("\n") for text in texts]
    positions = [
        (n, i)
        for n, lines in enumerate(lines_by_doc)
        for i, line in enumerate(lines)
        if corpus.split_words(line)
    ]
    component_ids = corpus.find_component_ids(
        [_shingles(lines_by_doc[n][i]) for n, i in positions], corpus.are_similar
    )
    duplicate_positions = {
        position
        for index, position in enumerate(positions)
        if component_ids[index] != index
    }
    for n, lines in enumerate(lines_by_doc):
        retained_lines = [
            line for i, line in enumerate(lines) if (n, i) not in duplicate_positions
        ]
        yield n, texts[n] and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def test_components_match_all_pairs_reference(spark):
    generator = corpus.TextGenerator(2)
    originals = [generator.line(n_words) for n_words in (3, 8, 30, 60, 60, 120)]
    lines = [
        generator.edited(generator.choice(originals), generator.randrange(6))
        for _ in range(300)
    ]
    revision = generator.line(60)
    lines += [revision := generator.edited(revision, 2) for _ in range(12)]
    emoji = "".join(EMOJI)
    lines += [emoji, emoji[:-1] + "!", "", "  ", "", "  ", "ab" * 400, "ab" * 9]
    generator.shuffle(lines)
    long_line = generator.line(20_000)
    texts = ["\n".join(lines[start::40]) for start in range(40)] + [
        long_line,
        generator.edited(long_line, 50),
    ]
    texts += corpus.EDGE_CASE_TEXTS * 2
    result_df = deduplicate_lines(corpus.documents(spark, texts))
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_removed_lines"), dedup_lines_naive(texts)
    )


def test_default_bands_find_all_pairs_at_threshold_and_none_below(spark):
    generator = corpus.TextGenerator(3)
    pairs = [
        (line := generator.line(generator.randint(20, 60)), generator.edited(line, 2))
        for _ in range(800)
    ]
    # These pairs share 80 of 100 shingles.
    pairs += [(line := generator.line(60)[:107], line[:87]) for _ in range(600)]
    # These pairs have Jaccard similarity 0.8 at the sizes where the signature type changes.
    pairs += [
        (line := generator.line(60)[: 5 * n + 7], line[: 4 * n + 7])
        for n in range(15, 30)
        for _ in range(10)
    ]
    # Each non-BMP code point counts as one character.
    pairs += [
        (line := generator.line(60)[:87], line + "".join(generator.sample(EMOJI, 20)))
        for _ in range(600)
    ]
    expected_ids = {
        n for n, pair in enumerate(pairs) if corpus.are_similar(*map(_shingles, pair))
    }
    result_df = deduplicate_lines(
        corpus.documents(spark, ["\n".join(pair) for pair in pairs])
    )
    actual_ids = {
        n
        for n, n_removed in collect_tuples(result_df, "doc_id", "n_removed_lines")
        if n_removed
    }
    assert 200 < sum(n < 800 for n in expected_ids) < 700
    assert sum(n >= 800 for n in expected_ids) > 500
    assert actual_ids == expected_ids


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_finds_pairs_regardless_of_line_length_or_repetition(spark, threshold):
    generator = corpus.TextGenerator(4)
    lines = [generator.line(200)[: size + 7] for size in range(60, 460)]
    pairs = [
        (line, line[: math.ceil((len(line) - 7) * threshold) + 7]) for line in lines
    ]
    pairs += [(line := generator.line(100)[:size], line * 9) for size in range(40, 240)]
    expected_ids = {
        n
        for n, (a, b) in enumerate(map(_shingles, p) for p in pairs)
        if len(a & b) / len(a | b) >= threshold
    }
    docs_df = corpus.documents(spark, ["\n".join(pair) for pair in pairs])
    result_df = deduplicate_lines(docs_df, LineSimilarity(threshold))
    assert len(expected_ids) > 400
    assert {
        n
        for n, n_removed in collect_tuples(result_df, "doc_id", "n_removed_lines")
        if n_removed
    } == expected_ids


def test_long_lines_use_single_shuffle_and_only_binned_bands(cluster_like):
    generator = corpus.TextGenerator(5)
    docs_df = corpus.documents(cluster_like, [generator.line(200) for _ in range(20)])
    distinct_df = line_dedup._get_distinct_lines(
        docs_df.withColumns(line_dedup._document_key())
    )
    nodes_df = line_dedup._build_nodes(distinct_df, LineSimilarity())
    binned_df = compute_binned_bands(distinct_df, ["doc_id"], LineSimilarity())
    assert {row.doc_id: row.bands for row in nodes_df.collect()} == {
        row.doc_id: row.bands for row in binned_df.collect()
    }
    plan = (
        nodes_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("- Exchange hashpartitioning") == 1


def test_drop_singleton_buckets_keeps_small_and_hot_buckets(spark):
    bucket_expr = (
        "case when id < 20000 then -1 when id < 20100 then id div 2 else id end"
    )
    postings_df = spark.range(21000).selectExpr(
        "id as node", f"{bucket_expr} as bucket"
    )
    assert_rows_equal(
        buckets.drop_singleton_buckets(postings_df).select("node", "bucket"),
        collect_tuples(postings_df.where("node < 20100")),
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8, 0.95, 1.0])
def test_band_count_is_minimal_for_target_miss_rate(threshold):
    n_bands = LineSimilarity(threshold).n_bands
    band_miss_rate = 1 - threshold**4
    assert band_miss_rate**n_bands <= 3e-5 < band_miss_rate ** (n_bands - 1)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = corpus.documents(
        spark, ["a\nb\na", "a\nb\na", "c\nb", "b\nd"], ids=[1, 1, None, 2]
    )
    result_df = deduplicate_lines(
        corpus.with_conflicting_columns(docs_df, "n_removed_lines")
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_removed_lines"),
        [(None, "c\nb", 0), (1, "a", 2), (1, "a", 2), (2, "d", 1)],
    )
    assert corpus.preserves_conflicting_columns(result_df)


def test_empty_input(spark):
    assert deduplicate_lines(corpus.documents(spark, [])).isEmpty()
