"""Tests for near-duplicate document grouping against a naive all-pairs implementation."""

import pytest

from callweave.llm.near_dedup import DocumentSimilarity, group_near_duplicates
from tests.compare import assert_rows_equal
from tests.llm import corpus

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def group_near_duplicates_naive(texts, size):
    def shingles(text):
        words = corpus.split_words(
            "".join(c.lower() if c.isascii() else c for c in text or "")
        )
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        } - {()}

    shingle_sets = list(map(shingles, texts))
    component_ids = corpus.find_component_ids(shingle_sets, corpus.are_similar)
    return [
        (n, len(shingle_sets[n]), component_id, component_id == n)
        for n, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_all_pairs_reference(size, spark):
    generator = corpus.TextGenerator(size)
    base_text, revision, long_text, footer = (
        generator.prose(),
        generator.prose(),
        generator.prose(900),
        generator.prose(6),
    )
    texts = [
        generator.edited(base_text, generator.randrange(20 // size + 1))
        for _ in range(300)
    ]
    texts += [revision := generator.edited(revision, 8 // size) for _ in range(15)]
    texts += [
        f"{generator.line(generator.randint(2, 20))}\n{footer}" for _ in range(60)
    ]
    texts += [
        base_text.upper(),
        base_text.replace(" ", "\t "),
        long_text,
        generator.edited(long_text, 100),
        "É a",
        "é a",
    ]
    texts += [generator.prose() for _ in range(30)] + corpus.EDGE_CASE_TEXTS * 2
    generator.shuffle(texts)
    result_df = group_near_duplicates(
        corpus.documents(spark, texts), DocumentSimilarity(shingle_words=size)
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), group_near_duplicates_naive(texts, size)
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    texts = [
        "a b c d e",
        "a b c d e f",
        "k l m n",
        "k l m n o",
        "k l m n",
        "a b c d e",
        "p q",
        None,
    ]
    docs_df = corpus.documents(spark, texts, ids=[1, 2, 3, 4, 3, None, None, 9])
    result_df = group_near_duplicates(
        corpus.with_conflicting_columns(docs_df, *RESULT_COLUMNS[1:]),
        DocumentSimilarity(shingle_words=2),
    )
    expected = [
        (1, 4, 1, True),
        (2, 5, 1, False),
        (3, 3, 3, True),
        (4, 4, 4, True),
        (3, 3, 3, True),
    ]
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [*expected, (None, 4, 1, False), (None, 1, None, True), (9, 0, 9, True)],
    )
    assert corpus.preserves_conflicting_columns(result_df)


def test_empty_input(spark):
    assert group_near_duplicates(corpus.documents(spark, [])).isEmpty()


def test_min_matches_depends_on_miss_rate():
    assert (
        DocumentSimilarity(miss_rate=1e-9).min_matches
        < DocumentSimilarity().min_matches
        < 0.8 * 128
    )
    assert DocumentSimilarity(threshold=1).min_matches == 128
    with pytest.raises(ValueError, match="coordinates"):
        DocumentSimilarity(threshold=0.05)
