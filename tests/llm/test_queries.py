"""Test queries on the sample tables against SQL, reference implementations or held-out labels."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from callweave.llm import queries, sql
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm import corpus
from tests.llm.test_bpe import build_reference_encoder
from tests.llm.test_line_dedup import dedup_lines_naive
from tests.llm.test_near_dedup import group_near_duplicates_naive
from tests.llm.test_neighbours import compute_recall


def _read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.archive_round_trips, sql.ARCHIVE_ROUND_TRIPS),
    ],
    ids=["url_verdicts", "archive_round_trips"],
)
def test_query_matches_reference_sql(query, statement, spark, samples):
    with duckdb.connect() as conn:
        conn.execute(f"create view pages as from '{samples}/sf0.01/pages.parquet'")
        assert_rows_equal(
            query(spark, str(samples / "sf0.01")), conn.execute(statement).fetchall()
        )


def test_archive_round_trip_includes_revisits_and_is_idempotent(
    spark, samples, tmp_path
):
    with duckdb.connect() as conn:
        conn.execute(f"create view given as from '{samples}/sf0.001/pages.parquet'")
        conn.execute(
            "create view pages as from given union all select -1 - page_id, url, html from given"
        )
        conn.execute(f"copy pages to '{tmp_path}/pages.parquet'")
        expected = conn.execute(sql.ARCHIVE_ROUND_TRIPS).fetchall()
    assert {row[3] for row in expected} == {"response", "revisit"}
    for _ in range(2):
        assert_rows_equal(
            queries.archive_round_trips(
                spark, str(tmp_path), str(tmp_path / "archives")
            ),
            expected,
        )


def test_deduplicated_lines(spark, samples):
    texts = list(_read_column_by_id(samples / "sf0.001", "documents", "text").values())
    assert_rows_equal(
        queries.deduplicated_lines(spark, str(samples / "sf0.001")),
        dedup_lines_naive(texts),
    )


def test_source_mixture(spark, samples):
    sources = _read_column_by_id(samples / "sf0.01", "documents", "source")
    mixture_df = queries.source_mixture(spark, str(samples / "sf0.01"))
    selected = collect_tuples(
        mixture_df.where("selected"), "release", "slot", "deadline"
    )
    assert dict(collect_tuples(mixture_df, "doc_id", "source")) == sources
    assert sorted(
        slot for release, slot, deadline in selected if release <= slot < deadline
    ) == [*range(len(selected))]


def test_near_duplicate_groups(spark, samples):
    texts = list(_read_column_by_id(samples / "sf0.001", "documents", "text").values())
    assert_rows_equal(
        queries.near_copy_groups(spark, str(samples / "sf0.001")),
        group_near_duplicates_naive(texts, 2),
    )


def test_quality_verdicts_match_reference_statistics_and_labels(spark, samples):
    data_dir = samples / "sf0.01"
    texts = _read_column_by_id(data_dir, "documents", "text")
    labels = _read_column_by_id(data_dir, "labels", "quality")
    rows = collect_tuples(queries.quality_verdicts(spark, str(data_dir)))
    assert_rows_equal(
        [row[:6] for row in rows],
        [(doc_id, *corpus.statistics(text)) for doc_id, text in texts.items()],
    )
    correct = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept, _ in rows
        if doc_id in labels and not failed
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_token_round_trips(spark, samples):
    encode = build_reference_encoder(queries.load_default_vocabulary())
    expected = []
    for doc_id, text in _read_column_by_id(
        samples / "sf0.01", "documents", "text"
    ).items():
        token_ids = encode(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(
                    sha256(value.encode()).hexdigest()
                    for value in (" ".join(map(str, token_ids)), text)
                ),
            )
        )
    assert_rows_equal(
        queries.token_round_trips(spark, str(samples / "sf0.01")), expected
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_predicts_held_out_labels(query, label, folds, fold, spark, samples):
    labels = _read_column_by_id(samples / "sf0.01", "labels", label)
    rows = collect_tuples(query(spark, str(samples / "sf0.01")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, held_out, _, _ in rows
    )
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct)
    confusion = Counter(
        (predicted, labels[doc_id])
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    )
    assert (
        confusion[1, 1]
        >= 0.8 * (confusion[1, 1] + max(confusion[0, 1], confusion[1, 0]))
        > 0
    )


def test_nearest_embeddings(spark, samples):
    embeddings = list(
        _read_column_by_id(samples / "sf0.01", "embeddings", "embedding").values()
    )
    assert (
        compute_recall(
            collect_tuples(queries.nearest_embeddings(spark, str(samples / "sf0.01"))),
            embeddings,
        )
        >= 0.9
    )
