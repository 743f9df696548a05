"""Test document ingestion, embeddings, and exact and approximate vector search. Uploads are synthetic."""

from collections import Counter

import numpy as np
import pytest

from callweave.models import HashingEmbedder
from callweave.operators import documents, vector_index, vector_search
from callweave.plans import knowledge
from callweave.sources.results import INGESTED_DOCUMENTS
from callweave.sources.tables import DOCUMENTS, EVENTS, WORKFLOWS
from tests.bruteforce import knowledge as plain
from tests.bruteforce.common import InMemoryTables, group_by
from tests.builders import at
from tests.compare import assert_rows_equal, collect_tuples
from tests.crashes import SimulatedCrash, crash_before_write


class FailingEmbedder(HashingEmbedder):
    """Embedder stub that has the same model name as ``HashingEmbedder`` but raises when called."""

    def __call__(self, texts):
        raise ConnectionError("asked again")


def _generate_clustered_vectors(count, seed):
    """Generate random vectors clustered around 40 fixed centroids."""
    centroids = np.random.default_rng(0).normal(size=(40, 12))
    rng = np.random.default_rng(seed)
    return (
        centroids[rng.integers(40, size=count)] + 0.4 * rng.normal(size=(count, 12))
    ).astype(np.float32)


def _make_document(vectors, model="m"):
    return {
        "chunks": [
            {"chunk_index": n, "embedding_model": model, "embedding": list(v)}
            for n, v in enumerate(vectors)
        ]
    }


def _make_search_request(vector, named=None):
    return {
        "event_type": "kb-search",
        "kb_request": {
            "embedding_model": "m",
            "embedding": list(vector),
            "document_uuids": named,
        },
    }


def _l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_cohesion(points, lists):
    return sum(
        np.linalg.norm(points[lists == list_id].sum(axis=0)) for list_id in set(lists)
    ) / len(points)


def _run_kmeans(points, num_clusters):
    labels, previous_labels = np.arange(len(points)) % num_clusters, None
    while not np.array_equal(labels, previous_labels):
        centroids = _l2_normalize(
            np.array(
                [points[labels == label].sum(axis=0) for label in np.unique(labels)]
            )
        )
        previous_labels, labels = labels, (points @ centroids.T).argmax(axis=1)
    return labels


def _compute_recall(found, tables):
    """Assert that every result is a valid candidate and return the fraction in the exact top five."""
    rows_by_request = group_by(sorted(found), lambda row: row[:2])
    hits = 0
    for request in plain.requests(tables):
        candidates, rows = (
            plain.get_candidate_chunks(request),
            rows_by_request[request.key],
        )
        assert [row[2] for row in rows] == list(range(1, len(candidates[:5]) + 1))
        assert [row[5] for row in rows] == sorted(
            (row[5] for row in rows), reverse=True
        )
        for row in rows:
            expected_similarities = [
                chunk.similarity
                for chunk in candidates
                if (chunk.document.document_id, chunk.chunk_index) == row[3:5]
            ]
            assert pytest.approx(row[5], abs=1e-12) in expected_similarities
            hits += row[5] >= candidates[:5][-1].similarity - 1e-6
    return hits / len(found)


def test_ingestion_isolates_failures_and_restarts_without_duplicate_chunks(
    platform, tmp_path
):
    contents = [
        b"one two\xc2\xa0three",
        b"one two\xc2\xa0three",
        b"\xff\xfe",
        b"x" * (documents.MAX_BYTES + 1),
        b"whole text",
    ]
    for document_id, content in enumerate(contents, 1):
        (tmp_path / "uploads" / f"doc-{document_id}").mkdir(parents=True)
        (tmp_path / "uploads" / f"doc-{document_id}" / "notes.txt").write_bytes(content)
    pending = {"processing_status": "pending"}
    env = platform(
        kb_documents=[*[pending] * 4, {**pending, "retrieval_mode": "full_document"}]
    )
    options = {"folder": str(tmp_path / "uploads"), "max_tokens": 2}
    with crash_before_write(env.target, INGESTED_DOCUMENTS), pytest.raises(
        SimulatedCrash
    ):
        env.run(knowledge.ingest_documents, **options)
    env.run(knowledge.ingest_documents, model=FailingEmbedder(), **options)

    assert env.rows(
        DOCUMENTS,
        "processing_status",
        "error",
        "duplicate_of",
        "total_chunks",
        "full_text",
    ) == [
        ("completed", None, None, 2, None),
        ("failed", "duplicate", "doc-1", 0, None),
        ("failed", "unreadable", None, 0, None),
        ("failed", "too_large", None, 0, None),
        ("completed", None, None, 0, "whole text"),
    ]
    assert env.rows(knowledge.CHUNKS, "document_id", "chunk_text", "dimension") == [
        (1, "one two", 64),
        (1, "three", 64),
    ]


def test_overlapping_chunks(platform):
    chunks_df = platform(kb_documents=[{"content": b" a b\nc  d e "}]).run(
        knowledge.chunk_documents, max_tokens=3, overlap=1
    )
    assert sorted(collect_tuples(chunks_df)) == [
        (1, 0, "a b c", 3),
        (1, 1, "c d e", 3),
        (1, 2, "e", 1),
    ]


def test_embeddings_depend_only_on_text_and_are_cached(platform):
    texts = ["a b", "b a", "A b", "a  b", "", "a b"]
    env = platform(
        kb_documents=[
            {"chunks": [{"chunk_text": text, "embedding": [1.0]}]} for text in texts
        ]
    )
    embeddings = sorted(
        collect_tuples(env.run(knowledge.embed_chunks), "document_id", "embedding")
    )
    assert len({tuple(vector) for _, vector in embeddings}) == 5
    assert (
        embeddings[0][1]
        == embeddings[5][1]
        == pytest.approx(HashingEmbedder()(["a b"])[0])
    )
    assert (
        sorted(
            collect_tuples(
                env.run(knowledge.embed_chunks, model=FailingEmbedder()),
                "document_id",
                "embedding",
            )
        )
        == embeddings
    )


def test_search_is_exact_with_multiple_tiles_and_duplicate_vectors(platform):
    vectors = _generate_clustered_vectors(600, 1)
    vectors[::3] = vectors[0]
    document_filters = [None, [], ["doc-3", "doc-3", "doc-40", "foreign"]]
    env = platform(
        kb_documents=[_make_document(batch) for batch in np.split(vectors, 60)],
        run_events=[
            _make_search_request(vector, document_filters[n % 3])
            for n, vector in enumerate(
                [vectors[0], *_generate_clustered_vectors(120, 2)]
            )
        ],
    )
    requests_df = vector_search.extract_search_requests(
        env.warehouse.read(EVENTS), env.warehouse.read(WORKFLOWS)
    )
    result_df = vector_search.search(
        requests_df, documents.stored_chunks(env.warehouse.read(DOCUMENTS)), per_tile=50
    )
    assert_rows_equal(
        result_df, plain.search_knowledge_base(InMemoryTables(env.source))
    )


@pytest.mark.parametrize("count", [200, 12_000])
def test_index_cohesion_is_close_to_converged_kmeans(count, platform):
    vectors = _generate_clustered_vectors(count, 3)
    chunks_df = documents.stored_chunks(
        platform(
            kb_documents=[_make_document(batch) for batch in np.split(vectors, 100)]
        ).warehouse.read(DOCUMENTS)
    )
    centroids_df, retrained_df = (
        vector_index.train_centroids(df, values_per_task=50_000)
        for df in (chunks_df, chunks_df.repartition(3))
    )
    centroids = sorted(collect_tuples(centroids_df, "list_id", "centre"))
    assert centroids == sorted(collect_tuples(retrained_df, "list_id", "centre"))

    assignments = sorted(
        collect_tuples(
            vector_index.assign_to_centroids(chunks_df, centroids_df),
            "document_id",
            "position",
            "list_id",
            "centre_similarity",
        )
    )
    points = _l2_normalize(vectors.astype(float))
    labels = np.array([row[2] for row in assignments])
    scores = points @ np.array([centroid for _, centroid in centroids]).T
    assert np.array_equal(labels, scores.argmax(axis=1))
    assert [row[3] for row in assignments] == pytest.approx(scores.max(axis=1))
    means = _l2_normalize(
        np.array([points[labels == label].sum(axis=0) for label in np.unique(labels)])
    )
    assert (means * np.array([centroids[label][1] for label in np.unique(labels)])).sum(
        axis=1
    ).min() > 0.999
    assert _compute_cohesion(points, labels) >= 0.95 * _compute_cohesion(
        points, _run_kmeans(points, 100)
    )


def test_index_updates_incrementally_without_retraining(platform):
    env = platform(
        kb_documents=[
            _make_document([[1.0, 0.0], [0.0, 1.0]]),
            _make_document([[2.0, 0.0]]),
        ]
    )
    list_ids = {
        row[:2]: row[4] for row in collect_tuples(env.run(knowledge.train_vector_index))
    }
    assert list_ids[1, 0] == list_ids[2, 0] != list_ids[1, 1]
    centroids = env.rows(knowledge.INDEX_CENTROIDS)

    revisions = [
        {"document_id": 1, **_make_document([[1.0, 0.0], [1.0, 0.1]])},
        {"document_id": 1, "revised_at": at(-1), "is_active": False},
        {"document_id": 2, "is_active": False},
        {"document_id": 3, **_make_document([[0.1, 1.0]])},
        {"document_id": 4, **_make_document([[1.0, 1.0, 1.0]], model="new")},
    ]
    env.add(
        kb_document_revisions=[
            {"revised_at": at(0)} | revision for revision in revisions
        ]
    )
    x_axis_list_id = list_ids[1, 0]
    y_axis_list_id = list_ids[1, 1]
    for _ in range(2):
        changes_df = env.run(knowledge.update_vector_index)
        assert sorted(
            collect_tuples(changes_df, "document_id", "position", "action", "list_id")
        ) == [
            (1, 0, "kept", x_axis_list_id),
            (1, 1, "changed", x_axis_list_id),
            (2, 0, "removed", x_axis_list_id),
            (3, 0, "added", y_axis_list_id),
            (4, 0, "added", None),
        ]
        assert env.rows(knowledge.INDEX_CENTROIDS) == centroids
        assert env.rows(knowledge.INDEX_LISTS, "document_id", "list_id") == [
            (1, x_axis_list_id),
            (1, x_axis_list_id),
            (3, y_axis_list_id),
        ]
        assert env.rows(knowledge.UNINDEXED_CHUNKS, "document_id") == [(4,)]
        assert env.load_sizes(knowledge.INDEX_LISTS) == [3, 4]


def test_search_reads_only_probed_lists_and_skips_unchanged_source_vectors(
    platform, monkeypatch
):
    axes = np.eye(6, dtype=np.float32)
    env = platform(
        kb_documents=[_make_document([axis, 2 * axis]) for axis in axes],
        run_events=[
            _make_search_request(axes[0] + 0.1 * axes[1]),
            _make_search_request(axes[0], ["doc-4"]),
        ],
    )
    list_ids = dict(
        collect_tuples(env.run(knowledge.train_vector_index), "document_id", "list_id")
    )
    # Corrupt the partitions that should be pruned, so the search fails if it reads them.
    for document_id in (2, 3, 5, 6):
        (file,) = (env.target / "vector_index_lists").glob(
            f"*/list_id={list_ids[document_id]}/*.parquet"
        )
        file.write_bytes(b"unreadable")
    monkeypatch.delattr(documents, "stored_chunks")
    result_df = env.run(
        knowledge.approximate_vector_search, k=2, probes=1, min_candidates=0
    )
    assert sorted(collect_tuples(result_df, "seq", "document_id")) == [
        (1, 1),
        (1, 1),
        (2, 4),
        (2, 4),
    ]


def test_retrieval_excludes_soft_deleted_documents(platform):
    full_document = {"retrieval_mode": "full_document", "full_text": "All of it"}
    env = platform(
        kb_documents=[
            _make_document([[1.0]]),
            full_document,
            _make_document([[2.0]]),
            _make_document([[3.0]]) | {"organization_id": 2},
        ],
        run_events=[_make_search_request([1.0], ["doc-1", "doc-2", "doc-3"])],
    )
    requests = [("doc-1", 1), ("doc-1", 1), ("doc-2", 1), ("doc-4", 1), ("unknown", 1)]
    for outcome in ("retired", "already_inactive"):
        outcomes = collect_tuples(
            env.run(knowledge.retire_documents, requests=requests),
            "outcome",
            "documents_left",
        )
        assert Counter(outcomes) == {(outcome, 1): 3, ("not_found", 1): 2}
        assert env.rows(DOCUMENTS, "is_active") == [
            (False,),
            (False,),
            (True,),
            (True,),
        ]
    assert collect_tuples(env.run(knowledge.retrieve_passages), "document_id") == [(3,)]


def test_search_reflects_chunks_added_or_removed_after_training(platform):
    env = platform(
        kb_documents=[_make_document([[0.0, 1.0]]), _make_document([[1.0, 0.0]])],
        run_events=[
            _make_search_request([1.0, 0.0]),
            _make_search_request([1.0, 0.0, 0.0]),
        ],
    )
    env.run(knowledge.train_vector_index)
    env.add(kb_documents=[_make_document([[1.0, 0.1], [1.0, 0.2], [1.0, 1.0, 1.0]])])
    env.run(knowledge.retire_documents, requests=[("doc-2", 1)])
    actual = collect_tuples(
        env.run(knowledge.approximate_vector_search),
        "seq",
        "rank",
        "document_id",
        "chunk_index",
    )
    assert sorted(actual) == [(1, 1, 3, 0), (1, 2, 3, 1), (1, 3, 1, 0), (2, 1, 3, 2)]


def test_deduplication_uses_stored_hash_of_processed_documents(platform):
    env = platform(kb_documents=[{"content": b"first"}])
    env.run(knowledge.ingest_documents)
    env.export_again(
        DOCUMENTS,
        [{"content": None}, {"content": b"first", "processing_status": "pending"}],
    )
    assert collect_tuples(env.run(knowledge.ingest_documents), "duplicate_of") == [
        ("doc-1",)
    ]


def test_more_probes_improve_recall_on_persisted_index(platform):
    env = platform(
        kb_documents=[
            _make_document(batch)
            for batch in np.split(_generate_clustered_vectors(1500, 4), 100)
        ],
        run_events=list(map(_make_search_request, _generate_clustered_vectors(100, 5))),
    )
    tables = InMemoryTables(env.source)
    default_recall = _compute_recall(
        collect_tuples(env.run(knowledge.approximate_vector_search)), tables
    )
    single_probe_recall = _compute_recall(
        collect_tuples(
            env.run(knowledge.approximate_vector_search, probes=1, min_candidates=0)
        ),
        tables,
    )
    assert single_probe_recall < default_recall
    assert default_recall >= 0.9
    assert env.load_sizes(knowledge.INDEX_CENTROIDS) == [100]


def test_approximate_search_satisfies_invariants_on_edge_case_data(spark, rough):
    assert (
        _compute_recall(
            collect_tuples(knowledge.approximate_vector_search(spark, rough.folder)),
            rough,
        )
        >= 0.9
    )
