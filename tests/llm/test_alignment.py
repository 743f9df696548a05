"""Test token alignment against a reference implementation that scans both tokenizations and enumerates every link."""

import hashlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callweave.llm import alignment, queries
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm import published
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


def parse_groups(text):
    """Return the token IDs from tokenizers A and B for each alignment group."""
    if not text or "▁" in text:
        return []
    model = published.piece_model()
    a_encoding = published.byte_level_model(True).encode(
        f" {text}", add_special_tokens=False
    )
    b_ids = model.encode(text)
    b_lengths = [
        (
            1
            if model.is_byte(b_id)
            else len(model.id_to_piece(b_id).replace("▁", " ").encode())
        )
        for b_id in b_ids
    ]
    offset_maps = [
        dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids, strict=True))
    ]
    offset_maps.append(dict(zip(accumulate(b_lengths), b_ids, strict=True)))
    groups = [([], [])]
    for end in sorted({*offset_maps[0], *offset_maps[1]}):
        for ids_by_end, token_ids in zip(offset_maps, groups[-1], strict=True):
            token_ids.extend([ids_by_end[end]] if end in ids_by_end else [])
        if all(end in ids_by_end for ids_by_end in offset_maps):
            groups.append(([], []))
    return groups[:-1]


def summarize_alignments(ids, texts):
    """Return per-document scores with serialized groups, and the document frequency of each linked token pair."""
    groups_by_doc = [parse_groups(text) for text in texts]
    links_by_doc = [
        Counter(link for group in groups for link in product(*group))
        for groups in groups_by_doc
    ]
    doc_freqs = Counter(link for links in links_by_doc for link in links)
    max_freqs = Counter()
    rows = []
    for (a_id, _), count in doc_freqs.items():
        max_freqs[a_id] = max(max_freqs[a_id], count)
    for doc_id, groups, links in zip(ids, groups_by_doc, links_by_doc, strict=True):
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            links.total(),
        )
        best_link_count = sum(
            n for link, n in links.items() if doc_freqs[link] == max_freqs[link[0]]
        )
        serialized = ";".join(
            "|".join(",".join(map(str, token_ids)) for token_ids in group)
            for group in groups
        )
        rows.append(
            (
                doc_id,
                *sizes,
                best_link_count,
                sum(doc_freqs[link] * n for link, n in links.items()),
                serialized,
            )
        )
    return rows, [
        (*link, count, count == max_freqs[link[0]]) for link, count in doc_freqs.items()
    ]


@given(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59)))
def test_groups_end_at_shared_token_boundaries(a_boundaries, b_boundaries):
    end_offsets = [
        sorted({*boundaries, 60}) for boundaries in (a_boundaries, b_boundaries)
    ]
    expected = [
        [
            sum(boundary < end for boundary in a_boundaries & b_boundaries)
            for end in ends
        ]
        for ends in end_offsets
    ]
    assert [
        labels.tolist()
        for labels in alignment.assign_token_groups(*map(np.array, end_offsets))
    ] == expected


def test_million_tokens_without_shared_boundaries_form_one_group():
    a_groups, b_groups = alignment.assign_token_groups(
        np.arange(2, 10**6 + 1, 2), np.append(np.arange(1, 10**6, 2), 10**6)
    )
    assert not a_groups.any() and not b_groups.any()


def test_aligns_edge_case_documents_across_blocks(cluster_like):
    generator = TextGenerator(2)
    encoders = (published.byte_level(True), published.sentence_piece())
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "<s> <|endoftext|> <0x41>",
        " two  spaces ",
        "語😀 1234567",
        generator.prose(300),
    ]
    texts += [generator.prose(2) for _ in range(30)] + [None] * 40
    texts, ids = [*texts, "the same row", "the same row", "no id"], [
        *range(len(texts)),
        900,
        900,
        None,
    ]
    df = with_conflicting_columns(
        documents(cluster_like, texts, ids), "block", "groups", "n_a"
    )
    expected_scores, expected_counts = summarize_alignments(ids, texts)
    assert_rows_equal(
        alignment.alignment_scores(
            df, *encoders, block_bytes=300, written=F.col("groups")
        ),
        expected_scores,
    )
    assert_rows_equal(alignment.count_links(df, *encoders), expected_counts)

    aligned_df = df.select(
        "text", alignment.align_tokens("text", *encoders).alias("tokens")
    )
    for text, a_ids, a_groups, b_ids, b_groups in collect_tuples(
        aligned_df.select("text", "tokens.*")
    ):
        for side, actual in enumerate(
            [zip(a_groups, a_ids, strict=True), zip(b_groups, b_ids, strict=True)]
        ):
            assert list(actual) == [
                (group_id, token_id)
                for group_id, group in enumerate(parse_groups(text))
                for token_id in group[side]
            ]


def test_handles_empty_input_and_null_text(spark):
    encoders = published.byte_level(True), published.sentence_piece()
    assert alignment.alignment_scores(documents(spark, []), *encoders).isEmpty()
    assert collect_tuples(
        alignment.alignment_scores(documents(spark, [None]), *encoders)
    ) == [(0,) * 7]


def test_matches_reference_on_sample_corpus(spark, samples):
    sample_docs = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    scores, _ = summarize_alignments(sample_docs["doc_id"], sample_docs["text"])
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in scores
    ]
    assert_rows_equal(
        queries.tokenizer_alignments(spark, str(samples / "sf0.001")), expected
    )
