"""Tests that sequence packing matches a naive implementation and that every document round-trips."""

import random
import statistics
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from callweave.llm import packing, queries
from callweave.llm.packing import PackingConfig
from tests.compare import collect_tuples
from tests.llm import published
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


def pack_naive(lengths, config):
    n_sequences = -(-sum(lengths) // config.capacity)
    free_capacity = [config.capacity] * n_sequences
    costs = [0] * n_sequences
    pending = [(-length, document, 0) for document, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_remaining, document, start = pending.pop(0)
        length = min(-neg_remaining, max(free_capacity))
        sequence = min(
            (i for i in range(n_sequences) if free_capacity[i] >= length),
            key=costs.__getitem__,
        )
        yield document, start, length, sequence, config.capacity - free_capacity[
            sequence
        ]
        free_capacity[sequence] -= length
        costs[sequence] += 12 * config.model_width * length + length**2
        if length < -neg_remaining:
            pending.append((neg_remaining + length, document, start + length))


def unpack_token_ids(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous and non-empty."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 40), max_size=40), st.integers(1, 17), st.integers(0, 2))
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(
    lengths, capacity, width
):
    config = PackingConfig(capacity=capacity, model_width=width, slack=0)
    assert list(packing.place(lengths, config)) == list(pack_naive(lengths, config))


def test_costs_are_more_balanced_than_sequential_packing():
    rng = random.Random(0)
    config = PackingConfig(model_width=64)
    lengths = [min(int(rng.lognormvariate(5, 0.8)) + 1, 900) for _ in range(5000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    position = 0
    pieces = list(packing.place(lengths, config))
    for _, _, length, sequence, _ in pieces:
        balanced_costs[sequence] += config.cost(length)
    for remaining in lengths:
        while remaining:
            length = min(remaining, 2048 - position % 2048)
            sequential_costs[position // 2048] += config.cost(length)
            position = position + length
            remaining = remaining - length
    del sequential_costs[position // 2048]
    assert statistics.pstdev(balanced_costs.values()) < 0.7 * statistics.pstdev(
        sequential_costs.values()
    )
    assert len(pieces) <= len(lengths) + len(balanced_costs)


def test_edge_case_documents_round_trip_through_sequences(spark):
    generator = TextGenerator(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.prose(400),
        "a <|endoftext|> b",
        *(generator.prose(n % 5) for n in range(60)),
    ]
    texts, ids = [*texts, *["the same row"] * 200, "no id"], [
        *range(len(texts)),
        *[900] * 200,
        None,
    ]
    config = PackingConfig(capacity=48, pool_bytes=4000)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "start", "pool", "draw", "token_ids"
    )
    pieces_df = packing.pack_documents(docs_df, published.byte_level(), config)
    pieces = pieces_df.collect()
    assert max(get_sequence_lengths(pieces)) == 48

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(
            pieces_df, config, pad_id=70_000
        ).collect()
    }
    unpacked_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(
            unpack_token_ids(sequences[piece.sequence_id].token_ids)[piece.offset :][
                : piece.length
            ]
        )
    )
    encoded = [
        (doc_id, [*published.encode_byte_level(text), 1])
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert unpacked_tokens == Counter(
        (doc_id, len(tokens), *indexed_token)
        for doc_id, tokens in encoded
        for indexed_token in enumerate(tokens)
    )
    for row in sequences.values():
        n_tokens = sum(row.lengths)
        assert unpack_token_ids(row.token_ids)[n_tokens:] == [70_000] * row.padding
        assert row.padding == (0 if n_tokens.bit_count() == 1 else 48 - n_tokens)
        assert row.cost == sum(map(config.cost, row.lengths))

    repartitioned_pieces_df = packing.pack_documents(
        docs_df.repartition(7, "text"), published.byte_level(), config
    )
    assert Counter(collect_tuples(repartitioned_pieces_df)) == Counter(
        collect_tuples(pieces_df)
    )


def test_empty_input(spark):
    assert packing.assemble_sequences(
        packing.pack_documents(documents(spark, []), published.byte_level())
    ).isEmpty()


def test_sample_corpus_is_fully_packed_with_little_padding(spark, samples):
    pieces = queries.packed_pieces(spark, str(samples / "sf0.01")).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        pieces_by_doc[piece.doc_id].append(piece)
    for row in pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist():
        ids = [*published.encode_byte_level(row["text"]), 1]
        offset = 0
        for piece in pieces_by_doc.pop(row["doc_id"]):
            checksum = zlib.crc32(
                struct.pack(f"<{piece.length}I", *ids[offset : offset + piece.length])
            )
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                offset,
                len(ids),
                checksum,
            )
            offset += piece.length
        assert offset == len(ids)
    sequence_lengths = get_sequence_lengths(pieces)
    assert (
        not pieces_by_doc
        and max(sequence_lengths) == 2048
        and sum(sequence_lengths) > 0.995 * 2048 * len(sequence_lengths)
    )
