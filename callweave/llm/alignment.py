"""Align two tokenizations of the same texts to transfer labels or embeddings between vocabularies.

Tokens are split into *groups* at the boundaries both tokenizations share. Each token points to the rightmost
overlapping token of the other tokenization, and pointer jumping resolves it to the last token of its group in a
number of steps logarithmic in the longest group. A *link* is a pair of an A token and a B token in the same group.

There are far too many links to store one per row. Instead, each task converts a block of texts into a sparse matrix
of id pairs by documents, Spark aggregates the counts per pair, and each block is joined with the totals for its own
pairs only. Nothing is broadcast, and even the most frequent pair has only one row per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callweave.functions.columns import ColumnOrName
from callweave.llm import batches
from callweave.llm.encoders import Encoder, Tokens
from callweave.llm.frames import stored
from callweave.llm.text import sanitize_utf8
from callweave.sources.folders import materialize

# Intermediate arrays use about 60 times this much memory. A block has fewer than 2 ** 16 rows.
BLOCK_BYTES = 2 * 1024 * 1024
SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]

_ID_BITS = 20
_DOC_INDEX_BITS = 16
_MATRIX_COLUMNS = ["pairs", "holders", "cells"]
_BLOCK_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, block bigint,
    place int, pairs array<bigint>, holders array<int>, cells binary"""


def assign_token_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based group index of each A and B token, given the tokens' end byte offsets."""
    a_to_b = np.searchsorted(b_ends, a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    # Tokens with the same end offset would form a cycle, so the A token is the terminal and points to itself.
    is_terminal = b_ends[a_to_b] == a_ends
    successors = np.concatenate(
        [np.where(is_terminal, np.arange(len(a_ends)), a_to_b + len(a_ends)), b_to_a]
    )
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    labels = (np.cumsum(is_terminal, dtype=np.int32) - 1)[successors]
    return labels[: len(a_ends)], labels[len(a_ends) :]


@dataclass(frozen=True)
class _GroupedTokens:
    """One tokenization of a block, with each token's group index. Groups are numbered across the whole block."""

    tokens: Tokens
    groups: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.groups)

    @property
    def group_bounds(self) -> np.ndarray:
        """The text boundaries, as group offsets."""
        return np.append(self.groups, len(self.sizes))[self.tokens.bounds]

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, token id and count of each distinct (group, token id) pair."""
        keys, counts = np.unique(
            self.groups.astype(np.int64) << _ID_BITS | self.tokens.ids,
            return_counts=True,
        )
        return (
            (keys >> _ID_BITS).astype(np.int32),
            (keys % 2**_ID_BITS).astype(np.int32),
            counts,
        )


def _align(
    a: Encoder, b: Encoder, texts: pa.Array
) -> tuple[_GroupedTokens, _GroupedTokens]:
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    encoded, is_lossless = [a.encode(prefixed), b.encode(prefixed)], np.ones(
        len(texts), bool
    )
    for encoder, tokens in zip((a, b), encoded, strict=True):
        content, token_offsets = batches.get_bytes_and_offsets(
            encoder.token_bytes.take(tokens.ids)
        )
        decoded = batches.split_at_offsets(content, token_offsets[tokens.bounds])
        is_lossless &= pc.equal(decoded, prefixed.cast(pa.large_binary())).to_numpy(
            zero_copy_only=False
        )
    a_tokens, b_tokens = (tokens.only(is_lossless) for tokens in encoded)
    labels = assign_token_groups(
        np.cumsum(a.token_lengths[a_tokens.ids]),
        np.cumsum(b.token_lengths[b_tokens.ids]),
    )
    return _GroupedTokens(a_tokens, labels[0]), _GroupedTokens(b_tokens, labels[1])


def _align_to_arrow(a: Encoder, b: Encoder, texts: pa.Array) -> pa.Array:
    fields = {}
    for name, side in zip("ab", _align(a, b, texts), strict=True):
        local_groups = side.groups - np.repeat(
            side.group_bounds[:-1], side.tokens.counts
        )
        for field, values in {
            f"{name}_ids": side.tokens.ids,
            f"{name}_groups": local_groups,
        }.items():
            fields[field] = pa.ListArray.from_arrays(
                side.tokens.bounds.astype(np.int32), values.astype(np.int32)
            )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def align_tokens(text: ColumnOrName, a: Encoder, b: Encoder) -> Column:
    """Align the full text, prefixed with a space, into a struct of ``a_ids``, ``a_groups``, ``b_ids``, ``b_groups``.

    The arrays are empty if the text is null or empty, or if either tokenizer changes its bytes.
    """
    schema = (
        "a_ids array<int>, a_groups array<int>, b_ids array<int>, b_groups array<int>"
    )
    return batches.make_sliced_udf(partial(_align_to_arrow, a, b), schema)(
        sanitize_utf8(text)
    )


def _format_groups(
    a: _GroupedTokens, b: _GroupedTokens, id_strings: pa.Array
) -> pa.Array:
    """Format each text's groups as ``a1,a2|b1;a3|b2,b3``. ``id_strings`` holds each id with each of four prefixes."""
    indexes = np.empty(len(a.groups) + len(b.groups), np.int32)
    a_offsets = batches.offsets(a.sizes)
    b_offsets = batches.offsets(b.sizes)
    indexes[np.arange(len(a.groups)) + b_offsets[a.groups]] = 4 * a.tokens.ids
    indexes[np.arange(len(b.groups)) + a_offsets[b.groups + 1]] = 4 * b.tokens.ids
    text_offsets = a.tokens.bounds + b.tokens.bounds
    indexes[a_offsets[1:] + b_offsets[:-1]] += 1
    indexes[a_offsets[:-1] + b_offsets[:-1]] += 2
    indexes[text_offsets[:-1][a.tokens.counts > 0]] += 1
    content, byte_offsets = batches.get_bytes_and_offsets(id_strings.take(indexes))
    return batches.split_at_offsets(content, byte_offsets[text_offsets]).cast(
        pa.string()
    )


def _build_link_matrix(
    a: _GroupedTokens, b: _GroupedTokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id pair, document index and link count of each nonzero cell, sorted by pair and document.

    Pairing distinct ids instead of tokens keeps the cross product small for long groups with few distinct ids.
    """
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
        a.distinct(),
        b.distinct(),
    )
    b_sizes = np.bincount(b_groups)
    fanout = b_sizes[a_groups]
    b_shifts = batches.offsets(b_sizes)[a_groups] - batches.offsets(fanout)[:-1]
    b_indexes = np.repeat(b_shifts, fanout) + np.arange(fanout.sum())
    doc_indexes = np.repeat(np.arange(len(a.tokens.counts)), np.diff(a.group_bounds))[
        a_groups
    ]

    keys = np.repeat(
        a_ids.astype(np.int64) << (_ID_BITS + _DOC_INDEX_BITS) | doc_indexes, fanout
    )
    keys |= b_ids[b_indexes].astype(np.int64) << _DOC_INDEX_BITS
    order = np.argsort(keys)
    keys = keys[order]
    links = (np.repeat(a_counts, fanout) * b_counts[b_indexes])[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return (
        keys[starts] >> _DOC_INDEX_BITS,
        keys[starts].astype(np.uint16),
        np.add.reduceat(links, starts),
    )


def _align_blocks(
    a: Encoder, b: Encoder, block_bytes: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document. Each block's first row stores its matrix in ``pairs``, ``holders`` and ``cells``."""
    ids = range(max(len(a.token_bytes), len(b.token_bytes)))
    id_strings = pa.array(
        [f"{sep}{token_id}" for token_id in ids for sep in (",", "|", ";", "")],
        pa.large_binary(),
    )
    for block_id, block in enumerate(
        batches.iter_text_blocks(rows, block_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        a_side, b_side = _align(a, b, block["text"])
        cell_pairs, doc_indexes, links = _build_link_matrix(a_side, b_side)
        pairs, doc_counts = np.unique(cell_pairs, return_counts=True)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_a": a_side.tokens.counts,
                "n_b": b_side.tokens.counts,
                "n_groups": np.diff(a_side.group_bounds),
                "n_links": np.diff(
                    batches.offsets(a_side.sizes * b_side.sizes)[a_side.group_bounds]
                ),
                "groups": _format_groups(a_side, b_side, id_strings),
                "block": np.full(len(block), block_id),
                "place": np.arange(len(block), dtype=np.int32),
                "pairs": batches.in_first_row(pairs, len(block)),
                "holders": batches.in_first_row(
                    doc_counts.astype(np.int32), len(block)
                ),
                "cells": batches.in_first_row(
                    _compress_cells(doc_indexes, links), len(block)
                ),
            }
        )


def _compress_cells(doc_indexes: np.ndarray, links: np.ndarray) -> bytes:
    """Compress matrix cells to about one byte each: delta-encode the indexes, byte-shuffle, then apply zstd."""
    cells = np.rec.fromarrays(
        [np.diff(doc_indexes, prepend=np.uint16(0)), links], formats="<u2,<i8"
    )
    return pa.compress(
        cells.view(np.uint8).reshape(-1, cells.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_cells(cells: bytes, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    dtype = np.dtype("<u2,<i8")
    planes = np.frombuffer(
        pa.decompress(cells, n_cells * dtype.itemsize, "zstd"), np.uint8
    )
    deltas, links = (
        planes.reshape(dtype.itemsize, -1).T.copy().view(dtype).ravel()[name]
        for name in dtype.names
    )
    return np.cumsum(deltas, dtype=np.uint16), links


def _build_aligned_blocks(
    documents: DataFrame, a: Encoder, b: Encoder, block_bytes: int
) -> DataFrame:
    if (
        max(len(a.token_bytes), len(b.token_bytes)) > 2**_ID_BITS
        or block_bytes >= batches.ROW_BYTES * 2**_DOC_INDEX_BITS
    ):
        raise ValueError("The vocabularies or the blocks are too large.")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    return texts.mapInArrow(partial(_align_blocks, a, b, block_bytes), _BLOCK_SCHEMA)


def _explode_pairs(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        "block", F.inline(F.arrays_zip("pairs", "holders")).alias("pair", "holders")
    )


def _aggregate_pair_totals(blocks: DataFrame) -> DataFrame:
    """Count documents per pair and flag each A id's top pairs. B's vocabulary size bounds each window partition."""
    a_id_window = Window.partitionBy(F.shiftright("pair", _ID_BITS))
    totals = (
        _explode_pairs(blocks)
        .groupBy("pair")
        .agg(F.sum("holders").alias("n_documents"))
    )
    return totals.withColumn(
        "is_best", F.col("n_documents") == F.max("n_documents").over(a_id_window)
    )


def count_links(
    documents: DataFrame, a: Encoder, b: Encoder, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``n_documents`` for each linked ``a_id`` and ``b_id``. ``is_best`` flags the maximum per ``a_id``."""
    return _aggregate_pair_totals(
        _build_aligned_blocks(documents, a, b, block_bytes)
    ).select(
        F.shiftright("pair", _ID_BITS).alias("a_id"),
        (F.col("pair") % 2**_ID_BITS).alias("b_id"),
        "n_documents",
        "is_best",
    )


def _score_block(documents: pa.Table, totals: pa.Table) -> pa.Table:
    """Multiply a block's link matrix by the corpus-wide ``totals`` of its pairs."""
    matrix_row = pc.index(documents["place"], 0).as_py()
    doc_counts = documents["holders"][matrix_row].values.to_numpy()
    totals = totals.sort_by("pair")
    doc_indexes, links = _decompress_cells(
        documents["cells"][matrix_row].as_py(), int(doc_counts.sum())
    )
    scored = documents.drop_columns(["block", "place", "holders", "cells"])
    for score_col, weight_col in {
        "n_best": "is_best",
        "count_sum": "n_documents",
    }.items():
        sums = np.zeros(documents.num_rows, np.int64)
        np.add.at(
            sums,
            doc_indexes,
            links * np.repeat(totals[weight_col].to_numpy(), doc_counts),
        )
        scored = scored.append_column(
            score_col, pa.array(sums[documents["place"].to_numpy()])
        )
    return scored


@stored
def alignment_scores(
    documents: DataFrame,
    a: Encoder,
    b: Encoder,
    block_bytes: int = BLOCK_BYTES,
    **from_groups: Column,
) -> DataFrame:
    """Return each row's ``doc_id`` with its alignment statistics and corpus-wide link frequency scores.

    ``SIZE_COLUMNS`` hold the token, group and link counts. ``count_sum`` sums the links' document frequencies (see
    ``count_links``), and ``n_best`` counts the links flagged ``is_best``. ``from_groups`` defines extra columns,
    which may reference ``groups``: the token ids formatted as ``a1,a2|b1;a3|b2,b3``.

    Texts are never truncated. A text that is null or empty, or whose bytes either tokenizer changes, gets zero
    counts and no groups. Every row counts as a document, including duplicates and rows with a null id. Other
    columns are not read, and an empty input returns no rows.
    """
    derived_cols = (expr.alias(name) for name, expr in from_groups.items())
    blocks = _build_aligned_blocks(documents, a, b, block_bytes).select(
        "doc_id", *SIZE_COLUMNS, *derived_cols, "block", "place", *_MATRIX_COLUMNS
    )
    blocks = materialize(blocks)
    totals = blocks.select("block", F.explode("pairs").alias("pair")).join(
        materialize(_aggregate_pair_totals(blocks)), "pair"
    )
    schema = (
        StructType([*blocks.drop("block", "place", *_MATRIX_COLUMNS).schema])
        .add("n_best", "long")
        .add("count_sum", "long")
    )
    # Re-alias the grouping key to avoid ambiguity, since both sides of the cogroup derive from the same DataFrame.
    totals_by_block = totals.withColumn("block", F.col("block").alias("block")).groupBy(
        "block"
    )
    scored = (
        blocks.drop("pairs")
        .groupBy("block")
        .cogroup(totals_by_block)
        .applyInArrow(_score_block, schema)
    )
    return scored.select("doc_id", *SIZE_COLUMNS, "n_best", "count_sum", *from_groups)
