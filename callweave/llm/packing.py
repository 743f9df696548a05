"""Document packing into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a sequence with one long document costs more than one with many
short documents. Documents are assigned greedily, longest first, to the lowest-cost sequence with enough capacity.

This algorithm is sequential, so documents are hash-partitioned into *pools* of a few thousand sequences, which
also randomizes their order for training. Only the texts are shuffled, as they are smaller than their token ids.
The result is deterministic regardless of the cluster, row order or task retries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions.columns import collect_in_order
from callweave.llm import batches
from callweave.llm.encoders import ID_TYPE, Encoder
from callweave.llm.text import sanitize_utf8

_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    token_ids binary"""
_SEQUENCE_BITS = 32
_ENCODE_BATCH_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold up to ``capacity`` tokens, and every document ends with ``end_id``.

    Each pool of about ``pool_bytes`` of text is allocated the sequences its tokens need, plus an extra ``slack``
    fraction. Without slack, the last documents would be heavily fragmented to fill the gaps.
    """

    capacity: int = 2048
    end_id: int = 1
    model_width: int = 1024
    slack: float = 0.001
    pool_bytes: int = 16 * 1024 * 1024
    seed: int = 0

    def __post_init__(self):
        if self.capacity < 1 or self.slack < 0:
            raise ValueError(
                "capacity must be positive, and slack must not be negative."
            )

    def cost(self, length):
        """Return a piece's relative cost: a layer of width d spends 24 d^2 n on matmuls and 2 d n^2 on causal attention."""
        return 12 * self.model_width * length + length * length


def place(
    lengths: Sequence[int], config: PackingConfig
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign documents to sequences, yielding (document index, start, length, sequence, offset) for each piece.

    ``lengths`` must be positive. A document that fits nowhere fills the sequence with the most free capacity, and
    its remainder is requeued as a shorter document, so there is at most one split per sequence. Ties go to the
    earlier document and the earlier sequence.
    """
    min_sequences = -(-sum(lengths) // config.capacity)
    pending_docs = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapify(pending_docs)
    cost_heap = [
        (0, sequence_idx, 0)
        for sequence_idx in range(
            min_sequences + math.floor(min_sequences * config.slack)
        )
    ]
    # Holds sequences that were too full for a document until the remaining documents are short enough to fit.
    usage_heap = []
    while pending_docs:
        neg_remaining, doc_idx, start = heappop(pending_docs)
        length = min(-neg_remaining, config.capacity)
        while usage_heap and usage_heap[0][0] + length <= config.capacity:
            used, cost, sequence_idx = heappop(usage_heap)
            heappush(cost_heap, (cost, sequence_idx, used))
        while cost_heap and cost_heap[0][2] + length > config.capacity:
            cost, sequence_idx, used = heappop(cost_heap)
            heappush(usage_heap, (used, cost, sequence_idx))
        if cost_heap:
            cost, sequence_idx, used = heappop(cost_heap)
        else:
            used, cost, sequence_idx = heappop(usage_heap)
            length = config.capacity - used
        yield doc_idx, start, length, sequence_idx, used
        heappush(cost_heap, (cost + config.cost(length), sequence_idx, used + length))
        if neg_remaining + length:
            heappush(pending_docs, (neg_remaining + length, doc_idx, start + length))


def _pack(
    encoder: Encoder,
    config: PackingConfig,
    documents: pa.RecordBatch,
    first_sequence_id: int,
) -> pa.RecordBatch:
    encoded = [
        encoder.encode(texts)
        for texts in batches.iter_slices(documents["text"], _ENCODE_BATCH_BYTES)
    ]
    token_ids = np.concatenate(
        [np.insert(tokens.ids, tokens.bounds[1:], config.end_id) for tokens in encoded]
    )
    doc_tokens = np.concatenate([tokens.counts for tokens in encoded]) + 1
    doc_idx, start, length, sequence_idx, offset = np.array(
        sorted(place(doc_tokens.tolist(), config))
    ).T
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_idx + first_sequence_id,
            "offset": offset,
            "token_ids": batches.split_at_offsets(
                token_ids, batches.offsets(length)
            ).cast(pa.binary()),
        }
    )


def pack_documents(
    documents: DataFrame, encoder: Encoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack ``documents``, returning one row per piece with ``token_ids`` as little-endian uint32.

    A piece covers ``length`` tokens from position ``start`` of document ``doc_id``, which has ``doc_tokens`` in
    total, and is placed at ``offset`` in ``sequence_id``. A null or empty text yields only the end token, and texts
    of any length are split as needed. Duplicate rows are packed separately, and null ids are preserved. Other
    columns are not read. Empty input produces empty output.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    total_bytes = documents.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + batches.ROW_BYTES)
    ).first()[0]
    num_pools = math.ceil((total_bytes or 1) / config.pool_bytes)

    def pack_pool(
        key: tuple[pa.Scalar, ...], record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() << _SEQUENCE_BITS
        # A pool only overflows into a second block when it contains a heavily duplicated row.
        for block in batches.iter_text_blocks(record_batches, 2 * config.pool_bytes):
            pieces = _pack(encoder, config, block, next_sequence_id)
            next_sequence_id = int(pieces["sequence_id"].to_numpy().max()) + 1
            yield from pa.Table.from_batches([pieces]).to_batches(1024)

    return (
        texts.withColumn("draw", F.xxhash64("doc_id", "text", F.lit(config.seed)))
        .withColumn("pool", F.pmod("draw", F.lit(num_pools)))
        .repartition("pool")
        .sortWithinPartitions("pool", "draw")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Assemble ``pieces`` into sequences with ``token_ids``, ``doc_ids``, ``lengths``, ``padding`` and ``cost``.

    A sequence is padded to capacity unless its length is a power of two, in which case it fits a shorter batch.
    """
    used = F.col("used")
    padding = F.when(F.bit_count(used) == 1, 0).otherwise(config.capacity - used)
    padded_bytes = ((used + padding) * ID_TYPE.itemsize).cast("int")
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.expr("listagg(token_ids) within group (order by offset)").alias(
                "token_ids"
            ),
            collect_in_order(F.struct("doc_id", "length"), "offset").alias("pieces"),
            F.sum("length").alias("used"),
            F.sum(config.cost(F.col("length"))).alias("cost"),
        )
        .select(
            "sequence_id",
            F.rpad(
                "token_ids", padded_bytes, F.lit(np.array(pad_id, ID_TYPE).tobytes())
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            padding.alias("padding"),
            "cost",
        )
    )
