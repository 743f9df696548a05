"""Arrow helpers for processing text in Python workers: size-bounded batching, word encoding and hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 1536 * 1024
# Assumed per-row overhead on top of the text, so that a byte limit also bounds the row count.
ROW_BYTES = 64


def iter_slices(values: pa.Array, limit_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``limit_bytes``. An oversized value gets its own slice."""
    if len(values) <= 1 or values.nbytes <= limit_bytes:
        yield values
    else:
        yield from iter_slices(values[: len(values) // 2], limit_bytes)
        yield from iter_slices(values[len(values) // 2 :], limit_bytes)


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to non-empty, size-bounded slices, regardless of Spark's batch size."""

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Workers are reused across tasks and would otherwise retain all the memory Arrow has freed.
            pa.default_memory_pool().release_unused()
            yield from (
                func(chunk) for chunk in iter_slices(batch, limit_bytes) if len(chunk)
            )

    return apply_to_slices


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], limit_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks by ``text`` size, ending each block with the row that reaches ``limit_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        while batch.num_rows:
            sizes = pending_bytes + np.cumsum(
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
            )
            n_rows = min(np.searchsorted(sizes, limit_bytes) + 1, batch.num_rows)
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            pending_bytes = sizes[n_rows - 1]
            if pending_bytes >= limit_bytes:
                block = pa.concat_batches(pending)
                pending = []
                pending_bytes = 0
                yield block
    if pending:
        block, pending = pa.concat_batches(pending), []
        yield block


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    byte_offsets = offsets(pc.binary_length(values).to_numpy())
    if not byte_offsets[-1]:
        return np.zeros(0, np.uint8), byte_offsets
    binary = values.cast(pa.large_binary())
    _, starts, data = binary.buffers()
    return (
        np.frombuffer(
            data,
            np.uint8,
            byte_offsets[-1],
            np.frombuffer(starts, np.int64)[binary.offset],
        ),
        byte_offsets,
    )


def split_at_offsets(values: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``value_offsets`` into a binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(value_offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(value_offsets) - 1, buffers)


def in_first_row(value: np.ndarray | bytes, n_rows: int) -> pa.Array:
    """Build a column with a batch-level ``value`` in the first row and nulls in the rest."""
    first_row = pa.array([value])
    return pa.concat_arrays([first_row, pa.nulls(n_rows - 1, first_row.type)])


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    as_bytes = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(as_bytes)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes. The result is empty if the input is shorter than ``size``."""
    ngram_hashes = hashes[: max(len(hashes) - size + 1, 0)]
    for shift in range(1, size):
        ngram_hashes = (
            mix_hashes(ngram_hashes) + hashes[shift : shift + len(ngram_hashes)]
        )
    return ngram_hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. ``codes`` index into ``distinct``, so each word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        dict_array = word_lists.flatten().dictionary_encode()
        codes = dict_array.indices.to_numpy()
        # Leading or trailing whitespace produces an empty string.
        empty_indexes = np.flatnonzero(codes == dict_array.dictionary.index("").as_py())
        bounds = offsets(word_lists.value_lengths().to_numpy())
        return cls(
            dict_array.dictionary,
            np.delete(codes, empty_indexes),
            bounds - np.searchsorted(empty_indexes, bounds),
        )

    def per_text(self) -> Iterator[np.ndarray]:
        """Iterate over the word codes of each text."""
        return (self.codes[start:end] for start, end in pairwise(self.bounds.tolist()))
