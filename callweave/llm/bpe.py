"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

A regex pre-tokenizes each text into pieces. Within a piece, the adjacent pair whose concatenated bytes
have the lowest rank is merged, leftmost first, until no pair has a rank. A segment tree over the byte
positions keeps that pair at its root, and each merge updates three leaves: the removed position and
its two remaining neighbours. A piece of ``n`` bytes therefore costs ``O(n log n)`` at any length.

Merging is vectorized over the distinct pieces of a batch, with one tree per matrix row. Letters and
digits are classified according to Unicode 16, as in the tiktoken library.
"""

import base64
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from callweave.functions.columns import ColumnOrName, fill_null, fill_null_array
from callweave.llm import batches

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points that became letters or digits after Unicode 16.
_NEWER_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_LETTER = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_LETTERS}]"
)

_LONG_PIECE_BYTES = 256
# Larger slices contain more duplicate pieces, which are encoded only once.
_SLICE_BYTES = 5 * 1024 * 1024


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token and the merge table. A token's id is its rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from ``ranks``, which must be unique and cover all 256 single-byte tokens."""
        sentinel = max(ranks.values()) + 1
        tokens = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] * (sentinel + 1) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, pair_ranks = np.array(
            [*merges, ((sentinel + 1) ** 2, sentinel)]
        ).T.copy()
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return cls(
            pa.array(map(tokens.get, range(sentinel)), pa.binary()),
            byte_ids,
            pair_keys,
            pair_ranks,
            pattern,
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one Base64 token and its rank per line. The file is not needed on executors."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def none(self) -> int:
        """A sentinel greater than every valid token id and rank."""
        return len(self.tokens)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or the ``none`` sentinel if it cannot be merged."""
        keys = left * (self.none + 1) + right
        indexes = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indexes] == keys, self.pair_ranks[indexes], self.none
        )


class _SegmentTrees:
    """One min segment tree per row of ``ranks``, whose width must be a power of two.

    Each leaf stores ``rank * width + position``, so the minimum is the leftmost position with the lowest rank.
    """

    def __init__(self, ranks: np.ndarray):
        n_rows, self.width = ranks.shape
        levels = [ranks * self.width + np.arange(self.width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        self.nodes = np.hstack([np.zeros((n_rows, 1), np.int64), *levels]).ravel()
        self._heights = np.arange(len(levels))[:, None]

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest rank in each of ``rows`` and its leftmost position."""
        return np.divmod(self.nodes[rows * 2 * self.width + 1], self.width)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute its ancestors as a running minimum with the siblings along the path."""
        path = ((positions + self.width) >> self._heights) + rows * 2 * self.width
        values = np.vstack([ranks * self.width + positions, self.nodes[path[:-1] ^ 1]])
        self.nodes[path] = np.minimum.accumulate(values)


def _merge_rows(vocabulary: Vocabulary, tokens: np.ndarray) -> None:
    """Apply BPE merges to each row in place. Rows must end in ``none``, which also marks removed positions."""
    n_rows, width = tokens.shape
    next_pos = np.tile(np.roll(np.arange(width), -1), (n_rows, 1))
    prev_pos = np.tile(np.roll(np.arange(width), 1), (n_rows, 1))
    trees = _SegmentTrees(vocabulary.merged(tokens, np.roll(tokens, -1, axis=1)))
    rows = np.arange(n_rows)
    while len(rows):
        ranks, pos = trees.lowest(rows)
        can_merge = ranks != vocabulary.none
        rows = rows[can_merge]
        ranks = ranks[can_merge]
        pos = pos[can_merge]
        left = prev_pos[rows, pos]
        removed = next_pos[rows, pos]
        right = next_pos[rows, removed]
        tokens[rows, pos], tokens[rows, removed] = ranks, vocabulary.none
        next_pos[rows, pos], prev_pos[rows, right] = right, pos
        trees.update(rows, removed, vocabulary.none)
        trees.update(rows, pos, vocabulary.merged(ranks, tokens[rows, right]))
        trees.update(rows, left, vocabulary.merged(tokens[rows, left], ranks))


def _merge_long_rows(vocabulary: Vocabulary, tokens: np.ndarray) -> None:
    """Merge like ``_merge_rows``, but row by row. For a few long rows, a NumPy call per merge would be far slower."""
    sentinel, width = vocabulary.none, tokens.shape[1]
    ranks = dict(
        zip(vocabulary.pair_keys.tolist(), vocabulary.pair_ranks.tolist(), strict=True)
    )

    def update_leaf(tree: list[int], position: int, left: int, right: int) -> None:
        node = position + width
        value = ranks.get(left * (sentinel + 1) + right, sentinel) * width + position
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    for row in tokens:
        ids, tree = (
            row.tolist(),
            _SegmentTrees(
                vocabulary.merged(row, np.roll(row, -1))[None]
            ).nodes.tolist(),
        )
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]
        while tree[1] < sentinel * width:
            rank, pos = divmod(tree[1], width)
            left, removed, right = prev_pos[pos], next_pos[pos], next_pos[next_pos[pos]]
            ids[pos], ids[removed], next_pos[pos], prev_pos[right] = (
                rank,
                sentinel,
                right,
                pos,
            )
            update_leaf(tree, removed, sentinel, sentinel)
            update_leaf(tree, pos, rank, ids[right])
            update_leaf(tree, left, ids[left], rank)
        row[:] = ids


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        batches.offsets(lengths).astype(np.int32), pa.array(values).cast(pa.int32())
    )


def encode_pieces(vocabulary: Vocabulary, pieces: pa.Array) -> pa.Array:
    """Encode each non-empty byte string as token ids. An exact vocabulary match takes precedence over merging."""
    exact_ids = pc.index_in(pieces, vocabulary.tokens)
    lengths = pc.binary_length(pieces).to_numpy()
    # Bucket pieces by the next power of two above their length. Exact matches get width 0.
    widths = np.where(
        exact_ids.is_null().to_numpy(zero_copy_only=False),
        2 ** np.frexp(lengths)[1].astype(np.int64),
        0,
    )
    buckets = [
        _to_list_array(
            exact_ids.drop_null(),
            np.ones(len(exact_ids) - exact_ids.null_count, np.int64),
        )
    ]
    for width in np.unique(widths[widths > 0]):
        indexes = np.flatnonzero(widths == width)
        content = np.frombuffer(
            b"".join(pieces.take(indexes).to_numpy(zero_copy_only=False)), np.uint8
        )
        tokens = np.full((len(indexes), width), vocabulary.none)
        tokens[np.arange(width) < lengths[indexes, None]] = vocabulary.byte_ids[content]
        merge = _merge_rows if width <= _LONG_PIECE_BYTES else _merge_long_rows
        merge(vocabulary, tokens)
        is_token = tokens != vocabulary.none
        buckets.append(_to_list_array(tokens[is_token], is_token.sum(axis=1)))
    return pa.concat_arrays(buckets).take(np.argsort(np.argsort(widths, kind="stable")))


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode each text as token ids. ``texts`` must not contain nulls."""
    split = regex.compile(vocabulary.pattern).findall

    def split_as_unicode_16(text: str) -> list[str]:
        ends = accumulate(
            map(
                len, split(regex.sub(_NEWER_LETTER, "\N{REPLACEMENT CHARACTER}", text))
            ),
            initial=0,
        )
        return [text[start:end] for start, end in pairwise(ends)]

    flagged = zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, _NEWER_LETTER).to_pylist(),
        strict=True,
    )
    pieces = [
        pa.array((split_as_unicode_16 if has_newer else split)(text), pa.binary())
        for text, has_newer in flagged
    ]
    dict_array = pa.concat_arrays(pieces).dictionary_encode()
    ids_by_piece = encode_pieces(vocabulary, dict_array.dictionary).take(
        dict_array.indices
    )
    offsets = ids_by_piece.offsets.take(
        batches.offsets([len(text_pieces) for text_pieces in pieces])
    )
    return pa.ListArray.from_arrays(offsets, ids_by_piece.values)


def decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, vocabulary.none)),
        flat_ids,
        None,
    )
    offsets = batches.offsets(ids.value_lengths().to_numpy()).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocabulary.tokens.take(valid_ids)), b""
    )


def _encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = encode_texts(vocabulary, texts)
    round_trips = pc.equal(decode_ids(vocabulary, ids), texts.cast(pa.binary()))
    return pa.StructArray.from_arrays([ids, round_trips], ["token_ids", "round_trips"])


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids, without special tokens. A null or empty text yields an empty array."""
    return batches.make_sliced_udf(
        partial(encode_texts, vocabulary), "array<int>", _SLICE_BYTES
    )(fill_null(text, ""))


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode ``ids`` to bytes. A null array is treated as empty; a null or unknown id makes the result null."""
    return batches.make_sliced_udf(partial(decode_ids, vocabulary), "binary")(
        fill_null_array(ids)
    )


def encode_with_round_trip_check(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Return ``token_ids`` as in ``encode``, plus a ``round_trips`` flag from decoding them in the same task."""
    schema = "token_ids array<int>, round_trips boolean"
    return batches.make_sliced_udf(
        partial(_encode_and_decode, vocabulary), schema, _SLICE_BYTES
    )(fill_null(text, ""))


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column by encoding ``text``, without a shuffle. An empty input returns no rows."""
    return documents.withColumn("token_ids", encode("text", vocabulary))
