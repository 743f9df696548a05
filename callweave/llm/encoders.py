"""Wrappers for pretrained tokenizers that cache token ids per word within a Python task.

Neither a ``tokenizers`` byte-level BPE nor a SentencePiece BPE with byte fallback produces a token that spans
a non-whitespace character and the following space. A text can therefore be split there into *words* that are
encoded independently. The tokenizer definition is serialized with the tasks, so executors do not need the file.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from callweave.llm import batches

ID_TYPE = np.dtype("<u4")
# Word cache capacity; about 20 MB including the token ids.
REMEMBERED_WORDS = 2**19

# Batch words, because the libraries' per-call overhead exceeds the cost of encoding one word.
_WORDS_PER_CALL = 256
_SPACE_MARKER = "▁"
# Characters classified as whitespace in at least one Unicode version.
_WHITE_SPACE = [
    *"\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0",
    *map(
        chr,
        (
            0x1680,
            0x180E,
            *range(0x2000, 0x200C),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    ),
]


@dataclass(frozen=True)
class Tokens:
    """The concatenated token ``ids`` of a batch of texts, with the text offsets in ``bounds``."""

    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def only(self, mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the texts selected by ``mask``. The other texts remain as empty entries."""
        return Tokens(
            self.ids[np.repeat(mask, self.counts)], batches.offsets(self.counts * mask)
        )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for *prefix, last_byte in map(str.encode, _WHITE_SPACE):
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


def _is_word_break(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each of ``positions`` holds a space preceded by a non-whitespace character."""
    prev_bytes = (
        content[np.maximum(positions - 2, 0)],
        content[np.maximum(positions - 1, 0)],
    )
    return (content[positions] == ord(" ")) & ~_build_whitespace_suffix_table()[
        prev_bytes
    ]


class Encoder(ABC):
    """Base class for tokenizers whose ``token_bytes``, looked up by id, concatenate back to the input text."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.token_lengths = pc.binary_length(self.token_bytes).to_numpy()
        self._words = self._word_ids = pa.array([], pa.large_binary())
        self._loaded = None

    @abstractmethod
    def _ask(self, texts: list[str]) -> list[list[int]]:
        """Encode each text with the underlying tokenizer library."""

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids. Adjacent words are encoded together if a word break separates them."""
        content, word_offsets = batches.get_bytes_and_offsets(words)
        starts = word_offsets[:-1]
        is_chunk_start = ~_is_word_break(content, starts) | (
            np.arange(len(words)) % _WORDS_PER_CALL == 0
        )
        chunks = batches.split_at_offsets(
            content, np.append(starts[is_chunk_start], len(content))
        )
        ids = np.fromiter(
            chain.from_iterable(self._ask(chunks.cast(pa.large_string()).to_pylist())),
            ID_TYPE,
        )
        token_offsets = batches.offsets(self.token_lengths[ids])
        first_tokens = np.searchsorted(token_offsets, word_offsets)
        if (
            token_offsets[-1] != len(content)
            or (token_offsets[first_tokens] != word_offsets).any()
        ):
            raise ValueError(
                "The tokenizer must keep every byte, and end a token at every word break."
            )
        return batches.split_at_offsets(ids, first_tokens)

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode each text in full. ``texts`` must not contain nulls."""
        content, text_offsets = batches.get_bytes_and_offsets(texts)
        spaces = np.flatnonzero(content == ord(" "))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            spaces[_is_word_break(content, spaces)]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        n_cached = len(self._words)

        dict_array = pa.concat_arrays(
            [self._words, batches.split_at_offsets(content, word_offsets)]
        ).dictionary_encode()
        new_ids = map(
            self._encode_words,
            batches.iter_slices(dict_array.dictionary[n_cached:], 2**17),
        )
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words, self._word_ids = (
            dict_array.dictionary[:REMEMBERED_WORDS],
            word_ids[:REMEMBERED_WORDS],
        )

        packed, id_offsets = batches.get_bytes_and_offsets(
            word_ids.take(dict_array.indices[n_cached:])
        )
        return Tokens(
            packed.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes keep their code point; the rest are numbered from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


class ByteLevelEncoder(Encoder):
    """A byte-level BPE loaded from a ``tokenizers`` JSON file. No special tokens are added.

    If ``plain_specials`` is set, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | Path, plain_specials: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._plain_specials = plain_specials
        config = json.loads(self._definition)
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        for token_text, token_id in config["model"]["vocab"].items():
            id_to_bytes.setdefault(
                token_id,
                bytes(char_to_byte.get(character, 0) for character in token_text),
            )
        super().__init__(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def _ask(self, texts: list[str]) -> list[list[int]]:
        if self._loaded is None:
            # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded = tokenizers.Tokenizer.from_str(self._definition)
        self._loaded.encode_special_tokens = self._plain_specials
        return [
            encoding.ids
            for encoding in self._loaded.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class SentencePieceEncoder(Encoder):
    """A SentencePiece BPE with byte fallback. Input texts must include the leading space the model would add."""

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=self._definition)
        pieces = [
            piece.replace(_SPACE_MARKER, " ")
            for piece in model.id_to_piece(list(range(len(model))))
        ]
        if any(re.search(r"[^ ] ", piece) for piece in pieces):
            raise ValueError("The model has pieces that span words.")
        self._space_id = model.piece_to_id(_SPACE_MARKER)
        super().__init__(
            [
                bytes.fromhex(piece[3:-1]) if model.is_byte(i) else piece.encode()
                for i, piece in enumerate(pieces)
            ]
        )

    def _ask(self, texts: list[str]) -> list[list[int]]:
        if self._loaded is None:
            self._loaded = sentencepiece.SentencePieceProcessor(
                model_proto=self._definition
            )
        return [self._loaded.encode(text[1:]) or [self._space_id] for text in texts]

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode each text in full, replacing space markers with spaces since the model cannot distinguish them."""
        return super().encode(pc.replace_substring(texts, _SPACE_MARKER, " "))
