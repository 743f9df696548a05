"""Tests that word-by-word encoding produces the same token IDs as the reference libraries do on full texts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callweave.llm import batches, encoders
from tests.llm import published
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\x00'▁",
    *map(chr, (0x2003, 0x2028, 0x3000)),
    "  ",
    "'s",
]
TEXT_FRAGMENTS += [
    "a",
    "the",
    "é",
    "è",
    "à",
    "Ж",
    "語",
    "😀",
    "7",
    "2024",
    ".",
    "?!",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=8,
)


def encode_to_ids(encoder, texts):
    tokens = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [
        tokens.ids[start:end].tolist()
        for start, end in zip(tokens.bounds, tokens.bounds[1:], strict=False)
    ]


@pytest.mark.parametrize("plain_specials", [False, True])
@settings(max_examples=300, deadline=None)
@given(TEXTS_STRATEGY)
def test_byte_level_ids_match_reference_library(plain_specials, texts):
    expected = [published.encode_byte_level(text, plain_specials) for text in texts]
    assert encode_to_ids(published.byte_level(plain_specials), texts) == expected


@settings(max_examples=300, deadline=None)
@given(TEXTS_STRATEGY)
def test_sentencepiece_ids_match_reference_library(texts):
    prefixed_texts = [text and f" {text}" for text in texts]
    assert encode_to_ids(
        published.sentence_piece(), prefixed_texts
    ) == published.piece_model().encode(texts)


def test_word_cache_is_bounded_and_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_WORDS", 50)
    encoder = encoders.ByteLevelEncoder(published.get_byte_level_file())
    generator = TextGenerator(0)
    for texts in (
        [generator.prose(3000)],
        [text or "" for text in EDGE_CASE_TEXTS],
        [generator.prose() for _ in range(9)],
    ):
        assert encode_to_ids(encoder, texts) == [
            published.encode_byte_level(text) for text in texts
        ]
    assert len(encoder._words) == 50


def test_rejects_tokenizer_that_modifies_bytes():
    lowercasing_encoder = encoders.ByteLevelEncoder(
        published.get_byte_level_file().with_name("word_bpe_49k.json")
    )
    with pytest.raises(ValueError, match="every byte"):
        encode_to_ids(lowercasing_encoder, ["Two words"])


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_text_blocks_are_independent_of_batch_size(batch_rows):
    table = pa.table(
        {"text": ["x" * size for size in (0, 0, 200, 1000, 10, 10, 10, 100, 0)]}
    )
    blocks = batches.iter_text_blocks(iter(table.to_batches(batch_rows)), 300)
    assert [len(block) for block in blocks] == [3, 1, 4, 1]
