"""Pretrained tokenizers, loaded through their native libraries and as callweave encoders."""

from functools import cache
from pathlib import Path

import sentencepiece
import tokenizers

from callweave.llm import encoders, queries


def get_byte_level_file() -> Path:
    return queries.get_tokenizer_path(queries.BYTE_LEVEL_FILE)


@cache
def byte_level(plain_specials: bool = False) -> encoders.Encoder:
    return encoders.ByteLevelEncoder(get_byte_level_file(), plain_specials)


@cache
def sentence_piece() -> encoders.Encoder:
    return encoders.SentencePieceEncoder(
        queries.get_tokenizer_path(queries.SENTENCEPIECE_FILE)
    )


@cache
def byte_level_model(plain_specials: bool) -> tokenizers.Tokenizer:
    model = tokenizers.Tokenizer.from_file(str(get_byte_level_file()))
    model.encode_special_tokens = plain_specials
    return model


@cache
def piece_model() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(queries.get_tokenizer_path(queries.SENTENCEPIECE_FILE))
    )


def encode_byte_level(text: str | None, plain_specials: bool = False) -> list[int]:
    return (
        byte_level_model(plain_specials)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
