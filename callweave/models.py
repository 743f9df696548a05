"""Model interfaces used by jobs, and deterministic stubs that work offline.

A model is any picklable object with the attributes below; it is called on the executors. The
stubs exercise the pipeline and return plausible output, but are no indication of model quality.
"""

import hashlib
import json
import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np

SUMMARY = "summary"
REVIEW = "review"
EXTRACTION = "extraction"


class Reply(NamedTuple):
    """A language model's response text and token usage."""

    text: str
    prompt_tokens: int = 0
    completion_tokens: int = 0


class LanguageModel(Protocol):
    """Generates a reply to one request. ``task`` is ``summary``, ``review`` or ``extraction``.

    Saved replies are keyed by ``name``, so it must change whenever the model does. Each Spark task
    keeps up to ``concurrency`` requests in flight.
    """

    name: str
    concurrency: int

    def __call__(self, task: str, instructions: str, request: str) -> Reply: ...


class EmbeddingModel(Protocol):
    """Embeds up to ``batch_size`` texts as a matrix of shape ``(len(texts), dimension)``."""

    name: str
    dimension: int
    batch_size: int

    def __call__(self, texts: Sequence[str]) -> np.ndarray: ...


class KeywordModel:
    """A stub language model based on simple keyword heuristics."""

    name = "keyword-stand-in"
    concurrency = 1

    def __call__(self, task: str, instructions: str, request: str) -> Reply:
        if task == SUMMARY:
            lines = request.split("\n")
            return Reply(
                f'{len(lines)} lines, from "{lines[0][:80]}" to "{lines[-1][:80]}".'
            )
        utterances = re.findall(r"(?m)^(?:\[-?[\d.]+s\] )?user: (.*\S.*)", request)
        return Reply(
            json.dumps(
                self._grade(utterances)
                if task == REVIEW
                else self._extract(instructions, utterances)
            )
        )

    @staticmethod
    def _mood(utterances: list[str]) -> int:
        words = re.findall(r"\w+", " ".join(utterances).lower())
        return sum(
            (word in ("yes", "okay", "thanks")) - (word in ("no", "not", "stop"))
            for word in words
        )

    def _grade(self, utterances: list[str]) -> dict:
        sentiment = self._mood(utterances)
        flags = {
            "DEAD_AIR": not utterances,
            "USER_FRUSTRATED": sentiment < 0,
            "USER_REPEATING": len(set(utterances)) < len(utterances),
        }
        tags = [{"tag": tag} for tag, present in flags.items() if present]
        return {
            "tags": tags,
            "call_quality_score": (10 if sentiment > 0 else 8) - 2 * len(tags),
            "summary": f"The caller spoke {len(utterances)} times.",
            "overall_sentiment": (
                "positive"
                if sentiment > 0
                else "negative" if sentiment < 0 else "neutral"
            ),
        }

    def _extract(self, instructions: str, utterances: list[str]) -> dict:
        numeric_tokens = re.findall(r"\b[0-9]{1,15}\b", " ".join(utterances))
        values_by_type = {
            "string": max(utterances, key=len, default=None),
            "number": int(numeric_tokens[-1]) if numeric_tokens else None,
            "boolean": self._mood(utterances) > 0 if utterances else None,
        }
        requested_fields = re.findall(
            r"(?m)^- (.+?) \((string|number|boolean)\)", instructions
        )
        return {
            name: values_by_type[value_type] for name, value_type in requested_fields
        }


class HashingEmbedder:
    """A stub embedding model that uses feature hashing, so texts that share words have similar vectors."""

    name = "hashing-stand-in-64"
    dimension = 64
    batch_size = 1024

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        # A small offset from the full-text hash distinguishes texts that differ only in word order, case or whitespace.
        digests = b"".join(
            hashlib.shake_128(text.encode()).digest(self.dimension) for text in texts
        )
        vectors = (
            np.frombuffer(digests, np.uint8).reshape(-1, self.dimension) - 127.5
        ) / 4096
        hashes = [
            list(map(zlib.crc32, text.lower().encode().split())) for text in texts
        ]
        row_indices = np.repeat(
            np.arange(len(texts)), [len(word_hashes) for word_hashes in hashes]
        )
        flat_hashes = np.fromiter(
            (word_hash for word_hashes in hashes for word_hash in word_hashes),
            np.int64,
            len(row_indices),
        )
        np.add.at(
            vectors,
            (row_indices, flat_hashes % self.dimension),
            1.0 - 2.0 * (flat_hashes >> 31),
        )
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
