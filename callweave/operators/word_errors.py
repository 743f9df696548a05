"""Word-level edit distance between transcriptions of the same audio."""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions.columns import fill_null
from callweave.operators.scaling import with_computed
from callweave.sources.folders import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def edit_distance(source: Sequence[str], target: Sequence[str]) -> int:
    """Compute the Levenshtein distance between two sequences using Myers' bit-vector algorithm.

    Each column of the dynamic programming matrix is encoded as bit vectors of its positive and negative vertical
    deltas (``v_pos`` and ``v_neg``), which keeps this fast even for hours of speech.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(source):
        match_masks[word] |= 1 << position
    full_mask = v_pos = (1 << len(source)) - 1
    v_neg = 0
    for word in target:
        diag_zero = match_masks.get(word, 0) | v_neg
        diag_zero |= ((diag_zero & v_pos) + v_pos) ^ v_pos
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = diag_zero & h_pos & full_mask
    return len(target) + v_pos.bit_count() - v_neg.bit_count()


def _batch_edit_distances(ones: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(ones, others, strict=True)
    return pa.array(
        [edit_distance(source.as_py(), target.as_py()) for source, target in pairs],
        pa.int64(),
    )


def compute_pairwise_word_edits(transcriptions: DataFrame) -> DataFrame:
    """Compute ``word_edits`` and its ratio to the longer word count for each pair of transcriptions of an audio file.

    The self-join uses only keys, and the words are then joined by file key, to avoid skew from audio files with
    many transcriptions.
    """
    words = F.regexp_extract_all(F.lower("transcript"), F.lit(_WORD_PATTERN), 0).alias(
        "heard"
    )
    tokenized = materialize(
        transcriptions.where("audio_file != ''").select(
            "file_key", "audio_file", "provider", words
        )
    )

    def select_with_suffix(suffix: str, *names: str) -> DataFrame:
        return tokenized.select(
            "audio_file",
            *(F.col(name).alias(f"{name}_{suffix}") for name in ("file_key", *names)),
        )

    pairs = (
        select_with_suffix("a")
        .join(select_with_suffix("b"), "audio_file")
        .where("file_key_a < file_key_b")
    )
    for suffix in "ab":
        pairs = pairs.join(
            select_with_suffix(suffix, "provider", "heard").drop("audio_file"),
            f"file_key_{suffix}",
        )
    word_counts = {
        f"words_{suffix}": F.size(f"heard_{suffix}").cast("bigint") for suffix in "ab"
    }
    edits = F.arrow_udf(_batch_edit_distances, "bigint")("heard_a", "heard_b")
    edit_rate = fill_null(
        F.try_divide("word_edits", F.greatest(*word_counts)), 0.0
    ).alias("disagreement")
    return with_computed(pairs, word_edits=edits, **word_counts).select(
        "file_key_a",
        "file_key_b",
        "audio_file",
        "provider_a",
        "provider_b",
        *word_counts,
        "word_edits",
        edit_rate,
    )
