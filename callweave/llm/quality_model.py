"""Document quality scoring using logistic regression on hashed word n-grams."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from callweave.llm import batches, features, linear
from callweave.llm.frames import working_space

# A word shape collapses each run of uppercase letters, other letters or digits to one symbol: "Wow!!" becomes "Aa!!".
_WORD_SHAPE_REPLACEMENTS = {
    r"\p{Lu}+": "A",
    r"[\p{Ll}\p{Lo}\p{M}]+": "a",
    r"\p{N}+": "0",
}


def word_grams(texts: pa.Array, longest: int = 2) -> Iterator[features.SparseVector]:
    """Yield each text's features: lowercased word n-grams, word shape n-grams, length and lexical diversity.

    Word shapes help the model generalize to words and languages absent from the training data.
    """
    words = batches.Words.of(texts)
    shapes = words.distinct
    for pattern, replacement in _WORD_SHAPE_REPLACEMENTS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    vocab_hashes = [
        batches.hash_strings(pc.utf8_lower(words.distinct)),
        ~batches.hash_strings(shapes),
    ]
    for word_ids in words.per_text():
        ngram_hashes = (
            batches.hash_ngrams(hashes[word_ids], n)
            for hashes in vocab_hashes
            for n in range(1, longest + 1)
        )
        ngram_features = list(map(features.unit_counts, ngram_hashes))
        diversity = math.log1p(len(ngram_features[0][0])) / math.log(len(word_ids) + 2)
        indicators = features.build_indicator_features(
            "bias",
            f"length {np.log2(len(word_ids) + 1):.0f}",
            f"variety {diversity:.1f}",
        )
        yield features.sum_sparse_vectors(*ngram_features, indicators)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    training: linear.TrainingConfig = linear.TrainingConfig(),
    longest_gram: int = 2,
) -> linear.LinearModel:
    """Train a quality classifier from ``labels``, which has ``doc_id`` and ``label`` (1 for good quality).

    See ``linear.sample_labelled_documents`` for how labels are handled.
    """
    with working_space(documents.sparkSession):
        examples = linear.sample_labelled_documents(documents, labels, training)
        return linear.train(
            examples, partial(word_grams, longest=longest_gram), training
        )


def score_quality(documents: DataFrame, model: linear.LinearModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, computed on each document's full ``text`` without a shuffle.

    Identical texts get identical scores, and null text is scored as an empty string. Empty input produces empty output.
    """
    return documents.withColumn("score", model.score("text"))
