"""Logistic regression on hashed text features, trained by follow-the-regularized-leader (FTRL-Proximal).

Examples are hash-partitioned into shards of bounded size. In each epoch, every shard runs one pass of
online updates from the shared state, and Spark averages each feature's state over the shards that saw it.
Only the state is collected to the driver, and its size is bounded by the number of hashed features. Shard
assignment and example order are hash-based, so the model does not depend on the cluster or on task retries.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions.columns import ColumnOrName
from callweave.llm import batches
from callweave.llm.features import FEATURE_BITS, Featurizer
from callweave.sources.folders import materialize

# Limits the size of the broadcast IDs and labels, which take 16 bytes per example.
MAX_EXAMPLES = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled rows are sampled by a hash of their ID."""

    max_examples: int = 20_000
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.0
    shard_examples: int = 2_000
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.max_examples <= MAX_EXAMPLES:
            raise ValueError(f"max_examples must be between 1 and {MAX_EXAMPLES}.")


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _to_dense(indexes: np.ndarray, values: np.ndarray) -> np.ndarray:
    dense = np.zeros(2**FEATURE_BITS, np.float32)
    dense[indexes] = values
    return dense


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A sparse linear model: a text featurizer and the non-zero ``weights`` at their feature ``indexes``."""

    featurize: Featurizer
    indexes: np.ndarray
    weights: np.ndarray

    @cached_property
    def _all_weights(self) -> np.ndarray:
        return _to_dense(self.indexes, self.weights)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        weights = self._all_weights
        margins = [
            (weights[indexes] * values).sum(dtype=np.float64)
            for indexes, values in self.featurize(texts)
        ]
        return pa.array(_sigmoid(np.array(margins)))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1 based only on the full text. Null text is scored as empty."""
        return batches.make_sliced_udf(self.score_texts, "double")(text)


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, ignoring null IDs and labels that are null or outside [0, 1]."""
    valid_df = (
        labels.select("doc_id", F.col("label").cast("double"))
        .dropna()
        .where("label between 0 and 1")
    )
    return valid_df.groupBy("doc_id").agg(F.avg("label").alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample training examples (``doc_id``, ``label``, ``text``) using the labels from ``get_valid_labels``.

    If an ID has several texts, the lexicographically smallest is used.
    """
    sampled_labels = (
        get_valid_labels(labels)
        .orderBy(F.xxhash64("doc_id", F.lit(config.seed)))
        .limit(config.max_examples)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(materialize(sampled_labels)), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _compute_ftrl_weights(
    config: TrainingConfig, linear_terms: np.ndarray, grad_sq_sums: np.ndarray
) -> np.ndarray:
    """Compute the weights that minimize the cumulative regularized loss, given the FTRL accumulators (z and n)."""
    soft_thresholded = linear_terms - np.clip(linear_terms, -config.l1, config.l1)
    return -soft_thresholded / (
        (config.smoothing + np.sqrt(grad_sq_sums)) / config.learning_rate + config.l2
    )


def _train_shard(config: TrainingConfig, state: pa.Table, shard: pa.Table) -> pa.Table:
    """Run one FTRL pass over the shard in ``turn`` order and return the updated state of its features.

    A new feature is added to the state only if its weight is non-zero, which excludes most rare n-grams.
    """
    pa.default_memory_pool().release_unused()
    linear_terms, grad_sq_sums = (
        _to_dense(state["index"].to_numpy(), state[name].to_numpy())
        for name in ("pull", "squares")
    )
    seen = np.zeros(len(linear_terms), bool)
    shard = shard.sort_by("turn")
    for label, arrow_indexes, arrow_values in zip(
        shard["label"].to_pylist(), shard["indexes"], shard["values"], strict=True
    ):
        indexes = arrow_indexes.values.to_numpy()
        values = arrow_values.values.to_numpy()
        old_sq_sums = grad_sq_sums[indexes]
        weights = _compute_ftrl_weights(config, linear_terms[indexes], old_sq_sums)
        gradient = (
            float(_sigmoid((weights * values).sum(dtype=np.float64)) - label) * values
        )
        new_sq_sums = old_sq_sums + gradient * gradient
        linear_terms[indexes] += (
            gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
            / config.learning_rate
            * weights
        )
        grad_sq_sums[indexes], seen[indexes] = new_sq_sums, True
    is_tracked = np.abs(linear_terms) > config.l1
    is_tracked[state["index"].to_numpy()] = True
    indexes = np.flatnonzero(seen & is_tracked).astype(np.int32)
    return pa.table(
        {
            "index": indexes,
            "pull": linear_terms[indexes],
            "squares": grad_sq_sums[indexes],
        }
    )


def _featurize_batch(featurize: Featurizer, texts: pa.Array) -> pa.Array:
    indexes, values = zip(*featurize(texts), strict=True)
    return pa.StructArray.from_arrays(
        [pa.array(indexes), pa.array(values)], ["indexes", "values"]
    )


def _train_epoch(
    examples: DataFrame,
    n_shards: int,
    config: TrainingConfig,
    state: pa.Table,
    epoch: int,
) -> pa.Table:
    """Train each shard for one pass from ``state`` and return the state averaged per feature."""
    sort_key = F.xxhash64("doc_id", F.lit(config.seed), F.lit(epoch))
    return (
        examples.withColumns(
            {"turn": sort_key, "shard": F.pmod(sort_key, F.lit(n_shards))}
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(config, state, shard),
            "index int, pull float, squares float",
        )
        .groupBy("index")
        .agg(*(F.avg(name).cast("float").alias(name) for name in ("pull", "squares")))
        .toArrow()
    )


def train(
    examples: DataFrame,
    featurize: Featurizer,
    config: TrainingConfig = TrainingConfig(),
) -> LinearModel:
    """Fit a model to the output of ``sample_labelled_documents``.

    Labels may be probabilities. With no examples, all scores are 0.5.
    """
    featurize_udf = batches.make_sliced_udf(
        partial(_featurize_batch, featurize), "indexes array<int>, values array<float>"
    )
    features_df = materialize(
        examples.withColumn("vector", featurize_udf("text")).select(
            "doc_id", "label", "vector.*"
        )
    )
    n_shards = max(-(-features_df.count() // config.shard_examples), 1)
    state = pa.schema(
        {"index": pa.int32(), "pull": pa.float32(), "squares": pa.float32()}
    ).empty_table()
    for epoch in range(config.epochs):
        state = _train_epoch(features_df, n_shards, config, state, epoch)
    weights = _compute_ftrl_weights(
        config, state["pull"].to_numpy(), state["squares"].to_numpy()
    )
    return LinearModel(
        featurize, state["index"].to_numpy()[weights != 0], weights[weights != 0]
    )
