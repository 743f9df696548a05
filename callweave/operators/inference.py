"""Model inference from Spark tasks.

Spark builds and deduplicates the requests and joins the responses back; tasks only send the requests.
Model calls are slow and expensive, so they are distributed across all cores regardless of input
size, and each is keyed by a hash so that its response can be cached.
"""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import vectors
from callweave.functions.columns import ColumnOrName, collect_in_order, to_column
from callweave.models import EmbeddingModel, LanguageModel
from callweave.operators.scaling import join_skewed_aggregate
from callweave.sources.folders import materialize

CALLS_PER_TASK = 50_000
CHAINS_PER_TASK = 10_000

REPLY_SCHEMA = "prompt_hash string, reply string, error string, prompt_tokens bigint, completion_tokens bigint"
VECTOR_SCHEMA = "text_hash string, embedding array<float>"


def prompt(task: str, instructions: Column | str, request: ColumnOrName) -> Column:
    """Build a prompt struct. A null ``request`` gives a null prompt, which is never sent to the model."""
    prompt_struct = F.struct(
        F.lit(task).alias("task"),
        F.lit(instructions).alias("instructions"),
        to_column(request).alias("request"),
    )
    return F.when(F.isnotnull(request), prompt_struct)


def prompt_hash(model: LanguageModel, prompt_col: ColumnOrName) -> Column:
    """Return the cache key for a model's response to a prompt."""
    return F.sha2(F.concat(F.lit(f"{model.name}\n"), F.to_json(prompt_col)), 256)


def text_hash(model: EmbeddingModel, text_col: ColumnOrName) -> Column:
    """Return the cache key for a model's embedding of a text."""
    return F.sha2(F.concat(F.lit(f"{model.name}\n"), text_col), 256)


def _iter_pending_rounds(
    requests: DataFrame, key: str, cache: DataFrame, per_task: int
) -> Iterator[DataFrame]:
    """Yield all distinct uncached ``requests`` in waves of one bounded-size task per core.

    Saving each wave before starting the next limits the paid calls repeated after an executor or job failure.
    Pending requests are computed once and partitioned by wave, so each wave reads only its own partition.
    """
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    pending = materialize(requests.distinct().join(cache, key, "left_anti"))
    num_waves = math.ceil(pending.count() / (parallelism * per_task))
    partitioned = pending.withColumn("wave", F.pmod(F.xxhash64(key), F.lit(num_waves)))
    partitioned = (
        materialize(partitioned.hint("rebalance", "wave"), "wave")
        if num_waves > 1
        else partitioned
    )
    for wave in range(num_waves):
        yield partitioned.where(F.col("wave") == wave).drop("wave").repartition(
            parallelism, key
        )


def _call_model(model: LanguageModel, row: dict) -> list[dict]:
    try:
        reply = model(row["task"], row["instructions"], row["request"])
        token_counts = {
            "prompt_tokens": reply.prompt_tokens,
            "completion_tokens": reply.completion_tokens,
        }
        return [
            {
                "prompt_hash": row["prompt_hash"],
                "reply": reply.text or "",
                **token_counts,
            }
        ]
    except Exception as error:
        # A model client exception affects only this request and must not fail the job.
        return [
            {
                "prompt_hash": row["prompt_hash"],
                "error": f"{type(error).__name__}: {error}",
            }
        ]


def _infer_batches(
    model: LanguageModel,
    replies_to: Callable[[LanguageModel, dict], list[dict]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    string_cols = ("prompt_hash", "reply", "error")
    count_cols = ("prompt_tokens", "completion_tokens")
    schema = pa.schema(
        dict.fromkeys(string_cols, pa.string()) | dict.fromkeys(count_cols, pa.int64())
    )
    with ThreadPoolExecutor(model.concurrency) as pool:
        map_fn = pool.map if model.concurrency > 1 else map
        for batch in batches:
            replies = chain.from_iterable(
                map_fn(partial(replies_to, model), batch.to_pylist())
            )
            yield pa.RecordBatch.from_pylist(list(replies), schema)


def run_inference(
    prompts: DataFrame,
    model: LanguageModel,
    cache: DataFrame,
    per_task: int = CALLS_PER_TASK,
) -> Iterator[DataFrame]:
    """Yield, in waves, the reply or ``error`` for each distinct ``prompt`` with no successful cached reply."""
    requests = prompts.where("prompt is not null").select(
        prompt_hash(model, "prompt").alias("prompt_hash"), "prompt.*"
    )
    for wave in _iter_pending_rounds(
        requests, "prompt_hash", cache.where("error is null"), per_task
    ):
        yield wave.mapInArrow(partial(_infer_batches, model, _call_model), REPLY_SCHEMA)


def build_prompt_chains(
    df: DataFrame,
    prompt_col: Column,
    model: LanguageModel,
    chain_keys: list[str],
    order_by: str,
) -> DataFrame:
    """Add a ``link`` column that places each prompt in a chain, where each request depends on the previous reply.

    A link's ``prompt_hash`` covers all prompts up to and including its own, so it is known before inference runs.
    """
    cumulative_window = (
        Window.partitionBy(*chain_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    base_hash = prompt_hash(model, prompt_col)
    position = F.col("link")
    positional_hash = F.sha2(F.concat(position.cast("string"), base_hash), 256)
    hash_sums = (
        F.sum(
            F.conv(F.substring(positional_hash, start, 16), 16, 10).cast(
                "decimal(20,0)"
            )
        ).over(cumulative_window)
        for start in (1, 17, 33)
    )
    cache_key = F.when(position == 1, base_hash).otherwise(
        F.sha2(F.concat_ws(" ", *hash_sums), 256)
    )
    link = F.struct(
        cache_key.alias("prompt_hash"),
        prompt_col.alias("prompt"),
        (position == 1).alias("is_first"),
    )
    return df.withColumn(
        "link", F.count(prompt_col).over(cumulative_window)
    ).withColumn("link", F.when(F.isnotnull(prompt_col), link))


def _call_model_for_chain(model: LanguageModel, row: dict) -> list[dict]:
    """Return replies for a chain's uncached links. An error propagates to later links without calling the model."""
    replies, last_reply = [], {}
    for link in row["links"]:
        if link["answer"]:
            last_reply = link["answer"]
            continue
        if last_reply.get("error"):
            last_reply = {
                "prompt_hash": link["prompt_hash"],
                "error": last_reply["error"],
            }
        else:
            request = (f"So far: {last_reply['reply']}\n" if last_reply else "") + link[
                "prompt"
            ]["request"]
            (last_reply,) = _call_model(
                model, link | link["prompt"] | {"request": request}
            )
        replies.append(last_reply)
    return replies


def run_chained_inference(
    df: DataFrame,
    model: LanguageModel,
    cache: DataFrame,
    chain_keys: list[str],
    order_by: str,
    per_task: int = CHAINS_PER_TASK,
) -> Iterator[DataFrame]:
    """Yield, in waves, the replies for uncached links produced by ``build_prompt_chains``.

    A task resumes each chain from its last cached answer, so any depth takes one pass. Chains are deduplicated.
    """
    links = with_answer(
        df.where("link is not null"), F.col("link.prompt_hash"), cache, "answer"
    )
    chains = links.groupBy(*chain_keys).agg(
        F.max_by("link.prompt_hash", order_by).alias("prompt_hash"),
        collect_in_order(
            F.struct("link.prompt_hash", "link.prompt", "answer"), order_by
        ).alias("links"),
    )
    for wave in _iter_pending_rounds(
        chains.drop(*chain_keys), "prompt_hash", cache, per_task
    ):
        yield wave.mapInArrow(
            partial(_infer_batches, model, _call_model_for_chain), REPLY_SCHEMA
        )


def with_answer(
    df: DataFrame, cache_key: Column, cache: DataFrame, output_col: str
) -> DataFrame:
    """Left-join the cached answer on ``cache_key`` as a struct of reply, error and token counts."""
    answers = cache.select(
        "prompt_hash", F.struct(*cache.drop("prompt_hash").columns).alias(output_col)
    )
    return join_skewed_aggregate(
        df.withColumn("prompt_hash", cache_key), answers, ["prompt_hash"], "left"
    ).drop("prompt_hash")


def _embed_batches(
    model: EmbeddingModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, model.batch_size):
            chunk = batch.slice(start, model.batch_size)
            embeddings = np.asarray(model(chunk["text"].to_pylist()), np.float32)
            if (
                embeddings.shape != (chunk.num_rows, model.dimension)
                or not np.isfinite(embeddings).all()
            ):
                raise ValueError(
                    f"{model.name} must return {model.dimension} finite values per text."
                )
            yield pa.record_batch(
                {
                    "text_hash": chunk["text_hash"],
                    "embedding": vectors.to_list_array(embeddings),
                }
            )


def embed(
    df: DataFrame,
    text_col: str,
    model: EmbeddingModel,
    cache: DataFrame,
    per_task: int = CALLS_PER_TASK,
) -> Iterator[DataFrame]:
    """Yield, in waves, the embedding for each distinct uncached value of ``text_col``."""
    requests = df.select(
        text_hash(model, text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    for wave in _iter_pending_rounds(requests, "text_hash", cache, per_task):
        yield wave.mapInArrow(partial(_embed_batches, model), VECTOR_SCHEMA)


def with_embedding(
    df: DataFrame, text_col: str, model: EmbeddingModel, cache: DataFrame
) -> DataFrame:
    """Add the cached ``embedding`` of ``text_col``, along with the model name and dimension."""
    return (
        df.drop("embedding")
        .withColumns(
            {
                "text_hash": text_hash(model, text_col),
                "embedding_model": F.lit(model.name),
                "dimension": F.lit(model.dimension),
            }
        )
        .join(cache, "text_hash", "left")
        .drop("text_hash")
    )
