"""Jobs that use a language model to summarize calls, grade them and extract variables.

Each accepts a ``model`` parameter that defaults to an offline stub. Replies are cached in ``model_replies``
before further processing, so a restarted job only sends prompts that have no successful reply yet.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import views
from callweave.functions import strings
from callweave.functions.times import TimestampLike
from callweave.models import KeywordModel, LanguageModel
from callweave.operators import (
    annotations,
    chats,
    conversations,
    extraction,
    inference,
    metrics,
    reviews,
)
from callweave.operators.scaling import join_skewed_aggregate, top_per_group
from callweave.sources import results
from callweave.sources.folders import materialize
from callweave.sources.tables import (
    DEFINITIONS,
    EVENTS,
    TOOLS,
    WORKFLOWS,
    AppendOnlyTable,
    SnapshotTable,
    Table,
)
from callweave.sources.warehouse import RecentCallsWarehouse, Warehouse

__all__ = [
    "extract_call_variables",
    "parse_model_replies",
    "qa_eligibility",
    "qa_tag_rollup",
    "review_calls",
    "review_stored_conversations",
    "summarize_nodes",
    "summarize_prior_conversation",
]

DEFAULT_MODEL = KeywordModel()

MODEL_REPLIES = AppendOnlyTable(
    "model_replies",
    ("prompt_hash", "attempt"),
    f"{inference.REPLY_SCHEMA}, attempt string",
)
PRIOR_SUMMARIES = SnapshotTable(
    "prior_conversation_summaries",
    ("run_id", "position"),
    "run_id bigint, position int, node_id string, previous_transcript string, summary string, error string",
)
REVIEW_DECISIONS = Table(
    "review_decisions",
    ("run_id", "qa_node_id"),
    """run_id bigint, qa_node_id string, skip_reason string, sample_rate int, sampled boolean, is_reviewed boolean,
    definition_id bigint, created_at timestamp""",
)
CALL_REVIEWS = Table(
    "call_reviews",
    ("run_id", "qa_node_id", "position"),
    """run_id bigint, qa_node_id string, position int, node_id string, transcript string, sampled boolean,
    tags array<string>, score double, summary string, sentiment string, error string,
    summary_error string, node_name string, prompt_tokens bigint, completion_tokens bigint""",
)
STORED_DECISIONS = replace(REVIEW_DECISIONS, name="stored_review_decisions")
STORED_REVIEWS = replace(CALL_REVIEWS, name="stored_conversation_reviews")


@dataclass(frozen=True)
class ReviewKind:
    """Configuration for a review type: its segment reader, output tables and the processor billed for usage."""

    segments: Callable[[Warehouse, DataFrame], DataFrame]
    decisions: Table
    grades: Table
    verdicts: Table
    processor: str


def _read_live_segments(warehouse: Warehouse, due: DataFrame) -> DataFrame:
    return metrics.build_segment_transcripts(
        warehouse.read(EVENTS).join(due, "run_id", "left_semi")
    )


def _read_stored_segments(warehouse: Warehouse, due: DataFrame) -> DataFrame:
    due_runs = warehouse.spread(views.updated_runs).join(due, "run_id", "left_semi")
    return metrics.build_stored_segment_transcripts(chats.stored_events(due_runs))


LIVE_CALLS = ReviewKind(
    _read_live_segments,
    REVIEW_DECISIONS,
    CALL_REVIEWS,
    results.RUN_REVIEWS,
    "CallReview",
)
STORED_CONVERSATIONS = ReviewKind(
    _read_stored_segments,
    STORED_DECISIONS,
    STORED_REVIEWS,
    results.STORED_RUN_REVIEWS,
    "StoredReview",
)


def _load_node_descriptions(warehouse: Warehouse, definitions: DataFrame) -> DataFrame:
    if not warehouse.exists(TOOLS):
        return reviews.build_node_descriptions(definitions)
    tools = reviews.describe_node_tools(
        definitions, warehouse.read(WORKFLOWS), warehouse.read(TOOLS)
    )
    return reviews.build_node_descriptions(definitions, tools)


def _with_model_answers(
    warehouse: Warehouse,
    model: LanguageModel,
    df: DataFrame,
    call_keys: list[str] | None = None,
    **prompts: Column,
) -> DataFrame:
    """Add a model answer column to ``df`` for each of the named ``prompts``, sending only uncached prompts.

    If the rows are segments, pass the columns that identify a call as ``call_keys`` to also add ``of_prior``,
    a summary of the conversation before each segment.
    """
    attempt_id = F.lit(uuid.uuid4().hex)

    def save_replies(reply_batches: Iterator[DataFrame]) -> None:
        for replies in reply_batches:
            warehouse.append(MODEL_REPLIES, replies.withColumn("attempt", attempt_id))

    df = materialize(
        inference.build_prompt_chains(
            df, reviews.prior_summary_prompt(), model, call_keys, "position"
        )
        if call_keys
        else df
    )
    # Many calls start the same way, so the first prompt of each chain is deduplicated and sent with the regular prompts.
    initial_prompts = (
        [F.when(F.col("link.is_first"), F.col("link.prompt"))] if call_keys else []
    )
    prompts_df = df.select(
        F.explode(F.array(*prompts.values(), *initial_prompts)).alias("prompt")
    )
    save_replies(
        inference.run_inference(prompts_df, model, warehouse.read(MODEL_REPLIES))
    )
    prompt_hashes = {
        name: inference.prompt_hash(model, prompt) for name, prompt in prompts.items()
    }

    def load_replies() -> DataFrame:
        # Ignore earlier failures, which were retried, and deduplicate, as concurrent jobs may have saved the same reply.
        cached_replies = warehouse.read(MODEL_REPLIES).where(
            F.isnull("error") | (F.col("attempt") == attempt_id)
        )
        return top_per_group(
            cached_replies, ["prompt_hash"], ["error", "attempt", "reply"], 1, "place"
        ).drop("attempt", "place")

    if call_keys:
        save_replies(
            inference.run_chained_inference(
                df, model, load_replies(), call_keys, "position"
            )
        )
        prompt_hashes["of_prior"] = F.col("link.prompt_hash")
    for name, prompt_hash in prompt_hashes.items():
        df = inference.with_answer(df, prompt_hash, load_replies(), name)
    return df


def review(
    warehouse: Warehouse, model: LanguageModel, seed: int, kind: ReviewKind = LIVE_CALLS
) -> DataFrame:
    """Grade eligible, unreviewed runs, upsert the run-level results and return the graded segments."""
    runs = warehouse.spread(views.reviewed_runs)
    definitions = warehouse.spread(views.definitions)
    review_nodes = materialize(reviews.extract_review_nodes(definitions))
    unreviewed = warehouse.upsert(
        kind.decisions, reviews.evaluate_eligibility(runs, review_nodes, seed)
    ).where("not is_reviewed")
    eligible = unreviewed.where("skip_reason is null")
    transcripts = kind.segments(warehouse, eligible).join(eligible, "run_id")
    segments = join_skewed_aggregate(
        transcripts,
        _load_node_descriptions(warehouse, definitions),
        ["definition_id", "node_id"],
        "left",
    )
    sampled_columns = {
        name: F.when(F.col("sampled"), F.col(name))
        for name in ("request", "previous_transcript")
    }
    segments = segments.withColumns(sampled_columns)
    summarized = _with_model_answers(
        warehouse,
        model,
        segments,
        ["run_id", "qa_node_id"],
        of_node=reviews.node_summary_prompt(),
    )
    answers = _with_model_answers(
        warehouse,
        model,
        reviews.build_review_prompts(summarized, review_nodes),
        answer=F.col("prompt"),
    )
    grades = warehouse.upsert(kind.grades, reviews.grades(answers))
    existing_reviews = warehouse.read(kind.verdicts)
    warehouse.upsert(
        kind.verdicts,
        reviews.merge_reviews(
            existing_reviews, unreviewed, grades, model.name, kind.processor
        ),
    )
    return grades.drop(
        "summary_error", "node_name", "prompt_tokens", "completion_tokens"
    )


def qa_eligibility(
    spark: SparkSession, source: str, target: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Determine which calls are eligible for review, to avoid model costs on hang-ups and voicemail.

    Returns one row per finished call and review node, with its ``skip_reason`` or whether it is
    ``sampled``.
    """
    warehouse = Warehouse(spark, source, target)
    review_nodes = reviews.extract_review_nodes(warehouse.spread(views.definitions))
    decisions = reviews.evaluate_eligibility(
        warehouse.spread(views.reviewed_runs), review_nodes, seed
    )
    return decisions.select(
        "run_id", "qa_node_id", "skip_reason", "sample_rate", "sampled"
    )


def review_calls(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: LanguageModel = DEFAULT_MODEL,
    seed: int = 0,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Grade each segment of the selected calls with a model, skipping calls that are already reviewed.

    The review node's prompt is rendered with the segment's transcript and metrics, plus summaries of the
    node's purpose and the prior conversation. Results and their tags are merged into the runs'
    annotations. A failed model request sets ``error`` on the row instead of failing the job. If a segment
    is graded without a summary, this is recorded in ``call_reviews.summary_error``.
    """
    return review(RecentCallsWarehouse(spark, source, target, since), model, seed)


def review_stored_conversations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: LanguageModel = DEFAULT_MODEL,
    seed: int = 0,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Grade text chats and older calls that have no live events, using the same logic as ``review_calls``.

    Events are derived from the run's stored session or log. A chat is graded as a single segment.
    """
    return review(
        RecentCallsWarehouse(spark, source, target, since),
        model,
        seed,
        STORED_CONVERSATIONS,
    )


def summarize_nodes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: LanguageModel = DEFAULT_MODEL,
) -> DataFrame:
    """Summarize each node's purpose and store it in the reviewed agent's graph as context for reviews.

    If the source has a ``tools`` table, the prompt also describes the node's tools. Nodes whose request
    failed are returned with an empty summary and are not persisted, so the next job run retries them.
    """
    warehouse = Warehouse(spark, source, target)
    definitions = warehouse.spread(views.definitions)
    unsummarized = _load_node_descriptions(warehouse, definitions).where(
        "request is not null"
    )
    answers = _with_model_answers(
        warehouse, model, unsummarized, answer=reviews.node_summary_prompt()
    )
    answers = answers.withColumn("summary", strings.null_to_empty("answer.reply"))
    updated_definitions = reviews.with_node_summaries(
        definitions, answers.where("answer.error is null")
    )
    views.store_edits(
        warehouse, results.SUMMARIZED_GRAPHS, updated_definitions, DEFINITIONS
    )
    return answers.select("definition_id", "node_id", "request", "summary")


def summarize_prior_conversation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: LanguageModel = DEFAULT_MODEL,
) -> DataFrame:
    """Summarize the conversation before each call segment, so that segments can be graded independently.

    Summaries are incremental: each is built from the previous summary and the ``previous_transcript``, so each
    transcript is sent only once. A call's first segment has no prior conversation and is omitted. Writes
    ``prior_conversation_summaries``.
    """
    warehouse = Warehouse(spark, source, target)
    segments_with_history = metrics.build_segment_transcripts(
        warehouse.read(EVENTS)
    ).where("previous_transcript is not null")
    answers = _with_model_answers(
        warehouse, model, segments_with_history.drop("transcript"), ["run_id"]
    )
    summaries = answers.withColumns(
        {
            "summary": strings.null_to_empty("of_prior.reply"),
            "error": F.col("of_prior.error"),
        }
    )
    return warehouse.replace(PRIOR_SUMMARIES, summaries)


def extract_call_variables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: LanguageModel = DEFAULT_MODEL,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Use a model to backfill variables that an agent was configured to extract from a call but did not.

    Returns one row per call and variable with its value as JSON, and merges the values into the
    runs' gathered context.
    """
    warehouse = RecentCallsWarehouse(spark, source, target, since)
    runs = warehouse.spread(views.live_runs)
    prompts = extraction.build_extraction_prompts(
        runs,
        warehouse.spread(views.definitions),
        conversations.build_histories(warehouse.read(EVENTS)),
    )
    extracted_values = materialize(
        extraction.parse_extracted_values(
            _with_model_answers(warehouse, model, prompts, answer=F.col("prompt"))
        )
    )
    existing_variables = warehouse.read(results.RUN_VARIABLES)
    warehouse.upsert(
        results.RUN_VARIABLES,
        extraction.merge_extracted_values(existing_variables, extracted_values),
    )
    return extracted_values


def parse_model_replies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse grades from stored model replies that wrap their JSON in prose or code fences.

    ``method`` records how the JSON was extracted. Replies without any JSON are preserved under ``raw``.
    """
    return annotations.parse_replies(
        Warehouse(spark, source, target).spread(views.metered_runs)
    )


def qa_tag_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Collect the distinct tags across each reviewed call's segments, so that calls can be searched by issue."""
    return annotations.tag_rollup(
        Warehouse(spark, source, target).read(views.metered_runs)
    )
