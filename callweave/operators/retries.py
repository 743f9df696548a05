"""Plan call retries within a campaign, resolve retry lineage, and build follow-up campaigns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, times
from callweave.functions.columns import get_matching_labels
from callweave.operators.campaigns import with_metadata
from callweave.operators.dialling import ATTEMPT_KEYS, filter_unqueued_attempts
from callweave.operators.runs import with_fields
from callweave.operators.scaling import (
    join_skewed_aggregate,
    top_per_group,
    with_computed,
    with_new_ids,
)
from callweave.sources.folders import materialize

# Maps each retry reason to its call tag, in order of precedence.
REASON_TAGS = {
    "busy": "telephony_busy",
    "no_answer": "telephony_no-answer",
    "voicemail": "voicemail_detected",
}
DEFAULT_RETRY_REASONS = ("busy", "no_answer")
DEFAULT_MAX_RETRIES = 1
DEFAULT_DELAY_SECONDS = 120


def extract_retry_policies(campaigns: DataFrame) -> DataFrame:
    """Extract ``retried_reasons``, ``max_retries`` and ``delay_seconds`` for each campaign with retries enabled."""
    retry_flags = {
        reason: jsons.boolean(
            "config", f"retry_on_{reason}", reason in DEFAULT_RETRY_REASONS
        )
        for reason in REASON_TAGS
    }
    return (
        with_computed(campaigns, config=jsons.parse("retry_config"))
        .where(jsons.boolean("config", "enabled", True))
        .select(
            "campaign_id",
            get_matching_labels(retry_flags).alias("retried_reasons"),
            jsons.number("config", "max_retries", DEFAULT_MAX_RETRIES).alias(
                "max_retries"
            ),
            jsons.number("config", "retry_delay_seconds", DEFAULT_DELAY_SECONDS).alias(
                "delay_seconds"
            ),
        )
    )


def _latest_run_value(value: Column) -> Column:
    """Build an aggregate expression that returns ``value`` from the latest run in each group."""
    return F.max(F.struct("created_at", "run_id", value.alias("value")))["value"]


def find_missed_attempts(runs: DataFrame, as_of: times.TimestampLike) -> DataFrame:
    """Return the queue rows whose latest call did not reach the contact, with the ``reason``."""
    reason = F.coalesce(
        *(
            F.when(F.array_contains("call_tags", tag), name)
            for name, tag in REASON_TAGS.items()
        )
    )
    return (
        with_fields(runs.where("queued_run_id is not null"), "call_tags")
        .groupBy("queued_run_id")
        .agg(_latest_run_value(reason).alias("reason"))
        .where("reason is not null")
        .withColumn("missed_at", times.timestamp_literal(as_of))
    )


def plan_retries(
    missed_attempts: DataFrame,
    queue: DataFrame,
    campaigns: DataFrame,
    queued: DataFrame | None = None,
) -> DataFrame:
    """Plan the next attempt for each missed queue row whose reason is retryable under its campaign's policy.

    ``missed_attempts`` has ``queued_run_id``, ``reason`` and ``missed_at``, the start of the retry delay.
    The ``action`` is ``retry``, or ``final_failure`` once retries are exhausted. Attempts that already
    exist in ``queued`` (which defaults to ``queue``) are excluded.
    """
    next_retry_count = F.try_add("retry_count", F.lit(1))
    retry_context = jsons.to_members(
        is_retry=F.lit(True), retry_attempt=next_retry_count, retry_reason="reason"
    )
    parents = queue.select(
        "queued_run_id",
        "campaign_id",
        "source_uuid",
        "retry_count",
        "context_variables",
    )
    planned_attempts = (
        missed_attempts.join(parents, "queued_run_id")
        .join(extract_retry_policies(campaigns), "campaign_id")
        .where(F.array_contains("retried_reasons", F.col("reason")))
        .withColumns(
            {
                "action": F.when(
                    F.expr("retry_count < max_retries"), "retry"
                ).otherwise("final_failure"),
                "source_uuid": F.format_string(
                    "%s_retry_%d", "source_uuid", next_retry_count
                ),
                "retry_count": next_retry_count,
                "scheduled_for": times.add_seconds("missed_at", "delay_seconds"),
                "context_variables": jsons.update_object(
                    "context_variables", retry_context
                ),
            }
        )
        .withColumnRenamed("queued_run_id", "parent_queued_run_id")
        .drop("retried_reasons", "max_retries", "delay_seconds")
    )
    return filter_unqueued_attempts(
        planned_attempts, queue if queued is None else queued
    )


def resolve_retry_lineage(queue: DataFrame) -> DataFrame:
    """Resolve each attempt's ``root_queued_run_id`` (the original contact row) and its ``depth`` from that root.

    Uses pointer jumping: each iteration links every unresolved attempt to its ancestor's ancestor, so a chain
    of length n takes log2(n) joins. The join drops attempts with a missing or cross-campaign ancestor. Attempts
    in or descending from a cycle never resolve, and are discarded once an iteration resolves nothing.
    """
    is_root = F.isnull("parent_queued_run_id")
    lineage = queue.select(
        "queued_run_id",
        "campaign_id",
        F.coalesce("parent_queued_run_id", "queued_run_id").alias("ancestor"),
        (~is_root).cast("int").alias("depth"),
        is_root.alias("finished"),
    )
    resolved_dfs = [lineage.where("finished")]
    unresolved = lineage.where("not finished")
    while True:
        ancestors = lineage.select(
            "campaign_id",
            F.col("queued_run_id").alias("ancestor"),
            F.struct("ancestor", "depth", "finished").alias("up"),
        )
        updated_links = materialize(
            unresolved.join(ancestors, ["campaign_id", "ancestor"]).select(
                "queued_run_id",
                "campaign_id",
                "up.ancestor",
                F.expr("depth + up.depth as depth"),
                "up.finished",
            )
        )
        resolved_count, unresolved_count = updated_links.agg(
            F.count_if("finished"), F.count_if(~F.col("finished"))
        ).first()
        resolved_dfs.append(updated_links.where("finished"))
        if not resolved_count or not unresolved_count:
            break
        unresolved = updated_links.where("not finished")
        lineage = reduce(DataFrame.union, resolved_dfs, unresolved)
    return (
        reduce(DataFrame.union, resolved_dfs)
        .withColumnRenamed("ancestor", "root_queued_run_id")
        .drop("finished")
    )


def with_attempt_count(attempts: DataFrame) -> DataFrame:
    """Add ``tree_size``, the number of attempts with the same root, to ``resolve_retry_lineage`` rows."""
    tree_sizes = attempts.groupBy("root_queued_run_id").agg(
        F.count("*").alias("tree_size")
    )
    return join_skewed_aggregate(attempts, tree_sizes, ["root_queued_run_id"]).select(
        *attempts.columns, "tree_size"
    )


def filter_redialable_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return the completed campaigns that have no follow-up yet."""
    completed_campaigns = with_metadata(campaigns.where("state = 'completed'"))
    return completed_campaigns.where(
        ~jsons.boolean("metadata", "redialed", False)
    ).drop("metadata")


def find_redial_candidates(
    campaigns: DataFrame,
    queue: DataFrame,
    runs: DataFrame,
    reasons: Iterable[str] = tuple(REASON_TAGS),
) -> DataFrame:
    """Return the contacts in ``campaigns`` whose latest call across all attempts ended for one of ``reasons``."""
    tags = F.lit([REASON_TAGS[reason] for reason in reasons]).cast("array<string>")
    parent_links = queue.select("queued_run_id", "campaign_id", "parent_queued_run_id")
    campaign_queue = materialize(
        parent_links.join(campaigns, "campaign_id", "left_semi")
    )
    calls = with_fields(runs.where("queued_run_id is not null"), "call_tags").select(
        "run_id",
        "campaign_id",
        "queued_run_id",
        "created_at",
        F.arrays_overlap("call_tags", tags).alias("missed"),
    )
    latest_calls = (
        calls.join(
            resolve_retry_lineage(campaign_queue), ["campaign_id", "queued_run_id"]
        )
        .groupBy("root_queued_run_id")
        .agg(_latest_run_value(F.struct("run_id", "missed")).alias("last"))
        .where("last.missed")
    )
    roots = queue.where("parent_queued_run_id is null").withColumnRenamed(
        "queued_run_id", "root_queued_run_id"
    )
    return latest_calls.join(roots, "root_queued_run_id").select(
        "root_queued_run_id",
        F.col("campaign_id").alias("parent_campaign_id"),
        F.col("last.run_id").alias("last_run_id"),
        "source_uuid",
        "context_variables",
    )


def follow_up_campaigns(
    candidates: DataFrame, campaigns: DataFrame, as_of: times.TimestampLike
) -> DataFrame:
    """Build a follow-up for each parent campaign in ``candidates`` that has none, inheriting the parent's settings."""
    candidate_counts = candidates.groupBy("parent_campaign_id").agg(
        F.count("*").alias("total_rows")
    )
    parents = campaigns.drop(
        "parent_campaign_id", "total_rows", "load_error", "started_at"
    ).withColumnRenamed("campaign_id", "parent_campaign_id")
    new_campaigns = candidate_counts.join(
        campaigns, "parent_campaign_id", "left_anti"
    ).join(parents, "parent_campaign_id")
    return with_new_ids(
        new_campaigns, "campaign_id", ["parent_campaign_id"], campaigns
    ).withColumns(
        {
            "name": F.concat("name", F.lit(" (Redial)")),
            "state": F.lit("created"),
            "logs": F.slice("logs", 1, 0),
            "created_at": times.timestamp_literal(as_of),
        }
    )


def follow_up_attempts(candidates: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """Build the initial attempts for ``follow_ups`` from their parents' ``candidates``, deduplicated by source id."""
    attempts = candidates.join(follow_ups, "parent_campaign_id").withColumn(
        "retry_count", F.lit(0)
    )
    return top_per_group(attempts, ATTEMPT_KEYS, ["root_queued_run_id"], 1, "rank")


def mark_redialed(campaigns: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """Return the parent campaigns of ``follow_ups``, marked as redialed in their metadata."""
    follow_up_ids = follow_ups.select(
        F.col("parent_campaign_id").alias("campaign_id"),
        F.col("campaign_id").alias("follow_up_id"),
    )
    redial_metadata = jsons.to_members(
        redialed=F.lit(True), redialed_campaign_id="follow_up_id"
    )
    return (
        campaigns.join(follow_up_ids, "campaign_id")
        .withColumn(
            "orchestrator_metadata",
            jsons.update_object("orchestrator_metadata", redial_metadata),
        )
        .drop("follow_up_id")
    )
