"""Manage the call queue: enqueue attempts, select the next batch and build call contexts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, numbers, times
from callweave.operators.campaigns import calling_hours, with_hours_check
from callweave.operators.scaling import (
    broadcast_if_small,
    join_skewed_aggregate,
    top_per_group,
    with_batch_ids,
    with_computed,
    with_new_ids,
)

BATCH_SIZE = 10
# The natural key of an attempt, independent of its assigned ID.
ATTEMPT_KEYS = ["campaign_id", "source_uuid", "retry_count"]


def filter_unqueued_attempts(attempts: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the ``attempts`` that are not already in ``queue``."""
    return attempts.join(queue, ATTEMPT_KEYS, "left_anti").select(attempts.columns)


def as_queue_rows(
    attempts: DataFrame, queue: DataFrame, as_of: times.TimestampLike
) -> DataFrame:
    """Convert new ``attempts`` to queued rows, assigning IDs not already used in ``queue``."""
    return with_new_ids(attempts, "queued_run_id", ATTEMPT_KEYS, queue).withColumns(
        {"state": F.lit("queued"), "created_at": times.timestamp_literal(as_of)}
    )


def next_batch(
    campaigns: DataFrame,
    queue: DataFrame,
    as_of: times.TimestampLike,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Select the next queue rows to dial for each running campaign that is within its calling hours.

    Due retries come first, ordered by scheduled time. Unscheduled contacts fill the batch in a random
    order determined by ``seed``. Each row includes its ``position`` and the campaign's ``candidate_count``.
    """
    campaign_hours = with_hours_check(
        calling_hours(campaigns.where("state = 'running'")),
        times.timestamp_literal(as_of),
    )
    is_unscheduled = F.isnull("scheduled_for")
    candidates = queue.where("state = 'queued'").where(
        is_unscheduled | (F.col("scheduled_for") <= times.timestamp_literal(as_of))
    )
    order_by = [
        F.asc_nulls_last("scheduled_for"),
        F.when(is_unscheduled, numbers.draw(seed, "queued_run_id")),
        "queued_run_id",
    ]
    candidate_counts = candidates.groupBy("campaign_id").agg(
        F.count("*").alias("candidate_count")
    )
    return (
        top_per_group(candidates, ["campaign_id"], order_by, batch_size, "position")
        .join(candidate_counts, "campaign_id")
        .join(campaign_hours.where("within_hours").select("campaign_id"), "campaign_id")
    )


def call_contexts(
    queue: DataFrame, campaigns: DataFrame, phone_numbers: DataFrame
) -> DataFrame:
    """Build the initial context and tags for each queued call with a destination and an active caller number."""
    callers = (
        phone_numbers.where("is_active")
        .groupBy("carrier_config_id")
        .agg(F.min(F.struct("number_id", "provider", "address")).alias("caller"))
    )
    campaign_callers = join_skewed_aggregate(
        campaigns.select("campaign_id", "carrier_config_id"),
        callers,
        ["carrier_config_id"],
    )
    call_fields = jsons.to_members(
        campaign_id="campaign_id",
        telephony_configuration_id="carrier_config_id",
        source_uuid="source_uuid",
        provider="caller.provider",
        caller_number="caller.address",
        called_number="phone_number",
    )
    retry_reason = jsons.string("contact", "retry_reason", "unknown")
    retry_tags = F.array(F.lit("retry"), F.concat(F.lit("retry_reason_"), retry_reason))
    queued_calls = with_computed(
        queue.where("state = 'queued'").withColumn(
            "contact", jsons.parse("context_variables")
        ),
        phone_number=jsons.string("contact", "phone_number"),
        call_tags=F.when(jsons.boolean("contact", "is_retry"), retry_tags).otherwise(
            F.array()
        ),
    )
    return (
        queued_calls.where("phone_number != ''")
        .join(broadcast_if_small(campaign_callers), "campaign_id")
        .select(
            "queued_run_id",
            "campaign_id",
            jsons.update_object("context_variables", call_fields).alias(
                "initial_context"
            ),
            "call_tags",
        )
    )


def reconcile_retries(
    planned: DataFrame, existing: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the queue rows to upsert and to delete when ``planned`` retries supersede ``existing`` ones.

    A replanned retry keeps its ID. Retries that are no longer ``queued`` are left unchanged, because
    they are in progress or have already been dialled.
    """
    parent_key = "parent_queued_run_id"
    existing_by_parent = existing.select(
        parent_key, F.struct("queued_run_id", "state").alias("earlier")
    )
    upserts = (
        with_batch_ids(
            planned.join(existing_by_parent, parent_key, "left"),
            "queued_run_id",
            [parent_key],
            batch_id,
        )
        .where("earlier is null or earlier.state = 'queued'")
        .withColumns(
            {
                "queued_run_id": F.coalesce("earlier.queued_run_id", "queued_run_id"),
                "state": F.lit("queued"),
                "created_at": F.col("missed_at"),
            }
        )
    )
    return upserts, existing.where("state = 'queued'").join(
        planned, parent_key, "left_anti"
    )
