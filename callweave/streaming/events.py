"""Streaming jobs that process live call events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import views
from callweave.functions import jsons, numbers
from callweave.functions.times import SNAPSHOT_TIME, TimestampLike
from callweave.operators import billing, carriers, lifecycle, pricing, watchdogs
from callweave.operators.events import CONVERSATION_PREFIX
from callweave.operators.runs import map_workflows_to_organizations, with_fields
from callweave.operators.scaling import filter_by_ids, build_id_range_filter
from callweave.plans.billing import cast_amounts_to_double
from callweave.sources.folders import materialize
from callweave.sources.results import RUN_UPDATES
from callweave.sources.tables import (
    EVENTS,
    ORGANIZATIONS,
    PRICES,
    WEBHOOKS,
    WORKFLOWS,
    AppendOnlyTable,
    Table,
)
from callweave.sources.warehouse import Warehouse
from callweave.streaming import steps
from callweave.streaming.alarms import track_timers
from callweave.streaming.steps import StreamingStep, read_pruned_runs

__all__ = [
    "call_timeout_stream",
    "fold_run_updates",
    "live_timeout_stream",
    "usage_meter_stream",
]

USAGE_METER = Table(
    "usage_meter",
    ("organization_id", "period_start"),
    """organization_id bigint, period_start timestamp, increment_count bigint, unpriced_count bigint,
    cost_usd decimal(38,18)""",
)
USAGE_SUBTOTALS = AppendOnlyTable(
    "usage_subtotals", USAGE_METER.key, USAGE_METER.schema
)
TIMING_LOG = AppendOnlyTable(
    "event_timing_log",
    EVENTS.key,
    "run_id bigint, seq int, event_type string, ts timestamp",
)
TIMEOUT_FLAGS = Table(
    "timeout_flags",
    ("run_id", "seq", "flag"),
    "run_id bigint, seq int, flag string, flagged_at timestamp",
)
LIVE_FLAGS = Table(
    "live_timeout_flags",
    ("run_id", "flag"),
    "run_id bigint, flag string, flagged_at timestamp",
)
CALL_DEADLINES = AppendOnlyTable(
    "call_deadlines",
    LIVE_FLAGS.key,
    "run_id bigint, flag string, due_at timestamp, version bigint",
)
UPDATE_LOG = AppendOnlyTable(
    "run_update_log",
    EVENTS.key,
    "run_id bigint, seq int, ts timestamp, body string, was array<bigint>",
)
QUARANTINED_UPDATES = AppendOnlyTable(
    "set_aside_updates", EVENTS.key, "run_id bigint, seq int, ts timestamp, body string"
)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream of events by key, keeping the first to arrive."""
    return events.dropDuplicates(list(EVENTS.key))


def _price_increments(warehouse: Warehouse, increments: DataFrame) -> None:
    billing_orgs = map_workflows_to_organizations(
        warehouse.read(WORKFLOWS), via="billing"
    )
    priced = pricing.price(increments, warehouse.read(PRICES)).join(
        billing_orgs, "workflow_id"
    )
    subtotals = (
        billing.assign_periods(priced, warehouse.read(ORGANIZATIONS), "ts")
        .groupBy(*USAGE_METER.key)
        .agg(
            F.count("*").alias("increment_count"),
            F.count_if(~F.col("priced") | F.isnull("cost_usd")).alias("unpriced_count"),
            F.sum("cost_usd").alias("cost_usd"),
        )
    )
    warehouse.append(USAGE_SUBTOTALS, subtotals)


def usage_meter_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep each tenant's spend in ``usage_meter`` up to date while its calls are in progress.

    Each increment is counted once, in the billing period of its event time, however late it arrives. An increment
    with no price, or whose cost overflows the decimal type, is counted as unpriced.
    """
    warehouse = Warehouse(spark, source, target)
    increments = _deduplicate_events(
        pricing.extract_usage_increments(warehouse.stream(EVENTS, files_per_batch))
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("increment_count", "unpriced_count", "cost_usd")
    )
    steps.run(
        warehouse,
        StreamingStep("usage_subtotals", increments, _price_increments),
        StreamingStep(
            "usage_meter",
            warehouse.stream(USAGE_SUBTOTALS).groupBy(*USAGE_METER.key).agg(*sums),
            USAGE_METER,
        ),
        every=every,
    )
    return cast_amounts_to_double(
        warehouse.read(USAGE_METER).withColumn(
            "credits", numbers.multiply_by_100("cost_usd")
        )
    )


def _read_event_timings(warehouse: Warehouse, files_per_batch: int | None) -> DataFrame:
    events = warehouse.stream(EVENTS, files_per_batch)
    return events.where(F.col("event_type").startswith(CONVERSATION_PREFIX)).select(
        *TIMING_LOG.types
    )


def _get_call_limits(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    return watchdogs.get_call_limits(
        runs,
        warehouse.read(views.definitions).where(
            build_id_range_filter(runs, "definition_id")
        ),
    )


def _update_timeouts(warehouse: Warehouse, timings: DataFrame) -> None:
    affected_run_ids = materialize(
        warehouse.append(TIMING_LOG, timings).select("run_id").distinct()
    )
    history = filter_by_ids(warehouse.read(TIMING_LOG), affected_run_ids, "run_id")
    flags = watchdogs.call_timeouts(
        history,
        _get_call_limits(warehouse, read_pruned_runs(warehouse, affected_run_ids)),
    )
    warehouse.upsert(TIMEOUT_FLAGS, flags, replacing=affected_run_ids)


def call_timeout_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag calls that exceed their maximum duration or silence timeout, in ``timeout_flags``.

    A call's flags are recomputed whenever it has new events, so a late reply retracts a silence flag. Only timeouts
    confirmed by a later event are recorded; ``live_timeout_stream`` flags calls that stop sending events.
    """
    warehouse = Warehouse(spark, source, target)
    timings = _deduplicate_events(_read_event_timings(warehouse, files_per_batch))
    steps.run(
        warehouse,
        StreamingStep("call_timeouts", timings, _update_timeouts),
        every=every,
    )
    return warehouse.read(TIMEOUT_FLAGS)


def _set_deadlines(warehouse: Warehouse, progress: DataFrame) -> None:
    run_filter = build_id_range_filter(progress, "run_id")
    runs, existing_deadlines = (
        warehouse.read(table).where(run_filter)
        for table in (views.runs, CALL_DEADLINES)
    )
    deadlines = materialize(
        watchdogs.call_deadlines(progress, runs, _get_call_limits(warehouse, runs))
    )
    cleared = deadlines.where("due_at is null").join(
        existing_deadlines, list(LIVE_FLAGS.key), "left_semi"
    )
    warehouse.append(
        CALL_DEADLINES, deadlines.where("due_at is not null").unionByName(cleared)
    )


def _flag_overdue_calls(warehouse: Warehouse, timers: DataFrame) -> None:
    if not timers.isEmpty():
        overdue = timers.where("is_due").withColumnRenamed("due_at", "flagged_at")
        warehouse.upsert(LIVE_FLAGS, overdue, replacing=timers.select(*LIVE_FLAGS.key))


def live_timeout_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: TimestampLike = SNAPSHOT_TIME,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag open calls that should be hung up now in ``live_timeout_flags``, even if they send no further events.

    Timers flag a call as ``silent`` once its last message is from the bot and has gone unanswered for too long, and
    as ``max_duration`` once it exceeds its duration limit. A late message retracts ``silent``, and the end of the call
    (a terminal callback or a completed run) retracts both flags. Pass ``as_of="now"`` for a long-running job.
    """
    warehouse = Warehouse(spark, source, target)
    statuses = carriers.callback_statuses(
        warehouse.stream(WEBHOOKS, files_per_batch, spread=True)
    )
    steps.run(
        warehouse,
        StreamingStep(
            "call_deadlines",
            watchdogs.aggregate_call_progress(
                _read_event_timings(warehouse, files_per_batch), statuses
            ),
            _set_deadlines,
        ),
        StreamingStep(
            "call_timers",
            track_timers(warehouse.stream(CALL_DEADLINES), list(LIVE_FLAGS.key), as_of),
            _flag_overdue_calls,
        ),
        every=every,
    )
    return warehouse.read(LIVE_FLAGS).join(
        warehouse.read(views.updated_runs).where("is_completed"), "run_id", "anti"
    )


def _log_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    logged = warehouse.append(
        UPDATE_LOG,
        lifecycle.with_previous_hashes(updates, read_pruned_runs(warehouse, updates)),
    )
    warehouse.append(QUARANTINED_UPDATES, logged.where("was is null"))


def fold_run_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply ``run-update`` events from live calls to the run table, and return the updated runs.

    ``run_updates`` stores the latest value of every field and key. Views give a call's final status and cost
    precedence over it, so even a late update overwrites neither. Updates for unknown runs are quarantined in
    ``set_aside_updates``.
    """
    warehouse = Warehouse(spark, source, target)
    updates = warehouse.stream(EVENTS, files_per_batch).where(
        "event_type = 'run-update'"
    )
    steps.run(
        warehouse,
        StreamingStep(
            "run_update_log",
            _deduplicate_events(updates.select(*QUARANTINED_UPDATES.types)),
            _log_updates,
        ),
        StreamingStep(
            "run_updates",
            lifecycle.last_values(warehouse.stream(UPDATE_LOG)),
            RUN_UPDATES,
        ),
        every=every,
    )
    return with_fields(
        warehouse.read(views.settled_runs).where("update_count > 0"), "total_cost_usd"
    ).select(
        "run_id",
        "update_count",
        "state",
        "is_completed",
        "recording_url",
        "total_cost_usd",
        jsons.dump_members(jsons.parse_verbatim_members("gathered_context")).alias(
            "gathered_context"
        ),
        F.sort_array(jsons.keys(jsons.parse("annotations"))).alias("annotation_keys"),
    )
