"""Streaming jobs that process carrier status callbacks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import views
from callweave.functions import times
from callweave.functions.columns import literal_map
from callweave.functions.times import SNAPSHOT_TIME, TimestampLike
from callweave.operators import (
    breaker,
    carriers,
    dialling,
    lifecycle,
    retries,
    watchdogs,
)
from callweave.operators.scaling import filter_by_ids, build_id_range_filter
from callweave.plans.telephony import UNREADABLE_CALLBACKS
from callweave.sources.folders import materialize
from callweave.sources.results import (
    BREAKER_ALERTS,
    FAILURE_ALERTS,
    RUN_STATUSES,
    STREAMED_RETRIES,
)
from callweave.sources.tables import (
    DIAL_ERRORS,
    EVENTS,
    WEBHOOKS,
    AppendOnlyTable,
    Table,
)
from callweave.sources.warehouse import Warehouse
from callweave.streaming import steps
from callweave.streaming.alarms import track_timers
from callweave.streaming.steps import StreamingStep, read_pruned_runs

__all__ = [
    "campaign_breaker_stream",
    "campaign_inactivity_stream",
    "failure_alert_stream",
    "retry_stream",
    "run_status_stream",
    "stale_call_stream",
]

CALLBACK_LOG = AppendOnlyTable(
    "callback_log",
    ("webhook_id",),
    """webhook_id bigint, run_id bigint, provider string, ts timestamp, call_id string, status string,
    from_number string, to_number string, direction string, duration_seconds double""",
)
QUARANTINED_CALLBACKS = replace(UNREADABLE_CALLBACKS, name="set_aside_callbacks")
MISSED_CALLS = AppendOnlyTable(
    "missed_calls",
    ("trigger_webhook_id",),
    "trigger_webhook_id bigint, queued_run_id bigint, missed_at timestamp, reason string",
)
ACTIVITY_LOG = AppendOnlyTable(
    "campaign_activity",
    ("campaign_id", "slot"),
    "campaign_id bigint, slot bigint, first_at timestamp, last_at timestamp, webhook_count bigint",
)
IDLE_CAMPAIGNS = Table(
    "idle_campaigns", ("campaign_id",), "campaign_id bigint, is_idle boolean"
)
CAMPAIGN_COMPLETIONS = Table(
    "campaign_completions", ("campaign_id",), "campaign_id bigint, last_at timestamp"
)
LAST_CALLBACKS = Table(
    "last_callbacks",
    ("run_id",),
    "run_id bigint, last struct<ts: timestamp, webhook_id: bigint, status: string>, is_closed boolean",
)

# Maps each retryable callback status to its retry reason.
RETRY_REASONS = {"busy": "busy", "no-answer": "no_answer"}


def _read_deduplicated_callbacks(
    warehouse: Warehouse, files_per_batch: int | None, *columns: str
) -> DataFrame:
    """Stream status webhooks deduplicated by webhook id, optionally selecting only ``columns``."""
    webhooks = warehouse.stream(WEBHOOKS, files_per_batch).where("kind = 'status'")
    return webhooks.select(*(columns or "*")).dropDuplicates(list(WEBHOOKS.key))


def _log_callbacks(warehouse: Warehouse, webhooks: DataFrame) -> None:
    logged = warehouse.append(CALLBACK_LOG, carriers.parse_callbacks(webhooks))
    unmatched = logged.join(read_pruned_runs(warehouse, logged), "run_id", "left_anti")
    unmatched_with_reason = unmatched.selectExpr(
        "*", "'status' as kind", "'unknown_run' as reason"
    )
    unreadable = carriers.unreadable(
        webhooks.join(logged, "webhook_id", "left_anti"), "status"
    )
    warehouse.append(
        QUARANTINED_CALLBACKS,
        unmatched_with_reason.unionByName(unreadable, allowMissingColumns=True),
    )


def run_status_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update runs from carrier callbacks: mark ended calls as completed and tag missed calls.

    Each callback is appended once to ``callback_log``, and completion and tags are applied to runs through
    ``run_statuses``. Unreadable payloads and callbacks for unknown runs are quarantined in ``set_aside_callbacks``;
    the latter are still applied if a later export contains their run.
    """
    warehouse = Warehouse(spark, source, target)
    states = lifecycle.carrier_states(
        warehouse.stream(CALLBACK_LOG).where("run_id is not null")
    )
    steps.run(
        warehouse,
        StreamingStep(
            "callback_log",
            _read_deduplicated_callbacks(warehouse, files_per_batch),
            _log_callbacks,
        ),
        StreamingStep("run_statuses", states, RUN_STATUSES),
        every=every,
    )
    return warehouse.read(RUN_STATUSES).join(
        warehouse.read(views.runs), "run_id", "left_semi"
    )


def get_breaker_tables(alerts_table: Table) -> tuple[AppendOnlyTable, Table]:
    """Return the signal log and the table of time slice results that back ``alerts_table``."""
    return (
        AppendOnlyTable(
            f"{alerts_table.name}_signals",
            (*breaker.SLICE_KEYS, "signal"),
            breaker.SLICED_SIGNAL_SCHEMA,
        ),
        Table(
            f"{alerts_table.name}_slices",
            tuple(breaker.SLICE_KEYS),
            breaker.SLICE_RESULT_SCHEMA,
        ),
    )


def _run_circuit_breaker(
    warehouse: Warehouse, events: DataFrame, alerts_table: Table, every: str | None
) -> DataFrame:
    """Run a circuit breaker over a stream of ``events`` and return the current rows of ``alerts_table``.

    Each micro-batch evaluates only the time slices it updates, using their signals from the state store. Results
    for other slices are read only for campaigns whose alerts may change.
    """
    signal_log, slice_results_table = get_breaker_tables(alerts_table)

    def read_pruned_settings(warehouse: Warehouse, df: DataFrame) -> DataFrame:
        return warehouse.read(views.campaign_settings).where(
            build_id_range_filter(df, "campaign_id")
        )

    def log_signals(warehouse: Warehouse, signals: DataFrame) -> None:
        run_campaigns = (
            read_pruned_runs(warehouse, signals)
            .select("run_id", "campaign_id")
            .dropna()
        )
        signals = materialize(signals.join(run_campaigns, "run_id"))
        warehouse.append(
            signal_log,
            breaker.assign_slices(signals, read_pruned_settings(warehouse, signals)),
        )

    def update_alerts(warehouse: Warehouse, slices: DataFrame) -> None:
        campaign_filter = build_id_range_filter(slices, "campaign_id")
        campaigns, existing_alerts = (
            warehouse.read(table).where(campaign_filter)
            for table in (views.campaign_settings, alerts_table)
        )
        slice_results = warehouse.append(
            slice_results_table, breaker.evaluate_slices(slices, campaigns)
        )
        affected = materialize(
            breaker.affected_campaigns(slice_results, existing_alerts)
        )
        if not affected.isEmpty():
            history = filter_by_ids(
                warehouse.read(slice_results_table), affected, "campaign_id"
            )
            warehouse.upsert(
                alerts_table, breaker.first_breaches(history), replacing=affected
            )

    steps.run(
        warehouse,
        StreamingStep(signal_log.name, breaker.signals(events), log_signals),
        StreamingStep(
            slice_results_table.name,
            breaker.group_signals_by_slice(warehouse.stream(signal_log)),
            update_alerts,
        ),
        every=every,
    )
    return warehouse.read(alerts_table)


def _read_call_end_events(
    warehouse: Warehouse, files_per_batch: int | None, dial_errors: bool
) -> DataFrame:
    end_events = breaker.closing_signals(
        carriers.callback_statuses(
            warehouse.stream(WEBHOOKS, files_per_batch, spread=True)
        )
    )
    if dial_errors:
        return end_events.union(
            breaker.dial_error_signals(warehouse.stream(DIAL_ERRORS, files_per_batch))
        )
    return end_events


def failure_alert_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dial_errors: bool = False,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Pause a campaign with a high call failure rate, raising only one alert until it is resumed.

    Alerts are stored in ``failure_alerts``, and a campaign is treated as paused while it has an alert since its
    last resume. A late outcome that retracts an alert therefore also unpauses it. With ``dial_errors``, calls that
    never started are read from that table and also count as failures; this option must stay the same for a target.
    """
    warehouse = Warehouse(spark, source, target)
    end_events = _read_call_end_events(warehouse, files_per_batch, dial_errors)
    return _run_circuit_breaker(
        warehouse, end_events, FAILURE_ALERTS, every
    ).selectExpr(
        "campaign_id",
        "run_id",
        "alert_at",
        "signal_count as outcome_count",
        "failure_count",
        "recent_runs as recent_failures",
    )


def campaign_breaker_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dial_errors: bool = False,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Pause a campaign whose calls fail at the carrier or inside the voice pipeline, and record why.

    Like ``failure_alert_stream``, but every pipeline error in a live call also counts as a failure. Each
    breaker trip is stored in ``breaker_alerts`` with the runs and reasons of its latest failures.
    """
    warehouse = Warehouse(spark, source, target)
    end_events = _read_call_end_events(warehouse, files_per_batch, dial_errors)
    events = end_events.union(
        breaker.pipeline_error_signals(warehouse.stream(EVENTS, files_per_batch))
    )
    return breaker.number_trips(
        _run_circuit_breaker(warehouse, events, BREAKER_ALERTS, every)
    )


def _log_missed_calls(warehouse: Warehouse, misses: DataFrame) -> None:
    attempts = (
        read_pruned_runs(warehouse, misses).select("run_id", "queued_run_id").dropna()
    )
    warehouse.append(MISSED_CALLS, misses.join(attempts, "run_id"))


def _queue_retries(warehouse: Warehouse, missed: DataFrame) -> None:
    parents = materialize(
        filter_by_ids(warehouse.read(views.call_queue), missed, "queued_run_id")
    )
    campaign_filter = build_id_range_filter(parents, "campaign_id")
    queue, campaigns = (
        warehouse.read(view).where(campaign_filter)
        for view in (views.call_queue, views.campaign_settings)
    )

    # Only retries queued by this stream may be updated; any other retry is left as is and prevents a duplicate.
    is_streamed_retry = F.isnotnull("trigger_webhook_id")
    planned = retries.plan_retries(
        missed, parents, campaigns, queued=queue.where(~is_streamed_retry)
    )
    planned = planned.where("action = 'retry'").withColumnRenamed(
        "reason", "retry_reason"
    )
    parent_ids = missed.selectExpr("queued_run_id as parent_queued_run_id")
    existing_retries = materialize(
        queue.where(is_streamed_retry).join(parent_ids, "parent_queued_run_id")
    )
    upserts, retracted = dialling.reconcile_retries(
        materialize(planned), existing_retries, warehouse.load_id
    )
    warehouse.upsert(
        STREAMED_RETRIES, upserts, replacing=retracted.select(*STREAMED_RETRIES.key)
    )


def retry_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Queue a retry as soon as a carrier reports a busy line or no answer, and return these retries.

    The earliest such callback for an attempt determines its retry. If an earlier callback arrives late, a
    pending retry is rescheduled or retracted rather than queued again.
    """
    warehouse = Warehouse(spark, source, target)
    missed_calls = (
        carriers.callback_statuses(
            warehouse.stream(WEBHOOKS, files_per_batch, spread=True)
        )
        .withColumn("reason", literal_map(RETRY_REASONS)[F.col("status")])
        .selectExpr(
            "run_id", "ts as missed_at", "webhook_id as trigger_webhook_id", "reason"
        )
        .where("reason is not null")
        .dropDuplicates(list(MISSED_CALLS.key))
    )
    first_callback = F.min(F.struct("missed_at", "trigger_webhook_id", "reason")).alias(
        "first"
    )
    triggers = (
        warehouse.stream(MISSED_CALLS)
        .groupBy("queued_run_id")
        .agg(first_callback)
        .select("queued_run_id", "first.*")
    )
    steps.run(
        warehouse,
        StreamingStep("misses", missed_calls, _log_missed_calls),
        StreamingStep("retries", triggers, _queue_retries),
        every=every,
    )
    return (
        warehouse.read(views.call_queue)
        .where("trigger_webhook_id is not null")
        .selectExpr(
            "parent_queued_run_id",
            "campaign_id",
            "source_uuid",
            "retry_count",
            "retry_reason as reason",
            "scheduled_for",
        )
    )


def _log_activity(warehouse: Warehouse, webhooks: DataFrame) -> None:
    run_campaigns = (
        read_pruned_runs(warehouse, webhooks).select("run_id", "campaign_id").dropna()
    )
    warehouse.append(
        ACTIVITY_LOG,
        watchdogs.count_activity_by_slot(webhooks.join(run_campaigns, "run_id")),
    )


def _complete_idle_campaigns(warehouse: Warehouse, timers: DataFrame) -> None:
    """Record finished campaigns. Runs on every tick, since an idle campaign's queue can drain without a callback."""
    if not timers.isEmpty():
        warehouse.append(IDLE_CAMPAIGNS, timers.withColumnRenamed("is_due", "is_idle"))
    updated_ids = timers.select("campaign_id")
    unchanged_completions = warehouse.read(CAMPAIGN_COMPLETIONS).join(
        updated_ids, "campaign_id", "left_anti"
    )
    running = (
        warehouse.read(views.campaigns).where("state = 'running'").select("campaign_id")
    )
    idle = running.join(warehouse.read(IDLE_CAMPAIGNS).where("is_idle"), "campaign_id")
    candidates = materialize(
        idle.join(unchanged_completions, "campaign_id", "left_anti")
    )
    campaign_filter = build_id_range_filter(candidates, "campaign_id")
    slots, queue = (
        warehouse.read(table).where(campaign_filter)
        for table in (ACTIVITY_LOG, views.call_queue)
    )
    finished = watchdogs.find_finished_campaigns(candidates, slots, queue)
    warehouse.upsert(
        CAMPAIGN_COMPLETIONS,
        finished,
        replacing=updated_ids.join(running, "campaign_id"),
    )


def campaign_inactivity_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: TimestampLike = SNAPSHOT_TIME,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect when a running campaign has finished, which can only be inferred from an hour without callbacks.

    Every callback resets its campaign's inactivity timer. Once it has fired and no work remains, the campaign gets
    one record in ``campaign_completions``, even if no new data arrives; later activity retracts that record.
    Returns the activity sessions. Pass ``as_of="now"`` for a long-running job.
    """
    warehouse = Warehouse(spark, source, target)
    activity = _read_deduplicated_callbacks(
        warehouse, files_per_batch, "webhook_id", "run_id", "ts"
    )
    due_at = times.add_seconds("last_at", F.lit(watchdogs.CAMPAIGN_IDLE_SECONDS))
    timers = warehouse.stream(ACTIVITY_LOG).withColumns(
        {"due_at": due_at, "version": F.unix_micros("last_at")}
    )
    steps.run(
        warehouse,
        StreamingStep("campaign_activity", activity, _log_activity),
        StreamingStep(
            "campaign_timers",
            track_timers(timers, ["campaign_id"], as_of),
            _complete_idle_campaigns,
        ),
        every=every,
    )
    slots, campaigns, queue = map(
        warehouse.read, (ACTIVITY_LOG, views.campaigns, views.call_queue)
    )
    return watchdogs.sessionize_activity(
        watchdogs.merge_activity_slots(slots), campaigns, queue, as_of
    )


def stale_call_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: TimestampLike = SNAPSHOT_TIME,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Report calls whose callbacks stopped without a terminal status, so that their lines can be released.

    ``last_callbacks`` stores each call's latest callback and whether any was terminal, however late they
    arrive. Staleness is evaluated from that table at ``as_of``, so a closed call is never reported.
    """
    warehouse = Warehouse(spark, source, target)
    statuses = carriers.callback_statuses(
        warehouse.stream(WEBHOOKS, files_per_batch, spread=True)
    )
    steps.run(
        warehouse,
        StreamingStep(
            "last_callbacks", watchdogs.last_callbacks(statuses), LAST_CALLBACKS
        ),
        every=every,
    )
    return watchdogs.find_stale_calls(warehouse.read(LAST_CALLBACKS), as_of)
