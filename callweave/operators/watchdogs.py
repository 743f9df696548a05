"""Call duration and idle timeouts, stale call detection, and sessionization of campaign activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import jsons, times
from callweave.functions.columns import fill_null
from callweave.operators.carriers import is_closing
from callweave.operators.events import (
    BOT_TEXT,
    USER_TEXT,
    call_sequences,
    is_event_type,
)
from callweave.operators.limits import MAX_OPEN_SECONDS

DEFAULT_MAX_CALL_SECONDS = 300
DEFAULT_IDLE_SECONDS = 10
CAMPAIGN_IDLE_SECONDS = 3600


def get_call_limits(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return ``max_seconds`` and ``idle_seconds`` from each run's agent version, or null where not configured."""
    limits = definitions.withColumn(
        "settings", jsons.parse("workflow_configurations")
    ).select(
        "definition_id",
        jsons.number("settings", "max_call_duration").alias("max_seconds"),
        jsons.number("settings", "max_user_idle_timeout").alias("idle_seconds"),
    )
    return runs.join(limits, "definition_id").select(
        "run_id", "max_seconds", "idle_seconds"
    )


def call_timeouts(events: DataFrame, limits: DataFrame) -> DataFrame:
    """Flag timeouts in each run's deduplicated conversation events, evaluated in ``seq`` order.

    ``max_duration`` marks the first event past the call's duration limit. A bot message with no
    follow-up within the idle limit is an idle timeout: the first since the user last spoke is an
    ``idle_warning``, the second an ``idle_hangup``.
    """
    calls = call_sequences(events)

    def build_flag(name: str, condition: Column, timestamp_column: str) -> Column:
        return F.when(
            condition,
            F.struct(
                F.lit(name).alias("flag"), F.col(timestamp_column).alias("flagged_at")
            ),
        )

    is_overdue = F.expr("ts > call_deadline")
    is_idle = is_event_type(BOT_TEXT) & F.expr("next_text_at > idle_deadline")
    flags = F.array(
        build_flag(
            "max_duration", is_overdue & (F.col("overdue_so_far") == 1), "call_deadline"
        ),
        build_flag("idle_warning", is_idle & (F.col("silences") == 1), "idle_deadline"),
        build_flag("idle_hangup", is_idle & (F.col("silences") == 2), "idle_deadline"),
    )
    deadlines = {
        "call_deadline": times.add_seconds(
            "started", fill_null("max_seconds", DEFAULT_MAX_CALL_SECONDS)
        ),
        "idle_deadline": times.add_seconds(
            "ts", fill_null("idle_seconds", DEFAULT_IDLE_SECONDS)
        ),
    }
    text_ts = F.when(is_event_type(BOT_TEXT, USER_TEXT), F.col("ts"))
    return (
        calls.count(events, "user_texts", is_event_type(USER_TEXT), ["seq"])
        .transform(calls.overall, "started", F.min_by("ts", "seq"))
        .transform(calls.latest, "next_text_at", text_ts, [F.desc("seq")], before=True)
        .join(limits, "run_id", "left")
        .withColumns(deadlines)
        .where(is_overdue | is_idle)
        .transform(calls.count, "overdue_so_far", is_overdue, ["seq"])
        .transform(calls.within("user_texts").count, "silences", is_idle, ["seq"])
        .select("run_id", "seq", F.inline(F.array_compact(flags)))
    )


def aggregate_call_progress(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Aggregate each call's ``first_event``, ``last_text`` and whether a callback has closed it.

    Duplicate rows do not affect these values, but ``version`` increases with every row received for the call.
    """
    closing_callbacks = statuses.where(is_closing()).select(
        "run_id", F.lit(True).alias("is_closed")
    )
    text_event = F.when(
        is_event_type(BOT_TEXT, USER_TEXT),
        F.struct("seq", "ts", is_event_type(BOT_TEXT).alias("awaits_answer")),
    )
    return (
        events.withColumn("is_closed", F.lit(False))
        .unionByName(closing_callbacks, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.min(F.when(~F.col("is_closed"), F.struct("seq", "ts"))).alias(
                "first_event"
            ),
            F.max(text_event).alias("last_text"),
            F.bool_or("is_closed").alias("is_closed"),
            F.count("*").alias("version"),
        )
    )


def call_deadlines(
    progress: DataFrame, runs: DataFrame, limits: DataFrame
) -> DataFrame:
    """Compute ``due_at`` for each timeout ``flag`` from the call's current ``progress``; null if the call has ended."""
    idle_deadline = times.add_seconds(
        "last_text.ts", fill_null("idle_seconds", DEFAULT_IDLE_SECONDS)
    )
    deadlines = F.create_map(
        F.lit("silent"),
        F.when(F.col("last_text.awaits_answer"), idle_deadline),
        F.lit("max_duration"),
        times.add_seconds(
            "first_event.ts", fill_null("max_seconds", DEFAULT_MAX_CALL_SECONDS)
        ),
    )
    is_open = ~(F.col("is_closed") | fill_null("is_completed", False))
    return (
        progress.join(runs.select("run_id", "is_completed"), "run_id", "left")
        .join(limits, "run_id", "left")
        .select("*", F.explode(deadlines).alias("flag", "due_at"))
        .select(
            "run_id",
            "flag",
            F.when(is_open, F.col("due_at")).alias("due_at"),
            "version",
        )
    )


def last_callbacks(statuses: DataFrame) -> DataFrame:
    """Return each run's ``last`` callback and whether any callback has closed it. Duplicate rows have no effect."""
    return (
        statuses.where("run_id is not null")
        .groupBy("run_id")
        .agg(
            F.max(F.struct("ts", "webhook_id", "status")).alias("last"),
            F.bool_or(is_closing()).alias("is_closed"),
        )
    )


def find_stale_calls(
    calls: DataFrame,
    as_of: times.TimestampLike,
    timeout_seconds: int = MAX_OPEN_SECONDS,
) -> DataFrame:
    """Filter ``last_callbacks`` output to open calls with no callback for at least ``timeout_seconds`` at ``as_of``."""
    stale_at = times.add_seconds("last.ts", F.lit(timeout_seconds))
    return calls.where(
        ~fill_null("is_closed", False) & (stale_at <= times.timestamp_literal(as_of))
    ).select(
        "run_id",
        F.col("last.ts").alias("last_at"),
        F.col("last.status").alias("last_status"),
        stale_at.alias("stale_at"),
    )


def count_activity_by_slot(
    activity: DataFrame, idle_seconds: int = CAMPAIGN_IDLE_SECONDS
) -> DataFrame:
    """Count each campaign's deduplicated webhooks per slot, a tumbling window of ``idle_seconds``.

    No gap within a slot is long enough to end a session, so exact sessions can be derived from this
    small aggregate regardless of the campaign's volume.
    """
    slot = F.floor(F.unix_seconds("ts") / idle_seconds).alias("slot")
    return activity.groupBy("campaign_id", slot).agg(
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
        F.count("*").alias("webhook_count"),
    )


def _slot_aggregates() -> list[Column]:
    aggregations = {"first_at": F.min, "last_at": F.max, "webhook_count": F.sum}
    return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]


def merge_activity_slots(slots: DataFrame) -> DataFrame:
    """Merge ``count_activity_by_slot`` results from multiple batches into one row per campaign and slot."""
    return slots.groupBy("campaign_id", "slot").agg(*_slot_aggregates())


def _campaigns_with_pending_work(queue: DataFrame) -> DataFrame:
    return (
        queue.where("state in ('queued', 'processing')")
        .select("campaign_id")
        .distinct()
    )


def find_finished_campaigns(
    idle_campaigns: DataFrame, slots: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return the idle campaigns that have no pending work, with their last activity time."""
    finished = idle_campaigns.join(
        _campaigns_with_pending_work(queue), "campaign_id", "left_anti"
    )
    return (
        slots.join(finished, "campaign_id", "left_semi")
        .groupBy("campaign_id")
        .agg(F.max("last_at").alias("last_at"))
    )


def sessionize_activity(
    slots: DataFrame,
    campaigns: DataFrame,
    queue: DataFrame,
    as_of: times.TimestampLike,
    idle_seconds: int = CAMPAIGN_IDLE_SECONDS,
) -> DataFrame:
    """Group each running campaign's ``count_activity_by_slot`` rows into sessions.

    ``completes`` is true for the last session if the campaign has been idle since and has no pending work.
    """
    campaign_window = Window.partitionBy("campaign_id").orderBy("first_at")
    is_new_session = (
        times.seconds_between(F.lag("last_at").over(campaign_window), "first_at")
        >= idle_seconds
    )
    pending = _campaigns_with_pending_work(queue).withColumn("has_work", F.lit(True))
    running = (
        campaigns.where("state = 'running'")
        .select("campaign_id")
        .join(pending, "campaign_id", "left")
    )
    is_idle = (
        times.seconds_between("last_at", times.timestamp_literal(as_of)) >= idle_seconds
    )
    return (
        slots.join(running, "campaign_id")
        .withColumn("after_gap", is_new_session)
        .withColumn("spell", F.count_if("after_gap").over(campaign_window))
        .groupBy("campaign_id", "spell", "has_work")
        .agg(*_slot_aggregates())
        .withColumn(
            "completes",
            F.isnull(F.lead("spell").over(campaign_window))
            & is_idle
            & F.isnull("has_work"),
        )
        .drop("spell", "has_work")
    )
