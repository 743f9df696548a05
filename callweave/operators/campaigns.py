"""Campaign settings and per-campaign reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, times
from callweave.functions.columns import ColumnOrName, fill_null, fill_nulls_with_zero
from callweave.operators.runs import is_transfer, with_fields
from callweave.operators.scaling import with_computed

QUEUE_STATES = ("queued", "processing", "processed", "failed")
UNCONNECTED_STATUSES = ("failed", "busy", "no-answer")
BATCH_EVENTS = ("batch_scheduled", "batch_completed", "batch_failed")
STUCK_AFTER_SECONDS = 300


def with_metadata(campaigns: DataFrame) -> DataFrame:
    """Add the parsed ``metadata`` column, which holds concurrency, schedule and circuit breaker settings."""
    return with_computed(campaigns, metadata=jsons.parse("orchestrator_metadata"))


def calling_hours(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's weekly ``slots`` and time ``zone``; the zone is null if calling is unrestricted.

    Calling is unrestricted when the schedule is disabled, has no slots or has an invalid time zone.
    """
    zone = jsons.string("metadata", "schedule_config.timezone", "UTC")
    slots = F.transform(
        F.filter(
            jsons.elements("metadata", "schedule_config.slots"),
            lambda slot: jsons.is_object(slot),
        ),
        lambda slot: F.struct(
            jsons.number(slot, "day_of_week").alias("weekday"),
            jsons.string(slot, "start_time").alias("start"),
            jsons.string(slot, "end_time").alias("end"),
        ),
    )
    is_restricted = (
        jsons.boolean("metadata", "schedule_config.enabled")
        & (F.size("slots") > 0)
        & times.is_valid_zone(zone)
    )
    schedules = with_computed(with_metadata(campaigns), slots=slots)
    return with_computed(schedules, zone=F.when(is_restricted, zone)).select(
        "campaign_id", "zone", "slots"
    )


def with_hours_check(df: DataFrame, ts_col: ColumnOrName) -> DataFrame:
    """Add the local time of ``ts_col`` and a ``within_hours`` flag to rows joined with ``calling_hours``."""
    local_ts = F.from_utc_timestamp(ts_col, F.col("zone"))
    weekday = F.col("local_weekday")
    time = F.col("local_time")
    in_slot = F.exists(
        "slots",
        lambda slot: (slot["weekday"] == weekday)
        & (slot["start"] <= time)
        & (time < slot["end"]),
    )
    return (
        with_computed(
            df,
            local_weekday=F.weekday(local_ts),
            local_time=F.date_format(local_ts, "HH:mm"),
        )
        .withColumn("within_hours", F.isnull("zone") | fill_null(in_slot, False))
        .drop("zone", "slots")
    )


def calling_hours_audit(runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Check whether each campaign call started within its campaign's calling hours."""
    calls = runs.select("run_id", "campaign_id", "created_at").join(
        calling_hours(campaigns), "campaign_id"
    )
    return with_hours_check(calls, "created_at").select(
        "run_id", "campaign_id", "local_weekday", "local_time", "within_hours"
    )


def queue_stats(
    campaigns: DataFrame, queue: DataFrame, as_of: times.TimestampLike
) -> DataFrame:
    """Count each campaign's attempts by state, and its queued retries that are due or still waiting."""
    state = F.col("state")
    is_due = F.col("scheduled_for") <= times.timestamp_literal(as_of)
    counts = queue.groupBy("campaign_id").agg(
        F.count("*").alias("attempts"),
        *(F.count_if(state == name).alias(name) for name in QUEUE_STATES),
        F.count_if((state == "queued") & is_due).alias("retries_due"),
        F.count_if((state == "queued") & ~is_due).alias("retries_waiting"),
    )
    return campaigns.join(counts, "campaign_id", "left").select(
        "campaign_id", *fill_nulls_with_zero(*counts.columns[1:])
    )


def _contact_counts(queue: DataFrame) -> DataFrame:
    return (
        queue.where("parent_queued_run_id is null")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.col("state") == "processed").alias("processed_rows"),
        )
    )


def progress(
    campaigns: DataFrame, queue: DataFrame, runs: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Count each campaign's dialled contacts and the calls that failed to connect.

    The latest callback determines a call's status. Runs that predate the callback stream fall back to their logs.
    """
    latest_statuses = statuses.groupBy("run_id").agg(
        F.max_by("status", F.struct("ts", "webhook_id")).alias("last_status")
    )
    log = jsons.parse(
        "logs",
        jsons.build_object_schema(
            telephony_status_callbacks=f"array<{jsons.build_object_schema('status')}>"
        ),
    )
    last_logged_status = F.try_element_at(
        F.array_compact(log["telephony_status_callbacks"]), F.lit(-1)
    )["status"]
    is_unconnected = F.lower(F.coalesce("last_status", "last_logged")).isin(
        *UNCONNECTED_STATUSES
    )
    failure_counts = (
        runs.where("campaign_id is not null")
        .select(
            "run_id",
            "campaign_id",
            F.when(F.col("logs") != "{}", last_logged_status).alias("last_logged"),
        )
        .withColumn("last_logged", jsons.string("last_logged"))
        .join(latest_statuses, "run_id", "left")
        .groupBy("campaign_id")
        .agg(F.count_if(is_unconnected).alias("failed_calls"))
    )
    return (
        campaigns.select("campaign_id", "state")
        .join(_contact_counts(queue), "campaign_id", "left")
        .join(failure_counts, "campaign_id", "left")
        .select(
            "campaign_id",
            "state",
            *fill_nulls_with_zero("total_rows", "processed_rows"),
            fill_null(F.expr("100 * processed_rows / total_rows"), 0.0).alias(
                "progress_percent"
            ),
            *fill_nulls_with_zero("failed_calls"),
        )
    )


def economics(
    campaigns: DataFrame, queue: DataFrame, runs: DataFrame, costs: DataFrame
) -> DataFrame:
    """Aggregate each campaign's costs and charges, including cost per transfer and the cost of retries."""
    retries = queue.where("retry_count > 0").select(
        "queued_run_id", F.lit(True).alias("is_retry")
    )
    is_retry = F.col("is_retry")
    campaign_totals = (
        with_fields(runs.where("campaign_id is not null"), "disposition")
        .select(
            "run_id", "campaign_id", "queued_run_id", is_transfer().alias("is_transfer")
        )
        .join(costs.select("run_id", "total_cost_usd", "charge_usd"), "run_id", "left")
        .join(retries, "queued_run_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if("is_transfer").alias("transfer_count"),
            F.count_if(F.col("is_transfer") & is_retry).alias("retry_transfer_count"),
            F.sum("total_cost_usd").cast("double").alias("cost_usd"),
            F.sum(F.when(is_retry, F.col("total_cost_usd")))
            .cast("double")
            .alias("retry_cost_usd"),
            F.sum("charge_usd").cast("double").alias("charge_usd"),
        )
    )
    return (
        campaigns.select("campaign_id")
        .join(_contact_counts(queue), "campaign_id", "left")
        .join(campaign_totals, "campaign_id", "left")
        .select(
            "campaign_id",
            fill_null("total_rows", 0).alias("contact_count"),
            *fill_nulls_with_zero(*campaign_totals.columns[1:]),
            F.try_divide(fill_null("cost_usd", 0), "transfer_count").alias(
                "cost_per_transfer"
            ),
        )
    )


def stuck_batches(
    campaigns: DataFrame,
    as_of: times.TimestampLike,
    timeout_seconds: float = STUCK_AFTER_SECONDS,
) -> DataFrame:
    """Find dialling batches in each campaign's log that stayed open longer than ``timeout_seconds``.

    A batch ends at the next batch event of any type. If there is none, it is still open at ``as_of``.
    """
    indexed_logs = F.transform(
        "logs",
        lambda entry, index: F.struct(
            entry["ts"].alias("ts"),
            index.alias("position"),
            entry["event"].alias("event"),
        ),
    )
    batch_entries = F.filter(
        indexed_logs,
        lambda entry: F.isnotnull(entry["ts"]) & entry["event"].isin(*BATCH_EVENTS),
    )
    entry_pairs = F.zip_with(
        "entries",
        F.slice("entries", 2, F.size("entries")),
        lambda entry, next_entry: F.struct(
            entry.alias("entry"), next_entry.alias("following")
        ),
    )
    open_seconds = times.seconds_between(
        "entry.ts", F.coalesce("following.ts", times.timestamp_literal(as_of))
    )
    return (
        campaigns.select("campaign_id", F.sort_array(batch_entries).alias("entries"))
        .select("campaign_id", F.inline(entry_pairs))
        .where(
            (F.col("entry.event") == "batch_scheduled")
            & (open_seconds > timeout_seconds)
        )
        .select(
            "campaign_id",
            "entry.position",
            F.col("entry.ts").alias("scheduled_at"),
            open_seconds.cast("double").alias("open_seconds"),
            F.col("following.event").alias("ended_by"),
        )
    )
