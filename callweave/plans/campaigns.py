"""Campaign jobs for contact list loading, dialling, retries and reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import views
from callweave.functions import times
from callweave.functions.times import SNAPSHOT_TIME, TimestampLike
from callweave.operators import (
    attempts,
    breaker,
    campaigns,
    carriers,
    contacts,
    dialling,
    exports,
    graphs,
    launches,
    limits,
    retries,
)
from callweave.operators.scaling import filter_by_ids
from callweave.plans.billing import compute_run_costs, compute_quota_status
from callweave.sources import results
from callweave.sources.files import publish_export, load_text_files
from callweave.sources.folders import materialize
from callweave.sources.results import FIRST_BATCHES, LAUNCHED_ATTEMPTS
from callweave.sources.tables import (
    DEFINITIONS,
    ORGANIZATIONS,
    WEBHOOKS,
    WORKFLOWS,
    AppendOnlyTable,
    SnapshotTable,
    Table,
)
from callweave.sources.warehouse import Warehouse

__all__ = [
    "build_call_contexts",
    "call_rate_audit",
    "calling_hours_audit",
    "campaign_economics",
    "campaign_progress",
    "check_template_coverage",
    "claim_next_batch",
    "concurrency_peaks",
    "create_redial_campaigns",
    "export_contact_results",
    "failure_rate_window",
    "launch_campaigns",
    "load_campaign_contacts",
    "queue_stats",
    "reconcile_dialling",
    "retry_lineage",
    "schedule_retries",
    "stuck_batches",
    "validate_contact_lists",
]

LIST_VIOLATIONS = SnapshotTable(
    "contact_list_violations",
    ("file_key", "row_number", "reason"),
    "file_key string, row_number bigint, reason string, phone_number string, first_row bigint",
)
LIST_VERDICTS = SnapshotTable(
    "contact_list_verdicts",
    ("file_key",),
    "file_key string, is_valid boolean, violation_count bigint, error string",
)
FINAL_FAILURES = AppendOnlyTable(
    "final_failures",
    ("parent_queued_run_id",),
    "parent_queued_run_id bigint, campaign_id bigint, reason string",
)
FAILURE_COUNTS = Table(
    "final_failure_counts", ("campaign_id",), "campaign_id bigint, failed_rows bigint"
)
BLOCKED_CAMPAIGNS = Table(
    "blocked_campaigns",
    ("campaign_id",),
    "campaign_id bigint, blockers array<string>, load_error string",
)
CONTACT_RESULT_FILES = Table(
    "contact_result_files",
    ("file_key",),
    "file_key string, campaign_id bigint, row_count bigint",
)


def _find_coverage_gaps(
    warehouse: Warehouse,
    campaigns_to_check: DataFrame,
    lists: DataFrame,
    records: DataFrame,
) -> DataFrame:
    released_definitions = warehouse.read(views.workflows).selectExpr(
        "workflow_id", "released_definition_id as definition_id"
    )
    campaign_definitions = campaigns_to_check.join(
        released_definitions, "workflow_id"
    ).selectExpr("campaign_id", "source_id as file_key", "definition_id")
    used_definitions = warehouse.spread(DEFINITIONS).join(
        campaign_definitions.select("definition_id").distinct(),
        "definition_id",
        "left_semi",
    )
    required_variables = materialize(
        campaign_definitions.join(
            graphs.required_variables(used_definitions), "definition_id"
        )
    )
    return contacts.find_coverage_gaps(
        contacts.parse_list_headers(lists), records, required_variables
    )


def _read_contact_lists(
    warehouse: Warehouse, pending_campaigns: DataFrame, folder: str | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the contact lists of ``pending_campaigns``, their parsed records, and the campaigns with their load outcomes."""
    file_keys = pending_campaigns.selectExpr("source_id as file_key").distinct()
    lists = load_text_files(warehouse, "contact_list", folder).join(
        file_keys, "file_key", "left_semi"
    )
    records = materialize(contacts.parse_list_records(lists))
    validation_results = contacts.verdicts(
        lists, contacts.find_violations(contacts.parse_list_headers(lists), records)
    )
    return (
        lists,
        records,
        materialize(
            contacts.load_outcomes(
                pending_campaigns, validation_results, contacts.build_contacts(records)
            )
        ),
    )


def _build_missing_queue_rows(
    campaigns_to_load: DataFrame,
    records: DataFrame,
    queue: DataFrame,
    as_of: TimestampLike,
) -> DataFrame:
    """Build queue rows for the contacts of ``campaigns_to_load`` that are not yet queued."""
    campaign_contacts = contacts.build_contacts(records).join(
        campaigns_to_load.selectExpr("campaign_id", "source_id as file_key"), "file_key"
    )
    unqueued_attempts = dialling.filter_unqueued_attempts(
        campaign_contacts.withColumn("retry_count", F.lit(0)), queue
    )
    return dialling.as_queue_rows(unqueued_attempts, queue, as_of)


def validate_contact_lists(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Validate contact lists before a campaign starts and report the rows that cannot be dialled.

    Reads the stored lists, or the files under ``folder`` if given. Writes ``contact_list_violations``
    and one row per file to ``contact_list_verdicts``.
    """
    warehouse = Warehouse(spark, source, target)
    lists = load_text_files(warehouse, "contact_list", folder)
    violations = warehouse.replace(
        LIST_VIOLATIONS,
        contacts.find_violations(
            contacts.parse_list_headers(lists), contacts.parse_list_records(lists)
        ),
    )
    warehouse.replace(LIST_VERDICTS, contacts.verdicts(lists, violations))
    return violations


def check_template_coverage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Find template variables that an agent requires but a contact list does not provide.

    Returns one row per campaign and required variable with no matching column, and one per list row
    in which a required variable is blank.
    """
    warehouse = Warehouse(spark, source, target)
    lists = load_text_files(warehouse, "contact_list", folder)
    return _find_coverage_gaps(
        warehouse,
        warehouse.read(views.campaign_settings),
        lists,
        contacts.parse_list_records(lists),
    )


def load_campaign_contacts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None,
    as_of: TimestampLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the contact lists of new campaigns into the call queue and return the inserted rows.

    Only missing rows are inserted and campaign state is updated last, so a rerun completes an
    interrupted load. A campaign with a missing or invalid list is marked as failed with the error.
    """
    warehouse = Warehouse(spark, source, target)
    # Follow-up campaigns are created with their queue rows and have no contact list to load.
    pending_campaigns = warehouse.read(views.campaigns).where(
        "state in ('created', 'syncing') and parent_campaign_id is null"
    )
    _, records, outcomes = _read_contact_lists(warehouse, pending_campaigns, folder)
    started_campaigns = outcomes.where("state = 'running'")
    queue = warehouse.read(views.call_queue)
    inserted_rows = warehouse.append(
        results.LOADED_ATTEMPTS,
        _build_missing_queue_rows(started_campaigns, records, queue, as_of),
    )
    views.store_edits(
        warehouse, results.LOAD_OUTCOMES, outcomes, views.campaign_settings
    )
    return inserted_rows.join(started_campaigns, "campaign_id").select(
        "campaign_id", "source_uuid", "context_variables", "total_rows"
    )


def launch_campaigns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None,
    as_of: TimestampLike = SNAPSHOT_TIME,
    size: int = dialling.BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Validate and launch each new campaign, or report all of its launch blockers.

    A campaign requires an agent, a valid list covering the agent's variables, enough lines, a phone number and quota.
    Blocked campaigns are recorded in ``blocked_campaigns`` and retried on the next run. The rest have their contacts
    queued and a first batch claimed. Campaign state is updated last, so a restart resumes the same launch.
    """
    warehouse = Warehouse(spark, source, target)
    new_campaigns = warehouse.read(views.campaigns).where(
        "state = 'created' and parent_campaign_id is null"
    )
    lists, records, outcomes = _read_contact_lists(warehouse, new_campaigns, folder)
    tenants = warehouse.read(ORGANIZATIONS).join(
        outcomes, "organization_id", "left_semi"
    )
    checked_campaigns = launches.with_blockers(
        outcomes,
        warehouse.read(WORKFLOWS),
        _find_coverage_gaps(warehouse, outcomes, lists, records),
        tenants.join(
            compute_quota_status(warehouse, tenants, as_of), "organization_id"
        ),
        warehouse.read(views.phone_numbers),
    )
    checked_campaigns = materialize(checked_campaigns)
    is_launchable = F.size("blockers") == 0
    warehouse.upsert(
        BLOCKED_CAMPAIGNS,
        checked_campaigns.where(~is_launchable),
        replacing=checked_campaigns.select("campaign_id"),
    )

    launchable_campaigns = checked_campaigns.where(is_launchable).withColumn(
        "started_at", times.timestamp_literal(as_of)
    )
    warehouse.append(
        LAUNCHED_ATTEMPTS,
        _build_missing_queue_rows(
            launchable_campaigns, records, warehouse.read(views.call_queue), as_of
        ),
    )
    campaigns_without_batch = launchable_campaigns.join(
        warehouse.read(FIRST_BATCHES), "campaign_id", "left_anti"
    )
    queue = filter_by_ids(
        warehouse.read(views.call_queue), campaigns_without_batch, "campaign_id"
    )
    warehouse.append(
        FIRST_BATCHES,
        dialling.next_batch(campaigns_without_batch, queue, as_of, size, seed),
    )
    warehouse.upsert(results.LAUNCHES, launchable_campaigns)
    return launches.summary(
        checked_campaigns,
        warehouse.read(LAUNCHED_ATTEMPTS),
        warehouse.read(FIRST_BATCHES),
    )


def claim_next_batch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: TimestampLike = SNAPSHOT_TIME,
    size: int = dialling.BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Claim the next ``size`` calls to dial for each campaign that is running and within its calling hours.

    Due retries take priority. Claimed rows are marked ``processing`` so that the next batch skips them.
    """
    warehouse = Warehouse(spark, source, target)
    current_campaigns = warehouse.read(views.campaigns)
    queue = warehouse.read(views.call_queue)
    batch = materialize(
        dialling.next_batch(current_campaigns, queue, as_of, size, seed)
    )
    warehouse.append(results.CLAIMED_ATTEMPTS, batch)
    due_id = F.when(F.isnotnull("scheduled_for"), F.col("queued_run_id")).alias(
        "due_queued_run_id"
    )
    return batch.select(
        "campaign_id",
        "position",
        "queued_run_id",
        due_id,
        "scheduled_for",
        "candidate_count",
    )


def build_call_contexts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the agent's initial context for each queued call: contact data, both phone numbers and the campaign.

    Retries are also tagged as such, along with the retry reason.
    """
    warehouse = Warehouse(spark, source, target)
    queue = warehouse.spread(views.call_queue)
    return dialling.call_contexts(
        queue, warehouse.read(views.campaigns), warehouse.read(views.phone_numbers)
    )


def schedule_retries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: TimestampLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Schedule retries for unreached contacts according to their campaign's retry policy, and record final failures.

    Failures are keyed by attempt in ``final_failures`` and aggregated from there into
    ``final_failure_counts``, so a rerun neither duplicates retries nor double-counts failures.
    """
    warehouse = Warehouse(spark, source, target)
    queue = warehouse.read(views.call_queue)
    missed_attempts = retries.find_missed_attempts(
        warehouse.spread(views.live_runs), as_of
    )
    retry_plan = materialize(
        retries.plan_retries(
            missed_attempts, queue, warehouse.read(views.campaign_settings)
        )
    )

    is_retry = F.col("action") == "retry"
    retry_attempts = retry_plan.where(is_retry).withColumnRenamed(
        "reason", "retry_reason"
    )
    warehouse.append(
        results.SCHEDULED_RETRIES, dialling.as_queue_rows(retry_attempts, queue, as_of)
    )
    warehouse.insert_absent(FINAL_FAILURES, retry_plan.where(~is_retry))
    warehouse.upsert(
        FAILURE_COUNTS,
        warehouse.read(FINAL_FAILURES)
        .groupBy("campaign_id")
        .agg(F.count("*").alias("failed_rows")),
    )

    retry_columns = ("source_uuid", "retry_count", "scheduled_for", "context_variables")
    return retry_plan.select(
        "parent_queued_run_id",
        "campaign_id",
        "reason",
        "action",
        *(F.when(is_retry, F.col(name)).alias(name) for name in retry_columns),
    )


def retry_lineage(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Trace every attempt to reach a contact back to that contact's first queue row.

    Returns each attempt's root, its depth and the size of its retry tree. Attempts with a broken parent
    chain are excluded.
    """
    return retries.with_attempt_count(
        retries.resolve_retry_lineage(
            Warehouse(spark, source, target).read(views.call_queue)
        )
    )


def create_redial_campaigns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    reasons: Sequence[str] = tuple(retries.REASON_TAGS),
    as_of: TimestampLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Create a follow-up campaign for each completed campaign's unreached contacts, and return those contacts.

    ``reasons`` may include ``busy``, ``no_answer`` and ``voicemail``. A parent is marked redialed only
    after its follow-up campaign and queue rows are written, so a restart resumes the same follow-up.
    """
    warehouse = Warehouse(spark, source, target)
    existing_campaigns = warehouse.read(views.campaigns)
    queue = warehouse.read(views.call_queue)
    parent_campaigns = retries.filter_redialable_campaigns(existing_campaigns)
    candidates = materialize(
        retries.find_redial_candidates(
            parent_campaigns, queue, warehouse.spread(views.live_runs), reasons
        )
    )

    new_campaigns = warehouse.append(
        results.FOLLOW_UP_CAMPAIGNS,
        retries.follow_up_campaigns(candidates, existing_campaigns, as_of),
    )
    follow_ups = (
        new_campaigns.union(existing_campaigns)
        .select("parent_campaign_id", "campaign_id")
        .dropna()
    )
    unqueued_attempts = dialling.filter_unqueued_attempts(
        retries.follow_up_attempts(candidates, follow_ups), queue
    )
    warehouse.append(
        results.FOLLOW_UP_ATTEMPTS,
        dialling.as_queue_rows(unqueued_attempts, queue, as_of),
    )
    redialed_parents = retries.mark_redialed(parent_campaigns, follow_ups)
    views.store_edits(
        warehouse, results.REDIAL_MARKS, redialed_parents, views.campaign_settings
    )
    return candidates


def campaign_progress(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report each campaign's progress: contacts dialled out of the total, and calls that failed to connect."""
    warehouse = Warehouse(spark, source, target)
    statuses = carriers.callback_statuses(warehouse.spread(WEBHOOKS))
    return campaigns.progress(
        *map(warehouse.read, (views.campaigns, views.call_queue, views.updated_runs)),
        statuses,
    )


def queue_stats(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: TimestampLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Summarize each campaign's queue, to distinguish stalled campaigns from waiting ones.

    Counts attempts per state, and splits queued retries into those due at ``as_of`` and those scheduled
    for later.
    """
    warehouse = Warehouse(spark, source, target)
    return campaigns.queue_stats(
        warehouse.read(views.campaigns), warehouse.read(views.call_queue), as_of
    )


def campaign_economics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute each campaign's cost per transfer, and the cost and outcomes of its retries."""
    warehouse = Warehouse(spark, source, target)
    runs = warehouse.spread(views.reviewed_runs).where("campaign_id is not null")
    settings = warehouse.read(views.campaign_settings)
    queue = warehouse.read(views.call_queue)
    return campaigns.economics(
        settings, queue, runs, compute_run_costs(warehouse, runs)
    )


def export_contact_results(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    campaign_id: int | None = None,
    rows_per_file: int = exports.ROWS_PER_FILE,
) -> DataFrame:
    """Export contact lists with each contact's results as CSV files under ``contact_results``.

    Each row aggregates all attempts to reach one contact: its calls, last outcome, extracted variables and cost.
    A rerun overwrites its own files, and exporting one campaign does not affect the others.
    """
    warehouse = Warehouse(spark, source, target)
    campaign_filter = (
        F.isnotnull("campaign_id")
        if campaign_id is None
        else F.col("campaign_id") == campaign_id
    )
    queue = warehouse.read(views.call_queue).where(campaign_filter)
    runs = warehouse.spread(views.reviewed_runs).where(campaign_filter)
    contact_results = exports.number_contacts(
        attempts.contact_results(queue, runs, compute_run_costs(warehouse, runs))
    )
    publish_export(
        warehouse,
        CONTACT_RESULT_FILES,
        exports.build_contact_files(contact_results, rows_per_file),
        "contact_results",
        campaign_filter,
    )
    return contact_results.drop("position")


def reconcile_dialling(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile every attempt in the queue with its runs and carrier callbacks, returning one ``finding`` each.

    This detects contacts that were dialled twice, calls that never reached a carrier, and stale queue
    states.
    """
    warehouse = Warehouse(spark, source, target)
    callbacks = carriers.callback_statuses(warehouse.spread(WEBHOOKS))
    return attempts.audit_dial_attempts(
        warehouse.read(views.call_queue),
        warehouse.spread(views.updated_runs),
        callbacks,
    )


def calling_hours_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Check whether each campaign call was placed at a local time allowed by the campaign's schedule."""
    warehouse = Warehouse(spark, source, target)
    return campaigns.calling_hours_audit(
        warehouse.read(views.runs), warehouse.read(views.campaign_settings)
    )


def call_rate_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare each tenant's campaign call starts with the rate limit, over a one-second window ending at each call.

    Carriers throttle accounts that dial too fast, so ``over_limit`` flags calls that exceeded the limit.
    """
    warehouse = Warehouse(spark, source, target)
    return limits.call_rates(
        warehouse.read(views.runs), warehouse.read(views.campaign_settings)
    )


def concurrency_peaks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count concurrent calls at the start of each campaign call, to detect breaches and size a tenant's limit.

    Calls are counted per tenant and per caller number, and each row includes both peaks.
    """
    warehouse = Warehouse(spark, source, target)
    statuses = carriers.callback_statuses(warehouse.spread(WEBHOOKS))
    runs = warehouse.read(views.updated_runs)
    settings = warehouse.read(views.campaign_settings)
    return limits.concurrency(runs, settings, warehouse.read(ORGANIZATIONS), statuses)


def failure_rate_window(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay each campaign's circuit breaker by computing the sliding-window failure rate at the end of every call.

    Unlike the alerts, this ignores pauses, so it shows how long the failure rate stayed high and helps to
    tune thresholds.
    """
    warehouse = Warehouse(spark, source, target)
    outcomes = breaker.call_outcomes(
        carriers.callback_statuses(warehouse.spread(WEBHOOKS)),
        warehouse.read(views.runs),
    )
    return breaker.failure_rates(outcomes, warehouse.read(views.campaign_settings))


def stuck_batches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: TimestampLike = SNAPSHOT_TIME,
    after_seconds: float = campaigns.STUCK_AFTER_SECONDS,
) -> DataFrame:
    """List batches not finished within ``after_seconds`` (five minutes by default), which may indicate a lost worker."""
    return campaigns.stuck_batches(
        Warehouse(spark, source, target).read(views.campaign_settings),
        as_of,
        after_seconds,
    )
