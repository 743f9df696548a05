"""Brute-force reference implementations for contact lists, the call queue, retries, limits and the circuit breaker."""

import csv
import hashlib
import io
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import zip_longest

from tests.bruteforce import agents, billing, conversations
from tests.bruteforce import common as c
from tests.bruteforce.common import Row, flag, number, obj, string
from tests.bruteforce.telephony import TERMINAL_STATUSES, group_callbacks_by_run

RETRY_REASONS = {
    "telephony_busy": "busy",
    "telephony_no-answer": "no_answer",
    "voicemail_detected": "voicemail",
}


def _read_contact_lists(db):
    """Map each contact list's file key to its normalized header and its records, keyed by row number."""
    contact_lists = {}
    for file in db.files("contact_list"):
        header, *records = list(csv.reader(io.StringIO(file.content, newline=""))) or [
            []
        ]
        contact_lists[file.file_key] = [c.trim(name).lower() for name in header], dict(
            enumerate(records, 2)
        )
    return contact_lists


def _get_cell(header, record, name):
    return c.trim("".join(record[header.index(name) :][:1]))


def validate_contact_lists(db):
    for file_key, (header, records) in _read_contact_lists(db).items():
        if not records or "phone_number" not in header:
            yield file_key, 1, "no_phone_column" if records else "no_rows", None, None
            continue
        first_row_by_phone = {}
        for row_number, record in records.items():
            phone = _get_cell(header, record, "phone_number")
            if phone and not phone.startswith("+"):
                yield file_key, row_number, "missing_plus", phone, None
            if phone and first_row_by_phone.setdefault(phone, row_number) != row_number:
                yield file_key, row_number, "duplicate_phone", phone, first_row_by_phone[
                    phone
                ]


def check_template_coverage(db):
    contact_lists = _read_contact_lists(db)
    required_variables = c.group_by(agents.required_variables(db), 0)
    for campaign in db.campaigns:
        header, records = contact_lists.get(campaign.source_id, ([], {}))
        for _, name in (
            required_variables[db.workflow(campaign).released_definition_id]
            if records
            else []
        ):
            if name not in header:
                yield campaign.campaign_id, name, 1, "missing_column"
            else:
                blank_rows = (
                    row
                    for row, record in records.items()
                    if not _get_cell(header, record, name)
                )
                yield from (
                    (campaign.campaign_id, name, row, "blank_value")
                    for row in blank_rows
                )


def _get_attempt_keys(db):
    return {
        (row.campaign_id, row.source_uuid, row.retry_count) for row in db.queued_runs
    }


def load_campaign_contacts(db):
    invalid_files = {row[0] for row in validate_contact_lists(db)}
    attempt_keys = _get_attempt_keys(db)
    valid_lists = {
        key: content
        for key, content in _read_contact_lists(db).items()
        if key not in invalid_files
    }
    for campaign in db.campaigns:
        if (
            campaign.state in ("created", "syncing")
            and campaign.source_id in valid_lists
        ):
            header, records = valid_lists[campaign.source_id]
            padded_records = {
                row: dict(zip_longest(header, cells[: len(header)], fillvalue=""))
                for row, cells in records.items()
            }
            contacts = {
                row: context
                for row, context in padded_records.items()
                if context["phone_number"]
            }
            for row, context in contacts.items():
                source_uuid = f"csv_{hashlib.md5(campaign.source_id.encode()).hexdigest()[:8]}_row_{row - 1}"
                if (campaign.campaign_id, source_uuid, 0) not in attempt_keys:
                    yield campaign.campaign_id, source_uuid, c.dump(context), len(
                        contacts
                    )


def check_calling_hours(campaign, timestamp):
    """Return the local weekday, the local time and whether ``timestamp`` is within the campaign's calling hours."""
    schedule = c.members(obj(campaign.orchestrator_metadata), "schedule_config")
    zone = string(schedule, "timezone", "UTC")
    slots = [slot for _, slot in c.enumerate_objects(schedule, "slots")]
    if not (flag(schedule, "enabled") and slots and zone in c.TIMEZONES):
        return None, None, True
    weekday = c.local(timestamp, zone).weekday()
    time = c.local(timestamp, zone).strftime("%H:%M")
    windows = [
        (string(s, "start_time"), string(s, "end_time"))
        for s in slots
        if number(s, "day_of_week") == weekday
    ]
    return (
        weekday,
        time,
        any(None not in window and window[0] <= time < window[1] for window in windows),
    )


def _get_campaign_runs(db):
    matched_runs = (
        run for run in db.workflow_runs if run.campaign_id in db.campaigns_by_id
    )
    return [
        Row(run, campaign=db.campaigns_by_id[run.campaign_id]) for run in matched_runs
    ]


def calling_hours_audit(db):
    return [
        (
            run.run_id,
            run.campaign_id,
            *check_calling_hours(run.campaign, run.created_at),
        )
        for run in _get_campaign_runs(db)
    ]


def claim_next_batch(db):
    """Yield each running campaign's next batch. Unscheduled rows are selected at random, so their ID is None."""
    for campaign in db.campaigns:
        if campaign.state == "running" and check_calling_hours(campaign, c.NOW)[2]:
            queued_rows = [
                row
                for row in db.queued_runs
                if (row.campaign_id, row.state) == (campaign.campaign_id, "queued")
            ]
            due_rows = sorted(
                (r.scheduled_for, r.queued_run_id)
                for r in queued_rows
                if r.scheduled_for and r.scheduled_for <= c.NOW
            )
            candidates = due_rows + [
                (None, None) for row in queued_rows if row.scheduled_for is None
            ]
            for position, (scheduled_for, due_id) in enumerate(candidates[:10], 1):
                yield campaign.campaign_id, position, due_id, scheduled_for, len(
                    candidates
                )


def build_call_contexts(db):
    numbers_by_config = c.group_by(
        (phone for phone in db.phone_numbers if phone.is_active), "carrier_config_id"
    )
    for row in db.queued_runs:
        context = obj(row.context_variables)
        config_id = db.campaigns_by_id.get(row.campaign_id, Row()).carrier_config_id
        if (
            row.state == "queued"
            and string(context, "phone_number")
            and numbers_by_config[config_id]
        ):
            caller = min(
                numbers_by_config[config_id], key=lambda phone: phone.number_id
            )
            call = {
                "campaign_id": row.campaign_id,
                "telephony_configuration_id": config_id,
                "source_uuid": row.source_uuid,
            }
            call |= {
                "provider": caller.provider,
                "caller_number": caller.address,
                "called_number": context["phone_number"],
            }
            tags = [
                "retry",
                "retry_reason_" + string(context, "retry_reason", "unknown"),
            ]
            yield row.queued_run_id, row.campaign_id, c.dump(context | call), (
                tags if flag(context, "is_retry") else []
            )


def _plan_retries(db, get_retry_reason):
    """Yield a retry plan for each eligible queue row.

    ``get_retry_reason`` maps the row's runs to a retry reason and the timestamp the retry delay starts from.
    """
    runs_by_queue_id = c.group_by(db.workflow_runs, "queued_run_id")
    attempt_keys = _get_attempt_keys(db)
    for row in db.queued_runs:
        if (
            runs_by_queue_id[row.queued_run_id]
            and row.campaign_id in db.campaigns_by_id
        ):
            reason, missed_at = get_retry_reason(runs_by_queue_id[row.queued_run_id])
            config = obj(db.campaigns_by_id[row.campaign_id].retry_config)
            attempt = row.retry_count + 1
            child_key = row.campaign_id, f"{row.source_uuid}_retry_{attempt}", attempt
            retry_enabled = (
                reason
                and flag(config, "enabled", True)
                and flag(config, f"retry_on_{reason}", reason != "voicemail")
            )
            if retry_enabled and child_key not in attempt_keys:
                due_at = c.add_seconds(
                    missed_at, number(config, "retry_delay_seconds", 120)
                )
                has_retries_left = row.retry_count < number(config, "max_retries", 1)
                yield Row(
                    row,
                    reason=reason,
                    child=child_key,
                    due=due_at,
                    allowed=has_retries_left,
                )


def schedule_retries(db):
    def get_retry_reason(runs):
        tags = c.call_tags(max(runs, key=c.by_age))
        return (
            next(
                (reason for tag, reason in RETRY_REASONS.items() if tag in tags), None
            ),
            c.NOW,
        )

    for plan in _plan_retries(db, get_retry_reason):
        retry_context = {
            "is_retry": True,
            "retry_attempt": plan.child[2],
            "retry_reason": plan.reason,
        }
        retry_action = (
            "retry",
            *plan.child[1:],
            plan.due,
            c.dump(obj(plan.context_variables) | retry_context),
        )
        action = (
            retry_action if plan.allowed else ("final_failure", None, None, None, None)
        )
        yield plan.queued_run_id, plan.campaign_id, plan.reason, *action


def retry_stream(db):
    callbacks = group_callbacks_by_run(db)

    def get_retry_reason(runs):
        missed_calls = [
            call
            for run in runs
            for call in callbacks[run.run_id]
            if call.status in ("busy", "no-answer")
        ]
        trigger = min(
            missed_calls,
            key=lambda call: (call.ts, call.webhook_id),
            default=Row(status=""),
        )
        return trigger.status.replace("-", "_"), trigger.ts

    return [
        (plan.queued_run_id, *plan.child, plan.reason, plan.due)
        for plan in _plan_retries(db, get_retry_reason)
        if plan.allowed
    ]


def retry_lineage(db):
    lineage = []
    for row in db.queued_runs:
        chain = [row]
        while chain and chain[-1].parent_queued_run_id is not None:
            parent = db.queued_runs_by_id.get(chain[-1].parent_queued_run_id)
            is_valid_parent = (
                parent and parent.campaign_id == row.campaign_id and parent not in chain
            )
            chain = [*chain, parent] if is_valid_parent else []
        if chain:
            lineage.append(
                (
                    row.queued_run_id,
                    row.campaign_id,
                    chain[-1].queued_run_id,
                    len(chain) - 1,
                )
            )
    counts_by_root = Counter(row[2] for row in lineage)
    return [(*row, counts_by_root[row[2]]) for row in lineage]


def create_redial_campaigns(db):
    root_ids = {row[:2]: row[2] for row in retry_lineage(db)}
    for root_id, runs in c.group_by(
        _get_campaign_runs(db),
        lambda run: root_ids.get((run.queued_run_id, run.campaign_id)),
    ).items():
        latest = max(runs, key=c.by_age)
        can_redial = latest.campaign.state == "completed" and not flag(
            obj(latest.campaign.orchestrator_metadata), "redialed"
        )
        if (
            root_id is not None
            and can_redial
            and set(c.call_tags(latest)) & set(RETRY_REASONS)
        ):
            root = db.queued_runs_by_id[root_id]
            yield root_id, root.campaign_id, latest.run_id, root.source_uuid, root.context_variables


def _group_first_attempts_by_campaign(db):
    return c.group_by(
        (row for row in db.queued_runs if row.parent_queued_run_id is None),
        "campaign_id",
    )


def campaign_progress(db):
    callbacks = group_callbacks_by_run(db)
    first_attempts = _group_first_attempts_by_campaign(db)
    failure_counts = Counter()
    for run in db.workflow_runs:
        logged_statuses = [
            string(entry, "status", "")
            for _, entry in c.enumerate_objects(
                obj(run.logs), "telephony_status_callbacks"
            )
        ]
        statuses = (
            [callback.status for callback in callbacks[run.run_id]]
            or logged_statuses
            or [""]
        )
        failure_counts[run.campaign_id] += statuses[-1].lower() in (
            "failed",
            "busy",
            "no-answer",
        )
    for campaign in db.campaigns:
        states = [row.state for row in first_attempts[campaign.campaign_id]]
        progress = (
            len(states),
            states.count("processed"),
            Fraction(100 * states.count("processed"), len(states) or 1),
        )
        yield campaign.campaign_id, campaign.state, *progress, failure_counts[
            campaign.campaign_id
        ]


def queue_stats(db):
    queues = c.group_by(db.queued_runs, "campaign_id")
    for campaign_id in db.campaigns_by_id:
        states = [row.state for row in queues[campaign_id]]
        due = [
            row.scheduled_for <= c.NOW
            for row in queues[campaign_id]
            if row.state == "queued" and row.scheduled_for
        ]
        state_counts = map(
            states.count, ("queued", "processing", "processed", "failed")
        )
        yield campaign_id, len(states), *state_counts, due.count(True), due.count(False)


def campaign_economics(db):
    costs = billing.run_costs(db)
    first_attempts = _group_first_attempts_by_campaign(db)
    runs_by_campaign = c.group_by(db.workflow_runs, "campaign_id")

    def sum_costs(runs, field="total"):
        return sum(costs[run.run_id][field] or 0 for run in runs if run.run_id in costs)

    for campaign_id in db.campaigns_by_id:
        runs = runs_by_campaign[campaign_id]
        retries = [
            run
            for run in runs
            if (db.queued_runs_by_id.get(run.queued_run_id, Row()).retry_count or 0) > 0
        ]
        transfer_counts = [
            sum(c.disposition(run) == "XFER" for run in group)
            for group in (runs, retries)
        ]
        amounts = (
            sum_costs(runs),
            sum_costs(retries),
            sum_costs(runs, "charge"),
            sum_costs(runs) / transfer_counts[0] if transfer_counts[0] else None,
        )
        yield campaign_id, len(first_attempts[campaign_id]), len(
            runs
        ), *transfer_counts, *amounts


def call_rate_audit(db):
    for tenant_id, runs in c.group_by(
        _get_campaign_runs(db), lambda run: run.campaign.organization_id
    ).items():
        for run in runs:
            count = sum(
                timedelta(0) <= run.created_at - other.created_at < timedelta(seconds=1)
                for other in runs
            )
            limit = run.campaign.rate_limit_per_second
            yield run.run_id, tenant_id, count, limit, count > limit


def concurrency_peaks(db):
    callbacks = group_callbacks_by_run(db)
    runs_with_callbacks = [
        run for run in _get_campaign_runs(db) if callbacks[run.run_id]
    ]
    for tenant_id, calls in c.group_by(
        runs_with_callbacks, lambda run: run.campaign.organization_id
    ).items():
        for call in calls:
            end_times = [
                callback.ts
                for callback in callbacks[call.run_id]
                if callback.status in TERMINAL_STATUSES
            ]
            call["end"] = min([*end_times, c.add_seconds(call.created_at, 1200)])
            call["line"] = string(obj(call.initial_context), "caller_number")
        for call in calls:
            lines = [
                other.line
                for other in calls
                if other is call or other.created_at <= call.created_at < other.end
            ]
            call.update(
                open=len(lines),
                on_line=None if call.line is None else lines.count(call.line),
            )
        tenant_limit = c.first(
            db.organizations_by_id.get(tenant_id, Row()).concurrent_call_limit, 2
        )
        tenant_peak, calls_by_line = max(call.open for call in calls), c.group_by(
            calls, "line"
        )
        for call in calls:
            limit = min(
                tenant_limit,
                c.whole(
                    obj(call.campaign.orchestrator_metadata),
                    "max_concurrency",
                    tenant_limit,
                ),
            )
            line_peak = call.on_line and max(
                other.on_line for other in calls_by_line[call.line]
            )
            yield call.run_id, tenant_id, call.open, call.on_line, limit, call.open > limit, tenant_peak, line_peak


def _get_breaker_outcomes(db):
    """Yield (campaign, settings, time-ordered call outcomes) for each campaign with the circuit breaker enabled."""
    callbacks = group_callbacks_by_run(db)
    for runs in c.group_by(_get_campaign_runs(db), "campaign_id").values():
        settings = c.members(
            obj(runs[0].campaign.orchestrator_metadata), "circuit_breaker"
        )
        terminal_callbacks = [
            [cb for cb in callbacks[run.run_id] if cb.status in TERMINAL_STATUSES][:1]
            for run in runs
        ]
        outcomes = [
            Row(cb, failed=cb.status in ("failed", "error"))
            for group in terminal_callbacks
            for cb in group
        ]
        if flag(settings, "enabled", True):
            yield runs[0].campaign, settings, sorted(
                outcomes, key=lambda outcome: (outcome.ts, outcome.webhook_id)
            )


def _evaluate_breaker(settings, outcomes, window_end):
    window_start = c.add_seconds(window_end, -number(settings, "window_seconds", 120))
    failure_flags = [
        outcome.failed
        for outcome in outcomes
        if window_start < outcome.ts <= window_end
    ]
    rate = Fraction(sum(failure_flags), len(failure_flags)) if failure_flags else None
    has_min_calls = bool(failure_flags) and len(failure_flags) >= number(
        settings, "min_calls_in_window", 5
    )
    return (
        len(failure_flags),
        sum(failure_flags),
        rate,
        has_min_calls and rate >= number(settings, "failure_threshold", 0.5),
    )


def failure_rate_window(db):
    for campaign, settings, outcomes in _get_breaker_outcomes(db):
        for outcome in outcomes:
            yield outcome.run_id, campaign.campaign_id, outcome.ts, outcome.failed, *_evaluate_breaker(
                settings, outcomes, outcome.ts
            )


def _find_breaches(db, errors):
    for campaign, settings, outcomes in _get_breaker_outcomes(db):
        resume_events = [
            entry
            for entry in campaign.logs
            if entry and entry.ts and entry.event == "campaign_resumed"
        ]
        history, tripped, trip_count = [], False, 0
        for entry in sorted(
            resume_events + errors.get(campaign.campaign_id, []) + outcomes,
            key=lambda e: e.ts,
        ):
            if entry.event:
                history, tripped = [], False
            elif not tripped:
                history.append(entry)
                count, failures, _, tripped = _evaluate_breaker(
                    settings, history, entry.ts
                )
                if tripped:
                    recent_failures, trip_count = [
                        e for e in reversed(history) if e.failed
                    ][:20], trip_count + 1
                    details = [e.run_id for e in recent_failures], [
                        e.status for e in recent_failures
                    ]
                    yield campaign.campaign_id, trip_count, entry.run_id, entry.status, entry.ts, count, failures, *details


def failure_alert_stream(db):
    return [
        (campaign_id, run_id, *rest)
        for campaign_id, _, run_id, _, *rest, _ in _find_breaches(db, {})
    ]


def campaign_breaker_stream(db):
    errors = [
        Row(event, failed=True, status="pipeline_error")
        for event in db.events("rtf-pipeline-error")
    ]
    return _find_breaches(
        db,
        c.group_by(
            errors,
            lambda error: db.workflow_runs_by_id.get(error.run_id, Row()).campaign_id,
        ),
    )


def campaign_inactivity_stream(db):
    callbacks = (
        webhook
        for webhook in db.carrier_webhooks_by_id.values()
        if webhook.kind == "status"
    )
    activity = c.group_by(
        callbacks,
        lambda webhook: db.workflow_runs_by_id.get(webhook.run_id, Row()).campaign_id,
    )
    pending_ids = {
        row.campaign_id
        for row in db.queued_runs
        if row.state in ("queued", "processing")
    }
    for campaign_id in (
        campaign.campaign_id for campaign in db.campaigns if campaign.state == "running"
    ):
        sessions = []
        for ts in sorted(webhook.ts for webhook in activity[campaign_id]):
            if not sessions or ts - sessions[-1][-1] >= timedelta(hours=1):
                sessions.append([])
            sessions[-1].append(ts)
        for session in sessions:
            should_complete = (
                session is sessions[-1]
                and c.NOW - session[-1] >= timedelta(hours=1)
                and campaign_id not in pending_ids
            )
            yield campaign_id, session[0], session[-1], len(session), should_complete


def stuck_batches(db):
    batch_events = ("batch_scheduled", "batch_completed", "batch_failed")
    for campaign in db.campaigns:
        entries = sorted(
            (e.ts, index, e.event)
            for index, e in enumerate(campaign.logs)
            if e and e.ts and e.event in batch_events
        )
        for (ts, index, event), (end, _, ended_by) in zip(
            entries, [*entries[1:], (c.NOW, None, None)], strict=False
        ):
            if event == "batch_scheduled" and c.seconds(end - ts) > 300:
                yield campaign.campaign_id, index, ts, c.seconds(end - ts), ended_by


def launch_campaigns(db):
    valid_files = set(_read_contact_lists(db)) - {
        row[0] for row in validate_contact_lists(db)
    }
    campaigns_missing_variables = {row[0] for row in check_template_coverage(db)}
    loaded_counts = Counter(row[0] for row in load_campaign_contacts(db))
    tenants_without_quota = {row[0] for row in billing.quota_status(db) if not row[-1]}
    for campaign in (
        campaign for campaign in db.campaigns if campaign.state == "created"
    ):
        phone_numbers = [
            phone
            for phone in db.phone_numbers
            if phone.organization_id == campaign.organization_id
            and campaign.carrier_config_id in (None, phone.carrier_config_id)
        ]
        max_concurrency = number(obj(campaign.orchestrator_metadata), "max_concurrency")
        active_count = sum(phone.is_active for phone in phone_numbers)
        limit = db.organizations_by_id.get(
            campaign.organization_id, Row()
        ).concurrent_call_limit
        checks = {
            "no_workflow": campaign.workflow_id not in db.workflows_by_id,
            "bad_list": campaign.source_id not in valid_files,
            "missing_variables": campaign.campaign_id in campaigns_missing_variables,
            "concurrency": max_concurrency is not None
            and (
                max_concurrency > (2 if limit is None else limit)
                or 0 < active_count < max_concurrency
            ),
            "no_telephony": not phone_numbers,
            "no_quota": campaign.organization_id in tenants_without_quota,
        }
        if blockers := [name for name, applies in checks.items() if applies]:
            yield campaign.campaign_id, blockers, "created", 0, 0, 0
            continue
        header, records = _read_contact_lists(db)[campaign.source_id]
        total = sum(
            bool(dict(zip_longest(header, cells[: len(header)]))["phone_number"])
            for cells in records.values()
        )
        ready_count = loaded_counts[campaign.campaign_id] + sum(
            (row.campaign_id, row.state) == (campaign.campaign_id, "queued")
            and (row.scheduled_for or c.NOW) <= c.NOW
            for row in db.queued_runs
        )
        batch_size = (
            min(ready_count, 10)
            if total and check_calling_hours(campaign, c.NOW)[2]
            else 0
        )
        yield campaign.campaign_id, [], (
            "running" if total else "completed"
        ), total, loaded_counts[campaign.campaign_id], batch_size


def reconcile_dialling(db):
    logged_ids = {
        row[0]
        for row in conversations.explode_run_logs(db)
        if row[1] == "callback" and row[-2]
    }
    confirmed_ids = logged_ids | set(group_callbacks_by_run(db))
    runs_by_queue_id = c.group_by(db.workflow_runs, "queued_run_id")
    for row in db.queued_runs:
        run_ids = [
            run.run_id
            for run in sorted(runs_by_queue_id[row.queued_run_id], key=c.by_age)
        ]
        confirmed_count = len(confirmed_ids.intersection(run_ids))
        findings = {
            "dialled_twice": len(run_ids) > 1,
            "dial_failed": row.state == "failed" and not confirmed_count,
            "state_behind": run_ids and row.state != "processed",
            "run_missing": row.state == "processed" and not run_ids,
            "claimed": row.state == "processing",
            "unconfirmed": run_ids and not confirmed_count,
            "dialled": confirmed_count,
        }
        finding = next(
            (name for name, applies in findings.items() if applies), "waiting"
        )
        yield row.queued_run_id, row.campaign_id, row.state, len(
            run_ids
        ), confirmed_count, [None, *run_ids][-1], finding


def export_contact_results(db):
    costs = billing.run_costs(db)
    runs_by_attempt = c.group_by(
        db.workflow_runs, lambda run: (run.queued_run_id, run.campaign_id)
    )
    for root_id, attempts in c.group_by(retry_lineage(db), lambda row: row[2]).items():
        root, calls = db.queued_runs_by_id[root_id], sorted(
            (r for row in attempts for r in runs_by_attempt[row[:2]]), key=c.by_age
        )
        variables = (
            item
            for run in calls
            for item in c.members(
                obj(run.gathered_context), "extracted_variables"
            ).items()
        )
        call_costs = [costs[run.run_id] for run in calls if run.run_id in costs]
        yield (
            root_id,
            root.campaign_id,
            root.source_uuid,
            string(obj(root.context_variables), "phone_number"),
            len(attempts),
            sum(
                db.queued_runs_by_id[row[0]].state in ("queued", "processing")
                for row in attempts
            ),
            len(calls),
            *((calls[-1].run_id, c.disposition(calls[-1])) if calls else (None, None)),
            "XFER" in map(c.disposition, calls),
            c.dump({name: value for name, value in variables if value is not None}),
            sum(cost.length for cost in call_costs),
            sum(cost.total for cost in call_costs),
        )
