"""Brute-force reference implementations for run reports, searches and listings."""

from collections import Counter
from datetime import UTC, datetime
from fractions import Fraction

from tests.bruteforce import common as c
from tests.bruteforce.common import number, obj, string

DURATION_BUCKETS = [
    ("0-10", 10),
    ("10-30", 30),
    ("30-60", 60),
    ("60-120", 120),
    ("120-180", 180),
    (">180", float("inf")),
]


def _has_invalid_duration(run):
    return (
        obj(run.usage_info).get("call_duration_seconds") is not None
        and c.usage_seconds(run) is None
    )


def _format_disposition(run):
    return c.first(c.disposition(run), "UNKNOWN").replace('"', "")


def _group_runs_by_day(db):
    def tenant_day_key(run):
        tenant = db.organizations_by_id.get(db.workflow(run).organization_id)
        return tenant and (
            tenant.organization_id,
            c.local(run.created_at, tenant.timezone).date(),
        )

    return {
        key: runs
        for key, runs in c.group_by(db.workflow_runs, tenant_day_key).items()
        if key
    }


def ingest_runs(db):
    for run in db.workflow_runs:
        phone_numbers = (
            string(obj(run.initial_context), f"{role}_number")
            for role in ("phone", "caller", "called")
        )
        metrics = (
            c.usage_seconds(run),
            c.cost_seconds(run),
            number(obj(run.cost_info), "total_cost_usd"),
        )
        base_fields = (
            run.run_id,
            db.workflow(run).organization_id,
            run.created_at.date(),
            bool(run.is_completed),
        )
        yield *base_fields, c.disposition(run), c.call_tags(
            run
        ), *phone_numbers, *metrics, _has_invalid_duration(run)


def daily_report(db):
    for key, runs in _group_runs_by_day(db).items():
        disposition_counts = Counter(map(_format_disposition, runs))
        ranked = sorted(
            disposition_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )
        others = (
            [("Other", sum(count for _, count in ranked[5:]))] if ranked[5:] else []
        )
        durations = [
            c.usage_seconds(run) or 0 for run in runs if not _has_invalid_duration(run)
        ]
        buckets = Counter(
            next(label for label, end in DURATION_BUCKETS if duration < end)
            for duration in durations
        )
        for section, rows, total in (
            (
                "summary",
                [("runs", len(runs)), ("transfers", disposition_counts["XFER"])],
                len(runs),
            ),
            ("disposition", ranked[:5] + others, len(runs)),
            (
                "duration",
                [(label, buckets[label]) for label, _ in DURATION_BUCKETS],
                len(durations),
            ),
        ):
            for position, (label, count) in enumerate(rows, 1):
                yield *key, section, position, label, count, round(
                    Fraction(100 * count, total or 1), 2
                )


def export_daily_run_detail(db):
    for key, runs in _group_runs_by_day(db).items():
        for run in runs:
            customer_phone = string(obj(run.gathered_context), "customer_phone_number")
            phone = (
                customer_phone or string(obj(run.initial_context), "phone_number", "")
            ).replace('"', "")
            yield run.run_id, *key, db.workflow(run).name, phone, _format_disposition(
                run
            ), c.usage_seconds(run) or 0


def export_run_reports(db):
    def get_variables(run):
        return c.members(obj(run.gathered_context), "extracted_variables")

    costed_runs = [
        run
        for run in db.workflow_runs
        if run.is_completed and c.cost_seconds(run) is not None
    ]
    for scope, runs_by_scope_id in (
        ("campaign", c.group_by(costed_runs, "campaign_id")),
        ("workflow", c.group_by(costed_runs, "workflow_id")),
        (
            "organization",
            c.group_by(db.workflow_runs, lambda run: db.workflow(run).organization_id),
        ),
    ):
        runs_by_scope_id.pop(None, None)
        for scope_id, runs in runs_by_scope_id.items():
            runs.sort(key=c.by_age, reverse=True)
            names = list(
                dict.fromkeys(name for run in runs for name in get_variables(run))
            )
            for position, run in enumerate(runs, 1):
                base_path = (
                    f"/api/v1/public/download/workflow/{run.public_access_token}"
                )
                links = (
                    f"{base_path}/{name}" if run.public_access_token else ""
                    for name in ("transcript", "recording")
                )
                phone = string(obj(run.initial_context), "phone_number", "")
                values = [c.as_text(get_variables(run).get(name)) for name in names]
                base_fields = (
                    scope,
                    scope_id,
                    run.run_id,
                    position,
                    phone,
                    c.disposition(run) or "",
                    c.cost_seconds(run),
                )
                yield *base_fields, names, values, ", ".join(c.call_tags(run)), *links


def filter_runs(db):
    for run in db.workflow_runs:
        caller, called = (
            string(obj(run.initial_context), key, "")
            for key in ("caller_number", "called_number")
        )
        in_march = (
            datetime(2024, 3, 1, tzinfo=UTC)
            <= run.created_at
            <= datetime(2024, 3, 31, tzinfo=UTC)
        )
        cost_cents = 100 * number(obj(run.cost_info), "total_cost_usd", 0)
        searches = {
            "outcomes": c.disposition(run) in ("XFER", "NI")
            and run.is_completed
            and in_march,
            "tags": {"retry", "not_connected"} <= set(c.call_tags(run)),
            "numbers": "+1555" in caller and "12" in called,
            "wildcard": "5%5" in caller,
            "spend": 30 <= (c.usage_seconds(run) or 0) <= 120 and 1 <= cost_cents <= 5,
            "open": not run.is_completed,
        }
        yield from (
            (name, run.run_id, run.workflow_id, run.created_at)
            for name, is_match in searches.items()
            if is_match
        )


def _sort_by_duration(runs, sign):
    return sorted(
        runs,
        key=lambda run: (
            c.cost_seconds(run) is None,
            sign * (c.cost_seconds(run) or 0),
            run.run_id,
        ),
    )


def page_runs(db):
    for run in _sort_by_duration(db.workflow_runs, -1)[:50]:
        yield run.run_id, run.workflow_id, run.campaign_id, run.created_at, c.cost_seconds(
            run
        ), len(
            db.workflow_runs
        )


def page_runs_by_duration(db):
    for workflow_id, runs in c.group_by(db.workflow_runs, "workflow_id").items():
        for order, sign in (("asc", 1), ("desc", -1)):
            for index, run in enumerate(_sort_by_duration(runs, sign)[:100]):
                yield workflow_id, order, index + 1, index // 50 + 1, run.run_id, c.cost_seconds(
                    run
                ), len(
                    runs
                )


def list_all_runs(db):
    runs_with_owner = [
        run for run in db.workflow_runs if db.workflow(run).user_id is not None
    ]
    for index, run in enumerate(sorted(runs_with_owner, key=c.by_age, reverse=True)):
        workflow = db.workflow(run)
        tenant = (
            workflow.owner_organization_id
            if workflow.owner_organization_id in db.organizations_by_id
            else None
        )
        yield run.run_id, index + 1, index // 50 + 1, workflow.name, workflow.user_id, tenant, run.created_at


def workflow_counts(db):
    run_counts = Counter(run.workflow_id for run in db.workflow_runs)
    totals = Counter()
    for workflow in db.workflows:
        tenant = workflow.organization_id
        totals[tenant, "all", "all"] += 1
        totals[tenant, "status", workflow.status] += 1
        totals[tenant, "runs", str(workflow.workflow_id)] += run_counts[
            workflow.workflow_id
        ]
        if workflow.status == "active":
            totals[tenant, "folder", str(c.first(workflow.folder_id, "none"))] += 1
    return [(*key, total) for key, total in totals.items() if key[0] is not None]


def list_campaigns(db):
    queued_by_campaign = c.group_by(db.queued_runs, "campaign_id")
    for tenant, campaigns in c.group_by(db.campaigns, "organization_id").items():
        campaigns.sort(
            key=lambda campaign: (campaign.created_at, campaign.campaign_id),
            reverse=True,
        )
        for position, campaign in enumerate(campaigns, 1):
            states = [row.state for row in queued_by_campaign[campaign.campaign_id]]
            details = campaign.name, campaign.state, db.workflow(campaign).name
            yield tenant, position, campaign.campaign_id, *details, len(
                states
            ), states.count("processed")


def list_documents(db):
    for tenant, documents in c.group_by(
        (doc for doc in db.kb_documents if doc.is_active), "organization_id"
    ).items():
        documents.sort(key=lambda doc: (doc.created_at, doc.document_id), reverse=True)
        for position, doc in enumerate(documents[:50], 1):
            yield tenant, doc.document_id, doc.filename, doc.processing_status, doc.created_at, position, len(
                documents
            )


def latest_campaigns(db):
    for tenant, campaigns in c.group_by(db.campaigns, "organization_id").items():
        latest = max(
            campaigns, key=lambda campaign: (campaign.created_at, campaign.campaign_id)
        )
        settings = latest.retry_config, latest.orchestrator_metadata
        yield tenant, latest.created_at, latest.campaign_id, latest.state, *settings, len(
            campaigns
        )


def map_dispositions(db):
    for run in filter(c.raw_outcome, db.workflow_runs):
        tenant = db.organizations_by_id.get(db.workflow(run).organization_id, c.Row())
        raw = c.raw_outcome(run)
        mapped = string(obj(tenant.disposition_mapping).get(raw), default=raw)
        yield run.run_id, raw, mapped, mapped != c.disposition(run)


def disposition_catalog(db):
    for workflow_id, runs in c.group_by(
        filter(c.disposition, db.workflow_runs), "workflow_id"
    ).items():
        runs_by_code = c.group_by(sorted(runs, key=c.by_age), c.disposition)
        for position, (code, (earliest, *_)) in enumerate(runs_by_code.items(), 1):
            yield workflow_id, code, position, earliest.run_id, earliest.created_at


def latest_run_per_call(db):
    for call_id, runs in c.group_by(
        db.workflow_runs, lambda run: string(obj(run.gathered_context), "call_id")
    ).items():
        if call_id:
            latest = max(runs, key=c.by_age)
            yield call_id, latest.run_id, latest.workflow_id, latest.created_at, len(
                runs
            )
