"""Tests for the campaign lifecycle, from contact list validation to redial. All contacts are synthetic."""

import csv
import json
import random
from collections import Counter

import pytest

from callweave.plans import campaigns
from callweave.sources.results import FOLLOW_UP_ATTEMPTS, LAUNCHES, LOAD_OUTCOMES
from callweave.sources.tables import CAMPAIGNS, QUEUE
from tests.builders import at, callback
from tests.compare import collect_tuples
from tests.crashes import SimulatedCrash, crash_before_write

VALID_CONTACTS_CSV = ' Phone_Number ,name,NAME\r\n+1001,a,"Ann\nLee"\r\n\r\n,b\r\n+1002\r\n+1003,c,d,extra'
INVALID_CONTACTS_CSV = "phone_number\n+1\n2\n\n 2 \n"


def _make_contact_list(file_key, content):
    return {"file_key": file_key, "kind": "contact_list", "content": content}


def _make_call(queued_run_id, *tags, seconds=0):
    return {
        "queued_run_id": queued_run_id,
        "gathered_context": {"call_tags": list(tags)},
        "created_at": at(seconds),
    }


def test_validating_contact_list_folder_reports_row_numbers_and_verdicts(
    platform, tmp_path
):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for name, content in {
        "good": VALID_CONTACTS_CSV,
        "bad": INVALID_CONTACTS_CSV,
        "bare": "phone_number\n",
        "other": "a\n1",
    }.items():
        (upload_dir / f"{name}.csv").write_bytes(content.encode())
    env = platform()
    env.run(campaigns.validate_contact_lists, folder=str(upload_dir))
    assert env.rows(campaigns.LIST_VIOLATIONS) == [
        ("bad.csv", 3, "missing_plus", "2", None),
        ("bad.csv", 5, "duplicate_phone", "2", 3),
        ("bad.csv", 5, "missing_plus", "2", None),
        ("bare.csv", 1, "no_rows", None, None),
        ("other.csv", 1, "no_phone_column", None, None),
    ]
    assert env.rows(campaigns.LIST_VERDICTS)[::2] == [
        ("bad.csv", False, 3, "missing_plus in row 3"),
        ("good.csv", True, 0, None),
    ]


def test_contact_load_recovers_from_crash(platform):
    contact_lists = {
        "good": VALID_CONTACTS_CSV,
        "bad": INVALID_CONTACTS_CSV,
        "nobody": "phone_number,name\n,x",
    }
    env = platform(
        stored_files=[
            _make_contact_list(key, content) for key, content in contact_lists.items()
        ],
        campaigns=[
            {"source_id": key, "state": "created"}
            for key in (*contact_lists, "missing")
        ],
    )
    with crash_before_write(env.target, LOAD_OUTCOMES), pytest.raises(SimulatedCrash):
        env.run(campaigns.load_campaign_contacts)
    assert env.run(campaigns.load_campaign_contacts).isEmpty()

    queue = sorted(env.rows(QUEUE, "source_uuid", "context_variables", "state"))
    assert [
        (uuid.split("_", 2)[2], json.loads(context), state)
        for uuid, context, state in queue
    ] == [
        ("row_1", {"name": "Ann\nLee", "phone_number": "+1001"}, "queued"),
        ("row_4", {"name": "", "phone_number": "+1002"}, "queued"),
        ("row_5", {"name": "d", "phone_number": "+1003"}, "queued"),
    ]
    assert env.rows(CAMPAIGNS, "state", "total_rows", "load_error") == [
        ("running", 3, None),
        ("failed", None, "missing_plus in row 3"),
        ("completed", 0, None),
        ("failed", None, "contact list not found"),
    ]


def test_batches_prioritize_due_retries_and_do_not_overlap(platform):
    scheduled = [
        {"state": "queued", "scheduled_for": at(seconds)} for seconds in (0, -5, 1)
    ]
    env = platform(
        campaigns=[{"state": "running"}],
        queued_runs=[*scheduled, *[{"state": "queued"}] * 12],
    )
    first_batch, second_batch = (
        sorted(
            collect_tuples(
                env.run(campaigns.claim_next_batch, as_of=at(0)),
                "position",
                "queued_run_id",
            )
        )
        for _ in range(2)
    )
    assert (first_batch[:2], len(first_batch)) == ([(1, 2), (2, 1)], 10)
    assert sorted(row_id for _, row_id in first_batch + second_batch) == [
        1,
        2,
        *range(4, 16),
    ]
    assert Counter(env.rows(QUEUE, "state")) == {("processing",): 14, ("queued",): 1}


def test_unscheduled_contacts_are_sampled_uniformly(platform):
    env = platform(
        campaigns=[{"state": "running"}] * 1000,
        queued_runs=[
            {"state": "queued", "campaign_id": n // 4 + 1} for n in range(4000)
        ],
    )
    position_counts = Counter(
        row_id % 4
        for (row_id,) in collect_tuples(
            env.run(campaigns.claim_next_batch, size=1), "queued_run_id"
        )
    )
    assert all(200 < position_counts[position] < 300 for position in range(4))


def test_schedule_retries_is_idempotent(platform):
    env = platform(
        campaigns=[{}],
        queued_runs=[{}, {"retry_count": 1}, {}, {}],
        workflow_runs=[
            _make_call(1, "telephony_no-answer", "telephony_busy"),
            _make_call(2, "telephony_busy"),
            _make_call(3, "voicemail_detected"),
            _make_call(4, "telephony_busy"),
            _make_call(4, seconds=1),
        ],
    )
    for _ in range(2):
        env.run(campaigns.schedule_retries, as_of=at(0))
    assert env.rows(
        QUEUE,
        "source_uuid",
        "state",
        "parent_queued_run_id",
        "retry_reason",
        "scheduled_for",
    )[4:] == [("contact-1_retry_1", "queued", 1, "busy", at(120))]
    assert env.rows(campaigns.FAILURE_COUNTS) == [(1, 1)]


def test_retry_lineage_follows_long_chains_and_excludes_broken_chains(platform):
    chain = [{"parent_queued_run_id": n or None} for n in range(150)]
    broken_chains = [
        {"parent_queued_run_id": parent_id}
        for parent_id in (152, 151, 152, 154, 999, 155)
    ]
    env = platform(
        queued_runs=[
            *chain,
            *broken_chains,
            {"parent_queued_run_id": 1, "campaign_id": 2},
            {"parent_queued_run_id": 1},
        ]
    )
    rows = env.check(campaigns.retry_lineage)
    assert len(rows) == 151
    assert (150, 1, 1, 149, 151) in rows


def test_redial_campaign_is_created_exactly_once_after_crash(platform):
    env = platform(
        campaigns=[
            {
                "retry_config": {"max_retries": 3},
                "orchestrator_metadata": {"max_concurrency": 4},
            }
        ],
        queued_runs=[{"state": "processed"}] * 3
        + [{"state": "processed", "parent_queued_run_id": 1, "retry_count": 1}],
        workflow_runs=[
            _make_call(1, "telephony_busy"),
            _make_call(4, seconds=1),
            _make_call(2, "telephony_busy"),
            _make_call(3, "voicemail_detected"),
        ],
    )
    with crash_before_write(env.target, FOLLOW_UP_ATTEMPTS), pytest.raises(
        SimulatedCrash
    ):
        env.run(campaigns.create_redial_campaigns, reasons=["busy"])
    assert collect_tuples(
        env.run(campaigns.create_redial_campaigns, reasons=["busy"]),
        "root_queued_run_id",
    ) == [(2,)]
    assert env.run(campaigns.create_redial_campaigns).isEmpty()

    parent, child = env.rows(
        CAMPAIGNS, "campaign_id", "state", "retry_config", "orchestrator_metadata"
    )
    assert json.loads(parent[3]) == {
        "max_concurrency": 4,
        "redialed": True,
        "redialed_campaign_id": child[0],
    }
    assert child[1:] == ("created", parent[2], '{"max_concurrency": 4}')
    assert env.rows(QUEUE, "campaign_id", "source_uuid", "state", "retry_count")[
        4:
    ] == [(child[0], "contact-2", "queued", 0)]


def test_failure_rate_window_excludes_lower_bound(platform):
    statuses = [
        (0, "failed"),
        (1, "failed"),
        (2, "error"),
        (3, "failed"),
        (4, "busy"),
        (120, "canceled"),
        (120, "completed"),
    ]
    env = platform(
        campaigns=[{}],
        workflow_runs=[{}] * 7,
        carrier_webhooks=[
            callback(run_id, status, seconds)
            for run_id, (seconds, status) in enumerate(statuses, 1)
        ],
    )
    assert [
        row[4:] for row in sorted(env.check(campaigns.failure_rate_window))[3:]
    ] == [
        (4, 4, 1.0, False),
        (5, 4, 0.8, True),
        (6, 3, 0.5, True),
        (6, 3, 0.5, True),
    ]


@pytest.mark.parametrize(
    "job", [campaigns.call_rate_audit, campaigns.concurrency_peaks]
)
def test_counts_match_reference_with_dense_and_tied_timestamps(job, platform):
    rng = random.Random(3)
    start_times = [
        rng.choice([0, 1200, 1499]) + rng.randrange(5) / 2 for _ in range(120)
    ]
    contexts = [
        {"caller_number": rng.choice(["+1", "+2", "", None])} for _ in start_times
    ]
    status_updates = [
        (
            rng.choice(["completed", "ringing"]),
            start + rng.choice([-1, 0, 0.5, 1, 5000]),
        )
        for start in start_times
    ]
    env = platform(
        campaigns=[{"orchestrator_metadata": {"max_concurrency": 1}}],
        workflow_runs=[
            {"created_at": at(start), "initial_context": context}
            for start, context in zip(start_times, contexts, strict=True)
        ],
        carrier_webhooks=[
            callback(run_id, *update) for run_id, update in enumerate(status_updates, 1)
        ],
    )
    assert len(env.check(job)) == 120


def test_launch_reports_all_blockers_and_restart_does_not_claim_second_batch(platform):
    phone_numbers = "".join(f"+1555000{n:04d}\n" for n in range(14))
    contact_lists = {
        "list.csv": f"phone_number\n{phone_numbers}",
        "bad.csv": "name\nAnn",
    }
    env = platform(
        organizations=[{}, {"quota_credits": -1}],
        stored_files=[
            {"file_key": key, "kind": "contact_list", "content": text}
            for key, text in contact_lists.items()
        ],
        phone_numbers=[{}],
        campaigns=[
            {"state": "created"},
            {"state": "created", "orchestrator_metadata": {"max_concurrency": 2}},
            {
                "state": "created",
                "organization_id": 2,
                "workflow_id": 9,
                "source_id": "bad.csv",
            },
        ],
    )
    with crash_before_write(env.target, LAUNCHES), pytest.raises(SimulatedCrash):
        env.run(campaigns.launch_campaigns)
    expected_blocked = [
        (2, ["concurrency"]),
        (3, ["no_workflow", "bad_list", "no_telephony", "no_quota"]),
    ]
    assert sorted(collect_tuples(env.run(campaigns.launch_campaigns, seed=1))) == [
        (1, [], "running", 14, 14, 10),
        *((*row, "created", 0, 0, 0) for row in expected_blocked),
    ]
    assert (
        env.rows(campaigns.BLOCKED_CAMPAIGNS, "campaign_id", "blockers")
        == expected_blocked
    )
    assert Counter(env.rows(QUEUE, "campaign_id", "state")) == {
        (1, "processing"): 10,
        (1, "queued"): 4,
    }

    env.add(phone_numbers=[{}])
    env.run(campaigns.launch_campaigns)
    assert env.rows(CAMPAIGNS, "state", "total_rows") == [
        ("running", 14),
        ("running", 14),
        ("created", None),
    ]
    assert env.rows(campaigns.BLOCKED_CAMPAIGNS, "campaign_id") == [(3,)]


def test_contact_results_merge_retries_and_round_trip_through_csv(platform):
    def make_call_with_disposition(queued_run_id, seconds, disposition, **variables):
        context = {
            "mapped_call_disposition": disposition,
            "extracted_variables": variables,
        }
        return {
            "queued_run_id": queued_run_id,
            "created_at": at(seconds),
            "gathered_context": context,
        }

    special_chars_text = 'said "no",\r\nthen left'
    env = platform(
        queued_runs=[
            {},
            {"parent_queued_run_id": 1, "state": "queued"},
            {"campaign_id": 2},
        ],
        workflow_runs=[
            make_call_with_disposition(2, 9, special_chars_text, city=None, rooms=3),
            make_call_with_disposition(1, 0, "XFER", city="Oslo", rooms=2),
            make_call_with_disposition(3, 0, "of another campaign"),
        ],
    )
    env.run(campaigns.export_contact_results)
    env.run(campaigns.export_contact_results, campaign_id=1)
    exported_rows = []
    for path in sorted((env.target / "contact_results").rglob("*.csv")):
        with path.open(newline="") as file:
            exported_rows += csv.DictReader(file)
    columns = (
        "attempt_count",
        "pending_count",
        "call_count",
        "disposition",
        "transferred",
        "variables",
    )
    assert [[row[name] for name in columns] for row in exported_rows] == [
        ["2", "1", "2", special_chars_text, "true", '{"city":"Oslo","rooms":3}'],
        ["1", "0", "0", "", "false", "{}"],
    ]


def test_reconciliation_reports_every_finding_type(platform):
    states = [
        "processed",
        "failed",
        "queued",
        "processed",
        "processing",
        "processed",
        "processed",
        "Queued",
    ]
    logs = [
        {"telephony_status_callbacks": [{"status": "failed", "call_id": call_id}]}
        for call_id in ("", "c1")
    ]
    env = platform(
        queued_runs=[{"state": state} for state in states],
        workflow_runs=[
            {"queued_run_id": queued_run_id, "logs": logs[queued_run_id == 7]}
            for queued_run_id in (1, 1, 2, 3, 6, 7, 99)
        ],
        carrier_webhooks=[callback(1, "ringing"), callback(1, "completed")],
    )
    assert [row[-1] for row in sorted(env.check(campaigns.reconcile_dialling))] == [
        *("dialled_twice", "dial_failed", "state_behind", "run_missing"),
        *("claimed", "unconfirmed", "dialled", "waiting"),
    ]
