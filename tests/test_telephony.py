"""Tests for carrier webhooks, routing and the number directory. All phone numbers and accounts are synthetic."""

import json
import random

from callweave.plans import telephony
from callweave.sources.tables import CAMPAIGNS, PHONE_NUMBERS, RUNS
from tests.compare import collect_tuples


def _make_inbound_webhook(called_number, **overrides):
    return {
        "kind": "inbound",
        "run_id": None,
        "payload": {
            "CallSid": "c",
            "AccountSid": "acct",
            "From": "15550000009",
            "To": called_number,
        },
        **overrides,
    }


def test_unreadable_callbacks_are_quarantined_without_duplicates(platform):
    env = platform(
        carrier_webhooks=[
            {
                "provider": "telnyx",
                "payload": {
                    "data": {
                        "event_type": "call_hangup",
                        "payload": {"hangup_cause": "timeout"},
                    }
                },
            },
            {"payload": '{"CallSid": "cut'},
            {"payload": '{"CallSid": "cut', "webhook_id": 2},
            {"provider": "pigeon", "payload": {}},
        ]
    )
    for _ in range(2):
        normalized_df = env.run(telephony.normalize_callbacks)
    assert collect_tuples(normalized_df, "webhook_id", "status") == [(1, "no-answer")]
    assert env.rows(telephony.UNREADABLE_CALLBACKS, "webhook_id", "reason") == [
        (2, "unreadable_payload"),
        (4, "unknown_provider"),
    ]


def test_each_routed_webhook_creates_one_run(platform):
    env = platform(
        workflows=[{"released_definition_id": 1}],
        workflow_definitions=[{}],
        workflow_runs=[{"run_id": 50}],
        phone_numbers=[
            {
                "account_id": "acct",
                "address": "(555) 000-0001",
                "country_code": "us",
                "inbound_workflow_id": 1,
            }
        ],
        carrier_webhooks=[
            _make_inbound_webhook("+15550000001"),
            _make_inbound_webhook("+15550000002"),
            {"kind": "inbound", "payload": "<html>"},
            _make_inbound_webhook("+15550000001", webhook_id=1),
        ],
    )
    env.run(telephony.route_inbound_calls)
    assert env.rows(telephony.UNROUTED_CALLS, "webhook_id", "reason") == [
        (2, "unmatched"),
        (3, "unreadable_payload"),
    ]

    env.add(
        phone_numbers=[
            {"account_id": "acct", "address": "+15550000002", "inbound_workflow_id": 1}
        ]
    )
    env.run(telephony.route_inbound_calls)
    assert env.rows(telephony.UNROUTED_CALLS, "webhook_id") == [(3,)]
    _, first_run, second_run = env.rows(
        RUNS, "inbound_webhook_id", "call_type", "definition_id", "initial_context"
    )
    assert (first_run[:3], second_run[0]) == ((1, "inbound", 1), 2)
    assert json.loads(first_run[3])["caller_number"] == "+15550000009"


def test_lenient_number_matching_agrees_with_pairwise_comparison(platform):
    rng = random.Random(5)

    def make_number():
        return "".join(
            rng.choices(["+", "0", "1", "44", "91", "7", " ", "-"], k=rng.randrange(5))
        )

    def make_webhook():
        countries = {
            key: rng.choice([None, None, "gb", "US", "ZZ"])
            for key in ("FromCountry", "ToCountry")
        }
        return {
            "kind": "inbound",
            "provider": "cloudonix",
            "payload": {"Domain": "acct", "To": make_number(), **countries},
        }

    env = platform(
        phone_numbers=[
            {"provider": "cloudonix", "account_id": "acct", "address": make_number()}
            for _ in range(200)
        ],
        carrier_webhooks=[make_webhook() for _ in range(400)],
    )
    assert len(env.check(telephony.match_inbound_numbers)) > 100


def test_number_directory_migration_is_idempotent(platform):
    telephony_config = {
        "provider": "plivo",
        "account_id": "acct",
        "from_numbers": [None, "+1 555 000 0001", "15550000001", " ", "+15550000002"],
    }
    env = platform(
        organizations=[
            {"telephony_configuration": telephony_config},
            {"telephony_configuration": {"from_numbers": ["+15550000003"]}},
        ],
        phone_numbers=[
            {"address": "5550000002", "country_code": "US", "carrier_config_id": 8}
        ],
        campaigns=[{}, {"carrier_config_id": 9}, {"organization_id": 2}],
    )
    assert sorted(
        collect_tuples(
            env.run(telephony.migrate_number_directory), "position", "is_new"
        )
    ) == [(1, True), (4, False)]
    assert sorted(
        collect_tuples(
            env.run(telephony.migrate_number_directory), "position", "is_new"
        )
    ) == [
        (1, False),
        (4, False),
    ]
    ((default_id,),) = env.rows(telephony.DEFAULT_CARRIERS, "carrier_config_id")
    assert default_id > 9
    assert env.rows(PHONE_NUMBERS, "address", "carrier_config_id") == [
        ("5550000002", 8),
        ("+1 555 000 0001", default_id),
    ]
    assert env.rows(CAMPAIGNS, "carrier_config_id") == [(default_id,), (9,), (None,)]
