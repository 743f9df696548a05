"""Tests for conversation timelines, chat sessions and latency metrics. All conversations are synthetic."""

import random
from bisect import bisect_left, bisect_right

import pytest

from callweave.operators import events
from callweave.plans import conversations
from callweave.streaming.events import call_timeout_stream
from tests.builders import Platform, at, event
from tests.compare import collect_tuples


def test_timeline_merges_fragments_and_uses_each_ttfb_metric_once(platform):
    env = platform(
        run_events=[
            event("ttfb-metric", ttfb_seconds=0.5),
            event("bot-text", 1, text="Hello"),
            event("ttfb-metric", 2, ttfb_seconds=0.25),
            event("bot-text", 3, text="there."),
            event("function-call-start", 6, tool_call_id="t", function_name="look"),
            event("user-transcription", 7, text="Hi", final=True, spoken_at=at(4)),
            event("function-call-end", 8, tool_call_id="t"),
            event("bot-text", 9, text="Found it."),
            event("function-call-start", 10, tool_call_id="t"),
        ]
    )
    assert [
        row[3:] for row in sorted(env.check(conversations.conversation_timeline))
    ] == [
        ("assistant", "Hello there.", None, 500.0),
        ("user", "Hi", None, None),
        ("tool_call", "look", "completed", 250.0),
        ("assistant", "Found it.", None, None),
        ("tool_call", "tool", "running", None),
    ]


@pytest.mark.parametrize("events_per_task", [events.MAX_EVENTS_PER_TASK, 100])
@pytest.mark.parametrize(
    "job",
    [
        conversations.stamp_events,
        conversations.conversation_table,
        conversations.conversation_timeline,
        conversations.pair_tool_calls,
        conversations.conversation_history,
        conversations.node_segments,
        call_timeout_stream,
    ],
)
def test_random_event_sequences_match_reference_regardless_of_partitioning(
    job, events_per_task, cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(events, "MAX_EVENTS_PER_TASK", events_per_task)
    rng = random.Random(7)
    event_types = "bot-text bot-text user-transcription node-transition function-call-start function-call-end ttfb-metric other"
    payload_choices = {
        "text": ["a", "", None],
        "final": [True, False, None],
        "node_id": ["1", "2", "whole_call", ""],
        "tool_call_id": ["x", "y", "", None],
        "function_name": ["f", "g", "", None],
        "result": [
            ' {"status": "done"} ',
            '{"data": null}',
            '{"status": 1, "b": 1.0}',
            "é" * 2001,
            "",
            None,
        ],
        "ttfb_seconds": [0.125, 0.135, None],
        "spoken_at": [None, None, at(3)],
    }
    initial_events = [
        event("node-transition", run_id=run_id, node_id="1") for run_id in range(30)
    ]
    skewed_run_ids = [0] * 30 + list(range(60))

    def make_random_event():
        payload = {
            field: rng.choice(values) for field, values in payload_choices.items()
        }
        return event(
            rng.choice(event_types.split()),
            rng.choice([0, 1, 5, 20, 400]),
            rng.choice(skewed_run_ids),
            **payload,
        )

    assert Platform(
        cluster_like,
        tmp_path,
        run_events=initial_events + [make_random_event() for _ in range(2000)],
    ).check(job)


def test_rewound_chat_excludes_turns_after_cursor(platform):
    transition = {"type": "node_transition", "payload": {"node_id": "start"}}
    tool_events = [
        {"type": event_type, "payload": {"function_name": "look"}}
        for event_type in ("tool_call_started", "tool_call_result")
    ]
    turns = [
        {
            "id": "a",
            "created_at": at(0).isoformat(),
            "events": [transition],
            "assistant_message": {"text": "Hello"},
        },
        {
            "id": "b",
            "created_at": at(5).isoformat(),
            "events": [transition, *tool_events],
            "user_message": {"text": "Hi", "created_at": at(4).isoformat()},
            "assistant_message": {"text": "Done"},
        },
        {"id": "c", "user_message": {"text": "Rewound"}},
    ]
    env = platform(
        workflow_runs=[{"session_data": {"cursor_turn_id": "b", "turns": turns}}]
    )
    assert [row[4] for row in sorted(env.check(conversations.chat_session_events))] == [
        "start",
        "Hello",
        "Hi",
        "look",
        "look",
        "Done",
    ]


def test_latency_percentiles_are_observed_values_within_rank_tolerance(platform):
    rng = random.Random(9)
    samples = {
        "latency": [rng.expovariate(1) for _ in range(20_000)],
        "ttfb": [0.5, 0.25, 0.5],
    }
    rows = [
        event("latency-measured", latency_seconds=value) for value in samples["latency"]
    ]
    rows += [
        event("ttfb-metric", ttfb_seconds=value, latency_seconds=9.0)
        for value in (*samples["ttfb"], None)
    ]
    env = platform(run_events=[*rows, {**rows[0], "seq": 1}])
    rows = collect_tuples(env.run(conversations.latency_percentiles))
    assert len(rows) == 2
    for _, metric, count, max_latency, *percentiles in rows:
        values = sorted(samples[metric])
        assert (count, max_latency) == (len(values), values[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )
