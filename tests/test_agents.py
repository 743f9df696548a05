"""Tests for graph validation, trigger sync, version backfills, recordings and secret masking."""

import json
import random

import pytest

from callweave.plans import agents
from callweave.sources.results import BACKFILLED_VERSIONS
from callweave.sources.tables import DEFINITIONS, ORGANIZATIONS, WORKFLOWS
from tests.builders import at, graph, node
from tests.compare import assert_rows_equal, collect_tuples
from tests.crashes import SimulatedCrash, crash_before_write

START = node("s", "startCall")
STEP = node("a", "agentNode")
END = node("e", "endCall")


def test_known_edge_violations(platform):
    cases = [
        (graph(START, STEP, END, edges="s>a a>e"), None),
        (graph(START), None),
        (graph(START, STEP, edges="a>s"), "target_max_incoming_0:startCall"),
        (
            graph(START, node("w", "webhook"), edges="s>w"),
            "target_max_incoming_0:webhook",
        ),
        (
            graph(START, STEP, node("w", "webhook"), edges="w>a"),
            "source_max_outgoing_0:webhook",
        ),
        (
            graph(
                START,
                STEP,
                node("g", "agentNode"),
                node("g", "globalNode"),
                edges="g>a",
            ),
            "source_max_outgoing_0:globalNode",
        ),
        (graph(START, edges="s>x"), "target_id_missing"),
        (graph(START, STEP, edges="x>a"), "source_id_missing"),
        (graph(STEP), "no_start_node"),
        (graph(START, node("t", "startCall")), "multiple_start_nodes:2"),
    ]
    violations = platform(workflow_definitions=[case[0] for case in cases]).check(
        agents.audit_graph_edges
    )
    assert sorted((row[0], row[2]) for row in violations) == [
        (definition_id, reason)
        for definition_id, (_, reason) in enumerate(cases, 1)
        if reason
    ]


def test_reachability_on_random_graphs(platform):
    rng = random.Random(11)

    def make_random_graph():
        node_types = rng.choices(
            ["startCall", "agentNode", "agentNode", "agentNode", "endCall", "qa"], k=9
        )
        edges = " ".join(
            f"{rng.randrange(10)}>{rng.randrange(10)}" for _ in range(rng.randrange(22))
        )
        return graph(
            *(node(str(n), node_type) for n, node_type in enumerate(node_types)),
            edges=edges,
        )

    assert platform(
        workflow_definitions=[make_random_graph() for _ in range(300)]
    ).check(agents.graph_reachability)


def test_reachability_handles_long_paths(platform):
    nodes = [node(str(n), "agentNode") for n in range(3000)]
    edges = " ".join(["s>0", *(f"{n}>{n + 1}" for n in range(2999)), "2999>1"])
    result_df = platform(workflow_definitions=[graph(START, *nodes, edges=edges)]).run(
        agents.graph_reachability
    )
    assert_rows_equal(
        result_df.where("node_id in ('0', '2999')"),
        [(1, "0", 1, False, False), (1, "2999", 3000, False, True)],
    )


def test_sync_triggers_soft_deletes_and_skips_conflicting_agents(platform):
    def make_workflow(**states):
        return {
            "agent_triggers": [
                {"trigger_path": path, "state": state} for path, state in states.items()
            ]
        }

    def make_definition(workflow_id, *paths):
        return {
            "workflow_id": workflow_id,
            **graph(*(node(path, "trigger", trigger_path=path) for path in paths)),
        }

    env = platform(
        workflows=[
            make_workflow(old="active", back="archived"),
            make_workflow(stale="active"),
        ],
        workflow_definitions=[
            make_definition(1, "back", "new"),
            make_definition(2, "old", "free"),
        ],
    )
    expected = [
        (1, "back", "active"),
        (1, "new", "active"),
        (1, "old", "archived"),
        (2, "stale", "active"),
    ]
    env.run(agents.sync_triggers)
    assert env.rows(agents.TRIGGERS) == expected
    assert set(
        collect_tuples(env.run(agents.sync_triggers).where("applied"), "action")
    ) == {("keep",)}
    assert env.rows(agents.TRIGGERS) == expected


def test_backfill_recovers_from_crash_between_table_writes(platform):
    env = platform(
        workflows=[{"workflow_configurations": '{"a": 1}'}, {}],
        workflow_definitions=[
            {},
            {"is_current": True},
            {"workflow_id": 2, "version_number": 3, "is_current": True},
        ],
    )
    with crash_before_write(env.target, BACKFILLED_VERSIONS), pytest.raises(
        SimulatedCrash
    ):
        env.run(agents.backfill_definition_versions)
    first_run, second_run = (
        sorted(collect_tuples(env.run(agents.backfill_definition_versions)))
        for _ in range(2)
    )
    assert first_run == second_run
    assert [row[1:5] for row in first_run] == [
        ("legacy", None, None, "{}"),
        ("published", 1, at(0), '{"a": 1}'),
        ("published", 3, None, "{}"),
    ]
    assert env.rows(WORKFLOWS, "released_definition_id") == [(2,), (None,)]


def test_deduplicated_recording_refs_are_rewritten_and_renames_skip_legacy_versions(
    platform,
):
    recording = {
        "transcript": "Hi",
        "tts_provider": "p",
        "tts_model": "m",
        "tts_voice_id": "v",
        "is_active": True,
    }
    definition = graph(
        node("s", "startCall", prompt="RECORDING_ID: clip-1, RECORDING_ID: clip-10")
    )
    env = platform(
        organizations=[
            {
                "recordings": [
                    {**recording, "recording_id": "clip-1"},
                    None,
                    {**recording, "recording_id": "kept", "created_at": at(0)},
                ]
            }
        ],
        workflows=[{}, {"organization_id": 2}],
        workflow_definitions=[
            definition,
            {**definition, "status": "legacy"},
            {**definition, "workflow_id": 2},
        ],
    )
    assert collect_tuples(env.run(agents.dedupe_recordings)) == [
        (1, 0, "clip-1", "kept")
    ]
    assert env.run(agents.dedupe_recordings).isEmpty()
    assert env.rows(ORGANIZATIONS, "recordings.is_active") == [([False, None, True],)]

    env.run(agents.rewrite_recording_refs)
    env.run(
        agents.rewrite_recording_refs,
        renames=[(1, "kept", "hello"), (1, "hello", "twice")],
    )
    prompts = [
        json.loads(definition)["nodes"][0]["data"]["prompt"]
        for (definition,) in env.rows(DEFINITIONS, "workflow_json")
    ]
    assert prompts == [
        f"RECORDING_ID: {name}, RECORDING_ID: clip-10"
        for name in ("hello", "kept", "clip-1")
    ]


def test_secrets_are_masked_in_all_outputs(platform):
    # These are fake credentials for testing.
    model_config = {
        "llm": {"api_key": ["hush-key-1234", "hush", None], "top_p": 0.5},
        "stt": {"credentials": {"key": "hush-hush-hush"}},
        "tts": None,
    }
    duplicate_id_graph = graph(
        node("q", "qa", qa_api_key="hush-key-0001"),
        node("q", "qa", qa_api_key="hush-key-0002", name="Kept"),
    )
    env = platform(
        organizations=[
            {"model_configuration": model_config},
            {"model_configuration": '{"llm": {"api_key": "hush-cut-off'},
        ],
        workflow_definitions=[duplicate_id_graph],
    )
    assert sorted(collect_tuples(env.run(agents.export_masked_secrets), "masked")) == [
        ("****",),
        ("*********0002",),
        ("*********1234",),
    ]
    exported = env.rows(agents.MASKED_SETTINGS, "model_configuration") + env.rows(
        agents.MASKED_GRAPHS, "workflow_json"
    )
    assert "hush" not in repr(exported)
    assert json.loads(exported[0][0])["llm"] == {
        "api_key": ["*********1234", "****", None],
        "top_p": 0.5,
    }
    assert json.loads(exported[2][0]) == json.loads(
        json.dumps(duplicate_id_graph["workflow_json"]).replace("hush-key-", "*" * 9)
    )


def test_masks_deeply_nested_secret_and_preserves_other_fields(platform):
    # This is a fake credential for testing.
    nested_secret = json.loads('{"a": ' * 20 + '"hush-hush-hush"' + "}" * 20)
    model_config = {"llm": {"credentials": nested_secret}, "tts": {"voice": "api_key"}}
    env = platform(organizations=[{"model_configuration": model_config}])
    env.run(agents.export_masked_secrets)
    ((exported,),) = env.rows(agents.MASKED_SETTINGS, "model_configuration")
    assert "hush" not in exported
    assert json.loads(exported)["tts"] == {"voice": "api_key"}


def test_list_recordings_filters_by_voice(platform):
    recordings = [
        {"tts_voice_id": voice, "is_active": True, "created_at": at(n)}
        for n, voice in enumerate("aba")
    ]
    env = platform(organizations=[{"recordings": recordings}] * 2)
    result_df = env.run(
        agents.list_recordings, organization_id=2, voice="a", provider=""
    )
    assert_rows_equal(
        result_df.select("organization_id", "position", "voice_rank", "voice_count"),
        [(2, 0, 2, 2), (2, 2, 1, 2)],
    )
