"""Test reviews, extraction, transcripts, webhooks and the full post-call job. Calls and replies are synthetic."""

import json
import uuid
from collections import Counter
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from callweave.functions import templates
from callweave.models import Reply
from callweave.operators import graphs, inference
from callweave.plans import billing, post_call, reviews
from callweave.sources.results import RUN_REVIEWS
from callweave.sources.tables import DEFINITIONS, RUNS
from callweave.streaming import callbacks, events
from tests.builders import at, callback, event, graph, node
from tests.compare import collect_tuples
from tests.crashes import SimulatedCrash, crash_before_write

GRADING_REPLY = 'Sure:\n```json\n{"tags": ["SLOW", {"tag": "RUDE"}], "call_quality_score": 4, "summary": "Meh"}\n```'


@dataclass
class ScriptedModel:
    """Model stub that logs each request to a file and returns a canned reply, or raises if it contains "boom"."""

    folder: Path
    reply: str = GRADING_REPLY
    name: str = "gpt-scripted"
    concurrency: int = 2

    def __call__(self, task, instructions, request):
        (self.folder / uuid.uuid4().hex).write_text(
            json.dumps([task, instructions, request])
        )
        if "boom" in request:
            raise TimeoutError("no answer")
        return (
            Reply(f"<{request}>") if task == "summary" else Reply(self.reply, 1000, 10)
        )

    def requests(self):
        return sorted(json.loads(path.read_text()) for path in self.folder.iterdir())


@pytest.fixture
def model(tmp_path_factory):
    return ScriptedModel(tmp_path_factory.mktemp("requests"))


def _make_two_step_events(run_id, user_text):
    return [
        event("node-transition", 0, run_id, node_id="s"),
        event("bot-text", 0.25, run_id, text="Hello"),
        event("node-transition", 2, run_id, node_id="a"),
        event("user-transcription", 3, run_id, text=user_text, final=True),
    ]


def _make_agent(*extra_nodes):
    conversation_nodes = node("s", "startCall"), node("a", "agentNode", name="Ask")
    qa_node = node(
        "q",
        "qa",
        qa_system_prompt="{{node_summary}} / {{previous_conversation_summary}} / {{metrics.turn_count}}",
    )
    return graph(
        *conversation_nodes,
        qa_node,
        *extra_nodes,
        node_summaries={"s": {"summary": "Greets"}},
    )


def test_reviews_render_prompts_handle_failures_and_reuse_cached_replies(
    platform, model
):
    env = platform(
        workflow_definitions=[_make_agent()],
        workflow_runs=[
            {"annotations": {"note": 1}},
            {},
            {"usage_info": {"call_duration_seconds": 3}},
        ],
        run_events=[
            *_make_two_step_events(1, "Fine"),
            *_make_two_step_events(2, "boom"),
        ],
    )
    with crash_before_write(env.target, RUN_REVIEWS), pytest.raises(SimulatedCrash):
        env.run(reviews.review_calls, model=model)
    initial_requests = model.requests()
    assert [request[1:] for request in initial_requests if request[0] == "review"] == [
        ["<Node name: Ask> / <[0.2s] assistant: Hello> / 1", "[1.0s] user: Fine"],
        ["<Node name: Ask> / <[0.2s] assistant: Hello> / 1", "[1.0s] user: boom"],
        ["Greets /  / 1", "[0.2s] assistant: Hello"],
    ]

    review_rows = sorted(
        collect_tuples(
            env.run(reviews.review_calls, model=model),
            "run_id",
            "position",
            "tags",
            "score",
            "error",
        )
    )
    assert len(model.requests()) == len(initial_requests) + 1
    assert review_rows[2:] == [
        (2, 0, ["SLOW", "RUDE"], 4.0, None),
        (2, 1, [], None, "TimeoutError: no answer"),
    ]
    reviewed, _, skipped = (
        json.loads(text) for (text,) in env.rows(RUNS, "annotations")
    )
    assert (
        reviewed["note"],
        reviewed["tags"],
        reviewed["qa_q"]["node_results"]["a"]["score"],
    ) == (
        1,
        ["RUDE", "SLOW"],
        4,
    )
    assert skipped["qa_q"] == {"skipped": True, "reason": "too_short"}


def test_batch_inference_reads_input_once_and_deduplicates_prompts(
    spark, platform, model
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    input_df = spark.range(90).mapInArrow(count_rows, "id bigint")
    prompts_df = input_df.select(
        inference.prompt("summary", "", F.expr("string(id % 60)")).alias("prompt")
    )
    warehouse = platform().warehouse
    replies_table = reviews.MODEL_REPLIES
    written_batches = [
        warehouse.append(replies_table, batch_df)
        for batch_df in inference.run_inference(
            prompts_df, model, warehouse.read(replies_table), per_task=5
        )
    ]
    assert (len(written_batches), rows_read.value, len(model.requests())) == (3, 90, 60)
    assert sorted(collect_tuples(warehouse.read(replies_table), "reply")) == sorted(
        (f"<{number}>",) for number in range(60)
    )
    assert not list(
        inference.run_inference(
            prompts_df, model, warehouse.read(replies_table), per_task=5
        )
    )


def test_chats_and_legacy_calls_get_transcripts_and_reviews_with_summary_errors(
    platform, model
):
    chat = {
        "turns": [
            {
                "user_message": {"text": "Hi"},
                "assistant_message": {"text": "Hello", "created_at": "soon"},
            }
        ]
    }
    text_by_node = {"s": "boom", "a": "Bye"}
    logged_events = [
        {"type": "rtf-bot-text", "node_id": node_id, "payload": {"text": text}}
        for node_id, text in text_by_node.items()
    ]
    env = platform(
        workflow_definitions=[_make_agent()],
        workflow_runs=[
            {"session_data": chat},
            {"logs": {"realtime_feedback_events": logged_events}},
            {},
        ],
    )
    env.run(post_call.backfill_conversations)
    assert (
        env.target / "transcripts" / "1.txt"
    ).read_text() == "user: Hi\n[soon] assistant: Hello\n"
    assert env.rows(RUNS, "transcript_key") == [
        ("transcripts/1.txt",),
        ("transcripts/2.txt",),
        (None,),
    ]

    reviews_df = env.run(reviews.review_stored_conversations, model=model)
    assert sorted(
        collect_tuples(reviews_df, "run_id", "node_id", "score", "error")
    ) == [
        (1, "whole_call", 4, None),
        (2, "a", 4, None),
        (2, "s", None, "TimeoutError: no answer"),
    ]
    assert env.rows(reviews.STORED_REVIEWS, "summary_error")[-1] == (
        "prior summary: TimeoutError: no answer",
    )
    tags = [json.loads(text).get("tags") for (text,) in env.rows(RUNS, "annotations")]
    assert tags == [["RUDE", "SLOW"], ["RUDE", "SLOW"], None]


@dataclass
class LastWordModel(ScriptedModel):
    """Model stub that returns the last word of the request, or raises if that word equals ``fails_on``."""

    fails_on: str | None = None

    def __call__(self, task, instructions, request):
        super().__call__(task, instructions, request)
        if request.split()[-1] == self.fails_on:
            raise TimeoutError("no answer")
        return Reply(request.split()[-1])


def test_rolling_summaries_resume_after_failure_without_resending_completed_segments(
    platform, tmp_path_factory
):
    def generate_call_events(run_id, num_steps):
        for step in range(num_steps):
            yield event("node-transition", step, run_id, node_id=f"n{step}")
            yield event("bot-text", step, run_id, text=f"{'talk ' * 40}step{step}")

    env = platform(
        run_events=[
            *generate_call_events(1, 41),
            *generate_call_events(2, 41),
            *generate_call_events(3, 2),
            *generate_call_events(4, 1),
        ]
    )
    model = LastWordModel(tmp_path_factory.mktemp("requests"), fails_on="step30")
    assert (
        env.run(reviews.summarize_prior_conversation, model=model)
        .where("error is not null")
        .count()
        == 20
    )
    model.fails_on = None
    summaries = collect_tuples(
        env.run(reviews.summarize_prior_conversation, model=model),
        "position",
        "summary",
        "error",
    )
    assert (
        set(summaries) == {(step + 1, f"step{step}", None) for step in range(40)}
        and len(summaries) == 81
    )

    requests = [request for _, _, request in model.requests()]
    assert Counter(request.split()[-1] for request in requests) == {
        f"step{n}": 1 + (n == 30) for n in range(40)
    }
    assert f"So far: step34\n[0.0s] assistant: {'talk ' * 40}step35" in requests
    assert max(map(len, requests)) < 250


def test_sampling_matches_rate_and_is_stable_when_rows_are_added(platform):
    env = platform(
        workflow_definitions=[
            graph(
                *(node(str(rate), "qa", qa_sample_rate=rate) for rate in (0, 30, 100))
            )
        ],
        workflow_runs=[{}] * 2000,
    )
    sampled = set(
        collect_tuples(
            env.run(reviews.qa_eligibility).where("sampled"), "sample_rate", "run_id"
        )
    )
    assert [
        sum(rate == target_rate for rate, _ in sampled) for target_rate in (0, 30, 100)
    ] == [
        0,
        pytest.approx(600, abs=70),
        2000,
    ]
    env.add(workflow_runs=[{}] * 100)
    assert (
        set(
            collect_tuples(
                env.run(reviews.qa_eligibility).where("sampled and run_id <= 2000"),
                "sample_rate",
                "run_id",
            )
        )
        == sampled
    )


def test_node_summaries_are_merged_without_duplicate_requests(platform, model):
    env = platform(workflow_definitions=[_make_agent(), _make_agent()])
    assert env.run(reviews.summarize_nodes, model=model).count() == 2
    assert env.run(reviews.summarize_nodes, model=model).isEmpty()
    assert len(model.requests()) == 1
    stored_workflow = json.loads(env.rows(DEFINITIONS, "workflow_json")[1][0])
    assert stored_workflow == {
        **_make_agent()["workflow_json"],
        "node_summaries": {
            "s": {"summary": "Greets"},
            "a": {"summary": "<Node name: Ask>"},
        },
    }


def test_node_description_includes_only_same_tenant_tools(platform):
    agent_node = node("a", "agentNode", tool_uuids=["book", "foreign", "gone", "end"])
    edge = {"source": "a", "target": "a", "data": {"label": "Again"}}
    env = platform(
        workflow_definitions=[
            {"workflow_json": {"nodes": [agent_node, node("q", "qa")], "edges": [edge]}}
        ],
        tools=[
            {"tool_uuid": "end", "name": "Hang up"},
            {"tool_uuid": "book", "name": "Book", "description": "Reserves a slot"},
            {"tool_uuid": "foreign", "organization_id": 2},
        ],
    )
    ((request,),) = collect_tuples(env.run(reviews.summarize_nodes), "request")
    assert request.split("\n")[1:] == [
        "Available tools:",
        "- Book: Reserves a slot",
        "- Hang up",
        "- Again",
    ]


def test_extracted_values_are_cast_and_merged(platform, model):
    types = {
        "city": "string",
        "rooms": "number",
        "keen": "boolean",
        "age": "number",
        "held": "string",
    }
    variables = [
        {"name": name, "type": value_type} for name, value_type in types.items()
    ]
    env = platform(
        workflow_definitions=[
            graph(
                node(
                    "a",
                    "agentNode",
                    extraction_enabled=True,
                    extraction_variables=variables,
                )
            )
        ],
        workflow_runs=[{"gathered_context": {"extracted_variables": {"held": "kept"}}}],
        run_events=_make_two_step_events(1, "Three rooms in Oslo"),
    )
    model.reply = '{"city": "Oslo", "rooms": "3", "keen": true, "age": "old", "held": "lost", "call_id": "forged"}'
    env.run(reviews.extract_call_variables, model=model)
    expected = {"city": "Oslo", "rooms": 3, "keen": True}
    assert json.loads(env.rows(RUNS, "gathered_context")[0][0]) == {
        **expected,
        "extracted_variables": {**expected, "age": None, "held": "kept"},
    }
    assert env.run(reviews.extract_call_variables, model=model).isEmpty()


def test_close_calls_is_idempotent(platform):
    gathered_context = {
        "call_tags": ["b", "b"],
        "end_reason": "hangup",
        "tag_2": "a",
        "tag_1": "z",
        "mapped_call_disposition": "HU",
    }
    env = platform(
        workflow_runs=[
            {
                "gathered_context": gathered_context,
                "state": "running",
                "is_completed": None,
            }
        ],
        run_events=_make_two_step_events(1, " "),
    )
    assert collect_tuples(env.run(post_call.close_calls)) == [
        (1, 4, True, ["b", "hangup", "user_speech", "z", "a"])
    ]
    closed_runs = env.rows(RUNS, "state", "is_completed", "gathered_context")
    env.run(post_call.close_calls)
    assert env.rows(RUNS, "state", "is_completed", "gathered_context") == closed_runs
    assert closed_runs[0][:2] == ("completed", True)
    assert env.rows(post_call.DISPOSITION_CODES, "workflow_id", "disposition") == [
        (1, "HU")
    ]
    assert env.rows(post_call.EVENT_LOGS, "turn", "node_id") == [
        (0, "s"),
        (0, "s"),
        (0, "a"),
        (1, "a"),
    ]


def test_transcript_is_overwritten_when_new_events_arrive(platform):
    env = platform(workflow_runs=[{}], run_events=[event("bot-text", 1, text="Olá")])
    env.run(post_call.export_transcripts)
    env.add(run_events=[event("user-transcription", 0.12, final=True)])
    env.run(post_call.export_transcripts)
    assert (env.target / "transcripts" / "1.txt").read_text(encoding="utf-8") == (
        "[2024-03-01T12:00:00.120000+00:00] user: \n[2024-03-01T12:00:01.000000+00:00] assistant: Olá\n"
    )
    assert env.rows(RUNS, "transcript_key") == [("transcripts/1.txt",)]


def test_since_filter_skips_earlier_calls_even_with_later_events(platform):
    env = platform(
        workflow_runs=[{}, {"created_at": at(2)}],
        run_events=[
            event("bot-text", 1),
            event("bot-text", 3),
            event("bot-text", 3, run_id=2),
        ],
    )
    assert collect_tuples(
        env.run(post_call.export_transcripts, since=at(2)), "run_id"
    ) == [(2,)]
    assert env.rows(RUNS, "transcript_key") == [(None,), ("transcripts/2.txt",)]


def test_webhook_bodies_preserve_number_formatting_and_keep_last_duplicate_key(
    platform,
):
    webhook = node(
        "w",
        "webhook",
        endpoint_url="https://hooks.example",
        payload_template="TEMPLATE",
    )
    template = '{"{{gone | k}}": 1, "k": [2.50, {"q\\"{{workflow_name}}": "{{cost_info.total}}"}], "{{campaign_id}}": null}'
    env = platform(
        workflow_definitions=[
            {
                "workflow_json": json.dumps(graph(webhook)["workflow_json"]).replace(
                    '"TEMPLATE"', template
                )
            }
        ],
        workflow_runs=[{"cost_info": '{"total": 1.0}', "campaign_id": None}],
    )
    assert [row[-1] for row in env.check(post_call.webhook_outbox)] == [
        '{"":null,"k":[2.50,{"q\\"Example":"1.0"}]}'
    ]


def test_json_template_tokenizes_only_strings_affected_by_rendering(spark):
    template = F.lit(r'{"fixed":"{{name}}","key":"a\\nb"}')
    (segments,) = spark.range(1).select(templates.parse_json_template(template)).first()
    assert (
        "".join(segment.syntax + ("?" if segment.parts else "") for segment in segments)
        == '{"fixed":?,"key":?}'
    )


def test_node_type_prefilter_matches_literal_and_unicode_escaped_types(platform):
    webhook = node(
        "w",
        "webhook",
        endpoint_url="https://hooks.example",
        payload_template={"é": "a\\nb", "": "{ {"},
    )
    workflow_json = json.dumps(graph(webhook)["workflow_json"], ensure_ascii=False)
    variants = [
        workflow_json,
        workflow_json.replace("webhook", r"web\u0068ook"),
        workflow_json.replace("webhook", "trigger"),
    ]
    env = platform(
        workflow_definitions=[{"workflow_json": text} for text in variants],
        workflow_runs=[{"definition_id": definition_id} for definition_id in (1, 2, 3)],
    )
    candidates_df = env.warehouse.read(DEFINITIONS).where(
        graphs.may_have_node_types("webhook")
    )
    assert sorted(collect_tuples(candidates_df, "definition_id")) == [(1,), (2,)]
    assert sorted(row[0] for row in env.check(post_call.webhook_outbox)) == [1, 2]


def test_downstream_stages_run_after_stage_failure(platform):
    env = platform(
        workflow_definitions=[
            _make_agent(node("w", "webhook", endpoint_url="https://hooks.example"))
        ],
        workflow_runs=[{"usage_info": {"call_duration_seconds": 30}}],
    )
    # Add a corrupt Parquet file to fail the two stages that read events.
    (env.source / "run_events.parquet" / "broken.parquet").write_text("not a table")
    with pytest.raises(ExceptionGroup) as exc_info:
        env.run(post_call.complete_runs)
    assert len(exc_info.value.exceptions) == 2
    assert env.rows(post_call.OUTBOX, "run_id") == [(1,)]
    assert env.rows(billing.LEDGER, "duration_seconds") == [(30,)]


def test_complete_runs_tolerates_failures_and_restarts_without_duplicates(
    platform, model
):
    webhook = node(
        "w",
        "webhook",
        endpoint_url="https://hooks.example",
        payload_template={"tags": "{{annotations.tags}}"},
    )
    env = platform(
        model_prices=[
            {
                "service": "llm",
                "provider": "openai",
                "model": "default",
                "input_price": Decimal(1),
                "per_units": 1000,
            }
        ],
        workflow_definitions=[_make_agent(webhook)],
        workflow_runs=[{}, {}],
        run_events=[
            *_make_two_step_events(1, "Fine"),
            *_make_two_step_events(2, "boom"),
        ],
    )
    # Create a directory at the output path so the second call's transcript write fails.
    (env.target / "transcripts" / "2.txt").mkdir(parents=True)
    with crash_before_write(env.target, billing.LEDGER), pytest.raises(SimulatedCrash):
        env.run(post_call.complete_runs, model=model)
    assert sorted(collect_tuples(env.run(post_call.complete_runs, model=model))) == [
        (1, "transcripts/1.txt", 1, 0, 1, 2.0, None),
        (2, None, 1, 0, 1, 1.0, None),
    ]
    lines = [
        line
        for path in (env.target / "webhook_outbox").rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(json.loads(line)["body"]) for line in lines] == [
        {"tags": '["RUDE","SLOW"]'}
    ] * 2
    assert env.rows(billing.LEDGER, "run_count", "used_credits") == [(2, 300)]


def test_run_record_merges_updates_from_all_jobs(platform, model):
    variables = [{"name": "summary", "type": "string"}]
    update = {
        "event_type": "run-update",
        "body": {"state": "running", "gathered_context": {"tag_a": "keen"}},
    }
    env = platform(
        workflow_definitions=[
            _make_agent(
                node(
                    "e",
                    "agentNode",
                    extraction_enabled=True,
                    extraction_variables=variables,
                )
            )
        ],
        workflow_runs=[
            {"is_completed": False},
            {"session_data": {"turns": [{"user_message": {"text": "Hi"}}]}},
        ],
        run_events=[*_make_two_step_events(1, "Fine"), update],
        carrier_webhooks=[callback(1, "busy")],
    )
    for job in (
        events.fold_run_updates,
        callbacks.run_status_stream,
        post_call.close_calls,
    ):
        env.run(job)
    env.run(post_call.backfill_conversations)
    for job in (
        reviews.extract_call_variables,
        reviews.review_stored_conversations,
        post_call.complete_runs,
    ):
        env.run(job, model=model)

    columns = ("gathered_context", "annotations", "usage_info", "cost_info")
    call, chat = (
        [json.loads(text) for text in row] for row in env.rows(RUNS, *columns)
    )
    assert call[0]["call_tags"] == [
        "not_connected",
        "telephony_busy",
        "user_speech",
        "keen",
    ]
    assert call[0]["extracted_variables"] == {"summary": "Meh"}
    assert call[1]["tags"] == chat[1]["tags"] == ["RUDE", "SLOW"]
    assert [*call[2]["llm"], *chat[2]["llm"]] == [
        "CallReview|||gpt-scripted",
        "StoredReview|||gpt-scripted",
    ]
    assert call[3]["total_cost_usd"] == chat[3]["total_cost_usd"] == 0
    assert env.rows(RUNS, "state", "transcript_key") == [
        ("completed", f"transcripts/{n}.txt") for n in (1, 2)
    ]
    assert env.run(billing.usage_history).count() == 2
