"""Brute-force reference implementations for template rendering, webhooks, QA reviews and run updates."""

from collections import Counter

from tests.bruteforce import agents, billing, conversations
from tests.bruteforce import common as c
from tests.bruteforce.agents import TIME_VARIABLE_PATTERN, PLACEHOLDER_PATTERN
from tests.bruteforce.common import Row, flag, number, obj, string


def _render_template(template, context, timestamp):
    if isinstance(template, dict):
        return {
            _render_template(key, context, timestamp): _render_template(
                value, context, timestamp
            )
            for key, value in template.items()
        }
    if isinstance(template, list):
        return [_render_template(item, context, timestamp) for item in template]
    if not isinstance(template, str):
        return template
    zones = [
        time_match[2]
        for name, _ in PLACEHOLDER_PATTERN.findall(template)
        if (time_match := TIME_VARIABLE_PATTERN.fullmatch(name)) and time_match[2]
    ]

    def resolve_placeholder(placeholder):
        name = placeholder[1]
        default = c.trim(placeholder[2] or "")
        time_match = TIME_VARIABLE_PATTERN.fullmatch(placeholder[1])
        if time_match and (zone := time_match[2] or [*zones, "UTC"][0]) in c.TIMEZONES:
            return c.local(timestamp, zone).strftime(
                "%Y-%m-%d %H:%M:%S %Z" if time_match[1] == "time" else "%A"
            )
        default, colon, rest = map(c.trim, default.partition(":"))
        default = (
            default if default != "fallback" else rest if colon else c.title_case(name)
        )
        return c.as_text(c.at(context, name)) or default

    return PLACEHOLDER_PATTERN.sub(resolve_placeholder, template).replace("\\n", "\n")


def _get_run_nodes(db, run, node_type):
    return agents.nodes(db.workflow_definitions_by_id.get(run.definition_id), node_type)


def render_greetings(db):
    for run in db.workflow_runs:
        for start_node in _get_run_nodes(db, run, "startCall")[:1]:
            if string(start_node.data, "greeting"):
                yield run.run_id, _render_template(
                    start_node.data["greeting"],
                    obj(run.initial_context),
                    run.created_at,
                )


def webhook_outbox(db):
    json_columns = (
        "initial_context",
        "gathered_context",
        "usage_info",
        "cost_info",
        "annotations",
    )
    for run in (
        run
        for run in db.workflow_runs
        if run.is_completed and db.workflow(run).organization_id is not None
    ):
        context = {name: obj(run[name]) for name in json_columns} | {
            name: run[name] for name in ("workflow_id", "campaign_id")
        }
        context |= {
            "workflow_run_id": run.run_id,
            "workflow_name": db.workflow(run).name,
            "call_time": c.to_iso_string(run.created_at),
        }
        for node in _get_run_nodes(db, run, "webhook"):
            if flag(node.data, "enabled", True) and string(node.data, "endpoint_url"):
                method = (string(node.data, "http_method") or "POST").upper()
                custom_headers = (
                    (string(header, "key"), string(header, "value"))
                    for header in c.items(node.data, "custom_headers")
                )
                headers = {"Content-Type": "application/json"} | dict(
                    filter(all, custom_headers)
                )
                body = c.dump(
                    _render_template(
                        c.members(node.data, "payload_template"),
                        context,
                        run.created_at,
                    )
                )
                body = body if method in ("POST", "PUT", "PATCH") else None
                yield run.run_id, node.id, node.data["endpoint_url"], method, c.dump(
                    headers
                ), body


def enrich_inbound_context(db):
    responses = {event.run_id: obj(event.body) for event in db.events("pre-call-fetch")}
    for run in (run for run in db.workflow_runs if run.call_type == "inbound"):
        response = responses.get(run.run_id, {})
        payload = (
            response["call_inbound"]
            if isinstance(response.get("call_inbound"), dict)
            else response
        )
        variables = c.members(payload, "dynamic_variables")
        yield run.run_id, len(variables), c.dump(obj(run.initial_context) | variables)


def close_calls(db):
    for run_id, events in conversations.calls(db):
        if run := db.workflow_runs_by_id.get(run_id):
            has_user_speech, context = any(
                event.speaker == "user" and event.text for event in events
            ), obj(run.gathered_context)
            context_tags = [
                string(context[key])
                for key in sorted(context)
                if key.startswith("tag_")
            ]
            new_tags = filter(
                None,
                [c.raw_outcome(run), has_user_speech and "user_speech", *context_tags],
            )
            yield run_id, len(events), has_user_speech, list(
                dict.fromkeys([*c.call_tags(run), *new_tags])
            )


def fold_run_updates(db):
    for run_id, events in c.group_by(db.events("run-update"), "run_id").items():
        if run := db.workflow_runs_by_id.get(run_id):
            state = run.state
            is_completed = bool(run.is_completed)
            url = None
            cost = obj(run.cost_info)
            context = obj(run.gathered_context)
            annotations = obj(run.annotations)
            for update in (obj(event.body) for event in events):
                state = string(update, "state") or state
                url = string(update, "recording_url") or url
                is_completed = is_completed or flag(update, "is_completed", False)
                cost = c.members(update, "cost_info") or cost
                context = context | c.members(update, "gathered_context")
                annotations = annotations | c.members(update, "annotations")
            merged = (
                number(cost, "total_cost_usd"),
                c.dump(context),
                sorted(annotations),
            )
            yield run_id, len(events), state, is_completed, url, *merged


def qa_eligibility(db):
    """Yield QA eligibility per completed run and enabled QA node, omitting the random sampling column."""
    for run in (run for run in db.workflow_runs if run.is_completed):
        for node in (
            node
            for node in _get_run_nodes(db, run, "qa")
            if flag(node.data, "qa_enabled", True)
        ):
            skip_reason = None
            disposition = string(obj(run.gathered_context), "call_disposition")
            if c.usage_seconds(run) is not None and c.usage_seconds(run) < number(
                node.data, "qa_min_call_duration", 15
            ):
                skip_reason = "too_short"
            elif disposition == "voicemail_detected" and not flag(
                node.data, "qa_voicemail_calls"
            ):
                skip_reason = "voicemail"
            yield run.run_id, node.id, skip_reason, c.whole(
                node.data, "qa_sample_rate", 100
            )


def build_segment_transcripts(events):
    """Yield the position, node ID and transcript of each segment with a non-empty transcript."""
    for position, (node, group) in enumerate(conversations.segments(events)):
        lines = []
        started_at = c.first(*(event.ts for event in group))
        for event in (event for event in group if event.speaker):
            offset = (
                float(round(c.seconds(event.spoken - started_at), 1))
                if event.spoken and started_at
                else 0
            )
            speaker = event.speaker.replace("tool_call", "[tool_call]")
            lines.append(f"[{offset:.1f}s] {speaker}: {conversations.said(event)}")
        if lines:
            yield position, node[0], "\n".join(lines)


def review_calls(db):
    return _build_segment_review_rows(db, dict(conversations.calls(db)))


def review_stored_conversations(db):
    return _build_segment_review_rows(
        db,
        {run_id: events for run_id, _, events in conversations.read_stored_calls(db)},
    )


def _build_segment_review_rows(db, events):
    """Yield segment review rows up to the transcript column, omitting the model-generated columns."""
    for run_id, node_id, skip_reason, _ in qa_eligibility(db):
        if skip_reason is None and f"qa_{node_id}" not in obj(
            db.workflow_runs_by_id[run_id].annotations
        ):
            yield from (
                (run_id, node_id, *segment)
                for segment in build_segment_transcripts(events.get(run_id, []))
            )


def summarize_prior_conversation(db):
    """Yield each segment after the first with the preceding segment's transcript, omitting the generated summary."""
    for run_id, events in conversations.calls(db):
        segments = list(build_segment_transcripts(events))
        for index, (position, node_id, _) in enumerate(segments[1:], 1):
            yield run_id, position, node_id, segments[index - 1][2]


def summarize_nodes(db):
    """Yield the description of each node that needs a summary, omitting the model-generated summary column."""
    for definition in db.workflow_definitions:
        qa_enabled = any(
            flag(node.data, "qa_enabled", True)
            for node in agents.nodes(definition, "qa")
        )
        for node in (
            agents.nodes(definition, "startCall", "agentNode") if qa_enabled else []
        ):
            outgoing_edges = [
                edge.data
                for edge in agents.edges(definition)
                if edge.source == node.id and string(edge.data, "label")
            ]
            tools = [
                ": ".join(
                    filter(None, ["- " + data["label"], string(data, "condition")])
                )
                for data in outgoing_edges
            ]
            lines = ["Node name: " + string(node.data, "name", "Unnamed")]
            lines += (
                ["Agent prompt:", node.data["prompt"]]
                if string(node.data, "prompt")
                else []
            )
            lines += ["Available tools:", *tools] if tools else []
            if node.id not in c.members(
                obj(definition.workflow_json), "node_summaries"
            ):
                yield definition.definition_id, node.id, "\n".join(lines)


def extract_call_variables(db):
    """Yield the run ID, name and type of each requested variable that has not been extracted yet."""
    for run_id, _ in conversations.conversation_history(db):
        run, requested = db.workflow_runs_by_id.get(run_id, Row()), {}
        for node in agents.nodes(
            db.workflow_definitions_by_id.get(run.definition_id),
            *agents.STEP_NODE_TYPES,
        ):
            for variable in (
                c.items(node.data, "extraction_variables")
                if flag(node.data, "extraction_enabled")
                else []
            ):
                if string(variable, "name") and string(variable, "type") in (
                    "string",
                    "number",
                    "boolean",
                ):
                    requested[variable["name"]] = variable["type"]
        extracted = c.members(obj(run.gathered_context), "extracted_variables")
        yield from (
            (run_id, name, value_type)
            for name, value_type in requested.items()
            if name not in extracted
        )


def _extract_tags(result):
    tag_names = (
        c.first(string(tag), string(tag, "tag")) for tag in c.items(result, "tags")
    )
    return [tag for tag in tag_names if tag is not None]


def qa_tag_rollup(db):
    for run in db.workflow_runs:
        if tags := {
            tag
            for *_, result in conversations.node_results(run)
            for tag in _extract_tags(result)
        }:
            yield run.run_id, sorted(tags)


def _parse_model_reply(reply):
    candidates = [("direct", reply)]
    if reply.count("```") >= 2:
        candidates.append(("fence", reply.split("```")[1].removeprefix("json")))
    for method, (opener, closer) in (("object", "{}"), ("array", "[]")):
        ends = [
            end + 1
            for end, character in enumerate(reply)
            if character == closer and opener in reply
        ]
        candidates += [(method, reply[reply.index(opener) : end]) for end in ends]
    for method, text in candidates:
        if isinstance(c.parse_json(c.trim(text)), dict | list):
            return method, c.parse_json(c.trim(text))
    return "raw" if c.trim(reply) else "blank", None


def parse_model_replies(db):
    for run in db.workflow_runs:
        for key, node_id, result in conversations.node_results(run):
            if (reply := string(result, "raw_response")) is not None:
                method, parsed = _parse_model_reply(reply)
                review_fields = (
                    number(parsed, "call_quality_score"),
                    string(parsed, "summary", ""),
                    string(parsed, "overall_sentiment"),
                )
                yield run.run_id, key, node_id, method, _extract_tags(
                    parsed
                ), *review_fields, (reply if method == "raw" else None)


def complete_runs(db):
    transcript_keys = {row[0]: row[1] for row in conversations.export_transcripts(db)}
    costs = billing.run_costs(db)
    review_counts = Counter(
        (run_id, skip_reason is None)
        for run_id, _, skip_reason, _ in qa_eligibility(db)
    )
    webhook_counts = Counter(row[0] for row in webhook_outbox(db))
    for run_id in (run.run_id for run in db.workflow_runs if run.is_completed):
        cost = costs.get(run_id, Row())
        counts = (
            review_counts[run_id, True],
            review_counts[run_id, False],
            webhook_counts[run_id],
        )
        yield run_id, transcript_keys.get(run_id), *counts, cost.total, cost.charge
