"""Brute-force reference implementations that process conversation events one call at a time."""

from collections import Counter
from fractions import Fraction

from tests.bruteforce import agents, telephony
from tests.bruteforce import common as c
from tests.bruteforce.common import Row, number, obj, string

BOT = "rtf-bot-text"
USER = "rtf-user-transcription"
NODE = "rtf-node-transition"
START = "rtf-function-call-start"
END = "rtf-function-call-end"
ERROR = "rtf-pipeline-error"
TTFB = "rtf-ttfb-metric"
LATENCY = "rtf-latency-measured"
_CHAT_EVENT_DEFAULTS = {"final": True, "step": (None, None)}


def calls(db):
    """Yield (run_id, events) with events sorted by spoken time and enriched with payload fields, turn and step."""
    for run_id, events in c.group_by(db.events("rtf-"), "run_id").items():
        enriched, turn, step = [], 0, (None, None)
        for event in events:
            row = Row(
                event.payload or {},
                seq=event.seq,
                ts=event.ts,
                type=event.event_type,
                workflow_id=event.workflow_id,
            )
            turn += row.type == USER and bool(row.final)
            if row.type == NODE and row.node_id:
                step = row.node_id, row.node_name
            speaker = {
                BOT: "assistant",
                START: "tool_call",
                USER: "user" if row.final else None,
            }.get(row.type)
            enriched.append(
                Row(
                    row,
                    turn=turn,
                    step=step,
                    speaker=speaker,
                    spoken=row.spoken_at or row.ts,
                )
            )
        yield run_id, sorted(enriched, key=lambda row: (row.spoken, row.seq))


def said(event):
    return event.function_name or "unknown" if event.type == START else event.text or ""


def stamp_events(db):
    for run_id, events in calls(db):
        yield from (
            (run_id, e.seq, e.type, e.turn, *e.step, e.spoken, position)
            for position, e in enumerate(events)
        )


def conversation_table(db):
    for run_id, events in calls(db):
        for event in (event for event in events if event.speaker):
            offset = round(c.seconds(event.spoken - events[0].ts), 2)
            yield run_id, event.seq, event.speaker, said(event), event.turn, event.step[
                1
            ] or "", offset


def export_transcripts(db):
    for run_id, events in calls(db):
        lines = [
            f"[{c.to_iso_string(e.spoken)}] {e.speaker}: {said(e)}\n"
            for e in events
            if e.speaker in ("assistant", "user")
        ]
        if lines:
            yield run_id, f"transcripts/{run_id}.txt", len(lines), "".join(lines)


def _index_tool_calls(events):
    """Pair a run's tool call start and end events, keyed by the ``seq`` of each call's first event."""
    calls_by_seq, latest_by_id = {}, {}
    for event in (event for event in events if event.type in (START, END)):
        if event.type == END and event.tool_call_id in latest_by_id:
            latest_by_id[event.tool_call_id]["end"] = event
            continue
        calls_by_seq[event.seq] = Row(
            event,
            name=event.function_name or "tool",
            end=event if event.type == END else Row(),
        )
        if event.type == START and event.tool_call_id:
            latest_by_id[event.tool_call_id] = calls_by_seq[event.seq]
    return {
        seq: Row(call, status="completed" if call.end else "running")
        for seq, call in calls_by_seq.items()
    }


def pair_tool_calls(db):
    for run_id, events in calls(db):
        for call in _index_tool_calls(events).values():
            arguments = call.arguments if call.type == START else None
            yield run_id, call.seq, call.tool_call_id, call.name, call.status, arguments, call.end.seq, call.end.result


def conversation_timeline(db):
    item_specs = {
        USER: ("user", "text"),
        BOT: ("assistant", "text"),
        NODE: ("node", "node_name"),
        ERROR: ("error", "error"),
    }
    for run_id, events in calls(db):
        tool_calls, items, bot_turn, ttfb_ms = _index_tool_calls(events), [], None, None
        for event in events:
            if event.type == TTFB:
                ttfb_ms = (
                    ttfb_ms if event.ttfb_seconds is None else event.ttfb_seconds * 1000
                )
                continue
            if event.type == BOT and bot_turn == event.turn:
                items[-1][2] += " " + (event.text or "")
            elif event.seq in tool_calls:
                items.append(
                    [
                        event.seq,
                        "tool_call",
                        tool_calls[event.seq].name,
                        tool_calls[event.seq].status,
                        ttfb_ms,
                    ]
                )
                ttfb_ms = None
            elif event.type in item_specs:
                kind, field = item_specs[event.type]
                items.append(
                    [
                        event.seq,
                        kind,
                        event.get(field) or "",
                        None,
                        ttfb_ms if event.type == BOT else None,
                    ]
                )
                ttfb_ms = None if event.type == BOT else ttfb_ms
            bot_turn = event.turn if event.type == BOT else None
        yield from ((run_id, position, *item) for position, item in enumerate(items))


def _format_tool_entry(event, tool_names):
    result = event.result
    parsed = c.parse_json(event.result)
    if isinstance(parsed, dict):
        result = c.dump(
            parsed.get(
                "data",
                {k: v for k, v in parsed.items() if k not in ("status", "status_code")},
            )
        )
    truncated = result[:2000] + "...(truncated)" * (len(result) > 2000)
    return (
        f"[Tool Response: {tool_names.get(event.tool_call_id, 'unknown')}]\n{truncated}"
    )


def conversation_history(db):
    for run_id, events in calls(db):
        tool_names = {
            e.tool_call_id: e.function_name
            for e in events
            if e.type == START and e.tool_call_id and e.function_name
        }
        entries = []
        for event in events:
            if event.speaker in ("assistant", "user") and event.text:
                entries.append(f"{event.speaker}: {event.text}")
            elif (
                event.type == END
                and event.result is not None
                and c.trim(event.result) != '{"status": "done"}'
            ):
                entries.append(_format_tool_entry(event, tool_names))
        if entries:
            yield run_id, "\n".join(entries)


def get_metric_samples(events, event_type):
    field = "latency_seconds" if event_type == LATENCY else "ttfb_seconds"
    return [
        event[field]
        for event in events
        if event.type == event_type and event.get(field) is not None
    ]


def _compute_metrics(events):
    latencies = get_metric_samples(events, LATENCY)
    metrics = (
        c.mean(latencies),
        max(latencies, default=None),
        c.mean(get_metric_samples(events, TTFB)),
    )
    return len({event.turn for event in events if event.type in (BOT, USER)}), *(
        c.round_exact(x, 2) for x in metrics
    )


def call_metrics(db):
    return [(run_id, *_compute_metrics(events)) for run_id, events in calls(db)]


def segments(events):
    """Group a call's events into (step, events) segments, one for each node with bot or user text.

    Fall back to a single whole-call segment if there are no such nodes or any event has no node.
    """
    groups = c.group_by(events, lambda event: event.step[0])
    speech_segments = [
        (group[0].step, group)
        for group in groups.values()
        if any(e.type in (BOT, USER) for e in group)
    ]
    return (
        speech_segments
        if speech_segments and None not in groups
        else [(("whole_call", None), events)]
    )


def node_segments(db):
    for run_id, events in calls(db):
        for position, (step, group) in enumerate(segments(events)):
            yield run_id, position, *step, len(group), *_compute_metrics(group)


def node_funnel(db):
    counts = Counter()
    for run_id, events in calls(db):
        run = db.workflow_runs_by_id.get(run_id, Row())
        visits = [
            event.node_id
            for event in sorted(events, key=lambda e: e.seq)
            if event.type == NODE
        ]
        counts.update((run.definition_id, node, 0) for node in visits)
        counts.update((run.definition_id, node, 1) for node in set(visits))
        counts.update(
            (run.definition_id, node, 2) for node in list(filter(None, visits))[-1:]
        )
        counts.update(
            (run.definition_id, node, 3)
            for node in set(visits)
            if c.disposition(run) == "XFER"
        )
    for definition in db.workflow_definitions:
        for node in agents.nodes(definition, *agents.STEP_NODE_TYPES):
            metrics = (
                counts[definition.definition_id, node.id, metric_index]
                for metric_index in range(4)
            )
            yield definition.definition_id, node.id, string(node.data, "name"), *metrics


def node_results(run):
    """Return (annotation key, node ID, result) for each QA review result stored on a run."""
    reviews = {
        key: review
        for key, review in obj(run.annotations).items()
        if key.startswith("qa_")
    }
    return [
        (key, *entry)
        for key, review in reviews.items()
        for entry in c.members(review, "node_results").items()
    ]


def version_scorecard(db):
    events_by_run = dict(calls(db))
    for definition_id, runs in c.group_by(
        (run for run in db.workflow_runs if run.is_completed), "definition_id"
    ).items():
        if version := db.workflow_definitions_by_id.get(definition_id):
            events = [events_by_run.get(run.run_id, []) for run in runs]
            scores = [
                number(result, "score")
                for run in runs
                for *_, result in node_results(run)
            ]
            yield (
                *(
                    definition_id,
                    version.workflow_id,
                    version.version_number,
                    len(runs),
                ),
                Fraction(sum(c.disposition(run) == "XFER" for run in runs), len(runs)),
                c.mean(
                    duration
                    for duration in map(c.usage_seconds, runs)
                    if duration is not None
                ),
                c.mean(
                    sample
                    for call in events
                    for sample in get_metric_samples(call, LATENCY)
                ),
                sum(any(event.type == ERROR for event in call) for call in events),
                c.mean(score for score in scores if score is not None),
            )


def explode_run_logs(db):
    for run in db.workflow_runs:
        for index, entry in c.enumerate_objects(
            obj(run.logs), "realtime_feedback_events"
        ):
            fields = (
                c.whole(entry, "turn"),
                string(entry, "node_id"),
                string(entry, "payload.text"),
                None,
                None,
            )
            yield run.run_id, "event", index, string(entry, "type"), c.moment(
                entry, "timestamp"
            ), *fields
        for index, entry in c.enumerate_objects(
            obj(run.logs), "telephony_status_callbacks"
        ):
            fields = (
                None,
                None,
                None,
                string(entry, "call_id"),
                number(entry, "duration"),
            )
            yield run.run_id, "callback", index, string(entry, "status"), c.moment(
                entry, "timestamp"
            ), *fields


def _iter_chat_events(db):
    type_map = {
        "node_transition": (NODE, "payload.node_id"),
        "tool_call_started": (START, "payload.function_name"),
        "tool_call_result": (END, "payload.function_name"),
        "execution_error": (ERROR, "payload.message"),
    }
    for run in db.workflow_runs:
        events, node_id, cursor = (
            [],
            None,
            string(obj(run.session_data), "cursor_turn_id"),
        )
        for turn_index, turn in c.enumerate_objects(obj(run.session_data), "turns"):
            items = [
                (e, *type_map[e["type"]])
                for e in c.items(turn, "events")
                if string(e, "type") in type_map
            ]
            messages = (
                (turn.get("user_message"), USER),
                (turn.get("assistant_message"), BOT),
            )
            items += [
                (message, event_type, "text")
                for message, event_type in messages
                if string(message, "text")
            ]
            for item, event_type, path in items:
                detail = string(item, path)
                if event_type == NODE and detail is not None:
                    if detail == node_id:
                        continue
                    node_id = detail
                timestamps = (
                    read(item, "created_at") or read(turn, "created_at")
                    for read in (c.moment, string)
                )
                events.append((turn_index, event_type, detail, *timestamps))
            if cursor is not None and string(turn, "id") == cursor:
                break
        events.sort(key=lambda event: (event[3] is not None, event[3]))
        yield from (
            (run.run_id, position, *event) for position, event in enumerate(events)
        )


def chat_session_events(db):
    return [event[:-1] for event in _iter_chat_events(db)]


def _parse_log_entry(entry):
    payload = entry.get("payload")
    return Row(
        {name: string(payload, name) for name in ("text", "function_name")}
        | {name: number(payload, name) for name in ("latency_seconds", "ttfb_seconds")},
        type=string(entry, "type"),
        final=c.flag(payload, "final"),
        turn=c.whole(entry, "turn", 0),
        step=(string(entry, "node_id") or None, None),
        ts=c.moment(entry, "timestamp"),
        spoken=c.moment(payload, "timestamp") or c.moment(entry, "timestamp"),
        written=string(payload, "timestamp") or string(entry, "timestamp"),
    )


def read_stored_calls(db):
    """Yield (run_id, source, ordered events) for runs with stored events, preferring the chat session over logs."""
    chat_events_by_run = c.group_by(_iter_chat_events(db), lambda event: event[0])
    for run in db.workflow_runs:
        chat_events = [
            Row(
                _CHAT_EVENT_DEFAULTS,
                turn=turn,
                type=kind,
                text=text,
                function_name=text,
                ts=ts,
                spoken=ts,
                written=raw_ts,
            )
            for _, _, turn, kind, text, ts, raw_ts in chat_events_by_run[run.run_id]
        ]
        events = chat_events or [
            _parse_log_entry(entry)
            for _, entry in c.enumerate_objects(
                obj(run.logs), "realtime_feedback_events"
            )
        ]
        for event in events:
            event["speaker"] = {
                BOT: "assistant",
                START: "tool_call",
                USER: event.final and "user",
            }.get(event.type)
        if events:
            yield run.run_id, "chat" if chat_events else "log", events


def backfill_conversations(db):
    for run_id, source, events in read_stored_calls(db):
        messages = [event for event in events if event.speaker in ("assistant", "user")]
        transcript = "".join(
            f"[{e.written}] " * bool(e.written) + f"{e.speaker}: {said(e)}\n"
            for e in messages
        )
        file_key = f"transcripts/{run_id}.txt" if transcript else None
        yield run_id, source, len(events), file_key, len(
            messages
        ), transcript or None, *_compute_metrics(events)


def tool_scorecard(db):
    tool_calls = [
        Row(call, run_id=run_id)
        for run_id, events in calls(db)
        for call in _index_tool_calls(events).values()
    ]
    for key, group in c.group_by(
        tool_calls, lambda call: (call.workflow_id, call.name)
    ).items():
        durations = [
            c.seconds(call.end.ts - call.ts)
            for call in group
            if call.type == START and call.end
        ]
        error_count = sum(
            string(obj(call.end.result), "status") == "error" for call in group
        )
        counts = (
            len(group),
            len({call.run_id for call in group}),
            sum(not call.end for call in group),
            error_count,
        )
        yield *key, *counts, len(durations), c.mean(durations), max(
            durations, default=None
        )


def call_timeout_stream(db):
    for run_id, events in calls(db):
        version = db.workflow_definitions_by_id.get(
            db.workflow_runs_by_id.get(run_id, Row()).definition_id, Row()
        )
        settings = obj(version.workflow_configurations)
        events.sort(key=lambda event: event.seq)
        deadline = c.add_seconds(
            events[0].ts, number(settings, "max_call_duration", 300)
        )
        yield from [
            (run_id, event.seq, "max_duration", deadline)
            for event in events
            if event.ts > deadline
        ][:1]
        messages = [event for event in events if event.type in (BOT, USER)]
        idle_count = 0
        for message, next_message in zip(messages, messages[1:], strict=False):
            deadline = c.add_seconds(
                message.ts, number(settings, "max_user_idle_timeout", 10)
            )
            if message.type == USER:
                idle_count = 0
            elif next_message.ts > deadline and idle_count < 2:
                yield run_id, message.seq, ("idle_warning", "idle_hangup")[
                    idle_count
                ], deadline
                idle_count += 1


def live_timeout_stream(db):
    callbacks = telephony.group_callbacks_by_run(db)
    for run_id, events in calls(db):
        run = db.workflow_runs_by_id.get(run_id, Row())
        if run.is_completed or any(
            cb.status in telephony.TERMINAL_STATUSES for cb in callbacks.get(run_id, [])
        ):
            continue
        settings = obj(
            db.workflow_definitions_by_id.get(
                run.definition_id, Row()
            ).workflow_configurations
        )
        events.sort(key=lambda event: event.seq)
        deadlines = {
            "max_duration": c.add_seconds(
                events[0].ts, number(settings, "max_call_duration", 300)
            )
        }
        messages = [event for event in events if event.type in (BOT, USER)]
        if messages and messages[-1].type == BOT:
            deadlines["silent"] = c.add_seconds(
                messages[-1].ts, number(settings, "max_user_idle_timeout", 10)
            )
        yield from (
            (run_id, reason, deadline)
            for reason, deadline in deadlines.items()
            if deadline <= c.NOW
        )
