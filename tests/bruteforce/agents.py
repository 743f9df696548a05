"""Reference implementations of the agent graph, versioning, trigger, recording and secret jobs."""

import re

from tests.bruteforce import common as c
from tests.bruteforce.common import Row, obj, string

STEP_NODE_TYPES = ("startCall", "agentNode", "endCall")
DETACHED_NODE_TYPES = ("globalNode", "webhook", "qa", "tuner")
PLACEHOLDER_PATTERN = re.compile(r"\{\{\s*([^|\s}]+)\s*(?:\|([^}]+))?\}\}")
TIME_VARIABLE_PATTERN = re.compile(r"current_(time|weekday)(?:_(.+))?")


def nodes(definition, *types):
    """Return the last node for each non-null ID, in stored order, optionally filtered by type."""
    raw_nodes = [
        node
        for _, node in c.enumerate_objects(
            obj(definition and definition.workflow_json), "nodes"
        )
    ]
    ids = [string(node, "id") for node in raw_nodes]
    unique_nodes = (
        node
        for index, node in enumerate(raw_nodes)
        if ids[index] not in [None, *ids[index + 1 :]]
    )
    parsed_nodes = (
        Row(id=node["id"], type=string(node, "type"), data=c.members(node, "data"))
        for node in unique_nodes
    )
    return [node for node in parsed_nodes if not types or node.type in types]


def edges(definition):
    raw_edges = c.enumerate_objects(obj(definition.workflow_json), "edges")
    return [
        Row(
            place=i,
            source=string(e, "source"),
            target=string(e, "target"),
            data=e.get("data"),
        )
        for i, e in raw_edges
    ]


def explode_graphs(db):
    for definition in db.workflow_definitions:
        for index, node in c.enumerate_objects(obj(definition.workflow_json), "nodes"):
            node_id, node_type, *fields = (
                string(node, path)
                for path in ("id", "type", "data.name", "data.prompt")
            )
            yield definition.definition_id, "node", index, node_id, node_type, None, None, *fields, None
        for index, edge in c.enumerate_objects(obj(definition.workflow_json), "edges"):
            fields = (
                string(edge, path)
                for path in ("source", "target", "data.label", "data.condition")
            )
            mode = string(edge, "data.transition_mode", "llm")
            yield definition.definition_id, "edge", index, string(
                edge, "id"
            ), None, *fields, mode


def audit_graph_edges(db):
    for definition in db.workflow_definitions:
        if not all(
            isinstance(obj(definition.workflow_json).get(key), list)
            for key in ("nodes", "edges")
        ):
            continue
        types = {node.id: node.type for node in nodes(definition)}
        for edge in edges(definition):
            source_type = types.get(edge.source)
            target_type = types.get(edge.target)
            violations = {
                "source_id_missing": edge.source not in types,
                "target_id_missing": edge.target not in types,
                f"source_max_outgoing_0:{source_type}": source_type
                in ("endCall", *DETACHED_NODE_TYPES),
                f"target_max_incoming_0:{target_type}": target_type
                in ("startCall", "trigger", *DETACHED_NODE_TYPES),
            }
            for reason in filter(violations.get, violations):
                yield definition.definition_id, edge.place, reason, edge.source, edge.target
        start_count = len(nodes(definition, "startCall"))
        if start_count != 1:
            reason = (
                f"multiple_start_nodes:{start_count}"
                if start_count
                else "no_start_node"
            )
            yield definition.definition_id, -1, reason, None, None


def validate_graphs(db):
    for definition in db.workflow_definitions:
        ids, types = [node.id for node in nodes(definition)], [
            node.type for node in nodes(definition)
        ]
        valid_edges = [
            edge
            for edge in edges(definition)
            if edge.source in ids and edge.target in ids
        ]
        start_violations = {
            "no_start_node": "startCall" not in types,
            "multiple_start_nodes": types.count("startCall") > 1,
        }
        checks = [
            (
                "(graph)",
                start_violations
                | {"multiple_global_nodes": types.count("globalNode") > 1},
            )
        ]
        for node in nodes(definition):
            has_incoming = any(edge.target == node.id for edge in valid_edges)
            modes = [
                string(edge.data, "transition_mode", "llm")
                for edge in valid_edges
                if edge.source == node.id
            ]
            violations = {
                "unknown_type": node.type
                not in (*STEP_NODE_TYPES, *DETACHED_NODE_TYPES, "trigger"),
                "missing_prompt": node.type in (*STEP_NODE_TYPES, "globalNode")
                and not c.trim(string(node.data, "prompt", "")),
                "needs_incoming": node.type in ("agentNode", "endCall")
                and not has_incoming,
                "forbids_incoming": node.type
                in ("startCall", "trigger", *DETACHED_NODE_TYPES)
                and has_incoming,
                "forbids_outgoing": node.type in ("endCall", *DETACHED_NODE_TYPES)
                and modes,
                "multiple_auto": modes.count("auto") > 1,
                "auto_from_end": node.type == "endCall" and "auto" in modes,
                "auto_beside_llm": "auto" in modes and "llm" in modes,
            }
            checks.append((node.id, violations))
        for node_id, violations in checks:
            for rule in filter(violations.get, violations):
                yield definition.definition_id, node_id, rule, (
                    "warning" if rule == "auto_beside_llm" else "error"
                )


def _get_nodes_by_depth(links, start_ids):
    """Return the sets of node IDs reachable from ``start_ids`` in exactly 0, 1, ..., ``len(links)`` hops."""
    levels = [set(start_ids)]
    for _ in links:
        levels.append({edge.target for edge in links if edge.source in levels[-1]})
    return levels


def graph_reachability(db):
    for definition in db.workflow_definitions:
        types = {node.id: node.type for node in nodes(definition, *STEP_NODE_TYPES)}
        step_edges = [
            edge
            for edge in edges(definition)
            if edge.source in types and edge.target in types
        ]
        levels = _get_nodes_by_depth(
            step_edges,
            (
                node_id
                for node_id, node_type in types.items()
                if node_type == "startCall"
            ),
        )
        for node_id in types:
            reachable = set().union(*_get_nodes_by_depth(step_edges, [node_id])[1:])
            min_depth = next(
                (depth for depth, level in enumerate(levels) if node_id in level), None
            )
            yield definition.definition_id, node_id, min_depth, "endCall" in map(
                types.get, {node_id, *reachable}
            ), node_id in reachable


def required_variables(db):
    for definition in db.workflow_definitions:
        templates = [
            string(node.data, "prompt", "")
            for node in nodes(definition, *STEP_NODE_TYPES, "globalNode")
        ]
        templates += [
            string(node.data, "greeting", "") for node in nodes(definition, "startCall")
        ]
        templates += [
            string(edge.data, "transition_speech", "") for edge in edges(definition)
        ]
        names = {
            name
            for template in templates
            for name, default in PLACEHOLDER_PATTERN.findall(template)
            if not default
        }
        for name in names - {"campaign_id", "provider", "source_uuid"}:
            if "." not in name and not TIME_VARIABLE_PATTERN.fullmatch(name):
                yield definition.definition_id, name


def sync_triggers(db):
    versions = c.group_by(db.workflow_definitions, "workflow_id")
    desired = {}
    existing = {}
    for workflow_id, workflow in db.workflows_by_id.items():
        latest = max(
            versions[workflow_id],
            key=lambda d: (d.created_at, d.definition_id),
            default=None,
        )
        desired[workflow_id] = list(
            filter(
                None,
                (
                    string(node.data, "trigger_path")
                    for node in nodes(latest, "trigger")
                ),
            )
        )
        triggers = (
            trigger
            for trigger in workflow.agent_triggers or []
            if trigger and trigger.trigger_path is not None
        )
        by_path = c.group_by(triggers, "trigger_path")
        existing[workflow_id] = {
            path: any(trigger.state == "active" for trigger in group)
            for path, group in by_path.items()
        }

    def resolve_action(workflow_id, path):
        if path not in desired[workflow_id]:
            return "archive" if existing[workflow_id][path] else "keep"
        if (
            not re.fullmatch("[A-Za-z0-9_-]{1,36}", path)
            or desired[workflow_id].count(path) > 1
        ):
            return "invalid"
        if path in existing[workflow_id]:
            return "keep" if existing[workflow_id][path] else "reactivate"
        has_conflict = any(
            path in existing[other_id]
            or (other_id < workflow_id and path in desired[other_id])
            for other_id in existing
        )
        return "conflict" if has_conflict else "add"

    for workflow_id in existing:
        actions = {
            path: resolve_action(workflow_id, path)
            for path in [*desired[workflow_id], *existing[workflow_id]]
        }
        yield from (
            (
                workflow_id,
                path,
                action,
                not {"invalid", "conflict"} & set(actions.values()),
            )
            for path, action in actions.items()
        )


def resolve_definitions(db):
    versions_by_workflow = c.group_by(
        sorted(db.workflow_definitions, key=lambda d: -d.definition_id), "workflow_id"
    )
    for workflow in db.workflows:
        versions, released_id = (
            versions_by_workflow[workflow.workflow_id],
            workflow.released_definition_id,
        )
        for use_draft in (True, False):
            candidates = [
                ("draft", d) for d in versions if use_draft and d.status == "draft"
            ]
            candidates += [
                ("released", d)
                for d in db.workflow_definitions
                if d.definition_id == released_id
            ]
            candidates += [
                ("current", d) for d in versions if released_id is None and d.is_current
            ]
            rule, selected = [*candidates, ("none", Row())][0]
            context = (
                selected if obj(selected.template_context_variables) else workflow
            ).template_context_variables
            yield workflow.workflow_id, use_draft, selected.definition_id, rule, context


def version_history(db):
    for workflow_id, versions in c.group_by(
        db.workflow_definitions, "workflow_id"
    ).items():
        next_version = (
            max(
                (d.version_number for d in versions if d.version_number is not None),
                default=0,
            )
            + 1
        )
        history = [
            d
            for d in versions
            if workflow_id is not None
            and d.status in ("draft", "published", "archived")
        ]
        history.sort(
            key=lambda d: (
                d.version_number is None,
                -(d.version_number or 0),
                -d.definition_id,
            )
        )
        for position, version in enumerate(history, 1):
            yield version.definition_id, workflow_id, position, version.status, version.version_number, next_version


def backfill_definition_versions(db):
    for versions in c.group_by(db.workflow_definitions, "workflow_id").values():
        workflow = db.workflow(versions[0])
        needs_backfill = workflow and all(
            version.version_number is None for version in versions
        )
        current_ids = [
            version.definition_id
            for version in versions
            if needs_backfill and version.is_current
        ]
        released_id = max(current_ids, default=workflow.released_definition_id)
        for version in versions:
            state = (
                "legacy" if needs_backfill else version.status,
                version.version_number,
                version.published_at,
            )
            settings_source = version
            if version.definition_id in current_ids:
                state = ("published", 1, version.created_at)
                settings_source = workflow
            settings = (
                settings_source.workflow_configurations,
                settings_source.template_context_variables,
            )
            yield version.definition_id, *state, *settings, version.definition_id == released_id


def dedupe_recordings(db):
    for tenant in db.organizations:
        recordings = [
            Row(recording, place=index)
            for index, recording in enumerate(tenant.recordings or [])
            if recording
        ]
        active = (
            recording
            for recording in recordings
            if recording.is_active and recording.recording_id is not None
        )
        for dedup_key, group in c.group_by(
            active,
            lambda r: (r.transcript, r.tts_provider, r.tts_model, r.tts_voice_id),
        ).items():
            canonical, *duplicates = sorted(
                group,
                key=lambda recording: (
                    c.nulls_last(recording.created_at),
                    recording.place,
                ),
            )
            for duplicate in duplicates if None not in dedup_key else []:
                yield tenant.organization_id, duplicate.place, duplicate.recording_id, canonical.recording_id


def rewrite_recording_refs(db):
    canonical_ids = {
        (tenant_id, old_id): new_id
        for tenant_id, _, old_id, new_id in sorted(dedupe_recordings(db), reverse=True)
    }
    for definition in db.workflow_definitions:
        tenant_id = db.workflow(definition).organization_id
        parts = re.split("RECORDING_ID: ([A-Za-z0-9_-]+)", definition.workflow_json)
        replacement_count = sum(
            (tenant_id, old_id) in canonical_ids for old_id in parts[1::2]
        )
        parts[1::2] = [
            "RECORDING_ID: " + canonical_ids.get((tenant_id, old_id), old_id)
            for old_id in parts[1::2]
        ]
        if replacement_count:
            yield definition.definition_id, replacement_count, "".join(parts)


def export_masked_secrets(db):
    secret_fields = [
        ("organization", tenant.organization_id, service, field, c.at(settings, field))
        for tenant in db.organizations
        for service, settings in obj(tenant.model_configuration).items()
        for field in ("api_key", "credentials", "aws_access_key", "aws_secret_key")
    ] + [
        (
            "definition",
            definition.definition_id,
            node.id,
            f"{node.type}_api_key",
            node.data.get(f"{node.type}_api_key"),
        )
        for definition in db.workflow_definitions
        for node in nodes(definition, "qa", "tuner")
    ]
    for *location, value in secret_fields:
        for position, secret in enumerate(
            value if isinstance(value, list) else [value]
        ):
            if string(secret):
                yield *location, position, (
                    secret[-4:] if len(secret) > 4 else ""
                ).rjust(len(secret), "*")


def list_recordings(db):
    for tenant in db.organizations:
        recordings = [
            Row(recording or {}, position=index)
            for index, recording in enumerate(tenant.recordings or [])
        ]
        active = [recording for recording in recordings if recording.is_active]
        active.sort(
            key=lambda recording: (
                recording.created_at is not None,
                recording.created_at,
            ),
            reverse=True,
        )
        voices = [
            (recording.tts_provider, recording.tts_model, recording.tts_voice_id)
            for recording in active
        ]
        for rank, (recording, voice) in enumerate(zip(active, voices, strict=True), 1):
            ranks = rank, voices[:rank].count(voice), voices.count(voice)
            yield tenant.organization_id, recording.position, recording.recording_id, *voice, recording.transcript, recording.created_at, *ranks
