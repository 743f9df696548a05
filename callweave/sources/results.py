"""Narrow result tables that store job outputs for exported rows.

Each table has a single writer, and ``callweave.views`` joins them to the exports for downstream jobs. A
``was_<name>`` column holds a hash of the source value that ``<name>`` was derived from.
"""

from dataclasses import replace

from callweave.sources.tables import (
    CAMPAIGNS,
    DEFINITIONS,
    DOCUMENTS,
    ORGANIZATIONS,
    PHONE_NUMBERS,
    QUEUE,
    RUNS,
    WORKFLOWS,
    AppendOnlyTable,
    Table,
)


def _define_append_log(name: str, base_table: Table) -> AppendOnlyTable:
    return AppendOnlyTable(name, base_table.key, base_table.schema)


def _define_extension_table(name: str, base_table: Table, schema: str) -> Table:
    return Table(name, base_table.key, f"{base_table.key[0]} bigint, {schema}")


def _define_override_table(name: str, base_table: Table, *columns: str) -> Table:
    return _define_extension_table(
        name,
        base_table,
        ", ".join(f"{column} {base_table.types[column]}" for column in columns),
    )


def _define_edit_table(name: str, base_table: Table, *columns: str) -> Table:
    return _define_extension_table(
        name,
        base_table,
        ", ".join(
            f"{column} {base_table.types[column]}, was_{column} bigint"
            for column in columns
        ),
    )


INBOUND_RUNS = _define_append_log("inbound_runs", RUNS)
RUN_UPDATES = Table(
    "run_updates",
    ("run_id", "field", "key"),
    "run_id bigint, field string, key string, value string, was bigint, update_count bigint",
)
RUN_STATUSES = _define_extension_table(
    "run_statuses",
    RUNS,
    "callback_count bigint, is_closed boolean, closed_at timestamp, closing_status string, added_tags array<string>",
)
RUN_CLOSURES = _define_extension_table(
    "run_closures",
    RUNS,
    "event_count bigint, has_user_speech boolean, call_tags array<string>",
)
RUN_VARIABLES = _define_extension_table("run_variables", RUNS, "variables string")
RUN_REVIEWS = _define_extension_table(
    "run_reviews", RUNS, "annotations string, llm_usage string"
)
STORED_RUN_REVIEWS = replace(RUN_REVIEWS, name="stored_run_reviews")
TRANSCRIPTS = _define_extension_table(
    "transcript_index",
    RUNS,
    "file_key string, line_count bigint, transcript string, transcript_hash string, write_error string",
)
STORED_TRANSCRIPTS = replace(TRANSCRIPTS, name="stored_transcript_index")
RUN_COSTS = _define_extension_table(
    "run_costs",
    RUNS,
    """organization_id bigint, llm_cost decimal(38,18), tts_cost decimal(38,18), stt_cost decimal(38,18),
    carrier_cost double, total_cost_usd decimal(38,18), credits decimal(38,18), duration_seconds double,
    charge_usd decimal(38,16), created_at timestamp, usage_hash bigint,
    estimates struct<llm_cost: double, tts_cost: double, stt_cost: double, total_cost_usd: double, credits: double,
        charge_usd: double>""",
)

LOADED_ATTEMPTS = _define_append_log("loaded_attempts", QUEUE)
LAUNCHED_ATTEMPTS = _define_append_log("launched_attempts", QUEUE)
SCHEDULED_RETRIES = _define_append_log("scheduled_retries", QUEUE)
STREAMED_RETRIES = Table("streamed_retries", ("campaign_id", *QUEUE.key), QUEUE.schema)
FOLLOW_UP_ATTEMPTS = _define_append_log("follow_up_attempts", QUEUE)
CLAIMED_ATTEMPTS = AppendOnlyTable(
    "claimed_attempts", QUEUE.key, "queued_run_id bigint, campaign_id bigint"
)
FIRST_BATCHES = replace(CLAIMED_ATTEMPTS, name="first_batches")

FOLLOW_UP_CAMPAIGNS = _define_append_log("follow_up_campaigns", CAMPAIGNS)
LAUNCHES = _define_override_table(
    "campaign_launches", CAMPAIGNS, "state", "total_rows", "started_at"
)
LOAD_OUTCOMES = _define_edit_table(
    "campaign_load_outcomes", CAMPAIGNS, "state", "total_rows", "load_error"
)
REDIAL_MARKS = _define_edit_table(
    "campaign_redial_marks", CAMPAIGNS, "orchestrator_metadata"
)
CAMPAIGN_CARRIERS = _define_override_table(
    "campaign_carriers", CAMPAIGNS, "carrier_config_id"
)
FAILURE_ALERTS = Table(
    "failure_alerts",
    ("campaign_id", "stint"),
    """campaign_id bigint, stint bigint, run_id bigint, reason string, alert_at timestamp, signal_count bigint,
    failure_count bigint, recent_runs array<bigint>, recent_reasons array<string>""",
)
BREAKER_ALERTS = replace(FAILURE_ALERTS, name="breaker_alerts")

RELEASE_POINTERS = _define_edit_table(
    "release_pointers", WORKFLOWS, "released_definition_id"
)
BACKFILLED_VERSIONS = _define_edit_table(
    "backfilled_versions",
    DEFINITIONS,
    *(
        "status",
        "version_number",
        "published_at",
        "workflow_configurations",
        "template_context_variables",
    ),
)
SUMMARIZED_GRAPHS = _define_edit_table(
    "summarized_graphs", DEFINITIONS, "workflow_json"
)
REPOINTED_GRAPHS = _define_edit_table("repointed_graphs", DEFINITIONS, "workflow_json")
DEDUPED_RECORDINGS = _define_edit_table(
    "deduped_recordings", ORGANIZATIONS, "recordings"
)
MIGRATED_NUMBERS = _define_append_log("migrated_numbers", PHONE_NUMBERS)
INGESTED_DOCUMENTS = _define_override_table(
    "ingested_documents",
    DOCUMENTS,
    *(
        "size_bytes",
        "file_hash",
        "mime_type",
        "processing_status",
        "error",
        "duplicate_of",
        "total_chunks",
    ),
    *("content", "full_text", "chunks"),
)
RETIRED_DOCUMENTS = AppendOnlyTable(
    "retired_documents", DOCUMENTS.key, "document_id bigint, is_active boolean"
)
