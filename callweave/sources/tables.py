"""The platform's exported tables, with declared schemas.

A few columns are populated only by this library's jobs. They are read as null if an export lacks them.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: name, primary key columns and DDL schema.

    In an output table, a later row supersedes an earlier one with the same key. Loads may be
    partitioned by a low-cardinality column, such as a date.
    """

    name: str
    key: tuple[str, ...]
    schema: str
    partition_by: str | None = None
    file_format: str = "parquet"

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to DDL type."""
        return dict(re.findall(r"(\w+) (\w+(?:\(.*?\)|<[^>]*>+)?)", self.schema))

    @property
    def identity(self) -> list[str]:
        """The deduplication key: the primary key plus the partition column, if any."""
        return [name for name in dict.fromkeys((*self.key, self.partition_by)) if name]


class AppendOnlyTable(Table):
    """An append-only output table. Keys are unique within each load."""


class SnapshotTable(Table):
    """An output table that each load replaces in full or, if partitioned, per date partition."""


ORGANIZATIONS = Table(
    "organizations",
    ("organization_id",),
    """organization_id bigint, timezone string, quota_enabled boolean, quota_type string,
    quota_credits bigint, quota_amount_usd decimal(14,8), quota_reset_day int,
    quota_start_date timestamp, price_per_second_usd decimal(14,8), concurrent_call_limit int,
    disposition_mapping string, telephony_configuration string, model_configuration string,
    recordings array<struct<recording_id: string, transcript: string, tts_provider: string,
        tts_model: string, tts_voice_id: string, is_active: boolean, created_at: timestamp>>""",
)

WORKFLOWS = Table(
    "workflows",
    ("workflow_id",),
    """workflow_id bigint, organization_id bigint, user_id bigint, owner_organization_id bigint,
    folder_id bigint, name string, status string, released_definition_id bigint,
    template_context_variables string, workflow_configurations string,
    agent_triggers array<struct<trigger_path: string, state: string>>, created_at timestamp""",
)

DEFINITIONS = Table(
    "workflow_definitions",
    ("definition_id",),
    """definition_id bigint, workflow_id bigint, status string, version_number int,
    is_current boolean, created_at timestamp, published_at timestamp,
    template_context_variables string, workflow_configurations string, workflow_json string""",
)

# Optional: the tools that a tenant's agents can call, referenced by a step's ``tool_uuids``.
TOOLS = Table(
    "tools",
    ("tool_uuid",),
    "tool_uuid string, organization_id bigint, name string, description string",
)

CAMPAIGNS = Table(
    "campaigns",
    ("campaign_id",),
    """campaign_id bigint, organization_id bigint, workflow_id bigint, carrier_config_id bigint,
    name string, state string, source_id string, rate_limit_per_second int, retry_config string,
    orchestrator_metadata string, logs array<struct<event: string, ts: timestamp>>,
    created_at timestamp, started_at timestamp,
    total_rows bigint, load_error string, parent_campaign_id bigint""",
)

QUEUE = Table(
    "queued_runs",
    ("queued_run_id",),
    """queued_run_id bigint, campaign_id bigint, source_uuid string, context_variables string,
    state string, retry_count int, parent_queued_run_id bigint, scheduled_for timestamp,
    retry_reason string, created_at timestamp,
    trigger_webhook_id bigint""",
)

RUNS = Table(
    "workflow_runs",
    ("run_id",),
    """run_id bigint, workflow_id bigint, definition_id bigint, campaign_id bigint,
    queued_run_id bigint, mode string, call_type string, state string, is_completed boolean,
    created_at timestamp, public_access_token string, initial_context string,
    gathered_context string, usage_info string, cost_info string, annotations string, logs string,
    session_data string,
    transcript_key string, recording_url string, update_count bigint, inbound_webhook_id bigint""",
)

EVENTS = Table(
    "run_events",
    ("run_id", "seq"),
    """run_id bigint, seq int, workflow_id bigint, event_type string, ts timestamp, received_at timestamp,
    payload struct<text: string, final: boolean, spoken_at: timestamp, node_id: string,
        node_name: string, function_name: string, tool_call_id: string, arguments: string,
        result: string, ttfb_seconds: double, latency_seconds: double, model: string, error: string,
        fatal: boolean>,
    metered struct<service: string, processor: string, model: string, prompt_tokens: bigint,
        completion_tokens: bigint, total_tokens: bigint, cache_read_input_tokens: bigint,
        cache_creation_input_tokens: bigint, quantity: double>,
    kb_request struct<query_text: string, embedding_model: string, embedding: array<float>,
        document_uuids: array<string>, min_similarity: double>,
    body string""",
)

WEBHOOKS = Table(
    "carrier_webhooks",
    ("webhook_id",),
    """webhook_id bigint, kind string, provider string, run_id bigint, ts timestamp,
    received_at timestamp, payload string""",
)

# Optional: calls that the dialler failed to start, which never receive a carrier callback.
DIAL_ERRORS = Table("dial_errors", ("run_id",), "run_id bigint, ts timestamp")

PHONE_NUMBERS = Table(
    "phone_numbers",
    ("number_id",),
    """number_id bigint, organization_id bigint, carrier_config_id bigint, provider string,
    account_id string, address string, country_code string, inbound_workflow_id bigint,
    is_active boolean, created_at timestamp""",
)

PRICES = Table(
    "model_prices",
    ("service", "provider", "model"),
    """service string, provider string, model string, provider_rank int,
    input_price decimal(14,8), output_price decimal(14,8), per_units int""",
)

DOCUMENTS = Table(
    "kb_documents",
    ("document_id",),
    """document_id bigint, document_uuid string, organization_id bigint, filename string,
    retrieval_mode string, processing_status string, is_active boolean, created_at timestamp,
    content binary, full_text string,
    chunks array<struct<chunk_index: int, chunk_text: string, contextualized_text: string,
        embedding_model: string, embedding: array<float>>>,
    size_bytes bigint, file_hash string, mime_type string, error string, duplicate_of string,
    total_chunks int""",
)

DOCUMENT_REVISIONS = Table(
    "kb_document_revisions",
    ("revision_id",),
    f"revision_id bigint, revised_at timestamp, {DOCUMENTS.schema}",
)

STORED_FILES = Table(
    "stored_files",
    ("file_key",),
    "file_key string, kind string, organization_id bigint, modified_at timestamp, content string",
)

OPTIONAL_TABLES = (TOOLS, DIAL_ERRORS)
EXPORTED_TABLES = (
    ORGANIZATIONS,
    WORKFLOWS,
    DEFINITIONS,
    CAMPAIGNS,
    QUEUE,
    RUNS,
    EVENTS,
    WEBHOOKS,
    PHONE_NUMBERS,
    PRICES,
    DOCUMENTS,
    DOCUMENT_REVISIONS,
    STORED_FILES,
    *OPTIONAL_TABLES,
)
