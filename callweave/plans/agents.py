"""Jobs that inspect and maintain agent graphs, versions, triggers, recordings and secrets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import views
from callweave.operators import (
    graph_checks,
    graphs,
    recordings,
    secrets,
    triggers,
    versions,
)
from callweave.sources import results
from callweave.sources.folders import materialize
from callweave.sources.tables import (
    DEFINITIONS,
    ORGANIZATIONS,
    WORKFLOWS,
    SnapshotTable,
    Table,
)
from callweave.sources.warehouse import Warehouse

__all__ = [
    "audit_graph_edges",
    "backfill_definition_versions",
    "dedupe_recordings",
    "explode_graphs",
    "export_masked_secrets",
    "graph_reachability",
    "list_recordings",
    "required_variables",
    "resolve_definitions",
    "rewrite_recording_refs",
    "sync_triggers",
    "validate_graphs",
    "version_history",
]

TRIGGERS = SnapshotTable(
    "agent_triggers",
    ("workflow_id", "trigger_path"),
    "workflow_id bigint, trigger_path string, state string",
)
RECORDING_ALIASES = Table(
    "recording_aliases",
    ("organization_id", "position"),
    "organization_id bigint, position int, alias_id string, canonical_id string",
)
REWRITTEN_DEFINITIONS = SnapshotTable(
    "rewritten_definitions", DEFINITIONS.key, DEFINITIONS.schema
)
MASKED_SETTINGS = SnapshotTable(
    "masked_model_settings",
    ORGANIZATIONS.key,
    "organization_id bigint, model_configuration string",
)
MASKED_GRAPHS = SnapshotTable(
    "masked_definitions",
    DEFINITIONS.key,
    "definition_id bigint, workflow_id bigint, status string, version_number int, workflow_json string",
)


def explode_graphs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Explode each agent version's graph into one row per node or edge, so it can be queried as a table."""
    return graphs.elements(Warehouse(spark, source, target).spread(views.definitions))


def audit_graph_edges(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find stored graphs whose edges or start nodes no longer pass the editor's validation."""
    return graph_checks.edge_violations(
        Warehouse(spark, source, target).spread(views.definitions)
    )


def validate_graphs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the errors that block publishing each agent version, and warnings for likely mistakes.

    The rules cover node types, prompts, allowed incoming and outgoing edges, and automatic transitions.
    """
    return graph_checks.rule_violations(
        Warehouse(spark, source, target).spread(views.definitions)
    )


def graph_reachability(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Traverse each agent version's graph to find unreachable nodes, dead ends and cycles."""
    return graph_checks.reachability(
        Warehouse(spark, source, target).spread(views.definitions)
    )


def required_variables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the template variables that a tenant's contact list must provide as columns for each agent version."""
    variables = graphs.required_variables(
        Warehouse(spark, source, target).spread(views.definitions)
    )
    return variables.select("definition_id", F.explode("variables").alias("variable"))


def sync_triggers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sync the API paths that start each agent's calls with the trigger nodes in its latest version.

    The ``agent_triggers`` table is seeded from the triggers exported with the workflows and then
    tracks their state. Nothing is deleted, and an agent with a rejected path is left unchanged.
    """
    warehouse = Warehouse(spark, source, target)
    workflows = warehouse.read(views.workflows)
    saved_triggers = warehouse.read(TRIGGERS)
    current_triggers = (
        triggers.extract_exported_triggers(workflows)
        .join(saved_triggers, list(TRIGGERS.key), "left_anti")
        .unionByName(saved_triggers)
    )
    reconciled = materialize(
        triggers.reconcile(
            workflows, warehouse.spread(views.definitions), current_triggers
        )
    )
    warehouse.replace(TRIGGERS, triggers.apply_trigger_actions(reconciled))
    return reconciled.drop("state")


def resolve_definitions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Resolve the version and default variables for each agent's next call.

    Returns two rows per agent, because a test call (``use_draft``) may use an unpublished draft.
    """
    warehouse = Warehouse(spark, source, target)
    return versions.resolve(
        warehouse.read(views.workflows), warehouse.read(views.definitions)
    )


def version_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each agent's version history as shown in the editor, with the version number of its next draft."""
    return versions.history(Warehouse(spark, source, target).read(views.definitions))


def backfill_definition_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill versions for agents that predate versioning, then return all definitions.

    The current definition is published as version 1 and the others are marked ``legacy``. An agent counts
    as migrated once a definition has a version number, so definitions are written after the workflows'
    release pointers. A restart between the two writes repeats the same work.
    """
    warehouse = Warehouse(spark, source, target)
    definitions = warehouse.read(views.definitions)
    migrated_workflows = materialize(
        versions.backfill_workflows(warehouse.read(views.workflows), definitions)
    )
    backfilled_definitions = versions.backfill_definitions(
        definitions, migrated_workflows
    )
    views.store_edits(
        warehouse, results.RELEASE_POINTERS, migrated_workflows, WORKFLOWS
    )
    views.store_edits(
        warehouse, results.BACKFILLED_VERSIONS, backfilled_definitions, DEFINITIONS
    )
    release_pointers = warehouse.read(views.workflows).select(
        "workflow_id", "released_definition_id"
    )
    return (
        warehouse.read(views.definitions)
        .join(release_pointers, "workflow_id", "left")
        .selectExpr(
            "definition_id",
            "status",
            "version_number",
            "published_at",
            "workflow_configurations",
            "template_context_variables",
            "released_definition_id <=> definition_id as is_released",
        )
    )


def list_recordings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    organization_id: int | None = None,
    provider: str | None = None,
    model: str | None = None,
    voice: str | None = None,
) -> DataFrame:
    """List each tenant's active prompt recordings, ranked newest first both overall and per voice.

    Results can be filtered by tenant and by TTS ``provider``, ``model`` and ``voice``; empty filters are ignored.
    """
    organizations = Warehouse(spark, source, target).read(views.organizations)
    return recordings.rank_active_recordings(
        organizations,
        organization_id=organization_id,
        tts_provider=provider,
        tts_model=model,
        tts_voice_id=voice,
    )


def dedupe_recordings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate each tenant's recordings by transcript and voice, and return the deactivated duplicates.

    The mapping in ``recording_aliases`` is written before the duplicates are marked inactive, so no
    recording is deactivated without a record of its replacement.
    """
    warehouse = Warehouse(spark, source, target)
    organizations = warehouse.read(views.organizations)
    aliases = warehouse.upsert(RECORDING_ALIASES, recordings.aliases(organizations))
    deduplicated = recordings.deactivate_aliases(organizations, aliases)
    views.store_edits(
        warehouse, results.DEDUPED_RECORDINGS, deduplicated, ORGANIZATIONS
    )
    return aliases


def rewrite_recording_refs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    renames: Sequence[tuple[int, str, str]] | None = None,
) -> DataFrame:
    """Rewrite references to deduplicated or renamed recordings, and return the graphs that changed.

    References to a duplicate are replaced with the canonical recording. If ``renames`` of (organization id,
    old id, new id) are given, they are applied instead and legacy versions are left unchanged. A full
    snapshot of the updated definitions is written to ``rewritten_definitions``.
    """
    warehouse = Warehouse(spark, source, target)
    definitions = affected = warehouse.read(views.definitions)
    if renames is None:
        pending_aliases = recordings.aliases(warehouse.read(views.organizations))
        replacements = pending_aliases.unionByName(warehouse.read(RECORDING_ALIASES))
    else:
        alias_rows = [
            (organization_id, i, old, new)
            for i, (organization_id, old, new) in enumerate(renames)
        ]
        replacements = spark.createDataFrame(alias_rows, RECORDING_ALIASES.schema)
        affected = definitions.where("status != 'legacy'")
    changed = materialize(
        recordings.rewrite_mentions(affected, warehouse.read(WORKFLOWS), replacements)
    )
    views.store_edits(
        warehouse, results.REPOINTED_GRAPHS, changed, views.summarized_definitions
    )
    warehouse.replace(REWRITTEN_DEFINITIONS, warehouse.read(views.definitions))
    return changed.select("definition_id", "replacement_count", "workflow_json")


def export_masked_secrets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export masked copies of settings and graphs that are safe to share, and list the masked secrets.

    Writes ``masked_model_settings`` and ``masked_definitions``. Each row is masked in the task that
    reads it, so no secret is written to an output or scratch table.
    """
    warehouse = Warehouse(spark, source, target)
    organizations = warehouse.read(ORGANIZATIONS)
    definitions = warehouse.read(views.definitions)
    warehouse.replace(MASKED_SETTINGS, secrets.mask_model_settings(organizations))
    warehouse.replace(MASKED_GRAPHS, secrets.mask_graphs(definitions))
    return secrets.list_masked_secrets(organizations, definitions)
