"""Views that join exported tables with upstream job results for use by downstream jobs.

Jobs never modify an export, and reading one directly involves no joins. Each job reads the narrowest view it
needs, e.g. ``warehouse.read(views.live_runs)``. As a result, jobs cannot overwrite each other's output, their
execution order does not matter, and newer exports are reflected in the views.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons
from callweave.functions.columns import let, fill_null
from callweave.operators import lifecycle
from callweave.operators.annotations import review_tags
from callweave.sources import results, tables
from callweave.sources.tables import Table
from callweave.sources.warehouse import View, Warehouse

ColumnUpdates = dict[str, Column]


def store_edits(
    warehouse: Warehouse, table: Table, edits_df: DataFrame, source: Table | View
) -> None:
    """Upsert the edited columns that ``table`` tracks, each with a hash of its original value in ``source``."""
    key_cols = list(table.key)
    value_cols = [name for name in table.types if f"was_{name}" in table.types]
    hashes_df = warehouse.read(source).select(
        *key_cols, *(F.xxhash64(name).alias(f"was_{name}") for name in value_cols)
    )
    warehouse.upsert(
        table, edits_df.select(*key_cols, *value_cols).join(hashes_df, key_cols)
    )


def _join_and_update(
    rows: DataFrame,
    updates_df: DataFrame,
    changes: ColumnUpdates,
    applies: str = "true",
) -> DataFrame:
    """Left-join ``updates_df`` as ``own_<name>`` columns and apply ``changes`` to matches that satisfy ``applies``."""
    join_key = rows.columns[0]
    prefixed_df = updates_df.toDF(*(f"own_{name}" for name in updates_df.columns))
    is_matched = F.col(join_key) == F.col(f"own_{join_key}")
    updated_cols = {
        name: F.when(is_matched & F.expr(applies), value).otherwise(F.col(name))
        for name, value in changes.items()
    }
    return (
        rows.join(prefixed_df, is_matched, "left")
        .withColumns(updated_cols)
        .select(rows.columns)
    )


def _apply_table_updates(
    rows: DataFrame,
    warehouse: Warehouse,
    table: Table,
    changes: Callable[[], ColumnUpdates],
    applies: str = "true",
) -> DataFrame:
    return (
        _join_and_update(rows, warehouse.read(table), changes(), applies)
        if warehouse.exists(table)
        else rows
    )


def _override_unless_stale(name: str) -> Column:
    """Return a column's override, or its base value if that has changed since the override was stored."""
    is_current = fill_null(F.col(f"own_was_{name}") == F.xxhash64(name), True)
    return F.when(is_current, F.col(f"own_{name}")).otherwise(F.col(name))


def _apply_overrides(
    rows: DataFrame, warehouse: Warehouse, table: Table, applies: str = "true"
) -> DataFrame:
    """Apply column overrides from ``table``. An override stored with a hash expires when the exported value changes."""

    def resolve_override(name: str) -> Column:
        return (
            _override_unless_stale(name)
            if f"was_{name}" in table.types
            else F.col(f"own_{name}")
        )

    override_cols = [name for name in rows.columns[1:] if name in table.types]
    return _apply_table_updates(
        rows,
        warehouse,
        table,
        lambda: {name: resolve_override(name) for name in override_cols},
        applies,
    )


def _with_new_rows(
    warehouse: Warehouse, export: Table, *result_tables: Table
) -> DataFrame:
    """Union an export with the job-created rows whose keys it does not contain yet."""
    export_df = warehouse.read(export)
    result_dfs = [
        warehouse.read(table) for table in result_tables if warehouse.exists(table)
    ]
    return (
        export_df.unionByName(
            reduce(DataFrame.union, result_dfs).join(
                export_df, export.key[0], "left_anti"
            )
        )
        if result_dfs
        else export_df
    )


def runs(warehouse: Warehouse) -> DataFrame:
    """Return runs as exported or created, which is sufficient for owner and start time lookups."""
    return _with_new_rows(warehouse, tables.RUNS, results.INBOUND_RUNS)


def _merge_json_column(name: str) -> Column:
    """Shallow-merge ``own_<name>`` into the JSON column ``name``, overwriting existing keys."""
    update_col = f"own_{name}"
    return F.when(F.isnull(update_col), F.col(name)).otherwise(
        jsons.update_object(name, jsons.parse_verbatim_members(update_col))
    )


def updated_runs(warehouse: Warehouse) -> DataFrame:
    """Return ``runs`` with the updates from their calls applied."""
    if not warehouse.exists(results.RUN_UPDATES):
        return runs(warehouse)
    changes = {
        **{
            name: F.coalesce(_override_unless_stale(name), name)
            for name in lifecycle.REPLACED_FIELDS
        },
        **{name: _merge_json_column(name) for name in lifecycle.MERGED_OBJECTS},
        "is_completed": fill_null("is_completed", False) | F.col("own_completes"),
        "update_count": F.col("own_update_count"),
    }
    return _join_and_update(
        runs(warehouse),
        lifecycle.pivot_updates(warehouse.read(results.RUN_UPDATES)),
        changes,
    )


def _build_completion_updates(tags_col: str) -> ColumnUpdates:
    all_tags = F.array_union(
        jsons.strings(jsons.parse("gathered_context"), "call_tags"), tags_col
    )
    return {
        "state": F.lit("completed"),
        "is_completed": F.lit(True),
        "gathered_context": jsons.update_object(
            "gathered_context", jsons.to_members(call_tags=all_tags)
        ),
    }


def _merge_nested_json(name: str, key: str, members: Column) -> Column:
    """Merge ``members`` into the nested object at ``key`` of a JSON column and return the updated member."""
    return jsons.to_members(
        **{
            key: jsons.merge_members(
                jsons.members(jsons.parse_verbatim(name), key), members
            )
        }
    )


def _build_variable_updates() -> ColumnUpdates:
    """Merge all variables, including nulls, into ``extracted_variables``.

    Non-null values are also written to the top level of ``gathered_context``, where templates and tags read them.
    """
    variables = jsons.parse_verbatim_members("own_variables")
    non_null_variables = F.map_filter(
        variables, lambda _, value: ~F.is_variant_null(value)
    )
    changes = jsons.merge_members(
        non_null_variables,
        _merge_nested_json("gathered_context", "extracted_variables", variables),
    )
    return {"gathered_context": jsons.update_object("gathered_context", changes)}


def live_runs(warehouse: Warehouse) -> DataFrame:
    """Return ``updated_runs`` with extracted variables and completion status, which late updates cannot revert."""
    return (
        updated_runs(warehouse)
        .transform(
            _apply_table_updates,
            warehouse,
            results.RUN_STATUSES,
            lambda: _build_completion_updates("own_added_tags"),
            "own_is_closed",
        )
        .transform(
            _apply_table_updates,
            warehouse,
            results.RUN_CLOSURES,
            lambda: _build_completion_updates("own_call_tags"),
        )
        .transform(
            _apply_table_updates,
            warehouse,
            results.RUN_VARIABLES,
            _build_variable_updates,
        )
    )


def _with_reviews(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    def add_review_tags(annotations: Column) -> Column:
        return jsons.update_object(
            annotations, jsons.to_members(tags=review_tags(annotations))
        )

    def build_updates() -> ColumnUpdates:
        usage = jsons.update_object(
            "usage_info",
            _merge_nested_json(
                "usage_info", "llm", jsons.parse_verbatim_members("own_llm_usage")
            ),
        )
        return {
            "annotations": let(_merge_json_column("annotations"), add_review_tags),
            "usage_info": F.when(
                F.isnull("own_llm_usage"), F.col("usage_info")
            ).otherwise(usage),
        }

    return _apply_table_updates(
        _apply_table_updates(rows, warehouse, results.RUN_REVIEWS, build_updates),
        warehouse,
        results.STORED_RUN_REVIEWS,
        build_updates,
    )


def metered_runs(warehouse: Warehouse) -> DataFrame:
    """Return ``updated_runs`` with review token usage added, covering all billable usage."""
    return _with_reviews(updated_runs(warehouse), warehouse)


def reviewed_runs(warehouse: Warehouse) -> DataFrame:
    """Return ``live_runs`` enriched with their reviews."""
    return _with_reviews(live_runs(warehouse), warehouse)


def _build_settlement_updates() -> ColumnUpdates:
    cost_cols = (
        F.col(f"own_{name}").alias(name)
        for name in ("llm_cost", "tts_cost", "stt_cost", "carrier_cost")
    )
    settlement = jsons.to_members(
        cost_breakdown=F.struct(*cost_cols),
        total_cost_usd="own_total_cost_usd",
        credit_usage="own_credits",
        call_duration_seconds="own_duration_seconds",
        charge_usd="own_charge_usd",
    )
    return {"cost_info": jsons.update_object("cost_info", settlement)}


def settled_runs(warehouse: Warehouse) -> DataFrame:
    """Return ``reviewed_runs`` with costs applied wherever usage has not changed since it was priced."""
    is_current = "own_usage_hash = xxhash64(usage_info)"
    return _apply_table_updates(
        reviewed_runs(warehouse),
        warehouse,
        results.RUN_COSTS,
        _build_settlement_updates,
        is_current,
    )


def whole_runs(warehouse: Warehouse) -> DataFrame:
    """Return ``settled_runs`` with transcript file keys. This is the most complete view of runs."""

    def build_updates() -> ColumnUpdates:
        return {"transcript_key": F.col("own_file_key")}

    runs_df = _apply_table_updates(
        settled_runs(warehouse), warehouse, results.STORED_TRANSCRIPTS, build_updates
    )
    return _apply_table_updates(
        runs_df,
        warehouse,
        results.TRANSCRIPTS,
        build_updates,
        "own_write_error is null",
    )


def call_queue(warehouse: Warehouse) -> DataFrame:
    """Return call attempts queued by any job, marking those claimed since the export as ``processing``."""
    first_attempt_tables = (
        results.LOADED_ATTEMPTS,
        results.LAUNCHED_ATTEMPTS,
        results.FOLLOW_UP_ATTEMPTS,
    )
    queue_df = _with_new_rows(
        warehouse,
        tables.QUEUE,
        *first_attempt_tables,
        results.SCHEDULED_RETRIES,
        results.STREAMED_RETRIES,
    )
    for claims_table in (results.FIRST_BATCHES, results.CLAIMED_ATTEMPTS):
        queue_df = _apply_table_updates(
            queue_df,
            warehouse,
            claims_table,
            lambda: {"state": F.lit("processing")},
            "state = 'queued'",
        )
    return queue_df


def campaign_settings(warehouse: Warehouse) -> DataFrame:
    """Return campaigns as configured, including follow-up campaigns."""
    return _with_new_rows(warehouse, tables.CAMPAIGNS, results.FOLLOW_UP_CAMPAIGNS)


def campaigns(warehouse: Warehouse) -> DataFrame:
    """Return campaigns in their current state. An alert since the last resume pauses an unfinished campaign."""
    campaigns_df = (
        campaign_settings(warehouse)
        .transform(_apply_overrides, warehouse, results.LOAD_OUTCOMES)
        .transform(_apply_overrides, warehouse, results.LAUNCHES, "state = 'created'")
        .transform(_apply_overrides, warehouse, results.REDIAL_MARKS)
        .transform(
            _apply_overrides,
            warehouse,
            results.CAMPAIGN_CARRIERS,
            "carrier_config_id is null",
        )
    )
    is_tripped = """state not in ('completed', 'failed')
        and own_stint = size(filter(logs, entry -> entry.event = 'campaign_resumed' and entry.ts is not null))"""
    for alerts_table in filter(
        warehouse.exists, (results.FAILURE_ALERTS, results.BREAKER_ALERTS)
    ):
        latest_alerts_df = (
            warehouse.read(alerts_table)
            .groupBy("campaign_id")
            .agg(F.max("stint").alias("stint"))
        )
        campaigns_df = _join_and_update(
            campaigns_df, latest_alerts_df, {"state": F.lit("paused")}, is_tripped
        )
    return campaigns_df


def workflows(warehouse: Warehouse) -> DataFrame:
    """Return agent workflows, with the released version set for those migrated to versioning."""
    return _apply_overrides(
        warehouse.read(tables.WORKFLOWS), warehouse, results.RELEASE_POINTERS
    )


def summarized_definitions(warehouse: Warehouse) -> DataFrame:
    """Return workflow definitions with backfilled version numbers and step summaries."""
    definitions_df = _apply_overrides(
        warehouse.read(tables.DEFINITIONS), warehouse, results.BACKFILLED_VERSIONS
    )
    return _apply_overrides(definitions_df, warehouse, results.SUMMARIZED_GRAPHS)


def definitions(warehouse: Warehouse) -> DataFrame:
    """Return ``summarized_definitions`` with references remapped to the recordings retained by deduplication."""
    return _apply_overrides(
        summarized_definitions(warehouse), warehouse, results.REPOINTED_GRAPHS
    )


def organizations(warehouse: Warehouse) -> DataFrame:
    """Return tenants with their duplicate recordings deactivated."""
    return _apply_overrides(
        warehouse.read(tables.ORGANIZATIONS), warehouse, results.DEDUPED_RECORDINGS
    )


def phone_numbers(warehouse: Warehouse) -> DataFrame:
    """Return the phone number directory, including numbers migrated from legacy telephony settings."""
    return _with_new_rows(warehouse, tables.PHONE_NUMBERS, results.MIGRATED_NUMBERS)


def documents(warehouse: Warehouse) -> DataFrame:
    """Return knowledge-base documents with ingestion results applied and deleted documents marked inactive."""
    is_unprocessed = "processing_status in ('pending', 'processing')"
    documents_df = _apply_overrides(
        warehouse.read(tables.DOCUMENTS),
        warehouse,
        results.INGESTED_DOCUMENTS,
        is_unprocessed,
    )
    return _apply_overrides(documents_df, warehouse, results.RETIRED_DOCUMENTS)
