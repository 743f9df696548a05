"""Extract typed fields from the run table's JSON columns and resolve tenants and disposition codes."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, strings
from callweave.functions.columns import get_matching_labels, fill_null
from callweave.operators.scaling import numbered, with_computed

RUN_STATES = ("initialized", "running", "completed")
CALL_TYPES = ("inbound", "outbound")
TRANSFER_DISPOSITION = "XFER"

# Field name -> (source JSON column, JSON key, extractor function).
FIELDS = {
    "phone_number": ("initial_context", "phone_number", jsons.string),
    "caller_number": ("initial_context", "caller_number", jsons.string),
    "called_number": ("initial_context", "called_number", jsons.string),
    "call_id": ("gathered_context", "call_id", jsons.string),
    "end_reason": ("gathered_context", "end_reason", jsons.string),
    "call_disposition": ("gathered_context", "call_disposition", jsons.string),
    "disposition": ("gathered_context", "mapped_call_disposition", jsons.string),
    "call_tags": ("gathered_context", "call_tags", jsons.strings),
    "customer_phone_number": (
        "gathered_context",
        "customer_phone_number",
        jsons.string,
    ),
    "has_variables": ("gathered_context", "extracted_variables", jsons.is_object),
    "usage_seconds": ("usage_info", "call_duration_seconds", jsons.number),
    "bad_duration": ("usage_info", "call_duration_seconds", jsons.is_not_a_number),
    "cost_seconds": ("cost_info", "call_duration_seconds", jsons.number),
    "carrier_price": ("cost_info", "carrier_price", jsons.number),
    "total_cost_usd": ("cost_info", "total_cost_usd", jsons.number),
    "credit_usage": ("cost_info", "credit_usage", jsons.number),
}

TYPED_FIELDS = (
    "disposition",
    "call_tags",
    "phone_number",
    "caller_number",
    "called_number",
    "usage_seconds",
    "cost_seconds",
    "total_cost_usd",
    "bad_duration",
)


def with_fields(runs: DataFrame, *field_names: str) -> DataFrame:
    """Add the requested ``FIELDS`` to ``runs`` as typed columns, parsing each JSON column at most once.

    Fields that are already columns, as in the ingested table, are not parsed again.
    """
    missing_fields = {
        name: FIELDS[name] for name in field_names if name not in runs.columns
    }
    if not missing_fields:
        return runs
    json_keys = defaultdict(list)
    for source, key, _ in missing_fields.values():
        json_keys[source].append(key)
    parsed_cols = {
        f"_{source}": jsons.parse(source, jsons.build_object_schema(*json_keys[source]))
        for source in json_keys
    }
    field_cols = {
        name: extract(f"_{source}.{key}")
        for name, (source, key, extract) in missing_fields.items()
    }
    return with_computed(runs.withColumns(parsed_cols), **field_cols).drop(*parsed_cols)


def completed(runs: DataFrame) -> DataFrame:
    """Filter to completed runs."""
    return runs.where("is_completed")


def is_transfer() -> Column:
    """Return whether a run was transferred to a person. Requires the ``disposition`` column."""
    return F.col("disposition") == TRANSFER_DISPOSITION


def raw_outcome() -> Column:
    """Return the unmapped disposition: the first non-empty of ``call_disposition`` and ``end_reason``."""
    return strings.first_non_empty("call_disposition", "end_reason")


def newest_first() -> list[Column]:
    """Return the sort order for run listings: descending by creation time, then by run ID."""
    return [F.desc("created_at"), F.desc("run_id")]


def map_workflows_to_organizations(
    workflows: DataFrame, via: str = "workflow"
) -> DataFrame:
    """Map each ``workflow_id`` to the ``organization_id`` that its runs belong to.

    Reports use ``workflow`` (the workflow's organization) and usage pages use ``owner`` (the owner's
    selected one). ``billing`` uses the first and falls back to the second, so no usage goes unbilled.
    """
    source_cols = {
        "workflow": ["organization_id"],
        "owner": ["owner_organization_id"],
        "billing": ["organization_id", "owner_organization_id"],
    }
    return workflows.select(
        "workflow_id", F.coalesce(*source_cols[via]).alias("organization_id")
    )


def scope_to_organization(
    runs: DataFrame, workflows: DataFrame, organization_id: int, via: str = "workflow"
) -> DataFrame:
    """Filter runs to a single tenant."""
    org_workflows = map_workflows_to_organizations(workflows, via).where(
        F.col("organization_id") == organization_id
    )
    return runs.join(org_workflows, "workflow_id", "left_semi")


def typed_runs(runs: DataFrame, workflows: DataFrame) -> DataFrame:
    """Enrich each run with its tenant, UTC date, typed fields and data quality ``issues``, keeping the raw JSON."""
    issues = get_matching_labels(
        {
            "unknown_state": ~F.col("state").isin(*RUN_STATES),
            "unknown_call_type": ~F.col("call_type").isin(*CALL_TYPES),
            "bad_duration": F.col("bad_duration"),
        }
    )
    return (
        with_fields(runs, *TYPED_FIELDS)
        .join(map_workflows_to_organizations(workflows), "workflow_id", "left")
        .withColumns(
            {
                "run_date": F.to_date("created_at"),
                "is_completed": fill_null("is_completed", False),
                "issues": issues,
            }
        )
    )


def extract_disposition_mappings(organizations: DataFrame) -> DataFrame:
    """Explode disposition mappings into one row per tenant and raw disposition, with the mapped ``code``."""
    entries = F.explode(jsons.members(jsons.parse("disposition_mapping"))).alias(
        "raw_disposition", "code"
    )
    return organizations.select("organization_id", entries).withColumn(
        "code", jsons.string("code")
    )


def map_dispositions(
    runs: DataFrame, workflows: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Apply the tenant's current mapping to each run's raw disposition and flag changes from the stored code."""
    mapped_disposition = F.coalesce("code", "raw_disposition")
    return (
        with_fields(runs, "call_disposition", "end_reason", "disposition")
        .withColumn("raw_disposition", raw_outcome())
        .where("raw_disposition is not null")
        .join(map_workflows_to_organizations(workflows), "workflow_id", "left")
        .join(
            extract_disposition_mappings(organizations),
            ["organization_id", "raw_disposition"],
            "left",
        )
        .select(
            "run_id",
            "raw_disposition",
            mapped_disposition.alias("mapped_disposition"),
            (~mapped_disposition.eqNullSafe(F.col("disposition"))).alias("changed"),
        )
    )


def find_first_disposition_uses(runs: DataFrame) -> DataFrame:
    """Return the ID and timestamp of the earliest run for each workflow and disposition code."""
    return (
        with_fields(runs, "disposition")
        .where("disposition != ''")
        .groupBy("workflow_id", "disposition")
        .agg(F.min(F.struct("created_at", "run_id")).alias("first"))
        .selectExpr(
            "workflow_id",
            "disposition",
            "first.run_id as first_run_id",
            "first.created_at as first_seen_at",
        )
    )


def disposition_catalog(runs: DataFrame) -> DataFrame:
    """Number each workflow's disposition codes by first occurrence. Free-text codes cause high cardinality."""
    codes = numbered(
        find_first_disposition_uses(runs),
        ["workflow_id"],
        ["first_seen_at", "first_run_id"],
    )
    return codes.select(
        "workflow_id",
        "disposition",
        F.col("position").cast("int"),
        "first_run_id",
        "first_seen_at",
    )


def latest_run_per_call(runs: DataFrame) -> DataFrame:
    """Return the latest run and the run count for each carrier call ID."""
    return (
        with_fields(runs, "call_id")
        .where("call_id != ''")
        .groupBy("call_id")
        .agg(
            F.max(F.struct("created_at", "run_id", "workflow_id")).alias("newest"),
            F.count("*").alias("run_count"),
        )
        .select(
            "call_id",
            "newest.run_id",
            "newest.workflow_id",
            "newest.created_at",
            "run_count",
        )
    )
