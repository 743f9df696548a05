"""Build the rows and files for CSV exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import csv, jsons, strings, times
from callweave.functions.columns import (
    collect_in_order,
    concat_in_order,
    fill_null_array,
)
from callweave.operators.runs import (
    newest_first,
    map_workflows_to_organizations,
    with_fields,
)
from callweave.operators.scaling import join_skewed_aggregate, numbered, with_computed

SCOPES = ("campaign", "workflow", "organization")
# Larger exports are split into part files, so no single task has to process an entire export.
ROWS_PER_FILE = 50_000

DETAIL_HEADER = [
    "Phone Number",
    "Disposition",
    "Duration (seconds)",
    "Workflow Run URL",
]
# A run report has its extracted variables between these two groups of columns.
REPORT_HEADER_START = [
    "Run ID",
    "Campaign ID",
    "Agent ID",
    "Agent Definition ID",
    "Created At",
    "Phone Number",
    "Call Disposition",
    "Call Duration (s)",
]
REPORT_HEADER_END = ["Call Tags", "Transcript URL", "Recording URL"]
DOWNLOAD_PATH = "/api/v1/public/download/workflow/"

_REPORT_KEYS = ["scope", "scope_id"]


def _build_csv_files(
    rows: DataFrame,
    export_keys: list[str],
    folder: Column,
    header: Column,
    cells: Column,
    rows_per_file: int,
) -> DataFrame:
    """Group numbered ``rows`` by ``export_keys`` into CSV files, each with a ``header`` and up to ``rows_per_file`` rows."""
    file_key = F.format_string(
        "%s/part-%05d.csv", folder, F.expr(f"(position - 1) div {rows_per_file:d}")
    )
    return (
        rows.select(
            *export_keys,
            file_key.alias("file_key"),
            header.alias("header"),
            "position",
            csv.line(cells).alias("line"),
        )
        .groupBy(*export_keys, "file_key", "header")
        .agg(
            concat_in_order("line", ["position"], "").alias("lines"),
            F.count("*").alias("row_count"),
        )
        .select(
            *export_keys,
            "file_key",
            "row_count",
            F.concat(csv.line("header"), "lines").alias("content"),
        )
    )


def _format_seconds(column_name: str) -> Column:
    return F.regexp_replace(F.col(column_name).cast("string"), r"\.0\z", "")


def number_detail_rows(detail: DataFrame) -> DataFrame:
    """Add each run's ``position`` within its tenant and report date."""
    return numbered(
        detail, ["organization_id", "report_date"], ["created_at", "run_id"]
    )


def build_detail_files(
    detail: DataFrame, site_url: str = "", rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Build CSV files from ``number_detail_rows`` output, partitioned by tenant and report date."""
    run_url = F.format_string(
        "%s/workflow/%d/run/%d", F.lit(site_url), "workflow_id", "run_id"
    )
    folder = F.format_string(
        "organization_id=%d/report_date=%s",
        "organization_id",
        F.col("report_date").cast("string"),
    )
    cells = F.array(
        "phone_number", "disposition", _format_seconds("duration_seconds"), run_url
    )
    return _build_csv_files(
        detail,
        ["organization_id", "report_date"],
        folder,
        F.lit(DETAIL_HEADER),
        cells,
        rows_per_file,
    )


def _download_link(artifact: str) -> Column:
    token = strings.first_non_empty("public_access_token")
    return strings.null_to_empty(
        F.concat(F.lit(DOWNLOAD_PATH), token, F.lit(f"/{artifact}"))
    )


def _report_rows(
    runs: DataFrame, workflows: DataFrame, scopes: Sequence[str]
) -> DataFrame:
    """Explode each run into one row per report that includes it."""
    is_settled = F.col("is_completed") & F.isnotnull("cost_seconds")
    scope_ids = {
        "campaign": F.when(is_settled, F.col("campaign_id")),
        "workflow": F.when(is_settled, F.col("workflow_id")),
        "organization": F.col("organization_id"),
    }
    report_scopes = F.array(
        *(
            F.struct(F.lit(name).alias("scope"), scope_ids[name].alias("scope_id"))
            for name in scopes
        )
    )
    # VARIANT sorts object keys, so extract the variables from the JSON string to preserve their order.
    variables = F.when(
        F.col("has_variables"),
        F.get_json_object(
            jsons.mark_numbers("gathered_context"), "$.extracted_variables"
        ),
    )
    return (
        with_fields(
            runs,
            "phone_number",
            "disposition",
            "call_tags",
            "has_variables",
            "cost_seconds",
        )
        .withColumn("variables", variables)
        .join(map_workflows_to_organizations(workflows), "workflow_id", "left")
        .select(
            F.inline(report_scopes),
            "run_id",
            "campaign_id",
            "workflow_id",
            "definition_id",
            "created_at",
            "public_access_token",
            "variables",
            strings.null_to_empty("phone_number").alias("phone_number"),
            strings.null_to_empty("disposition").alias("disposition"),
            F.col("cost_seconds").alias("duration_seconds"),
            F.array_join("call_tags", ", ").alias("call_tags"),
        )
        .where("scope_id is not null")
    )


def run_reports(
    runs: DataFrame, workflows: DataFrame, scopes: Sequence[str] = SCOPES
) -> DataFrame:
    """Return one row per report and run, numbered newest first, with a value for each report variable.

    Campaign and workflow reports include completed runs with a settled duration; organization reports
    include all runs. A report's ``variable_names`` are ordered by first occurrence.
    """
    rows = numbered(_report_rows(runs, workflows, scopes), _REPORT_KEYS, newest_first())
    variable_names = (
        rows.select(
            *_REPORT_KEYS,
            "position",
            F.posexplode(F.json_object_keys("variables")).alias("place", "name"),
        )
        .groupBy(*_REPORT_KEYS, "name")
        .agg(F.min(F.struct("position", "place")).alias("first_seen"))
        .groupBy(*_REPORT_KEYS)
        .agg(collect_in_order("name", "first_seen").alias("variable_names"))
    )
    enriched_rows = join_skewed_aggregate(
        rows, variable_names, _REPORT_KEYS, "left"
    ).withColumn("variable_names", fill_null_array("variable_names"))
    variable_values = F.transform(
        "variable_names",
        lambda name: strings.null_to_empty(jsons.as_text(F.col("variables")[name])),
    )
    return (
        with_computed(enriched_rows, variables=jsons.members(F.parse_json("variables")))
        .withColumns(
            {
                "variable_values": variable_values,
                "transcript_url": _download_link("transcript"),
                "recording_url": _download_link("recording"),
            }
        )
        .drop("variables", "public_access_token")
    )


def build_report_files(
    reports: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Build CSV files from ``run_reports`` output, partitioned by report, with a report-specific header."""
    id_columns = (
        F.col(name).cast("string")
        for name in ("run_id", "campaign_id", "workflow_id", "definition_id")
    )
    cells = F.concat(
        F.array(
            *id_columns,
            times.to_iso("created_at"),
            "phone_number",
            "disposition",
            _format_seconds("duration_seconds"),
        ),
        "variable_values",
        F.array("call_tags", "transcript_url", "recording_url"),
    )
    header = F.concat(
        F.lit(REPORT_HEADER_START), "variable_names", F.lit(REPORT_HEADER_END)
    )
    folder = F.format_string("scope=%s/scope_id=%d", *_REPORT_KEYS)
    return _build_csv_files(reports, _REPORT_KEYS, folder, header, cells, rows_per_file)


def number_contacts(contact_results: DataFrame) -> DataFrame:
    """Add each contact's ``position`` within its campaign."""
    numbered_results = numbered(
        contact_results, ["campaign_id"], ["root_queued_run_id"]
    )
    return numbered_results.select(*contact_results.columns, "position")


def build_contact_files(
    contacts: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Build CSV files from ``number_contacts`` output, partitioned by campaign, with column names as the header."""
    header = contacts.drop("position").columns
    cells = F.array(*(F.col(name).cast("string") for name in header))
    folder = F.format_string("campaign_id=%d", "campaign_id")
    return _build_csv_files(
        contacts, ["campaign_id"], folder, F.lit(header), cells, rows_per_file
    )
