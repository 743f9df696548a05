"""Jobs that load, search, list and export runs."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import reduce
from operator import and_
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import views
from callweave.functions.times import TimestampLike
from callweave.operators import daily, exports, filters, listings, runs
from callweave.operators.filters import Filters
from callweave.sources import files
from callweave.sources.tables import (
    ORGANIZATIONS,
    RUNS,
    WORKFLOWS,
    SnapshotTable,
    Table,
)
from callweave.sources.warehouse import View, Warehouse

__all__ = [
    "daily_report",
    "disposition_catalog",
    "export_daily_run_detail",
    "export_run_reports",
    "filter_runs",
    "ingest_runs",
    "latest_campaigns",
    "latest_run_per_call",
    "list_all_runs",
    "list_campaigns",
    "list_documents",
    "map_dispositions",
    "page_runs",
    "page_runs_by_duration",
    "workflow_counts",
]

TYPED_RUNS = SnapshotTable(
    "typed_runs",
    RUNS.key,
    f"""{RUNS.schema}, organization_id bigint, disposition string, call_tags array<string>, phone_number string,
    caller_number string, called_number string, usage_seconds double, cost_seconds double, total_cost_usd double,
    bad_duration boolean, issues array<string>, run_date date""",
    partition_by="run_date",
)
DAILY_REPORTS = SnapshotTable(
    "daily_reports",
    ("organization_id", "report_date", "section", "position"),
    """organization_id bigint, report_date date, section string, position int, label string, run_count bigint,
    percent double""",
    partition_by="report_date",
)
RUN_ISSUES = Table(
    "run_issues",
    ("run_id", "issue"),
    "run_id bigint, issue string, run_date date, organization_id bigint",
)
DETAIL_FILES = Table(
    "daily_run_detail_files",
    ("file_key",),
    "file_key string, organization_id bigint, report_date date, row_count bigint",
)
REPORT_FILES = Table(
    "run_report_files",
    ("file_key",),
    "file_key string, scope string, scope_id bigint, row_count bigint",
)

# Default searches for ``filter_runs``.
SAVED_SEARCHES = {
    "outcomes": """[
        {"attribute": "dispositionCode", "type": "multiSelect", "value": {"codes": ["XFER", "NI"]}},
        {"attribute": "status", "type": "radio", "value": {"status": "completed"}},
        {"attribute": "dateRange", "type": "dateRange",
         "value": {"from": "2024-03-01T00:00:00+00:00", "to": "2024-03-31T00:00:00+00:00"}}]""",
    "tags": """[{"attribute": "callTags", "type": "tags", "value": {"codes": ["retry", "not_connected"]}}]""",
    "numbers": """[
        {"attribute": "callerNumber", "type": "text", "value": {"value": " +1555 "}},
        {"attribute": "calledNumber", "type": "text", "value": {"value": "12"}}]""",
    "wildcard": """[{"attribute": "callerNumber", "type": "text", "value": {"value": "5%5"}}]""",
    "spend": """[
        {"attribute": "duration", "type": "numberRange", "value": {"min": 30, "max": 120}},
        {"attribute": "tokenUsage", "type": "numberRange", "value": {"min": 0.01, "max": 0.05}}]""",
    "open": """[
        {"attribute": "status", "type": "radio", "value": {"status": "in_progress"}},
        {"attribute": "dispositionCode", "type": "multiSelect", "value": {"codes": []}},
        {"attribute": "region", "type": "text", "value": {"value": "north"}}]""",
}


def _read_runs(warehouse: Warehouse, view: View, ingested: bool) -> DataFrame:
    """Read runs from ``view`` or, if ``ingested``, from the pre-parsed, date-partitioned ``typed_runs`` table."""
    if ingested and not warehouse.exists(TYPED_RUNS):
        raise FileNotFoundError(f"No runs have been ingested under {warehouse.target}.")
    return warehouse.read(TYPED_RUNS) if ingested else warehouse.spread(view)


def _variant_output_name(
    base_name: str, workflow_id: int | None, timezone: str | None
) -> str:
    """Suffix ``base_name`` with the workflow and time zone, if set, to avoid overwriting the default output."""
    workflow_suffix = "" if workflow_id is None else f"_of_{workflow_id:d}"
    return (
        base_name
        + workflow_suffix
        + ("" if timezone is None else f"_in_{quote(timezone, safe='')}")
    )


def _filter_suffix(*conditions) -> str:
    """Return a hash suffix that identifies a filtered export, or an empty string for a full export."""
    digest = hashlib.sha256(
        json.dumps(conditions, sort_keys=True, default=str).encode()
    ).hexdigest()
    return f"_selection_{digest[:12]}" if any(conditions) else ""


def _build_equality_filter(**column_values) -> Column:
    """Build a predicate that matches all the given column values, ignoring those that are None."""
    return reduce(
        and_,
        (
            F.col(name) == value
            for name, value in column_values.items()
            if value is not None
        ),
        F.lit(True),
    )


def ingest_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_date: date | str | None = None,
) -> DataFrame:
    """Parse runs into ``typed_runs``, partitioned by UTC date, so that reports do not have to reparse them.

    The fields that reports filter on are extracted into columns alongside the raw JSON. No run is rejected:
    unknown states, unknown call types and non-numeric durations are recorded in ``run_issues``.
    If ``run_date`` is set, only that partition is overwritten.
    """
    warehouse = Warehouse(spark, source, target)
    typed_runs = runs.typed_runs(
        warehouse.spread(views.whole_runs), warehouse.read(WORKFLOWS)
    )
    loaded = warehouse.replace(TYPED_RUNS, typed_runs, only=run_date)
    warehouse.upsert(
        RUN_ISSUES,
        loaded.withColumn("issue", F.explode("issues")),
        replacing=loaded.select("run_date"),
    )
    return loaded.select(
        "run_id", "organization_id", "run_date", "is_completed", *runs.TYPED_FIELDS
    )


def daily_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    report_date: date | str | None = None,
    timezone: str | None = None,
    workflow_id: int | None = None,
    ingested: bool = False,
) -> DataFrame:
    """Build each tenant's daily report of call counts, transfers, top dispositions and call durations.

    Dates use each tenant's time zone unless ``timezone`` is set. Reports are written to ``daily_reports`` by date,
    and a rerun overwrites its date partitions. Setting ``workflow_id`` or ``timezone`` writes to a separate
    table. If ``ingested`` is true, runs are read from ``typed_runs``.
    """
    warehouse = Warehouse(spark, source, target)
    calls = _read_runs(warehouse, views.live_runs, ingested).where(
        _build_equality_filter(workflow_id=workflow_id)
    )
    table_name = _variant_output_name(DAILY_REPORTS.name, workflow_id, timezone)
    dated_runs = daily.runs_with_report_date(
        calls,
        warehouse.read(WORKFLOWS),
        warehouse.read(ORGANIZATIONS),
        report_date,
        timezone,
    )
    return warehouse.replace(
        replace(DAILY_REPORTS, name=table_name),
        daily.build_report(dated_runs),
        only=report_date,
    )


def export_daily_run_detail(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    report_date: date | str | None = None,
    organization_id: int | None = None,
    workflow_id: int | None = None,
    timezone: str | None = None,
    site_url: str = "",
    rows_per_file: int = exports.ROWS_PER_FILE,
) -> DataFrame:
    """Export the call-level detail for each daily report as CSV files under ``daily_run_detail``.

    Each row has the phone number, disposition, duration and a link to the run on ``site_url``. Exporting one date
    or tenant leaves other files unchanged. Setting ``workflow_id`` or ``timezone`` writes to a separate folder.
    """
    warehouse = Warehouse(spark, source, target)
    calls = warehouse.spread(views.live_runs).where(
        _build_equality_filter(workflow_id=workflow_id)
    )
    if organization_id is not None:
        calls = runs.scope_to_organization(
            calls, warehouse.read(WORKFLOWS), organization_id
        )
    detail = daily.run_detail(
        calls,
        warehouse.read(WORKFLOWS),
        warehouse.read(ORGANIZATIONS),
        report_date,
        timezone,
    )
    detail = exports.number_detail_rows(detail)
    files.publish_export(
        warehouse,
        replace(
            DETAIL_FILES,
            name=_variant_output_name(DETAIL_FILES.name, workflow_id, timezone),
        ),
        exports.build_detail_files(detail, site_url, rows_per_file),
        _variant_output_name("daily_run_detail", workflow_id, timezone),
        _build_equality_filter(
            report_date=report_date and date.fromisoformat(str(report_date)),
            organization_id=organization_id,
        ),
    )
    return detail.select(
        "run_id",
        "organization_id",
        "report_date",
        "workflow_name",
        "phone_number",
        "disposition",
        "duration_seconds",
    )


def export_run_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    scope: str | None = None,
    scope_id: int | None = None,
    run_filters: Filters | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    rows_per_file: int = exports.ROWS_PER_FILE,
) -> DataFrame:
    """Export downloadable run reports per campaign, workflow or organization under ``run_reports``.

    Each report lists the runs from ``start`` to ``end`` that match ``run_filters``, newest first, with a column per
    extracted variable. ``scope`` (``campaign``, ``workflow`` or ``organization``) limits the export to one report
    type and ``scope_id`` to a single report, leaving other files unchanged. Each combination of dates and
    filters is written to a separate folder, ``run_reports_selection_<digest>``.
    """
    if scope is None and scope_id is not None:
        raise ValueError("A scope_id needs its scope.")
    warehouse = Warehouse(spark, source, target)
    workflows = warehouse.read(WORKFLOWS)
    calls = filters.created_between(warehouse.spread(views.settled_runs), start, end)
    if scope_id is not None and scope == "organization":
        calls = runs.scope_to_organization(calls, workflows, scope_id)
    elif scope_id is not None:
        calls = calls.where(F.col(f"{scope}_id") == scope_id)
    scopes = exports.SCOPES if scope is None else (scope,)
    reports = exports.run_reports(
        filters.matching_runs(calls, run_filters), workflows, scopes
    )
    suffix = _filter_suffix(run_filters, start, end)
    files.publish_export(
        warehouse,
        replace(REPORT_FILES, name=REPORT_FILES.name + suffix),
        exports.build_report_files(reports, rows_per_file),
        f"run_reports{suffix}",
        _build_equality_filter(scope=scope, scope_id=scope_id),
    )
    return reports.select(
        "scope",
        "scope_id",
        "run_id",
        "position",
        "phone_number",
        "disposition",
        "duration_seconds",
        "variable_names",
        "variable_values",
        "call_tags",
        "transcript_url",
        "recording_url",
    )


def filter_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    searches: Mapping[str, Filters] = SAVED_SEARCHES,
    ingested: bool = False,
) -> DataFrame:
    """Evaluate multiple saved searches in a single pass over the runs.

    Each search is a JSON list of filters and returns one row per run that matches all of them. If
    ``ingested`` is true, runs are read from ``typed_runs``.
    """
    return filters.search_runs(
        _read_runs(Warehouse(spark, source, target), views.settled_runs, ingested),
        searches,
    )


def page_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    organization_id: int | None = None,
    run_filters: Filters | None = None,
    sort_by: str = "duration",
    descending: bool = True,
    limit: int = listings.PAGE_SIZE,
    offset: int = 0,
    after: listings.Cursor | None = None,
) -> DataFrame:
    """Return one page of the runs that match ``run_filters``, with their total count, optionally for one tenant.

    ``after`` is a keyset pagination cursor: the sort value and ID of the last run on the previous page. Unlike
    ``offset``, it costs the same at any page depth, and new runs do not shift the pages.
    """
    warehouse = Warehouse(spark, source, target)
    calls = filters.matching_runs(warehouse.read(views.settled_runs), run_filters)
    if organization_id is not None:
        calls = runs.scope_to_organization(
            calls, warehouse.read(WORKFLOWS), organization_id
        )
    return listings.paginate_runs(
        calls, sort_by, descending, limit, offset, after
    ).selectExpr(
        "run_id",
        "workflow_id",
        "campaign_id",
        "created_at",
        "cost_seconds as duration_seconds",
        "total_count",
    )


def list_all_runs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List and number all runs on the platform for the support team, newest first, 50 per page.

    Each run includes its workflow, the workflow's owner and the owner's organization. Workflows without an
    owner are excluded.
    """
    warehouse = Warehouse(spark, source, target)
    return listings.all_runs(
        warehouse.read(views.runs),
        warehouse.read(WORKFLOWS),
        warehouse.read(ORGANIZATIONS),
    )


def page_runs_by_duration(
    spark: SparkSession, source: str, target: str | None = None, *, pages: int = 2
) -> DataFrame:
    """List each workflow's shortest and longest runs to help find hang-ups and infinite loops.

    Returns the first ``pages`` pages in both ascending and descending order of duration, with the workflow's
    total run count.
    """
    return listings.pages_by_duration(
        Warehouse(spark, source, target).spread(views.settled_runs), pages
    )


def workflow_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute the counts for each tenant's workflow list, one row per ``measure`` and ``item``.

    Covers total workflows, workflows per status, active workflows per folder and runs per workflow.
    """
    warehouse = Warehouse(spark, source, target)
    return listings.workflow_counts(
        warehouse.read(WORKFLOWS), warehouse.read(views.runs)
    )


def list_campaigns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List each tenant's campaigns, newest first, with their workflow and dial attempts."""
    warehouse = Warehouse(spark, source, target)
    return listings.campaign_list(
        *map(warehouse.read, (views.campaigns, WORKFLOWS, views.call_queue))
    )


def list_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    status: str | None = None,
    page_size: int = listings.PAGE_SIZE,
) -> DataFrame:
    """Return the first page of each tenant's knowledge base documents, optionally filtered by processing ``status``."""
    documents = Warehouse(spark, source, target).read(views.documents)
    if status is not None:
        documents = documents.where(F.col("processing_status") == status)
    return listings.document_pages(documents, page_size)


def latest_campaigns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each tenant's latest campaign, whose settings are the suggested defaults for its next one."""
    return listings.latest_campaigns(
        Warehouse(spark, source, target).read(views.campaigns)
    )


def map_dispositions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute each call's disposition code under its tenant's current mapping.

    Tenants can edit their mappings, so ``changed`` flags calls whose stored code is missing or stale.
    """
    warehouse = Warehouse(spark, source, target)
    calls = warehouse.spread(views.live_runs)
    return runs.map_dispositions(
        calls, warehouse.read(WORKFLOWS), warehouse.read(ORGANIZATIONS)
    )


def disposition_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the distinct disposition codes that each workflow has produced, for use as filter options.

    Codes are numbered in order of first use, so later calls never reorder the list.
    """
    return runs.disposition_catalog(
        Warehouse(spark, source, target).spread(views.live_runs)
    )


def latest_run_per_call(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the latest run for each carrier call ID, since carriers reuse their IDs."""
    return runs.latest_run_per_call(
        Warehouse(spark, source, target).spread(views.live_runs)
    )
