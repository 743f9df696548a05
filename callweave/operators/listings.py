"""Sorted, paginated listings of runs, workflows, campaigns and documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import numbers, strings, times
from callweave.functions.columns import fill_null, fill_nulls_with_zero
from callweave.operators.runs import (
    newest_first,
    map_workflows_to_organizations,
    with_fields,
)
from callweave.operators.scaling import broadcast_if_small, numbered, top_per_group

PAGE_SIZE = 50

# Keyset pagination cursor: (sort value, run ID).
Cursor = tuple[times.TimestampLike | float | None, int]


def _page_number(page_size: int) -> Column:
    return F.expr(f"(position - 1) div {page_size:d} + 1")


def all_runs(
    runs: DataFrame,
    workflows: DataFrame,
    organizations: DataFrame,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """List the runs of all workflows that have an owner, newest first, numbered across all tenants."""
    owners = (
        workflows.where("user_id is not null")
        .select(
            "workflow_id",
            F.col("name").alias("workflow_name"),
            "user_id",
            "owner_organization_id",
        )
        .join(
            organizations.select("organization_id"),
            F.expr("owner_organization_id = organization_id"),
            "left",
        )
    )
    owned_runs = runs.join(broadcast_if_small(owners), "workflow_id").select(
        F.lit("all").alias("listing"),
        "run_id",
        "workflow_name",
        "user_id",
        "organization_id",
        "created_at",
    )
    return numbered(owned_runs, ["listing"], newest_first()).select(
        "run_id",
        "position",
        _page_number(page_size).alias("page"),
        "workflow_name",
        "user_id",
        "organization_id",
        "created_at",
    )


def _is_after_cursor(sort_col: str, descending: bool, cursor: Cursor) -> Column:
    """Check whether a run sorts after ``cursor``, with nulls last and ties broken by ascending run ID."""
    cursor_value, run_id = cursor
    cursor_literal = (
        times.timestamp_literal(cursor_value)
        if sort_col == "created_at" and cursor_value is not None
        else F.lit(cursor_value)
    )
    is_past_value = (
        F.col(sort_col) < cursor_literal
        if descending
        else F.col(sort_col) > cursor_literal
    )
    is_later_tie = F.col(sort_col).eqNullSafe(cursor_literal) & (
        F.col("run_id") > run_id
    )
    return (
        is_later_tie
        if cursor_value is None
        else is_past_value | F.isnull(sort_col) | is_later_tie
    )


def paginate_runs(
    runs: DataFrame,
    sort_by: str = "created_at",
    descending: bool = True,
    limit: int = PAGE_SIZE,
    offset: int = 0,
    after: Cursor | None = None,
) -> DataFrame:
    """Return one page of ``runs`` sorted by ``created_at`` or ``duration``, nulls last, with the ``total_count``.

    Each task emits ``offset + limit`` rows, so use the ``after`` cursor for deep pagination; it is a plain filter.
    """
    sort_col = {"created_at": "created_at", "duration": "cost_seconds"}[sort_by]
    order_by = F.desc_nulls_last(sort_col) if descending else F.asc_nulls_last(sort_col)
    remaining = with_fields(runs, "cost_seconds").where(
        _is_after_cursor(sort_col, descending, after) if after else F.lit(True)
    )
    page = remaining.orderBy(order_by, "run_id").offset(offset).limit(limit)
    return page.withColumn("total_count", runs.agg(F.count("*")).scalar())


def pages_by_duration(
    runs: DataFrame, num_pages: int = 2, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``num_pages`` pages of each workflow's shortest (``asc``) and longest (``desc``) runs."""
    duration = F.col("cost_seconds")
    runs_by_sort_order = (
        with_fields(runs, "cost_seconds")
        .withColumn("sort_order", F.explode(F.lit(["asc", "desc"])))
        .withColumn(
            "sort_key",
            F.when(F.col("sort_order") == "asc", duration).otherwise(-duration),
        )
    )
    order_by = [F.asc_nulls_last("sort_key"), "run_id"]
    top_runs = top_per_group(
        runs_by_sort_order,
        ["workflow_id", "sort_order"],
        order_by,
        num_pages * page_size,
        "position",
    )
    totals = runs.groupBy("workflow_id").agg(F.count("*").alias("total_count"))
    return top_runs.join(totals, "workflow_id").select(
        "workflow_id",
        "sort_order",
        "position",
        _page_number(page_size).cast("int").alias("page"),
        "run_id",
        duration.alias("duration_seconds"),
        "total_count",
    )


def _with_usage(runs: DataFrame) -> DataFrame:
    """Add ``credits`` (recorded usage, falling back to a value derived from cost) and whole ``seconds``."""
    credits_from_cost = F.coalesce(
        numbers.round_half_even(numbers.multiply_by_100("total_cost_usd"), 2),
        100 * F.col("total_cost_usd"),
    )
    return with_fields(
        runs, "credit_usage", "total_cost_usd", "cost_seconds"
    ).withColumns(
        {
            "credits": F.coalesce(
                F.nullif("credit_usage", F.lit(0.0)), credits_from_cost, F.lit(0.0)
            ),
            "seconds": numbers.whole(fill_null("cost_seconds", 0.0)),
        }
    )


def usage_pages(
    runs: DataFrame, workflows: DataFrame, page_size: int = PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page of each tenant's runs, newest first, with credits and seconds per run, per page and overall."""
    owners = map_workflows_to_organizations(workflows, via="owner").where(
        "organization_id is not null"
    )
    totals = (
        _with_usage(runs)
        .join(owners, "workflow_id")
        .groupBy("organization_id")
        .agg(
            F.count("*").alias("total_runs"),
            numbers.total("credits").alias("total_credits"),
            F.try_sum("seconds").alias("total_seconds"),
        )
    )
    owned_runs = runs.join(owners, "workflow_id")
    page_runs = top_per_group(
        owned_runs, ["organization_id"], newest_first(), offset + page_size, "position"
    )
    page_runs = page_runs.where(F.col("position") > offset)
    page_window = Window.partitionBy("organization_id")
    customer_number = F.when(
        F.col("call_type") == "inbound", F.col("caller_number")
    ).otherwise(F.col("phone_number"))
    return (
        with_fields(
            _with_usage(page_runs), "phone_number", "caller_number", "called_number"
        )
        .select(
            "organization_id",
            "position",
            "run_id",
            "credits",
            "seconds",
            customer_number.alias("phone_number"),
            strings.first_non_empty("called_number", "phone_number").alias(
                "called_number"
            ),
            numbers.total("credits", page_window).alias("page_credits"),
            F.try_sum("seconds").over(page_window).alias("page_seconds"),
        )
        .join(totals, "organization_id")
    )


def workflow_counts(workflows: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each tenant's workflows overall, by status and by folder (active only), plus runs per workflow."""

    def build_measure(measure: str, item: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            item.alias("item"),
            amount.cast("bigint").alias("amount"),
        )

    one = F.lit(1)
    folder = fill_null(F.col("folder_id").cast("string"), "none")
    measures = F.array(
        build_measure("all", F.lit("all"), one),
        build_measure("status", F.col("status"), one),
        F.when(F.col("status") == "active", build_measure("folder", folder, one)),
        build_measure(
            "runs", F.col("workflow_id").cast("string"), fill_null("count", 0)
        ),
    )
    return (
        workflows.where("organization_id is not null")
        .join(runs.groupBy("workflow_id").count(), "workflow_id", "left")
        .select("organization_id", F.inline(F.array_compact(measures)))
        .groupBy("organization_id", "measure", "item")
        .agg(F.sum("amount").alias("total"))
    )


def campaign_list(
    campaigns: DataFrame, workflows: DataFrame, queue: DataFrame
) -> DataFrame:
    """List each tenant's campaigns, newest first, with the workflow name and total and executed attempt counts."""
    attempt_counts = queue.groupBy("campaign_id").agg(
        F.count("*").alias("attempt_count"),
        F.count_if(F.col("state") == "processed").alias("executed_count"),
    )
    campaign_details = campaigns.select(
        "organization_id", "campaign_id", "name", "state", "workflow_id", "created_at"
    )
    return (
        numbered(
            campaign_details,
            ["organization_id"],
            [F.desc("created_at"), F.desc("campaign_id")],
        )
        .join(
            workflows.selectExpr("workflow_id", "name as workflow_name"),
            "workflow_id",
            "left",
        )
        .join(attempt_counts, "campaign_id", "left")
        .select(
            "organization_id",
            "position",
            "campaign_id",
            "name",
            "state",
            "workflow_name",
            *fill_nulls_with_zero(*attempt_counts.columns[1:]),
        )
    )


def document_pages(documents: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each tenant's latest active knowledge-base documents, with its total active document count."""
    active_documents = documents.where("is_active").select(
        "organization_id", "document_id", "filename", "processing_status", "created_at"
    )
    latest_documents = top_per_group(
        active_documents,
        ["organization_id"],
        [F.desc("created_at"), F.desc("document_id")],
        page_size,
        "position",
    )
    return latest_documents.join(
        active_documents.groupBy("organization_id").agg(
            F.count("*").alias("total_count")
        ),
        "organization_id",
    )


def latest_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return each tenant's latest campaign, which provides the default settings for a new campaign."""
    campaign_struct = F.struct(
        "created_at", "campaign_id", "state", "retry_config", "orchestrator_metadata"
    )
    return (
        campaigns.groupBy("organization_id")
        .agg(
            F.max(campaign_struct).alias("newest"), F.count("*").alias("campaign_count")
        )
        .select("organization_id", "newest.*", "campaign_count")
    )
