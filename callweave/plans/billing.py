"""Billing jobs that price usage, settle run costs and maintain each tenant's ledger."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import views
from callweave.functions import times
from callweave.functions.times import SNAPSHOT_TIME, TimestampLike
from callweave.operators import billing, daily, filters, listings, pricing
from callweave.operators.filters import Filters
from callweave.operators.scaling import filter_by_ids, build_id_range_filter
from callweave.sources.folders import materialize
from callweave.sources.results import (
    INBOUND_RUNS,
    RUN_COSTS,
    RUN_REVIEWS,
    RUN_UPDATES,
    STORED_RUN_REVIEWS,
)
from callweave.sources.tables import (
    EVENTS,
    ORGANIZATIONS,
    PRICES,
    RUNS,
    WORKFLOWS,
    AppendOnlyTable,
    Table,
)
from callweave.sources.warehouse import Warehouse, read_latest_rows

__all__ = [
    "billing_cycle_ledger",
    "daily_usage_breakdown",
    "price_usage_lines",
    "quota_status",
    "reconcile_usage",
    "settle_run_costs",
    "usage_history",
    "usage_rollup",
]

_PERIOD_SCHEMA = "organization_id bigint, period_start timestamp, period_end timestamp"
_AMOUNTS_SCHEMA = ", ".join(map(" ".join, billing.AMOUNT_COLUMN_TYPES.items()))

LEDGER = Table(
    "billing_ledger", tuple(billing.PERIOD_KEYS), f"{_PERIOD_SCHEMA}, {_AMOUNTS_SCHEMA}"
)
LEDGER_ENTRIES = AppendOnlyTable(
    "ledger_entries",
    ("run_id", *billing.PERIOD_KEYS, "run_count"),
    f"run_id bigint, {LEDGER.schema}",
)
LEDGER_CLOSINGS = AppendOnlyTable(
    "ledger_closings", ("closed_at",), "closed_at timestamp"
)
BOOKED_CALENDARS = Table(
    "booked_calendars", ORGANIZATIONS.key, "organization_id bigint, calendar string"
)
SETTLED_FILES = AppendOnlyTable("settled_files", ("file_stamp",), "file_stamp bigint")

# Source tables for run usage.
_USAGE_SOURCES = (RUNS, INBOUND_RUNS, RUN_UPDATES, RUN_REVIEWS, STORED_RUN_REVIEWS)
_MAX_BILLING_PERIOD = timedelta(days=367)
_COST_INPUT_COLUMNS = (
    "run_id",
    "workflow_id",
    "mode",
    "created_at",
    "usage_info",
    "cost_info",
)


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type used for monetary amounts in job output."""
    return df.withColumns(
        {
            name: F.col(name).cast("double")
            for name, dtype in df.dtypes
            if dtype.startswith("decimal")
        }
    )


def compute_run_costs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Compute the costs of ``runs`` using the current price list and tenant prices."""
    return pricing.run_costs(
        runs,
        warehouse.read(WORKFLOWS),
        warehouse.read(ORGANIZATIONS),
        warehouse.read(PRICES),
    )


def settle_runs(warehouse: Warehouse, since: TimestampLike | None) -> DataFrame:
    """Upsert and return the costs of runs created at or after ``since``, plus earlier runs with uncosted usage.

    Uncosted usage can only appear in files that no settlement has processed, so usage for other runs is not read.
    """
    file_stamps = reduce(
        DataFrame.union,
        (warehouse.file_stamps(table, "run_id") for table in _USAGE_SOURCES),
    )
    unprocessed_stamps = file_stamps.join(
        warehouse.read(SETTLED_FILES), "file_stamp", "left_anti"
    )
    runs = warehouse.spread(views.metered_runs)
    if since is not None:
        candidate_ids = materialize(unprocessed_stamps.select("run_id"))
        is_recent = F.col("created_at") >= times.timestamp_literal(since)
        in_id_range = build_id_range_filter(candidate_ids, "run_id")
        earlier_runs = runs.where(~is_recent & in_id_range).join(
            candidate_ids, "run_id", "left_semi"
        )
        uncosted_runs = earlier_runs.withColumn(
            "usage_hash", F.xxhash64("usage_info")
        ).join(
            warehouse.read(RUN_COSTS).where(in_id_range),
            ["run_id", "usage_hash"],
            "left_anti",
        )
        runs = materialize(
            runs.where(is_recent)
            .select(*_COST_INPUT_COLUMNS)
            .union(uncosted_runs.select(*_COST_INPUT_COLUMNS))
        )
    costs = warehouse.upsert(
        RUN_COSTS, compute_run_costs(warehouse, runs), replacing=runs.select("run_id")
    )
    warehouse.append(SETTLED_FILES, unprocessed_stamps.select("file_stamp").distinct())
    return costs


def _find_runs_to_book(
    warehouse: Warehouse, calendars: DataFrame, is_new_load: Column
) -> DataFrame:
    """Return the IDs of runs with newly loaded costs, or whose tenant's billing calendar was added, removed or changed."""
    costs = warehouse.loads(RUN_COSTS)
    booked_calendars = warehouse.read(BOOKED_CALENDARS)
    changed_calendars = materialize(
        calendars.subtract(booked_calendars).union(booked_calendars.subtract(calendars))
    )
    costs_to_book = costs.where(is_new_load).union(
        filter_by_ids(costs.where(~is_new_load), changed_calendars, "organization_id")
    )
    return materialize(costs_to_book.select("run_id"))


def book(warehouse: Warehouse) -> None:
    """Incrementally post cost changes since the last closing to the ledger, reading only the affected data.

    The signed difference between each affected run's expected and booked amounts is appended to ``ledger_entries``.
    Each period's totals are then updated with the entries newer than its ledger row. Both steps are idempotent.
    """
    is_new_load = F.col("load_id") > (
        warehouse.loads(LEDGER_CLOSINGS).agg(F.max("load_id")).first()[0] or 0
    )
    organizations = warehouse.read(ORGANIZATIONS)
    calendars = billing.with_billing_calendar(organizations).selectExpr(
        "organization_id", "to_json(calendar) as calendar"
    )
    run_ids = _find_runs_to_book(warehouse, calendars, is_new_load)
    in_id_range = build_id_range_filter(run_ids, "run_id")
    costs, booked_entries = (
        warehouse.read(table).where(in_id_range).join(run_ids, "run_id", "semi")
        for table in (RUN_COSTS, LEDGER_ENTRIES)
    )
    warehouse.append(
        LEDGER_ENTRIES,
        billing.compute_adjustments(
            billing.build_bookings(costs, organizations), booked_entries
        ),
    )

    new_entries = warehouse.loads(LEDGER_ENTRIES).where(is_new_load)
    periods = read_latest_rows(
        LEDGER, filter_by_ids(warehouse.loads(LEDGER), new_entries, "organization_id")
    )
    totals = materialize(billing.post_entries(periods, new_entries))
    warehouse.upsert(
        LEDGER,
        totals.where("run_count > 0"),
        replacing=totals.select(billing.PERIOD_KEYS),
    )
    warehouse.upsert(
        BOOKED_CALENDARS,
        calendars,
        replacing=warehouse.read(BOOKED_CALENDARS).select("organization_id"),
    )
    warehouse.append(LEDGER_CLOSINGS, warehouse.spark.sql("select now() as closed_at"))


def settle_and_book(warehouse: Warehouse, since: TimestampLike | None) -> DataFrame:
    """Settle run costs, post the changes and return the ledger.

    This is the ledger's only write path, so a change of billing calendar or tenant reassigns a run
    without double-counting it.
    """
    settle_runs(warehouse, since)
    book(warehouse)
    return warehouse.read(LEDGER)


def compute_quota_status(
    warehouse: Warehouse,
    organizations: DataFrame,
    as_of: TimestampLike,
    estimate: float = 0,
) -> DataFrame:
    """Compute the quota status of ``organizations`` using only their calls in the billing period containing ``as_of``."""
    now = times.as_datetime(as_of)
    recent_runs = filters.created_between(
        warehouse.spread(views.metered_runs), now - _MAX_BILLING_PERIOD, None
    )
    current_period_runs = billing.filter_current_period(
        recent_runs, warehouse.read(WORKFLOWS), organizations, now
    )
    periods = billing.aggregate_ledger(
        billing.build_bookings(
            compute_run_costs(warehouse, current_period_runs), organizations
        )
    )
    return billing.quota_status(periods, organizations, now, estimate)


def price_usage_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Itemize the model usage of every call, with the provider and cost of each line item.

    The line items break down a call's cost. The ``priced`` flag identifies models missing from the
    price list.
    """
    warehouse = Warehouse(spark, source, target)
    priced_lines = pricing.price(
        pricing.extract_usage_lines(warehouse.spread(views.metered_runs)),
        warehouse.read(PRICES),
    )
    cost = pricing.line_cost_as_double().alias("cost_usd")
    return priced_lines.select(
        "run_id", "service", "usage_key", "model", "provider", "priced", cost
    )


def reconcile_usage(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile each call's billed usage with the usage events streamed during the call.

    Returns one row per call and model with both amounts, the cost of each, and which side is missing or
    higher. Mismatches indicate lost events or totals that were stored too early.
    """
    warehouse = Warehouse(spark, source, target)
    runs = warehouse.spread(views.metered_runs)
    return pricing.compare_stored_and_streamed_usage(
        runs, warehouse.read(EVENTS), warehouse.read(PRICES)
    )


def settle_run_costs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Compute the platform cost and tenant charge for each call.

    The result is written to ``run_costs`` and exposed in each run's ``cost_info``. If ``since`` is set,
    earlier calls keep their settled costs unless their usage has changed.
    """
    costs = settle_runs(Warehouse(spark, source, target), since)
    report = costs.withColumns(
        {name: pricing.run_amount_as_double(name) for name in pricing.RUN_AMOUNTS}
    )
    return report.drop("created_at", "usage_hash", "estimates")


def billing_cycle_ledger(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Post every costed call to its tenant's billing period in ``billing_ledger``.

    Calls are first settled as in ``settle_run_costs``. If ``since`` is set, earlier calls keep their costs, and
    only periods that contain or follow that time are returned. ``ledger_entries`` is the underlying journal:
    when a call's cost, tenant or period changes, its entry is reversed and a new one is posted.
    """
    periods = billing.format_ledger_report(
        settle_and_book(Warehouse(spark, source, target), since)
    )
    return (
        periods.where(
            times.add_seconds("period_end", F.lit(1)) > times.timestamp_literal(since)
        )
        if since
        else periods
    )


def quota_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: TimestampLike = SNAPSHOT_TIME,
    estimate: float = 0,
) -> DataFrame:
    """Report each tenant's quota usage, when the quota renews, and whether another call may start.

    Figures cover the billing period containing ``as_of``. ``estimate`` is the next call's expected cost
    in credits.
    """
    warehouse = Warehouse(spark, source, target)
    return compute_quota_status(
        warehouse, warehouse.read(ORGANIZATIONS), as_of, estimate
    )


def usage_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_filters: Filters | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    limit: int = listings.PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return a page of each tenant's usage history: its latest calls with their credits and duration in seconds.

    The page skips ``offset`` calls. Each row also includes totals for the page and for all of the tenant's calls
    from ``start`` to ``end`` that match ``run_filters``. Calls are attributed to the organization selected by
    their agent's owner.
    """
    warehouse = Warehouse(spark, source, target)
    runs_in_range = filters.created_between(
        warehouse.spread(views.settled_runs), start, end
    )
    runs = filters.matching_runs(
        runs_in_range, run_filters, allowed=filters.USAGE_ATTRIBUTES
    )
    return listings.usage_pages(runs, warehouse.read(WORKFLOWS), limit, offset)


def daily_usage_breakdown(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    timezone: str | None = None,
) -> DataFrame:
    """Report the cost per local day and the total across days for tenants billed per second."""
    warehouse = Warehouse(spark, source, target)
    runs = filters.created_between(warehouse.spread(views.settled_runs), start, end)
    return daily.usage_breakdown(
        runs, warehouse.read(WORKFLOWS), warehouse.read(ORGANIZATIONS), timezone
    )


def usage_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate incremental usage events from live calls by call, service, processor and model."""
    return pricing.usage_rollup(Warehouse(spark, source, target).read(EVENTS))
