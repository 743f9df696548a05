"""Billing periods, the per-period usage ledger, and quotas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import numbers, times
from callweave.functions.columns import ColumnOrName, to_column, fill_null
from callweave.operators.runs import map_workflows_to_organizations
from callweave.operators.scaling import broadcast_if_small

PERIOD_KEYS = ["organization_id", "period_start", "period_end"]
# Columns summed in the ledger. Amounts that overflow its decimal types count as unbillable and are estimated separately.
AMOUNT_COLUMN_TYPES = {
    "run_count": "bigint",
    "used_credits": "decimal(38,18)",
    "duration_seconds": "decimal(38,0)",
    "used_amount_usd": "decimal(38,16)",
    "unbillable_count": "bigint",
    "unbillable_credits": "double",
    "unbillable_amount_usd": "double",
}

_MICROS_PER_DAY = 86_400 * times.MICROS_PER_SECOND


def with_billing_calendar(organizations: DataFrame) -> DataFrame:
    """Add a ``calendar`` struct with the start and length of each organization's billing periods.

    Annual periods start on the anniversary of the start date (1 January by default). Monthly periods
    start at midnight on the reset day.
    """
    anniversary = F.coalesce("quota_start_date", times.timestamp_literal("2000-01-01"))

    def build_calendar(
        period_months: int, month: Column, day: Column, time_of_day: Column
    ) -> Column:
        return F.struct(
            F.lit(period_months).alias("months"),
            month.alias("month"),
            day.alias("day"),
            time_of_day.alias("micros"),
        )

    annual = build_calendar(
        12,
        F.month(anniversary),
        F.day(anniversary),
        F.pmod(F.unix_micros(anniversary), _MICROS_PER_DAY),
    )
    monthly = build_calendar(
        1, F.lit(None), F.greatest("quota_reset_day", F.lit(1)), F.lit(0)
    )
    return organizations.withColumn(
        "calendar", F.when(F.col("quota_type") == "annual", annual).otherwise(monthly)
    )


def _period_start_in(month: Column) -> Column:
    """Return the period start timestamp in ``month``, clamping the day to the last day of the month."""
    day = F.date_add(month, F.least("calendar.day", F.day(F.last_day(month))) - 1)
    return F.timestamp_micros(
        F.unix_date(day) * _MICROS_PER_DAY + F.col("calendar.micros")
    )


def with_billing_period(df: DataFrame, timestamp: ColumnOrName) -> DataFrame:
    """Replace ``calendar`` with the ``period_start`` and ``period_end`` of the period containing ``timestamp``.

    Periods are in UTC and end one second before the next one starts; that final second is part of the period.
    """
    period_months = F.col("calendar.months")
    candidate_month = F.make_date(
        F.year("_day"), F.coalesce("calendar.month", F.month("_day")), F.lit(1)
    )
    month = F.col("_month")
    next_start = _period_start_in(F.add_months(month, period_months))
    return (
        df.withColumn("_day", F.to_date(timestamp))
        .withColumn("_month", candidate_month)
        .withColumn(
            "_month",
            F.when(_period_start_in(month) <= to_column(timestamp), month).otherwise(
                F.add_months(month, -period_months)
            ),
        )
        .withColumns(
            {
                "period_start": _period_start_in(month),
                "period_end": next_start - F.expr("interval 1 second"),
            }
        )
        .drop("_day", "_month", "calendar")
    )


def assign_periods(
    df: DataFrame, organizations: DataFrame, timestamp: ColumnOrName
) -> DataFrame:
    """Assign each row to the billing period containing ``timestamp``, dropping rows of unknown tenants."""
    calendars = with_billing_calendar(organizations).select(
        "organization_id", "calendar"
    )
    return with_billing_period(df.join(calendars, "organization_id"), timestamp)


def filter_current_period(
    runs: DataFrame,
    workflows: DataFrame,
    organizations: DataFrame,
    as_of: times.TimestampLike,
) -> DataFrame:
    """Filter to runs created in the paying tenant's billing period that contains ``as_of``."""
    periods = with_billing_period(
        with_billing_calendar(organizations), times.timestamp_literal(as_of)
    )
    bounds = map_workflows_to_organizations(workflows, via="billing").join(
        periods, "organization_id"
    )
    next_start = F.expr("period_end + interval 1 second").alias("next_start")
    bounds = bounds.select(
        F.col("workflow_id").alias("paid_for"), "period_start", next_start
    )
    join_condition = F.expr(
        "workflow_id = paid_for and period_start <= created_at and created_at < next_start"
    )
    return runs.join(broadcast_if_small(bounds), join_condition, "left_semi")


def build_bookings(costs: DataFrame, organizations: DataFrame) -> DataFrame:
    """Build a booking per costed run of a known tenant, with its billing period and ``AMOUNT_COLUMN_TYPES`` columns."""

    def get_unbillable_estimate(name: str) -> Column:
        return F.when(F.isnull(name), F.col(f"estimates.{name}"))

    amounts = {
        "run_count": F.lit(1),
        "used_credits": F.col("credits"),
        "duration_seconds": numbers.whole("duration_seconds"),
        "used_amount_usd": F.col("charge_usd"),
        "unbillable_count": F.isnotnull("estimates").cast("int"),
        "unbillable_credits": get_unbillable_estimate("credits"),
        "unbillable_amount_usd": get_unbillable_estimate("charge_usd"),
    }
    amount_columns = (
        fill_null(amounts[name], 0).cast(dtype).alias(name)
        for name, dtype in AMOUNT_COLUMN_TYPES.items()
    )
    return assign_periods(costs, organizations, "created_at").select(
        "run_id", *PERIOD_KEYS, *amount_columns
    )


def aggregate_ledger(entries: DataFrame) -> DataFrame:
    """Sum entries from ``build_bookings`` or ``compute_adjustments`` by tenant and billing period."""
    totals = entries.groupBy(*PERIOD_KEYS).agg(
        *(F.sum(name).alias(name) for name in AMOUNT_COLUMN_TYPES)
    )
    # Doubles that should sum to zero can leave a floating-point rounding error.
    estimate_columns = (
        name for name, dtype in AMOUNT_COLUMN_TYPES.items() if dtype == "double"
    )
    return totals.withColumns(
        {
            name: F.expr(f"if(unbillable_count = 0, 0d, {name})")
            for name in estimate_columns
        }
    )


def compute_adjustments(target_bookings: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the adjustments that reconcile these runs' existing ``entries`` with ``target_bookings``.

    A reversal is a copy of a booking with every amount negated, so ``run_count`` gives an entry's sign.
    """

    def apply_sign(sign_column: str) -> dict[str, Column]:
        return {
            name: F.expr(f"if({sign_column} < 0, -{name}, {name})")
            for name in AMOUNT_COLUMN_TYPES
        }

    expected = target_bookings.withColumn("owed", F.lit(1))
    existing = entries.withColumns(
        {**apply_sign("run_count"), "owed": -F.col("run_count")}
    )
    differences = (
        expected.unionByName(existing)
        .groupBy(target_bookings.columns)
        .agg(F.sum("owed").alias("owed"))
    )
    return differences.where("owed != 0").withColumns(apply_sign("owed")).drop("owed")


def post_entries(periods: DataFrame, entries: DataFrame) -> DataFrame:
    """Return updated totals for periods that have ``entries`` with a later ``load_id`` than their row in ``periods``."""
    postings = entries.groupBy(*PERIOD_KEYS, "load_id").agg(
        *(F.sum(name).alias(name) for name in AMOUNT_COLUMN_TYPES)
    )
    watermarks = periods.select(*PERIOD_KEYS, F.col("load_id").alias("reached"))
    pending = postings.join(watermarks, PERIOD_KEYS, "left").where(
        "reached is null or load_id > reached"
    )
    opening_balances = periods.join(pending, PERIOD_KEYS, "left_semi")
    return aggregate_ledger(
        opening_balances.select(*PERIOD_KEYS, *AMOUNT_COLUMN_TYPES).union(
            pending.select(*PERIOD_KEYS, *AMOUNT_COLUMN_TYPES)
        )
    )


def _report_amount_columns() -> list[Column]:
    """Cast credits, duration and charges to their report types without overflow errors. Missing periods yield zeros."""

    def compute_total(name: str) -> Column:
        total = F.col(f"used_{name}").cast("double") + F.col(f"unbillable_{name}")
        return fill_null(total, 0.0).alias(f"used_{name}")

    seconds = (
        fill_null("duration_seconds", 0).try_cast("bigint").alias("duration_seconds")
    )
    return [compute_total("credits"), seconds, compute_total("amount_usd")]


def format_ledger_report(periods: DataFrame) -> DataFrame:
    """Format ``aggregate_ledger`` rows with monetary amounts as doubles, including unbillable overflow estimates."""
    return periods.select(*PERIOD_KEYS, "run_count", *_report_amount_columns())


def quota_status(
    periods: DataFrame,
    organizations: DataFrame,
    as_of: times.TimestampLike,
    estimated_credits: float = 0,
) -> DataFrame:
    """Return each tenant's quota usage for the ledger period containing ``as_of``.

    Usage is measured in dollars for tenants with a per-second price and a dollar quota, and in credits otherwise.
    ``has_quota`` indicates whether another call costing ``estimated_credits`` may start.
    """
    used_credits = fill_null("used_credits", 0)
    used_amount = fill_null("used_amount_usd", 0)
    has_usd_quota = F.isnotnull("price_per_second_usd") & (
        F.col("quota_amount_usd") > 0
    )
    percent_used = (
        F.when(has_usd_quota, numbers.percent(used_amount, "quota_amount_usd"))
        .when(
            F.col("quota_credits") > 0, numbers.percent(used_credits, "quota_credits")
        )
        .otherwise(0.0)
    )
    is_fully_billable = fill_null("unbillable_count", 0) == 0
    within_quota = is_fully_billable & (
        used_credits + numbers.to_decimal(F.lit(estimated_credits))
        <= F.col("quota_credits")
    )
    return (
        with_billing_period(
            with_billing_calendar(organizations), times.timestamp_literal(as_of)
        )
        .join(periods.drop("period_end"), ["organization_id", "period_start"], "left")
        .select(
            "organization_id",
            "period_start",
            *_report_amount_columns(),
            percent_used.alias("percent_used"),
            F.date_add(F.to_date("period_end"), 1).alias("next_refresh_date"),
            (~F.col("quota_enabled") | within_quota).alias("has_quota"),
        )
    )
