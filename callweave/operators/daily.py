"""Build run details, daily reports and usage breakdowns by tenant and local date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import numbers, strings, times
from callweave.functions.columns import collect_in_order, fill_null
from callweave.operators.filters import created_between
from callweave.operators.runs import completed, is_transfer, with_fields
from callweave.operators.scaling import broadcast_if_small, top_per_group

TOP_DISPOSITIONS = 5
# Call duration buckets, mapped to their inclusive lower bounds in seconds.
DURATION_BUCKETS = {
    "0-10": 0,
    "10-30": 10,
    "30-60": 30,
    "60-120": 60,
    "120-180": 120,
    ">180": 180,
}

_DAY_KEYS = ["organization_id", "report_date"]


def _workflow_zones(
    workflows: DataFrame, organizations: DataFrame, timezone: str | None
) -> DataFrame:
    """Join workflows to their tenant's price and reporting time zone, excluding unknown tenants."""
    zone = times.zone_or_utc("timezone" if timezone is None else F.lit(timezone))
    tenants = organizations.select(
        "organization_id", "price_per_second_usd", zone.alias("zone")
    )
    workflow_names = workflows.select(
        "workflow_id", "organization_id", F.col("name").alias("workflow_name")
    )
    return broadcast_if_small(workflow_names.join(tenants, "organization_id"))


def runs_with_report_date(
    runs: DataFrame,
    workflows: DataFrame,
    organizations: DataFrame,
    report_date: date | str | None = None,
    timezone: str | None = None,
) -> DataFrame:
    """Return the runs of known tenants, including incomplete runs, with their local ``report_date``.

    Dates use each tenant's time zone unless ``timezone`` is given; invalid zones fall back to UTC.
    A missing disposition defaults to ``UNKNOWN`` and a missing duration to 0 seconds.
    """
    if report_date is not None:
        # UTC offsets are under 24 hours, so prefilter on a padded range that is pushed down to the file scan.
        day = date.fromisoformat(str(report_date))
        candidate_runs = created_between(
            runs, day - timedelta(days=1), day + timedelta(days=2)
        )
        return runs_with_report_date(
            candidate_runs, workflows, organizations, timezone=timezone
        ).where(F.col("report_date") == day)
    return (
        with_fields(runs, "disposition", "usage_seconds", "bad_duration")
        .drop("organization_id")
        .join(_workflow_zones(workflows, organizations, timezone), "workflow_id")
        .withColumns(
            {
                "report_date": times.local_date("created_at", "zone"),
                "disposition": F.translate(
                    fill_null("disposition", "UNKNOWN"), '"', ""
                ),
                "duration_seconds": fill_null("usage_seconds", 0.0),
            }
        )
    )


def run_detail(
    runs: DataFrame,
    workflows: DataFrame,
    organizations: DataFrame,
    report_date: date | str | None = None,
    timezone: str | None = None,
) -> DataFrame:
    """Select each call's customer phone number, disposition and duration from ``runs_with_report_date``."""
    runs_with_phones = with_fields(
        runs, "disposition", "customer_phone_number", "phone_number"
    )
    phone = strings.first_non_empty("customer_phone_number", "phone_number", default="")
    return runs_with_report_date(
        runs_with_phones, workflows, organizations, report_date, timezone
    ).select(
        "run_id",
        "organization_id",
        "report_date",
        "workflow_name",
        F.translate(phone, '"', "").alias("phone_number"),
        "disposition",
        "duration_seconds",
        "workflow_id",
        "created_at",
    )


def _report_line(label: Column | str, run_count: Column) -> Column:
    return F.struct(F.lit(label).alias("label"), run_count.alias("run_count"))


def _report_section(name: str, lines: Column, total: Column) -> Column:
    return F.struct(
        F.lit(name).alias("section"), lines.alias("lines"), total.alias("total")
    )


def _day_counts(runs_by_day: DataFrame, top_n: int) -> DataFrame:
    """Return one row per tenant and date, with totals in ``day`` and the ``top_n`` dispositions in ``top``."""
    lower_bounds = list(DURATION_BUCKETS.values())[1:]
    bucket = F.when(
        ~F.col("bad_duration"),
        sum((F.col("duration_seconds") >= bound).cast("int") for bound in lower_bounds),
    )
    counts = (
        runs_by_day.withColumns({"bucket": bucket, "transferred": is_transfer()})
        .groupingSets(
            [_DAY_KEYS, [*_DAY_KEYS, "disposition"]], *_DAY_KEYS, "disposition"
        )
        .agg(
            F.count("*").alias("run_count"),
            F.count_if("transferred").alias("transfers"),
            F.array(
                *(
                    F.count_if(F.col("bucket") == index)
                    for index in range(len(DURATION_BUCKETS))
                )
            ).alias("buckets"),
        )
    )
    # The daily total row has the highest count and a null disposition, so it ranks first.
    top_counts = top_per_group(
        counts,
        _DAY_KEYS,
        [F.desc("run_count"), F.asc_nulls_first("disposition")],
        top_n + 1,
        "rank",
    )
    ranked_rows = collect_in_order(
        F.struct("disposition", "run_count", "transfers", "buckets"), "rank"
    )
    return top_counts.groupBy(*_DAY_KEYS).agg(
        ranked_rows[0].alias("day"), F.slice(ranked_rows, 2, top_n).alias("top")
    )


def build_report(runs_by_day: DataFrame, top_n: int = TOP_DISPOSITIONS) -> DataFrame:
    """Build a three-section report per tenant and date from ``runs_with_report_date`` rows.

    ``summary`` counts runs and transfers, ``disposition`` lists the most frequent dispositions plus
    ``Other``, and ``duration`` is a histogram of runs with a valid duration. All sections are computed
    in a single pass over the runs, and only counts are shuffled.
    """
    run_count = F.col("day.run_count")
    bucket_counts = [
        F.col("day.buckets")[index] for index in range(len(DURATION_BUCKETS))
    ]
    top_lines = F.transform(
        "top", lambda entry: _report_line(entry["disposition"], entry["run_count"])
    )
    other_count = F.aggregate(
        "top.run_count", run_count, lambda remaining, count: remaining - count
    )
    other_lines = F.array_compact(
        F.array(F.when(other_count > 0, _report_line("Other", other_count)))
    )
    sections = F.array(
        _report_section(
            "summary",
            F.array(
                _report_line("runs", run_count),
                _report_line("transfers", F.col("day.transfers")),
            ),
            run_count,
        ),
        _report_section("disposition", F.concat(top_lines, other_lines), run_count),
        _report_section(
            "duration",
            F.array(*map(_report_line, DURATION_BUCKETS, bucket_counts)),
            sum(bucket_counts),
        ),
    )
    return (
        _day_counts(runs_by_day, top_n)
        .select(*_DAY_KEYS, F.inline(sections))
        .select("*", F.posexplode("lines").alias("index", "line"))
        .select(
            *_DAY_KEYS,
            "section",
            (F.col("index") + 1).alias("position"),
            "line.label",
            "line.run_count",
            numbers.percent("line.run_count", "total").alias("percent"),
        )
    )


def usage_breakdown(
    runs: DataFrame,
    workflows: DataFrame,
    organizations: DataFrame,
    timezone: str | None = None,
) -> DataFrame:
    """Aggregate completed calls, minutes and charges per priced tenant and local date, plus a ``total`` row.

    Values are rounded after aggregation, so a total may differ from the sum of its daily rows.
    """
    priced_tenants = organizations.where("price_per_second_usd is not null")
    tenant_keys = ["organization_id", "price_per_second_usd"]
    daily_usage = (
        with_fields(completed(runs), "cost_seconds")
        .join(_workflow_zones(workflows, priced_tenants, timezone), "workflow_id")
        .groupBy(*tenant_keys, times.local_date("created_at", "zone").alias("day"))
        .agg(
            F.count("*").alias("calls"), numbers.total("cost_seconds").alias("seconds")
        )
    )
    # On decimal overflow, fall back to a double, which has no fractional digits to round at that magnitude.
    cost = numbers.multiply_by_price("seconds", "price_per_second_usd")
    approx_cost = F.expr("seconds * price_per_second_usd")
    return (
        daily_usage.withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("total")))
        )
        .groupBy(*tenant_keys, "period")
        .agg(
            F.sum("calls").alias("call_count"),
            numbers.total("seconds").alias("seconds"),
        )
        .select(
            "organization_id",
            "period",
            "call_count",
            F.coalesce(
                numbers.round_half_even(numbers.quantity("seconds") / 60, 1),
                F.col("seconds") / 60,
            ).alias("minutes"),
            F.coalesce(numbers.round_half_even(cost, 2), approx_cost).alias("cost_usd"),
            numbers.whole(numbers.multiply_by_100(cost)).alias("credits"),
        )
    )
