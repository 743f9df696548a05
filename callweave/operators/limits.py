"""Check campaign calls against their tenant's rate and concurrency limits.

Both metrics count the intervals that overlap a point in time. Each interval contributes +1 at its
start and -1 at its end, so the count is a running total and needs no pairwise join of calls.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import jsons
from callweave.functions.columns import fill_null
from callweave.functions.times import MICROS_PER_SECOND
from callweave.operators.campaigns import with_metadata
from callweave.operators.carriers import is_closing
from callweave.operators.runs import with_fields
from callweave.operators.scaling import broadcast_if_small, join_skewed_aggregate
from callweave.sources.folders import materialize

DEFAULT_CALL_LIMIT = 2
# Timeout after which a call with a missing terminal callback releases its line.
MAX_OPEN_SECONDS = 1200

_ALL_LINES = "all"


def _with_overlap_count(
    intervals: DataFrame, keys: list[str], output_col: str, max_duration_seconds: int
) -> DataFrame:
    """Add the number of intervals (``start`` to ``end``) with the same keys that overlap each interval's start.

    Time is split into buckets as wide as the longest interval, and each bucket is counted independently.
    An interval that crosses into the next bucket is also opened in that bucket.
    """

    def get_bucket(time_col: str) -> Column:
        return F.expr(f"`{time_col}` div {max_duration_seconds * MICROS_PER_SECOND}")

    def build_delta(bucket_col: str, time_col: str, delta: int) -> Column:
        return F.struct(
            get_bucket(bucket_col).alias("slice"),
            F.col(time_col).alias("start"),
            F.lit(delta).alias(output_col),
        )

    carryover = F.when(
        get_bucket("end") != get_bucket("start"), build_delta("end", "start", 1)
    )
    deltas = F.array_compact(
        F.array(
            build_delta("start", "start", 1), carryover, build_delta("end", "end", -1)
        )
    )
    running_totals = (
        intervals.select(*keys, F.inline(deltas))
        .groupBy(*keys, "slice", "start")
        .agg(F.sum(output_col).alias(output_col))
        .withColumn(
            output_col,
            F.sum(output_col).over(Window.partitionBy(*keys, "slice").orderBy("start")),
        )
        .where(F.col("slice") == get_bucket("start"))
    )
    return intervals.join(running_totals.drop("slice"), [*keys, "start"])


def call_rates(runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each campaign call, count the calls its tenant started in the trailing second, including itself."""
    limits = campaigns.select(
        "campaign_id",
        "organization_id",
        F.col("rate_limit_per_second").alias("rate_limit"),
    )
    start = F.unix_micros("created_at")
    intervals = runs.join(limits, "campaign_id").withColumns(
        {"start": start, "end": start + MICROS_PER_SECOND}
    )
    return _with_overlap_count(
        intervals, ["organization_id"], "starts_in_second", 1
    ).selectExpr(
        "run_id",
        "organization_id",
        "starts_in_second",
        "rate_limit",
        "starts_in_second > rate_limit as over_limit",
    )


def _open_intervals(
    runs: DataFrame, campaigns: DataFrame, organizations: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return the active interval and ``call_limit`` of each campaign call that has a carrier status."""
    tenant_limit = fill_null("concurrent_call_limit", DEFAULT_CALL_LIMIT)
    limits = (
        with_metadata(campaigns)
        .select(
            "campaign_id",
            "organization_id",
            jsons.integer("metadata", "max_concurrency").alias("own_limit"),
        )
        .join(organizations, "organization_id", "left")
        .select(
            "campaign_id",
            "organization_id",
            F.least(tenant_limit, "own_limit").alias("call_limit"),
        )
    )
    close_times = statuses.groupBy("run_id").agg(
        F.min(F.when(is_closing(), F.unix_micros("ts"))).alias("closed")
    )
    start = F.unix_micros("created_at")
    end = F.greatest(
        start, F.least("closed", start + MAX_OPEN_SECONDS * MICROS_PER_SECOND)
    )
    return (
        with_fields(runs.where("campaign_id is not null"), "caller_number")
        .join(close_times, "run_id")
        .join(broadcast_if_small(limits), "campaign_id")
        .select(
            "run_id",
            "organization_id",
            "caller_number",
            "call_limit",
            start.alias("start"),
            end.alias("end"),
        )
    )


def concurrency(
    runs: DataFrame, campaigns: DataFrame, organizations: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Count concurrent calls at the start of each campaign call, per tenant and per caller number.

    Each row also includes the applicable limit and the peak of both counts.
    """
    # Count each call in two groups: tenant-wide and by caller number.
    line_keys = F.array_compact(
        F.array(F.lit(_ALL_LINES), F.concat(F.lit("number "), "caller_number"))
    )
    group_keys = ["organization_id", "line"]
    calls = materialize(
        _open_intervals(runs, campaigns, organizations, statuses)
    ).withColumn("line", F.explode(line_keys))
    # A call that closed before it started has an empty interval but still counts toward its own concurrency.
    open_counts = materialize(
        _with_overlap_count(calls, group_keys, "covering", MAX_OPEN_SECONDS).selectExpr(
            "run_id", *group_keys, "call_limit", "covering + int(start = end) as open"
        )
    )
    peaks = open_counts.groupBy(*group_keys).agg(F.max("open").alias("peak"))
    stats = F.struct("open", "peak")
    is_tenant_wide = F.col("line") == _ALL_LINES
    return (
        join_skewed_aggregate(open_counts, peaks, group_keys)
        .groupBy("run_id", "organization_id", "call_limit")
        .agg(
            F.max(F.when(is_tenant_wide, stats)).alias("tenant"),
            F.max(F.when(~is_tenant_wide, stats)).alias("number"),
        )
        .selectExpr(
            "run_id",
            "organization_id",
            "tenant.open as open_calls",
            "number.open as open_on_number",
            "call_limit",
            "tenant.open > call_limit as over_limit",
            "tenant.peak as organization_peak",
            "number.peak as number_peak",
        )
    )
