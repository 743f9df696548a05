"""Campaign circuit breaker: sliding-window failure rates and alerts.

Each campaign configures its own window duration (``span``), which a window frame cannot express. Instead,
each outcome is added to a running total at its timestamp and subtracted one window later.

A breach check only looks back one window, so alerts are computed in time *slices*. Each slice holds its own
signals plus one window of lookback, and is evaluated independently for its first breach and latest failures.
A late-arriving row affects only nearby slices, and a busy campaign's state is spread over many small keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import jsons, times
from callweave.functions.columns import collect_in_order, fill_null, fill_null_array
from callweave.operators.campaigns import with_metadata
from callweave.operators.carriers import is_closing
from callweave.operators.events import ERROR, is_event_type
from callweave.operators.scaling import compute_running_totals, top_per_group
from callweave.sources.folders import materialize

# Busy, unanswered and canceled calls are caused by the contact, so they count as successes.
FAILURE_STATUSES = ("failed", "error")
DEFAULT_WINDOW_SECONDS = 120
DEFAULT_MIN_CALLS = 5
DEFAULT_THRESHOLD = 0.5
RECENT_FAILURES = 20
PIPELINE_ERROR = "pipeline_error"
DIAL_ERROR = "call_initiation_failed"

# A campaign's history is split into active periods (``stint``); each resume starts a new one.
ACTIVE_PERIOD_KEYS = ["campaign_id", "stint"]
SLICE_KEYS = ["campaign_id", "slice_start"]
# The longest window the platform offers. Campaigns with a longer window get longer slices.
SLICE_MICROS = 600 * times.MICROS_PER_SECOND

_SIGNAL_FIELDS_DDL = "ts: timestamp, is_ending: boolean, error_run_id: bigint, serial: bigint, run_id: bigint, reason: string"
SLICED_SIGNAL_SCHEMA = (
    f"campaign_id bigint, slice_start bigint, signal struct<{_SIGNAL_FIELDS_DDL}>"
)
SLICE_RESULT_SCHEMA = f"""campaign_id bigint, slice_start bigint, stints array<struct<stint: bigint,
    breach: struct<signal: struct<{_SIGNAL_FIELDS_DDL}>, signal_count: bigint, failure_count: bigint>,
    failures: array<struct<{_SIGNAL_FIELDS_DDL}>>>>"""

_MINUTE_MICROS = 60 * times.MICROS_PER_SECOND
# Longer than any campaign history, but small enough to add to a timestamp without overflow.
_UNBOUNDED_MICROS = 2**58


def breaker_settings(campaigns: DataFrame) -> DataFrame:
    """Return ``span`` (microseconds), ``min_calls``, ``threshold`` and ``resumes`` for breaker-enabled campaigns."""

    def get_setting(name: str, default: float) -> Column:
        return jsons.number("metadata", f"circuit_breaker.{name}", default)

    window_seconds = F.greatest(
        get_setting("window_seconds", DEFAULT_WINDOW_SECONDS), F.lit(0)
    )
    return (
        with_metadata(campaigns)
        .where(jsons.boolean("metadata", "circuit_breaker.enabled", True))
        .select(
            "campaign_id",
            F.least(times.micros(window_seconds), F.lit(_UNBOUNDED_MICROS)).alias(
                "span"
            ),
            get_setting("min_calls_in_window", DEFAULT_MIN_CALLS).alias("min_calls"),
            get_setting("failure_threshold", DEFAULT_THRESHOLD).alias("threshold"),
            F.filter(
                fill_null_array("logs"),
                lambda entry: entry["event"] == "campaign_resumed",
            )["ts"].alias("resumes"),
        )
    )


def call_outcomes(statuses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the timestamp, webhook ID and ``is_failure`` flag of each campaign call's first terminal callback.

    Carriers can send conflicting statuses, so the earliest one takes precedence.
    """
    outcome = F.struct(
        "ts", "webhook_id", F.col("status").isin(*FAILURE_STATUSES).alias("is_failure")
    )
    return (
        statuses.where(is_closing())
        .groupBy("run_id")
        .agg(F.min(outcome).alias("first"))
        .select("run_id", "first.*")
        .join(runs.select("run_id", "campaign_id").dropna(), "run_id")
    )


def _explode_window_deltas(ts_col: str) -> Column:
    """Explode an outcome into two (``at``, ``sign``) rows: +1 at its timestamp and -1 one window later."""
    micros_by_sign = {
        1: F.unix_micros(ts_col),
        -1: F.unix_micros(ts_col) + F.col("span"),
    }
    return F.inline(
        F.array(
            *(
                F.struct(at.alias("at"), F.lit(sign).alias("sign"))
                for sign, at in micros_by_sign.items()
            )
        )
    )


def _is_breached(count_col: str) -> Column:
    return fill_null(
        F.expr(
            f"{count_col} >= min_calls and try_divide(failure_count, {count_col}) >= threshold"
        ),
        False,
    )


def failure_rates(outcomes: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the campaign's trailing-window failure rate at each outcome, including timestamp ties."""
    monitored = materialize(
        outcomes.join(breaker_settings(campaigns).drop("resumes"), "campaign_id")
    )
    deltas = monitored.select(
        "campaign_id", "is_failure", _explode_window_deltas("ts")
    ).selectExpr(
        "campaign_id",
        "at",
        "sign as outcome_count",
        "sign * int(is_failure) as failure_count",
    )
    count_cols = ["outcome_count", "failure_count"]
    totals = compute_running_totals(deltas, ["campaign_id"], ["at"], count_cols)
    return (
        monitored.withColumn("at", F.unix_micros("ts"))
        .join(totals, ["campaign_id", "at"])
        .withColumn("failure_rate", F.try_divide("failure_count", "outcome_count"))
        .withColumn("breached", _is_breached("outcome_count"))
        .select(
            "run_id",
            "campaign_id",
            "ts",
            "is_failure",
            *count_cols,
            "failure_rate",
            "breached",
        )
    )


def closing_signals(statuses: DataFrame) -> DataFrame:
    """Convert terminal callbacks to raw breaker signals, using their status as the ``reason``."""
    return statuses.where(is_closing()).selectExpr(
        "run_id", "webhook_id as serial", "status as reason", "ts"
    )


def pipeline_error_signals(events: DataFrame) -> DataFrame:
    """Convert voice pipeline errors, fatal or not, to raw breaker signals."""
    errors = events.where(is_event_type(ERROR))
    return errors.selectExpr(
        "run_id", "bigint(seq) as serial", f"'{PIPELINE_ERROR}' as reason", "ts"
    )


def dial_error_signals(dial_errors: DataFrame) -> DataFrame:
    """Convert call initiation failures to raw terminal signals that sort before callbacks with the same timestamp."""
    return dial_errors.dropna().selectExpr(
        "run_id", f"{-(2**63)}L as serial", f"'{DIAL_ERROR}' as reason", "ts"
    )


def signals(raw_signals: DataFrame) -> DataFrame:
    """Deduplicate ``raw_signals``, keeping every distinct pipeline error and each run's first terminal signal.

    The ``signal`` struct sorts in processing order: by time, then errors by run and event, then terminal signals by
    webhook. ``minutes`` lists the minute buckets of all its raw signals, so it covers every bucket the signal was
    in before an earlier terminal signal arrived late.
    """
    is_error = F.col("reason") == PIPELINE_ERROR
    sort_keys = (
        "ts",
        (~is_error).alias("is_ending"),
        F.when(is_error, F.col("run_id")).alias("error_run_id"),
        "serial",
    )
    return raw_signals.groupBy(
        "run_id", F.when(is_error, F.col("serial")).alias("error_serial")
    ).agg(
        F.min(F.struct(*sort_keys, "run_id", "reason")).alias("signal"),
        F.collect_set(_round_down(F.unix_micros("ts"), F.lit(_MINUTE_MICROS))).alias(
            "minutes"
        ),
    )


def _round_down(micros: Column, step: Column) -> Column:
    return micros - F.pmod(micros, step)


def assign_slices(campaign_signals: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Assign each ``signals`` row, which must have a ``campaign_id``, to every slice it affects or once affected."""
    doublings = F.ceil(F.log2(F.greatest(F.col("span") / SLICE_MICROS, F.lit(1))))
    slice_length = F.pow(F.lit(2), doublings).cast("bigint") * SLICE_MICROS

    def get_slice_starts(minute: Column) -> Column:
        return F.array(
            *(
                _round_down(at, slice_length)
                for at in (minute, minute + _MINUTE_MICROS - 1 + F.col("span"))
            )
        )

    slice_starts = F.array_distinct(F.flatten(F.transform("minutes", get_slice_starts)))
    monitored = campaign_signals.join(breaker_settings(campaigns), "campaign_id")
    return monitored.select(
        "campaign_id", F.explode(slice_starts).alias("slice_start"), "signal"
    )


def group_signals_by_slice(sliced_signals: DataFrame) -> DataFrame:
    """Collect each slice's distinct ``signals``: up to twenty minutes of one campaign at the default slice length."""
    return sliced_signals.groupBy(*SLICE_KEYS).agg(
        F.collect_set("signal").alias("signals")
    )


def _is_failure() -> Column:
    return F.col("signal.reason").isin(PIPELINE_ERROR, DIAL_ERROR, *FAILURE_STATUSES)


def _compute_window_counts(slices: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each slice's signals, excluding lookback, with their ``stint`` and trailing-window counts.

    Signals are counted sequentially, so on a timestamp tie a signal's counts exclude those that sort after it.
    """
    error_serial = F.when(~F.col("signal.is_ending"), F.col("signal.serial"))
    active_period = F.size(
        F.filter("resumes", lambda resumed_at: resumed_at <= F.col("signal.ts"))
    ).cast("bigint")
    # A signal exactly one window old expires before the next one is added.
    running_window = Window.partitionBy(*SLICE_KEYS, "stint").orderBy(
        "at", "sign", "signal"
    )
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        slices.join(breaker_settings(campaigns), "campaign_id")
        .repartition(*SLICE_KEYS)
        .withColumn("signal", F.explode("signals"))
        .withColumns(
            {
                "stint": active_period,
                "run_id": F.col("signal.run_id"),
                "error_serial": error_serial,
            }
        )
        .transform(
            top_per_group,
            [*SLICE_KEYS, "run_id", "error_serial"],
            ["signal"],
            1,
            "turn",
        )
        .select("*", _explode_window_deltas("signal.ts"))
        .withColumn("signal_count", F.sum("sign").over(running_window))
        .withColumn(
            "failure_count",
            F.sum(F.col("sign") * _is_failure().cast("int")).over(running_window),
        )
        .where("sign = 1 and at >= slice_start")
    )


def evaluate_slices(slices: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Find the first ``breach`` and the latest ``failures`` up to it, per slice and active period.

    ``slices`` is the output of ``group_signals_by_slice``.
    """
    breach = F.when(
        _is_breached("signal_count"),
        F.struct("signal", "signal_count", "failure_count"),
    )
    is_reportable = _is_failure() & F.expr("breach is null or signal <= breach.signal")
    failures = F.slice(
        F.sort_array(F.collect_list(F.when(is_reportable, F.col("signal"))), False),
        1,
        RECENT_FAILURES,
    )
    slice_results = (
        _compute_window_counts(slices, campaigns)
        .withColumn(
            "breach", F.min(breach).over(Window.partitionBy(*SLICE_KEYS, "stint"))
        )
        .groupBy(*SLICE_KEYS, "stint", "breach")
        .agg(failures.alias("failures"))
        .groupBy(*SLICE_KEYS)
        .agg(F.collect_list(F.struct("stint", "breach", "failures")).alias("stints"))
    )
    return slices.select(*SLICE_KEYS).join(slice_results, SLICE_KEYS, "left")


def affected_campaigns(slice_results: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the campaigns whose ``alerts`` may change given new ``evaluate_slices`` results.

    These have a breach in an active period with no alert yet, or a changed slice starting at or before an alert.
    """
    breached = slice_results.select("campaign_id", F.inline("stints")).where(
        "breach is not null"
    )
    earliest_changes = slice_results.groupBy("campaign_id").agg(
        F.min("slice_start").alias("changed_from")
    )
    affected_alerts = alerts.join(earliest_changes, "campaign_id").where(
        "unix_micros(alert_at) >= changed_from"
    )
    new_breaches = breached.join(alerts, ACTIVE_PERIOD_KEYS, "left_anti")
    return (
        new_breaches.select("campaign_id")
        .union(affected_alerts.select("campaign_id"))
        .distinct()
    )


def first_breaches(slice_results: DataFrame) -> DataFrame:
    """Build one alert per breached active period, with the runs and reasons of its latest failures, however old."""
    active_periods = slice_results.select("campaign_id", F.inline("stints"))
    breaches = (
        active_periods.where("breach is not null")
        .groupBy(*ACTIVE_PERIOD_KEYS)
        .agg(F.min("breach").alias("first"))
    )
    failures = active_periods.select(
        *ACTIVE_PERIOD_KEYS, F.explode("failures").alias("failure")
    )
    failures_up_to_breach = failures.join(breaches, ACTIVE_PERIOD_KEYS).where(
        "failure <= first.signal"
    )
    ranked = top_per_group(
        failures_up_to_breach,
        ACTIVE_PERIOD_KEYS,
        [F.desc("failure")],
        RECENT_FAILURES,
        "age",
    )
    recent_failures = ranked.groupBy(*ACTIVE_PERIOD_KEYS).agg(
        collect_in_order("failure", "age").alias("recent")
    )
    return breaches.join(recent_failures, ACTIVE_PERIOD_KEYS, "left").select(
        *ACTIVE_PERIOD_KEYS,
        "first.signal.run_id",
        "first.signal.reason",
        F.col("first.signal.ts").alias("alert_at"),
        "first.signal_count",
        "first.failure_count",
        fill_null_array("recent.run_id").alias("recent_runs"),
        fill_null_array("recent.reason").alias("recent_reasons"),
    )


def number_trips(alerts: DataFrame) -> DataFrame:
    """Replace each alert's ``stint`` with ``trip``, a 1-based sequence number within its campaign."""
    trip = F.row_number().over(Window.partitionBy("campaign_id").orderBy("stint"))
    return alerts.withColumn("stint", trip).withColumnRenamed("stint", "trip")
