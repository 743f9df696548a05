"""Call queue outcomes, per dial attempt and aggregated per contact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, numbers
from callweave.functions.columns import collect_map, fill_null, fill_nulls_with_zero
from callweave.operators import pricing
from callweave.operators.events import extract_log_entries
from callweave.operators.retries import resolve_retry_lineage
from callweave.operators.runs import is_transfer, with_fields
from callweave.sources.folders import materialize

_ROOT_ID_COLUMN = "root_queued_run_id"


def audit_dial_attempts(
    queue: DataFrame, runs: DataFrame, callbacks: DataFrame
) -> DataFrame:
    """Return each queue row with its total and carrier-confirmed run counts and the first matching ``finding``.

    A run is confirmed if it appears in ``callbacks`` or its stored log contains a callback with a call id.
    """
    dialled_runs = runs.where("queued_run_id is not null")
    logged_callbacks = extract_log_entries(dialled_runs).where(
        "kind = 'callback' and call_id != ''"
    )
    confirmed_runs = (
        callbacks.select("run_id")
        .union(logged_callbacks.select("run_id"))
        .distinct()
        .withColumn("confirmed", F.lit(True))
    )
    attempt_stats = (
        dialled_runs.join(confirmed_runs, "run_id", "left")
        .groupBy("queued_run_id")
        .agg(
            F.count("*").alias("run_count"),
            F.count("confirmed").alias("confirmed_count"),
            F.max(F.struct("created_at", "run_id"))["run_id"].alias("last_run_id"),
        )
    )
    state = F.col("state")
    run_count = F.col("run_count")
    is_confirmed = F.col("confirmed_count") > 0
    finding = (
        F.when(run_count > 1, "dialled_twice")
        .when((state == "failed") & ~is_confirmed, "dial_failed")
        .when((run_count > 0) & (state != "processed"), "state_behind")
        .when((run_count == 0) & (state == "processed"), "run_missing")
        .when(state == "processing", "claimed")
        .when(is_confirmed, "dialled")
        .when(run_count > 0, "unconfirmed")
        .otherwise("waiting")
    )
    return (
        queue.join(attempt_stats, "queued_run_id", "left")
        .select(
            "queued_run_id",
            "campaign_id",
            "state",
            *fill_nulls_with_zero("run_count", "confirmed_count"),
            "last_run_id",
        )
        .withColumn("finding", finding)
    )


def _merge_variables(calls: DataFrame) -> DataFrame:
    """Merge each contact's extracted ``variables`` into JSON, keeping the latest non-null value per name."""
    context = jsons.parse_verbatim(
        "gathered_context", jsons.build_object_schema("extracted_variables")
    )
    return (
        calls.where("has_variables")
        .select(
            "*",
            F.explode(jsons.members(context["extracted_variables"])).alias(
                "name", "value"
            ),
        )
        .where(~F.is_variant_null("value"))
        .groupBy(_ROOT_ID_COLUMN, "name")
        .agg(F.max_by("value", F.struct("created_at", "run_id")).alias("value"))
        .groupBy(_ROOT_ID_COLUMN)
        .agg(collect_map("name", "value").alias("variables"))
        .withColumn("variables", jsons.dump_members("variables"))
    )


def contact_results(queue: DataFrame, runs: DataFrame, costs: DataFrame) -> DataFrame:
    """Summarize attempts, calls, latest outcome, variables and cost over each original contact's retry tree.

    Every metric is an aggregate, so a tree's rows are never collected in one place, however large it is.
    """
    lineage = resolve_retry_lineage(queue)
    is_pending = F.col("state").isin("queued", "processing")
    attempt_counts = (
        lineage.join(queue.select("queued_run_id", "state"), "queued_run_id")
        .groupBy(_ROOT_ID_COLUMN)
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_if(is_pending).alias("pending_count"),
        )
    )
    calls = with_fields(
        runs.join(lineage, ["campaign_id", "queued_run_id"]),
        "disposition",
        "has_variables",
    )
    calls = materialize(
        calls.select(
            _ROOT_ID_COLUMN,
            "run_id",
            "created_at",
            "disposition",
            "has_variables",
            "gathered_context",
        )
    )
    call_totals = (
        calls.join(
            costs.select(
                "run_id",
                "duration_seconds",
                pricing.run_amount_as_double("total_cost_usd"),
            ),
            "run_id",
            "left",
        )
        .groupBy(_ROOT_ID_COLUMN)
        .agg(
            F.count("*").alias("call_count"),
            F.max(F.struct("created_at", "run_id", "disposition")).alias("last"),
            F.bool_or(is_transfer()).alias("transferred"),
            numbers.total("duration_seconds").alias("duration_seconds"),
            numbers.total("total_cost_usd").alias("cost_usd"),
        )
    )
    return (
        queue.withColumnRenamed("queued_run_id", _ROOT_ID_COLUMN)
        .join(attempt_counts, _ROOT_ID_COLUMN)
        .join(call_totals, _ROOT_ID_COLUMN, "left")
        .join(_merge_variables(calls), _ROOT_ID_COLUMN, "left")
        .select(
            _ROOT_ID_COLUMN,
            "campaign_id",
            "source_uuid",
            jsons.string(jsons.parse("context_variables"), "phone_number").alias(
                "phone_number"
            ),
            *fill_nulls_with_zero("attempt_count", "pending_count", "call_count"),
            F.col("last.run_id").alias("last_run_id"),
            "last.disposition",
            fill_null("transferred", False).alias("transferred"),
            fill_null("variables", "{}").alias("variables"),
            *fill_nulls_with_zero("duration_seconds", "cost_usd"),
        )
    )
