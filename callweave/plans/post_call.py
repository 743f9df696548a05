"""Post-call jobs that finalize calls, store transcripts and enqueue customer webhooks.

If ``since`` is set, a job processes only calls created at or after that time.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import views
from callweave.functions.columns import fill_nulls_with_zero
from callweave.functions.times import TimestampLike
from callweave.models import LanguageModel
from callweave.operators import chats, contexts, conversations, lifecycle, metrics, runs
from callweave.plans import billing
from callweave.plans.reviews import REVIEW_DECISIONS, DEFAULT_MODEL, review
from callweave.sources.files import write_text_files
from callweave.sources.folders import materialize
from callweave.sources.results import (
    RUN_CLOSURES,
    RUN_COSTS,
    STORED_TRANSCRIPTS,
    TRANSCRIPTS,
)
from callweave.sources.tables import EVENTS, WORKFLOWS, AppendOnlyTable, Table
from callweave.sources.warehouse import RecentCallsWarehouse, Warehouse

__all__ = [
    "backfill_conversations",
    "close_calls",
    "complete_runs",
    "export_transcripts",
    "webhook_outbox",
]

EVENT_LOGS = Table(
    "run_event_logs",
    ("run_id", "position"),
    """run_id bigint, position int, spoken_time timestamp, seq int, event_type string, ts timestamp, turn int,
    node_id string, node_name string, final boolean, text string, function_name string, tool_call_id string,
    arguments string, result string, ttfb_seconds double, latency_seconds double, model string, error string,
    fatal boolean""",
)
STORED_METRICS = Table(
    "stored_conversation_metrics",
    ("run_id",),
    """run_id bigint, source string, event_count bigint, turn_count int, avg_latency_seconds double,
    max_latency_seconds double, avg_ttfb_seconds double""",
)
DISPOSITION_CODES = AppendOnlyTable(
    "workflow_dispositions",
    ("workflow_id", "disposition"),
    "workflow_id bigint, disposition string, first_run_id bigint, first_seen_at timestamp",
)
OUTBOX = AppendOnlyTable(
    "webhook_outbox",
    ("run_id", "node_id"),
    "run_id bigint, node_id string, url string, method string, headers string, body string",
    file_format="json",
)


def close_calls(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Finalize each call by building an ordered event log and final tags from its raw events.

    Events are upserted into ``run_event_logs`` and the tagged runs into ``run_closures``. Disposition
    codes that are new to a workflow are inserted into ``workflow_dispositions``.
    """
    warehouse = RecentCallsWarehouse(spark, source, target, since)
    calls = warehouse.spread(views.live_runs)
    logs = warehouse.upsert(
        EVENT_LOGS, lifecycle.event_logs(warehouse.read(EVENTS), calls)
    )
    closed_runs = warehouse.upsert(RUN_CLOSURES, lifecycle.finalize_runs(calls, logs))
    warehouse.insert_absent(
        DISPOSITION_CODES,
        runs.find_first_disposition_uses(
            calls.join(closed_runs, "run_id", "left_semi")
        ),
    )
    return closed_runs


def _store_transcripts(
    warehouse: Warehouse,
    index_table: Table,
    transcripts: DataFrame,
    report_errors: bool = False,
) -> None:
    """Write new or changed ``transcripts`` to files and upsert them into ``index_table``, which run views read."""
    stored = warehouse.read(index_table).where("write_error is null")
    hashed = transcripts.withColumn("transcript_hash", F.sha2("transcript", 256))
    pending = hashed.join(
        stored, ["run_id", "transcript_hash"], "left_anti"
    ).withColumn("content", F.col("transcript"))
    warehouse.upsert(
        index_table, write_text_files(pending, warehouse.target, report_errors)
    )


def export_transcripts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Store what was said in each call as ``transcripts/<run id>.txt``, for customers to download.

    The key is recorded on the run and in ``transcript_index``. A rerun replaces just the files of
    calls that have gained events. Returns all stored transcripts.
    """
    warehouse = RecentCallsWarehouse(spark, source, target, since)
    _store_transcripts(
        warehouse, TRANSCRIPTS, conversations.transcripts(warehouse.read(EVENTS))
    )
    return warehouse.read(TRANSCRIPTS).drop("transcript_hash", "write_error")


def backfill_conversations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Backfill transcripts and metrics for text chats and older calls, which emitted no live events.

    Both are derived from the session or log stored on the run. Transcripts are written as in
    ``export_transcripts``, and metrics go to ``stored_conversation_metrics``. A rerun overwrites changed outputs.
    """
    warehouse = RecentCallsWarehouse(spark, source, target, since)
    summaries = materialize(
        metrics.summarize_stored_events(
            chats.stored_events(warehouse.spread(views.updated_runs))
        )
    )
    _store_transcripts(warehouse, STORED_TRANSCRIPTS, summaries.where("line_count > 0"))
    warehouse.upsert(STORED_METRICS, summaries)
    return summaries


def _enqueue_webhooks(warehouse: Warehouse) -> None:
    requests = contexts.build_webhook_requests(
        warehouse.spread(views.whole_runs),
        warehouse.read(WORKFLOWS),
        warehouse.spread(views.definitions),
    )
    warehouse.insert_absent(OUTBOX, requests)


def webhook_outbox(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Enqueue the post-call webhook requests that customers have configured.

    Requests are written as JSON lines to ``webhook_outbox``, once per run and node, for a separate
    sender to deliver. This job sends nothing itself. Returns the whole outbox.
    """
    warehouse = RecentCallsWarehouse(spark, source, target, since)
    _enqueue_webhooks(warehouse)
    return warehouse.read(OUTBOX)


def _build_completion_summary(
    warehouse: Warehouse, completed_runs: DataFrame
) -> DataFrame:
    """Join ``completed_runs`` with the stored results of each post-call stage."""
    transcripts = (
        warehouse.read(TRANSCRIPTS)
        .where("write_error is null")
        .selectExpr("run_id", "file_key as transcript_key")
    )
    review_counts = (
        warehouse.read(REVIEW_DECISIONS)
        .groupBy("run_id")
        .agg(
            F.count_if(F.isnull("skip_reason")).alias("reviews_due"),
            F.count("skip_reason").alias("reviews_skipped"),
        )
    )
    webhook_counts = (
        warehouse.read(OUTBOX)
        .groupBy("run_id")
        .agg(F.count("*").alias("webhook_count"))
    )
    summary = completed_runs.select("run_id")
    for stage_output in (
        transcripts,
        review_counts,
        webhook_counts,
        billing.cast_amounts_to_double(warehouse.read(RUN_COSTS)),
    ):
        summary = summary.join(stage_output, "run_id", "left")
    count_cols = fill_nulls_with_zero("reviews_due", "reviews_skipped", "webhook_count")
    return summary.select(
        "run_id", "transcript_key", *count_cols, "total_cost_usd", "charge_usd"
    )


def complete_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    model: LanguageModel = DEFAULT_MODEL,
    seed: int = 0,
    since: TimestampLike | None = None,
) -> DataFrame:
    """Run all post-call stages and return one summary row per completed run.

    Transcripts come first. Reviews precede webhooks, whose payloads can reference them, and costs come
    last because they include review token usage. Per-run errors are recorded on the affected run.
    If a whole stage fails, later stages still run and the error is raised at the end. Every stage
    processes only pending work, so the job is safe to rerun. Calls from before ``since``
    that have no cost yet are also settled, so the ledger is always complete.
    """
    warehouse = RecentCallsWarehouse(spark, source, target, since)
    completed_runs = runs.completed(warehouse.read(views.live_runs))
    transcripts = conversations.transcripts(warehouse.read(EVENTS)).join(
        completed_runs, "run_id", "left_semi"
    )
    stages = (
        lambda: _store_transcripts(
            warehouse, TRANSCRIPTS, transcripts, report_errors=True
        ),
        lambda: review(warehouse, model, seed),
        lambda: _enqueue_webhooks(warehouse),
        lambda: billing.settle_and_book(
            Warehouse(spark, source, warehouse.target), since
        ),
    )
    failures = []
    for stage in stages:
        try:
            stage()
        except (PySparkException, Py4JJavaError) as exc:
            failures.append(exc)
    if failures:
        raise ExceptionGroup(
            "Some post-call stages failed; the others are done.", failures
        )
    return _build_completion_summary(warehouse, completed_runs)
