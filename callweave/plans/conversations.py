"""Jobs that reconstruct conversations from calls and chats and compute their metrics."""

from pyspark.sql import DataFrame, SparkSession

from callweave import views
from callweave.operators import chats, contexts, conversations, events, metrics
from callweave.sources.tables import EVENTS
from callweave.sources.warehouse import Warehouse

__all__ = [
    "call_metrics",
    "chat_session_events",
    "conversation_history",
    "conversation_table",
    "conversation_timeline",
    "enrich_inbound_context",
    "explode_run_logs",
    "latency_percentiles",
    "node_funnel",
    "node_segments",
    "pair_tool_calls",
    "render_greetings",
    "stamp_events",
    "tool_scorecard",
    "version_scorecard",
]


def stamp_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Annotate each call event with its turn, workflow node and position in spoken order.

    The live stream does not record these fields, and most conversation analysis depends on them.
    """
    annotated_events = events.with_spoken_position(
        Warehouse(spark, source, target).read(EVENTS)
    )
    return annotated_events.select(
        "run_id",
        "seq",
        "event_type",
        "turn",
        "node_id",
        "node_name",
        "spoken_time",
        "position",
    )


def explode_run_logs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Explode the logs of runs that predate event streaming, so legacy calls can be analysed like new ones."""
    return events.extract_log_entries(
        Warehouse(spark, source, target).spread(views.updated_runs)
    )


def chat_session_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Convert text chat sessions to call events, excluding turns that the user rewound.

    ``backfill_conversations`` and ``review_stored_conversations`` consume these events.
    """
    return chats.session_events(
        Warehouse(spark, source, target).spread(views.runs)
    ).drop("time_text")


def conversation_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return one row per utterance or tool call, with its speaker, node and seconds since the call started."""
    return conversations.extract_utterances(
        Warehouse(spark, source, target).read(EVENTS)
    )


def conversation_timeline(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a human-readable timeline of each call's utterances, tool calls, node transitions and errors.

    Bot text fragments are merged, and bot items include the model's latency to first output.
    """
    return conversations.build_timeline(Warehouse(spark, source, target).read(EVENTS))


def conversation_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Render each call as a single transcript for use as LLM input.

    Tool results are included, without their response envelopes, because they contain facts that do not
    appear in the spoken dialogue.
    """
    return conversations.build_histories(Warehouse(spark, source, target).read(EVENTS))


def pair_tool_calls(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return one row per tool call with its arguments and result. Tool calls marked ``running`` never returned."""
    return conversations.extract_tool_calls(
        Warehouse(spark, source, target).read(EVENTS)
    )


def tool_scorecard(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report the latency of each of an agent's tools and how often it fails or hangs."""
    return conversations.tool_scorecard(Warehouse(spark, source, target).read(EVENTS))


def call_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute turn counts and response latency for each call."""
    return metrics.call_metrics(Warehouse(spark, source, target).read(EVENTS))


def node_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Segment each call by workflow node, to identify nodes with high latency or long duration."""
    return metrics.node_segments(Warehouse(spark, source, target).read(EVENTS))


def node_funnel(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build each agent version's drop-off funnel: the calls that reached, ended at and were transferred at each node."""
    warehouse = Warehouse(spark, source, target)
    runs = warehouse.read(views.live_runs)
    definitions = warehouse.spread(views.definitions)
    return metrics.node_funnel(warehouse.read(EVENTS), runs, definitions)


def latency_percentiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate each agent's median and tail response latency, which an average would hide.

    The approximate p50, p95 and p99 are observed values with a relative rank error of at most 0.001.
    """
    return metrics.latency_percentiles(Warehouse(spark, source, target).read(EVENTS))


def version_scorecard(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare agent versions, returning one row of metrics per version that has been used.

    The metrics are transfer rate, call duration, latency, calls with errors and review score.
    """
    warehouse = Warehouse(spark, source, target)
    runs = warehouse.spread(views.reviewed_runs)
    definitions = warehouse.read(views.definitions)
    return metrics.version_scorecard(runs, definitions, warehouse.read(EVENTS))


def render_greetings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Render each call's greeting from its agent's template and the contact's variables."""
    warehouse = Warehouse(spark, source, target)
    return contexts.greetings(
        warehouse.spread(views.updated_runs), warehouse.spread(views.definitions)
    )


def enrich_inbound_context(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge caller data from the customer system's response into each inbound call's context, overriding existing values."""
    warehouse = Warehouse(spark, source, target)
    return contexts.enrich_inbound_contexts(
        warehouse.read(views.updated_runs), warehouse.read(EVENTS)
    )
