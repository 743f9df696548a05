"""Define the event types of the raw call stream and enrich events with their turn and node.

Events can be duplicated, late or out of order. Deduplication uses an aggregation, so duplicates are
also removed map-side within each input task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons
from callweave.functions.columns import fill_null
from callweave.operators.scaling import with_computed
from callweave.operators.sequences import Sequences

CONVERSATION_PREFIX = "rtf-"
BOT_TEXT = "rtf-bot-text"
USER_TEXT = "rtf-user-transcription"
TRANSITION = "rtf-node-transition"
TOOL_START = "rtf-function-call-start"
TOOL_END = "rtf-function-call-end"
FIRST_BYTE = "rtf-ttfb-metric"
LATENCY = "rtf-latency-measured"
ERROR = "rtf-pipeline-error"

SPOKEN_ORDER = ["spoken_time", "seq"]
MAX_EVENTS_PER_TASK = 1_000_000


def is_event_type(*event_types: str) -> Column:
    """Return whether an event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def is_final_user_text() -> Column:
    """Return whether an event is a final user transcription. Requires the ``final`` column."""
    return is_event_type(USER_TEXT) & fill_null("final", False)


def call_sequences(events: DataFrame) -> Sequences:
    """Return ``Sequences`` keyed by run, checking whether any run may be too large for one task.

    A typical call has a few hundred events, but a faulty client can emit an unbounded number. The range
    of ``seq`` bounds a run's distinct event count, so the per-run check is needed only if that range is wide.
    """
    event_count_bound = F.least(
        F.count("*"), F.max("seq").cast("bigint") - F.min("seq") + 1
    ).alias("most_events")

    def may_exceed_limit(*keys: str) -> bool:
        return (
            not events.groupBy(*keys)
            .agg(event_count_bound)
            .where(F.col("most_events") > MAX_EVENTS_PER_TASK)
            .isEmpty()
        )

    return Sequences(
        ["run_id"], may_be_long=may_exceed_limit() and may_exceed_limit("run_id")
    )


def conversation_events(
    events: DataFrame, *fields: str, types: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated conversation events, or events of the given ``types``, with the payload ``fields``.

    ``spoken_time`` is when the speech occurred, which can be well before the event was emitted.
    """
    type_filter = (
        is_event_type(*types)
        if types
        else F.col("event_type").startswith(CONVERSATION_PREFIX)
    )
    spoken_time = F.coalesce("payload.spoken_at", "ts").alias("spoken_time")
    columns = [
        "run_id",
        "seq",
        "workflow_id",
        "event_type",
        "ts",
        spoken_time,
        *(f"payload.{name}" for name in fields),
    ]
    return events.where(type_filter).select(columns).distinct()


def with_turn(conversation: DataFrame, calls: Sequences) -> DataFrame:
    """Add ``turn``, the running count of final user transcriptions up to and including each event."""
    return calls.count(conversation, "turn", is_final_user_text(), ["seq"]).withColumn(
        "turn", F.col("turn").cast("int")
    )


def enrich_events(events: DataFrame, calls: Sequences, *fields: str) -> DataFrame:
    """Return conversation events with their turn and the ``node_id`` and ``node_name`` of the active node."""
    conversation = with_turn(
        conversation_events(events, "final", "node_id", "node_name", *fields), calls
    )
    entered_node = F.when(
        is_event_type(TRANSITION) & (F.col("node_id") != ""),
        F.struct("node_id", "node_name"),
    )
    return (
        calls.latest(conversation, "node", entered_node, ["seq"])
        .withColumns(
            {"node_id": F.col("node.node_id"), "node_name": F.col("node.node_name")}
        )
        .drop("node")
    )


def with_spoken_position(events: DataFrame) -> DataFrame:
    """Apply ``enrich_events`` and add each event's zero-based ``position`` in spoken order."""
    calls = call_sequences(events)
    return calls.number(enrich_events(events, calls), "position", SPOKEN_ORDER)


def extract_log_entries(runs: DataFrame) -> DataFrame:
    """Explode the event and carrier callback arrays in legacy run logs into rows."""

    def extract_entries(kind: str, key: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), jsons.elements("log", key).alias("entries")
        )

    is_event = F.col("kind") == "event"
    entries_by_kind = F.array(
        extract_entries("event", "realtime_feedback_events"),
        extract_entries("callback", "telephony_status_callbacks"),
    )
    return (
        with_computed(runs.where("logs != '{}'"), log=jsons.parse("logs"))
        .select("run_id", F.inline(entries_by_kind))
        .select("run_id", "kind", F.posexplode("entries").alias("position", "entry"))
        .where(jsons.is_object("entry"))
        .select(
            "run_id",
            "kind",
            "position",
            F.when(is_event, jsons.string("entry", "type"))
            .otherwise(jsons.string("entry", "status"))
            .alias("label"),
            jsons.timestamp("entry", "timestamp").alias("ts"),
            F.when(is_event, jsons.integer("entry", "turn")).alias("turn"),
            F.when(is_event, jsons.string("entry", "node_id")).alias("node_id"),
            F.when(is_event, jsons.string("entry", "payload.text")).alias("text"),
            F.when(~is_event, jsons.string("entry", "call_id")).alias("call_id"),
            F.when(~is_event, jsons.number("entry", "duration")).alias(
                "duration_seconds"
            ),
        )
    )
