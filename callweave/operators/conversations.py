"""Build utterances, transcripts, tool calls, timelines and LLM histories from call events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import jsons, numbers, strings, times
from callweave.functions.columns import concat_in_order, literal_map, fill_null
from callweave.operators.events import (
    BOT_TEXT,
    ERROR,
    FIRST_BYTE,
    SPOKEN_ORDER,
    TOOL_END,
    TOOL_START,
    TRANSITION,
    USER_TEXT,
    call_sequences,
    conversation_events,
    is_event_type,
    is_final_user_text,
    enrich_events,
    with_turn,
)
from callweave.operators.scaling import with_computed
from callweave.operators.sequences import Sequences

TIMELINE_KINDS = {
    USER_TEXT: "user",
    BOT_TEXT: "assistant",
    TOOL_START: "tool_call",
    TOOL_END: "tool_call",
    TRANSITION: "node",
    ERROR: "error",
}
# The fixed result of a node transition, which carries no useful information for a model.
TRANSITION_RESULT = '{"status": "done"}'
MAX_RESULT_CHARACTERS = 2000


def speaker() -> Column:
    """Return an event's speaker: ``assistant``, ``user``, ``tool_call``, or null for other events."""
    return (
        F.when(is_event_type(BOT_TEXT), "assistant")
        .when(is_final_user_text(), "user")
        .when(is_event_type(TOOL_START), "tool_call")
    )


def utterance_text() -> Column:
    """Return the text of an event with a ``speaker``, or the tool name for a tool call."""
    tool_name = strings.first_non_empty("function_name", default="unknown")
    return F.when(is_event_type(TOOL_START), tool_name).otherwise(
        strings.null_to_empty("text")
    )


def extract_utterances(events: DataFrame) -> DataFrame:
    """Return each utterance with its speaker, turn, node and offset in seconds from the call start."""
    calls = call_sequences(events)
    return (
        enrich_events(events, calls, "text", "function_name")
        .transform(calls.overall, "started", F.min_by("ts", F.struct(*SPOKEN_ORDER)))
        .select(
            "run_id",
            "seq",
            speaker().alias("speaker"),
            utterance_text().alias("text"),
            "turn",
            strings.null_to_empty("node_name").alias("node_name"),
            numbers.round_half_even(
                times.seconds_between("started", "spoken_time"), 2
            ).alias("offset_seconds"),
        )
        .where("speaker is not null")
    )


def transcript_aggregates(formatted_time: Column, order_by: list[str]) -> list[Column]:
    """Return the per-run aggregate expressions for ``file_key``, ``line_count`` and ``transcript``.

    ``file_key`` and ``transcript`` are null if the run has no transcript lines.
    """
    time_prefix = strings.null_to_empty(
        F.concat(F.lit("["), formatted_time, F.lit("] "))
    )
    formatted_line = F.concat(
        time_prefix, speaker(), F.lit(": "), strings.null_to_empty("text"), F.lit("\n")
    )
    line = F.when(speaker() != "tool_call", formatted_line)
    line_count = F.count_if(speaker() != "tool_call")
    return [
        F.when(line_count > 0, F.format_string("transcripts/%d.txt", "run_id")).alias(
            "file_key"
        ),
        line_count.alias("line_count"),
        F.when(line_count > 0, concat_in_order(line, order_by, "")).alias("transcript"),
    ]


def transcripts(events: DataFrame) -> DataFrame:
    """Build each call's ``file_key`` and full transcript, with one timestamped line per utterance."""
    return (
        conversation_events(events, "text", "final", types=[BOT_TEXT, USER_TEXT])
        .where(F.isnotnull(speaker()))
        .groupBy("run_id")
        .agg(*transcript_aggregates(times.to_iso("spoken_time"), SPOKEN_ORDER))
    )


def _with_call_seq(conversation: DataFrame, calls: Sequences) -> DataFrame:
    """Add ``call_seq``, which for a tool event is the ``seq`` of the first event of its tool call.

    An end event matches the latest preceding start with the same ID. Unmatched events use their own ``seq``.
    """
    start_seq = F.when(
        is_event_type(TOOL_START) & (F.col("call_key") != ""), F.col("seq")
    )
    return (
        conversation.withColumn("call_key", strings.null_to_empty("tool_call_id"))
        .transform(calls.within("call_key").latest, "call_seq", start_seq, SPOKEN_ORDER)
        .withColumn("call_seq", F.coalesce("call_seq", "seq"))
    )


def _tool_name() -> Column:
    return strings.first_non_empty("function_name", default="tool")


def _tool_status() -> Column:
    return F.when(F.bool_or(is_event_type(TOOL_END)), "completed").otherwise("running")


def _pair_tool_events(events: DataFrame, *fields: str) -> DataFrame:
    """Return one row per tool call, with its ``opening`` event's payload ``fields`` and its last ``end`` event."""
    opening_event = F.struct(
        _tool_name().alias("function_name"), "workflow_id", "event_type", "ts", *fields
    )
    return (
        conversation_events(
            events,
            "tool_call_id",
            "function_name",
            "result",
            *fields,
            types=[TOOL_START, TOOL_END],
        )
        .transform(_with_call_seq, call_sequences(events))
        .groupBy("run_id", "call_key", "call_seq", "tool_call_id")
        .agg(
            F.max(F.when(F.col("seq") == F.col("call_seq"), opening_event)).alias(
                "opening"
            ),
            _tool_status().alias("status"),
            F.max(
                F.when(is_event_type(TOOL_END), F.struct(*SPOKEN_ORDER, "result", "ts"))
            ).alias("end"),
        )
    )


def extract_tool_calls(events: DataFrame) -> DataFrame:
    """Return one row per tool call, with the start event's arguments and the last end event's result."""
    return _pair_tool_events(events, "arguments").selectExpr(
        "run_id",
        "call_seq as seq",
        "tool_call_id",
        "opening.function_name",
        "status",
        f"if(opening.event_type = '{TOOL_START}', opening.arguments, null) as arguments",
        "end.seq as end_seq",
        "end.result",
    )


def tool_scorecard(events: DataFrame) -> DataFrame:
    """Aggregate call, run, unfinished and error counts and duration statistics per workflow and tool."""
    duration = F.when(
        F.col("opening.event_type") == TOOL_START,
        times.seconds_between("opening.ts", "end.ts"),
    )
    is_error = jsons.string(jsons.parse("end.result"), "status") == "error"
    return (
        _pair_tool_events(events)
        .groupBy("opening.workflow_id", "opening.function_name")
        .agg(
            F.count("*").alias("call_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.count_if(F.isnull("end")).alias("unfinished_count"),
            F.count_if(is_error).alias("error_count"),
            F.count(duration).alias("timed_count"),
            F.try_divide(F.sum(duration).cast("double"), F.count(duration)).alias(
                "mean_seconds"
            ),
            F.max(duration).cast("double").alias("max_seconds"),
        )
    )


def _with_timeline_item(conversation: DataFrame, calls: Sequences) -> DataFrame:
    """Add the ``kind`` of each event's timeline item and ``item_seq``, the ``seq`` of that item's first event."""
    # Only first-byte metrics can occur between two bot text fragments without splitting the utterance.
    is_relevant = ~is_event_type(FIRST_BYTE)
    turn_and_type = F.struct("turn", "event_type")
    is_continuation = is_event_type(BOT_TEXT) & fill_null(
        F.col("previous") == turn_and_type, False
    )
    return (
        _with_call_seq(conversation, calls)
        .transform(
            calls.latest,
            "previous",
            F.when(is_relevant, turn_and_type),
            SPOKEN_ORDER,
            before=True,
        )
        .transform(
            calls.latest,
            "stretch_seq",
            F.when(is_relevant & ~is_continuation, F.col("seq")),
            SPOKEN_ORDER,
        )
        .withColumn(
            "item_seq",
            F.when(is_event_type(TOOL_START, TOOL_END), F.col("call_seq")).otherwise(
                F.col("stretch_seq")
            ),
        )
        .withColumn("kind", literal_map(TIMELINE_KINDS)[F.col("event_type")])
    )


def _with_reasoning_ms(conversation: DataFrame, calls: Sequences) -> DataFrame:
    """Add the time to first byte (TTFB), if any, as ``reasoning_ms`` on each assistant or tool item's first event."""
    # Forward-fill each measurement until an item consumes it and resets it to a struct with null seconds.
    consumes_ttfb = F.expr("seq = item_seq and kind in ('assistant', 'tool_call')")
    ttfb_seconds = F.when(is_event_type(FIRST_BYTE), F.col("ttfb_seconds"))
    ttfb_update = F.when(
        consumes_ttfb | F.isnotnull(ttfb_seconds),
        F.struct(ttfb_seconds.alias("seconds")),
    )
    forward_filled = calls.latest(
        conversation, "pending", ttfb_update, SPOKEN_ORDER, before=True
    )
    return forward_filled.withColumn(
        "reasoning_ms", F.when(consumes_ttfb, F.col("pending.seconds") * 1000)
    )


def build_timeline(events: DataFrame) -> DataFrame:
    """Build each call's timeline of utterances, tool calls, node transitions and errors.

    Consecutive bot text fragments are merged. ``reasoning_ms`` is the latest time to first
    byte measured for an assistant or tool item.
    """
    fields = (
        "final",
        "text",
        "function_name",
        "tool_call_id",
        "node_name",
        "error",
        "ttfb_seconds",
    )
    calls = call_sequences(events)
    kind = F.col("kind")
    text = (
        F.when(kind == "tool_call", F.when(F.expr("seq = item_seq"), _tool_name()))
        .when(kind == "node", strings.null_to_empty("node_name"))
        .when(kind == "error", strings.null_to_empty("error"))
        .otherwise(strings.null_to_empty("text"))
    )
    items = (
        with_turn(conversation_events(events, *fields), calls)
        .transform(_with_timeline_item, calls)
        .transform(_with_reasoning_ms, calls)
        .where("kind is not null")
        .groupBy("run_id", "item_seq", "kind")
        .agg(
            F.min("spoken_time").alias("spoken_time"),
            concat_in_order(text, SPOKEN_ORDER, " ").alias("text"),
            F.when(kind == "tool_call", _tool_status()).alias("status"),
            F.max("reasoning_ms").alias("reasoning_ms"),
        )
        .withColumnRenamed("item_seq", "seq")
    )
    return calls.number(items, "position", SPOKEN_ORDER).select(
        "run_id", "position", "seq", "kind", "text", "status", "reasoning_ms"
    )


def _unwrap_tool_result() -> Column:
    """Strip the transport envelope from a ``parsed`` tool result, or return ``result`` if it is not a JSON object."""
    data = jsons.get("parsed", "data")
    payload_fields = F.map_filter(
        jsons.members("parsed"), lambda key, _: ~key.isin("status", "status_code")
    )
    payload_json = jsons.dump(F.coalesce(data, F.to_variant_object(payload_fields)))
    return F.when(jsons.is_object("parsed"), payload_json).otherwise(F.col("result"))


def build_histories(events: DataFrame) -> DataFrame:
    """Format each call's utterances and tool results as model input for variable extraction."""
    fields = ("final", "text", "function_name", "tool_call_id", "result")
    is_named_start = (
        is_event_type(TOOL_START)
        & (F.col("tool_call_id") != "")
        & (F.col("function_name") != "")
    )
    last_start = F.max(F.when(is_named_start, F.struct(*SPOKEN_ORDER, "function_name")))
    tool_name = fill_null(
        last_start.over(Window.partitionBy("run_id", "tool_call_id"))["function_name"],
        "unknown",
    )

    result = F.col("result")
    filtered_result = F.when(
        is_event_type(TOOL_END) & (strings.trim(result) != TRANSITION_RESULT), result
    )
    truncated_result = F.when(
        F.length(result) > MAX_RESULT_CHARACTERS,
        F.concat(F.left(result, F.lit(MAX_RESULT_CHARACTERS)), F.lit("...(truncated)")),
    ).otherwise(result)
    entry = F.when(
        is_event_type(TOOL_END),
        F.concat(F.lit("[Tool Response: "), "tool", F.lit("]\n"), truncated_result),
    ).when(
        ~is_event_type(TOOL_START) & (F.col("text") != ""),
        F.concat(speaker(), F.lit(": "), "text"),
    )
    return (
        conversation_events(
            events, *fields, types=[BOT_TEXT, USER_TEXT, TOOL_START, TOOL_END]
        )
        .withColumn("result", filtered_result)
        .transform(with_computed, parsed=jsons.parse_verbatim(result))
        .withColumn("result", _unwrap_tool_result())
        .drop("parsed")
        # Repartition so that the window and the aggregation share a single shuffle.
        .repartition("run_id")
        .withColumn("tool", tool_name)
        .groupBy("run_id")
        .agg(concat_in_order(entry, SPOKEN_ORDER, "\n").alias("history"))
        .where("history != ''")
    )
