"""Convert text chat sessions and legacy call logs to the conversation event schema used by live calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import jsons, strings
from callweave.functions.columns import literal_map, fill_null
from callweave.operators.events import (
    BOT_TEXT,
    ERROR,
    TOOL_END,
    TOOL_START,
    TRANSITION,
    USER_TEXT,
    is_event_type,
)
from callweave.operators.scaling import with_computed

# Chat event type -> (conversation event type, payload key holding its detail).
CHAT_EVENTS = {
    "node_transition": (TRANSITION, "node_id"),
    "tool_call_started": (TOOL_START, "function_name"),
    "tool_call_result": (TOOL_END, "function_name"),
    "execution_error": (ERROR, "message"),
}


def _active_turns(runs: DataFrame) -> DataFrame:
    """Explode each session's turns up to and including its cursor. Later turns were rewound by the user."""
    turn_ids = F.transform("turns", lambda turn: jsons.string(turn, "id"))
    cursor_position = F.nullif(
        F.array_position(turn_ids, jsons.string("session", "cursor_turn_id")), F.lit(0)
    )
    return (
        with_computed(
            runs.where("session_data is not null"), session=jsons.parse("session_data")
        )
        .withColumn("turns", jsons.elements("session", "turns"))
        .select(
            "run_id",
            F.posexplode(
                F.slice("turns", 1, F.coalesce(cursor_position, F.size("turns")))
            ).alias("turn", "body"),
        )
    )


def _build_item(source: Column, event_type: Column, detail: Column) -> Column:
    ts = F.coalesce(
        jsons.timestamp(source, "created_at"), jsons.timestamp("body", "created_at")
    )
    raw_ts = strings.first_non_empty(
        jsons.string(source, "created_at"), jsons.string("body", "created_at")
    )
    return F.struct(
        event_type.alias("event_type"),
        detail.alias("detail"),
        ts.alias("ts"),
        raw_ts.alias("time_text"),
    )


def _event_item(event: Column) -> Column:
    chat_type = jsons.string(event, "type")
    event_type = literal_map({name: spec[0] for name, spec in CHAT_EVENTS.items()})[
        chat_type
    ]
    detail_key = literal_map({name: spec[1] for name, spec in CHAT_EVENTS.items()})[
        chat_type
    ]
    return _build_item(
        event, event_type, jsons.string(jsons.members(event, "payload")[detail_key])
    )


def _message_item(key: str, event_type: str) -> Column:
    text = jsons.string("body", f"{key}.text")
    return _build_item(jsons.get("body", key), F.when(text != "", event_type), text)


def session_events(runs: DataFrame) -> DataFrame:
    """Extract each chat's conversation events, numbered from 0 by timestamp and then emission order.

    A turn emits its events, then the user message, then the assistant message. Every turn re-emits
    its current node, so consecutive transitions to the same node are deduplicated.
    """
    items = F.concat(
        F.transform(jsons.elements("body", "events"), _event_item),
        F.array(
            _message_item("user_message", USER_TEXT),
            _message_item("assistant_message", BOT_TEXT),
        ),
    )
    run_window = Window.partitionBy("run_id")
    target_node = F.when(is_event_type(TRANSITION), F.col("detail"))
    preceding_rows = run_window.orderBy("turn", "place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    position = (
        F.row_number().over(
            run_window.orderBy(F.asc_nulls_first("ts"), "turn", "place")
        )
        - 1
    )
    return (
        _active_turns(runs)
        .select("run_id", "turn", F.posexplode(items).alias("place", "item"))
        .select("run_id", "turn", "place", "item.*")
        .where("event_type is not null")
        .withColumn(
            "repeats",
            fill_null(
                target_node
                == F.last(target_node, ignorenulls=True).over(preceding_rows),
                False,
            ),
        )
        .where("not repeats")
        .select(
            "run_id",
            position.alias("position"),
            "turn",
            "event_type",
            "detail",
            "ts",
            "time_text",
        )
    )


def _logged_events(runs: DataFrame) -> DataFrame:
    """Extract the conversation events from each run's stored log, numbered in log order."""
    ts = jsons.timestamp("entry", "timestamp")
    fields = {
        "event_type": jsons.string("entry", "type"),
        "turn": jsons.integer("entry", "turn", 0),
        "node_id": strings.first_non_empty(jsons.string("entry", "node_id")),
        "node_name": jsons.string("entry", "node_name"),
        "ts": ts,
        "spoken_time": F.coalesce(jsons.timestamp("entry", "payload.timestamp"), ts),
        "time_text": strings.first_non_empty(
            *(jsons.string("entry", key) for key in ("payload.timestamp", "timestamp"))
        ),
        "final": jsons.boolean("entry", "payload.final"),
        **{
            name: jsons.string("entry", f"payload.{name}")
            for name in ("text", "function_name")
        },
        **{
            name: jsons.number("entry", f"payload.{name}")
            for name in ("latency_seconds", "ttfb_seconds")
        },
    }
    entries = F.posexplode(
        jsons.elements(jsons.parse("logs"), "realtime_feedback_events")
    ).alias("seq", "entry")
    log_events = (
        runs.where("logs != '{}'")
        .select("run_id", entries)
        .where(jsons.is_object("entry"))
    )
    return log_events.withColumns({"source": F.lit("log"), **fields}).drop("entry")


def stored_events(runs: DataFrame) -> DataFrame:
    """Return the events stored on each run: its chat events or, if there are none, its log events.

    ``source`` identifies the origin and ``seq`` gives the order. Rows have the fields of enriched live
    events, plus the raw timestamp string.
    """
    chat_events = session_events(runs).selectExpr(
        *("run_id", "'chat' as source", "position as seq", "event_type", "turn"),
        *("ts", "ts as spoken_time", "time_text"),
        *("true as final", "detail as text", "detail as function_name"),
    )
    all_events = _logged_events(runs).unionByName(chat_events, allowMissingColumns=True)
    has_chat = F.bool_or(F.col("source") == "chat").over(Window.partitionBy("run_id"))
    return (
        all_events.withColumn("has_chat", has_chat)
        .where("source = 'chat' or not has_chat")
        .drop("has_chat")
    )
