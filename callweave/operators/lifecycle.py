"""Updates to run records during and after a call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, strings
from callweave.operators.carriers import is_closing
from callweave.operators.events import (
    SPOKEN_ORDER,
    call_sequences,
    is_final_user_text,
    enrich_events,
)
from callweave.operators.runs import raw_outcome, with_fields
from callweave.operators.scaling import with_computed

# Update semantics per field: a non-empty value either replaces the field or is merged by top-level key.
REPLACED_TEXTS = ("state", "recording_url")
REPLACED_OBJECTS = ("cost_info", "usage_info", "initial_context")
REPLACED_FIELDS = (*REPLACED_TEXTS, *REPLACED_OBJECTS)
MERGED_OBJECTS = ("gathered_context", "annotations", "logs")

# Payload fields retained in the stored event log, in addition to the enrichment columns.
LOGGED_FIELDS = (
    "text",
    "function_name",
    "tool_call_id",
    "arguments",
    "result",
    "ttfb_seconds",
    "latency_seconds",
    "model",
    "error",
    "fatal",
)


def event_logs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per enriched event of each known run, with its ``position`` in spoken order."""
    calls = call_sequences(events)
    numbered_events = calls.number(
        enrich_events(events, calls, *LOGGED_FIELDS), "position", SPOKEN_ORDER
    )
    return numbered_events.join(runs, "run_id", "left_semi")


def finalize_runs(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return runs that have ``event_logs``, with their ``event_count``, ``has_user_speech`` and final ``call_tags``.

    The final tags are the union of the stored tags, the raw outcome, ``user_speech`` and the values of ``tag_*`` keys.
    """
    run_stats = logs.groupBy("run_id").agg(
        F.count("*").alias("event_count"),
        F.bool_or(is_final_user_text() & (strings.null_to_empty("text") != "")).alias(
            "has_user_speech"
        ),
    )
    tag_members = F.map_filter(
        jsons.members(jsons.parse("gathered_context")),
        lambda key, _: key.startswith("tag_"),
    )
    context_tags = F.sort_array(
        F.map_entries(
            F.transform_values(tag_members, lambda _, value: jsons.string(value))
        )
    )["value"]
    derived_tags = F.concat(
        F.array(raw_outcome(), F.when(F.col("has_user_speech"), "user_speech")),
        context_tags,
    )
    return with_fields(
        runs.join(run_stats, "run_id"), "call_tags", "call_disposition", "end_reason"
    ).withColumn(
        "call_tags",
        F.array_union("call_tags", F.filter(derived_tags, lambda tag: tag != "")),
    )


def carrier_states(callbacks: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``callbacks`` into one carrier state per run, regardless of arrival order.

    The earliest terminal callback closes the run. Every terminal status except ``completed`` adds a tag.
    """
    status_tags = F.collect_set(
        F.when(
            is_closing() & (F.col("status") != "completed"),
            F.concat(F.lit("telephony_"), "status"),
        )
    )
    tags = F.when(
        F.size("endings") > 0, F.array_append("endings", "not_connected")
    ).otherwise(F.col("endings"))
    return (
        callbacks.groupBy("run_id")
        .agg(
            F.count("*").alias("callback_count"),
            F.min(F.when(is_closing(), F.struct("ts", "webhook_id", "status"))).alias(
                "closing"
            ),
            status_tags.alias("endings"),
        )
        .select(
            "run_id",
            "callback_count",
            F.isnotnull("closing").alias("is_closed"),
            F.col("closing.ts").alias("closed_at"),
            F.col("closing.status").alias("closing_status"),
            F.sort_array(tags).alias("added_tags"),
        )
    )


def with_previous_hashes(updates: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``was``, the hashes of the run's replaceable fields when the update arrives, or null for unknown runs."""
    return updates.join(
        runs.select("run_id", F.array(*map(F.xxhash64, REPLACED_FIELDS)).alias("was")),
        "run_id",
        "left",
    )


def _explode_assignments(updates: DataFrame) -> DataFrame:
    """Explode each update into one row per assigned ``field``, or per ``key`` for merged fields."""

    def build_assignment(field: str, key: Column, value: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field"), key.alias("key"), value.alias("value")
        )

    def build_replacement(field: str, is_provided: Column) -> Column:
        return F.when(
            is_provided, build_assignment(field, F.lit(""), F.col(f"verbatim.{field}"))
        )

    def build_key_assignments(field: str) -> Column:
        entries = F.map_entries(jsons.members(f"verbatim.{field}"))
        return F.transform(
            entries, lambda entry: build_assignment(field, entry["key"], entry["value"])
        )

    replacements = F.array(
        build_assignment("update_count", F.lit(""), F.lit(None).cast("variant")),
        build_replacement("is_completed", jsons.boolean("typed.is_completed")),
        *(
            build_replacement(field, jsons.string(f"typed.{field}") != "")
            for field in REPLACED_TEXTS
        ),
        *(
            build_replacement(field, F.size(jsons.keys(f"verbatim.{field}")) > 0)
            for field in REPLACED_OBJECTS
        ),
    )
    scalar_fields = ("is_completed", *REPLACED_TEXTS)
    return with_computed(
        updates,
        typed=jsons.parse("body", jsons.build_object_schema(*scalar_fields)),
        verbatim=jsons.parse_verbatim(
            "body",
            jsons.build_object_schema(
                *scalar_fields, *REPLACED_OBJECTS, *MERGED_OBJECTS
            ),
        ),
    ).select(
        "run_id",
        "seq",
        "was",
        F.inline(
            F.concat(
                F.array_compact(replacements),
                *map(build_key_assignments, MERGED_OBJECTS),
            )
        ),
    )


def last_values(updates: DataFrame) -> DataFrame:
    """Return the latest value by ``seq`` for each run, ``field`` and ``key`` in deduplicated ``updates``.

    For merged fields, ``value`` is a JSON member. Replaced fields also carry ``was``, the field's hash when the
    latest update arrived, so a stale update cannot overwrite a value from a newer export of the run.
    Each row is a separate aggregate, which keeps streaming state entries small for calls of any length.
    """
    json_member = F.regexp_replace(
        jsons.dump_members(F.create_map("key", "value")), r"\A\{|\}\z", ""
    )
    value = F.when(F.col("field").isin(*MERGED_OBJECTS), json_member).otherwise(
        jsons.as_text("value")
    )
    previous_hash = F.get(
        "was",
        F.array_position(F.lit(list(REPLACED_FIELDS)), F.col("field")).cast("int") - 1,
    )
    return (
        _explode_assignments(updates)
        .withColumns({"value": value, "was": previous_hash})
        .groupBy("run_id", "field", "key")
        .agg(
            F.max(F.struct("seq", "value", "was")).alias("last"),
            F.count("*").alias("update_count"),
        )
        .select("run_id", "field", "key", "last.value", "last.was", "update_count")
    )


def pivot_updates(latest_values: DataFrame) -> DataFrame:
    """Pivot the output of ``last_values`` to one row per run. Fields that no update sets are null."""

    def get_field_value(field: str, col_name: str = "value") -> Column:
        return F.when(F.col("field") == field, F.col(col_name))

    return latest_values.groupBy("run_id").agg(
        F.max(get_field_value("update_count", "update_count")).alias("update_count"),
        F.bool_or(F.col("field") == "is_completed").alias("completes"),
        *(F.max(get_field_value(name)).alias(name) for name in REPLACED_FIELDS),
        *(
            F.max(get_field_value(name, "was")).alias(f"was_{name}")
            for name in REPLACED_FIELDS
        ),
        *(
            F.concat(
                F.lit("{"), F.listagg(get_field_value(name), ","), F.lit("}")
            ).alias(name)
            for name in MERGED_OBJECTS
        ),
    )
