"""Call metrics: turn counts and response times per call, node, agent and version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import jsons, numbers, times
from callweave.functions.columns import fill_null, fill_nulls_with_zero
from callweave.operators import graphs
from callweave.operators.annotations import node_results
from callweave.operators.conversations import (
    speaker,
    transcript_aggregates,
    utterance_text,
)
from callweave.operators.events import (
    BOT_TEXT,
    ERROR,
    FIRST_BYTE,
    LATENCY,
    SPOKEN_ORDER,
    TRANSITION,
    USER_TEXT,
    call_sequences,
    conversation_events,
    is_event_type,
    enrich_events,
    with_turn,
)
from callweave.operators.runs import completed, is_transfer, with_fields
from callweave.operators.scaling import with_computed
from callweave.operators.sequences import Sequences

WHOLE_CALL = "whole_call"
METRICS = (
    "turn_count",
    "avg_latency_seconds",
    "max_latency_seconds",
    "avg_ttfb_seconds",
)
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

_TIMING_FIELDS = ("latency_seconds", "ttfb_seconds")
# A run's stored events come from a single column value, so they fit in one task.
_STORED_RUN_SEQUENCES = Sequences(["run_id"], may_be_long=False)


def _latency() -> Column:
    return F.when(is_event_type(LATENCY), F.col("latency_seconds"))


def _ttfb() -> Column:
    return F.when(is_event_type(FIRST_BYTE), F.col("ttfb_seconds"))


def _is_speech() -> Column:
    return is_event_type(BOT_TEXT, USER_TEXT)


def _with_turn_start_seq(conversation: DataFrame, calls: Sequences) -> DataFrame:
    """Add ``opener``, the ``seq`` of the first speech event in each turn, which is used to count turns."""
    return calls.within("turn").overall(
        conversation, "opener", F.min(F.when(_is_speech(), F.col("seq")))
    )


def _metric_aggregates() -> list[Column]:
    return [
        F.count_if(F.expr("seq = opener")).cast("int").alias("turn_count"),
        numbers.rounded_mean(_latency(), 2).alias("avg_latency_seconds"),
        numbers.round_half_even(F.max(_latency()), 2).alias("max_latency_seconds"),
        numbers.rounded_mean(_ttfb(), 2).alias("avg_ttfb_seconds"),
    ]


def call_metrics(events: DataFrame) -> DataFrame:
    """Compute each call's count of turns with speech, response latency and time to first byte."""
    calls = call_sequences(events)
    conversation = with_turn(
        conversation_events(events, "final", *_TIMING_FIELDS), calls
    )
    return (
        _with_turn_start_seq(conversation, calls)
        .groupBy("run_id")
        .agg(*_metric_aggregates())
    )


def summarize_stored_events(stored_events: DataFrame) -> DataFrame:
    """Build the transcript and metrics for each run in ``chats.stored_events``."""
    transcript_aggs = transcript_aggregates(F.col("time_text"), ["seq"])
    events_by_run = _with_turn_start_seq(stored_events, _STORED_RUN_SEQUENCES).groupBy(
        "run_id", "source"
    )
    return events_by_run.agg(
        F.count("*").alias("event_count"), *transcript_aggs, *_metric_aggregates()
    )


def _aggregate_segments(
    conversation: DataFrame, calls: Sequences, order_by: list[str], *extra_aggs: Column
) -> DataFrame:
    """Group enriched events into segments ordered by ``order_by``, computing their metrics and ``extra_aggs``."""
    return (
        conversation.transform(
            calls.overall, "always_in_a_step", F.bool_and(F.isnotnull("node_id"))
        )
        .transform(calls.overall, "speech_count", F.count_if(_is_speech()))
        .withColumn("splits", F.expr("always_in_a_step and speech_count > 0"))
        .withColumn(
            "node_id", F.when(F.col("splits"), F.col("node_id")).otherwise(WHOLE_CALL)
        )
        .transform(_with_turn_start_seq, calls.within("node_id"))
        .groupBy("run_id", "node_id", "splits")
        .agg(
            F.min(F.struct(*order_by, "node_name")).alias("first"),
            F.count("*").alias("event_count"),
            *_metric_aggregates(),
            *extra_aggs,
        )
        .where("turn_count > 0 or not splits")
        .withColumns(
            {
                "position": F.row_number().over(
                    Window.partitionBy("run_id").orderBy("first")
                )
                - 1,
                "node_name": F.when(F.col("splits"), F.col("first.node_name")),
            }
        )
    )


def node_segments(events: DataFrame) -> DataFrame:
    """Split each call into one segment per node with speech, and compute each segment's metrics.

    Repeat visits to a node are merged. A call with no speech, or with an event outside any node,
    cannot be split and becomes a single ``whole_call`` segment.
    """
    calls = call_sequences(events)
    segments = _aggregate_segments(
        enrich_events(events, calls, *_TIMING_FIELDS), calls, SPOKEN_ORDER
    )
    return segments.select(
        "run_id", "position", "node_id", "node_name", "event_count", *METRICS
    )


def _build_transcribed_segments(
    conversation: DataFrame, calls: Sequences, order_by: list[str]
) -> DataFrame:
    def format_line(line: Column) -> Column:
        elapsed_seconds = fill_null(
            F.bround(times.seconds_between("started", line["at"]), 1).cast("string"),
            "0.0",
        )
        speaker_label = F.when(line["speaker"] == "tool_call", "[tool_call]").otherwise(
            line["speaker"]
        )
        return F.concat(
            F.lit("["),
            elapsed_seconds,
            F.lit("s] "),
            speaker_label,
            F.lit(": "),
            line["text"],
        )

    line = F.struct(
        *order_by,
        F.col("spoken_time").alias("at"),
        speaker().alias("speaker"),
        utterance_text().alias("text"),
    )
    lines = F.sort_array(F.collect_list(F.when(F.isnotnull(speaker()), line))).alias(
        "lines"
    )
    start_time = F.min(F.when(F.isnotnull("ts"), F.struct(*order_by, "ts")))[
        "ts"
    ].alias("started")
    return (
        _aggregate_segments(conversation, calls, order_by, lines, start_time)
        .where(F.size("lines") > 0)
        .withColumn("transcript", F.array_join(F.transform("lines", format_line), "\n"))
        .withColumn(
            "previous_transcript",
            F.lag("transcript").over(Window.partitionBy("run_id").orderBy("position")),
        )
        .select(
            "run_id",
            "position",
            "node_id",
            "node_name",
            *METRICS,
            "transcript",
            "previous_transcript",
        )
    )


def build_segment_transcripts(events: DataFrame) -> DataFrame:
    """Return the ``node_segments`` that contain utterances, each with a timestamped ``transcript``.

    ``previous_transcript`` holds the preceding segment's transcript and is null for a call's first segment.
    """
    calls = call_sequences(events)
    return _build_transcribed_segments(
        enrich_events(events, calls, *_TIMING_FIELDS, "text", "function_name"),
        calls,
        SPOKEN_ORDER,
    )


def build_stored_segment_transcripts(stored_events: DataFrame) -> DataFrame:
    """Build segment transcripts from ``chats.stored_events``. See ``build_segment_transcripts``."""
    return _build_transcribed_segments(stored_events, _STORED_RUN_SEQUENCES, ["seq"])


def node_funnel(
    events: DataFrame, runs: DataFrame, definitions: DataFrame
) -> DataFrame:
    """For each step node of each agent version, count visits and the calls that reached it, ended there or transferred."""
    visits = (
        events.where(is_event_type(TRANSITION) & F.isnotnull("payload.node_id"))
        .groupBy("run_id", "payload.node_id")
        .agg(F.count_distinct("seq").alias("visits"), F.max("seq").alias("last_seq"))
    )
    last_seq = F.when(F.col("node_id") != "", F.col("last_seq"))
    calls = with_fields(runs, "disposition").select(
        "run_id", "definition_id", is_transfer().alias("transferred")
    )
    node_stats = (
        visits.withColumn(
            "ended", last_seq == F.max(last_seq).over(Window.partitionBy("run_id"))
        )
        .join(calls, "run_id")
        .groupBy("definition_id", "node_id")
        .agg(
            F.sum("visits").alias("visit_count"),
            F.count("*").alias("runs_reached"),
            F.count_if("ended").alias("runs_ended"),
            F.count_if("transferred").alias("runs_transferred"),
        )
    )
    step_nodes = graphs.nodes(definitions, *graphs.STEP_TYPES).select(
        "definition_id", "node_id", jsons.string("data", "name").alias("node_name")
    )
    return step_nodes.join(node_stats, ["definition_id", "node_id"], "left").select(
        *step_nodes.columns, *fill_nulls_with_zero(*node_stats.columns[2:])
    )


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute each agent's approximate median and tail response times using mergeable quantile sketches."""
    samples = (
        events.where(is_event_type(LATENCY, FIRST_BYTE))
        .select(
            "run_id",
            "seq",
            "workflow_id",
            "event_type",
            "payload.latency_seconds",
            "payload.ttfb_seconds",
        )
        .select(
            "run_id",
            "seq",
            "workflow_id",
            F.when(is_event_type(LATENCY), "latency").otherwise("ttfb").alias("metric"),
            F.coalesce(_latency(), _ttfb()).alias("seconds"),
        )
    )
    quantiles = F.percentile_approx(
        "seconds", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        samples.where("seconds is not null")
        .distinct()
        .groupBy("workflow_id", "metric")
        .agg(
            F.count("*").alias("sample_count"),
            F.max("seconds").alias("max_seconds"),
            *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def version_scorecard(
    runs: DataFrame, definitions: DataFrame, events: DataFrame
) -> DataFrame:
    """Summarize completed calls per agent version: transfer rate, duration, latency, errors and review score."""
    run_stats = (
        events.where(is_event_type(LATENCY, ERROR))
        .select("run_id", "seq", "event_type", "payload.latency_seconds")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.sum(_latency()).alias("latency_sum"),
            F.count(_latency()).alias("latencies"),
            F.bool_or(is_event_type(ERROR)).alias("erred"),
        )
    )
    scores = F.array_compact(
        F.transform(
            node_results("annotations"),
            lambda entry: jsons.number(entry["result"], "score"),
        )
    )
    scored_runs = with_computed(
        with_fields(completed(runs), "disposition", "usage_seconds"), scores=scores
    ).select(
        "run_id",
        "definition_id",
        "usage_seconds",
        is_transfer().alias("transferred"),
        F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score).alias(
            "score_sum"
        ),
        F.size("scores").alias("scores"),
    )
    scorecards = (
        scored_runs.join(run_stats, "run_id", "left")
        .groupBy("definition_id")
        .agg(
            F.count("*").alias("run_count"),
            (F.count_if("transferred") / F.count("*")).alias("transfer_rate"),
            F.avg("usage_seconds").alias("mean_seconds"),
            F.try_divide(F.sum("latency_sum"), F.sum("latencies")).alias(
                "mean_latency_seconds"
            ),
            F.count_if("erred").alias("error_runs"),
            F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
        )
    )
    return definitions.select("definition_id", "workflow_id", "version_number").join(
        scorecards, "definition_id"
    )
