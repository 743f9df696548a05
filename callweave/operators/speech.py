"""Normalize and compare captured transcription sessions from three providers.

Each provider has its own message format: ``Results`` contains alternatives with words, ``TurnInfo``
contains the full turn once it ends, and ``AddTranscript`` contains individual words and punctuation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import jsons
from callweave.functions.columns import let, fill_null_array
from callweave.operators.scaling import join_skewed_aggregate, with_computed
from callweave.sources.folders import materialize

_WORDS_SCHEMA = "array<struct<word: variant, start: variant, end: variant, confidence: variant, speaker: variant>>"
# Explicit schema for capture files. Event data is the union of the fields in all three formats.
CAPTURE_SCHEMA = f"""struct<
    audio_file: variant, provider: variant, duration: variant, keyterms: variant,
    events: array<struct<timestamp: variant, event_type: variant, data: struct<
        is_final: variant, channel: struct<alternatives: array<struct<transcript: variant, words: {_WORDS_SCHEMA}>>>,
        event: variant, transcript: variant, words: {_WORDS_SCHEMA},
        results: array<struct<type: variant, start_time: variant, end_time: variant,
            alternatives: array<struct<content: variant, confidence: variant, speaker: variant>>>>>>>>"""

_RAW_DATA_SCHEMA = "struct<events: array<struct<data: variant>>>"
_CAPTURE_COLUMNS = ["file_key", "audio_file", "provider", "variant"]


def _parse_capture_json(files: DataFrame, schema: str) -> DataFrame:
    # Some providers use numeric speaker IDs. Quote them so they parse as strings with their original formatting.
    normalized_json = F.regexp_replace(
        "content", rf'("speaker"\s*:\s*)({jsons.NUMBER_LITERAL})', '$1"$2"'
    )
    return with_computed(
        files, capture=jsons.parse(normalized_json, schema)
    ).withColumns(
        {name: jsons.string(f"capture.{name}") for name in ("audio_file", "provider")}
    )


def unreadable(files: DataFrame) -> DataFrame:
    """Return the files that are not valid captures, with the rejection ``reason``."""
    reason = F.when(F.isnull("capture"), "not_a_json_object").otherwise(
        "no_audio_file_or_provider"
    )
    return (
        _parse_capture_json(files, jsons.build_object_schema("audio_file", "provider"))
        .where("audio_file is null or provider is null")
        .select("file_key", reason.alias("reason"))
    )


def parse_captures(files: DataFrame) -> DataFrame:
    """Parse files into one row per valid capture. ``variant`` is a hash that distinguishes sessions by keyterms."""
    keyterms_hash = let(
        F.sort_array(jsons.strings("capture.keyterms")),
        lambda terms: F.when(
            F.size(terms) > 0, F.left(F.sha2(F.array_join(terms, ","), 256), F.lit(8))
        ).otherwise(""),
    )
    fields = {
        "variant": keyterms_hash,
        "duration_seconds": jsons.number("capture.duration"),
        "events": fill_null_array("capture.events"),
    }
    return (
        _parse_capture_json(files, CAPTURE_SCHEMA)
        .dropna(subset=["audio_file", "provider"])
        .withColumns(fields)
        .drop("capture")
    )


def explode_capture_events(captures: DataFrame) -> DataFrame:
    """Explode captures into one row per event, in stored order, with the raw ``data`` as canonical JSON."""
    raw_data = jsons.parse_verbatim("content", _RAW_DATA_SCHEMA)["events"]["data"]
    events_with_json = F.zip_with(
        "events", raw_data, lambda event, raw: event.withField("data", jsons.dump(raw))
    )
    return (
        captures.select(
            *_CAPTURE_COLUMNS, F.posexplode(events_with_json).alias("position", "event")
        )
        .where("event is not null")
        .select(
            "file_key",
            "position",
            *_CAPTURE_COLUMNS[1:],
            jsons.number("event.timestamp").alias("offset_seconds"),
            jsons.string("event.event_type").alias("event_type"),
            "event.data",
        )
    )


def _select_by_format(
    event: Column, results: Column, end_of_turn: Column, add_transcript: Column
) -> Column:
    """Select the array matching the event's message format, or an empty array for any other event."""
    event_type = jsons.string(event["event_type"])
    return fill_null_array(
        F.when(event_type == "Results", results)
        .when(
            (event_type == "TurnInfo")
            & (jsons.string(event["data"]["event"]) == "EndOfTurn"),
            end_of_turn,
        )
        .when(event_type == "AddTranscript", add_transcript)
    )


def _first_alternative(parent: Column) -> Column:
    return F.get(F.array_compact(parent["alternatives"]), 0)


def _add_transcript_results(event: Column, *result_types: str) -> Column:
    """Return the results of an ``AddTranscript`` event that match ``result_types`` and have an alternative."""
    return F.filter(
        event["data"]["results"],
        lambda result: jsons.string(result["type"]).isin(*result_types)
        & F.isnotnull(_first_alternative(result)),
    )


def _word_struct(
    text: Column, start: Column, end: Column, confidence: Column, speaker: Column
) -> Column:
    return F.struct(
        jsons.string(text, default="").alias("word"),
        jsons.number(start, default=0.0).alias("start_seconds"),
        jsons.number(end, default=0.0).alias("end_seconds"),
        jsons.number(confidence, default=0.0).alias("confidence"),
        jsons.string(speaker).alias("speaker"),
    )


def _extract_event_words(event: Column) -> Column:
    def parse_word(word: Column) -> Column:
        return _word_struct(
            *(word[key] for key in ("word", "start", "end", "confidence", "speaker"))
        )

    def parse_word_without_speaker(word: Column) -> Column:
        return parse_word(word).withField("speaker", F.lit(None).cast("string"))

    def parse_add_transcript_word(result: Column) -> Column:
        best = _first_alternative(result)
        return _word_struct(
            best["content"],
            result["start_time"],
            result["end_time"],
            best["confidence"],
            best["speaker"],
        )

    return _select_by_format(
        event,
        F.transform(
            F.array_compact(_first_alternative(event["data"]["channel"])["words"]),
            parse_word,
        ),
        F.transform(
            F.array_compact(event["data"]["words"]), parse_word_without_speaker
        ),
        F.transform(_add_transcript_results(event, "word"), parse_add_transcript_word),
    )


def _extract_capture_words() -> Column:
    return F.flatten(F.transform("events", _extract_event_words))


def words(captures: DataFrame) -> DataFrame:
    """Explode captures into one row per word, with a 0-based position in the order sent."""
    exploded_df = captures.select(
        "file_key", F.posexplode(_extract_capture_words()).alias("position", "item")
    )
    return exploded_df.select("file_key", "position", "item.*")


def speaker_segments(words_df: DataFrame) -> DataFrame:
    """Group each capture's consecutive words from the same speaker into segments."""
    capture_window = Window.partitionBy("file_key").orderBy("position")
    speaker_changed = (F.col("position") > 0) & ~F.col("speaker").eqNullSafe(
        F.lag("speaker").over(capture_window)
    )
    return (
        words_df.withColumn("changes", speaker_changed)
        .withColumn("segment", F.count_if("changes").over(capture_window).cast("int"))
        .groupBy("file_key", "segment", "speaker")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("position", "word", "start_seconds", "end_seconds")
                )
            ).alias("words")
        )
        .select(
            "file_key",
            F.col("segment").alias("position"),
            "speaker",
            F.array_join("words.word", " ").alias("text"),
            F.size("words").alias("word_count"),
            F.element_at("words.start_seconds", 1).alias("start_seconds"),
            F.element_at("words.end_seconds", -1).alias("end_seconds"),
        )
    )


def _extract_text_fragments(event: Column) -> Column:
    """Extract an event's finalized text fragments. ``is_spaced`` marks a leading space on all but punctuation."""

    def build_fragment(text: Column, is_spaced: Column) -> Column:
        return F.struct(jsons.string(text).alias("text"), is_spaced.alias("is_spaced"))

    data = event["data"]
    final_transcript = F.when(
        jsons.boolean(data["is_final"]),
        _first_alternative(data["channel"])["transcript"],
    )
    return _select_by_format(
        event,
        F.array(build_fragment(final_transcript, F.lit(True))),
        F.array(build_fragment(data["transcript"], F.lit(True))),
        F.transform(
            _add_transcript_results(event, "word", "punctuation"),
            lambda result: build_fragment(
                _first_alternative(result)["content"],
                jsons.string(result["type"]) == "word",
            ),
        ),
    )


def _join_text_fragments(fragments: Column) -> Column:
    """Concatenate non-empty ``fragments``, dropping any punctuation before the first word."""
    first_word_pos = F.array_position(fragments["is_spaced"], True).cast("int")
    texts = F.transform(
        fragments,
        lambda x: F.concat(F.when(x["is_spaced"], " ").otherwise(""), x["text"]),
    )
    transcript = F.array_join(F.slice(texts, first_word_pos, F.size(fragments)), "")
    return F.when(first_word_pos > 0, F.substr(transcript, F.lit(2))).otherwise("")


def compare_captures(captures: DataFrame) -> DataFrame:
    """Return each capture's transcript and word and speaker counts, flagging speaker count mismatches per audio file."""
    fragments = F.filter(
        F.flatten(F.transform("events", _extract_text_fragments)),
        lambda x: x["text"] != "",
    )
    speakers = F.filter(
        F.array_distinct("words.speaker"), lambda speaker: speaker != ""
    )
    summaries = materialize(
        with_computed(
            captures, words=_extract_capture_words(), pieces=fragments
        ).select(
            *_CAPTURE_COLUMNS,
            "duration_seconds",
            F.size("words").cast("bigint").alias("word_count"),
            F.size(speakers).alias("speaker_count"),
            _join_text_fragments(F.col("pieces")).alias("transcript"),
        )
    )
    has_speaker_mismatch = (F.min("speaker_count") != F.max("speaker_count")).alias(
        "speakers_disagree"
    )
    mismatch_flags = summaries.groupBy("audio_file").agg(has_speaker_mismatch)
    return join_skewed_aggregate(summaries, mismatch_flags, ["audio_file"]).select(
        *summaries.columns, "speakers_disagree"
    )
