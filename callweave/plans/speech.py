"""Jobs that evaluate transcription providers from recorded sessions.

They read the stored captures, or the JSON files under ``folder`` if one is provided.
"""

from pyspark.sql import DataFrame, SparkSession

from callweave.operators import speech, word_errors
from callweave.sources.files import load_text_files
from callweave.sources.tables import SnapshotTable
from callweave.sources.warehouse import Warehouse

__all__ = [
    "compare_speech_providers",
    "load_speech_captures",
    "speaker_segments",
    "speech_word_errors",
    "speech_words",
]

SPEECH_EVENTS = SnapshotTable(
    "speech_events",
    ("file_key", "position"),
    """file_key string, position int, audio_file string, provider string, variant string,
    offset_seconds double, event_type string, data string""",
)
QUARANTINED_CAPTURES = SnapshotTable(
    "set_aside_captures", ("file_key",), "file_key string, reason string"
)
SPEECH_COMPARISON = SnapshotTable(
    "speech_comparison",
    ("file_key",),
    """file_key string, audio_file string, provider string, variant string, duration_seconds double,
    word_count bigint, speaker_count int, transcript string, speakers_disagree boolean""",
    file_format="json",
)


def load_speech_captures(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Load the transcription provider messages captured during test recordings into ``speech_events``.

    Each event is stored with its raw payload. Invalid capture files are quarantined in ``set_aside_captures``.
    """
    warehouse = Warehouse(spark, source, target)
    files = load_text_files(warehouse, "speech_capture", folder)
    warehouse.replace(QUARANTINED_CAPTURES, speech.unreadable(files))
    return warehouse.replace(
        SPEECH_EVENTS, speech.explode_capture_events(speech.parse_captures(files))
    ).drop("data")


def speech_words(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Return each provider's transcribed words in a common schema, with timing, confidence and speaker."""
    return speech.words(
        speech.parse_captures(
            load_text_files(Warehouse(spark, source, target), "speech_capture", folder)
        )
    )


def speaker_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Return each provider's speaker diarization, with one row per contiguous speaker segment."""
    return speech.speaker_segments(speech_words(spark, source, target, folder=folder))


def compare_speech_providers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Compare transcription results for each recording to help choose a provider.

    Flags recordings where providers disagree on the speaker count. Writes
    ``speech_comparison`` as JSON.
    """
    warehouse = Warehouse(spark, source, target)
    return warehouse.replace(
        SPEECH_COMPARISON,
        speech.compare_captures(
            speech.parse_captures(load_text_files(warehouse, "speech_capture", folder))
        ),
    )


def speech_word_errors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Compare each pair of transcripts of a recording, across providers or key term sets.

    Returns the word-level edit distance and its ratio to the length of the longer transcript. Case and
    punctuation are ignored, and neither transcript is treated as ground truth.
    """
    files = load_text_files(Warehouse(spark, source, target), "speech_capture", folder)
    return word_errors.compute_pairwise_word_edits(
        speech.compare_captures(speech.parse_captures(files))
    )
