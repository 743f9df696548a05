"""Tests for documentation search, speech captures and the name model. All test data is synthetic."""

import json
import random

from hypothesis import given
from hypothesis import strategies as st

from callweave.operators import help_search, word_errors
from callweave.plans import documentation, names, speech
from callweave.sources.tables import STORED_FILES
from tests.bruteforce import files as plain
from tests.bruteforce.common import InMemoryTables
from tests.compare import assert_rows_equal, collect_tuples


def _make_file(key, kind, content):
    return {"file_key": key, "kind": kind, "content": content}


def test_help_search_matches_reference_including_substring_queries(platform):
    rng = random.Random(13)

    def make_text(word_limit):
        return " ".join(
            rng.choices(
                ["set", "setup", "reset", "up", "the", "Call", "calls", "x", "rare_1"],
                k=rng.randrange(word_limit),
            )
        )

    def make_page():
        return "".join(
            f"{rng.choice(['# ', '## ', '#', ''])}{make_text(3)}\n{make_text(7)}\n"
            for _ in range(rng.randrange(4))
        )

    nav_entries = [{"path": f"p-{n}", "breadcrumb": [make_text(3)]} for n in range(60)]
    queries = [*(make_text(5) for _ in range(150)), "etu", "et cal", "absent"]
    env = platform(
        stored_files=[
            _make_file("h/nav.json", "help_nav", {"pages": nav_entries}),
            *(_make_file(f"h/p-{n}.md", "help_page", make_page()) for n in range(64)),
        ],
        run_events=[
            {"event_type": "kb-search", "kb_request": {"query_text": query}}
            for query in queries
        ],
    )
    db = InMemoryTables(env.source)
    assert_rows_equal(
        env.run(documentation.index_help_pages), plain.index_help_pages(db)
    )
    nav_file_keys = {f"h/{entry['path']}.md" for entry in nav_entries}
    assert_rows_equal(
        env.rows(documentation.HELP_SECTIONS),
        (row for row in plain.split_help_sections(db) if row[0] in nav_file_keys),
    )

    expected = list(plain.search_help_pages(db))
    env.export_again(STORED_FILES, [])
    for k in (1, 5, help_search.TOP_PAGES_PER_TERM + 1):
        results_df = env.run(documentation.search_help_pages, k=k).where("rank <= 5")
        assert_rows_equal(results_df, (row for row in expected if row[2] <= k))


def test_query_with_common_and_rare_terms_prunes_candidates(spark, platform):
    contents = {
        f"p{n}": "# Guide\n" + "calls " * (1 + n % 3) + "voicemail" * (n % 100 == 7)
        for n in range(300)
    }
    env = platform(
        stored_files=[
            _make_file(
                "h/nav.json",
                "help_nav",
                {"pages": [{"path": path} for path in contents]},
            ),
            *(
                _make_file(f"h/{path}.md", "help_page", content)
                for path, content in contents.items()
            ),
        ],
        run_events=[
            {"event_type": "kb-search", "kb_request": {"query_text": "calls voicemail"}}
        ],
    )
    env.run(documentation.index_help_pages)
    assert_rows_equal(
        env.run(documentation.search_help_pages),
        plain.search_help_pages(InMemoryTables(env.source)),
    )
    tables = (
        documentation.HELP_TOKENS,
        documentation.HELP_POSTINGS,
        documentation.HELP_TERMS,
    )
    query_df = spark.sql("select 1L as organization_id, 'calls voicemail' as phrase")
    assert (
        help_search.find_candidates(
            query_df, help_search.SearchIndex(*map(env.warehouse.read, tables))
        ).count()
        == 3 + 5
    )


@given(*[st.lists(st.sampled_from("abc"), max_size=80)] * 2)
def test_word_edit_distance_matches_reference(left_words, right_words):
    assert word_errors.edit_distance(left_words, right_words) == plain.word_edits(
        left_words, right_words
    )


def test_edit_distance_does_not_truncate_long_transcripts():
    words = [f"word{n % 977}" for n in range(30_000)]
    assert (
        word_errors.edit_distance(
            words, ["so", *words[:15_000], *words[15_002:-1], "bye"]
        )
        == 4
    )


def test_capture_load_preserves_raw_data_and_quarantines_invalid_files(platform):
    capture = '{"audio_file": "a.wav", "provider": "p", "events": [null, {"data": {"z": 1.50, "speaker": 2}}]}'
    env = platform(
        stored_files=[
            _make_file(key, "speech_capture", text)
            for key, text in (("a", capture), ("b", capture[:-9]), ("c", "{}"))
        ]
    )
    env.run(speech.load_speech_captures)
    assert env.rows(speech.SPEECH_EVENTS, "position", "data") == [
        (1, '{"speaker":2,"z":1.50}')
    ]
    assert env.rows(speech.QUARANTINED_CAPTURES) == [
        ("b", "not_a_json_object"),
        ("c", "no_audio_file_or_provider"),
    ]


def test_punctuation_attaches_to_previous_word_across_events(platform):
    def make_event(*tokens):
        results = [
            {
                "type": "word" if token.isalpha() else "punctuation",
                "alternatives": [{"content": token, "speaker": "S1"}],
            }
            for token in tokens
        ]
        return {"event_type": "AddTranscript", "data": {"results": results}}

    metadata = {"audio_file": "a.wav", "provider": "p"}
    env = platform(
        stored_files=[
            _make_file(
                "a",
                "speech_capture",
                {
                    **metadata,
                    "events": [make_event("-", "Yes"), make_event(",", "sure", ".")],
                },
            ),
            _make_file("b", "speech_capture", metadata),
        ]
    )
    env.run(speech.compare_speech_providers)
    records = [
        json.loads(line)
        for path in (env.target / "speech_comparison").rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]
    assert sorted(
        (record["transcript"], record["speakers_disagree"]) for record in records
    ) == [
        ("", True),
        ("Yes, sure.", True),
    ]


def test_salutation_is_neutral_below_confidence_threshold(platform):
    env = platform(
        stored_files=[
            _make_file(
                "y1",
                "name_counts",
                "Ána,F,90000\r\nKim,M,60\njunk\nKim,X,5\nKim,M,٣\nNil,F,0",
            ),
            _make_file("y2", "name_counts", " ÁNA,M,10000 \nKim,F,40\nLee,F,7"),
            _make_file("o", "name_overrides", "lee,M\nána,M\nkim,F\nKIM,M"),
        ],
        queued_runs=[
            {"context_variables": {"first_name": name}}
            for name in (" ána", "KIM", "Lee", None)
        ],
    )
    assert_rows_equal(
        env.run(names.build_name_model),
        [("ána", 10_000, 90_000, 0.9), ("kim", 60, 40, 0.24), ("lee", 0, 7, 0)],
    )
    assert collect_tuples(env.warehouse.read(names.NAME_MODEL_SUMMARY)) == [(2, 3, 1)]
    for threshold, expected in (
        (0, ["Ms.", "Mr.", "Mr.", "Dear"]),
        (0.5, ["Ms.", "Dear", "Mr.", "Dear"]),
    ):
        assert [
            row[3]
            for row in sorted(
                collect_tuples(
                    env.run(names.contact_salutations, min_confidence=threshold)
                )
            )
        ] == expected
