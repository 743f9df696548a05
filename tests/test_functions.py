"""Test column expressions against known cases and Python's parsers. Malformed inputs are synthetic."""

import csv as plain_csv
import io
import json
import random
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
import yaml
from pyspark.sql import functions as F

from callweave.functions import (
    addresses,
    csv,
    jsons,
    markdown,
    numbers,
    replies,
    strings,
    templates,
    times,
    vectors,
)
from tests.bruteforce import common
from tests.bruteforce.telephony import normalize_address
from tests.compare import collect_tuples


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates expressions on ``inputs`` as column ``x``, preserving input order."""

    def evaluate_expressions(inputs, *expressions):
        rows = collect_tuples(
            spark.createDataFrame(pa.table({"x": list(inputs)})).select(*expressions)
        )
        return rows if len(expressions) > 1 else [row[0] for row in rows]

    return evaluate_expressions


def _generate_random_strings(tokens, count=2000, longest=12):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(longest))) for _ in range(count)
    ]


def test_json_getters_return_null_on_type_mismatch(evaluate):
    cases = {
        '{"a": "text"}': ("text", None, None, None),
        '{"a": "12.5"}': ("12.5", 12.5, None, None),
        '{"a": 7.0}': (None, 7.0, 7, None),
        '{"a": 1e-5}': (None, 0.00001, None, None),
        '{"a": true}': (None, None, None, True),
        '{"a": "true"}': ("true", None, None, None),
        '{"a": "NaN"}': ("NaN", None, None, None),
        '{"a": [1]}': (None, None, None, None),
        '{"a": null}': (None, None, None, None),
    }
    getters = (jsons.string, jsons.number, jsons.integer, jsons.boolean)
    assert evaluate(
        cases, *(getter(jsons.parse("x"), "a") for getter in getters)
    ) == list(cases.values())


def test_json_parse_requires_single_complete_object(evaluate):
    invalid = [
        None,
        "",
        "null",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} ok',
        '{"a": 1}{"a": 1}',
        "{'a': 1}",
    ]
    assert evaluate([*invalid, ' {"a": 1}\n'], jsons.keys(jsons.parse("x"))) == [
        *([] for _ in invalid),
        ["a"],
    ]


def test_canonical_json_preserves_number_formatting(evaluate):
    texts = [
        '{"b": 1.50, "a": [1.0, -0, 1e3, 2E-7, 123456789012345678901234567890123456789012]}',
        '{"z": {"y": null, "x": "1.0, \\"2\\"]"}, "\\u00e9": "tab\\t\\/ \\\\", "": true}',
        '{"😀": {"😀": 1, "ｚ": 2.0, "\\ud7ff": 3, "\\ud7ffa": 4}, "\\uffff": "\\u001f \\\\u001F", "z": "ｚ"}',
    ]
    assert evaluate(texts, jsons.dump(jsons.parse_verbatim("x"))) == [
        common.dump(common.parse_json(text)) for text in texts
    ]


def test_update_object_overwrites_existing_value_with_null(evaluate):
    updates = jsons.to_members(a=F.lit(None).cast("string"), c=F.lit(["x"]))
    assert evaluate(
        ['{"a": 1, "b": 2.0}', "junk"], jsons.update_object("x", updates)
    ) == [
        '{"a":null,"b":2.0,"c":["x"]}',
        '{"a":null,"c":["x"]}',
    ]


def test_long_inputs_do_not_overflow_regex_stack(evaluate):
    document = json.dumps(
        {"text": 'a"\\' * 200_000, "list": ["x"] * 100_000, "n": 1.5},
        separators=(",", ":"),
        sort_keys=True,
    )
    assert evaluate(
        [document], jsons.dump(jsons.parse_verbatim("x")) == F.col("x")
    ) == [True]
    wide_record = '"' + 'a""\n' * 200_000 + '"' + ",b" * 50_000
    assert evaluate(
        [wide_record], F.size(csv.split_records("x")), F.size(csv.cells("x"))
    ) == [(1, 50_001)]


def test_from_iso_requires_utc_offset(evaluate):
    noon = datetime(2024, 3, 1, 12, tzinfo=UTC)
    cases = {
        "2024-03-01T12:00:00Z": noon,
        "2024-03-01T17:30:00.000+05:30": noon,
        "2024-03-01T07:00-0500": noon,
        "2024-03-01T12:00:00": None,
        "2024-02-30T12:00:00Z": None,
        "yesterday": None,
    }
    assert evaluate(cases, times.from_iso("x")) == list(cases.values())


def test_only_exact_timezone_names_are_valid(evaluate):
    zones = [
        "Asia/Kathmandu",
        "EST",
        "asia/kathmandu",
        "+05:45",
        "PST",
        "Mars/Crater",
        "",
        None,
    ]
    assert evaluate(zones, times.zone_or_utc("x")) == [
        "Asia/Kathmandu",
        "EST",
        *["UTC"] * 6,
    ]
    assert None not in evaluate(
        sorted(common.TIMEZONES),
        times.local_date(times.timestamp_literal("2024-03-01"), times.zone_or_utc("x")),
    )


def test_round_half_even_uses_decimal_representation(evaluate):
    assert evaluate([2.675, 2.665, 0.125, -0.005], numbers.round_half_even("x", 2)) == [
        2.68,
        2.66,
        0.12,
        0.0,
    ]


def test_random_draws_are_uniform_and_deterministic_per_seed(spark):
    draws_df = spark.range(20_000).select(
        *(
            numbers.draw(seed, "id").alias(name)
            for name, seed in (("a", 1), ("b", 1), ("c", 2))
        )
    )
    all_equal, fraction, correlation = draws_df.selectExpr(
        "every(a = b)", "avg(int(a < 0.25))", "corr(a, c)"
    ).first()
    assert all_equal
    assert fraction == pytest.approx(0.25, abs=0.01)
    assert abs(correlation) < 0.03


def test_string_functions_handle_unicode(evaluate):
    expressions = (
        strings.normalize_whitespace("x"),
        strings.title_case("x"),
        strings.mask("x"),
    )
    assert evaluate(["\u3000é_a\u00a0\t😀B\x85", "four"], *expressions) == [
        ("é_a 😀B", "\u3000É_A\u00a0\t😀B\x85", "*****\t😀B\x85"),
        ("four", "Four", "****"),
    ]


def test_normalizes_known_addresses(evaluate):
    cases = {
        "08043071383": "+918043071383",
        " +91 (804) 307-1383": "+918043071383",
        "123456789012345": "+123456789012345",
        "SIP:Ann@Host.Example:5060;Transport=TCP": "sip:Ann@host.example;transport=tcp",
        "sips:host:5060": "sips:host:5060",
        "Desk 12": "desk 12",
        " ": None,
    }
    assert evaluate(cases, addresses.canonical("x", F.lit("in"))) == list(
        cases.values()
    )


def test_address_normalization_matches_reference_implementation(evaluate):
    texts = _generate_random_strings(
        [
            "sip:",
            "SIPS:",
            "Ab",
            "@",
            ":5060",
            ":5061",
            ";X",
            "?",
            "0",
            "44",
            "12345",
            "+",
            " ",
            "(",
            "-",
        ],
        longest=7,
    )
    actual = evaluate(
        texts, addresses.address_type("x"), addresses.canonical("x", F.lit("GB"))
    )
    assert actual == [normalize_address(text, "GB") for text in texts]


def test_csv_parsing_matches_stdlib_reader(evaluate):
    texts = _generate_random_strings(
        ["a", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "é"]
    )
    actual = evaluate(
        texts,
        F.transform(csv.split_records("x"), lambda record: csv.cells(record)),
        csv.has_second_record("x"),
    )
    expected = [list(plain_csv.reader(io.StringIO(text, newline=""))) for text in texts]
    assert actual == [(records, len(records) > 1) for records in expected]


def test_csv_round_trip(evaluate):
    cells = _generate_random_strings(["a", " ", ",", '"', "\n", "\r"], count=600)
    records = [cells[start : start + 3] for start in range(0, len(cells), 3)]
    assert (
        list(
            plain_csv.reader(
                io.StringIO("".join(evaluate(records, csv.line("x"))), newline="")
            )
        )
        == records
    )


def test_template_rendering(spark):
    context = '{"name": "Ann", "blank": "", "zero": 0, "no": false, "a": {"b": 1.50}, "trap": "{{name}}", "q\\"x": 1}'
    cases = {
        "Hi {{ name }}!\\nBye": "Hi Ann!\nBye",
        "{{blank | at 10 :30 }}, {{gone|fallback: by 9:15}}": "at 10, by 9:15",
        "{{nick_name | fallback}}, {{gone}}.": "Nick_Name, .",
        "{{zero | x}} {{no | x}} {{a}} {{a.b}} {{a.b.c | deep}} {{Name}}": '0 false {"b":1.50} 1.50 deep ',
        '{{trap}} {{q"x}} {{a..b|odd}} {{"[|odder}} {{two words}} {{}}': "{{name}} 1 odd odder {{two words}} {{}}",
        "{{current_time}} {{current_weekday}}": "2024-03-01 02:05:07 UTC Friday",
        "{{current_weekday}} {{current_time_America/New_York}}": "Thursday 2024-02-29 21:05:07 EST",
        "{{current_time_Asia/Kathmandu}}": "2024-03-01 07:50:07 +0545",
        "{{current_time_Mars/Crater | soon}} {{current_time | later}}": "soon later",
    }
    rendered_df = (
        spark.createDataFrame(pa.table({"x": list(cases)}))
        .withColumns(
            {
                "parts": templates.parts("x"),
                "context": jsons.parse_verbatim(F.lit(context)),
            }
        )
        .withColumn(
            "now",
            templates.clock(
                times.timestamp_literal("2024-03-01T02:05:07"),
                templates.get_template_zones("parts"),
            ),
        )
        .select(templates.render("parts", "context", "now"))
    )
    assert [text for (text,) in collect_tuples(rendered_df)] == list(cases.values())


def test_timezone_abbreviations_follow_historical_rules(spark):
    instants = [
        f"{year}-{month:02d}-01T12:00:00+00:00"
        for year in (2005, 2012, 2024, 2070)
        for month in (1, 7)
    ]
    cases = [
        (zone, ts) for zone in ("Europe/Moscow", "America/Cancun") for ts in instants
    ]
    rendered_df = (
        spark.createDataFrame(
            [(f"{{{{current_time_{zone}}}}}", ts) for zone, ts in cases],
            "x string, at string",
        )
        .withColumn("parts", templates.parts("x"))
        .withColumn(
            "now",
            templates.clock(
                F.col("at").cast("timestamp"), templates.get_template_zones("parts")
            ),
        )
        .select(templates.render("parts", F.parse_json(F.lit("{}")), "now"))
    )
    expected = [
        datetime.fromisoformat(ts).astimezone(ZoneInfo(zone)).tzname()
        for zone, ts in cases
    ]
    assert [text.split()[-1] for (text,) in collect_tuples(rendered_df)] == expected


def test_sentinel_like_strings_are_not_treated_as_raw_json(evaluate):
    # These synthetic strings mimic the sentinel used to preserve numeric literals.
    texts = [
        "\x7fnumber\x7fabc",
        "\x7fnumber\x7f[1]",
        f"\x7f{'0' * 16}\x7f1",
        "\x7f\x7f2",
    ]
    serialized = evaluate(
        [json.dumps({"name": text}) for text in texts],
        jsons.dump(jsons.parse_verbatim("x")),
    )
    assert [json.loads(document)["name"] for document in serialized] == texts


def test_json_is_recovered_from_replies(evaluate):
    cases = {
        None: ("blank", None),
        " \n": ("blank", None),
        '\u00a0{"a": 1}\n': ("direct", '{"a":1}'),
        'Here:\n```json\n{"a": 1}\n```': ("fence", '{"a":1}'),
        'So {"a": "} \\" {", "b": {}} it is}': ("object", '{"a":"} \\" {","b":{}}'),
        '{"a": 1}, {"b": 2}': ("object", '{"a":1}'),
        '{"a": 1}, "b": 2': ("object", '{"a":1}'),
        '{"tags": ["x"], "cut': ("array", '["x"]'),
        '{"a": 1': ("raw", None),
        "7": ("raw", None),
    }
    recovered = replies.recover_json("x")
    assert evaluate(cases, recovered["method"], F.to_json(recovered["value"])) == list(
        cases.values()
    )


def test_front_matter_parsing_matches_pyyaml(evaluate):
    titles = [
        "Plain # note",
        '"A: \\"b\\" \\u00e9"',
        "'It''s'",
        "12",
        "true",
        "",
        "two\n  lines",
        ">\n  folded\n  text",
        "|\n  kept\n  text",
        "C#",
    ]
    aliases = [
        "one",
        "[a, 'b, c', \" d\", 3]",
        '\n  - a # note\n  - "b"\n  -\n',
        "\n- a\n- b",
        "[]",
        "",
        "[a,\n  b]",
    ]
    blocks = [
        f"title: {title}\nother:\n  title: no\naliases: {alias}\nlast: x\n"
        for title in titles
        for alias in aliases
    ]
    blocks += [block.replace("\n", "\r\n") for block in blocks]
    front_matter = markdown.extract_front_matter(
        F.concat(F.lit("---\n"), "x", F.lit("---\nBody"))
    )
    actual = evaluate(
        blocks,
        markdown.get_yaml_string(front_matter, "title"),
        markdown.get_yaml_strings(front_matter, "aliases"),
    )
    for block, (title, parsed_aliases) in zip(blocks, actual, strict=True):
        expected = yaml.safe_load(block)
        assert (title or "") == common.string(expected, "title", "").strip()
        assert parsed_aliases == (
            [expected["aliases"]]
            if common.string(expected, "aliases")
            else common.get_strings(expected, "aliases")
        )


def test_vector_validation(evaluate):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    actual = evaluate(
        [*invalid, [0.0, -1e-30]],
        vectors.is_valid_vector(F.col("x").cast("array<float>")),
    )
    assert [bool(is_valid) for is_valid in actual] == [False] * len(invalid) + [True]
