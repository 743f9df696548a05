"""Plain-Python helpers for reading rows, JSON, text and numbers, written for clarity rather than speed."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from functools import cache
from pathlib import Path
from zoneinfo import ZoneInfo, available_timezones

import pyarrow.parquet as pq

NOW = datetime(2024, 4, 10, 15, tzinfo=UTC)
TIMEZONES = available_timezones()
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


class Row(dict):
    """A row or struct with attribute access to its fields. Missing fields return None."""

    __getattr__ = dict.get


def _wrap_value(value):
    if isinstance(value, dict):
        return Row({key: _wrap_value(item) for key, item in value.items()})
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return [_wrap_value(item) for item in value] if isinstance(value, list) else value


class InMemoryTables:
    """Lazily loaded Parquet tables: ``<table>`` is a list of rows and ``<table>_by_id`` indexes the first column."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        if name.endswith("_by_id"):
            rows = {
                next(iter(row.values())): row
                for row in getattr(self, name.removesuffix("_by_id"))
            }
        else:
            rows = _wrap_value(
                pq.read_table(Path(self.folder, f"{name}.parquet")).to_pylist()
            )
        setattr(self, name, rows)
        return rows

    def workflow(self, row):
        return self.workflows_by_id.get(row.workflow_id, Row())

    def files(self, kind):
        return [file for file in self.stored_files if file.kind == kind]

    def events(self, *prefixes):
        """Return events whose type starts with one of ``prefixes``, deduplicated and sorted by (run_id, seq)."""
        events_by_key = {
            (e.run_id, e.seq): e
            for e in self.run_events
            if e.event_type.startswith(prefixes)
        }
        return [events_by_key[key] for key in sorted(events_by_key)]


class JsonNumber:
    """A JSON number that preserves its original text."""

    def __init__(self, text):
        self.text = str(text)


def _reject_json_constant(text):
    raise ValueError(text)


def parse_json(text):
    """Parse any JSON value, returning None for invalid input."""
    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        return None


@cache
def obj(text):
    value = parse_json(text)
    return value if isinstance(value, dict) else {}


def at(doc, path=""):
    for key in path.split(".") if path else ():
        doc = doc.get(key) if isinstance(doc, dict) else None
    return doc


def _get_typed_value(kind, doc, path, default):
    return at(doc, path) if isinstance(at(doc, path), kind) else default


def string(doc, path="", default=None):
    return _get_typed_value(str, doc, path, default)


def flag(doc, path="", default=None):
    return _get_typed_value(bool, doc, path, default)


def items(doc, path=""):
    return _get_typed_value(list, doc, path, [])


def members(doc, path=""):
    return _get_typed_value(dict, doc, path, {})


def get_strings(doc, path=""):
    return [item for item in items(doc, path) if isinstance(item, str)]


def enumerate_objects(doc, path=""):
    """Return (index, object) pairs for the JSON array at ``path``, skipping non-object elements."""
    return [
        (index, item)
        for index, item in enumerate(items(doc, path))
        if isinstance(item, dict)
    ]


def number(doc, path="", default=None):
    value = at(doc, path)
    text = value.text if isinstance(value, JsonNumber) else value
    is_numeric = isinstance(text, str) and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return Fraction(text) if is_numeric else default


def whole(doc, path="", default=None):
    value = number(doc, path)
    return int(value) if value is not None and value.denominator == 1 else default


def moment(doc, path=""):
    try:
        value = datetime.fromisoformat(string(doc, path, ""))
    except ValueError:
        return None
    return value if value.tzinfo else None


def dump(value):
    """Serialize ``value`` as canonical JSON, with sorted keys and compact separators."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dump(key)}:{dump(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    return (
        value.text
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value):
    return "" if value is None else value if isinstance(value, str) else dump(value)


def exact(value):
    return Fraction(str(value))


def seconds(duration):
    return Fraction(duration // timedelta(microseconds=1), 10**6)


def add_seconds(start, offset_seconds):
    return start + timedelta(microseconds=round(offset_seconds * 10**6))


def mean(values):
    values = list(values)
    return sum(map(exact, values)) / len(values) if values else None


def round_exact(value, scale):
    return None if value is None else round(exact(value), scale)


def first(*values):
    """Return the first value that is not None, like SQL COALESCE."""
    return next((value for value in values if value is not None), None)


def nulls_last(value):
    return (value is None, value)


def trim(text):
    return text.strip(WHITESPACE)


def words(text):
    return re.findall(f"[^{WHITESPACE}]+", text)


def title_case(text):
    return re.sub(r"[^\W\d_]+", lambda match: match[0].capitalize(), text)


def local(timestamp, zone):
    return timestamp.astimezone(ZoneInfo(zone if zone in TIMEZONES else "UTC"))


def to_iso_string(timestamp):
    return timestamp.isoformat(timespec="microseconds")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def disposition(run):
    return string(obj(run.gathered_context), "mapped_call_disposition")


def call_tags(run):
    return get_strings(obj(run.gathered_context), "call_tags")


def raw_outcome(run):
    return string(obj(run.gathered_context), "call_disposition") or string(
        obj(run.gathered_context), "end_reason"
    )


def usage_seconds(run):
    return number(obj(run.usage_info), "call_duration_seconds")


def cost_seconds(run):
    return number(obj(run.cost_info), "call_duration_seconds")


def by_age(run):
    return (run.created_at, run.run_id)
