"""Parsing and rendering of ``{{placeholder}}`` templates.

Templates are defined per agent version and rendered per call, so the work is split accordingly:
``parts`` parses the template on the small side of the join, and ``render`` only looks up values.
"""

from bisect import bisect
from datetime import datetime
from itertools import pairwise
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from callweave.functions import jsons, strings, times
from callweave.functions.columns import ColumnOrName, to_column, let

# Capture groups: the placeholder name and the text after the pipe.
_PLACEHOLDER = r"(?U)\{\{\s*([^|\s}]+)\s*(?:\|([^}]+))?\}\}"
# Capture groups: the field (time or weekday) and the time zone.
_TIME_VARIABLE = r"\Acurrent_(time|weekday)(?:_(.+))?\z"
_FALLBACK_PREFIX = r"(?U)\Afallback\s*:\s*"
# Epoch seconds at weekly intervals from 1970 to 2050.
_WEEKLY_OFFSETS_SECONDS = range(0, 80 * 365 * 86_400, 7 * 86_400)
_ZONE_ABBREVIATIONS_SCHEMA = (
    "array<struct<zone: string, offset: bigint, since: bigint, name: string>>"
)


def _extract_placeholders(template: ColumnOrName, group: int) -> Column:
    return F.regexp_extract_all(template, F.lit(_PLACEHOLDER), group)


def get_required_placeholders(template: ColumnOrName) -> Column:
    """Return the names of placeholders that have no default and are not built-in time variables."""
    return F.array_compact(
        F.zip_with(
            _extract_placeholders(template, 1),
            _extract_placeholders(template, 2),
            lambda name, default: F.when(
                (default == "") & ~name.rlike(_TIME_VARIABLE), name
            ),
        )
    )


def _to_variant_path(name: Column) -> Column:
    """Convert a dotted name to a variant path, or null in the rare case that path syntax cannot express it."""
    bracketed = F.concat(
        F.lit('$["'), F.replace(name, F.lit("."), F.lit('"]["')), F.lit('"]')
    )
    return F.when(~name.contains('"'), bracketed).when(
        name.rlike(r"\A[^.\[]+(\.[^.\[]+)*\z"), F.concat(F.lit("$."), name)
    )


def _parse_default(name: Column, raw_default: Column) -> Column:
    """Parse a placeholder's default, truncating at the first colon unless prefixed with ``fallback:``."""
    trimmed = strings.trim(raw_default)
    return (
        F.when(trimmed == "fallback", strings.title_case(name))
        .when(
            trimmed.rlike(_FALLBACK_PREFIX),
            F.regexp_replace(trimmed, _FALLBACK_PREFIX, ""),
        )
        .otherwise(strings.trim(F.substring_index(trimmed, ":", 1)))
    )


def _extract_zone(name: Column) -> Column:
    return F.regexp_extract(name, _TIME_VARIABLE, 2)


def parts(template: ColumnOrName) -> Column:
    """Parse a template into an array of parts, each holding literal text and the placeholder that follows it."""

    def build_part(segment: Column, first_zone: Column) -> Column:
        name = segment["name"]
        zone = F.when(
            name.rlike(_TIME_VARIABLE),
            strings.first_non_empty(_extract_zone(name), first_zone, default="UTC"),
        )
        time_field = F.when(
            name.rlike(_TIME_VARIABLE) & times.is_valid_zone(zone),
            F.regexp_extract(name, _TIME_VARIABLE, 1),
        )
        return F.struct(
            segment["literal"].alias("literal"),
            _to_variant_path(name).alias("path"),
            _parse_default(name, segment["after_bar"]).alias("default"),
            time_field.alias("clock"),
            zone.alias("zone"),
        )

    def build_parts(segments: Column) -> Column:
        first_zone = F.get(
            F.filter(
                F.transform(segments["name"], _extract_zone), lambda zone: zone != ""
            ),
            0,
        )
        return let(
            first_zone,
            lambda zone: F.transform(
                segments, lambda segment: build_part(segment, zone)
            ),
        )

    segments = F.arrays_zip(
        F.split(template, _PLACEHOLDER),
        _extract_placeholders(template, 1),
        _extract_placeholders(template, 2),
    )
    return let(
        segments.cast(
            "array<struct<literal: string, name: string, after_bar: string>>"
        ),
        build_parts,
    )


def parse_json_template(marked_json: ColumnOrName) -> Column:
    """Parse a JSON template into segments, each holding static syntax and the parts of the string that follows.

    The input must be preprocessed with ``jsons.mark_numbers``. Strings that rendering cannot change, such as
    most keys, are treated as static syntax and have no parts.
    """

    def build_segment(syntax: Column, literal: Column) -> Column:
        needs_rendering = literal.contains("{{") | literal.contains("\\")
        return F.struct(
            F.concat_ws("", syntax, F.when(~needs_rendering, literal)).alias("syntax"),
            F.when(
                needs_rendering, let(F.try_parse_json(literal).cast("string"), parts)
            ).alias("parts"),
        )

    literals = F.regexp_extract_all(marked_json, F.lit(jsons.STRING_LITERAL), 0)
    return F.zip_with(
        F.split(marked_json, jsons.STRING_LITERAL), literals, build_segment
    )


def _get_zone_abbreviations(zone: str) -> list[dict]:
    """List a zone's abbreviations, each with its UTC ``offset`` and the epoch second it took effect (``since``)."""
    tz = ZoneInfo(zone)
    entries = []
    latest_name_by_offset = {}

    def get_offset_and_name(ts: int) -> tuple[int, str]:
        local_dt = datetime.fromtimestamp(ts, tz)
        return int(local_dt.utcoffset().total_seconds()), local_dt.tzname()

    for start, end in pairwise(_WEEKLY_OFFSETS_SECONDS):
        offset, name = current = get_offset_and_name(end)
        if latest_name_by_offset.get(offset) != name:
            latest_name_by_offset[offset] = name
            since = start + bisect(
                range(start, end),
                False,
                key=lambda ts: get_offset_and_name(ts) == current,
            )
            entries.append(
                {"zone": zone, "offset": offset, "since": since, "name": name}
            )
    return entries


def _get_zone_abbreviations_batch(zone_lists: pa.Array) -> pa.Array:
    entries_by_zone = {
        zone: _get_zone_abbreviations(zone)
        for zone in zone_lists.flatten().unique().to_pylist()
    }
    entry_type = pa.struct(
        {
            "zone": pa.string(),
            "offset": pa.int64(),
            "since": pa.int64(),
            "name": pa.string(),
        }
    )
    rows = [
        [entry for zone in zones or () for entry in entries_by_zone[zone]]
        for zones in zone_lists.to_pylist()
    ]
    return pa.array(rows, pa.list_(entry_type))


def get_template_zones(template_parts: ColumnOrName) -> Column:
    """Return the zone abbreviations needed by a template's time placeholders. Compute this once per template.

    Spark can only format the session time zone's abbreviation, so these come from Python's ``zoneinfo``.
    """
    zones = F.array_distinct(
        F.filter(template_parts, lambda part: part["clock"] == "time")["zone"]
    )
    return F.arrow_udf(_get_zone_abbreviations_batch, _ZONE_ABBREVIATIONS_SCHEMA)(zones)


def clock(timestamp: ColumnOrName, zones: ColumnOrName) -> Column:
    """Build the ``now`` struct for ``render`` from a timestamp and the result of ``get_template_zones``."""
    return F.struct(to_column(timestamp).alias("at"), to_column(zones).alias("zones"))


def _resolve_zone_abbreviation(now: Column, zone: Column, local_ts: Column) -> Column:
    epoch_seconds = F.unix_seconds(now["at"])
    offset = F.unix_seconds(local_ts) - epoch_seconds
    candidates = F.filter(
        now["zones"],
        lambda entry: (entry["zone"] == zone) & (entry["offset"] == offset),
    )
    effective_entries = F.filter(
        candidates,
        lambda entry, index: (entry["since"] <= epoch_seconds) | (index == 0),
    )
    return F.coalesce(F.try_element_at(effective_entries, F.lit(-1))["name"], zone)


def render(
    template_parts: ColumnOrName, context: ColumnOrName, now: ColumnOrName
) -> Column:
    """Render a template from a variant ``context`` and a ``clock`` struct. Substitution is not recursive."""
    now = to_column(now)

    def render_part(part: Column) -> Column:
        local_ts = F.from_utc_timestamp(now["at"], part["zone"])
        time_text = F.concat(
            F.date_format(local_ts, "yyyy-MM-dd HH:mm:ss "),
            _resolve_zone_abbreviation(now, part["zone"], local_ts),
        )
        value = jsons.as_text(F.try_variant_get(context, part["path"], "variant"))
        replacement = (
            F.when(part["clock"] == "time", time_text)
            .when(part["clock"] == "weekday", F.date_format(local_ts, "EEEE"))
            .otherwise(
                let(
                    value,
                    lambda text: strings.first_non_empty(
                        text, part["default"], default=""
                    ),
                )
            )
        )
        return F.concat(part["literal"], replacement)

    text = F.array_join(F.transform(template_parts, render_part), "")
    return F.replace(text, F.lit("\\n"), F.lit("\n"))


def render_json(
    template_json_parts: ColumnOrName, context: ColumnOrName, now: ColumnOrName
) -> Column:
    """Render every key and string value in a JSON template and return canonical JSON."""

    def render_segment(segment: Column) -> Column:
        literal = F.to_json(render(segment["parts"], context, now).cast("variant"))
        return F.concat_ws("", segment["syntax"], literal)

    return jsons.dump(
        F.parse_json(F.array_join(F.transform(template_json_parts, render_segment), ""))
    )
