"""Lenient typed accessors and canonical serialization for schemaless JSON.

Text is parsed once into a variant, which the accessors query by dotted path. A value that is missing,
null or of the wrong type is considered *absent* and returns null or the given default.
The only type coercion is that numeric strings are accepted as numbers.

Use ``parse`` to read values. Use ``parse_verbatim`` for JSON that is forwarded to a customer or
written back, where number formatting must be preserved (``1.50`` must not become ``1.5``).
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from callweave.functions import times
from callweave.functions.columns import ColumnOrName, to_column, let, fill_null

# Patterns for JSON string literals (including the quotes) and number literals.
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_LITERAL = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# Schema for an object with arbitrary keys.
MEMBERS_TYPE = "map<string,variant>"

_NUMERIC_STRING = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Verbatim variants store numbers as strings prefixed with this marker to preserve their formatting. The marker
# is randomly generated per application and never written out, so input strings cannot spoof a number.
_NUMBER_MARKER = f"\x7f{secrets.token_hex(8)}\x7f"
_NEXT_NUMBER = rf'\G((?:{STRING_LITERAL}|[^"\d-]++)*+)({NUMBER_LITERAL})(?=\s*[,\]}}])'
_MARKED_NUMBER = rf'"{_NUMBER_MARKER}([^"]*)"'
_HIGH_CHARACTERS = r"[\ud7ff\ue000-\uffff]"


def parse(text: ColumnOrName, schema: str = "variant") -> Column:
    """Parse ``text`` into a variant; return null unless it is a single JSON value with no trailing content.

    An optional ``schema`` describes nested structs, arrays and maps with variant leaves.
    Only the declared values are extracted, and any part that does not match the schema is null.
    """
    # Spark stops parsing after the first value. Wrapping the input makes trailing content a parse error.
    wrapped = F.concat(F.lit('[{"v":'), text, F.lit("}]"))
    return F.try_variant_get(F.try_parse_json(wrapped), "$[0].v", schema)


def build_object_schema(*variant_keys: str, **nested_schemas: str) -> str:
    """Build a struct DDL string from ``variant_keys``, typed as variant, and ``nested_schemas``."""
    fields = {**dict.fromkeys(variant_keys, "variant"), **nested_schemas}
    return (
        f"struct<{', '.join(f'`{key}`: {schema}' for key, schema in fields.items())}>"
    )


def _get_typed_value(doc: ColumnOrName, path: str, data_type: str) -> Column:
    return F.try_variant_get(doc, f"$.{path}" if path else "$", data_type)


def _apply_default(value: Column, default) -> Column:
    return value if default is None else fill_null(value, default)


def get(doc: ColumnOrName, path: str = "") -> Column:
    """Return the value at ``path`` as a variant. The result is SQL null only if the value is missing."""
    return _get_typed_value(doc, path, "variant") if path else to_column(doc)


def is_object(doc: ColumnOrName, path: str = "") -> Column:
    """Check whether the value at ``path`` is a JSON object."""
    return F.isnotnull(_get_typed_value(doc, path, "struct<any_key:variant>"))


def is_list(doc: ColumnOrName, path: str = "") -> Column:
    """Check whether the value at ``path`` is a JSON array."""
    return F.isnotnull(_get_typed_value(doc, path, "array<boolean>"))


def is_not_a_number(doc: ColumnOrName, path: str = "") -> Column:
    """Check whether the value at ``path`` is non-null and cannot be parsed as a number."""
    return fill_null(
        ~_get_typed_value(doc, path, "string").rlike(_NUMERIC_STRING), False
    )


def string(doc: ColumnOrName, path: str = "", default: str | None = None) -> Column:
    """Return the string at ``path``."""
    # Cast via binary as a type check: any variant casts to string, but only strings cast to binary.
    return _apply_default(_get_typed_value(doc, path, "binary").cast("string"), default)


def boolean(doc: ColumnOrName, path: str = "", default: bool | None = None) -> Column:
    """Return the boolean at ``path``."""
    is_boolean = F.schema_of_variant(get(doc, path)) == "BOOLEAN"
    return _apply_default(
        F.when(is_boolean, _get_typed_value(doc, path, "boolean")), default
    )


def get_numeric_string(doc: ColumnOrName, path: str = "") -> Column:
    """Return the quoted or unquoted number at ``path`` as a string."""
    return F.regexp_substr(
        _get_typed_value(doc, path, "string"), F.lit(_NUMERIC_STRING)
    )


def number(doc: ColumnOrName, path: str = "", default: float | None = None) -> Column:
    """Return the number at ``path`` as a double."""
    digits = F.regexp_extract(_get_typed_value(doc, path, "string"), _NUMERIC_STRING, 0)
    return _apply_default(digits.try_cast("double"), default)


def integer(doc: ColumnOrName, path: str = "", default: int | None = None) -> Column:
    """Return the integer at ``path``, clamped to the 32-bit range. Fractional values are treated as absent."""
    digits = F.regexp_extract(
        _get_typed_value(doc, path, "string"), r"\A([+-]?\d+)(\.0*)?\z", 1
    )
    overflow_value = F.when(digits.startswith("-"), -(2**31)).when(
        digits != "", 2**31 - 1
    )
    return _apply_default(F.coalesce(digits.try_cast("int"), overflow_value), default)


def timestamp(doc: ColumnOrName, path: str = "") -> Column:
    """Parse the value at ``path`` as an ISO 8601 timestamp with a UTC offset."""
    return times.from_iso(_get_typed_value(doc, path, "string"))


def elements(doc: ColumnOrName, path: str = "") -> Column:
    """Return the JSON array at ``path`` as an array of variants, or an empty array if absent."""
    return F.coalesce(_get_typed_value(doc, path, "array<variant>"), F.array())


def strings(doc: ColumnOrName, path: str = "") -> Column:
    """Return the strings in the array at ``path`` in order, skipping other types."""
    return F.array_compact(
        F.transform(elements(doc, path), lambda element: string(element))
    )


def members(doc: ColumnOrName, path: str = "") -> Column:
    """Return the object at ``path`` as a map of variants, or an empty map if absent."""
    return F.coalesce(_get_typed_value(doc, path, MEMBERS_TYPE), F.create_map())


def keys(doc: ColumnOrName, path: str = "") -> Column:
    """Return the keys of the object at ``path``, or an empty array if absent."""
    return F.coalesce(
        F.map_keys(_get_typed_value(doc, path, "map<string,boolean>")), F.array()
    )


def mark_numbers(text: ColumnOrName) -> Column:
    """Encode JSON numbers as marked strings to preserve their formatting. ``dump`` reverses this."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def parse_verbatim(text: ColumnOrName, schema: str = "variant") -> Column:
    """Parse ``text`` into a variant whose numbers round-trip unchanged through ``dump`` and ``as_text``.

    Access the result with ``get``, ``members`` and ``elements``. For typed values, use ``parse``.
    """
    return parse(mark_numbers(text), schema)


def parse_verbatim_members(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of its top-level members, preserving number formatting."""
    return F.coalesce(parse_verbatim(text, MEMBERS_TYPE), F.create_map())


def to_members(**values: ColumnOrName) -> Column:
    """Convert columns of any type to a map of object members. SQL nulls become JSON nulls."""
    record = F.struct(*(to_column(value).alias(key) for key, value in values.items()))
    return _get_typed_value(F.to_variant_object(record), "", MEMBERS_TYPE)


def merge_members(base: ColumnOrName, overrides: ColumnOrName) -> Column:
    """Merge two member maps. Values in ``overrides`` take precedence, including JSON nulls."""
    return F.map_zip_with(base, overrides, lambda _, old, new: F.coalesce(new, old))


def _canonicalize_json(text: Column) -> Column:
    """Sort the keys of Spark-generated JSON by code point and lowercase its ``\\u`` escapes."""
    # Spark sorts keys as UTF-16, where emoji come before U+E000. A prefix moves that range ahead of them.
    prefixed = F.regexp_replace(text, _HIGH_CHARACTERS, "\ud7ff$0")
    sorted_json = F.regexp_replace(
        F.to_json(F.parse_json(prefixed)), f"\ud7ff({_HIGH_CHARACTERS})", "$1"
    )
    tokens = F.regexp_extract_all(sorted_json, F.lit(r"\\u....|\\.|[^\\]+"), 0)
    return F.array_join(
        F.transform(
            tokens,
            lambda token: F.when(token.startswith("\\"), F.lower(token)).otherwise(
                token
            ),
        ),
        "",
    )


def dump(doc: ColumnOrName) -> Column:
    """Serialize a variant to canonical JSON, with keys sorted recursively and no whitespace between tokens."""
    text = let(
        F.to_json(doc),
        lambda text: F.when(
            text.rlike(rf"{_HIGH_CHARACTERS}|\\u"), _canonicalize_json(text)
        ).otherwise(text),
    )
    return F.regexp_replace(text, _MARKED_NUMBER, "$1")


def dump_members(object_members: ColumnOrName) -> Column:
    """Serialize a map of members to canonical JSON."""
    return dump(F.to_variant_object(object_members))


def as_text(doc: ColumnOrName) -> Column:
    """Return strings unquoted, JSON nulls as SQL null, and all other values as canonical JSON."""

    def stringify(value: Column) -> Column:
        return F.coalesce(
            F.regexp_replace(string(value), rf"\A{_NUMBER_MARKER}", ""),
            F.when(~F.is_variant_null(value), dump(value)),
        )

    return let(to_column(doc), stringify)


def update_object(text: ColumnOrName, new_members: ColumnOrName) -> Column:
    """Upsert ``new_members`` into the JSON object ``text`` and return canonical JSON."""
    return dump_members(merge_members(parse_verbatim_members(text), new_members))
