"""Front matter and heading extraction for Markdown pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callweave.functions import strings
from callweave.functions.columns import ColumnOrName, let

# (?d) makes line feed the only line terminator, and (?U) makes \s match Unicode whitespace.
_FRONT_MATTER = r"(?dms)\A---[ \t]*\r?\n(.*?)^---[ \t]*\r?$\n?"
_HEADING_START = r"#{1,6}[^\S\n]+\S"
_HEADING = r"(?dU)\A(#{1,6})[^\S\n]+(\S.*)"
_ANCHOR = r"(?dU)\{#.*\}\s*\z"

_DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED = r"'(?:[^']++|'')*+'"
_FLOW_ITEM = rf"(?s)\G[\[,]\s*({_DOUBLE_QUOTED}|{_SINGLE_QUOTED}|[^,\]]*)\s*"
_COMMENT = r"(?dm)(^|\s)#.*"
# Unquoted YAML values that are not strings: empty, null, boolean, number, date, list or map.
_NOT_A_STRING = (
    r"(?s)\A(|~|null|Null|NULL|true|True|TRUE|false|False|FALSE|[+-]?\d+(\.\d*)?|\d{4}-\d\d-\d\d"
    r"|[\[{].*|-\s.*)\z"
)


def extract_front_matter(page: ColumnOrName) -> Column:
    """Extract the YAML between a page's leading ``---`` lines, or '' if there is none."""
    return F.regexp_extract(page, _FRONT_MATTER, 1)


def body(page: ColumnOrName) -> Column:
    """Return a page without its front matter."""
    return F.regexp_replace(page, _FRONT_MATTER, "")


def _extract_yaml_value(yaml: ColumnOrName, key: str) -> Column:
    """Extract the raw value of a top-level key, including indented lines and list items."""
    return strings.trim(
        F.regexp_extract(yaml, rf"(?dm)^{key}[ \t]*:(.*(?:\n(?![^\s#-]).*)*+)", 1)
    )


def _parse_yaml_string(value: Column) -> Column:
    """Parse a trimmed YAML scalar as a string; return null for other types."""
    folded = F.regexp_replace(value, r"\s*\n\s*", " ")
    double_quoted = F.try_parse_json(F.replace(folded, F.lit("\t"), F.lit("\\t"))).cast(
        "string"
    )
    single_quoted = F.replace(
        F.regexp_extract(folded, r"\A'((?:[^']++|'')*+)'", 1), F.lit("''"), F.lit("'")
    )
    block = F.regexp_replace(value, r"(?dm)\A.*\n?|^[ \t]+|\r", "")
    plain = strings.trim(
        F.regexp_replace(F.regexp_replace(value, _COMMENT, ""), r"\s*\n\s*", " ")
    )
    return (
        F.when(value.startswith('"'), double_quoted)
        .when(value.startswith("'"), single_quoted)
        .when(value.startswith("|"), block)
        .when(value.startswith(">"), F.translate(block, "\n", " "))
        .when(~plain.rlike(_NOT_A_STRING), plain)
    )


def get_yaml_string(yaml: ColumnOrName, key: str) -> Column:
    """Return the string value of a top-level front matter ``key``, or null if there is none."""
    return let(_extract_yaml_value(yaml, key), _parse_yaml_string)


def get_yaml_strings(yaml: ColumnOrName, key: str) -> Column:
    """Return the strings under a top-level ``key``, given as a flow sequence, block sequence or single string."""

    def split_items(value: Column) -> Column:
        return (
            F.when(
                value.startswith("["), F.regexp_extract_all(value, F.lit(_FLOW_ITEM), 1)
            )
            .when(value.rlike(r"\A(#|-\s)"), F.split(value, r"(?dm)^[ \t]*-(?!\S)"))
            .otherwise(F.array(value))
        )

    trimmed = F.transform(
        let(_extract_yaml_value(yaml, key), split_items),
        lambda item: strings.trim(item),
    )
    return F.array_compact(F.transform(trimmed, _parse_yaml_string))


def sections(page_body: ColumnOrName) -> Column:
    """Split a page body before each heading, dropping blank sections."""
    raw_sections = F.split(page_body, rf"(?dU)\n(?={_HEADING_START})")
    return F.filter(raw_sections, lambda section: ~strings.is_blank(section))


def get_heading_level(section: ColumnOrName) -> Column:
    """Return the heading level of ``section``, or 0 if it does not start with a heading."""
    return F.length(F.regexp_extract(section, _HEADING, 1))


def get_heading_title(section: ColumnOrName) -> Column:
    """Return the heading title of ``section`` with whitespace normalized and any ``{#anchor}`` removed."""
    return strings.normalize_whitespace(
        F.regexp_replace(F.regexp_extract(section, _HEADING, 2), _ANCHOR, "")
    )


def extract_first_heading(page_body: ColumnOrName) -> Column:
    """Extract the first heading line of a page body, or '' if there is none."""
    return F.regexp_extract(page_body, rf"(?dmU)^{_HEADING_START}.*", 0)


def slug(title: ColumnOrName) -> Column:
    """Convert a title to an anchor slug of ASCII letters, digits and hyphens."""
    hyphenated = F.regexp_replace(F.lower(title), "[^a-z0-9]+", "-")
    return strings.first_non_empty(F.btrim(hyphenated, F.lit("-")), default="section")
