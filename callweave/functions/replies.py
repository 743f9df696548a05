"""JSON extraction from LLM replies that wrap it in code fences or prose."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callweave.functions import jsons, strings
from callweave.functions.columns import ColumnOrName, let

_CODE_FENCE = r"(?s)```(?:json)?(.*?)```"


def _whole(text: ColumnOrName) -> Column:
    """Parse ``text`` into a variant; return null unless the entire text is one JSON object or array."""
    trimmed = strings.trim(text)
    is_list_element = F.isnotnull(
        F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]")))
    )
    return F.when(trimmed.rlike(r"\A[\[{]") & is_list_element, jsons.parse(trimmed))


def _parse_embedded_json(text: ColumnOrName, open_bracket: str) -> Column:
    """Parse the JSON value at the first ``open_bracket``. The parser stops at the matching closing bracket."""
    return F.try_parse_json(F.regexp_substr(text, F.lit(rf"(?s)\{open_bracket}.*")))


def _tag_with_method(method: str, candidate: Column) -> Column:
    return let(
        candidate,
        lambda value: F.when(
            F.isnotnull(value),
            F.struct(F.lit(method).alias("method"), value.alias("value")),
        ),
    )


def recover_json(reply: ColumnOrName) -> Column:
    """Extract a JSON object or array from ``reply`` as a struct of ``method`` and ``value``.

    Tries ``direct``, ``fence``, ``object`` and ``array`` in order. If all fail, the method is
    ``blank`` or ``raw`` and the value is null.
    """
    fallback = F.struct(
        F.when(strings.is_blank(reply), "blank").otherwise("raw").alias("method"),
        F.lit(None).cast("variant").alias("value"),
    )
    return F.coalesce(
        _tag_with_method("direct", _whole(reply)),
        _tag_with_method("fence", _whole(F.regexp_extract(reply, _CODE_FENCE, 1))),
        _tag_with_method("object", _parse_embedded_json(reply, "{")),
        _tag_with_method("array", _parse_embedded_json(reply, "[")),
        fallback,
    )


def tags(result: ColumnOrName) -> Column:
    """Extract the tags of a review result in order. Each may be a string or a ``{"tag": ...}`` object."""
    return F.array_compact(
        F.transform(
            jsons.elements(result, "tags"),
            lambda tag: F.coalesce(jsons.string(tag), jsons.string(tag, "tag")),
        )
    )


def extract_grade_columns(result: ColumnOrName) -> list[Column]:
    """Extract the ``tags``, ``score``, ``summary`` and ``sentiment`` columns from a parsed review reply."""
    return [
        tags(result).alias("tags"),
        jsons.number(result, "call_quality_score").alias("score"),
        jsons.string(result, "summary", "").alias("summary"),
        jsons.string(result, "overall_sentiment").alias("sentiment"),
    ]
