"""Translate lists of ``{attribute, type, value}`` run search filters into Spark predicates.

A run matches a list if it satisfies every filter in it. Bounds are inclusive and missing values
never match. Filters come from saved UI state, so invalid ones (unknown attribute, unsupported
type for the attribute, empty value) are ignored instead of raising an error.
"""

import json
from collections.abc import Collection, Iterator, Mapping
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import strings, times
from callweave.functions.columns import get_matching_labels, fill_null
from callweave.operators.runs import FIELDS, with_fields

Filters = str | list[dict]


def _is_number(value) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def _parse_codes(value: dict) -> list[str]:
    codes = value.get("codes")
    return (
        [code for code in codes if isinstance(code, str)]
        if isinstance(codes, list)
        else []
    )


def _parse_instant(value) -> Column | None:
    try:
        return times.timestamp_literal(datetime.fromisoformat(value))
    except (TypeError, ValueError):
        return None


def _range_conditions(field: Column, lower, upper) -> list[Column]:
    return [
        *([] if lower is None else [field >= lower]),
        *([] if upper is None else [field <= upper]),
    ]


def _equals(field: Column, value: dict) -> list[Column]:
    return [field == value["value"]] if _is_number(value.get("value")) else []


def _in_date_range(field: Column, value: dict) -> list[Column]:
    return _range_conditions(
        field, _parse_instant(value.get("from")), _parse_instant(value.get("to"))
    )


def _in_number_range(field: Column, value: dict) -> list[Column]:
    return _range_conditions(
        field,
        *(value[key] if _is_number(value.get(key)) else None for key in ("min", "max"))
    )


def _is_any_of(field: Column, value: dict) -> list[Column]:
    return [field.isin(_parse_codes(value))] if _parse_codes(value) else []


def _has_all_of(field: Column, value: dict) -> list[Column]:
    return [F.array_contains(field, code) for code in _parse_codes(value)]


def _has_status(field: Column, value: dict) -> list[Column]:
    status = value.get("status")
    return (
        [fill_null(field, False) == (status == "completed")]
        if status in ("completed", "in_progress")
        else []
    )


def _contains(field: Column, value: dict) -> list[Column]:
    text = (
        value["value"].strip(strings.WHITE_SPACE)
        if isinstance(value.get("value"), str)
        else ""
    )
    return [field.contains(text)] if text else []


# Maps (attribute, type) to the run column or field to filter on and its condition builder.
FILTERS = {
    ("runId", "number"): ("run_id", _equals),
    ("workflowId", "number"): ("workflow_id", _equals),
    ("campaignId", "number"): ("campaign_id", _equals),
    ("dateRange", "dateRange"): ("created_at", _in_date_range),
    ("dispositionCode", "multiSelect"): ("disposition", _is_any_of),
    ("status", "radio"): ("is_completed", _has_status),
    ("callTags", "tags"): ("call_tags", _has_all_of),
    ("callTags", "multiSelect"): ("call_tags", _has_all_of),
    ("callerNumber", "text"): ("caller_number", _contains),
    ("calledNumber", "text"): ("called_number", _contains),
    ("duration", "numberRange"): ("usage_seconds", _in_number_range),
    # Despite its name, tokenUsage filters on cost in USD.
    ("tokenUsage", "numberRange"): ("total_cost_usd", _in_number_range),
}

# Filter attributes allowed on a tenant's usage page.
USAGE_ATTRIBUTES = (
    "runId",
    "workflowId",
    "campaignId",
    "dispositionCode",
    "callerNumber",
    "calledNumber",
    "duration",
)


def _parse_conditions(
    filters: Filters, allowed: Collection[str] | None = None
) -> Iterator[tuple[str, Column]]:
    """Yield a (field name, condition) pair for each condition in a filter list."""
    for entry in json.loads(filters) if isinstance(filters, str) else filters:
        if not isinstance(entry, dict) or not isinstance(entry.get("value"), dict):
            continue
        attribute = str(entry.get("attribute"))
        filter_type = str(entry.get("type"))
        if (attribute, filter_type) in FILTERS and (
            allowed is None or attribute in allowed
        ):
            field, build_conditions = FILTERS[attribute, filter_type]
            yield from (
                (field, condition)
                for condition in build_conditions(F.col(field), entry["value"])
            )


def _combine_conditions(conditions: list[tuple[str, Column]]) -> Column:
    return reduce(and_, (condition for _, condition in conditions), F.lit(True))


def matching_runs(
    runs: DataFrame, filters: Filters | None, allowed: Collection[str] | None = None
) -> DataFrame:
    """Return the runs that match all ``filters``, given as a JSON string or a parsed list."""
    conditions = list(_parse_conditions(filters or [], allowed))
    if not conditions:
        return runs
    return with_fields(
        runs, *(field for field, _ in conditions if field in FIELDS)
    ).where(_combine_conditions(conditions))


def search_runs(runs: DataFrame, searches: Mapping[str, Filters]) -> DataFrame:
    """Return one row per named search and matching run. All searches share a single scan of the runs."""
    conditions = {
        name: list(_parse_conditions(filters)) for name, filters in searches.items()
    }
    fields = sorted(
        {
            field
            for search in conditions.values()
            for field, _ in search
            if field in FIELDS
        }
    )
    matches = get_matching_labels(
        {name: _combine_conditions(search) for name, search in conditions.items()}
    )
    return with_fields(runs, *fields).select(
        F.explode(matches).alias("search_name"), "run_id", "workflow_id", "created_at"
    )


def created_between(
    runs: DataFrame, start: times.TimestampLike | None, end: times.TimestampLike | None
) -> DataFrame:
    """Return the runs created between ``start`` and ``end``. Both bounds are inclusive and optional."""
    bounds = [
        None if bound is None else times.timestamp_literal(bound)
        for bound in (start, end)
    ]
    conditions = _range_conditions(F.col("created_at"), *bounds)
    if "run_date" in runs.columns:
        # Ingested runs are partitioned by run_date, so filtering on it too enables partition pruning.
        conditions += _range_conditions(
            F.col("run_date"),
            *(None if bound is None else F.to_date(bound) for bound in bounds)
        )
    return reduce(DataFrame.where, conditions, runs)
