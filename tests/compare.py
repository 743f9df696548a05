"""Helpers for comparing job output with expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the selected columns, as tuples with UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _is_number(value) -> bool:
    return isinstance(value, int | float | Fraction | Decimal) and not isinstance(
        value, bool
    )


def _sort_key(value):
    if isinstance(value, list | tuple):
        return repr([_sort_key(item) for item in value])
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{float(value) + 0.0:.10g}" if _is_number(value) else repr(value)


def _values_match(one, other) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if _is_number(one) and _is_number(other):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-14)
    return isinstance(one, bool) == isinstance(other, bool) and one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    if not _values_match(actual_rows, expected_rows):
        actual_keys = set(map(_sort_key, actual_rows))
        expected_keys = set(map(_sort_key, expected_rows))
        extra = [row for row in actual_rows if _sort_key(row) not in expected_keys]
        missing = [row for row in expected_rows if _sort_key(row) not in actual_keys]
        mismatches = [
            pair
            for pair in zip(actual_rows, expected_rows, strict=False)
            if not _values_match(*pair)
        ]
        detail = (
            f"{len(extra)} extra: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"
            if extra or missing
            else mismatches[:2]
        )
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)} expected\n{detail}"
        )
