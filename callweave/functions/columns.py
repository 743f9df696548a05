"""Small helpers for composing column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def fill_null_array(array: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def fill_nulls_with_zero(*names: str) -> list[Column]:
    """Replace nulls with 0 in the named columns, e.g. counts and sums after an outer join."""
    return [fill_null(name, 0).alias(name) for name in names]


def literal_map(mapping: Mapping) -> Column:
    """Build a literal map column for static lookups."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))


def recode(value: Column, mapping: Mapping) -> Column:
    """Replace values using ``mapping``, leaving unmapped values unchanged."""
    return F.coalesce(literal_map(mapping)[value], value) if mapping else value


def get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it.

    Spark does not eliminate common subexpressions inside higher-order function lambdas.
    """
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def collect_map(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate key-value pairs into a map. Keys must be unique within each group."""
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def collect_in_order(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate each group's values into an array sorted by ``order_by``."""
    sort_keys = [
        to_column(key).alias(f"key{index}") for index, key in enumerate(order_by)
    ]
    return F.sort_array(
        F.collect_list(F.struct(*sort_keys, to_column(value).alias("value")))
    )["value"]


def concat_in_order(
    text: ColumnOrName, order_by: list[ColumnOrName], separator: str
) -> Column:
    """Aggregate each group's non-null strings into one delimited string, sorted by ``order_by``."""
    return F.array_join(collect_in_order(text, *order_by), separator)
