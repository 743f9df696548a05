"""Decimal arithmetic for order-independent sums and half-even rounding."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from callweave.functions.columns import ColumnOrName, to_column

# Precision is limited so that multiplying by a price retains 16 decimal places.
QUANTITY_TYPE = "decimal(30,15)"
# Allows 20 integer digits in a sum and retains 18 decimal places when dividing by a count.
DECIMAL_TYPE = "decimal(38,18)"

_RANDOM_RESOLUTION = 2**40


def to_decimal(value: ColumnOrName) -> Column:
    """Cast a number to decimal using its printed value: the double 2.675 becomes 2.675, not 2.67499...."""
    return to_column(value).try_cast(DECIMAL_TYPE)


def quantity(value: ColumnOrName) -> Column:
    """Cast a metered amount to a decimal for multiplying by a price; return null on overflow (1e15 or more)."""
    return to_column(value).try_cast(QUANTITY_TYPE)


def multiply_by_price(amount: ColumnOrName, price: ColumnOrName) -> Column:
    """Multiply an amount by a decimal price. Amounts that overflow ``quantity`` have no decimals, so use scale 0."""
    fallback_product = to_column(amount).try_cast("decimal(23,0)") * to_column(price)
    return F.coalesce(
        quantity(amount) * to_column(price), fallback_product.try_cast("decimal(38,16)")
    )


def total(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum doubles per group or window as a double. Exact and order-independent for values that fit a decimal."""
    value = to_column(amount)
    sums = F.sum(value.try_cast("decimal(33,18)")), F.sum(
        F.when(F.abs(value) >= 1e15, value)
    )
    return sum(
        F.coalesce((part.over(window) if window else part).cast("double"), F.lit(0.0))
        for part in sums
    )


def multiply_by_100(amount: ColumnOrName) -> Column:
    """Multiply a decimal by 100 without losing scale, for cents and percentages."""
    return to_column(amount).try_cast("decimal(34,18)") * 100


def round_half_even(value: ColumnOrName, scale: int) -> Column:
    """Round ``value`` half-even to ``scale`` decimal places and return a double."""
    return F.bround(value, scale).cast("double")


def whole(value: ColumnOrName) -> Column:
    """Round ``value`` half-even to an integer."""
    return F.bround(value).try_cast("bigint")


def rounded_mean(value: ColumnOrName, scale: int) -> Column:
    """Average each group's non-null values and round half-even. The mean is exact if the values fit a decimal."""
    exact_mean = F.when(
        F.count(to_decimal(value)) == F.count(value),
        F.try_sum(to_decimal(value)) / F.count(value),
    )
    return F.coalesce(
        round_half_even(exact_mean, scale), round_half_even(F.avg(value), scale)
    )


def percent(part: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or 0 if the total is 0."""
    return F.coalesce(
        round_half_even(F.try_divide(multiply_by_100(part), total), scale), F.lit(0.0)
    )


def draw(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a deterministic uniform value in [0, 1) by hashing the seed and key columns.

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    """
    return (
        F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(_RANDOM_RESOLUTION))
        / _RANDOM_RESOLUTION
    )
