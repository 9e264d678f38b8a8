"""Deterministic arithmetic whose results do not depend on partitioning.

Monetary amounts are summed as decimals before any division. Division by zero returns null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

MONEY = "decimal(38,2)"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount of up to 18 digits to cents, as a long.

    Window sums are much faster on longs than on decimals.
    """
    return (as_column(amount) * 100).cast("long")


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two counts or amounts, returning the nearest double.

    Both operands are first scaled to whole cents, which doubles represent exactly. Equal ratios
    such as 0.30 / 3 and 0.10 / 1 therefore compare equal, as ranking requires.
    """
    cents = [
        (as_column(operand) * 100).cast("double")
        for operand in (numerator, denominator)
    ]
    return F.try_divide(*cents)


def money_mean(amount: ColumnOrName) -> Column:
    """Aggregate amounts into a mean, computed from the exact sum and returned as a double."""
    return ratio(F.sum(amount), F.count(amount))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`."""
    return ratio(as_column(part) * 100, total)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide integers or decimals exactly, returning a decimal rounded half away from zero.

    Spark rounds the quotient of high-precision decimals to six places, which risks a double
    rounding error. To avoid it, the quotient is truncated one digit beyond `places`, which keeps
    every digit needed to round correctly.
    """
    scale_factor = 10 ** (places + 1)
    denominator = as_column(denominator)
    scaled = as_column(numerator) * F.lit(scale_factor).cast(f"decimal({places + 2},0)")
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(truncated / scale_factor, places)


def rounded_percent(part: ColumnOrName, total: ColumnOrName, places: int = 2) -> Column:
    """Return `part` as a percentage of `total`, as a decimal rounded half away from zero."""
    return rounded_ratio(as_column(part) * 100, total, places)


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return percent change as a double rounded to two places, or null unless `previous` > 0."""
    previous = as_column(previous)
    growth = rounded_percent(as_column(current) - previous, previous)
    return F.when(previous > 0, growth.cast("double"))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full range of longs."""
    value = as_column(value)
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)
