"""Ratios of counts. A zero or null denominator returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.text import ColumnOrName, as_column

# Fits any bigint. Unlike doubles, decimals represent rounding ties such as 0.35 exactly.
_INTEGRAL_DECIMAL_TYPE = "decimal(19,0)"


def _divide_half_even(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    dividend, divisor = (
        as_column(c).cast(_INTEGRAL_DECIMAL_TYPE) for c in (numerator, denominator)
    )
    return F.bround(F.try_divide(dividend, divisor), scale)


def integer_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the exact ratio, rounded half-even to an integer."""
    return _divide_half_even(numerator, denominator, 0).cast("bigint")


def one_decimal_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the exact ratio, rounded half-even to one decimal place."""
    return _divide_half_even(numerator, denominator, 1).cast("double")


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio as a percentage, rounded half-even to one decimal place: 1/16 is ``6.2%``."""
    percent = _divide_half_even(as_column(numerator) * 100, denominator, 1)
    return F.concat(percent.cast("string"), F.lit("%"))
