"""Exact arithmetic on 64-bit counts whose products and fractions can exceed double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName, as_column

WIDE_INTEGER = "decimal(38,0)"
_MAX_EXACT_DOUBLE_INT = float(2**53)
_FRACTION_DIGIT_BASE = 10**13


def decade_of(year: ColumnOrName) -> Column:
    """Truncate a year toward zero to its decade: 1999 gives 1990, -5 gives 0 and -15 gives -10."""
    year = as_column(year)
    return year - year % 10


def checked_sum(count: ColumnOrName) -> Column:
    """Sum non-null counts and raise on 64-bit overflow, regardless of ANSI mode."""
    return F.coalesce(
        F.try_sum(count), F.raise_error(F.lit("a count does not fit in 64 bits"))
    )


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def round_to_six_decimals(value: ColumnOrName) -> Column:
    """Round to six decimal places so that floating-point noise does not affect sort order.

    Uses floating-point arithmetic because Spark's ``round`` allocates a BigDecimal per row.
    Adding zero normalizes -0.0 to 0.0.
    """
    return F.rint(as_column(value) * 1e6) / 1e6 + 0.0


def cross_product_difference(
    a: ColumnOrName, b: ColumnOrName, c: ColumnOrName, d: ColumnOrName
) -> Column:
    """Compute ``a * b - c * d`` for integers as a double that always has the correct sign.

    Uses doubles when both products are exactly representable, and slower decimals otherwise.
    """
    a, b, c, d = map(as_column, (a, b, c, d))
    left = a.cast("double") * b
    right = c.cast("double") * d
    decimal_diff = a.cast(WIDE_INTEGER) * b - c.cast(WIDE_INTEGER) * d
    fits_in_double = F.abs(left) + F.abs(right) < _MAX_EXACT_DOUBLE_INT
    return F.when(fits_in_double, left - right).otherwise(decimal_diff.cast("double"))


def fraction_sort_keys(
    numerator: ColumnOrName, denominator: ColumnOrName
) -> list[Column]:
    """Return sort keys that order fractions of positive 64-bit integers exactly.

    The keys hold the integer part and 39 decimal places, computed by long division. Distinct
    fractions are more than 2^-126 apart, so they always differ within those digits.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    sort_keys = [F.call_function("div", numerator, denominator)]
    for _ in range(3):
        numerator = (numerator % denominator).cast(WIDE_INTEGER) * _FRACTION_DIGIT_BASE
        sort_keys.append(F.call_function("div", numerator, denominator))
    return sort_keys
