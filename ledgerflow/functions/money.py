"""Strict reading of money held as text, and validity of numeric amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one decimal point and at least
# one digit, optional exponent. Thousands separators, currency signs, NaN and Infinity fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_money_text(text: Column) -> Column:
    """Text to DOUBLE after trimming U+0020 spaces; NULL for anything but a plain number that a
    DOUBLE can hold."""
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))
    return F.when(is_finite(value), value)


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_positive_amount(amount: Column) -> Column:
    """NULL, NaN, infinite, zero and negative amounts are not valid ledger amounts."""
    return F.coalesce(amount.isNotNull() & is_finite(amount) & (amount > 0), F.lit(False))


# Exact type for summing money: 38 digits, 6 after the point.
MONEY = "decimal(38,6)"
#: Larger amounts are summed as DOUBLE, so that no total can outgrow the exact type.
EXACT_BELOW = 1e18


def exact_part(x: Column) -> Column:
    """``x`` as an exact decimal; NULL for amounts too large for it."""
    return F.when(F.abs(x) < EXACT_BELOW, x).cast(MONEY)


def money_sum(x: Column) -> Column:
    """Sum money of any size as a DOUBLE.

    Amounts are summed as exact decimals, so usual totals carry no floating-point drift and do
    not depend on row order or partitioning. What the decimals cannot hold, very large amounts
    and digits past the sixth, is summed beside them as DOUBLE.
    """
    return _total(x, lambda part: F.sum(part))


def money_sum_over(x: Column, window) -> Column:
    """``money_sum`` as a window aggregate."""
    return _total(x, lambda part: F.sum(part).over(window))


def _total(x: Column, add) -> Column:
    exact = exact_part(x)
    rest = x.cast("double") - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.coalesce(add(exact).cast("double"), F.lit(0.0)) + add(rest)
