"""Exact decimal arithmetic and formatting for amounts. Currencies are never converted."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    try_divide,
    try_mod,
    when,
)

from ledgerhound.schemas import AMOUNT, TOTAL


def rounded_mean(total: Column, count: Column, result_type: str = AMOUNT) -> Column:
    """Return ``total / count`` rounded half away from zero to two decimals; null if count is 0.

    ``avg`` keeps only six decimals, so rounding its result would cause double rounding.
    """
    return F.round(try_divide(total.cast(TOTAL), count), 2).cast(result_type)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimals; null if the denominator is 0.

    Dividing two high-precision decimals keeps too few digits to round correctly, so the
    quotient is computed in integer hundredths.
    """
    abs_numerator = F.abs(numerator).cast("decimal(30,2)")
    abs_denominator = F.abs(denominator).cast("decimal(30,2)")
    dividend = abs_numerator * 200 + abs_denominator
    divisor = abs_denominator * 2
    magnitude = try_divide(dividend - try_mod(dividend, divisor), divisor * 100).cast(
        TOTAL
    )
    return when((numerator < 0) == (denominator < 0), magnitude).otherwise(-magnitude)


def format_percent(part: Column, total: Column) -> Column:
    """Format ``part / total`` as a percentage, e.g. ``12.34%``, ``12.5%`` or ``100.0%``."""
    percent = rounded_ratio(part.cast(TOTAL) * 100, total).cast("string")
    return concat(regexp_replace(percent, "0$", ""), lit("%"))


def format_money(amount: Column | str) -> Column:
    """Format an amount with thousands separators and two decimals, e.g. ``12,345.60``."""
    return format_number(amount, 2)
