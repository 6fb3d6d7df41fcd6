"""Exact arithmetic for percentages and money, so results do not depend on partitioning."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordergauge.functions.times import as_column

# Counts up to this limit can be rounded with 64-bit integers, which are much faster than decimals.
_MAX_SAFE_LONG_COUNT = 10**14


def wide(count: Column | str) -> Column:
    """Cast a count to decimal so that multiplying counts cannot overflow."""
    return as_column(count).cast("decimal(19,0)")


def basis_points(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two bigint counts in basis points, rounded half up.

    The result is null if ``denominator`` is 0 or null.
    """

    def divide_half_up(convert: Callable[[Column | str], Column]) -> Column:
        return F.call_function(
            "div",
            convert(numerator) * 20_000 + convert(denominator),
            convert(denominator) * 2,
        )

    divisor = as_column(denominator)
    return F.when(divisor > _MAX_SAFE_LONG_COUNT, divide_half_up(wide)).when(
        divisor != 0, divide_half_up(as_column)
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded half up to two decimals; null if ``denominator`` is 0 or null."""
    return basis_points(numerator, denominator) / 100.0


def total(count: Column | str, condition: Column | None = None) -> Column:
    """Sum a count column, optionally only where ``condition`` holds; 0 if no rows match."""
    values = (
        as_column(count) if condition is None else F.when(condition, as_column(count))
    )
    return F.coalesce(F.sum(values), F.lit(0))


def to_money(amount: Column | str) -> Column:
    """Cast an amount to decimal, since sums of doubles lose cent precision in the trillions.

    Non-numeric amounts and amounts of 1e26 or more raise an error regardless of ANSI mode.
    """
    decimal_amount = as_column(amount).try_cast("decimal(32,6)")
    cast_error = F.raise_error(F.format_string("%s is no amount of money", amount))
    return F.when(as_column(amount).isNotNull(), F.coalesce(decimal_amount, cast_error))


def sum_money(amount: Column) -> Column:
    """Sum decimal amounts and round to the cent, as a double; 0 if there are no amounts."""
    overflowed = F.sum(amount).isNull() & (F.count(amount) > 0)
    overflow_error = F.raise_error("a sum of money is too large")
    return F.when(overflowed, overflow_error).otherwise(
        F.round(total(amount), 2).cast("double")
    )
