"""Date and timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert ``timestamp_ntz`` values through
the session time zone, where daylight saving can shift them. These expressions avoid that.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def date_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(date_of(timestamp), "month")


def day_literal(day: date | None) -> Column:
    """Return a date literal that does not depend on the time zone."""
    return F.lit(day and day.isoformat()).cast("date")


def time_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal that does not depend on the time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(day: Column | str) -> Column:
    """Truncate a date or timestamp to midnight, as a ``timestamp_ntz``."""
    return date_of(day).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY
