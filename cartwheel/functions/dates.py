"""Column expressions for parsing and comparing timezone-naive timestamps (``timestamp_ntz``).

All marketplace timestamps share one time reference. Nothing here uses the session time zone, so
results are the same in every zone and across daylight saving changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"


def read_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``.

    Leading and trailing spaces are ignored. Anything else, including invalid dates, becomes null.
    """
    matches_format = text.rlike(rf"\A *{_DATE}(?:[ T]{_TIME})? *\z")
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def read_exact_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format; anything else becomes null."""
    return F.when(text.rlike(rf"\A{_DATE} {_TIME}\z"), text.try_cast("timestamp_ntz"))


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a timezone-naive timestamp."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(day_of(column), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` that contains ``timestamp``."""
    elapsed = (timestamp - start_of_day(date.min)).cast("bigint")
    return F.floor(elapsed / seconds)
