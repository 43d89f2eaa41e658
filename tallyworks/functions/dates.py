"""Date and time expressions for timezone-naive values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY, SATURDAY, SUNDAY = 0, 5, 6
SECONDS_PER_DAY = 86400

_EPOCH_SECONDS_TYPE = "decimal(18,6)"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for malformed or invalid values."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch as an exact decimal, so sums have no rounding error."""
    return (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        _EPOCH_SECONDS_TYPE
    )


def days_between(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional days of 86,400 seconds."""
    return (end - start).cast(_EPOCH_SECONDS_TYPE).cast("double") / SECONDS_PER_DAY


def week_start(date: Column, first_day: int = SUNDAY) -> Column:
    """Truncate ``date`` to the start of its week, which begins on ``first_day`` (Monday=0, Sunday=6)."""
    return F.date_sub(date, F.pmod(F.weekday(date) - first_day, F.lit(7)))


def year_and_week(date: Column) -> dict[str, Column]:
    """Return the calendar ``year`` and ISO ``week`` columns. For example, 2021-01-01 yields 2021 and 53."""
    return {"year": F.year(date), "week": F.weekofyear(date)}


def format_time_of_day(timestamp: Column) -> Column:
    """Format as ``HH:mm:ss``. Avoids ``date_format``, which shifts times in the session time zone's DST gap."""
    return F.format_string(
        "%02d:%02d:%02d", F.hour(timestamp), F.minute(timestamp), F.second(timestamp)
    )
