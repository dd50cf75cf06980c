"""Date, hour and duration expressions for timestamps.

Everything uses integer arithmetic on epoch microseconds, independent of the session time zone.
Timestamps are passed as column names or SQL expressions; durations are in microseconds.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_micros, weekday

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
# The feeds' local time zone is UTC+8, without daylight saving.
LOCAL_OFFSET = 8 * HOUR


def _floor_div(dividend: str, divisor: int) -> str:
    return f"((({dividend}) - pmod({dividend}, {divisor}L)) div {divisor}L)"


def _time_bucket(timestamp: str, width: int, offset: int) -> str:
    return _floor_div(f"unix_micros({timestamp}) + {offset}L", width)


def slot(timestamp: str, width: int, offset: int = 0) -> Column:
    """Return the epoch-based index of the `width`-sized time bucket for `timestamp + offset`."""
    return expr(_time_bucket(timestamp, width, offset))


def hour_start(timestamp: str) -> Column:
    return expr(f"timestamp_micros({_time_bucket(timestamp, HOUR, 0)} * {HOUR}L)")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date used to partition tables.

    A UTC offset can push a placeholder timestamp outside the years 1 to 9999. The date is clamped
    to that range so that every partition value can be represented as a Python date.
    """
    day = f"date_from_unix_date(int({_time_bucket(timestamp, DAY, 0)}))"
    clamped = f"least(greatest({day}, DATE'{date.min}'), DATE'{date.max}')"
    return expr(f"if({timestamp} IS NULL, NULL, {clamped})")


def local_day(timestamp: str) -> Column:
    return expr(
        f"date_from_unix_date(int({_time_bucket(timestamp, DAY, LOCAL_OFFSET)}))"
    )


def local_hour(timestamp: str) -> Column:
    return expr(f"int(pmod({_time_bucket(timestamp, HOUR, LOCAL_OFFSET)}, 24))")


def is_weekend(timestamp: str) -> Column:
    """Check whether the local day is a Saturday or a Sunday."""
    return weekday(local_day(timestamp)) >= 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded toward negative infinity."""
    return expr(_floor_div(f"unix_micros({end}) - unix_micros({start})", SECOND))


def local_to_utc(local_datetime: str) -> Column:
    """Convert a timezone-naive local datetime to a UTC timestamp."""
    since_epoch = f"({local_datetime}) - TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    seconds = f"cast(cast({since_epoch} AS INTERVAL SECOND) AS decimal(20, 6))"
    return expr(f"timestamp_micros(bigint({seconds} * {SECOND}) - {LOCAL_OFFSET}L)")
