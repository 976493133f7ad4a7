"""Date and time utilities for UTC timestamps."""

import math
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    try_to_timestamp,
    unix_micros,
    when,
)

from moodwire.schemas import WIRE_TIME_PATTERN

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_WIRE_TIME = r"\A\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d:\d\d\z"
_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def duration_gcd(*durations: timedelta) -> timedelta:
    """Return the greatest common divisor of the given durations."""
    return timedelta(microseconds=math.gcd(*map(micros, durations)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned, half-open time bucket containing a timestamp."""
    return floor_div(unix_micros(timestamp), micros(width))


def slot_start(index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return timestamp_micros(index * micros(width))


def bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket."""
    return slot_start(slot(timestamp, width), width)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of milliseconds from ``start`` to ``end``, floored to an integer."""
    return floor_div(micros_between(start, end), micros(MILLISECOND))


def format_time(timestamp: Column, pattern: str, zone: str = "UTC") -> Column:
    """Format a timestamp in ``zone`` using ``to_csv``, since ``date_format`` takes no time zone."""
    options = {"timestampFormat": pattern, "timeZone": zone, "sep": "\t"}
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), options))


def parse_wire_time(text: Column) -> Column:
    """Parse a wire-format timestamp as UTC; return null for other formats or invalid dates."""
    with_offset = concat(text, lit("Z"))
    return when(
        text.rlike(_WIRE_TIME),
        try_to_timestamp(with_offset, lit(f"{WIRE_TIME_PATTERN}X")),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""
    with_offset = when(text.rlike(rf"{_ISO_TIME}{_ISO_OFFSET}\z"), text).when(
        text.rlike(rf"{_ISO_TIME}\z"), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp_ltz")
