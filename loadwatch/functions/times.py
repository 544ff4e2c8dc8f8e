"""UTC time expressions that are independent of the session time zone.

Load records serialize timestamps as "wire time": UTC strings formatted as yyyy-MM-dd-HH:mm:ss.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_WIRE_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def utc(year: int, month: int, day: int, *time_parts: int) -> datetime:
    return datetime(year, month, day, *time_parts, tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return utc(day.year, day.month, day.day)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_wire_time(text: Column | str) -> Column:
    """Parse a wire time string to a timestamp; return null for malformed input or invalid dates."""
    timestamp_ntz = F.overlay(text, F.lit("T"), 11).try_cast("timestamp_ntz")
    epoch_seconds = (timestamp_ntz - F.expr(_EPOCH)).cast("long")
    return F.when(
        F.rlike(text, F.lit(_WIRE_TIME_PATTERN)), F.timestamp_seconds(epoch_seconds)
    )


def format_wire_time(timestamp: Column | str) -> Column:
    """Format a timestamp as wire time, truncating fractional seconds."""
    return F.overlay(format_utc(timestamp), F.lit("-"), 11)


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC."""
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), F.expr(_EPOCH)).cast(
        "string"
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        interval_index(timestamp, timedelta(days=1)).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to its month, the partition key for tables with few rows per day."""
    return F.trunc(day, "month")


def interval_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the number of whole intervals of `length` between the Unix epoch and `timestamp`."""
    if length < timedelta(seconds=1) or length.microseconds:
        raise ValueError("an interval must be a positive number of whole seconds")
    return F.floor(F.unix_seconds(timestamp) / length.total_seconds())


def interval_start(timestamp: Column | str, length: timedelta) -> Column:
    """Return the start of the epoch-aligned interval of `length` that contains `timestamp`."""
    return F.timestamp_micros(interval_index(timestamp, length) * to_micros(length))


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds after truncating both timestamps to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)
