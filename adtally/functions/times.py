"""Timestamp and date helpers for log fields. Results are UTC regardless of the session or system time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    instr,
    lit,
    octet_length,
    timestamp_micros,
    timestamp_seconds,
    trim,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_STANDARD_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_FIRST_COLON_POSITION = len("yyyy-MM-dd HH:")


def read_time(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd[ HH:mm:ss[.fraction][offset]]`` timestamp, defaulting to UTC; null if invalid.

    The format is validated first because a plain cast treats ``1709`` as a year and ``10:00:00`` as a time today.
    Nearly all timestamps have no fraction or offset, so a cheaper length and colon check serves as a fast path.
    """
    trimmed = trim(text)
    is_standard_format = (octet_length(text) == _STANDARD_TIMESTAMP_LENGTH) & (
        instr(text, ":") == _FIRST_COLON_POSITION
    )
    with_offset = (
        when(is_standard_format, concat(text, lit("Z")))
        .when(
            trimmed.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            concat(trimmed, lit("Z")),
        )
        .when(
            trimmed.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            trimmed,
        )
        .when(trimmed.rlike(rf"^{_DATE_PATTERN}\z"), concat(trimmed, lit(" 00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def parse_day_column(col_name: str) -> Column:
    """Parse a day key column as a date; null unless it is a valid date in strict ``yyyy-MM-dd`` format."""
    return when(
        col(col_name).rlike(rf"^{_DATE_PATTERN}\z"), col(col_name).try_cast("date")
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def day_start(day: Column) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY)


def utc_day(timestamp: Column | str) -> Column:
    """Return a timestamp's day key: its UTC date as a ``yyyy-MM-dd`` string."""
    return utc_date(timestamp).cast("string")


def local_day(timestamp: Column | str, time_zone: str) -> Column:
    """Return a timestamp's ``yyyy-MM-dd`` date string in a time zone such as ``+08:00`` or ``Europe/Paris``."""
    return utc_day(from_utc_timestamp(timestamp, time_zone))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Unlike adding an interval, this ignores daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def parse_day(text: str) -> date:
    """Parse a date argument. Only ``yyyy-MM-dd`` is accepted, since day keys are compared as strings."""
    day = date.fromisoformat(text)
    if day.isoformat() != text:
        raise ValueError(f"a day is written yyyy-MM-dd, not {text!r}")
    return day


def current_day() -> str:
    return datetime.now(UTC).date().isoformat()


def shift_day(day: str, days: int) -> str:
    return (parse_day(day) + timedelta(days)).isoformat()


def day_range(first_day: str, last_day: str) -> list[str]:
    """Return all day keys from ``first_day`` to ``last_day``, inclusive."""
    num_days = (parse_day(last_day) - parse_day(first_day)).days + 1
    if num_days < 1:
        raise ValueError(f"the last day {last_day} is before the first day {first_day}")
    return [shift_day(first_day, offset) for offset in range(num_days)]


def between_days(first_day: str, last_day: str) -> Column:
    """Check that the day key ``pt`` is in an inclusive date range. Enables partition pruning on an archive."""
    days = day_range(first_day, last_day)
    return col("pt").between(days[0], days[-1])
