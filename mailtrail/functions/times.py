"""Timestamp and UTC calendar functions that don't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    month,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_WITH_ZONE_PATTERN = _ISO_DATETIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"
_ISO_WITHOUT_ZONE_PATTERN = _ISO_DATETIME_PATTERN + r"\z"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC; return null for any other input.

    A plain cast would accept '2025' or '09:30' and default to the session time zone. Casting is
    safe for the common UTC format, so that format skips the slower regex checks.
    """
    is_utc_format = text.endswith("Z") & (substring(text, 11, 1) == "T")
    with_zone = when(is_utc_format | text.rlike(_ISO_WITH_ZONE_PATTERN), text).when(
        text.rlike(_ISO_WITHOUT_ZONE_PATTERN), concat(text, lit("Z"))
    )
    return with_zone.try_cast("timestamp")


def instant_text(instant: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC with microsecond precision."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(instant), epoch)
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("Z"))


def event_timestamp() -> Column:
    """Return the event's `completion_time`, falling back to its message's `mail_time`."""
    return coalesce(col("completion_time"), parse_iso_timestamp(col("mail_time")))


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the timestamp's period index since the epoch. The period must be whole seconds."""
    return floor(unix_seconds(instant) / (period_micros // SECOND))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(instant, HOUR), lit(24)).cast("int")


def utc_weekday(instant: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_day(instant)) + 1


def utc_monday(instant: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return trunc(utc_day(instant), "week")


def truncate_to_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(period_number(instant, HOUR) * HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds; negative if `end` is before `start`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / SECOND


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """Add a fixed duration to `instant`. Unlike a day interval, this ignores daylight saving."""
    return timestamp_micros(unix_micros(instant) + micros)


def trailing_days_window(partition_col: str, date_col: str, days: int) -> WindowSpec:
    """Return a trailing window of `days` calendar days, for tables with one row per key and day."""
    return (
        Window.partitionBy(partition_col)
        .orderBy(unix_date(date_col))
        .rangeBetween(1 - days, 0)
    )


def hour_partitions(instant: Column | str) -> dict[str, Column]:
    """Return the load output's partition columns: zero-padded UTC year, month, day and hour."""
    day = utc_day(instant)
    parts = {
        "year": (year(day), 4),
        "month": (month(day), 2),
        "day": (dayofmonth(day), 2),
        "hour": (utc_hour(instant), 2),
    }
    return {
        name: lpad(part.cast("string"), width, "0")
        for name, (part, width) in parts.items()
    }


def hour_path(instant: Column | str) -> Column:
    """Return a timestamp's partition path, such as 'year=2025/month=01/day=07/hour=04'."""
    segments = (
        concat(lit(f"{name}="), part) for name, part in hour_partitions(instant).items()
    )
    return concat_ws("/", *segments)
