"""Date formatting, timestamp and week helpers. Results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MICROS_PER_HOUR = 3_600_000_000

_EPOCH = datetime(1970, 1, 1)
_MONDAY_OF_WEEK_ZERO = date(1969, 12, 29)

# yyyy-MM-ddTHH:mm:ss.SSS in 1900-2099, followed by a UTC offset of at most 18 hours.
_TIMESTAMP_PATTERN = (
    r"\A(19|20)\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"
    r"[+-]((0\d|1[0-7])[0-5]\d|1800)\z"
)


def _format_day_first(text: Column) -> Column:
    slash = F.lit("/")
    return F.concat(
        F.substring(text, 9, 2),
        slash,
        F.substring(text, 6, 2),
        slash,
        F.substring(text, 1, 4),
    )


def _extract_time_of_day(text: Column) -> Column:
    return F.substring(text, 12, 8)


def recut_date(text: Column) -> Column:
    """'2023-05-30T19:45:53.082-0800' as '30/05/2023 19:45:53'.

    The text is cut by position and never parsed, so readers see the author's local time and a
    malformed date cannot fail a report.
    """
    return F.concat(_format_day_first(text), F.lit(" "), _extract_time_of_day(text))


def format_title_time(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as '01/02/2024 (09:30:00)'."""
    text = timestamp.cast("string")
    return F.concat(
        _format_day_first(text), F.lit(" ("), _extract_time_of_day(text), F.lit(")")
    )


def instant_ms(text: Column) -> Column:
    """Parse a timestamp string to epoch milliseconds, returning null if it is invalid."""
    return F.unix_millis(
        F.when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast("timestamp")
    )


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds."""
    return (to_naive_utc(dt) - _EPOCH) // timedelta(milliseconds=1)


def ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return timestamp_literal(_EPOCH) + F.expr("INTERVAL '0.001' SECOND") * epoch_ms


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed between two TIMESTAMP_NTZ values."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("long")


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def whole_days_until(epoch_ms: Column, as_of: datetime) -> Column:
    """Count full 24-hour days from `epoch_ms` to `as_of`, clamped at 0. Null input returns null."""
    days = F.floor((F.lit(to_epoch_ms(as_of)) - epoch_ms) / MS_PER_DAY)
    return F.when(days < 0, 0).otherwise(days)


def week_number(epoch_ms: Column) -> Column:
    """Return a sequential week index, with weeks starting on Monday at 00:00 UTC."""
    offset_ms = (_EPOCH.date() - _MONDAY_OF_WEEK_ZERO).days * MS_PER_DAY
    return F.floor((epoch_ms + offset_ms) / (7 * MS_PER_DAY))


def week_start(week: Column) -> Column:
    """Return the date of the Monday that starts the given `week_number`."""
    return F.date_add(F.lit(_MONDAY_OF_WEEK_ZERO), (week * 7).cast("int"))
