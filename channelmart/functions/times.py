"""UTC date and time helpers. Results are independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_DATE_PATTERN = r"(?=\d{4}-\d\d-|\d{8})(\d{4})-?(\d\d)-?(\d\d)"
_ISO_TIME_PATTERN = (
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)"
)
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_now() -> datetime:
    return datetime.now(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a UTC timestamp literal from a datetime."""
    return F.lit(as_utc(dt))


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return (F.pmod(F.unix_seconds(timestamp), F.lit(86_400)) / 3_600).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def day_of_week(date: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date) - 1


def parse_instant(text: Column, *, time_required: bool = False) -> Column:
    """Parse an ISO-8601 calendar date and time, defaulting to UTC. Return null if invalid.

    A plain cast is too permissive (it accepts a bare year) and uses the session time zone when
    there is no offset. The input is therefore validated and, if needed, normalized before casting.
    """
    pattern = (
        rf"^{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}{'' if time_required else '?'}\z"
    )
    formatted = F.regexp_replace(text, pattern, "$1-$2-$3T$4:$5:$6.$7 UTC$8")
    zero_filled = F.regexp_replace(formatted, r"(?<=[T:.])(?=[:. ])", "0")
    normalized = F.when(text.rlike(pattern), F.rtrim(zero_filled, F.lit("Z")))
    return (
        F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )
