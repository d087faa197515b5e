"""Date, timestamp and hourly partition path helpers. The session time zone is UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_DATE_PATTERN = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def read_instant(text: Column) -> Column:
    """Parse an ISO date or date-time string as a timestamp, returning null for any other input.

    The time defaults to midnight and the time zone to UTC. The format is validated first because a
    plain cast would also accept "2025" or "10:30".
    """
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp"))


def epoch_instant(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if it overflows the date type (millions of years)."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.date_trunc("hour", timestamp)


def hour_path(timestamp: Column | str) -> Column:
    """Format a timestamp as an hourly partition path, ``yyyy/MM/dd/HH``."""
    return F.date_format(timestamp, "yyyy/MM/dd/HH")


def object_key() -> Column:
    """Build the object key of a response in the raw zone."""
    time_suffix = F.date_format(
        "fetched_at", "yyyy/MM/dd/HH/'data_'yyyyMMddHHmmss'.json'"
    )
    return F.concat_ws("/", F.lit("raw_data"), "api_name", "endpoint", time_suffix)


def lookback_hour(clock: datetime, lookback: timedelta) -> str:
    """Return the ``hour_path`` for ``clock - lookback``. A naive datetime is treated as UTC."""
    return (as_utc(clock) - lookback).strftime("%Y/%m/%d/%H")


def as_utc(clock: datetime | None) -> datetime:
    """Convert ``clock`` to UTC, or return the current time if it is None."""
    if clock is None:
        return datetime.now(timezone.utc)
    return (
        clock.astimezone(timezone.utc)
        if clock.tzinfo
        else clock.replace(tzinfo=timezone.utc)
    )


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime without losing precision."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
