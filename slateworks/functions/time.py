"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Sentinel values, in epoch microseconds, that sort before and after any real timestamp.
START_OF_TIME, END_OF_TIME = -(2**62), 2**62


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.lit(as_utc(dt))


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return duration_micros(as_utc(dt) - datetime.fromtimestamp(0, UTC))


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    """Return ``ts + offset`` in elapsed time."""
    return F.timestamp_micros(F.unix_micros(ts) + duration_micros(offset))


def floor_time(ts: Column | str, period: timedelta) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned period."""
    ts_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        ts_micros - F.pmod(ts_micros, F.lit(duration_micros(period)))
    )


def ceil_time(ts: Column | str, period: timedelta) -> Column:
    """Return the first epoch-aligned period boundary at or after ``ts``."""
    return floor_time(shift_time(ts, period - timedelta.resolution), period)


def window_ends(ts: Column | str, length: timedelta, slide: timedelta) -> Column:
    """Return the end times of all sliding windows ``[end - length, end)`` that contain ``ts``."""
    start = floor_time(ts, slide)
    return F.array(
        *[shift_time(start, slide * step) for step in range(1, length // slide + 1)]
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / HOUR.total_seconds()), F.lit(24)).cast(
        "int"
    )


def format_iso_timestamp(ts: Column | str, fraction_digits: int = 6) -> Column:
    """Format ``ts`` as ISO-8601, e.g. ``2026-02-01T08:05:09.120000+00:00``. Extra digits are truncated, not rounded."""
    ts_micros = F.unix_micros(ts)
    # Avoid date_format: it converts through the session time zone and shifts times that fall in a DST gap.
    wall_clock = F.timestamp_add(
        "MICROSECOND", ts_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")
    iso_seconds = F.overlay(F.substring(wall_clock, 1, 19), F.lit("T"), 11)
    fraction = F.lpad(F.pmod(ts_micros, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(
        iso_seconds,
        F.lit("."),
        F.substring(fraction, 1, fraction_digits),
        F.lit("+00:00"),
    )
