"""Event-time filters. They also prune partitions when the log is partitioned by date."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.functions.time import as_utc


def trailing_window(
    events: DataFrame, window_end: datetime, duration: timedelta
) -> DataFrame:
    """Return events with ``window_end - duration <= ts < window_end``, so consecutive windows do not overlap."""
    end = as_utc(window_end)
    start = end - duration
    if "event_date" in events.columns:
        events = events.filter(F.col("event_date").between(start.date(), end.date()))
    return events.filter((F.col("ts") >= start) & (F.col("ts") < end))


def recent_events(events: DataFrame, now: datetime, lookback: timedelta) -> DataFrame:
    """Return events with ``ts > now - lookback``. Live views have no upper bound, as client clocks may run ahead."""
    start = as_utc(now) - lookback
    if "event_date" in events.columns:
        events = events.filter(F.col("event_date") >= start.date())
    return events.filter(F.col("ts") > start)


def events_since(events: DataFrame, start: datetime | None) -> DataFrame:
    """Return events with ``ts >= start``, or all events if ``start`` is None."""
    return recent_events(events, start, timedelta.resolution) if start else events
