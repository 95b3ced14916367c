"""Traffic metrics from the event log: live funnel, coverage, hourly profile and impression concentration."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.functions.events import funnel_counts, is_event_type, sum_or_zero
from slateworks.functions.scores import rate_or_zero
from slateworks.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    timestamp_literal,
    utc_date,
    utc_hour,
)
from slateworks.operators.distributions import value_rank_counts, sum_of_largest
from slateworks.operators.relational import with_scalar_aggregates
from slateworks.operators.time_filters import recent_events

_COVERAGE_COLUMNS = {
    "user_count": "user_id",
    "item_count": "item_id",
    "session_count": "session_id",
}

# Sketches of 2^14 registers have a standard error of 0.8%.
_SKETCH_PRECISION = 14


def recent_funnel(
    events: DataFrame, now: datetime, lookback: timedelta = MINUTE
) -> DataFrame:
    """Return one row with the count of each funnel step over the lookback window."""
    return recent_events(events, now, lookback).agg(*funnel_counts())


def recent_ctr(
    events: DataFrame, now: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return one row with the raw ``ctr`` of all recent traffic. This is not the recommendation CTR."""
    return recent_funnel(events, now, lookback).select(
        rate_or_zero("clicks", "impressions").alias("ctr")
    )


def events_per_minute(
    events: DataFrame, now: datetime, lookback: timedelta = 15 * MINUTE
) -> DataFrame:
    """Count recent events by minute and type. Minutes with no events are omitted."""
    return (
        recent_events(events, now, lookback)
        .groupBy(floor_time("ts", MINUTE).alias("minute_start"), "event_type")
        .agg(F.count("*").alias("event_count"))
    )


def funnel_per_minute(events: DataFrame) -> DataFrame:
    """Compute funnel counts and raw CTR per minute. Accepts batch or streaming input."""
    minute_counts = events.groupBy(F.window("ts", "1 minute")).agg(*funnel_counts())
    count_cols = [name for name in minute_counts.columns if name != "window"]
    ctr = rate_or_zero("clicks", "impressions")
    return minute_counts.select(
        F.col("window.start").alias("minute_start"), *count_cols, ctr.alias("ctr")
    )


def freshness(events: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the seconds since the latest event, or -1 if there are no events.

    Older date partitions are scanned only if the recent ones are empty.
    """
    candidate_dfs = (
        recent_events(events, now, lookback) for lookback in (HOUR, DAY, 30 * DAY)
    )
    latest_events = next((df for df in candidate_dfs if not df.isEmpty()), events)
    age_seconds = (
        F.unix_micros(timestamp_literal(now)) - F.unix_micros(F.max("ts"))
    ) / 1e6
    return latest_events.agg(F.coalesce(age_seconds, F.lit(-1.0)).alias("freshness_s"))


def event_type_summary(events: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of each event type, including unknown types."""
    return events.groupBy("event_type").agg(
        F.count("*").alias("event_count"), F.max("ts").alias("latest_ts")
    )


def dataset_coverage(events: DataFrame) -> DataFrame:
    """Return one row with exact distinct counts of users, items and sessions, and the first and last date."""
    return events.agg(
        *[
            F.count_distinct(column).alias(name)
            for name, column in _COVERAGE_COLUMNS.items()
        ],
        utc_date(F.min("ts")).alias("first_date"),
        utc_date(F.max("ts")).alias("last_date"),
    )


def approx_daily_coverage(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7)
) -> DataFrame:
    """Estimate distinct users, items and sessions over rolling windows ending on each day that has events.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for longer windows.
    """
    # Hash the IDs first because sketches ignore empty strings.
    daily_sketches = events.groupBy(utc_date("ts").alias("day")).agg(
        F.count("*").alias("event_count"),
        *[
            F.hll_sketch_agg(F.xxhash64(column), _SKETCH_PRECISION).alias(name)
            for name, column in _COVERAGE_COLUMNS.items()
        ],
    )
    windows = [
        F.struct(
            F.date_add("day", day_offset).alias("event_date"),
            F.lit(num_days).alias("window_days"),
        )
        for num_days in window_days
        for day_offset in range(num_days)
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*windows)))
        .groupBy("event_date", "window_days")
        .agg(
            F.max("day").alias("last_day"),
            F.sum("event_count").alias("event_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _COVERAGE_COLUMNS
            ],
        )
        .filter(F.col("last_day") == F.col("event_date"))
        .drop("last_day")
    )


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Count impressions per UTC hour of day and flag the peak and trough, breaking ties by earliest hour."""
    impressions = events.filter(is_event_type("impression"))
    hourly_counts = impressions.groupBy(utc_hour("ts").alias("hour_of_day")).agg(
        F.count("*").alias("impressions")
    )
    extremes = hourly_counts.agg(
        F.min(F.struct(-F.col("impressions"), "hour_of_day")).alias("peak"),
        F.min(F.struct("impressions", "hour_of_day")).alias("trough"),
    )
    return with_scalar_aggregates(hourly_counts, extremes).select(
        "hour_of_day",
        "impressions",
        (F.col("hour_of_day") == F.col("peak.hour_of_day")).alias("is_peak"),
        (F.col("hour_of_day") == F.col("trough.hour_of_day")).alias("is_trough"),
        (F.col("impressions") / F.col("trough.impressions")).alias("ratio_to_trough"),
    )


def head_concentration(events: DataFrame, head_fraction: float = 0.25) -> DataFrame:
    """Return one row with the impression share of the top ``head_fraction`` of shown items, ranked by impressions."""
    item_counts = (
        events.filter(is_event_type("impression"))
        .groupBy("item_id")
        .agg(F.count("*").alias("impressions"))
    )
    head_stats = value_rank_counts(item_counts, [], "impressions").agg(
        sum_or_zero("tied").alias("shown_items"),
        F.ceil(sum_or_zero("tied") * head_fraction).alias("head_items"),
        sum_of_largest(
            "impressions", F.ceil(F.col("group_size") * head_fraction)
        ).alias("head_impressions"),
        sum_or_zero(F.col("impressions") * F.col("tied")).alias("total_impressions"),
    )
    return head_stats.withColumn(
        "head_share", rate_or_zero("head_impressions", "total_impressions")
    )
