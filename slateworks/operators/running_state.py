"""Running state for serving: user counters and category affinity, item counters, and impression fatigue.

State is based on event time, not arrival time. The aggregations accept batch or streaming DataFrames and produce
mergeable partial aggregates, so late events and batch boundaries never change a result.

State that expires after inactivity is pre-aggregated into *spans*: tumbling windows as long as the state's TTL.
No gap within a span can exceed the TTL, so each span belongs to exactly one activity session, and even a hot key
is reduced to a few rows before the shuffle. Aggregates can also be grouped by ``extra_keys`` and merged later.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.functions.events import (
    FUNNEL,
    funnel_counts,
    is_event_type,
    sum_money,
    revenue,
)
from slateworks.functions.time import as_utc, floor_time, timestamp_literal, shift_time
from slateworks.operators.relational import top_per_group, union_all
from slateworks.schemas import TIME_ORDER
from slateworks.workspace import materialize

# TTLs for idle state, and the maximum number of clicks in a user's history and in a request's context.
USER_LIFETIME = timedelta(days=30)
FATIGUE_LIFETIME = timedelta(hours=6)
RECENT_CLICKS = 50
CONTEXT_CLICKS = 20

PAIR = ["user_id", "item_id"]

# Returns the spans at or after the given span start, or all spans for None.
SpansSince = Callable[[datetime | None], DataFrame]

_LOOK_BACK_SPANS = (8, 64)


def unexpired(state: DataFrame, now: datetime) -> DataFrame:
    """Return the state rows that have not expired at ``now``."""
    return state.filter(F.col("expires_at") >= timestamp_literal(now))


def user_stats(events: DataFrame) -> DataFrame:
    """Compute each user's all-time funnel counts, revenue and last activity time."""
    return events.groupBy("user_id").agg(
        *funnel_counts(), revenue(), F.max("ts").alias("last_seen_ts")
    )


def category_clicks(events: DataFrame) -> DataFrame:
    """Count each user's all-time clicks per category."""
    return (
        events.filter(is_event_type("click"))
        .groupBy("user_id", "category")
        .agg(F.count("*").alias("clicks"))
    )


def item_summary(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Count impressions and clicks per item. ``last_shown`` holds the latest impression's category and price tier."""
    impression = F.when(
        is_event_type("impression"), F.struct(*TIME_ORDER, "category", "price_tier")
    )
    return (
        events.filter(is_event_type("impression", "click"))
        .groupBy("item_id", *extra_keys)
        .agg(
            *funnel_counts("impressions", "clicks"),
            F.max(impression).alias("last_shown"),
        )
    )


def merge_item_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`item_summary`."""
    return summaries.groupBy("item_id").agg(
        *_sums("impressions", "clicks"), F.max("last_shown").alias("last_shown")
    )


def item_state(summary: DataFrame) -> DataFrame:
    """Flatten an :func:`item_summary` to the serving schema."""
    return summary.select(
        "item_id",
        "impressions",
        "clicks",
        "last_shown.category",
        "last_shown.price_tier",
    )


def item_stats(events: DataFrame) -> DataFrame:
    """Return each item's all-time impressions and clicks, with its latest impression's category and price tier."""
    return item_state(item_summary(events))


def user_spans(
    events: DataFrame, ttl: timedelta = USER_LIFETIME, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate user activity per span. Clicks are grouped by category; all other events have a null category."""
    category = F.when(is_event_type("click"), F.col("category"))
    return events.groupBy(
        "user_id",
        floor_time("ts", ttl).alias("span"),
        category.alias("category"),
        *extra_keys,
    ).agg(*_bounds("ts", "ts"), *funnel_counts(), revenue())


def merge_user_spans(spans: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`user_spans`."""
    return spans.groupBy("user_id", "span", "category").agg(*_merged_activity())


def user_state(spans: DataFrame, ttl: timedelta = USER_LIFETIME) -> DataFrame:
    """Aggregate each user's latest activity session into counters, a ``category_clicks`` map and ``expires_at``."""
    per_category = (
        _last_run(spans, ["user_id"], ttl)
        .groupBy("user_id", "category")
        .agg(*_merged_activity())
    )
    click_entries = F.collect_list(
        F.when(F.col("category").isNotNull(), F.struct("category", "clicks"))
    )
    return (
        per_category.groupBy("user_id")
        .agg(
            *_merged_activity(),
            F.map_from_entries(F.sort_array(click_entries)).alias("category_clicks"),
        )
        .withColumnsRenamed({"first_ts": "live_since", "last_ts": "last_seen_ts"})
        .withColumn("expires_at", shift_time("last_seen_ts", ttl))
    )


def live_users(
    events: DataFrame, now: datetime, ttl: timedelta = USER_LIFETIME
) -> DataFrame:
    """Return the :func:`user_state` rows that have not expired at ``now``."""
    return unexpired(user_state(user_spans(events, ttl), ttl), now)


def clicks_of(events: DataFrame) -> DataFrame:
    """Select click events, with only the columns stored in a user's history."""
    return events.filter(is_event_type("click")).select(
        "user_id", *TIME_ORDER, "item_id"
    )


def newest_clicks(clicks: DataFrame, count: int = RECENT_CLICKS) -> DataFrame:
    """Return each user's latest ``count`` clicks, with a 1-based ``recency`` rank."""
    return top_per_group(
        clicks, ["user_id"], [F.desc(name) for name in TIME_ORDER], count, "recency"
    )


def with_recent_items(
    users: DataFrame, clicks: DataFrame, count: int = RECENT_CLICKS
) -> DataFrame:
    """Add ``recent_items`` to :func:`user_state`: items clicked in the latest activity session, newest first."""
    newest_first = F.sort_array(F.collect_list(F.struct("recency", "ts", "item_id")))
    histories = (
        newest_clicks(clicks, count)
        .groupBy("user_id")
        .agg(newest_first.alias("history"))
    )
    unexpired_clicks = F.filter(
        "history", lambda click: click.ts >= F.col("live_since")
    )
    recent_items = F.coalesce(unexpired_clicks.item_id, F.array().cast("array<string>"))
    return users.join(histories, "user_id", "left").select(
        *users.columns, recent_items.alias("recent_items")
    )


def lists_as_text(users: DataFrame) -> DataFrame:
    """Serialize ``category_clicks`` as ``drama=2,news=1`` and ``recent_items`` as ``a,b``; empty strings if empty."""
    entries = F.transform(
        F.sort_array(F.map_entries("category_clicks")),
        lambda entry: F.concat_ws("=", entry.key, entry.value),
    )
    return users.withColumns(
        {
            "category_clicks": F.concat_ws(",", entries),
            "recent_items": F.concat_ws(",", "recent_items"),
        }
    )


def fatigue_spans(
    events: DataFrame, ttl: timedelta = FATIGUE_LIFETIME, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Count impressions per user, item and span."""
    return (
        events.filter(is_event_type("impression"))
        .groupBy(*PAIR, floor_time("ts", ttl).alias("span"), *extra_keys)
        .agg(*_bounds("ts", "ts"), F.count("*").alias("seen"))
    )


def merge_fatigue_spans(spans: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`fatigue_spans`."""
    return spans.groupBy(*PAIR, "span").agg(
        *_bounds("first_ts", "last_ts"), *_sums("seen")
    )


def fatigue_state(spans: DataFrame, ttl: timedelta = FATIGUE_LIFETIME) -> DataFrame:
    """Return the impression count, time bounds and ``expires_at`` of each user-item pair's latest activity session."""
    return (
        _last_run(spans, PAIR, ttl)
        .groupBy(*PAIR)
        .agg(*_sums("seen"), *_bounds("first_ts", "last_ts"))
        .withColumn("expires_at", shift_time("last_ts", ttl))
    )


def spans_since(spans: DataFrame, start: datetime | None) -> DataFrame:
    """Return the spans at or after ``start``, or all spans if ``start`` is None."""
    return spans.filter(F.col("span") >= start) if start else spans


def live_fatigue(
    spans: SpansSince, now: datetime, ttl: timedelta = FATIGUE_LIFETIME
) -> DataFrame:
    """Return ``seen`` and ``expires_at`` for the user-item pairs that have not expired at ``now``.

    Nearly all active sessions began within the last few spans. The lookback is extended only for pairs whose
    session may have begun earlier.
    """
    current_span = as_utc(now) - (as_utc(now) - datetime.fromtimestamp(0, UTC)) % ttl
    resolved_dfs, pending_df = [], None
    for start in [
        *(current_span - num_spans * ttl for num_spans in _LOOK_BACK_SPANS),
        None,
    ]:
        candidate_spans = (
            spans(start)
            if pending_df is None
            else spans(start).join(pending_df, PAIR, "left_semi")
        )
        sessions = materialize(
            unexpired(fatigue_state(candidate_spans, ttl), now), "fatigue"
        )
        may_be_truncated = F.col("first_ts") < start + ttl if start else F.lit(False)
        resolved_dfs.append(sessions.filter(~may_be_truncated))
        if (pending_df := sessions.filter(may_be_truncated)).isEmpty():
            break
    return union_all(resolved_dfs).select(*PAIR, "seen", "expires_at")


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _bounds(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_ts"), F.max(end_col).alias("last_ts")]


def _merged_activity() -> list[Column]:
    return [
        *_bounds("first_ts", "last_ts"),
        *_sums(*FUNNEL),
        sum_money("revenue").alias("revenue"),
    ]


def _last_run(spans: DataFrame, keys: Sequence[str], ttl: timedelta) -> DataFrame:
    """Return each key's latest activity session: the spans since its last inactivity gap longer than ``ttl``."""
    key_window = Window.partitionBy(*keys).orderBy("first_ts")
    previous_expiry = shift_time(
        F.max("last_ts").over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        ttl,
    )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        spans.withColumn(
            "_restart", F.when(F.col("first_ts") > previous_expiry, F.col("first_ts"))
        )
        .withColumn("_restart", F.max("_restart").over(unbounded_window))
        .filter(F.col("_restart").isNull() | (F.col("first_ts") >= F.col("_restart")))
        .drop("_restart")
    )
