"""Running state that depends on event order: recent clicks, and counters that reset after an inactivity gap.

A late event can merge two previously separate sessions, so state must not be evicted on timeout. Each batch stores
mergeable partial aggregates of its own events. Sessions are merged and expiry is applied at read time, only for the
requested users and scanning only their buckets.
"""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.operators import running_state as state
from slateworks.operators.recommend import ServingState
from slateworks.operators.running_state import (
    FATIGUE_LIFETIME,
    PAIR,
    RECENT_CLICKS,
    USER_LIFETIME,
)
from slateworks.sources.keyed_table import SNAPSHOT_TIME_COL
from slateworks.streaming.counters import FUNNEL_COLUMNS
from slateworks.streaming.runner import IncrementalJob, IncrementalTable
from slateworks.workspace import run_concurrently

_SPAN_COLUMNS = "span timestamp, first_ts timestamp, last_ts timestamp"


class RecentItems(IncrementalTable):
    """The ``count`` most recent clicks per user."""

    keys = ["user_id", "recency"]
    schema = (
        "user_id string, recency int, item_id string, ts timestamp, event_id string"
    )
    lookup_key = "user_id"

    def __init__(self, spark: SparkSession, path: str, count: int = RECENT_CLICKS):
        self.combine = partial(state.newest_clicks, count=count)
        super().__init__(spark, path)

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        return self.combine(state.clicks_of(batch))

    def read(self) -> DataFrame:
        return self.table.read().select(
            "user_id", "recency", "item_id", F.col("ts").alias("clicked_at")
        )


class FatigueCounts(IncrementalTable):
    """Impression counts per user-item pair, reset when the pair is inactive for longer than ``lifetime``."""

    keys = [*PAIR, "span"]
    schema = f"user_id string, item_id string, {_SPAN_COLUMNS}, seen bigint"
    combine = staticmethod(state.merge_fatigue_spans)
    lookup_key = "user_id"

    def __init__(
        self, spark: SparkSession, path: str, lifetime: timedelta = FATIGUE_LIFETIME
    ):
        super().__init__(spark, path)
        self.lifetime = lifetime

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        return state.fatigue_spans(batch, self.lifetime, _get_snapshot_columns(batch))

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the user-item pairs that have not expired at ``now`` (default: the current time)."""
        get_spans_since = partial(state.spans_since, self.table.read())
        return state.live_fatigue(
            get_spans_since, now or datetime.now(UTC), self.lifetime
        )


class UserState(IncrementalTable):
    """Per-user counters, category clicks and recent items, sharing one TTL that any event refreshes."""

    keys = ["user_id", "span", "category"]
    schema = f"user_id string, category string, {_SPAN_COLUMNS}, {FUNNEL_COLUMNS}, revenue decimal(20,2)"
    combine = staticmethod(state.merge_user_spans)
    lookup_key = "user_id"

    def __init__(
        self, spark: SparkSession, path: str, lifetime: timedelta = USER_LIFETIME
    ):
        super().__init__(spark, path)
        self.lifetime = lifetime
        self.recent = RecentItems(spark, f"{path}/recent")

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        return state.user_spans(batch, self.lifetime, _get_snapshot_columns(batch))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        writers = super().write_batch, self.recent.write_batch
        run_concurrently(
            batch.sparkSession,
            *[partial(writer, batch, batch_id) for writer in writers],
        )

    def read(
        self, now: datetime | None = None, user_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return unexpired user state at ``now`` (default: the current time), optionally filtered to ``user_ids``."""
        users = state.unexpired(
            state.user_state(self.table.read(user_ids), self.lifetime),
            now or datetime.now(UTC),
        )
        return state.with_recent_items(users, self.recent.table.read(user_ids))


class ItemSummaries(IncrementalTable):
    """Impressions and clicks per item, with the category and price tier of its latest impression."""

    keys = ["item_id"]
    schema = """
        item_id string, impressions bigint, clicks bigint,
        last_shown struct<ts timestamp, event_id string, category string, price_tier smallint>
    """
    combine = staticmethod(state.merge_item_summaries)

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        return state.item_summary(batch, _get_snapshot_columns(batch))

    def read(self) -> DataFrame:
        return state.item_state(self.table.read())


class ServingTables(IncrementalJob):
    """All state tables needed for serving, maintained under ``path`` from a single event stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.users = UserState(spark, f"{path}/users")
        self.items = ItemSummaries(spark, f"{path}/items")
        self.fatigue = FatigueCounts(spark, f"{path}/fatigue")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        jobs = self.users, self.items, self.fatigue
        run_concurrently(
            batch.sparkSession,
            *[partial(job.write_batch, batch, batch_id) for job in jobs],
        )

    def batches(self) -> int:
        """Return the number of batches committed to all three tables."""
        return min(
            job.table.versions() for job in (self.users, self.items, self.fatigue)
        )

    def serving_state(
        self,
        now: datetime,
        user_ids: DataFrame | None = None,
        snapshot_time: int | None = None,
    ) -> ServingState:
        """Return the serving state at ``now`` from the fully committed :meth:`batches`.

        Optionally restrict it to ``user_ids`` and to events up to ``snapshot_time``.
        """
        num_batches = self.batches()
        users, fatigue = (
            job.table.read(user_ids, num_batches, snapshot_time)
            for job in (self.users, self.fatigue)
        )
        items = self.items.table.read(before=num_batches, mark=snapshot_time)
        return ServingState.from_summaries(
            users, items, partial(state.spans_since, fatigue), now
        )


def _get_snapshot_columns(events: DataFrame) -> list[str]:
    """Return :data:`SNAPSHOT_TIME_COL`, if present, as an extra grouping key to support point-in-time reads."""
    return [SNAPSHOT_TIME_COL] if SNAPSHOT_TIME_COL in events.columns else []
