"""Watermark-based jobs that emit each result once, when ingestion time has passed it, and then evict its state.

Each job runs two streaming queries. The first pre-aggregates every micro-batch of the log to eliminate hot keys, and
appends the summaries to a staging table (``feed``) with one heartbeat row (``is_tick``): the time before which the log
has been fully read. The second aggregates the staging table in append mode, with a watermark driven by the heartbeats.
A watermark on the log itself would advance with whichever file was read first, and drop other files' rows as late.
"""

import json
from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from slateworks.functions.events import FUNNEL, funnel_counts, is_event_type
from slateworks.functions.time import MINUTE, floor_time, duration_micros, shift_time
from slateworks.operators.relational import union_all
from slateworks.operators.running_state import FATIGUE_LIFETIME, USER_LIFETIME
from slateworks.sources import files
from slateworks.sources.arriving_files import EventLogSource
from slateworks.sources.event_log import EventLog
from slateworks.sources.keyed_table import KeyedTable
from slateworks.sources.tables import publish_if_absent, read_or_empty, stream_parquet
from slateworks.streaming.counters import FUNNEL_COLUMNS
from slateworks.streaming.runner import (
    guard_against_backfill,
    start_foreach_batch,
    with_checkpoint_and_trigger,
)
from slateworks.workspace import materialize

MINUTE_GRACE_PERIOD = 15 * MINUTE

_WATERMARK_POLICY_CONF_KEY = "spark.sql.streaming.multipleWatermarkPolicy"


class WatermarkJob(ABC):
    """Base class for watermark jobs with tables under ``path``. The ingestion clock is the max ``ingested_at`` so far.

    Files already in the log when it is read may be processed in any order. A row that arrives behind the clock is
    treated as ingested at the clock's current time, so it is not dropped and cannot change published results.
    """

    summary_schema: str
    closed_schema: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.feed_schema = StructType.fromDDL(
            f"time timestamp, is_tick boolean, {self.summary_schema}"
        )

    @abstractmethod
    def summarize(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Pre-aggregate a batch into staging rows, each with a ``time`` to compare with the watermark."""

    @abstractmethod
    def close(self, staged: DataFrame) -> DataFrame:
        """Build the streaming aggregation to publish. Heartbeats carry only a time and must produce no output."""

    def tick(self, clock: Column) -> Column:
        """Return the watermark for a given ingestion clock time."""
        return clock

    def start(
        self,
        source: EventLogSource,
        checkpoint_path: str,
        every: timedelta | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume both queries. Without ``every``, the first drains the log before the second starts."""
        if self.spark.conf.get(_WATERMARK_POLICY_CONF_KEY).lower() != "min":
            raise ValueError(
                f"{_WATERMARK_POLICY_CONF_KEY} must be min, or rows would be closed too early."
            )

        def stage_batch(batch: DataFrame, batch_id: int) -> None:
            clock_before, clock_after = self._advance_clock(
                source, batch, batch_id, checkpoint_path
            )
            summaries = self.summarize(
                batch.withColumn(
                    "ingested_at", F.greatest("ingested_at", clock_before)
                ),
                batch_id,
            )
            heartbeat = self.spark.range(0, 1, 1, 1).select(
                self.tick(clock_after).alias("time"), F.lit(True).alias("is_tick")
            )
            rows = summaries.unionByName(
                heartbeat.dropna(), allowMissingColumns=True
            ).select(*self.feed_schema.names)
            publish_if_absent(rows, f"{self.path}/feed", str(batch_id))

        write_batch = guard_against_backfill(
            EventLog(self.spark, source.path), checkpoint_path, stage_batch
        )
        staging_query = start_foreach_batch(
            source.stream(), write_batch, checkpoint_path, every, self.path
        )
        if every is None:
            staging_query.awaitTermination()

        staged = stream_parquet(self.spark, f"{self.path}/feed", self.feed_schema)
        # Spark uses the minimum of the two watermarks, so summaries ahead of the heartbeats do not advance it.
        watermarked = union_all(
            df.withWatermark("time", "0 seconds")
            for df in (staged, staged.filter("is_tick"))
        )
        writer = with_checkpoint_and_trigger(
            self.close(watermarked).writeStream.outputMode("append"),
            f"{checkpoint_path}/closing",
            every,
        )
        return [staging_query, writer.start(f"{self.path}/closed", "parquet")]

    def closed(self) -> DataFrame:
        """Return the finalized rows published so far. The output is append-only."""
        return read_or_empty(self.spark, f"{self.path}/closed", self.closed_schema)

    def _advance_clock(
        self,
        source: EventLogSource,
        batch: DataFrame,
        batch_id: int,
        checkpoint_path: str,
    ) -> list[Column]:
        """Return the clock before and after a batch. It is held back by unread files and persisted for replays."""

        def read_clock_state(state_batch_id: int) -> dict:
            return json.loads(
                files.read_text_file(
                    self.spark, f"{checkpoint_path}/clock/{state_batch_id}"
                )
                or "{}"
            )

        if not read_clock_state(batch_id):
            next_arrival = (
                source.next_arrival(batch, f"{checkpoint_path}/files")
                if source.batch_size
                else None
            )
            previous = {
                name: F.lit(read_clock_state(batch_id - 1).get(name))
                for name in ("newest", "clock")
            }
            max_ingested_at = F.greatest(
                F.unix_micros(F.max("ingested_at")), previous["newest"]
            )
            clock = F.greatest(
                F.least(max_ingested_at, F.lit(next_arrival)), previous["clock"]
            )
            clock_state = (
                batch.agg(max_ingested_at.alias("newest"), clock.alias("clock"))
                .first()
                .asDict()
            )
            files.write_text_atomic(
                self.spark,
                f"{checkpoint_path}/clock/{batch_id}",
                json.dumps(clock_state),
            )
        return [
            F.timestamp_micros(
                F.lit(read_clock_state(batch_id - lag).get("clock")).cast("long")
            )
            for lag in (1, 0)
        ]


class FinalizedMinuteCounts(WatermarkJob):
    """Per-minute funnel counts, published ``grace`` after the minute ends. Rows ingested from then on are corrections.

    The streaming state holds only the minutes that are still open.
    """

    summary_schema = closed_schema = (
        f"minute_start timestamp, events bigint, {FUNNEL_COLUMNS}"
    )

    def __init__(
        self, spark: SparkSession, path: str, grace: timedelta = MINUTE_GRACE_PERIOD
    ):
        super().__init__(spark, path)
        self.grace = grace
        self.corrections = KeyedTable(
            spark,
            f"{path}/corrections",
            ["minute_start"],
            self.closed_schema,
            _sum_by_minute,
        )

    def summarize(self, events: DataFrame, batch_id: int) -> DataFrame:
        minute = floor_time("ts", MINUTE)
        closes_at = shift_time(minute, MINUTE + self.grace)
        keys = (
            minute.alias("minute_start"),
            closes_at.alias("time"),
            (F.col("ingested_at") >= closes_at).alias("late"),
        )
        counts = materialize(
            events.groupBy(*keys).agg(F.count("*").alias("events"), *funnel_counts()),
            "minutes",
        )
        self.corrections.upsert(counts.filter("late"), batch_id)
        return counts.filter(~F.col("late"))

    def close(self, staged: DataFrame) -> DataFrame:
        return _sum_by_minute(staged, "time").filter(F.col("events") > 0).drop("time")

    def read(self) -> DataFrame:
        """Return per-minute counts by ``kind``: ``closed`` or ``open`` if on time, ``correction`` if late."""
        closed = self.closed()
        staged = read_or_empty(
            self.spark, f"{self.path}/feed", self.feed_schema, recursiveFileLookup=True
        )
        if (
            last_closed := closed.agg(F.unix_micros(F.max("minute_start"))).first()[0]
        ) is not None:
            staged = staged.filter(
                F.col("minute_start") > F.timestamp_micros(F.lit(last_closed))
            )
        open_counts = _sum_by_minute(staged.dropna(subset="minute_start"))
        counts_by_kind = {
            "closed": closed,
            "open": open_counts,
            "correction": self.corrections.read(),
        }
        combined = union_all(
            df.withColumn("kind", F.lit(kind)) for kind, df in counts_by_kind.items()
        )
        return combined.select("minute_start", "kind", "events", *FUNNEL)


class ExpiryNotices(WatermarkJob):
    """Emits one notice for each user state or fatigue counter that expires, even if its key is never seen again.

    Rows are grouped into session windows by ``ingested_at``. A session ends only after a gap longer than its TTL.
    The streaming state holds only unexpired sessions.
    """

    _LIFE = "kind string, user_id string, item_id string, live_since timestamp, expired_at timestamp"
    summary_schema = closed_schema = f"{_LIFE}, impressions bigint, clicks bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        user_lifetime: timedelta = USER_LIFETIME,
        fatigue_lifetime: timedelta = FATIGUE_LIFETIME,
    ):
        super().__init__(spark, path)
        self.user_lifetime = user_lifetime
        self.fatigue_lifetime = fatigue_lifetime

    def summarize(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Pre-aggregate into TTL-sized spans. No gap within a span exceeds the TTL, so its rows share one session."""

        def build_key(kind: str, item_id: Column, lifetime: timedelta) -> Column:
            return F.struct(
                F.lit(kind),
                item_id,
                floor_time("ingested_at", lifetime),
                F.lit(duration_micros(lifetime)),
            )

        fatigue_key = F.when(
            is_event_type("impression"),
            build_key("fatigue", F.col("item_id"), self.fatigue_lifetime),
        )
        key_type = "struct<kind string, item_id string, span timestamp, lifetime long>"
        keys = F.array_compact(
            F.array(
                build_key("user", F.lit(""), self.user_lifetime).cast(key_type),
                fatigue_key.cast(key_type),
            )
        )
        keyed_events = events.select(
            "user_id", "event_type", "ingested_at", F.inline(keys)
        )
        spans = keyed_events.groupBy(
            "kind", "user_id", "item_id", "span", "lifetime"
        ).agg(
            F.min("ingested_at").alias("live_since"),
            F.timestamp_micros(
                F.unix_micros(F.max("ingested_at")) + F.col("lifetime")
            ).alias("expired_at"),
            *funnel_counts("impressions", "clicks"),
        )
        return spans.withColumn("time", _scale_time_for_watermark(F.col("live_since")))

    def tick(self, clock: Column) -> Column:
        """Return a watermark just behind the clock, since a session expiring exactly now can still be extended."""
        return _scale_time_for_watermark(shift_time(clock, -timedelta.resolution))

    def close(self, staged: DataFrame) -> DataFrame:
        gap_micros = F.coalesce(
            F.unix_micros("expired_at") - F.unix_micros("live_since"), F.lit(1)
        )
        session_window = F.session_window(
            "time", F.make_interval(secs=gap_micros.cast("decimal(18,0)") / 1_000)
        )
        sessions = staged.groupBy("kind", "user_id", "item_id", session_window).agg(
            F.min("live_since").alias("live_since"),
            F.max("expired_at").alias("expired_at"),
            *[F.sum(name).alias(name) for name in ("impressions", "clicks")],
        )
        return sessions.filter(F.col("expired_at").isNotNull()).drop("session_window")


def _sum_by_minute(counts: DataFrame, *more_keys: str) -> DataFrame:
    return counts.groupBy("minute_start", *more_keys).agg(
        *[F.sum(name).alias(name) for name in ("events", *FUNNEL)]
    )


def _scale_time_for_watermark(timestamp: Column) -> Column:
    """Scale each microsecond up to a millisecond, because watermarks have only millisecond precision."""
    return F.timestamp_millis(F.unix_micros(timestamp))
