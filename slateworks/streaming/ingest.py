"""Exactly-once ingestion from the raw event topic into the date-partitioned event log."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slateworks.functions.time import as_utc, timestamp_literal
from slateworks.schemas import MESSAGE_KEY
from slateworks.sources.day_table import DatePartitionedTable
from slateworks.sources.event_log import EventLog
from slateworks.sources.messages import deduplicate_events, rejected
from slateworks.sources.topics import Topic
from slateworks.streaming.readers import LOG_READER, ConsumerMetrics, start_consumer
from slateworks.workspace import run_concurrently

logger = logging.getLogger(__name__)


def ingest_batch(
    parsed: DataFrame, event_log: EventLog, quarantine_path: str, now: datetime
) -> tuple[int, int]:
    """Insert new events with ``ingested_at`` set to ``now``, quarantine malformed messages, and return both counts.

    Stored events are never overwritten. Incoming events are deduplicated against the log itself, so there is no
    watermark that would drop late events.
    """
    malformed = rejected(parsed)
    quarantine = DatePartitionedTable(
        parsed.sparkSession,
        quarantine_path,
        malformed.schema,
        "arrived_at",
        "arrival_date",
    )
    inserted_count, quarantined_count = run_concurrently(
        parsed.sparkSession,
        lambda: event_log.insert_absent(
            deduplicate_events(parsed).withColumn("ingested_at", timestamp_literal(now))
        ).count(),
        lambda: quarantine.append_absent(malformed, MESSAGE_KEY),
    )
    return inserted_count, quarantined_count


def start_ingest(
    topic: Topic,
    event_log: EventLog,
    quarantine_path: str,
    checkpoint_path: str,
    every: timedelta | None = None,
    keep_days: int | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    records: ConsumerMetrics | None = None,
) -> StreamingQuery:
    """Start or resume ingesting a topic. The topic's batch size does not affect the log's contents.

    If ``keep_days`` is set, :meth:`EventLog.expire` runs after each batch. Batch metrics go to ``records``, if given.
    """

    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        now = as_utc(clock())
        inserted_count, quarantined_count = ingest_batch(
            parsed, event_log, quarantine_path, now
        )
        logger.info(
            "batch %d: %d events inserted, %d messages quarantined",
            batch_id,
            inserted_count,
            quarantined_count,
        )
        if keep_days is not None:
            event_log.expire(now.date(), keep_days)

    return start_consumer(
        LOG_READER, topic, write_batch, checkpoint_path, every, records
    )
