"""Event log ingestion and export: topic streaming, CSV backfill, catalog reloads and retention."""

import uuid
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.functions.time import timestamp_literal
from slateworks.jobs.backfill import CATALOG_FILE, backfill, open_ledger
from slateworks.jobs.catalog import reload_catalog
from slateworks.plans.inputs import AS_OF, open_topic, read_events
from slateworks.schemas import EVENT_SCHEMA
from slateworks.sources import csv_files, messages
from slateworks.sources.event_log import RETENTION_DAYS, EventLog
from slateworks.sources.log_table import LogTable
from slateworks.sources.tables import read_table, replace_table
from slateworks.streaming.ingest import start_ingest
from slateworks.workspace import materialize, new_scratch_path, run_concurrently


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's well-formed JSON messages into typed events, one per message."""
    return messages.get_valid_messages(
        messages.parse_messages(read_table(spark, data_dir, "event_messages"))
    )


def quarantine_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's malformed messages with a rejection reason, so they can be fixed and resent."""
    return messages.quarantine(
        read_table(spark, data_dir, "event_messages"),
        new_scratch_path(spark, "quarantine"),
    )


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the event log and return it with new events flagged as ``inserted``."""
    log = EventLog.working_copy(read_events(spark, data_dir))
    topic = open_topic(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "ingest")
    now = datetime.now(UTC)
    query = start_ingest(
        topic,
        log,
        f"{scratch_dir}/quarantine",
        f"{scratch_dir}/progress",
        keep_days=None,
        clock=lambda: now,
    )
    query.awaitTermination()
    return log.read().select(
        *EVENT_SCHEMA.names,
        "event_date",
        (F.col("ingested_at") == timestamp_literal(now)).alias("inserted"),
    )


def load_event_csv_files(
    spark: SparkSession, data_dir: str, compression: str = "none"
) -> DataFrame:
    """Write the staged history to CSV files, plain or ``gzip``, and load their valid lines as typed events."""
    staging_dir = new_scratch_path(spark, "staging")
    csv_files.write_lines(
        read_table(spark, data_dir, "backfill_lines"), staging_dir, compression
    )
    return csv_files.read_event_files(spark, [staging_dir]).records.select(
        *csv_files.EVENT_FILE_SCHEMA.names
    )


def reload_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the stored catalog with the incoming catalog file and return the result."""
    scratch_dir = new_scratch_path(spark, "catalog")
    csv_path = f"{scratch_dir}/{CATALOG_FILE}"
    catalog_path = f"{scratch_dir}/catalog"
    run_concurrently(
        spark,
        partial(
            replace_table, read_table(spark, data_dir, "item_catalog"), catalog_path
        ),
        partial(
            csv_files.write_lines,
            read_table(spark, data_dir, "catalog_lines"),
            csv_path,
        ),
    )
    return reload_catalog(spark, csv_path, catalog_path)


def backfill_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted backfill on a copy of the event log and return a per-day report."""
    scratch_dir = new_scratch_path(spark, "backfill")
    staging_dir = f"{scratch_dir}/staging"
    ledger_path = f"{scratch_dir}/ledger"

    def write_staging_files() -> None:
        csv_files.write_lines(
            read_table(spark, data_dir, "backfill_lines"), staging_dir
        )
        csv_files.write_lines(
            read_table(spark, data_dir, "catalog_lines"),
            f"{staging_dir}/{CATALOG_FILE}",
        )

    log, *_ = run_concurrently(
        spark,
        partial(EventLog.working_copy, read_events(spark, data_dir)),
        partial(
            open_ledger(spark, ledger_path).upsert,
            read_table(spark, data_dir, "backfill_ledger"),
        ),
        write_staging_files,
    )
    return backfill(staging_dir, log, ledger_path, f"{scratch_dir}/catalog")


def expire_event_days(
    spark: SparkSession,
    data_dir: str,
    today: date = AS_OF.date(),
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Apply retention to a copy of the event log and report daily row counts before and after."""
    log = EventLog.working_copy(read_events(spark, data_dir))

    def count_rows_per_day(count_column: str) -> DataFrame:
        return log.read().groupBy("event_date").agg(F.count("*").alias(count_column))

    counts_before = replace_table(
        count_rows_per_day("rows_before"), new_scratch_path(spark, "days")
    )
    dropped_dates = log.expire(today, keep_days)
    daily_counts = counts_before.join(
        count_rows_per_day("rows_after"), "event_date", "left"
    ).fillna(0)
    return daily_counts.withColumn("dropped", F.col("event_date").isin(dropped_dates))


def retained_event_days(
    spark: SparkSession,
    data_dir: str,
    today: date = AS_OF.date(),
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Apply retention to a catalog table over a copy of the log and report daily stored and visible row counts."""
    log = EventLog.working_copy(read_events(spark, data_dir))
    table = LogTable(log, f"event_log_{uuid.uuid4().hex}")
    try:
        table.sync()
        table.expire(today, keep_days)
        visible_counts = materialize(
            table.read().groupBy("event_date").agg(F.count("*").alias("visible_rows")),
            "days",
        )
    finally:
        table.unregister()
    stored_counts = (
        log.read().groupBy("event_date").agg(F.count("*").alias("stored_rows"))
    )
    return stored_counts.join(visible_counts, "event_date", "left").fillna(0)


def export_event_days_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event log as daily gzipped CSV files in the backfill format and return their records as strings."""
    export_dir = new_scratch_path(spark, "export")
    csv_files.export_events(read_events(spark, data_dir), export_dir)
    return csv_files.read_export(spark, export_dir)


def replay_events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event log as keyed JSON messages and return them as seen by a consumer rebuilding its state."""
    topic = replace_table(
        messages.encode_events(read_events(spark, data_dir), AS_OF),
        new_scratch_path(spark, "topic"),
    )
    parsed = messages.parse_messages(messages.with_key_sequence(topic))
    return parsed.select(
        "msg_key", "user_seq", F.col("raw.ts").alias("ts_text"), "event.*"
    )
