"""Resumable backfill of the event log from staged CSV files.

The staging directory contains the catalog as ``items.csv``, each day's events as ``events_YYYYMMDD_NNN.csv``, and
events from that day's sessions that spill over past midnight as ``spill_YYYYMMDD_NNN.csv``. Any file may be gzipped.
"""

import logging
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.functions.events import funnel_counts, revenue
from slateworks.functions.time import utc_date
from slateworks.jobs.catalog import reload_catalog
from slateworks.jobs.validation import validate_log
from slateworks.operators.relational import first_per_key
from slateworks.schemas import EVENT_KEY, EVENT_LOG_SCHEMA, LEDGER_SCHEMA
from slateworks.sources.csv_files import FILE_ORDER, read_event_files
from slateworks.sources.event_log import EventLog
from slateworks.sources.files import list_files
from slateworks.sources.keyed_table import KeyedTable
from slateworks.sources.tables import create_small_df

logger = logging.getLogger(__name__)

CATALOG_FILE = "items.csv"
DAYS_PER_BATCH = 14

# These match the end of a path, including the optional ``piece=N`` suffix of a large file that was split into chunks.
_FILE_SUFFIX_PATTERN = r"(?:_\d+)?\.csv(?:\.gz)?(?:/piece=\d+/[^/]+)?$"
_DAY_FILE_PATTERN = r"[/=]events_(\d{8})" + _FILE_SUFFIX_PATTERN
_SPILL_FILE_PATTERN = r"[/=]spill_\d{8}" + _FILE_SUFFIX_PATTERN


def open_ledger(spark: SparkSession, path: str) -> KeyedTable:
    """Open the ledger table that tracks fully loaded days."""
    return KeyedTable(spark, path, ["load_day"], LEDGER_SCHEMA)


def backfill(
    staging_dir: str,
    log: EventLog,
    ledger_path: str,
    catalog_path: str,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Load the catalog, overwrite each staged day not in the ledger, insert spillover events and validate the log.

    Returns one row per day with this run's load status and the log's current totals. Validation failures are
    reported but not raised.
    """
    spark = log.spark
    ledger = open_ledger(log.spark, ledger_path)
    catalog = reload_catalog(spark, f"{staging_dir}/{CATALOG_FILE}", catalog_path)

    paths = list_files(spark, staging_dir)
    paths_by_day: dict[date, list[str]] = {}
    for path in paths:
        if day_match := re.search(_DAY_FILE_PATTERN, path):
            paths_by_day.setdefault(date.fromisoformat(day_match[1]), []).append(path)
    completed_days = [
        row.load_day for row in ledger.read().select("load_day").collect()
    ]
    pending_days = sorted(set(paths_by_day) - set(completed_days))
    logger.info(
        "%d staged days, %d of them still to load", len(paths_by_day), len(pending_days)
    )

    for days in batched(pending_days, days_per_step):
        row_counts = _overwrite_day_partitions(
            log, days, [path for day in days for path in paths_by_day[day]]
        )
        entries = [
            {
                "load_day": day,
                "row_count": row_counts[day],
                "finished_at": datetime.now(UTC),
            }
            for day in days
        ]
        ledger.upsert(create_small_df(spark, entries, LEDGER_SCHEMA))

    # Insert spillover events last: overwriting the partition they belong to would delete them.
    spillover = read_event_files(
        spark, [path for path in paths if re.search(_SPILL_FILE_PATTERN, path)]
    ).records
    inserted = log.insert_absent(_deduplicate_events(spillover))

    validate_log(log.read(), catalog, strict=False)
    return _build_daily_report(
        log.read(), ledger.read(), inserted, completed_days, pending_days
    )


def _deduplicate_events(records: DataFrame) -> DataFrame:
    return first_per_key(records, EVENT_KEY, FILE_ORDER).select(*EVENT_LOG_SCHEMA.names)


def _overwrite_day_partitions(
    log: EventLog, days: Sequence[date], paths: list[str]
) -> dict[date, int]:
    records = read_event_files(log.spark, paths).records
    matches_file_date = utc_date("ts") == F.to_date(
        F.regexp_extract("path", _DAY_FILE_PATTERN, 1), "yyyyMMdd"
    )
    if mismatch_count := records.filter(~matches_file_date).count():
        logger.warning(
            "%d lines are in another day's file and were left out", mismatch_count
        )
    return log.replace_days(
        _deduplicate_events(records.filter(matches_file_date)), days
    )


def _build_daily_report(
    events: DataFrame,
    ledger: DataFrame,
    inserted: DataFrame,
    skipped_days: list[date],
    loaded_days: list[date],
) -> DataFrame:
    totals = events.groupBy("event_date").agg(
        F.count("*").alias("stored_rows"),
        *funnel_counts("impressions", "clicks", "purchases"),
        revenue(),
    )
    spill_counts = inserted.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count("*").alias("spill_rows")
    )
    load_counts = ledger.select(
        F.col("load_day").alias("event_date"), F.col("row_count").alias("ledger_rows")
    )
    day = F.col("event_date")
    status = (
        F.when(day.isin(skipped_days), "skipped")
        .when(day.isin(loaded_days), "loaded")
        .otherwise("other")
    )
    metrics = [
        "stored_rows",
        "spill_rows",
        "impressions",
        "clicks",
        "purchases",
        "revenue",
    ]
    report = (
        totals.join(load_counts, "event_date", "full")
        .join(spill_counts, "event_date", "left")
        .fillna(0, metrics)
    )
    return report.select("event_date", status.alias("status"), "ledger_rows", *metrics)
