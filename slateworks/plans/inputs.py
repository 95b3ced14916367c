"""Shared query inputs: the default as-of timestamp and readers for the common source tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from slateworks.sources.tables import read_table, table_path
from slateworks.sources.topics import FileTopic

# Default for "now": the snapshot time of the data directory.
AS_OF = datetime(2026, 3, 15, 18, tzinfo=UTC)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log."""
    return read_table(spark, data_dir, "event_log")


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of served recommendation requests."""
    return read_table(spark, data_dir, "serving_log")


def open_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Open the raw event topic."""
    return FileTopic(spark, table_path(data_dir, "event_messages"))
