"""Parquet event log partitioned by UTC date and keyed by ``(event_id, ts)``. Concurrent writes are not supported."""

import logging
import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from slateworks.functions.time import utc_date
from slateworks.schemas import EVENT_KEY, EVENT_LOG_SCHEMA, TIME_ORDER
from slateworks.sources import files
from slateworks.sources.day_table import DatePartitionedTable
from slateworks.sources.tables import append_files
from slateworks.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

RETENTION_DAYS = 30


class EventLog(DatePartitionedTable):
    """Event log at ``path``, which need not exist yet. Partitions are created on first write, even for late events."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = EVENT_LOG_SCHEMA
    ):
        super().__init__(spark, path, schema, "ts", "event_date")
        self._own_folder: str | None = None

    @classmethod
    def working_copy(
        cls, events: DataFrame, schema: StructType = EVENT_LOG_SCHEMA
    ) -> "EventLog":
        """Write ``events`` to a new log in a scratch directory owned by the current run."""
        scratch_path = new_scratch_path(events.sparkSession, "event-log")
        log = cls(events.sparkSession, scratch_path, schema)
        log._own_folder = scratch_path
        log.append(events)
        return log

    def add_column(self, column: StructField) -> None:
        """Add a nullable column to the schema used for reads and writes, without rewriting existing files."""
        if column in self.schema:
            return
        if column.name in self.schema.names or not column.nullable:
            raise ValueError(
                f"Only a new, nullable column can be added to a stored log, not {column}."
            )
        self.schema = StructType([*self.schema, column])

    def append(self, events: DataFrame) -> None:
        """Append each event to the date partition for its ``ts``, without checking for duplicates."""
        append_files(self._writer(events), self.path)

    def insert_absent(self, events: DataFrame) -> DataFrame:
        """Append and return the events whose key is not already in the log. Keys in ``events`` must be unique.

        Only the time ranges covered by ``events`` are scanned. The insert is idempotent, even when retried after
        a partial failure.
        """
        new_events = materialize(
            self.absent(materialize(events, "offered-events"), EVENT_KEY), "new-events"
        )
        self.append(new_events)
        return new_events

    def replace_days(self, events: DataFrame, days: Sequence[date]) -> dict[date, int]:
        """Overwrite the partitions for ``days``, emptying any with no rows in ``events``. Return row counts by date."""
        replacement = events.filter(utc_date("ts").isin(list(days)))
        counts = dict(replacement.groupBy(utc_date("ts")).count().collect())
        if overwrites_existing := not set(days).isdisjoint(self.days()):
            self._start_revision()
        self._writer(replacement).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        for day in set(days) - set(counts):
            replacement.select(*self.schema.names).limit(0).write.mode(
                "overwrite"
            ).parquet(self.day_folder(day))
        if overwrites_existing:
            self._start_revision()
        return {day: counts.get(day, 0) for day in days}

    def revision(self) -> int:
        """Return a counter incremented before and after existing partitions are overwritten, but not on append."""
        return len(files.subfolders(self.spark, f"{self.path}/_revisions"))

    def days(self) -> list[date]:
        """List the partition dates, ignoring any other entries under the log's path."""
        return [
            day
            for name in files.subfolders(self.spark, self.path)
            if (day := _parse_partition_date(name))
        ]

    def expired_days(self, today: date, keep_days: int = RETENTION_DAYS) -> list[date]:
        """List the partition dates strictly before ``today - keep_days``."""
        if keep_days < 0:
            raise ValueError("keep_days must not be negative.")
        return [day for day in self.days() if day < today - timedelta(days=keep_days)]

    def expire(self, today: date, keep_days: int = RETENTION_DAYS) -> list[date]:
        """Delete the expired partitions of a :meth:`working_copy` and return their dates.

        This library only deletes data it created in the same run. For a log at a caller-supplied path, expired
        partitions are logged and left for the storage lifecycle policy to remove.
        """
        expired = self.expired_days(today, keep_days)
        if self._own_folder is None:
            for day in expired:
                logger.warning(
                    "past retention and due for removal: %s", self.day_folder(day)
                )
            return []
        for day in expired:
            fs, partition_path = files.get_fs_and_path(
                self.spark, f"{self._own_folder}/event_date={day}"
            )
            if not fs.delete(partition_path, True):
                raise OSError(f"Could not remove {partition_path}.")
        logger.info(
            "removed %d days before %s", len(expired), today - timedelta(days=keep_days)
        )
        return expired

    def _start_revision(self) -> None:
        files.write_text_atomic(
            self.spark, f"{self.path}/_revisions/{self.revision() + 1}/_STARTED", ""
        )

    def _writer(self, events: DataFrame) -> DataFrameWriter:
        """Return a writer range-partitioned by time, so high-volume dates get many files and low-volume dates one."""
        repartitioned = events.select(*self.schema.names).repartitionByRange(
            *TIME_ORDER
        )
        with_date = repartitioned.withColumn("event_date", utc_date("ts"))
        return with_date.sortWithinPartitions("event_date", "ts").write.partitionBy(
            "event_date"
        )


def _parse_partition_date(name: str) -> date | None:
    match = re.fullmatch(r"event_date=(\d{4}-\d{2}-\d{2})", name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None
