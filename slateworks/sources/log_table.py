"""Expose the event log as an external catalog table for SQL readers that must honour retention.

These readers see only registered partitions. Retention is therefore a metadata-only change that takes effect
immediately and deletes no data; the storage lifecycle policy can remove the directories later.
"""

import logging
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from slateworks.sources import files
from slateworks.sources.event_log import RETENTION_DAYS, EventLog

logger = logging.getLogger(__name__)

_FIRST_DAY_PROPERTY = "slateworks.first_day"


class LogTable:
    """External table over the files of ``log``, created if it does not exist. ``name`` is an SQL identifier."""

    def __init__(self, log: EventLog, name: str):
        self.log = log
        self.name = name
        location = files.qualify_path(log.spark, log.path)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({log.schema.toDDL()}, event_date DATE) "
            f"USING parquet PARTITIONED BY (event_date) LOCATION '{escaped_location}'"
        )
        details = {
            row[0]: row[1]
            for row in self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)").collect()
        }
        purges_on_drop = (
            details.get("Type") != "EXTERNAL"
            or "external.table.purge" in self._properties()
        )
        if (
            purges_on_drop
            or files.qualify_path(log.spark, details["Location"]) != location
        ):
            raise ValueError(
                f"{name} is not a table that leaves its files alone and lies at {location}."
            )

    def read(self) -> DataFrame:
        """Read the events visible through the catalog table."""
        return self.log.spark.table(self.name)

    def days(self) -> list[date]:
        """List the dates of the registered partitions."""
        partitions = self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        return sorted(
            date.fromisoformat(row[0].removeprefix("event_date=")) for row in partitions
        )

    def sync(self) -> list[date]:
        """Register and return new partition dates, and refresh the table. Late events never restore expired dates."""
        cutoff_date = self._first_day()
        new_days = sorted(
            {day for day in self.log.days() if day >= cutoff_date} - set(self.days())
        )
        if new_days:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {' '.join(_format_partition_specs(new_days))}"
            )
        self.log.spark.catalog.refreshTable(self.name)
        return new_days

    def expire(self, today: date, keep_days: int = RETENTION_DAYS) -> list[date]:
        """Permanently drop the partitions before ``today - keep_days`` from the catalog and return their dates."""
        if keep_days < 0:
            raise ValueError("keep_days must not be negative.")
        cutoff_date = max(today - timedelta(days=keep_days), self._first_day())
        self._sql(
            f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('{_FIRST_DAY_PROPERTY}' = '{cutoff_date}')"
        )
        if expired := [day for day in self.days() if day < cutoff_date]:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS {', '.join(_format_partition_specs(expired))}"
            )
        logger.info(
            "%s no longer shows %d days before %s", self.name, len(expired), cutoff_date
        )
        return expired

    def unregister(self) -> None:
        """Drop the table from the catalog, leaving the log's files intact."""
        self._sql("DROP TABLE IDENTIFIER(:name)")

    def _first_day(self) -> date:
        return date.fromisoformat(
            self._properties().get(_FIRST_DAY_PROPERTY, str(date.min))
        )

    def _properties(self) -> dict[str, str]:
        return dict(self._sql("SHOW TBLPROPERTIES IDENTIFIER(:name)").collect())

    def _sql(self, statement: str) -> DataFrame:
        return self.log.spark.sql(statement, {"name": self.name})


def _format_partition_specs(days: Iterable[date]) -> list[str]:
    return [f"PARTITION (event_date = '{day}')" for day in days]
