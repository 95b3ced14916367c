"""Append-only tables partitioned by UTC date, so a batch can be checked against stored rows without a full scan."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from slateworks.functions.time import utc_date
from slateworks.operators.relational import anti_join_large_table
from slateworks.sources import files
from slateworks.sources.tables import append_files, read_or_empty
from slateworks.workspace import materialize

# Minimum and maximum timestamp per date, in microseconds since the epoch.
TimeRangesByDate = Mapping[date, tuple[int, int]]


class DatePartitionedTable:
    """A table at ``path`` partitioned by ``date_col``, the UTC date of ``time_col``. It need not exist yet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_col: str,
        date_col: str,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.time = time_col
        self.day = date_col

    def read(self) -> DataFrame:
        """Read all rows with their partition date. Columns added after a file was written read as null."""
        return read_or_empty(
            self.spark,
            self.path,
            StructType([*self.schema, StructField(self.day, DateType())]),
        )

    def periods_of(self, rows: DataFrame) -> TimeRangesByDate:
        """Return the minimum and maximum timestamp in ``rows`` for each UTC date."""
        micros = F.unix_micros(self.time)
        bounds = rows.groupBy(utc_date(self.time)).agg(F.min(micros), F.max(micros))
        return {day: (min_ts, max_ts) for day, min_ts, max_ts in bounds.collect()}

    def read_periods(self, time_ranges: TimeRangesByDate) -> DataFrame:
        """Read rows within ``time_ranges``, listing only matching partitions and pushing the filter down to Parquet."""
        days = [
            day for day in time_ranges if files.exists(self.spark, self.day_folder(day))
        ]
        range_template = (
            self.time + " BETWEEN timestamp_micros({}) AND timestamp_micros({})"
        )
        predicates = [
            range_template.format(*time_ranges[day]) if day else f"{self.time} IS NULL"
            for day in days
        ]
        rows = self.spark.read.schema(self.schema).parquet(*map(self.day_folder, days))
        return rows.filter(" OR ".join(predicates) or "false")

    def append(self, rows: DataFrame) -> None:
        """Append each row to its date partition without checking for duplicates."""
        partitioned_df = rows.select(
            *self.schema.names, utc_date(self.time).alias(self.day)
        ).hint("rebalance", self.day)
        append_files(
            partitioned_df.sortWithinPartitions(self.day, self.time).write.partitionBy(
                self.day
            ),
            self.path,
        )

    def absent(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Return ``rows`` whose keys are not stored. Equal keys must have equal timestamps; ``rows`` is rescanned."""
        return anti_join_large_table(
            rows, self.read_periods(self.periods_of(rows)), keys
        )

    def append_absent(self, rows: DataFrame, keys: list[str]) -> int:
        """Append only the :meth:`absent` rows, making retries idempotent, and return the number appended."""
        new_rows = materialize(self.absent(rows, keys), "absent")
        if count := new_rows.count():
            self.append(new_rows)
        return count

    def day_folder(self, day: date | None) -> str:
        """Return the partition path for ``day``. None maps to the default partition, which holds null timestamps."""
        return f"{self.path}/{self.day}={day or '__HIVE_DEFAULT_PARTITION__'}"
