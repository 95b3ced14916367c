"""Log of serving calls, stored in the schema used by the monitoring queries."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.operators.relational import anti_join_large_table
from slateworks.operators.serving_metrics import served_counts
from slateworks.schemas import SERVING_LOG_SCHEMA
from slateworks.sources.day_table import DatePartitionedTable, TimeRangesByDate
from slateworks.sources.tables import read_or_empty, replace_table, table_path

_SERVED_COUNTS_SCHEMA = "item_id string, times_served long, last_served_ts timestamp"


class ServingLog(DatePartitionedTable):
    """The ``serving_log`` table and its daily ``served_counts`` aggregates. Concurrent writes are not supported."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(
            spark,
            table_path(data_dir, "serving_log"),
            SERVING_LOG_SCHEMA,
            "ts",
            "call_date",
        )
        self.counts_path = f"{data_dir}/served_counts"

    def record(self, calls: DataFrame) -> TimeRangesByDate:
        """Append the calls not yet logged, so retries are idempotent. Return the time ranges of all input calls."""
        time_ranges = self.periods_of(calls)
        self.append(
            anti_join_large_table(calls, self.read_periods(time_ranges), ["call_id"])
        )
        return time_ranges

    def recount(self, days: Iterable[date]) -> None:
        """Recompute and overwrite the per-item served counts for ``days``, across all runs."""
        for day in days:
            daily_calls = self.spark.read.schema(self.schema).parquet(
                self.day_folder(day)
            )
            replace_table(
                served_counts(daily_calls), f"{self.counts_path}/{self.day}={day}"
            )

    def served_totals(self) -> DataFrame:
        """Return each item's total served count and last served time, reading only the daily aggregates."""
        daily_counts = read_or_empty(
            self.spark, self.counts_path, _SERVED_COUNTS_SCHEMA
        )
        agg_exprs = F.sum("times_served").alias("times_served"), F.max(
            "last_served_ts"
        ).alias("last_served_ts")
        return daily_counts.groupBy("item_id").agg(*agg_exprs)
