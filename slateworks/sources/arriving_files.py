"""Streaming Parquet file sources that track the earliest arrival time among their unprocessed rows."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slateworks.schemas import EVENT_LOG_SCHEMA
from slateworks.sources.keyed_table import KeyedTable
from slateworks.sources.tables import stream_parquet
from slateworks.workspace import materialize


@dataclass(frozen=True)
class FileStreamSource:
    """A source for files at or under ``path``. Each batch reads the ``batch_size`` oldest unprocessed files, or all."""

    schema: ClassVar[StructType]
    arrival: ClassVar[str]

    spark: SparkSession
    path: str
    batch_size: int | None = None

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame with each row's source path in the ``file`` column."""
        return stream_parquet(
            self.spark, self.path, self.schema, self.batch_size
        ).withColumn("file", _normalized_file_path())

    def next_arrival(self, batch: DataFrame, index_path: str) -> int | None:
        """Return the earliest arrival time, in epoch microseconds, in files unprocessed after ``batch``, or None.

        A file's modification time does not reflect its rows' arrival times, so the table at ``index_path`` tracks
        each file's earliest arrival from discovery until the file is processed.
        """
        file_index = KeyedTable(
            self.spark, index_path, ["file"], "file string, earliest long"
        )
        self.survey(
            file_index,
            lambda df: df.groupBy("file").agg(
                F.unix_micros(F.min(self.arrival)).alias("earliest")
            ),
        )
        file_index.upsert(
            batch.select("file", F.lit(None).cast("long").alias("earliest")).distinct()
        )
        return file_index.read().agg(F.min("earliest")).first()[0]

    def survey(
        self, file_index: KeyedTable, summarize: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert new files into ``file_index`` with per-``file`` statistics from ``summarize`` (null for empty files).

        File names are not collected to Python, and the scan skips files older than the oldest new file.
        """
        modified_at = F.col("_metadata.file_modification_time")
        listing = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        all_files = listing.select(
            _normalized_file_path().alias("file"),
            F.unix_micros(modified_at).alias("modified"),
        )
        new_files = materialize(
            all_files.join(file_index.read(), "file", "left_anti"), "new-files"
        )
        if (min_modified := new_files.agg(F.min("modified")).first()[0]) is not None:
            df = self.spark.read.schema(self.schema).parquet(
                self.path, recursiveFileLookup=True
            )
            recent_df = df.filter(
                modified_at >= F.timestamp_micros(F.lit(min_modified))
            ).withColumn("file", _normalized_file_path())
            file_index.upsert(new_files.join(summarize(recent_df), "file", "left"))


class EventLogSource(FileStreamSource):
    """A streaming source for event log files that uses ingestion time as the arrival time."""

    schema = EVENT_LOG_SCHEMA
    arrival = "ingested_at"


def _normalized_file_path() -> Column:
    """Return a row's file path without the URI scheme or leading slashes, so it matches across readers."""
    return F.regexp_replace("_metadata.file_path", r"^[^/]*/+", "")
