"""Streaming sources for the event topic, backed by Kafka or by a directory of Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.schemas import MESSAGE_SCHEMA
from slateworks.sources.arriving_files import FileStreamSource
from slateworks.sources.keyed_table import KeyedTable
from slateworks.sources.messages import from_kafka, to_kafka


class FileTopic(FileStreamSource):
    """A topic backed by a directory of message files."""

    schema = MESSAGE_SCHEMA
    arrival = "arrived_at"

    def offsets(self, state_path: str) -> DataFrame:
        """Return each partition's ``low_offset`` and ``high_offset`` (the next offset to be written).

        Per-file offset ranges are cached in the table at ``state_path``, so each file is scanned only once.
        """
        keys = ["file", "partition_id"]
        file_offsets = KeyedTable(
            self.spark,
            state_path,
            keys,
            "file string, partition_id long, first long, last long",
        )
        bounds = F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
        self.survey(file_offsets, lambda messages: messages.groupBy(*keys).agg(*bounds))
        by_partition = file_offsets.read().dropna().groupBy("partition_id")
        return by_partition.agg(
            F.min("first").alias("low_offset"), (F.max("last") + 1).alias("high_offset")
        )

    def publish(self, messages: DataFrame) -> None:
        """Create the topic from ``messages``. The topic must not already exist."""
        messages.write.parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic read in batches of about ``batch_size`` messages (all if None). Needs Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    name: str
    batch_size: int | None = None
    start: str = "earliest"

    def stream(self) -> DataFrame:
        """Stream messages from the ``start`` offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
        }
        if self.batch_size:
            options["maxOffsetsPerTrigger"] = self.batch_size
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def next_arrival(self, batch: DataFrame, state_path: str) -> int | None:
        """Return the arrival time (microseconds) that every lagging partition has reached, or None if caught up.

        Each partition is ordered by arrival. Spark splits the batch limit across partitions, rounding down, so a
        batch that falls short by more than this rounding has drained every partition.
        """
        stats = batch.groupBy("partition_id").agg(
            F.count("*").alias("size"), F.max("arrived_at").alias("reached")
        )
        is_full_batch = F.sum(F.col("size") + 1) > self.batch_size
        return stats.agg(
            F.when(is_full_batch, F.unix_micros(F.min("reached")))
        ).first()[0]

    def publish(self, messages: DataFrame) -> None:
        """Publish ``messages``. Kafka partitions them by key and assigns new offsets and arrival timestamps."""
        to_kafka(messages).write.save(
            format="kafka", topic=self.name, **{"kafka.bootstrap.servers": self.servers}
        )


Topic = FileTopic | KafkaTopic
