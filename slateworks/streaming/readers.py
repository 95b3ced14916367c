"""Event topic consumers and their lag and throughput metrics."""

import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slateworks.functions.events import sum_or_zero
from slateworks.functions.time import timestamp_literal
from slateworks.operators.relational import first_per_key, union_all
from slateworks.schemas import MESSAGE_KEY, OFFSET_SAMPLE_SCHEMA
from slateworks.sources.day_table import DatePartitionedTable
from slateworks.sources.keyed_table import VERSION_COL, KeyedTable
from slateworks.sources.messages import parse_batch
from slateworks.sources.tables import table_path
from slateworks.sources.topics import Topic
from slateworks.streaming.arrival import start_in_arrival_order
from slateworks.streaming.runner import BatchWriter, read_stream_id

# Consumer groups: one writes the event log and the other updates the online features.
LOG_READER, FEATURE_READER = READERS = "log-sink", "online-features"

_BATCH_KEY = ["stream_id", "batch_id"]
_BATCH_METRICS_SCHEMA = """
    stream_id string, batch_id long, finished_at timestamp, seconds double, messages long, malformed long,
    positions array<struct<partition_id long, next_offset long>>
"""


class ConsumerMetrics:
    """Metrics reported by the consumers across all runs, stored under ``folder``.

    Samples go to the folder's ``offset_samples`` table, so monitoring queries run on it like any other data folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def keep_first_attempts(df: DataFrame) -> DataFrame:
            return first_per_key(df, _BATCH_KEY, [VERSION_COL])

        self.folder = folder
        self.samples = DatePartitionedTable(
            spark,
            table_path(folder, "offset_samples"),
            OFFSET_SAMPLE_SCHEMA,
            "sampled_at",
            "sample_date",
        )
        self._batches = {
            group: KeyedTable(
                spark,
                f"{folder}/batches/{group}",
                _BATCH_KEY,
                _BATCH_METRICS_SCHEMA,
                keep_first_attempts,
            )
            for group in READERS
        }

    def add_batch(
        self,
        consumer_group: str,
        stream_id: str,
        batch_id: int,
        parsed: DataFrame,
        elapsed_seconds: float,
    ) -> None:
        """Record metrics for a completed batch. Redelivered messages and retried batches are counted once."""
        messages = parsed.select(*MESSAGE_KEY, "reason").distinct()
        partition_metrics = messages.groupBy("partition_id").agg(
            F.count("*").alias("messages"),
            F.count("reason").alias("malformed"),
            (F.max("msg_offset") + 1).alias("next_offset"),
        )
        batch_metrics = partition_metrics.agg(
            F.lit(stream_id).alias("stream_id"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            timestamp_literal(datetime.now(UTC)).alias("finished_at"),
            F.lit(elapsed_seconds).alias("seconds"),
            *[sum_or_zero(name).alias(name) for name in ("messages", "malformed")],
            F.collect_list(F.struct("partition_id", "next_offset")).alias("positions"),
        )
        self._batches[consumer_group].upsert(batch_metrics)

    def batches(self) -> DataFrame:
        """Return one row per ``consumer_group`` and batch, with its timing, counts and end offsets (``positions``)."""
        return union_all(
            table.read().withColumn("consumer_group", F.lit(group))
            for group, table in self._batches.items()
        )

    def sample(self, offsets: DataFrame) -> datetime:
        """Append each group's committed offset with the topic's ``offsets`` per partition. Return the sample time."""
        now = datetime.now(UTC)
        join_keys = ["consumer_group", "partition_id"]
        batch_offsets = self.batches().select("consumer_group", F.inline("positions"))
        committed_offsets = batch_offsets.groupBy(*join_keys).agg(
            F.max("next_offset").alias("committed_offset")
        )
        topic_offsets = offsets.select(
            "*", F.explode(F.lit(list(READERS))).alias("consumer_group")
        )
        self.samples.append(
            topic_offsets.join(committed_offsets, join_keys, "left").withColumn(
                "sampled_at", timestamp_literal(now)
            )
        )
        return now


def start_consumer(
    consumer_group: str,
    topic: Topic,
    write_parsed: BatchWriter,
    checkpoint_path: str,
    every: timedelta | None,
    metrics: ConsumerMetrics | None,
    store_path: str | None = None,
) -> StreamingQuery:
    """Start a query that parses batches in arrival order and passes them to ``write_parsed``.

    Each batch is recorded in ``metrics``, if given.
    """

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        start = time.perf_counter()
        write_parsed(parsed := parse_batch(messages), batch_id)
        if metrics:
            stream_id = read_stream_id(topic.spark, checkpoint_path)
            elapsed_seconds = time.perf_counter() - start
            metrics.add_batch(
                consumer_group, stream_id, batch_id, parsed, elapsed_seconds
            )

    return start_in_arrival_order(
        topic, write_batch, checkpoint_path, every, store_path
    )
