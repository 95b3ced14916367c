"""Shared infrastructure for streaming jobs: query startup and incrementally updated tables."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slateworks.sources import files
from slateworks.sources.event_log import EventLog
from slateworks.sources.keyed_table import KeyedTable
from slateworks.sources.tables import stream_parquet
from slateworks.workspace import scratch_space

BatchWriter = Callable[[DataFrame, int], None]


class RebuildRequiredError(RuntimeError):
    """Daily partitions of an event log were overwritten after a stream started consuming it."""


class CheckpointMismatchError(ValueError):
    """A store and a progress folder do not belong together, so rows would be skipped or counted twice."""


def read_stream_id(spark: SparkSession, checkpoint_path: str) -> str | None:
    """The id that Spark gave the stream with this progress folder, for all its runs; None before the first."""
    return json.loads(
        files.read_text_file(spark, f"{checkpoint_path}/metadata") or "{}"
    ).get("id")


def with_checkpoint_and_trigger(
    writer: DataStreamWriter, checkpoint_path: str, every: timedelta | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger interval ``every``, using ``availableNow`` if it is None."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return writer.option("checkpointLocation", checkpoint_path).trigger(**trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_path: str,
    every: timedelta | None,
    store_path: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch; see :func:`with_checkpoint_and_trigger`.

    Spark commits a batch only after ``write_batch`` returns. On restart it replays the uncommitted batch with the
    same ID, which every writer here handles idempotently. Batch IDs are only meaningful within one query, so a
    marker in ``store_path`` records the owning query, and any other query raises :class:`CheckpointMismatchError`.
    """
    spark = stream_df.sparkSession
    owner_marker = f"{store_path}/_STREAM"
    if store_path:
        owner_mismatch = files.read_text_file(spark, owner_marker) not in (
            None,
            read_stream_id(spark, checkpoint_path),
        )
        store_missing = files.exists(
            spark, f"{checkpoint_path}/_STORE"
        ) and not files.exists(spark, owner_marker)
        if owner_mismatch or store_missing:
            raise CheckpointMismatchError(
                f"{checkpoint_path} is not the progress folder of {store_path}. Start both anew."
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        markers = {
            owner_marker: read_stream_id(spark, checkpoint_path),
            f"{checkpoint_path}/_STORE": store_path,
        }
        for path, text in markers.items():
            if store_path and not files.exists(spark, path):
                files.write_text_atomic(spark, path, text)
        with scratch_space(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return with_checkpoint_and_trigger(writer, checkpoint_path, every).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def guard_against_backfill(
    event_log: EventLog, checkpoint_path: str, write_batch: BatchWriter
) -> BatchWriter:
    """Wrap ``write_batch`` with a revision check for a stream that reads an event log's files.

    A backfill rewrites daily partitions, which would double-count their events. Once a partition is overwritten,
    both this function and the returned writer raise :class:`RebuildRequiredError` before writing any more data.
    """
    revision_path = f"{checkpoint_path}/log-revision"
    if not files.exists(event_log.spark, revision_path):
        files.write_text_atomic(
            event_log.spark, revision_path, str(event_log.revision())
        )
    expected_revision = int(files.read_text_file(event_log.spark, revision_path))

    def check_revision() -> None:
        if event_log.revision() != expected_revision:
            raise RebuildRequiredError(
                f"Days of {event_log.path} were replaced. Rebuild with a new store and progress folder."
            )

    def write_with_revision_check(batch_df: DataFrame, batch_id: int) -> None:
        check_revision()
        write_batch(batch_df, batch_id)

    check_revision()
    return write_with_revision_check


class IncrementalJob(ABC):
    """A streaming job that writes each micro-batch without reading earlier output, so history does not slow it down.

    These jobs set no watermark, so late events are never dropped. All of a job's output is stored under ``path``.
    """

    path: str

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. An aggregation here emits only the keys updated by each batch."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch. Must be idempotent for a given batch ID."""

    def start(
        self, stream_df: DataFrame, checkpoint_path: str, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream that delivers each row exactly once; see :func:`start_foreach_batch`."""
        return start_foreach_batch(
            self.prepare(stream_df), self.write_batch, checkpoint_path, every, self.path
        )

    def follow(
        self,
        event_log: EventLog,
        checkpoint_path: str,
        every: timedelta | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job on events as they are appended to a log; see :func:`guard_against_backfill`."""
        write_batch = guard_against_backfill(
            event_log, checkpoint_path, self.write_batch
        )
        events_df = stream_parquet(
            event_log.spark, event_log.path, event_log.schema, files_per_batch
        )
        return start_foreach_batch(
            self.prepare(events_df), write_batch, checkpoint_path, every, self.path
        )


class IncrementalTable(IncrementalJob):
    """A :class:`KeyedTable` under ``path`` that is upserted on each micro-batch and supports concurrent reads."""

    keys: Sequence[str]
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    lookup_key: str | None = None

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = KeyedTable(
            spark,
            f"{path}/result",
            self.keys,
            self.schema,
            self.combine,
            self.lookup_key,
        )

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for the keys affected by a prepared micro-batch."""
        return batch_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.changed_rows(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read()
