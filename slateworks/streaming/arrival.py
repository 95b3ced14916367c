"""Read a topic in arrival order, regardless of micro-batch boundaries.

Deduplication keeps the earliest arrival of each event, and written rows are never retracted. However, a size-limited
batch may contain a later duplicate while an earlier one is still unread in another file or partition. While the
reader has a backlog, messages are therefore buffered until no unread message can have arrived before them.
"""

import json
import uuid
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from slateworks.functions.time import END_OF_TIME, START_OF_TIME
from slateworks.schemas import MESSAGE_SCHEMA
from slateworks.sources import files
from slateworks.sources.tables import create_small_df
from slateworks.sources.topics import Topic
from slateworks.streaming.runner import BatchWriter, start_foreach_batch

_DUE_COL = "_due"


class _BufferState(NamedTuple):
    """The watermark (``horizon``) and each directory's min and max due time. Rows due before the watermark are emitted."""

    horizon: int
    folders: dict[str, list[int]]


class PendingRowBuffer:
    """Buffers streaming rows under ``path`` until the watermark passes their ``due`` time.

    Watermarks are in microseconds. Each row is written once, to a directory sorted by due time. A batch reads only the
    directories overlapping the range it emits, predicate pushdown skips other rows, and drained ones are untracked.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, due: Column):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.due = F.unix_micros(due)

    def release(
        self, batch: DataFrame, batch_id: int, get_watermark: Callable[[], int]
    ) -> DataFrame:
        """Add a batch and return all rows that are now due. The watermark never decreases while rows are buffered.

        The watermark is persisted per batch, so a replayed batch always emits the same rows.
        """
        rows = batch.select(*self.schema.names)
        if not files.exists(self.spark, self._note(batch_id)):
            self._hold(rows, batch_id, get_watermark())
        watermark = self.horizon(batch_id)
        return rows.filter(self.due < watermark).union(
            self.waiting(batch_id - 1, watermark)
        )

    def horizon(self, batch_id: int) -> int:
        """Return the watermark after ``batch_id``. No row due before it remains buffered."""
        return self._after(batch_id).horizon

    def waiting(self, batch_id: int, due_before: int) -> DataFrame:
        """Return the rows still buffered after ``batch_id`` with a due time earlier than ``due_before``."""
        watermark, dirs = self._after(batch_id)
        paths = [
            f"{self.path}/rows/{name}"
            for name, (min_ts, _) in dirs.items()
            if max(min_ts, watermark) < due_before
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        rows = self.spark.read.schema(
            StructType([*self.schema, StructField(_DUE_COL, LongType())])
        ).parquet(*paths)
        return rows.filter(
            (F.col(_DUE_COL) >= watermark) & (F.col(_DUE_COL) < due_before)
        ).drop(_DUE_COL)

    def _hold(self, rows: DataFrame, batch_id: int, watermark: int) -> None:
        prev_state = self._after(batch_id - 1)
        dir_name = f"{batch_id}-{uuid.uuid4().hex}"
        watermark = (
            max(watermark, prev_state.horizon) if prev_state.folders else watermark
        )
        dirs = {
            name: bounds
            for name, bounds in prev_state.folders.items()
            if bounds[1] >= watermark
        }
        pending = rows.withColumn(_DUE_COL, self.due).filter(
            F.col(_DUE_COL) >= watermark
        )
        if watermark < END_OF_TIME and None not in (
            bounds := list(pending.agg(F.min(_DUE_COL), F.max(_DUE_COL)).first())
        ):
            pending.sortWithinPartitions(_DUE_COL).write.parquet(
                f"{self.path}/rows/{dir_name}"
            )
            dirs[dir_name] = bounds
        files.write_text_atomic(
            self.spark,
            self._note(batch_id),
            json.dumps(_BufferState(watermark, dirs)._asdict()),
        )

    def _after(self, batch_id: int) -> _BufferState:
        state_json = files.read_text_file(self.spark, self._note(batch_id))
        return (
            _BufferState(**json.loads(state_json))
            if state_json
            else _BufferState(START_OF_TIME, {})
        )

    def _note(self, batch_id: int) -> str:
        return f"{self.path}/holds/{batch_id}"


class ArrivalOrderBuffer(PendingRowBuffer):
    """Buffers messages from ``topic`` by arrival time. With no backlog, the watermark is ``END_OF_TIME``."""

    def __init__(self, topic: Topic, checkpoint_path: str):
        super().__init__(
            topic.spark,
            f"{checkpoint_path}/messages",
            MESSAGE_SCHEMA,
            F.col("arrived_at"),
        )
        self.topic = topic

    def due_messages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the messages from this batch and the buffer that no unread message precedes in arrival order."""

        def get_watermark() -> int:
            next_arrival = (
                self.topic.next_arrival(batch, f"{self.path}/files")
                if self.topic.batch_size
                else None
            )
            return END_OF_TIME if next_arrival is None else next_arrival

        return self.release(batch, batch_id, get_watermark)


def start_in_arrival_order(
    topic: Topic,
    write_batch: BatchWriter,
    checkpoint_path: str,
    interval: timedelta | None,
    store_path: str | None = None,
) -> StreamingQuery:
    """Start a query like :func:`start_foreach_batch`, preserving arrival order across batches."""
    buffer = ArrivalOrderBuffer(topic, checkpoint_path)

    def write_due_messages(batch: DataFrame, batch_id: int) -> None:
        write_batch(buffer.due_messages(batch, batch_id), batch_id)

    return start_foreach_batch(
        topic.stream(), write_due_messages, checkpoint_path, interval, store_path
    )
