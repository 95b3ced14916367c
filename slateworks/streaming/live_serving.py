"""Live serving: one streaming query updates the online store from the topic and serves requests from that store.

Each request is served as of its *snapshot time*, the first five-minute boundary after it was made, using exactly the
messages that had arrived by then. The request is buffered until the store contains all of them, and the store supports
point-in-time reads of any earlier snapshot. Responses are therefore independent of which input runs ahead, of batch
sizes and of restarts.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slateworks.functions.time import (
    END_OF_TIME,
    epoch_micros,
    floor_time,
    timestamp_literal,
    shift_time,
)
from slateworks.jobs.recommendations import load_recommender
from slateworks.models.folder import ModelFolder
from slateworks.operators.candidates import RetrievalMode
from slateworks.operators.recommend import (
    RankingMode,
    requesting_user_ids,
    is_valid_request,
    explode_served_items,
)
from slateworks.schemas import REQUEST_SCHEMA
from slateworks.sources.day_table import DatePartitionedTable
from slateworks.sources.messages import parse_batch
from slateworks.sources.serving_log import ServingLog
from slateworks.sources.topics import Topic
from slateworks.streaming.arrival import ArrivalOrderBuffer, PendingRowBuffer
from slateworks.streaming.online_store import SNAPSHOT_INTERVAL, OnlineStore
from slateworks.streaming.runner import start_foreach_batch
from slateworks.workspace import materialize, scratch_space, run_concurrently

logger = logging.getLogger(__name__)


def next_snapshot_time(requested_at: Column | str) -> Column:
    """Return the first snapshot time strictly after ``requested_at``."""
    return shift_time(floor_time(requested_at, SNAPSHOT_INTERVAL), SNAPSHOT_INTERVAL)


class LiveServing:
    """Serves from the online store at ``store_path``, writing ``serving_log`` and ``rejected_requests`` under ``out``.

    Models are reloaded for each snapshot, so a newly published model is served within five minutes.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        models: ModelFolder | None,
        out: str,
        retrieval_mode: RetrievalMode = RetrievalMode.TWO_TOWER_ONLY,
        ranking_mode: RankingMode = RankingMode.MODEL,
    ):
        self.spark = spark
        self.store = OnlineStore(spark, store_path)
        self.models = models
        self.modes = retrieval_mode, ranking_mode
        self.log = ServingLog(spark, out)
        self.rejected = DatePartitionedTable(
            spark,
            f"{out}/rejected_requests",
            REQUEST_SCHEMA,
            "requested_at",
            "request_date",
        )

    def start(
        self,
        topic: Topic,
        requests: DataFrame,
        checkpoint_path: str,
        every: timedelta | None = None,
    ) -> StreamingQuery:
        """Start or resume processing the topic and the ``requests`` stream, which share one checkpoint.

        A snapshot is complete once a later message has arrived. For an idle topic, see :meth:`flush`.
        """
        message_buffer = ArrivalOrderBuffer(topic, checkpoint_path)
        request_buffer = self._waiting_room(checkpoint_path)

        def update_store(batch: DataFrame, batch_id: int) -> int:
            """Update the store and return its watermark: every message that arrived before it has been stored."""
            parsed = parse_batch(message_buffer.due_messages(batch, batch_id))
            self.store.write_batch(parsed, batch_id)
            if (backlog_start := message_buffer.horizon(batch_id)) < END_OF_TIME:
                return backlog_start
            previous_watermark = F.lit(request_buffer.horizon(batch_id - 1))
            return parsed.agg(
                F.greatest(F.unix_micros(F.max("arrived_at")), previous_watermark)
            ).first()[0]

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            watermark, valid_requests = run_concurrently(
                self.spark,
                lambda: update_store(
                    batch.filter(F.col("request_id").isNull()), batch_id
                ),
                lambda: self._accept(batch.filter(F.col("request_id").isNotNull())),
            )
            self._answer(
                request_buffer.release(valid_requests, batch_id, lambda: watermark)
            )

        combined_stream = topic.stream().unionByName(
            requests.select(*REQUEST_SCHEMA.names), allowMissingColumns=True
        )
        return start_foreach_batch(
            combined_stream, write_batch, checkpoint_path, every, self.store.path
        )

    def flush(
        self, topic: Topic, checkpoint_path: str, until: datetime | None = None
    ) -> None:
        """After the query has stopped, serve pending requests with a snapshot time up to ``until`` (default: all).

        The caller must guarantee that the topic will receive no more messages up to that time. Requests whose snapshot
        depends on a known backlog stay pending. The query can be resumed afterwards.
        """
        last_batch_id = self.store.tables.batches() - 1
        backlog_start = ArrivalOrderBuffer(topic, checkpoint_path).horizon(
            last_batch_id
        )
        cutoff = min(epoch_micros(until) + 1, backlog_start) if until else backlog_start
        self._answer(self._waiting_room(checkpoint_path).waiting(last_batch_id, cutoff))

    def answers(self) -> DataFrame:
        """Return one row per served request and ``rank``, with the snapshot time as ``answered_at``."""
        return explode_served_items(
            self.log.read(), answered_at=next_snapshot_time("ts")
        )

    def _waiting_room(self, checkpoint_path: str) -> PendingRowBuffer:
        return PendingRowBuffer(
            self.spark,
            f"{checkpoint_path}/requests",
            REQUEST_SCHEMA,
            next_snapshot_time("requested_at"),
        )

    def _accept(self, batch: DataFrame) -> DataFrame:
        requests = materialize(batch.select(*REQUEST_SCHEMA.names), "requests")
        if rejected_count := self.rejected.append_absent(
            requests.filter(~is_valid_request()).distinct(), ["request_id"]
        ):
            logger.info(
                "%d requests name no user or an impossible k and were rejected",
                rejected_count,
            )
        return requests.filter(is_valid_request())

    def _answer(self, due_requests: DataFrame) -> None:
        """Serve requests not yet in the log. Each call is one log row, so a crash cannot leave a partial response."""
        calls = due_requests.withColumns(
            {"call_id": F.col("request_id"), "ts": F.col("requested_at")}
        )
        pending = (
            self.log.absent(calls, ["call_id"]).select(*REQUEST_SCHEMA.names).distinct()
        )
        pending = materialize(
            pending.withColumn("mark", next_snapshot_time("requested_at")), "due"
        )
        for snapshot_time in sorted(
            pending.select("mark").distinct().toArrow()["mark"].to_pylist()
        ):
            with scratch_space(self.spark):
                requests = pending.filter(
                    F.col("mark") == timestamp_literal(snapshot_time)
                )
                state = self.store.tables.serving_state(
                    snapshot_time,
                    requesting_user_ids(requests),
                    epoch_micros(snapshot_time),
                )
                self.log.append(
                    load_recommender(state, self.models, *self.modes).calls(requests)
                )
            logger.info("answered the requests of %s", snapshot_time)
