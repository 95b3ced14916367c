"""Replay recorded traffic one day at a time to measure the lag and latency of the topic's consumers."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.functions.time import DAY, timestamp_literal, utc_date
from slateworks.operators.distributions import exact_quantiles
from slateworks.operators.serving_metrics import LATENCY_QUANTILES, consumer_lag
from slateworks.sources import files
from slateworks.sources.event_log import EventLog
from slateworks.sources.tables import publish_if_absent, create_small_df
from slateworks.sources.topics import FileTopic
from slateworks.streaming.ingest import start_ingest
from slateworks.streaming.online_store import OnlineStore
from slateworks.streaming.readers import ConsumerMetrics
from slateworks.streaming.runner import await_all
from slateworks.workspace import scratch_space

_SAMPLE_PHASES = ("before", "after")


class ReplayDrill:
    """Replay harness with a topic, an online store and both consumers' :class:`ConsumerMetrics` under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, batch_size: int | None = None):
        self.spark = spark
        self.folder = folder
        self.topic = FileTopic(spark, f"{folder}/topic", batch_size)
        self.store = OnlineStore(spark, f"{folder}/store")
        self.records = ConsumerMetrics(spark, folder)

    def run(self, messages: DataFrame, log: EventLog) -> None:
        """Replay messages by UTC arrival date, sampling consumer lag before and after each day is processed.

        Each step is idempotent, so an interrupted replay can be resumed and later days can be added.
        """
        for day in sorted(
            row[0]
            for row in messages.select(utc_date("arrived_at")).distinct().collect()
        ):
            if self._sampled_at(day, "after") is None:
                day_start = datetime.combine(day, time())
                arrived_at = F.col("arrived_at")
                day_messages = messages.filter(
                    (arrived_at >= timestamp_literal(day_start))
                    & (arrived_at < timestamp_literal(day_start + DAY))
                )
                publish_if_absent(day_messages, self.topic.path, str(day))
                with scratch_space(self.spark):
                    self._work_off(day, log)

    def report(self) -> DataFrame:
        """Return before/after lag, message counts and batch duration quantiles per consumer and completed day."""
        days = map(
            date.fromisoformat,
            files.subfolders(self.spark, f"{self.folder}/deliveries"),
        )
        sample_times = [
            {"arrival_date": day}
            | {phase: self._sampled_at(day, phase) for phase in _SAMPLE_PHASES}
            for day in days
        ]
        deliveries = create_small_df(
            self.spark,
            sample_times,
            "arrival_date date, before timestamp, after timestamp",
        )
        lag = consumer_lag(self.records.samples.read())
        lag_before, lag_after = (
            lag.withColumnsRenamed({"sampled_at": phase, "total_lag": f"lag_{phase}"})
            for phase in _SAMPLE_PHASES
        )
        daily_lag = deliveries.join(lag_before, "before").join(
            lag_after.drop("partition_count"), ["consumer_group", "after"]
        )

        group_keys = ["consumer_group", "arrival_date"]
        in_replay_window = F.col("finished_at").between(*map(F.col, _SAMPLE_PHASES))
        batches = daily_lag.join(self.records.batches(), "consumer_group").filter(
            in_replay_window
        )
        totals = batches.groupBy(
            *group_keys, "partition_count", "lag_before", "lag_after"
        ).agg(
            F.sum("messages").alias("messages"), F.sum("malformed").alias("malformed")
        )
        duration_quantiles = exact_quantiles(
            batches, group_keys, "seconds", LATENCY_QUANTILES
        )
        return totals.join(
            duration_quantiles.withColumnRenamed("group_size", "batches"), group_keys
        )

    def _work_off(self, day: date, log: EventLog) -> None:
        offsets = self.topic.offsets(f"{self.folder}/topic-offsets")
        checkpoint_dir = f"{self.folder}/progress"
        self._sample(day, "before", offsets)
        await_all(
            start_ingest(
                self.topic,
                log,
                f"{self.folder}/quarantine",
                f"{checkpoint_dir}/log",
                records=self.records,
            ),
            self.store.start(
                self.topic, f"{checkpoint_dir}/store", records=self.records
            ),
        )
        self._sample(day, "after", offsets)

    def _sample(self, day: date, phase: str, offsets: DataFrame) -> None:
        if self._sampled_at(day, phase) is None:
            files.write_text_atomic(
                self.spark,
                self._note(day, phase),
                self.records.sample(offsets).isoformat(),
            )

    def _sampled_at(self, day: date, phase: str) -> datetime | None:
        iso_timestamp = files.read_text_file(self.spark, self._note(day, phase))
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def _note(self, day: date, phase: str) -> str:
        return f"{self.folder}/deliveries/{day}/{phase}"
