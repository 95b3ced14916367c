"""Responses to a stream of recommendation requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.operators.recommend import Recommender, is_valid_request
from slateworks.sources.serving_log import ServingLog
from slateworks.streaming.runner import IncrementalTable
from slateworks.workspace import materialize


class ResponseStore(IncrementalTable):
    """Stores one response per request. Invalid requests get the status ``rejected``.

    ``recommender_factory`` is called for each batch of requests, so it can load the latest state and models.
    Successful responses are also recorded in ``log``, if given.
    """

    keys = ["request_id"]
    schema = "request_id bigint, status string, cold_start boolean, item_count int, item_ids string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        recommender_factory: Callable[[DataFrame], Recommender],
        log: ServingLog | None = None,
    ):
        super().__init__(spark, path)
        self.recommender_for = recommender_factory
        self.log = log

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        calls = self.recommender_for(batch).calls(batch)
        if self.log:
            calls = materialize(calls, "calls")
            periods = self.log.record(calls)
            # A replayed batch may see newer state, so read back the originally logged responses to stay idempotent.
            calls = self.log.read_periods(periods).join(calls, "call_id", "left_semi")
        ok_responses = calls.select(
            F.col("call_id").alias("request_id"),
            F.lit("ok").alias("status"),
            "cold_start",
            F.size("served").alias("item_count"),
            F.array_join("served.item_id", ",").alias("item_ids"),
        )
        rejected_responses = batch.filter(~is_valid_request()).select(
            "request_id", F.lit("rejected").alias("status")
        )
        return ok_responses.unionByName(rejected_responses, allowMissingColumns=True)
