"""Impression labels, updated as clicks arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.functions.events import is_trainable, is_event_type
from slateworks.schemas import EVENT_KEY
from slateworks.streaming.runner import IncrementalTable


class ImpressionLabels(IncrementalTable):
    """Every trainable impression with its label and the time of its first click.

    A stream-stream join would need a time bound on the click. Instead, impressions and their first click are matched
    by ID in Spark's state store, in either arrival order: an impression is written immediately, then upserted when a
    click arrives.
    """

    keys = EVENT_KEY
    schema = "event_id string, ts timestamp, user_id string, item_id string, label int, first_click_ts timestamp"

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_click = is_event_type("click") & F.col("impression_id").isNotNull()
        impression_id = F.when(is_click, F.col("impression_id")).otherwise(
            F.col("event_id")
        )
        return (
            stream.filter(is_click | is_trainable())
            .groupBy(impression_id.alias("event_id"))
            .agg(
                F.collect_list(
                    F.when(~is_click, F.struct("ts", "user_id", "item_id"))
                ).alias("impressions"),
                F.min(F.when(is_click, F.col("ts"))).alias("first_click_ts"),
            )
        )

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        label = F.col("first_click_ts").isNotNull().cast("int")
        return batch.select(
            "event_id", F.inline("impressions"), label.alias("label"), "first_click_ts"
        )
