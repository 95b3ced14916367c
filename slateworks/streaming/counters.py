"""Running counters maintained by Spark's native streaming aggregation. Each applies a batch operator to a stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.functions.events import is_event_type
from slateworks.functions.time import HOUR, MINUTE
from slateworks.operators import running_state, serving_metrics, traffic
from slateworks.operators.candidates import POOL_SIZE, click_counts
from slateworks.operators.relational import top_per_group
from slateworks.streaming.runner import IncrementalTable

FUNNEL_COLUMNS = (
    "impressions bigint, clicks bigint, add_to_carts bigint, purchases bigint"
)


class UserStats(IncrementalTable):
    """All-time funnel counts, revenue and last activity time per user."""

    keys = ["user_id"]
    schema = f"user_id string, {FUNNEL_COLUMNS}, revenue decimal(20,2), last_seen_ts timestamp"
    prepare = staticmethod(running_state.user_stats)


class ItemStats(IncrementalTable):
    """All-time impressions and clicks per item, with the category and price tier of its latest impression."""

    keys = ["item_id"]
    schema = "item_id string, impressions bigint, clicks bigint, category string, price_tier smallint"
    prepare = staticmethod(running_state.item_stats)


class ItemPopularity(IncrementalTable):
    """All-time clicks per item, used to select popular candidates."""

    keys = ["item_id"]
    schema = "item_id string, clicks bigint"
    prepare = staticmethod(click_counts)


class CategoryClicks(IncrementalTable):
    """All-time clicks per user and category."""

    keys = ["user_id", "category"]
    schema = "user_id string, category string, clicks bigint"
    prepare = staticmethod(running_state.category_clicks)


class EventRates(IncrementalTable):
    """Funnel counts and click-through rate per minute."""

    keys = ["minute_start"]
    schema = f"minute_start timestamp, {FUNNEL_COLUMNS}, ctr double"
    prepare = staticmethod(traffic.funnel_per_minute)


class ServedCounts(IncrementalTable):
    """Number of times each item was served, from a stream of serving calls that may contain duplicates."""

    keys = ["item_id"]
    schema = "item_id string, times_served bigint, last_served_ts timestamp"
    prepare = staticmethod(serving_metrics.served_counts)


class TrendingItems(IncrementalTable):
    """The top N items by clicks in each sliding window.

    Counts only increase, so a window's new top N always come from its previous top N and the items a batch updated.
    """

    keys = ["window_end", "item_id"]
    schema = "window_end timestamp, item_id string, clicks bigint, rank int"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_duration: timedelta = HOUR,
        slide_duration: timedelta = 15 * MINUTE,
        size: int = POOL_SIZE,
    ):
        super().__init__(spark, path)
        self.window = [
            f"{duration.total_seconds()} seconds"
            for duration in (window_duration, slide_duration)
        ]
        self.size = size

    def prepare(self, stream: DataFrame) -> DataFrame:
        counts = (
            stream.filter(is_event_type("click"))
            .groupBy(F.window("ts", *self.window), "item_id")
            .count()
        )
        return counts.select(
            F.col("window.end").alias("window_end"),
            "item_id",
            F.col("count").alias("clicks"),
        )

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        return top_per_group(
            batch, ["window_end"], [F.desc("clicks"), "item_id"], self.size
        )

    def combine(self, top_items: DataFrame) -> DataFrame:
        return self.changed_rows(
            top_items.groupBy(*self.keys).agg(F.max("clicks").alias("clicks"))
        )
