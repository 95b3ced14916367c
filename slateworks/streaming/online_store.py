"""The online feature store, updated incrementally from the raw event topic.

Each record is a map of string fields, stored under one of these serving lookup keys:

=========================  ==============================================================================
``f:u:USER:stats``         funnel counts, revenue and ``last_seen_ts``
``f:u:USER:cat``           clicks per category
``f:u:USER:recent``        clicked items, newest first, in fields 0 to 49
``f:u:USER:seen:ITEM``     ``count`` of recent impressions
``f:i:ITEM:stats``         impressions, clicks, category and price tier
``f:pop:1h``               all-time clicks per item, despite the ``1h`` in the key
``f:b:u:USER``             windowed user features from the hourly job (``f:b:i:ITEM`` for items)
=========================  ==============================================================================
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slateworks.functions.time import MINUTE, ceil_time, format_iso_timestamp
from slateworks.jobs.batch_features import USER_FEATURE_SET, BatchFeatureStore
from slateworks.operators.relational import join_salted, union_all
from slateworks.operators.running_state import CONTEXT_CLICKS
from slateworks.schemas import EVENT_KEY
from slateworks.sources.day_table import DatePartitionedTable
from slateworks.sources.keyed_table import SNAPSHOT_TIME_COL
from slateworks.sources.messages import deduplicate_events
from slateworks.sources.topics import Topic
from slateworks.streaming.histories import ServingTables
from slateworks.streaming.readers import FEATURE_READER, ConsumerMetrics, start_consumer
from slateworks.workspace import materialize

# The store supports point-in-time reads at every multiple of this interval, based on message arrival time.
SNAPSHOT_INTERVAL = 5 * MINUTE

# Maps store field names to funnel counter columns.
_COUNTER_FIELDS = {
    "impressions": "impressions",
    "clicks": "clicks",
    "add_to_cart": "add_to_carts",
    "purchase": "purchases",
}
_USER_KEY_FORMATS = {
    "stats": "f:u:%s:stats",
    "cat": "f:u:%s:cat",
    "recent": "f:u:%s:recent",
    "batch": USER_FEATURE_SET.prefix + "%s",
}


class OnlineStore:
    """Online feature store under ``path``. Malformed messages are skipped and events are deduplicated.

    Each batch upserts its changed keys into the :class:`ServingTables`, which serving reads directly. The hourly job
    publishes its records to ``batch``, in separate directories, so both can write concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.tables = ServingTables(spark, path)
        self.batch = BatchFeatureStore(spark, path)
        self.counted = DatePartitionedTable(
            spark,
            f"{path}/counted",
            "event_id string, ts timestamp, batch_id long",
            "ts",
            "day",
        )

    def start(
        self,
        topic: Topic,
        checkpoint_path: str,
        every: timedelta | None = None,
        records: ConsumerMetrics | None = None,
    ) -> StreamingQuery:
        """Start or resume consuming the topic. The topic's batch size does not affect the store's contents."""
        return start_consumer(
            FEATURE_READER,
            topic,
            self.write_batch,
            checkpoint_path,
            every,
            records,
            self.path,
        )

    def write_batch(self, parsed: DataFrame, batch_id: int) -> None:
        """Apply the events not seen in earlier batches. Deduplication scans only the periods around their times."""
        snapshot_time = F.unix_micros(ceil_time("arrived_at", SNAPSHOT_INTERVAL)).alias(
            SNAPSHOT_TIME_COL
        )
        valid_events = parsed.filter(F.col("reason").isNull()).select("event.*")
        processed_events = self.counted.read_periods(
            self.counted.periods_of(valid_events)
        ).filter(F.col("batch_id") < batch_id)
        duplicates = processed_events.join(valid_events, EVENT_KEY, "left_semi")
        new_events = materialize(
            deduplicate_events(parsed, snapshot_time).join(
                duplicates, EVENT_KEY, "left_anti"
            ),
            "new-events",
        )
        self.tables.write_batch(new_events, batch_id)
        # Record the event IDs last, so that a batch rejected by the tables marks nothing as processed.
        self.counted.append(
            new_events.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return one row per streaming key and field, excluding keys expired at ``now`` (default: the current time)."""
        users = self.tables.users.read(now)
        fatigue = self.tables.fatigue.read(now)
        items = self.tables.items.read()
        records = union_all(
            [
                _build_user_records(users).drop("expires_at"),
                _build_fatigue_records(fatigue),
                _build_item_records(items),
            ]
        )
        return records.select(
            "store_key", F.explode("fields").alias("field", "field_value")
        )

    def look_up(
        self,
        requests: DataFrame,
        now: datetime | None = None,
        max_recent_items: int = CONTEXT_CLICKS,
    ) -> DataFrame:
        """For each request with a user ID, return the user's three streaming records and batch record, by field.

        Only these users' buckets are scanned, and each user is read once. ``last_seen_ts`` and the latest
        ``max_recent_items`` items are returned in ``text_value``, and all other fields in ``number_value``. A key that
        is missing or expired at ``now`` yields one row with ``found`` set to false; no defaults are filled in.
        """
        user_requests = requests.filter(F.col("user_id").isNotNull())
        user_ids = materialize(
            user_requests.select("user_id").distinct(), "asking-users"
        )
        users = self.tables.users.read(now, user_ids).withColumn(
            "recent_items", F.slice("recent_items", 1, max_recent_items)
        )
        batch_records = self.batch.records(
            now, user_ids.select(_user_key("batch").alias("store_key"))
        )
        keys = F.map_from_arrays(
            F.lit(list(_USER_KEY_FORMATS)), F.array(*map(_user_key, _USER_KEY_FORMATS))
        )
        requested_keys = user_requests.select(
            "request_id", F.explode(keys).alias("kind", "store_key")
        )
        records = join_salted(
            requested_keys,
            _build_user_records(users).unionByName(batch_records),
            "store_key",
            ["request_id"],
            "left",
        )

        kind, field, text = map(F.col, ("kind", "field", "text"))
        is_text = (kind == "recent") | ((kind == "stats") & (field == "last_seen_ts"))
        return records.select(
            "*", F.explode_outer("fields").alias("field", "text")
        ).select(
            "request_id",
            "store_key",
            F.coalesce(field, F.lit("")).alias("field"),
            field.isNotNull().alias("found"),
            F.when(is_text, text).alias("text_value"),
            F.when(~is_text, text.cast("double")).alias("number_value"),
            F.when(field.isNotNull(), F.col("expires_at")).alias("expires_at"),
        )


def _user_key(kind: str) -> Column:
    return F.format_string(_USER_KEY_FORMATS[kind], "user_id")


def _build_field_map(values: Mapping[str, Column]) -> Column:
    """Build a map of field names to string values, dropping nulls."""
    string_values = F.array(*[value.cast("string") for value in values.values()])
    return F.map_filter(
        F.map_from_arrays(F.lit(list(values)), string_values),
        lambda _, value: value.isNotNull(),
    )


def _null_if_zero(col_name: str) -> Column:
    return F.nullif(F.col(col_name), F.lit(0))


def _build_record(key: Column, fields: Column) -> Column:
    return F.struct(
        key.alias("store_key"), fields.cast("map<string, string>").alias("fields")
    )


def _build_user_records(users: DataFrame) -> DataFrame:
    stats = {
        field: _null_if_zero(col_name) for field, col_name in _COUNTER_FIELDS.items()
    }
    stats |= {
        "revenue": F.when(F.col("purchases") > 0, F.col("revenue")),
        "last_seen_ts": format_iso_timestamp("last_seen_ts"),
    }
    fields_by_kind = {
        "stats": _build_field_map(stats),
        "cat": F.col("category_clicks"),
        "recent": F.map_from_entries(
            F.transform("recent_items", lambda item, index: F.struct(index, item))
        ),
    }
    records = [
        _build_record(_user_key(kind), fields)
        for kind, fields in fields_by_kind.items()
    ]
    return users.select(F.inline(F.array(*records)), "expires_at")


def _build_fatigue_records(fatigue_counts: DataFrame) -> DataFrame:
    key = F.format_string("f:u:%s:seen:%s", "user_id", "item_id")
    return fatigue_counts.select(
        F.inline(
            F.array(_build_record(key, _build_field_map({"count": F.col("seen")})))
        )
    )


def _build_item_records(items: DataFrame) -> DataFrame:
    stats = {name: _null_if_zero(name) for name in ("impressions", "clicks")}
    stats |= {name: F.col(name) for name in ("category", "price_tier")}
    popularity = _build_record(F.lit("f:pop:1h"), F.create_map("item_id", "clicks"))
    records = F.array(
        _build_record(
            F.format_string("f:i:%s:stats", "item_id"), _build_field_map(stats)
        ),
        F.when(F.col("clicks") > 0, popularity),
    )
    return items.select(F.inline(F.array_compact(records)))
