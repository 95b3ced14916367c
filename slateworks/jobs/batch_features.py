"""Hourly batch job that snapshots trailing-window user and item features and publishes them to the online store."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.functions.time import HOUR, as_utc, timestamp_literal
from slateworks.operators.relational import union_all
from slateworks.operators.running_state import unexpired
from slateworks.operators.time_filters import trailing_window
from slateworks.operators.window_features import WINDOWS, item_features, user_features
from slateworks.sources.keyed_table import VERSION_COL, KeyedTable
from slateworks.sources.tables import replace_table
from slateworks.workspace import run_concurrently

logger = logging.getLogger(__name__)

# Long enough to tolerate many missed runs, while still expiring stale records if the job stops permanently.
RECORD_TTL = timedelta(hours=72)


class FeatureSet(NamedTuple):
    """A feature snapshot definition: folder name, ID column, store key prefix and compute function."""

    name: str
    key: str
    prefix: str
    compute: Callable[[DataFrame, datetime], DataFrame]


USER_FEATURE_SET = FeatureSet("user_features", "user_id", "f:b:u:", user_features)
ITEM_FEATURE_SET = FeatureSet("item_features", "item_id", "f:b:i:", item_features)


class BatchFeatureStore:
    """Key-value feature store at ``path``. Each record has string fields and an expiration time."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "store_key string, fields map<string, string>, expires_at timestamp"
        self.table = KeyedTable(
            spark, path, ["store_key"], schema, _merge_records, lookup_key="store_key"
        )

    def publish(self, records: DataFrame) -> DataFrame:
        """Upsert ``records``, preserving any stored fields they omit, and return the written records."""
        return self.table.upsert(records)

    def records(
        self, now: datetime | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the unexpired records as of ``now`` (default: current time), optionally filtered by ``keys``."""
        return unexpired(self.table.read(keys), now or datetime.now(UTC))

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return :meth:`records` exploded to one row per key and field."""
        return self.records(now).select(
            "store_key", F.explode("fields").alias("field", "field_value"), "expires_at"
        )


def _merge_records(records: DataFrame) -> DataFrame:
    """Merge record versions by key, keeping the latest value of each field and the latest version's expiration time."""

    def merge_fields(acc: Column, update: Column) -> Column:
        return F.map_zip_with(
            acc,
            F.map_from_entries(update["entries"]),
            lambda _, old, new: F.coalesce(new, old),
        )

    sorted_versions = F.sort_array(
        F.collect_list(F.struct(VERSION_COL, F.map_entries("fields").alias("entries")))
    )
    fields = F.aggregate(
        sorted_versions, F.create_map().cast("map<string, string>"), merge_fields
    )
    return records.groupBy("store_key").agg(
        fields.alias("fields"), F.max_by("expires_at", VERSION_COL).alias("expires_at")
    )


def write_snapshot(
    features: FeatureSet, events: DataFrame, window_end: datetime, folder: str
) -> DataFrame:
    """Compute a snapshot, write it to its date/time partition and return it. A rerun overwrites only that partition.

    A week without events indicates an ingestion outage, so this raises an error instead of writing an empty snapshot.
    """
    if trailing_window(events, window_end, max(WINDOWS.values()) * HOUR).isEmpty():
        raise ValueError(
            f"There are no events in any window that ends at {window_end}."
        )
    path = f"{folder}/{features.name}/{as_utc(window_end):date=%Y-%m-%d/time=%H%M%S}"
    return replace_table(features.compute(events, window_end), path)


def to_store_records(
    features: FeatureSet, snapshot: DataFrame, window_end: datetime
) -> DataFrame:
    """Convert a snapshot to store records, with a string field for every column except the ID."""
    feature_cols = [name for name in snapshot.columns if name != features.key]
    return snapshot.select(
        F.concat(F.lit(features.prefix), features.key).alias("store_key"),
        F.map_from_arrays(
            F.lit(feature_cols),
            F.array(*[F.col(name).cast("string") for name in feature_cols]),
        ).alias("fields"),
        timestamp_literal(as_utc(window_end) + RECORD_TTL).alias("expires_at"),
    )


def run_hourly_features(
    events: DataFrame, window_end: datetime, folder: str, store: BatchFeatureStore
) -> dict:
    """Write the user and item snapshots and publish them together. Return the written record count per key prefix."""
    feature_sets = [USER_FEATURE_SET, ITEM_FEATURE_SET]
    write_tasks = [
        partial(write_snapshot, features, events, window_end, folder)
        for features in feature_sets
    ]
    snapshots = run_concurrently(events.sparkSession, *write_tasks)
    published = store.publish(
        union_all(
            to_store_records(*pair, window_end)
            for pair in zip(feature_sets, snapshots, strict=True)
        )
    )
    count_exprs = [
        F.count_if(F.col("store_key").startswith(features.prefix)).alias(
            features.prefix
        )
        for features in feature_sets
    ]
    counts_by_prefix = published.agg(*count_exprs).first().asDict()
    logger.info("records published for %s: %s", window_end, counts_by_prefix)
    return counts_by_prefix
