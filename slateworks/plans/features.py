"""User and item batch features over trailing one-hour, one-day and one-week windows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.functions.time import DAY
from slateworks.jobs.batch_features import (
    ITEM_FEATURE_SET,
    USER_FEATURE_SET,
    BatchFeatureStore,
    run_hourly_features,
    write_snapshot,
)
from slateworks.operators import window_features
from slateworks.plans.inputs import AS_OF, read_events
from slateworks.workspace import new_scratch_path


def hourly_user_features(
    spark: SparkSession, data_dir: str, window_end: datetime = AS_OF
) -> DataFrame:
    """Write and return the user feature snapshot: activity and smoothed rates per window, and genre affinity."""
    return write_snapshot(
        USER_FEATURE_SET,
        read_events(spark, data_dir),
        window_end,
        new_scratch_path(spark, "snapshots"),
    )


def hourly_item_features(
    spark: SparkSession, data_dir: str, window_end: datetime = AS_OF
) -> DataFrame:
    """Write and return the item feature snapshot: activity and smoothed CTR per window, and popularity rank."""
    return write_snapshot(
        ITEM_FEATURE_SET,
        read_events(spark, data_dir),
        window_end,
        new_scratch_path(spark, "snapshots"),
    )


def publish_batch_features(
    spark: SparkSession, data_dir: str, window_end: datetime = AS_OF
) -> DataFrame:
    """Run the hourly job one day before and at ``window_end``, and return the stored fields with numbers parsed.

    Users and items that left the weekly window between the runs keep their older record and its earlier expiry.
    """
    events = read_events(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "batch-features")
    store = BatchFeatureStore(spark, f"{scratch_dir}/store")
    for end in (window_end - DAY, window_end):
        run_hourly_features(events, end, f"{scratch_dir}/snapshots", store)
    is_text = F.col("field") == "category"
    field_value = F.col("field_value")
    return store.read(window_end).select(
        "store_key",
        "field",
        F.when(is_text, field_value).alias("text_value"),
        F.when(~is_text, field_value.cast("double")).alias("number_value"),
        "expires_at",
    )


def user_window_activity(
    spark: SparkSession, data_dir: str, window_end: datetime = AS_OF
) -> DataFrame:
    """Return each user's raw counts, revenue and last activity, one row per window in which they were active."""
    return window_features.user_window_activity(
        read_events(spark, data_dir), window_end
    )


def item_window_activity(
    spark: SparkSession, data_dir: str, window_end: datetime = AS_OF
) -> DataFrame:
    """Return each item's raw counts, revenue and mean position, one row per window in which it had an event."""
    return window_features.item_window_activity(
        read_events(spark, data_dir), window_end
    )


def item_window_history(
    spark: SparkSession, data_dir: str, until: datetime = AS_OF
) -> DataFrame:
    """Return weekly item activity and popularity rank as of each past midnight, to track popularity drift."""
    return window_features.item_window_history(read_events(spark, data_dir), until)


def user_category_affinity(
    spark: SparkSession, data_dir: str, window_end: datetime = AS_OF
) -> DataFrame:
    """Return each user's click share by category over the last week, including categories that are not known genres."""
    return window_features.user_category_affinity(
        read_events(spark, data_dir), window_end
    )
