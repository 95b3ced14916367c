"""Plans that run a streaming job over all available input and return its output table."""

from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from slateworks.functions.time import DAY
from slateworks.jobs.batch_features import run_hourly_features
from slateworks.jobs.recommendations import serve_requests, load_recommender
from slateworks.models.folder import ModelFolder
from slateworks.operators.candidates import RetrievalMode
from slateworks.operators.recommend import ServingState, requesting_user_ids
from slateworks.operators.running_state import lists_as_text
from slateworks.plans.inputs import AS_OF, open_topic, read_events
from slateworks.sources.arriving_files import EventLogSource
from slateworks.sources.tables import (
    read_table,
    replace_table,
    stream_table,
    table_path,
)
from slateworks.streaming import counters, histories
from slateworks.streaming.closing import (
    FinalizedMinuteCounts,
    WatermarkJob,
    ExpiryNotices,
)
from slateworks.streaming.histories import ServingTables
from slateworks.streaming.labels import ImpressionLabels
from slateworks.streaming.live_serving import LiveServing
from slateworks.streaming.online_store import OnlineStore
from slateworks.streaming.responses import ResponseStore
from slateworks.streaming.runner import IncrementalJob, await_all
from slateworks.workspace import new_scratch_path, run_concurrently

Job = TypeVar("Job", bound=IncrementalJob)
Closing = TypeVar("Closing", bound=WatermarkJob)


def online_feature_store(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Consume the raw topic and return the unexpired user, item, fatigue and popularity records, one row per field."""
    work_dir = new_scratch_path(spark, "stream")
    store = OnlineStore(spark, f"{work_dir}/state")
    store.start(open_topic(spark, data_dir), f"{work_dir}/progress").awaitTermination()
    return store.read(now)


def serve_from_online_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request's top k items from the online store as of the next five-minute boundary."""
    work_dir = new_scratch_path(spark, "live")
    serving = LiveServing(
        spark, f"{work_dir}/store", ModelFolder(spark, data_dir), f"{work_dir}/answers"
    )
    topic = open_topic(spark, data_dir)
    requests = stream_table(spark, data_dir, "rec_requests")
    serving.start(topic, requests, f"{work_dir}/progress").awaitTermination()
    serving.flush(topic, f"{work_dir}/progress")
    return serving.answers()


def lookup_online_features(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Populate a store from the topic and two hourly runs (a day ago and now), then look up each request's features."""
    work_dir = new_scratch_path(spark, "lookup")
    store = OnlineStore(spark, f"{work_dir}/store")

    def publish_batch_features() -> None:
        for window_end in (now - DAY, now):
            run_hourly_features(
                read_events(spark, data_dir),
                window_end,
                f"{work_dir}/snapshots",
                store.batch,
            )

    query = store.start(open_topic(spark, data_dir), f"{work_dir}/progress")
    run_concurrently(spark, query.awaitTermination, publish_batch_features)
    return replace_table(
        store.look_up(read_table(spark, data_dir, "rec_requests"), now),
        f"{work_dir}/features",
    )


def stream_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's lifetime funnel counts, revenue and last activity."""
    return _run_streaming_job(spark, data_dir, "event_log", counters.UserStats).read()


def stream_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's lifetime impressions and clicks, with the category and price tier of its latest impression."""
    return _run_streaming_job(spark, data_dir, "event_log", counters.ItemStats).read()


def stream_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's all-time click count, used to select cold-start candidates."""
    return _run_streaming_job(
        spark, data_dir, "event_log", counters.ItemPopularity
    ).read()


def stream_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's clicks per category, used as category affinity at serving time."""
    return _run_streaming_job(
        spark, data_dir, "event_log", counters.CategoryClicks
    ).read()


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most clicked items per one-hour window, sliding every 15 minutes."""
    return _run_streaming_job(
        spark, data_dir, "event_log", counters.TrendingItems
    ).read()


def stream_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute funnel counts and raw click-through rate for the live dashboard."""
    return _run_streaming_job(spark, data_dir, "event_log", counters.EventRates).read()


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute funnel counts for finalized windows, open windows and late-data corrections."""
    return _run_watermark_job(spark, data_dir, FinalizedMinuteCounts).read()


def stream_expiry_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notice per expired user state or fatigue counter, including the evicted values."""
    return _run_watermark_job(spark, data_dir, ExpiryNotices).closed()


def stream_served_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many times each item was served and when it was last served."""
    return _run_streaming_job(
        spark, data_dir, "serving_log", counters.ServedCounts
    ).read()


def stream_recent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 50 most recent clicks."""
    return _run_streaming_job(
        spark, data_dir, "event_log", histories.RecentItems
    ).read()


def stream_fatigue_counts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return recent impression counts per user and item. A count expires after six hours without an impression."""
    return _run_streaming_job(
        spark, data_dir, "event_log", histories.FatigueCounts
    ).read(now)


def stream_user_expiry(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each user's counters, category clicks and recent clicks, which expire together after 30 inactive days."""
    users = lists_as_text(
        _run_streaming_job(spark, data_dir, "event_log", histories.UserState).read(now)
    )
    return users.select(
        "user_id",
        "live_since",
        "expires_at",
        "impressions",
        "clicks",
        "revenue",
        "category_clicks",
        "recent_items",
    )


def stream_impression_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attributable impression with its label, updated whenever a matching click arrives."""
    return _run_streaming_job(spark, data_dir, "event_log", ImpressionLabels).read()


def stream_recommend_requests(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return one response per streamed request: popular candidates, ordered by the ranker for warm users."""
    state = ServingState.from_events(read_events(spark, data_dir), now)
    recommender = load_recommender(
        state, ModelFolder(spark, data_dir), RetrievalMode.POPULARITY_ONLY
    )
    return _run_streaming_job(
        spark, data_dir, "rec_requests", ResponseStore, lambda requests: recommender
    ).read()


def recommend_from_kept_state(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Serve pending requests from state tables maintained by the event stream, without rescanning the log."""
    serving_tables = _run_streaming_job(spark, data_dir, "event_log", ServingTables)
    requests = read_table(spark, data_dir, "rec_requests")
    state = serving_tables.serving_state(now, requesting_user_ids(requests))
    return serve_requests(
        requests,
        state,
        ModelFolder(spark, data_dir),
        new_scratch_path(spark, "recommendations"),
    )


def _run_streaming_job(
    spark: SparkSession, data_dir: str, source: str, kind: type[Job], *settings
) -> Job:
    work_dir = new_scratch_path(spark, "stream")
    job = kind(spark, f"{work_dir}/state", *settings)
    job.start(
        stream_table(spark, data_dir, source), f"{work_dir}/progress"
    ).awaitTermination()
    return job


def _run_watermark_job(
    spark: SparkSession, data_dir: str, kind: type[Closing]
) -> Closing:
    work_dir = new_scratch_path(spark, "stream")
    job = kind(spark, f"{work_dir}/state")
    await_all(
        *job.start(
            EventLogSource(spark, table_path(data_dir, "event_log")),
            f"{work_dir}/progress",
        )
    )
    return job
