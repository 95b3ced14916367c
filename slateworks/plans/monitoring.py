"""Dashboard metrics: live traffic, consumer lag, latency and served recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slateworks.jobs.replay_drill import ReplayDrill
from slateworks.operators import serving_metrics, traffic
from slateworks.operators.conversion import conversion_funnel
from slateworks.operators.relational import leaderboard, with_scalar_aggregates
from slateworks.plans.inputs import AS_OF, read_calls, read_events
from slateworks.sources.event_log import EventLog
from slateworks.sources.tables import read_table
from slateworks.streaming.readers import FEATURE_READER
from slateworks.workspace import new_scratch_path


def monitoring_gauges(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return one row of health gauges: catalog concentration, consumer lag, data freshness and raw CTR."""
    events = read_events(spark, data_dir)
    served_counts = serving_metrics.served_counts(read_calls(spark, data_dir))
    return with_scalar_aggregates(
        serving_metrics.catalog_concentration(
            served_counts, read_table(spark, data_dir, "item_catalog")
        ),
        serving_metrics.latest_consumer_lag(
            read_table(spark, data_dir, "offset_samples"), FEATURE_READER
        ),
        traffic.freshness(events, now),
        traffic.recent_ctr(events, now).toDF("stream_ctr"),
    )


def live_traffic_panel(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return one row with the last minute's funnel and the last hour's raw CTR."""
    events = read_events(spark, data_dir)
    return with_scalar_aggregates(
        traffic.recent_funnel(events, now),
        traffic.recent_ctr(events, now).toDF("ctr_1h"),
    )


def events_per_minute(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count events by minute and type over the last 15 minutes."""
    return traffic.events_per_minute(read_events(spark, data_dir), now)


def attributed_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute clicks, cart adds, purchases and revenue to the date and category of the originating impression."""
    return conversion_funnel(read_events(spark, data_dir))


def record_stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic day by day to the event log and feature store consumers, and return their lag and timings."""
    drill = ReplayDrill(spark, new_scratch_path(spark, "drill"))
    drill.run(
        read_table(spark, data_dir, "event_messages"),
        EventLog.working_copy(read_events(spark, data_dir)),
    )
    return drill.report()


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic consumer's lag, in messages, at every poll."""
    return serving_metrics.consumer_lag(read_table(spark, data_dir, "offset_samples"))


def most_served_items(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the most frequently served items."""
    return leaderboard(
        serving_metrics.served_counts(read_calls(spark, data_dir)),
        "times_served",
        count,
    )


def stage_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p95 and p99 latency in seconds for retrieval, ranking and reranking per five-minute window."""
    return serving_metrics.stage_latency_quantiles(read_calls(spark, data_dir))


def approx_daily_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stage's daily p50, p95 and p99 latency in seconds without sorting the requests."""
    return serving_metrics.approx_daily_latency_quantiles(read_calls(spark, data_dir))


def request_rate_by_cold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second from cold-start and warm users in each five-minute window."""
    return serving_metrics.request_rate(read_calls(spark, data_dir))


def hourly_serving_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly cold-start request share and how often two-tower candidates were served, including idle hours."""
    return serving_metrics.hourly_serving_health(read_calls(spark, data_dir))


def retrieval_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's served items by retrieval source."""
    return serving_metrics.retrieval_source_mix(read_calls(spark, data_dir))


def served_score_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct model scores per served list to detect ranker collapse, which offline metrics do not reveal."""
    return serving_metrics.score_diversity(read_calls(spark, data_dir))


def served_scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each served item's model and heuristic scores to one row per score, for comparison charts."""
    return serving_metrics.scores_long(read_calls(spark, data_dir))
