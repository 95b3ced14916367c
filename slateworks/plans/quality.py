"""Pre-training data quality checks on the event log: profiling, referential integrity and expected user behaviour."""

from pyspark.sql import DataFrame, SparkSession

from slateworks.jobs.validation import validate_log
from slateworks.operators import quality, traffic
from slateworks.plans.inputs import read_events
from slateworks.sources.tables import read_table


def validate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pre-training check's measured value and result, plus the ``overall`` failure count."""
    return validate_log(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "item_catalog"),
        strict=False,
    )


def orphan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks with no matching impression and purchases with no matching click. These cannot produce labels."""
    return quality.orphan_outcomes(read_events(spark, data_dir))


def items_missing_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items in the event log that are missing from the catalog, with how often and when they were seen."""
    return quality.items_missing_from_catalog(
        read_events(spark, data_dir), read_table(spark, data_dir, "item_catalog")
    )


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's events attributed to an impression, to show how much history is usable for training."""
    return quality.attribution_coverage(read_events(spark, data_dir))


def ctr_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR by position to measure position bias."""
    return quality.ctr_by_position(read_events(spark, data_dir))


def ctr_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR for each of an item's first four impressions in a session to measure impression fatigue."""
    return quality.ctr_by_exposure(read_events(spark, data_dir))


def point_in_time_cold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's point-in-time cold-start flag and mark mismatches with the producer's flag."""
    return quality.point_in_time_cold_flag(read_events(spark, data_dir))


def cold_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the producer's cold-start flag with the point-in-time flag and the expected share, by day."""
    return quality.cold_flag_audit(read_events(spark, data_dir))


def event_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and latest timestamp for each event type."""
    return traffic.event_type_summary(read_events(spark, data_dir))


def dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's exact distinct user, item and session counts, and its date range."""
    return traffic.dataset_coverage(read_events(spark, data_dir))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct users, items and sessions from sketches in a single scan."""
    return traffic.approx_daily_coverage(read_events(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions by UTC hour of day and flag the busiest and quietest hours."""
    return traffic.hourly_traffic_profile(read_events(spark, data_dir))


def head_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impression share of the top 25% of items, which indicates how strong the popularity baseline is."""
    return traffic.head_concentration(read_events(spark, data_dir))
