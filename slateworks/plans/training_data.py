"""Training data plans: point-in-time training sets, temporal splits and model input features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slateworks.jobs.training_sets import build_ranking_set, build_retrieval_set
from slateworks.operators import model_inputs, training_sets
from slateworks.operators.training_sets import (
    is_positive,
    labelled_impressions,
    log_training_period,
    with_split,
)
from slateworks.plans.inputs import AS_OF, read_events
from slateworks.sources.tables import replace_table
from slateworks.workspace import materialize, new_scratch_path


def ranking_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranker's examples: point-in-time features and a click label for each impression."""
    return build_ranking_set(
        read_events(spark, data_dir), new_scratch_path(spark, "ranking-set")
    )


def recent_ranking_training_set(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, days_back: int = 7
) -> DataFrame:
    """Write and return the ranker's examples for the last ``days_back`` days. Counters still cover the whole log."""
    return build_ranking_set(
        read_events(spark, data_dir),
        new_scratch_path(spark, "ranking-set"),
        days_back,
        now,
    )


def retrieval_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the retriever's examples: each impression's item counters, user clicks by genre and label."""
    return build_retrieval_set(
        read_events(spark, data_dir), new_scratch_path(spark, "retrieval-set")
    )


def temporal_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, click rate and time range of the training and held-out splits to check comparability."""
    events = read_events(spark, data_dir)
    return training_sets.split_summary(
        with_split(labelled_impressions(events), log_training_period(events))
    )


def position_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each position's examination propensity relative to the first, using only the training period."""
    events = read_events(spark, data_dir)
    return model_inputs.position_propensity(
        labelled_impressions(events).filter(log_training_period(events))
    )


def ranker_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranker's input: features, category codes, split assignment and position-debiasing weights."""
    events = read_events(spark, data_dir)
    examples = materialize(
        training_sets.ranking_training_set(events).drop(
            "user_id", "item_id", "session_id"
        )
    )
    return model_inputs.ranker_feature_matrix(with_split(examples))


def tower_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each tower feature's training-period mean and standard deviation, which serving must reuse."""
    events = read_events(spark, data_dir)
    train_examples = training_sets.retrieval_training_set(events).filter(
        log_training_period(events)
    )
    statistics = model_inputs.feature_statistics(
        model_inputs.with_tower_features(train_examples)
    )
    return replace_table(statistics, new_scratch_path(spark, "feature-statistics"))


def standardized_tower_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retriever's input: both towers' features as z-scores, the genre code and split assignment."""
    examples = materialize(
        training_sets.retrieval_training_set(read_events(spark, data_dir)).drop(
            "user_id"
        )
    )
    return model_inputs.standardized_tower_features(with_split(examples))


def latest_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's features as of its latest impression, used as input to an embedding refresh."""
    return training_sets.latest_item_features(read_events(spark, data_dir))


def item_sampling_log_q(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's log share of training clicks (logQ), so in-batch negatives don't penalize popular items."""
    events = read_events(spark, data_dir)
    return model_inputs.item_log_q(
        labelled_impressions(events).filter(log_training_period(events) & is_positive())
    )
