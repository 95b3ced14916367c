"""Training plans for the click ranker and two-tower retriever, and experiments that validate the training setup."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slateworks.jobs import ranker, retriever
from slateworks.jobs.refresh import refresh
from slateworks.models.folder import ModelFolder
from slateworks.models.tower_tuning import batch_losses, fixed_batches
from slateworks.models.towers import explode_embeddings
from slateworks.operators import training_sets
from slateworks.plans.inputs import AS_OF, read_events
from slateworks.workspace import materialize, new_scratch_path


def train_click_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a position-debiased ranker, and return its held-out scores."""
    scored = ranker.train_ranker(
        _build_ranking_set(spark, data_dir), _create_model_folder(spark)
    )
    return scored.select("event_id", "ts", "label", "model_score")


def ranker_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker and return its feature importances by split gain."""
    model, _ = ranker.fit_debiased_ranker(
        training_sets.with_split(_build_ranking_set(spark, data_dir))
    )
    return ranker.feature_importance(spark, model)


def position_debias_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a position-weighted ranker and one with position as a feature, and compare their scores' position bias."""
    return ranker.compare_position_handling(_build_ranking_set(spark, data_dir))


def train_two_tower_retriever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a retriever, and return the clicked item's rank for each held-out click."""
    return retriever.train_retriever(
        _build_retrieval_set(spark, data_dir), _create_model_folder(spark)
    )


def retrieval_objective_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the same towers with in-batch softmax and pointwise losses, and compare recall to a popularity baseline."""
    return retriever.compare_objectives(_build_retrieval_set(spark, data_dir))


def retrain_and_recommend(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Rebuild both training sets from the event log, retrain both models and return each user's new top 10."""
    return refresh(
        read_events(spark, data_dir), now, new_scratch_path(spark, "refresh")
    )


def in_batch_softmax_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed retriever's training loss on each consecutive batch of training clicks."""
    models = ModelFolder(spark, data_dir)
    user_tower = models.tower("user")
    return batch_losses(
        fixed_batches(
            _read_training_clicks(spark, data_dir),
            user_tower,
            models.table("item_vectors"),
        ),
        user_tower,
    )


def fine_tune_user_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune and save the deployed user tower with item embeddings frozen, and return its training history."""
    return retriever.fine_tune(
        _read_training_clicks(spark, data_dir),
        ModelFolder(spark, data_dir),
        _create_model_folder(spark),
    )


def refresh_item_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new embedding for every shown item with the deployed item tower, and return one row per component."""
    events = read_events(spark, data_dir)
    path = new_scratch_path(spark, "item-vectors")
    return explode_embeddings(
        retriever.refresh_item_embeddings(events, ModelFolder(spark, data_dir), path),
        "item_id",
    )


def _create_model_folder(spark: SparkSession) -> ModelFolder:
    return ModelFolder(spark, new_scratch_path(spark, "models"))


def _build_ranking_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        training_sets.ranking_training_set(read_events(spark, data_dir)), "ranking-set"
    )


def _build_retrieval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        training_sets.retrieval_training_set(read_events(spark, data_dir)),
        "retrieval-set",
    )


def _read_training_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_events(spark, data_dir)
    return training_sets.clicked_examples(events).filter(
        training_sets.log_training_period(events)
    )
