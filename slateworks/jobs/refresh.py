"""End-to-end refresh: retrain the models from the event log and recompute recommendations for all users."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.jobs.ranker import train_ranker
from slateworks.jobs.recommendations import load_recommender, precompute_recommendations
from slateworks.jobs.retriever import train_retriever
from slateworks.jobs.training_sets import build_ranking_set, build_retrieval_set
from slateworks.models.boosting import BoostingSettings
from slateworks.models.folder import ModelFolder
from slateworks.models.tower_training import TowerSettings
from slateworks.models.towers import embed_items
from slateworks.operators.candidates import POOL_SIZE, RetrievalMode
from slateworks.operators.ranking_metrics import compare_rankers
from slateworks.operators.recommend import RankingMode, ServingState
from slateworks.operators.training_sets import (
    examples_with_counters,
    latest_item_features,
)
from slateworks.workspace import run_concurrently

logger = logging.getLogger(__name__)


def refresh(
    events: DataFrame,
    now: datetime,
    folder: str,
    boosting: BoostingSettings = BoostingSettings(),
    towers: TowerSettings = TowerSettings(),
) -> DataFrame:
    """Write both training sets, ``models`` and recommendation ``lists`` under ``folder``, and return the lists.

    A new model is promoted only if it beats its baseline on held-out data. A ranker that does not beat the heuristic
    runs in shadow mode, and a retriever that does not beat popularity has its candidates blended with popular items.
    """
    spark = events.sparkSession
    models = ModelFolder(spark, f"{folder}/models")
    examples = examples_with_counters(events)

    def retrain_ranker() -> RankingMode:
        scored = train_ranker(
            build_ranking_set(events, f"{folder}/ranking_set", counted=examples),
            models,
            boosting,
        )
        models.save(ranker_comparison=compare_rankers(scored))
        return (
            RankingMode.MODEL
            if models.table("ranker_comparison").first().model_wins
            else RankingMode.HEURISTIC
        )

    def retrain_retriever() -> RetrievalMode:
        train_retriever(
            build_retrieval_set(events, f"{folder}/retrieval_set", counted=examples),
            models,
            towers,
        )
        # Re-embed for serving, which needs the latest item features and the items first seen in the held-out period.
        models.save(
            item_vectors=embed_items(latest_item_features(events), models.tower("item"))
        )
        beats_popularity = (F.col("k") == POOL_SIZE) & (
            F.col("model_recall") > F.col("popularity_recall")
        )
        should_blend = (
            models.table("retriever_recall").filter(beats_popularity).isEmpty()
        )
        return RetrievalMode.BLENDED if should_blend else RetrievalMode.TWO_TOWER_ONLY

    ranking_mode, retrieval_mode, state = run_concurrently(
        spark,
        retrain_ranker,
        retrain_retriever,
        lambda: ServingState.from_events(events, now),
    )
    logger.info(
        "the new lists use %s retrieval and %s ranking", retrieval_mode, ranking_mode
    )
    return precompute_recommendations(
        events,
        load_recommender(state, models, retrieval_mode, ranking_mode),
        f"{folder}/lists",
    )
