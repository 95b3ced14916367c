"""Serve pending requests and precompute recommendations for all users."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from slateworks.models.folder import ModelFolder
from slateworks.operators import serving_metrics
from slateworks.operators.candidates import RetrievalMode
from slateworks.operators.recommend import (
    DEFAULT_K,
    RankingMode,
    Recommender,
    ServingState,
    is_valid_request,
    explode_served_items,
)
from slateworks.sources.serving_log import ServingLog
from slateworks.sources.tables import replace_table
from slateworks.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)


def load_recommender(
    state: ServingState,
    models: ModelFolder | None,
    retrieval_mode: RetrievalMode = RetrievalMode.TWO_TOWER_ONLY,
    ranking_mode: RankingMode = RankingMode.MODEL,
) -> Recommender:
    """Build a recommender from the available models, falling back to the heuristic or popularity if one is missing."""
    ranker = retriever = None
    if models and models.has("ranker_trees"):
        ranker = models.ranker()
    else:
        logger.warning("no ranker is available: the heuristic orders all lists")
    if retrieval_mode != RetrievalMode.POPULARITY_ONLY:
        if models and models.has("tower_model", "item_vectors"):
            retriever = models.retriever()
        else:
            logger.warning(
                "no retriever is available: everyone gets the popular candidates"
            )
    return Recommender(
        state,
        retriever,
        ranker,
        RetrievalMode(retrieval_mode),
        RankingMode(ranking_mode),
    )


def serve_requests(
    requests: DataFrame,
    state: ServingState,
    models: ModelFolder | None,
    folder: str,
    retrieval_mode: RetrievalMode = RetrievalMode.TWO_TOWER_ONLY,
    ranking_mode: RankingMode = RankingMode.MODEL,
) -> DataFrame:
    """Overwrite ``recommendations`` and ``rejected_requests`` under ``folder`` and return the recommendations.

    Responses are also appended to the folder's :class:`ServingLog`, which retains them across runs.
    """
    spark = requests.sparkSession
    serving_log = ServingLog(spark, folder)

    def write_recommendations() -> DataFrame:
        calls = materialize(
            load_recommender(state, models, retrieval_mode, ranking_mode).calls(
                requests
            ),
            "calls",
        )
        return run_concurrently(
            spark,
            lambda: replace_table(
                explode_served_items(calls), f"{folder}/recommendations"
            ),
            lambda: serving_log.recount(serving_log.record(calls)),
        )[0]

    def write_rejected_requests() -> None:
        observation = Observation()
        rejected = requests.filter(~is_valid_request()).observe(
            observation, F.count("*").alias("requests")
        )
        replace_table(rejected, f"{folder}/rejected_requests")
        logger.info(
            "%d requests name no user or an impossible k and were rejected",
            observation.get["requests"],
        )

    return run_concurrently(spark, write_recommendations, write_rejected_requests)[0]


def write_serving_reports(
    serving_log: ServingLog, folder: str, since: date | None = None
) -> dict[str, DataFrame]:
    """Overwrite the serving reports under ``folder`` and return them keyed by name.

    Reports cover dates from ``since`` onward, except ``served_totals``, which aggregates all dates. Served item counts
    are recomputed for the covered dates because streaming jobs only append calls.
    """
    calls = (
        serving_log.read().filter(F.col(serving_log.day) >= since)
        if since
        else serving_log.read()
    )
    serving_log.recount(
        row[0] for row in calls.select(serving_log.day).distinct().collect()
    )
    reports = {
        "source_mix": serving_metrics.retrieval_source_mix(calls),
        "hourly_health": serving_metrics.hourly_serving_health(calls),
        "score_diversity": serving_metrics.score_diversity(calls),
        "served_totals": serving_log.served_totals(),
    }
    write_tasks = [
        partial(replace_table, report, f"{folder}/{name}")
        for name, report in reports.items()
    ]
    return dict(
        zip(reports, run_concurrently(serving_log.spark, *write_tasks), strict=True)
    )


def precompute_recommendations(
    events: DataFrame, recommender: Recommender, path: str, k: int = DEFAULT_K
) -> DataFrame:
    """Overwrite ``path`` with recommendations for all users in the event log, even expired ones, and return them."""
    return replace_table(
        recommender.ranked(events.select("user_id").distinct(), k=k), path
    )
