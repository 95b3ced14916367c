"""Offline evaluation of the deployed models on the held-out period, always against a model-free baseline."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slateworks.jobs.backtest import backtest
from slateworks.models.folder import ModelFolder
from slateworks.operators import ranking_metrics, retrieval_metrics, training_sets
from slateworks.operators.candidates import Retriever
from slateworks.operators.ranking_metrics import MODEL_AND_HEURISTIC, score_examples
from slateworks.operators.training_sets import (
    clicked_examples,
    log_training_period,
    ranking_training_set,
    with_split,
)
from slateworks.plans.inputs import read_events
from slateworks.workspace import materialize, new_scratch_path, run_concurrently

logger = logging.getLogger(__name__)

_SCORE_COLUMNS = list(MODEL_AND_HEURISTIC.values())


def score_training_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled impression with the deployed ranker and the heuristic, using point-in-time features."""
    scored = score_examples(
        ranking_training_set(read_events(spark, data_dir)),
        ModelFolder(spark, data_dir).ranker(),
    )
    return scored.select(
        "event_id", "ts", "session_id", "position", "label", *_SCORE_COLUMNS
    )


def score_with_exported_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deployed models as Spark ML pipelines and score every labelled impression with the reloaded ranker."""
    exported = ModelFolder(spark, new_scratch_path(spark, "models"))
    ModelFolder(spark, data_dir).export_pipelines(exported)
    scored = exported.pipeline("ranker").transform(
        ranking_training_set(read_events(spark, data_dir))
    )
    return scored.select("event_id", "ts", "label", "model_score")


def compare_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed ranker with the heuristic on the same held-out rows. Does not promote a model."""
    comparison = materialize(
        ranking_metrics.compare_rankers(
            _score_held_out(spark, data_dir, "label", *_SCORE_COLUMNS)
        ),
        "verdict",
    )
    metrics = comparison.first()
    outcome = "beats" if metrics.model_wins else "does not beat"
    logger.info(
        "the ranker %s the heuristic: AUC %s against %s",
        outcome,
        metrics.model_auc,
        metrics.heuristic_auc,
    )
    return comparison


def session_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 within held-out sessions for the ranker and the heuristic."""
    scored = _score_held_out(
        spark, data_dir, "session_id", "event_id", "ts", "label", *_SCORE_COLUMNS
    )
    return ranking_metrics.session_ndcg(scored, MODEL_AND_HEURISTIC)


def position_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's Spearman correlation with position. Values far from 0 indicate learned position bias."""
    return ranking_metrics.position_spearman(
        _score_held_out(spark, data_dir, "position", *_SCORE_COLUMNS),
        MODEL_AND_HEURISTIC,
    )


def auc_by_click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranker and popularity AUC by the user's prior click count, to assess cold-start performance."""
    columns = ["label", "user_clicks_before", "item_impressions_before", "model_score"]
    return ranking_metrics.auc_by_click_history(
        _score_held_out(spark, data_dir, *columns)
    )


def retrieval_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retriever's recall of clicked items at 50, 100 and 200, against popularity and random baselines."""
    events = read_events(spark, data_dir)
    is_training = log_training_period(events)
    clicks, known_items, retriever = run_concurrently(
        spark,
        partial(clicked_examples, events),
        partial(training_sets.latest_item_features, events.filter(is_training)),
        ModelFolder(spark, data_dir).retriever,
    )
    ranks = retrieval_metrics.clicked_item_ranks(
        with_split(clicks, is_training), retriever
    )
    return retrieval_metrics.recall_at_k(ranks, known_items, retriever.index.item_count)


def clicked_item_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the retriever's percentile rank of clicked items. Around 0.5 is no better than random."""
    ranks = retrieval_metrics.clicked_item_ranks(
        *_load_clicks_and_retriever(spark, data_dir)
    )
    return retrieval_metrics.percentile_summary(
        materialize(ranks.select("item_rank", "n_items"), "item-ranks")
    )


def candidate_recall_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate recall of warm users' later clicks for each retrieval mode, to guide the choice of mode."""
    return retrieval_metrics.recall_by_mode(
        *_load_clicks_and_retriever(spark, data_dir)
    )


def backtest_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each serving mode's top-10 lists, built as of the training cutoff, against later clicks."""
    return backtest(read_events(spark, data_dir), ModelFolder(spark, data_dir))


def _score_held_out(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    examples = training_sets.held_out_examples(read_events(spark, data_dir))
    return materialize(
        score_examples(examples, ModelFolder(spark, data_dir).ranker()).select(
            *columns
        ),
        "held-out",
    )


def _load_clicks_and_retriever(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Retriever]:
    events = read_events(spark, data_dir)
    steps = partial(clicked_examples, events), partial(log_training_period, events)
    clicks, is_training, retriever = run_concurrently(
        spark, *steps, ModelFolder(spark, data_dir).retriever
    )
    return with_split(clicks, is_training), retriever
