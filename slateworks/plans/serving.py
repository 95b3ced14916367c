"""Recommendations from the deployed models and event log state, with intermediate stages and model health checks."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.jobs.recommendations import (
    serve_requests,
    load_recommender,
    precompute_recommendations,
    write_serving_reports,
)
from slateworks.models.folder import ModelFolder
from slateworks.models.towers import explode_embeddings, embed_items
from slateworks.operators import candidates, model_health, running_state
from slateworks.operators.approximate_search import approximate_top_items
from slateworks.operators.candidates import BLEND_SIZE, RetrievalMode
from slateworks.operators.model_inputs import RANKER_FEATURES, with_ranker_features
from slateworks.operators.recommend import (
    RankingMode,
    Recommender,
    ServingState,
    filter_valid_requests,
    requesting_user_ids,
    requests_with_user_context,
)
from slateworks.operators.relational import union_all
from slateworks.operators.serving_metrics import call_summaries
from slateworks.operators.training_sets import held_out_examples, latest_item_features
from slateworks.plans.inputs import AS_OF, read_events
from slateworks.sources.serving_log import ServingLog
from slateworks.sources.tables import read_table
from slateworks.workspace import materialize, new_scratch_path, run_concurrently


def recommend_for_requests(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    retrieval_mode: RetrievalMode = RetrievalMode.TWO_TOWER_ONLY,
    ranking_mode: RankingMode = RankingMode.MODEL,
) -> DataFrame:
    """Return the top k items per pending request, using the models for warm users and popularity for cold starts."""
    state = _build_request_users_state(spark, data_dir, now)
    models = ModelFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "recommendations")
    return serve_requests(
        _read_requests(spark, data_dir),
        state,
        models,
        output_dir,
        retrieval_mode,
        ranking_mode,
    )


def record_served_calls(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Serve pending requests, append to the serving log under ``out``, write reports and summarize each logged call.

    Calls from earlier runs are retained, and already logged requests are not appended again. Defaults to a new log.
    """
    out = out or new_scratch_path(spark, "served")
    state = _build_request_users_state(spark, data_dir, now)
    serve_requests(
        _read_requests(spark, data_dir), state, ModelFolder(spark, data_dir), out
    )
    write_serving_reports(serving_log := ServingLog(spark, out), f"{out}/reports")
    return call_summaries(serving_log.read())


def recommend_without_models(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the fallback recommendations used when no model loads: popular candidates ranked by the heuristic."""
    recommendations = load_recommender(
        _build_request_users_state(spark, data_dir, now), models=None
    ).recommend(_read_requests(spark, data_dir))
    return recommendations.select(
        "request_id", "rank", "user_id", "cold_start", "item_id", "score", "reason"
    )


def recommend_all_users_shadow(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write and return each user's top 10 by the heuristic, with the ranker's shadow scores and ranks."""
    state = _build_serving_state(spark, data_dir, now)
    models = ModelFolder(spark, data_dir)
    recommender = load_recommender(
        state, models, RetrievalMode.BLENDED, RankingMode.HEURISTIC
    )
    recommendations = precompute_recommendations(
        read_events(spark, data_dir), recommender, new_scratch_path(spark, "lists")
    )
    return recommendations.select(
        "user_id",
        "rank",
        "cold_start",
        "item_id",
        "retrieved_via",
        "score",
        "model_score",
        "model_rank",
    )


def request_user_context(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each valid request's user context: counters, category clicks, recent clicks and cold-start flag."""
    events = read_events(spark, data_dir)
    users = running_state.live_users(events, now)
    user_state = running_state.with_recent_items(
        users, running_state.clicks_of(events), running_state.CONTEXT_CLICKS
    )
    context = running_state.lists_as_text(
        requests_with_user_context(_read_requests(spark, data_dir), user_state)
    )
    return context.select(
        "request_id",
        "user_id",
        "k",
        "cold_start",
        "impressions",
        "clicks",
        "category_clicks",
        "recent_items",
    )


def popular_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most clicked items of all time, used as the candidate pool for cold-start users."""
    return candidates.popular_items(
        candidates.click_counts(read_events(spark, data_dir))
    )


def embed_users(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Embed warm users from their running click counts with the deployed user tower, one row per component."""
    users = running_state.live_users(read_events(spark, data_dir), now)
    return explode_embeddings(
        candidates.warm_user_embeddings(
            users, ModelFolder(spark, data_dir).tower("user")
        ),
        "user_id",
    )


def two_tower_candidates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each warm user's top 200 items by embedding score, using exact search."""
    users = running_state.live_users(read_events(spark, data_dir), now)
    return candidates.two_tower_candidates(
        users, ModelFolder(spark, data_dir).retriever()
    )


def item_audiences(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each item's target audience: its top 20 warm users by embedding score, using exact search."""
    users = running_state.live_users(read_events(spark, data_dir), now)
    return candidates.item_audiences(users, ModelFolder(spark, data_dir).retriever())


def approx_two_tower_candidates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each warm user's approximate top 50 items, probing only the best-matching item clusters."""
    retriever = ModelFolder(spark, data_dir).retriever()
    users = running_state.live_users(read_events(spark, data_dir), now)
    embeddings = candidates.warm_user_embeddings(users, retriever.user_tower)
    top_items = approximate_top_items(
        embeddings, ["user_id"], retriever.index, BLEND_SIZE
    )
    return top_items.select("user_id", "rank", "item_id", "tower_score")


def blended_candidates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each request's blended pool: popular items plus, for warm users, any additional two-tower candidates."""
    events = read_events(spark, data_dir)
    retriever = ModelFolder(spark, data_dir).retriever()
    request_context = requests_with_user_context(
        _read_requests(spark, data_dir), running_state.live_users(events, now)
    )
    click_counts = candidates.click_counts(events)
    pools = candidates.candidate_pools(
        request_context, "request_id", click_counts, retriever, RetrievalMode.BLENDED
    )
    return pools.select("request_id", "item_id", "retrieved_via", "pop", "tower_score")


def candidate_serving_features(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each request's candidates with their ranker features and heuristic score."""
    recommender = Recommender(
        _build_request_users_state(spark, data_dir, now),
        ModelFolder(spark, data_dir).retriever(),
    )
    features = recommender.with_features(
        recommender.candidates(
            filter_valid_requests(_read_requests(spark, data_dir)), "request_id"
        )
    )
    return features.select(
        "request_id", "item_id", "retrieved_via", *RANKER_FEATURES, "heuristic"
    )


def train_serve_feature_skew(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Measure skew in the ranker's numeric features between held-out examples and all users' current candidates."""
    events = read_events(spark, data_dir)
    examples, state = run_concurrently(
        spark,
        partial(held_out_examples, events),
        partial(_build_serving_state, spark, data_dir, now),
    )
    recommender = Recommender(state, ModelFolder(spark, data_dir).retriever())
    serving_features = recommender.with_features(
        recommender.candidates(events.select("user_id").distinct(), "user_id")
    )
    numeric_cols = [feature for feature in RANKER_FEATURES if feature != "category"]
    return model_health.feature_skew(
        with_ranker_features(examples), serving_features, numeric_cols
    )


def embedding_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shown items missing from the retrieval index, and the drift between published and fresh embeddings."""
    models = ModelFolder(spark, data_dir)
    fresh_embeddings = embed_items(
        latest_item_features(read_events(spark, data_dir)), models.tower("item")
    )
    return model_health.embedding_staleness(
        models.table("item_vectors"), fresh_embeddings
    )


def list_health_by_mode(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare catalog coverage, concentration and score diversity across retrieval modes before switching."""
    users = materialize(
        read_events(spark, data_dir).select("user_id").distinct(), "users"
    )
    catalog = read_table(spark, data_dir, "item_catalog")
    recommender = load_recommender(
        _build_serving_state(spark, data_dir, now), ModelFolder(spark, data_dir)
    )

    def evaluate_mode(mode: RetrievalMode) -> DataFrame:
        recommendations = (
            replace(recommender, retrieval_mode=mode).ranked(users).drop("model_rank")
        )
        metrics = model_health.list_health(
            materialize(recommendations, "lists"), catalog
        )
        return metrics.select(F.lit(mode.value).alias("mode"), "*")

    return union_all(
        run_concurrently(
            spark, *[partial(evaluate_mode, mode) for mode in RetrievalMode]
        )
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")


def _build_serving_state(
    spark: SparkSession, data_dir: str, now: datetime
) -> ServingState:
    return ServingState.from_events(read_events(spark, data_dir), now)


def _build_request_users_state(
    spark: SparkSession, data_dir: str, now: datetime
) -> ServingState:
    return ServingState.from_events(
        read_events(spark, data_dir),
        now,
        requesting_user_ids(_read_requests(spark, data_dir)),
    )
