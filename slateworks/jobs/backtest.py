"""End-to-end serving backtest: evaluate recommendations from point-in-time state against subsequent clicks.

Single-model metrics say little about what users would have been served, so this runs the same code as serving.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.functions.events import is_event_type
from slateworks.functions.time import timestamp_literal
from slateworks.models.folder import ModelFolder
from slateworks.operators.candidates import RetrievalMode
from slateworks.operators.recommend import (
    DEFAULT_K,
    RankingMode,
    Recommender,
    ServingState,
    with_user_context,
)
from slateworks.operators.relational import join_salted, union_all
from slateworks.operators.time_filters import events_since
from slateworks.operators.training_sets import first_held_out_time
from slateworks.sources.tables import create_small_df
from slateworks.workspace import materialize

_REPORT_SCHEMA = """
    retrieval_mode string, ranking_mode string, cold_start boolean,
    users bigint, pool_recall double, recall{k} double, ndcg{k} double
"""
_SCORE_COLUMN_BY_MODE = {
    RankingMode.MODEL.value: "model_score",
    RankingMode.HEURISTIC.value: "score",
}


def backtest(
    events: DataFrame,
    models: ModelFolder,
    cut: datetime | None = None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Compute recall and NDCG at ``k`` for every retrieval and ranking mode, split by cold-start status.

    State is built from events before ``cut``, which defaults to the start of the holdout set; if there is no such
    set, the result is empty. A user's targets are the distinct items they clicked at or after ``cut``, and all users
    with targets are weighted equally. Unlike in serving, the ranking mode also applies to cold-start users, which
    shows whether the ranker would help them.
    """
    if (cut := cut or first_held_out_time(events)) is None:
        return create_small_df(events.sparkSession, [], _REPORT_SCHEMA.format(k=k))
    clicks = events_since(events, cut).filter(is_event_type("click"))
    targets = materialize(clicks.select("user_id", "item_id").distinct(), "targets")
    users = materialize(targets.select("user_id").distinct(), "users")
    state = ServingState.from_events(
        events.filter(F.col("ts") < timestamp_literal(cut)), cut, users
    )
    recommender = Recommender(state, models.retriever(), models.ranker())
    ranked = union_all(
        _build_ranked_lists(replace(recommender, retrieval_mode=mode), users, k)
        for mode in RetrievalMode
    )

    by_mode = F.map_from_entries(
        F.collect_list(F.struct("retrieval_mode", F.struct("pool", "lists")))
    )
    user_segments = with_user_context(users, state.users).select(
        "user_id", "cold_start"
    )
    recommendations = user_segments.join(
        ranked.groupBy("user_id").agg(by_mode.alias("by_mode")), "user_id", "left"
    )
    targets_by_mode = (
        join_salted(targets, recommendations, "user_id", ["item_id"], "inner")
        .withColumn(
            "retrieval_mode", F.explode(F.lit([mode.value for mode in RetrievalMode]))
        )
        .withColumn("ranking_mode", F.explode(F.lit(list(_SCORE_COLUMN_BY_MODE))))
    )
    mode_result = F.try_element_at("by_mode", "retrieval_mode")
    rank = F.nullifzero(
        F.array_position(
            F.try_element_at(mode_result["lists"], "ranking_mode"), F.col("item_id")
        )
    )
    ideal_ranks = F.sequence(F.lit(1), F.least(F.count("*"), F.lit(k)))
    ideal_dcg = F.aggregate(
        ideal_ranks, F.lit(0.0), lambda acc, position: acc + _dcg_discount(position)
    )
    group_keys = ["retrieval_mode", "ranking_mode", "cold_start"]
    user_metrics = targets_by_mode.groupBy(*group_keys, "user_id").agg(
        (
            F.count_if(F.array_contains(mode_result["pool"], F.col("item_id")))
            / F.count("*")
        ).alias("pool_recall"),
        (F.count(rank) / F.count("*")).alias(f"recall{k}"),
        (F.zeroifnull(F.sum(_dcg_discount(rank))) / ideal_dcg).alias(f"ndcg{k}"),
    )
    mean_metrics = [
        F.avg(name).alias(name)
        for name in user_metrics.drop(*group_keys, "user_id").columns
    ]
    return user_metrics.groupBy(*group_keys).agg(
        F.count("*").alias("users"), *mean_metrics
    )


def _build_ranked_lists(
    recommender: Recommender, users: DataFrame, k: int
) -> DataFrame:
    """Return one row per user with candidates: the ``pool``, scored once, and its top-k ``lists`` by ranking mode."""

    def top_k_by(score_col: str) -> Column:
        return F.slice(
            F.sort_array(F.collect_list(F.struct(-F.col(score_col), "item_id")))[
                "item_id"
            ],
            1,
            k,
        )

    lists = F.map_from_arrays(
        F.lit(list(_SCORE_COLUMN_BY_MODE)),
        F.array(*map(top_k_by, _SCORE_COLUMN_BY_MODE.values())),
    )
    mode = F.lit(recommender.retrieval_mode.value).alias("retrieval_mode")
    scored = recommender.scored(users, "user_id")
    return scored.groupBy("user_id").agg(
        mode, F.collect_list("item_id").alias("pool"), lists.alias("lists")
    )


def _dcg_discount(rank: Column) -> Column:
    return 1 / F.log2(rank + 1)
