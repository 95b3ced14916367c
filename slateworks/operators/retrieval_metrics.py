"""Retrieval metrics on held-out clicks, compared with popularity and random baselines.

``examples`` is always a retrieval training set with a train/validation split. Only its clicked rows are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.operators.candidates import (
    BLEND_SIZE,
    POOL_SIZE,
    RetrievalMode,
    Retriever,
    popular_items,
)
from slateworks.operators.distributions import exact_quantiles
from slateworks.operators.model_inputs import with_user_features
from slateworks.operators.relational import (
    leaderboard,
    repartition_across_cores,
    with_scalar_aggregates,
)
from slateworks.operators.training_sets import in_training, is_positive
from slateworks.schemas import EVENT_KEY

RECALL_DEPTHS = (50, 100, 200)


def held_out_clicks(examples: DataFrame, retriever: Retriever) -> DataFrame:
    """Return the validation clicks, each with the user's ``embedding`` as of just before the click."""
    clicks = with_user_features(
        repartition_across_cores(
            examples.filter(~in_training() & is_positive()), *EVENT_KEY
        )
    )
    return clicks.select(
        *EVENT_KEY,
        "item_id",
        "is_new_user",
        retriever.user_tower.embedding().alias("embedding")
    )


def clicked_item_ranks(examples: DataFrame, retriever: Retriever) -> DataFrame:
    """Return each validation click's ``item_rank`` among the ``n_items`` indexed items, or null if it is unranked."""
    ranks = retriever.index.with_item_rank(
        held_out_clicks(examples, retriever), EVENT_KEY
    )
    n_items = F.lit(retriever.index.item_count).cast("long")
    return ranks.select(*EVENT_KEY, "item_id", n_items.alias("n_items"), "item_rank")


def _share(condition: Column) -> Column:
    return F.try_divide(F.count_if(condition), F.count("*"))


def recall_at_k(
    ranks: DataFrame,
    items: DataFrame,
    item_count: int,
    depths: Sequence[int] = RECALL_DEPTHS,
) -> DataFrame:
    """Compute recall@k of :func:`clicked_item_ranks` at each depth, with popularity (by impressions) and random baselines.

    ``items`` holds each item's features as of the end of the training period.
    """
    # Safe to broadcast: the leaderboard has at most max(depths) rows.
    popularity_ranks = F.broadcast(
        leaderboard(items, "item_impressions_before", max(depths))
    )

    def build_recall_struct(k: int) -> Column:
        return F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("held_out_clicks"),
            _share(F.col("item_rank") < k).alias("model_recall"),
            _share(F.col("rank") <= k).alias("popularity_recall"),
            F.lit(k / max(item_count, k)).alias("chance_recall"),
        )

    metrics = ranks.join(popularity_ranks, "item_id", "left").agg(
        F.array(*map(build_recall_struct, depths)).alias("depths")
    )
    return metrics.select(F.inline("depths"))


def percentile_summary(ranks: DataFrame) -> DataFrame:
    """Summarize :func:`clicked_item_ranks` as one row of percentile rank statistics: 0 is best and 0.5 is random."""
    percentiles = ranks.select(F.try_divide("item_rank", "n_items").alias("percentile"))
    summary = percentiles.agg(
        F.count("percentile").alias("ranked_clicks"),
        F.count_if(F.col("percentile").isNull()).alias("unranked_clicks"),
        F.avg("percentile").alias("mean_percentile"),
    )
    median = exact_quantiles(
        percentiles, [], "percentile", {"median_percentile": 0.5}
    ).drop("group_size")
    return with_scalar_aggregates(summary, median)


def recall_by_mode(
    examples: DataFrame,
    retriever: Retriever,
    pool_size: int = POOL_SIZE,
    blend_size: int = BLEND_SIZE,
) -> DataFrame:
    """Compute warm-user recall, mean candidate pool size and mean overlap with popular items per retrieval mode."""
    training_clicks = (
        examples.filter(in_training() & is_positive())
        .groupBy("item_id")
        .agg(F.count("*").alias("clicks"))
    )
    popular_pool = popular_items(training_clicks, pool_size).agg(
        F.collect_list("item_id").alias("popular")
    )
    warm_clicks = held_out_clicks(examples, retriever).filter(F.col("is_new_user") == 0)
    clicks = with_scalar_aggregates(
        retriever.index.with_top_items(
            warm_clicks, EVENT_KEY, max(pool_size, blend_size)
        ),
        popular_pool,
    )
    pools = {
        RetrievalMode.POPULARITY_ONLY: F.col("popular"),
        RetrievalMode.TWO_TOWER_ONLY: F.slice("top_items.item_id", 1, pool_size),
        RetrievalMode.BLENDED: F.array_union(
            "popular", F.slice("top_items.item_id", 1, blend_size)
        ),
    }
    metrics = [
        F.struct(
            F.lit(mode.value).alias("mode"),
            F.count("*").alias("held_out_clicks"),
            _share(F.array_contains(pool, F.col("item_id"))).alias("recall"),
            F.avg(F.size(pool)).alias("mean_pool_size"),
            F.avg(F.size(F.array_intersect(pool, "popular"))).alias("mean_overlap"),
        )
        for mode, pool in pools.items()
    ]
    return clicks.agg(F.array(*metrics).alias("modes")).select(F.inline("modes"))
