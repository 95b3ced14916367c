"""Candidate retrieval: narrow the catalog to a pool of about 200 items per user."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.functions.events import is_cold_start, is_event_type
from slateworks.models.towers import Tower
from slateworks.operators.model_inputs import with_user_features
from slateworks.operators.relational import (
    leaderboard,
    repartition_across_cores,
    with_computed_once,
    with_scalar_aggregates,
)
from slateworks.operators.training_sets import genre_clicks_column
from slateworks.operators.vector_search import ItemIndex
from slateworks.schemas import GENRES
from slateworks.workspace import materialize

# Size of a single-source pool, and the maximum two-tower candidates a blended pool adds to the popular items.
POOL_SIZE = 200
BLEND_SIZE = 50
AUDIENCE_SIZE = 20

_AUDIENCE_BLOCKS = 4
_SCORED_ITEMS_SCHEMA = "array<struct<item_id string, score double>>"


class RetrievalMode(StrEnum):
    """Candidate source for warm users. Cold-start users always get the popular items."""

    TWO_TOWER_ONLY = "two_tower_only"
    BLENDED = "blended"
    POPULARITY_ONLY = "popularity_only"


@dataclass(frozen=True)
class Retriever:
    """Serving components of a two-tower model: the user tower and the published item embeddings."""

    user_tower: Tower
    index: ItemIndex


def click_counts(events: DataFrame) -> DataFrame:
    """Count all-time clicks per clicked item. Supports batch and streaming DataFrames."""
    return (
        events.filter(is_event_type("click"))
        .groupBy("item_id")
        .agg(F.count("*").alias("clicks"))
    )


def popular_items(items: DataFrame, size: int = POOL_SIZE) -> DataFrame:
    """Return the top items by ``clicks`` (renamed to ``pop``) with their ``rank``, excluding items with no clicks."""
    return leaderboard(
        items.filter(F.col("clicks") > 0).withColumnRenamed("clicks", "pop"),
        "pop",
        size,
    )


def clicks_in_category(category: Column) -> Column:
    """Look up the click count for ``category`` in the user's state, defaulting to 0."""
    return F.coalesce(F.try_element_at("category_clicks", category), F.lit(0))


def with_user_embedding(users: DataFrame, tower: Tower) -> DataFrame:
    """Add an ``embedding`` of each user's state. ``is_new_user`` is false because retrieval only serves warm users."""
    counters = {
        genre_clicks_column(genre): clicks_in_category(F.lit(genre)) for genre in GENRES
    }
    with_counters = users.withColumns(
        {"user_clicks_before": F.col("clicks"), "is_new_user": F.lit(False), **counters}
    )
    return with_user_features(with_counters).select(
        *users.columns, tower.embedding().alias("embedding")
    )


def warm_user_embeddings(users: DataFrame, tower: Tower) -> DataFrame:
    """Return ``user_id`` and ``embedding`` for each warm user in the user state."""
    warm_users = repartition_across_cores(
        users.filter(~is_cold_start("impressions")), "user_id"
    )
    return with_user_embedding(warm_users, tower).select("user_id", "embedding")


def two_tower_candidates(
    users: DataFrame, retriever: Retriever, size: int = POOL_SIZE
) -> DataFrame:
    """Return each warm user's exact top items by embedding score, one row per user-item pair."""
    return retriever.index.top_items(
        warm_user_embeddings(users, retriever.user_tower), ["user_id"], size
    )


def item_audiences(
    users: DataFrame, retriever: Retriever, size: int = AUDIENCE_SIZE
) -> DataFrame:
    """Return each item's exact top warm users, one row per item-user pair, breaking ties by ``user_id``.

    The user table is too large to broadcast, so it is searched in blocks, pruning those with no possible top match.
    """
    user_vectors = materialize(
        warm_user_embeddings(users, retriever.user_tower), "user-vectors"
    )
    index = ItemIndex(
        user_vectors.withColumnRenamed("user_id", "item_id"),
        min_blocks=_AUDIENCE_BLOCKS,
    )
    matches = index.top_items(
        retriever.index.vectors.withColumnRenamed("item_id", "offered"),
        ["offered"],
        size,
    )
    return matches.select("offered", "rank", "item_id", "tower_score").toDF(
        "item_id", "rank", "user_id", "tower_score"
    )


def candidate_pools(
    requests: DataFrame,
    key: str,
    items: DataFrame,
    retriever: Retriever | None,
    mode: RetrievalMode,
    pool_size: int = POOL_SIZE,
    blend_size: int = BLEND_SIZE,
) -> DataFrame:
    """Return one row per request and candidate, with ``item_id``, ``retrieved_via``, and ``pop`` or ``tower_score``.

    ``requests`` has one row per ``key``, with the user's context, and ``items`` has every item's ``clicks``.
    Falls back to the popular items when there is no retriever.
    """
    entries = F.collect_list(F.struct("item_id", "pop")).cast(_SCORED_ITEMS_SCHEMA)
    popular = popular_items(items, pool_size).agg(entries.alias("popular"))
    empty_array = F.array().cast(_SCORED_ITEMS_SCHEMA)
    if retriever is None or mode == RetrievalMode.POPULARITY_ONLY:
        sources = with_scalar_aggregates(
            repartition_across_cores(requests, key), popular
        ).withColumn("picks", empty_array)
    elif mode == RetrievalMode.BLENDED:
        sources = with_scalar_aggregates(
            _with_retrieved_items(requests, key, retriever, blend_size), popular
        )
        sources = with_computed_once(
            sources, "missed", F.array_except("picks.item_id", "popular.item_id")
        )
        sources = sources.withColumn(
            "picks",
            F.filter("picks", lambda item: F.array_contains("missed", item.item_id)),
        )
    else:
        sources = with_scalar_aggregates(
            _with_retrieved_items(requests, key, retriever, pool_size), popular
        )
        sources = sources.withColumn(
            "popular",
            F.when(F.col("cold_start"), F.col("popular")).otherwise(empty_array),
        )

    # Use posexplode_outer so Spark does not evaluate each pool a second time to check whether it is empty.
    pool = F.posexplode_outer(F.concat("popular", "picks")).alias("place", "entry")
    candidates = (
        sources.withColumn("popular_items", F.size("popular"))
        .select("*", pool)
        .dropna(subset="place")
    )
    is_popular = F.col("place") < F.col("popular_items")
    return candidates.select(
        *requests.columns,
        "entry.item_id",
        F.when(is_popular, "popularity").otherwise("two_tower").alias("retrieved_via"),
        F.when(is_popular, F.col("entry.score")).cast("long").alias("pop"),
        F.when(~is_popular, F.col("entry.score")).alias("tower_score"),
    )


def _with_retrieved_items(
    requests: DataFrame, key: str, retriever: Retriever, count: int
) -> DataFrame:
    """Add the top ``count`` retrieved items as ``picks``. Cold-start users get none."""
    embedded = with_user_embedding(
        repartition_across_cores(requests, key), retriever.user_tower
    )
    queries = embedded.withColumn(
        "embedding", F.when(~F.col("cold_start"), F.col("embedding"))
    )
    retrieved = retriever.index.with_top_items(queries, [key], count)
    return retrieved.select(
        *requests.columns, F.col("top_items").cast(_SCORED_ITEMS_SCHEMA).alias("picks")
    )
