"""Batch recommendations for a table of requests: retrieve candidates, add features, rank and keep the top k.

A user's requests share one recommendation list, but high-volume users are salted to spread their requests across tasks.
All user state, including fatigue, is joined before the candidate pool is exploded, so the far more numerous candidate
rows are scored and limited to the top k without a shuffle. If the item state is too large to broadcast, they are
shuffled once for a salted join on item and then shuffled back. For users with too many seen items to fit in one row,
fatigue is joined per (user, item) pair in the same way.
"""

from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.functions.events import is_cold_start
from slateworks.functions.scores import round_served_score, serving_heuristic
from slateworks.models.trees import TreeRanker
from slateworks.operators import running_state
from slateworks.operators.candidates import (
    BLEND_SIZE,
    POOL_SIZE,
    RetrievalMode,
    Retriever,
    candidate_pools,
    clicks_in_category,
)
from slateworks.operators.model_inputs import RANKER_FEATURES, with_ranker_features
from slateworks.operators.relational import (
    join_salted,
    join_broadcast_or_salted,
    join_aggregate,
    top_per_group,
    with_salt,
)
from slateworks.operators.time_filters import events_since
from slateworks.schemas import SERVED_ITEM_SCHEMA, SERVING_LOG_SCHEMA
from slateworks.workspace import materialize, run_concurrently

DEFAULT_K, MAX_K = 10, 50

# Client-facing explanations of why an item was recommended.
COLD_REASON = "popularity (cold-start)"
MODEL_REASON = "ranker"
HEURISTIC_REASON = "online_ctr x fatigue x affinity"

REQUESTS_PER_LIST = 1_000
SEEN_ITEMS_PER_ROW = 5_000

_PROFILE_COLUMNS = ["user_id", "impressions", "clicks", "category_clicks"]


class RankingMode(StrEnum):
    """The score used to rank items for warm users. The other is still computed, so a ranker can run in shadow mode."""

    MODEL = "model"
    HEURISTIC = "heuristic"


def is_valid_request() -> Column:
    """Check that a request has a ``user_id`` and that ``k`` is null or between 1 and :data:`MAX_K`."""
    return F.col("user_id").isNotNull() & F.coalesce("k", F.lit(DEFAULT_K)).between(
        1, MAX_K
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests, defaulting a null ``k`` to :data:`DEFAULT_K`."""
    return requests.filter(is_valid_request()).withColumn(
        "k", F.coalesce("k", F.lit(DEFAULT_K))
    )


def requesting_user_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct user IDs of valid requests, materialized so Spark can tell if they fit in a broadcast."""
    return materialize(
        filter_valid_requests(requests).select("user_id").distinct(), "asking-users"
    )


def explode_served_items(calls: DataFrame, **extra_cols: Column) -> DataFrame:
    """Explode each call's served list into one row per ``request_id`` and ``rank``, adding any ``extra_cols``."""
    exploded = calls.withColumns({"request_id": F.col("call_id"), **extra_cols}).select(
        "*", F.posexplode_outer("served")
    )
    ranked = exploded.select(
        "request_id",
        (F.col("pos") + 1).alias("rank"),
        *extra_cols,
        "user_id",
        "cold_start",
        "col.*",
    )
    return ranked.filter(F.col("rank").isNotNull())


def with_user_context(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add each row's user state and ``cold_start``. Unknown and expired users are kept, with zero counters."""
    return _with_cold_start(join_aggregate(rows, users, "user_id"))


def requests_with_user_context(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add the :func:`with_user_context` columns to valid requests, using a salted join to handle skew on ``user_id``."""
    return _with_cold_start(
        join_salted(
            filter_valid_requests(requests), users, "user_id", ["request_id"], "left"
        )
    )


def _with_cold_start(joined: DataFrame) -> DataFrame:
    return joined.fillna(0, ["impressions", "clicks"]).withColumn(
        "cold_start", is_cold_start("impressions")
    )


@dataclass(frozen=True)
class ServingState:
    """The unexpired running state, computed once and reused across requests."""

    users: DataFrame
    items: DataFrame
    fatigue: DataFrame

    @classmethod
    def from_summaries(
        cls,
        user_spans: DataFrame,
        item_summary: DataFrame,
        fatigue_spans: running_state.SpansSince,
        now: datetime,
    ) -> "ServingState":
        """Build the state as of ``now`` from :mod:`running_state` summaries, such as those the streams maintain."""
        users = running_state.unexpired(running_state.user_state(user_spans), now)
        tables = run_concurrently(
            user_spans.sparkSession,
            lambda: materialize(users.select(*_PROFILE_COLUMNS), "user-state"),
            lambda: materialize(running_state.item_state(item_summary), "item-state"),
            lambda: running_state.live_fatigue(fatigue_spans, now),
        )
        return cls(*tables)

    @classmethod
    def from_events(
        cls, events: DataFrame, now: datetime, user_ids: DataFrame | None = None
    ) -> "ServingState":
        """Rebuild the state as of ``now`` from the full log, for all users or only ``user_ids``.

        Use this when no streaming state is available.
        """
        user_events = (
            events
            if user_ids is None
            else events.join(user_ids, "user_id", "left_semi")
        )

        def get_fatigue_spans(start: datetime | None) -> DataFrame:
            return running_state.fatigue_spans(events_since(user_events, start))

        return cls.from_summaries(
            running_state.user_spans(user_events),
            running_state.item_summary(events),
            get_fatigue_spans,
            now,
        )


@dataclass(frozen=True)
class Recommender:
    """Batch recommender that falls back to popularity without a retriever, and to the heuristic without a ranker."""

    state: ServingState
    retriever: Retriever | None = None
    ranker: TreeRanker | None = None
    retrieval_mode: RetrievalMode = RetrievalMode.TWO_TOWER_ONLY
    ranking_mode: RankingMode = RankingMode.MODEL
    pool_size: int = POOL_SIZE
    blend_size: int = BLEND_SIZE

    def candidates(self, queries: DataFrame, key: str) -> DataFrame:
        """Return one row per query and candidate item. Each query needs a ``user_id`` and a unique ``key``."""
        regular_fatigue, oversized_fatigue = _split_fatigue_by_size(self.state.fatigue)
        seen_items = F.map_from_entries(F.collect_list(F.struct("item_id", "seen")))
        fatigue = regular_fatigue.groupBy("user_id").agg(seen_items.alias("seen"))
        enriched = with_user_context(
            queries,
            self.state.users.select(*_PROFILE_COLUMNS).join(fatigue, "user_id", "left"),
        )
        sizes = self.pool_size, self.blend_size
        pools = candidate_pools(
            enriched, key, self.state.items, self.retriever, self.retrieval_mode, *sizes
        )
        seen_count = F.try_element_at("seen", "item_id")
        output_cols = pools.columns
        if oversized_fatigue is not None:
            pools = join_broadcast_or_salted(
                pools,
                oversized_fatigue.withColumnRenamed("seen", "pair_seen"),
                running_state.PAIR,
            )
            seen_count = F.coalesce(seen_count, "pair_seen")
        return pools.withColumn("seen", F.zeroifnull(seen_count)).select(*output_cols)

    def with_features(self, candidates: DataFrame) -> DataFrame:
        """Add the ranker features and the unrounded ``heuristic`` from running state. Missing counts default to 0."""
        items = self.state.items.withColumnsRenamed(
            {"impressions": "item_impressions", "clicks": "item_clicks"}
        )
        counters = join_broadcast_or_salted(candidates, items, "item_id").withColumns(
            {
                "is_new_user": F.col("cold_start"),
                "item_impressions_before": F.zeroifnull("item_impressions"),
                "item_clicks_before": F.zeroifnull("item_clicks"),
                "user_clicks_before": F.col("clicks"),
                "user_category_clicks_before": clicks_in_category(F.col("category")),
                "user_item_impressions_before": F.col("seen"),
            }
        )
        features = with_ranker_features(counters)
        return features.select(
            *candidates.columns,
            *RANKER_FEATURES,
            serving_heuristic().alias("heuristic"),
        )

    def scored(self, queries: DataFrame, key: str) -> DataFrame:
        """Return the :meth:`candidates` with their features, plus ``score`` and ``model_score`` rounded for serving."""
        features = self.with_features(self.candidates(queries, key))
        probability = (
            F.lit(None).cast("double")
            if self.ranker is None
            else self.ranker.probability()
        )
        return features.withColumns(
            {
                "score": round_served_score("heuristic"),
                "model_score": round_served_score(probability),
            }
        )

    def ranked(
        self, queries: DataFrame, key: str = "user_id", k: int = DEFAULT_K
    ) -> DataFrame:
        """Return the top ``k`` :meth:`candidates` per query, one row each. Previously seen items are not excluded.

        ``model_rank`` is the item's rank by model score within the full pool, regardless of the ranking mode.
        """
        use_model = self.ranker is not None and self.ranking_mode == RankingMode.MODEL
        warm_score_col, warm_reason = (
            ("model_score", MODEL_REASON) if use_model else ("score", HEURISTIC_REASON)
        )
        model_rank_window = Window.partitionBy(key).orderBy(
            F.desc("model_score"), "item_id"
        )
        scored_candidates = self.scored(queries, key).withColumns(
            {
                "reason": F.when(F.col("cold_start"), COLD_REASON).otherwise(
                    warm_reason
                ),
                "model_rank": F.when(
                    F.col("model_score").isNotNull(),
                    F.row_number().over(model_rank_window),
                ),
            }
        )
        ranking_score = F.when(F.col("cold_start"), F.col("score")).otherwise(
            F.col(warm_score_col)
        )
        top_k = top_per_group(
            scored_candidates, [key], [ranking_score.desc(), "item_id"], k
        )
        return top_k.select(
            key, "rank", "cold_start", *SERVED_ITEM_SCHEMA.names, "model_rank"
        )

    def recommend(self, requests: DataFrame) -> DataFrame:
        """Return up to ``k`` recommendations for each valid request, one row per ``rank``."""
        return explode_served_items(self._answers(requests))

    def calls(self, requests: DataFrame) -> DataFrame:
        """Return one serving log row per valid request. Latencies are null, as a batch has no per-request latency."""
        uses_two_tower = (
            self.retriever is not None
            and self.retrieval_mode != RetrievalMode.POPULARITY_ONLY
        )
        log_cols = {
            "ts": F.col("requested_at"),
            "tower_eligible": ~F.col("cold_start") & uses_two_tower,
        }
        return self._answers(requests).withColumns(log_cols).to(SERVING_LOG_SCHEMA)

    def _answers(self, requests: DataFrame) -> DataFrame:
        salted = with_salt(
            filter_valid_requests(requests), "user_id", "request_id", REQUESTS_PER_LIST
        )
        keyed_requests = salted.withColumn(
            "list_id", F.concat_ws("/", "user_id", "salt")
        )
        queries = materialize(
            keyed_requests.select("list_id", "user_id").distinct(), "askers"
        )

        ranked_items = F.sort_array(
            F.collect_list(
                F.struct("rank", F.struct(*SERVED_ITEM_SCHEMA.names).alias("item"))
            )
        )
        recommendations = (
            self.ranked(queries, "list_id", MAX_K)
            .groupBy("list_id")
            .agg(ranked_items["item"].alias("best"))
        )
        cold_start_flags = with_user_context(
            queries, self.state.users.select(*_PROFILE_COLUMNS)
        ).select("list_id", "cold_start")
        responses = keyed_requests.join(cold_start_flags, "list_id", "left").join(
            recommendations, "list_id", "left"
        )
        served = F.slice(F.coalesce("best", F.array()), 1, F.col("k"))
        return responses.withColumns({"call_id": F.col("request_id"), "served": served})


def _split_fatigue_by_size(fatigue: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split fatigue rows into users with at most ``SEEN_ITEMS_PER_ROW`` items and the rest (``None`` if empty)."""
    pairs = fatigue.select(*running_state.PAIR, "seen")
    hot_users = (
        pairs.groupBy("user_id").count().filter(F.col("count") > SEEN_ITEMS_PER_ROW)
    )
    if hot_users.isEmpty():
        return pairs, None
    with_counts = materialize(
        join_salted(pairs, hot_users, "user_id", ["item_id"], "left", counts=hot_users),
        "fatigue-by-size",
    )
    is_within_limit = F.col("count").isNull()
    return with_counts.filter(is_within_limit).drop("count"), with_counts.filter(
        ~is_within_limit
    ).drop("count")
