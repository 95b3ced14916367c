"""Metric tests on small inputs, with expected values computed by hand independently of the SQL reference queries."""

from math import log2, sqrt

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from slateworks.models.tower_math import Layers
from slateworks.models.towers import Tower
from slateworks.operators import model_health, ranking_metrics, serving_metrics
from slateworks.operators.candidates import Retriever
from slateworks.operators.model_inputs import FeatureScale
from slateworks.operators.retrieval_metrics import recall_by_mode
from slateworks.operators.training_sets import genre_clicks_column
from slateworks.operators.vector_search import ItemIndex
from slateworks.schemas import (
    GENRES,
    ITEM_VECTORS_SCHEMA,
    OFFSET_SAMPLE_SCHEMA,
    SERVING_LOG_SCHEMA,
)
from slateworks.sources.tables import create_small_df
from tests.builders import at, values


def test_ndcg_breaks_ties_by_event_id_and_skips_single_item_and_unclicked_sessions(
    spark,
):
    rows = [("tied", "b", 0.5, 1), ("tied", "a", 0.5 - 1e-14, 0), ("tied", "c", 0.1, 1)]
    rows += [("deep", f"e{rank}", 1 - rank / 20, int(rank == 10)) for rank in range(11)]
    rows += [
        ("alone", "x", 0.9, 1),
        ("unclicked", "y", 0.9, 0),
        ("unclicked", "z", 0.1, 0),
    ]
    scored = spark.createDataFrame(
        rows, "session_id string, event_id string, own double, label int"
    )
    tied_ndcg = (1 / log2(3) + 1 / log2(4)) / (1 + 1 / log2(3))
    result = ranking_metrics.session_ndcg(
        scored.withColumn("ts", F.lit(at())), {"model": "own"}
    )
    assert values(result) == [("model", 2, approx((tied_ndcg + 0) / 2))]


def test_spearman_gives_tied_values_their_mean_rank(spark):
    # Centred ranks: positions -1.5 -1.5 0 1 2, scores 2 0 0 0 -2. Their products sum to -7, their squares to 9.5 and 8.
    rows = [(0, 0.9, 1.0), (0, 0.5, 1.0), (1, 0.5, 1.0), (2, 0.5, 1.0), (7, 0.1, 1.0)]
    scored = spark.createDataFrame(
        rows, "position smallint, varied double, flat double"
    )
    result = ranking_metrics.position_spearman(
        scored, {"varied": "varied", "flat": "flat"}
    )
    assert values(result) == [
        ("flat", 5, None),
        ("varied", 5, approx(-7 / sqrt(9.5 * 8))),
    ]


def test_auc_by_history_counts_ties_as_half_and_requires_both_labels(spark):
    rows = [
        (0, 1, 0.8, 5),
        (0, 0, 0.8, 9),
        (0, 0, 0.2, 9),
        (1, 1, 0.1, 3),
        (19, 0, 0.3, 2),
        (20, 1, 0.5, 1),
    ]
    schema = "user_clicks_before long, label int, model_score double, item_impressions_before long"
    assert values(
        ranking_metrics.auc_by_click_history(spark.createDataFrame(rows, schema))
    ) == [
        ("none", 3, 1, 0.75, 0.0),
        ("rich", 1, 1, None, None),
        ("some", 2, 1, 0.0, 1.0),
    ]


def test_recall_by_mode_evaluates_each_candidate_pool(spark):
    # Every user gets the embedding [1], so the two-tower ranking is a, b, c, d. Training clicks make b and d popular.
    constant_layers = Layers(
        np.zeros((0, 0)), np.zeros((1, 1)), np.zeros(1), np.zeros((1, 1)), np.ones(1)
    )
    vectors = spark.createDataFrame(
        [("a", [4.0]), ("b", [3.0]), ("c", [2.0]), ("d", [1.0])], ITEM_VECTORS_SCHEMA
    )
    retriever = Retriever(
        Tower("user", {"user_clicks_before": FeatureScale(0.0, 1.0)}, constant_layers),
        ItemIndex(vectors),
    )
    clicks = [
        *(("train", item, False) for item in "ddbc"),
        *(("valid", item, False) for item in "aacd"),
    ]
    rows = [
        (str(i), at(), *row) for i, row in enumerate([*clicks, ("valid", "d", True)])
    ]
    examples = spark.createDataFrame(
        rows, ["event_id", "ts", "split", "item_id", "is_new_user"]
    )
    constant_columns = dict.fromkeys(
        ["label", "user_clicks_before", *map(genre_clicks_column, GENRES)], F.lit(1)
    )
    assert values(
        recall_by_mode(
            examples.withColumns(constant_columns), retriever, pool_size=2, blend_size=2
        )
    ) == [
        ("blended", 4, 0.75, 3.0, 2.0),
        ("popularity_only", 4, 0.25, 2.0, 2.0),
        ("two_tower_only", 4, 0.5, 2.0, 1.0),
    ]


def test_consumer_lag_falls_back_to_earliest_offset_and_is_never_negative(spark):
    commits = [(0, 95), (0, 95), (1, None), (2, -1), (3, 500)]
    rows = [
        (at(), "sink", partition, 60, 100, committed_offset)
        for partition, committed_offset in commits
    ]
    samples = spark.createDataFrame(
        [*rows, (at(seconds=5), "sink", 0, 60, 101, 0)], OFFSET_SAMPLE_SCHEMA
    )
    assert values(serving_metrics.consumer_lag(samples)) == [
        (at(), "sink", 4, 85),
        (at(seconds=5), "sink", 1, 101),
    ]


def test_serving_health_keeps_idle_hours_and_counts_hits_of_eligible_calls_only(spark):
    def make_call(call_id, minutes, cold_start, tower_eligible, *sources):
        flags = {"cold_start": cold_start, "tower_eligible": tower_eligible}
        served = [{"retrieved_via": source} for source in sources]
        return {
            "call_id": call_id,
            "ts": at(minutes=minutes),
            **flags,
            "served": served,
        }

    hit = make_call(1, 0, False, True, "popularity", "two_tower")
    calls = [
        hit,
        hit,
        make_call(2, 59, False, True, None),
        make_call(3, 1, False, True),
        make_call(4, 2, True, False, "two_tower"),
    ]
    log = create_small_df(
        spark, [*calls, make_call(5, 120, False, False)], SERVING_LOG_SCHEMA
    )
    assert values(serving_metrics.hourly_serving_health(log)) == [
        (at(), 4, 0.25, 3, 1, approx(1 / 3)),
        (at(hours=1), 0, None, 0, 0, None),
        (at(hours=2), 1, 0.0, 0, 0, None),
    ]


def test_feature_skew_is_measured_in_training_standard_deviations(spark):
    training = spark.createDataFrame([(1, 5), (5, 5)], "moved int, pinned int")
    serving = spark.createDataFrame([(6, 5), (8, None)], training.schema)
    assert values(model_health.feature_skew(training, serving, training.columns)) == [
        ("moved", 3.0, 2.0, 7.0, 1.0, 0, 2.0),
        ("pinned", 5.0, 0.0, 5.0, 0.0, 1, None),
    ]


def test_embedding_staleness_uses_cosine_similarity_and_flags_unmatched_items(spark):
    published = spark.createDataFrame(
        [("both", [3.0, 4.0]), ("old", [1.0, 0.0])], ITEM_VECTORS_SCHEMA
    )
    fresh = spark.createDataFrame(
        [("both", [8.0, 6.0]), ("new", [1.0, 0.0])], ITEM_VECTORS_SCHEMA
    )
    assert values(model_health.embedding_staleness(published, fresh)) == [
        ("both", "published", approx(48 / 50)),
        ("new", "missing", None),
        ("old", "unshown", None),
    ]


def test_list_health_excludes_cold_start_users_from_tower_hit_rate(spark):
    rows = [
        ("hit", False, "a", "two_tower", 0.2),
        ("hit", False, "b", "popularity", 0.1),
        ("miss", False, "a", "popularity", 0.2),
        ("cold", True, "a", "popularity", 0.2),
    ]
    recommendations = spark.createDataFrame(
        rows, ["user_id", "cold_start", "item_id", "retrieved_via", "model_score"]
    )
    assert values(model_health.list_health(recommendations, spark.range(8))) == [
        (3, 0.5, approx(4 / 3), 0.25, 0.25, 1.0)
    ]
