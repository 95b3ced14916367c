"""End-to-end tests for the refresh job, covering the code paths used for large event logs."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from slateworks.jobs.refresh import refresh
from slateworks.jobs.training_sets import build_ranking_set
from slateworks.models import boosting
from slateworks.models.boosting import BoostingSettings
from slateworks.models.tower_training import TowerSettings
from slateworks.operators import training_sets
from slateworks.plans.inputs import AS_OF, read_events
from tests.builders import at, values
from tests.comparison import assert_same_rows, run_reference_query


def test_refresh_saves_and_serves_histogram_boosted_ranker(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("MLlib was given a large table.")
    )
    monkeypatch.setattr(boosting, "SMALL_TABLE_ROWS", 0)
    events = read_events(spark, odd_dir)
    recommendations = refresh(
        events,
        AS_OF,
        str(tmp_path),
        BoostingSettings(max_trees=2),
        TowerSettings(epochs=1),
    )
    user_stats = recommendations.groupBy("user_id").agg(
        F.count_distinct("item_id"), F.count("model_score")
    )
    assert values(user_stats) == [
        (user, 10, 10)
        for user in values(events.select("user_id").distinct(), "user_id")
    ]


def test_refresh_shares_event_log_sorts_across_both_full_training_sets(
    spark, odd_dir, tmp_path, monkeypatch
):
    def totals_before_spy(df, keys, *args):
        sort_keys.append(keys)
        return original_totals_before(df, keys, *args)

    sort_keys = []
    original_totals_before = training_sets.totals_before
    monkeypatch.setattr(training_sets, "totals_before", totals_before_spy)
    refresh(
        read_events(spark, odd_dir),
        AS_OF,
        str(tmp_path),
        BoostingSettings(max_trees=1),
        TowerSettings(epochs=1),
    )
    assert sort_keys == [["item_id"], ["user_id"]]
    for name in ("ranking", "retrieval"):
        actual_df = spark.read.parquet(f"{tmp_path}/{name}_set")
        assert_same_rows(
            actual_df.toArrow(), run_reference_query(f"{name}_training_set", odd_dir)
        )


def test_recent_examples_from_shared_counters_match_reference_with_hot_keys(
    spark_as_if_large, odd_dir, tmp_path
):
    events = read_events(spark_as_if_large, odd_dir)
    full_set = run_reference_query("ranking_training_set", odd_dir)
    recent_df = build_ranking_set(
        events, f"{tmp_path}/set", 1, at(), training_sets.examples_with_counters(events)
    )
    assert_same_rows(
        recent_df.toArrow(),
        full_set.filter([ts > at(days=-1) for ts in full_set["ts"].to_pylist()]),
    )
