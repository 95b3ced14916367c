"""Hand-computed tests of training set point-in-time correctness: features use only events strictly before each example."""

from pyspark.sql import functions as F

from slateworks.jobs.training_sets import build_ranking_set, build_retrieval_set
from slateworks.operators.model_inputs import (
    position_propensity,
    with_propensity_weight,
)
from slateworks.operators.training_sets import ranking_training_set, with_split
from slateworks.plans.inputs import read_events
from slateworks.sources.tables import create_small_df
from tests.builders import at, click, event, create_events_df, values
from tests.comparison import assert_same_rows, run_reference_query

COUNTERS = ["event_id", "item_clicks_before", "item_impressions_before", "label"]


def test_click_does_not_leak_into_earlier_features(spark):
    events = create_events_df(
        spark,
        event("a", at()),
        event("b", at(seconds=3)),
        click("x", at(seconds=5), on="a"),
        event("c", at(seconds=9)),
    )
    assert values(ranking_training_set(events), *COUNTERS) == [
        ("a", 0, 0, 1),
        ("b", 0, 1, 0),
        ("c", 1, 2, 0),
    ]


def test_impression_features_exclude_its_own_clicks(spark):
    events = create_events_df(
        spark,
        click("a", at(), on="z"),
        event("z", at()),
        click("b", at(seconds=1), on="z"),
    )
    assert values(ranking_training_set(events), *COUNTERS) == [("z", 0, 0, 1)]


def test_impression_without_impression_id_counts_as_history_only(spark):
    events = create_events_df(
        spark, event("old", at(days=-1), impression_id=None), event("new", at())
    )
    assert values(ranking_training_set(events), *COUNTERS) == [("new", 0, 1, 0)]


def test_future_events_do_not_change_features(spark, odd_dir):
    events = read_events(spark, odd_dir)
    before_cutoff = F.col("ts") < at(hours=-24)
    as_of_cutoff = ranking_training_set(events.filter(before_cutoff))
    from_full_log = ranking_training_set(events).filter(before_cutoff)
    assert_same_rows(
        as_of_cutoff.drop("label").toArrow(), from_full_log.drop("label").toArrow()
    )


def test_recent_examples_use_full_history_for_features(
    spark_as_if_large, odd_dir, tmp_path
):
    recent_set = build_retrieval_set(
        read_events(spark_as_if_large, odd_dir),
        f"{tmp_path}/set",
        days_back=1,
        now=at(),
    )
    full_set = run_reference_query("retrieval_training_set", odd_dir)
    assert_same_rows(
        recent_set.toArrow(),
        full_set.filter([ts > at(days=-1) for ts in full_set["ts"].to_pylist()]),
    )


def test_output_is_sorted_by_time_within_and_across_files(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = sorted(
        build_ranking_set(read_events(session, odd_dir), f"{tmp_path}/set").inputFiles()
    )
    sort_keys = [
        row
        for file in files
        for row in spark.read.parquet(file)
        .select(F.unix_micros("ts"), "event_id")
        .collect()
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)


def test_train_validation_split_is_exact_with_tied_timestamps(spark):
    examples = with_split(
        create_events_df(spark, *[event(f"e{i:02}", at()) for i in range(11)])
    )
    assert values(examples.filter(F.col("split") == "valid"), "event_id") == [
        "e08",
        "e09",
        "e10",
    ]


def test_clicks_are_weighted_by_inverse_position_propensity(spark):
    click_counts = {0: 2, 1: 1, 2: 0}
    training = [
        {"position": position, "label": int(i < click_counts[position])}
        for position in click_counts
        for i in range(10)
    ]
    holdout = [{"position": position, "label": 1} for position in (0, 1, 2, 7)] + [
        {"position": 9, "label": 0}
    ]
    training, holdout = (
        create_small_df(spark, rows, "position short, label int")
        for rows in (training, holdout)
    )
    weighted = with_propensity_weight(holdout, position_propensity(training))
    assert values(weighted, "position", "weight") == [
        (0, 1),
        (1, 2),
        (2, 20),
        (7, 20),
        (9, 1),
    ]
