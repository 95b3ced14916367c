"""Data skew: a hot key with a third of the rows is distributed across multiple tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from slateworks.operators import recommend, relational
from slateworks.operators.distributions import value_rank_counts, with_descending_rank
from slateworks.operators.quality import orphan_outcomes
from slateworks.operators.recommend import Recommender, ServingState
from slateworks.operators.relational import (
    join_salted,
    join_broadcast_or_salted,
    join_aggregate,
)
from slateworks.operators.training_sets import (
    labelled_impressions,
    latest_item_features,
)
from slateworks.plans import quality, training
from slateworks.sources.event_log import EventLog
from tests.builders import at, click, event, create_events_df, values
from tests.comparison import assert_same_rows, run_reference_query

HOT_KEY_CONDITION = "id % 3 = 0"


def create_session_with_conf(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


def largest_share(rows, group_col):
    sizes = values(
        rows.select(group_col.alias("group")).groupBy("group").count(), "count"
    )
    return max(sizes) / sum(sizes)


@pytest.fixture
def splitting(spark):
    """Return a session where AQE detects skew even in tiny partitions, but splits them only if that adds no shuffle."""
    return create_session_with_conf(
        spark,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=40,
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_advisoryPartitionSizeInBytes="10k",
    )


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE disabled."""
    return create_session_with_conf(
        spark,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=32,
        adaptive_enabled=False,
    )


def has_skew_join(df, capsys):
    df.collect()
    df.explain()
    return "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_aqe_splits_skewed_partition_in_aggregate_join(splitting, capsys):
    df = splitting.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS payload", f"if({HOT_KEY_CONDITION}, 0, id) AS key"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    assert has_skew_join(joined_df.agg(F.max("payload"), F.max("count")), capsys)


def test_aqe_splits_skewed_partition_in_latest_item_features(splitting, capsys):
    id_cols = {
        "event_id": F.expr("md5(string(id))"),
        "item_id": F.expr(f"string(if({HOT_KEY_CONDITION}, 0, id % 1000))"),
    }
    columns = {name: F.lit(value) for name, value in event("e", at()).items()} | id_cols
    assert has_skew_join(
        latest_item_features(splitting.range(0, 90_000, 1, 8).withColumns(columns)),
        capsys,
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_key_without_aqe_and_matches_unsalted_join(
    spark, how
):
    session = create_session_with_conf(
        spark,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=16,
        adaptive_enabled=False,
    )
    df = session.range(9_000).selectExpr(
        "id", f"if({HOT_KEY_CONDITION}, 0, nullif(id % 100, 1)) AS key"
    )
    lookup_df = session.range(90).selectExpr("nullif(id, 5) AS key", "-id AS value")
    joined_df = join_salted(df, lookup_df, "key", ["id"], how, rows_per_salt=50)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )
    assert largest_share(joined_df, F.spark_partition_id()) < 0.2


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_salted_join_distributes_null_keys_and_tolerates_inaccurate_counts(
    unaided, how
):
    join_keys = ["key", "kind"]
    df = unaided.range(3_000).selectExpr(
        f"if({HOT_KEY_CONDITION}, NULL, id % 100) AS key",
        "id % 3 AS kind",
        "id",
        "1 AS _salt",
    )
    lookup_df = unaided.range(90).selectExpr(
        "nullif(id, 5) AS key", "id % 3 AS kind", "-id AS value"
    )
    inaccurate_counts_df = lookup_df.select(*join_keys, F.lit(10**9).alias("count"))
    joined_df = join_salted(
        df, lookup_df, join_keys, ["id"], how, counts=inaccurate_counts_df
    )
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, join_keys, how).collect()
    )
    assert largest_share(joined_df, F.spark_partition_id()) < 0.2


def test_falls_back_to_salted_join_above_broadcast_threshold(unaided, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 100)
    df = unaided.range(600_000).selectExpr(
        f"if({HOT_KEY_CONDITION}, 0, id % 999) AS key"
    )
    joined_df = join_broadcast_or_salted(
        df, unaided.range(999).selectExpr("id AS key", "-id AS value"), "key"
    )
    assert joined_df.columns == ["key", "value"]
    assert values(joined_df.groupBy(F.expr("key + value")).count()) == [(0, 600_000)]
    assert largest_share(joined_df, F.spark_partition_id()) < 0.2


def test_impressions_with_duplicate_id_are_labelled_across_tasks(unaided):
    overrides = {
        "event_id": F.expr(f"string(if({HOT_KEY_CONDITION}, 0, id))"),
        "ts": F.timestamp_seconds("id"),
    }
    columns = {
        name: F.lit(value) for name, value in event("e", at()).items()
    } | overrides
    clicks_df = create_events_df(
        unaided,
        *(
            click(f"c{i}", at(), on=impression_id)
            for i, impression_id in enumerate("001")
        ),
    )
    labelled_df = labelled_impressions(
        unaided.range(600_000).withColumns(columns).drop("id").unionByName(clicks_df)
    )
    counts_df = (
        labelled_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.sum("label"))
    )
    _, sizes, click_counts = zip(*counts_df.collect())
    assert (sum(sizes), sum(click_counts)) == (600_000, 200_001)
    assert max(sizes) < 0.2 * sum(sizes)


def test_tied_items_are_ranked_across_tasks(unaided):
    items_df = unaided.range(600_000).selectExpr(
        "id AS item_id", f"if({HOT_KEY_CONDITION}, 0, id % 300) AS clicks"
    )
    ranked_df = with_descending_rank(items_df, [], "clicks", "rank")
    sizes = Counter(i % 300 if i % 3 else 0 for i in range(600_000))
    ranks = {
        clicks: 1 + sum(sizes[other] for other in sizes if other > clicks)
        for clicks in sizes
    }
    assert values(ranked_df.groupBy("clicks", "rank").count()) == [
        (n, ranks[n], sizes[n]) for n in sorted(sizes)
    ]
    assert largest_share(ranked_df.filter("rank > 0"), F.spark_partition_id()) < 0.2


def test_group_size_join_distributes_large_group_across_tasks(unaided):
    df = unaided.range(450_000).selectExpr(
        f"if({HOT_KEY_CONDITION}, 0, id % 300) AS key", "id AS value"
    )
    ranked_df = value_rank_counts(df, ["key"], "value").withColumn(
        "task", F.spark_partition_id()
    )
    is_correct = F.expr(
        "group_size = if(key = 0, 150000, 1500) AND below = value DIV if(key = 0, 3, 300)"
    )
    _, sizes, correct_counts = zip(
        *ranked_df.groupBy("task").agg(F.count("*"), F.count_if(is_correct)).collect()
    )
    assert sum(sizes) == sum(correct_counts) == 450_000
    assert max(sizes) < 0.2 * sum(sizes)


def test_orphan_clicks_with_same_impression_id_are_distributed_across_tasks(
    unaided, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    overrides = {
        "event_id": F.expr("string(id)"),
        "impression_id": F.expr(f"string(if({HOT_KEY_CONDITION}, 0, id % 999))"),
    }
    columns = {
        name: F.lit(value) for name, value in click("c", at(), on="lost").items()
    } | overrides
    orphans_df = orphan_outcomes(unaided.range(600_000).withColumns(columns))
    sizes = values(
        orphans_df.select(F.spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    assert sum(sizes) == 600_000
    assert max(sizes) < 0.2 * sum(sizes)


@pytest.mark.parametrize(
    "query", [quality.orphan_outcomes, training.in_batch_softmax_loss]
)
def test_queries_match_reference_above_broadcast_threshold(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    assert_same_rows(
        query(spark, odd_dir).toArrow(), run_reference_query(query.__name__, odd_dir)
    )


def test_requests_from_hot_user_are_served_across_tasks(spark):
    session = create_session_with_conf(
        spark, autoBroadcastJoinThreshold=-1, adaptive_coalescePartitions_enabled=False
    )
    requests_df = session.range(60_000).selectExpr(
        "id AS request_id",
        f"string(if({HOT_KEY_CONDITION}, 0, id)) AS user_id",
        "1 AS k",
    )
    state = ServingState.from_events(
        create_events_df(session, click("c", at(), on=None)), at()
    )
    recommendations_df = Recommender(state).recommend(requests_df)
    assert values(recommendations_df, "request_id") == list(range(60_000))
    assert largest_share(recommendations_df, F.spark_partition_id()) < 0.2


def test_events_with_same_timestamp_are_distributed_across_files(spark):
    session = create_session_with_conf(spark, adaptive_coalescePartitions_enabled=False)
    events_df = create_events_df(session, event("e", at())).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(9_000)))
    )
    ts = F.expr(f"if({HOT_KEY_CONDITION}, ts, ts - make_dt_interval(0, 0, id))")
    log = EventLog.working_copy(
        events_df.withColumns({"event_id": F.col("id").cast("string"), "ts": ts})
    )
    assert largest_share(log.read(), F.input_file_name()) < 0.2
