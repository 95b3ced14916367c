"""Every query that can be expressed in SQL matches its reference query exactly."""

import re

import pytest
from pyspark.sql import functions as F

from slateworks.plans.index import all_queries
from slateworks.workspace import materialize
from tests.comparison import (
    run_reference_query,
    plan_of,
    recorded_frames,
    submit_for_selected_tests,
)

# These queries raise an error when there are no events.
QUERIES_REQUIRING_EVENTS = [
    "hourly_item_features",
    "hourly_user_features",
    "lookup_online_features",
    "position_propensity",
    "ranker_feature_matrix",
]


def make_query_runner(session, data_dir):
    def run_query(name):
        return all_queries()[name](session, data_dir).toArrow(), run_reference_query(
            name, data_dir
        )

    return run_query


def find_unscalable_plans(dfs):
    """Return the plans that contain a Cartesian product, a row-at-a-time UDF or an unpartitioned window."""
    pattern = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
    return [plan for plan in map(plan_of, dfs) if re.search(pattern, plan)]


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir, request):
    yield from submit_for_selected_tests(make_query_runner(spark, sample_dir), request)


@pytest.fixture(scope="module")
def computed():
    with recorded_frames() as recorded_dfs:
        yield recorded_dfs


@pytest.fixture(scope="module")
def on_odd_rows(spark_as_if_large, odd_dir, computed, request):
    yield from submit_for_selected_tests(
        make_query_runner(spark_as_if_large, odd_dir), request
    )


@pytest.fixture(scope="module")
def without_traffic(spark, idle_dir, request):
    yield from submit_for_selected_tests(make_query_runner(spark, idle_dir), request)


def test_plan_check_detects_unscalable_plans_before_materialization(spark, computed):
    df = spark.range(2)
    unscalable_dfs = df.crossJoin(df.toDF("other")), df.select(
        F.expr("rank() OVER (ORDER BY id) AS place")
    )
    materialized_dfs = [materialize(unscalable_df) for unscalable_df in unscalable_dfs]
    assert find_unscalable_plans(materialized_dfs) == []
    assert len(find_unscalable_plans(computed.pop() for _ in range(len(computed)))) == 2


@pytest.mark.parametrize("name", QUERIES_REQUIRING_EVENTS)
def test_raises_clear_error_without_events(name, spark, idle_dir):
    with pytest.raises(ValueError, match="no events|no click"):
        all_queries()[name](spark, idle_dir)
