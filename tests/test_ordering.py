"""Running totals and order statistics are exact for any slice boundaries, and hot keys are split across slices."""

from bisect import bisect
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slateworks.operators.distributions import (
    exact_quantiles,
    gini,
    value_rank_counts,
    with_descending_rank,
)
from slateworks.operators.ordering import (
    RowSample,
    RunningTotal,
    totals_before,
    sort_key_at_offset,
    with_slice_number,
)
from slateworks.sources.tables import create_small_df
from tests.builders import values

SCHEMA = "key string, kind string, step int, amount int"


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    keys = ["hot"] * 6 + ["warm"] * 3 + ["", "\U0001f3ac", "～", "z"]
    return [
        {
            "key": rng.choice(keys),
            "kind": rng.choice("abc"),
            "step": step,
            "amount": rng.randrange(-3, 9),
        }
        for step in rng.sample(range(5_000), 900)
    ]


def numbers(spark, *amounts):
    return create_small_df(
        spark, [{"amount": amount} for amount in amounts], "amount long"
    )


@pytest.mark.parametrize("session", ["spark", "spark_as_if_large"])
def test_running_totals_match_python_loop(session, rows, request):
    expected, sums, counts = [], Counter(), Counter()
    for row in sorted(rows, key=lambda row: row["step"]):
        expected.append(
            (row["step"], sums[row["key"]], counts[row["key"], row["kind"]])
        )
        sums[row["key"]] += row["amount"]
        counts[row["key"], row["kind"]] += 1

    df = create_small_df(request.getfixturevalue(session), rows, SCHEMA)
    totals = {
        "sum": RunningTotal(F.col("amount")),
        "count": RunningTotal(F.lit(1), within=("kind",)),
    }
    assert (
        values(totals_before(df, ["key"], ["step"], totals), "step", "sum", "count")
        == expected
    )


@pytest.mark.parametrize("cut_count", [1, 2, 7, 8, 21])
def test_slice_numbers_match_bisect(spark, cut_count):
    boundaries = [(3 * i + 1,) for i in range(cut_count)]
    sliced_df = with_slice_number(spark.range(70), ["id"], boundaries, "slice")
    assert values(sliced_df) == [(i, bisect(boundaries, (i,))) for i in range(70)]


def test_hot_key_is_split_into_small_slices(spark):
    df = spark.range(300_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000)
    )
    boundaries = RowSample.of(df, ["key", "id"]).cuts(["key"], ["id"])
    sizes_df = (
        with_slice_number(df, ["key", "id"], boundaries, "slice")
        .groupBy("key", "slice")
        .count()
    )
    assert {key for key, _ in boundaries} == {-1}
    assert max(values(sizes_df, "count")) < 300_000 / 25


@pytest.mark.parametrize("place", [0, 450, 899])
def test_sort_key_at_offset_matches_full_sort(spark_as_if_large, rows, place):
    df = create_small_df(spark_as_if_large, rows, SCHEMA)
    sorted_keys = sorted((row["key"], row["step"]) for row in rows)
    assert sort_key_at_offset(df, ["key", "step"], place, 900) == sorted_keys[place]


def test_exact_quantiles_match_numpy(spark_as_if_large, rows):
    quantiles_df = exact_quantiles(
        create_small_df(spark_as_if_large, rows, SCHEMA),
        ["key"],
        "step",
        {"low": 0, "high": 0.95},
    )
    for key, size, low, high in values(quantiles_df):
        steps = [row["step"] for row in rows if row["key"] == key]
        assert (size, low, high) == pytest.approx(
            (len(steps), min(steps), np.quantile(steps, 0.95))
        )


def test_tied_values_share_a_rank_and_leave_a_gap(spark):
    assert values(
        with_descending_rank(numbers(spark, 9, 4, 9), [], "amount", "rank")
    ) == [(4, 3), (9, 1), (9, 1)]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [((), 0), ((0, 0), 0), ((6, 6, 6), 0), ((0, 0, 0, 12), 0.75), ((1, 2, 2, 5), 0.3)],
)
def test_gini(spark, amounts, expected):
    ranked_df = value_rank_counts(numbers(spark, *amounts), [], "amount")
    assert ranked_df.agg(gini("amount")).first()[0] == pytest.approx(expected)
