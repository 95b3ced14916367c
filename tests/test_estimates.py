"""Approximate aggregates stay within their stated error bounds."""

import math

import pytest

from slateworks.plans.monitoring import approx_daily_latency_quantiles
from slateworks.plans.quality import approx_daily_coverage
from tests.builders import values
from tests.comparison import run_reference_query


@pytest.fixture(params=["sample_dir", "odd_dir", "idle_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_reference_query("exact_daily_coverage", data_dir).to_pylist()
    )
    for approx_row, exact_row in zip(
        values(approx_daily_coverage(spark, data_dir)), exact, strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    latencies = {}
    for row in (
        run_reference_query("stage_seconds", data_dir).sort_by("seconds").to_pylist()
    ):
        latencies.setdefault((row["call_date"], row["stage"]), []).append(
            row["seconds"]
        )
    estimates = values(approx_daily_latency_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(group)) for key, group in latencies.items()
    )
    for day, stage, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            lower = math.floor((probability - 0.005) * count) - 1
            upper = math.ceil((probability + 0.005) * count)
            assert (
                latencies[day, stage][max(lower, 0)]
                <= estimate
                <= latencies[day, stage][min(upper, count - 1)]
            )
