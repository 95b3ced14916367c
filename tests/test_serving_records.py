"""Tests for attribution and backtesting against hand-computed results, and for embedding memory usage."""

import math
import shutil
import tracemalloc
from decimal import Decimal

import numpy as np
import pytest

from slateworks.jobs.backtest import backtest
from slateworks.models.folder import ModelFolder
from slateworks.operators.conversion import conversion_funnel
from slateworks.plans.serving import record_served_calls
from tests import odd_tables
from tests.builders import at, click, event, create_events_df, values, write_table


def test_funnel_attributes_outcomes_to_first_matching_impression_and_allows_skipped_stages(
    spark,
):
    def make_outcome(event_type, impression_id, value=0, **delay):
        return event(
            f"{event_type}{impression_id}{delay}",
            at(**delay),
            event_type,
            impression_id=impression_id,
            value=Decimal(value),
            category="other",
        )

    rows = [
        event("shared", at()),
        event("shared", at(days=1), category="news"),
        make_outcome("click", "shared", value=99, seconds=10),
        make_outcome("click", "shared", seconds=20),
        make_outcome("purchase", "shared", value=5, seconds=9.5),
        make_outcome("purchase", "shared", value=2, days=3),
        event("carted", at()),
        make_outcome("add_to_cart", "carted", seconds=1),
        event("ignored", at(), category="kids"),
        event("old client", at(), impression_id=None),
        make_outcome("purchase", "unknown", value=100),
    ]
    assert values(conversion_funnel(create_events_df(spark, *rows))) == [
        (at().date(), "drama", 2, 1, 1, 1, 0.5, 0.0, Decimal(7), -0.5),
        (at().date(), "kids", 1, 0, 0, 0, 0.0, None, Decimal(0), None),
    ]


def test_backtest_does_not_leak_events_at_or_after_cutoff(spark, odd_dir):
    before = [
        click(f"b{i}", at(seconds=-1), None, item_id=item)
        for i, item in enumerate("aab")
    ]
    after = [
        click(f"a{i}", at(), None, item_id=item, user_id="new")
        for i, item in enumerate("bbbccc")
    ]
    report = backtest(
        create_events_df(spark, *before, *after), ModelFolder(spark, odd_dir), cut=at()
    )
    rank_2_discount = 1 / math.log2(3)
    expected = (
        True,
        1,
        0.5,
        0.5,
        pytest.approx(rank_2_discount / (1 + rank_2_discount)),
    )
    assert [row[2:] for row in values(report) if row[1] == "heuristic"] == [
        expected
    ] * 3


@pytest.mark.parametrize(
    "tower", odd_tables.random_towers(1), ids=lambda tower: tower.name
)
def test_embedding_large_batch_keeps_peak_memory_near_output_size(tower):
    rng = np.random.default_rng(0)
    layers = tower.layers
    inputs = rng.normal(size=(10_001, len(tower.scales)))
    codes = rng.integers(-1, len(layers.category_vectors), 10_001)
    tracemalloc.start()
    try:
        embeddings, (_, peak_bytes) = (
            layers.embed(inputs, codes),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * embeddings.nbytes
    np.testing.assert_allclose(embeddings, layers.forward(inputs, codes)[0], atol=1e-12)
    assert np.array_equal(layers.embed(inputs[7:], codes[7:]), embeddings[7:])
