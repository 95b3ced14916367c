"""Tests for binned gradient boosting on large tables, using MLlib trees fitted on the same rows as the reference."""

from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from slateworks.models import binned_boosting, boosting
from slateworks.models.boosting import BoostingSettings, fit_ranker
from slateworks.sources.tables import create_small_df
from tests.builders import values

FEATURES = ["tier", "category", "rate", "constant"]
SETTINGS = BoostingSettings(learning_rate=0.2, depth=3, max_trees=7, bins=16)


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(0)
    base_rates = {"a": 0.1, "b": 0.5, "c": 0.3, "d": 0.05, "rare": 0.2}
    rows = []
    for i in range(4_000):
        category = rng.choices(list(base_rates), [5, 5, 5, 5, 1])[0]
        tier = rng.randrange(4)
        rate = rng.random()
        label = int(rng.random() < base_rates[category] + tier / 20 + rate / 4)
        row = {
            "number": i,
            "tier": tier,
            "category": category,
            "rate": rate,
            "constant": 3,
            "label": label,
        }
        rows.append(
            row
            | {
                "weight": 1 + label * rng.random(),
                "split": "train" if i < 3_000 else "valid",
            }
        )
    rows.append(rows[-1] | {"number": -1, "category": "unseen"})
    schema = "number int, tier int, category string, rate double, constant int, label int, weight double, split string"
    return create_small_df(spark, rows, schema)


def test_large_table_is_fitted_without_mllib(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("MLlib was given a large table.")
    )
    columns = (
        "id % 4 AS tier",
        "'a' AS category",
        "int(id % 4 = 3) AS label",
        "1D AS weight",
    )
    df = spark.range(120_000).selectExpr(
        "id", *columns, "if(id < 96000, 'train', 'valid') AS split"
    )
    fitted = fit_ranker(df, ["tier", "category"], BoostingSettings(max_trees=1))
    assert [
        node.get("threshold", node.get("leaf")) for node in fitted.ranker.trees[0]
    ] == [2.5, -2, 2]
    assert fitted.gains == {"tier": 0.75 * 96_000, "category": 0}


def test_binned_tree_scores_match_mllib(examples, monkeypatch):
    expected = fit_ranker(examples, FEATURES, SETTINGS)
    monkeypatch.setattr(boosting, "SMALL_TABLE_ROWS", 0)
    fitted = fit_ranker(examples, FEATURES, SETTINGS)
    assert fitted.losses == pytest.approx(expected.losses, rel=1e-8)
    assert fitted.gains == pytest.approx(expected.gains, rel=1e-8)
    with_nulls_df = examples.withColumn(
        "rate", F.when(F.col("number") % 7 > 0, F.col("rate"))
    )
    scores_df = with_nulls_df.select(
        fitted.ranker.probability().alias("found"),
        expected.ranker.probability().alias("wanted"),
    )
    actual_scores, expected_scores = zip(*values(scores_df), strict=True)
    assert actual_scores == pytest.approx(expected_scores, rel=1e-8)


def test_binned_trees_are_independent_of_partitioning_and_batching(
    examples, monkeypatch
):
    monkeypatch.setattr(boosting, "SMALL_TABLE_ROWS", 0)
    baseline = fit_ranker(examples, FEATURES, SETTINGS)
    monkeypatch.setattr(boosting, "_TREES_AT_ONCE", 2)
    for name, value in {
        "_ROWS_WORTH_A_TASK": 500,
        "_FEW_TASKS": 3,
        "_TREES_PER_LINEAGE": 4,
    }.items():
        monkeypatch.setattr(binned_boosting, name, value)
    assert fit_ranker(examples.repartition(3), FEATURES, SETTINGS) == baseline


def test_binned_boosting_grows_each_tree_once_and_truncates_to_best_iteration(
    examples, monkeypatch
):
    def grow_spy(binned_examples, num_trees, *args):
        tree_counts.append(num_trees)
        return original_grow(binned_examples, num_trees, *args)

    tree_counts = []
    original_grow = binned_boosting.BinnedExamples.grow
    monkeypatch.setattr(binned_boosting.BinnedExamples, "grow", grow_spy)
    monkeypatch.setattr(boosting, "SMALL_TABLE_ROWS", 0)
    fitted = fit_ranker(
        examples,
        FEATURES,
        BoostingSettings(0.4, depth=1, patience=3, min_improvement=0),
    )
    assert len(fitted.losses) <= sum(tree_counts) < len(fitted.losses) + 5
    assert (
        len(fitted.ranker.trees)
        == fitted.losses.index(min(fitted.losses)) + 1
        == len(fitted.losses) - 3
    )
    log_loss = F.avg(-F.log(F.abs(1 - F.col("label") - fitted.ranker.probability())))
    assert examples.filter("split = 'valid'").agg(log_loss).first()[0] == pytest.approx(
        min(fitted.losses)
    )


def test_large_table_attributes_gain_to_predictive_features(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("MLlib was given a large table.")
    )
    columns = (
        "id % 2 AS tier",
        "if(id % 3 = 0, 'a', 'b') AS category",
        "3 AS constant",
        "int(id % 6 = 0) AS label",
    )
    df = spark.range(120_000).selectExpr(
        "id", *columns, "1D AS weight", "if(id < 96000, 'train', 'valid') AS split"
    )
    fitted = fit_ranker(
        df, ["tier", "category", "constant"], BoostingSettings(max_trees=1)
    )
    importances = {
        feature: gain / sum(fitted.gains.values())
        for feature, gain in fitted.gains.items()
    }
    assert importances == pytest.approx({"tier": 0.6, "category": 0.4, "constant": 0})


@pytest.mark.parametrize("cells", [0, 1, 300, 20_000])
def test_bundled_feature_histograms_match_per_feature_histograms(cells):
    rng = np.random.default_rng(0)
    bins_per_feature = [2, 5, 14, 64, 64, 1, 64, 64, 9, 5_000]
    bins = np.stack(
        [rng.integers(num_bins, size=cells) for num_bins in bins_per_feature]
    ).astype(np.uint16)
    slots = rng.integers(3, size=cells, dtype=np.int32)
    stats = np.rint(rng.normal(0, 2**30, (3, cells)))
    expected = [
        [
            np.concatenate(
                [
                    np.bincount(column, stat * (slots == slot), size)
                    for column, size in zip(bins, bins_per_feature)
                ]
            )
            for stat in stats
        ]
        for slot in range(3)
    ]
    assert np.array_equal(
        binned_boosting._bin_sums(bins, bins_per_feature, slots, 3, stats), expected
    )
    assert (
        len(
            binned_boosting._bundle_features(
                bins_per_feature, binned_boosting._MAX_JOINT_BINS
            )
        )
        == 4
    )


def test_root_counts_and_weights_are_aggregated_only_for_first_tree(
    examples, monkeypatch
):
    def sum_over_blocks_spy(*args, **kwargs):
        sums = original_sum_over_blocks(*args, **kwargs)
        stat_counts.extend(sums.shape[1:2])
        return sums

    stat_counts = []
    original_sum_over_blocks = binned_boosting.sum_over_blocks
    monkeypatch.setattr(binned_boosting, "sum_over_blocks", sum_over_blocks_spy)
    monkeypatch.setattr(boosting, "SMALL_TABLE_ROWS", 0)
    fit_ranker(examples, FEATURES, BoostingSettings(depth=1, max_trees=4))
    assert stat_counts == [3, 1, 1, 1]
