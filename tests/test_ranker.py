"""Tests for tree ranker scoring and training, including validation metrics and saved artifacts."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from slateworks.jobs.ranker import train_ranker
from slateworks.jobs.training_sets import build_ranking_set
from slateworks.models.boosting import (
    BoostingSettings,
    fit_ranker,
    early_stopping_round,
)
from slateworks.models.folder import ModelFolder
from slateworks.models.trees import TreeRanker
from slateworks.operators.model_inputs import (
    RANKER_FEATURES,
    with_ranker_features,
    with_tower_features,
)
from slateworks.operators.training_sets import genre_clicks_column, labelled_impressions
from slateworks.plans import training
from slateworks.plans.inputs import read_events
from slateworks.schemas import GENRES
from slateworks.sources.tables import create_small_df
from slateworks.workspace import run_concurrently
from tests.builders import at, click, event, create_events_df, values
from tests.comparison import assert_same_rows, run_reference_query
from tests.odd_tables import CATEGORIES, random_tree


def predict_tree(tree, row):
    node = tree[0]
    while node["feature"]:
        value = row[node["feature"]]
        if value is None:
            go_left = node["null_left"]
        else:
            go_left = (
                value in node["categories"]
                if node["feature"] == "category"
                else value <= node["threshold"]
            )
        node = tree[node["left_node" if go_left else "right_node"]]
    return node["leaf"]


def pairwise_auc(rows, score_col):
    positive_scores, negative_scores = (
        rows[rows.label == label][score_col].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.mark.parametrize("depths", [[], [0, 0], [7, 5, 0, 1], [2] * 70])
def test_scores_match_reference_tree_traversal(spark, depths):
    rng = Random(len(depths))
    trees = [random_tree(rng, depth) for depth in depths]
    rows = [
        {
            name: rng.choice([None, -1, 0, 0.05, 0.07, 1, 2, 99])
            for name in RANKER_FEATURES
        }
        | {"category": rng.choice([None, "unlisted", *CATEGORIES])}
        for _ in range(1_500)
    ]
    schema = ", ".join(
        f"{name} {'string' if name == 'category' else 'double'}"
        for name in RANKER_FEATURES
    )
    ranker = TreeRanker.read(TreeRanker(trees).as_table(spark))
    scores = [
        row[0]
        for row in create_small_df(spark, rows, schema)
        .select(ranker.probability())
        .collect()
    ]
    assert scores == pytest.approx(
        [
            1 / (1 + math.exp(-sum(predict_tree(tree, row) for tree in trees)))
            for row in rows
        ]
    )


def test_extracted_trees_match_mllib_predictions(spark, monkeypatch):
    rng = Random(0)
    click_rates = {"a": 0.1, "b": 0.5, "c": 0.8, "rare": 0.05, "rarer": 0.05}
    rows = []
    for i in range(1_500):
        category = rng.choices(list(click_rates), [5, 5, 5, 2, 1])[0]
        tier = rng.randrange(4)
        label = int(rng.random() < click_rates[category] + tier / 20)
        split = "train" if i < 1_200 else "valid"
        rows.append(
            {
                "category": category,
                "tier": tier,
                "label": label,
                "weight": 1.0,
                "split": split,
            }
        )
    rows.append(rows[-1] | {"category": "unseen"})
    examples = create_small_df(
        spark, rows, "category string, tier int, label int, weight double, split string"
    )

    def fit_spy(estimator, inputs):
        models.append(original_fit(estimator, inputs))
        return models[-1]

    models, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    fitted = fit_ranker(
        examples, ["tier", "category"], BoostingSettings(max_trees=4, depth=1)
    )
    assert len(fitted.ranker.trees) == 4
    assert fitted.categories == [*click_rates, "unseen"]
    for tier, category, score in set(
        values(examples.select("tier", "category", fitted.ranker.probability()))
    ):
        features = Vectors.dense(tier, fitted.categories.index(category))
        assert score == pytest.approx(models[0].predictProbability(features)[1])


@pytest.mark.parametrize(
    ("losses", "trees"),
    [
        ([9, 8, 8, 8.5, 7, 7], None),
        ([9, 8, 8, 8.5, 8, 7], 5),
        ([9, 8, 7.999, 7.998, 7.997], 5),
        ([math.nan] * 9, 4),
    ],
)
def test_early_stopping_requires_consecutive_rounds_without_improvement(losses, trees):
    assert early_stopping_round(losses, BoostingSettings(patience=3)) == trees


def test_boosting_truncates_to_best_iteration_regardless_of_initial_tree_count(spark):
    rng = Random(2)
    schema = "category string, tier int, label int, weight double, split string"
    impressions = [
        (rng.randrange(60), "train" if i < 300 else "valid") for i in range(600)
    ]
    rows = [
        {"tier": tier, "label": int(rng.random() < tier / 60), "split": split}
        for tier, split in impressions
    ]
    examples = create_small_df(
        spark, [row | {"category": "a", "weight": 1.0} for row in rows], schema
    )

    def fit(initial_trees):
        settings = BoostingSettings(
            0.4, depth=1, min_leaf_rows=2, patience=3, first_trees=initial_trees
        )
        return fit_ranker(examples, ["tier", "category"], settings)

    multi_pass, single_pass = run_concurrently(spark, lambda: fit(3), lambda: fit(12))
    assert multi_pass.losses == pytest.approx(single_pass.losses)
    assert (
        len(multi_pass.ranker.trees)
        == len(single_pass.ranker.trees)
        == np.argmin(single_pass.losses) + 1
        < len(single_pass.losses)
    )
    likelihood = F.abs(1 - F.col("label") - single_pass.ranker.probability()).alias(
        "chance"
    )
    likelihoods = values(examples.where("split = 'valid'").select(likelihood), "chance")
    assert -np.log(likelihoods).mean() == pytest.approx(min(single_pass.losses))


def test_failed_save_keeps_previous_ranker_active(spark, odd_dir, tmp_path):
    trees = ModelFolder(spark, odd_dir).table("ranker_trees")
    models = ModelFolder(spark, str(tmp_path))
    models.save(ranker_trees=trees, ranker_features=spark.range(1))
    previous_trees = models.table("ranker_trees")
    failing_df = spark.range(2).where("assert_true(id < 1, 'lost') IS NULL")
    with pytest.raises(Exception, match="lost"):
        models.save(ranker_trees=trees.limit(1), ranker_features=failing_df)
    assert (len(models.ranker().trees), models.table("ranker_features").count()) == (
        6,
        1,
    )
    models.save(ranker_trees=trees.limit(2))
    assert (len(models.ranker().trees), previous_trees.count()) == (2, 6)


def test_reloaded_pipelines_exactly_match_direct_scoring_on_raw_counters(
    spark, odd_dir, tmp_path
):
    deployed = ModelFolder(spark, odd_dir)
    pipeline_names = deployed.export_pipelines(ModelFolder(spark, str(tmp_path)))
    counters = [name for name in RANKER_FEATURES if name.endswith("s_before")] + list(
        map(genre_clicks_column, GENRES)
    )
    df = read_events(spark, odd_dir).withColumns(
        {name: F.pmod(F.hash("ts", F.lit(name)), 9) for name in counters}
    )
    reloaded = PipelineModel(
        [
            PipelineModel.load(f"{tmp_path}/pipelines/1/{name}")
            for name in pipeline_names
        ]
    )
    outputs = {
        f"{name}_embedding": deployed.tower(name).embedding()
        for name in ("user", "item")
    }
    outputs["model_score"] = deployed.ranker().probability()
    expected_df = with_tower_features(with_ranker_features(df)).withColumns(outputs)
    assert values(reloaded.transform(df), "event_id", *outputs) == values(
        expected_df, "event_id", *outputs
    )


def test_high_cardinality_training_separates_rare_categories_and_saves_full_vocabulary(
    spark, tmp_path
):
    categories = [f"category{i}" for i in range(310)]
    common = categories[:260]
    clicked = categories[260::2]
    unclicked = categories[261::2]
    impressions = [(category, i % 2) for category in common for i in range(20)]
    impressions += [
        (category, int(category in clicked))
        for category in clicked + unclicked
        for _ in range(10)
    ]
    Random(0).shuffle(impressions)
    rows = [
        event(f"e{i}", at(seconds=i), category=category)
        for i, (category, _) in enumerate(impressions)
    ]
    clicks = [
        click(f"c{i}", at(days=1), on=f"e{i}")
        for i, (_, label) in enumerate(impressions)
        if label
    ]
    counters = dict.fromkeys(
        (name for name in RANKER_FEATURES if name.endswith("s_before")), F.lit(0)
    )
    examples = labelled_impressions(
        create_events_df(spark, *rows, *clicks)
    ).withColumns(counters)

    models = ModelFolder(spark, str(tmp_path))
    scores = dict(
        values(
            train_ranker(examples, models, BoostingSettings(max_trees=2)),
            "category",
            "model_score",
        )
    )
    assert values(models.table("ranker_categories"), "category") == sorted(categories)
    assert min(scores[name] for name in clicked if name in scores) > 0.8
    assert max(scores[name] for name in unclicked if name in scores) < 0.2


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Return the results of all training jobs on the sample data, run concurrently because they are slow."""
    output_dir = tmp_path_factory.mktemp("ranker")
    models = ModelFolder(spark, f"{output_dir}/models")
    jobs = {
        "scored": lambda: train_ranker(
            build_ranking_set(read_events(spark, sample_dir), f"{output_dir}/set"),
            models,
        ),
        "importance": lambda: training.ranker_feature_importance(spark, sample_dir),
        "variants": lambda: training.position_debias_comparison(spark, sample_dir),
        "lists": lambda: training.retrain_and_recommend(spark, sample_dir),
    }
    return {
        "models": models,
        **dict(zip(jobs, run_concurrently(spark, *jobs.values()), strict=True)),
    }


def test_trained_ranker_beats_both_baselines_on_validation_auc(trained, sample_dir):
    reference = (
        run_reference_query("scored_examples", sample_dir)
        .to_pandas()
        .query("split == 'valid'")
    )
    scored = trained["scored"].select("event_id", "label", "model_score").toPandas()
    assert sorted(scored.event_id) == sorted(reference.event_id)
    assert scored.model_score.between(0, 1, inclusive="neither").all()
    auc = pairwise_auc(scored, "model_score")
    assert auc > max(
        pairwise_auc(reference, "heuristic_score"),
        pairwise_auc(reference, "item_ctr_before"),
    )
    assert trained["models"].table("ranker_metrics").first().auc == pytest.approx(auc)


def test_model_folder_contains_ranker_metadata(trained, sample_dir):
    models = trained["models"]
    assert values(models.table("ranker_features"), "place", "feature") == list(
        enumerate(RANKER_FEATURES)
    )
    categories = sorted(
        set(
            run_reference_query("ranker_feature_matrix", sample_dir)[
                "category"
            ].to_pylist()
        )
    )
    assert values(
        models.table("ranker_categories"), "category_code", "category"
    ) == list(enumerate(categories))
    assert_same_rows(
        models.table("position_propensity").toArrow(),
        run_reference_query("position_propensity", sample_dir),
    )
    assert {"auc", "log_loss", "ndcg10", "spearman", "trained_at"} < set(
        models.table("ranker_metrics").columns
    )


def test_category_affinity_is_among_top_three_features(trained):
    ranks, features, shares = zip(
        *values(trained["importance"], "rank", "feature", "gain_share"), strict=True
    )
    assert ranks == tuple(range(1, 11))
    assert sorted(features) == sorted(RANKER_FEATURES)
    assert sum(shares) == pytest.approx(1)
    assert list(shares) == sorted(shares, reverse=True)
    assert {"user_category_clicks_before", "user_category_share_before"} & set(
        features[:3]
    )


def test_propensity_weighting_reduces_position_bias(trained):
    variants = {row.variant: row for row in trained["variants"].collect()}
    weighted = variants["propensity_weighted"]
    with_position = variants["position_feature"]
    assert min(weighted.auc, with_position.auc) > 0.6
    assert with_position.spearman < -abs(weighted.spearman)


def test_refresh_recommends_ten_distinct_items_per_user(trained, spark, sample_dir):
    user_stats = (
        trained["lists"]
        .groupBy("user_id")
        .agg(F.count_distinct("item_id"), F.max("rank"), F.count("model_score"))
    )
    users = values(
        read_events(spark, sample_dir).select("user_id").distinct(), "user_id"
    )
    assert values(user_stats) == [(user, 10, 10, 10) for user in users]
    reasons = set(values(trained["lists"], "cold_start", "reason"))
    assert reasons == {(False, "ranker"), (True, "popularity (cold-start)")}
