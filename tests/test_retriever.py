"""Tests for the two-tower retriever: gradient checks, fine-tuning against a reference loop, and validation metrics."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slateworks.jobs.retriever import fine_tune, train_retriever
from slateworks.jobs.training_sets import build_retrieval_set
from slateworks.models import folder, tower_training
from slateworks.models.folder import ModelFolder
from slateworks.models.tower_math import (
    Adam,
    flatten,
    pointwise_loss,
    softmax_loss,
    unflatten,
)
from slateworks.models.tower_training import TowerSettings, fit_towers
from slateworks.models.tower_tuning import fixed_batches, tune_user_tower
from slateworks.models.towers import category_input
from slateworks.operators.model_inputs import with_tower_features
from slateworks.operators.training_sets import clicked_examples, training_period
from slateworks.plans import training
from slateworks.plans.inputs import read_events
from slateworks.schemas import TOWER_MODEL_SCHEMA
from tests.builders import values
from tests.comparison import run_reference_query
from tests.odd_tables import random_towers


def reference_in_batch_loss(users, items, item_ids, log_q):
    """Compute the summed in-batch softmax loss and its gradient with respect to the user embeddings, row by row."""
    loss, gradient = 0.0, np.zeros_like(users)
    for i, user in enumerate(users):
        candidates = [i] + [
            j for j, item_id in enumerate(item_ids) if item_id != item_ids[i]
        ]
        logits = items[candidates] @ user / 0.1 - log_q[candidates]
        log_probs = logits - np.logaddexp.reduce(logits)
        loss -= log_probs[0]
        gradient[i] = (np.exp(log_probs) @ items[candidates] - items[i]) / 0.1
    return loss, gradient


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=9),
    st.sampled_from([0.01, 1.0, 30.0]),
)
def test_softmax_loss_masks_duplicates_of_positive_item(item_ids, scale):
    rng = np.random.default_rng(item_ids)
    (users, items), log_q = rng.normal(0, scale, (2, len(item_ids), 4)), rng.normal(
        size=len(item_ids)
    )
    loss, d_users, _ = softmax_loss(users, items, np.array(item_ids), log_q)
    expected_loss, expected_gradient = reference_in_batch_loss(
        users, items, item_ids, log_q
    )
    assert loss == pytest.approx(expected_loss, abs=1e-9)
    np.testing.assert_allclose(d_users, expected_gradient, atol=1e-8)


@pytest.mark.parametrize(
    ("objective", "targets"),
    [
        (softmax_loss, [[0, 1, 1, 2, 0], [-1.0, -2.0, -2.0, -3.0, -1.0]]),
        (pointwise_loss, [[1, 0, 0, 1, 0]]),
    ],
)
def test_gradients_match_finite_differences(objective, targets):
    rng = np.random.default_rng(0)
    initial_layers = [tower.layers for tower in random_towers(1)]
    user_inputs = rng.normal(size=(5, 12))
    item_inputs = rng.normal(size=(5, 4))
    categories = np.array([0, 3, 3, -1, 9])

    def loss_and_gradient(weights):
        user_layers, item_layers = unflatten(weights, initial_layers)
        users, user_backward = user_layers.forward(user_inputs)
        items, item_backward = item_layers.forward(item_inputs, categories)
        loss, d_users, d_items = objective(users, items, *map(np.array, targets))
        return loss, flatten([user_backward(d_users), item_backward(d_items)])

    weights = flatten(initial_layers)
    for step in 1e-7 * rng.normal(size=(20, len(weights))):
        central_difference = (
            loss_and_gradient(weights + step)[0] - loss_and_gradient(weights - step)[0]
        ) / 2
        assert central_difference == pytest.approx(
            loss_and_gradient(weights)[1] @ step, rel=1e-5
        )


def test_fine_tuning_matches_reference_loop(spark_as_if_large, odd_dir):
    deployed = ModelFolder(spark_as_if_large, odd_dir)
    tower = deployed.tower("user")
    vectors = dict(values(deployed.table("item_vectors")))
    log_q = run_reference_query("item_sampling_log_q", odd_dir).to_pandas()
    inputs = (
        run_reference_query("tower_features", odd_dir)
        .to_pandas()
        .pivot(index=["ts", "event_id"], columns="feature")
    )
    clicks = (
        run_reference_query("embedded_clicks", odd_dir)
        .to_pandas()
        .drop(columns="is_new_user")
    )
    clicks = clicks[(clicks.split == "train") & clicks.item_id.isin(vectors)].merge(
        log_q
    )
    clicks = clicks.join(inputs.amount, on=["ts", "event_id"]).sort_values(
        ["ts", "event_id"]
    )

    initial_weights = tower.layers[1:]
    weights = list(initial_weights)
    first_moment = [0] * 4
    second_moment = [0] * 4
    expected = []
    for step in range(4):
        (w1, b1, w2, b2), loss, gradient = weights, 0, [0] * 4
        for batch in (
            clicks.iloc[start : start + 16] for start in range(0, len(clicks), 16)
        ):
            x = np.column_stack(
                [
                    (batch[name] - scale.mean) / scale.deviation
                    for name, scale in tower.scales.items()
                ]
            )
            hidden = np.maximum(x @ w1.T + b1, 0)
            items = np.array([vectors[item] for item in batch.item_id])
            batch_loss, d_out = reference_in_batch_loss(
                hidden @ w2.T + b2, items, list(batch.item_id), batch.log_q.to_numpy()
            )
            d_hidden = d_out @ w2 * (hidden > 0)
            loss += batch_loss / len(clicks)
            for i, batch_gradient in enumerate(
                [d_hidden.T @ x, d_hidden.sum(0), d_out.T @ hidden, d_out.sum(0)]
            ):
                gradient[i] += batch_gradient / len(clicks)
        shift = np.sqrt(
            sum(
                ((w - w_init) ** 2).sum()
                for w, w_init in zip(weights, initial_weights, strict=True)
            )
        )
        expected.append(
            pytest.approx(
                {"step": step, "mean_loss": loss, "weight_shift": shift}, rel=1e-9
            )
        )
        for i in range(4):
            first_moment[i] = 0.9 * first_moment[i] + 0.1 * gradient[i]
            second_moment[i] = 0.999 * second_moment[i] + 0.001 * gradient[i] ** 2
            denominator = np.sqrt(second_moment[i] / (1 - 0.999 ** (step + 1))) + 1e-8
            weights[i] = (
                weights[i]
                - 0.001 * first_moment[i] / (1 - 0.9 ** (step + 1)) / denominator
            )

    events = read_events(spark_as_if_large, odd_dir)
    examples = clicked_examples(events).where(
        training_period(events.where("event_type = 'impression'").dropna())
    )
    batches = fixed_batches(examples, tower, deployed.table("item_vectors"), size=16)
    assert tune_user_tower(batches, tower, steps=3)[1] == expected


def test_fine_tuning_starts_at_deployed_loss_and_reduces_it(spark, sample_dir):
    batches = run_reference_query("in_batch_softmax_loss", sample_dir).to_pandas()
    steps, losses, shifts = zip(
        *values(training.fine_tune_user_tower(spark, sample_dir)), strict=True
    )
    assert steps == tuple(range(11))
    assert (losses[0], shifts[0]) == pytest.approx(
        (np.average(batches.mean_loss, weights=batches.batch_rows), 0)
    )
    assert losses[-1] < losses[0]


def test_fine_tuning_without_clicks_saves_towers_unchanged(spark, idle_dir, tmp_path):
    deployed = ModelFolder(spark, idle_dir)
    tuned = ModelFolder(spark, str(tmp_path))
    assert fine_tune(
        clicked_examples(read_events(spark, idle_dir)), deployed, tuned
    ).isEmpty()
    assert (
        spark.read.parquet(f"{tmp_path}/retriever/1/tower_model.parquet").schema
        == TOWER_MODEL_SCHEMA
    )
    assert values(tuned.table("tower_model")) == values(deployed.table("tower_model"))


@pytest.fixture(scope="module")
def training_set(spark, sample_dir, tmp_path_factory):
    return build_retrieval_set(
        read_events(spark, sample_dir), f"{tmp_path_factory.mktemp('retriever')}/set"
    )


@pytest.mark.parametrize(
    "tower_settings", [TowerSettings(), TowerSettings(batch_size=32, steps_per_epoch=1)]
)
def test_trained_retriever_ranks_validation_clicks_above_chance(
    spark, training_set, sample_dir, tmp_path, tower_settings
):
    models = ModelFolder(spark, str(tmp_path))
    ranks = train_retriever(training_set, models, tower_settings).drop("ts").toPandas()
    labelled = run_reference_query("labelled", sample_dir).to_pandas()
    train_items = set(labelled.query("split == 'train'").item_id)
    assert sorted(ranks.event_id) == sorted(
        labelled.query("split == 'valid' and label == 1").event_id
    )
    assert set(ranks.n_items) == {len(train_items)}
    assert ranks.item_rank.notna().equals(ranks.item_id.isin(train_items))
    assert (ranks.item_rank / ranks.n_items).mean() < 0.4

    losses = dict(values(models.table("retriever_losses")))
    assert list(losses) == list(range(1, 41))
    assert losses[40] < losses[1]
    recalls = dict(values(models.table("retriever_recall"), "k", "model_recall"))
    assert recalls == pytest.approx(
        {k: (ranks.item_rank < k).mean() for k in (50, 100, 200)}
    )


def test_validation_rows_do_not_leak_into_training(spark, training_set, tmp_path):
    is_training = training_period(training_set)
    fast_settings = TowerSettings(epochs=2)
    overrides = {
        name: F.when(is_training, F.col(name)).otherwise(1)
        for name in ("label", "price_tier")
    }
    altered_df = training_set.withColumns(overrides)
    artifacts = []
    for name, examples in (("original", training_set), ("altered", altered_df)):
        models = ModelFolder(spark, f"{tmp_path}/{name}")
        train_retriever(examples, models, fast_settings)
        artifacts.append(
            [values(models.table(table)) for table in ("tower_model", "item_vectors")]
        )
    assert artifacts[0] == artifacts[1]


def test_weights_depend_on_hyperparameters_but_not_parallelism_or_sharding(
    spark, training_set, monkeypatch
):
    def fit_weights(parallelism, **overrides):
        session = spark.newSession()
        for name in (
            "leafNodeDefaultParallelism",
            "shuffle.partitions",
            "files.minPartitionNum",
        ):
            session.conf.set(f"spark.sql.{name}", parallelism)
        session.conf.set("spark.sql.files.maxPartitionBytes", 2**27 // parallelism**4)
        examples = session.read.parquet(*training_set.inputFiles()).repartition(
            parallelism
        )
        fast_settings = TowerSettings(
            epochs=2, batch_size=32, steps_per_epoch=2, shards=parallelism, **overrides
        )
        fitted = fit_towers(examples, fast_settings)
        return flatten([fitted.user.layers, fitted.item.layers])

    monkeypatch.setattr(tower_training, "_FEW_TASKS", 3)
    baseline = fit_weights(parallelism=1)
    assert (
        fit_weights(parallelism=3).tolist()
        == fit_weights(parallelism=7).tolist()
        == baseline.tolist()
    )
    assert np.abs(fit_weights(parallelism=1, temperature=0.5) - baseline).max() > 1e-3


def test_gradients_aggregated_across_tasks_match_reference_loop(training_set):
    def fit(epochs):
        return fit_towers(
            training_set,
            TowerSettings("pointwise", epochs, batch_size=700, steps_per_epoch=1),
        )

    initial, fitted = fit(0), fit(3)
    columns = initial.user.inputs(), initial.item.inputs(), category_input(), "label"
    examples = with_tower_features(training_set).select(*columns).toArrow()
    user_inputs, item_inputs, categories, labels = (
        np.array(column.to_pylist()) for column in examples.columns
    )
    initial_layers = [initial.user.layers, initial.item.layers]
    optimizer = Adam.start(flatten(initial_layers))
    for epoch in range(3):
        user_layers, item_layers = unflatten(optimizer.weights, initial_layers)
        users, user_backward = user_layers.forward(user_inputs)
        items, item_backward = item_layers.forward(item_inputs, categories)
        loss, d_users, d_items = pointwise_loss(users, items, labels)
        optimizer = optimizer.update(
            flatten([user_backward(d_users), item_backward(d_items)]) / len(labels)
        )
        assert fitted.losses[epoch] == pytest.approx(loss / len(labels), rel=1e-5)
    np.testing.assert_allclose(
        flatten([fitted.user.layers, fitted.item.layers]), optimizer.weights, atol=1e-5
    )


def test_arrow_conversion_count_is_independent_of_epochs(training_set, monkeypatch):
    def map_in_arrow_spy(df, *args):
        call_counts[-1] += 1
        return original_map_in_arrow(df, *args)

    call_counts = []
    original_map_in_arrow = type(training_set).mapInArrow
    monkeypatch.setattr(type(training_set), "mapInArrow", map_in_arrow_spy)
    for epochs in (1, 3):
        call_counts.append(0)
        assert (
            len(fit_towers(training_set, TowerSettings("pointwise", epochs)).losses)
            == epochs
        )
    assert call_counts[0] == call_counts[1]


def test_partial_save_keeps_previous_towers_and_vectors_active(
    spark, odd_dir, tmp_path, monkeypatch
):
    deployed = ModelFolder(spark, odd_dir)
    models = ModelFolder(spark, str(tmp_path))
    old_tables = {
        name: deployed.table(name) for name in ("tower_model", "item_vectors")
    }
    new_tables = {name: df.limit(1) for name, df in old_tables.items()}
    models.save(**old_tables)

    def fail_on_vector_write(df, path):
        if "item_vectors" in path:
            raise InterruptedError
        df.write.parquet(path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folder, "replace_table", fail_on_vector_write)
        models.save(**new_tables)
    assert [values(models.table(name)) for name in old_tables] == [
        values(df) for df in old_tables.values()
    ]
    models.save(**new_tables)
    assert [models.table(name).count() for name in new_tables] == [1, 1]


def test_training_without_clicks_raises(training_set):
    with pytest.raises(ValueError, match="nothing to learn"):
        fit_towers(training_set.where("label = 0"))


def test_softmax_loss_gives_higher_recall_than_pointwise_loss(spark, sample_dir):
    rows = {
        (row.objective, row.k): row
        for row in training.retrieval_objective_comparison(spark, sample_dir).collect()
    }
    assert len(rows) == 6
    for k in (50, 100, 200):
        softmax = rows["in_batch_softmax", k]
        pointwise = rows["pointwise", k]
        assert softmax.popularity_recall == pointwise.popularity_recall
        assert softmax.model_recall > max(pointwise.model_recall, softmax.chance_recall)
