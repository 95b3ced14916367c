"""Evaluate a deployed user tower's in-batch softmax loss and fine-tune it with exact gradients.

The published item embeddings are frozen, and batches are assigned in time order. The loss is therefore
deterministic, regardless of how the input rows are ordered or partitioned.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.models.tower_math import (
    Adam,
    Layers,
    as_matrix,
    flatten,
    softmax_loss,
    unflatten,
)
from slateworks.models.tower_training import BATCH_SIZE, sum_over_partitions
from slateworks.models.towers import Tower
from slateworks.operators.model_inputs import item_log_q, with_user_features
from slateworks.operators.ordering import (
    GLOBAL_GROUP_KEY,
    as_global_group,
    with_row_number,
)
from slateworks.operators.relational import (
    join_broadcast_or_salted,
    repartition_across_cores,
)
from slateworks.schemas import TIME_ORDER
from slateworks.workspace import checkpoint, materialize

TUNING_STEPS = 10


def fixed_batches(
    clicks: DataFrame, tower: Tower, item_vectors: DataFrame, size: int = BATCH_SIZE
) -> DataFrame:
    """Group clicked rows of the retrieval training set into time-ordered batches, one row per ``batch_no``.

    Clicks on items with no embedding are dropped, but still count towards the other items' sampling probabilities.
    """
    inputs = with_user_features(clicks).select(
        *TIME_ORDER, "item_id", tower.inputs().alias("inputs")
    )
    clicks = as_global_group(inputs, "training-clicks")
    items = materialize(
        item_log_q(clicks).join(item_vectors, "item_id"), "clicked-items"
    )
    matched = join_broadcast_or_salted(
        clicks, items.select("item_id"), "item_id", "left_semi", row_id=TIME_ORDER
    )
    indexed = with_row_number(matched, [GLOBAL_GROUP_KEY], TIME_ORDER, "place")
    examples = join_broadcast_or_salted(indexed, items, "item_id").withColumn(
        "batch_no", F.floor(F.col("place") / size)
    )
    example = F.struct("place", "item_id", "inputs", "embedding", "log_q")
    return (
        repartition_across_cores(examples, "batch_no")
        .groupBy("batch_no")
        .agg(F.sort_array(F.collect_list(example)).alias("members"))
    )


def batch_losses(batches: DataFrame, tower: Tower) -> DataFrame:
    """Compute ``batch_rows`` and ``mean_loss`` for each batch from :func:`fixed_batches`."""
    layers = tower.layers

    @F.arrow_udf("double")
    def summed_loss(batch_array: pa.Array) -> pa.Array:
        return pa.array(
            [_loss_and_gradient(batch.values, layers)[0] for batch in batch_array],
            pa.float64(),
        )

    size = F.size("members").cast("long")
    return batches.select(
        "batch_no",
        size.alias("batch_rows"),
        (summed_loss("members") / size).alias("mean_loss"),
    )


def tune_user_tower(
    batches: DataFrame, tower: Tower, steps: int = TUNING_STEPS
) -> tuple[Tower, list[dict]]:
    """Fine-tune the tower with ``steps`` Adam updates, each using one full pass over the :func:`fixed_batches`.

    Returns the tower and a history, from ``step`` 0, of ``mean_loss`` and ``weight_shift`` (L2 distance from the
    initial weights). If there are no batches, the tower is unchanged and the history is empty.
    """
    batches = checkpoint(batches.select("members"))
    initial_weights = flatten([tower.layers])
    optimizer = Adam.start(initial_weights)
    history = []
    for step in range(steps + 1):
        tower = replace(tower, layers=unflatten(optimizer.weights, [tower.layers])[0])
        totals = sum_over_partitions(
            batches, partial(_evaluate_batches, layers=tower.layers)
        )
        if len(totals) == 0:
            break
        row_count = totals[0]
        loss = totals[1]
        gradient = totals[2:]
        weight_shift = np.linalg.norm(optimizer.weights - initial_weights)
        history.append(
            {"step": step, "mean_loss": loss / row_count, "weight_shift": weight_shift}
        )
        optimizer = optimizer.update(gradient / row_count)
    return tower, history


def _evaluate_batches(
    chunks: Iterator[pa.RecordBatch], layers: Layers
) -> Iterator[np.ndarray]:
    """Yield one vector per batch containing its row count, summed loss and gradient."""
    for chunk in chunks:
        for batch in chunk["members"]:
            yield np.hstack([len(batch), *_loss_and_gradient(batch.values, layers)])


def _loss_and_gradient(
    batch: pa.StructArray, layers: Layers
) -> tuple[float, np.ndarray]:
    users, user_backward = layers.forward(as_matrix(batch.field("inputs")))
    item_codes = batch.field("item_id").dictionary_encode().indices.to_numpy()
    items = as_matrix(batch.field("embedding"))
    log_q = batch.field("log_q").to_numpy()
    loss, d_users, _ = softmax_loss(users, items, item_codes, log_q)
    return loss, flatten([user_backward(d_users)])
