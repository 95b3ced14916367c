"""Train both towers from random weights with synchronous data-parallel Adam.

Examples are randomly assigned to blocks (``_Deck``) that hold one mini-batch per step of an epoch, and each block is
reshuffled every epoch. At each step, every block processes its next batch using in-batch negatives, the tasks sum the
gradients, and the driver applies one optimizer update. Tasks return only a model-sized vector of a few thousand values.
These are summed as fixed-point integers, so the weights are bitwise identical regardless of the number of tasks.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from slateworks.models.passes import sum_over_blocks
from slateworks.models.tower_math import (
    TEMPERATURE,
    Adam,
    Layers,
    as_matrix,
    flatten,
    pointwise_loss,
    softmax_loss,
    unflatten,
)
from slateworks.models.towers import Tower, category_input
from slateworks.operators.model_inputs import (
    TOWER_FEATURES,
    FeatureScale,
    feature_statistics,
    item_log_q,
    read_scales,
    with_tower_features,
)
from slateworks.operators.ordering import (
    GLOBAL_GROUP_KEY,
    as_global_group,
    with_row_number,
)
from slateworks.operators.relational import join_broadcast_or_salted
from slateworks.operators.training_sets import is_positive
from slateworks.schemas import EVENT_KEY, GENRES
from slateworks.workspace import checkpoint, materialize, get_task_slots

logger = logging.getLogger(__name__)

BATCH_SIZE = 512

_FEW_TASKS = 64
_FIXED_POINT_SCALE = 2.0**40
_EXAMPLE_FIELD_DTYPES = {
    "category": np.int8,
    "label": np.int32,
    "item": np.int64,
    "log_q": np.float32,
}
_PACKED_BLOCK_SCHEMA = "deck int, cards int, user_width int, " + ", ".join(
    f"{name} binary" for name in ("numbers", "inputs", *_EXAMPLE_FIELD_DTYPES)
)


class Objective(StrEnum):
    """Training objective: in-batch softmax over clicked items, or pointwise click classification."""

    IN_BATCH_SOFTMAX = "in_batch_softmax"
    POINTWISE = "pointwise"


@dataclass(frozen=True)
class TowerSettings:
    """Training settings for the two-tower model.

    An epoch's batches are spread evenly over ``steps_per_epoch`` steps, each a Spark job that reads the examples once.
    With one batch per step, this is standard mini-batch training. ``shards`` is the number of tasks, by default one
    per core; it affects only runtime, not the model.
    """

    objective: Objective = Objective.IN_BATCH_SOFTMAX
    epochs: int = 40
    batch_size: int = BATCH_SIZE
    steps_per_epoch: int = 4
    temperature: float = TEMPERATURE
    shards: int | None = None
    seed: int = 0

    @property
    def deck_size(self) -> int:
        return self.steps_per_epoch * self.batch_size


@dataclass(frozen=True)
class FittedTowers:
    """The trained user and item towers, and the mean training loss per epoch."""

    user: Tower
    item: Tower
    losses: list[float]


class _Deck(NamedTuple):
    """A columnar block of examples. Inputs are indices into the ``numbers`` dictionary; unused targets are empty."""

    number: int
    numbers: np.ndarray
    user_inputs: np.ndarray
    item_inputs: np.ndarray
    category: np.ndarray
    label: np.ndarray
    item: np.ndarray
    log_q: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> "_Deck":
        """Deserialize a row produced by :func:`_pack_block`."""
        dictionary = np.frombuffer(row.numbers)
        inputs = np.frombuffer(row.inputs, np.min_scalar_type(len(dictionary))).reshape(
            row.cards, -1
        )
        fields = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _EXAMPLE_FIELD_DTYPES.items()
        }
        return cls(
            row.deck,
            dictionary,
            *map(np.ascontiguousarray, np.hsplit(inputs, [row.user_width])),
            **fields,
        )


def sum_over_partitions(
    rows: DataFrame, measure: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]
) -> np.ndarray:
    """Sum the vectors that ``measure`` yields across all partitions of ``rows``; the result is empty if there are none.

    The vectors are aggregated in a shuffle to bound the amount of data collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = sum(measure(batches))
        if np.ndim(vector):
            yield pa.record_batch({"place": np.arange(len(vector)), "value": vector})

    sums = (
        rows.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("place")["value"].to_numpy()


def fit_towers(
    train_df: DataFrame, settings: TowerSettings = TowerSettings()
) -> FittedTowers:
    """Train both towers on the retrieval training set. Standardization statistics use all rows, clicked or not."""
    features = with_tower_features(train_df)
    use_softmax = settings.objective == Objective.IN_BATCH_SOFTMAX
    examples = features.filter(is_positive()) if use_softmax else features
    row_count = examples.count()
    if row_count == 0:
        raise ValueError("The training rows hold nothing to learn from.")

    user, item = _initialize_towers(features, settings.seed)
    num_full_blocks, remainder = divmod(row_count, settings.deck_size)
    shards = min(
        settings.shards or get_task_slots(train_df.sparkSession),
        num_full_blocks + bool(remainder),
    )
    blocks = _shard_examples(examples, user, item, shards, settings)
    remaining_in_last_block = remainder - np.arange(
        0, min(row_count, settings.deck_size), settings.batch_size
    )
    rows_per_step = (
        num_full_blocks * settings.batch_size
        + remaining_in_last_block.clip(0, settings.batch_size)
    )

    initial_layers = [user.layers, item.layers]
    optimizer = Adam.start(flatten(initial_layers))
    losses = [0.0] * settings.epochs
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        for epoch in range(settings.epochs):
            for step, rows in enumerate(rows_per_step.tolist()):
                towers = unflatten(optimizer.weights, initial_layers)
                step_fn = partial(
                    _step_contribution,
                    towers=towers,
                    epoch=epoch,
                    step=step,
                    rows=rows,
                    settings=settings,
                )
                loss_and_grad = (
                    sum_over_blocks(blocks, step_fn, in_stages=shards > _FEW_TASKS)
                    / _FIXED_POINT_SCALE
                )
                optimizer = optimizer.update(loss_and_grad[1:])
                losses[epoch] += float(loss_and_grad[0]) * rows / row_count
            logger.info(
                "%s, epoch %d: training loss %.4f",
                settings.objective,
                epoch + 1,
                losses[epoch],
            )
    finally:
        blocks.unpersist()

    user_layers, item_layers = unflatten(optimizer.weights, initial_layers)
    return FittedTowers(
        replace(user, layers=user_layers), replace(item, layers=item_layers), losses
    )


def _initialize_towers(features: DataFrame, seed: int) -> list[Tower]:
    """Initialize both towers. Scales are rounded because their low-order bits depend on Spark's aggregation order."""
    stats = read_scales(feature_statistics(features))
    rng = np.random.default_rng(seed)
    scales = {
        feature: FeatureScale(*(float(f"{value:.9g}") for value in scale))
        for feature, scale in stats.items()
    }
    num_categories = {"user": 0, "item": len(GENRES)}
    return [
        Tower(
            name,
            {feature: scales[feature] for feature in cols},
            Layers.random(len(cols), num_categories[name], rng),
        )
        for name, cols in TOWER_FEATURES.items()
    ]


def _shard_examples(
    examples: DataFrame, user: Tower, item: Tower, shards: int, settings: TowerSettings
) -> RDD:
    """Pack examples into blocks in ``shards`` partitions. Hashing the event key avoids skew from hot users or items."""
    targets = ["label"]
    if settings.objective == Objective.IN_BATCH_SOFTMAX:
        examples = join_broadcast_or_salted(
            examples,
            materialize(item_log_q(examples), "item-shares"),
            "item_id",
            row_id=EVENT_KEY,
        )
        targets = [F.xxhash64("item_id").alias("item"), "log_q"]
    inputs = (
        user.inputs().alias("user_inputs"),
        item.inputs().alias("item_inputs"),
        category_input().alias("category"),
    )
    key_hash = F.xxhash64(*EVENT_KEY, F.lit(settings.seed)).alias("draw")
    hashed = as_global_group(
        examples.select(
            key_hash, *EVENT_KEY, F.struct(*inputs, *targets).alias("card")
        ),
        "examples",
    )
    indexed = with_row_number(hashed, [GLOBAL_GROUP_KEY], ["draw", *EVENT_KEY], "place")
    sharded = indexed.withColumn(
        "deck", F.expr(f"int(place DIV {settings.deck_size})")
    ).repartitionById(shards, "deck")
    packed = (
        sharded.select("deck", "place", "card.*")
        .groupBy("deck")
        .applyInArrow(_pack_block, _PACKED_BLOCK_SCHEMA)
    )
    return checkpoint(packed).rdd.map(_Deck.from_row)


def _pack_block(cards: pa.Table) -> pa.Table:
    """Serialize a block's examples to one row of binary columns, which Spark transfers without per-value conversion."""
    cards = cards.sort_by("place")
    user_inputs = as_matrix(cards["user_inputs"])
    item_inputs = as_matrix(cards["item_inputs"])
    encoded = pa.array(
        np.hstack([user_inputs, item_inputs]).ravel()
    ).dictionary_encode()
    dictionary = encoded.dictionary.to_numpy()
    arrays = {
        "numbers": dictionary,
        "inputs": encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(dictionary))
        ),
    }
    for name, dtype in _EXAMPLE_FIELD_DTYPES.items():
        arrays[name] = (
            cards[name].to_numpy().astype(dtype)
            if name in cards.column_names
            else np.empty(0, dtype)
        )
    metadata = {
        "deck": cards["deck"][0].as_py(),
        "cards": len(cards),
        "user_width": user_inputs.shape[1],
    }
    row = {name: pa.array([value], pa.int32()) for name, value in metadata.items()}
    return pa.table(row | {name: [array.tobytes()] for name, array in arrays.items()})


def _step_contribution(
    deck: _Deck,
    towers: list[Layers],
    epoch: int,
    step: int,
    rows: int,
    settings: TowerSettings,
) -> np.ndarray | int:
    """Return one block's fixed-point contribution to the mean loss and gradient over a step's ``rows`` examples."""
    permutation = np.random.default_rng(
        [settings.seed, epoch, deck.number]
    ).permutation(len(deck.user_inputs))
    if not len(
        indices := permutation[
            step * settings.batch_size : (step + 1) * settings.batch_size
        ]
    ):
        return 0
    return np.rint(
        _loss_and_gradient(deck, indices, *towers, settings)
        * (_FIXED_POINT_SCALE / rows)
    ).astype(np.int64)


def _loss_and_gradient(
    deck: _Deck,
    indices: np.ndarray,
    user: Layers,
    item: Layers,
    settings: TowerSettings,
) -> np.ndarray:
    users, user_backward = user.forward(
        deck.numbers.take(deck.user_inputs.take(indices, axis=0))
    )
    items, item_backward = item.forward(
        deck.numbers.take(deck.item_inputs.take(indices, axis=0)),
        deck.category[indices],
    )
    # float32 is twice as fast, and its rounding error is far smaller than mini-batch sampling noise.
    embeddings = users.astype(np.float32), items.astype(np.float32)
    if settings.objective == Objective.IN_BATCH_SOFTMAX:
        loss, d_users, d_items = softmax_loss(
            *embeddings, deck.item[indices], deck.log_q[indices], settings.temperature
        )
    else:
        loss, d_users, d_items = pointwise_loss(*embeddings, deck.label[indices])
    return np.append(loss, flatten([user_backward(d_users), item_backward(d_items)]))
