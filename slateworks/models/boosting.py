"""Train the click ranker's gradient-boosted trees and convert them to the stored tree format.

Small datasets are trained with MLlib. It caches several objects per row and does not support warm starts, so larger
datasets use the same boosting algorithm as implemented in :mod:`slateworks.models.binned_boosting`.
"""

import logging
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, groupby

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.models.binned_boosting import (
    BinnedExamples,
    BinnedTree,
    compute_bin_edges,
)
from slateworks.models.trees import TreeRanker
from slateworks.operators.model_inputs import (
    RANKER_FEATURES,
    alphabetical_category_codes,
)
from slateworks.operators.training_sets import in_training
from slateworks.workspace import checkpoint, materialize, new_scratch_path

logger = logging.getLogger(__name__)

# Maximum number of examples to train with MLlib.
SMALL_TABLE_ROWS = 100_000

# Task startup overhead is roughly the cost of processing this many rows.
_ROWS_WORTH_A_TASK = 20_000
# Refreshing the cached scores costs about as much as reapplying this many trees at every level.
_TREES_AT_ONCE = 5


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Trees of depth 5 have up to 32 leaves. Training stops early once ``patience`` rounds
    together fail to reduce validation loss by the fraction ``min_improvement``; trees after the best round are dropped.

    On small datasets, MLlib trains ``first_trees`` trees and retrains with twice as many until early stopping
    triggers. This affects only runtime, not the model; the previous run's tree count is a good starting value.
    """

    learning_rate: float = 0.05
    depth: int = 5
    min_leaf_rows: int = 50
    max_trees: int = 500
    patience: int = 30
    min_improvement: float = 1e-3
    first_trees: int = 150
    bins: int = 64
    seed: int = 0


@dataclass(frozen=True)
class FittedRanker:
    """A trained ranker, its categories ordered by code, and each feature's total split gain in input order.

    ``losses`` holds the validation log loss after each boosting round, including rounds whose trees were dropped.
    """

    ranker: TreeRanker
    categories: list[str]
    gains: dict[str, float]
    losses: list[float]


def fit_ranker(
    examples: DataFrame,
    features: Sequence[str] = RANKER_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> FittedRanker:
    """Train a click probability model on rows with ``features``, ``label``, ``weight`` and ``split``.

    Validation rows are unweighted and used only to select the number of trees. Each category gets its own code,
    regardless of cardinality. Categories with no training rows never appear in a split and are treated as unknown.
    """
    category_codes = materialize(
        alphabetical_category_codes(examples), "category-codes"
    )
    categories = (
        category_codes.toArrow().sort_by("category_code")["category"].to_pylist()
    )
    fit = _fit_mllib if examples.count() <= SMALL_TABLE_ROWS else _fit_binned
    return fit(
        examples.join(category_codes, "category"), features, categories, settings
    )


def _fit_binned(
    examples: DataFrame,
    features: Sequence[str],
    categories: list[str],
    settings: BoostingSettings,
) -> FittedRanker:
    train_df = examples.filter(in_training())
    val_df = examples.filter(~in_training()).withColumn("weight", F.lit(1.0))
    numeric_features = [feature for feature in features if feature != "category"]
    borders = compute_bin_edges(
        train_df, numeric_features, max(settings.bins, len(categories) + 1)
    )
    columns = [
        feature if feature in borders else "category_code" for feature in features
    ]
    num_bins = {
        name: len(borders[name]) + 1 if name in borders else len(categories)
        for name in columns
    }

    losses: list[float] = []
    with BinnedExamples(train_df, num_bins, borders) as train_set, BinnedExamples(
        val_df, num_bins, borders
    ) as val_set:
        while (
            not (stop_round := early_stopping_round(losses, settings))
            and len(losses) < settings.max_trees
        ):
            num_trees = min(_TREES_AT_ONCE, settings.max_trees - len(losses))
            new_trees = train_set.grow(
                num_trees,
                settings.depth,
                settings.min_leaf_rows,
                settings.learning_rate,
            )
            train_set.add(new_trees)
            losses += val_set.add(new_trees, measure=True)
            logger.info("%d trees: validation loss %.5f", len(losses), losses[-1])

    best_trees = train_set.trees[: _best_tree_count(losses[:stop_round])]
    gains = dict.fromkeys(features, 0.0)
    for split in (split for tree in best_trees for split in tree.splits.values()):
        gains[features[split.feature]] += split.gain
    trees = [
        _serialize_tree(tree, features, borders, categories) for tree in best_trees
    ]
    return FittedRanker(TreeRanker(trees), categories, gains, losses[:stop_round])


def _serialize_tree(
    tree: BinnedTree, features: Sequence[str], borders: Mapping, categories: list[str]
) -> list[dict]:
    """Convert a binned tree to tree table nodes. Nulls go to the child with more training rows."""
    node_ids = [
        1,
        *(2 * parent + side for parent in sorted(tree.splits) for side in (0, 1)),
    ]

    def node_to_dict(node_id: int) -> dict:
        if (split := tree.splits.get(node_id)) is None:
            return {"feature": None, "leaf": float(tree.values[node_id])}
        if (feature := features[split.feature]) == "category":
            rule = {"categories": list(compress(categories, split.left))}
        else:
            rule = {"threshold": float(borders[feature][split.left])}
        left = node_ids.index(2 * node_id)
        return {
            "feature": feature,
            **rule,
            "null_left": split.mostly_left,
            "left_node": left,
            "right_node": left + 1,
        }

    return [node_to_dict(node_id) for node_id in node_ids]


def _best_tree_count(losses: Sequence[float]) -> int:
    return min(range(len(losses)), key=losses.__getitem__) + 1


def _fit_mllib(
    examples: DataFrame,
    features: Sequence[str],
    categories: list[str],
    settings: BoostingSettings,
) -> FittedRanker:
    assembled_df = checkpoint(
        _assemble_features(
            _repartition_deterministically(examples), features, len(categories)
        )
    )
    model, losses = _boost_until_early_stop(assembled_df, len(categories), settings)
    num_trees = _best_tree_count(losses)

    trees = []
    gains = Counter(dict.fromkeys(features, 0.0))
    for nodes, tree_weight in zip(
        _extract_tree_nodes(examples.sparkSession, model),
        model.treeWeights[:num_trees],
        strict=False,
    ):
        # MLlib's margin is half the log-odds.
        trees.append(
            [
                _serialize_node(node, nodes, 2 * tree_weight, features, categories)
                for node in nodes
            ]
        )
        for node in nodes:
            if not _is_leaf(node):
                gains[features[node["split"]["featureIndex"]]] += (
                    node["gain"] * node["impurityStats"][0]
                )
    return FittedRanker(TreeRanker(trees), categories, dict(gains), losses)


def early_stopping_round(
    losses: Sequence[float], settings: BoostingSettings
) -> int | None:
    """Return the 1-based round at which the validation losses trigger early stopping, or None if they have not yet."""
    best_losses = list(accumulate(losses, min))
    for num_trees, (old, new) in enumerate(
        zip(best_losses, best_losses[settings.patience :]), start=settings.patience + 1
    ):
        if not new < old * (1 - settings.min_improvement):
            return num_trees
    return None


def _boost_until_early_stop(
    rows: DataFrame, categories: int, settings: BoostingSettings
) -> tuple[GBTClassificationModel, list[float]]:
    """Return a model with enough trees to find the best round, and its validation log losses up to the stop round."""
    booster = GBTClassifier(
        weightCol="weight",
        stepSize=settings.learning_rate,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=max(settings.bins, categories + 1),
        seed=settings.seed,
    )
    num_trees = min(settings.first_trees, settings.max_trees)
    while True:
        model = booster.setMaxIter(num_trees).fit(rows.filter(~F.col("held_out")))
        # MLlib reports twice the standard log loss.
        losses = [
            loss / 2 for loss in model.evaluateEachIteration(rows.filter("held_out"))
        ]
        if (
            stop_round := early_stopping_round(losses, settings)
        ) or num_trees == settings.max_trees:
            return model, losses[:stop_round]
        num_trees = min(2 * num_trees, settings.max_trees)


def _repartition_deterministically(examples: DataFrame) -> DataFrame:
    """Repartition and sort by row hash, since MLlib samples per partition to find split thresholds.

    Each level of each tree runs a Spark job; the square root balances task count against task duration.
    """
    row_count = examples.count()
    row_hash = F.xxhash64(*examples.columns)
    num_partitions = math.ceil(max(1, math.sqrt(row_count / _ROWS_WORTH_A_TASK)))
    return examples.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)


def _assemble_features(
    examples: DataFrame, features: Sequence[str], categories: int
) -> DataFrame:
    # VectorAssembler only honors metadata on doubles. The extra value keeps a single-category feature unordered too.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": categories + 1}}
    encoded = examples.withColumn(
        "category", F.col("category_code").cast("double")
    ).withMetadata("category", metadata)
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(encoded)
    weight = F.when(in_training(), F.col("weight")).otherwise(1.0)
    return assembled.select(
        "features", "label", weight.alias("weight"), (~in_training()).alias("held_out")
    )


def _extract_tree_nodes(
    spark: SparkSession, model: GBTClassificationModel
) -> list[list[dict]]:
    """Return each tree's nodes, root first. MLlib only exposes them publicly through the saved model."""
    path = new_scratch_path(spark, "boosted-trees")
    model.save(path)
    node_rows = spark.read.parquet(f"{path}/data").toArrow().to_pylist()
    node_rows.sort(key=lambda row: (row["treeID"], row["nodeData"]["id"]))
    return [
        [row["nodeData"] for row in rows]
        for _, rows in groupby(node_rows, key=lambda row: row["treeID"])
    ]


def _is_leaf(node: dict) -> bool:
    return node["leftChild"] < 0


def _serialize_node(
    node: dict,
    tree: list[dict],
    scale: float,
    features: Sequence[str],
    categories: list[str],
) -> dict:
    """Convert an MLlib node to a tree table node. Training data has no nulls, so nulls go to the larger child."""
    if _is_leaf(node):
        return {"feature": None, "leaf": scale * node["prediction"]}
    feature = features[node["split"]["featureIndex"]]
    values = node["split"]["leftCategoriesOrThreshold"]
    left = node["leftChild"]
    right = node["rightChild"]
    if feature == "category":
        rule = {"categories": [categories[int(code)] for code in sorted(values)]}
    else:
        rule = {"threshold": values[0]}
    null_left = tree[left]["rawCount"] > tree[right]["rawCount"]
    return {
        "feature": feature,
        **rule,
        "null_left": null_left,
        "left_node": left,
        "right_node": right,
    }
