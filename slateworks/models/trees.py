"""Storage and inference for the click ranker, a tree ensemble persisted as a table.

Rows are scored in Arrow batches without tree traversal (QuickScorer; Lucchese et al., 2015). Each feature value maps
to a bitmask of reachable leaves, and ANDing the masks of all features leaves one leaf per tree. Spark takes longer to
plan and compile the equivalent SQL expression than this takes to run.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.schemas import RANKER_TREES_SCHEMA
from slateworks.sources.tables import create_small_df

MAX_TREES = 5_000

_CATEGORY = "category"
_TREES_PER_GROUP = 64
_WORD_BITS = 32
_ROWS_PER_CHUNK = 1_024

Tree = Sequence[Mapping]


@dataclass(frozen=True)
class TreeRanker:
    """Boosted trees whose leaf values sum to the log-odds of a click. Each tree is a list of nodes, root first."""

    trees: Sequence[Tree]

    @classmethod
    def read(cls, trees_df: DataFrame) -> "TreeRanker":
        """Load a ranker from a DataFrame with ``tree_id`` and ``nodes`` columns."""
        trees = (
            trees_df.orderBy("tree_id")
            .limit(MAX_TREES + 1)
            .toArrow()["nodes"]
            .to_pylist()
        )
        if len(trees) > MAX_TREES:
            raise ValueError(f"A ranker may have at most {MAX_TREES} trees.")
        return cls(trees)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the ranker to a DataFrame that :meth:`read` can load."""
        rows = [
            {"tree_id": tree_id, "nodes": nodes}
            for tree_id, nodes in enumerate(self.trees)
        ]
        return create_small_df(spark, rows, RANKER_TREES_SCHEMA)

    def probability(self) -> Column:
        """Return an expression that predicts click probability from the ranker's feature columns."""
        groups = [_LeafMasks(trees) for trees in batched(self.trees, _TREES_PER_GROUP)]
        features = sorted({_CATEGORY}.union(*[group.masks for group in groups]))

        @F.arrow_udf("double")
        def click_log_odds(*columns: pa.Array) -> pa.Array:
            batch = pa.record_batch(list(columns), features)
            return pa.array(
                sum((group.leaf_sums(batch) for group in groups), np.zeros(len(batch)))
            )

        return 1.0 / (1.0 + F.exp(-click_log_odds(*features)))


class _LeafMasks:
    """Bitmask lookup tables for a group of trees.

    A *bin* is a set of feature values that take the same branch at every node. Each feature has one bin per split
    threshold or category, one for all other values, and one for null.
    """

    def __init__(self, trees: Sequence[Tree]):
        splits: dict[str, set] = {}
        for node in (
            node for tree in trees for node in tree if node["feature"] is not None
        ):
            values = (
                node["categories"]
                if node["feature"] == _CATEGORY
                else [node["threshold"]]
            )
            splits.setdefault(node["feature"], set()).update(values)
        self.tested = {feature: sorted(values) for feature, values in splits.items()}

        # Each word covers a single tree, so at most one bit stays set. An all-zero word selects the trailing 0.
        words = [
            word for tree in trees for word in batched(self._paths(tree), _WORD_BITS)
        ]
        self.leaves = np.zeros((len(words), _WORD_BITS + 1))
        self.all_leaves = np.array([2 ** len(word) - 1 for word in words], np.uint32)
        self.masks = {
            feature: np.tile(self.all_leaves, (len(values) + 2, 1))
            for feature, values in splits.items()
        }
        for word_idx, word in enumerate(words):
            for bit, (leaf, conditions) in enumerate(word):
                self.leaves[word_idx, bit] = leaf
                for feature, allowed_bins in conditions:
                    self.masks[feature][~allowed_bins, word_idx] &= ~np.uint32(2**bit)

    def leaf_sums(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return the sum of the trees' leaf values for each row."""
        bins = {feature: self._bins(feature, rows[feature]) for feature in self.masks}
        leaf_offsets = np.arange(0, self.leaves.size, _WORD_BITS + 1)
        sums = np.empty(len(rows))
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            reachable = self.all_leaves
            for feature, masks in self.masks.items():
                reachable = reachable & masks.take(bins[feature][chunk], axis=0)
            sums[chunk] = self.leaves.take(
                leaf_offsets + np.bitwise_count(reachable - 1)
            ).sum(axis=-1)
        return sums

    def _bins(self, feature: str, values: pa.Array) -> np.ndarray:
        splits = self.tested[feature]
        if feature == _CATEGORY:
            bins = (
                pc.index_in(values, pa.array(splits, values.type))
                .fill_null(len(splits))
                .to_numpy()
            )
        else:
            bins = np.searchsorted(splits, values.to_numpy(zero_copy_only=False))
        return (
            np.where(values.is_null(), len(splits) + 1, bins)
            if values.null_count
            else bins
        )

    def _paths(self, tree: Tree) -> list[tuple[float, list]]:
        """Return each leaf's value with the ``(feature, allowed_bins)`` conditions on its root-to-leaf path."""
        paths, stack = [], [(tree[0], [])]
        while stack:
            node, conditions = stack.pop()
            if (feature := node["feature"]) is None:
                paths.append((node["leaf"], conditions))
                continue
            if feature == _CATEGORY:
                goes_left = [
                    category in node["categories"] for category in self.tested[feature]
                ]
            else:
                goes_left = [
                    threshold <= node["threshold"] for threshold in self.tested[feature]
                ]
            left_bins = np.array([*goes_left, False, bool(node["null_left"])])
            stack.append((tree[node["left_node"]], [*conditions, (feature, left_bins)]))
            stack.append(
                (tree[node["right_node"]], [*conditions, (feature, ~left_bins)])
            )
        return paths
