"""Histogram-based gradient-boosted trees for large tables.

Examples with identical bins are indistinguishable to a tree, so they are pre-aggregated into one *cell*. Cells are
cached in columnar blocks along with their current scores. Each tree level runs as one Spark job that aggregates the
cells by node, feature and bin; tasks return only those sums. Values are quantized so that the sums are exact, which
makes the trees independent of partitioning.

Boosting follows ``GBTClassifier``: the first tree fits the labels, and later trees fit the gradient of the log loss.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from slateworks.models.passes import sum_over_blocks
from slateworks.workspace import checkpoint, get_task_slots

# Approximate size of the hash-based sample used to compute bin edges. The trees are trained on all rows.
BIN_EDGE_SAMPLE_ROWS = 100_000

_BLOCK_ROWS = 240_000
_ROWS_WORTH_A_TASK = 200_000
_FEW_TASKS = 64
# Features are bundled into one pass over the cells up to this joint histogram size, which fits in the CPU cache.
_MAX_JOINT_BINS = 4_096
# A cell's three 64-bit sums, packed into a single value.
_PACKED_STATS_DTYPE = np.dtype("V24")
# Recompute the scores from the checkpoint after this many trees to truncate the cached RDD's lineage.
_TREES_PER_LINEAGE = 100


class Split(NamedTuple):
    """A node split. ``left`` selects the left child's rows, as an inclusive bin threshold or a category mask."""

    feature: int
    left: int | np.ndarray
    gain: float
    mostly_left: bool


class BinnedTree(NamedTuple):
    """A tree's splits and per-node leaf values in log-odds. The root is 1, and node n has children 2n and 2n + 1."""

    splits: dict[int, Split]
    values: np.ndarray


class _Block(NamedTuple):
    """A columnar block of cells. ``kinds`` indexes into the distinct ``tallies`` (row count, weight, click weight)."""

    bins: np.ndarray
    kinds: np.ndarray
    tallies: np.ndarray
    log_odds: np.ndarray
    losses: np.ndarray | None = None


def compute_bin_edges(
    train_df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, np.ndarray]:
    """Compute the edges that split each of ``columns`` into at most ``bins`` bins of roughly equal ``weight``."""
    modulus = max(1, train_df.count() // BIN_EDGE_SAMPLE_ROWS)
    sample_df = train_df.filter(
        F.pmod(F.xxhash64(*sorted(train_df.columns)), modulus) == 0
    )
    counts = sample_df.groupBy(*columns, "weight").count().toArrow()
    counts = counts.sort_by([(name, "ascending") for name in counts.column_names])
    weights = counts["weight"].to_numpy() * counts["count"].to_numpy()
    return {
        name: _weighted_bin_edges(
            counts[name].to_numpy().astype(np.float64), weights, bins
        )
        for name in columns
    }


def _weighted_bin_edges(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    edge_indices = []
    for index, cum_weight in enumerate((cum_weights[:-1] + cum_weights[1:]) / 2):
        if cum_weight > (len(edge_indices) + 1) * cum_weights[-1] / bins:
            edge_indices.append(index)
    return midpoints[edge_indices]


class BinnedExamples:
    """Binned rows with ``label`` and ``weight``, cached with their current scores until the ``with`` block exits.

    ``widths`` maps each input column to its number of bins. Columns missing from ``borders`` hold category codes.
    """

    def __init__(
        self,
        rows: DataFrame,
        widths: Mapping[str, int],
        borders: Mapping[str, np.ndarray],
    ):
        self.widths = list(widths.values())
        self.unordered = [name not in borders for name in widths]
        self.count, max_weight = rows.agg(F.count("*"), F.max("weight")).first()
        if self.count == 0:
            raise ValueError("Boosting needs both training and validation rows.")
        # Multiples of this unit sum exactly in double precision, since no row's target exceeds 4 in magnitude.
        self.unit = 2.0 ** (math.frexp(4 * self.count * max_weight)[1] - 52)
        bin_type = np.min_scalar_type(max(self.widths))
        bin_rows = partial(
            _bin_batches,
            borders={name: borders.get(name) for name in widths},
            bin_type=bin_type,
        )
        quantized_weight = (
            F.rint(F.col("weight") / self.unit).cast("long").alias("weight")
        )
        inputs = rows.select(*widths, F.col("label").cast("int"), quantized_weight)
        agg_exprs = (
            F.count("*"),
            F.sum("weight"),
            F.sum(F.col("weight") * F.col("label")),
        )
        cells = (
            inputs.mapInArrow(bin_rows, "bins binary, label int, weight long")
            .groupBy("bins")
            .agg(*agg_exprs)
        )
        self.tasks = max(
            1,
            min(
                get_task_slots(rows.sparkSession),
                math.ceil(self.count / _ROWS_WORTH_A_TASK),
            ),
        )
        blocks_df = checkpoint(
            cells.repartition(self.tasks).mapInArrow(
                _pack_blocks, "bins binary, tallies binary"
            )
        )
        self.unscored = self.blocks = blocks_df.rdd.map(
            partial(_unpack_block, bin_type=bin_type)
        )
        self.trees: list[BinnedTree] = []
        self._root_tallies: np.ndarray | None = None

    def __enter__(self) -> "BinnedExamples":
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()

    def grow(
        self, count: int, depth: int, min_leaf_rows: int, learning_rate: float
    ) -> list[BinnedTree]:
        """Train and return the next ``count`` trees, continuing from the trees already added."""
        new_trees: list[BinnedTree] = []
        for _ in range(count):
            # Scale by 2 because the targets are in half log-odds.
            new_trees.append(
                self._next_tree(
                    new_trees,
                    depth,
                    min_leaf_rows,
                    2 * learning_rate if self.trees or new_trees else 2,
                )
            )
        return new_trees

    def add(self, trees: Sequence[BinnedTree], measure: bool = False) -> list[float]:
        """Add ``trees`` to the cached scores. If ``measure`` is set, return the log loss per row after each tree."""
        prev_blocks, prev_num_trees, self.trees = (
            self.blocks,
            len(self.trees),
            [*self.trees, *trees],
        )
        truncate_lineage = (
            prev_num_trees // _TREES_PER_LINEAGE < len(self.trees) // _TREES_PER_LINEAGE
        )
        base_blocks, pending = (
            (self.unscored, self.trees) if truncate_lineage else (prev_blocks, trees)
        )
        self.blocks = base_blocks.map(
            partial(
                _score_block,
                trees=pending,
                measured=len(trees) if measure else 0,
                unit=self.unit,
            )
        )
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        losses = self._total(attrgetter("losses"))
        prev_blocks.unpersist()
        return (losses / self.count).tolist()

    def _total(self, measure: Callable[[_Block], np.ndarray]) -> np.ndarray:
        return sum_over_blocks(self.blocks, measure, in_stages=self.tasks > _FEW_TASKS)

    def _root_sums(self, histogram_fn: Callable[..., np.ndarray]) -> np.ndarray:
        """Compute the root histograms. Row counts and weights are the same for every tree, so they are cached."""
        histograms = self._total(
            partial(histogram_fn, with_tallies=self._root_tallies is None)
        )
        if self._root_tallies is None:
            self._root_tallies = histograms[:, :-1]
        return np.concatenate([self._root_tallies, histograms[:, -1:]], axis=1)

    def _next_tree(
        self, pending: list[BinnedTree], depth: int, min_leaf_rows: int, scale: float
    ) -> BinnedTree:
        """Grow one tree level by level, using histogram subtraction.

        Only the smaller child of each split is aggregated. Subtracting it from the parent gives its sibling.
        """
        tree, hist_by_node, nodes = BinnedTree({}, np.zeros(2 ** (depth + 1))), {}, [1]
        kwargs = {
            "pending": pending,
            "first": not (self.trees or pending),
            "widths": self.widths,
            "unit": self.unit,
        }
        while nodes:
            histogram_fn = partial(
                _build_histograms, splits=tree.splits, nodes=nodes, **kwargs
            )
            histograms = (
                self._total(histogram_fn)
                if tree.splits
                else self._root_sums(histogram_fn)
            )
            smaller = dict(zip(nodes, histograms, strict=True))
            hist_by_node = smaller | {
                node ^ 1: hist_by_node[node // 2] - hist
                for node, hist in smaller.items()
                if node > 1
            }
            nodes = []
            for node, hist in hist_by_node.items():
                feature_hists = np.split(hist, np.cumsum(self.widths)[:-1], axis=1)
                _, weight, target = feature_hists[0].sum(axis=1)
                tree.values[node] = scale * target / weight
                if node < 2 ** depth and (
                    best := _find_best_split(
                        feature_hists, self.unordered, min_leaf_rows
                    )
                ):
                    tree.splits[node], means = best
                    tree.values[[2 * node, 2 * node + 1]] = scale * means
                    if 2 * node < 2**depth:
                        nodes.append(2 * node + tree.splits[node].mostly_left)
        return tree


def _find_best_split(
    histograms: Sequence[np.ndarray], is_categorical: Sequence[bool], min_leaf_rows: int
) -> tuple[Split, np.ndarray] | None:
    """Return the split that most reduces squared error and each child's mean target, or None if no split reduces it.

    Categories are sorted by mean target. Categories with no rows in the node sort last and go to the right child.
    """
    best, best_gain = None, 0.0
    for feature, hist in enumerate(histograms):
        order = np.arange(hist.shape[1])
        if is_categorical[feature]:
            means = np.divide(
                hist[2], hist[1], out=np.full(len(order), np.inf), where=hist[1] > 0
            )
            order = np.argsort(means, kind="stable")
        left_sums = hist[:, order].cumsum(axis=1)
        counts, weights, targets = np.stack(
            [left_sums, left_sums[:, -1:] - left_sums], axis=1
        )
        is_valid = ((counts >= min_leaf_rows) & (weights > 0)).all(axis=0)
        means = np.divide(targets, weights, out=np.zeros_like(targets), where=is_valid)
        gains = (means[0] - means[1]) ** 2 * weights.prod(axis=0) / left_sums[1, -1]
        if gains[index := int(gains.argmax())] > best_gain:
            condition = np.argsort(order) <= index if is_categorical[feature] else index
            best_gain = float(gains[index])
            best = (
                Split(
                    feature,
                    condition,
                    best_gain,
                    bool(counts[0, index] > counts[1, index]),
                ),
                means[:, index],
            )
    return best


def _bin_batches(
    batches: Iterator[pa.RecordBatch],
    borders: Mapping[str, np.ndarray | None],
    bin_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Bin each example's features and pack the bin indices into a single binary grouping key, ``bins``."""
    for batch in batches:
        bins = np.empty((len(batch), len(borders)), bin_type)
        for index, (name, edges) in enumerate(borders.items()):
            if np.isnan(
                values := batch[name].to_numpy(zero_copy_only=False).astype(np.float64)
            ).any():
                raise ValueError(f"The feature {name} is missing in some examples.")
            bins[:, index] = values if edges is None else np.searchsorted(edges, values)
        keys = pa.Array.from_buffers(
            pa.binary(len(borders) * bins.itemsize),
            len(batch),
            [None, pa.py_buffer(bins)],
        )
        yield pa.record_batch(
            {
                "bins": keys.cast(pa.binary()),
                "label": batch["label"],
                "weight": batch["weight"],
            }
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block of cells into a single row."""
    for cells in _coalesce_batches(batches):
        stats = np.column_stack([column.to_numpy() for column in cells.columns[1:]])
        yield pa.record_batch(
            {"bins": [b"".join(cells["bins"].to_numpy())], "tallies": [stats.tobytes()]}
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _unpack_block(row: Row, bin_type: np.dtype) -> _Block:
    distinct, codes = np.unique(
        np.frombuffer(row.tallies, _PACKED_STATS_DTYPE), return_inverse=True
    )
    stats = np.ascontiguousarray(
        distinct.view(np.int64).reshape(len(distinct), -1).T, np.float64
    )
    bins = np.ascontiguousarray(
        np.frombuffer(row.bins, bin_type).reshape(len(codes), -1).T
    )
    return _Block(
        bins,
        codes.astype(np.min_scalar_type(len(distinct))),
        stats,
        np.zeros(len(codes)),
    )


def _route_to_nodes(
    bins: np.ndarray, splits: Mapping[int, Split], node: int = 1
) -> np.ndarray:
    """Return the leaf each row reaches from ``node``. Vectorized comparisons are faster than per-row traversal."""
    if node not in splits:
        return np.full(bins.shape[1], node, np.min_scalar_type(node))
    column = bins[splits[node].feature]
    condition = splits[node].left
    goes_left = condition.take(column) if np.ndim(condition) else column <= condition
    left_leaves = _route_to_nodes(bins, splits, 2 * node)
    right_leaves = _route_to_nodes(bins, splits, 2 * node + 1)
    return right_leaves ^ (goes_left.view(np.uint8) * (left_leaves ^ right_leaves))


def _score_block(
    block: _Block, trees: Sequence[BinnedTree], measured: int, unit: float
) -> _Block:
    """Return the block with ``trees`` applied and its total ``losses`` after each of the last ``measured`` trees."""
    log_odds, (weights, click_weights), losses = (
        block.log_odds.copy(),
        block.tallies[1:].take(block.kinds, axis=1),
        [],
    )
    for index, tree in enumerate(trees, start=measured - len(trees)):
        log_odds += tree.values.take(_route_to_nodes(block.bins, tree.splits))
        if index >= 0:
            losses.append(
                np.rint(
                    weights * np.logaddexp(0.0, log_odds) - click_weights * log_odds
                ).sum()
                * unit
            )
    return block._replace(log_odds=log_odds, losses=np.array(losses))


def _build_histograms(
    block: _Block,
    splits: Mapping[int, Split],
    nodes: Sequence[int],
    pending: Sequence[BinnedTree],
    first: bool,
    widths: Sequence[int],
    unit: float,
    with_tallies: bool = True,
) -> np.ndarray:
    """Build histograms of row count, weight and weighted target for each of ``nodes``, concatenated across features.

    ``pending`` holds trained trees that are not yet included in the block's scores. Row counts and weights are
    returned only if ``with_tallies`` is set.
    """
    bins, codes, log_odds, slots = block.bins, block.kinds, block.log_odds, np.int32(0)
    if splits:
        slot_by_node = np.full(2 * max(splits) + 2, -1, np.int32)
        slot_by_node[nodes] = np.arange(len(nodes))
        slots = slot_by_node.take(_route_to_nodes(bins, splits))
        active_cells = np.flatnonzero(slots >= 0)
        bins, codes, log_odds, slots = (
            column.take(active_cells, axis=-1)
            for column in (bins, codes, log_odds, slots)
        )
    for tree in pending:
        log_odds = log_odds + tree.values.take(_route_to_nodes(bins, tree.splits))
    counts, weights, click_weights = block.tallies.take(codes, axis=1)
    targets = (
        2 * click_weights - weights
        if first
        else np.rint(4 * (click_weights - weights / (1 + np.exp(-log_odds))))
    )
    if not with_tallies:
        return _bin_sums(bins, widths, slots, len(nodes), [targets]) * unit
    return _bin_sums(bins, widths, slots, len(nodes), [counts, weights, targets]) * [
        [1],
        [unit],
        [unit],
    ]


def _bundle_features(
    widths: Sequence[int], max_joint_bins: int
) -> list[dict[int, int]]:
    """Group features into ``{feature: width}`` bundles using first-fit decreasing.

    A bundle with more than one feature has at most ``max_joint_bins`` bin combinations.
    """
    bundles: list[dict[int, int]] = []
    for feature, width in sorted(enumerate(widths), key=itemgetter(1), reverse=True):
        if candidates := [
            bundle
            for bundle in bundles
            if math.prod(bundle.values()) * width <= max_joint_bins
        ]:
            candidates[0][feature] = width
        else:
            bundles.append({feature: width})
    return bundles


def _bin_sums(
    bins: np.ndarray,
    widths: Sequence[int],
    slots: np.ndarray,
    num_slots: int,
    stats: Sequence[np.ndarray],
) -> np.ndarray:
    """Sum cells by slot, statistic and bin. Each feature's histogram is a marginal of its bundle's joint histogram."""
    feature_hists = {}
    for bundle in _bundle_features(
        widths, min(_MAX_JOINT_BINS, 2 * bins.shape[1] // num_slots)
    ):
        flat_indices, outer_size, joint_size = slots, 1, math.prod(bundle.values())
        for feature, width in bundle.items():
            flat_indices = flat_indices * width + bins[feature]
        flat_indices = flat_indices.astype(np.intp)
        joint = np.stack(
            [np.bincount(flat_indices, stat, num_slots * joint_size) for stat in stats]
        )
        for feature, width in bundle.items():
            feature_hists[feature] = np.einsum(
                "asxby->sab",
                joint.reshape(len(stats), num_slots, outer_size, width, -1),
            )
            outer_size *= width
    return np.concatenate(
        [feature_hists[feature] for feature in range(len(widths))], axis=2
    )
