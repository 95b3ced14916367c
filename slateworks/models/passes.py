"""Aggregation over cached blocks of examples, which runs hundreds of times in a row during training."""

import gc
from collections.abc import Callable, Iterator
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD


def sum_over_blocks(
    blocks: RDD, measure: Callable[..., np.ndarray | int], in_stages: bool
) -> np.ndarray:
    """Sum ``measure`` over ``blocks``. ``in_stages`` uses a tree reduce to bound driver result size with many tasks."""
    partition_sums = blocks.mapPartitions(partial(_sum_partition, measure=measure))
    return partition_sums.treeReduce(add) if in_stages else partition_sums.reduce(add)


def _sum_partition(
    blocks: Iterator, measure: Callable[..., np.ndarray | int]
) -> Iterator[np.ndarray | int]:
    _freeze_gc()
    yield sum(map(measure, blocks))


def _freeze_gc() -> None:
    """Exclude existing objects from the worker's post-task GC: scanning libraries takes longer than a short task."""
    if len(gc.get_objects()) > gc.get_freeze_count():
        gc.freeze()
