"""Approximate nearest neighbor search over item embeddings, for catalogs too large for brute-force scoring.

Uses an inverted file (IVF) index (Jegou et al., 2011): items are clustered, and each query probes only the clusters
with the highest-scoring centroids. The number of items to scan per query is calibrated by running exact search on a
sample of queries and measuring how many it would take to reach the target recall.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.models.tower_math import as_matrix
from slateworks.operators.relational import repartition_across_cores
from slateworks.operators.vector_search import (
    TOP_ITEMS_SCHEMA,
    ItemIndex,
    Search,
    as_top_items,
    update_top_k,
    merge_search_results,
)
from slateworks.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 256

_QUERIES_PER_CHUNK = 500


class ClusteredIndex:
    """A k-means clustering of an exact index. ``num_clusters`` defaults to about the square root of the item count."""

    def __init__(
        self, exact_index: ItemIndex, num_clusters: int | None = None, seed: int = 0
    ):
        num_clusters = num_clusters or max(2, math.isqrt(exact_index.item_count))
        points = exact_index.vectors.withColumn(
            "features", array_to_vector("embedding")
        )
        model = KMeans(
            predictionCol="cluster",
            k=num_clusters,
            initMode="random",
            maxIter=8,
            seed=seed,
        ).fit(points)
        items = materialize(model.transform(points).drop("features"), "clustered-items")
        sizes = dict(items.groupBy("cluster").count().collect())
        self.index = ItemIndex(items, exact_index.block_bytes)
        self.centres = np.array(model.clusterCenters())
        self.sizes = np.array(
            [sizes.get(cluster, 0) for cluster in range(len(self.centres))]
        )

    def items_to_search(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        k: int,
        recall: float,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> int:
        """Estimate how many items (at least ``k``) each query must scan to reach the target ``recall`` at ``k``."""
        sample = queries.orderBy(F.xxhash64(*keys), *keys).limit(sample_size)
        ground_truth = self.index.with_top_items(sample, keys, k).select(
            *keys, "embedding", F.inline("top_items")
        )
        targets = (
            ground_truth.join(
                self.index.vectors.select("item_id", "cluster"), "item_id"
            )
            .groupBy(*keys, "embedding")
            .agg(F.collect_list("cluster").alias("clusters"))
            .toArrow()
        )
        if targets.num_rows == 0:
            return k
        offsets = _items_before_cluster(
            as_matrix(targets["embedding"]), self.centres, self.sizes
        )
        required_items = (
            np.take_along_axis(
                offsets, as_matrix(targets["clusters"]).astype(int), axis=1
            )
            + 1
        )
        return max(k, int(np.quantile(required_items, recall, method="higher")))


class ProbingIndex(ItemIndex):
    """An index that probes each query's top-scoring clusters until at least ``effort`` items are covered.

    Blocks hold contiguous ranges of clusters, so each query is routed only to the few blocks it needs.
    """

    def __init__(self, clustered: ClusteredIndex, effort: int):
        super().__init__(clustered.index.vectors, clustered.index.block_bytes)
        self._favoured = partial(
            _select_probe_clusters,
            centres=clustered.centres,
            sizes=clustered.sizes,
            effort=effort,
        )
        self._sizes = clustered.sizes
        self._starts = np.cumsum(clustered.sizes) - clustered.sizes
        self._block_items = math.ceil(self.item_count / self.blocks)

    def _best(self, k: int) -> Search:
        return partial(_search_clusters, k=k, favoured_by=self._favoured)

    @cached_property
    def _blocked_items(self) -> DataFrame:
        start, size = (
            F.lit(values.tolist())[F.col("cluster")]
            for values in (self._starts, self._sizes)
        )
        block = F.floor(
            (start + F.pmod(F.xxhash64("item_id"), size)) / self._block_items
        )
        return self.vectors.withColumn("block", block.cast("int"))

    def _lists_from_blocks(
        self, queries: DataFrame, keys: Sequence[str], k: int
    ) -> DataFrame:
        routed = queries.withColumn("blocks", self._blocks_of_query())
        return merge_search_results(
            self._search_blocks(
                routed, keys, self._best(k), ["embedding"], TOP_ITEMS_SCHEMA
            ),
            keys,
            k,
        )

    def _blocks_of_query(self) -> Column:
        select_clusters = self._favoured
        block_ranges = (
            np.column_stack([self._starts, self._starts + self._sizes - 1])
            // self._block_items
        )

        @F.arrow_udf("array<int>")
        def blocks(embeddings: pa.Array) -> pa.Array:
            query_ranges = (
                block_ranges[mask].tolist()
                for mask in select_clusters(as_matrix(embeddings))
            )
            block_ids = [
                list({block for lo, hi in ranges for block in range(lo, hi + 1)})
                for ranges in query_ranges
            ]
            return pa.array(block_ids, pa.list_(pa.int32()))

        return blocks("embedding")


def approximate_top_items(
    queries: DataFrame,
    keys: Sequence[str],
    index: ItemIndex,
    k: int,
    recall: float = TARGET_RECALL,
    num_clusters: int | None = None,
    calibration_queries: int = CALIBRATION_QUERIES,
) -> DataFrame:
    """Approximate :meth:`ItemIndex.top_items`, returning about ``recall`` of the true top items with exact scores.

    ``num_clusters`` defaults to the square root of the item count. The number of items to scan is calibrated on a
    hash-based sample of ``calibration_queries`` queries; a larger sample matches the target recall more closely.
    """
    if index.item_count <= k:
        return index.top_items(queries, keys, k)
    materialized_queries, clustered = run_concurrently(
        queries.sparkSession,
        partial(materialize, queries.select(*keys, "embedding"), "queries"),
        partial(ClusteredIndex, index, num_clusters),
    )
    effort = clustered.items_to_search(
        materialized_queries, keys, k, recall, calibration_queries
    )
    logger.info(
        "searching at least %d of %d items per query for a recall of %.2f",
        effort,
        index.item_count,
        recall,
    )
    return ProbingIndex(clustered, effort).top_items(
        repartition_across_cores(materialized_queries, *keys), keys, k
    )


def _items_before_cluster(
    queries: np.ndarray, centres: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """For each query and cluster, count the items in all clusters earlier in the query's probe order."""
    probe_order = np.argsort(-(queries @ centres.T), axis=1)
    offsets = np.empty_like(probe_order)
    np.put_along_axis(
        offsets,
        probe_order,
        np.cumsum(sizes[probe_order], axis=1) - sizes[probe_order],
        axis=1,
    )
    return offsets


def _select_probe_clusters(
    queries: np.ndarray, centres: np.ndarray, sizes: np.ndarray, effort: int
) -> np.ndarray:
    chunks = np.array_split(queries, math.ceil(len(queries) / _QUERIES_PER_CHUNK))
    return np.vstack(
        [_items_before_cluster(chunk, centres, sizes) < effort for chunk in chunks]
    )


def _search_clusters(
    queries: pa.Table, items: pa.Table, k: int, favoured_by: Callable
) -> pa.Array:
    """Score each cluster against the queries that probe it and merge the results into each query's top ``k``."""
    embeddings = as_matrix(queries["embedding"])
    vectors = as_matrix(items["embedding"])
    clusters = items["cluster"].to_numpy()
    probe_mask = favoured_by(embeddings)

    indices = np.full((len(embeddings), k), -1)
    scores = np.full((len(embeddings), k), -np.inf)
    for cluster in np.unique(clusters):
        mask = probe_mask[:, cluster]
        members = np.flatnonzero(clusters == cluster)
        indices[mask], scores[mask] = update_top_k(
            indices[mask], scores[mask], embeddings[mask], vectors, members
        )
    return as_top_items(items, indices, scores)
