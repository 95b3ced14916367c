"""Exact maximum inner product search over item embeddings, ordered by descending score, then by ``item_id``.

Scores are computed as matrix products inside tasks, and each task emits only per-query results, so query-item pairs
are never materialized as rows. A catalog whose measured size is small is broadcast. A larger one is partitioned into
blocks, which are cogrouped with groups of queries, and the per-block results are merged.

A dot product is bounded by the product of the two norms (Teflioudi et al., 2015). Items are therefore scanned in
descending norm order, across and within blocks, and a query stops once no remaining item can enter its top k.
This pruning does not change the results.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slateworks.functions.events import sum_or_zero
from slateworks.functions.scores import dot_product
from slateworks.models.tower_math import as_matrix
from slateworks.operators.ordering import (
    GLOBAL_GROUP_KEY,
    as_global_group,
    with_row_number,
)
from slateworks.operators.relational import (
    join_salted,
    repartition_across_cores,
    top_per_group,
    union_all,
)
from slateworks.workspace import materialize

# Per-task limits on catalog size (broadcast or a single block) and on the number of queries.
BLOCK_BYTES = 64 * 2**20
QUERIES_PER_GROUP = 20_000

TOP_ITEMS_SCHEMA = "array<struct<item_id string, tower_score double>>"

_FIRST_ITEMS = 4_096
_BLOCK_GROWTH = 4
# Widens score upper bounds to allow for floating-point rounding.
_TOLERANCE_FACTOR = 1 + 1e-9
_SCORES_PER_PRODUCT = 200_000
_MIN_QUERIES_PER_PRODUCT = 16
# A result list is much larger than its query, so query batches are searched and returned in chunks of this size.
_QUERIES_PER_CHUNK = 500

# Takes a table of queries and a table of items sorted by id, and returns one result per query.
Search = Callable[[pa.Table, pa.Table], pa.Array]


def top_k(
    queries: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of each query's top ``k`` ``items``, breaking ties by lower index."""
    k = min(k, len(items))
    indices = np.empty((len(queries), k), np.int64)
    scores = np.empty((len(queries), k))
    for rows, approx_scores, error_bound in _chunked_dot_products(queries, items):
        kth_best = np.partition(approx_scores, -k, axis=1)[:, [-k]]
        num_candidates = int(
            (approx_scores >= kth_best - error_bound).sum(axis=1).max()
        )
        candidates = np.sort(
            np.argpartition(approx_scores, -num_candidates, axis=1)[
                :, -num_candidates:
            ],
            axis=1,
        )
        exact_scores = np.einsum("qd,qid->qi", queries[rows], items[candidates])
        order = np.argsort(-exact_scores, axis=1, kind="stable")[:, :k]
        indices[rows], scores[rows] = np.take_along_axis(
            candidates, order, 1
        ), np.take_along_axis(exact_scores, order, 1)
    return indices, scores


def update_top_k(
    indices: np.ndarray,
    scores: np.ndarray,
    queries: np.ndarray,
    items: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``items[candidates]`` into existing :func:`top_k` results. ``candidates`` must be sorted ascending."""
    k = indices.shape[1]
    new_indices, new_scores = top_k(queries, items[candidates], k)
    all_indices = np.hstack([indices, candidates[new_indices]])
    all_scores = np.hstack([scores, new_scores])
    order = np.lexsort((all_indices, -all_scores))[:, :k]
    return np.take_along_axis(all_indices, order, 1), np.take_along_axis(
        all_scores, order, 1
    )


def pruned_top_k(
    queries: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`top_k`, skipping items whose norm is too small to enter a query's top ``k``."""
    item_norms = np.linalg.norm(items, axis=1)
    query_norm_bounds = np.linalg.norm(queries, axis=1) * _TOLERANCE_FACTOR
    norm_order = np.argsort(-item_norms)
    offset = max(k, _FIRST_ITEMS)
    candidates = np.sort(norm_order[:offset])
    indices, scores = top_k(queries, items[candidates], k)
    indices = candidates[indices]
    while (
        offset < len(items)
        and (
            active := query_norm_bounds * item_norms[norm_order[offset]]
            >= scores[:, -1]
        ).any()
    ):
        candidates = np.sort(norm_order[offset : 2 * offset])
        offset = 2 * offset
        indices[active], scores[active] = update_top_k(
            indices[active], scores[active], queries[active], items, candidates
        )
    return indices, scores


def as_top_items(items: pa.Table, indices: np.ndarray, scores: np.ndarray) -> pa.Array:
    """Convert :func:`top_k` results to a :data:`TOP_ITEMS_SCHEMA` column, dropping negative (padding) indices."""
    is_valid = indices >= 0
    item_ids = items["item_id"].combine_chunks().take(indices[is_valid])
    entries = pa.StructArray.from_arrays(
        [item_ids, scores[is_valid]], ["item_id", "tower_score"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, is_valid.sum(axis=1).cumsum()), entries
    )


def _search_top_items(queries: pa.Table, items: pa.Table, k: int) -> pa.Array:
    return as_top_items(
        items,
        *pruned_top_k(
            as_matrix(queries["embedding"]), as_matrix(items["embedding"]), k
        ),
    )


def _count_items_ahead(queries: pa.Table, items: pa.Table) -> pa.Array:
    """Count the items that rank ahead of each query's target ``item_id``."""
    query_vectors = as_matrix(queries["embedding"])
    item_vectors = as_matrix(items["embedding"])
    target_scores = np.einsum(
        "qd,qd->q", query_vectors, as_matrix(queries["item_embedding"])
    )
    target_indices = np.searchsorted(
        items["item_id"].to_numpy(), queries["item_id"].to_numpy()
    )
    ahead_counts = np.empty(len(query_vectors), np.int64)
    for rows, approx_scores, error_bound in _chunked_dot_products(
        query_vectors, item_vectors
    ):
        margins = approx_scores - target_scores[rows, None]
        query_idx, item_idx = np.nonzero(np.abs(margins) <= error_bound)
        exact = np.einsum(
            "pd,pd->p", query_vectors[rows][query_idx], item_vectors[item_idx]
        )
        target = target_scores[rows][query_idx]
        is_ahead = (exact > target) | (
            (exact == target) & (item_idx < target_indices[rows][query_idx])
        )
        ahead_counts[rows] = (margins > error_bound).sum(axis=1) + np.bincount(
            query_idx[is_ahead], minlength=len(margins)
        )
    return pa.array(ahead_counts)


def _null_safe_search(search: Search, queries: pa.Table, items: pa.Table) -> pa.Array:
    """Return one search result per query, or null if the query has a null in any column."""
    valid_queries = queries.append_column(
        "row", pa.array(np.arange(len(queries)))
    ).drop_null()
    if valid_queries.num_rows == 0:
        return pa.nulls(len(queries))
    result_indices = np.full(len(queries), -1)
    result_indices[valid_queries["row"].to_numpy()] = np.arange(valid_queries.num_rows)
    return search(valid_queries, items).take(
        pa.array(result_indices, mask=result_indices < 0)
    )


def _chunk_queries(queries: pa.Table) -> Iterator[pa.Table]:
    return (
        queries.slice(start, _QUERIES_PER_CHUNK)
        for start in range(0, len(queries), _QUERIES_PER_CHUNK)
    )


def _chunked_dot_products(
    queries: np.ndarray, items: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, scores and rounding error bound for each chunk of queries.

    BLAS may round identical pairs differently. Callers rescore anything within the error bound of a cutoff with
    ``einsum``, which rounds consistently, so ties and their order do not depend on how the work is partitioned.
    """
    max_abs_value = np.abs(items).max()
    chunk_size = max(_MIN_QUERIES_PER_PRODUCT, _SCORES_PER_PRODUCT // len(items))
    for start in range(0, len(queries), chunk_size):
        rows = slice(start, start + chunk_size)
        yield rows, queries[rows] @ items.T, 1e-12 * max_abs_value * np.abs(
            queries[rows]
        ).sum(axis=1, keepdims=True)


def merge_search_results(results: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Merge each query's partial ``answer`` lists (:data:`TOP_ITEMS_SCHEMA`) into its ``k`` best ``top_items``."""
    ranked = top_per_group(
        results.select(*keys, F.inline("answer")),
        keys,
        [F.desc("tower_score"), "item_id"],
        k,
    )
    sorted_items = F.sort_array(
        F.collect_list(
            F.struct("rank", F.struct("item_id", "tower_score").alias("item"))
        )
    )
    return ranked.groupBy(*keys).agg(sorted_items["item"].alias("top_items"))


def _length() -> Column:
    return F.sqrt(dot_product("embedding", "embedding"))


class ItemIndex:
    """Search index over a table of ``item_id`` and ``embedding``. ``keys`` must always uniquely identify a query.

    The index has at least ``min_blocks`` blocks, capped at the item count. Only a single-block index is broadcast.
    """

    def __init__(
        self, vectors: DataFrame, block_bytes: int = BLOCK_BYTES, min_blocks: int = 1
    ):
        self.vectors = vectors
        self.block_bytes = block_bytes
        row_bytes = F.octet_length("item_id") + 8 * F.size("embedding")
        self.item_count, total_bytes = vectors.agg(
            F.count("*"), sum_or_zero(row_bytes)
        ).first()
        self.blocks = min(
            max(math.ceil(total_bytes / block_bytes), min_blocks), self.item_count
        )

    def with_top_items(
        self, queries: DataFrame, keys: Sequence[str], k: int
    ) -> DataFrame:
        """Add ``top_items``, the top ``k`` items for each query's ``embedding``; empty if the embedding is null."""
        if self.blocks <= 1:
            results = queries.withColumn(
                "top_items",
                self._search_broadcast(self._best(k), ["embedding"], TOP_ITEMS_SCHEMA),
            )
        else:
            queries = materialize(queries, "queries")
            top_items = self._lists_from_blocks(
                queries.select(*keys, "embedding").dropna(), keys, k
            )
            results = queries.join(top_items, list(keys), "left")
        return results.withColumn(
            "top_items", F.coalesce("top_items", F.array().cast(TOP_ITEMS_SCHEMA))
        )

    def top_items(self, queries: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
        """Explode :meth:`with_top_items` into rows of ``item_id``, 1-based ``rank`` and ``tower_score``."""
        results = self.with_top_items(queries, keys, k)
        exploded = results.select(
            *keys, F.posexplode_outer("top_items").alias("place", "item")
        ).dropna(subset="place")
        return exploded.select(
            *keys,
            "item.item_id",
            (F.col("place") + 1).alias("rank"),
            "item.tower_score",
        )

    def with_item_rank(self, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``item_rank``, the 0-based rank of each query's target ``item_id``; null if the item has no embedding."""
        target_vectors = self.vectors.select(
            "item_id", F.col("embedding").alias("item_embedding")
        )
        columns = ["embedding", "item_id", "item_embedding"]
        if self.blocks <= 1:
            # Safe to broadcast: the catalog's measured size fits in one block.
            joined = queries.join(F.broadcast(target_vectors), "item_id", "left")
            ranked = joined.withColumn(
                "item_rank",
                self._search_broadcast(_count_items_ahead, columns, "bigint"),
            )
        else:
            joined = join_salted(
                queries.withColumn("_length", _length()),
                target_vectors,
                "item_id",
                keys,
                "left",
            )
            joined = materialize(
                joined.withColumn("_bar", dot_product("embedding", "item_embedding")),
                "queries",
            )
            routed = joined.withColumn(
                "blocks", self._blocks_within_reach(0, self.blocks, F.col("_bar"))
            )
            block_results = self._search_blocks(
                routed, keys, _count_items_ahead, columns, "bigint"
            )
            ranked = joined.join(
                block_results.groupBy(*keys).agg(F.sum("answer").alias("item_rank")),
                list(keys),
                "left",
            )
        return ranked.select(*queries.columns, "item_rank")

    def _best(self, k: int) -> Search:
        return partial(_search_top_items, k=k)

    @cached_property
    def _blocked_items(self) -> DataFrame:
        """The item vectors with a ``block`` id, assigned in descending norm order."""
        with_norms = as_global_group(
            self.vectors.withColumn("shortness", -_length()), "lengths"
        )
        numbered = with_row_number(
            with_norms, [GLOBAL_GROUP_KEY], ["shortness", "item_id"], "place"
        )
        block = F.expr(f"int(place * {self.blocks} DIV {self.item_count})")
        return materialize(
            numbered.select(*self.vectors.columns, block.alias("block")), "item-blocks"
        )

    @cached_property
    def _longest(self) -> list[float]:
        """The maximum embedding norm in each block."""
        max_norms = dict(
            self._blocked_items.groupBy("block").agg(F.max(_length())).collect()
        )
        return [max_norms[block] for block in range(self.blocks)]

    def _blocks_within_reach(self, first: int, stop: int, threshold: Column) -> Column:
        """Return the blocks in ``[first, stop)`` where a query with norm ``_length`` could score at least ``threshold``.

        No blocks are pruned if ``threshold`` is null.
        """
        max_norms = F.from_json(F.lit(json.dumps(self._longest)), "array<double>")
        blocks = F.sequence(F.lit(first), F.lit(stop - 1))
        return F.filter(
            blocks,
            lambda block: threshold.isNull()
            | (F.col("_length") * max_norms[block] * _TOLERANCE_FACTOR >= threshold),
        )

    def _lists_from_blocks(
        self, queries: DataFrame, keys: Sequence[str], k: int
    ) -> DataFrame:
        """Search growing block ranges, limiting each pass to the queries whose top ``k`` could still improve."""
        queries = materialize(queries.withColumn("_length", _length()), "queries")
        active = queries.withColumn("top_items", F.array().cast(TOP_ITEMS_SCHEMA))
        finished = []
        first = 0
        stop = 1
        threshold = F.get("top_items", k - 1)["tower_score"]
        while True:
            routed = active.withColumn(
                "blocks", self._blocks_within_reach(first, stop, threshold)
            )
            block_results = self._search_blocks(
                routed, keys, self._best(k), ["embedding"], TOP_ITEMS_SCHEMA
            )
            top_items = merge_search_results(
                block_results.union(active.select(*keys, "top_items")), keys, k
            )
            if stop == self.blocks:
                return union_all([*finished, top_items])
            searched = materialize(queries.join(top_items, list(keys)), "lists")
            can_improve = (
                F.size(self._blocks_within_reach(stop, stop + 1, threshold)) > 0
            )
            finished.append(searched.filter(~can_improve).select(*keys, "top_items"))
            if (active := searched.filter(can_improve)).isEmpty():
                return union_all(finished)
            first = stop
            stop = min(stop * _BLOCK_GROWTH, self.blocks)

    @cached_property
    def _broadcast(self):
        """The catalog as a broadcast variable. Only used when its measured size fits in one block."""
        return self.vectors.sparkSession.sparkContext.broadcast(
            self.vectors.toArrow().sort_by("item_id")
        )

    def _search_broadcast(
        self, search: Search, columns: Sequence[str], result_type: str
    ) -> Column:
        """Search the whole broadcast catalog, returning null for queries with a null in ``columns``."""
        if self.item_count == 0:
            return F.lit(None).cast(result_type)
        catalog = self._broadcast

        @F.arrow_udf(result_type)
        def search_catalog(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for queries in _chunk_queries(pa.Table.from_struct_array(batch)):
                    yield _null_safe_search(search, queries, catalog.value)

        return search_catalog(F.struct(*columns))

    def _search_blocks(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        search: Search,
        columns: Sequence[str],
        result_type: str,
    ) -> DataFrame:
        """Return an ``answer`` row for each of a query's ``blocks``, dropping queries with a null in ``columns``.

        To avoid skew on hot blocks, each block is replicated once per ``QUERIES_PER_GROUP`` queries routed to it.
        """
        routed = queries.dropna(subset=[*keys, *columns]).select(
            *keys, *columns, "blocks"
        )
        block_queries = materialize(routed, "routes").select(
            *keys, *columns, F.explode("blocks").alias("block")
        )
        group_counts = block_queries.groupBy("block").agg(
            F.ceil(F.count("*") / QUERIES_PER_GROUP).alias("groups")
        )
        group_counts = materialize(group_counts, "demand")
        block_queries = block_queries.join(group_counts, "block").withColumn(
            "group", F.pmod(F.xxhash64(*keys), "groups")
        )
        block_items = self._blocked_items.join(group_counts, "block")
        replicated_items = block_items.withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
        )
        schema = StructType(
            [
                *queries.select(*keys).schema,
                *StructType.fromDDL(f"answer {result_type}"),
            ]
        )

        def search_cogroup(group_queries: pa.Table, group_items: pa.Table) -> pa.Table:
            if group_queries.num_rows == 0 or group_items.num_rows == 0:
                return pa.table({})
            items = group_items.sort_by("item_id")
            results = pa.chunked_array(
                [search(chunk, items) for chunk in _chunk_queries(group_queries)]
            )
            return group_queries.select(keys).append_column("answer", results)

        group_keys = "block", "group"
        left, right = (
            repartition_across_cores(df.drop("groups"), *group_keys).groupBy(
                *group_keys
            )
            for df in (block_queries, replicated_items)
        )
        return left.cogroup(right).applyInArrow(search_cogroup, schema)
