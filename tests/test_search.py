"""Tests for vector search over item embeddings, checked against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slateworks.operators import vector_search
from slateworks.operators.approximate_search import (
    ClusteredIndex,
    ProbingIndex,
    approximate_top_items,
)
from slateworks.operators.vector_search import (
    BLOCK_BYTES,
    ItemIndex,
    pruned_top_k,
    top_k,
)
from slateworks.plans.serving import approx_two_tower_candidates
from slateworks.sources.tables import read_table, create_small_df
from tests.builders import values
from tests.comparison import run_reference_query
from tests.odd_tables import ITEMS

BROADCAST_AND_BLOCKED = pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 9_000])


@pytest.fixture(scope="module")
def vectors(spark, odd_dir):
    return read_table(spark, odd_dir, "item_vectors")


@pytest.fixture(scope="module")
def queries(spark):
    embeddings = [[0.0] * 32, *np.random.default_rng(0).normal(size=(19, 32)).tolist()]
    rows = [
        {"query": n, "item_id": ITEMS[n], "embedding": vector}
        for n, vector in enumerate(embeddings)
    ]
    return create_small_df(
        spark, rows, "query int, item_id string, embedding array<double>"
    )


@pytest.fixture(scope="module")
def orders(queries, vectors):
    """Return brute-force item scores for each query, ordered by descending score, then item ID."""
    items, rankings = values(vectors), {}
    for query, embedding in values(queries, "query", "embedding"):
        scores = {item: math.sumprod(embedding, vector) for item, vector in items}
        rankings[query] = dict(
            sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))
        )
    return rankings


@BROADCAST_AND_BLOCKED
@pytest.mark.parametrize("k", [7, 500])
def test_top_items_match_brute_force_with_ties_broken_by_id(
    queries, vectors, orders, block_bytes, k
):
    results = (
        ItemIndex(vectors, block_bytes).with_top_items(queries, ["query"], k).collect()
    )
    assert len(results) == len(orders)
    for row in results:
        assert [item.item_id for item in row.top_items] == list(orders[row.query])[:k]
        assert [item.tower_score for item in row.top_items] == pytest.approx(
            list(orders[row.query].values())[:k]
        )


@BROADCAST_AND_BLOCKED
def test_item_rank_matches_brute_force_and_is_null_for_missing_vectors(
    queries, vectors, orders, block_bytes
):
    ranks = {
        query: {item: rank for rank, item in enumerate(ranking)}
        for query, ranking in orders.items()
    }
    ranked_df = ItemIndex(vectors, block_bytes).with_item_rank(queries, ["query"])
    assert values(ranked_df, "query", "item_rank") == [
        (query, ranks[query].get(ITEMS[query])) for query in orders
    ]


@pytest.fixture(scope="module")
def long_tail():
    """Return item vectors with long-tailed norms (duplicated to force ties), query vectors and exact rankings."""
    rng = np.random.default_rng(1)
    items = np.tile(rng.normal(size=(400, 4)) * rng.lognormal(0, 1.5, (400, 1)), (2, 1))
    query_vectors = np.vstack([np.zeros(4), rng.normal(size=(30, 4))])
    return (
        items,
        query_vectors,
        np.argsort(-np.einsum("qd,id->qi", query_vectors, items), kind="stable"),
    )


def test_pruning_low_norm_items_preserves_exact_results(long_tail, monkeypatch):
    def top_k_spy(query_batch, item_batch, k):
        pair_counts.append(len(query_batch) * len(item_batch))
        return top_k(query_batch, item_batch, k)

    (items, query_vectors, rankings), pair_counts = long_tail, []
    monkeypatch.setattr(vector_search, "_FIRST_ITEMS", 8)
    monkeypatch.setattr(vector_search, "top_k", top_k_spy)
    assert pruned_top_k(query_vectors, items, 5)[0].tolist() == rankings[:, :5].tolist()
    assert sum(pair_counts) < rankings.size / 5


def test_pruning_low_norm_blocks_preserves_exact_results(spark, long_tail, monkeypatch):
    def search_blocks_spy(index, routed_queries, *args):
        searched_blocks.extend(
            block for blocks in values(routed_queries, "blocks") for block in blocks
        )
        return original_search_blocks(index, routed_queries, *args)

    def create_embeddings_df(matrix, key):
        rows = [
            {key: f"{i:03}", "embedding": vector}
            for i, vector in enumerate(matrix.tolist())
        ]
        return create_small_df(spark, rows, f"{key} string, embedding array<double>")

    (items, query_vectors, rankings), searched_blocks, original_search_blocks = (
        long_tail,
        [],
        ItemIndex._search_blocks,
    )
    monkeypatch.setattr(ItemIndex, "_search_blocks", search_blocks_spy)
    index = ItemIndex(create_embeddings_df(items, "item_id"), min_blocks=16)
    results = index.with_top_items(
        create_embeddings_df(query_vectors, "query"), ["query"], 15
    )
    assert [
        list(map(int, ids)) for _, ids in values(results, "query", "top_items.item_id")
    ] == rankings[:, :15].tolist()
    assert (
        searched_blocks.count(0)
        == len(query_vectors)
        > searched_blocks.count(1)
        > searched_blocks.count(15)
        == 1
    )
    assert len(searched_blocks) < index.blocks * len(query_vectors) / 3


def test_broadcast_search_splits_large_query_batch_into_chunks(
    spark, vectors, monkeypatch
):
    def echo_id_and_chunk_size(chunk, items):
        query_ids = [vector[0] for vector in chunk["embedding"].to_pylist()]
        return pa.array(
            [
                [{"item_id": str(int(query_id)), "tower_score": float(len(chunk))}]
                for query_id in query_ids
            ]
        )

    monkeypatch.setattr(ItemIndex, "_best", lambda index, k: echo_id_and_chunk_size)
    embedding = F.when(
        ~F.col("id").between(400, 1_100), F.array(F.col("id").cast("double"))
    )
    queries_df = spark.range(2_300, numPartitions=1).withColumn("embedding", embedding)
    results = values(
        ItemIndex(vectors).top_items(queries_df, ["id"], 1),
        "id",
        "item_id",
        "tower_score",
    )
    assert [row[:2] for row in results] == [
        (n, str(n)) for n in range(2_300) if not 400 <= n <= 1_100
    ]
    assert max(chunk_size for *_, chunk_size in results) == 500


def test_blocked_search_splits_large_query_group_into_chunks(
    spark, vectors, monkeypatch
):
    def echo_id_and_chunk_size(chunk, items):
        query_ids = [vector[0] for vector in chunk["embedding"].to_pylist()]
        return pa.array(
            [
                [{"item_id": str(int(query_id)), "tower_score": float(len(chunk))}]
                for query_id in query_ids
            ]
        )

    monkeypatch.setattr(ItemIndex, "_best", lambda index, k: echo_id_and_chunk_size)
    queries_df = spark.range(1_201).withColumn(
        "embedding", F.array(F.col("id").cast("double"))
    )
    results = values(
        ItemIndex(vectors, min_blocks=2).top_items(queries_df, ["id"], 1),
        "id",
        "item_id",
        "tower_score",
    )
    assert [row[:2] for row in results] == [(n, str(n)) for n in range(1_201)]
    assert max(chunk_size for *_, chunk_size in results) == 500


def test_empty_index_returns_no_items(queries, vectors):
    index = ItemIndex(vectors.limit(0))
    assert values(index.with_top_items(queries, ["query"], 5), "top_items") == [[]] * 20
    assert approximate_top_items(queries, ["query"], index, 5).isEmpty()


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 2_000])
def test_approximate_search_returns_k_items_per_query_with_exact_scores(
    queries, vectors, orders, block_bytes
):
    results = approximate_top_items(
        queries, ["query"], ItemIndex(vectors, block_bytes), 10
    )
    rows = values(results, "query", "rank", "item_id", "tower_score")
    assert [row[:2] for row in rows] == [
        (query, rank) for query in orders for rank in range(1, 11)
    ]
    assert [score for *_, score in rows] == pytest.approx(
        [orders[query][item] for query, _, item, _ in rows]
    )


def test_approximate_search_has_high_recall(spark, sample_dir):
    reference_rows = run_reference_query("two_tower_candidates", sample_dir).to_pylist()
    exact = {
        (row["user_id"], row["item_id"]) for row in reference_rows if row["rank"] <= 50
    }
    approximate = set(
        values(approx_two_tower_candidates(spark, sample_dir), "user_id", "item_id")
    )
    assert len(approximate) == len(exact)
    assert len(approximate & exact) >= 0.95 * len(exact)


def test_approximate_search_scores_small_fraction_of_catalog(spark, sample_dir):
    index = ItemIndex(read_table(spark, sample_dir, "item_vectors"))
    users = spark.createDataFrame(
        run_reference_query("embedded_users", sample_dir)
    ).withColumn("embedding", F.col("vector"))
    assert (
        ClusteredIndex(index).items_to_search(users, ["user_id"], 50, 0.97)
        < index.item_count / 4
    )


def test_queries_are_routed_only_to_blocks_of_probed_clusters(spark, sample_dir):
    vectors = read_table(spark, sample_dir, "item_vectors")
    users = spark.createDataFrame(
        run_reference_query("embedded_users", sample_dir)
    ).withColumn("embedding", F.col("vector"))
    broadcast, blocked = (
        ProbingIndex(ClusteredIndex(ItemIndex(vectors, size)), 100)
        for size in (BLOCK_BYTES, 10_000)
    )
    assert (
        max(
            values(
                users.select(F.size(blocked._blocks_of_query()).alias("sent")), "sent"
            )
        )
        < blocked.blocks / 3
    )
    assert values(blocked.top_items(users, ["user_id"], 10)) == values(
        broadcast.top_items(users, ["user_id"], 10)
    )
