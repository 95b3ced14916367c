"""Tests for near-duplicate classes, checked against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from slateworks.llm import columns, near_duplicates, shingles
from slateworks.llm.components import connected_components
from slateworks.llm.near_duplicates import DedupSettings, mark_near_duplicates
from slateworks.llm.queries import near_duplicate_classes
from slateworks.llm.weighted_minhash import WeightedMinHash
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    stored_rows,
    table,
    words,
)


def reference_connected_components(count, edges):
    labels = list(range(count))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def brute_force_classes(texts):
    def count_shingles(text):
        tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.casefold()) or [text]
        return Counter(
            " ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, 1))
        )

    shingle_counts = {text: count_shingles(text) for text in texts}
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log(1 + math.log(len(shingle_counts) / doc_freq))
        for shingle, doc_freq in doc_freqs.items()
    }
    vectors = [
        {shingle: tf * idf[shingle] for shingle, tf in shingle_counts[text].items()}
        for text in texts
    ]
    total_weights = [sum(vector.values()) for vector in vectors]
    shared_shingles = [
        {shingle for shingle in vector if doc_freqs[shingle] > 1} for vector in vectors
    ]

    def is_near_duplicate(i, j):
        intersection = sum(
            min(vectors[i][shingle], vectors[j][shingle])
            for shingle in shared_shingles[i] & shared_shingles[j]
        )
        return texts[i] == texts[j] or intersection >= 0.8 * (
            total_weights[i] + total_weights[j] - intersection
        )

    return reference_connected_components(
        len(texts),
        [
            pair
            for pair in combinations(range(len(texts)), 2)
            if is_near_duplicate(*pair)
        ],
    )


def apply_random_edits(tokens, edit_count, rng):
    edit_indices = rng.sample(range(len(tokens)), edit_count)
    return [
        rng.choice(["one", "two", str(rng.random())]) if index in edit_indices else word
        for index, word in enumerate(tokens)
    ]


@pytest.mark.parametrize("size", [3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    minhash = WeightedMinHash(bands=4_000, rows=1)
    features = rng.integers(0, 2**64, size, np.uint64)
    weights, independent_weights = rng.gamma(2, 2, (2, size)).astype(np.float32)
    for other_weights in (independent_weights, 2 * weights, weights):
        collision_rate = np.mean(
            minhash.samples(features, weights)
            == minhash.samples(features[::-1], other_weights[::-1])
        )
        assert collision_rate == pytest.approx(
            np.minimum(weights, other_weights).sum()
            / np.maximum(weights, other_weights).sum(),
            abs=0.03,
        )


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = Random(0)
    edges = [*pairwise(range(60)), *((100, leaf) for leaf in range(60, 160))]
    edges += [tuple(rng.sample(range(160, 300), 2)) for _ in range(60)]
    actual = dict(
        connected_components(table(spark, edges, "one long, other long")).collect()
    )
    expected = reference_connected_components(300, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(
        expected[node] == expected[component] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})


def test_classes_match_brute_force_with_small_blocks_and_tiles(
    spark_as_if_large, monkeypatch
):
    rng = Random(1)
    base_tokens = words("base", 150)
    chained_variants = [words("drift", 200)]
    for _ in range(40):
        chained_variants.append(
            apply_random_edits(rng.choice(chained_variants), rng.randrange(1, 6), rng)
        )
    base_variants = [
        apply_random_edits(base_tokens, rng.randrange(8), rng) for _ in range(150)
    ]
    paired_variants = [apply_random_edits(base_tokens, 4, rng) for _ in range(20)]
    paired_variants += [
        apply_random_edits(tokens, 1, rng) for tokens in paired_variants
    ]
    texts = [
        " ".join(tokens)
        for tokens in [*chained_variants, *base_variants, *paired_variants]
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(seed, 30)}"
        for seed in range(40)
    ]
    texts += [
        "Short one.",
        "short ONE",
        "short",
        "?",
        "!",
        "?",
        "la " * 50,
        "la " * 55,
        "la " * 200,
    ]
    rng.shuffle(texts)
    expected = brute_force_classes(texts)
    assert 60 < len(set(expected)) < len(texts) - 60

    monkeypatch.setattr(shingles, "BLOCK_BYTES", 25_000)
    marked_df = mark_near_duplicates(
        create_documents_df(spark_as_if_large, texts),
        DedupSettings(tile_features=2_000),
    )
    class_sizes = Counter(expected)
    assert [tuple(row) for row in sorted(marked_df.drop("text").collect())] == [
        (doc_id, class_id, class_sizes[class_id], doc_id == class_id)
        for doc_id, class_id in enumerate(expected)
    ]


def test_shingle_vectors_are_independent_of_partition_and_fan_out_limits(
    spark, monkeypatch
):
    texts = [f"{generate_text(seed % 4)} {seed}" for seed in range(40)]
    texts_df = create_documents_df(spark, texts).select(
        columns.digest(F.col("text")).alias("digest"), "text"
    )

    def collect_vectors():
        return (
            shingles.build_shingle_vectors(
                texts_df, len(texts), sum(map(len, texts)), 5, 0.8
            )
            .toArrow()
            .sort_by("text_id")
        )

    expected = collect_vectors()
    monkeypatch.setattr(columns, "MAX_PARTITIONS", 3)
    assert len(expected) == len(texts)
    assert collect_vectors() == expected
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", 2)
    assert collect_vectors() == expected


def test_templated_page_pairs_need_about_one_tile_assignment_per_page(
    spark, monkeypatch
):
    def links_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_links(assignments_df, *args)

    assignment_counts = []
    original_links = near_duplicates._links
    template = generate_text("template", 170)
    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    texts = [
        f"{template} {generate_text(doc_id // 2, 20)} {doc_id % 2}"
        for doc_id in range(1_200)
    ]
    marked_df = mark_near_duplicates(
        create_documents_df(spark, texts), DedupSettings(tile_features=10_000)
    )
    assert collect_by_doc_id(marked_df, "class_id") == [
        doc_id - doc_id % 2 for doc_id in range(len(texts))
    ]
    assert assignment_counts[-1] < 2 * len(texts)


def test_sample_classes_match_brute_force(spark, sample_dir):
    rows = sorted(stored_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    expected = [
        rows[canonical_index]["doc_id"]
        for canonical_index in brute_force_classes([row["text"] for row in rows])
    ]
    assert (
        collect_by_doc_id(near_duplicate_classes(spark, sample_dir), "class_id")
        == expected
    )
