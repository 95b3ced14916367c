"""Tests for postorder logs and their inclusion proofs, checked against in-memory Merkle trees."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slateworks.llm.manifest import TOP_TREE_ID, Manifest, leaf_digest
from slateworks.llm.postorder import TreeShape, iter_postorder_nodes
from slateworks.llm.queries import dataset_manifest, proof_digests
from tests.builders import values
from tests.llm.corpus import DOCUMENT_SCHEMA, stored_rows, table
from tests.llm.merkle import build_tree_levels, sha256, expected_verification_rows

# Leaf counts just below, at and just above a full level, with more trees than fit in one block.
TREE_SIZES = {None: 28, "": 1, "a": 250, "B": 81, "é": 9, "～": 10, "𝒳": 3} | {
    f"x{index}": 2 for index in range(5)
}


@pytest.fixture(scope="module")
def rows(spark_as_if_large):
    rng = Random(0)
    doc_ids = [None, 7, 7, 7, *range(-20, 20)]
    texts = [
        (lang, rng.choice([None, "", "A", "Bé"]))
        for lang, size in TREE_SIZES.items()
        for _ in range(size)
    ]
    documents_df = table(
        spark_as_if_large,
        [(rng.choice(doc_ids), text, lang, "web", 1) for lang, text in texts],
        DOCUMENT_SCHEMA,
    )
    return documents_df.withColumns(
        dict.fromkeys(
            ["leaf", "tree", "place", "group", "id", "row", "a.b"], F.lit("mine")
        )
    )


@pytest.fixture(scope="module")
def manifest(rows, tmp_path_factory):
    """Write a manifest with blocks small enough that the largest tree takes three passes and the top tree two."""
    return Manifest.write(
        rows, f"{tmp_path_factory.mktemp('manifest')}/new", arity=3, block_leaves=9
    )


@given(st.integers(1, 700), st.integers(2, 9))
def test_node_order_and_positions_match_postorder_traversal(leaf_count, arity):
    def traverse(level, node):
        for child in (
            range(node * arity, min((node + 1) * arity, len(levels[level - 1])))
            if level
            else ()
        ):
            yield from traverse(level - 1, child)
        yield level, node, levels[level][node]

    levels = build_tree_levels(
        [sha256(str(index)) for index in range(leaf_count)], arity
    )
    shape = TreeShape(leaf_count, arity)
    expected_log = list(traverse(len(levels) - 1, 0))
    assert list(iter_postorder_nodes(levels[0], shape.height, arity)) == expected_log
    for level, nodes in enumerate(levels):
        assert [
            expected_log[position][2]
            for position in shape.positions(level, np.arange(len(nodes)))
        ] == nodes


def test_distributed_log_matches_sequential_build(manifest):
    logs = {}
    for tree_id, position, digest in values(
        manifest.log(), "tree", "position", "digest"
    ):
        assert position == len(logs.setdefault(tree_id, []))
        logs[tree_id].append(digest)
    leaf_rows = values(manifest.leaves(), "tree", "place", "leaf")
    leaves_by_tree = {
        tree_id: [
            leaf for leaf_tree_id, _, leaf in leaf_rows if leaf_tree_id == tree_id
        ]
        for tree_id in range(len(TREE_SIZES))
    }
    leaves_by_tree[TOP_TREE_ID] = [logs[tree_id][-1] for tree_id in leaves_by_tree]
    for tree_id, leaves in leaves_by_tree.items():
        assert logs[tree_id] == [
            digest
            for *_, digest in iter_postorder_nodes(
                leaves, TreeShape(len(leaves), 3).height, 3
            )
        ]


def test_proofs_handle_nulls_ties_and_duplicates_and_detect_tampering(rows, manifest):
    tampered_df = rows.withColumns({"leaf": leaf_digest(), "text": F.lower("text")})
    actual = proof_digests(
        manifest.verify(tampered_df, claimed=F.col("leaf"))
    ).collect()
    original_rows = rows.toArrow().to_pylist()
    expected = expected_verification_rows(
        original_rows,
        3,
        lambda row: row | {"text": row["text"] and row["text"].lower()},
    )
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert {row.verified for row in actual} == {True, False}


def test_reopened_manifest_verifies_known_row_and_rejects_unknown_row(
    spark, rows, manifest
):
    known_row = tuple(rows.filter("lang = ''").first())[:5]
    reopened = Manifest(spark, manifest.path)
    result_df = reopened.verify(
        table(spark, [known_row, (1_000, "new", "a", "web", 3)], DOCUMENT_SCHEMA)
    )
    assert set(values(result_df, "folded_root", "verified")) == {
        (manifest.header.root, True),
        (None, False),
    }


def test_single_row_root_equals_leaf_digest(spark, tmp_path):
    documents_df = table(spark, [(12, "é", None, "", 1)], DOCUMENT_SCHEMA)
    (row,) = (
        Manifest.write(documents_df, f"{tmp_path}/new").verify(documents_df).collect()
    )
    assert (
        row.leaf
        == row.subroot
        == row.root
        == row.folded_root
        == sha256("2:12", "0:", "-", "1:1", "2:é")
    )
    assert row.proof == []


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_in_memory_merkle_trees(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    expected = expected_verification_rows(stored_rows(data_dir, "documents"))
    assert Counter(map(tuple, dataset_manifest(spark, data_dir).collect())) == Counter(
        expected
    )


def test_manifest_cannot_be_overwritten_or_opened_before_commit(
    spark, rows, manifest, tmp_path
):
    with pytest.raises(Exception, match="already exists"):
        Manifest.write(rows.limit(1), manifest.path)
    with pytest.raises(FileNotFoundError):
        Manifest(spark, str(tmp_path))
