"""In-memory reference implementation of the Merkle tree manifest, used to verify the distributed one."""

import hashlib
from itertools import batched

from slateworks.llm.manifest import DOCUMENT_FIELDS


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    texts = [None if row[name] is None else str(row[name]) for name in DOCUMENT_FIELDS]
    return sha256(
        *("-" if text is None else f"{len(text.encode())}:{text}" for text in texts)
    )


def build_tree_levels(nodes: list[str], arity: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha256(*children) for children in batched(levels[-1], arity)])
    return levels


def build_proof_path(
    levels: list[list[str]], index: int, arity: int
) -> list[tuple[str, str]]:
    proof = []
    for nodes in levels[:-1]:
        first_sibling = index - index % arity
        proof.append(
            (
                "".join(nodes[first_sibling:index]),
                "".join(nodes[index + 1 : first_sibling + arity]),
            )
        )
        index //= arity
    return proof


def expected_verification_rows(
    rows: list[dict], arity: int = 8, tamper=lambda row: row
) -> list[tuple]:
    """Return each row's ID, leaf, subroot, root, proof digest, root after ``tamper``, and whether the roots match."""
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)),
    )
    groups = [[row for row in sorted_rows if row["lang"] == lang] for lang in langs]
    subtrees = [build_tree_levels(list(map(leaf_of, group)), arity) for group in groups]
    top_tree = build_tree_levels([levels[-1][0] for levels in subtrees], arity)
    results = []
    for group_index, (group, levels) in enumerate(zip(groups, subtrees)):
        for leaf_index, row in enumerate(group):
            proof = build_proof_path(levels, leaf_index, arity) + build_proof_path(
                top_tree, group_index, arity
            )
            node_hash = leaf_of(tamper(row))
            for left_siblings, right_siblings in proof:
                node_hash = sha256(left_siblings, node_hash, right_siblings)
            digests = (
                levels[0][leaf_index],
                levels[-1][0],
                top_tree[-1][0],
                sha256(*map("".join, proof)),
            )
            results.append(
                (row["doc_id"], *digests, node_hash, node_hash == top_tree[-1][0])
            )
    return results
