"""Merkle trees stored as postorder logs, where each node is written immediately after its last child."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class TreeShape:
    """The shape of a tree built bottom-up by giving each group of ``arity`` nodes a parent until one root remains.

    The last group on a level may be smaller. Levels are indexed from the leaves and nodes from the left, both from 0.
    """

    leaves: int
    arity: int

    @property
    def height(self) -> int:
        """The level of the root, which is 0 for a single-leaf tree."""
        return next(level for level in count() if self.arity**level >= self.leaves)

    def positions(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return each node's log position, which follows the complete subtrees to its left and its own descendants."""
        first_leaf = nodes * self.arity**level
        n_leaves = np.minimum(self.arity**level, self.leaves - first_leaf)
        n_preceding = sum(
            first_leaf // self.arity**tree_level
            for tree_level in range(self.height + 1)
        )
        subtree_size = sum(
            -(-n_leaves // self.arity**subtree_level)
            for subtree_level in range(level + 1)
        )
        return n_preceding + subtree_size - 1

    def runs_above(self, level: int, first_leaf: int, last_leaf: int) -> np.ndarray:
        """Return the indices of an inclusive leaf range's ancestors at ``level``, along with all their siblings."""
        first_group, last_group = (
            leaf // self.arity ** (level + 1) for leaf in (first_leaf, last_leaf)
        )
        return np.arange(
            first_group * self.arity,
            min((last_group + 1) * self.arity, -(-self.leaves // self.arity**level)),
        )


def iter_postorder_nodes(
    digests: Sequence[str], n_levels: int, arity: int
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(level, index, digest)`` in postorder for the given nodes and ``n_levels`` levels of ancestors."""
    pending_children = [[] for _ in range(n_levels)]
    for index, digest in enumerate(digests):
        yield 0, index, digest
        for level, children in enumerate(pending_children, start=1):
            children.append(digest)
            if len(children) < arity and index < len(digests) - 1:
                break
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
            children.clear()
            yield level, index // arity**level, digest
