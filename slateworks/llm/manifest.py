"""Merkle manifest: a root digest that commits to a whole table, with compact inclusion proofs for individual rows.

Each group of rows has its own tree, and their roots are the leaves of a top-level tree. Every tree is stored as a
postorder log. Each aligned block of nodes forms a subtree of bounded size, whose digests and log positions are computed
independently. Later passes combine the block roots, so a tree of any size needs only a few passes.

Proof nodes are looked up by position. Siblings within a block occupy one contiguous log segment, and siblings above it
are shared by the whole block, so they are fetched once per block rather than once per leaf.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slateworks.llm.postorder import TreeShape, iter_postorder_nodes
from slateworks.operators.ordering import (
    GLOBAL_GROUP_KEY,
    as_global_group,
    with_row_number,
)
from slateworks.operators.relational import repartition_across_cores
from slateworks.sources import files
from slateworks.sources.tables import read_or_empty
from slateworks.workspace import materialize, scratch_space

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8
BLOCK_LEAVES = 4_096
TOP_TREE_ID = -1

_LEAF_SCHEMA = "tree long, tree_leaves long, place long, doc_id long, leaf string"
_NODE_SCHEMA = (
    "tree long, tree_leaves long, segment long, position long, level int, digest string"
)
_PROOF_SCHEMA = "subroot string, proof array<struct<before string, after string>>"
_DIGEST_LENGTH = 64


def leaf_digest(fields: Sequence[str | Column] = DOCUMENT_FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest by hashing a leaf with the ``before`` and ``after`` siblings at each proof level."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class ManifestHeader:
    """A manifest's hashed fields, root digest and tree layout. Each build pass adds up to ``block_levels`` levels."""

    fields: Sequence[str]
    arity: int
    block_levels: int
    trees: int
    root: str | None = None

    @property
    def block_leaves(self) -> int:
        return self.arity**self.block_levels


class Manifest:
    """A committed manifest stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if (header_json := files.read_text_file(spark, f"{path}/header.json")) is None:
            raise FileNotFoundError(f"There is no finished manifest at {path}.")
        self.spark = spark
        self.path = path
        self.header = ManifestHeader(**json.loads(header_json))

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        group_col: str = "lang",
        arity: int = ARITY,
        block_leaves: int = BLOCK_LEAVES,
    ) -> "Manifest":
        """Write a manifest of every row's ``fields`` to a new directory. The header is written last as a commit marker.

        Trees are sorted by the bytes of ``group_col``, and their leaves by ``doc_id``. ``block_leaves`` bounds memory
        use per task and does not affect any digest.

        Nulls are distinct from empty strings and sort first, for both groups and IDs. Long texts are hashed in full.
        Rows with the same ID are sorted by digest, and duplicate rows produce duplicate leaves. Other columns are
        ignored. Empty input produces no leaves and a null root.
        """
        if not 2 <= arity <= block_leaves:
            raise ValueError(
                "A parent needs at least two children, and a block room for all of them."
            )
        spark = documents.sparkSession
        block_levels = TreeShape(block_leaves + 1, arity).height - 1
        with scratch_space(spark):
            _assign_leaf_positions(
                documents, fields, group_col, arity**block_levels
            ).write.parquet(f"{path}/leaves")
        leaves = spark.read.schema(_LEAF_SCHEMA).parquet(f"{path}/leaves")
        n_trees, max_leaves = leaves.agg(
            F.zeroifnull(F.max("tree") + 1), F.max("tree_leaves")
        ).first()
        header = ManifestHeader(list(fields), arity, block_levels, n_trees)
        if n_trees:
            nodes = leaves.select("tree", "tree_leaves", "place", "leaf")
            subroots = _write_trees(
                nodes, max_leaves, header, f"{path}/log/pass=groups"
            )
            nodes = subroots.select(
                F.lit(TOP_TREE_ID).cast("long"),
                F.lit(n_trees).cast("long"),
                "tree",
                "digest",
            )
            header = replace(
                header,
                root=_write_trees(nodes, n_trees, header, f"{path}/log/pass=top")
                .first()
                .digest,
            )
        files.write_text_atomic(
            spark, f"{path}/header.json", json.dumps(asdict(header))
        )
        return cls(spark, path)

    def leaves(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf`` digest, ``tree``, index (``place``) and leaf count (``tree_leaves``)."""
        return self.spark.read.schema(_LEAF_SCHEMA).parquet(f"{self.path}/leaves")

    def log(self) -> DataFrame:
        """Return each node's ``digest`` by ``tree`` and ``position``. ``segment`` is the block of its last leaf."""
        return read_or_empty(self.spark, f"{self.path}/log", _NODE_SCHEMA).select(
            "tree", "segment", "position", "digest"
        )

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add the tree's ``subroot`` and an inclusion ``proof`` to rows from :meth:`leaves`. The input is read twice.

        A proof has one step per level up to the root, with the concatenated sibling digests ``before`` and ``after``.
        """
        header = self.header
        block_keys = ["tree", "segment"]
        requested = leaves.withColumn(
            "segment", F.expr(f"place DIV {header.block_leaves}")
        )
        blocks = materialize(
            requested.select(*block_keys, "tree_leaves").distinct(), "proof-blocks"
        )
        addresses = blocks.mapInArrow(
            partial(_external_node_addresses, header),
            "tree long, segment long, owner long, at long",
        )
        log = self.log().withColumnsRenamed({"tree": "owner", "position": "at"})
        external_nodes = addresses.join(log.drop("segment"), ["owner", "at"])
        local_nodes = log.withColumn("tree", F.col("owner")).join(
            blocks, block_keys, "left_semi"
        )

        def build_proofs(leaf_rows: pa.Table, nodes: pa.Table) -> pa.Table:
            return _with_block_proofs(header, leaf_rows, nodes)

        left, right = (
            repartition_across_cores(df, *block_keys).groupBy(*block_keys)
            for df in (requested, local_nodes.unionByName(external_nodes))
        )
        return left.cogroup(right).applyInArrow(
            build_proofs,
            StructType([*leaves.schema, *StructType.fromDDL(_PROOF_SCHEMA)]),
        )

    def verify(self, documents: DataFrame, claimed: Column | None = None) -> DataFrame:
        """Verify some or all rows against their ``claimed`` leaf digests, which default to their current digests.

        Returns ``doc_id``, the claimed ``leaf``, its ``subroot`` and ``proof``, the manifest ``root``, the
        ``folded_root`` recomputed from the row's current content, and ``verified``, which is true if the roots match.

        Leaves missing from the manifest fail verification and have no proof. Duplicate rows get one result per
        matching leaf. Nulls and long texts are hashed as in :meth:`write`, other columns are ignored, and empty
        input returns no rows.
        """
        current_digest = leaf_digest(self.header.fields)
        claims = documents.select(
            "doc_id", current_digest if claimed is None else claimed, current_digest
        )
        joined = (
            claims.toDF("doc_id", "leaf", "present")
            .distinct()
            .join(self.leaves().drop("doc_id"), "leaf", "left")
        )
        joined = materialize(joined, "claims")
        in_manifest = F.col("tree").isNotNull()
        proofs = self.with_proofs(joined.filter(in_manifest)).unionByName(
            joined.filter(~in_manifest), True
        )
        root = F.lit(self.header.root).cast("string")
        computed_root = compute_root_from_proof(F.col("present"), F.col("proof"))
        results = proofs.select(
            "doc_id",
            "leaf",
            "subroot",
            "proof",
            root.alias("root"),
            computed_root.alias("folded_root"),
        )
        return results.withColumn(
            "verified", (F.col("folded_root") == F.col("root")).eqNullSafe(True)
        )


def _assign_leaf_positions(
    documents: DataFrame, fields: Sequence[str], group_col: str, block_leaves: int
) -> DataFrame:
    """Hash each row and assign it a tree and leaf position.

    Sort keys are non-null and end in a unique row ID, so large groups and ties can always be split into ranges.
    """
    doc_id = F.col("doc_id").cast("long")
    hashed = documents.select(
        F.coalesce(
            F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")
        ).alias("group"),
        doc_id,
        doc_id.isNotNull().alias("has_id"),
        F.zeroifnull(doc_id).alias("id"),
        leaf_digest(fields).alias("leaf"),
        F.monotonically_increasing_id().alias("row"),
    )
    hashed = materialize(hashed, "leaves")
    group_sizes = as_global_group(
        hashed.groupBy("group").agg(F.count("*").alias("tree_leaves")), "trees"
    )
    trees = with_row_number(group_sizes, [GLOBAL_GROUP_KEY], ["group"], "tree")
    # Include the block in the join key to avoid skew from large trees.
    blocks = trees.withColumn(
        "block",
        F.explode(F.sequence(F.lit(0), F.expr(f"tree_leaves DIV {block_leaves}"))),
    )
    numbered = with_row_number(
        hashed, ["group"], ["has_id", "id", "leaf", "row"], "place"
    )
    joined = numbered.withColumn("block", F.expr(f"place DIV {block_leaves}")).join(
        blocks, ["group", "block"]
    )
    return joined.select(*StructType.fromDDL(_LEAF_SCHEMA).names)


def _write_trees(
    leaves: DataFrame, max_leaves: int, header: ManifestHeader, path: str
) -> DataFrame:
    """Write the tree logs for ``leaves``, one directory per pass. Return each ``tree`` and its root ``digest``."""
    nodes = leaves.toDF("tree", "tree_leaves", "place", "digest")
    pass_paths = []
    read_nodes = leaves.sparkSession.read.schema(_NODE_SCHEMA).parquet
    for base_level in range(
        0, max(TreeShape(max_leaves, header.arity).height, 1), header.block_levels
    ):

        def build_subtree(block: pa.Table) -> pa.Table:
            return _build_block(header, base_level, block)

        pass_paths.append(f"{path}-{base_level}")
        blocks = repartition_across_cores(
            nodes.withColumn("block", F.expr(f"place DIV {header.block_leaves}")),
            "tree",
            "block",
        )
        blocks.groupBy("tree", "block").applyInArrow(
            build_subtree, _NODE_SCHEMA
        ).write.parquet(pass_paths[-1])
        top_level = base_level + header.block_levels
        block_roots = read_nodes(pass_paths[-1]).filter(
            (F.col("level") == top_level)
            & (F.col("tree_leaves") > header.arity**top_level)
        )
        nodes = block_roots.select(
            "tree",
            "tree_leaves",
            F.expr(f"segment DIV {header.arity**base_level} AS place"),
            "digest",
        )
    return (
        read_nodes(*pass_paths)
        .filter(F.pow(F.lit(header.arity), "level") >= F.col("tree_leaves"))
        .select("tree", "digest")
    )


def _build_block(header: ManifestHeader, base_level: int, block: pa.Table) -> pa.Table:
    """Build the log entries above an aligned block of nodes at ``base_level``. At level 0, also include the leaves."""
    block = block.sort_by("place")
    tree, tree_leaves, first_idx = (
        block[name][0].as_py() for name in ("tree", "tree_leaves", "place")
    )
    shape = TreeShape(tree_leaves, header.arity)
    n_levels = min(header.block_levels, shape.height - base_level)
    level_offsets, node_offsets, digests = zip(
        *iter_postorder_nodes(block["digest"].to_pylist(), n_levels, header.arity)
    )
    level_offsets = np.array(level_offsets, np.int32)
    node_offsets = np.array(node_offsets)
    positions, segments = np.empty((2, len(digests)), np.int64)
    for level_offset in range(n_levels + 1):
        nodes = (
            first_idx // header.arity**level_offset
            + node_offsets[level_offsets == level_offset]
        )
        last_leaves = (
            np.minimum(
                (nodes + 1) * header.arity ** (base_level + level_offset), tree_leaves
            )
            - 1
        )
        positions[level_offsets == level_offset] = shape.positions(
            base_level + level_offset, nodes
        )
        segments[level_offsets == level_offset] = last_leaves // header.block_leaves
    constant_cols = {
        "tree": np.full(len(digests), tree),
        "tree_leaves": np.full(len(digests), tree_leaves),
    }
    entries = pa.table(
        constant_cols
        | {
            "segment": segments,
            "position": positions,
            "level": base_level + level_offsets,
        }
    )
    return entries.append_column("digest", pa.array(digests)).filter(
        (level_offsets > 0) | (base_level == 0)
    )


def _block_sibling_groups(
    header: ManifestHeader, tree: int, tree_leaves: int, segment: int
) -> Iterator[tuple]:
    """Yield (tree ID, level, first sibling index, log positions) for each level from a block's leaves to the root.

    The root is yielded last, as a single-node group.
    """
    first_leaf = segment * header.block_leaves
    last_leaf = (segment + 1) * header.block_leaves - 1
    group_shape = TreeShape(tree_leaves, header.arity)
    top_shape = TreeShape(header.trees, header.arity)
    traversals = (tree, group_shape, group_shape.height, first_leaf, last_leaf), (
        TOP_TREE_ID,
        top_shape,
        top_shape.height + 1,
        tree,
        tree,
    )
    for tree_id, shape, n_levels, *leaf_range in traversals:
        for level in range(n_levels):
            nodes = shape.runs_above(level, *leaf_range)
            yield tree_id, level, nodes[0], shape.positions(level, nodes).tolist()


def _external_node_addresses(
    header: ManifestHeader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the addresses of the nodes that each block's proofs need from outside its own segment."""
    for batch in batches:
        addresses = [
            (block["tree"], block["segment"], tree_id, position)
            for block in batch.to_pylist()
            for tree_id, level, _, positions in _block_sibling_groups(header, **block)
            if tree_id == TOP_TREE_ID or level >= header.block_levels
            for position in positions
        ]
        yield pa.record_batch(
            list(np.array(addresses, np.int64).reshape(-1, 4).T),
            ["tree", "segment", "owner", "at"],
        )


def _with_block_proofs(
    header: ManifestHeader, leaves: pa.Table, nodes: pa.Table
) -> pa.Table:
    """Add proofs to one block's leaves. Each step is built once per ancestor and reused for all leaves below it."""
    block = leaves.select(["tree", "tree_leaves", "segment"]).slice(0, 1).to_pylist()[0]
    digest_by_address = dict(
        zip(
            zip(nodes["owner"].to_pylist(), nodes["at"].to_pylist()),
            nodes["digest"].to_pylist(),
        )
    )
    leaf_indices = {
        block["tree"]: leaves["place"].to_numpy(),
        TOP_TREE_ID: np.full(len(leaves), block["tree"]),
    }
    steps = []
    step_indices = []
    group_length = header.arity * _DIGEST_LENGTH
    for tree_id, level, first_sibling, positions in _block_sibling_groups(
        header, **block
    ):
        level_digests = "".join(
            digest_by_address[tree_id, position] for position in positions
        )
        ancestors, codes = np.unique(
            leaf_indices[tree_id] // header.arity**level - first_sibling,
            return_inverse=True,
        )
        step_indices.append(len(steps) + codes)
        for start in (ancestors * _DIGEST_LENGTH).tolist():
            group_start = start - start % group_length
            steps.append(
                (
                    level_digests[group_start:start],
                    level_digests[start + _DIGEST_LENGTH : group_start + group_length],
                )
            )
        if (tree_id, level) == (TOP_TREE_ID, 0):
            subroot = level_digests[start : start + _DIGEST_LENGTH]
    proof_indices = np.column_stack(step_indices)[:, :-1]
    proof_steps = pa.array(
        steps, pa.struct({"before": pa.string(), "after": pa.string()})
    ).take(proof_indices.ravel())
    proofs = pa.ListArray.from_arrays(
        np.arange(len(leaves) + 1) * proof_indices.shape[1], proof_steps
    )
    with_subroot = leaves.drop_columns("segment").append_column(
        "subroot", pa.repeat(subroot, len(leaves))
    )
    return with_subroot.append_column("proof", proofs)
