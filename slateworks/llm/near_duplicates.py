"""Cluster near-duplicates using weighted MinHash LSH over TF-IDF shingles, followed by exact verification.

Only cluster membership is needed, so buckets are never expanded into all pairs. Each text is first compared with its
bucket's most typical text (the leader), which resolves a cluster of copies in linear time. Texts still in different
clusters are then compared in tiles of bounded size, so no match is lost regardless of bucket size.

Pages built from the same template can fill a bucket without being similar, and tiling them all would be quadratic. They
are re-bucketed with an exact prefix filter (Xiao et al., 2008): similar texts must share one of their rarest shingles.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.llm.columns import digest, join_lookup_results, row_key, text_or_empty
from slateworks.llm.components import connected_components
from slateworks.llm.shingles import build_shingle_vectors
from slateworks.llm.weighted_minhash import WeightedMinHash
from slateworks.operators.relational import (
    first_per_key,
    join_aggregate,
    unique_column_name,
)
from slateworks.workspace import materialize, new_scratch_path, scratch_space

_FLOAT_TOLERANCE = 1e-7
_FEATURES_PER_ROW = 100
_SMALL_ROW_COUNT = 256
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class DedupSettings:
    """Deduplication settings. Texts match if their word shingles have a weighted Jaccard similarity >= ``threshold``.

    Words are case-insensitive runs of letters and digits. With the default ``bands`` and ``rows``, a pair exactly at
    the threshold has a 1 in 14,000 chance of sharing no bucket. ``tile_features`` is the approximate number of features
    per comparison chunk and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 5
    tile_features: int = 100_000


def mark_near_duplicates(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``is_representative`` columns describing each row's duplicate cluster.

    A cluster contains all rows connected by similar or identical texts. Its ID is its representative's ``doc_id``:
    the lowest, with nulls last and ties broken by text digest. Duplicates of the representative row are also flagged.

    Null and empty texts are treated as identical. A text shorter than a shingle becomes a single shingle, a text with
    no words matches only exact duplicates, and long texts are compared in full. Empty input returns no rows. Output
    columns overwrite input columns with the same names.
    """

    def build_result_columns(match: Column) -> dict[str, Column]:
        return {
            "class_id": F.coalesce(match["class_id"], F.col("doc_id")),
            "class_size": F.coalesce(match["class_size"], F.lit(1)),
            "is_representative": F.coalesce(match["is_representative"], F.lit(True)),
        }

    return join_lookup_results(
        documents,
        row_key(),
        _find_cluster_members(documents, settings),
        build_result_columns,
    )


def drop_near_duplicates(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Keep exactly one row per cluster found by :func:`mark_near_duplicates`, with its columns unchanged."""
    key_col = unique_column_name(documents, "key")
    keyed = documents.withColumn(key_col, row_key())
    members = _find_cluster_members(documents, settings).withColumnRenamed(
        "key", key_col
    )
    is_duplicated = F.col("repeats") > 1
    unique_rows = keyed.join(
        members.filter(is_duplicated | ~F.col("is_representative")).select(key_col),
        key_col,
        "left_anti",
    )
    duplicate_keys = members.filter(is_duplicated & F.col("is_representative")).select(
        key_col
    )
    if duplicate_keys.isEmpty():
        return unique_rows.drop(key_col)
    deduplicated = first_per_key(
        keyed.join(duplicate_keys, key_col, "left_semi"),
        [key_col],
        [F.struct("*").cast("string")],
    )
    return unique_rows.union(deduplicated).drop(key_col)


def _find_cluster_members(documents: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return the cluster assignment and row count for each row ``key``, excluding single-row clusters."""
    spark = documents.sparkSession
    path = new_scratch_path(spark, "duplicate-classes")
    with scratch_space(spark), _eager_shuffle_cleanup(spark):
        texts = documents.select(
            row_key().alias("key"),
            "doc_id",
            digest(text_or_empty()).alias("digest"),
            "text",
        )
        rows = texts.groupBy("key", "doc_id", "digest").agg(
            F.count("*").alias("repeats"),
            F.max(F.octet_length(text_or_empty())).alias("n_bytes"),
        )
        rows = materialize(rows, "digests")
        distinct_texts = rows.select("digest", "n_bytes").distinct()
        n_texts, n_bytes = distinct_texts.agg(
            F.count("*"), F.zeroifnull(F.sum("n_bytes"))
        ).first()
        clusters = _cluster_similar_texts(
            texts.select("digest", text_or_empty().alias("text")),
            n_texts,
            n_bytes,
            settings,
        )

        clustered = rows.join(clusters, "digest", "left").withColumn(
            "family", F.coalesce("family", "digest")
        )
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest", "key"))
        cluster_stats = clustered.groupBy("family").agg(
            representative.alias("first"), F.sum("repeats").alias("class_size")
        )
        members = join_aggregate(
            clustered, cluster_stats.filter(F.col("class_size") > 1), "family", "inner"
        ).select(
            "key",
            "repeats",
            F.col("first.doc_id").alias("class_id"),
            "class_size",
            (F.col("key") == F.col("first.key")).alias("is_representative"),
        )
        members.hint("rebalance").write.parquet(path)
    return spark.read.schema(members.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable immediate shuffle file cleanup, which is safe because every step materializes its output."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _cluster_similar_texts(
    texts: DataFrame, n_texts: int, n_bytes: int, settings: DedupSettings
) -> DataFrame:
    """Return each candidate text's ``digest`` and the ID of its connected component, as ``family``."""
    threshold = settings.threshold - _FLOAT_TOLERANCE
    vectors = build_shingle_vectors(
        texts, n_texts, n_bytes, settings.shingle_words, threshold
    )
    # A candidate above this weight cannot meet the threshold, even if it contains all of the text's shared features.
    max_match_weight = F.col("shared") * (1 + 1 / threshold) - F.col("weight")
    vectors = materialize(vectors.withColumn("reach", max_match_weight), "vectors")
    followers = materialize(
        _find_bucket_followers(
            _compute_signatures(vectors, settings), settings.tile_features
        ),
        "followers",
    )

    initial_components = connected_components(
        _links(_build_leader_tiles(followers), vectors, threshold)
    )
    grouped = _relabel_groups(
        followers.withColumn("group", F.col("text_id")), initial_components
    )
    tile_assignments = _build_remaining_tiles(
        grouped, vectors, threshold, settings.tile_features
    )
    merged_components = connected_components(
        _links(tile_assignments, vectors, threshold)
    )

    labeled = _relabel_groups(
        _relabel_groups(
            vectors.select("digest", F.col("text_id").alias("group")),
            initial_components,
        ),
        merged_components,
    )
    return materialize(
        labeled.select(
            "digest", F.col("group").cast("string").cast("binary").alias("family")
        ),
        "families",
    )


def _compute_signatures(vectors: DataFrame, settings: DedupSettings) -> DataFrame:
    """Compute each vector's LSH ``buckets`` and summary statistics, dropping the large vector columns."""
    minhash = WeightedMinHash(settings.bands, settings.rows)

    @F.arrow_udf("array<long>")
    def compute_buckets(features: pa.Array, weights: pa.Array) -> pa.Array:
        bucket_keys = [
            minhash.buckets(
                np.frombuffer(row_features.as_buffer(), np.uint64),
                np.frombuffer(row_weights.as_buffer(), np.float32),
            )
            for row_features, row_weights in zip(features, weights)
        ]
        return pa.array(bucket_keys, pa.list_(pa.int64()))

    n_features = F.octet_length("weights") / 4
    signatures = vectors.select(
        "text_id",
        "weight",
        "reach",
        (n_features + _FEATURES_PER_ROW).alias("size"),
        (F.col("weight") / n_features).alias("rarity"),
        compute_buckets("features", "weights").alias("buckets"),
    )
    return materialize(signatures, "signatures")


def _find_bucket_followers(signatures: DataFrame, tile_features: int) -> DataFrame:
    """Return each bucket's texts, excluding its ``leader`` and texts whose weight bound rules out any match."""
    members = signatures.withColumn("bucket", F.explode("buckets"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min(F.struct("rarity", "text_id"))["text_id"].alias("leader"),
        F.min("weight").alias("lightest"),
        F.ceil(F.sum("size") / tile_features).alias("chunks"),
        F.count("*").alias("members"),
    )
    joined = join_aggregate(
        members, bucket_stats.filter(F.col("members") > 1), "bucket", "inner"
    )
    followers = joined.filter(
        (F.col("text_id") != F.col("leader")) & (F.col("reach") >= F.col("lightest"))
    )
    return followers.select("bucket", "text_id", "size", "leader", "chunks")


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Build tiles that compare a leader with a chunk of its followers, deduplicating pairs across buckets."""
    pairs = followers.groupBy("leader", "text_id").agg(F.max("chunks").alias("chunks"))
    tile_key = F.array("leader", F.pmod(F.xxhash64("text_id"), "chunks"))
    tile_assignments = pairs.select(
        tile_key.alias("tile"),
        "leader",
        F.explode(F.array("leader", "text_id")).alias("text_id"),
    )
    is_probe = F.col("text_id") == F.col("leader")
    return tile_assignments.select(
        "tile", "text_id", F.col("text_id").alias("group"), is_probe.alias("probe")
    ).distinct()


def _build_remaining_tiles(
    grouped: DataFrame, vectors: DataFrame, threshold: float, tile_features: int
) -> DataFrame:
    """Build tiles for each bucket's unresolved pairs, prefix-filtering buckets whose probes span multiple chunks."""
    members = materialize(
        _filter_unresolved_buckets(
            grouped.withColumn("leads", F.lit(True)), tile_features
        ),
        "unsettled",
    )
    is_oversized = F.col("probe_chunks") > 1
    oversized = members.filter(is_oversized).select("text_id", "group", "size")
    tile_assignments = _build_tiles(members.filter(~is_oversized))
    if oversized.isEmpty():
        return tile_assignments
    prefix_buckets = materialize(
        _build_prefix_buckets(vectors.join(oversized.distinct(), "text_id"), threshold),
        "prefixes",
    )
    return tile_assignments.union(
        _build_tiles(_filter_unresolved_buckets(prefix_buckets, tile_features))
    )


def _build_prefix_buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """Explode each text into one row per feature that could be the rarest one it shares with a similar text.

    The overlap of two texts lies entirely at or after that feature. It must be at least ``threshold`` of each text's
    weight, and a larger fraction of the lower weight. ``leads`` marks buckets where this text could be the lighter one.
    """

    @F.arrow_udf("array<struct<bucket long, leads boolean>>")
    def compute_prefixes(features: pa.Array, weights: pa.Array) -> pa.Array:
        prefixes = []
        for row_features, row_weights in zip(features, weights):
            suffix_sums = np.frombuffer(row_weights.as_buffer(), np.float32)[
                ::-1
            ].cumsum(dtype=float)[::-1]
            fractions = (
                suffix_sums[suffix_sums >= threshold * suffix_sums[0]] / suffix_sums[0]
            )
            buckets = np.frombuffer(row_features.as_buffer(), np.int64, len(fractions))
            prefixes.append(
                list(
                    zip(
                        buckets.tolist(),
                        (fractions >= 2 * threshold / (1 + threshold)).tolist(),
                    )
                )
            )
        return pa.array(
            prefixes, pa.list_(pa.struct({"bucket": pa.int64(), "leads": pa.bool_()}))
        )

    return texts.select(
        "text_id",
        "group",
        "size",
        F.inline_outer(compute_prefixes("features", "weights")),
    )


def _filter_unresolved_buckets(members: DataFrame, tile_features: int) -> DataFrame:
    """Keep the members of buckets that may contain a new edge, and flag the probe rows in ``probes``.

    A new edge must have an endpoint outside the bucket's largest group and an endpoint with ``leads`` set, so probing
    with the smaller of those two sets is sufficient. Buckets with identical members are deduplicated.
    """
    member_hashes = {
        f"roll{seed}": F.xxhash64(F.lit(seed), "text_id", "leads") for seed in range(2)
    }
    group_stats = members.groupBy("bucket", "group").agg(
        F.sum("size").alias("size"),
        F.sum(F.col("size") * F.col("leads").cast("int")).alias("leading"),
        *(
            F.bit_xor(member_hash).alias(name)
            for name, member_hash in member_hashes.items()
        ),
    )
    other_groups_size = F.sum("size") - F.max("size")
    leading_size = F.sum("leading")
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.when(
            other_groups_size <= leading_size, F.max(F.struct("size", "group"))["group"]
        ).alias("largest"),
        F.ceil(F.least(other_groups_size, leading_size) / tile_features).alias(
            "probe_chunks"
        ),
        F.ceil(F.sum("size") / tile_features).alias("all_chunks"),
        *(F.bit_xor(name).alias(name) for name in member_hashes),
    )
    distinct_buckets = first_per_key(
        bucket_stats.filter(F.col("probe_chunks") > 0), list(member_hashes), ["bucket"]
    ).drop(*member_hashes)
    is_probe = F.coalesce(F.col("group") != F.col("largest"), "leads")
    return join_aggregate(members, distinct_buckets, "bucket", "inner").withColumn(
        "probes", is_probe
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each chunk of a bucket's probes with each chunk of all its texts."""
    is_probe = F.col("probe")
    both_sides = members.withColumn(
        "probe", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    candidates = both_sides.filter(~is_probe | F.col("probes"))
    chunk_id = F.pmod(
        F.xxhash64("text_id"),
        F.when(is_probe, F.col("probe_chunks")).otherwise(F.col("all_chunks")),
    )
    n_opposite_chunks = F.when(is_probe, F.col("all_chunks")).otherwise(
        F.col("probe_chunks")
    )
    tile_key = F.when(is_probe, F.array("bucket", chunk_id, "facing")).otherwise(
        F.array("bucket", "facing", chunk_id)
    )
    tile_assignments = candidates.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), n_opposite_chunks - 1))
    )
    return tile_assignments.select(tile_key.alias("tile"), "text_id", "group", "probe")


def _links(seats: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return enough edges between groups to connect each probe to every similar text in its tile.

    ``seats`` holds the assignments of texts to tiles.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _SMALL_ROW_COUNT)
            for batch in batches
            for offset in range(0, len(batch), _SMALL_ROW_COUNT)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        edges = [
            edge
            for _, tile in groupby(rows, itemgetter("tile"))
            for edge in _find_similar_pairs(list(tile), threshold)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    projected_vectors = vectors.select(
        "text_id", "features", "weights", "weight", "reach"
    )
    tile_vectors = join_aggregate(projected_vectors, seats, "text_id", "inner")
    return (
        tile_vectors.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_candidates, "one long, other long")
    )


def _find_similar_pairs(
    tile: list[dict], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield pairs of groups to merge, comparing each probe with all targets by exact weighted Jaccard similarity."""
    tile.sort(key=itemgetter("probe", "text_id"))
    n_targets = sum(not row["probe"] for row in tile)
    features = np.frombuffer(b"".join(row["features"] for row in tile), np.uint64)
    weights = np.frombuffer(
        b"".join(row["weights"] for row in tile), np.float32
    ).astype(float)
    offsets = np.cumsum([0, *(len(row["weights"]) // 4 for row in tile)])
    groups, total_weights, max_match_weights = (
        np.array([row[name] for row in tile]) for name in ("group", "weight", "reach")
    )
    distinct_features, codes = np.unique(features, return_inverse=True)
    for probe in range(n_targets, len(tile)):
        is_candidate = (
            (groups != groups[probe])
            & (total_weights <= max_match_weights[probe])
            & (total_weights[probe] <= max_match_weights)
        )[:n_targets]
        if not is_candidate.any():
            continue
        probe_vector = np.zeros(len(distinct_features))
        probe_vector[codes[offsets[probe] : offsets[probe + 1]]] = weights[
            offsets[probe] : offsets[probe + 1]
        ]
        overlap = np.add.reduceat(
            np.minimum(
                probe_vector[codes[: offsets[n_targets]]], weights[: offsets[n_targets]]
            ),
            offsets[:n_targets],
        )
        is_similar = is_candidate & (
            overlap
            >= threshold * (total_weights[:n_targets] + total_weights[probe] - overlap)
        )
        matched_groups = np.unique(groups[:n_targets][is_similar])
        yield from ((groups[probe], group) for group in matched_groups)
        groups[np.isin(groups, matched_groups)] = groups[probe]


def _relabel_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``group`` with its component ID from ``components``, leaving unmatched groups unchanged."""
    joined = rows.join(components.withColumnRenamed("node", "group"), "group", "left")
    return joined.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )
