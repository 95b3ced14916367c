"""Deterministic holdout splitting and sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5
_HASH_RANGE = 1 << 62


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set used for model evaluation, or null if ``doc_id`` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows deterministically by content hash.

    Rows are prefiltered to about twice the limit to bound the input to the final deduplication and sort.
    """
    row_hash = F.pmod(F.xxhash64(*rows.columns), F.lit(_HASH_RANGE))
    cutoff = min(_HASH_RANGE, _HASH_RANGE * 2 * limit // max(rows.count(), 1))
    return rows.filter(row_hash < cutoff).distinct().orderBy(row_hash).limit(limit)
