"""Parquet tables hash-partitioned by key, so that a lookup reads only the buckets containing its keys.

The bucket count scales with the row count, so lookup cost stays roughly constant as the table grows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from slateworks.sources import files

BUCKET_ROWS_CONF_KEY = "spark.slateworks.bucketRows"
DEFAULT_ROWS_PER_BUCKET = 20_000
MAX_BUCKETS = 1 << 16

_BUCKET_COL = "bucket"


def create_bucket_writer(
    rows: DataFrame, key: str, row_count: int
) -> tuple[DataFrameWriter, int]:
    """Return a writer that produces one file per bucket, sorted by ``key``, and the bucket count (a power of two)."""
    required_buckets = math.ceil(
        max(row_count, 1)
        / int(
            rows.sparkSession.conf.get(
                BUCKET_ROWS_CONF_KEY, str(DEFAULT_ROWS_PER_BUCKET)
            )
        )
    )
    num_buckets = min(1 << (required_buckets - 1).bit_length(), MAX_BUCKETS)
    bucketed_df = rows.withColumn(
        _BUCKET_COL, _bucket_id(key, num_buckets)
    ).repartitionById(num_buckets, _BUCKET_COL)
    return (
        bucketed_df.sortWithinPartitions(_BUCKET_COL, key).write.partitionBy(
            _BUCKET_COL
        ),
        num_buckets,
    )


def get_bucket_paths(
    bucket_counts: Mapping[str, int], lookup_keys: DataFrame, key: str
) -> list[str]:
    """Return the paths that may contain ``lookup_keys``, given bucket counts by table path, without listing others.

    Only bucket IDs are collected, so at most ``MAX_BUCKETS`` values reach the driver regardless of the key count.
    """
    max_bucket_count = max(bucket_counts.values(), default=1)
    paths = []
    bucket_ids = (
        [
            row[0]
            for row in lookup_keys.select(_bucket_id(key, max_bucket_count))
            .distinct()
            .collect()
        ]
        if max_bucket_count > 1
        else [0]
    )
    for table_path, num_buckets in bucket_counts.items():
        bucket_paths = sorted(
            {
                f"{table_path}/{_BUCKET_COL}={bucket_id % num_buckets}"
                for bucket_id in bucket_ids
            }
        )
        paths += (
            [table_path]
            if len(bucket_paths) == num_buckets
            else [
                path
                for path in bucket_paths
                if files.exists(lookup_keys.sparkSession, path)
            ]
        )
    return paths


def _bucket_id(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
