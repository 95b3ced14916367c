"""Helpers for adding an operator's result columns to a documents DataFrame with arbitrary other columns."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from slateworks.operators.relational import join_salted, unique_column_name

SLICE_BYTES = 3 << 20
MAX_PARTITIONS = 1 << 16


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def digest(value: Column) -> Column:
    """Return a string's SHA-256 hash truncated to 16 bytes. Collisions are negligible at any realistic corpus size."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key(*extra_cols: Column) -> Column:
    """Build a non-null row key from ``doc_id``, ``extra_cols`` and text. The id avoids skew from duplicate texts."""
    return digest(
        F.concat(
            F.xxhash64("doc_id", *extra_cols).cast("string"),
            F.lit(":"),
            text_or_empty(),
        )
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. ``explode`` ensures it is evaluated once, regardless of downstream filters."""
    temp_name = unique_column_name(rows, "results")
    struct_df = rows.withColumn(temp_name, F.explode(F.array(struct_col)))
    return (
        struct_df.drop(*struct_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def join_lookup_results(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``lookup_df``, which must be unique on ``key``, and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matched row as a struct, or null if there is no match. For skewed keys, pass
    ``counts`` with the ``count`` of each ``key``; rows with hot keys are then salted by ``doc_id``.
    """
    key_name = unique_column_name(rows, "key")
    match_name = unique_column_name(rows, "found")
    struct_df = lookup_df.select(
        F.col("key").alias(key_name),
        F.struct(*lookup_df.drop("key").columns).alias(match_name),
    )
    keyed_df = rows.withColumn(key_name, key)
    if counts is None:
        joined_df = keyed_df.join(struct_df, key_name, "left")
    else:
        counts = counts.withColumnRenamed("key", key_name)
        joined_df = join_salted(
            keyed_df, struct_df, key_name, ["doc_id"], "left", counts=counts
        )
    return joined_df.withColumns(build_columns(F.col(match_name))).drop(
        key_name, match_name
    )


def repartition_by_group(rows: DataFrame, number: str, num_groups: int) -> DataFrame:
    """Repartition evenly by the group id column ``number``, whose values must be less than ``num_groups``.

    Each group gets its own partition, capped at ``MAX_PARTITIONS`` because Spark tracks every shuffle partition for
    every map task. Above the cap, a task processes several groups sequentially.
    """
    return rows.repartitionById(min(num_groups, MAX_PARTITIONS), number)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``slice_bytes`` to bound a task's memory usage.

    Python workers are reused across tasks, so unused memory held by the Arrow memory pools is released first.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so each holds about ``slice_bytes`` of ``text``, which must be non-null."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], slice_bytes)
    )


def analyse_texts(
    documents: DataFrame,
    analyse: Callable[[list[str]], Sequence[tuple]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``analyse``, which returns one tuple per text. Does not shuffle."""
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def analyse_udf(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(analyse(texts[chunk].to_pylist()), arrow_type)
            for chunk in text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return with_struct_fields(documents, analyse_udf(text_or_empty()))
