"""Skew-tolerant joins, deduplication and top-k operators."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.workspace import materialize, get_shuffle_partitions, get_task_slots

ROWS_PER_SALT = 20_000
BROADCAST_BYTES = 64 << 20

_HOT_KEYS_PER_PARTITION = 4
_SAMPLES_PER_SALT = 20


def join_aggregate(
    rows: DataFrame,
    aggregate: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, which may be skewed, to an aggregate with one row per key.

    By default Spark runs the join in the final aggregation stage, where it has no size statistics for the aggregate
    and cannot split skewed partitions. The rebalance hint forces a stage boundary, so adaptive query execution (AQE)
    broadcasts the aggregate if its runtime size is small, and otherwise splits the skewed partitions of ``rows``.
    """
    return rows.join(aggregate.hint("rebalance"), on, how)


def join_broadcast_or_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "left",
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup``, using a broadcast join if it is small, else :func:`join_salted`.

    The lookup is broadcast if its JSON size is at most ``BROADCAST_BYTES``. Salting scans ``rows`` twice, so it is
    materialized first, unless the caller knows a rescan is cheap and passes uniquely identifying ``row_id`` columns.
    """
    if (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), on, how)
    row_id_col = unique_column_name(rows, "_row")
    if not row_id:
        rows = materialize(
            rows.withColumn(row_id_col, F.monotonically_increasing_id()), "numbered"
        )
        row_id = [row_id_col]
    return join_salted(
        rows, lookup, on, row_id, how, counts=estimated_counts(rows, on, row_id)
    ).drop(row_id_col)


def with_salt(rows: DataFrame, key: str, row_id: str, rows_per_salt: int) -> DataFrame:
    """Add a ``salt`` column that splits each ``key`` into buckets of up to roughly ``rows_per_salt`` rows.

    Only hot keys need more than one bucket. There are few of them, so AQE broadcasts them once their size is known.
    """
    hot_keys = (
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_groups"))
        .filter(F.col("_groups") > 1)
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(row_id), "_groups"))
    return join_aggregate(rows, hot_keys, key).select(*rows.columns, salt.alias("salt"))


def estimated_counts(
    rows: DataFrame, on: str | list[str], row_id: Sequence[str]
) -> DataFrame:
    """Estimate the ``count`` per key for hot key detection, shuffling a thousandth as much as an exact count.

    Rows are sampled by a hash of their key and ``row_id``, so the sample is deterministic across task retries.
    """
    keys = _normalize_join_keys(on)
    scale_factor = ROWS_PER_SALT // _SAMPLES_PER_SALT
    sampled = rows.filter(F.pmod(F.xxhash64(*keys, *row_id), scale_factor) == 0)
    return sampled.groupBy(*keys).agg((scale_factor * F.count("*")).alias("count"))


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    row_id: Sequence[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a ``left``, ``left_semi`` or ``inner`` join that salts hot keys across tasks, regardless of Spark config.

    Key frequencies are computed from ``rows`` unless ``counts`` is given; inaccurate counts only affect performance.
    The ``lookup`` rows of the most frequent keys are replicated once per salt. Those keys are broadcast and capped at
    four per shuffle partition, since any other key has under a quarter of an average partition's rows. Rows with a
    null join key never match and are distributed across all partitions.
    """
    keys = _normalize_join_keys(on)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    salt_col = unique_column_name(rows, "_salt")
    num_salts_col = unique_column_name(rows, "_salts")
    counts = (rows.groupBy(*keys).count() if counts is None else counts).filter(
        F.col("count") > rows_per_salt
    )
    top_key_counts = counts.orderBy(F.desc("count"), *keys).limit(
        _HOT_KEYS_PER_PARTITION * num_partitions
    )
    required_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(num_partitions)
    )
    hot_keys = F.broadcast(
        top_key_counts.select(*keys, required_salts.alias(num_salts_col))
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))

    def add_salt(df: DataFrame, value: Column) -> DataFrame:
        return (
            df.join(hot_keys, keys, "left")
            .withColumn(salt_col, value)
            .drop(num_salts_col)
        )

    has_null_key = reduce(or_, map(F.isnull, keys))
    salted_rows = add_salt(
        rows,
        F.pmod(
            F.xxhash64(*row_id),
            F.when(has_null_key, num_partitions).otherwise(num_salts),
        ),
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def anti_join_large_table(
    rows: DataFrame, large_table: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the ``rows`` whose keys are missing from a much larger table. ``rows`` is scanned twice.

    A plain anti join would shuffle the large table. Running a semi join first lets Spark broadcast the keys instead,
    provided their runtime size is small enough.
    """
    existing_keys = large_table.select(*keys).join(
        rows.select(*keys), keys, "left_semi"
    )
    return rows.join(existing_keys, keys, "left_anti")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows for a hot key.
    """
    ranked = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= k)


def leaderboard(counts: DataFrame, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` items by ``measure`` with a 1-based ``rank``, breaking ties by ``item_id``."""
    top_items = counts.orderBy(F.desc(measure), "item_id").limit(k)
    sorted_items = top_items.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col(measure), "item_id", measure))
        ).alias("board")
    )
    ranked = sorted_items.select(F.posexplode("board").alias("place", "leader"))
    return ranked.select(
        "leader.item_id", f"leader.{measure}", (F.col("place") + 1).alias("rank")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Duplicates are also dropped before the shuffle."""
    rank_col = unique_column_name(rows, "_place")
    return top_per_group(rows, keys, order_by, 1, rank_col).drop(rank_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_cols = {column.lower() for column in rows.columns}
    while name in existing_cols:
        name += "_"
    return name


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores, where AQE would otherwise coalesce it."""
    task_slots = get_task_slots(rows.sparkSession)
    # Spark optimizes away a repartition matching the previous shuffle, so the count must differ from the session's.
    tasks_per_slot = (
        3 if 2 * task_slots == get_shuffle_partitions(rows.sparkSession) else 2
    )
    return rows.repartition(tasks_per_slot * task_slots, *keys)


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so the optimizer does not inline it into downstream filters."""
    return (
        rows.withColumn("_once", F.array(value))
        .withColumn(name, F.explode_outer("_once"))
        .drop("_once")
    )


def with_scalar_aggregates(rows: DataFrame, *aggregates: DataFrame) -> DataFrame:
    """Add the columns of single-row aggregates to every row, using scalar subqueries."""
    for aggregate in aggregates:
        rows = rows.withColumn(
            "_totals", aggregate.select(F.struct("*")).scalar()
        ).select(*rows.columns, "_totals.*")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _normalize_join_keys(on: str | list[str]) -> list[str]:
    return [on] if isinstance(on, str) else on
