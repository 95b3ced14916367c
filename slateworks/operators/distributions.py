"""Exact order statistics, computed from a histogram of distinct values so that ties do not cause data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.functions.events import sum_or_zero
from slateworks.functions.scores import rate_or_zero
from slateworks.operators.ordering import (
    GLOBAL_GROUP_KEY,
    RunningTotal,
    as_global_group,
    totals_before,
)
from slateworks.operators.relational import join_salted, with_scalar_aggregates


def value_rank_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Per group and distinct value, count equal rows (``tied``), smaller rows (``below``) and the ``group_size``."""
    histogram = _histogram(rows, keys, value_col)
    ranked = _with_count_below(histogram, keys, value_col)
    groups = histogram.groupBy(*keys).agg(
        F.sum("tied").alias("group_size"), F.count("*").alias("count")
    )
    if not keys:
        return with_scalar_aggregates(ranked, groups.drop("count"))
    return join_salted(
        ranked, groups.drop("count"), list(keys), [value_col], "left", counts=groups
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``group_size`` and the named, linearly interpolated quantiles of ``value_col`` per group, ignoring nulls.

    Spark's ``percentile`` gives the same results, but holds all of a group's distinct values in one task's memory.
    """

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= position, F.col(value_col)))

    def quantile(q: float) -> Column:
        position = (F.col("group_size") - 1) * q
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        value_rank_counts(rows.filter(F.col(value_col).isNotNull()), keys, value_col)
        .groupBy(*keys)
        .agg(
            sum_or_zero("tied").alias("group_size"),
            *[quantile(q).alias(name) for name, q in quantiles.items()]
        )
    )


def with_descending_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a greater ``value_col``.

    ``rows`` is read twice. Many catalog items tie at zero clicks, so large ties are salted by their other columns to
    spread them across tasks.
    """
    negated = rows.withColumn("_negated", -F.col(value_col))
    histogram = _histogram(negated, keys, "_negated")
    ranks = _with_count_below(histogram, keys, "_negated")
    tie_counts = histogram.withColumnRenamed("tied", "count")
    ranked = join_salted(
        negated, ranks, [*keys, "_negated"], rows.columns, "left", counts=tie_counts
    )
    return ranked.select(*rows.columns, (F.col("below") + 1).alias(output_col))


def gini(value_col: str) -> Column:
    """Aggregate :func:`value_rank_counts` to a Gini coefficient: 0 for equal values, near 1 if one row dominates."""
    mass = F.col("tied") * F.col(value_col).cast("double")
    below_minus_above = 2 * F.col("below") + F.col("tied") - F.col("group_size")
    return rate_or_zero(
        F.sum(mass * below_minus_above), F.sum(mass * F.col("group_size"))
    )


def sum_of_largest(value_col: str, top_n: Column) -> Column:
    """Aggregate :func:`value_rank_counts` to the sum of the ``top_n`` largest values."""
    count_above = F.col("group_size") - F.col("below") - F.col("tied")
    return sum_or_zero(
        F.col(value_col) * F.least("tied", F.greatest(top_n - count_above, F.lit(0)))
    )


def _histogram(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return as_global_group(
        rows.groupBy(*keys, value_col).agg(F.count("*").alias("tied")), "histogram"
    )


def _with_count_below(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    return totals_before(
        histogram,
        keys or [GLOBAL_GROUP_KEY],
        [value_col],
        {"below": RunningTotal(F.col("tied"))},
    ).drop(GLOBAL_GROUP_KEY)
