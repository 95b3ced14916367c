"""Running totals and exact ranks that stay parallel under key skew.

A standard window sorts all rows of a key in one task, which adaptive query execution cannot split. This module uses
a bounded sample to detect skewed keys and range-partition them into slices of similar size. Each slice is a separate
window partition, starting with an extra offset row that holds the totals of all preceding slices.
The sample only determines the slice boundaries: results are exact for any boundaries.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slateworks.workspace import materialize, get_shuffle_partitions

# Groups with at most this many rows are not worth splitting.
SMALL_GROUP_SETTING = "spark.slateworks.smallGroupRows"
SMALL_GROUP_ROWS = 20_000

# Constant grouping column added by :func:`as_global_group`.
GLOBAL_GROUP_KEY = "_everything"

_SLICES_PER_PARTITION = 4
_MIN_SLICES, _MAX_SLICES = 64, 16_384
_SAMPLED_ROWS_PER_SLICE = 16

_SLICE = "_slice"
_IS_INPUT = "_is_input"
_GRAIN = "_grain"
_PLACE = "_place"


class RunningTotal(NamedTuple):
    """An integer or boolean ``amount`` to accumulate, further partitioned by the ``within`` columns."""

    amount: Column
    within: tuple[str, ...] = ()


@dataclass(frozen=True)
class RowSample:
    """A driver-side sample of selected columns. Its size depends on cluster parallelism rather than table size."""

    rows: list[dict]
    small_group: float

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], row_count: int | None = None
    ) -> "RowSample":
        """Sample ``df``. The sample can be reused for any grouping and ordering over ``columns``."""
        row_count = df.count() if row_count is None else row_count
        small_group_rows = int(
            df.sparkSession.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS))
        )
        if row_count <= small_group_rows:
            return cls([], 0)
        num_slices = min(
            max(
                _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
                _MIN_SLICES,
            ),
            _MAX_SLICES,
        )
        fraction = min(1.0, num_slices * _SAMPLED_ROWS_PER_SLICE / row_count)
        sampled = df.select(*columns).sample(fraction, seed=0).toArrow().drop_null()
        return cls(sampled.to_pylist(), small_group_rows * fraction)

    def cuts(
        self,
        keys: Sequence[str],
        order: Sequence[str],
        every: int = _SAMPLED_ROWS_PER_SLICE,
    ) -> list[tuple]:
        """Return the slice boundaries for large groups as ascending ``(*keys, *order)`` tuples.

        Boundaries use the shortest prefix of ``order`` that keeps them unique, so fewer columns are read.
        """
        sort_keys = sorted(
            tuple(row[name] for name in (*keys, *order)) for row in self.rows
        )
        starts, boundaries = [], []
        for _, members in groupby(
            sort_keys, key=lambda sort_key: sort_key[: len(keys)]
        ):
            group = list(members)
            if len(group) > self.small_group:
                starts.append(group[0])
                boundaries += group[every::every]
        for prefix_len in range(len(keys) + 1, len(keys) + len(order)):
            if len({sort_key[:prefix_len] for sort_key in starts + boundaries}) == len(
                starts + boundaries
            ):
                return [boundary[:prefix_len] for boundary in boundaries]
        return boundaries


def totals_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, RunningTotal],
    sample: RowSample | None = None,
) -> DataFrame:
    """Add each of ``totals`` as a running sum per ``keys``, sorted by ``order`` and excluding the current row.

    ``order`` must be unique within each key; for global totals see :func:`as_global_group`. ``rows`` is
    read more than once, so it should be a scan or a materialized table.
    """
    boundaries = (sample or RowSample.of(rows, [*keys, *order])).cuts(keys, order)
    amounts = {name: total.amount.cast("long") for name, total in totals.items()}
    df = rows.withColumns({**amounts, _IS_INPUT: F.lit(True)})
    if boundaries:
        df = with_slice_number(df, [*keys, *order], boundaries, _SLICE)
        is_skewed = F.col(keys[0]).isin(*{boundary[0] for boundary in boundaries})
        offset_rows = _slice_offsets(df.filter(is_skewed), keys, totals).withColumn(
            _IS_INPUT, F.lit(False)
        )
        df, keys = df.unionByName(offset_rows, allowMissingColumns=True), [
            *keys,
            _SLICE,
        ]
    # Apply the coarsest window first so finer ones reuse its shuffle. Offset rows have null sort keys and sort first.
    for within, names in _group_totals_by_grain(totals).items():
        df = df.withColumns(
            {name: _sum_before(name, [*keys, *within], order) for name in names}
        )
    return df.filter(_IS_INPUT).drop(_SLICE, _IS_INPUT)


def as_global_group(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` with the constant key :data:`GLOBAL_GROUP_KEY`, which is split like any other when large."""
    return materialize(rows.withColumn(GLOBAL_GROUP_KEY, F.lit(True)), label)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    start: int = 0,
) -> DataFrame:
    """Add a row number beginning at ``start``, partitioned by ``keys`` and sorted by ``order``."""
    return totals_before(rows, keys, order, {name: RunningTotal(F.lit(1))}).withColumn(
        name, F.col(name) + start
    )


def sort_key_at_offset(
    rows: DataFrame, order: Sequence[str], offset: int, row_count: int
) -> tuple:
    """Return the ``order`` values of the row at zero-based ``offset`` in sort order, without a global sort.

    Each pass counts the rows per slice and keeps only the slice containing the target row, until it is small enough.
    """
    rows = rows.select(*order)
    while boundaries := RowSample.of(rows, order, row_count).cuts([], order, every=2):
        sizes = dict(
            with_slice_number(rows, order, boundaries, _SLICE)
            .groupBy(_SLICE)
            .count()
            .collect()
        )
        target_slice = 0
        while offset >= sizes.get(target_slice, 0) and target_slice < len(boundaries):
            offset -= sizes.get(target_slice, 0)
            target_slice += 1
        if sizes[target_slice] == row_count:
            raise ValueError(f"The columns {list(order)} do not tell the rows apart.")
        if target_slice > 0:
            rows = rows.filter(~sorts_before(order, boundaries[target_slice - 1]))
        if target_slice < len(boundaries):
            rows = rows.filter(sorts_before(order, boundaries[target_slice]))
        row_count = sizes[target_slice]
    return tuple(
        rows.orderBy(*order).offset(offset).limit(1).toArrow().to_pylist()[0].values()
    )


def sorts_before(order: Sequence[str], values: Sequence) -> Column:
    """Test whether a row sorts strictly before ``values``, comparing column by column to allow predicate pushdown."""
    column, value = F.col(order[0]), F.lit(values[0])
    if len(values) == 1:
        return column < value
    return (column < value) | ((column == value) & sorts_before(order[1:], values[1:]))


def with_slice_number(
    rows: DataFrame, columns: Sequence[str], boundaries: list[tuple], name: str
) -> DataFrame:
    """Add each row's slice number: the count of ``boundaries`` at or before its sort key.

    Uses a binary search, unrolled so that Spark can compile it. Each step determines one bit of the slice number.
    """
    columns = columns[: len(boundaries[0])]
    pivots_type = ArrayType(rows.select(*columns).schema)
    slice_idx = F.col(name)
    rows = rows.withColumns({_PLACE: F.struct(*columns), name: F.lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = [
            dict(zip(columns, boundary, strict=True))
            for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        ]
        pivot = F.get(
            F.from_json(
                F.lit(json.dumps(pivots, default=datetime.isoformat)), pivots_type
            ),
            slice_idx,
        )
        rows = rows.withColumn(
            name, 2 * slice_idx + F.when(pivot <= F.col(_PLACE), 1).otherwise(0)
        )
    return rows.drop(_PLACE)


def _group_totals_by_grain(
    totals: Mapping[str, RunningTotal],
) -> dict[tuple[str, ...], list[str]]:
    """Group the names of ``totals`` by their ``within`` columns, coarsest grain first."""
    grains = sorted({total.within for total in totals.values()})
    return {
        grain: [name for name, total in totals.items() if total.within == grain]
        for grain in grains
    }


def _sum_before(
    value_col: str, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def _slice_offsets(
    sliced: DataFrame, keys: Sequence[str], totals: Mapping[str, RunningTotal]
) -> DataFrame:
    """Build offset rows holding the sums of all preceding slices, for each slice and grain of ``totals``."""
    grains = list(_group_totals_by_grain(totals))
    grain_cols = sorted({column for grain in grains for column in grain})

    def sum_at_grain(name: str) -> Column:
        matches = F.lit(True)
        for column in grain_cols:
            matches &= F.grouping(column) == int(column not in totals[name].within)
        return F.when(matches, F.sum(name)).alias(name)

    per_slice = sliced.groupingSets(
        [[*keys, _SLICE, *grain] for grain in grains], *keys, _SLICE, *grain_cols
    ).agg(F.grouping_id().alias(_GRAIN), *[sum_at_grain(name) for name in totals])
    offsets = {
        name: _sum_before(name, [*keys, _GRAIN, *grain_cols], [_SLICE])
        for name in totals
    }
    return per_slice.withColumns(offsets).drop(_GRAIN)
