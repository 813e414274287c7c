"""Skew-tolerant window functions over ordered groups of any size.

A plain window sends each group to one task, which fails when one order or one topic partition
holds a third of all rows. This module range-partitions hot groups into consecutive slices. Each
slice is windowed independently, then merged with carry-over values from its group's other slices.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    count,
    from_json,
    get,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from changeflow.functions.rows import all_of
from changeflow.operators.skew import find_split_points, group_hash, lookup_join
from changeflow.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per slice and merged across a group's slices.

    Attributes:
        value: The input expression, evaluated for each row.
        over: Computes the result from values in an ordered window.
        summarise: Aggregates a slice's values, given their sort keys, into a single value.
        merge: Combines the result from the row's own slice with the carry-over from the others.
        ignores_copies: Whether a slice's summary is unaffected by duplicate rows.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    ignores_copies: bool = True


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def latest_before(value: Column) -> WindowFunction:
    """Return the last non-null ``value`` among the preceding rows."""
    return WindowFunction(
        value,
        over=lambda col, window: last(col, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda col, sort_key: max_by(col, when(col.isNotNull(), sort_key)),
        merge=coalesce,
    )


def max_before(value: Column) -> WindowFunction:
    """Return the maximum ``value`` among the preceding rows."""
    return WindowFunction(
        value,
        over=lambda col, window: F.max(col).over(_preceding_frame(window)),
        summarise=lambda col, _: F.max(col),
        merge=greatest,
    )


def sum_before(value: Column) -> WindowFunction:
    """Return the sum of ``value`` over the preceding rows, or 0 if there are none."""
    return WindowFunction(
        value,
        over=lambda col, window: coalesce(
            F.sum(col).over(_preceding_frame(window)), lit(0)
        ),
        summarise=lambda col, _: F.sum(col),
        merge=lambda slice_sum, carry: slice_sum + coalesce(carry, lit(0)),
        ignores_copies=False,
    )


def lead_value(value: Column) -> WindowFunction:
    """Return the next row's ``value``, or null for a group's last row.

    ``value`` must never be null.
    """
    return WindowFunction(
        value,
        over=lambda col, window: lead(col).over(window),
        summarise=min_by,
        merge=coalesce,
    )


class OrderedGroups:
    """Ordered groups of rows, shuffled into slices once so that scans can be chained.

    Args:
        df: The input rows. They are read more than once, so they should be cheap to read.
        keys: The grouping columns.
        order_by: Integer or string columns that define a total order within each group.
        drop_copies: Whether to deduplicate rows that are equal in every column.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        drop_copies: bool = False,
    ):
        split_points = find_split_points(df, keys, order_by)
        self._keys = keys
        self._order = order_by
        self._hot_groups = list(split_points)
        self._has_copies = drop_copies
        self._unshuffled = _with_slice(df, keys, order_by, split_points)

        # Duplicates always land in the same slice. If they fill it, deduplicate before the shuffle.
        has_duplicate_skew = any(
            len(set(points)) < len(points) for points in split_points.values()
        )
        sliced = self._unshuffled
        sliced = sliced.distinct() if drop_copies and has_duplicate_skew else sliced
        # Repartition explicitly, or Spark would reuse an existing partitioning by the keys alone.
        sliced = sliced.repartition(*keys, _SLICE_COLUMN)
        self._sliced = sliced.distinct() if drop_copies else sliced

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added by ``scan``."""
        return self._sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Return the groups filtered to the rows that match ``condition``."""
        return self._with_rows(self._sliced.where(condition))

    def materialized(self, *columns: str) -> OrderedGroups:
        """Select and materialize ``columns`` so that later scans do not recompute earlier ones."""
        return self._with_rows(
            materialize(self._sliced.select(*columns, _SLICE_COLUMN))
        )

    def scan(self, **window_fns: WindowFunction) -> OrderedGroups:
        """Return the groups with a column added for each window function."""
        window = Window.partitionBy(*self._keys, _SLICE_COLUMN).orderBy(*self._order)
        scanned = self._sliced.withColumns(
            {name: fn.over(fn.value, window) for name, fn in window_fns.items()}
        )
        if self._hot_groups:
            carry = F.col("_handed")
            same_slice = all_of(
                F.col(key).eqNullSafe(carry[key])
                for key in (*self._keys, _SLICE_COLUMN)
            )
            merged = {
                name: fn.merge(F.col(name), carry[name])
                for name, fn in window_fns.items()
            }
            # Safe to broadcast: one row per hot-group slice, a count that find_split_points bounds.
            carry_df = broadcast(self._handed_over(window_fns))
            scanned = scanned.join(carry_df, same_slice, "left").withColumns(merged)
        return self._with_rows(scanned.drop("_handed"))

    def _with_rows(self, sliced: DataFrame) -> OrderedGroups:
        groups = copy(self)
        groups._sliced, groups._unshuffled, groups._has_copies = sliced, sliced, False
        return groups

    def _handed_over(self, window_fns: dict[str, WindowFunction]) -> DataFrame:
        """Compute each hot-group slice's carry-over values from the group's other slices."""
        needs_dedup = self._has_copies and not all(
            fn.ignores_copies for fn in window_fns.values()
        )
        df = self._sliced if needs_dedup else self._unshuffled
        sort_key = struct(*self._order)
        summaries = (
            df.where(group_hash(self._keys).isin(self._hot_groups))
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(
                *[
                    fn.summarise(fn.value, sort_key).alias(name)
                    for name, fn in window_fns.items()
                ]
            )
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        carry_cols = [
            fn.over(F.col(name), window).alias(name) for name, fn in window_fns.items()
        ]
        return summaries.select(
            struct(*self._keys, _SLICE_COLUMN, *carry_cols).alias("_handed")
        )


def _with_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    split_points: dict[int, list[tuple]],
) -> DataFrame:
    """Add a slice ID: the number of split points at or before the row, or 0 outside hot groups."""
    df = df.withColumn(_SLICE_COLUMN, lit(0))
    if not split_points:
        return df
    key_hash = group_hash(keys)
    df = df.withColumn(
        "_position",
        when(
            key_hash.isin(list(split_points)),
            struct(key_hash.alias("_group"), *order_by),
        ),
    )
    position_type = df.schema["_position"].dataType
    sorted_points = [
        (group, *point)
        for group in sorted(split_points)
        for point in split_points[group]
    ]
    point_dicts = [dict(zip(position_type.names, point)) for point in sorted_points]
    bounds = _array_literal(point_dicts, position_type)

    # Binary search, unrolled into one projection per step to stay within whole-stage codegen.
    position = F.col("_position")
    slice_id = F.col(_SLICE_COLUMN)
    for power in reversed(range(len(sorted_points).bit_length())):
        candidate_id = slice_id + 2**power
        reaches_bound = position >= get(bounds, candidate_id - 1)
        df = df.withColumn(
            _SLICE_COLUMN, when(reaches_bound, candidate_id).otherwise(slice_id)
        )
    return df.drop("_position")


def _array_literal(items: list, item_type: DataType) -> Column:
    return from_json(lit(json.dumps(items)), ArrayType(item_type))


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **window_fns: WindowFunction,
) -> DataFrame:
    """Add a column to ``df`` for each window function; see ``OrderedGroups``."""
    return OrderedGroups(df, keys, order_by).scan(**window_fns).rows


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Number all rows consecutively from ``first``, without sorting them in one task."""
    sliced = _with_slice(df, [], order_by, find_split_points(df, [], order_by))
    sizes = dict(sliced.groupBy(_SLICE_COLUMN).count().collect())
    ordered_sizes = (
        sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))
    )
    offsets = _array_literal(list(accumulate(ordered_sizes, initial=first)), LongType())
    row_index = (
        row_number().over(Window.partitionBy(_SLICE_COLUMN).orderBy(*order_by)) - 1
    )
    return sliced.withColumn(name, get(offsets, F.col(_SLICE_COLUMN)) + row_index).drop(
        _SLICE_COLUMN
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id: str
) -> DataFrame:
    """Compute each group's exact ``median`` of an integer column without collecting its values.

    Nulls are ignored, and an even count gives the mean of the middle two values. ``row_id`` is a
    unique tiebreaker column, so that even a long run of equal values can be split into slices.
    """
    non_null = df.where(F.col(value_col).isNotNull()).select(*keys, value_col, row_id)
    ranked = scan(non_null, keys, [value_col, row_id], _below=sum_before(lit(1)))
    sizes = materialize(non_null.groupBy(*keys).agg(count("*").alias("_size")))
    is_middle = F.abs(2 * F.col("_below") + 1 - F.col("_size")) <= 1
    middle_rows = lookup_join(
        ranked, sizes, keys, "inner", null_matches_null=True
    ).where(is_middle)
    return middle_rows.groupBy(*keys).agg(avg(value_col).alias("median"))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's maximum row by ``order_by``, breaking ties on the other columns.

    Nulls sort lowest. Using an aggregate instead of a window allows map-side partial aggregation,
    so a hot key costs no more than any other. ``extra_aggs`` are computed in the same pass.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_best"), *extra_aggs
    )
    columns = [name if name in keys else f"_best.{name}" for name in df.columns]
    return max_rows.select(*columns, *max_rows.columns[len(keys) + 1 :])
