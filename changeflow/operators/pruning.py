"""Prune a large stored table to the rows that could match a batch."""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis
from pyspark.sql.types import TimestampType

from changeflow.functions.rows import any_of
from changeflow.functions.times import DAY, MILLISECOND, floor_div
from changeflow.operators.skew import fits_broadcast, lookup_join

MAX_RANGES = 16
MAX_BLOCKS = 10_000
# Block sizes for timestamps (in milliseconds) and for auto-incrementing IDs.
DAY_BLOCK = DAY // MILLISECOND
ID_BLOCK = 2**24


def near(batch: DataFrame, column: str, block_size: int) -> Column:
    """Build a range predicate that matches every value of ``column`` in a batch, and few others.

    The predicate has at most ``MAX_RANGES`` ranges, which Parquet uses to skip files and row
    groups. If the values fall into more than ``MAX_BLOCKS`` blocks, it is always true.

    Args:
        batch: The rows of the batch.
        column: An integer or timestamp column.
        block_size: Values at most this far apart are covered by the same range.
    """
    value = col(column)
    is_timestamp = batch.schema[column].dataType == TimestampType()
    numeric = unix_millis(value) if is_timestamp else value
    blocks = batch.groupBy(floor_div(numeric, block_size)).agg(
        F.min(numeric), F.max(numeric)
    )
    ranges = [(low, high) for _, low, high in blocks.take(MAX_BLOCKS + 1)]
    if len(ranges) > MAX_BLOCKS:
        return lit(True)

    conditions = [value.isNull()] if (None, None) in ranges else []
    for low, high in _merge_ranges(
        sorted(bounds for bounds in ranges if None not in bounds), block_size
    ):
        if is_timestamp:
            low, high = timestamp_millis(lit(low)), timestamp_millis(lit(high + 1))
        conditions.append(value.between(low, high))
    return any_of(conditions)


def _merge_ranges(
    ranges: list[tuple[int, int]], block_size: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``MAX_RANGES``, keeping only the widest gaps."""
    if not ranges:
        return []
    gaps = [
        (ranges[index][0] - ranges[index - 1][1], index)
        for index in range(1, len(ranges))
    ]
    splits = sorted(
        index for width, index in nlargest(MAX_RANGES - 1, gaps) if width > block_size
    )
    segments = pairwise([0, *splits, len(ranges)])
    return [(ranges[start][0], ranges[end - 1][1]) for start, end in segments]


def prune_to_batch(
    stored: DataFrame, batch: DataFrame, column: str, block_size: int
) -> DataFrame:
    """Return a superset of the stored rows whose ``column`` value appears in the batch.

    Files outside the batch's value ranges are skipped. If the batch is small enough to broadcast,
    a semi join filters the rest during the scan, so a later join does not shuffle the whole table.
    """
    values = batch.select(column)
    stored = stored.where(near(values, column, block_size))
    if not fits_broadcast(values):
        return stored
    return lookup_join(
        stored, values.distinct(), [column], "left_semi", null_matches_null=True
    )
