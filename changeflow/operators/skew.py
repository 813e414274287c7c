"""Skew detection and salted joins for groups that are too large for one task.

Sampling only affects how work is distributed across tasks. Every row is processed, and results
do not depend on which rows are sampled.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from changeflow.functions.rows import all_of
from changeflow.session import shuffle_partitions

SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 100
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20


def group_hash(keys: Sequence[Column | str]) -> Column:
    """Hash the grouping keys. A collision only makes groups share the same split points."""
    return xxhash64(lit(0), *keys)


def find_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> dict[int, list[tuple]]:
    """Choose split points for skewed groups, those that exceed the target slice size.

    Collects at most about ``SAMPLES_PER_SLICE * MAX_SLICES`` samples, regardless of input size.

    Args:
        df: The rows to split.
        keys: The grouping columns.
        order_by: The integer or string columns that sort rows within a group.

    Returns:
        A mapping from each skewed group's ``group_hash`` to the ascending ``order_by`` values
        that start a new slice.
    """
    row_count = df.count()
    num_partitions = shuffle_partitions(df.sparkSession)
    target_slices = max(SLICES_PER_TASK * num_partitions, row_count // MAX_SLICE_ROWS)
    num_slices = min(target_slices, row_count // MIN_SLICE_ROWS, MAX_SLICES)
    if num_slices <= 1:
        return {}
    fraction = num_slices * SAMPLES_PER_SLICE / row_count

    positions = defaultdict(list)
    for group, *position in (
        df.select(group_hash(keys), *order_by).sample(fraction, seed=0).collect()
    ):
        positions[group].append(tuple(position))
    return {
        group: sorted(samples, key=_nulls_first_key)[
            SAMPLES_PER_SLICE::SAMPLES_PER_SLICE
        ]
        for group, samples in positions.items()
        if len(samples) > SAMPLES_PER_SLICE
    }


def _nulls_first_key(position: tuple) -> list[tuple]:
    return [(value is not None, value) for value in position]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the plan's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_matches_null: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    A small enough ``lookup`` is left for Spark to broadcast. Otherwise each hot key, including
    null, is salted to spread its rows over several tasks, and only those keys' lookup rows are
    replicated for each salt.

    Args:
        df: The large side; its columns come first in the result.
        lookup: The lookup table. It must have the ``keys`` under the same names.
        keys: The join key columns.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_matches_null: Whether to compare keys with null-safe equality.
    """
    join_keys = list(keys)
    split_points = {} if fits_broadcast(lookup) else find_split_points(df, keys)
    if split_points:
        salt_factor = max(map(len, split_points.values())) + 1
        # Cast the keys because equal values only hash identically when their types match.
        key_hash = group_hash(
            [col(key).try_cast(df.schema[key].dataType) for key in keys]
        )
        num_salts = when(key_hash.isin(list(split_points)), salt_factor).otherwise(1)
        # Salting by partition ID spreads even identical rows and is stable across task retries.
        df = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        join_keys.append("_salt")

    lookup_aliases = {name: f"_lookup_{name}" for name in join_keys}
    condition = all_of(
        (
            col(left).eqNullSafe(col(right))
            if null_matches_null
            else col(left) == col(right)
        )
        for left, right in lookup_aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(lookup_aliases), condition, how)
    return joined.drop("_salt", *lookup_aliases.values())
