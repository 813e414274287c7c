"""Reconstruct table state from a snapshot and its change log.

``log_seq`` is the authoritative order of changes. ``ts_ms`` can tie or go backwards, so it is only
used to filter events. The log is reduced to one event per key before it is joined to the table, so
frequently updated keys do not skew the join.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    col,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from changeflow.functions.rows import is_distinct_from, true_condition_names_csv
from changeflow.functions.times import epoch_ms, floor_div, instant
from changeflow.operators.capture import ALL_OPS, CREATE, DELETE, WRITE_OPS
from changeflow.spec import TableSpec


def is_event_of(table: TableSpec, ops: Sequence[str] = ALL_OPS) -> Column:
    """Check whether an envelope is one of ``ops`` on ``table``; other tables may reuse its keys."""
    matches_table = (col("source_db") == table.database) & (
        col("source_table") == table.name
    )
    return matches_table & col("op").isin(*ops)


def get_table_events(
    envelopes: DataFrame, table: TableSpec, ops: Sequence[str] = ALL_OPS
) -> DataFrame:
    """Extract one table's events from a multi-table change log, without deduplicating them.

    Row images are returned as ``before`` and ``after`` structs of the table's non-key columns.
    The structs are never null; a missing image has null fields.
    """
    images = {
        side: struct(*[f"{side}_row.{name}" for name in table.value_columns])
        for side in ("before", "after")
    }
    events = envelopes.where(is_event_of(table, ops)).withColumns(images)
    return events.drop("source_db", "source_table", "before_row", "after_row")


def state_after() -> Column:
    """Return the row's state after an event, or null for a delete."""
    return when(col("op") != DELETE, col("after"))


def to_keyed_states(
    df: DataFrame, table: TableSpec, state_col: str = "state"
) -> DataFrame:
    """Select the key and a struct of the non-key columns, comparable with event images."""
    return df.select(table.key, struct(*table.value_columns).alias(state_col))


def _apply_states(
    snapshot: DataFrame, states: DataFrame, table: TableSpec
) -> DataFrame:
    """Upsert ``states`` into ``snapshot``, deleting the keys whose ``state`` is null.

    Only the keys are joined to the table, so a small log is broadcast and the table is not
    shuffled.
    """
    unchanged = snapshot.join(states.select(table.key), table.key, "left_anti").select(
        *table.columns
    )
    return unchanged.unionByName(
        states.where(col("state").isNotNull()).select(table.key, "state.*")
    )


def apply_changes(
    snapshot: DataFrame, envelopes: DataFrame, table: TableSpec
) -> DataFrame:
    """Apply a change log to a snapshot, using the latest event for each key.

    This is idempotent, and applying the log in consecutive batches gives the same result.
    """
    last_state = max_by(state_after(), "log_seq").alias("state")
    return _apply_states(
        snapshot,
        get_table_events(envelopes, table).groupBy(table.key).agg(last_state),
        table,
    )


def writes_between(
    envelopes: DataFrame, table: TableSpec, start: datetime, end: datetime
) -> DataFrame:
    """Return the table's creates, updates and deletes in the interval ``[start, end)``."""
    in_period = (col("ts_ms") >= epoch_ms(start)) & (col("ts_ms") < epoch_ms(end))
    return get_table_events(envelopes.where(in_period), table, WRITE_OPS)


def undo_changes(
    snapshot: DataFrame,
    envelopes: DataFrame,
    table: TableSpec,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Roll back each row changed in ``[start, end)`` to its state before those changes."""
    initial_state = min_by(when(col("op") != CREATE, col("before")), "log_seq")
    events = writes_between(envelopes, table, start, end)
    return _apply_states(
        snapshot, events.groupBy(table.key).agg(initial_state.alias("state")), table
    )


def table_as_of(
    snapshot: DataFrame,
    envelopes: DataFrame,
    table: TableSpec,
    timestamps: Sequence[datetime],
) -> DataFrame:
    """Reconstruct the table's state just before each of ``timestamps``.

    The number of passes over the data does not depend on the number of timestamps.
    """
    cutoffs = [epoch_ms(timestamp) for timestamp in timestamps]
    as_of = array(*map(instant, timestamps)).alias("as_of")
    events = get_table_events(
        envelopes.where(col("ts_ms") < max(cutoffs)), table
    ).groupBy(table.key)

    last_states = [
        max_by(state_after(), when(col("ts_ms") < cutoff, col("log_seq")))
        for cutoff in cutoffs
    ]
    changed = (
        events.agg(array(*last_states).alias("state"), as_of)
        .select(table.key, inline(arrays_zip("as_of", "state")))
        .where(col("state").isNotNull())
        .select("as_of", table.key, "state.*")
    )
    unchanged = (
        snapshot.join(
            events.agg(F.min("ts_ms").alias("first_change_ms")), table.key, "left"
        )
        .withColumn("as_of", explode(as_of))
        .where(~(col("first_change_ms") < unix_millis("as_of")).eqNullSafe(True))
    )
    return unchanged.select("as_of", *table.columns).unionByName(changed)


def compare_tables(
    source: DataFrame, replica: DataFrame, table: TableSpec
) -> DataFrame:
    """Return the keys that are ``missing``, ``extra`` or ``different`` in the replica."""
    expected, actual = col("wanted"), col("found")
    joined = to_keyed_states(source, table, "wanted").join(
        to_keyed_states(replica, table, "found"), table.key, "full"
    )
    problem = when(actual.isNull(), "missing").when(expected.isNull(), "extra")
    differing_columns = true_condition_names_csv(
        {
            name: is_distinct_from(expected[name], actual[name])
            for name in table.value_columns
        }
    )
    return joined.where(is_distinct_from(expected, actual)).select(
        table.key,
        problem.otherwise("different").alias("problem"),
        when(problem.isNull(), differing_columns).alias("differing_columns"),
    )


def find_mismatched_ranges(
    source: DataFrame, replica: DataFrame, table: TableSpec, range_size: int
) -> DataFrame:
    """Use checksums to find the integer key ranges in which a replica differs from its source.

    Unlike ``compare_tables``, this shuffles one row per range and task rather than both tables,
    so it is cheap enough to run frequently and narrow the scope of a full comparison.
    """

    def hash_rows(df: DataFrame, in_source: bool) -> DataFrame:
        # xxhash64 skips nulls, so include each column's null flag in the hash.
        null_flags = [col(name).isNull() for name in table.columns]
        return df.select(
            (floor_div(col(table.key), range_size) * range_size).alias("range_start"),
            lit(in_source).alias("in_source"),
            xxhash64(*table.columns, *null_flags).alias("row_hash"),
        )

    ranges = (
        hash_rows(source, in_source=True)
        .union(hash_rows(replica, in_source=False))
        .groupBy("range_start")
        .agg(
            count_if("in_source").alias("source_rows"),
            count_if(~col("in_source")).alias("replica_rows"),
            bit_xor("row_hash").alias("difference"),
        )
    )
    return ranges.where(col("difference") != 0).drop("difference")
