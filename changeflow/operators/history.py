"""Derive row-level history from a change log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    substring_index,
    timestamp_millis,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

from changeflow.functions.rows import is_distinct_from, struct_fields
from changeflow.functions.times import epoch_millis_to_day, day_to_date, epoch_ms
from changeflow.operators.capture import CREATE, DELETE, READ, UPDATE, WRITE_OPS
from changeflow.operators.graph import resolve_chains
from changeflow.operators.ordered import (
    OrderedGroups,
    lead_value,
    latest_before,
    scan,
    sum_before,
)
from changeflow.operators.replay import to_keyed_states, state_after, get_table_events
from changeflow.sources.scratch import materialize
from changeflow.spec import TableSpec


def _build_timelines(
    snapshot: DataFrame, events: DataFrame, table: TableSpec
) -> OrderedGroups:
    """Combine each key's snapshot row and events; the snapshot's null ``log_seq`` sorts first."""
    timeline = events.unionByName(
        to_keyed_states(snapshot, table), allowMissingColumns=True
    )
    return OrderedGroups(timeline, [table.key], ["log_seq"], drop_copies=True)


def version_history(
    snapshot: DataFrame, envelopes: DataFrame, table: TableSpec, snapshot_time: datetime
) -> DataFrame:
    """Build an SCD Type 2 history with a validity period for each row version.

    An event that changes none of ``table``'s columns does not create a version, so narrowing
    the table to the columns worth tracking produces a shorter history.

    Args:
        snapshot: A table snapshot; each row's first version starts at ``snapshot_time``.
        envelopes: The change log since the snapshot.
        table: The table spec, with the columns to track.
        snapshot_time: When the snapshot was taken.
    """
    state = col("state")
    events = get_table_events(envelopes, table).select(
        table.key, "log_seq", "ts_ms", state_after().alias("state")
    )
    valid_from = timestamp_millis(coalesce("ts_ms", lit(epoch_ms(snapshot_time))))
    changes = (
        _build_timelines(snapshot, events, table)
        .scan(previous=latest_before(struct(state)))
        .where(is_distinct_from(state, col("previous.state")))
        .materialized(table.key, "log_seq", "ts_ms", "state")
        .scan(
            earlier=sum_before(state.isNotNull().cast("int")),
            valid_to=lead_value(valid_from),
        )
    )
    return changes.rows.where(state.isNotNull()).select(
        table.key,
        (col("earlier") + 1).alias("version_no"),
        "state.*",
        valid_from.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def find_inconsistent_events(
    snapshot: DataFrame, envelopes: DataFrame, table: TableSpec
) -> DataFrame:
    """Find events that conflict with their row's previous state, which indicates lost changes."""
    op = col("op")
    expected = when(op == READ, col("after")).when(op != CREATE, col("before"))
    events = get_table_events(envelopes, table).select(
        table.key,
        "log_seq",
        "op",
        expected.alias("expected"),
        state_after().alias("state"),
    )
    timelines = _build_timelines(snapshot, events, table).scan(
        previous=latest_before(struct("log_seq", "state"))
    )
    previous_state = col("previous.state")
    problem = (
        when(previous_state.isNull(), "missing_create")
        .when(op == CREATE, "missing_delete")
        .otherwise("image_mismatch")
    )
    return timelines.rows.where(
        is_distinct_from(col("expected"), previous_state)
    ).select(
        "log_seq",
        table.key,
        "op",
        problem.alias("problem"),
        col("previous.log_seq").alias("previous_log_seq"),
    )


def net_changes_daily(envelopes: DataFrame, table: TableSpec) -> DataFrame:
    """Compact the change log to at most one net change per key and UTC day."""
    change_date = day_to_date(epoch_millis_to_day(col("ts_ms"))).alias("change_date")
    daily_changes = (
        get_table_events(envelopes, table, WRITE_OPS)
        .select(
            change_date,
            table.key,
            "log_seq",
            when(col("op") != CREATE, col("before")).alias("before"),
            state_after().alias("after"),
        )
        .distinct()
        .groupBy("change_date", table.key)
        .agg(
            count("*").alias("event_count"),
            min_by("before", "log_seq").alias("before"),
            max_by("after", "log_seq").alias("after"),
        )
    )
    before, after = col("before"), col("after")
    net_op = (
        when(before.isNull(), CREATE).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return daily_changes.where(is_distinct_from(before, after)).select(
        "change_date",
        table.key,
        net_op.alias("net_op"),
        "event_count",
        *struct_fields(coalesce(after, before), table.value_columns),
    )


def column_changes(envelopes: DataFrame, table: TableSpec) -> DataFrame:
    """Build an audit trail of each update's changed columns, with old and new values as strings.

    Columns that are refreshed on every update carry no information and are excluded.
    """
    changes = []
    for field in table.fields:
        if field.name == table.key or field.touch_on_update:
            continue
        old = col(f"before.{field.name}")
        new = col(f"after.{field.name}")
        entry = struct(
            lit(field.name).alias("column_name"),
            _as_text(old, field.data_type).alias("old_value"),
            _as_text(new, field.data_type).alias("new_value"),
        )
        changes.append(when(is_distinct_from(old, new), entry))
    entries = get_table_events(envelopes, table, [UPDATE]).select(
        "log_seq",
        table.key,
        timestamp_millis("ts_ms").alias("changed_at"),
        explode(array(*changes)).alias("change"),
    )
    changed = entries.where(col("change").isNotNull())
    return changed.select("log_seq", table.key, "changed_at", "change.*").distinct()


def _as_text(value: Column, data_type: DataType) -> Column:
    text = value.cast("string")
    return (
        substring_index(text, ".", 1)
        if isinstance(data_type, TimestampNTZType)
        else text
    )


def resolve_final_keys(envelopes: DataFrame, table: TableSpec) -> DataFrame:
    """Resolve each primary key change to the row's final key and the number of hops to reach it.

    A key change is linked to the next change in the log whose old key matches its new key.
    """
    old_key = f"old_{table.key}"
    new_key = f"new_{table.key}"
    key_changes = materialize(
        get_table_events(envelopes, table, [CREATE])
        .where(col(old_key).isNotNull())
        .select("log_seq", old_key, col(table.key).alias(new_key))
        .distinct()
    )
    # In reverse log order, a change to a key has the last seen change from that key as successor.
    key_events = key_changes.select(
        "log_seq",
        (-col("log_seq")).alias("backwards"),
        posexplode(array(new_key, old_key)).alias("departs", "key"),
    )
    old_key_seq = when(col("departs") == 1, col("log_seq"))
    linked = scan(
        key_events,
        ["key"],
        ["backwards", "departs"],
        successor=latest_before(old_key_seq),
    )
    links = linked.where(col("departs") == 0).select(
        col("log_seq").alias("link"), "successor", col("key").alias("value")
    )
    final_keys = resolve_chains(links).toDF("log_seq", f"final_{table.key}", "hops")
    return key_changes.join(final_keys, "log_seq")
