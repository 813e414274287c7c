"""Convert tables and change data capture (CDC) envelopes to flat JSON records.

An envelope describes a single row change: its ``op`` (``r`` snapshot read, ``c`` create,
``u`` update, ``d`` delete, null for a tombstone), the row's key, the ``before_row`` and
``after_row`` images, the timestamp ``ts_ms`` and the database log position ``log_seq``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from changeflow.functions import wire
from changeflow.functions.rows import is_distinct_from
from changeflow.functions.times import epoch_millis_to_timestamp, epoch_ms
from changeflow.spec import TableSpec, schema_of

READ, CREATE, UPDATE, DELETE = "r", "c", "u", "d"
WRITE_OPS = (CREATE, UPDATE, DELETE)
ALL_OPS = (READ, *WRITE_OPS)
# Log positions start at 0; this many negative positions are reserved for snapshot rows.
SNAPSHOT_POSITIONS = 2**56


def envelope_schema(table: TableSpec) -> StructType:
    """Return a table's change log schema. ``old_<key>`` marks a create caused by a key change."""
    key_types = {name: table.source_schema[name].dataType for name in table.key_columns}
    return schema_of(
        log_seq=LongType(),
        **key_types,
        op=StringType(),
        ts_ms=LongType(),
        source_db=StringType(),
        source_table=StringType(),
        txn_id=LongType(),
        **{f"old_{name}": key_type for name, key_type in key_types.items()},
        before_row=table.source_schema,
        after_row=table.source_schema,
    )


def _build_envelopes(
    images: DataFrame,
    table: TableSpec,
    op: Column,
    captured_at: datetime,
    log_seq: Column,
) -> DataFrame:
    return images.select(
        log_seq.cast("bigint").alias("log_seq"),
        *table.key_columns,
        op.alias("op"),
        lit(epoch_ms(captured_at)).cast("bigint").alias("ts_ms"),
        lit(table.database).alias("source_db"),
        lit(table.name).alias("source_table"),
        "before_row",
        "after_row",
    )


def _as_image(df: DataFrame, table: TableSpec, image_col: str) -> DataFrame:
    return df.select(*table.key_columns, struct(*table.columns).alias(image_col))


def snapshot_events(
    df: DataFrame, table: TableSpec, captured_at: datetime
) -> DataFrame:
    """Build one read event per row, with no before image and a unique negative log position."""
    null_image = lit(None).cast(table.source_schema)
    images = _as_image(df, table, "after_row").withColumn("before_row", null_image)
    log_seq = monotonically_increasing_id() - SNAPSHOT_POSITIONS
    return _build_envelopes(images, table, lit(READ), captured_at, log_seq)


def capture_changes(
    old_df: DataFrame, new_df: DataFrame, table: TableSpec, captured_at: datetime
) -> DataFrame:
    """Diff two table snapshots into change events, for sources without a change log.

    The capture time is used as the log position, so successive captures replay in order.
    """
    before = col("before_row")
    after = col("after_row")
    images = _as_image(old_df, table, "before_row").join(
        _as_image(new_df, table, "after_row"), list(table.key_columns), "full"
    )
    op = when(before.isNull(), CREATE).when(after.isNull(), DELETE).otherwise(UPDATE)
    return _build_envelopes(
        images.where(is_distinct_from(before, after)),
        table,
        op,
        captured_at,
        lit(epoch_ms(captured_at)),
    )


def filter_tables(
    envelopes: DataFrame,
    database_patterns: Sequence[str],
    table_patterns: Sequence[str],
) -> DataFrame:
    """Keep envelopes whose database and ``database.table`` names each fully match a regex."""

    def fullmatch_any(text: Column, patterns: Sequence[str]) -> Column:
        return text.rlike(rf"\A(?:{'|'.join(patterns)})\z") if patterns else lit(False)

    full_name = concat_ws(".", "source_db", "source_table")
    return envelopes.where(
        fullmatch_any(col("source_db"), database_patterns)
        & fullmatch_any(full_name, table_patterns)
    )


def route_topic(envelopes: DataFrame, prefix: str) -> DataFrame:
    """Add a ``topic`` column of the form ``prefix.database.table``."""
    topic = concat_ws(".", lit(prefix), "source_db", "source_table")
    return envelopes.withColumn("topic", topic)


def unwrap_envelope(envelopes: DataFrame) -> DataFrame:
    """Drop tombstones and add the after image as ``row``."""
    return envelopes.where(col("op").isin(*ALL_OPS)).withColumn("row", col("after_row"))


def rewrite_deletes(changes: DataFrame) -> DataFrame:
    """Set ``row`` to the before image for deletes, and add a deleted flag to every change."""
    is_delete = col("op") == DELETE
    last_row = when(is_delete, col("before_row")).otherwise(col("row"))
    return changes.withColumns(
        {"row": last_row, wire.DELETED_FIELD: is_delete.cast("string")}
    )


def add_change_fields(changes: DataFrame) -> DataFrame:
    """Copy ``op`` and ``ts_ms`` into the record's CDC metadata fields."""
    return changes.withColumns(
        {wire.OP_FIELD: col("op"), wire.CHANGE_TIME_FIELD: col("ts_ms")}
    )


def encode_wire_types(changes: DataFrame) -> DataFrame:
    """Convert decimals in ``row`` to doubles and timestamps to epoch milliseconds."""
    row = col("row")
    encoded = [
        wire.to_wire(row[field.name], field.dataType).alias(field.name)
        for field in changes.schema["row"].dataType
    ]
    return changes.withColumn("row", struct(*encoded))


def encode_json(changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Add ``record_key`` and ``record_value`` as flat, schemaless JSON with explicit nulls."""

    def to_json_bytes(*columns: str) -> Column:
        return to_json(struct(*columns), {"ignoreNullFields": "false"}).cast("binary")

    record_key = to_json_bytes(key) if isinstance(key, str) else to_json_bytes(*key)
    return changes.withColumns(
        {
            "record_key": record_key,
            "record_value": to_json_bytes("row.*", *wire.CHANGE_FIELDS.names),
        }
    )


def flatten_changes(envelopes: DataFrame) -> DataFrame:
    """Unwrap envelopes into a wire-encoded ``row`` and CDC metadata fields."""
    return encode_wire_types(
        add_change_fields(rewrite_deletes(unwrap_envelope(envelopes)))
    )


def to_records(
    envelopes: DataFrame, key: str | Sequence[str], prefix: str
) -> DataFrame:
    """Serialize each non-tombstone envelope into a record that is ready to publish."""
    records = encode_json(flatten_changes(route_topic(envelopes, prefix)), key)
    changed_at = epoch_millis_to_timestamp(col("ts_ms")).alias("record_ts")
    return records.select("topic", "record_key", "record_value", changed_at, "log_seq")


def record_value_schema(table: TableSpec) -> StructType:
    """Return the wire schema of a table's record values, with timestamps in epoch milliseconds."""
    return wire.wire_schema(StructType([*table.source_schema, *wire.CHANGE_FIELDS]))
