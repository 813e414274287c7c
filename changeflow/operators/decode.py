"""Decode topic records into typed rows. All functions support both batch and streaming."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, json_object_keys, when
from pyspark.sql.types import StringType, StructField, StructType

from changeflow.functions import wire
from changeflow.functions.rows import true_condition_names_csv
from changeflow.spec import TableSpec, schema_of

# CDC metadata fields, keyed by output column name.
CHANGE_COLUMNS = {
    "op": wire.CHANGE_FIELDS[wire.OP_FIELD],
    "change_ms": wire.CHANGE_FIELDS[wire.CHANGE_TIME_FIELD],
    "deleted": wire.CHANGE_FIELDS[wire.DELETED_FIELD],
}


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop null-valued records, which follow a delete so log compaction can remove its key."""
    return records.where(col("record_value").isNotNull())


def record_text() -> Column:
    """Return the record value as a string, or null if it is not valid UTF-8."""
    return wire.decode_value(col("record_value"))


def parse_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Add each record's ``text`` and the parsed fields that ``cast_field`` expects."""
    parsed = wire.parse_object(col("text"), schema)
    return records.withColumn("text", record_text()).select("*", parsed)


def with_json_members(records: DataFrame) -> DataFrame:
    """Add each record's ``text`` and its JSON ``members``, parsed by ``wire.parse_members``."""
    members = wire.parse_members(col("text"))
    return records.withColumn("text", record_text()).withColumn("members", members)


def is_json_object() -> Column:
    """Check whether a parsed record contains exactly one JSON object."""
    return col("typed").isNotNull() | col("texts").isNotNull()


def cast_field(field: StructField) -> Column:
    """Cast a parsed field to its declared type, returning null if it is missing or invalid."""
    from_text = wire.text_to_wire(col("texts")[field.name], field.dataType)
    return wire.from_wire(coalesce(col("typed")[field.name], from_text), field.dataType)


def cast_columns(schema: StructType) -> list[Column]:
    """Cast a parsed record's fields to the columns of ``schema``."""
    return [cast_field(field).alias(field.name) for field in schema]


def has_value(name: str) -> Column:
    """Check whether a parsed field is non-null, even if it is invalid for its type."""
    return col("typed")[name].isNotNull() | col("texts")[name].isNotNull()


def decoded_schema(schema: StructType, change: Iterable[str] = ()) -> StructType:
    """Return the schema of the columns that ``decode_records`` reads from record values."""
    metadata_schema = schema_of(
        **{name: CHANGE_COLUMNS[name].dataType for name in change}
    )
    return StructType([*schema, *metadata_schema])


def decode_records(
    records: DataFrame,
    schema: StructType,
    keep: Sequence[Column | str] = (),
    change: Iterable[str] = (),
) -> DataFrame:
    """Decode each record into a typed row. Malformed values produce nulls rather than errors.

    Args:
        records: Topic records.
        schema: Columns to read, matched to top-level fields by exact name.
        keep: Input columns to pass through, placed first.
        change: Names of the ``CHANGE_COLUMNS`` to include, placed last.
    """
    metadata_fields = {name: CHANGE_COLUMNS[name] for name in change}
    parsed = parse_fields(records, StructType([*schema, *metadata_fields.values()]))
    change_columns = [
        cast_field(field).alias(name) for name, field in metadata_fields.items()
    ]
    return parsed.select(*keep, *cast_columns(schema), *change_columns)


def change_times(records: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
    """Return each record's ``keep`` columns and its ``change_ms``, which is null if missing."""
    return decode_records(records, StructType(), keep, ["change_ms"])


def validate_records(
    records: DataFrame, table: TableSpec, keep: Sequence[str]
) -> DataFrame:
    """Decode all non-tombstone records and tag invalid ones with a failure reason.

    Returns the ``keep`` columns and the table's columns, plus:

    * ``record_value``: the raw payload, for invalid records only;
    * ``reason``: ``not_json_object``, ``bad_field``, ``no_<key>``, or null for a valid record;
    * ``bad_fields``: the fields whose values cannot be cast to their declared types.
    """
    parsed = parse_fields(drop_tombstones(records), table.lake_schema)
    cast_failures = {
        name: has_value(name) & col(name).isNull() for name in table.columns
    }
    reason = (
        when(~is_json_object(), "not_json_object")
        .when(col("bad_fields").isNotNull(), "bad_field")
        .when(col(table.key).isNull(), f"no_{table.key}")
    )
    payload = when(col("reason").isNotNull(), col("record_value")).alias("record_value")
    return (
        parsed.select(
            *keep, "record_value", "typed", "texts", *cast_columns(table.lake_schema)
        )
        .withColumn("bad_fields", true_condition_names_csv(cast_failures))
        .withColumn("reason", reason)
        .select(*keep, *table.columns, payload, "reason", "bad_fields")
    )


def repair_records(
    records: DataFrame, table: TableSpec, keep: Sequence[str]
) -> DataFrame:
    """Decode records that a misconfigured producer double-encoded or wrapped.

    ``repair`` is ``double_encoded`` for an object serialized inside a JSON string, and ``wrapped``
    for one nested under ``payload`` alongside a ``schema``. All other records are dropped,
    as are records missing the table's key.
    """
    text = col("text")
    is_string = text.rlike(r'\A\s*"')
    has_schema = array_contains(json_object_keys(text), "schema")
    wrapper_type = schema_of(payload=wire.text_schema(table.lake_schema))
    # Both cases contain a backslash or "payload", so prefilter to avoid parsing valid records.
    unwrapped = (
        records.withColumn("text", record_text())
        .where(text.contains("\\") | text.contains("payload"))
        .withColumn("wrapper", wire.parse_json(when(has_schema, text), wrapper_type))
        .withColumn("content", wire.parse_json(when(is_string, text), StringType()))
        .select("*", wire.parse_object(col("content"), table.lake_schema))
        .withColumn("texts", coalesce("texts", "wrapper.payload"))
    )
    repair_type = when(is_string, "double_encoded").otherwise("wrapped").alias("repair")
    repaired = unwrapped.select(*keep, repair_type, *cast_columns(table.lake_schema))
    return repaired.where(col(table.key).isNotNull())
