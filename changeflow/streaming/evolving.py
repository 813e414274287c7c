"""Streaming ingestion with schema evolution for new fields and type changes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    lit,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, StructType

from changeflow.functions.rows import is_distinct_from, empty_dataframe
from changeflow.functions.wire import member_text, to_wire
from changeflow.operators import decode
from changeflow.operators.widening import (
    TEXT,
    LakeColumn,
    exact_value,
    infer_compatible_types,
    resolve_lake_columns,
)
from changeflow.session import CODEGEN_CONF, apply_conf_defaults
from changeflow.shop import ORDERS
from changeflow.sources.topics import POSITION_COLUMNS, POSITION_SCHEMA
from changeflow.sources.versioned import VersionedTable
from changeflow.spec import TableSpec, schema_of
from changeflow.streaming.runner import TableJob

_METADATA_SCHEMA = StructType(
    [*POSITION_SCHEMA, *schema_of(rescued_value=BinaryType())]
)
# Maps field names to raw text for values that do not round-trip exactly through their column type.
_RAW_TEXT_COLUMN = "_spellings"


class EvolvingIngest(TableJob):
    """Ingests a topic into a lake losslessly, widening the schema as the source evolves.

    Each field gets a column of the narrowest type that represents all its values exactly; see
    ``widening.resolve_lake_columns``. Column metadata records the source ``field``. Payloads that
    are not JSON objects are kept in ``rescued_value``. The resulting schema and rows do not
    depend on record order or batch boundaries.

    Each schema version has its own table under ``path``. Old files are never migrated; ``result``
    widens them to the current schema on read.
    """

    def __init__(self, spark: SparkSession, path: str, table: TableSpec = ORDERS):
        super().__init__(spark, path)
        apply_conf_defaults(spark, CODEGEN_CONF)
        self._declared = table.lake_schema
        self._generations: list[VersionedTable] = []
        while (stored_table := VersionedTable(spark, self._next_path())).version.number:
            self._generations.append(stored_table)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Drop tombstones. Decoding is deferred until the batch's schema has been inferred."""
        return decode.drop_tombstones(stream_df).select(
            *POSITION_COLUMNS, "record_value"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Widen the schema as needed and append the batch under that schema."""
        current_table = self._generations[-1] if self._generations else None
        if current_table and current_table.has_batch(batch_id):
            return
        compatible_types = infer_compatible_types(batch_df, self._fitting)
        columns = self._columns(compatible_types)
        typed_df = _to_typed_rows(batch_df, columns)
        commit_metadata = {"fitting": compatible_types}
        if current_table and columns == _stored_columns(current_table.schema):
            current_table.compact()
            current_table.append_batch(typed_df, batch_id, commit_metadata)
        else:
            new_table = VersionedTable(self.spark, self._next_path())
            new_table.append_batch(typed_df, batch_id, commit_metadata)
            self._generations.append(new_table)

    def result(self) -> DataFrame:
        """Read the whole lake with the current schema."""
        columns = self._columns(self._fitting)
        stored_dfs = [table.read() for table in self._generations]
        dfs = stored_dfs or [empty_dataframe(self.spark, _METADATA_SCHEMA)]
        return reduce(DataFrame.union, [_upgrade_schema(df, columns) for df in dfs])

    @property
    def _fitting(self) -> dict[str, int]:
        return (
            self._generations[-1].version.notes["fitting"] if self._generations else {}
        )

    def _columns(self, compatible_types: dict[str, int]) -> list[LakeColumn]:
        return resolve_lake_columns(
            self._declared,
            compatible_types,
            [*_METADATA_SCHEMA.names, _RAW_TEXT_COLUMN],
        )

    def _next_path(self) -> str:
        return f"{self.path}/schema-{len(self._generations) + 1}"


def _stored_columns(schema: StructType) -> list[LakeColumn]:
    data_columns = [column for column in schema if "field" in column.metadata]
    return [
        LakeColumn(column.name, column.metadata["field"], column.dataType)
        for column in data_columns
    ]


def _alias_with_metadata(value: Column, column: LakeColumn) -> Column:
    return value.alias(column.name, metadata={"field": column.field})


def _to_wire_string(column: LakeColumn) -> Column:
    return to_wire(col(column.name), column.data_type).cast("string")


def _to_typed_rows(records_df: DataFrame, columns: Sequence[LakeColumn]) -> DataFrame:
    members = col("members")
    # Extract each field once. The space in these aliases prevents collisions with lake columns.
    text_aliases = {column.field: f"text {i}" for i, column in enumerate(columns)}
    parsed_df = decode.with_json_members(records_df).select(
        *POSITION_COLUMNS,
        when(members.isNull(), col("record_value")).alias("rescued_value"),
        *[
            member_text(members[field]).alias(name)
            for field, name in text_aliases.items()
        ],
    )
    column_texts = [(column, col(text_aliases[column.field])) for column in columns]
    typed_values = [
        _alias_with_metadata(exact_value(text, column.data_type), column)
        for column, text in column_texts
    ]
    round_trip_mismatches = [
        when(
            is_distinct_from(_to_wire_string(column), text),
            struct(lit(column.field), text.alias("text")),
        )
        for column, text in column_texts
        if column.data_type != TEXT
    ]
    entries = array(*round_trip_mismatches).cast(
        "array<struct<field:string,text:string>>"
    )
    # Unlike array_compact, array_except drops nulls without disabling codegen for the comparisons.
    raw_text_map = map_from_entries(array_except(entries, array(lit(None))))
    return (
        parsed_df.select(*typed_values, "*")
        .withColumn(_RAW_TEXT_COLUMN, raw_text_map)
        .drop(*text_aliases.values())
    )


def _upgrade_schema(df: DataFrame, columns: Sequence[LakeColumn]) -> DataFrame:
    """Convert rows from an older schema as if they had been ingested under the current one."""
    stored_columns = _stored_columns(df.schema)
    raw_text_map = col(_RAW_TEXT_COLUMN)
    stored_values = {
        (column.field, column.data_type): col(column.name) for column in stored_columns
    }
    text_by_field = {
        column.field: coalesce(raw_text_map[column.field], _to_wire_string(column))
        for column in stored_columns
    }

    def widen_column(column: LakeColumn) -> Column:
        if (column.field, column.data_type) in stored_values:
            return stored_values[column.field, column.data_type]
        if column.field in text_by_field:
            return exact_value(text_by_field[column.field], column.data_type)
        return lit(None).cast(column.data_type)

    return df.select(
        *[_alias_with_metadata(widen_column(column), column) for column in columns],
        *_METADATA_SCHEMA.names,
    )
