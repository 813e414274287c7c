"""Specifications of CDC source tables.

Decoding, validation, publishing and replay are all driven by a ``TableSpec``, so capturing
another table requires a new spec rather than new code.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


@dataclass(frozen=True)
class Field:
    """A source table column and the constraints that the source enforces on it.

    Attributes:
        name: The column name, in both the table and its JSON records.
        data_type: The data type in the source.
        required: Whether the column is NOT NULL.
        default: The value used when an insert omits the column.
        default_now: Whether it defaults to the statement timestamp on insert.
        touch_on_update: Whether it is set to the update timestamp whenever the row changes.
        allowed: The allowed values, if it is an enum.
        max_length: The maximum length in code points.
        generated: A SQL expression that computes it from the other columns.
        label: The name used in rejection reasons, if different from the column name.
    """

    name: str
    data_type: DataType
    required: bool = False
    default: Any = None
    default_now: bool = False
    touch_on_update: bool = False
    allowed: tuple[str, ...] = ()
    max_length: int | None = None
    generated: str | None = None
    label: str | None = None

    @property
    def lake_type(self) -> DataType:
        """The type after a JSON round trip: double for decimal, timestamp for timestamp_ntz."""
        if isinstance(self.data_type, DecimalType):
            return DoubleType()
        if isinstance(self.data_type, TimestampNTZType):
            return TimestampType()
        return self.data_type

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Field:
        """Build a field from ``{"name": ..., "type": <SQL type>, <option>: ...}``."""
        options = dict(config)
        data_type = DataType.fromDDL(options.pop("type"))
        allowed = tuple(options.pop("allowed", ()))
        return cls(data_type=data_type, allowed=allowed, **options)


@dataclass(frozen=True)
class TableSpec:
    """A source table's database, name, primary key and columns in table order.

    Tables with a composite primary key can be published and ingested. Jobs that merge rows
    by key require a single-column key.
    """

    database: str
    name: str
    key: str | tuple[str, ...]
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if not self.key or not set(self.key_columns) <= set(self.columns):
            raise ValueError(
                f"key {self.key!r} is not among the columns of table {self.name!r}"
            )

    @property
    def key_columns(self) -> tuple[str, ...]:
        """The primary key column names, in key order."""
        return (self.key,) if isinstance(self.key, str) else self.key

    @property
    def columns(self) -> list[str]:
        """All column names."""
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key_columns]

    @property
    def source_schema(self) -> StructType:
        """The schema of the table's dumps and of the row images in its change log."""
        return schema_of(**{field.name: field.data_type for field in self.fields})

    @property
    def lake_schema(self) -> StructType:
        """The schema of the table's decoded records."""
        return schema_of(**{field.name: field.lake_type for field in self.fields})

    def topic(self, prefix: str) -> str:
        """Return the name of the table's CDC topic."""
        return f"{prefix}.{self.database}.{self.name}"

    def narrowed(self, *columns: str) -> TableSpec:
        """Project the spec to its primary key and ``columns``, so jobs skip all other columns."""
        selected = {*self.key_columns, *columns}
        if unknown := selected.difference(self.columns):
            raise ValueError(f"table {self.name!r} has no column {sorted(unknown)}")
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in selected)
        )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> TableSpec:
        """Build a table spec from its JSON config. Requires an active Spark session."""
        fields = tuple(Field.from_dict(field) for field in config["fields"])
        key = config["key"]
        if not isinstance(key, str):
            key = key[0] if len(key) == 1 else tuple(key)
        return cls(config["database"], config["name"], key, fields)


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
