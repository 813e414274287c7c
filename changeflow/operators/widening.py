"""Infer the narrowest column type that can represent all values of each field in a topic.

Each field has a bitmask with one bit set for each type compatible with every value seen so far.
Masks are merged with bitwise AND, so the result is independent of record order and batch
boundaries.
"""

import re
import zlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    btrim,
    coalesce,
    col,
    lit,
    nullifzero,
    regexp_replace,
    shiftleft,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from changeflow.functions import wire
from changeflow.operators.drift import explode_fields

# Guard against producers that put data in field names, which would make the table too wide to read.
MAX_FIELDS = 10_000
TEXT = StringType()

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DECIMAL = DecimalType(38, 18)
_TIME = TimestampType()
_NUMERIC_TYPES = (_INT, _LONG, _DOUBLE, _DECIMAL)
_CANDIDATE_TYPES = (*_NUMERIC_TYPES, BooleanType(), _TIME)
_TYPE_BITS = {data_type: 1 << index for index, data_type in enumerate(_CANDIDATE_TYPES)}
_NUMERIC_MASK = (1 << len(_NUMERIC_TYPES)) - 1
# The higher bits hold a second mask for the numeric types that ignores non-numeric values.
_NUMERIC_MASK_SHIFT = len(_CANDIDATE_TYPES)
ONLY_NULLS = -1

_INTEGER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)\z"
# Integers guaranteed to fit a double exactly, and fractional values guaranteed to fit the decimal.
_SHORT_INTEGER_PATTERN = r"\A-?(?:0|[1-9][0-9]{0,14})\z"
_SHORT_DECIMAL_PATTERN = r"\A-?(?:0|[1-9][0-9]{0,19})\.[0-9]{1,18}\z"


@dataclass(frozen=True)
class LakeColumn:
    """A mapping from a record's ``field`` to the typed lake column ``name``."""

    name: str
    field: str
    data_type: DataType


def exact_value(text: Column, data_type: DataType) -> Column:
    """Cast a field's text to ``data_type``, returning null if the cast fails or loses precision."""
    if not isinstance(data_type, NumericType):
        return wire.from_wire(wire.text_to_wire(text, data_type), data_type)
    # Values with leading zeros, such as postcodes, are not treated as numbers.
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        value = text.try_cast(data_type)
    else:
        value = wire.from_wire(text.try_cast(_DOUBLE), data_type)
    round_trip = value.cast("string")
    lossless_value = when(
        (round_trip == text)
        | (_significant_digits(round_trip) == _significant_digits(text)),
        value,
    )
    return when(text.rlike(rf"\A{wire.JSON_NUMBER}\z"), lossless_value)


def infer_compatible_types(
    records: DataFrame, known_masks: Mapping[str, int]
) -> dict[str, int]:
    """Infer each field's compatible-type bitmask and merge it with ``known_masks``.

    Raises:
        ValueError: If there are more than ``MAX_FIELDS`` fields.
    """
    text, value_mask = col("text"), col("holds")
    value_masks_df = explode_fields(records).withColumn(
        "holds", when(text.isNotNull(), _compatible_type_mask(text))
    )
    numeric_mask = coalesce(
        nullifzero(value_mask.bitwiseAND(_NUMERIC_MASK)), lit(_NUMERIC_MASK)
    )
    field_mask = bit_and(value_mask + shiftleft(numeric_mask, _NUMERIC_MASK_SHIFT))
    field_masks_df = value_masks_df.groupBy("field_name").agg(
        coalesce(field_mask, lit(ONLY_NULLS))
    )
    updated_masks = {
        name: mask & known_masks.get(name, ONLY_NULLS)
        for name, mask in field_masks_df.take(MAX_FIELDS + 1)
    }
    if len(merged := {**known_masks, **updated_masks}) > MAX_FIELDS:
        raise ValueError(f"the topic has more than {MAX_FIELDS} different fields")
    return merged


def resolve_lake_columns(
    declared_schema: StructType,
    fitting: Mapping[str, int],
    reserved_names: Collection[str],
) -> list[LakeColumn]:
    """Return the lake columns needed to store every field losslessly, declared columns first.

    Undeclared fields can widen to string. Declared numeric columns widen only to other numeric
    types, and declared timestamps keep their type, so one malformed record cannot change the type
    for all readers. If a declared field has an incompatible value, an extra ``<name>_text`` column
    exposes all its values as strings.
    """
    columns, fallback_columns = [], []
    for declared_field in declared_schema:
        mask = fitting.get(declared_field.name, ONLY_NULLS)
        data_type = declared_field.dataType
        if data_type in _NUMERIC_TYPES:
            wider_types = _NUMERIC_TYPES[_NUMERIC_TYPES.index(data_type) :]
            data_type = _first_compatible_type(
                wider_types, mask >> _NUMERIC_MASK_SHIFT, data_type
            )
        columns.append(LakeColumn(declared_field.name, declared_field.name, data_type))
        if (
            data_type != TEXT
            and mask != ONLY_NULLS
            and not mask & _TYPE_BITS.get(data_type, 0)
        ):
            fallback_columns.append(
                (f"{declared_field.name}_text", declared_field.name, TEXT)
            )

    undeclared_columns = []
    for field in fitting.keys() - set(declared_schema.names):
        choices = (
            () if fitting[field] == ONLY_NULLS else (BooleanType(), *_NUMERIC_TYPES[1:])
        )
        name = re.sub(r"\W", "_", field[:100]) or "_"
        undeclared_columns.append(
            (name, field, _first_compatible_type(choices, fitting[field], TEXT))
        )
    # On a name collision, prefer the field whose name is already sanitised and lowercase.
    undeclared_columns.sort(
        key=lambda column: (
            column[0].lower(),
            column[1] != column[0].lower(),
            column[1],
        )
    )

    used_names = {name.lower() for name in (*reserved_names, *declared_schema.names)}
    for name, field, data_type in (*undeclared_columns, *fallback_columns):
        while name.lower() in used_names:
            name += f"_{zlib.crc32(field.encode()):08x}"
        used_names.add(name.lower())
        columns.append(LakeColumn(name, field, data_type))
    return columns


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that can represent the value in ``text``.

    A failed cast costs as much as parsing a whole record, so casts are only attempted when the
    string's format does not already determine compatibility.
    """

    def type_bit_if(data_type: DataType, is_compatible: Column) -> Column:
        return when(is_compatible, _TYPE_BITS[data_type]).otherwise(0)

    def mask_from_casts(*types: DataType) -> Column:
        return sum(
            type_bit_if(candidate, exact_value(text, candidate).isNotNull())
            for candidate in types
        )

    long_value = text.try_cast(_LONG)
    integer_mask = (
        type_bit_if(_INT, long_value.between(-(2**31), 2**31 - 1))
        + type_bit_if(_TIME, wire.from_wire(long_value, _TIME).isNotNull())
        + (_TYPE_BITS[_LONG] + _TYPE_BITS[_DOUBLE] + _TYPE_BITS[_DECIMAL])
    )
    # Any string starting with a minus sign or a digit sorts between "-" and ":".
    may_be_number = text.between("-", ":")
    return (
        when(~may_be_number, mask_from_casts(BooleanType()))
        .when(text.rlike(_SHORT_INTEGER_PATTERN), integer_mask)
        .when(
            text.rlike(_SHORT_DECIMAL_PATTERN),
            mask_from_casts(_DOUBLE) + _TYPE_BITS[_DECIMAL],
        )
        .otherwise(mask_from_casts(*_CANDIDATE_TYPES))
    )


def _first_compatible_type(
    choices: tuple[DataType, ...], mask: int, default: DataType
) -> DataType:
    return next(
        (data_type for data_type in choices if mask & _TYPE_BITS[data_type]), default
    )


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, "[eE].*|[-.]", ""), lit("0"))
