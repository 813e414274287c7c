"""Record wire format: flat UTF-8 JSON, with money as doubles and times as epoch milliseconds."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    explode,
    from_json,
    inline,
    json_object_keys,
    left,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    try_to_binary,
    try_validate_utf8,
    unix_millis,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from changeflow.functions.rows import any_of, evaluate_once
from changeflow.functions.times import (
    epoch_millis_to_timestamp,
    floor_div,
    wall_clock_micros,
)

# CDC metadata fields that follow the source columns in every record.
OP_FIELD = "__op"
CHANGE_TIME_FIELD = "__ts_ms"
DELETED_FIELD = "__deleted"
CHANGE_FIELDS = (
    StructType()
    .add(OP_FIELD, StringType())
    .add(CHANGE_TIME_FIELD, LongType())
    .add(DELETED_FIELD, BooleanType())
)

# Spark's numeric casts also accept whitespace, "NaN" and "1d", so validate the format first.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

# Regex patterns for JSON numbers and string contents.
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING_CHARACTER = rf'(?:[^"\\\x00-\x1F]|{_ESCAPE})'
# Spark's parser rejects the whole value if any number or field name is much longer than this.
MAX_NUMBER_LENGTH = 999
MAX_FIELD_NAME_LENGTH = 24_000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def decode_value(value: Column) -> Column:
    """Decode a binary value as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(value.cast("string"))


def wire_type(data_type: DataType) -> DataType:
    """Return the type a column is serialized as: an integer, a double or a string."""
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return LongType()
    if isinstance(data_type, FractionalType):
        return DoubleType()
    if isinstance(data_type, IntegralType):
        return data_type
    if isinstance(data_type, (StringType, BooleanType, DateType, BinaryType)):
        return StringType()
    raise TypeError(
        f"a flat record cannot hold a column of type {data_type.simpleString()}"
    )


def wire_schema(schema: StructType) -> StructType:
    """Return ``schema`` with each field mapped to its ``wire_type``."""
    return StructType(
        [StructField(field.name, wire_type(field.dataType)) for field in schema]
    )


def text_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every field typed as a string."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def _quote_numbers(text: Column, longer_than: int = 0) -> Column:
    """Quote the numbers in JSON text. Strings are matched only to skip over their contents."""
    number_pattern = rf"(?<=[:,\[\s])(?=[-+.eE0-9]{{{longer_than + 1}}})({JSON_NUMBER})(?=\s*+[,\]}}])"
    return regexp_replace(text, f'"({_STRING_BODY})"|{number_pattern}', '"$1$2"')


def within_parser_limits(text: Column) -> Column:
    """Quote overlong numbers and truncate overlong field names. Malformed JSON stays malformed."""
    long_name_pattern = rf'"({_STRING_CHARACTER}{{{MAX_FIELD_NAME_LENGTH}}}+){_STRING_CHARACTER}++"(?=\s*+:)'
    with_truncated_names = regexp_replace(
        text, f'{long_name_pattern}|"({_STRING_BODY})"', '"$1$2"'
    )
    is_short = octet_length(text) <= MAX_NUMBER_LENGTH
    return when(is_short, text).otherwise(
        _quote_numbers(with_truncated_names, MAX_NUMBER_LENGTH)
    )


def _parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON value into a one-element array, which holds null for invalid input.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    Wrapping the text in an array forces it to read to the end and report corruption. The input
    could close that array early, but any such input fails to parse when wrapped in an object.
    """
    corrupt_record_schema = StructType().add("unreadable", StringType())
    wrapper_schema = StructType(
        [StructField("items", ArrayType(data_type)), *corrupt_record_schema]
    )
    array_wrapped = concat(lit('{"items":['), text, lit(",null]}"))
    object_wrapped = concat(lit('{"item":'), text, lit("}"))
    early_close_check = when(
        text.contains("]"),
        from_json(object_wrapped, corrupt_record_schema, _STRICT_JSON_OPTIONS),
    )

    def extract_valid_value(parsed: Column) -> Column:
        items = parsed["items"]
        corrupt_record = coalesce(parsed["unreadable"], early_close_check["unreadable"])
        return when(corrupt_record.isNull() & (size(items) == 2), items[0])

    return transform(
        array(from_json(array_wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)),
        extract_valid_value,
    )


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON value of ``data_type``, returning null for any other input.

    The result is a generator expression and must be selected on its own. This prevents Spark
    from inlining the parse into downstream filters, so each record is parsed only once.
    """
    return explode(_parse_single_value(within_parser_limits(text), data_type))


def parse_members(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a map, returning null for any other input.

    Use ``member_text`` and ``member_type`` to read the map's values. For duplicate keys, the last
    value is kept. Like ``parse_json``, this returns a generator expression.
    """
    return explode(
        array(coalesce(_parse_flat_members(text), _parse_general_members(text)))
    )


def member_text(value: Column) -> Column:
    """Return a string's content, a number verbatim or another value's JSON. Nulls stay null."""
    return when(value.startswith('"'), substr(value, lit(2))).when(
        value != "null", value
    )


def member_type(value: Column) -> Column:
    """Return the name of a value's JSON type, or null for a null value."""
    return (
        when(value.startswith('"'), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value != "null", "number")
    )


def _parse_flat_members(text: Column) -> Column:
    """Parse a well-formed object with no nested values or duplicate keys; otherwise return null.

    This regex fast path takes a fraction of the time of ``_parse_general_members``. Both keep a
    string's opening quote to distinguish it from other types.
    """
    whitespace = r"[ \t\n\r]*"
    unescaped_chars = r'[^"\\\x00-\x1F]*'
    string_pattern = f'"{unescaped_chars}(?:{_ESCAPE}{unescaped_chars})*+'
    value_pattern = rf'(?:{JSON_NUMBER}|{string_pattern}"|null|true|false)'
    member_pattern = f'{whitespace}{string_pattern}"{whitespace}:{whitespace}{value_pattern}{whitespace}'
    is_flat = text.rlike(
        rf"\A{whitespace}\{{{member_pattern}(?:,{member_pattern})*+\}}{whitespace}\z"
    )
    raw_values = regexp_extract_all(
        text, lit(rf'{string_pattern}"[\s:]*([-+.\w]+|{string_pattern})"?,?')
    )

    def unescape(value: Column) -> Column:
        content = from_json(concat(lit("["), value, lit('"]')), "array<string>")[0]
        return when(value.contains("\\"), concat(lit('"'), content)).otherwise(value)

    def build_member_map(names: Column) -> Column:
        values = when(text.contains("\\"), transform(raw_values, unescape)).otherwise(
            raw_values
        )
        has_unique_names = size(array_distinct(names)) == size(names)
        return when(has_unique_names, map_from_arrays(names, values))

    members = evaluate_once(json_object_keys(text), build_member_map)
    return when((octet_length(text) <= MAX_FIELD_NAME_LENGTH) & is_flat, members)


def _parse_general_members(text: Column) -> Column:
    def parse_entries(json_text: Column) -> Column:
        map_type = MapType(StringType(), StringType())
        sanitized_json = evaluate_once(json_text, within_parser_limits)
        return evaluate_once(
            sanitized_json, lambda x: map_entries(_parse_single_value(x, map_type)[0])
        )

    def build_member(original_entry: Column, tagged_entry: Column) -> Column:
        is_nested = left(tagged_entry["value"], lit(1)).isin("{", "[")
        value = when(is_nested, original_entry["value"]).otherwise(
            tagged_entry["value"]
        )
        return struct(original_entry["key"].alias("name"), value.alias("value"))

    # Parsing as strings loses JSON types and numeric precision, so tag strings and quote numbers.
    tagged_json = _quote_numbers(
        regexp_replace(text, f'"({_STRING_BODY})"', r'"\\"$1"')
    )
    members = zip_with(parse_entries(text), parse_entries(tagged_json), build_member)
    return map_from_entries(evaluate_once(members, _deduplicate_members))


def _deduplicate_members(members: Column) -> Column:
    names = array_distinct(members["name"])
    reversed_members = reverse(members)
    deduplicated = transform(
        names,
        lambda name: reversed_members[
            array_position(reversed_members["name"], name) - 1
        ],
    )
    return when(size(names) < size(members), deduplicated).otherwise(members)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into two structs, ``typed`` and ``texts``, of which at most one is set.

    Valid records are parsed directly into their wire types, which is twice as fast as casting.
    Fields are parsed as strings only if that fails, or would fail because numbers are quoted.
    Like ``parse_json``, this returns a generator expression.
    """
    typed = _parse_single_value(
        when(~_has_quoted_numbers(text, schema), text), wire_schema(schema)
    )
    string_fields = _parse_single_value(
        within_parser_limits(text), text_schema(schema)
    )[0]

    def with_fallback(row: Column) -> Column:
        return struct(
            row.alias("typed"), when(row.isNull(), string_fields).alias("texts")
        )

    return inline(transform(typed, with_fallback))


def _has_quoted_numbers(text: Column, schema: StructType) -> Column:
    """Detect quoted numbers by checking one field per numeric type.

    This is a cheap heuristic: a producer that quotes one number of a type usually quotes them all.
    """
    field_by_type = {field.dataType: field.name for field in wire_schema(schema)}
    field_by_type.pop(StringType(), None)
    return any_of(text.contains(f'{name}":"') for name in field_by_type.values())


def text_to_wire(text: Column, data_type: DataType) -> Column:
    """Cast a string field to its column's ``wire_type``, returning null if it is invalid."""
    target_type = wire_type(data_type)
    if isinstance(target_type, StringType):
        return text
    pattern = (
        _NUMBER_PATTERN if isinstance(target_type, DoubleType) else _INTEGER_PATTERN
    )
    return when(text.rlike(pattern), text).try_cast(target_type)


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) <= sys.float_info.max, number)


def from_wire(value: Column, data_type: DataType) -> Column:
    """Convert a value from its ``wire_type`` to ``data_type``, returning null if it is invalid."""
    if isinstance(data_type, TimestampType):
        return epoch_millis_to_timestamp(value)
    if isinstance(data_type, FractionalType):
        return _finite_or_null(value).try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return when(value.isin("true", "false"), value == "true")
    if isinstance(data_type, DateType):
        return value.try_cast(data_type)
    if isinstance(data_type, BinaryType):
        return try_to_binary(value, lit("base64"))
    return value


def to_wire(value: Column, data_type: DataType) -> Column:
    """Convert a value of ``data_type`` for JSON serialization."""
    if isinstance(data_type, DecimalType):
        return value.cast("double")
    if isinstance(data_type, FractionalType):
        return _finite_or_null(value)
    if isinstance(data_type, TimestampNTZType):
        return floor_div(wall_clock_micros(value), 1000)
    if isinstance(data_type, TimestampType):
        return unix_millis(value)
    return value
