"""Tests for lake ingestion with schema evolution. All malformed values are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error, when

from changeflow.functions import wire
from changeflow.functions.times import epoch_ms
from changeflow.operators import drift, widening
from changeflow.plans.ingest.queries import migration_ingest
from changeflow.shop import ORDERS
from changeflow.sources.topics import POSITION_COLUMNS
from changeflow.streaming.evolving import EvolvingIngest
from tests.helpers import assert_rows, collect_dicts, create_df, records, collect_tuples

TABLE = ORDERS.narrowed("quantity", "status", "created_at")
DOUBLE_UNSAFE_INT = 2**53 + 1


def land(spark, lake_dir, *batches):
    offset = 0
    for batch_id, values in enumerate(batches):
        for _ in range(2):
            job = EvolvingIngest(spark, str(lake_dir), TABLE)
            job.process(job.prepare(records(spark, values, offset)), batch_id)
        offset += len(values)
    return job.result().orderBy("record_offset")


def test_schema_widening_keeps_existing_files_readable(spark, tmp_path):
    first = {"order_id": 1, "quantity": 2, "created_at": 5, "rank": 3}
    assert dict(land(spark, tmp_path, [first]).dtypes)["rank"] == "bigint"
    existing_files = set(tmp_path.glob("schema-1/data/*/*.parquet"))

    second = {
        "order_id": 2,
        "quantity": 2**40,
        "created_at": "today",
        "rank": 0.5,
        "gift": True,
    }
    lake_df = land(spark, tmp_path, [first], [second])
    assert_rows(
        lake_df.select(
            "order_id", "quantity", "created_at_text", "rank", "gift", "rescued_value"
        ),
        [(1, 2, "5", 3.0, None, None), (2, 2**40, "today", 0.5, True, None)],
    )
    assert existing_files and all(file.exists() for file in existing_files)


def test_schema_and_rows_are_independent_of_batch_boundaries(spark, tmp_path):
    values = [
        f'{{"order_id":{DOUBLE_UNSAFE_INT},"quantity":1,"code":1.50E+1,"later":null,"Note":true}}',
        {
            "order_id": "7",
            "quantity": "two",
            "created_at": "5",
            "later": 4,
            "note": [1],
        },
        {"order_id": 0.5, "quantity": 1.5, "code": "007"},
        "{",
    ]
    splits = {
        "one": [values],
        "two": [values[:2], values[2:]],
        "each": [[value] for value in values],
    }
    single_batch_df, *other_dfs = [
        land(spark, tmp_path / name, *batches) for name, batches in splits.items()
    ]
    assert all(
        df.dtypes == single_batch_df.dtypes
        and collect_tuples(df) == collect_tuples(single_batch_df)
        for df in other_dfs
    )
    assert collect_tuples(
        single_batch_df,
        "order_id",
        "quantity",
        "quantity_text",
        "code",
        "rescued_value",
    ) == [
        (DOUBLE_UNSAFE_INT, 1, "1", "1.50E+1", None),
        (7, None, "two", None, None),
        (0.5, 1.5, "1.5", "007", None),
        (None, None, None, None, b"{"),
    ]


def test_quoted_numbers_keep_declared_column_types(spark, tmp_path):
    lake_df = land(spark, tmp_path, [{"order_id": "1", "created_at": "0"}] * 12)
    assert lake_df.drop(*POSITION_COLUMNS, "rescued_value").dtypes == [
        (field.name, field.dataType.simpleString()) for field in TABLE.lake_schema
    ]


def test_arbitrary_field_names_map_to_distinct_columns(spark, tmp_path):
    names = [
        "Status",
        "odd name",
        "odd_name",
        "é.g`",
        "",
        "n" * 300,
        "record_offset",
        "members",
    ]
    names += [f"extra{i}" for i in range(200)]
    lake_df = land(spark, tmp_path, [{name: f"of {name}" for name in names}])
    (row,) = collect_dicts(lake_df)
    value_by_field = {
        column.metadata.get("field"): row[column.name] for column in lake_df.schema
    }
    assert (
        all(value_by_field[name] == f"of {name}" for name in names)
        and row["odd_name"] == "of odd_name"
    )


def test_ingest_raises_when_field_limit_is_exceeded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(widening, "MAX_FIELDS", 2)
    with pytest.raises(ValueError, match="different fields"):
        land(spark, tmp_path, [{"a": 1, "b": 1, "c": 1}])


def test_flat_records_skip_number_quoting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        wire, "_quote_numbers", lambda text, *_: raise_error(text).cast("string")
    )
    values = [
        {"order_id": 1, "status": 'é "a":1,', "rate": None},
        '{"rate":1.50,"order_id":2}\n',
    ]
    lake_df = land(spark, tmp_path, values)
    assert collect_tuples(lake_df, "order_id", "status", "rate") == [
        (1, 'é "a":1,', None),
        (2, None, 1.5),
    ]


def test_fields_parse_identically_in_flat_and_nested_records(spark):
    valid = [
        "-0",
        "1.50E+1",
        "7" * 1200,
        "null",
        "true",
        '"null"',
        '""',
        '"{"',
        r'"\\"',
    ]
    valid += [
        r'"\"b\":1,"',
        r'"\u00e9\n\/"',
        r'"\ud83d\ude00"',
        '\n"é" ',
        r'1,"\u0061":2',
    ]
    malformed = [
        "01",
        "1.",
        "+1",
        "NaN",
        "nul",
        r'"\x"',
        '"\t"',
        "1,",
        "1 2",
        "'a'",
        "\f1",
        "1}",
    ]

    def parse_fields(prefix):
        values = [f'{prefix}"a":{value}}}' for value in (*valid, *malformed)]
        fields_df = drift.explode_fields(records(spark, values), keep=["record_offset"])
        return collect_tuples(
            fields_df.where("field_name = 'a'").orderBy("record_offset")
        )

    flat_fields = parse_fields("{")
    assert [offset for offset, *_ in flat_fields] == list(range(len(valid)))
    assert flat_fields == parse_fields('{"nested":[{}],')


def test_type_inference_avoids_failing_casts_for_plain_numbers(spark, monkeypatch):
    records_df = records(
        spark, [{"created_at": 1747272369000, "price": 22.59, "status": "new"}]
    )
    expected = widening.infer_compatible_types(records_df, {})
    exact_value = widening.exact_value

    def raise_on_int_cast(text, data_type):
        is_int = data_type.simpleString() == "int"
        return raise_error(text) if is_int else exact_value(text, data_type)

    monkeypatch.setattr(widening, "exact_value", raise_on_int_cast)
    assert widening.infer_compatible_types(records_df, {}) == expected


def test_pattern_based_type_inference_matches_exhaustive_casting(spark):
    bounds = [
        0,
        2**31,
        10**15,
        2**53,
        2**63,
        10**20,
        epoch_ms(datetime.max),
        epoch_ms(datetime.min),
    ]
    integers = [
        str(sign * bound + delta)
        for bound in bounds
        for sign in (1, -1)
        for delta in (-1, 0, 1)
    ]
    suffixes = ["", ".0", ".10", ".002", "." + "1" * 18, "." + "1" * 19, "e2"]
    values = [
        integer + suffix for integer in (*integers, "-0", "007") for suffix in suffixes
    ]
    values += ["", "-", ":", ".5", " 1", "1\n", "true", "false", "True", "NaN", "1e400"]
    text_col = col("text")
    expected_mask = sum(
        when(widening.exact_value(text_col, data_type).isNotNull(), bit).otherwise(0)
        for data_type, bit in widening._TYPE_BITS.items()
    )
    df = create_df(spark, "text string", [(value,) for value in values])
    actual = collect_tuples(
        df, text_col, widening._compatible_type_mask(text_col).alias("bits")
    )
    assert actual == collect_tuples(df, text_col, expected_mask.alias("bits"))


def test_migration_ingest_preserves_all_values(spark, data):
    lake_df = migration_ingest(spark, data.folder)
    widened_types = {
        "loyalty_points": "decimal(38,18)",
        "parcel_no": "string",
        "postcode": "string",
    }
    assert widened_types.items() <= dict(lake_df.dtypes).items()
    rows_by_position = {
        tuple(row[name] for name in POSITION_COLUMNS): row
        for row in collect_dicts(lake_df)
    }
    field_by_column = {
        column.name: column.metadata.get("field") for column in lake_df.schema
    }

    def matches_source(value, raw_value):
        if isinstance(value, (int, float, Decimal, datetime)) and not isinstance(
            value, bool
        ):
            number = epoch_ms(value) if isinstance(value, datetime) else value
            return Decimal(str(number)) == Decimal(raw_value)
        return (
            value in (raw_value, json.dumps(raw_value))
            or json.dumps(value) == raw_value
        )

    topic_df = data.read("migrated_records").dropna(subset="record_value")
    for *position, payload in collect_tuples(
        topic_df, *POSITION_COLUMNS, "record_value"
    ):
        row = rows_by_position.pop(tuple(position))
        if row["rescued_value"] != payload:
            for field, raw_value in json.loads(
                payload, parse_int=str, parse_float=str
            ).items():
                if isinstance(raw_value, (str, bool)):
                    assert any(
                        matches_source(row[name], raw_value)
                        for name in row
                        if field_by_column[name] == field
                    )
    assert not rows_by_position
