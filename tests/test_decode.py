"""Tests for record decoding. All malformed payloads are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from changeflow.operators import capture, decode, drift
from changeflow.shop import ORDERS, ORDERS_TOPIC
from changeflow.spec import TableSpec
from tests.helpers import (
    START_TIME,
    assert_rows,
    collect_dicts,
    create_df,
    get_physical_plan,
    records,
    collect_tuples,
)


def decode_column(spark, column, json_literals):
    payloads = [
        f'{{"{column}":{literal},"status":"kept"}}' for literal in json_literals
    ]
    decoded_df = decode.decode_records(records(spark, payloads), ORDERS.lake_schema)
    assert {status for (status,) in collect_tuples(decoded_df, "status")} == {"kept"}
    return dict(
        zip(json_literals, (value for (value,) in collect_tuples(decoded_df, column)))
    )


def test_integers_may_be_quoted_but_must_be_whole_and_in_range(spark):
    expected = {"7": 7, '"7"': 7, "-1": -1, '"-1"': -1, "2147483647": 2147483647}
    for literal in (
        "2147483648",
        "1.5",
        '"1.5"',
        '"x"',
        '""',
        '" 7"',
        "true",
        "[7]",
        "null",
    ):
        expected[literal] = None
    assert decode_column(spark, "quantity", list(expected)) == expected


def test_doubles_must_be_finite_numbers(spark):
    expected = {"3": 3.0, '"2.50"': 2.5, "7.489E+01": 74.89, '"1e2"': 100.0}
    for literal in ('"16,79"', '"NaN"', '"Infinity"', '"1d"', "1e400", '"1e400"', "{}"):
        expected[literal] = None
    assert decode_column(spark, "price", list(expected)) == expected


def test_timestamps_decode_exactly_from_in_range_epoch_millis(spark):
    expected = {
        "1089000000123": datetime(2004, 7, 5, 4, 0, 0, 123000),
        '"-1"': datetime(1969, 12, 31, 23, 59, 59, 999000),
        "-62135596800000": datetime.min,
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999000),
        "-62135596800001": None,
        "253402300800000": None,
        "9223372036854775807": None,
        '"2025-07-18T00:00:00Z"': None,
    }
    assert decode_column(spark, "created_at", list(expected)) == expected


def test_decodes_only_top_level_fields_case_sensitively(spark):
    payload = '{"Status":"a","parcel":{"status":"b"},"\\u006frder_id":5,"payment_method":" Ü\\n"}'
    decoded_df = decode.decode_records(records(spark, [payload]), ORDERS.lake_schema)
    assert collect_tuples(decoded_df, "order_id", "status", "payment_method") == [
        (5, None, " Ü\n")
    ]


def test_payloads_other_than_single_json_object_decode_to_nulls(spark):
    valid_json = '{"order_id":1}'
    payloads = [
        None,
        "",
        "17",
        "null",
        "text",
        f"[{valid_json}]",
        json.dumps(valid_json),
        valid_json[:-1],
    ]
    payloads += [
        f"{valid_json} x",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"{valid_json}}}",
        "{'order_id':1}",
    ]
    payloads += ['{"order_id":1,"price":NaN}', b'{"order_id":1,"status":"\xff"}']
    payloads += [
        valid_json + ",null]}",
        valid_json + ',null],"x":[0',
        valid_json + ',null],"items":[' + valid_json,
    ]
    decoded_df = decode.decode_records(records(spark, payloads), ORDERS.lake_schema)
    assert collect_tuples(decoded_df) == [(None,) * 10] * len(payloads)
    validated_df = decode.validate_records(records(spark, payloads), ORDERS, keep=[])
    assert set(collect_tuples(validated_df, "reason")) == {("not_json_object",)}


def test_oversized_number_or_field_name_does_not_affect_other_fields(spark):
    digits = "3" * 1200
    long_name = 'n\\"\\u00e9' * 20_000
    expected = {
        f'"quantity":{digits}': (1, None, None, "bad_field"),
        f'"price": 0.{digits} ': (1, 1 / 3, None, None),
        f'"{long_name}":[{digits}],"status":":{digits},"': (
            1,
            None,
            f":{digits},",
            None,
        ),
        f'"quantity":0{digits}': (None, None, None, "not_json_object"),
        f"{digits}:1": (None, None, None, "not_json_object"),
        f'"{long_name}\\x":1': (None, None, None, "not_json_object"),
    }
    payloads = [f'{{"order_id":1,{member}}}' for member in expected]
    validated_df = decode.validate_records(records(spark, payloads), ORDERS, keep=[])
    assert collect_tuples(
        validated_df, "order_id", "price", "status", "reason"
    ) == list(expected.values())
    history_df = drift.schema_history(records(spark, payloads), {}).where(
        "field_name = 'order_id'"
    )
    assert collect_tuples(history_df, "record_count") == [(3,)]


def test_validation_matches_strict_parser_on_fuzzed_payloads(spark):
    valid_json = '{"order_id":12,"tags":[1,{"a":"\\"é"}],"price":-1.5e2,"status":"new","note":null}'
    rng = random.Random(1)
    payloads = [valid_json[:length] for length in range(len(valid_json) + 1)]
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        replacement = "".join(rng.choices('{}[]",:\\ 0e.-x\n', k=rng.randrange(3)))
        payloads.append(
            valid_json[:pos] + replacement + valid_json[pos + rng.randrange(3) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    validated_df = decode.validate_records(records(spark, payloads), ORDERS, keep=[])
    actual = [
        reason != "not_json_object"
        for (reason,) in collect_tuples(validated_df, "reason")
    ]
    assert [
        payload
        for payload, is_parsed in zip(payloads, actual)
        if is_parsed != is_json_object(payload)
    ] == []

    history_df = drift.schema_history(records(spark, payloads), {})
    field_count = sum(
        len(json.loads(payload)) for payload in payloads if is_json_object(payload)
    )
    assert history_df.agg(F.sum("record_count")).first()[0] == field_count


def test_invalid_records_report_first_failure_reason(spark):
    payloads = [
        {"order_id": 1, "extra": "x"},
        None,
        "{",
        {"price": "x", "user_id": 2**31},
        {},
    ]
    validated_df = decode.validate_records(
        records(spark, payloads), ORDERS, keep=["record_offset"]
    )
    assert collect_tuples(validated_df, "record_offset", "reason", "bad_fields") == [
        (0, None, None),
        (2, "not_json_object", None),
        (3, "bad_field", "user_id,price"),
        (4, "no_order_id", None),
    ]


def test_repair_records_unwraps_only_one_level(spark):
    inner_json = json.dumps({"order_id": 8, "quantity": "2"})
    payloads = [
        json.dumps(inner_json),
        f'{{"schema":null,"payload":{inner_json}}}',
        f'{{"schema":{{}},"\\u0070ayload":{inner_json}}}',
        inner_json,
        json.dumps(json.dumps(inner_json)),
        f'{{"payload":{inner_json}}}',
        {"schema": {}, "payload": inner_json},
        {"schema": {}, "payload": {"quantity": 2}},
    ]
    repaired_df = decode.repair_records(
        records(spark, payloads), ORDERS, keep=["record_offset"]
    )
    assert collect_tuples(
        repaired_df, "record_offset", "repair", "order_id", "quantity"
    ) == [
        (0, "double_encoded", 8, 2),
        (1, "wrapped", 8, 2),
        (2, "wrapped", 8, 2),
    ]


def test_filter_does_not_duplicate_json_parsing(data):
    decoded_df = decode.decode_records(
        data.topics().read(ORDERS_TOPIC), ORDERS.lake_schema
    )
    filtered_plan = get_physical_plan(
        decoded_df.where("order_id IS NOT NULL AND price > 1")
    )
    assert filtered_plan.count("from_json") == get_physical_plan(decoded_df).count(
        "from_json"
    )
    assert f"EqualTo(topic,{ORDERS_TOPIC})" in filtered_plan
    assert "Python" not in filtered_plan


def test_publish_and_decode_round_trip_for_custom_table_spec(spark):
    column_types = {
        "id": "int",
        "money": "decimal(8,2)",
        "seen": "timestamp_ntz",
        "flag": "boolean",
    }
    column_types |= {"day": "date", "raw": "binary", "text": "string"}
    fields = [
        {"name": name, "type": data_type} for name, data_type in column_types.items()
    ]
    table_spec = TableSpec.from_dict(
        {"database": "db", "name": "things", "key": "id", "fields": fields}
    )
    # The first timestamp falls in a DST gap in the session time zone; the second predates the epoch.
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999999)
    rows = [
        (
            1,
            Decimal("0.10"),
            dst_gap_ts,
            True,
            date(2025, 1, 2),
            b"\x00\xff",
            '"é\\📦"\n',
        ),
        (2, None, pre_epoch_ts, None, None, None, ""),
    ]
    events_df = capture.snapshot_events(
        create_df(spark, table_spec.source_schema, rows), table_spec, START_TIME
    )
    published_df = capture.to_records(events_df, table_spec.key, "shop")

    assert {row["topic"] for row in collect_dicts(published_df)} == {"shop.db.things"}
    assert_rows(
        decode.decode_records(published_df, table_spec.lake_schema),
        [
            (1, 0.1, *rows[0][2:]),
            (2, None, pre_epoch_ts.replace(microsecond=999000), None, None, None, ""),
        ],
    )


def test_type_drift_distinguishes_numeric_strings_from_numbers(spark):
    payloads = [
        {"a": 1, "b": 1},
        {"a": 1.5, "b": None},
        {"a": "1"},
        {"a": [1]},
        {"a": {"b": True}},
    ]
    drift_df = drift.field_type_drift(records(spark, payloads))
    assert_rows(
        drift_df.select("field_name", "json_type", "record_count", "is_usual"),
        [
            ("a", "number", 2, True),
            ("a", "string", 1, False),
            ("a", "array", 1, False),
            ("a", "object", 1, False),
        ],
    )


def test_type_drift_counts_records_with_duplicate_keys_once(spark):
    payloads = [
        '{"a":"x","m":{"k":1,"k":2}}',
        '{"a":1,"a":2}',
        '{"a":' + "7" * 1200 + "}",
    ]
    payloads += ['{"a":[],"b":1,"a":false}', '{"a":"true"}', '{"a":"{}"}']
    drift_df = drift.field_type_drift(records(spark, payloads)).select(
        "json_type", "record_count"
    )
    assert_rows(drift_df, [("string", 3), ("number", 2), ("boolean", 1)])
