"""Tests for inserts and updates under the orders table's defaults and constraints."""

import random
from decimal import Decimal

from changeflow.jobs.source_table import bulk_insert, bulk_update
from changeflow.shop import ORDERS, STATUSES
from changeflow.sources.versioned import VersionedTable
from tests.helpers import (
    START_TIME,
    assert_rows,
    at,
    collect_dicts,
    create_df,
    make_order,
    collect_tuples,
)

VALUES_SCHEMA = "order_id bigint, quantity int, price decimal(16,2), status string, payment_method string"
UPDATE_SCHEMA = f"request_id bigint, requested_at timestamp_ntz, {VALUES_SCHEMA}, named_columns array<string>"
INSERT_SCHEMA = f"{UPDATE_SCHEMA}, user_id int, product_id int"


def create_orders_table(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path / "orders"))
    table.replace(create_df(spark, ORDERS.source_schema, rows))
    return table


def insert(spark, tmp_path, existing_rows, *statements):
    requests = []
    for request_id, values in enumerate(statements, start=1):
        values = {"user_id": 1, "product_id": 2, "price": Decimal("2.50"), **values}
        metadata = {
            "request_id": request_id,
            "requested_at": START_TIME,
            "named_columns": list(values),
        }
        requests.append({"status": "never named", **metadata, **values})
    table = create_orders_table(spark, tmp_path, existing_rows)
    inserted_df = bulk_insert(
        create_df(spark, INSERT_SCHEMA, requests), table, str(tmp_path / "requests")
    )
    return inserted_df, table


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(spark, tmp_path):
    explicit_nulls = {"quantity": None, "status": None}
    inserted_df, _ = insert(spark, tmp_path, [], {}, explicit_nulls, {"quantity": 3})
    assert_rows(
        inserted_df.select(
            "order_id", "quantity", "total_amount", "status", "updated_at"
        ),
        [
            (1, 1, Decimal("2.50"), "pending", START_TIME),
            (2, None, None, None, START_TIME),
            (3, 3, Decimal("7.50"), "pending", START_TIME),
        ],
    )


def test_rejected_requests_are_quarantined_without_consuming_ids(spark, tmp_path):
    inserted_df, table = insert(
        spark,
        tmp_path,
        [make_order(10)],
        {"order_id": 10},
        {"order_id": 900, "price": None, "status": "Pending"},
        {"order_id": 900},
        {"payment_method": "📦" * 50, "price": Decimal("99999999.99"), "quantity": 100},
        {"payment_method": "x" * 51, "price": Decimal("-100000000"), "quantity": 100},
        {"order_id": 50},
    )
    assert_rows(inserted_df.select("request_id", "order_id"), [(4, 51), (6, 50)])
    assert_rows(table.read().select("order_id"), [(10,), (50,), (51,)])
    quarantined_df = spark.read.parquet(
        str(tmp_path / "requests" / "verdict=quarantined")
    )
    assert dict(collect_tuples(quarantined_df, "request_id", "reasons")) == {
        1: ["key_exists"],
        2: ["null_price", "bad_status"],
        3: ["key_repeated"],
        5: ["price_range", "total_range", "long_payment_method"],
    }


def apply_requests_sequentially(rows, requests):
    rows_by_id = {row["order_id"]: dict(row) for row in rows}
    for request in sorted(
        requests, key=lambda req: (req["requested_at"], req["request_id"])
    ):
        row = rows_by_id.get(request["order_id"])
        values = {name: request[name] for name in request["named_columns"] or []}
        price = values.get("price", 0)
        is_valid = price is not None and abs(price) < 10**8
        is_valid = is_valid and values.get("status") in (None, *STATUSES)
        if row and is_valid and row | values != row:
            row.update(values, updated_at=request["requested_at"])
            total_in_range = (
                row["quantity"] is not None
                and abs(row["quantity"] * row["price"]) < 10**10
            )
            row["total_amount"] = (
                row["quantity"] * row["price"] if total_in_range else None
            )
    return rows_by_id


def test_bulk_update_matches_sequential_updates(spark, tmp_path):
    rng = random.Random(11)
    choices = {
        "quantity": [1, 1, None, 2_000_000_000],
        "price": [Decimal(5), Decimal(5), Decimal(4), None, Decimal(10**8)],
        "status": ["pending", "pending", "shipped", None, "lost"],
        "payment_method": ["card", "card", "Card", None],
    }
    rows = [
        make_order(order_id, total_amount=Decimal("1.23")) for order_id in range(300)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": at(minutes=rng.randrange(200)),
            "order_id": rng.choice([0, None, *rng.choices(range(310), k=3)]),
            "named_columns": rng.sample(list(choices), rng.randrange(3)) or None,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for request_id in range(2000)
    ]
    table = create_orders_table(spark, tmp_path, rows)
    updated_df = bulk_update(
        create_df(spark, UPDATE_SCHEMA, requests), table, str(tmp_path / "requests")
    )

    assert {
        row["order_id"]: row for row in collect_dicts(updated_df)
    } == apply_requests_sequentially(rows, requests)
    assert_rows(table.read(number=1), [tuple(row.values()) for row in rows])
