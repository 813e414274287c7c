"""Tests for change data capture, replay and history with duplicate, missing and backdated events."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, median

from changeflow.operators import capture, history, lifecycle, replay
from changeflow.plans.change_log.queries import order_history
from changeflow.shop import ORDERS
from tests.helpers import (
    START_TIME,
    assert_rows,
    at,
    collect_dicts,
    make_change_log,
    create_df,
    ms,
    make_order,
    get_physical_plan,
    collect_tuples,
)


def orders(spark, *rows):
    return create_df(spark, ORDERS.source_schema, rows)


def test_captured_changes_round_trip_between_snapshots(data):
    old_df = data.read("base_orders")
    new_df = data.read("source_orders")
    events_df = capture.capture_changes(old_df, new_df, ORDERS, START_TIME)
    assert_rows(replay.apply_changes(old_df, events_df, ORDERS), collect_tuples(new_df))
    assert_rows(
        replay.undo_changes(new_df, events_df, ORDERS, START_TIME, at(days=1)),
        collect_tuples(old_df),
    )


def test_apply_changes_is_idempotent_and_incremental(data):
    base_df = data.read("base_orders")
    log_df = data.read("change_envelopes")
    expected_df = replay.apply_changes(base_df, log_df, ORDERS)
    is_first_half = col("log_seq") < log_df.agg(median("log_seq")).first()[0]
    partial_df = replay.apply_changes(base_df, log_df.where(is_first_half), ORDERS)
    assert_rows(
        replay.apply_changes(partial_df, log_df.where(~is_first_half), ORDERS),
        collect_tuples(expected_df),
    )
    assert_rows(
        replay.apply_changes(expected_df, log_df, ORDERS), collect_tuples(expected_df)
    )


def test_latest_event_is_chosen_by_log_sequence_not_timestamp(spark):
    log_df = make_change_log(
        spark,
        ("d", 1, make_order(1), None),
        ("c", 1, None, make_order(1, status="shipped"), {"ts_ms": 0}),
        ("u", 2, make_order(2), None),
        ("d", 3, make_order(3), None, {"source_table": "orders_archive"}),
        (None, 3, None, None),
        ("d", 4, make_order(4), None),
    )
    result_df = replay.apply_changes(
        orders(spark, make_order(1), make_order(2), make_order(3)), log_df, ORDERS
    )
    assert_rows(
        result_df.select("order_id", "status"),
        [(1, "shipped"), (2, None), (3, "pending")],
    )


def test_to_records_publishes_delete_before_image_and_drops_tombstones(spark):
    before_image = make_order(7, price=Decimal("49.99"), quantity=None)
    log_df = make_change_log(spark, ("d", 7, before_image, None), (None, 7, None, None))
    (record,) = collect_dicts(capture.to_records(log_df, "order_id", "shop"))
    assert (record["topic"], record["record_key"]) == (
        "shop.ecommerce.orders",
        b'{"order_id":7}',
    )
    serialized_fields = {
        "price": 49.99,
        "total_amount": 5.0,
        "created_at": ms(),
        "updated_at": ms(),
    }
    cdc_metadata = {"__op": "d", "__ts_ms": ms(seconds=1), "__deleted": "true"}
    assert list(json.loads(record["record_value"]).items()) == list(
        (before_image | serialized_fields | cdc_metadata).items()
    )


def test_include_lists_require_full_name_match(spark):
    names = [
        ("shop", "orders"),
        ("shop", "orders_old"),
        ("shop2", "orders"),
        ("Shop", "orders"),
    ]
    tables_df = create_df(
        spark, "source_db string, source_table string", [*names, ("crm", "leads")]
    )
    included_df = capture.filter_tables(
        tables_df, ["shop", "crm"], [r".*\.orders", "crm.*"]
    )
    assert_rows(included_df, [("shop", "orders"), ("crm", "leads")])


def test_history_opens_a_version_only_when_a_tracked_column_changes(spark):
    log_df = make_change_log(
        spark,
        ("u", 1, make_order(1), make_order(1, user_id=9)),
        ("u", 1, make_order(1), make_order(1, status=None)),
        (
            "u",
            1,
            make_order(1),
            make_order(1, status=None),
            {"log_seq": 2, "ts_ms": ms(seconds=2)},
        ),
        ("d", 1, make_order(1), None),
        ("d", 1, make_order(1), None),
        ("c", 1, None, make_order(1, status=None)),
    )
    tracked_spec = ORDERS.narrowed("status")
    versions_df = history.version_history(
        orders(spark, make_order(1)), log_df, tracked_spec, START_TIME
    )
    assert_rows(
        versions_df,
        [
            (1, 1, "pending", START_TIME, at(seconds=2), False),
            (1, 2, None, at(seconds=2), at(seconds=4), False),
            (1, 3, None, at(seconds=6), None, True),
        ],
    )


def test_missing_events_are_reported_as_inconsistencies(spark):
    log_df = make_change_log(
        spark,
        ("c", 1, None, make_order(1)),
        ("u", 1, make_order(1, quantity=5), make_order(1)),
        ("r", 1, None, make_order(1)),
        ("d", 1, make_order(1), None),
        ("d", 1, make_order(1), None),
    )
    inconsistent_df = history.find_inconsistent_events(
        orders(spark, make_order(1)), log_df, ORDERS
    )
    assert_rows(
        inconsistent_df.select("log_seq", "problem", "previous_log_seq"),
        [
            (1, "missing_delete", None),
            (2, "image_mismatch", 1),
            (5, "missing_create", 4),
        ],
    )


def test_backdated_event_remains_effective_on_later_days(spark):
    log_df = make_change_log(
        spark,
        (
            "u",
            1,
            make_order(1),
            make_order(1, status="processing"),
            {"ts_ms": ms(days=2)},
        ),
        ("u", 1, make_order(1), make_order(1, status="shipped"), {"ts_ms": ms(days=1)}),
        ("d", 2, make_order(2), None, {"ts_ms": ms()}),
    )
    backlog_df = lifecycle.daily_status_backlog(
        orders(spark, make_order(1), make_order(2)), log_df
    )
    statuses = ["pending", "shipped", "shipped"]
    assert_rows(
        backlog_df,
        [(at(days=day).date(), status, 1, 5) for day, status in enumerate(statuses)],
    )


def test_resolve_final_keys_handles_key_reverting_to_earlier_value(spark):
    key_changes = [(1, 2), (2, 1), (1, 1), (1, 3), (9, 2)]
    log_df = make_change_log(
        spark,
        *[("c", new, None, None, {"old_order_id": old}) for old, new in key_changes],
    )
    assert_rows(
        history.resolve_final_keys(log_df, ORDERS).select(
            "log_seq", "final_order_id", "hops"
        ),
        [(1, 3, 4), (2, 3, 3), (3, 3, 2), (4, 3, 1), (5, 2, 1)],
    )


def test_outcome_probabilities_handle_cycles_and_unreachable_outcomes(spark):
    transitions = [
        ("a", "b", None),
        ("a", "cancelled", None),
        ("b", "a", None),
        ("b", "delivered", None),
    ]
    transitions += [("a", "b", "card"), ("b", "a", "card"), ("delivered", "a", "card")]
    transitions += [("a", "dead end", "cash"), ("a", "delivered", "cash")]
    log_df = make_change_log(
        spark,
        *[
            (
                "u",
                1,
                make_order(1, status=old),
                make_order(1, status=new, payment_method=method),
            )
            for old, new, method in transitions
        ],
    )
    probabilities = {
        row[:3]: row[3:]
        for row in collect_tuples(lifecycle.status_outcome_odds(log_df.union(log_df)))
    }
    assert probabilities == {
        (None, "a", 2): pytest.approx((1 / 3, 2 / 3)),
        (None, "b", 2): pytest.approx((2 / 3, 1 / 3)),
        ("card", "a", 1): (0.0, 0.0),
        ("card", "b", 1): (0.0, 0.0),
        ("cash", "a", 2): (0.5, 0.0),
    }


def test_outcome_probabilities_match_fixed_point_iteration(data):
    log_df = data.read("change_envelopes")
    updates_df = replay.get_table_events(log_df.distinct(), ORDERS, ["u"])
    grouped_transitions = updates_df.where("before.status != after.status").groupBy(
        "after.payment_method", col("before.status").alias("old"), "after.status"
    )
    transition_counts = collect_tuples(grouped_transitions.count())
    actual = collect_dicts(lifecycle.status_outcome_odds(log_df))
    outgoing_counts = {
        (row["payment_method"], row["status"]): row["move_count"] for row in actual
    }

    for outcome in ("delivered", "cancelled"):
        probabilities = {}
        for _ in range(500):
            previous = probabilities
            probabilities = dict.fromkeys(outgoing_counts, 0.0)
            for method, old, new, count in transition_counts:
                if old not in ("delivered", "cancelled"):
                    outcome_prob = (
                        1.0 if new == outcome else previous.get((method, new), 0.0)
                    )
                    probabilities[method, old] += (
                        outcome_prob * count / outgoing_counts[method, old]
                    )
        assert [row[f"p_{outcome}"] for row in actual] == pytest.approx(
            list(probabilities.values())
        )


def test_order_history_second_pass_does_not_recompute_first(spark, data_dir):
    plan = get_physical_plan(order_history(spark, data_dir))
    assert "change_envelopes" not in plan
    assert plan.count(") Scan parquet") <= 2 and plan.count(") Exchange") <= 3
