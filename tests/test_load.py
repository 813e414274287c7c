"""Tests for fact table loading and maintenance."""

import random

import pytest
from pyspark.sql import types as T

from changeflow.functions.times import utc
from changeflow.jobs import maintenance
from changeflow.operators import star
from changeflow.shop import FACT_SCHEMA, ORDERS
from changeflow.sources.lake import lake_scan
from tests.helpers import (
    START_TIME,
    assert_rows,
    at,
    create_df,
    ms,
    get_physical_plan,
    create_test_warehouse,
    collect_tuples,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return create_test_warehouse(spark, tmp_path / "warehouse")


def lake(spark, *rows):
    return create_df(spark, ORDERS.lake_schema, rows)


def test_high_water_mark_is_max_across_all_loads(spark, warehouse):
    for created_at in (at(days=1), START_TIME, None):
        warehouse.append_facts(
            create_df(spark, FACT_SCHEMA, [{"created_at": created_at}])
        )
        assert warehouse.high_water_mark() == ms(days=1) * 1000


def test_incremental_load_pushes_down_filter_and_avoids_shuffle(data):
    incremental_df = star.incremental_filter(
        star.normalize_timestamp(data.read("lake_orders")), 0
    )
    plan = get_physical_plan(star.to_facts(incremental_df, data.dimensions()))
    assert "GreaterThan(created_at" in plan
    assert plan.count(") BroadcastHashJoin") == 3
    assert ") Exchange" not in plan and "Python" not in plan


def test_reload_range_is_idempotent(data):
    warehouse = data.warehouse()
    week = (utc("2025-03-03"), utc("2025-03-10"))
    maintenance.reload_range(data.read("lake_orders"), warehouse, *week)
    expected = collect_tuples(warehouse.facts())
    maintenance.reload_range(data.read("lake_orders"), warehouse, *week)
    assert_rows(warehouse.facts(), expected)


def test_export_does_not_overwrite_unrelated_files(warehouse):
    with pytest.raises(FileExistsError, match="other than an export"):
        maintenance.export_warehouse(warehouse, warehouse.path)


def test_naive_timestamps_are_parsed_as_utc(spark):
    expected = {
        "2025-07-18": START_TIME,
        " 2025-07-18 01:30 ": at(minutes=90),
        "2025-07-18T01:30:00.25 ": at(minutes=90, milliseconds=250),
        "2025-07-18T01:30:00Z": at(minutes=90),
        "2025-07-18 01:30:00.000+01:30": START_TIME,
        "2025-07-18 02:00:00 Europe/Berlin": START_TIME,
        "01:30:00Z": None,
        "soon": None,
        None: None,
    }
    strings_df = create_df(spark, "created_at string", zip(expected))
    assert collect_tuples(star.normalize_timestamp(strings_df)) == list(
        zip(expected.values())
    )
    normalized_df = star.normalize_timestamp(
        create_df(spark, "created_at timestamp_ntz", [(START_TIME,)])
    )
    assert normalized_df.dtypes == [("created_at", "timestamp")] and collect_tuples(
        normalized_df
    ) == [(START_TIME,)]
