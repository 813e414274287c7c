"""Tests for queries on empty tables and on tables with injected nulls and duplicates."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from changeflow.plans.catalog import discover_queries
from tests.helpers import sample_dir
from tests.sql_comparison import assert_matches_sql

# Table name -> (non-nullable columns, whether duplicate rows are allowed).
TABLES = {
    "base_orders": ({"order_id", "user_id", "product_id", "price"}, False),
    "source_orders": ({"order_id", "user_id", "product_id", "price"}, False),
    "change_envelopes": (
        {"log_seq", "order_id", "source_db", "source_table", "ts_ms"},
        True,
    ),
    "product_envelopes": (
        {"log_seq", "product_id", "source_db", "source_table", "ts_ms"},
        True,
    ),
    "topic_records": (
        {"topic", "record_partition", "record_offset", "record_ts"},
        False,
    ),
    "lake_orders": (set(), True),
    "fact_orders": (set(), True),
    "dim_date": ({"date_key"}, False),
    "dim_order_status": ({"status_key"}, False),
    "dim_payment_method": ({"payment_method_key"}, False),
}


def read_sample_table(name):
    return pq.read_table(Path(sample_dir("sf0.001"), f"{name}.parquet"))


def perturb_value(value, rng):
    """Randomly null out a value or its struct fields, and add sub-second jitter to timestamps."""
    if rng.random() < 0.15:
        return None
    if isinstance(value, dict):
        return {name: perturb_value(field, rng) for name, field in value.items()}
    if isinstance(value, datetime) and rng.random() < 0.3:
        return value + timedelta(microseconds=rng.randrange(1_000_000))
    return value


@pytest.fixture(scope="module")
def ragged_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("ragged")
    rng = random.Random(4)
    for name, (non_nullable, allow_duplicates) in TABLES.items():
        table = read_sample_table(name)
        distinct_rows = {repr(row): row for row in table.to_pylist()}.values()
        rows = [
            row
            | {
                column: perturb_value(row[column], rng)
                for column in row
                if column not in non_nullable
            }
            for row in distinct_rows
        ]
        if allow_duplicates:
            rows += rng.sample(rows, len(rows) // 5) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            read_sample_table(name).slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "build_dim_user",
        "change_chain_breaks",
        "column_change_audit",
        "compact_topic",
        "daily_revenue",
        "fact_integrity_check",
        "fact_key_repair",
        "lake_validation",
        "lookup_misses",
        "net_changes_daily",
        "order_history",
        "publish_changes",
        "reconcile_warehouse",
        "revenue_cube",
        "status_transitions",
        "stream_live_totals",
        "stream_order_product_view",
        "table_as_of",
    ],
)
def test_query_handles_nulls_and_duplicates(spark, ragged_dir, name):
    query = discover_queries()[name]
    assert_matches_sql(query(spark, ragged_dir), query, ragged_dir)


@pytest.mark.parametrize(
    "name",
    [
        "build_dim_date",
        "build_dim_status",
        "daily_status_backlog",
        "fact_integrity_check",
        "lake_profile",
        "multi_table_ingest",
    ],
)
def test_query_handles_empty_tables(spark, empty_dir, name):
    query = discover_queries()[name]
    assert_matches_sql(query(spark, empty_dir), query, empty_dir)
