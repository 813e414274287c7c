"""Tests that named queries match their reference SQL."""

from pathlib import Path

import pyarrow.parquet
import pytest

from changeflow.plans.catalog import expected_sql, discover_queries
from tests.sql_comparison import assert_matches_sql

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if expected_sql(query)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), query, data_dir)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("name", ["reconcile_warehouse", "fact_upsert"])
def test_query_matches_reference_sql_without_broadcast(spark, data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), query, data_dir)


@pytest.fixture(scope="module")
def split_data_dir(data_dir, tmp_path_factory):
    """Return a copy of the data directory with each table split into multiple Parquet files."""
    output_dir = tmp_path_factory.mktemp("split")
    for table_path in Path(data_dir).glob("*.parquet"):
        table = pyarrow.parquet.read_table(table_path)
        rows_per_file = len(table) // 12 + 1
        pyarrow.parquet.write_to_dataset(
            table,
            output_dir / table_path.name,
            max_rows_per_file=rows_per_file,
            row_group_size=rows_per_file,
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "apply_changes",
        "undo_changes",
        "bulk_update_orders",
        "fact_upsert",
        "fact_reload_range",
    ],
)
def test_file_skipping_does_not_drop_rows(spark, split_data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, split_data_dir), query, split_data_dir)
