"""Helpers for comparing Spark query results against DuckDB on the same tables."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from changeflow.plans.catalog import Query, expected_sql
from tests.helpers import to_naive_arrow

RELATIVE_TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the query's reference SQL, ignoring row order."""
    with connect(data_dir) as connection:
        connection.register("spark_rows", to_naive_arrow(df))
        connection.execute("CREATE TABLE actual AS SELECT * FROM spark_rows")
        connection.execute(f"CREATE TABLE expected AS {expected_sql(query)}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        columns = list(zip(actual.columns, map(str, actual.types)))
        assert columns == list(zip(expected.columns, map(str, expected.types)))
        assert connection.execute(_unmatched_rows_sql(columns)).fetchall() == []


def _unmatched_rows_sql(columns: list[tuple[str, str]]) -> str:
    """Build SQL that diffs actual and expected rows, tolerating floating-point summation error."""
    double_cols = [f'"{name}"' for name, data_type in columns if data_type == "DOUBLE"]
    exact_cols = [f'"{name}"' for name, data_type in columns if data_type != "DOUBLE"]
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(exact_cols) or 'NULL'} "
        f"ORDER BY {', '.join(double_cols) or 'NULL'}) AS copy_no"
    )
    join_conditions = [
        f"a.{name} IS NOT DISTINCT FROM e.{name}" for name in (*exact_cols, "copy_no")
    ]
    mismatch_conditions = [
        f"(a.{name} IS NULL) <> (e.{name} IS NULL) "
        f"OR abs(a.{name} - e.{name}) > {RELATIVE_TOLERANCE} * greatest(1, abs(e.{name}))"
        for name in double_cols
    ]
    return f"""
        SELECT CAST(a AS TEXT) AS actual, CAST(e AS TEXT) AS expected
        FROM (SELECT *, {row_number_expr} FROM actual) a
        FULL JOIN (SELECT *, {row_number_expr} FROM expected) e ON {" AND ".join(join_conditions)}
        WHERE {" OR ".join(["a.copy_no IS NULL", "e.copy_no IS NULL", *mismatch_conditions])}
        LIMIT 4
    """
