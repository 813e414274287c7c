"""Storage backends for the star schema: versioned Parquet tables or a SQL database."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from changeflow.shop import DIMENSIONS, FACT_SCHEMA, FACT_TABLE, Dimensions
from changeflow.sources import files, jdbc
from changeflow.sources.lake import lake_scan, working_copy
from changeflow.sources.scratch import materialize
from changeflow.sources.versioned import VersionedTable

WAREHOUSE_SCHEMAS = {
    FACT_TABLE: FACT_SCHEMA,
    **{dim.table: dim.schema for dim in DIMENSIONS},
}


def high_water_mark(facts_df: DataFrame) -> DataFrame:
    """Return one row with the maximum ``created_at`` as ``mark``, null for an empty table."""
    return facts_df.agg(F.max("created_at").alias("mark"))


def _to_epoch_micros(mark_df: DataFrame) -> int | None:
    """Collect the high-water mark as epoch microseconds to avoid time zone shifts in Python."""
    return mark_df.select(unix_micros("mark")).first()[0]


class Warehouse(Protocol):
    """The warehouse interface required by load jobs."""

    def high_water_mark(self) -> int | None:
        """Return the maximum fact ``created_at`` in epoch microseconds, or None if absent."""

    def dimensions(self) -> Dimensions:
        """Return the current rows of every dimension."""

    def facts(self) -> DataFrame:
        """Return the current fact rows."""

    def append_facts(self, df: DataFrame) -> DataFrame:
        """Append ``df`` atomically and return the stored rows."""


class ParquetWarehouse:
    """A star schema kept as one versioned table per subfolder of ``path``.

    Args:
        spark: The session.
        path: The warehouse's folder.
        origins: For each table that starts as a working copy, the Parquet files that it starts
            from. They are never changed. A fact table without an origin starts empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, source_paths: dict[str, str] | None = None
    ):
        self.spark = spark
        self.path = path
        self._origins = source_paths or {}
        self._tables: dict[str, VersionedTable] = {}

    def table(self, name: str = FACT_TABLE) -> VersionedTable:
        """Return the writable handle for a warehouse table."""
        if name not in self._tables:
            path = f"{self.path}/{name}"
            schema = WAREHOUSE_SCHEMAS[name]
            if (location := self._location(name)) == path:
                self._tables[name] = VersionedTable(self.spark, path, schema)
            else:
                self._tables[name] = working_copy(self.spark, location, path, schema)
        return self._tables[name]

    def high_water_mark(self) -> int | None:
        """Return the maximum fact ``created_at`` in epoch microseconds, or None if absent.

        If another job commits facts after this call, the next write fails instead of using
        a stale high-water mark.
        """
        table = self.table()
        table.refresh()
        facts_df = table.read()
        if len(table.version.parts) > 1:
            # The last load usually contains the maximum, so other files need only a footer read.
            lower_bound = _to_epoch_micros(high_water_mark(table.read_last_part()))
            if lower_bound is not None:
                facts_df = facts_df.where(
                    col("created_at") >= timestamp_micros(lit(lower_bound))
                )
        return _to_epoch_micros(high_water_mark(facts_df))

    def dimensions(self) -> Dimensions:
        """Return the current rows of every dimension."""
        return {dimension: self._read(dimension.table) for dimension in DIMENSIONS}

    def facts(self) -> DataFrame:
        """Return the current fact rows."""
        return self.table().read()

    def append_facts(self, df: DataFrame) -> DataFrame:
        """Append ``df`` atomically and return the stored rows."""
        self.table().compact()
        return self.table().append(df)

    def _location(self, name: str) -> str:
        path = f"{self.path}/{name}"
        has_version = files.find_last_match(self.spark, f"{path}/_versions/*.json")
        return path if has_version else self._origins.get(name, path)

    def _read(self, name: str) -> DataFrame:
        location = self._location(name)
        if not files.exists(self.spark, location):
            raise FileNotFoundError(
                f"there is no {name} at {location}; a refresh creates it"
            )
        return lake_scan(self.spark, location, WAREHOUSE_SCHEMAS[name])


class SqlWarehouse:
    """A star schema in a SQL database.

    Args:
        spark: The Spark session.
        database: The connection settings and credentials.
        namespace: The database schema that holds the tables, if not the connection's default.
    """

    def __init__(
        self, spark: SparkSession, database: jdbc.Database, namespace: str | None = None
    ):
        self.spark = spark
        self.database = database
        self._prefix = f"{namespace}." if namespace else ""
        self._fact_table = self._prefix + FACT_TABLE

    def fill_from(self, source: Warehouse) -> None:
        """Create and populate the four tables from another warehouse. They must not exist yet."""
        for dimension, df in source.dimensions().items():
            jdbc.jdbc_create(df, self.database, self._prefix + dimension.table)
        jdbc.jdbc_create(source.facts(), self.database, self._fact_table)

    def high_water_mark(self) -> int | None:
        """Query the database for the maximum fact ``created_at`` in epoch microseconds."""
        sql = (
            f"SELECT MAX({self._quoted('created_at')}) AS mark FROM {self._fact_table}"
        )
        return _to_epoch_micros(self._query(sql).toDF("mark"))

    def dimensions(self) -> Dimensions:
        """Materialize every dimension so joins get size statistics and a stable snapshot."""
        return {
            dimension: materialize(
                jdbc.jdbc_table_scan(
                    self.spark, self.database, self._prefix + dimension.table
                ).to(dimension.schema)
            )
            for dimension in DIMENSIONS
        }

    def facts(self) -> DataFrame:
        """Return the current fact rows using a partitioned JDBC read."""
        df = jdbc.jdbc_table_scan(
            self.spark, self.database, self._fact_table, "order_id"
        )
        return df.to(FACT_SCHEMA)

    def append_facts(self, df: DataFrame) -> DataFrame:
        """Append ``df`` atomically and return the stored rows."""
        facts_df = df.select(*FACT_SCHEMA.names)
        return jdbc.jdbc_append_once(facts_df, self.database, self._fact_table)

    def summary(self) -> DataFrame:
        """Aggregate row count, amount and latest order time by dimension keys in the database."""
        keys = [dimension.fact_key for dimension in DIMENSIONS]
        totals_df = self._query(
            f"SELECT {self._quoted(*keys)}, {jdbc.ROW_COUNT} AS fact_rows, "
            f"SUM({self._quoted('total_amount')}) AS amount, "
            f"MAX({self._quoted('created_at')}) AS max_created_at "
            f"FROM {self._fact_table} GROUP BY {self._quoted(*keys)}"
        ).toDF(*keys, "fact_rows", "amount", "max_created_at")
        return totals_df.withColumn("fact_rows", totals_df["fact_rows"].cast("bigint"))

    def _query(self, sql: str) -> DataFrame:
        return jdbc.jdbc_query_scan(self.spark, self.database, sql)

    def _quoted(self, *columns: str) -> str:
        return jdbc.quoted(self.spark, self.database, *columns)
