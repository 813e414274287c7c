"""Access to the shop dataset: a directory with one Parquet table per pipeline stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from changeflow.functions.times import utc
from changeflow.operators.capture import envelope_schema
from changeflow.shop import (
    CUSTOMERS,
    DIMENSIONS,
    FACT_TABLE,
    LINE_ITEMS,
    ORDERS,
    PRODUCTS,
    Dimensions,
)
from changeflow.sources import files
from changeflow.sources.lake import file_stream, lake_scan, working_copy
from changeflow.sources.scratch import new_scratch_path
from changeflow.sources.topics import RECORD_SCHEMA, FolderTopics
from changeflow.sources.versioned import VersionedTable
from changeflow.sources.warehouse import WAREHOUSE_SCHEMAS, ParquetWarehouse
from changeflow.spec import schema_of

# Timestamps of the base_orders and source_orders dumps. The change log starts at BASE_DUMP_AT.
BASE_DUMP_AT = utc("2025-06-01")
SOURCE_DUMP_AT = utc("2025-06-15")


def _request_schema(*columns: str) -> StructType:
    """Build a request schema. Requests are unvalidated, so ``price`` is wider than in the table."""
    types = {field.name: field.data_type for field in ORDERS.fields}
    types["price"] = DecimalType(16, 2)
    return schema_of(
        request_id=LongType(),
        requested_at=TimestampNTZType(),
        **{name: types[name] for name in columns},
        named_columns=ArrayType(StringType()),
    )


_SCHEMAS = {
    "order_inserts": _request_schema(
        *[field.name for field in ORDERS.fields if not field.generated]
    ),
    "order_updates": _request_schema(
        "order_id", "quantity", "price", "status", "payment_method"
    ),
    "base_orders": ORDERS.source_schema,
    "source_orders": ORDERS.source_schema,
    "change_envelopes": envelope_schema(ORDERS),
    "product_envelopes": envelope_schema(PRODUCTS),
    "topic_records": RECORD_SCHEMA,
    "migrated_records": RECORD_SCHEMA,
    CUSTOMERS.name: CUSTOMERS.source_schema,
    LINE_ITEMS.name: LINE_ITEMS.source_schema,
    "lake_orders": ORDERS.lake_schema,
    **WAREHOUSE_SCHEMAS,
}


@dataclass(frozen=True)
class Dataset:
    """The tables in ``folder``, each stored as a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return lake_scan(self.spark, self.path(table), _SCHEMAS[table])

    def stream(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return file_stream(self.spark, self.path(table), _SCHEMAS[table])

    def read_spread(self, table: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning across all cores if needed."""
        df = self.read(table)
        num_partitions = self._tasks_wanted(table)
        return df.repartition(num_partitions) if num_partitions else df

    def topics(
        self, for_decoding: bool = True, table: str = "topic_records"
    ) -> FolderTopics:
        """Return the archived topics. If ``for_decoding``, reads are partitioned to use all cores."""
        num_partitions = self._tasks_wanted(table) if for_decoding else None
        return FolderTopics(self.spark, self.path(table), min_partitions=num_partitions)

    def working_copy(self, table: str) -> VersionedTable:
        """Create a working copy of a table that can be modified without affecting the original."""
        path = new_scratch_path(self.spark, table)
        return working_copy(self.spark, self.path(table), path, _SCHEMAS[table])

    def warehouse(self, with_facts: bool = True) -> ParquetWarehouse:
        """Create a working copy of the star schema, with an empty fact table unless ``with_facts``."""
        tables = [
            name for name in WAREHOUSE_SCHEMAS if with_facts or name != FACT_TABLE
        ]
        source_paths = {name: self.path(name) for name in tables}
        return ParquetWarehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), source_paths
        )

    def dimensions(self) -> Dimensions:
        """Read all dimension tables."""
        return {dimension: self.read(dimension.table) for dimension in DIMENSIONS}

    def _tasks_wanted(self, table: str) -> int | None:
        """Return the core count if a single-file scan would leave most cores idle, else None."""
        path = self.path(table)
        cores = self.spark.sparkContext.defaultParallelism
        is_file = files.is_file(self.spark, path)
        if is_file and files.row_group_count(self.spark, path) <= cores // 2:
            return cores
        return None


def write_and_read_back(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new table in the scratch directory and read it back."""
    spark = df.sparkSession
    return VersionedTable(spark, new_scratch_path(spark, name)).replace(df)
