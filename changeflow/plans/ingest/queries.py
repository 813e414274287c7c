"""Queries that ingest topic records into a lake."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from changeflow.jobs.lake_care import catch_up_lake, replay_dead_letters
from changeflow.operators.lake_rows import profile_columns
from changeflow.plans.dataset import Dataset
from changeflow.shop import ORDERS, ORDERS_TOPIC, TABLES
from changeflow.sources.lake import lake_scan
from changeflow.sources.scratch import new_scratch_path
from changeflow.sources.versioned import VersionedTable
from changeflow.spec import TableSpec
from changeflow.streaming.evolving import EvolvingIngest
from changeflow.streaming.ingest import (
    ValidatingIngest,
    lake_schema,
    start_ingest,
    start_table_ingests,
)
from changeflow.streaming.runner import await_streams


def _run_ingest(spark: SparkSession, data_dir: str, with_metadata: bool) -> DataFrame:
    path = new_scratch_path(spark, "ingest")
    lake_path = f"{path}/lake"
    topics = Dataset(spark, data_dir).topics()
    await_streams(
        start_ingest(
            topics, lake_path, f"{path}/checkpoint", with_metadata=with_metadata
        )
    )
    return lake_scan(spark, lake_path, lake_schema(ORDERS, with_metadata))


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders topic into a new lake, one typed row per record, and return the lake."""
    return _run_ingest(spark, data_dir, with_metadata=False)


def ingest_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders topic into a date-partitioned lake with operation, change time and offset."""
    return _run_ingest(spark, data_dir, with_metadata=True)


def multi_table_ingest(
    spark: SparkSession, data_dir: str, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Stream each table into its own lake and return row, non-null and distinct counts per column."""
    path = new_scratch_path(spark, "ingest")
    topics = Dataset(spark, data_dir).topics()
    await_streams(
        *start_table_ingests(topics, f"{path}/lakes", f"{path}/checkpoints", tables)
    )

    def profile_table(table: TableSpec) -> DataFrame:
        lake = lake_scan(spark, f"{path}/lakes/{table.name}", table.lake_schema)
        table_name = lit(table.name).alias("table_name")
        return profile_columns(lake).select(
            table_name, "column_name", "row_count", "filled_count", "distinct_count"
        )

    return reduce(DataFrame.union, map(profile_table, tables))


def migration_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a topic whose schema changes daily, evolving the lake schema to preserve all values."""
    records = (
        Dataset(spark, data_dir).topics(table="migrated_records").stream(ORDERS_TOPIC)
    )
    return EvolvingIngest(spark, new_scratch_path(spark, "migration")).catch_up(records)


def dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid order records and return the dead-lettered ones with their rejection reasons."""
    job = ValidatingIngest(spark, new_scratch_path(spark, "validated"))
    await_streams(job.start(Dataset(spark, data_dir).topics().stream(ORDERS_TOPIC)))
    return job.result()


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover wrapped or double-encoded order records and write them as typed rows."""
    records = Dataset(spark, data_dir).topics().read(ORDERS_TOPIC)
    return replay_dead_letters(
        records, VersionedTable(spark, new_scratch_path(spark, "recovered"))
    )


def lake_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing lake rows from the orders topic and return the appended rows."""
    dataset = Dataset(spark, data_dir)
    return catch_up_lake(
        dataset.topics().read(ORDERS_TOPIC), dataset.working_copy("lake_orders")
    )
