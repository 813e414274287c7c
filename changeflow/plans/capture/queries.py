"""Queries that publish snapshots and row changes."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from changeflow.functions.rows import struct_fields
from changeflow.jobs import flow
from changeflow.jobs.flow import ChangePublisher, cold_start
from changeflow.operators import capture
from changeflow.plans.dataset import BASE_DUMP_AT, SOURCE_DUMP_AT, Dataset
from changeflow.shop import CUSTOMERS, LINE_ITEMS, ORDERS
from changeflow.sources.scratch import new_scratch_path
from changeflow.sources.topics import POSITION_COLUMNS, FolderTopics, Topics
from changeflow.spec import TableSpec
from changeflow.streaming.runner import await_streams


def publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change log as flat JSON records, one topic per table, and read them back."""
    topics = FolderTopics(spark, new_scratch_path(spark, "topics"))
    ChangePublisher(topics).publish_changes(
        Dataset(spark, data_dir).read_spread("change_envelopes")
    )
    return _read_published_records(topics)


def stream_publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change log as a checkpointed stream and read the records back."""
    path = new_scratch_path(spark, "capture")
    topics = FolderTopics(spark, f"{path}/topics")
    envelopes = Dataset(spark, data_dir).stream("change_envelopes")
    await_streams(ChangePublisher(topics).follow(envelopes, f"{path}/checkpoint"))
    return _read_published_records(topics)


def publish_snapshot(
    spark: SparkSession, data_dir: str, snapshot_at: datetime = SOURCE_DUMP_AT
) -> DataFrame:
    """Publish every existing order as a snapshot record, and read the records back."""
    topics = FolderTopics(spark, new_scratch_path(spark, "topics"))
    ChangePublisher(topics).publish_snapshot(
        Dataset(spark, data_dir).read_spread("source_orders"), snapshot_at
    )
    return _read_published_records(topics).drop("log_seq")


def onboard_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[TableSpec] = (CUSTOMERS, LINE_ITEMS),
) -> DataFrame:
    """Onboard additional tables to CDC from their specs and return the union of their lakes."""
    dataset = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "onboarding")
    dumps = {table: dataset.read_spread(table.name) for table in tables}
    topics = FolderTopics(spark, f"{path}/topics")
    lakes = flow.onboard_tables(ChangePublisher(topics), dumps, SOURCE_DUMP_AT, path)
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), lakes
    )
    source_columns = [name for table in tables for name in table.columns]
    return combined.select(
        "topic", *POSITION_COLUMNS, "record_key", "op", "change_ms", *source_columns
    )


def _read_published_records(topics: Topics) -> DataFrame:
    """Read the published records as strings and expand their JSON values into columns."""
    records = topics.read().selectExpr(
        f"record_offset - {capture.SNAPSHOT_POSITIONS} AS log_seq",
        "topic",
        "CAST(record_key AS STRING)",
        "CAST(record_value AS STRING)",
    )
    fields = from_json("record_value", capture.record_value_schema(ORDERS))
    return records.withColumn("fields", fields).select(*records.columns, "fields.*")


def capture_changes(
    spark: SparkSession, data_dir: str, captured_at: datetime = SOURCE_DUMP_AT
) -> DataFrame:
    """Diff two dumps of the orders table to derive create, update and delete events."""
    dataset = Dataset(spark, data_dir)
    old_orders = dataset.read("base_orders")
    new_orders = dataset.read("source_orders")
    return capture.capture_changes(old_orders, new_orders, ORDERS, captured_at).select(
        "order_id",
        "op",
        "ts_ms",
        *struct_fields("before_row", ORDERS.value_columns, "before_"),
        *struct_fields("after_row", ORDERS.value_columns, "after_"),
    )


def changes_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from a cold start, via topic and lake, and return the fact table."""
    dataset = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "flow")
    warehouse = dataset.warehouse(with_facts=False)
    cold_start(
        dataset.read_spread("base_orders"),
        BASE_DUMP_AT,
        dataset.read_spread("change_envelopes"),
        ChangePublisher(FolderTopics(spark, f"{path}/topics")),
        f"{path}/lake",
        f"{path}/checkpoint",
        warehouse,
    )
    return warehouse.facts()
