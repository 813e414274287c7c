"""Queries over the archived topics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import drift, order_records, topic_health
from changeflow.plans.dataset import Dataset
from changeflow.shop import ORDERS, ORDERS_TOPIC
from changeflow.sources.lake import write_partitioned
from changeflow.sources.scratch import new_scratch_path


def _read_records(
    spark: SparkSession, data_dir: str, for_decoding: bool = True
) -> DataFrame:
    return Dataset(spark, data_dir).topics(for_decoding).read()


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize records, tombstones, offsets and bytes per topic partition."""
    return topic_health.topic_summary(
        _read_records(spark, data_dir, for_decoding=False)
    )


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compacted archive with only the latest record per key."""
    compacted_df = topic_health.compact_records(
        _read_records(spark, data_dir, for_decoding=False)
    )
    return write_partitioned(
        compacted_df, "topic", new_scratch_path(spark, "compacted_topics")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition."""
    return topic_health.find_offset_gaps(
        _read_records(spark, data_dir, for_decoding=False)
    )


def topic_silences(
    spark: SparkSession,
    data_dir: str,
    idle_threshold: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find periods longer than ``idle_threshold`` in which a topic had no records."""
    return topic_health.find_idle_periods(
        _read_records(spark, data_dir, for_decoding=False), idle_threshold
    )


def key_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span partitions or have out-of-order records."""
    return topic_health.find_out_of_order_keys(_read_records(spark, data_dir))


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the event-time lateness of records in each partition."""
    return topic_health.event_lateness(_read_records(spark, data_dir))


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each field appeared in each topic and whether the orders schema declares it."""
    return drift.schema_history(
        _read_records(spark, data_dir), {ORDERS_TOPIC: ORDERS.columns}
    )


def field_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fields that arrive with more than one JSON type."""
    return drift.field_type_drift(_read_records(spark, data_dir))


def payment_order_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment record to its order's state at that time (an as-of join)."""
    return order_records.payment_order_as_of(_read_records(spark, data_dir))
