"""Queries over the lake of order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from changeflow.functions.rows import all_not_null
from changeflow.jobs.lake_care import compact_lake, purge_deleted
from changeflow.operators import lifecycle
from changeflow.operators.lake_rows import (
    check_landed_orders,
    get_latest_orders,
    profile_columns,
)
from changeflow.plans.dataset import Dataset, write_and_read_back
from changeflow.shop import FACT_TABLE, ORDERS_TOPIC
from changeflow.sources.lake import write_with_quarantine
from changeflow.sources.scratch import new_scratch_path


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("lake_orders")


def lake_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lake row for each order, along with the order's row count."""
    return get_latest_orders(_lake(spark, data_dir), count("*").alias("row_count"))


def lake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every lake column: null count, distinct count, minimum and maximum."""
    return profile_columns(_lake(spark, data_dir)).selectExpr(
        "column_name",
        "row_count",
        "row_count - filled_count AS null_count",
        "distinct_count",
        "min_value",
        "max_value",
    )


def lake_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lake rows, quarantine invalid ones, and return the quarantined rows."""
    checked_orders = check_landed_orders(_lake(spark, data_dir))
    _, quarantined = write_with_quarantine(
        checked_orders,
        all_not_null("reasons"),
        new_scratch_path(spark, "validated_lake"),
    )
    return quarantined


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake by order date, dropping exact duplicates, and return per-date statistics."""
    return compact_lake(
        _lake(spark, data_dir), new_scratch_path(spark, "compacted_lake")
    )


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write when each order first reached each status, and how long its fulfilment took."""
    return write_and_read_back(
        lifecycle.order_milestones(_lake(spark, data_dir)), "order_milestones"
    )


def purge_deleted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new lake and fact table versions without deleted orders, and report what was purged."""
    dataset = Dataset(spark, data_dir)
    targets = {
        "lake": dataset.working_copy("lake_orders"),
        "fact": dataset.working_copy(FACT_TABLE),
    }
    return purge_deleted(dataset.topics().read(ORDERS_TOPIC), targets)
