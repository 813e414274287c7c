"""Queries that run pending requests against the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from changeflow.jobs.source_table import (
    bulk_insert,
    bulk_update,
    validate_and_split_inserts,
)
from changeflow.plans.dataset import Dataset
from changeflow.sources.scratch import new_scratch_path


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected insert requests separately and list every constraint violation."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.read("order_inserts")
    orders = dataset.read("source_orders")
    _, rejected = validate_and_split_inserts(
        requests, orders, new_scratch_path(spark, "requests")
    )
    return rejected.select("request_id", explode("reasons").alias("reason"))


def bulk_insert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid requests with defaults, totals and new IDs, and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.working_copy("source_orders")
    return bulk_insert(
        dataset.read("order_inserts"), orders, new_scratch_path(spark, "requests")
    )


def bulk_update_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the valid partial updates in order, and return the new version of the table."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.working_copy("source_orders")
    return bulk_update(
        dataset.read("order_updates"), orders, new_scratch_path(spark, "requests")
    )
