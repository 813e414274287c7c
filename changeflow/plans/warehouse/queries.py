"""Queries that load, maintain and validate a working copy of the star schema."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from changeflow.functions.times import utc
from changeflow.jobs import maintenance
from changeflow.operators import dimensions, star_checks
from changeflow.operators.decode import decode_records
from changeflow.operators.skew import lookup_join
from changeflow.plans.dataset import Dataset, write_and_read_back
from changeflow.shop import DIM_PAYMENT, FACT_TABLE, ORDERS, ORDERS_TOPIC
from changeflow.sources.warehouse import SqlWarehouse
from changeflow.spec import TableSpec


def hourly_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows loaded and the orders permanently missed by each hourly load."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    watermark = warehouse.high_water_mark()
    landed_df = _ingest_with_landed_at(dataset, ORDERS.narrowed("created_at"))
    return star_checks.hourly_load_coverage(landed_df, warehouse.facts(), watermark)


def _ingest_with_landed_at(dataset: Dataset, table: TableSpec) -> DataFrame:
    """Ingest the orders topic into a new lake, with each record's timestamp as ``landed_at``."""
    landed_at = col("record_ts").alias("landed_at")
    decoded_df = decode_records(
        dataset.topics().read(ORDERS_TOPIC), table.lake_schema, keep=[landed_at]
    )
    return write_and_read_back(decoded_df, "lake")


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recently changed orders and return the fact table with each row's merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    actions_df = maintenance.upsert_facts(dataset.read("lake_orders"), warehouse)
    return lookup_join(warehouse.facts(), actions_df, ["order_id"]).fillna(
        "kept", ["merge_action"]
    )


def late_orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late orders skipped by the high-water mark and return their fact rows."""
    dataset = Dataset(spark, data_dir)
    return maintenance.backfill_late_orders(
        dataset.read("lake_orders"), dataset.warehouse()
    )


def fact_reload_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc("2025-04-07"),
    end: datetime = utc("2025-04-14"),
) -> DataFrame:
    """Reload a date range from the lake and return the fact table with reloaded rows flagged."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    maintenance.reload_range(dataset.read("lake_orders"), warehouse, start, end)
    return warehouse.facts().withColumn(
        "reloaded", maintenance.created_between(start, end)
    )


def fact_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair null and orphaned foreign keys in the fact table and return the changes."""
    dataset = Dataset(spark, data_dir)
    return maintenance.repair_fact_keys(
        dataset.read("lake_orders"), dataset.warehouse()
    )


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalized table in monthly JSON files and read it back."""
    warehouse = Dataset(spark, data_dir).warehouse()
    return maintenance.export_warehouse(warehouse, f"{warehouse.path}/export")


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a contiguous date dimension that covers every order in the lake."""
    lake_df = Dataset(spark, data_dir).read("lake_orders")
    return write_and_read_back(dimensions.build_dim_date(lake_df), "dim_date")


def build_dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status dimension and return the lake row count for each member."""
    statuses_df = write_and_read_back(
        dimensions.build_dim_status(spark), "dim_order_status"
    )
    return dimensions.status_coverage(
        statuses_df, Dataset(spark, data_dir).read("lake_orders")
    )


def extend_dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lake's new payment methods to the dimension and return all members."""
    dataset = Dataset(spark, data_dir)
    table = dataset.working_copy(DIM_PAYMENT.table)
    existing_df = table.read()
    new_df = table.append(
        dimensions.find_new_payment_methods(existing_df, dataset.read("lake_orders"))
    )
    return existing_df.withColumn("is_new", lit(False)).union(
        new_df.withColumn("is_new", lit(True))
    )


def build_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a user dimension from the orders in the lake."""
    lake_df = Dataset(spark, data_dir).read("lake_orders")
    return write_and_read_back(dimensions.build_dim_user(lake_df), "dim_user")


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 product dimension with the validity periods of each price."""
    orders_df = Dataset(spark, data_dir).read("source_orders")
    return write_and_read_back(
        dimensions.product_price_history(orders_df), "dim_product"
    )


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lake values that have no dimension match or would cause join fan-out."""
    dataset = Dataset(spark, data_dir)
    return star_checks.lookup_misses(dataset.read("lake_orders"), dataset.dimensions())


def fact_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table for null keys, orphaned keys, incorrect dates and duplicates."""
    dataset = Dataset(spark, data_dir)
    return star_checks.check_fact_integrity(
        dataset.read(FACT_TABLE), dataset.dimensions()
    )


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile facts with the source by day: missing, deleted, stale and duplicate orders."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    watermark = warehouse.high_water_mark()
    source_df = dataset.read("source_orders")
    return star_checks.reconcile_facts(
        source_df, warehouse.facts(), warehouse.dimensions(), watermark
    )
