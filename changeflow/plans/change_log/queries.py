"""Queries over the change log of the orders table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.functions.times import epoch_ms, utc
from changeflow.jobs.source_table import merge_change_log, roll_back
from changeflow.operators import history, lifecycle, replay, transactions
from changeflow.plans.dataset import (
    BASE_DUMP_AT,
    SOURCE_DUMP_AT,
    Dataset,
    write_and_read_back,
)
from changeflow.shop import DATABASE, ORDERS


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("change_envelopes")


def _read_dump_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return Dataset(spark, data_dir).read("base_orders"), _read_log(spark, data_dir)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the base dump and return the new table version."""
    return merge_change_log(
        _read_log(spark, data_dir), Dataset(spark, data_dir).working_copy("base_orders")
    )


def table_as_of(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = (utc("2025-06-04 12:00"), utc("2025-06-11 12:00")),
) -> DataFrame:
    """Reconstruct the orders table as of each given timestamp."""
    return replay.table_as_of(*_read_dump_and_log(spark, data_dir), ORDERS, timestamps)


def undo_changes(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc("2025-06-13"),
    end: datetime = SOURCE_DUMP_AT,
) -> DataFrame:
    """Roll back a time range of changes in the source dump and return the new table version."""
    orders = Dataset(spark, data_dir).working_copy("source_orders")
    return roll_back(_read_log(spark, data_dir), orders, start, end)


def _load_source_and_replica(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dump, change_log = _read_dump_and_log(spark, data_dir)
    changes_before_source_dump = change_log.where(
        col("ts_ms") < epoch_ms(SOURCE_DUMP_AT)
    )
    replica = replay.apply_changes(dump, changes_before_source_dump, ORDERS)
    return Dataset(spark, data_dir).read("source_orders"), replica


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that differ between the source dump and the replica rebuilt from the log."""
    return replay.compare_tables(*_load_source_and_replica(spark, data_dir), ORDERS)


def replica_range_checksums(
    spark: SparkSession, data_dir: str, range_size: int = 64
) -> DataFrame:
    """Find the order ID ranges whose checksums differ between the source dump and the replica."""
    return replay.find_mismatched_ranges(
        *_load_source_and_replica(spark, data_dir), ORDERS, range_size
    )


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each order's quantity, price, status and payment method."""
    tracked_spec = ORDERS.narrowed("quantity", "price", "status", "payment_method")
    versions = history.version_history(
        *_read_dump_and_log(spark, data_dir), tracked_spec, BASE_DUMP_AT
    )
    return write_and_read_back(versions, "order_history")


def net_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each day's changes to at most one per order, for consumers that load daily."""
    return history.net_changes_daily(_read_log(spark, data_dir), ORDERS)


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each update, with their old and new values."""
    return history.column_changes(_read_log(spark, data_dir), ORDERS)


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing changes by finding events inconsistent with their order's previous state."""
    return history.find_inconsistent_events(
        *_read_dump_and_log(spark, data_dir), ORDERS
    )


def resolve_renumbered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order ID change to the order's final ID."""
    return history.resolve_final_keys(_read_log(spark, data_dir), ORDERS)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each source transaction and the tables it spans."""
    return transactions.transaction_summary(_read_log(spark, data_dir), DATABASE)


def transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into independent transaction groups, with no order shared between groups."""
    return transactions.transaction_groups(_read_log(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions, with the mean and median time spent in the previous status."""
    return lifecycle.status_transitions(_read_log(spark, data_dir))


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-of-day order count and value for each status."""
    return lifecycle.daily_status_backlog(*_read_dump_and_log(spark, data_dir))


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery and cancellation probabilities for open orders, by payment method."""
    return lifecycle.status_outcome_odds(_read_log(spark, data_dir))
