"""Maintenance jobs that correct the gaps left by append-only, high-water-mark loads.

Each job commits a new version of the fact table and leaves the previous version intact.
"""

import posixpath
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, timestamp_micros, when

from changeflow.functions.rows import all_not_null
from changeflow.functions.times import instant
from changeflow.jobs.load import append_if_any
from changeflow.jobs.merge import upsert_by_key
from changeflow.operators.lake_rows import get_latest_orders, get_latest_orders_by_ids
from changeflow.operators.reports import denormalize_facts
from changeflow.operators.skew import lookup_join
from changeflow.operators.star import (
    REPAIRABLE_DIMENSIONS,
    incremental_filter,
    key_repairs,
    to_facts,
)
from changeflow.sources import files
from changeflow.sources.scratch import materialize
from changeflow.sources.warehouse import ParquetWarehouse, Warehouse

_EXPORT_MARKER = "_WAREHOUSE_EXPORT"
# Unlike Spark's default, this timestamp format preserves microseconds.
_EXPORT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def upsert_facts(lake_df: DataFrame, warehouse: ParquetWarehouse) -> DataFrame:
    """Upsert one fact row per order updated after the high-water mark, from its latest lake row.

    Returns:
        Each merged ``order_id`` with its ``merge_action``: ``updated`` or ``inserted``.
    """
    # The latest row has the greatest updated_at, so older rows can be filtered out first.
    recent_df = incremental_filter(lake_df, warehouse.high_water_mark(), "updated_at")
    upserts_df = materialize(
        to_facts(get_latest_orders(recent_df), warehouse.dimensions(), one_key=True)
    )
    order_ids_df = upserts_df.select("order_id")
    table = warehouse.table()
    existing_df = lookup_join(
        table.read().select("order_id"), order_ids_df, ["order_id"], "left_semi"
    )
    updated_df = existing_df.distinct().withColumn("merge_action", lit("updated"))
    actions_df = order_ids_df.join(updated_df, "order_id", "left").fillna(
        "inserted", ["merge_action"]
    )
    upsert_by_key(table, upserts_df, "order_id")
    return materialize(actions_df)


def backfill_late_orders(lake_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append and return one fact row per late-arriving order that incremental loads missed.

    No appended row is newer than the high-water mark, so the next incremental load is unaffected.
    """
    high_water_mark = warehouse.high_water_mark()
    if high_water_mark is None:
        return append_if_any(get_latest_orders(lake_df.limit(0)), warehouse)
    created_at = col("created_at")
    is_eligible = created_at.isNull() | (
        created_at <= timestamp_micros(lit(high_water_mark))
    )
    loaded_ids_df = warehouse.facts().select("order_id").distinct()
    candidate_ids_df = lake_df.where(is_eligible).select("order_id").distinct()
    missing_ids_df = candidate_ids_df.join(loaded_ids_df, "order_id", "left_anti")
    late_orders_df = get_latest_orders_by_ids(lake_df, missing_ids_df).where(
        is_eligible
    )
    return append_if_any(materialize(late_orders_df), warehouse, one_key=True)


def created_between(start: datetime, end: datetime) -> Column:
    """Return a predicate for ``start <= created_at < end`` that never evaluates to null."""
    created_at = col("created_at")
    return (
        created_at.isNotNull()
        & (created_at >= instant(start))
        & (created_at < instant(end))
    )


def reload_range(
    lake_df: DataFrame, warehouse: ParquetWarehouse, start: datetime, end: datetime
) -> None:
    """Rebuild the facts created in ``[start, end)`` with one row per order.

    Only the files that contain facts in this range are rewritten.
    """
    in_range = created_between(start, end)
    # An order's creation time can be corrected, so search its full history for the latest row.
    orders_df = get_latest_orders_by_ids(lake_df, lake_df.where(in_range))
    rebuilt_df = to_facts(
        orders_df.where(in_range), warehouse.dimensions(), one_key=True
    )
    warehouse.table().rewrite(
        affected=lambda facts_df: facts_df.where(in_range),
        change=lambda facts_df: facts_df.where(~in_range).union(rebuilt_df),
    )


def repair_fact_keys(lake_df: DataFrame, warehouse: ParquetWarehouse) -> DataFrame:
    """Re-resolve null and orphaned date and payment foreign keys.

    Only the files that contain a changed row are rewritten.

    Returns:
        The order ID, creation time, and old and new values of both keys for each changed row.
    """
    table = warehouse.table()
    report_df = materialize(key_repairs(table.read(), lake_df, warehouse.dimensions()))
    foreign_keys = [dimension.fact_key for dimension in REPAIRABLE_DIMENSIONS]
    join_keys = ["order_id", "created_at", *foreign_keys]
    repair_col = struct(*[col(f"new_{key}").alias(key) for key in foreign_keys]).alias(
        "fix"
    )
    renamed_df = report_df.withColumnsRenamed(
        {f"old_{key}": key for key in foreign_keys}
    )
    repairs_df = renamed_df.select(*join_keys, repair_col).distinct()

    def join_repairs(facts_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(facts_df, repairs_df, join_keys, how, null_matches_null=True)

    def apply_repairs(facts_df: DataFrame) -> DataFrame:
        updates = {
            key: when(all_not_null("fix"), col("fix")[key]).otherwise(col(key))
            for key in foreign_keys
        }
        return join_repairs(facts_df, "left").withColumns(updates).drop("fix")

    if not report_df.isEmpty():
        table.rewrite(
            lambda facts_df: join_repairs(facts_df, "left_semi"), apply_repairs
        )
    return report_df


def export_warehouse(warehouse: Warehouse, path: str) -> DataFrame:
    """Export the star schema as denormalized JSON Lines, partitioned by ``order_month``.

    The export is staged and moved to ``path`` only once complete, so consumers never see partial
    output. The previous export is kept in a sibling directory, ``_<name>.replaced-<id>``. Raises
    ``FileExistsError`` if ``path`` contains anything but an export. Returns the export, read back.
    """
    denormalized_df = denormalize_facts(warehouse.facts(), warehouse.dimensions())
    spark = denormalized_df.sparkSession
    path = path.rstrip("/")
    has_content = files.is_file(spark, path) or files.find_last_match(
        spark, f"{path}/*"
    )
    if has_content and not files.exists(spark, f"{path}/{_EXPORT_MARKER}"):
        raise FileExistsError(f"{path} holds something other than an export")
    parent, name = posixpath.split(path)
    sibling_prefix = posixpath.join(parent, f"_{name}")
    export_id = uuid.uuid4().hex
    staging_path = f"{sibling_prefix}.draft-{export_id}"
    denormalized_df.write.options(**_EXPORT_OPTIONS).partitionBy("order_month").json(
        staging_path
    )
    files.create_text(spark, f"{staging_path}/{_EXPORT_MARKER}", "")
    if files.exists(spark, path):
        files.move(spark, path, f"{sibling_prefix}.replaced-{export_id}")
    files.move(spark, staging_path, path)
    return (
        spark.read.schema(denormalized_df.schema)
        .json(path)
        .select(*denormalized_df.columns)
    )
