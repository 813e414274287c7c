"""Lake maintenance jobs: compaction, backfill, dead-letter replay and purging deleted orders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, xxhash64

from changeflow.functions.rows import all_not_null, sum_or_zero
from changeflow.functions.times import derive_date
from changeflow.operators.decode import decode_records, repair_records
from changeflow.operators.lake_rows import find_missing_rows
from changeflow.operators.order_records import get_deleted_keys
from changeflow.operators.ordered import OrderedGroups
from changeflow.operators.pruning import DAY_BLOCK, near
from changeflow.operators.skew import lookup_join
from changeflow.shop import ORDERS
from changeflow.sources.lake import write_partitioned
from changeflow.sources.scratch import materialize
from changeflow.sources.topics import POSITION_COLUMNS
from changeflow.sources.versioned import VersionedTable
from changeflow.spec import TableSpec


def compact_lake(lake: DataFrame, path: str) -> DataFrame:
    """Write a deduplicated copy of the lake, partitioned by ``created_date``.

    Small partitions become a single file, and large ones are split by order ID range. Duplicates
    fall into the same range, so one shuffle handles both deduplication and file layout.

    Returns:
        Per date, the row counts before and after, and the order count and total amount written.
    """
    dated_df = lake.withColumn("created_date", derive_date("created_at"))
    hashed_df = dated_df.withColumn("row_hash", xxhash64(*lake.columns))
    date_groups = OrderedGroups(
        hashed_df, ["created_date"], ["order_id", "row_hash"], drop_copies=True
    )
    sorted_df = date_groups.rows.drop("row_hash").sortWithinPartitions(
        "created_date", "order_id"
    )
    written_df = write_partitioned(sorted_df, "created_date", path)

    stats_before = dated_df.groupBy("created_date").count().toDF("day", "rows_before")
    stats_after = written_df.groupBy("created_date").agg(
        count("*").alias("rows_after"),
        count_distinct("order_id").alias("order_count"),
        sum_or_zero("total_amount").alias("amount_after"),
    )
    return stats_before.join(
        stats_after, col("day").eqNullSafe(col("created_date"))
    ).select("created_date", "rows_before", "rows_after", "order_count", "amount_after")


def catch_up_lake(
    records: DataFrame, lake: VersionedTable, table: TableSpec = ORDERS
) -> DataFrame:
    """Append and return the topic rows missing from the lake after a checkpoint is lost.

    A topic retains far less history than a lake, so only lake rows updated on the same days as
    the topic's rows are compared.
    """
    topic_df = materialize(
        decode_records(records, table.lake_schema).where(all_not_null(table.key))
    )
    existing_df = lake.read()
    for field in table.fields:
        if field.touch_on_update:
            existing_df = existing_df.where(near(topic_df, field.name, DAY_BLOCK))
    return lake.append(find_missing_rows(topic_df, existing_df), skip_empty=True)


def replay_dead_letters(
    records: DataFrame, lake: VersionedTable, table: TableSpec = ORDERS
) -> DataFrame:
    """Append repairable records that have not been replayed yet, and return the appended rows."""
    repaired_df = repair_records(records, table, keep=POSITION_COLUMNS)
    if lake.version.parts:
        repaired_df = repaired_df.join(lake.read(), list(POSITION_COLUMNS), "left_anti")
    return lake.append(repaired_df, skip_empty=True)


def purge_deleted(
    records: DataFrame, targets: Mapping[str, VersionedTable], table: TableSpec = ORDERS
) -> DataFrame:
    """Purge each target of all rows for keys whose latest record is a delete.

    Returns:
        Each deleted key with ``deleted_ms`` and a ``<name>_rows_removed`` count per target.
    """
    return purge_keys(materialize(get_deleted_keys(records, table)), targets, table)


def purge_keys(
    report_df: DataFrame,
    targets: Mapping[str, VersionedTable],
    table: TableSpec = ORDERS,
    found: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Delete the report's keys from each target and add ``<name>_rows_removed`` to the report.

    Only files containing matching rows are rewritten, as a new version of the target. Callers that
    already have the matching rows from each target's ``read_with_files`` can pass them as
    ``found`` to skip the lookup.
    """
    keys_df = report_df.select(table.key)

    def select_matching_rows(df: DataFrame) -> DataFrame:
        return lookup_join(df, keys_df, [table.key], "left_semi")

    def drop_matching_rows(df: DataFrame) -> DataFrame:
        return lookup_join(df, keys_df, [table.key], "left_anti")

    for name, target in targets.items():
        count_column = f"{name}_rows_removed"
        matched_df = found[name] if found else select_matching_rows(target.read())
        removed_counts = matched_df.groupBy(table.key).agg(
            count("*").alias(count_column)
        )
        report_df = report_df.join(removed_counts, table.key, "left").fillna(
            0, [count_column]
        )
        target.rewrite(
            (lambda _, df=matched_df: df) if found else select_matching_rows,
            drop_matching_rows,
        )
    return report_df
