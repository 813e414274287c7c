"""Upserts into a versioned table that write only the files which hold a changed key.

The incoming rows should be materialized: Spark then knows their size, and broadcasts a small batch
instead of shuffling the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changeflow.operators.ordered import max_row_per_key
from changeflow.operators.skew import lookup_join
from changeflow.sources.versioned import VersionedTable


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a match in ``keys_df``, joining on all of its columns."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of ``semi_join_keys``."""
    return lookup_join(df, keys_df, keys_df.columns, "left_anti")


def upsert_by_key(table: VersionedTable, source_df: DataFrame, key: str) -> None:
    """Upsert ``source_df`` into the table, replacing all existing rows with a matching key."""
    keys_df = source_df.select(key)
    table.rewrite(
        affected=lambda target_df: semi_join_keys(target_df, keys_df),
        change=lambda target_df: anti_join_keys(target_df, keys_df).unionByName(
            source_df
        ),
    )


def upsert_latest(
    table: VersionedTable, source_df: DataFrame, key: str, order_by: Sequence[str]
) -> None:
    """Upsert ``source_df``, keeping the latest source or target row per key by ``order_by``.

    The merge is idempotent and does not depend on the order in which rows arrive.
    """
    keys_df = source_df.select(key)

    def merge_latest(target_df: DataFrame) -> DataFrame:
        latest_df = max_row_per_key(
            semi_join_keys(target_df, keys_df).unionByName(source_df), [key], order_by
        )
        # Changed rows go to separate files, moving frequently updated keys out of the large files.
        return anti_join_keys(target_df, keys_df).unionByName(latest_df)

    if not source_df.isEmpty():
        table.compact()
        table.rewrite(
            lambda target_df: semi_join_keys(target_df, keys_df), merge_latest
        )
