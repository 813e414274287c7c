"""Jobs that apply validated requests or a change log to a keyed table.

Each job commits a new version, rewriting only the files that contain a changed key.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from changeflow.operators import replay, rules
from changeflow.shop import ORDERS
from changeflow.sources.lake import write_with_quarantine
from changeflow.sources.versioned import Transform, VersionedTable
from changeflow.spec import TableSpec


def validate_and_split_inserts(
    requests_df: DataFrame, existing_df: DataFrame, path: str, spec: TableSpec = ORDERS
) -> tuple[DataFrame, DataFrame]:
    """Fill in and validate insert requests, then write valid and rejected rows separately."""
    checked_df = rules.check_constraints(requests_df, existing_df, spec)
    return write_with_quarantine(checked_df, rules.has_violations(), path)


def bulk_insert(
    requests_df: DataFrame,
    table: VersionedTable,
    requests_path: str,
    spec: TableSpec = ORDERS,
) -> DataFrame:
    """Insert the valid requests in a new table version and return the inserted rows as stored.

    Args:
        requests_df: The insert requests.
        table: The target table.
        requests_path: A new directory for the checked requests, including rejection reasons.
        spec: The table spec to validate against.
    """
    existing_df = table.read()
    valid_df, _ = validate_and_split_inserts(
        requests_df, existing_df, requests_path, spec
    )
    return table.append(rules.build_insert_rows(valid_df, existing_df, spec))


def bulk_update(
    requests_df: DataFrame,
    table: VersionedTable,
    requests_path: str,
    spec: TableSpec = ORDERS,
) -> DataFrame:
    """Apply the valid update requests, then commit and return the new table version.

    Takes the same arguments as ``bulk_insert``.
    """
    existing_df = table.read()
    checked_df = rules.check_updates(requests_df, existing_df, spec)
    valid_df, _ = write_with_quarantine(
        checked_df, rules.has_violations(), requests_path
    )
    keys_df = valid_df.select(spec.key)
    return _rewrite_keys(
        table, keys_df, lambda df: rules.apply_updates(df, valid_df, spec)
    )


def merge_change_log(
    envelopes_df: DataFrame, table: VersionedTable, spec: TableSpec = ORDERS
) -> DataFrame:
    """Apply the change log, then commit and return the new table version."""
    keys_df = replay.get_table_events(envelopes_df, spec).select(spec.key)
    return _rewrite_keys(
        table, keys_df, lambda df: replay.apply_changes(df, envelopes_df, spec)
    )


def roll_back(
    envelopes_df: DataFrame,
    table: VersionedTable,
    start: datetime,
    end: datetime,
    spec: TableSpec = ORDERS,
) -> DataFrame:
    """Revert the changes made in ``[start, end)``, then commit and return the new table version."""
    keys_df = replay.writes_between(envelopes_df, spec, start, end).select(spec.key)
    return _rewrite_keys(
        table,
        keys_df,
        lambda df: replay.undo_changes(df, envelopes_df, spec, start, end),
    )


def _rewrite_keys(
    table: VersionedTable, keys_df: DataFrame, transform: Transform
) -> DataFrame:
    table.rewrite(
        lambda df: df.join(keys_df.distinct(), keys_df.columns, "left_semi"), transform
    )
    return table.read()
