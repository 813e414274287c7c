"""Streaming CDC replication of a source table."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.functions.rows import empty_dataframe
from changeflow.jobs.merge import upsert_latest
from changeflow.operators.order_records import (
    CHANGE_ORDER,
    keyed_changes,
    get_latest_changes,
)
from changeflow.shop import ORDERS
from changeflow.sources.scratch import materialize
from changeflow.sources.topics import POSITION_COLUMNS, RECORD_SCHEMA
from changeflow.sources.versioned import VersionedTable
from changeflow.spec import TableSpec
from changeflow.streaming.runner import TableJob


class Replica(TableJob):
    """Maintains one row per key from a table's CDC topic, using upserts and soft deletes.

    Each row stores its change time and position, so a late or duplicate record never overwrites
    a newer one. Deleted rows are kept as tombstones so that a late update cannot restore them.
    The table at ``<path>/rows`` is always fully merged, so ``lake_scan`` can read it directly.
    """

    def __init__(self, spark: SparkSession, path: str, table: TableSpec = ORDERS):
        super().__init__(spark, path)
        self._spec = table
        schema = self.prepare(empty_dataframe(spark, RECORD_SCHEMA)).schema.toNullable()
        self._rows = VersionedTable(spark, f"{path}/rows", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Decode the records that have both a key and a change time."""
        return keyed_changes(stream, self._spec)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch's latest change for each key into the replica."""
        changes = materialize(get_latest_changes(batch, self._spec.key))
        upsert_latest(self._rows, changes, self._spec.key, CHANGE_ORDER)

    def result(self) -> DataFrame:
        """Return the replicated rows, including the ``change_ms`` and ``deleted`` columns."""
        return self._rows.read().drop(*POSITION_COLUMNS)
