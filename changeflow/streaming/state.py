"""State and result tables for streaming jobs.

Each micro-batch writes only its delta, as a new part. Parts are merged on read, and recent parts
are compacted periodically, so the cost of a batch scales with the batch size rather than the
table size.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from changeflow.operators.lake_rows import find_missing_rows
from changeflow.operators.pruning import prune_to_batch
from changeflow.sources.scratch import materialize
from changeflow.sources.versioned import Transform, VersionedTable


class DeduplicationState:
    """Stores a stream's distinct rows to detect duplicates, no matter how late they arrive.

    Args:
        spark: The Spark session.
        path: The table directory.
        schema: The table schema.
        cluster_by: The column to sort and prune by. Its values should be clustered within a batch.
        block_size: The width of the value ranges used for pruning; see ``pruning.near``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        cluster_by: str,
        block_size: int,
    ):
        self._table = VersionedTable(spark, path, schema)
        self._locality = cluster_by
        self._block = block_size

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the batch's unseen rows. A replayed batch returns the same rows."""
        table = self._table
        if table.has_batch(batch_id) or not table.version.parts:
            return table.append_batch(self._clustered(batch.distinct()), batch_id)
        table.compact(self._clustered)
        batch = materialize(batch)
        new_rows = find_missing_rows(batch, self.read_near(batch))
        return table.append_batch(self._clustered(new_rows), batch_id)

    def read(self) -> DataFrame:
        """Return all distinct rows seen so far."""
        return self._table.read()

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match ``rows`` on the clustering column."""
        return prune_to_batch(self.read(), rows, self._locality, self._block)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self._locality)


class AggregateTable:
    """A table that incrementally merges batches using an aggregation function.

    Args:
        spark: The Spark session.
        path: The table directory.
        schema: The table schema.
        combine: Aggregates rows of that schema to one row per key. Must be associative and
            commutative, like sum or max.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Transform,
    ):
        self._table = VersionedTable(spark, path, schema, partial_rows=True)
        self._combine = combine

    @property
    def is_new(self) -> bool:
        """Whether the table has no parts yet."""
        return not self._table.version.parts

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata committed with the last batch."""
        return self._table.version.notes

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been merged."""
        return self._table.has_batch(batch_id)

    def seed(self, rows: DataFrame) -> None:
        """Initialize a new table with ``rows``. Does nothing if the table already has data."""
        if self.is_new:
            self._table.append(self._combined(rows))

    def merge(
        self, rows: DataFrame, batch_id: int, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Merge a batch unless it has already been merged."""
        if not self.has_batch(batch_id):
            self._table.compact(self._combined)
            self._table.append_batch(self._combined(rows), batch_id, notes)

    def read(self, prefilter: Transform = lambda rows: rows) -> DataFrame:
        """Read the table. ``prefilter`` runs before merging and must keep or drop whole keys."""
        rows = prefilter(self._table.read())
        return rows if len(self._table.version.parts) <= 1 else self._combined(rows)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self._combine(rows).to(self._table.schema)


class RetractableTable(AggregateTable):
    """A set of rows in which later batches can retract rows emitted by earlier ones.

    Inserts are stored with a weight of 1 and retractions with a weight of -1.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, weight bigint", _compute_net_weights)

    def revise(
        self,
        batch_id: int,
        new_rows: DataFrame,
        old_rows: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace ``old_rows`` with ``new_rows``. Rows in both cancel out and are not written."""
        weighted = new_rows.withColumn("weight", lit(1))
        if old_rows is not None:
            weighted = weighted.unionByName(old_rows.withColumn("weight", lit(-1)))
        self.merge(weighted, batch_id, notes)

    def read(self, prefilter: Transform = lambda rows: rows) -> DataFrame:
        """Return the rows that have not been retracted, applying ``prefilter`` before merging."""
        return super().read(prefilter).drop("weight")


def _compute_net_weights(rows: DataFrame) -> DataFrame:
    columns = [name for name in rows.columns if name != "weight"]
    return (
        rows.groupBy(*columns)
        .agg(F.sum("weight").alias("weight"))
        .where(col("weight") != 0)
    )
