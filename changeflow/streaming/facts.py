"""Fact loads that track progress with checkpoints instead of a high-water mark.

Both keep late-arriving rows that a high-water mark would skip, and reload dimensions every batch.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructType

from changeflow.functions.rows import all_not_null
from changeflow.operators.decode import CHANGE_COLUMNS, decode_records
from changeflow.operators.star import to_facts
from changeflow.shop import FACT_SCHEMA, FACT_TABLE, ORDERS, Dimensions
from changeflow.sources import files
from changeflow.sources.topics import POSITION_COLUMNS, POSITION_SCHEMA
from changeflow.sources.versioned import VersionedTable
from changeflow.spec import schema_of
from changeflow.streaming.runner import CheckpointMismatchError, TableJob


class _FactLoad(TableJob):
    """Base class for streaming jobs that append to a fact table.

    Args:
        spark: The Spark session.
        path: The job directory.
        load_dimensions: Returns the current dimensions.
        fact_table: A warehouse fact table, which at most one stream may load. If omitted, the job
            keeps a fact table in its own directory, which also includes the ``extra_columns``.
    """

    extra_columns: StructType

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        load_dimensions: Callable[[], Dimensions],
        fact_table: VersionedTable | None = None,
    ):
        super().__init__(spark, path)
        self._dimensions = load_dimensions
        schema = StructType([*self.extra_columns, *FACT_SCHEMA])
        self._facts = fact_table or VersionedTable(
            spark, f"{path}/{FACT_TABLE}", schema
        )
        self._earlier_notes = self._facts.version.notes
        self._owner = {
            "stream": files.qualify_path(spark, path) if fact_table else None
        }
        if self._earlier_notes.get("stream") not in (None, self._owner["stream"]):
            # The table would mistake this stream's batch IDs for ones already committed.
            raise CheckpointMismatchError(f"another stream loads {self._facts.path}")

    def result(self) -> DataFrame:
        """Read the fact table."""
        return self._facts.read()

    def _append(
        self, facts_df: DataFrame, batch_id: int, **commit_metadata: int
    ) -> None:
        self._facts.refresh()
        self._facts.compact()
        self._facts.append_batch(facts_df, batch_id, self._owner | commit_metadata)


class TriggeredFactLoad(_FactLoad):
    """A single incremental load of the lake files added since the previous run.

    Rows are tagged with ``run_no``, which increments only for runs that find new data.
    """

    extra_columns = schema_of(run_no=IntegerType())

    @property
    def _run_no(self) -> int:
        return self._earlier_notes.get("run_no", 0) + 1

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Tag the lake rows with the current run number."""
        return stream_df.select(lit(self._run_no).alias("run_no"), *ORDERS.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's fact rows."""
        self._append(
            to_facts(batch_df, self._dimensions()), batch_id, run_no=self._run_no
        )


class DirectFactLoad(_FactLoad):
    """Ingests the orders topic into a lake and loads non-deletes as facts in the same batch."""

    extra_columns = POSITION_SCHEMA

    @cached_property
    def lake(self) -> VersionedTable:
        """The lake table of decoded records."""
        return VersionedTable(self.spark, f"{self.path}/lake")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Decode each record, keeping its topic position and CDC metadata."""
        return decode_records(
            stream_df, ORDERS.lake_schema, keep=POSITION_COLUMNS, change=CHANGE_COLUMNS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch to the lake and build facts from those files to avoid decoding twice."""
        self.lake.compact()
        written_df = self.lake.append_batch(batch_df, batch_id)
        active_df = written_df.where(
            all_not_null("order_id") & ~col("deleted").eqNullSafe(True)
        )
        facts_df = to_facts(
            active_df.select(*POSITION_COLUMNS, *ORDERS.columns),
            self._dimensions(),
            one_key=True,
        )
        self._append(facts_df, batch_id)
