"""Lake ingest, recovery, purge and load. Stored rows, not checkpoints, are the source of truth."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit
from pyspark.sql.types import LongType, StructType
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.times import floor_div
from changeflow.jobs.lake_care import purge_keys
from changeflow.jobs.merge import semi_join_keys
from changeflow.operators.decode import decode_records
from changeflow.operators.order_records import get_deleted_keys
from changeflow.operators.pruning import ID_BLOCK, near
from changeflow.operators.skew import lookup_join
from changeflow.operators.star import to_facts
from changeflow.shop import ORDERS
from changeflow.sources.scratch import materialize, scratch_scope
from changeflow.sources.topics import POSITION_COLUMNS, POSITION_SCHEMA
from changeflow.sources.versioned import FILE_COLUMN, VersionedTable
from changeflow.sources.warehouse import ParquetWarehouse
from changeflow.spec import schema_of
from changeflow.streaming.runner import create_stream_writer

log = logging.getLogger(__name__)

_SCHEMA = StructType(
    [*schema_of(landing=LongType()), *POSITION_SCHEMA, *ORDERS.lake_schema]
)


class RecoverableLake:
    """A lake table for the orders topic that stores each row's source partition and offset.

    Records at previously ingested positions are skipped, so every step is idempotent and a stream
    can restart with a new checkpoint. Each row also stores its ingestion version in ``landing``,
    and the fact table commits the last loaded version with its rows as a high-water mark. File
    rewrites therefore never cause a row to be reloaded. Use ``lake_scan`` to read ``path``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = VersionedTable(spark, path, _SCHEMA)
        self._purged = VersionedTable(
            spark, f"{path}/purged_positions", POSITION_SCHEMA
        )

    def start(
        self, records: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting the topic's records. Without an interval, stop once caught up."""

        def ingest_batch(batch: DataFrame, _: int) -> None:
            with scratch_scope():
                self._land(self._missing(batch))

        return (
            create_stream_writer(records, checkpoint, interval)
            .foreachBatch(ingest_batch)
            .start()
        )

    def recover(self, records: DataFrame) -> DataFrame:
        """Report and backfill missing records, including gaps below the lake's latest offsets.

        Returns:
            One row per affected partition, with its ``missing_records`` count and offset range.
        """
        missing = materialize(self._missing(records))
        report = materialize(
            missing.groupBy("record_partition").agg(
                count("*").alias("missing_records"),
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
            )
        )
        for partition in report.collect():
            log.info(
                "Partition %d lacks %d records between the offsets %d and %d",
                *partition,
            )
        self._land(missing)
        return report

    def load(self, warehouse: ParquetWarehouse) -> DataFrame:
        """Append and return facts for all rows ingested since the last load, including late data.

        A warehouse can track the high-water mark of only one lake.
        """
        facts = warehouse.table()
        self._refresh(facts)
        new_rows = self._rows.read().where(
            col("landing") > facts.version.notes.get("landing", 0)
        )
        fact_rows = to_facts(new_rows.select(*ORDERS.columns), warehouse.dimensions())
        facts.compact()
        return facts.append(
            fact_rows, skip_empty=True, notes={"landing": self._rows.version.number}
        )

    def purge(self, records: DataFrame, warehouse: ParquetWarehouse) -> DataFrame:
        """Purge orders whose latest record is a delete from the lake and the fact table.

        Their partitions and offsets are recorded first so that recovery cannot reingest them.

        Returns:
            Each deleted order with ``deleted_ms``, ``lake_rows_removed`` and ``fact_rows_removed``.
        """
        facts = warehouse.table()
        self._refresh(facts)
        deleted_keys = materialize(get_deleted_keys(records, ORDERS))

        def find_matches(table: VersionedTable, *columns: str) -> DataFrame:
            rows = table.read_with_files().select(ORDERS.key, FILE_COLUMN, *columns)
            return materialize(semi_join_keys(rows, deleted_keys.select(ORDERS.key)))

        matches = {
            "lake": find_matches(self._rows, *POSITION_COLUMNS),
            "fact": find_matches(facts),
        }
        self._purged.append(matches["lake"].select(*POSITION_COLUMNS), skip_empty=True)
        return purge_keys(
            deleted_keys, {"lake": self._rows, "fact": facts}, found=matches
        )

    def _refresh(self, *extra_tables: VersionedTable) -> None:
        for table in (self._rows, self._purged, *extra_tables):
            table.refresh()

    def _missing(self, records: DataFrame) -> DataFrame:
        """Return the records that have never been ingested.

        The anti-join only uses stored offsets at or above each partition's lowest incoming
        offset. Usually there are none.
        """
        self._refresh()
        if not self._rows.version.parts:
            return records
        ingested_positions = (
            self._rows.read().select(*POSITION_COLUMNS).union(self._purged.read())
        )
        bounds = materialize(_offset_block_bounds(records))
        pruned = ingested_positions.where(near(bounds, "record_offset", ID_BLOCK))
        min_offsets = bounds.groupBy("record_partition").agg(
            F.min("record_offset").alias("start")
        )
        with_min_offset = lookup_join(
            pruned, min_offsets, ["record_partition"], "inner"
        )
        overlap = materialize(
            with_min_offset.where(col("record_offset") >= col("start"))
        )
        return records.join(overlap, list(POSITION_COLUMNS), "left_anti")

    def _land(self, records: DataFrame) -> None:
        self._rows.compact()
        ingest_version = (
            lit(self._rows.version.number + 1).cast("bigint").alias("landing")
        )
        rows = decode_records(
            records, ORDERS.lake_schema, keep=[ingest_version, *POSITION_COLUMNS]
        )
        self._rows.append(rows, skip_empty=True)


def _offset_block_bounds(records: DataFrame) -> DataFrame:
    """Return the min and max offset per partition and offset block, as a compact range summary."""
    offset = col("record_offset")
    blocks = records.groupBy("record_partition", floor_div(offset, ID_BLOCK))
    bounds = blocks.agg(array(F.min(offset), F.max(offset)).alias("ends"))
    return bounds.select("record_partition", explode("ends").alias("record_offset"))
