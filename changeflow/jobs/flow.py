"""Change data capture and the end-to-end pipeline from a source table to the warehouse."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from changeflow.jobs.load import incremental_load
from changeflow.operators.capture import filter_tables, snapshot_events, to_records
from changeflow.operators.decode import decode_records
from changeflow.shop import DATABASE, ORDERS, TOPIC_PREFIX
from changeflow.sources import files
from changeflow.sources.lake import lake_scan
from changeflow.sources.topics import POSITION_COLUMNS, Topics
from changeflow.sources.warehouse import Warehouse
from changeflow.spec import TableSpec
from changeflow.streaming.ingest import start_ingest
from changeflow.streaming.runner import (
    start_lake_sink,
    create_stream_writer,
    await_streams,
)


@dataclass(frozen=True)
class ChangePublisher:
    """Publishes row changes as flat JSON records, one topic per table.

    Attributes:
        topics: Destination for the published records.
        prefix: Topic name prefix.
        databases: Include regexes. A change's database must fully match at least one.
        tables: Include regexes. A change's ``database.table`` must fully match at least one.
    """

    topics: Topics
    prefix: str = TOPIC_PREFIX
    databases: Sequence[str] = (DATABASE,)
    tables: Sequence[str] = (f"{DATABASE}.*",)

    def publish_changes(
        self,
        envelopes: DataFrame,
        table: TableSpec = ORDERS,
        idempotency_key: str | None = None,
    ) -> None:
        """Publish the included tables' changes, with deletes as flagged rows and no tombstones."""
        included_df = filter_tables(envelopes, self.databases, self.tables)
        self.topics.publish(
            to_records(included_df, table.key, self.prefix), idempotency_key
        )

    def follow(
        self,
        envelopes: DataFrame,
        checkpoint: str,
        interval: str | None = None,
        table: TableSpec = ORDERS,
    ) -> StreamingQuery:
        """Publish a stream of envelopes: exactly once to a directory, at least once to Kafka."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                files.read_text(self.topics.spark, f"{checkpoint}/metadata")
            )["id"]
            self.publish_changes(batch_df, table, f"{query_id}-{batch_id}")

        return (
            create_stream_writer(envelopes, checkpoint, interval)
            .foreachBatch(publish_batch)
            .start()
        )

    def publish_snapshot(
        self, snapshot_df: DataFrame, snapshot_at: datetime, table: TableSpec = ORDERS
    ) -> None:
        """Publish every row of a snapshot taken at ``snapshot_at``, when log capture starts.

        Include filters do not apply, since the table is given explicitly. File-based topics accept
        one snapshot per table and ignore later ones.
        """
        records = to_records(
            snapshot_events(snapshot_df, table, snapshot_at), table.key, self.prefix
        )
        self.topics.publish(records, f"snapshot-{table.topic(self.prefix)}")


def onboard_tables(
    publisher: ChangePublisher,
    snapshots: Mapping[TableSpec, DataFrame],
    snapshot_at: datetime,
    path: str,
) -> list[DataFrame]:
    """Publish each table's snapshot to its topic and ingest it into its own typed lake.

    On a rerun, tables that already have a checkpoint skip the snapshot and ingest only new records.

    Args:
        publisher: Publisher for the snapshot records.
        snapshots: Snapshot DataFrame for each table.
        snapshot_at: When the snapshots were taken.
        path: Base directory for ``lakes/<table>`` and ``checkpoints/<table>``.

    Returns:
        One DataFrame per lake. Each row includes its record's topic, position and key, plus
        ``op`` and ``change_ms``.
    """
    spark = publisher.topics.spark
    for table, df in snapshots.items():
        if not files.exists(spark, f"{path}/checkpoints/{table.name}"):
            publisher.publish_snapshot(df, snapshot_at, table)

    metadata_columns = ["topic", *POSITION_COLUMNS, col("record_key").cast("string")]
    queries, lake_schemas = [], {}
    for table in snapshots:
        records = publisher.topics.stream(table.topic(publisher.prefix))
        df = decode_records(
            records, table.lake_schema, metadata_columns, ["op", "change_ms"]
        )
        lake_path = f"{path}/lakes/{table.name}"
        queries.append(
            start_lake_sink(df, lake_path, f"{path}/checkpoints/{table.name}")
        )
        lake_schemas[lake_path] = df.schema
    await_streams(*queries)
    return [
        lake_scan(spark, lake_path, schema)
        for lake_path, schema in lake_schemas.items()
    ]


def land_and_load(
    publisher: ChangePublisher, lake_path: str, checkpoint: str, warehouse: Warehouse
) -> DataFrame:
    """Ingest the order records published since the last call, then load the warehouse."""
    topics = publisher.topics
    await_streams(
        start_ingest(topics, lake_path, checkpoint, ORDERS, prefix=publisher.prefix)
    )
    return incremental_load(
        lake_scan(topics.spark, lake_path, ORDERS.lake_schema), warehouse
    )


def cold_start(
    snapshot_df: DataFrame,
    snapshot_at: datetime,
    envelopes: DataFrame,
    publisher: ChangePublisher,
    lake_path: str,
    checkpoint: str,
    warehouse: Warehouse,
) -> None:
    """Bootstrap the topic, lake and warehouse from an orders snapshot, then process its changes."""
    publisher.publish_snapshot(snapshot_df, snapshot_at)
    land_and_load(publisher, lake_path, checkpoint, warehouse)
    publisher.publish_changes(envelopes)
    land_and_load(publisher, lake_path, checkpoint, warehouse)
