"""Streaming ingestion from topics into the data lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DateType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.rows import all_not_null
from changeflow.functions.times import derive_date
from changeflow.operators.decode import (
    CHANGE_COLUMNS,
    decode_records,
    decoded_schema,
    drop_tombstones,
    validate_records,
)
from changeflow.operators.pruning import DAY_BLOCK
from changeflow.shop import ORDERS, TOPIC_PREFIX
from changeflow.sources import files
from changeflow.sources.lake import lake_scan
from changeflow.sources.topics import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    RECORD_SCHEMA,
    StartPosition,
    Topics,
)
from changeflow.spec import TableSpec, schema_of
from changeflow.streaming.runner import TableJob, start_lake_sink, await_streams
from changeflow.streaming.state import DeduplicationState


def lake_rows(
    records_df: DataFrame, table: TableSpec, with_metadata: bool = False
) -> DataFrame:
    """Decode topic records into lake rows.

    By default each record becomes one row with only the table's columns, so a delete looks like
    any other row. ``with_metadata`` drops tombstones and adds each record's topic position,
    ``landed_date``, ``op``, ``change_ms`` and ``deleted`` flag.
    """
    if not with_metadata:
        return decode_records(records_df, table.lake_schema)
    metadata_columns = [
        *POSITION_COLUMNS,
        derive_date("record_ts").alias("landed_date"),
    ]
    return decode_records(
        drop_tombstones(records_df), table.lake_schema, metadata_columns, CHANGE_COLUMNS
    )


def lake_schema(table: TableSpec, with_metadata: bool = False) -> StructType:
    """Return the output schema of ``lake_rows``."""
    if not with_metadata:
        return table.lake_schema
    partition_schema = schema_of(landed_date=DateType())
    data_schema = decoded_schema(table.lake_schema, CHANGE_COLUMNS)
    return StructType([*POSITION_SCHEMA, *partition_schema, *data_schema])


def start_ingest(
    topics: Topics,
    lake: str,
    checkpoint: str,
    table: TableSpec = ORDERS,
    *,
    prefix: str = TOPIC_PREFIX,
    start: StartPosition = "earliest",
    interval: str | None = None,
    with_metadata: bool = False,
) -> StreamingQuery:
    """Decode a table's change records and append them to a Parquet lake exactly once.

    Args:
        topics: The topic source to read from.
        lake: The lake directory.
        checkpoint: The checkpoint location. A new checkpoint for an existing lake is rejected.
        table: The table whose topic is read.
        prefix: The topic name prefix.
        start: Whether the first run reads existing records (``earliest``) or skips them
            (``latest``). A restart resumes from the checkpoint.
        interval: The micro-batch trigger interval. If omitted, the job stops once it has caught up.
        with_metadata: See ``lake_rows``; also partitions the lake by ``landed_date``.
    """
    spark = topics.spark
    effective_start = start if topics.can_start_at_latest else "earliest"
    decoded_df = lake_rows(
        topics.stream(table.topic(prefix), start=effective_start), table, with_metadata
    )
    partition_columns = ["landed_date"] if with_metadata else []

    start_marker = f"{checkpoint}/_started"
    if effective_start != start and not files.exists(spark, start_marker):
        # Run once with an always-false filter to checkpoint existing files without reading them.
        await_streams(
            start_lake_sink(
                decoded_df.where(lit(False)),
                lake,
                checkpoint,
                partition_by=partition_columns,
            )
        )
    files.make_folder(spark, start_marker)
    return start_lake_sink(decoded_df, lake, checkpoint, interval, partition_columns)


def start_table_ingests(
    topics: Topics,
    lake_root: str,
    checkpoint_root: str,
    tables: Sequence[TableSpec],
    **options,
) -> list[StreamingQuery]:
    """Call ``start_ingest`` for each table, using subdirectories named after the table."""
    return [
        start_ingest(
            topics,
            f"{lake_root}/{table.name}",
            f"{checkpoint_root}/{table.name}",
            table,
            **options,
        )
        for table in tables
    ]


class ValidatingIngest:
    """Ingests a topic's valid records and quarantines invalid ones in one exactly-once write.

    They go to the ``verdict=good`` and ``verdict=bad`` partitions of ``<path>/records``.
    """

    def __init__(self, spark: SparkSession, path: str, table: TableSpec = ORDERS):
        self._spark = spark
        self._path = path
        self._spec = table

    def start(
        self,
        stream_df: DataFrame,
        checkpoint: str | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job; see ``start_lake_sink``. Checkpoints in ``path`` by default."""
        checkpoint = checkpoint or f"{self._path}/_checkpoint"
        validated_df = self._judged(stream_df)
        return start_lake_sink(
            validated_df, f"{self._path}/records", checkpoint, interval, ["verdict"]
        )

    def lake(self) -> DataFrame:
        """Return the valid records as typed rows."""
        return self._read("good").select(*self._spec.columns)

    def result(self) -> DataFrame:
        """Return the invalid records with their topic position, payload and rejection reason."""
        return self._read("bad").drop("verdict", *self._spec.columns)

    def _judged(self, records_df: DataFrame) -> DataFrame:
        validated_df = validate_records(
            records_df, self._spec, keep=["topic", *POSITION_COLUMNS]
        )
        return validated_df.withColumn(
            "verdict", when(all_not_null("reason"), "bad").otherwise("good")
        )

    def _read(self, verdict: str) -> DataFrame:
        record_fields = [
            RECORD_SCHEMA[name] for name in ("topic", *POSITION_COLUMNS, "record_value")
        ]
        validation_schema = schema_of(
            **dict.fromkeys(("reason", "bad_fields", "verdict"), StringType())
        )
        schema = StructType(
            [*record_fields, *self._spec.lake_schema, *validation_schema]
        )
        stored_df = lake_scan(self._spark, f"{self._path}/records", schema)
        return stored_df.where(col("verdict") == verdict)


class DeduplicatingIngest(TableJob):
    """Ingests changes into ``lake``, removing duplicates no matter how late they arrive.

    Two records are duplicates if they have the same row values, operation and change timestamp.
    """

    _CHANGE = ("op", "change_ms")

    def __init__(self, spark: SparkSession, path: str, table: TableSpec = ORDERS):
        super().__init__(spark, path)
        self._spec = table
        schema = decoded_schema(table.lake_schema, self._CHANGE)
        self._lake = DeduplicationState(
            spark, f"{path}/lake", schema, "change_ms", DAY_BLOCK
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Decode the topic's records and drop those with a null primary key."""
        changes_df = decode_records(
            stream_df, self._spec.lake_schema, change=self._CHANGE
        )
        return changes_df.where(all_not_null(self._spec.key))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the changes that are not already in the lake."""
        self._lake.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Read the deduplicated changes from the lake."""
        return self._lake.read()
