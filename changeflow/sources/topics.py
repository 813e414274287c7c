"""Topics backed by a Kafka cluster or a Parquet archive.

Both backends return records with ``RECORD_SCHEMA``, so every job can run on either.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from changeflow.operators.capture import SNAPSHOT_POSITIONS
from changeflow.sources import files
from changeflow.sources.lake import file_stream
from changeflow.spec import schema_of

StartPosition = Literal["earliest", "latest"]

RECORD_SCHEMA = schema_of(
    record_key=BinaryType(),
    record_value=BinaryType(),
    topic=StringType(),
    record_partition=IntegerType(),
    record_offset=LongType(),
    record_ts=TimestampType(),
    record_ts_type=IntegerType(),
)
POSITION_COLUMNS = ("record_partition", "record_offset")
POSITION_SCHEMA = StructType([RECORD_SCHEMA[name] for name in POSITION_COLUMNS])

# Partition columns go last because Spark moves them there, possibly after a stream has started.
_FOLDER_SCHEMA = schema_of(
    **{
        column.name: column.dataType
        for column in RECORD_SCHEMA
        if column.name != "topic"
    },
    delivery=StringType(),
    topic=StringType(),
)

# The columns of Spark's Kafka source, in the order of RECORD_SCHEMA.
_KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)


class Topics(Protocol):
    """Interface for topic backends. Reads cover all topics when none are specified."""

    spark: SparkSession
    can_start_at_latest: ClassVar[bool]

    def read(self, *topic_names: str) -> DataFrame:
        """Read the topics' current records as a batch."""

    def stream(self, *topic_names: str, start: StartPosition = "earliest") -> DataFrame:
        """Read the topics' records as a stream."""

    def publish(self, records_df: DataFrame, delivery_id: str | None = None) -> None:
        """Publish records with topic, record_key, record_value, record_ts and log_seq columns.

        Backends that support deduplication skip a ``delivery_id`` that was already published.
        """


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files.

    Attributes:
        path: A directory of record files, or a single file.
        min_partitions: Number of partitions to repartition to before decoding. Useful for
            archives with too few input splits to fully utilize the cluster.
        options: Options for Spark's file source, such as ``maxFilesPerTrigger``.
    """

    spark: SparkSession
    path: str
    min_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    can_start_at_latest: ClassVar[bool] = False

    def read(self, *topic_names: str) -> DataFrame:
        """Read the topics' current records as a batch."""
        return self._of_topics(
            self.spark.read.schema(_FOLDER_SCHEMA).parquet(self.path), topic_names
        )

    def stream(self, *topic_names: str, start: StartPosition = "earliest") -> DataFrame:
        """Read the topics' records as a stream, always starting from the oldest file."""
        if start != "earliest":
            raise ValueError("a folder cannot be read from its latest position")
        records_df = file_stream(self.spark, self.path, _FOLDER_SCHEMA, self.options)
        return self._of_topics(records_df, topic_names)

    def publish(self, records_df: DataFrame, delivery_id: str | None = None) -> None:
        """Write a delivery atomically and idempotently, as a directory partitioned by topic.

        Offsets are log positions, shifted so that snapshot offsets start at 0.
        """
        delivery_path = f"{self.path}/delivery={delivery_id or uuid.uuid4().hex}"
        if files.exists(self.spark, delivery_path):
            return
        with_offsets_df = records_df.withColumns(
            {
                "record_partition": lit(0),
                "record_offset": col("log_seq") + SNAPSHOT_POSITIONS,
                "record_ts_type": lit(0),
            }
        )
        # The underscore prefix hides the staging directory from readers.
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        with_offsets_df.select(*RECORD_SCHEMA.names).write.partitionBy("topic").parquet(
            staging_path
        )
        files.move(self.spark, staging_path, delivery_path)

    def _of_topics(
        self, records_df: DataFrame, topic_names: tuple[str, ...]
    ) -> DataFrame:
        if topic_names:
            records_df = records_df.where(col("topic").isin(*topic_names))
        if self.min_partitions:
            records_df = records_df.repartition(self.min_partitions, "record_offset")
        return records_df.select(*RECORD_SCHEMA.names)


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Attributes:
        servers: Comma-separated ``host:port`` bootstrap servers.
        options: Options for Spark's Kafka source, such as ``maxOffsetsPerTrigger``,
            ``minPartitions`` and the ``kafka.*`` security settings.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    can_start_at_latest: ClassVar[bool] = True

    def read(self, *topic_names: str) -> DataFrame:
        """Read the topics' current records as a batch."""
        reader = self.spark.read.format("kafka").options(
            **self._subscription(topic_names, "earliest")
        )
        return reader.load().select(*_KAFKA_COLUMNS).toDF(*RECORD_SCHEMA.names)

    def stream(self, *topic_names: str, start: StartPosition = "earliest") -> DataFrame:
        """Read the topics' records as a stream; ``start`` applies only to a new checkpoint."""
        reader = self.spark.readStream.format("kafka").options(
            **self._subscription(topic_names, start)
        )
        return reader.load().select(*_KAFKA_COLUMNS).toDF(*RECORD_SCHEMA.names)

    def publish(self, records_df: DataFrame, delivery_id: str | None = None) -> None:
        """Publish records with at-least-once semantics; repeated deliveries are not deduplicated.

        Consumers order a key's changes by offset, but Kafka only preserves order per producer.
        Each key's records are therefore sent from a single task, sorted by log position.
        """
        sorted_df = records_df.repartition("topic", "record_key").sortWithinPartitions(
            "log_seq"
        )
        messages_df = sorted_df.selectExpr(
            "topic", "record_key AS key", "record_value AS value"
        )
        messages_df.write.format("kafka").options(**self._connection()).mode(
            "append"
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(
        self, topic_names: tuple[str, ...], start: StartPosition
    ) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topic_names)}
            if topic_names
            else {"subscribePattern": ".*"}
        )
        return {**subscription, "startingOffsets": start, **self._connection()}


def topic_source(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Topics:
    """Return the topic backend for a ``kafka://host:port[,host:port]`` URI or a directory path."""
    scheme, _, servers = uri.partition("://")
    if scheme == "kafka":
        return KafkaTopics(spark, servers, options or {})
    return FolderTopics(spark, uri, options=options or {})
