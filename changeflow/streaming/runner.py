"""Run streaming queries with exactly-once semantics across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeflow.session import TIMESTAMP_PRUNING_CONF, apply_conf_defaults
from changeflow.sources import files
from changeflow.sources.scratch import scratch_scope

# Trigger interval that starts each micro-batch as soon as the previous one finishes.
CONTINUOUS_INTERVAL = "0 seconds"


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match its output."""


def create_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every ``interval``, or uses ``availableNow`` without one."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def _validate_checkpoint(
    spark: SparkSession, checkpoint: str, output_pattern: str
) -> None:
    """Raise if the checkpoint is new but the stream's output already exists.

    A new checkpoint restarts batch IDs at 0. An existing sink would treat those batches as
    already committed and silently skip their rows.
    """
    is_new = not files.find_last_match(spark, f"{checkpoint}/offsets/[0-9]*")
    if is_new and (existing_output := files.find_last_match(spark, output_pattern)):
        raise CheckpointMismatchError(
            f"checkpoint {checkpoint} is new, but its output exists already: {existing_output}"
        )


def start_lake_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet directory, writing each micro-batch exactly once.

    Args:
        stream: The streaming DataFrame to write.
        path: The lake directory.
        checkpoint: The checkpoint location.
        interval: The trigger interval. If omitted, the query stops after processing all
            available data.
        partition_by: The columns to partition the output by.
    """
    spark = stream.sparkSession
    _validate_checkpoint(spark, checkpoint, f"{path}/{{_spark_metadata/[0-9]*,[!_.]*}}")
    apply_conf_defaults(spark, TIMESTAMP_PRUNING_CONF)
    writer = create_stream_writer(stream, checkpoint, interval).format("parquet")
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(path)


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


class TableJob(ABC):
    """A stream that keeps versioned tables current, one micro-batch at a time.

    Its memory lies in those tables rather than in Spark's state store. That needs no watermark,
    so no row is ever too late, and executors hold nothing that grows with the stream's age.

    Args:
        spark: The session.
        path: The folder below which the job keeps its tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations that Spark can push down to the source."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a prepared micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's result table."""

    def start(
        self,
        stream: DataFrame,
        checkpoint: str | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. See ``start_lake_sink`` for the arguments.

        The checkpoint defaults to ``<path>/_checkpoint``.
        """
        checkpoint = checkpoint or f"{self.path}/_checkpoint"
        _validate_checkpoint(self.spark, checkpoint, self._marker)
        writer = create_stream_writer(self.prepare(stream), checkpoint, interval)
        return writer.foreachBatch(self._apply).start()

    def catch_up(self, stream: DataFrame, checkpoint: str | None = None) -> DataFrame:
        """Process all data received since the last run, stop, and return the result table."""
        await_streams(self.start(stream, checkpoint))
        return self.result()

    @property
    def _marker(self) -> str:
        return f"{self.path}/_has_batches"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if not files.exists(self.spark, self._marker):
            if batch_id > 0:
                raise CheckpointMismatchError(
                    f"{self.path} lacks the stream's earlier batches"
                )
            files.make_folder(self.spark, self._marker)
        with scratch_scope():
            self.process(batch, batch_id)
