"""Tests for lake ingestion across restarts, failures and lost checkpoints."""

from unittest.mock import MagicMock

import pytest

from changeflow.jobs import lake_care
from changeflow.jobs.flow import ChangePublisher
from changeflow.shop import ORDERS, ORDERS_TOPIC, PAYMENTS_TOPIC, TABLES
from changeflow.sources.lake import lake_scan
from changeflow.sources.topics import RECORD_SCHEMA, FolderTopics, topic_source
from changeflow.sources.versioned import VersionedTable
from changeflow.streaming.ingest import (
    ValidatingIngest,
    start_ingest,
    start_table_ingests,
)
from changeflow.streaming.runner import (
    CONTINUOUS_INTERVAL,
    CheckpointMismatchError,
    await_streams,
)
from tests.helpers import (
    START_TIME,
    assert_rows,
    append_parquet_file,
    remove_batch_log_entry,
    create_df,
    make_lake_row,
    make_order,
    records,
    collect_tuples,
)


class IngestHarness:
    """Manages the topic, lake and checkpoint directories for an ingestion test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        (base_dir / "topics").mkdir()
        self.topics = FolderTopics(spark, str(base_dir / "topics"))
        self.sent = 0

    def send(self, *values, topic=ORDERS_TOPIC):
        values = [
            {"order_id": value} if isinstance(value, int) else value for value in values
        ]
        append_parquet_file(
            records(self.spark, values, self.sent, topic), self.topics.path
        )
        self.sent += len(values)

    def start(self, checkpoint="checkpoint", **options):
        lake_path = str(self.folder / "lake")
        checkpoint = str(self.folder / checkpoint)
        return start_ingest(self.topics, lake_path, checkpoint, **options)

    def landed(self):
        lake_df = lake_scan(self.spark, str(self.folder / "lake"), ORDERS.lake_schema)
        return sorted(order_id for (order_id,) in collect_tuples(lake_df, "order_id"))


@pytest.fixture
def pipe(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def test_latest_starting_offset_applies_only_to_first_run(pipe):
    pipe.send(1)
    query = pipe.start(start="latest", interval=CONTINUOUS_INTERVAL)
    pipe.send(2)
    query.processAllAvailable()
    query.stop()
    pipe.send(3)
    for _ in range(2):
        await_streams(pipe.start(start="latest"))
        assert pipe.landed() == [2, 3]


def test_first_run_on_empty_topic_persists_starting_offset(pipe):
    await_streams(pipe.start(start="latest"))
    pipe.send(1)
    await_streams(pipe.start(start="latest"))
    assert pipe.landed() == [1]


def test_ingest_can_start_before_first_publish(spark, pipe):
    query = pipe.start(interval=CONTINUOUS_INTERVAL)
    try:
        query.processAllAvailable()
        ChangePublisher(pipe.topics).publish_snapshot(
            create_df(spark, ORDERS.source_schema, [make_order(1)]), START_TIME
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert pipe.landed() == [1]


@pytest.mark.parametrize(
    "lost", [["checkpoint/commits"], ["checkpoint/commits", "lake/_spark_metadata"]]
)
def test_interrupted_batch_is_written_exactly_once(pipe, lost):
    for order_id in (1, 2):
        pipe.send(order_id)
        await_streams(pipe.start())
    for log_dir in lost:
        remove_batch_log_entry(pipe.folder / log_dir, 1)
    await_streams(pipe.start())
    assert pipe.landed() == [1, 2]


@pytest.mark.parametrize("start", ["earliest", "latest"])
def test_rejects_new_checkpoint_for_existing_lake(pipe, start):
    pipe.send(1)
    await_streams(pipe.start())
    with pytest.raises(CheckpointMismatchError):
        pipe.start(checkpoint="another", start=start)


def test_rejects_lake_with_files_from_another_writer(spark, pipe):
    append_parquet_file(
        create_df(spark, ORDERS.lake_schema, [make_lake_row(1)]), pipe.folder / "lake"
    )
    with pytest.raises(CheckpointMismatchError):
        pipe.start()


def test_lake_with_metadata_is_partitioned_by_date(pipe):
    pipe.send(1, None)
    await_streams(pipe.start(with_metadata=True))
    assert pipe.landed() == [1]
    assert (pipe.folder / "lake" / "landed_date=2025-07-18").is_dir()


def test_multi_table_restart_does_not_duplicate_rows(spark, pipe, tmp_path):
    for topic in (ORDERS_TOPIC, PAYMENTS_TOPIC):
        pipe.send(1, topic=topic)
        await_streams(
            *start_table_ingests(
                pipe.topics, f"{tmp_path}/lakes", f"{tmp_path}/progress", TABLES
            )
        )
    lake_dfs = [
        lake_scan(spark, f"{tmp_path}/lakes/{table.name}", table.lake_schema)
        for table in TABLES
    ]
    assert [df.count() for df in lake_dfs] == [1, 1, 0]


def test_kafka_source_forwards_reader_options():
    spark = MagicMock()
    topics = topic_source(
        spark, "kafka://one:9092,two:9092", {"maxOffsetsPerTrigger": "100"}
    )
    topics.stream("orders", start="latest")
    spark.readStream.format.assert_called_once_with("kafka")
    options = spark.readStream.format().options
    options.assert_called_once_with(
        subscribe="orders",
        startingOffsets="latest",
        maxOffsetsPerTrigger="100",
        **{"kafka.bootstrap.servers": "one:9092,two:9092"},
    )
    options().load().select().toDF.assert_called_once_with(*RECORD_SCHEMA.names)


def test_interrupted_validation_routes_each_record_exactly_once(spark, pipe):
    job = ValidatingIngest(spark, str(pipe.folder / "validated"))
    # The malformed values are synthetic.
    for values in ([], [1, "{"], [2, "[", None]):
        if values:
            pipe.send(*values)
        await_streams(job.start(pipe.topics.stream(ORDERS_TOPIC)))
        assert job.result().count() == job.lake().count()
    for log_dir in ("_checkpoint/commits", "records/_spark_metadata"):
        remove_batch_log_entry(pipe.folder / "validated" / log_dir, 1)
    await_streams(job.start(pipe.topics.stream(ORDERS_TOPIC)))
    assert_rows(job.lake().select("order_id"), [(1,), (2,)])
    assert_rows(job.result().select("record_value"), [(b"{",), (b"[",)])


def test_catch_up_and_dead_letter_replay_are_idempotent(spark, data, tmp_path):
    topic_df = data.topics().read(ORDERS_TOPIC)
    lake_by_job = {
        lake_care.catch_up_lake: data.working_copy("lake_orders"),
        lake_care.replay_dead_letters: VersionedTable(spark, str(tmp_path)),
    }
    for job, lake in lake_by_job.items():
        assert not job(topic_df, lake).isEmpty()
        version = lake.version
        assert job(topic_df, lake).isEmpty()
        assert lake.version == version


def test_lake_compaction_is_idempotent(spark, tmp_path):
    lake_df = create_df(
        spark,
        ORDERS.lake_schema,
        [make_lake_row(1), make_lake_row(1), make_lake_row(2), {}, {}],
    )
    first_stats_df = lake_care.compact_lake(lake_df, f"{tmp_path}/first")
    assert_rows(
        first_stats_df.select("rows_before", "rows_after", "order_count"),
        [(3, 2, 2), (2, 1, 0)],
    )
    assert len(list(tmp_path.glob("first/created_date=*/*.parquet"))) == 2

    compacted_df = lake_scan(spark, f"{tmp_path}/first", ORDERS.lake_schema)
    second_stats_df = lake_care.compact_lake(compacted_df, f"{tmp_path}/second")
    assert_rows(second_stats_df.select("rows_before", "rows_after"), [(2, 2), (1, 1)])


def test_purge_retains_recreated_orders(spark, tmp_path):
    changes = [
        (1, 5, "true"),
        (1, 4, "false"),
        (2, 5, "true"),
        (2, 6, "false"),
        (3, 5, "true"),
    ]
    fields = ("order_id", "__ts_ms", "__deleted")
    topic_df = records(spark, [dict(zip(fields, change)) for change in changes])
    lake = VersionedTable(spark, str(tmp_path))
    lake.append(
        create_df(
            spark,
            ORDERS.lake_schema,
            [make_lake_row(1), make_lake_row(1), make_lake_row(2), {}],
        )
    )
    assert_rows(
        lake_care.purge_deleted(topic_df, {"lake": lake}), [(1, 5, 2), (3, 5, 0)]
    )
    assert_rows(lake.read().select("order_id"), [(2,), (None,)])
