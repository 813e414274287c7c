"""Tests that streaming jobs produce the same result regardless of batching, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, pmod, rand

from changeflow.plans.catalog import discover_queries
from changeflow.session import settings
from changeflow.shop import ORDERS, ORDERS_TOPIC, PAYMENTS_TOPIC
from changeflow.sources import files, versioned
from changeflow.sources.lake import file_stream, lake_scan
from changeflow.sources.scratch import shared_root
from changeflow.streaming.facts import DirectFactLoad, TriggeredFactLoad
from changeflow.streaming.ingest import DeduplicatingIngest, ValidatingIngest
from changeflow.streaming.order_products import OrderProductView
from changeflow.streaming.payments import OrderPayments
from changeflow.streaming.replica import Replica
from changeflow.streaming.runner import CheckpointMismatchError, await_streams
from changeflow.streaming.sessions import UserSessions
from changeflow.streaming.stuck_orders import StuckOrders
from changeflow.streaming.totals import Heartbeat, LiveTotals, SlidingRevenue
from tests.helpers import (
    START_TIME,
    assert_rows,
    at,
    append_parquet_file,
    make_change_log,
    fail_commit_once,
    create_df,
    make_lake_row,
    ms,
    make_order,
    get_physical_plan,
    records,
    create_test_warehouse,
    stage_totals,
    collect_tuples,
)
from tests.sql_comparison import assert_matches_sql

# Reference query name -> (job class, input source, last table the job writes).
JOBS = {
    "heartbeat_progress": (Heartbeat, "topic_records", "progress"),
    "stream_upsert_replica": (Replica, ORDERS_TOPIC, "rows"),
    "stream_dedupe_records": (DeduplicatingIngest, ORDERS_TOPIC, "lake"),
    "stream_fact_load": (DirectFactLoad, ORDERS_TOPIC, "fact_orders"),
    "stream_sliding_revenue": (SlidingRevenue, ORDERS_TOPIC, "windows"),
    "stream_live_totals": (LiveTotals, "change_envelopes", "totals"),
    "stream_stuck_orders": (StuckOrders, "change_envelopes", "alerts"),
    "stream_user_sessions": (UserSessions, "lake_orders", "sessions"),
    "stream_order_payments": (OrderPayments, "topic_records", "matches"),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_out_of_order_input_crash_and_restarts(
    spark, data, tmp_path, monkeypatch, name
):
    job_class, source, last_table = JOBS[name]
    source_df = (
        data.topics().read(source) if source == ORDERS_TOPIC else data.read(source)
    )
    batched_df = (
        source_df.coalesce(1).withColumn("piece", floor(rand(1) * 3)).checkpoint()
    )
    monkeypatch.setattr(versioned, "MAX_PARTS", 1)

    def restart_job():
        extra_args = [data.dimensions] if job_class is DirectFactLoad else []
        job = job_class(spark, f"{tmp_path}/job", *extra_args)
        if job_class is LiveTotals:
            job.seed(data.read("base_orders"))
        return job.catch_up(file_stream(spark, f"{tmp_path}/input", source_df.schema))

    for batch_index in range(3):
        append_parquet_file(
            batched_df.where(col("piece") == batch_index).drop("piece"),
            tmp_path / "input",
        )
        if batch_index == 1:
            fail_commit_once(monkeypatch, last_table)
            with pytest.raises(StreamingQueryException, match="storage went away"):
                restart_job()
        result_df = restart_job()
    assert_matches_sql(result_df, discover_queries()[name], data.folder)


def apply_batch_with_replay(job, batch_id, batch_df):
    """Apply a batch twice to simulate a replay after a crash just before the checkpoint commit."""
    for _ in range(2):
        job.process(job.prepare(batch_df), batch_id)
    return job.result()


def test_late_update_does_not_restore_deleted_order(spark, tmp_path):
    job = Replica(spark, str(tmp_path))
    apply_batch_with_replay(
        job, 0, records(spark, [{"order_id": 1, "__ts_ms": 9, "__deleted": "true"}])
    )
    replica_df = apply_batch_with_replay(
        job, 1, records(spark, [{"order_id": 1, "__ts_ms": 8}], first_offset=5)
    )
    assert collect_tuples(replica_df, "order_id", "change_ms", "deleted") == [
        (1, 9, True)
    ]


def test_late_purchase_merges_two_sessions(spark, tmp_path):
    def make_purchases(*minutes):
        rows = [
            make_lake_row(minute, created_at=at(minutes=minute)) for minute in minutes
        ]
        return create_df(spark, ORDERS.lake_schema, rows)

    job = UserSessions(spark, str(tmp_path))
    assert apply_batch_with_replay(job, 0, make_purchases(0, 60, 91)).count() == 3
    assert_rows(
        apply_batch_with_replay(job, 1, make_purchases(30, 60)),
        [(1, START_TIME, at(minutes=60), 3), (1, at(minutes=91), at(minutes=91), 1)],
    )


def test_timeout_raises_alert_and_late_event_retracts_it(spark, tmp_path):
    job = StuckOrders(spark, str(tmp_path))

    def process_event(batch_id, log_seq, order_id, status, **time_offset):
        metadata = {"log_seq": log_seq, "ts_ms": ms(**time_offset)}
        change_log_df = make_change_log(
            spark, ("u", order_id, None, make_order(order_id, status=status), metadata)
        )
        return collect_tuples(apply_batch_with_replay(job, batch_id, change_log_df))

    assert process_event(0, 10, 1, "pending") == []
    assert process_event(1, 30, 2, "delivered", hours=72) == []
    assert process_event(2, 40, 2, "delivered", hours=73) == [
        (10, 1, "pending", at(hours=72), None)
    ]
    assert process_event(3, 20, 1, "delivered", hours=72) == []


def test_late_payment_retracts_unpaid_row(spark, tmp_path):
    job = OrderPayments(spark, str(tmp_path))
    order_df = records(
        spark, [{"order_id": 1, "created_at": ms(minutes=30), "__op": "c"}]
    )
    assert collect_tuples(
        apply_batch_with_replay(job, 0, order_df), "order_id", "payment_id"
    ) == [(1, None)]

    payments = [
        {
            "payment_id": minute,
            "order_id": 1,
            "outcome": "approved",
            "paid_at": ms(minutes=minute),
        }
        for minute in (29, 30, 90, 91)
    ]
    matches_df = apply_batch_with_replay(
        job, 1, records(spark, payments, topic=PAYMENTS_TOPIC)
    )
    assert_rows(matches_df.select("order_id", "payment_id"), [(1, 30), (1, 90)])


def test_lake_and_dead_letter_counts_sum_to_non_tombstone_count(spark, data, tmp_path):
    topic_df = data.topics().read(ORDERS_TOPIC)
    job = ValidatingIngest(spark, f"{tmp_path}/job")
    for batch_index in range(3):
        append_parquet_file(
            topic_df.where(col("record_offset") % 3 == batch_index), tmp_path / "input"
        )
        await_streams(
            job.start(file_stream(spark, f"{tmp_path}/input", topic_df.schema))
        )
    assert_matches_sql(job.result(), discover_queries()["dead_letter"], data.folder)
    written_count = job.result().count() + job.lake().count()
    assert written_count == topic_df.where("record_value IS NOT NULL").count()


def test_small_batch_does_not_shuffle_stored_events(spark, tmp_path):
    def make_events(start, end):
        template_df = make_change_log(spark, ("u", 0, None, make_order(0)))
        sequenced_df = template_df.withColumn(
            "log_seq", expr(f"explode(sequence({start}L, {end - 1}L))")
        )
        return sequenced_df.withColumn(
            "order_id", expr("if(log_seq % 3 = 0, 777L, hash(log_seq))")
        )

    job = StuckOrders(spark, str(tmp_path))
    apply_batch_with_replay(job, 0, make_events(0, 60_000))
    append_parquet_file(make_events(60_000, 60_030), tmp_path / "batch")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        with stage_totals(spark) as metrics:
            job.process(job.prepare(spark.read.parquet(f"{tmp_path}/batch")), 1)
    assert metrics["shuffled"] < 1000


def test_replica_keeps_unaffected_files_and_reads_without_shuffle(spark, tmp_path):
    job = Replica(spark, str(tmp_path))
    apply_batch_with_replay(
        job, 0, records(spark, [{"order_id": key, "__ts_ms": 1} for key in range(100)])
    )
    initial_files = set(job.result().inputFiles())
    for batch_id in (2, 3):
        apply_batch_with_replay(
            job, batch_id, records(spark, [{"order_id": 777, "__ts_ms": batch_id}])
        )
    replica_df = lake_scan(spark, f"{tmp_path}/rows")
    assert replica_df.count() == 101 and initial_files < set(replica_df.inputFiles())
    assert "Exchange" not in get_physical_plan(job.result())


def test_joined_view_handles_out_of_order_changes_from_both_sides(
    spark, data, tmp_path, monkeypatch
):
    change_logs = {
        name: data.read(name) for name in ("change_envelopes", "product_envelopes")
    }
    for name in change_logs:
        (tmp_path / name).mkdir()

    def restart_job():
        job = OrderProductView(spark, f"{tmp_path}/job")
        job.seed(data.read("base_orders"))
        streams = [
            file_stream(spark, f"{tmp_path}/{name}", change_logs[name].schema)
            for name in change_logs
        ]
        return job.catch_up(job.changes(*streams))

    scratch_dir = f"{shared_root(spark)}/changeflow"
    files.make_folder(spark, scratch_dir)
    initial_scratch_bytes = files.size_in_bytes(spark, scratch_dir)
    for step, (bucket, name) in enumerate(
        (bucket, name) for bucket in range(2) for name in change_logs
    ):
        append_parquet_file(
            change_logs[name].where(pmod(F.hash("log_seq"), 2) == bucket),
            tmp_path / name,
        )
        if step >= 2:
            fail_commit_once(monkeypatch, "view")
            with pytest.raises(StreamingQueryException, match="storage went away"):
                restart_job()
        view_df = restart_job()
    assert_matches_sql(
        view_df, discover_queries()["stream_order_product_view"], data.folder
    )
    assert files.size_in_bytes(spark, scratch_dir) == initial_scratch_bytes


def test_only_one_stream_can_load_warehouse_fact_table(spark, tmp_path):
    warehouse = create_test_warehouse(spark, tmp_path / "warehouse")
    warehouse_args = warehouse.dimensions, warehouse.table()
    batch_df = create_df(spark, ORDERS.lake_schema, [make_lake_row(1)])
    apply_batch_with_replay(
        TriggeredFactLoad(spark, f"{tmp_path}/first", *warehouse_args), 0, batch_df
    )
    assert collect_tuples(warehouse.facts()) == [
        (1, 1, 2, 20250718, 1, 5.0, 5.0, 1, 1, START_TIME)
    ]
    with pytest.raises(CheckpointMismatchError):
        DirectFactLoad(spark, f"{tmp_path}/second", *warehouse_args)


def test_triggered_load_includes_late_rows_and_recovers_on_retry(
    spark, tmp_path, monkeypatch
):
    dimensions = create_test_warehouse(spark, tmp_path / "warehouse").dimensions

    def run_load(checkpoint=None):
        job = TriggeredFactLoad(spark, f"{tmp_path}/job", dimensions)
        facts_df = job.catch_up(
            file_stream(spark, f"{tmp_path}/lake", ORDERS.lake_schema), checkpoint
        )
        return sorted(collect_tuples(facts_df, "run_no", "order_id"))

    append_parquet_file(
        create_df(spark, ORDERS.lake_schema, [make_lake_row(1)]), tmp_path / "lake"
    )
    assert run_load() == run_load() == [(1, 1)]

    late_row = make_lake_row(2, created_at=at(days=-30))
    append_parquet_file(
        create_df(spark, ORDERS.lake_schema, [late_row]), tmp_path / "lake"
    )
    fail_commit_once(monkeypatch, "fact_orders")
    with pytest.raises(StreamingQueryException):
        run_load()
    assert run_load() == [(1, 1), (2, 2)]
    with pytest.raises(CheckpointMismatchError):
        run_load(checkpoint=f"{tmp_path}/another")
