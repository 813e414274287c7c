"""Tests for exactly-once publishing of snapshots and change logs, and onboarding tables to CDC."""

import json
from datetime import datetime

from changeflow.jobs.flow import ChangePublisher, onboard_tables
from changeflow.operators.capture import envelope_schema
from changeflow.plans.capture import queries
from changeflow.shop import CUSTOMERS, LINE_ITEMS, ORDERS
from changeflow.sources.lake import file_stream
from changeflow.sources.topics import POSITION_COLUMNS, FolderTopics
from changeflow.streaming.ingest import lake_rows
from changeflow.streaming.runner import await_streams
from tests.helpers import (
    START_TIME,
    assert_rows,
    at,
    append_parquet_file,
    make_change_log,
    remove_batch_log_entry,
    create_df,
    ms,
    make_order,
    sample_dir,
    collect_tuples,
)


def test_snapshot_records_get_unique_offsets_before_change_log(spark, tmp_path):
    publisher = ChangePublisher(FolderTopics(spark, str(tmp_path)))
    snapshot_df = create_df(
        spark, ORDERS.source_schema, [make_order(key) for key in range(20)]
    ).repartition(3)
    for _ in range(2):
        publisher.publish_snapshot(snapshot_df, START_TIME)
    publisher.publish_changes(
        make_change_log(spark, ("u", 1, make_order(1), make_order(1), {"log_seq": 0}))
    )
    published = sorted(
        collect_tuples(
            lake_rows(publisher.topics.read(), ORDERS, True), *POSITION_COLUMNS, "op"
        )
    )
    assert [op for *_, op in published] == ["r"] * 20 + ["u"]
    assert len(set(published)) == 21 and published[0] == (0, 0, "r")


def test_batch_replayed_after_crash_is_published_exactly_once(spark, tmp_path):
    publisher = ChangePublisher(FolderTopics(spark, f"{tmp_path}/topics"))

    def run_publisher():
        log_df = file_stream(spark, f"{tmp_path}/log", envelope_schema(ORDERS))
        await_streams(publisher.follow(log_df, f"{tmp_path}/checkpoint"))

    for key in (1, 2):
        append_parquet_file(
            make_change_log(spark, ("c", key, None, make_order(key))), tmp_path / "log"
        )
        run_publisher()
    remove_batch_log_entry(tmp_path / "checkpoint" / "commits", 1)
    run_publisher()
    keys_df = publisher.topics.read().select("record_key")
    assert_rows(keys_df, [(b'{"order_id":1}',), (b'{"order_id":2}',)])


def test_onboarding_preserves_edge_case_rows_and_is_idempotent(spark, tmp_path):
    table = LINE_ITEMS.narrowed("l_tax", "l_shipdate")
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999999)
    rows = [(1, None, float("nan"), pre_epoch_ts)] * 2 + [(1, 2, 0.1 + 0.2, None)]
    snapshots = {table: create_df(spark, table.source_schema, rows)}
    publisher = ChangePublisher(FolderTopics(spark, f"{tmp_path}/topics"))
    truncated_ts = pre_epoch_ts.replace(microsecond=999000)
    duplicate_row = ('{"l_orderkey":1,"l_linenumber":null}', ms(), None, truncated_ts)
    expected = [
        duplicate_row,
        duplicate_row,
        ('{"l_orderkey":1,"l_linenumber":2}', ms(), 0.1 + 0.2, None),
    ]
    for snapshot_ts in (START_TIME, at(days=1)):
        (lake_df,) = onboard_tables(publisher, snapshots, snapshot_ts, str(tmp_path))
        assert_rows(
            lake_df.select("record_key", "change_ms", "l_tax", "l_shipdate"), expected
        )


def test_onboarded_lakes_match_source_tables(spark):
    source_dir = sample_dir("sf0.001")
    combined_df = queries.onboard_tables(spark, source_dir)
    assert (
        combined_df.select("topic", *POSITION_COLUMNS).distinct().count()
        == combined_df.count()
    )
    for table in (CUSTOMERS, LINE_ITEMS):
        lake_df = combined_df.where(
            combined_df.topic == f"ecommerce.ecommerce.{table.name}"
        )
        source_df = spark.read.parquet(f"{source_dir}/{table.name}.parquet")
        assert_rows(
            lake_df.select(*table.columns), collect_tuples(source_df, *table.columns)
        )
        for key, *values in collect_tuples(lake_df, "record_key", *table.key_columns):
            assert list(json.loads(key).items()) == list(zip(table.key_columns, values))
